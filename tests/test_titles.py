"""Team-title diagnostics against reference SQL, and laws of the title models."""

import pytest
from pyspark.sql import functions as F

from podium.plans import teams, titles
from tests.conftest import assert_matches_sql, data_dir

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_feature_histograms_and_box_stats(spark, scale):
    root = data_dir(scale)
    assert_matches_sql(titles.run_feature_histograms(spark, root), root, titles.FEATURE_HISTOGRAMS_SQL)
    assert_matches_sql(titles.run_feature_box_stats(spark, root), root, titles.FEATURE_BOX_STATS_SQL)


@pytest.fixture(scope="module")
def team_features(spark):
    return teams.features_of(spark, data_dir("sf0.01")).cache()


def test_championship_inference_laws(spark, team_features):
    fitted = titles.championship_inference(team_features)
    rows = fitted.scored
    assert rows.count() == team_features.count()
    bad = rows.where(
        ~F.col("race_count").between(0, 1) | ~F.col("lag1_avg").between(0, 1)
        | ((F.col("prob_1") > 0.5).cast("int") != F.col("prediction"))
    )
    assert bad.count() == 0
    metrics = {(r["metric"], r["split"]) for r in fitted.tables["metrics"].collect()}
    assert {("roc_auc", "train"), ("roc_auc", "cv"), ("weighted_f1", "train")} <= metrics


def test_championship_prediction_scores_test_seasons(spark, team_features):
    fitted = titles.championship_prediction(team_features)
    years = fitted.scored.agg(F.min("year"), F.max("year")).first()
    assert 2011 <= years[0] and years[1] <= 2017
    coefs = [r["coefficient"] for r in fitted.tables["coefficients"].collect()]
    assert coefs == sorted(coefs, reverse=True)


def test_model_selection_and_partial_dependence(spark, team_features):
    sel = titles.championship_model_selection(team_features)
    table = sel.table.collect()
    assert len(table) == 10
    for m in ("linear_svc", "logistic_l2"):
        rows = [r for r in table if r["model"] == m]
        chosen = [r for r in rows if r["selected"]]
        assert len(chosen) == 1
        best = max(r["cv_accuracy"] for r in rows)
        assert chosen[0]["cv_accuracy"] == best
        assert chosen[0]["C"] == min(r["C"] for r in rows if r["cv_accuracy"] == best)
        assert all((r["test_accuracy"] is None) != r["selected"] for r in rows)
    comparison = titles.model_comparison(sel.table).collect()
    assert {r["model"] for r in comparison} == {"linear_svc", "logistic_l2"}
    grid = titles.feature_grid(sel.train, titles.SELECTION_FEATURES)
    pd_rows = titles.partial_dependence(sel.models["logistic_l2"], sel.train, titles.SELECTION_FEATURES, grid)
    counts = {r["feature"]: r["count"] for r in pd_rows.groupBy("feature").count().collect()}
    assert set(counts) == set(titles.SELECTION_FEATURES)
    assert all(n <= titles.GRID_POINTS for n in counts.values())
    assert pd_rows.where(~F.col("mean_prob").between(0, 1)).count() == 0


def test_lasso_selects_nonzero(spark, team_features):
    rows = titles.lasso_feature_selection(team_features).collect()
    assert [r["feature"] for r in rows] == titles.LASSO_FEATURES
    assert all(r["selected"] == (r["coefficient"] != 0) for r in rows)
