"""Evaluators, tuning and forests on small hand-made tables: empty, one class, no training season."""

import pytest
from pyspark.sql import functions as F

from podium.operators import evaluate
from podium.operators.models import forest_classifier, logistic, score_binary
from podium.plans import titles


def scored(spark, rows):
    return spark.createDataFrame(rows, "y int, p int, s double")


def test_evaluators_of_an_empty_table(spark):
    empty = scored(spark, [])
    assert tuple(evaluate.roc_auc(empty, "y", "s").first()) == (0, 0, None)
    assert tuple(evaluate.binned_roc_auc(empty, "y", "s").first()) == (0, 0, None)
    assert [tuple(r) for r in evaluate.roc_curve(empty, "y", "s").collect()] == [(None, 0.0, 0.0)]
    assert evaluate.pr_curve(empty, "y", "s").count() == 0
    assert evaluate.weighted_metrics(empty, "y", "p").first()["weighted_f1"] is None


def test_evaluators_of_one_class(spark):
    ones = scored(spark, [(1, 1, 0.9), (1, 0, 0.2)])
    assert tuple(evaluate.roc_auc(ones, "y", "s").first()) == (2, 0, None)
    points = {r["threshold"]: (r["fpr"], r["tpr"]) for r in evaluate.roc_curve(ones, "y", "s").collect()}
    assert points == {None: (0.0, 0.0), 0.9: (None, 0.5), 0.2: (None, 1.0)}


def test_weighted_metrics_by_hand(spark):
    # Class 0: 3 rows, 2 found, 1 of 3 calls wrong. Class 1: 2 rows, 1 found, 1 of 2 calls wrong.
    rows = scored(spark, [(0, 0, 0.0), (0, 0, 0.0), (0, 1, 0.0), (1, 1, 0.0), (1, 0, 0.0)])
    found = evaluate.weighted_metrics(rows, "y", "p").first()
    assert found["n"] == 5
    assert found["weighted_precision"] == pytest.approx(0.6 * 2 / 3 + 0.4 / 2)
    assert found["weighted_recall"] == pytest.approx(0.6 * 2 / 3 + 0.4 / 2)
    assert found["weighted_fpr"] == pytest.approx(0.6 / 2 + 0.4 / 3)


def team_seasons(spark, years, champion):
    """Made-up team seasons; ``champion`` gives the label of a team number."""
    cols = list(dict.fromkeys([*titles.SELECTION_FEATURES, *titles.PREDICTION_FEATURES]))
    rows = [(y, t, f"team{t}", champion(t), *[float((y * 7 + t * 3 + i) % 11) for i in range(len(cols))]) for y in years for t in range(6)]
    return spark.createDataFrame(rows, "year int, constructorId long, constructorRef string, champion int, " + ", ".join(f"`{c}` double" for c in cols))


def test_effects_equal_the_scores_of_rows_with_a_forced_value(spark):
    rows = team_seasons(spark, range(2000, 2005), lambda t: int(t < 2))
    features = titles.SELECTION_FEATURES[:3]
    model = logistic(features, "champion", reg=0.1).fit(rows)
    grid = spark.createDataFrame([(f, v) for f in features for v in (0.5, 7.0)], "feature string, value double")
    found = titles.partial_dependence(model, rows, features, grid)
    # The trained model itself doesn't run over the repeated rows.
    assert "UDF" not in found._jdf.queryExecution().optimizedPlan().toString()
    for r in found.collect():
        forced = score_binary(model, rows.withColumn(r["feature"], F.lit(r["value"])), [])
        assert r["mean_prob"] == pytest.approx(forced.agg(F.avg("prob_1")).first()[0], abs=1e-9)


def test_tuning_without_a_training_season(spark):
    found = titles.championship_model_selection(team_seasons(spark, [2012, 2013], lambda t: int(t == 0)))
    assert found.table.count() == 0 and found.models == {}
    assert titles.selected_effects(found).count() == 0


def test_title_prediction_without_a_test_season(spark):
    found = titles.championship_prediction(team_seasons(spark, range(2000, 2009), lambda t: int(t == 0)))
    assert found.scored.count() == 0 and found.tables["metrics"].count() > 0


# Forests


def checked(run, names):
    importance = {r["feature"]: r["importance"] for r in run.tables["importance"].collect()}
    assert set(importance) == set(names) and sum(importance.values()) == pytest.approx(1)
    assert run.tables["layout"].first()["partitions"] == 3
