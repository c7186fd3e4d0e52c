"""Team-title models: explain titles (logistic inference), choose a model
(linear SVC against ridge logistic by contiguous-fold accuracy), predict
2011-2017 titles, and explain the chosen model (partial dependence, lasso).

Inputs are the team-season features; every fit is a Spark ML fit on a
checkpointed training frame, and every metric is a DataFrame aggregate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators import evaluate
from podium.operators.fitted import FittedRun, metric_rows
from podium.operators.joint_fits import LinearFit, fit_jointly, held_out_accuracy
from podium.operators.models import (
    coefficient_table,
    fit_many,
    keyed_folds,
    linear_svc,
    logistic,
    mean_accuracy,
    population_standardizer,
    reg_for_c,
    score_binary,
)
from podium.operators.ordering import contiguous_folds, exact_quantiles
from podium.operators.profile import long_values
from podium.operators.windows import minmax_by_group
from podium.plans import teams
from podium.sources.archive import save_run
from podium.sources.jdbc import EMBEDDED_URL, publish
from podium.sources.zones import output_root, stored

LABEL = "champion"
KEY = ["year", "constructorId"]
FIRST_SEASON = 1950
TRAIN_END = 2010
TEST_START, TEST_END = 2011, 2017
SEED = 2018

# Feature lists of each model, in the order the models use them.
INFERENCE_FEATURES = ["race_count", "lag1_avg"]
SELECTION_FEATURES = [
    "race_count", "lag1_avg", "lag1_ptc", "lag1_pst", "lag2_pst", "avg_fastestspeed", "avg_fastestlap",
]
PREDICTION_FEATURES = [
    "race_count", "lag1_avg", "avg_fastestspeed", "lag2_pst", "lag1_ptc", "engineproblem",
    "avg_fastestlap", "lag1_pst",
]
LASSO_FEATURES = [
    "avg_fastestspeed", "avg_fastestlap", "race_count", "engineproblem", "avgpoints_c",
    "unique_drivers", "position", "lag1_avg", "lag2_avg", "lag1_pst", "lag2_pst",
]
C_GRID = [0.1, 1.0, 10.0, 100.0, 1000.0]
GRID_POINTS = 100


def _training_frame(df: DataFrame) -> DataFrame:
    """``df`` stored in files of a useful size: dozens of fits read it, and each tiny part costs a task in every pass."""
    return stored(df.hint("rebalance"), "team-seasons")


def season_scaled(features: DataFrame, cols: list[str], constant: str) -> DataFrame:
    """Scale ``cols`` to [0, 1] within each year, then read remaining NULLs as 0."""
    return minmax_by_group(features, cols, ["year"], constant=constant, fill=0.0)


def _labelled(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*KEY, "constructorRef", *[F.col(c).cast("double") for c in cols],
                     F.coalesce(F.col(LABEL), F.lit(0)).cast("int").alias(LABEL))


def championship_inference(features: DataFrame, seed: int = SEED, folds: int = 5) -> FittedRun:
    """Logistic fit on season-scaled race count and previous-season points.

    ROC AUC is estimated by k-fold cross-validation on reproducible hashed
    folds; the final model, fitted on all rows, scores every row.
    """
    data = _training_frame(_labelled(season_scaled(features, INFERENCE_FEATURES, "zero"), INFERENCE_FEATURES))
    pipeline = logistic(INFERENCE_FEATURES, LABEL)
    folded = keyed_folds(data, KEY, seed, folds)

    def fold_auc(k):
        model = pipeline.fit(folded.where(F.col("fold") != k))
        held = score_binary(model, folded.where(F.col("fold") == k), [LABEL])
        return evaluate.roc_auc(held, LABEL, "prob_1").first()["auc"]

    aucs = [a for a in fit_many([lambda k=k: fold_auc(k) for k in range(folds)]) if a is not None]
    model = pipeline.fit(data)
    scored = score_binary(model, data, [*KEY, "constructorRef", *INFERENCE_FEATURES, LABEL])
    spark = data.sparkSession
    train = evaluate.roc_auc(scored, LABEL, "prob_1").select(F.col("auc").alias("roc_auc"))
    weighted = evaluate.weighted_metrics(scored, LABEL, "prediction").select(
        "weighted_precision", "weighted_recall", "weighted_f1"
    )
    cv = spark.createDataFrame([(sum(aucs) / len(aucs) if aucs else None,)], "roc_auc double")
    metrics = metric_rows(train, "train").unionByName(metric_rows(weighted, "train")).unionByName(
        metric_rows(cv, "cv")
    )
    out = scored.select(*KEY, "constructorRef", *INFERENCE_FEATURES, LABEL, "prediction", "prob_1")
    return FittedRun(out, model, {
        "metrics": metrics,
        "coefficients": coefficient_table(model, INFERENCE_FEATURES),
        "roc_curve": evaluate.roc_curve(scored, LABEL, "prob_1"),
        "pr_curve": evaluate.pr_curve(scored, LABEL, "prob_1"),
    })


def championship_prediction(features: DataFrame) -> FittedRun:
    """Logistic model on eight season-scaled features, trained to 2010, scoring 2011-2017."""
    scaled = _labelled(season_scaled(features, PREDICTION_FEATURES, "null"), PREDICTION_FEATURES)
    data = _training_frame(scaled.where(F.col("year").between(FIRST_SEASON, TEST_END)))
    train = data.where(F.col("year") <= TRAIN_END)
    test = data.where(F.col("year").between(TEST_START, TEST_END))
    model = logistic(PREDICTION_FEATURES, LABEL).fit(train)
    keep = [*KEY, "constructorRef", LABEL]
    scored_test = score_binary(model, test, keep)
    scored_train = score_binary(model, train, keep)

    def split_metrics(scored: DataFrame, split: str) -> DataFrame:
        acc = evaluate.accuracy(scored, LABEL, "prediction")
        w = evaluate.weighted_metrics(scored, LABEL, "prediction").select("weighted_tpr", "weighted_fpr")
        auc = evaluate.roc_auc(scored, LABEL, "prob_1").select(F.col("auc").alias("roc_auc"))
        return metric_rows(acc, split).unionByName(metric_rows(w, split)).unionByName(metric_rows(auc, split))

    out = scored_test.select(*KEY, "constructorRef", LABEL, "prediction", "prob_1")
    return FittedRun(out, model, {
        "metrics": split_metrics(scored_train, "train").unionByName(split_metrics(scored_test, "test")),
        "coefficients": coefficient_table(model, PREDICTION_FEATURES),
        "roc_curve": evaluate.roc_curve(scored_test, LABEL, "prob_1"),
        "pr_curve": evaluate.pr_curve(scored_test, LABEL, "prob_1"),
    })


def _selection_frame(features: DataFrame) -> DataFrame:
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SELECTION_FEATURES]
    return features.select(*KEY, *cols, F.coalesce(F.col(LABEL), F.lit(0)).cast("int").alias(LABEL))


# Convergence tolerance of the selected fits: the usual default of linear SVM and
# logistic solvers. The hinge loss is not smooth, so a tighter tolerance
# multiplies the optimiser passes without changing accuracy.
TUNING_TOL = 1e-4


def _selection_pipeline(model: str, c: float, train: DataFrame, n: int) -> Pipeline:
    if model == "linear_svc":
        return linear_svc(SELECTION_FEATURES, LABEL, reg_for_c(c, n), tol=TUNING_TOL)
    scaler = population_standardizer(train, SELECTION_FEATURES)
    lr = logistic([f + "_z" for f in SELECTION_FEATURES], LABEL, reg=reg_for_c(c, n), tol=TUNING_TOL)
    return Pipeline(stages=[scaler, *lr.getStages()])


@dataclass
class Selection:
    table: DataFrame
    models: dict[str, PipelineModel]
    train: DataFrame


def championship_model_selection(features: DataFrame, grid: list[float] = C_GRID, folds: int = 5) -> Selection:
    """Tune C for a linear SVC and a ridge logistic model by contiguous-fold accuracy.

    All fits of the tuning share their passes over the training rows. The two
    selected models are then fitted on all of them. There each objective is C * summed loss + ||w||^2 / 2, so Spark's mean-loss
    regularisation is 1 / (C * n) for the n training rows of each fit.
    """
    data = _selection_frame(features)
    train = _training_frame(contiguous_folds(data.where(F.col("year").between(FIRST_SEASON, TRAIN_END)), KEY, folds))
    test = data.where(F.col("year").between(TEST_START, TEST_END))
    sizes = {r["fold"]: r["n"] for r in train.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_train = sum(sizes.values())
    schema = "model string, C double, cv_accuracy double, selected boolean, test_accuracy double"
    if len(sizes) < 2:
        # Nothing to train on while a fold is held out.
        return Selection(data.sparkSession.createDataFrame([], schema), {}, train)
    models = ["linear_svc", "logistic_l2"]

    classes = [r[0] for r in train.select(LABEL).distinct().collect()]

    def fit_or_constant(model, c):
        if len(classes) == 1:
            # A logistic fit of one class predicts it for every row.
            return logistic(SELECTION_FEATURES, LABEL).fit(train)
        return _selection_pipeline(model, c, train, n_train).fit(train)

    cells = [(m, c, k) for m in models for c in grid for k in sizes]
    fits = [LinearFit("hinge" if m == "linear_svc" else "log", c, k, scaled=m == "logistic_l2") for m, c, k in cells]
    weights = fit_jointly(train, SELECTION_FEATURES, LABEL, "fold", fits)
    cv = {}
    for (m, c, _), accuracy in zip(cells, held_out_accuracy(train, SELECTION_FEATURES, LABEL, "fold", fits, weights)):
        cv.setdefault((m, c), []).append(accuracy)
    cv_acc = {key: sum(v) / len(v) for key, v in cv.items()}
    chosen = {}
    for m in models:
        options = [(cv_acc[(m, c)], c) for c in grid if (m, c) in cv_acc]
        best = max(a for a, _ in options)
        chosen[m] = min(c for a, c in options if a == best)
    fitted = dict(zip(models, fit_many(
        [lambda m=m: fit_or_constant(m, chosen[m]) for m in models]
    )))
    test_acc = {m: mean_accuracy(fitted[m].transform(test), LABEL) for m in models}
    rows = [
        (m, float(c), cv_acc[(m, c)], c == chosen[m], test_acc[m] if c == chosen[m] else None)
        for m in models for c in grid if (m, c) in cv_acc
    ]
    table = train.sparkSession.createDataFrame(rows, schema)
    return Selection(table, fitted, train)


def model_comparison(selection: DataFrame) -> DataFrame:
    """The selected row of each model: its C, cross-validated and test accuracy."""
    return selection.where("selected").select("model", "C", "cv_accuracy", "test_accuracy")


def feature_grid(train: DataFrame, features: list[str], points: int = GRID_POINTS) -> DataFrame:
    """Per feature: all distinct training values when fewer than ``points``, otherwise
    ``points`` evenly spaced values from the 5th to the 95th percentile."""
    stats = train.agg(*[F.countDistinct(c).alias(f"d{i}") for i, c in enumerate(features)]).first()
    ends = {r["feature"]: (r["q0"], r["q1"]) for r in exact_quantiles(long_values(train, features), ["feature"], [0.05, 0.95]).collect()}
    rows = []
    for i, c in enumerate(features):
        if stats[f"d{i}"] < points:
            values = [r[0] for r in train.select(c).distinct().collect()]
        else:
            lo, hi = ends[c]
            values = [lo + (hi - lo) * j / (points - 1) for j in range(points)]
        rows += [(c, float(v)) for v in values if v is not None]
    return train.sparkSession.createDataFrame(rows, "feature string, value double")


def partial_dependence(model: PipelineModel, train: DataFrame, features: list[str], grid: DataFrame) -> DataFrame:
    """Mean predicted probability over all training rows with one feature forced to each grid value.

    ``model`` is logistic: its log odds are a weighted sum of the features. The
    weights are read off the scores of a few unit rows, so that each training
    row and grid value costs one exponential and not a pass through the model.
    """
    spark = train.sparkSession
    units = [(i, *[float(i == j) for j in range(len(features))]) for i in range(-1, len(features))]
    probes = spark.createDataFrame(units, "_unit int, " + ", ".join(f"`{f}` double" for f in features))
    odds = {r[0]: r[1] for r in model.transform(probes).select("_unit", vector_to_array("rawPrediction")[1]).collect()}
    base = odds[-1]
    # A model of a single class has infinite odds, whatever the features.
    weights = {f: odds[i] - base if math.isfinite(base) else 0.0 for i, f in enumerate(features)}
    values = {}
    for r in grid.collect():
        values.setdefault(r["feature"], []).append(r["value"])
    parts = []
    for f in features:
        arr = F.array(*[F.lit(v) for v in values.get(f, [])]).cast("array<double>")
        others = sum((F.lit(weights[g]) * F.col(g) for g in features if g != f), F.lit(base))
        forced = train.select(others.alias("_others"), F.explode(arr).alias("value"))
        prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("_others") + F.lit(weights[f]) * F.col("value"))))
        parts.append(forced.groupBy("value").agg(F.avg(prob).alias("mean_prob")).select(
            F.lit(f).alias("feature"), "value", "mean_prob"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def selected_effects(selection: Selection) -> DataFrame:
    """Partial dependence of the selected logistic model; no rows if there was nothing to train it on."""
    if not selection.models:
        return selection.train.sparkSession.createDataFrame([], "feature string, value double, mean_prob double")
    grid = feature_grid(selection.train, SELECTION_FEATURES)
    return partial_dependence(selection.models["logistic_l2"], selection.train, SELECTION_FEATURES, grid)


def lasso_feature_selection(features: DataFrame, reg: float = 0.01) -> DataFrame:
    """L1-penalised logistic regression on eleven season-scaled features.

    Spark standardises internally, so the penalty applies to coefficients on
    unit-variance features; coefficients are reported on the scaled features.
    """
    data = _training_frame(_labelled(season_scaled(features, LASSO_FEATURES, "zero"), LASSO_FEATURES))
    model = logistic(LASSO_FEATURES, LABEL, reg=reg, elastic_net=1.0, standardization=True).fit(data)
    coefs = model.stages[-1].coefficients.toArray()
    rows = [(f, float(c), bool(c != 0.0)) for f, c in zip(LASSO_FEATURES, coefs)]
    return data.sparkSession.createDataFrame(rows, "feature string, coefficient double, selected boolean")


# Jobs over a raw feed root -------------------------------------------------------

def _archive_root(spark: SparkSession, out: str | None) -> str:
    return output_root(spark, out) + "/runs"


def run_championship_inference(spark: SparkSession, root: str, out: str | None = None,
                               url: str = EMBEDDED_URL, table: str = "championship_inference") -> DataFrame:
    """Fit, archive the model with its tables, publish the scored rows and return them."""
    fitted = championship_inference(teams.features_of(spark, root))
    save_run(_archive_root(spark, out), "championship_inference", fitted.model, fitted.tables)
    return publish(fitted.scored, url, table, partition_column="year")


def run_championship_prediction(spark: SparkSession, root: str, out: str | None = None,
                                url: str = EMBEDDED_URL, table: str = "championship_prediction") -> DataFrame:
    """Fit on seasons to 2010, archive, publish the 2011-2017 predictions and return them."""
    fitted = championship_prediction(teams.features_of(spark, root))
    save_run(_archive_root(spark, out), "championship_prediction", fitted.model, fitted.tables)
    return publish(fitted.scored, url, table, partition_column="year")


def run_predictions_db_round_trip(spark: SparkSession, root: str, url: str = EMBEDDED_URL,
                                  table: str = "title_predictions") -> DataFrame:
    """Replace a database table with the title predictions and read it back in parallel ranges."""
    fitted = championship_prediction(teams.features_of(spark, root))
    scored = _training_frame(fitted.scored)
    return publish(scored, url, table, partition_column="year", num_partitions=4)


def run_championship_model_selection(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Tune both models, keep the selected fits in the archive, return the tuning table."""
    sel = championship_model_selection(teams.features_of(spark, root))
    for name, model in sel.models.items():
        save_run(_archive_root(spark, out), f"title_selection_{name}", model, {})
    return sel.table


def run_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    return model_comparison(championship_model_selection(teams.features_of(spark, root)).table)


def run_partial_dependence(spark: SparkSession, root: str) -> DataFrame:
    return selected_effects(championship_model_selection(teams.features_of(spark, root)))


def run_lasso_feature_selection(spark: SparkSession, root: str) -> DataFrame:
    return lasso_feature_selection(teams.features_of(spark, root))


# Feature diagnostics ----------------------------------------------------------------

def inference_scaled(features: DataFrame) -> DataFrame:
    """The team-season rows with race_count and lag1_avg scaled as the inference model sees them."""
    return _labelled(season_scaled(features, INFERENCE_FEATURES, "zero"), INFERENCE_FEATURES)


def feature_histograms(features: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width histograms of the inference features, raw and season-scaled."""
    from podium.operators.profile import histogram, long_values

    raw = long_values(features, INFERENCE_FEATURES).withColumn("stage", F.lit("raw"))
    scaled = long_values(inference_scaled(features), INFERENCE_FEATURES).withColumn("stage", F.lit("scaled"))
    return histogram(raw.unionByName(scaled), bins, keys=["stage", "feature"])


def feature_box_stats(features: DataFrame) -> DataFrame:
    """Box-plot statistics of the scaled inference features by title outcome."""
    from podium.operators.profile import box_stats, long_values

    values = long_values(inference_scaled(features), INFERENCE_FEATURES, ids=[LABEL])
    return box_stats(values, ["feature", LABEL])


def run_feature_histograms(spark: SparkSession, root: str) -> DataFrame:
    return feature_histograms(teams.features_of(spark, root))


def run_feature_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return feature_box_stats(teams.features_of(spark, root))


# Reference SQL (DuckDB) over the raw tables, used by the tests ---------------------

_SCALED_SQL = "WITH feat AS (" + teams.CONSTRUCTOR_SEASON_FEATURES_SQL + """),
scaled AS (
  SELECT year, constructorId, coalesce(champion, 0) AS champion,
    coalesce(CASE WHEN max(race_count) OVER y = min(race_count) OVER y THEN 0.0
      ELSE (race_count - min(race_count) OVER y) / (max(race_count) OVER y - min(race_count) OVER y) END, 0.0) AS race_count,
    coalesce(CASE WHEN max(lag1_avg) OVER y = min(lag1_avg) OVER y THEN 0.0
      ELSE (lag1_avg - min(lag1_avg) OVER y) / (max(lag1_avg) OVER y - min(lag1_avg) OVER y) END, 0.0) AS lag1_avg
  FROM feat WINDOW y AS (PARTITION BY year)
)
"""

FEATURE_HISTOGRAMS_SQL = _SCALED_SQL + """,
vals AS (
  SELECT 'raw' AS stage, 'race_count' AS feature, race_count::DOUBLE AS value FROM feat
  UNION ALL SELECT 'raw', 'lag1_avg', lag1_avg::DOUBLE FROM feat
  UNION ALL SELECT 'scaled', 'race_count', race_count FROM scaled
  UNION ALL SELECT 'scaled', 'lag1_avg', lag1_avg FROM scaled
),
b AS (
  SELECT stage, feature,
    CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
    CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM vals WHERE value IS NOT NULL GROUP BY stage, feature
),
cnt AS (
  SELECT v.stage, v.feature, least(10, floor((v.value - b.lo) / (b.hi - b.lo) * 10) + 1)::INT AS bin, count(*) AS n
  FROM vals v JOIN b USING (stage, feature) WHERE v.value IS NOT NULL GROUP BY ALL
)
SELECT b.stage, b.feature, r.bin::INT AS bin, b.lo + (r.bin - 1) * ((b.hi - b.lo) / 10) AS bin_lo,
  CASE WHEN r.bin = 10 THEN b.hi ELSE b.lo + r.bin * ((b.hi - b.lo) / 10) END AS bin_hi,
  coalesce(c.n, 0) AS n
FROM b CROSS JOIN range(1, 11) r(bin) LEFT JOIN cnt c ON c.stage = b.stage AND c.feature = b.feature AND c.bin = r.bin
"""

FEATURE_BOX_STATS_SQL = _SCALED_SQL + """,
vals AS (
  SELECT 'race_count' AS feature, champion, race_count AS value FROM scaled
  UNION ALL SELECT 'lag1_avg', champion, lag1_avg FROM scaled
),
q AS (
  SELECT feature, champion, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3
  FROM vals GROUP BY feature, champion
)
SELECT q.feature, q.champion, q.n, q.q1, q.median, q.q3,
  min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
  max(v.value) FILTER (WHERE v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi,
  count(*) FILTER (WHERE v.value < q.q1 - 1.5 * (q.q3 - q.q1) OR v.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN vals v USING (feature, champion)
GROUP BY q.feature, q.champion, q.n, q.q1, q.median, q.q3
"""
