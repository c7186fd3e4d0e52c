"""Evaluation of scored tables. Every metric is a grouped aggregate over the
scored rows, returned as a small DataFrame; nothing is collected row by row.

A scored table has a label column and a prediction and/or score column, so
these work with any model, or with any score at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.scalars import ratio_or_zero, safe_ratio
from podium.operators.ordering import DEFAULT_BUCKETS, bucketize, quantile_edges, running_totals


def _f1(p, r):
    return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))


def classification_summary(df: DataFrame, label: str, pred: str, positive=1) -> DataFrame:
    """n, accuracy, and precision, recall and F1 of the positive class (0 on a zero denominator),
    plus balanced accuracy (mean recall over the label values present)."""
    y, p = F.col(label), F.col(pred)
    counts = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == p).alias("correct"),
        F.count_if((y == positive) & (p == positive)).alias("tp"),
        F.count_if((y != positive) & (p == positive)).alias("fp"),
        F.count_if((y == positive) & (p != positive)).alias("fn"),
    )
    per_label = df.groupBy(label).agg(F.avg((y == p).cast("double")).alias("recall_c"))
    balanced = per_label.agg(F.avg("recall_c").alias("balanced_accuracy"))
    precision = ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn"))
    summary = counts.select(
        F.col("n").cast("bigint").alias("n"),
        safe_ratio(F.col("correct"), F.col("n")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _f1(precision, recall).alias("f1"),
    )
    return _attach(summary, balanced)


def _attach(left: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``left``.

    ``one_row`` is a global aggregate (exactly one row), so broadcasting it is
    safe whatever the data size.
    """
    keyed = one_row.withColumn("_k", F.lit(1))
    return left.withColumn("_k", F.lit(1)).join(F.broadcast(keyed), "_k", "left").drop("_k")


def balanced_accuracy(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Mean over the label values present of the share predicted correctly."""
    y, p = F.col(label), F.col(pred)
    return (
        df.groupBy(label).agg(F.avg((y == p).cast("double")).alias("recall_c"))
        .agg(F.avg("recall_c").alias("balanced_accuracy"))
    )


def accuracy(df: DataFrame, label: str, pred: str) -> DataFrame:
    return df.agg(F.avg((F.col(label) == F.col(pred)).cast("double")).alias("accuracy"))


def class_metrics(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Per label value c present: n_c, precision, recall (= TPR), F1 and FPR; zero denominators give 0.

    Rows are counted once by label and prediction; all else comes from these few counts.
    """
    cells = df.groupBy(F.col(label).alias("y"), F.col(pred).cast(df.schema[label].dataType).alias("p")).agg(F.count(F.lit(1)).alias("m"))
    hit = F.when(F.col("y") == F.col("p"), F.col("m")).otherwise(0)
    sides = F.array(
        F.struct(F.col("y").alias("class"), F.col("m").alias("n_c"), hit.alias("tp_c"), F.lit(0).cast("bigint").alias("pred_c")),
        F.struct(F.col("p").alias("class"), F.lit(0).cast("bigint").alias("n_c"), F.lit(0).cast("bigint").alias("tp_c"), F.col("m").alias("pred_c")),
    )
    classes = cells.select(F.inline(sides)).groupBy("class").agg(*[F.sum(c).alias(c) for c in ("n_c", "tp_c", "pred_c")])
    # A row for each class, so one task holds them all.
    joined = classes.withColumn("n", F.sum("n_c").over(Window.partitionBy())).where("n_c > 0")
    precision = ratio_or_zero(F.col("tp_c"), F.col("pred_c"))
    recall = ratio_or_zero(F.col("tp_c"), F.col("n_c"))
    return joined.select(
        "class", "n", "n_c",
        precision.alias("precision"),
        recall.alias("recall"),
        _f1(precision, recall).alias("f1"),
        ratio_or_zero(F.col("pred_c") - F.col("tp_c"), F.col("n") - F.col("n_c")).alias("fpr"),
    )


def weighted_metrics(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Class-size-weighted precision, recall, F1, TPR and FPR (one row)."""
    per = class_metrics(df, label, pred)
    w = F.col("n_c") / F.col("n")
    return per.agg(
        F.max("n").cast("bigint").alias("n"),
        F.sum(w * F.col("precision")).alias("weighted_precision"),
        F.sum(w * F.col("recall")).alias("weighted_recall"),
        F.sum(w * F.col("f1")).alias("weighted_f1"),
        F.sum(w * F.col("recall")).alias("weighted_tpr"),
        F.sum(w * F.col("fpr")).alias("weighted_fpr"),
    )


def score_counts(df: DataFrame, label: str, score: str, positive=1) -> DataFrame:
    """Positives and negatives per distinct score (combined map-side)."""
    y = F.col(label)
    return df.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count_if(y == positive).alias("pos"), F.count_if(y != positive).alias("neg")
    )


def roc_auc(df: DataFrame, label: str, score: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact area under the ROC curve, a tie counting one half.

    AUC = sum over scores of neg(s) * (positives above s + pos(s) / 2) / (P * N),
    with the positives above each score from bucketed running totals.
    """
    counts = running_totals(score_counts(df, label, score), "score", ["pos"], descending=True, buckets=buckets)
    above = F.col("cum_pos") - F.col("pos")
    parts = counts.agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.sum(F.col("neg") * (above + F.col("pos") / 2.0)).alias("_wins"),
    )
    return parts.select(
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
    )


def _threshold_totals(df: DataFrame, label: str, score: str, buckets: int) -> DataFrame:
    counts = score_counts(df, label, score).where(F.col("score").isNotNull())
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    cum = running_totals(counts, "score", ["pos", "neg"], descending=True, buckets=buckets)
    return _attach(cum, totals)


def roc_curve(df: DataFrame, label: str, score: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, calling rows at or above it positive,
    plus the starting point (NULL, 0, 0). Rates are NULL when their class is absent."""
    t = _threshold_totals(df, label, score, buckets)
    points = t.select(
        F.col("score").alias("threshold"),
        safe_ratio(F.col("cum_neg"), F.col("N")).alias("fpr"),
        safe_ratio(F.col("cum_pos"), F.col("P")).alias("tpr"),
    )
    origin = df.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return points.unionByName(origin)


def pr_curve(df: DataFrame, label: str, score: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """(threshold, recall, precision) at every distinct score."""
    t = _threshold_totals(df, label, score, buckets)
    return t.select(
        F.col("score").alias("threshold"),
        safe_ratio(F.col("cum_pos"), F.col("P")).alias("recall"),
        safe_ratio(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
    )


def binned_roc_auc(df: DataFrame, label: str, score: str, bins: int = 2000, accuracy: int = 100000) -> DataFrame:
    """Approximate AUC from score bins with equal row counts.

    Pairs in different bins are ordered exactly; pairs inside one bin count
    one half, so the error is at most half the share of pairs that share a
    bin, about 1 / (2 * bins). Counts of each class are exact.
    """
    y, s = F.col(label), F.col(score).cast("double")
    present = df.where(s.isNotNull())
    edges = quantile_edges(present, score, bins, accuracy)
    binned = bucketize(present, score, edges, "_bin")
    per_bin = binned.groupBy("_bin").agg(
        F.count_if(y == 1).cast("double").alias("pos"), F.count_if(y != 1).cast("double").alias("neg")
    )
    cum = running_totals(per_bin, "_bin", ["pos"], descending=True, buckets=8)
    parts = cum.agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") + F.col("pos") / 2.0)).alias("_wins"),
    )
    return parts.select(
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_wins") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
    )


def regression_metrics(df: DataFrame, label: str, pred: str) -> DataFrame:
    """n, MSE, MAE and R² (NULL when every label is equal)."""
    y, p = F.col(label).cast("double"), F.col(pred).cast("double")
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((y - p) * (y - p)).alias("mse"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.sum((y - p) * (y - p)).alias("_sse"),
        (F.var_pop(y) * F.count(y)).alias("_sst"),
    )
    return stats.select(
        F.col("n").cast("bigint").alias("n"), "mse", "mae",
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"),
    )


def residual_profile(df: DataFrame, label: str, pred: str, bins: int = 10) -> DataFrame:
    """Residuals of an OLS line of label on prediction, binned by prediction.

    One row per non-empty equal-width bin over [min, max] of the prediction
    (last bin closed; one bin when all predictions are equal): n, mean
    prediction, mean residual, and the line's slope and intercept.
    """
    y, p = F.col(label).cast("double"), F.col(pred).cast("double")
    fit = df.agg(
        F.regr_slope(y, p).alias("slope"), F.regr_intercept(y, p).alias("intercept"),
        F.min(p).alias("_lo"), F.max(p).alias("_hi"),
    )
    fit = fit.withColumns({
        "slope": F.coalesce(F.col("slope"), F.lit(0.0)),
        "intercept": F.coalesce(F.col("intercept"), F.lit(None)),
    })
    rows = _attach(df.select(y.alias("_y"), p.alias("_p")), fit)
    mean_y = df.agg(F.avg(y).alias("_ybar"))
    rows = _attach(rows, mean_y).withColumn("intercept", F.coalesce("intercept", F.col("_ybar")))
    span = F.col("_hi") - F.col("_lo")
    pos = F.when(F.col("_p").isNull(), F.lit(None)).when(span == 0, F.lit(1)).otherwise(
        F.least(F.lit(bins), (F.floor((F.col("_p") - F.col("_lo")) / span * bins) + 1).cast("int"))
    )
    resid = F.col("_y") - (F.col("intercept") + F.col("slope") * F.col("_p"))
    return (
        rows.withColumn("bin", pos.cast("int"))
        .groupBy("bin")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.avg("_p").alias("mean_predicted"),
            F.avg(resid).alias("mean_residual"),
            F.first("slope").alias("slope"),
            F.first("intercept").alias("intercept"),
        )
    )


def error_histogram(
    scored: DataFrame, label: str, pred: str, by: str, lo: float, hi: float, bins: int
) -> DataFrame:
    """Missed (label 1, predicted 0) and false (label 0, predicted 1) calls per equal-width bin of ``by``.

    Only rows with ``by`` in [lo, hi] count; the last bin is closed. All
    ``2 * bins`` (kind, bin) rows are returned, with n = 0 where empty.
    """
    y, p, x = F.col(label), F.col(pred), F.col(by).cast("double")
    width = (hi - lo) / bins
    kinds = F.when((y == 1) & (p == 0), F.lit("missed")).when((y == 0) & (p == 1), F.lit("false"))
    counted = (
        scored.where(x.between(lo, hi))
        .select(kinds.alias("kind"), F.least(F.lit(bins), (F.floor((x - lo) / width) + 1).cast("int")).alias("bin"))
        .where(F.col("kind").isNotNull())
        .groupBy("kind", "bin").agg(F.count(F.lit(1)).alias("n"))
    )
    spark = scored.sparkSession
    grid = spark.createDataFrame(
        [(k, b, lo + (b - 1) * width, lo + b * width) for k in ("missed", "false") for b in range(1, bins + 1)],
        "kind string, bin int, bin_lo double, bin_hi double",
    )
    return grid.join(counted, ["kind", "bin"], "left").select(
        "kind", "bin", "bin_lo", "bin_hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def unit_bin(c, bins: int):
    """Bin k of ``bins`` equal bins over [0, 1]: [(k-1)/bins, k/bins), with 1 in the last bin."""
    x = F.col(c)
    return F.when(x.isNotNull(), F.least(F.lit(bins), (F.floor(x * bins) + 1).cast("int")))


def probability_surface(scored: DataFrame, x: str, y: str, prob: str, bins: int = 10) -> DataFrame:
    """Mean probability per non-empty cell of a bins x bins grid over [0, 1]^2."""
    return scored.groupBy(unit_bin(x, bins).alias("x_bin"), unit_bin(y, bins).alias("y_bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(prob).alias("mean_prob")
    )


def missed_by_group(scored: DataFrame, keys: list[str], label: str, pred: str) -> DataFrame:
    """Among rows with label 1: per group, titles, fitted, missed and missed share."""
    return (
        scored.where(F.col(label) == 1)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("titles"), F.count_if(F.col(pred) == 1).alias("fitted"))
        .withColumn("missed", F.col("titles") - F.col("fitted"))
        .withColumn("missed_share", F.col("missed") / F.col("titles"))
    )


def false_fits_by_group(scored: DataFrame, keys: list[str], label: str, pred: str) -> DataFrame:
    """Among rows predicted 1: per group, predicted, titles, false fits and their share."""
    return (
        scored.where(F.col(pred) == 1)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("predicted"), F.count_if(F.col(label) == 1).alias("titles"))
        .withColumn("false_fit", F.col("predicted") - F.col("titles"))
        .withColumn("false_share", F.col("false_fit") / F.col("predicted"))
    )
