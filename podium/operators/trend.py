"""A smooth trend through scattered residuals, by robust local regression (LOWESS)."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.ordering import exact_quantiles
from podium.sources.zones import stored

# The part of all rows that each local line is fitted to.
NEIGHBOURS = Fraction(2, 3)
REFITS = 3
# Every task holds the distinct predictions with their totals, 32 bytes for each.
MAX_POINTS = 2_000_000


def _local_lines(points: DataFrame, neighbours: int) -> DataFrame:
    """``points`` with ``trend``: at each ``p`` the value of a line fitted to the points around it.

    A point stands for ``n`` rows with the weights' total ``w`` and the weighted
    residuals' total ``s``. The neighbourhood of a point reaches as far as its
    ``neighbours`` nearest rows. If no row in it has weight, the trend is NULL.
    """
    import numpy as np

    known = points.select("p", "n", "w", "s").orderBy("p").toPandas()
    shared = points.sparkSession.sparkContext.broadcast(tuple(known[c].to_numpy(float) for c in ("p", "n", "w", "s")))

    def fit(batches: Iterator) -> Iterator:
        import pyarrow as pa

        p, n, w, s = shared.value
        rows = np.concatenate([[0], np.cumsum(n)])
        # The shortest ranges of points with enough rows; from one to the next, their middles move up.
        last = np.searchsorted(rows, rows[:-1] + neighbours) - 1
        first = np.flatnonzero(last < len(p))
        last = last[first]
        middle = (p[first] + p[last]) / 2

        def at(x: float) -> float | None:
            i = np.searchsorted(middle, x)
            # The range that reaches x from below, or from above, whichever needs the shorter way.
            near = [max(x - p[first[j]], p[last[j]] - x) for j in (i - 1, i) if 0 <= j < len(first)]
            reach = min(near)
            low, high = np.searchsorted(p, x - reach), np.searchsorted(p, x + reach, "right")
            away = p[low:high] - x
            near = (1 - np.minimum(np.abs(away) / reach, 1) ** 3) ** 3 if reach > 0 else (away == 0).astype(float)
            weight, total = near * w[low:high], near * s[low:high]
            if not weight.any():
                return None
            mean, height = (weight @ away) / weight.sum(), total.sum() / weight.sum()
            if np.count_nonzero(weight) == 1:
                return float(height)
            away = away - mean
            return float(height - mean * (total @ away) / (weight @ away**2))

        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([at(x) for x in batch.column(0).to_pylist()], pa.float64())], names=["p", "trend"])

    return points.select("p").mapInArrow(fit, "p double, trend double")


def residual_trend(df: DataFrame, label: str, pred: str) -> DataFrame:
    """The trend of the residuals of a straight-line fit of ``label`` on ``pred``.

    One row for each distinct prediction: ``predicted``, ``n_rows``,
    ``mean_residual`` and ``trend``, the value there of a line fitted to the
    nearest two thirds of all rows, nearer ones weighing more. Three refits
    give less weight to rows far from the trend. Rows without a label or a
    prediction take no part.

    Equal predictions are summed first, so tasks share a table of distinct
    predictions and not of rows; with more than MAX_POINTS of them, round the
    predictions before.
    """
    rows = stored(df.select(F.col(pred).cast("double").alias("p"), F.col(label).cast("double").alias("y")).dropna(), "trend-rows")
    line = rows.agg(F.count("*").alias("n"), F.countDistinct("p").alias("points"), F.avg("y").alias("y"), F.regr_slope("y", "p").alias("slope"), F.avg("p").alias("p")).first()
    if line["points"] > MAX_POINTS:
        raise ValueError(f"{line['points']} distinct predictions; round them to at most {MAX_POINTS}")
    fitted = F.lit(line["y"]) + F.lit(line["slope"] or 0.0) * (F.col("p") - F.lit(line["p"]))
    rows = rows.select("p", (F.col("y") - fitted).alias("e"))
    neighbours = max(1, int(NEIGHBOURS * line["n"]))
    plain = stored(rows.groupBy("p").agg(F.count("*").alias("n"), F.avg("e").alias("mean"), F.sum("e").alias("s")), "trend-points")
    trend = stored(_local_lines(plain.withColumn("w", F.col("n")), neighbours), "trend")
    for _ in range(REFITS):
        apart = rows.join(trend, "p").select("p", "e", F.abs(F.col("e") - F.col("trend")).alias("value"))
        middle = exact_quantiles(apart, [], [0.5]).first()
        if not middle or not middle["q0"]:
            break
        part = F.col("value") / (6 * middle["q0"])
        weight = F.when(part < 1, (1 - part * part) * (1 - part * part)).otherwise(0.0)
        points = apart.groupBy("p").agg(F.count("*").alias("n"), F.sum(weight).alias("w"), F.sum(weight * F.col("e")).alias("s"))
        refitted = _local_lines(stored(points, "trend-points"), neighbours).withColumnRenamed("trend", "new")
        # Where all rows around are too far from the trend to weigh anything, it stays as it was.
        trend = stored(trend.join(refitted, "p").select("p", F.coalesce("new", "trend").alias("trend")), "trend")
    return plain.join(trend, "p").select(F.col("p").alias("predicted"), F.col("n").alias("n_rows"), F.col("mean").alias("mean_residual"), "trend")
