"""Profiling operators. Each is one grouped aggregate whose small result is
reshaped into one row per column (or column pair); no row data reaches the
Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.ordering import exact_quantiles


def _rows(structs) -> DataFrame:
    return F.inline(F.array(*structs))


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per column: its name and the number of NULL values."""
    cols = cols or df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.select(
        _rows([F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("n_null")) for c in cols])
    )


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column over its non-NULL values: n, mean, sample stddev, min, max."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"),
        ]
    stats = df.agg(*aggs)
    return stats.select(_rows([
        F.struct(
            F.lit(c).alias("column"), F.col(f"n{i}").alias("n"), F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("stddev"), F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]))


def _moments(batch) -> np.ndarray:
    """For all columns a and b of an Arrow batch, over the rows where both are non-NULL:
    their number, the mean of a, its summed squared deviations, and the summed products of both deviations."""
    size = batch.num_columns
    known = np.stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
    x = np.stack([c.fill_null(0.0).to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
    found = np.zeros((4, size, size))
    for b in range(size):
        both = known[known[:, b]]
        if not len(both):
            continue
        rows, n = x[known[:, b]], both.sum(0)
        # Taken from a value of its own, a constant deviates by exactly 0.
        start = rows[both.argmax(0), np.arange(size)]
        off = np.where(both, rows - start, 0.0)
        mean = off.sum(0) / np.maximum(n, 1)
        off = np.where(both, off - mean, 0.0)
        found[:, :, b] = n, start + mean, (off**2).sum(0), (off * (rows[:, b] - start[b])[:, None]).sum(0)
    return found


def _merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The moments of the rows of both."""
    n = one[0] + other[0]
    share = other[0] / np.maximum(n, 1)
    apart = np.where((one[0] > 0) & (other[0] > 0), other[1] - one[1], 0.0)
    mean = np.where(one[0] > 0, one[1] + apart * share, other[1])
    return np.stack([n, mean, one[2] + other[2] + apart**2 * one[0] * share, one[3] + other[3] + apart * apart.T * one[0] * share])


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every pair (a before b) over rows where both are non-NULL.

    Each task sums the moments of all pairs over its rows and passes on one row,
    and these are merged by a numerically stable rule. ``r`` is NULL when fewer
    than two rows pair up or either column is constant over them.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    size = len(cols)

    def summed(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total = reduce(_merged, map(_moments, batches), np.zeros((4, size, size)))
        yield pa.record_batch([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["moments"])

    def merged(batches: Iterator) -> Iterator:
        import pyarrow as pa

        parts = (np.array(m).reshape(4, size, size) for batch in batches for m in batch.column(0).to_pylist())
        n, _, squares, products = reduce(_merged, parts, np.zeros((4, size, size)))
        at = np.triu_indices(size, 1)
        columns = [np.arange(len(pairs), dtype=np.int32), n[at].astype(np.int64), products[at], squares[at], squares.T[at]]
        yield pa.record_batch([pa.array(c) for c in columns], names=["pair", "n", "c", "va", "vb"])

    rows = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    stats = rows.mapInArrow(summed, "moments array<double>").repartition(1).mapInArrow(merged, "pair int, n bigint, c double, va double, vb double")
    names_a = F.array(*[F.lit(a) for a, _ in pairs])
    names_b = F.array(*[F.lit(b) for _, b in pairs])
    r = F.when((F.col("n") >= 2) & (F.col("va") > 0) & (F.col("vb") > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("c") / F.sqrt(F.col("va") * F.col("vb")))))
    found = stats.select("pair", F.col("n").cast("bigint").alias("n"), r.alias("r"))
    every = df.sparkSession.range(len(pairs)).select(F.col("id").cast("int").alias("pair"))
    return (
        every.join(found, "pair", "left")
        .select(
            F.element_at(names_a, F.col("pair") + 1).alias("a"),
            F.element_at(names_b, F.col("pair") + 1).alias("b"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            "r",
        )
    )


def long_values(df: DataFrame, cols: list[str], ids: list[str] | None = None) -> DataFrame:
    """Stack columns into (ids..., feature, value) rows."""
    return df.select(
        *(ids or []),
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])),
    )


def histogram(values: DataFrame, bins: int = 10, keys: list[str] | None = None) -> DataFrame:
    """Equal-width histogram of ``value`` per group of ``keys`` (default ``feature``).

    Bins span [min, max] of the group's non-NULL values, the last bin closed;
    a constant group spans [min - 0.5, max + 0.5]. Every bin is returned, with
    n = 0 where empty. Bounds are a grouped aggregate with one row per group.
    """
    keys = keys or ["feature"]
    present = values.where(F.col("value").isNotNull())
    bounds = present.groupBy(*keys).agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    bounds = bounds.select(
        *keys,
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    )
    pos = F.floor((F.col("value") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * bins) + 1
    counted = (
        present.join(bounds, keys)
        .withColumn("bin", F.least(F.lit(bins), pos.cast("int")))
        .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    )
    width = (F.col("_hi") - F.col("_lo")) / bins
    grid = bounds.select(*keys, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        grid.join(counted, [*keys, "bin"], "left")
        .select(
            *keys, "bin",
            (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
            F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * width).alias("bin_hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def box_stats(values: DataFrame, keys: list[str]) -> DataFrame:
    """Quartiles (linear interpolation), 1.5 IQR whiskers and outlier counts of ``value`` per group.

    ``values`` is read several times.
    """
    present = values.where(F.col("value").isNotNull())
    quart = exact_quantiles(present, keys, [0.25, 0.5, 0.75]).select(
        *keys, "n", F.col("q0").alias("_q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    ).withColumnRenamed("_q1", "q1")
    fences = quart.select(
        *keys,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_low"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_high"),
    )
    v = F.col("value")
    whiskers = present.join(fences, keys).groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_low"), v)).alias("whisker_lo"),
        F.max(F.when(v <= F.col("_high"), v)).alias("whisker_hi"),
        F.count_if((v < F.col("_low")) | (v > F.col("_high"))).cast("bigint").alias("n_outliers"),
    )
    return quart.join(whiskers, keys).select(
        *keys, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"
    )
