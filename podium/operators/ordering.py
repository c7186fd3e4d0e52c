"""Operators that need a global order: running totals, row indexes and folds.

A window with no partition key would pull every row into one task. Instead,
rows are cut into ``buckets`` ranges of the first order column (boundaries from
an approximate quantile aggregate, a list whose length is the bucket count),
each bucket is totalled, the small table of bucket offsets is broadcast, and
the window runs within each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.sources.zones import stored

DEFAULT_BUCKETS = 64


def quantile_edges(df: DataFrame, col: str, buckets: int, accuracy: int = 10000) -> list[float]:
    """Distinct approximate quantile boundaries cutting ``col`` into about ``buckets`` ranges.

    One aggregate; the list returned has at most ``buckets - 1`` values.
    """
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(col).cast("double"), probs, accuracy).alias("q")).first()
    return sorted(set(v for v in (row["q"] or []) if v is not None))


def bucketize(df: DataFrame, col: str, edges: list[float], out: str, descending: bool = False) -> DataFrame:
    """Add the range index of ``col`` among sorted ``edges`` (a binary search per row).

    Equal values share a range; with ``descending`` range 0 holds the largest values.
    """
    from pyspark.ml.feature import Bucketizer

    if not edges:
        return df.withColumn(out, F.lit(0))
    splits = [float("-inf"), *edges, float("inf")]
    tmp = f"_{out}_x"
    staged = df.withColumn(tmp, F.col(col).cast("double"))
    ranged = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep").transform(staged)
    index = F.col(out).cast("int")
    if descending:
        index = F.lit(len(splits) - 2) - index
    return ranged.withColumn(out, index).drop(tmp)


def running_totals(
    df: DataFrame,
    order_col: str,
    value_cols: list[str],
    descending: bool = True,
    buckets: int = DEFAULT_BUCKETS,
    prefix: str = "cum_",
) -> DataFrame:
    """Add, per row, the sum of each value column over all rows at or before it in order.

    Rows with an equal ``order_col`` are included together (a range frame).
    ``order_col`` must be numeric and non-NULL.
    """
    tagged = bucketize(df, order_col, quantile_edges(df, order_col, buckets), "_bucket", descending)
    totals = tagged.groupBy("_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in value_cols]
    )
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    within = Window.partitionBy("_bucket").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    return (
        tagged.join(F.broadcast(offsets), "_bucket")
        .withColumns({f"{prefix}{v}": F.col(f"_o_{v}") + F.sum(v).over(within) for v in value_cols})
        .drop("_bucket", *[f"_o_{v}" for v in value_cols])
    )


def global_row_index(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Add ``row_index`` (0-based position in ascending order of ``order_cols``) and ``n_rows``.

    Rows are cut into ranges of all order columns, so a value that many rows
    share in the first is split too. They are stored once, as range bounds come
    from a sample and must not change between reads. The order must be total
    (the columns a unique key) for the index to be deterministic.
    """
    ranged = stored(df.repartitionByRange(*order_cols).withColumn("_part", F.spark_partition_id()), "row-index")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One row for each range, so the table fits any executor.
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_o"),
        F.sum("_c").over(everything).alias("n_rows"),
    )
    within = Window.partitionBy("_part").orderBy(*order_cols)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn("row_index", (F.col("_o") + F.row_number().over(within) - 1).cast("bigint"))
        .drop("_part", "_o")
    )


def exact_quantiles(values: DataFrame, keys: list[str], probs: list[float], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group, ``n`` and the quantiles ``q0``, ``q1``... of its non-NULL ``value``, interpolated linearly.

    Equal values are counted together and cut into ranges. The totals of the
    ranges, a small table, tell in which of them each quantile lies, so no
    task holds a whole group.
    """
    counted = values.where(F.col("value").isNotNull()).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_c"))
    ranged = bucketize(counted, "value", quantile_edges(values, "value", buckets), "_bucket")
    totals = ranged.groupBy(*keys, "_bucket").agg(F.sum("_c").alias("_t"))
    group = Window.partitionBy(*keys)
    placed = totals.select(
        *keys, "_bucket", F.sum("_t").over(group).alias("n"),
        F.coalesce(F.sum("_t").over(group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_o"),
    )
    upto = F.col("_o") + F.sum("_c").over(Window.partitionBy(*keys, "_bucket").orderBy("value"))
    rows = ranged.join(placed, [*keys, "_bucket"]).withColumn("_upto", upto)

    def at(place: Column) -> Column:
        """The value at a place, counted from 0, of a group's sorted values."""
        return F.min(F.when(F.col("_upto") > place, F.col("value")))

    ends = [(F.lit(p) * (F.col("n") - 1)) for p in probs]
    found = rows.groupBy(*keys, "n").agg(*[x for i, e in enumerate(ends) for x in (at(F.floor(e)).alias(f"_lo{i}"), at(F.ceil(e)).alias(f"_hi{i}"))])
    between = lambda i, e: F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * (e - F.floor(e))
    return found.select(*keys, "n", *[between(i, e).alias(f"q{i}") for i, e in enumerate(ends)])


def contiguous_folds(df: DataFrame, order_cols: list[str], k: int = 5, name: str = "fold") -> DataFrame:
    """Assign k contiguous, unshuffled folds in the given order.

    The first n mod k folds hold one row more than the others, as in an
    unshuffled k-fold split.
    """
    idx = global_row_index(df, order_cols)
    n, i = F.col("n_rows"), F.col("row_index")
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    fold = F.when(i < big, F.floor(i / (q + 1))).otherwise(r + F.floor((i - big) / q))
    return idx.withColumn(name, fold.cast("int")).drop("row_index", "n_rows")


def sequence_lags(
    df: DataFrame,
    key: str,
    period: Column,
    order: list[str],
    columns: list[str],
    n: int,
    name: str = "{col}RM{k}",
    default=None,
) -> DataFrame:
    """Add the values of each row's 1st..n-th earlier row with the same ``key``.

    Same result as ``lag`` over a window partitioned by ``key``, but no task
    holds more than one key's rows of one ``period``: a non-NULL value that
    never falls along ``order``, such as the year. Lags are taken within
    (key, period); the last ``n`` rows of each period form a small table, from
    which the first rows of later periods take what they lack. ``default``
    fills rows with no such earlier row; a NULL in an earlier row stays NULL.
    The order must be total within a key. ``df`` is read twice, so a costly
    one should be stored first.
    """
    rows = df.withColumn("_period", period)
    last = F.slice(F.sort_array(F.collect_list(F.struct(*order, F.struct(*columns).alias("_v"))), asc=False), 1, n)
    ends = rows.groupBy(key, "_period").agg(last.alias("_last"))
    earlier = Window.partitionBy(key).orderBy(F.desc("_period")).rowsBetween(1, n)
    # One row for each key and period, with the rows before that period. It comes first in its window, which spares a join.
    carried = ends.select(key, "_period", F.flatten(F.collect_list("_last").over(earlier)).alias("_before"), F.lit(0).alias("_own"))
    within = Window.partitionBy(key, "_period").orderBy("_own", *order)
    near = {f"_near{k}": F.lag(F.struct(*columns), k).over(within) for k in range(1, n + 1)}
    together = rows.withColumn("_own", F.lit(1)).unionByName(carried, allowMissingColumns=True)
    placed = together.withColumns({"_rn": F.row_number().over(within) - 1, "_earlier": F.first("_before").over(within), **near}).where("_own = 1")
    new = {}
    for k in range(1, n + 1):
        far = F.get("_earlier", F.lit(k) - F.col("_rn"))
        for c in columns:
            new[name.format(col=c, k=k)] = (
                F.when(F.col("_rn") > k, F.col(f"_near{k}")[c]).when(far.isNotNull(), far["_v"][c]).otherwise(F.lit(default))
            )
    return placed.withColumns(new).select(*df.columns, *new.keys())
