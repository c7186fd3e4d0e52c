"""Cleaning operators: constant fills, group-mean imputation, recoding, projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_constants(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULL in each named column with its constant, keeping the column type."""
    types = dict(df.dtypes)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in values.items()}
    )


def impute_group_mean(df: DataFrame, col: str, keys: list[str], as_type: str = "double") -> DataFrame:
    """Replace NULL in ``col`` with the mean of its group's non-NULL values.

    A group with no value stays NULL. For groups that fit a task, such as the
    entries of a race: the mean is a window over the group, so ``df`` is read once.
    """
    mean = F.avg(col).over(Window.partitionBy(*keys))
    return df.withColumn(col, F.coalesce(F.col(col).cast(as_type), mean))


def recode(df: DataFrame, cols: list[str], old, new) -> DataFrame:
    """Replace the value ``old`` with ``new`` in each column."""
    return df.withColumns(
        {c: F.when(F.col(c) == old, F.lit(new)).otherwise(F.col(c)) for c in cols}
    )


def first_by_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the smallest ``order_col`` (an aggregate, not a window)."""
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order_col)).alias("_r"))
    return best.select(*keys, *[F.col("_r." + c).alias(c) for c in others])
