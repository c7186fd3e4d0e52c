"""Window-style operators.

Lags use Spark windows partitioned by an entity key (a team or a driver),
whose rows per key are bounded by the number of seasons or races. Per-group
bounds (min, max) are computed as grouped aggregates and joined back instead of
a window partitioned by the group: a season can hold a large share of all
rows, and an aggregate combines map-side while a window would pull a whole
season into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def previous_rows(
    df: DataFrame,
    columns: dict[str, str],
    partition_by: list[str],
    order_by: list,
    n: int = 1,
    name: str = "{col}RM{k}",
    default=None,
) -> DataFrame:
    """Add the values of the 1st..n-th earlier row of each key as new columns.

    ``columns`` maps a column to an alias used in ``name`` (``{col}``,
    ``{alias}`` and ``{k}`` are filled in). ``default`` fills rows with no such
    earlier row; a NULL in an existing earlier row stays NULL.
    """
    w = Window.partitionBy(*partition_by).orderBy(*_order(order_by))
    new = {}
    for col, alias in columns.items():
        for k in range(1, n + 1):
            new[name.format(col=col, alias=alias, k=k)] = F.lag(col, k, default).over(w)
    return df.withColumns(new)


def previous_flags(
    df: DataFrame,
    col: str,
    partition_by: list[str],
    order_by: list,
    equals,
    n: int = 1,
    name: str = "{col}RM{k}",
) -> DataFrame:
    """1 where the k-th earlier row's ``col`` equals ``equals``, else 0 (also with no such row)."""
    w = Window.partitionBy(*partition_by).orderBy(*_order(order_by))
    new = {}
    for k in range(1, n + 1):
        prev = F.lag(col, k).over(w)
        new[name.format(col=col, k=k)] = F.when(prev == equals, F.lit(1)).otherwise(F.lit(0))
    return df.withColumns(new)


def group_bounds(df: DataFrame, cols: list[str], keys: list[str]) -> DataFrame:
    """Per-group min and max of each column, NULLs skipped (one row per group)."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    return df.groupBy(*keys).agg(*aggs)


def minmax_by_group(
    df: DataFrame,
    cols: list[str],
    keys: list[str],
    constant: str = "zero",
    fill=None,
) -> DataFrame:
    """Scale each column to [0, 1] within its group: (x - min) / (max - min).

    ``constant`` decides a group whose max equals its min: ``"zero"`` gives
    every row of the group 0, NULL rows included; ``"null"`` gives NULL.
    Elsewhere a NULL stays NULL, unless ``fill`` is given, which then replaces
    every remaining NULL of the scaled columns.
    """
    bounds = group_bounds(df, cols, keys)
    joined = df.join(bounds, keys, "left")
    new = {}
    for c in cols:
        lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        scaled = F.try_divide((F.col(c) - lo).cast("double"), (hi - lo).cast("double"))
        if constant == "zero":
            scaled = F.when(hi == lo, F.lit(0.0)).otherwise(scaled)
        elif constant != "null":
            raise ValueError("constant must be 'zero' or 'null'")
        if fill is not None:
            scaled = F.coalesce(scaled, F.lit(float(fill)))
        new[c] = scaled
    return joined.withColumns(new).select(*df.columns)
