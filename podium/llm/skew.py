"""Joins of rows to groups of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group is large if it holds more than one in this many rows, so there are fewer large groups than this.
SHARES = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """The inner join of ``rows`` and ``groups`` on ``key``, whatever share of the rows one group holds.

    ``groups`` has one row for each key, with its number of rows in ``size``;
    ``total`` is the number of all rows. The large groups are broadcast, and
    only rows of other groups are shuffled. Both inputs are read twice.
    """
    large = F.col(size) * SHARES > total
    most = F.broadcast(groups.where(large))
    spread = rows.join(most, key)
    others = rows.join(most.select(key), key, "left_anti").join(groups.where(~large), key)
    return spread.unionByName(others)
