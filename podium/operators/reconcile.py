"""Reconciliation of a published table against values recomputed from source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_published(
    published: DataFrame,
    expected: DataFrame,
    keys: list[str],
    checks: list[tuple[str, str, str]],
) -> DataFrame:
    """One row per key that disagrees between ``published`` and ``expected``.

    ``checks`` lists (issue, published column, expected column) in priority
    order. The issue is ``missing`` (expected only), ``extra`` (published only)
    or the first check whose values differ (NULL on one side only counts as a
    difference). Matching keys are not returned.
    """
    p = published.withColumn("_p", F.lit(True))
    e = expected.withColumn("_e", F.lit(True))
    both = p.join(e, keys, "full_outer")
    issue = (
        F.when(F.col("_p").isNull(), F.lit("missing"))
        .when(F.col("_e").isNull(), F.lit("extra"))
    )
    for name, pub, exp in checks:
        issue = issue.when(~F.col(pub).eqNullSafe(F.col(exp)), F.lit(name))
    return both.withColumn("issue", issue).where(F.col("issue").isNotNull())


def running_season_totals(
    rows: DataFrame, entity: str, season_keys: list[str], order_col: str, sums: dict[str, object]
) -> DataFrame:
    """Season-to-date totals per entity: sums over the entity's rows up to and including this one.

    ``rows`` should already hold one row per entity and race (pre-aggregated),
    so each window partition is one entity's season.
    """
    from pyspark.sql import Window

    w = (
        Window.partitionBy(*season_keys, entity)
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns({name: F.sum(expr).over(w) for name, expr in sums.items()})
