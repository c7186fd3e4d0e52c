"""Data-quality jobs: the typed results table with its quarantine, foreign-key
orphans, consistency rules, and reconciliation of the published standings and
team results against the current results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.scalars import nan_to_null
from podium.operators.cleaning import first_by_key
from podium.operators.reconcile import compare_published, running_season_totals
from podium.sources.feed import RaceFeed
from podium.sources.results import (
    TYPED_RESULTS_SQL,
    latest_versions,
    quarantine,
    type_results,
    typed_results,
)
from podium.sources.zones import stored, table_path, write_table

FIRST_TEAM_TABLE_YEAR = 1958
FINISHED_STATUS = 1


def merge_results(current: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Merge newly arrived raw results into a typed table: the latest version of each result wins."""
    return latest_versions(current.unionByName(type_results(new_raw)))


def run_results_typed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the typed results table and the quarantine of unparseable rows; return the table.

    Both tables are rebuilt from the whole feed and replaced, so a rerun or a
    restart after a failure leaves the same rows.
    """
    raw = RaceFeed(spark, root).results()
    write_table(quarantine(raw), table_path(spark, "quarantine", "results_unparseable", out))
    return write_table(typed_results(raw), table_path(spark, "processed", "results_typed", out))


# Foreign keys ----------------------------------------------------------------

def key_orphans(name: str, child: DataFrame, keys: list[str], parent: DataFrame, parent_keys: list[str]) -> DataFrame:
    """Rows of ``child`` and how many have a NULL key or one missing from ``parent``.

    The child is first counted per key value, so a key held by many rows
    crosses the shuffle as one row.
    """
    per_key = child.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    known = parent.select(*[F.col(pk).alias(k) for pk, k in zip(parent_keys, keys)]).distinct().withColumn("_known", F.lit(True))
    flagged = per_key.join(known, keys, "left")
    return flagged.agg(
        F.lit(name).alias("reference"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_orphans"),
    )


def orphan_keys_report(feed: RaceFeed) -> DataFrame:
    """Rows and unknown keys of every reference between the raw tables.

    Tables with several references are deduplicated once, and their keys stored.
    """
    current = stored(typed_results(feed.results(), ["raceId", "driverId", "constructorId", "statusId"]), "result-keys")
    races, drivers, teams, status = feed.races(), feed.drivers(), feed.constructors(), feed.finish_status()
    pits = stored(feed.distinct("pit_stops").select("raceId", "driverId"), "stop-keys")
    dst = stored(feed.distinct("driver_standings").select("raceId", "driverId"), "driver-keys")
    cst = stored(feed.distinct("constructor_standings").select("raceId", "constructorId"), "team-keys")
    cres = stored(feed.distinct("constructor_results").select("raceId", "constructorId"), "team-result-keys")
    refs = [
        ("results.raceId", current, ["raceId"], races, ["raceId"]),
        ("results.driverId", current, ["driverId"], drivers, ["driverId"]),
        ("results.constructorId", current, ["constructorId"], teams, ["constructorId"]),
        ("results.statusId", current, ["statusId"], status, ["statusId"]),
        ("pit_stops.raceId", pits, ["raceId"], races, ["raceId"]),
        ("pit_stops.driverId", pits, ["driverId"], drivers, ["driverId"]),
        ("pit_stops.result", pits, ["raceId", "driverId"], current, ["raceId", "driverId"]),
        ("driver_standings.raceId", dst, ["raceId"], races, ["raceId"]),
        ("driver_standings.driverId", dst, ["driverId"], drivers, ["driverId"]),
        ("constructor_standings.raceId", cst, ["raceId"], races, ["raceId"]),
        ("constructor_standings.constructorId", cst, ["constructorId"], teams, ["constructorId"]),
        ("constructor_results.raceId", cres, ["raceId"], races, ["raceId"]),
        ("constructor_results.constructorId", cres, ["constructorId"], teams, ["constructorId"]),
    ]
    parts = [key_orphans(*r) for r in refs]
    return reduce(DataFrame.unionByName, parts)


# Consistency rules -----------------------------------------------------------

def results_rule_violations(current: DataFrame) -> DataFrame:
    """One row per (resultId, rule) broken by a current result."""
    c = F.col
    row_rules = {
        "position_order": c("position").isNotNull() & (c("position") != c("positionOrder")),
        "unclassified_points": c("position").isNull() & (c("points") > 0),
        "finish_without_time": (c("statusId") == FINISHED_STATUS) & c("milliseconds").isNull(),
        "negative_value": (c("grid") < 0) | (c("laps") < 0) | (c("points") < 0),
        "fastest_lap_beyond_laps": c("fastestLap") > c("laps"),
    }
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in row_rules.items()]))
    per_row = current.select("resultId", "raceId", F.explode(broken).alias("rule"))

    def repeated(col: str, rule: str) -> DataFrame:
        taken = (
            current.where(F.col(col).isNotNull())
            .groupBy("raceId", col).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).drop("_n")
        )
        return current.join(taken, ["raceId", col]).select("resultId", "raceId", F.lit(rule).alias("rule"))

    return (
        per_row.unionByName(repeated("position", "duplicate_position"))
        .unionByName(repeated("positionOrder", "duplicate_order"))
        .select("resultId", "rule", "raceId")
    )


def run_results_rule_violations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the violating results to a quarantine table, with the rule broken, and return it."""
    needed = ["raceId", "position", "positionOrder", "points", "statusId", "milliseconds", "grid", "laps", "fastestLap"]
    found = results_rule_violations(typed_results(RaceFeed(spark, root).results(), needed))
    return write_table(found, table_path(spark, "quarantine", "results_rule_violations", out))


# Reconciliation ----------------------------------------------------------------

def _race_of(current: DataFrame, races: DataFrame) -> DataFrame:
    return current.join(races.select("raceId", "seriesId", "year", "round"), "raceId")


def driver_standings_check(current: DataFrame, races: DataFrame, standings: DataFrame) -> DataFrame:
    """Published driver standings that disagree with season-to-date totals of current results."""
    rows = _race_of(current, races).select(
        "raceId", "driverId", "seriesId", "year", "round",
        F.coalesce(F.col("points"), F.lit(0.0)).alias("_pts"),
        F.when(F.col("position") == 1, F.lit(1)).otherwise(F.lit(0)).alias("_win"),
    )
    expected = running_season_totals(
        rows, "driverId", ["seriesId", "year"], "round",
        {"expected_points": F.col("_pts"), "expected_wins": F.col("_win").cast("bigint")},
    ).select("raceId", "driverId", "expected_points", "expected_wins")
    published = first_by_key(
        standings, ["raceId", "driverId"], "driverStandingsId"
    ).select("raceId", "driverId", F.col("points").alias("published_points"), F.col("wins").alias("published_wins"))
    found = compare_published(
        published, expected, ["raceId", "driverId"],
        [("points", "published_points", "expected_points"), ("wins", "published_wins", "expected_wins")],
    )
    return found.select("raceId", "driverId", "issue", "published_points", "expected_points",
                        "published_wins", "expected_wins")


def constructor_standings_check(
    current: DataFrame, races: DataFrame, standings: DataFrame, first_year: int = FIRST_TEAM_TABLE_YEAR
) -> DataFrame:
    """Published team standings that disagree with season-to-date totals of current results."""
    per_race = (
        _race_of(current, races).where(F.col("year") >= first_year)
        .groupBy("raceId", "constructorId", "seriesId", "year", "round")
        .agg(
            F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("_pts"),
            F.count_if(F.col("position") == 1).alias("_wins"),
        )
    )
    expected = running_season_totals(
        per_race, "constructorId", ["seriesId", "year"], "round",
        {"expected_points": F.col("_pts"), "expected_wins": F.col("_wins").cast("bigint")},
    ).select("raceId", "constructorId", "expected_points", "expected_wins")
    published = first_by_key(
        standings, ["raceId", "constructorId"], "constructorStandingsId"
    ).select("raceId", "constructorId", F.col("points").alias("published_points"),
             F.col("wins").alias("published_wins"))
    found = compare_published(
        published, expected, ["raceId", "constructorId"],
        [("points", "published_points", "expected_points"), ("wins", "published_wins", "expected_wins")],
    )
    return found.select("raceId", "constructorId", "issue", "published_points", "expected_points",
                        "published_wins", "expected_wins")


def constructor_results_check(current: DataFrame, team_results: DataFrame) -> DataFrame:
    """Published team points per race that disagree with the sum of the team's current results."""
    expected = current.groupBy("raceId", "constructorId").agg(
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("expected_points")
    )
    published = first_by_key(
        team_results.withColumn("points", nan_to_null("points")),
        ["raceId", "constructorId"], "constructorResultsId",
    ).select("raceId", "constructorId", F.col("points").alias("published_points"))
    found = compare_published(
        published, expected, ["raceId", "constructorId"], [("points", "published_points", "expected_points")]
    )
    return found.select("raceId", "constructorId", "issue", "published_points", "expected_points")


def run_orphan_keys_report(spark: SparkSession, root: str) -> DataFrame:
    return orphan_keys_report(RaceFeed(spark, root))


def run_driver_standings_check(spark: SparkSession, root: str) -> DataFrame:
    feed = RaceFeed(spark, root)
    current = typed_results(feed.results(), ["raceId", "driverId", "points", "position"])
    return driver_standings_check(current, feed.races(), feed.table("driver_standings"))


def run_constructor_standings_check(spark: SparkSession, root: str) -> DataFrame:
    feed = RaceFeed(spark, root)
    return constructor_standings_check(
        typed_results(feed.results(), ["raceId", "constructorId", "points", "position"]),
        feed.races(), feed.table("constructor_standings"),
    )


def run_constructor_results_check(spark: SparkSession, root: str) -> DataFrame:
    feed = RaceFeed(spark, root)
    current = typed_results(feed.results(), ["raceId", "constructorId", "points"])
    return constructor_results_check(current, feed.constructor_results())


# Reference SQL (DuckDB) over the raw tables, used by the tests ---------------

_TYPED = f"WITH typed AS ({TYPED_RESULTS_SQL})\n"

RESULTS_TYPED_SQL = _TYPED + "SELECT * FROM typed"

_ORPHAN_REFS = [
    ("results.raceId", "typed", ["raceId"], "races", ["raceId"]),
    ("results.driverId", "typed", ["driverId"], "drivers", ["driverId"]),
    ("results.constructorId", "typed", ["constructorId"], "constructors", ["constructorId"]),
    ("results.statusId", "typed", ["statusId"], "finish_status", ["statusId"]),
    ("pit_stops.raceId", "(SELECT DISTINCT * FROM pit_stops)", ["raceId"], "races", ["raceId"]),
    ("pit_stops.driverId", "(SELECT DISTINCT * FROM pit_stops)", ["driverId"], "drivers", ["driverId"]),
    ("pit_stops.result", "(SELECT DISTINCT * FROM pit_stops)", ["raceId", "driverId"], "typed", ["raceId", "driverId"]),
    ("driver_standings.raceId", "(SELECT DISTINCT * FROM driver_standings)", ["raceId"], "races", ["raceId"]),
    ("driver_standings.driverId", "(SELECT DISTINCT * FROM driver_standings)", ["driverId"], "drivers", ["driverId"]),
    ("constructor_standings.raceId", "(SELECT DISTINCT * FROM constructor_standings)", ["raceId"], "races", ["raceId"]),
    ("constructor_standings.constructorId", "(SELECT DISTINCT * FROM constructor_standings)", ["constructorId"], "constructors", ["constructorId"]),
    ("constructor_results.raceId", "(SELECT DISTINCT * FROM constructor_results)", ["raceId"], "races", ["raceId"]),
    ("constructor_results.constructorId", "(SELECT DISTINCT * FROM constructor_results)", ["constructorId"], "constructors", ["constructorId"]),
]

ORPHAN_KEYS_REPORT_SQL = _TYPED + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS reference, count(*)::BIGINT AS n_rows, "
    f"count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE "
    + " AND ".join(f"p.{pk} = c.{k}" for k, pk in zip(keys, pkeys))
    + f"))::BIGINT AS n_orphans FROM {child} c"
    for name, child, keys, parent, pkeys in _ORPHAN_REFS
)

RESULTS_RULE_VIOLATIONS_SQL = _TYPED + """
SELECT resultId, 'position_order' AS rule, raceId FROM typed WHERE position IS NOT NULL AND position <> positionOrder
UNION ALL SELECT resultId, 'unclassified_points', raceId FROM typed WHERE position IS NULL AND points > 0
UNION ALL SELECT resultId, 'finish_without_time', raceId FROM typed WHERE statusId = 1 AND milliseconds IS NULL
UNION ALL SELECT resultId, 'negative_value', raceId FROM typed WHERE grid < 0 OR laps < 0 OR points < 0
UNION ALL SELECT resultId, 'fastest_lap_beyond_laps', raceId FROM typed WHERE fastestLap > laps
UNION ALL SELECT resultId, 'duplicate_position', raceId FROM typed t
  WHERE position IS NOT NULL AND EXISTS (SELECT 1 FROM typed u WHERE u.raceId = t.raceId AND u.position = t.position AND u.resultId <> t.resultId)
UNION ALL SELECT resultId, 'duplicate_order', raceId FROM typed t
  WHERE EXISTS (SELECT 1 FROM typed u WHERE u.raceId = t.raceId AND u.positionOrder = t.positionOrder AND u.resultId <> t.resultId)
"""

_RECONCILE = """
SELECT coalesce(p.raceId, e.raceId) AS raceId, coalesce(p.{k}, e.{k}) AS {k},
  CASE WHEN p.raceId IS NULL THEN 'missing' WHEN e.raceId IS NULL THEN 'extra'
       WHEN p.published_points IS DISTINCT FROM e.expected_points THEN 'points'
       ELSE 'wins' END AS issue,
  p.published_points, e.expected_points, p.published_wins, e.expected_wins
FROM pub p FULL OUTER JOIN exp e ON p.raceId = e.raceId AND p.{k} = e.{k}
WHERE p.raceId IS NULL OR e.raceId IS NULL OR p.published_points IS DISTINCT FROM e.expected_points
   OR p.published_wins IS DISTINCT FROM e.expected_wins
"""

DRIVER_STANDINGS_CHECK_SQL = _TYPED + """,
exp AS (
  SELECT t.raceId, t.driverId,
    sum(coalesce(t.points, 0)) OVER w AS expected_points,
    sum(CASE WHEN t.position = 1 THEN 1 ELSE 0 END) OVER w AS expected_wins
  FROM typed t JOIN races ra USING (raceId)
  WINDOW w AS (PARTITION BY ra.seriesId, ra.year, t.driverId ORDER BY ra.round
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
pub AS (
  SELECT raceId, driverId, arg_min(points, driverStandingsId) AS published_points,
    arg_min(wins, driverStandingsId) AS published_wins
  FROM (SELECT DISTINCT * FROM driver_standings) GROUP BY raceId, driverId
)
""" + _RECONCILE.format(k="driverId")

CONSTRUCTOR_STANDINGS_CHECK_SQL = _TYPED + """,
per_race AS (
  SELECT t.raceId, t.constructorId, ra.seriesId, ra.year, ra.round,
    sum(coalesce(t.points, 0)) AS pts, count(*) FILTER (WHERE t.position = 1) AS wins
  FROM typed t JOIN races ra USING (raceId) WHERE ra.year >= 1958
  GROUP BY ALL
),
exp AS (
  SELECT raceId, constructorId, sum(pts) OVER w AS expected_points, sum(wins) OVER w AS expected_wins
  FROM per_race
  WINDOW w AS (PARTITION BY seriesId, year, constructorId ORDER BY round
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
pub AS (
  SELECT raceId, constructorId, arg_min(points, constructorStandingsId) AS published_points,
    arg_min(wins, constructorStandingsId) AS published_wins
  FROM (SELECT DISTINCT * FROM constructor_standings) GROUP BY raceId, constructorId
)
""" + _RECONCILE.format(k="constructorId")

CONSTRUCTOR_RESULTS_CHECK_SQL = _TYPED + """,
exp AS (SELECT raceId, constructorId, sum(coalesce(points, 0)) AS expected_points FROM typed GROUP BY ALL),
pub AS (
  SELECT raceId, constructorId,
    arg_min(CASE WHEN isnan(points) THEN NULL ELSE points END, constructorResultsId) AS published_points
  FROM constructor_results GROUP BY raceId, constructorId
)
SELECT coalesce(p.raceId, e.raceId) AS raceId, coalesce(p.constructorId, e.constructorId) AS constructorId,
  CASE WHEN p.raceId IS NULL THEN 'missing' WHEN e.raceId IS NULL THEN 'extra' ELSE 'points' END AS issue,
  p.published_points, e.expected_points
FROM pub p FULL OUTER JOIN exp e ON p.raceId = e.raceId AND p.constructorId = e.constructorId
WHERE p.raceId IS NULL OR e.raceId IS NULL OR p.published_points IS DISTINCT FROM e.expected_points
"""
