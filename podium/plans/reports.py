"""Exploration and season reports over the current results and the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.scalars import strip_space
from podium.operators import profile
from podium.plans import drivers, teams
from podium.sources.feed import RaceFeed
from podium.sources.results import TYPED_RESULTS_SQL, typed_results

ENGINE_STATUS = 5
FINISHED = "Finished"
LAPPED_MARK = "Lap"
LATE_AFTER_DAYS = 7


def distinct_counts(current: DataFrame, races: DataFrame, first: int = 1958, last: int = 2010) -> DataFrame:
    """Distinct drivers overall and in [first, last], and distinct teams (one row)."""
    with_year = current.select("driverId", "constructorId", "raceId").join(
        races.select("raceId", "year"), "raceId", "left"
    )
    return with_year.agg(
        F.countDistinct("driverId").alias("n_drivers"),
        F.countDistinct(F.when(F.col("year").between(first, last), F.col("driverId"))).alias("n_drivers_1958_2010"),
        F.countDistinct("constructorId").alias("n_constructors"),
    )


def races_per_name(races: DataFrame) -> DataFrame:
    """Races per event name, names exactly as stored."""
    return races.groupBy("name").agg(F.count(F.lit(1)).alias("n_races"))


def retirement_reasons(current: DataFrame, status: DataFrame) -> DataFrame:
    """Results per status text, leaving out finishers and lapped classifications."""
    s = F.col("status")
    return (
        current.select("statusId").join(status.select("statusId", "status"), "statusId", "left")
        .where(s.isNull() | ((s != FINISHED) & ~s.contains(LAPPED_MARK)))
        .groupBy("status").agg(F.count(F.lit(1)).alias("n_results"))
    )


def driver_career_summary(current: DataFrame, races: DataFrame, drivers_table: DataFrame) -> DataFrame:
    """Career totals per driver: starts, wins, podiums, points, seasons and first and last year."""
    rows = current.select("driverId", "raceId", "position", "points").join(
        races.select("raceId", "year"), "raceId", "left"
    )
    totals = rows.groupBy("driverId").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("points"),
        F.countDistinct("year").alias("seasons"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    names = drivers_table.select(
        "driverId", "driverRef",
        F.concat(strip_space("forename"), F.lit(" "), strip_space("surname")).alias("name"),
    )
    return totals.join(names, "driverId", "left").select(
        "driverId", "driverRef", "name", F.col("starts").cast("bigint"), F.col("wins").cast("bigint"),
        F.col("podiums").cast("bigint"), "points", F.col("seasons").cast("bigint"), "first_year", "last_year",
    )


def pit_stops_by_season(stops: DataFrame, races: DataFrame) -> DataFrame:
    """Stops, driver-races with stops, stops per driver-race, mean and longest stop per year."""
    rows = stops.join(races.select("raceId", "year"), "raceId")
    per_pair = rows.groupBy("year", "raceId", "driverId").agg(
        F.count(F.lit(1)).alias("_stops"), F.sum("milliseconds").alias("_ms"), F.max("milliseconds").alias("_max")
    )
    return per_pair.groupBy("year").agg(
        F.sum("_stops").cast("bigint").alias("n_stops"),
        F.count(F.lit(1)).cast("bigint").alias("n_driver_races"),
        (F.sum("_stops") / F.count(F.lit(1))).alias("stops_per_driver_race"),
        (F.sum("_ms") / F.sum("_stops")).alias("avg_ms"),
        F.max("_max").alias("max_ms"),
    )


def engine_failures_by_season(current: DataFrame, races: DataFrame) -> DataFrame:
    """Entries, engine failures and their share per year (results of known races)."""
    rows = current.select("raceId", "statusId").join(races.select("raceId", "year"), "raceId")
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_results"),
        F.count_if(F.col("statusId") == ENGINE_STATUS).alias("n_engine"),
    ).withColumn("engine_rate", F.col("n_engine") / F.col("n_results"))


def late_results_report(current: DataFrame, races: DataFrame, days: float = LATE_AFTER_DAYS) -> DataFrame:
    """Per year: results, results loaded more than ``days`` after race day, longest delay in days.

    The delay counts from 00:00 UTC of the race date, so it does not depend on
    the session time zone.
    """
    rows = current.select("raceId", "loaded_at").join(races.select("raceId", "year", "date"), "raceId")
    race_start = F.unix_date(F.to_date("date", "yyyy-MM-dd")).cast("double") * 86400.0
    delay = (F.unix_micros("loaded_at").cast("double") / 1e6 - race_start) / 86400.0
    return rows.withColumn("_delay", delay).groupBy("year").agg(
        F.count(F.lit(1)).alias("n_results"),
        F.count_if(F.col("_delay") > days).alias("n_late"),
        F.max("_delay").alias("max_delay_days"),
    )


def approx_pit_stop_quantiles(stops: DataFrame, races: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per year: exact stop count and approximate median and 90th percentile of stop time.

    ``percentile_approx`` keeps a bounded sketch per group, so a large season
    costs no more memory than a small one; accuracy 10000 bounds the rank
    error by 1/10000 of the rows.
    """
    rows = stops.join(races.select("raceId", "year"), "raceId")
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return rows.groupBy("year").agg(F.count(F.lit(1)).alias("n_stops"), q.alias("_q")).select(
        "year", "n_stops", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    )


def approx_distinct_drivers(current: DataFrame, races: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per year, a HyperLogLog++ estimate of distinct drivers (relative std. error ``rsd``)."""
    rows = current.select("raceId", "driverId").join(races.select("raceId", "year"), "raceId")
    return rows.groupBy("year").agg(F.approx_count_distinct("driverId", rsd).alias("n_drivers"))


def grid_to_finish_gain(current: DataFrame, races: DataFrame) -> DataFrame:
    """Per driver and season: starts, mean grid slot and final order, and mean places gained.

    Places gained is grid minus final order, over entries that started from a
    grid slot (grid 0, a pit-lane start, has no slot and is left out of the
    grid and gain means). Results of unknown races are left out.
    """
    rows = current.select("driverId", "raceId", "grid", "positionOrder", "position").join(
        races.select("raceId", "year"), "raceId"
    )
    slotted = F.col("grid") > 0
    return rows.groupBy("driverId", "year").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count("position").alias("n_classified"),
        F.avg(F.when(slotted, F.col("grid"))).alias("mean_grid"),
        F.avg("positionOrder").alias("mean_finish_order"),
        F.avg(F.when(slotted, F.col("grid") - F.col("positionOrder"))).alias("mean_places_gained"),
    )


def teammate_best_finishes(current: DataFrame, races: DataFrame) -> DataFrame:
    """Per driver and season: races shared with at least one team-mate, and how often the
    driver finished ahead of every team-mate (lowest final order of the team's cars,
    which no other of them has).

    The team's best order per race is a grouped aggregate joined back, so no
    pairs of team-mates are formed, however many cars a team enters.
    """
    rows = current.select("driverId", "constructorId", "raceId", "positionOrder").join(
        races.select("raceId", "year"), "raceId"
    )
    orders = rows.groupBy("raceId", "constructorId", "positionOrder").agg(F.count(F.lit(1)).alias("_n"))
    first = F.min(F.struct("positionOrder", "_n"))
    team = orders.groupBy("raceId", "constructorId").agg(
        F.sum("_n").alias("_cars"), F.when(first["_n"] == 1, first["positionOrder"]).alias("_best")
    )
    shared = rows.join(team, ["raceId", "constructorId"]).where(F.col("_cars") >= 2)
    return shared.groupBy("driverId", "year").agg(
        F.count(F.lit(1)).alias("races_with_teammate"),
        F.count_if(F.col("positionOrder") == F.col("_best")).alias("ahead_of_teammates"),
    ).withColumn("ahead_share", F.col("ahead_of_teammates") / F.col("races_with_teammate"))


# Jobs over a raw feed root -------------------------------------------------


def _feed(spark, root, columns):
    feed = RaceFeed(spark, root)
    return feed, typed_results(feed.results(), columns)


def run_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    feed, current = _feed(spark, root, ["raceId", "driverId", "constructorId"])
    return distinct_counts(current, feed.races())


def run_races_per_name(spark: SparkSession, root: str) -> DataFrame:
    return races_per_name(RaceFeed(spark, root).races())


def run_retirement_reasons(spark: SparkSession, root: str) -> DataFrame:
    feed, current = _feed(spark, root, ["statusId"])
    return retirement_reasons(current, feed.finish_status())


def run_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_counts(drivers.joined_of(spark, root))


def run_describe_driver_results(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe_columns(drivers.info_of(spark, root), drivers.INFO_NUMERIC)


def run_feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    return profile.correlation_matrix(drivers.info_of(spark, root), drivers.INFO_NUMERIC)


def run_driver_career_summary(spark: SparkSession, root: str) -> DataFrame:
    feed, current = _feed(spark, root, ["driverId", "raceId", "position", "points"])
    return driver_career_summary(current, feed.races(), feed.drivers())


def run_pit_stops_by_season(spark: SparkSession, root: str) -> DataFrame:
    feed = RaceFeed(spark, root)
    return pit_stops_by_season(feed.distinct("pit_stops"), feed.races())


def run_engine_failures_by_season(spark: SparkSession, root: str) -> DataFrame:
    feed, current = _feed(spark, root, ["raceId", "statusId"])
    return engine_failures_by_season(current, feed.races())


def run_late_results_report(spark: SparkSession, root: str) -> DataFrame:
    feed, current = _feed(spark, root, ["raceId", "loaded_at"])
    return late_results_report(current, feed.races())


def run_approx_pit_stop_quantiles(spark: SparkSession, root: str) -> DataFrame:
    feed = RaceFeed(spark, root)
    return approx_pit_stop_quantiles(feed.distinct("pit_stops"), feed.races())


def run_grid_to_finish_gain(spark: SparkSession, root: str) -> DataFrame:
    feed, current = _feed(spark, root, ["driverId", "raceId", "grid", "positionOrder", "position"])
    return grid_to_finish_gain(current, feed.races())


def run_teammate_best_finishes(spark: SparkSession, root: str) -> DataFrame:
    feed, current = _feed(spark, root, ["driverId", "constructorId", "raceId", "positionOrder"])
    return teammate_best_finishes(current, feed.races())


def run_approx_distinct_drivers(spark: SparkSession, root: str) -> DataFrame:
    feed, current = _feed(spark, root, ["raceId", "driverId"])
    return approx_distinct_drivers(current, feed.races())


# Reference SQL (DuckDB) over the raw tables, used by the tests ---------------

_TYPED = f"WITH typed AS ({TYPED_RESULTS_SQL})\n"

DISTINCT_COUNTS_SQL = _TYPED + """
SELECT count(DISTINCT t.driverId) AS n_drivers,
  count(DISTINCT CASE WHEN ra.year BETWEEN 1958 AND 2010 THEN t.driverId END) AS n_drivers_1958_2010,
  count(DISTINCT t.constructorId) AS n_constructors
FROM typed t LEFT JOIN races ra USING (raceId)
"""

RACES_PER_NAME_SQL = "SELECT name, count(*) AS n_races FROM races GROUP BY name"

RETIREMENT_REASONS_SQL = _TYPED + """
SELECT s.status, count(*) AS n_results
FROM typed t LEFT JOIN finish_status s USING (statusId)
WHERE s.status IS NULL OR (s.status <> 'Finished' AND s.status NOT LIKE '%Lap%')
GROUP BY s.status
"""

DRIVER_CAREER_SUMMARY_SQL = _TYPED + r"""
SELECT t.driverId, d.driverRef,
  regexp_replace(d.forename, '^\s+|\s+$', '', 'g') || ' ' || regexp_replace(d.surname, '^\s+|\s+$', '', 'g') AS name,
  count(*) AS starts, count(*) FILTER (WHERE t.position = 1) AS wins,
  count(*) FILTER (WHERE t.position BETWEEN 1 AND 3) AS podiums,
  sum(coalesce(t.points, 0)) AS points, count(DISTINCT ra.year) AS seasons,
  min(ra.year) AS first_year, max(ra.year) AS last_year
FROM typed t LEFT JOIN races ra USING (raceId) LEFT JOIN drivers d USING (driverId)
GROUP BY t.driverId, d.driverRef, d.forename, d.surname
"""

PIT_STOPS_BY_SEASON_SQL = """
SELECT ra.year, count(*) AS n_stops, count(DISTINCT (p.raceId, p.driverId)) AS n_driver_races,
  count(*) / count(DISTINCT (p.raceId, p.driverId)) AS stops_per_driver_race,
  avg(p.milliseconds) AS avg_ms, max(p.milliseconds) AS max_ms
FROM (SELECT DISTINCT * FROM pit_stops) p JOIN races ra USING (raceId)
GROUP BY ra.year
"""

ENGINE_FAILURES_BY_SEASON_SQL = _TYPED + """
SELECT ra.year, count(*) AS n_results, count(*) FILTER (WHERE t.statusId = 5) AS n_engine,
  count(*) FILTER (WHERE t.statusId = 5) / count(*) AS engine_rate
FROM typed t JOIN races ra USING (raceId) GROUP BY ra.year
"""

LATE_RESULTS_REPORT_SQL = _TYPED + """
SELECT ra.year, count(*) AS n_results,
  count(*) FILTER (WHERE (epoch(t.loaded_at) - epoch(CAST(ra.date AS DATE)::TIMESTAMP)) / 86400.0 > 7) AS n_late,
  max((epoch(t.loaded_at) - epoch(CAST(ra.date AS DATE)::TIMESTAMP)) / 86400.0) AS max_delay_days
FROM typed t JOIN races ra USING (raceId) GROUP BY ra.year
"""

NULL_COUNTS_SQL = drivers.DRIVER_TABLES_SQL + """
SELECT * FROM (UNPIVOT (
  SELECT """ + ", ".join(f"count(*) - count({c}) AS {c}" for c in drivers.JOINED_COLUMNS) + """ FROM joined
) ON COLUMNS(*) INTO NAME "column" VALUE n_null)
"""

DESCRIBE_DRIVER_RESULTS_SQL = drivers.DRIVER_TABLES_SQL + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS stddev, "
    f"min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM info"
    for c in drivers.INFO_NUMERIC
)

FEATURE_CORRELATIONS_SQL = drivers.DRIVER_TABLES_SQL + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 AND "
    f"var_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 AND var_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 THEN "
    f"greatest(-1.0, least(1.0, covar_samp({a}, {b}) / sqrt("
    f"var_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) * var_samp(CASE WHEN {a} IS NOT NULL THEN {b} END)))) END AS r "
    f"FROM info"
    for i, a in enumerate(drivers.INFO_NUMERIC) for b in drivers.INFO_NUMERIC[i + 1:]
)

GRID_TO_FINISH_GAIN_SQL = _TYPED + """
SELECT t.driverId, ra.year, count(*) AS starts, count(t.position) AS n_classified,
  avg(CASE WHEN t.grid > 0 THEN t.grid END) AS mean_grid, avg(t.positionOrder) AS mean_finish_order,
  avg(CASE WHEN t.grid > 0 THEN t.grid - t.positionOrder END) AS mean_places_gained
FROM typed t JOIN races ra USING (raceId) GROUP BY t.driverId, ra.year
"""

TEAMMATE_BEST_FINISHES_SQL = _TYPED + """,
r AS (SELECT t.driverId, t.constructorId, t.raceId, t.positionOrder, ra.year FROM typed t JOIN races ra USING (raceId)),
team AS (
  SELECT raceId, constructorId, sum(n) AS cars, CASE WHEN min_by(n, positionOrder) = 1 THEN min(positionOrder) END AS best
  FROM (SELECT raceId, constructorId, positionOrder, count(*) AS n FROM r GROUP BY ALL) GROUP BY ALL
)
SELECT r.driverId, r.year, count(*) AS races_with_teammate,
  count(*) FILTER (WHERE r.positionOrder = team.best) AS ahead_of_teammates,
  count(*) FILTER (WHERE r.positionOrder = team.best) / count(*) AS ahead_share
FROM r JOIN team USING (raceId, constructorId) WHERE team.cars >= 2 GROUP BY r.driverId, r.year
"""
