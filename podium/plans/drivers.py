"""Driver result tables: the joined modelling base, its cleaned form, a readable
version with names, and the feature table with second-place labels and lags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.scalars import NULL_TOKEN, flag, flag_label, join_names, parse_date, round_half_up
from podium.operators.cleaning import fill_constants, first_by_key, impute_group_mean
from podium.operators.ordering import sequence_lags
from podium.sources.feed import RaceFeed
from podium.sources.results import TYPED_RESULTS_SQL, typed_results
from podium.sources.zones import stored, table_path, write_table

# Fill rules of the cleaned table: places without a value sort last (999),
# measures without a value count as 0.
UNPLACED = 999
CLEAN_FILLS = {
    "finishPosition": UNPLACED,
    "fastestLapRank": UNPLACED,
    "fastestLap": 0,
    "fastestLapSpeed": 0.0,
    "totPitstopDur": 0,
    "avgPitstopDur": 0.0,
    "countPitstops": 0,
    "firstPitstopLap": 0,
}

JOINED_COLUMNS = [
    "resultId", "raceId", "driverId", "constructorId", "gridPosition", "finishPosition",
    "positionOrder", "driverRacePoints", "raceLaps", "raceDuration", "fastestLap",
    "fastestLapRank", "fastestLapSpeed", "driverStPosition", "driverSeasonPoints",
    "driverSeasonWins", "raceYear", "raceDate", "constStPosition", "constSeasonPoints",
    "constSeasonWins", "totPitstopDur", "avgPitstopDur", "countPitstops", "firstPitstopLap",
]

INFO_COLUMNS = [
    "raceId", "raceName", "raceYear", "raceDate", "raceRound", "driverName", "driverNat",
    "constructorName", "gridPosition", "finishPosition", "positionOrder", "driverRacePoints",
    "raceLaps", "raceDuration", "fastestLap", "fastestLapRank", "fastestLapSpeed",
    "driverStPosition", "driverSeasonPoints", "driverSeasonWins", "constStPosition",
    "constSeasonPoints", "constSeasonWins",
]

# Numeric columns of the readable table, in table order.
INFO_NUMERIC = [
    "raceId", "raceYear", "raceRound", "gridPosition", "finishPosition", "positionOrder",
    "driverRacePoints", "raceLaps", "raceDuration", "fastestLap", "fastestLapRank",
    "fastestLapSpeed", "driverStPosition", "driverSeasonPoints", "driverSeasonWins",
    "constStPosition", "constSeasonPoints", "constSeasonWins",
]

# Result columns the joined table uses.
RESULT_COLUMNS = [
    "raceId", "driverId", "constructorId", "grid", "position", "positionOrder", "points", "laps",
    "milliseconds", "fastestLap", "rank", "fastestLapSpeed",
]

# Order of a driver's rows for the lag features.
CAREER_ORDER = ["raceDate", "raceId", "resultId"]


def pit_stop_summary(stops: DataFrame) -> DataFrame:
    """Per race and driver: total and mean stop time (rounded half up), stops, first lap."""
    return stops.groupBy("raceId", "driverId").agg(
        round_half_up(F.sum("milliseconds")).cast("bigint").alias("totPitstopDur"),
        round_half_up(F.avg("milliseconds")).alias("avgPitstopDur"),
        F.countDistinct("stop").alias("countPitstops"),
        F.min("lap").alias("firstPitstopLap"),
    )


def driver_results_joined(
    current: DataFrame,
    races: DataFrame,
    driver_standings: DataFrame,
    constructor_standings: DataFrame,
    pit_stops: DataFrame,
) -> DataFrame:
    """Results with both standings after the race, the race date and a pit-stop summary.

    A result is kept only when its race and both standings rows exist. All
    tables are dealt out by race alone, so each row crosses the network once,
    for all joins and for the race means of the cleaned table. Within a race,
    a few dozen entries, rows are then compared by driver or team.
    """
    dealt = lambda df, *columns: df.select(*columns).repartition("raceId")
    places = ["position", "points", "wins"]
    dstand = first_by_key(
        dealt(driver_standings, "driverStandingsId", "raceId", "driverId", *places), ["raceId", "driverId"], "driverStandingsId"
    ).select(
        "raceId",
        F.col("driverId").alias("_standing_driver"),
        F.col("position").alias("driverStPosition"),
        F.col("points").alias("driverSeasonPoints"),
        F.col("wins").alias("driverSeasonWins"),
    )
    cstand = first_by_key(
        dealt(constructor_standings, "constructorStandingsId", "raceId", "constructorId", *places), ["raceId", "constructorId"], "constructorStandingsId"
    ).select(
        "raceId",
        F.col("constructorId").alias("_standing_team"),
        F.col("position").alias("constStPosition"),
        F.col("points").alias("constSeasonPoints"),
        F.col("wins").alias("constSeasonWins"),
    )
    stops = dealt(pit_stops, "raceId", "driverId", "stop", "lap", "milliseconds").dropDuplicates(["raceId", "driverId", "stop"])
    pits = pit_stop_summary(stops).withColumnRenamed("driverId", "_stopping_driver")
    race = races.select(
        "raceId", F.col("year").alias("raceYear"), parse_date("date").alias("raceDate")
    )
    base = current.select(
        "resultId", "raceId", "driverId", "constructorId",
        F.col("grid").alias("gridPosition"),
        F.col("position").alias("finishPosition"),
        "positionOrder",
        F.col("points").alias("driverRacePoints"),
        F.col("laps").alias("raceLaps"),
        F.col("milliseconds").alias("raceDuration"),
        "fastestLap",
        F.col("rank").alias("fastestLapRank"),
        "fastestLapSpeed",
    )

    def of_race(rows: DataFrame, other: DataFrame, key: str, other_key: str, how: str = "inner") -> DataFrame:
        """Join by race and key. Spelled as ``between``, the key's equality is no reason to deal the rows out again."""
        found = other.withColumnRenamed("raceId", "_race")
        same = (F.col("raceId") == F.col("_race")) & F.col(key).between(F.col(other_key), F.col(other_key))
        return rows.join(found, same, how).drop("_race", other_key)

    entries = of_race(dealt(base, "*"), dstand, "driverId", "_standing_driver")
    entries = of_race(entries, pits, "driverId", "_stopping_driver", "left")
    entries = of_race(entries, cstand, "constructorId", "_standing_team")
    return entries.join(race, "raceId").select(*JOINED_COLUMNS)


def driver_results_clean(joined: DataFrame) -> DataFrame:
    """Fill missing values: places with 999, measures with 0, race time with the race mean."""
    filled = fill_constants(joined, CLEAN_FILLS)
    return impute_group_mean(filled, "raceDuration", ["raceId"])


def driver_results_info(clean: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Readable results: race name and round, driver name and nationality, team name."""
    race = races.select("raceId", F.col("name").alias("raceName"), F.col("round").alias("raceRound"))
    driver = drivers.select(
        "driverId",
        join_names("forename", "surname").alias("driverName"),
        F.when(F.col("nationality") == NULL_TOKEN, F.lit(None)).otherwise(F.col("nationality")).alias("driverNat"),
    )
    team = constructors.select("constructorId", F.col("name").alias("constructorName"))
    return (
        clean.join(race, "raceId", "left")
        .join(driver, "driverId", "left")
        .join(team, "constructorId", "left")
        .select(*INFO_COLUMNS)
    )


def driver_features(clean: DataFrame) -> DataFrame:
    """Clean results plus the second-place label, its text and the previous three finishes.

    ``clean`` is read twice. An earlier row that does not exist reads as
    unplaced (999), which is never a second place, so the second-place flags
    follow from the lagged finishes.
    """
    # A race without a date comes first in a career.
    year = F.coalesce(F.year("raceDate"), F.lit(-1))
    lagged = sequence_lags(clean, "driverId", year, CAREER_ORDER, ["finishPosition"], n=3, default=UNPLACED)
    second = flag(F.col("finishPosition") == 2)
    return lagged.select(
        *clean.columns, second.alias("drivSecPos"), flag_label(second).alias("drivSecPosCat"),
        *[f"finishPositionRM{k}" for k in (1, 2, 3)],
        *[flag(F.col(f"finishPositionRM{k}") == 2).alias(f"drivSecPosRM{k}") for k in (1, 2, 3)],
    )


def with_race_measures(clean: DataFrame) -> DataFrame:
    """Clean results beside their race's most laps and mean race time."""
    race = Window.partitionBy("raceId")
    return clean.withColumns({"max_raceLaps": F.max("raceLaps").over(race), "avg_raceDur": F.avg("raceDuration").over(race)})


def zero_point_results(features: DataFrame) -> DataFrame:
    """The feature rows that scored no points, with the measures of their race last."""
    measures = ["max_raceLaps", "avg_raceDur"]
    return features.where(F.col("driverRacePoints") == 0).select(*[c for c in features.columns if c not in measures], *measures)


# Jobs over a raw feed root -------------------------------------------------


def joined_of(spark: SparkSession, root: str) -> DataFrame:
    feed = RaceFeed(spark, root)
    return driver_results_joined(
        typed_results(feed.results(), RESULT_COLUMNS), feed.races(), feed.table("driver_standings"),
        feed.table("constructor_standings"), feed.table("pit_stops"),
    )


def clean_of(spark: SparkSession, root: str) -> DataFrame:
    return driver_results_clean(joined_of(spark, root))


def info_of(spark: SparkSession, root: str) -> DataFrame:
    feed = RaceFeed(spark, root)
    return driver_results_info(clean_of(spark, root), feed.races(), feed.drivers(), feed.constructors())


def features_of(spark: SparkSession, root: str) -> DataFrame:
    """Driver features, from the clean results stored once."""
    return driver_features(stored(clean_of(spark, root), "driver-results-clean"))


def run_driver_results_joined(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the interim joined table and return it."""
    return write_table(joined_of(spark, root), table_path(spark, "interim", "driver_results_joined", out))


def run_driver_results_clean(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the processed clean table and return it."""
    return write_table(clean_of(spark, root), table_path(spark, "processed", "driver_results_clean", out))


def run_driver_results_info(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the readable table, newest race first, and return it."""
    ordered = info_of(spark, root).orderBy(F.desc("raceId"), F.asc("positionOrder"))
    return write_table(ordered, table_path(spark, "processed", "driver_results_info", out))


def run_driver_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the driver feature table and return it."""
    return write_table(features_of(spark, root), table_path(spark, "processed", "driver_features", out))


def run_zero_point_results(spark: SparkSession, root: str) -> DataFrame:
    # The measures are taken while the rows still lie by race.
    clean = stored(with_race_measures(clean_of(spark, root)), "driver-results-clean")
    return zero_point_results(driver_features(clean))


# Reference SQL (DuckDB) over the raw tables, used by the tests ---------------

DRIVER_TABLES_SQL = f"""
WITH typed AS ({TYPED_RESULTS_SQL}),
dstand AS (
  SELECT raceId, driverId, arg_min(position, driverStandingsId) AS driverStPosition,
    arg_min(points, driverStandingsId) AS driverSeasonPoints, arg_min(wins, driverStandingsId) AS driverSeasonWins
  FROM (SELECT DISTINCT * FROM driver_standings) GROUP BY raceId, driverId
),
cstand AS (
  SELECT raceId, constructorId, arg_min(position, constructorStandingsId) AS constStPosition,
    arg_min(points, constructorStandingsId) AS constSeasonPoints, arg_min(wins, constructorStandingsId) AS constSeasonWins
  FROM (SELECT DISTINCT * FROM constructor_standings) GROUP BY raceId, constructorId
),
pits AS (
  SELECT raceId, driverId, round(sum(milliseconds))::BIGINT AS totPitstopDur,
    round(avg(milliseconds)) AS avgPitstopDur, count(DISTINCT stop) AS countPitstops, min(lap) AS firstPitstopLap
  FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY raceId, driverId
),
joined AS (
  SELECT t.resultId, t.raceId, t.driverId, t.constructorId, t.grid AS gridPosition,
    t.position AS finishPosition, t.positionOrder, t.points AS driverRacePoints, t.laps AS raceLaps,
    t.milliseconds AS raceDuration, t.fastestLap, t.rank AS fastestLapRank, t.fastestLapSpeed,
    d.driverStPosition, d.driverSeasonPoints, d.driverSeasonWins, ra.year AS raceYear,
    TRY_CAST(ra.date AS DATE) AS raceDate, c.constStPosition, c.constSeasonPoints, c.constSeasonWins,
    p.totPitstopDur, p.avgPitstopDur, p.countPitstops, p.firstPitstopLap
  FROM typed t
  JOIN dstand d USING (raceId, driverId)
  JOIN races ra USING (raceId)
  JOIN cstand c USING (raceId, constructorId)
  LEFT JOIN pits p USING (raceId, driverId)
),
clean AS (
  SELECT resultId, raceId, driverId, constructorId, gridPosition,
    coalesce(finishPosition, 999) AS finishPosition, positionOrder, driverRacePoints, raceLaps,
    coalesce(raceDuration::DOUBLE, avg(raceDuration) OVER (PARTITION BY raceId)) AS raceDuration,
    coalesce(fastestLap, 0) AS fastestLap, coalesce(fastestLapRank, 999) AS fastestLapRank,
    coalesce(fastestLapSpeed, 0) AS fastestLapSpeed, driverStPosition, driverSeasonPoints,
    driverSeasonWins, raceYear, raceDate, constStPosition, constSeasonPoints, constSeasonWins,
    coalesce(totPitstopDur, 0) AS totPitstopDur, coalesce(avgPitstopDur, 0) AS avgPitstopDur,
    coalesce(countPitstops, 0) AS countPitstops, coalesce(firstPitstopLap, 0) AS firstPitstopLap
  FROM joined
),
info AS (
  SELECT c.raceId, ra.name AS raceName, c.raceYear, c.raceDate, ra.round AS raceRound,
    d.forename || d.surname AS driverName, nullif(d.nationality, '\\N') AS driverNat,
    k.name AS constructorName, c.gridPosition, c.finishPosition, c.positionOrder,
    c.driverRacePoints, c.raceLaps, c.raceDuration, c.fastestLap, c.fastestLapRank,
    c.fastestLapSpeed, c.driverStPosition, c.driverSeasonPoints, c.driverSeasonWins,
    c.constStPosition, c.constSeasonPoints, c.constSeasonWins
  FROM clean c LEFT JOIN races ra USING (raceId) LEFT JOIN drivers d USING (driverId)
  LEFT JOIN constructors k USING (constructorId)
),
features AS (
  SELECT *,
    CASE WHEN finishPosition = 2 THEN 1 ELSE 0 END AS drivSecPos,
    CASE WHEN finishPosition = 2 THEN 'yes' ELSE 'No' END AS drivSecPosCat,
    lag(finishPosition, 1, 999) OVER w AS finishPositionRM1,
    lag(finishPosition, 2, 999) OVER w AS finishPositionRM2,
    lag(finishPosition, 3, 999) OVER w AS finishPositionRM3,
    CASE WHEN lag(finishPosition, 1) OVER w = 2 THEN 1 ELSE 0 END AS drivSecPosRM1,
    CASE WHEN lag(finishPosition, 2) OVER w = 2 THEN 1 ELSE 0 END AS drivSecPosRM2,
    CASE WHEN lag(finishPosition, 3) OVER w = 2 THEN 1 ELSE 0 END AS drivSecPosRM3
  FROM clean
  WINDOW w AS (PARTITION BY driverId ORDER BY raceDate, raceId, resultId)
)
"""

DRIVER_RESULTS_JOINED_SQL = DRIVER_TABLES_SQL + "SELECT * FROM joined"

DRIVER_RESULTS_CLEAN_SQL = DRIVER_TABLES_SQL + "SELECT * FROM clean"

DRIVER_RESULTS_INFO_SQL = DRIVER_TABLES_SQL + "SELECT * FROM info"

DRIVER_FEATURES_SQL = DRIVER_TABLES_SQL + "SELECT * FROM features"

ZERO_POINT_RESULTS_SQL = DRIVER_TABLES_SQL + """
SELECT f.*, r.max_raceLaps, r.avg_raceDur
FROM features f JOIN (
  SELECT raceId, max(raceLaps) AS max_raceLaps, avg(raceDuration) AS avg_raceDur FROM features GROUP BY raceId
) r USING (raceId)
WHERE f.driverRacePoints = 0
"""


def run_processed_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the readable table as a header CSV folder and return the folder read back."""
    from podium.sources.csv import round_trip

    return round_trip(info_of(spark, root), table_path(spark, "processed", "driver_results_info_csv", out))
