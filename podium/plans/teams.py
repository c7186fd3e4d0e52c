"""Team (constructor) tables: enriched results, championship tables and season features.

Each function takes DataFrames and returns a lazy DataFrame. The ``run_*``
functions read the raw feed under a root folder, write the table the job is
responsible for, and return it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.scalars import flag
from podium.operators.windows import previous_rows
from podium.sources.feed import RaceFeed
from podium.sources.results import TYPED_RESULTS_SQL, typed_results
from podium.sources.zones import table_path, write_table

FIRST_SEASON = 1950
LAST_FEATURE_SEASON = 2017
ENGINE_STATUS = 5
# Result columns that the season features are made from.
FEATURE_SOURCES = ["raceId", "driverId", "constructorId", "position", "points", "fastestLap", "fastestLapSpeed", "statusId"]


def constructor_info(current: DataFrame, races: DataFrame, constructors: DataFrame) -> DataFrame:
    """Current results with year, round and circuit of the race and the team handle."""
    race_cols = races.select("raceId", "year", "round", "circuitId")
    team_cols = constructors.select("constructorId", "constructorRef")
    return (
        current.join(race_cols, "raceId", "left")
        .join(team_cols, "constructorId", "left")
        .select(*current.columns, "year", "round", "circuitId", "constructorRef")
    )


def constructor_championships(standings: DataFrame, races: DataFrame, constructors: DataFrame) -> DataFrame:
    """Distinct team standings rows with year and round of the race and the team handle."""
    rows = standings.dropDuplicates(["constructorStandingsId"])
    return (
        rows.join(races.select("raceId", "year", "round"), "raceId", "left")
        .join(constructors.select("constructorId", "constructorRef"), "constructorId", "left")
        .select(*rows.columns, "year", "round", "constructorRef")
    )


def final_rounds(championships: DataFrame) -> DataFrame:
    """The highest round of each year among the championship rows (one row per year)."""
    return (
        championships.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.max("round").alias("final_round"))
    )


def season_champions(championships: DataFrame) -> DataFrame:
    """Rows that lead the table (position 1) at their year's final round.

    The final round comes from a grouped aggregate joined back, not a window
    partitioned by year: a window would put every row of a season into one
    task, while the aggregate combines map-side and leaves one row per year.
    """
    leaders = championships.where(F.col("position") == 1)
    finals = final_rounds(championships)
    return (
        leaders.join(finals, "year")
        .where(F.col("round") == F.col("final_round"))
        .select("year", "round", "raceId", "constructorId", "constructorRef", "points", "wins")
    )


def season_champions_from_standings(standings: DataFrame, races: DataFrame, constructors: DataFrame) -> DataFrame:
    """Season champions straight from the raw team standings.

    Same rows as ``season_champions(constructor_championships(...))``, but
    the leaders (position 1) are kept before copies are removed, which is
    equivalent because rows sharing a standings id are copies, so only about
    one row per race crosses the deduplication shuffle. The final rounds need
    only the distinct races that have standings rows.
    """
    leaders = constructor_championships(standings.where(F.col("position") == 1), races, constructors)
    with_rows = standings.select("raceId").distinct().join(races.select("raceId", "year", "round"), "raceId")
    finals = with_rows.groupBy("year").agg(F.max("round").alias("final_round"))
    return (
        leaders.join(finals, "year")
        .where(F.col("round") == F.col("final_round"))
        .select("year", "round", "raceId", "constructorId", "constructorRef", "points", "wins")
    )


def latest_champions(champions: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most recent champion rows (a distributed top-k, fully tie-broken)."""
    return champions.orderBy(F.desc("year"), F.desc("raceId"), F.asc("constructorId")).limit(k)


def titles_per_constructor(champions: DataFrame) -> DataFrame:
    """Titles won per team: its number of champion rows."""
    return champions.groupBy("constructorId", "constructorRef").agg(F.count(F.lit(1)).alias("titles"))


def single_win_standings(championships: DataFrame) -> DataFrame:
    """Per team, the number of table rows showing exactly one season-to-date win."""
    return (
        championships.where(F.col("wins") == 1)
        .groupBy("constructorId", "constructorRef")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def circuit_ids(championships: DataFrame, races: DataFrame) -> list[int]:
    """Circuits of the championship rows' races, ascending (one pivot column each)."""
    rows = (
        championships.select("raceId").distinct()
        .join(races.select("raceId", "circuitId"), "raceId")
        .select("circuitId").where(F.col("circuitId").isNotNull()).distinct()
        .orderBy("circuitId").collect()
    )
    return [r[0] for r in rows]


def constructor_season_features(
    info: DataFrame,
    championships: DataFrame,
    races: DataFrame,
    first: int = FIRST_SEASON,
    last: int = LAST_FEATURE_SEASON,
    circuits: list[int] | None = None,
) -> DataFrame:
    """One row per team and season: result aggregates, circuit pivot, final rank, lags, title.

    Two grouped aggregates, one over results and one over the championship
    table, meet in a join on (year, constructorId); only then is the small
    team-season table shuffled by team for the lags. Grouping before any
    shuffle keeps a dominant team's rows from landing in one task.
    """
    in_range = F.col("year").between(first, last)
    results = info.where(in_range)
    table = championships.where(in_range).join(races.select("raceId", "circuitId"), "raceId", "left")
    if circuits is None:
        circuits = circuit_ids(championships.where(in_range), races)

    per_results = results.groupBy("year", "constructorId").agg(
        F.max("constructorRef").alias("constructorRef"),
        F.avg("points").alias("avgpoints_c"),
        F.avg(flag(F.col("statusId") == ENGINE_STATUS)).alias("engineproblem"),
        F.count("position").alias("race_count"),
        F.avg("fastestLap").alias("avg_fastestlap"),
        F.avg("fastestLapSpeed").alias("avg_fastestspeed"),
        F.countDistinct("driverId").alias("unique_drivers"),
    ).withColumn("participation", F.lit(1))

    at_final = table.join(final_rounds(table), "year", "left")
    gp_cols = [f"gp_{c}" for c in circuits]
    per_table = at_final.groupBy("year", "constructorId").agg(
        *[F.avg(F.when(F.col("circuitId") == c, F.col("wins"))).alias(f"gp_{c}") for c in circuits],
        F.min(F.when(F.col("round") == F.col("final_round"), F.col("position"))).alias("position"),
    )

    season = per_results.join(per_table, ["year", "constructorId"], "left")
    lags = previous_rows(
        season,
        {"avgpoints_c": "avg", "participation": "ptc", "position": "pst"},
        partition_by=["constructorId"],
        order_by=["year"],
        n=2,
        name="lag{k}_{alias}",
    )
    return lags.select(
        F.col("year").cast("int"), "constructorId", "constructorRef", "avgpoints_c",
        F.col("participation").cast("int"), "engineproblem", "race_count", "avg_fastestlap",
        "avg_fastestspeed", "unique_drivers", *gp_cols, F.col("position").cast("int"),
        "lag1_avg", "lag2_avg", F.col("lag1_ptc").cast("int"), F.col("lag2_ptc").cast("int"),
        F.col("lag1_pst").cast("int"), F.col("lag2_pst").cast("int"),
        flag(F.col("position") == 1).alias("champion"),
    )


# Jobs over a raw feed root -------------------------------------------------


def current_results(spark: SparkSession, root: str) -> DataFrame:
    return typed_results(RaceFeed(spark, root).results())


def info_of(spark: SparkSession, root: str) -> DataFrame:
    feed = RaceFeed(spark, root)
    return constructor_info(typed_results(feed.results()), feed.races(), feed.constructors())


def championships_of(spark: SparkSession, root: str) -> DataFrame:
    feed = RaceFeed(spark, root)
    return constructor_championships(feed.table("constructor_standings"), feed.races(), feed.constructors())


def features_of(spark: SparkSession, root: str) -> DataFrame:
    feed = RaceFeed(spark, root)
    info = constructor_info(typed_results(feed.results(), FEATURE_SOURCES), feed.races(), feed.constructors())
    return constructor_season_features(info, championships_of(spark, root), feed.races())


def run_constructor_info(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the processed team-info table and return it."""
    return write_table(info_of(spark, root), table_path(spark, "processed", "constructor_info", out))


def run_constructor_championships(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the processed championships table and return it."""
    return write_table(championships_of(spark, root), table_path(spark, "processed", "constructor_championships", out))


def run_constructor_season_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the team-season feature table and return it."""
    return write_table(features_of(spark, root), table_path(spark, "processed", "constructor_features", out))


def champions_of(spark: SparkSession, root: str) -> DataFrame:
    feed = RaceFeed(spark, root)
    return season_champions_from_standings(feed.table("constructor_standings"), feed.races(), feed.constructors())


def run_season_champions(spark: SparkSession, root: str) -> DataFrame:
    return champions_of(spark, root)


def run_latest_champions(spark: SparkSession, root: str) -> DataFrame:
    return latest_champions(champions_of(spark, root))


def run_titles_per_constructor(spark: SparkSession, root: str) -> DataFrame:
    return titles_per_constructor(champions_of(spark, root))


def run_single_win_standings(spark: SparkSession, root: str) -> DataFrame:
    return single_win_standings(championships_of(spark, root))


# Reference SQL (DuckDB) over the raw tables, used by the tests ---------------

TEAM_TABLES_SQL = f"""
WITH typed AS ({TYPED_RESULTS_SQL}),
info AS (
  SELECT t.*, ra.year, ra.round, ra.circuitId, c.constructorRef
  FROM typed t LEFT JOIN races ra USING (raceId) LEFT JOIN constructors c USING (constructorId)
),
champ AS (
  SELECT s.*, ra.year, ra.round, c.constructorRef
  FROM (SELECT DISTINCT * FROM constructor_standings) s
  LEFT JOIN races ra USING (raceId) LEFT JOIN constructors c USING (constructorId)
),
champions AS (
  SELECT year, round, raceId, constructorId, constructorRef, points, wins
  FROM champ
  WHERE position = 1 AND round = (SELECT max(round) FROM champ c2 WHERE c2.year = champ.year)
)
"""

CONSTRUCTOR_INFO_SQL = TEAM_TABLES_SQL + "SELECT * FROM info"

CONSTRUCTOR_CHAMPIONSHIPS_SQL = TEAM_TABLES_SQL + "SELECT * FROM champ"

SEASON_CHAMPIONS_SQL = TEAM_TABLES_SQL + "SELECT * FROM champions"

LATEST_CHAMPIONS_SQL = TEAM_TABLES_SQL + (
    "SELECT * FROM champions ORDER BY year DESC, raceId DESC, constructorId ASC LIMIT 5"
)

TITLES_PER_CONSTRUCTOR_SQL = TEAM_TABLES_SQL + (
    "SELECT constructorId, constructorRef, count(*)::BIGINT AS titles FROM champions GROUP BY 1, 2"
)

SINGLE_WIN_STANDINGS_SQL = TEAM_TABLES_SQL + (
    "SELECT constructorId, constructorRef, count(*)::BIGINT AS n_rows FROM champ WHERE wins = 1 GROUP BY 1, 2"
)

CONSTRUCTOR_SEASON_FEATURES_SQL = TEAM_TABLES_SQL.rstrip() + r""",
info_r AS (SELECT * FROM info WHERE year BETWEEN 1950 AND 2017),
champ_r AS (
  SELECT ch.*, ra.circuitId FROM champ ch LEFT JOIN races ra USING (raceId)
  WHERE ch.year BETWEEN 1950 AND 2017
),
agg AS (
  SELECT year, constructorId, max(constructorRef) AS constructorRef, avg(points) AS avgpoints_c,
    1 AS participation, avg(CASE WHEN statusId = 5 THEN 1 ELSE 0 END) AS engineproblem,
    count(position) AS race_count, avg(fastestLap) AS avg_fastestlap,
    avg(fastestLapSpeed) AS avg_fastestspeed, count(DISTINCT driverId) AS unique_drivers
  FROM info_r GROUP BY year, constructorId
),
finals AS (SELECT year, max(round) AS final_round FROM champ_r GROUP BY year),
pos AS (
  SELECT c.year, c.constructorId, min(c.position) AS position
  FROM champ_r c JOIN finals f ON c.year = f.year AND c.round = f.final_round
  GROUP BY c.year, c.constructorId
),
piv AS (
  PIVOT (
    SELECT ra.year, s.constructorId, ra.circuitId, s.wins
    FROM (SELECT DISTINCT * FROM constructor_standings) s JOIN races ra USING (raceId)
    WHERE ra.year BETWEEN 1950 AND 2017 AND ra.circuitId IS NOT NULL
  )
  ON circuitId USING avg(wins) GROUP BY year, constructorId
),
season AS (
  SELECT a.*, COLUMNS(p.* EXCLUDE (year, constructorId)), q.position
  FROM agg a LEFT JOIN piv p USING (year, constructorId) LEFT JOIN pos q USING (year, constructorId)
)
SELECT year, constructorId, constructorRef, avgpoints_c, participation, engineproblem, race_count,
  avg_fastestlap, avg_fastestspeed, unique_drivers, COLUMNS('^\d+$') AS "gp_\0", position,
  lag(avgpoints_c, 1) OVER w AS lag1_avg, lag(avgpoints_c, 2) OVER w AS lag2_avg,
  lag(participation, 1) OVER w AS lag1_ptc, lag(participation, 2) OVER w AS lag2_ptc,
  lag(position, 1) OVER w AS lag1_pst, lag(position, 2) OVER w AS lag2_pst,
  CASE WHEN position = 1 THEN 1 ELSE 0 END AS champion
FROM season
WINDOW w AS (PARTITION BY constructorId ORDER BY year)
"""
