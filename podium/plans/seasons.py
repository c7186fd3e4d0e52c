"""How seasons went: title races round by round, lap speeds by circuit, and unusual pit stops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.scalars import strip_space
from podium.sources.feed import RaceFeed
from podium.sources.results import TYPED_RESULTS_SQL, typed_results
from podium.sources.zones import stored

SEASON = ["seriesId", "year"]
FIRST_TEAM_TITLE = 1958


def full_name() -> Column:
    return F.concat(strip_space("forename"), F.lit(" "), strip_space("surname"))


def season_points_progression(current: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Points of every driver and team after every round of their season.

    A season's rounds are those with a current result. Entrants have a row for
    each of them, also for rounds that they missed.
    """
    rows = current.join(races.select("raceId", *SEASON, "round"), "raceId")
    entrants = F.array(*[F.struct(F.lit(kind).alias("entrant_type"), F.col(key).alias("entrant_id")) for kind, key in (("driver", "driverId"), ("constructor", "constructorId"))])
    entries = rows.select(*SEASON, "round", F.coalesce("points", F.lit(0.0)).alias("points"), F.inline(entrants))
    # Hardly two rows of a task share an entrant's season, so they are dealt out as they are: summing them up first would
    # only hold them all in memory. An entrant's season is one row with an entry for each race and car, a few dozen.
    season = [*SEASON, "entrant_type", "entrant_id"]
    scored = entries.repartition(*season).groupBy(*season).agg(F.collect_list(F.struct("round", "points")).alias("scored"))
    rounds = rows.groupBy(*SEASON).agg(F.collect_set("round").alias("rounds"))
    after = lambda r: F.aggregate(F.filter("scored", lambda s: s["round"] <= r), F.lit(0.0), lambda total, s: total + s["points"])
    table = scored.join(rounds, SEASON).select(
        *SEASON, "entrant_type", "entrant_id", F.inline(F.transform("rounds", lambda r: F.struct(r.alias("round"), after(r).alias("points")))))
    names = drivers.select(F.lit("driver").alias("entrant_type"), F.col("driverId").alias("entrant_id"), full_name().alias("name")).unionByName(
        constructors.select(F.lit("constructor").alias("entrant_type"), F.col("constructorId").alias("entrant_id"), "name"))
    return table.join(names, ["entrant_type", "entrant_id"], "left").select(*SEASON, "round", "entrant_type", "entrant_id", "name", "points")


def driver_title_races(progression: DataFrame, wins: DataFrame) -> DataFrame:
    """The driver title of each season; ``wins`` has the season wins of each ``driverId``."""
    return _title_races(progression.where("entrant_type = 'driver'"), wins.withColumnRenamed("driverId", "entrant_id"))


def constructor_title_races(progression: DataFrame, wins: DataFrame) -> DataFrame:
    """The team title of each season since there is one; ``wins`` has the season wins of each ``constructorId``."""
    teams = progression.where((F.col("entrant_type") == "constructor") & (F.col("year") >= FIRST_TEAM_TITLE))
    return _title_races(teams, wins.withColumnRenamed("constructorId", "entrant_id"))


def _title_races(progression: DataFrame, wins: DataFrame) -> DataFrame:
    """Each season's champion and runner-up, the margin, and the round from which on the champion led.

    ``progression`` has entrants of one kind and is read twice. Equal points
    are decided by wins, then by the smaller id.
    """
    points = progression.select(*SEASON, "round", "entrant_id", "name", "points")
    final = points.groupBy(*SEASON, "entrant_id").agg(F.max_by(F.struct("points", "name"), "round").alias("end"))
    ranked = final.join(wins, [*SEASON, "entrant_id"], "left").select(
        *SEASON, F.struct((-F.col("end.points")).alias("behind"), (-F.coalesce("wins", F.lit(0))).alias("lost"), "entrant_id", F.col("end.name").alias("name")).alias("d"))
    place = Window.partitionBy(*SEASON).orderBy("d")
    first_two = ranked.withColumn("place", F.row_number().over(place)).where("place <= 2").groupBy(*SEASON).agg(
        F.max(F.when(F.col("place") == 1, F.col("d"))).alias("a"), F.max(F.when(F.col("place") == 2, F.col("d"))).alias("b"))
    own = F.when(F.col("entrant_id") == F.col("a.entrant_id"), F.col("points"))
    by_round = points.join(first_two.select(*SEASON, "a"), SEASON).groupBy(*SEASON, "round").agg((F.max(own) >= F.max("points")).alias("leads"))
    lead = by_round.groupBy(*SEASON).agg(F.collect_list("round").alias("rounds"), F.max(F.when(~F.col("leads"), F.col("round"))).alias("lost"))
    led = lead.select(*SEASON, F.array_min(F.filter("rounds", lambda r: F.col("lost").isNull() | (r > F.col("lost")))).alias("led_from_round"))
    return first_two.join(led, SEASON).select(
        *SEASON, F.col("a.entrant_id").alias("champion_id"), F.col("a.name").alias("champion_name"), (-F.col("a.behind")).alias("points"),
        (-F.col("a.lost")).cast("bigint").alias("wins"), F.col("b.entrant_id").alias("runner_up_id"), F.col("b.name").alias("runner_up_name"),
        (F.col("b.behind") - F.col("a.behind")).alias("margin"), "led_from_round",
    )


def team_mate_gaps(current: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """How far apart team-mates started and finished on average, per season, team and pair of drivers.

    A gap is the place of ``mate_id`` less that of ``driver_id``, so above 0 the
    latter was ahead. Pit-lane starts (grid 0) have no grid gap, and retired
    cars no finishing gap; a mean over no races is NULL.
    """
    cars = current.groupBy("raceId", "constructorId", "driverId").agg(F.min_by(F.struct("grid", "position"), "resultId").alias("car"))
    # A team's cars in one race, a handful at most.
    entered = cars.groupBy("raceId", "constructorId").agg(F.sort_array(F.collect_list(F.struct("driverId", "car.grid", "car.position"))).alias("cars"))
    pairs = F.flatten(F.transform("cars", lambda a, i: F.transform(F.slice("cars", i + 2, F.size("cars")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    shared = entered.where(F.size("cars") > 1).select("raceId", "constructorId", F.inline(pairs)).join(races.select("raceId", *SEASON), "raceId")
    grid = F.when((F.col("a.grid") > 0) & (F.col("b.grid") > 0), F.col("b.grid") - F.col("a.grid"))
    finish = F.col("b.position") - F.col("a.position")
    table = shared.groupBy(*SEASON, "constructorId", F.col("a.driverId").alias("driver_id"), F.col("b.driverId").alias("mate_id")).agg(
        F.count("*").alias("shared_races"), F.count(grid).alias("grid_races"), F.avg(grid).alias("mean_grid_gap"),
        F.count(finish).alias("finish_races"), F.avg(finish).alias("mean_finish_gap"))
    names = lambda role: drivers.select(F.col("driverId").alias(f"{role}_id"), full_name().alias(f"{role}_name"))
    return table.join(names("driver"), "driver_id", "left").join(names("mate"), "mate_id", "left").select(
        *SEASON, "constructorId", "driver_id", "mate_id", "driver_name", "mate_name", "shared_races", "grid_races", "mean_grid_gap", "finish_races", "mean_finish_gap")


def circuit_speed_trends(current: DataFrame, races: DataFrame) -> DataFrame:
    """Mean and best fastest-lap speed per circuit and year, beside the circuit's previous year with speeds."""
    speeds = current.where(F.col("fastestLapSpeed").isNotNull() & ~F.isnan("fastestLapSpeed")).join(races.select("raceId", "circuitId", "year"), "raceId")
    table = speeds.groupBy("circuitId", "year").agg(
        F.count("*").alias("n_speeds"), F.avg("fastestLapSpeed").alias("mean_speed"), F.max("fastestLapSpeed").alias("best_speed"))
    earlier = Window.partitionBy("circuitId").orderBy("year")
    return table.withColumns({"previous_year": F.lag("year").over(earlier), "previous_mean_speed": F.lag("mean_speed").over(earlier)})


def pit_stop_outliers(stops: DataFrame, races: DataFrame, drivers: DataFrame, factor: float = 2.0) -> DataFrame:
    """Pit stops longer than ``factor`` times the median stop of their race, with year and names."""
    typical = F.median("milliseconds").over(Window.partitionBy("raceId"))
    long = stops.withColumn("typical_ms", typical).where(F.col("milliseconds") > factor * F.col("typical_ms"))
    return (
        long.join(races.select("raceId", "year", F.col("name").alias("raceName")), "raceId", "left")
        .join(drivers.select("driverId", full_name().alias("driverName")), "driverId", "left")
        .select("raceId", "driverId", "stop", "lap", "milliseconds", "typical_ms", "year", "raceName", "driverName")
    )


# Jobs over a raw feed root -------------------------------------------------


def run_season_points_progression(spark: SparkSession, root: str) -> DataFrame:
    feed = RaceFeed(spark, root)
    current = typed_results(feed.results(), ["raceId", "driverId", "constructorId", "points"])
    return season_points_progression(current, feed.races(), feed.drivers(), feed.constructors())


def _season_wins(spark: SparkSession, root: str, entrant: str) -> DataFrame:
    feed = RaceFeed(spark, root)
    winners = typed_results(feed.results(), ["raceId", entrant, "position"]).where("position = 1")
    return winners.join(feed.races().select("raceId", *SEASON), "raceId").groupBy(*SEASON, entrant).agg(F.count("*").alias("wins"))


def run_driver_title_races(spark: SparkSession, root: str) -> DataFrame:
    return driver_title_races(stored(run_season_points_progression(spark, root), "points-progression"), _season_wins(spark, root, "driverId"))


def run_constructor_title_races(spark: SparkSession, root: str) -> DataFrame:
    return constructor_title_races(stored(run_season_points_progression(spark, root), "points-progression"), _season_wins(spark, root, "constructorId"))


def run_team_mate_gaps(spark: SparkSession, root: str) -> DataFrame:
    feed = RaceFeed(spark, root)
    current = typed_results(feed.results(), ["raceId", "driverId", "constructorId", "grid", "position"])
    return team_mate_gaps(current, feed.races(), feed.drivers())


def run_circuit_speed_trends(spark: SparkSession, root: str) -> DataFrame:
    feed = RaceFeed(spark, root)
    return circuit_speed_trends(typed_results(feed.results(), ["raceId", "fastestLapSpeed"]), feed.races())


def run_pit_stop_outliers(spark: SparkSession, root: str) -> DataFrame:
    feed = RaceFeed(spark, root)
    return pit_stop_outliers(feed.distinct("pit_stops"), feed.races(), feed.drivers())


# Reference SQL (DuckDB) over the raw tables, used by the tests.

_NAME = r"regexp_replace({0}.forename, '^\s+|\s+$', '', 'g') || ' ' || regexp_replace({0}.surname, '^\s+|\s+$', '', 'g')"

_PROGRESSION = f"""
WITH typed AS ({TYPED_RESULTS_SQL}),
r AS (SELECT ra.seriesId, ra.year, ra.round, t.* FROM typed t JOIN races ra USING (raceId)),
rounds AS (SELECT DISTINCT seriesId, year, round FROM r),
entries AS (
  SELECT seriesId, year, round, 'driver' AS entrant_type, driverId AS entrant_id, points FROM r
  UNION ALL SELECT seriesId, year, round, 'constructor', constructorId, points FROM r
),
progression AS (
  SELECT s.seriesId, s.year, s.round, e.entrant_type, e.entrant_id,
    coalesce((sum(x.points)), 0) AS points
  FROM rounds s JOIN (SELECT DISTINCT seriesId, year, entrant_type, entrant_id FROM entries) e USING (seriesId, year)
  LEFT JOIN entries x ON x.seriesId = s.seriesId AND x.year = s.year AND x.entrant_type = e.entrant_type
    AND x.entrant_id = e.entrant_id AND x.round <= s.round
  GROUP BY ALL
)
"""

SEASON_POINTS_PROGRESSION_SQL = _PROGRESSION + f"""
SELECT p.seriesId, p.year, p.round, p.entrant_type, p.entrant_id,
  CASE WHEN entrant_type = 'driver' THEN {_NAME.format("d")} ELSE k.name END AS name, p.points
FROM progression p LEFT JOIN drivers d ON entrant_type = 'driver' AND d.driverId = entrant_id
LEFT JOIN constructors k ON entrant_type = 'constructor' AND k.constructorId = entrant_id
"""

DRIVER_TITLE_RACES_SQL = _PROGRESSION + f"""
, wins AS (SELECT seriesId, year, driverId, count(*) FILTER (WHERE position = 1) AS wins FROM r GROUP BY ALL),
ranked AS (
  SELECT p.*, w.wins, row_number() OVER (PARTITION BY p.seriesId, p.year ORDER BY p.points DESC, w.wins DESC, entrant_id) AS place
  FROM progression p JOIN wins w ON w.seriesId = p.seriesId AND w.year = p.year AND w.driverId = entrant_id
  WHERE entrant_type = 'driver' AND (p.seriesId, p.year, p.round) IN (SELECT (seriesId, year, max(round)) FROM rounds GROUP BY seriesId, year)
),
lead AS (
  SELECT p.seriesId, p.year, p.round, max(p.points) FILTER (WHERE p.entrant_id = c.entrant_id) >= max(p.points) AS leads
  FROM progression p JOIN ranked c ON c.place = 1 AND c.seriesId = p.seriesId AND c.year = p.year
  WHERE p.entrant_type = 'driver' GROUP BY ALL
)
SELECT a.seriesId, a.year, a.entrant_id AS champion_id, {_NAME.format("da")} AS champion_name, a.points, a.wins,
  b.entrant_id AS runner_up_id, {_NAME.format("db")} AS runner_up_name, a.points - b.points AS margin,
  (SELECT min(l.round) FROM lead l WHERE l.seriesId = a.seriesId AND l.year = a.year AND l.round > coalesce(
    (SELECT max(m.round) FROM lead m WHERE m.seriesId = a.seriesId AND m.year = a.year AND NOT m.leads), -1)) AS led_from_round
FROM ranked a LEFT JOIN ranked b ON b.place = 2 AND b.seriesId = a.seriesId AND b.year = a.year
LEFT JOIN drivers da ON da.driverId = a.entrant_id LEFT JOIN drivers db ON db.driverId = b.entrant_id
WHERE a.place = 1
"""

CONSTRUCTOR_TITLE_RACES_SQL = _PROGRESSION + """
, teams AS (SELECT * FROM progression WHERE entrant_type = 'constructor' AND year >= 1958),
wins AS (SELECT seriesId, year, constructorId AS entrant_id, count(*) FILTER (WHERE position = 1) AS wins FROM r GROUP BY ALL),
final AS (
  SELECT t.*, w.wins, row_number() OVER (PARTITION BY t.seriesId, t.year ORDER BY t.points DESC, w.wins DESC, t.entrant_id) AS place
  FROM teams t JOIN wins w USING (seriesId, year, entrant_id)
  WHERE t.round = (SELECT max(round) FROM rounds x WHERE x.seriesId = t.seriesId AND x.year = t.year)
),
behind AS (
  SELECT c.seriesId, c.year, max(c.round) AS round FROM teams c JOIN final f USING (seriesId, year, entrant_id)
  JOIN teams o ON o.seriesId = c.seriesId AND o.year = c.year AND o.round = c.round AND o.points > c.points
  WHERE f.place = 1 GROUP BY ALL
)
SELECT a.seriesId, a.year, a.entrant_id AS champion_id, ka.name AS champion_name, a.points, a.wins,
  b.entrant_id AS runner_up_id, kb.name AS runner_up_name, a.points - b.points AS margin,
  (SELECT min(x.round) FROM rounds x WHERE x.seriesId = a.seriesId AND x.year = a.year AND x.round > coalesce(h.round, -1)) AS led_from_round
FROM final a LEFT JOIN final b ON b.place = 2 AND b.seriesId = a.seriesId AND b.year = a.year
LEFT JOIN behind h ON h.seriesId = a.seriesId AND h.year = a.year
LEFT JOIN constructors ka ON ka.constructorId = a.entrant_id LEFT JOIN constructors kb ON kb.constructorId = b.entrant_id
WHERE a.place = 1
"""

TEAM_MATE_GAPS_SQL = f"""
WITH typed AS ({TYPED_RESULTS_SQL}),
cars AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY raceId, constructorId, driverId ORDER BY resultId) = 1),
pairs AS (
  SELECT ra.seriesId, ra.year, a.constructorId, a.driverId AS driver_id, b.driverId AS mate_id,
    CASE WHEN a.grid > 0 AND b.grid > 0 THEN b.grid - a.grid END AS grid_gap, b.position - a.position AS finish_gap
  FROM cars a JOIN cars b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId JOIN races ra ON ra.raceId = a.raceId
)
SELECT p.seriesId, p.year, p.constructorId, driver_id, mate_id, {_NAME.format("d")} AS driver_name, {_NAME.format("m")} AS mate_name,
  count(*) AS shared_races, count(grid_gap) AS grid_races, avg(grid_gap) AS mean_grid_gap, count(finish_gap) AS finish_races, avg(finish_gap) AS mean_finish_gap
FROM pairs p LEFT JOIN drivers d ON d.driverId = driver_id LEFT JOIN drivers m ON m.driverId = mate_id
GROUP BY p.seriesId, p.year, p.constructorId, driver_id, mate_id, driver_name, mate_name
"""

CIRCUIT_SPEED_TRENDS_SQL = f"""
WITH typed AS ({TYPED_RESULTS_SQL}),
s AS (
  SELECT circuitId, year, count(*) AS n_speeds, avg(fastestLapSpeed) AS mean_speed, max(fastestLapSpeed) AS best_speed
  FROM typed JOIN races USING (raceId) WHERE fastestLapSpeed IS NOT NULL AND NOT isnan(fastestLapSpeed) GROUP BY circuitId, year
)
SELECT *, lag(year) OVER w AS previous_year, lag(mean_speed) OVER w AS previous_mean_speed FROM s
WINDOW w AS (PARTITION BY circuitId ORDER BY year)
"""

PIT_STOP_OUTLIERS_SQL = f"""
WITH s AS (SELECT *, median(milliseconds) OVER (PARTITION BY raceId) AS typical_ms FROM (SELECT DISTINCT * FROM pit_stops))
SELECT s.raceId, s.driverId, s.stop, s.lap, s.milliseconds, s.typical_ms, ra.year, ra.name AS raceName, {_NAME.format("d")} AS driverName
FROM s LEFT JOIN races ra USING (raceId) LEFT JOIN drivers d USING (driverId) WHERE s.milliseconds > 2 * s.typical_ms
"""
