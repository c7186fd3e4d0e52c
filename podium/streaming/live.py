"""Live standings and pit-stop summaries with Structured Streaming.

Results arrive as files in any order and may restate an earlier result. Each
micro-batch compares its results with the stored newest version of each and
corrects the season totals that change; exact repeats and versions older than
the stored one change nothing, and no row is dropped for lateness. Versions
and totals are tables kept by key (``UpdateLog``), to which a batch writes only
what it changes, and which a batch that runs again leaves as they were.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.scalars import round_half_up
from podium.sources import schemas
from podium.sources.feed import RaceFeed
from podium.sources.results import TYPED_RESULTS_SQL, latest_versions, type_results
from podium.sources.updates import UpdateLog
from podium.sources.zones import output_root


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    The file stream source takes a folder, or a glob; a glob lets the same
    job watch a landing folder or a single file.
    """
    p = path.rstrip("/")
    return p[:-1] + "[" + p[-1] + "]"


def read_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(exact_glob(path))


VERSIONS = "resultId long, loaded_us long, seriesId long, year int, driverId long, constructorId long, points double, win int"


def fold_results(versions: UpdateLog, totals: UpdateLog, races: DataFrame):
    """A foreachBatch function that keeps each result's newest version and the season totals.

    Of a batch, the newest version of each result counts if it is newer than
    the stored one. Its points are added to its season, those of the version
    it replaces taken away, and only the totals touched by this are written.
    """
    sums = [c.split()[0] for c in totals.schema.split(", ") if c.split()[0] not in totals.keys]

    def fold(batch: DataFrame, number: int) -> None:
        typed = type_results(batch).select(
            "resultId", "raceId", "driverId", "constructorId", F.unix_micros("loaded_at").alias("loaded_us"),
            F.coalesce("points", F.lit(0.0)).alias("points"), F.when(F.col("position") == 1, 1).otherwise(0).alias("win"),
        )
        newest = latest_versions(typed, version="loaded_us").join(races.select("raceId", "seriesId", "year"), "raceId", "left")
        stored_before = versions.before(number)
        known = stored_before.select("resultId", F.col("loaded_us").alias("_known"))
        versions.write(newest.join(known, "resultId", "left").where("_known is null or loaded_us > _known"), number)
        fresh = batch.sparkSession.read.schema(versions.schema).parquet(f"{versions.base}/batch={number}")
        replaced = stored_before.join(fresh.select("resultId"), "resultId", "left_semi")

        def counted(rows: DataFrame, sign: int) -> DataFrame:
            # A result of an unknown race counts for no season.
            values = [F.lit(sign).cast("long"), sign * F.col("points"), (sign * F.col("win")).cast("long")]
            return rows.where("seriesId is not null").select(*totals.keys, *[v.alias(c) for v, c in zip(values, sums)])

        change = counted(fresh, 1).unionByName(counted(replaced, -1))
        touched = totals.before(number).join(change.select(*totals.keys).distinct(), totals.keys, "left_semi")
        totals.write(touched.unionByName(change).groupBy(*totals.keys).agg(*[F.sum(c).alias(c) for c in sums]), number)

    return fold


def _location(spark: SparkSession, out: str | None, name: str, source: str) -> str:
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark, out)}/live/{name}/{tag}"


def _run(stream: DataFrame, mode: str, each_batch, checkpoint: str, timeout: float | None) -> None:
    """Process all files now present; raise TimeoutError if that takes more than ``timeout`` seconds."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    if not query.awaitTermination(timeout) and timeout is not None:
        query.stop()
        raise TimeoutError(f"the stream was not done after {timeout} s; a rerun goes on from its checkpoint")


# Per entity: the key of its totals, their columns, and the count that is 0 once no result is left.
STANDINGS = {
    "driver": (["seriesId", "year", "driverId"],
               "seriesId long, year int, driverId long, starts long, points double, wins long", "starts"),
    "constructor": (["seriesId", "year", "constructorId"],
                    "seriesId long, year int, constructorId long, entries long, points double, wins long", "entries"),
}


def live_standings(
    spark: SparkSession, results_path: str, races: DataFrame, entity: str, location: str,
    files_per_trigger: int | None = None, timeout: float | None = None,
) -> DataFrame:
    """Run the standings stream over all files now present and return the current table.

    ``location`` holds the checkpoint, the newest version of each result and
    the totals; rerunning with the same location resumes from the checkpoint
    and only reads new files.
    """
    keys, schema, alive = STANDINGS[entity]
    versions = UpdateLog(spark, f"{location}/versions", ["resultId"], VERSIONS)
    totals = UpdateLog(spark, f"{location}/table", keys, schema)
    stream = read_stream(spark, results_path, schemas.RESULTS, files_per_trigger)
    _run(stream, "append", fold_results(versions, totals, races), f"{location}/checkpoint", timeout)
    return totals.before().where(F.col(alive) > 0)


PIT_SUMMARY_SCHEMA = (
    "raceId long, driverId long, totPitstopDur long, avgPitstopDur double, countPitstops long, firstPitstopLap int"
)


def live_pit_stop_summary(
    spark: SparkSession, stops_path: str, location: str,
    files_per_trigger: int | None = None, timeout: float | None = None,
) -> DataFrame:
    """Per race and driver pit-stop totals, kept current as stop records stream in.

    Repeated stop records are dropped by a stateful deduplication on the stop
    key (no watermark, so a repeat is recognised however late); a streaming
    aggregate in update mode emits the changed (race, driver) totals each batch.
    """
    table = UpdateLog(spark, f"{location}/table", ["raceId", "driverId"], PIT_SUMMARY_SCHEMA)
    stops = read_stream(spark, stops_path, schemas.PIT_STOPS, files_per_trigger)
    totals = (
        stops.dropDuplicates(["raceId", "driverId", "stop"])
        .groupBy("raceId", "driverId")
        .agg(F.sum("milliseconds").alias("_sum"), F.count(F.lit(1)).alias("countPitstops"),
             F.min("lap").alias("firstPitstopLap"))
        .select(
            "raceId", "driverId",
            F.col("_sum").cast("long").alias("totPitstopDur"),
            round_half_up(F.col("_sum") / F.col("countPitstops")).alias("avgPitstopDur"),
            "countPitstops", "firstPitstopLap",
        )
    )
    _run(totals, "update", table.write, f"{location}/checkpoint", timeout)
    return table.before()


# Jobs over a raw feed root -------------------------------------------------------

def run_live_driver_standings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    feed = RaceFeed(spark, root)
    loc = _location(spark, out, "driver_standings", feed.path("results"))
    return live_standings(spark, feed.path("results"), feed.races(), "driver", loc)


def run_live_constructor_standings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    feed = RaceFeed(spark, root)
    loc = _location(spark, out, "constructor_standings", feed.path("results"))
    return live_standings(spark, feed.path("results"), feed.races(), "constructor", loc)


def run_live_pit_stop_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    feed = RaceFeed(spark, root)
    loc = _location(spark, out, "pit_stop_summary", feed.path("pit_stops"))
    return live_pit_stop_summary(spark, feed.path("pit_stops"), loc)


# Reference SQL (DuckDB) over the raw tables: the same totals computed in batch
# over the current results, which the streams must equal once all files arrived.

LIVE_DRIVER_STANDINGS_SQL = f"""
WITH typed AS ({TYPED_RESULTS_SQL})
SELECT ra.seriesId, ra.year, t.driverId, count(*) AS starts, sum(coalesce(t.points, 0)) AS points,
  count(*) FILTER (WHERE t.position = 1) AS wins
FROM typed t JOIN races ra USING (raceId) GROUP BY ra.seriesId, ra.year, t.driverId
"""

LIVE_CONSTRUCTOR_STANDINGS_SQL = f"""
WITH typed AS ({TYPED_RESULTS_SQL})
SELECT ra.seriesId, ra.year, t.constructorId, count(*) AS entries, sum(coalesce(t.points, 0)) AS points,
  count(*) FILTER (WHERE t.position = 1) AS wins
FROM typed t JOIN races ra USING (raceId) GROUP BY ra.seriesId, ra.year, t.constructorId
"""

LIVE_PIT_STOP_SUMMARY_SQL = """
SELECT raceId, driverId, round(sum(milliseconds))::BIGINT AS totPitstopDur, round(avg(milliseconds)) AS avgPitstopDur,
  count(DISTINCT stop) AS countPitstops, min(lap) AS firstPitstopLap
FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY raceId, driverId
"""
