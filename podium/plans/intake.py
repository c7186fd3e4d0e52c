"""Taking in the results feed: from CSV files, and batch by batch into the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.scalars import NULL_TOKEN, parse_date
from podium.sources.csv import write_csv
from podium.sources.feed import RaceFeed
from podium.sources.results import TYPED_RESULTS_SQL, latest_versions, quarantine, type_results, typed_results
from podium.sources.schemas import RAW_TABLES
from podium.sources.updates import UpdateLog
from podium.sources.zones import scratch_path, stored, table_path, write_table

CHANGED = {"position": "int", "points": "double", "statusId": "bigint"}


def publish_csv(feed: RaceFeed, folder: str) -> RaceFeed:
    """Write every table of a feed as gzipped header CSV and return the feed that reads these files."""
    for name in RAW_TABLES:
        write_csv(feed.table(name), f"{folder}/{name}.csv", null=NULL_TOKEN, compression="gzip")
    return RaceFeed(feed.spark, folder, layout="{root}/{name}.csv")


def named_results(current: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame, status: DataFrame) -> DataFrame:
    """Typed results with the names of their race, driver, team and status; NULL where unknown."""
    text = lambda c: F.when(F.col(c) != NULL_TOKEN, F.col(c))
    race = races.select("raceId", text("name").alias("raceName"), parse_date("date").alias("raceDate"))
    driver = drivers.select("driverId", *[text(c).alias(c) for c in ("driverRef", "forename", "surname")], text("nationality").alias("driverNat"))
    team = constructors.select("constructorId", text("name").alias("constructorName"))
    named = current
    for table, key in ((race, "raceId"), (driver, "driverId"), (team, "constructorId"), (status.select("statusId", text("status").alias("status")), "statusId")):
        named = named.join(table, key, "left")
    looked_up = ["raceName", "raceDate", "driverRef", "forename", "surname", "driverNat", "constructorName", "status"]
    return named.select(*current.columns, *looked_up)


def run_csv_feed_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the feed as CSV, load it from there into typed tables, and return the named results.

    Rows with values that don't parse go to a quarantine table.
    """
    feed = publish_csv(RaceFeed(spark, root), scratch_path(spark, "csv-feed", out))
    tables = {name: feed.table(name) for name in RAW_TABLES if name != "results"}
    raw = stored(feed.results(), "csv-results")
    write_table(quarantine(raw), table_path(spark, "quarantine", "csv_results_unparseable", out))
    typed = {name: write_table(df, table_path(spark, "interim", f"csv_{name}", out)) for name, df in tables.items()}
    current = write_table(typed_results(raw), table_path(spark, "processed", "csv_results_typed", out))
    return named_results(current, typed["races"], typed["drivers"], typed["constructors"], typed["finish_status"])


class ResultsTable:
    """The stored typed results and the log of what restatements changed, merged batch by batch.

    A batch that runs again under its number leaves the same table and log; one
    that comes again under another number changes neither.
    """

    def __init__(self, spark: SparkSession, base: str, typed: DataFrame):
        schema = ", ".join(f"{c} {t}" for c, t in typed.dtypes)
        self.spark, self.base = spark, base
        self.current = UpdateLog(spark, f"{base}/current", ["resultId"], schema)

    def merge(self, raw: DataFrame, number: int) -> None:
        """Merge a batch of raw rows; batches come in order of ``loaded_at``."""
        versions = type_results(raw).dropDuplicates(["resultId", "loaded_at"])
        known = self.current.before(number)
        since = known.select("resultId", F.col("loaded_at").alias("_known"))
        fresh = stored(versions.join(since, "resultId", "left").where("_known is null or loaded_at > _known").drop("_known"), "fresh")
        replaced = known.join(fresh.select("resultId"), "resultId", "left_semi")
        both = fresh.withColumn("_new", F.lit(True)).unionByName(replaced.withColumn("_new", F.lit(False)))
        before = F.lag(F.struct("loaded_at", *CHANGED)).over(Window.partitionBy("resultId").orderBy("loaded_at"))
        changes = both.withColumn("_before", before).where("_new and _before is not null").select(
            "resultId", "loaded_at", F.col("_before.loaded_at").alias("previous_loaded_at"),
            *[c for name in CHANGED for c in (F.col(f"_before.{name}").alias(f"old_{name}"), F.col(name).alias(f"new_{name}"))],
        )
        changes.write.mode("overwrite").parquet(f"{self.base}/changes/batch={number}")
        self.current.write(latest_versions(fresh), number)

    def results(self) -> DataFrame:
        return self.current.before()

    def changes(self) -> DataFrame:
        """One row for each version that replaced an earlier one."""
        return self.spark.read.parquet(f"{self.base}/changes").drop("batch")


def run_results_merge(spark: SparkSession, root: str, batches: int = 3, out: str | None = None) -> DataFrame:
    """Merge the whole feed in batches by ``loaded_at`` and return the log of changes."""
    raw = RaceFeed(spark, root).results()
    table = ResultsTable(spark, scratch_path(spark, "results-merge", out), type_results(raw))
    at = F.unix_micros("loaded_at")
    cuts = raw.agg(F.percentile_approx(at, [i / batches for i in range(1, batches)])).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    for number, (low, high) in enumerate(zip(edges, edges[1:])):
        part = raw if low is None else raw.where(at > low)
        table.merge(part if high is None else part.where(at <= high), number)
    return table.changes()


# Reference SQL (DuckDB) over the raw tables, used by the tests.

RESULTS_CHANGES_SQL = f"""
WITH versions AS (
  {TYPED_RESULTS_SQL.replace("PARTITION BY resultId ORDER BY loaded_at DESC", "PARTITION BY resultId, loaded_at")}
)
SELECT * FROM (
  SELECT resultId, loaded_at, lag(loaded_at) OVER w AS previous_loaded_at,
    lag(position) OVER w AS old_position, position AS new_position,
    lag(points) OVER w AS old_points, points AS new_points,
    lag(statusId) OVER w AS old_statusId, statusId AS new_statusId
  FROM versions WINDOW w AS (PARTITION BY resultId ORDER BY loaded_at)
) WHERE previous_loaded_at IS NOT NULL
"""

NAMED_RESULTS_SQL = f"""
WITH typed AS ({TYPED_RESULTS_SQL})
SELECT t.*, nullif(ra.name, '\\N') AS raceName, TRY_CAST(ra.date AS DATE) AS raceDate, nullif(d.driverRef, '\\N') AS driverRef,
  nullif(d.forename, '\\N') AS forename, nullif(d.surname, '\\N') AS surname, nullif(d.nationality, '\\N') AS driverNat,
  nullif(k.name, '\\N') AS constructorName, nullif(s.status, '\\N') AS status
FROM typed t LEFT JOIN races ra USING (raceId) LEFT JOIN drivers d USING (driverId)
LEFT JOIN constructors k USING (constructorId) LEFT JOIN finish_status s USING (statusId)
"""
