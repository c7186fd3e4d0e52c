"""Keeps the driver feature table up to date as results and restatements arrive.

A new result reaches further than its own row: a race time changes the mean
that fills its race's gaps, and a finish is a feature of the driver's next
three rows. Each refresh follows these paths: from new results to their races,
from these to the drivers who took part, and computes only their rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.plans.drivers import DRIVER_FEATURES_SQL, JOINED_COLUMNS, RESULT_COLUMNS, driver_features, driver_results_clean, driver_results_joined
from podium.sources.feed import RaceFeed
from podium.sources.results import latest_versions, type_results
from podium.sources.updates import UpdateLog
from podium.sources.zones import scratch_path, stored

SINCE = "2015-01-01 00:00:00+00:00"


def _schema(rows: DataFrame) -> str:
    return ", ".join(f"{c} {t}" for c, t in rows.dtypes)


class FeatureTable:
    """The stored driver features under ``base``, with the current results they were made from.

    A refresh adds the results that it found new, with the race and driver
    they had before, and the feature rows that differ. One that stopped halfway
    runs again under its number and leaves the same tables; one with rows that
    are known already changes nothing. Tables other than the results must be
    complete from the start.

    With ``buckets``, features are filed by driver, and a refresh reads only
    the buckets of its drivers. The drivers of one race lie in half of 32
    buckets, so this is worth its shuffle only where refreshes are smaller.
    """

    def __init__(self, feed: RaceFeed, base: str, buckets: int = 0):
        self.spark, self.base, self.feed = feed.spark, base.rstrip("/"), feed
        results = self._typed(feed.results())
        clean = driver_results_clean(self._joined(results))
        self.results = UpdateLog(self.spark, f"{self.base}/results", ["resultId"], f"{_schema(results)}, old_race bigint, old_driver bigint")
        self.table = UpdateLog(self.spark, f"{self.base}/features", ["driverId", "resultId"], f"{_schema(driver_features(clean))}, gone boolean, change string", buckets)

    @staticmethod
    def _typed(raw: DataFrame) -> DataFrame:
        return type_results(raw.select("resultId", *RESULT_COLUMNS, "loaded_at"))

    def _joined(self, results: DataFrame, races: DataFrame | None = None) -> DataFrame:
        """The joined driver results; with ``races``, only their rows of the other tables take part."""
        some = lambda name: self.feed.table(name) if races is None else self.feed.table(name).join(races, "raceId", "left_semi")
        return driver_results_joined(results, some("races"), some("driver_standings"), some("constructor_standings"), some("pit_stops"))

    def features(self) -> DataFrame:
        """The current feature table."""
        return self.table.before().where("not gone").drop("gone", "change")

    def changes(self, number: int) -> DataFrame:
        """``resultId``, ``change`` ('new', 'removed' or 'changed'), ``raceId`` and ``driverId`` of the rows that a refresh changed."""
        return self.table.written(number).where("change is not null").select("resultId", "change", "raceId", "driverId")

    def refresh(self, raw: DataFrame, number: int) -> DataFrame:
        """Bring the table up to date with new raw result rows and return what changed."""
        known = self.results.before(number).drop("old_race", "old_driver")
        earlier = known.select("resultId", F.col("raceId").alias("old_race"), F.col("driverId").alias("old_driver"), F.col("loaded_at").alias("_known_at"))
        newest = latest_versions(self._typed(raw)).join(earlier, "resultId", "left").where("_known_at is null or loaded_at > _known_at")
        self.results.write(newest, number)
        fresh = self.results.written(number)

        current, races, before = fresh.select(*known.columns), None, self.table.before(number)
        if self.results.holds_before(number):
            races = stored(fresh.select("raceId").union(fresh.select("old_race")).where("raceId is not null").distinct(), "touched-races")
            others = known.join(races, "raceId", "left_semi").join(fresh, "resultId", "left_anti")
            current = current.unionByName(others)
            drivers = stored(current.select("driverId").union(fresh.select("old_driver").where("old_driver is not null")).distinct(), "touched-drivers")
            before = stored(self.table.before(number, drivers).join(drivers, "driverId", "left_semi").where("not gone"), "features-before")
        clean = stored(driver_results_clean(self._joined(current, races)), "touched-clean").select(*JOINED_COLUMNS)
        careers = clean if races is None else before.select(*JOINED_COLUMNS).join(races, "raceId", "left_anti").unionByName(clean)
        after = driver_features(careers)

        old, new = (rows.select("resultId", F.struct(*after.columns).alias(name)) for rows, name in ((before, "old"), (after, "new")))
        differing = old.join(new, "resultId", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
        change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "removed").otherwise("changed")
        row = lambda of, gone, what: F.struct(*[F.col(f"{of}.{c}").alias(c) for c in after.columns], F.lit(gone).alias("gone"), what.alias("change"))
        # A row that went, or went to another driver, leaves the one it was filed under.
        left = F.col("old").isNotNull() & (F.col("new").isNull() | (F.col("new.driverId") != F.col("old.driverId")))
        rows = F.array(F.when(F.col("new").isNotNull(), row("new", False, change)), F.when(left, row("old", True, F.when(F.col("new").isNull(), change))))
        self.table.write(differing.select(F.inline(F.array_compact(rows))), number)
        return self.changes(number)


def run_driver_features_refresh(spark: SparkSession, root: str, since: str = SINCE, out: str | None = None) -> DataFrame:
    """Build the table from results loaded before ``since``, refresh it with the others, and return what changed."""
    feed = RaceFeed(spark, root)
    table, early = FeatureTable(feed, scratch_path(spark, "driver-features", out)), F.col("loaded_at") < F.lit(since).cast("timestamp")
    table.refresh(feed.results().where(early), 0)
    return table.refresh(feed.results().where(~early), 1)


# Reference SQL (DuckDB) over the raw tables: both states are computed in full and compared.

_EARLY = f"(SELECT * FROM results WHERE loaded_at < TIMESTAMPTZ '{SINCE}') AS early"

DRIVER_FEATURES_REFRESH_SQL = f"""
WITH old AS ({DRIVER_FEATURES_SQL.replace("FROM results", f"FROM {_EARLY}")}), new AS ({DRIVER_FEATURES_SQL})
SELECT coalesce(new.resultId, old.resultId) AS resultId,
  CASE WHEN old.resultId IS NULL THEN 'new' WHEN new.resultId IS NULL THEN 'removed' ELSE 'changed' END AS change,
  coalesce(new.raceId, old.raceId) AS raceId, coalesce(new.driverId, old.driverId) AS driverId
FROM old FULL JOIN new USING (resultId) WHERE old IS DISTINCT FROM new
"""
