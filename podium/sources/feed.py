"""The raw race feed: one table per folder or file, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.functions.scalars import NULL_TOKEN
from podium.sources import schemas
from podium.sources.csv import read_csv

# Columns whose values are equal on every copy of a row; deduplicating on them
# is cheaper than comparing whole rows and gives the same result.
COPY_KEYS = {
    "pit_stops": ["raceId", "driverId", "stop"],
    "driver_standings": ["driverStandingsId"],
    "constructor_standings": ["constructorStandingsId"],
}


class RaceFeed:
    """Reader of the raw tables stored under ``root``.

    ``layout`` maps a table name to its path; the default is
    ``{root}/{name}.parquet``, which may be a file or a folder of files. Paths
    that end in ``.csv`` are read as header CSV in which ``\\N`` is NULL.
    """

    def __init__(self, spark: SparkSession, root: str, layout: str = "{root}/{name}.parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout

    def path(self, name: str) -> str:
        return self.layout.format(root=self.root, name=name)

    def table(self, name: str) -> DataFrame:
        """A raw table, read with its declared schema (no inference)."""
        if self.layout.endswith(".csv"):
            return read_csv(self.spark, self.path(name), schemas.RAW_TABLES[name], null=NULL_TOKEN)
        return self.spark.read.schema(schemas.RAW_TABLES[name]).parquet(self.path(name))

    def distinct(self, name: str) -> DataFrame:
        """A raw table with repeated copies of a row counted once."""
        df = self.table(name)
        keys = COPY_KEYS.get(name)
        return df.dropDuplicates(keys) if keys else df.dropDuplicates()

    def results(self) -> DataFrame:
        return self.table("results")

    def races(self) -> DataFrame:
        return self.table("races")

    def drivers(self) -> DataFrame:
        return self.table("drivers")

    def constructors(self) -> DataFrame:
        return self.table("constructors")

    def finish_status(self) -> DataFrame:
        return self.table("finish_status")

    def constructor_results(self) -> DataFrame:
        return self.table("constructor_results")
