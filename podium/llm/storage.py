"""Reading of the corpus tables, and tables that a job writes for itself and reads again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.sources.zones import fresh_folder, stored

__all__ = ["fresh_folder", "stored", "table"]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (a file or a folder of files) under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
