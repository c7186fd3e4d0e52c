"""Where jobs write their tables.

Tables go under an output root with the zones ``raw``, ``interim`` and
``processed``. When the caller gives no root, the root is a folder inside the
session's checkpoint directory (``spark.checkpoint.dir``), which on a cluster
is shared storage that every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint directory, or None when unset."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def output_root(spark: SparkSession, root: str | None = None) -> str:
    """The root folder for written tables.

    ``root`` when given; else a folder in the session's checkpoint directory;
    else a folder in the session's warehouse directory.
    """
    if root:
        return root.rstrip("/")
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/podium"


def ensure_checkpoint_dir(spark: SparkSession, root: str | None = None) -> str:
    """The session's checkpoint directory, set under the output root only when unset."""
    found = checkpoint_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return found
    target = output_root(spark, root) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return target


def table_path(spark: SparkSession, zone: str, name: str, root: str | None = None) -> str:
    return f"{output_root(spark, root)}/{zone}/{name}"


def scratch_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh folder for one run, e.g. a stream's checkpoint location."""
    return f"{output_root(spark, root)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return the table read back.

    Overwrite makes a rerun after a failed or repeated run leave one copy of
    the rows. Reading the table back cuts the lineage, so later stages start
    from the stored files rather than recomputing the plan.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run in the session's checkpoint directory, which all executors share.

    The folder goes when the session's JVM ends, so that a result can still
    be read from it after the function that made it has returned.
    """
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/frames/{name}-{uuid.uuid4().hex}"
    java_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = java_path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(java_path)
    files.deleteOnExit(java_path)
    return path


def stored(df: DataFrame, name: str = "frame") -> DataFrame:
    """``df`` computed once, written to shared storage and read back.

    For frames that are read more than once (model fitting, several metrics).
    Nothing upstream runs twice, and a lost executor costs only the reading
    of its part. The files are packed tightly, as they are written over the network.
    """
    path = f"{fresh_folder(df.sparkSession, name)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
