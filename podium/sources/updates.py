"""Tables that batches keep up to date by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class UpdateLog:
    """A Parquet table kept by key: each micro-batch writes a folder with the new rows of the keys it changes.

    A key's row is the one of the latest batch. A batch that runs again after
    a failure reads the batches before it and replaces its own folder, so it
    leaves the same table. The folder ``<base>/batch=<n>`` is complete once
    Spark's writer has committed it; others are not read.

    After every ``compact_every`` batches the whole table is written under
    ``<base>/whole``, and earlier folders are no longer read. With ``buckets``,
    rows are filed by a hash of the first key column, and a reader that says
    which keys it needs reads only their buckets.
    """

    def __init__(self, spark: SparkSession, base: str, keys: list[str], schema: str, buckets: int = 0, compact_every: int = 16):
        self.spark, self.base, self.keys, self.schema = spark, base.rstrip("/"), keys, schema
        self.buckets, self.compact_every = buckets, compact_every
        self.columns = [c.split()[0] for c in schema.split(", ")]

    def _committed(self, folder: str) -> list[int]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch=*/_SUCCESS")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path) or []
        return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)

    def batches(self) -> list[int]:
        """The numbers of the committed batches, from the folders alone."""
        return self._committed(self.base)

    def _folders(self, batch: int | None) -> list[tuple[str, list[int]]]:
        """The folders that hold the table as it was before ``batch``: the last compacted one and those after it."""
        earlier = lambda numbers: [n for n in numbers if batch is None or n < batch]
        whole = earlier(self._committed(f"{self.base}/whole"))[-1:]
        later = [n for n in earlier(self.batches()) if not whole or n > whole[0]]
        return [(base, numbers) for base, numbers in ((f"{self.base}/whole", whole), (self.base, later)) if numbers]

    def holds_before(self, batch: int) -> bool:
        """Whether any batch was written before ``batch``."""
        return bool(self._folders(batch))

    def _bucket(self):
        return F.pmod(F.xxhash64(F.col(self.keys[0])), F.lit(self.buckets)).cast("int")

    def written(self, batch: int) -> DataFrame:
        """The rows that ``batch`` wrote."""
        return self.spark.read.schema(self.schema).parquet(f"{self.base}/batch={batch}")

    def before(self, batch: int | None = None, touching: DataFrame | None = None) -> DataFrame:
        """The current rows, or those that held before ``batch`` ran.

        With ``touching``, a frame with the first key column, at least the rows
        of its keys are returned, and only their buckets are read.
        """
        folders = self._folders(batch)
        if not folders:
            # Known to be empty before it runs, so that joins with it cost nothing.
            return self.spark.createDataFrame([], self.schema).where("false")
        filed = ", bucket int" if self.buckets else ""
        rows = None
        for base, numbers in folders:
            reader = self.spark.read.schema(f"{self.schema}{filed}, batch long").option("basePath", base)
            part = reader.parquet(*[f"{base}/batch={n}" for n in numbers])
            rows = part if rows is None else rows.unionByName(part)
        if self.buckets and touching is not None:
            # At most as many numbers as there are buckets.
            wanted = [r[0] for r in touching.select(self._bucket()).distinct().collect()]
            rows = rows.where(F.col("bucket").isin(wanted))
        if sum(len(numbers) for _, numbers in folders) == 1:
            # A single batch holds each key once.
            return rows.select(*self.columns)
        values = [c for c in self.columns if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("_r"))
        return latest.select(*[F.col(c) if c in self.keys else F.col(f"_r.{c}") for c in self.columns])

    def _save(self, rows: DataFrame, path: str) -> None:
        rows = rows.select(*self.columns)
        if self.buckets:
            rows.withColumn("bucket", self._bucket()).repartition("bucket").write.mode("overwrite").option("compression", "zstd").partitionBy("bucket").parquet(path)
        else:
            rows.write.mode("overwrite").option("compression", "zstd").parquet(path)

    def write(self, rows: DataFrame, batch: int) -> None:
        self._save(rows, f"{self.base}/batch={batch}")
        if sum(len(numbers) for _, numbers in self._folders(batch + 1)) > self.compact_every:
            self._save(self.before(batch + 1), f"{self.base}/whole/batch={batch}")
