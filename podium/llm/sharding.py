"""Cuts a corpus into contiguous shards of nearly equal bytes.

Rows are put in order of ``doc_id`` over range partitions. Each partition
counts its own rows and bytes; the totals of the partitions, one small row
each, give every partition its place in the whole, and so every row its
global prefix sum. Shards end where that sum passes equal parts of the total.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.storage import stored, table

# Bytes that a stored record takes besides its text.
RECORD_OVERHEAD = 16


def prefix_sums(df: DataFrame, key: str, value: str) -> DataFrame:
    """``df`` with ``row_index`` (from 0) and ``before``, the sum of ``value`` over all earlier rows.

    The order is by ``key``, nulls first; rows with equal keys are ordered by
    the other columns. ``value`` must not be null. The rows are written once,
    as range bounds come from a sample and must not change between reads.
    """
    order = [key, *[c for c in df.columns if c != key]]

    def count(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        part, rows, total = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            values = batch.column(batch.schema.get_field_index(value)).to_numpy(zero_copy_only=False)
            sums = total + np.cumsum(values, dtype=np.int64)
            extra = [np.full(len(values), part), rows + np.arange(len(values)), sums - values]
            yield pa.record_batch([*batch.columns, *[pa.array(x, pa.int64()) for x in extra]], names=[*batch.schema.names, "_part", "_row", "_sum"])
            if len(values):
                rows, total = rows + len(values), int(sums[-1])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema) + ", _part bigint, _row bigint, _sum bigint"
    ordered = stored(df.repartitionByRange(key).sortWithinPartitions(*order).mapInArrow(count, schema), "prefix-sums")
    totals = ordered.groupBy("_part").agg(F.count("*").alias("_n"), F.sum(value).alias("_v"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select("_part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_n", "_v")])
    # One row for each partition, so the table fits any executor.
    return ordered.join(F.broadcast(places), "_part").select(
        *df.columns, (F.col("_row") + F.col("_n")).alias("row_index"), (F.col("_sum") + F.col("_v")).alias("before")
    )


def balanced_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    ``size`` is the text's UTF-8 bytes (none for a null text) plus
    RECORD_OVERHEAD. A document goes to the shard in which the middle of its
    bytes falls, so shards differ from an equal part by less than their first
    and last documents. ``slot`` is the place in the shard, from 0. With fewer documents
    than shards, or one document longer than a shard, some shards stay empty.
    Null ids come first; rows that repeat are all kept. Other columns are
    ignored; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = prefix_sums(sized, "doc_id", "size")
    total = placed.agg(F.sum("size").alias("total"))
    cut = placed.crossJoin(F.broadcast(total)).withColumn(
        "shard", F.least(F.lit(shards - 1), F.expr(f"((2 * before + size) * {shards}) div (2 * total)")).cast("int")
    )
    first = cut.groupBy("shard").agg(F.min("row_index").alias("first"))
    return cut.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row_index") - F.col("first")).alias("slot")
    )


def run_sharding(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, in order of their ids."""
    return balanced_shards(table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
