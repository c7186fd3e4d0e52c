"""Packs documents into training sequences without joining two documents.

A document's length in tokens is written as a sum of powers of two, longest
first: whole sequences of the longest length, then one piece for each binary
digit of the rest. Each piece is a sequence of its own, so that no sequence
crosses documents, and sequences of one length form a bucket whose batches
need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.storage import table
from podium.llm.tokens import encoder, grouped, tokenizer_path

PIECES = "doc_id {key}, start bigint, length bigint, doc_tokens bigint, ids binary"


def binary_lengths(total: int, longest: int) -> list[int]:
    """Powers of two, none over ``longest`` and in falling order, that add up to ``total``."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer: str, longest: int = 1024, end_id: int = 0) -> DataFrame:
    """One row for each piece of each document.

    ``doc_id``; ``start``, the document's ids before the piece; ``length``, a
    power of two up to ``longest`` (itself a power of two); ``doc_tokens``,
    the document's ids with ``end_id`` at their end; ``ids``, the piece's ids
    as little-endian unsigned 32-bit integers; ``sequence_id``, unique;
    ``offset``, the place in the sequence, always 0; ``bucket``, the binary
    logarithm of the length.

    A null text counts as empty and gives one piece that holds the end id.
    Rows with a null or repeated ``doc_id`` are packed each on their own. Other
    columns are ignored; an empty table gives no rows. Documents are packed
    where they are read: the work needs no shuffle, and a lost task packs the
    same rows again under the same sequence ids.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest length must be a power of two")
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encode = encoder(tokenizer).encode
        for batch in batches:
            for keys, texts in grouped(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                for key, text in zip(keys, texts):
                    ids = encode(text) + end
                    start, total = 0, len(ids) // 4
                    for length in binary_lengths(total, longest):
                        rows.append((key, start, length, total, ids[4 * start : 4 * (start + length)]))
                        start += length
                columns = zip(*rows)
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(columns, (batch.schema.types[0], *[pa.int64()] * 3, pa.binary()))],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    pieces = docs.select("doc_id", "text").mapInArrow(pack, PIECES.format(key=docs.schema["doc_id"].dataType.simpleString()))
    return pieces.withColumns({
        "sequence_id": F.monotonically_increasing_id(),
        "offset": F.lit(0).cast("bigint"),
        "bucket": F.log2("length").cast("int"),
    })


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write packed sequences with one folder for each length, for loaders that batch equal lengths."""
    packed.write.partitionBy("length").parquet(path)


def packed_report(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The layout of the packed corpus, with a checksum in place of each piece's ids."""
    return pack_documents(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket"
    )


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents cut into sequences of at most 1024 byte-level BPE tokens."""
    return packed_report(table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))
