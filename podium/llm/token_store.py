"""Stores token ids compactly, with quick access to single short documents.

Layout of a store, a folder of Parquet files:

* ``dictionary``: one row with the hash and bytes of a zstandard dictionary,
  trained on serialized id arrays, which gives short documents the context
  they lack on their own;
* ``segments``: rows of up to about SEGMENT_BYTES of compressed documents in
  order of ``doc_id``. Each document is a zstandard frame of its own.
  ``doc_ids``, ``ends`` and ``counts`` index the frames, ``part`` and
  ``first_token`` place the segment in the corpus, and ``dictionary_hash``
  names the dictionary that its frames need.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.storage import fresh_folder, table
from podium.llm.tokens import encoder, grouped, tokenizer_path

SEGMENT_BYTES = 4_000_000
# The dictionary is trained on at most this many documents of at most this many characters.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 1000, 8000
DICTIONARY_BYTES = 64_000
LEVEL = 3
SEGMENTS = (
    "part bigint, segment bigint, first_token bigint, tokens bigint, width int, dictionary_hash string, "
    "doc_ids array<{key}>, ends array<bigint>, counts array<bigint>, frames binary"
)


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A zstandard dictionary for serialized ids, from a bounded sample of short documents.

    The sample is the documents whose ids hash lowest, so it doesn't depend on
    how the table is stored. Too few documents for a trained dictionary give
    their plain ids as its content; none give an empty dictionary.
    """
    import zstandard

    short = docs.where(F.char_length("text").between(1, SAMPLE_CHARS))
    chosen = short.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    sample = short.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
    texts = sorted(r["text"] for r in sample.limit(SAMPLE_DOCUMENTS).collect())
    encode = encoder(tokenizer)
    ids = [_serialized(encode.encode(t), _width(encode.vocabulary)) for t in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:
        return b"".join(ids)[-DICTIONARY_BYTES:]


def _width(vocabulary: int) -> int:
    return 2 if vocabulary <= 1 << 16 else 4


def _serialized(ids: bytes, width: int) -> bytes:
    import numpy as np

    return np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()


def _zstd_dictionary(content: bytes):
    import zstandard

    return zstandard.ZstdCompressionDict(content) if content else None


def write_store(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1) -> None:
    """Encode every whole text, append ``end_id`` to it and write a store to ``path``.

    A null text counts as empty. Rows with a null id come first, and rows that
    repeat are all kept. Other columns are ignored. An empty table gives a
    store without segments.
    """
    docs = docs.select("doc_id", "text")
    spark, content = docs.sparkSession, train_dictionary(docs, tokenizer)
    digest, end = hashlib.sha256(content).hexdigest(), end_id.to_bytes(4, "little")
    spark.createDataFrame([(digest, bytearray(content))], "hash string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def write(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import zstandard
        from pyspark import TaskContext

        encode, part = encoder(tokenizer), TaskContext.get().partitionId()
        width = _width(max(encode.vocabulary, end_id + 1))
        compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=_zstd_dictionary(content), write_dict_id=False).compress
        segment, first, keys, ends, counts, frames = 0, 0, [], [], [], bytearray()

        def row(key_type):
            values = [part, segment, first, sum(counts), width, digest, keys, ends, counts, bytes(frames)]
            kinds = [*[pa.int64()] * 4, pa.int32(), pa.string(), pa.list_(key_type), *[pa.list_(pa.int64())] * 2, pa.binary()]
            names = "part segment first_token tokens width dictionary_hash doc_ids ends counts frames".split()
            return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds)], names=names)

        for batch in batches:
            key_type = batch.schema.types[0]
            for group, texts in grouped(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for key, text in zip(group, texts):
                    ids = encode.encode(text) + end
                    frames += compress(_serialized(ids, width))
                    keys.append(key), ends.append(len(frames)), counts.append(len(ids) // 4)
                    if len(frames) >= SEGMENT_BYTES:
                        yield row(key_type)
                        segment, first, keys, ends, counts, frames = segment + 1, first + sum(counts), [], [], [], bytearray()
        if keys:
            yield row(key_type)

    schema = SEGMENTS.format(key=docs.schema["doc_id"].dataType.simpleString())
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # The frames are compressed already.
    ordered.mapInArrow(write, schema).write.option("compression", "uncompressed").parquet(f"{path}/segments")


def read_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of the stored documents.

    ``start`` counts the ids of all documents before; ``ids`` are
    little-endian unsigned 32-bit integers. With ``doc_ids``, only segments
    that hold one of them are read, and only their frames are decompressed.
    """
    segments = spark.read.parquet(f"{path}/segments")
    totals = segments.groupBy("part").agg(F.sum("tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition that wrote, so the table fits any executor.
    places = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    kept = spark.read.parquet(f"{path}/dictionary").first()
    digest, content, wanted = kept["hash"], bytes(kept["content"]), None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        key = segments.schema["doc_ids"].dataType.elementType
        segments = segments.where(F.arrays_overlap("doc_ids", F.array(*[F.lit(i).cast(key) for i in wanted])))

    def read(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        import zstandard

        decompress = zstandard.ZstdDecompressor(dict_data=_zstd_dictionary(content)).decompress
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_hash"] != digest:
                    raise ValueError(f"segment {row['part']}/{row['segment']} needs another dictionary")
                start, begin, out, size = row["part_start"] + row["first_token"], 0, [], 0
                frames, kinds = row["frames"], (batch.schema.field("doc_ids").type.value_type, pa.int64(), pa.int64(), pa.binary())
                batch_of = lambda rows: pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc_id", "start", "n_tokens", "ids"])
                for key, end, count in zip(row["doc_ids"], row["ends"], row["counts"]):
                    if wanted is None or key in wanted:
                        ids = np.frombuffer(decompress(frames[begin:end]), f"<u{row['width']}").astype("<u4").tobytes()
                        out.append((key, start, count, ids))
                        size += len(ids)
                        if size > SEGMENT_BYTES:
                            yield batch_of(out)
                            out, size = [], 0
                    begin, start = end, start + count
                if out:
                    yield batch_of(out)

    key = segments.schema["doc_ids"].dataType.elementType.simpleString()
    placed = segments.join(F.broadcast(places), "part")
    return placed.mapInArrow(read, f"doc_id {key}, start bigint, n_tokens bigint, ids binary")


def run_token_store(spark: SparkSession, root: str) -> DataFrame:
    """All documents written to a token store, and what the store gives back for each."""
    path = fresh_folder(spark, "token-store")
    write_store(table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"), path)
    return read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
