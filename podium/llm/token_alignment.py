"""Aligns two tokenizers over a corpus and counts which of their ids go together.

A link is a pair of tokens, one of each tokenizer, whose bytes overlap in a
document. To learn how many documents hold each pair of ids, the corpus is
counted like an external sort:

1. Documents are read in chunks. A chunk's pair-document records are cut by the
   first tokenizer's id into PARTS radix partitions, each a run sorted by pair
   and compressed.
2. The runs of a partition are merged through a heap, FAN_IN at a time, until one
   run holds each pair's count.
3. That run is in order of the first tokenizer's id, so a pass over it gives
   each id's highest count, and every chunk's records are read once more to add
   up what their documents get from them.

A task holds one chunk, or a bounded group of runs, however often a pair occurs.
"""

from __future__ import annotations

import hashlib
import heapq
import io
from array import array
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.storage import stored, table
from podium.llm.tokens import BYTE_SYMBOLS, encoder, grouped, tokenizer_path

PARTS = 16
FAN_IN = 128
# Characters of the documents in a chunk; a longer document is a chunk of its own.
CHUNK_CHARS = 4_000_000
# Records of a run that are decompressed at a time while runs are merged.
BLOCK = 4096

MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
CHUNKS = (
    "chunk bigint, doc int, doc_id {key}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "part int, counts binary, documents binary"
)


class Aligner:
    """Both tokenizers with the bytes that each of their ids stands for."""

    def __init__(self, byte_level: str, pieces: str):
        import numpy as np
        import sentencepiece
        from tokenizers import Tokenizer

        self.encode_a = encoder(byte_level).encode
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=pieces)
        # Characters that stand for themselves are missing from the list of spelled-out bytes.
        spelled = {chr(b): b for b in range(256)} | {chr(symbol): b for b, symbol in BYTE_SYMBOLS.items()}
        vocabulary = Tokenizer.from_file(byte_level).get_vocab()
        self.bytes_a = [b""] * (1 + max(vocabulary.values()))
        for entry, i in vocabulary.items():
            self.bytes_a[i] = bytes(spelled[c] for c in entry) if all(c in spelled for c in entry) else entry.encode()
        self.bytes_b = [self._piece_bytes(i) for i in range(self._pieces.vocab_size())]
        self.length_a, self.length_b = (np.array([len(x) for x in side], np.int64) for side in (self.bytes_a, self.bytes_b))
        ids = range(max(len(self.bytes_a), len(self.bytes_b)))
        self.spelling = np.array([[f"{i}{mark}".encode() for i in ids] for mark in ",|;"], object)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def tokens(self, texts: list[str]) -> tuple[list, list]:
        """Each text's ids by both tokenizers, or two empty arrays if one of them loses bytes."""
        import numpy as np

        side_a, side_b = [], []
        for text, b in zip(texts, self._pieces.encode(texts, num_threads=1)):
            whole = b" " + text.encode()
            a = np.frombuffer(self.encode_a(" " + text), "<u4") if text else []
            spelled = (b"".join(map(table.__getitem__, ids)) for table, ids in ((self.bytes_b, b), (self.bytes_a, a)))
            exact = all(s == whole for s in spelled)
            side_a.append(np.asarray(a if exact else [], np.int64))
            side_b.append(np.asarray(b if exact else [], np.int64))
        return side_a, side_b

    def align(self, texts: list[str]) -> tuple[dict[str, list], object, object]:
        """For each text its measures and the digest of its groups; for each link its pair of ids and its text's number."""
        import numpy as np

        each_a, each_b = self.tokens(texts)
        n_a, n_b = (np.array([len(x) for x in side], np.int64) for side in (each_a, each_b))
        a, b = np.concatenate(each_a), np.concatenate(each_b)
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        # Between two neighbouring ends lies one token of each side, so every end stands for one link.
        ends = np.union1d(ends_a, ends_b)
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        shared = ends[(ends_a[at_a] == ends) & (ends_b[at_b] == ends)] if len(ends) else ends
        last_a = np.cumsum(n_a)
        text_of = lambda tokens: np.searchsorted(last_a, tokens, "right")
        link_text = text_of(at_a)
        group_text = text_of(np.searchsorted(ends_a, shared))
        count = lambda which: np.bincount(which, minlength=len(texts))
        found = {"n_a": n_a, "n_b": n_b, "n_groups": count(group_text), "n_links": count(link_text)}
        found["groups_sha256"] = self._digests(a, b, ends_a, ends_b, shared, n_a + n_b)
        return {k: list(v) for k, v in found.items()}, a[at_a] << 32 | b[at_b], link_text

    def _digests(self, a, b, ends_a, ends_b, shared, sizes) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        import numpy as np

        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        before_b = np.searchsorted(group_b, np.arange(len(shared)))
        upto_a = np.searchsorted(group_a, np.arange(len(shared)), "right")
        spelled = np.empty(len(a) + len(b), object)
        closes = lambda ends: np.isin(ends, shared, assume_unique=True).astype(np.int8)
        spelled[np.arange(len(a)) + before_b[group_a]] = self.spelling[closes(ends_a), a]
        spelled[np.arange(len(b)) + upto_a[group_b]] = self.spelling[2 * closes(ends_b), b]
        ends = np.cumsum(sizes)
        return [hashlib.sha256(b"".join(spelled[e - n : e])[:-1]).hexdigest() if n else "" for e, n in zip(ends, sizes)]


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """The aligner of two tokenizer files, one for each worker process."""
    return Aligner(byte_level, pieces)


def packed(*columns) -> bytes:
    """Integer columns of one length as a compressed array of little-endian records."""
    import numpy as np
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress(np.stack(columns, axis=1).astype("<i8").tobytes())


def unpacked(run: bytes, width: int):
    """The records of a run as the columns of an array."""
    import numpy as np
    import zstandard

    with zstandard.ZstdDecompressor().stream_reader(run) as reader:
        return np.frombuffer(reader.read(), "<i8").reshape(-1, width).T


def chunk_runs(pairs, texts) -> Iterator[tuple[int, bytes, bytes]]:
    """The runs of a chunk, given each link's pair of ids and document.

    For each radix partition: pairs with the number of documents that hold
    them, in order; and for each pair and document the number of links.
    """
    import numpy as np

    distinct, which = np.unique(pairs, return_inverse=True)
    held, links = np.unique(which << 32 | texts, return_counts=True)
    which, texts = held >> 32, held & 0xFFFFFFFF
    parts = (distinct >> 32) % PARTS
    holders = np.bincount(which, minlength=len(distinct))
    part_of = parts[which]
    for part in np.unique(parts):
        mine, rows = parts == part, part_of == part
        yield int(part), packed(distinct[mine], holders[mine]), packed(texts[rows], links[rows])


def aligned_chunks(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Two kinds of rows: documents with their measures, and the runs of each chunk (``part`` not null)."""
    schema = CHUNKS.format(key=docs.schema["doc_id"].dataType.simpleString())
    names = [c.split()[0] for c in schema.split(", ")]

    def align(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            kinds = [pa.int64(), pa.int32(), batch.schema.types[0], *[pa.int64()] * 4, pa.string(), pa.int32(), pa.binary(), pa.binary()]

            def rows(count, **columns):
                return pa.record_batch([pa.array(columns.get(n, [None] * count), k) for n, k in zip(names, kinds)], names=names)

            for keys, texts in grouped(batch.column(0).to_pylist(), batch.column(1).to_pylist(), CHUNK_CHARS):
                measures, pairs, link_text = aligner(byte_level, pieces).align(texts)
                yield rows(len(keys), chunk=[chunk] * len(keys), doc=range(len(keys)), doc_id=keys, **measures)
                if runs := list(chunk_runs(pairs, link_text)):
                    parts, counts, documents = zip(*runs)
                    yield rows(len(runs), chunk=[chunk] * len(runs), part=parts, counts=counts, documents=documents)
                chunk += 1

    return docs.select("doc_id", "text").mapInArrow(align, schema)


def _records(run: bytes) -> Iterator[tuple[int, int]]:
    """A run's pairs and counts in order, with one block of them in memory."""
    import numpy as np
    import zstandard

    with zstandard.ZstdDecompressor().stream_reader(run) as reader:
        while block := reader.read(16 * BLOCK):
            yield from map(tuple, np.frombuffer(block, "<i8").reshape(-1, 2).tolist())


def merged_run(runs: list[bytes]) -> bytes:
    """Merge sorted runs through a heap into one in which each pair has the sum of its counts."""
    import zstandard

    out, block = io.BytesIO(), array("q")
    with zstandard.ZstdCompressor(level=1).stream_writer(out, closefd=False) as writer:
        current, total = None, 0
        for pair, count in heapq.merge(*map(_records, runs)):
            if pair != current:
                if current is not None:
                    block.extend((current, total))
                if len(block) >= 2 * BLOCK:
                    writer.write(block.tobytes())
                    block = array("q")
                current, total = pair, 0
            total += count
        if current is not None:
            block.extend((current, total))
        writer.write(block.tobytes())
    return out.getvalue()


def pair_counts(runs: DataFrame, chunks: int) -> DataFrame:
    """``part`` and ``totals``, the run of all pairs of that partition with their number of documents."""
    import pyarrow as pa

    def merge(group: pa.Table) -> pa.Table:
        run = merged_run(group.column("counts").to_pylist())
        return pa.table({"part": group.column("part")[:1], "slice": group.column("slice")[:1], "counts": pa.array([run], pa.binary())})

    slices = chunks
    runs = runs.select("part", F.col("chunk").alias("slice"), "counts")
    while True:
        slices = -(-slices // FAN_IN)
        fewer = runs.withColumn("slice", F.pmod(F.xxhash64("slice"), F.lit(slices)))
        runs = fewer.groupBy("part", "slice").applyInArrow(merge, "part int, slice bigint, counts binary")
        if slices == 1:
            break
    return runs.select("part", F.col("counts").alias("totals"))


def contributions(runs: DataFrame, totals: DataFrame, chunks: int) -> DataFrame:
    """What each document gets from the corpus-wide counts of its links: ``n_best`` and ``count_sum``."""
    import pyarrow as pa

    schema = pa.schema([("chunk", pa.int64()), ("doc", pa.int32()), ("n_best", pa.int64()), ("count_sum", pa.int64())])

    def add(group: pa.Table, whole: pa.Table) -> pa.Table:
        import numpy as np

        pairs, counts = unpacked(whole.column("totals")[0].as_py(), 2)
        first = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(counts, first), np.diff(first, append=len(pairs)))
        # A slice without runs has no rows.
        found = [schema.empty_table()]
        for chunk, run, documents in zip(*(group.column(c).to_pylist() for c in ("chunk", "counts", "documents"))):
            mine, holders = unpacked(run, 2)
            at = np.repeat(np.searchsorted(pairs, mine), holders)
            docs, links = unpacked(documents, 2)
            sums = np.zeros((2, docs.max() + 1), np.int64)
            np.add.at(sums[0], docs, links * (counts[at] == highest[at]))
            np.add.at(sums[1], docs, links * counts[at])
            some = np.unique(docs)
            found.append(pa.table([np.full(len(some), chunk), some.astype(np.int32), *sums[:, some]], schema=schema))
        return pa.concat_tables(found)

    # Each group holds about FAN_IN runs, and a copy of its partition's totals.
    slices = -(-chunks // FAN_IN)
    left = runs.select("part", F.pmod(F.xxhash64("chunk"), F.lit(slices)).alias("slice"), "chunk", "counts", "documents")
    right = totals.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slices - 1).cast("bigint"))))
    both = left.groupBy("part", "slice").cogroup(right.groupBy("part", "slice"))
    each = both.applyInArrow(add, "chunk bigint, doc int, n_best bigint, count_sum bigint")
    return each.groupBy("chunk", "doc").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of two tokenizers fall together in each document.

    ``byte_level`` is a byte-level BPE file (side A), ``pieces`` a
    SentencePiece model that puts a space before a text (side B). Columns:
    ``doc_id``; ``n_a`` and ``n_b``, the tokens; ``n_groups``, the runs of bytes
    between places where tokens of both sides end; ``n_links``, the pairs of
    overlapping tokens; ``n_best``, those links whose pair of ids is in as many
    documents as any pair of the same A id; ``count_sum``, the sum over links
    of the number of documents that hold their pair; ``groups_sha256``, a digest
    of the groups' ids.

    Special tokens' strings are ordinary text. A null or empty text, and one
    whose bytes a tokenizer changes, has no tokens: zeros and an empty digest.
    Every row counts as a document, also one with a null or repeated
    ``doc_id``. Texts of any length are read whole. Other columns are ignored;
    an empty table gives no rows.
    """
    every = stored(aligned_chunks(docs, byte_level, pieces), "aligned-chunks")
    runs = every.where("part is not null")
    documents = every.where("part is null").select("chunk", "doc", "doc_id", *MEASURES, "groups_sha256")
    chunks = runs.select("chunk").distinct().count()
    if chunks:
        sums = contributions(runs, pair_counts(runs, chunks), chunks)
    else:
        sums = documents.select("chunk", "doc", *[F.lit(0).cast("bigint").alias(c) for c in ("n_best", "count_sum")]).limit(0)
    none = F.lit(0).cast("bigint")
    return documents.join(sums, ["chunk", "doc"], "left").select(
        "doc_id", *MEASURES, F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256"
    )


def run_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """All documents by a byte-level and a piece tokenizer, and how their tokens correspond."""
    return align_tokenizers(table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
