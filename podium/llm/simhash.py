"""Finds near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint of 64 bits is cut into segments, and every segment has a table from
its values to the fingerprints that hold them. If two fingerprints differ in few
bits, they differ in even fewer within one of the segments. So the small Hamming
ball around each segment's value is enumerated and looked up in the segment's
table. What is found there may differ anywhere else, so the complete distance is
checked.

Many fingerprints may share a segment's value, such as those of a large group of
near copies. Such a value is split by the other segments: its fingerprints are
filed under the small Hamming balls around the rest of their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.components import connected_components
from podium.llm.skew import join_groups
from podium.llm.storage import stored, table

SEED = 42
BITS = 64
SEGMENTS = 2
# A segment's value that more fingerprints share is split by the other segments.
SHARED = 100


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, as an unsigned integer.

    A-Z are lower-cased and words are split at ASCII white space. A bit is 1
    if it is set in the XXH64 hashes of over half the shingles, repeats
    included. A text with fewer words has one shingle, a text without words
    and a null text have the fingerprint 0.
    """
    import numpy as np
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(p), SEED) for p in parts], "<u8")
    counts = np.zeros(BITS, np.int64)
    lanes = np.uint64(0x0101010101010101)
    # Eight counters of a byte each lie side by side in a word; 255 hashes can't overflow them.
    for start in range(0, len(hashes), 255):
        some = hashes[start : start + 255]
        for bit in range(8):
            sums = ((some >> np.uint64(bit)) & lanes).sum(dtype=np.uint64)
            counts[bit::8] += np.frombuffer(sums.astype("<u8").tobytes(), np.uint8)
    return sum(1 << int(b) for b in np.flatnonzero(2 * counts > len(hashes)))


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint``, the SimHash of the whole text as a signed long."""

    def compute(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            found = [text_fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            signed = [x - (1 << BITS) if x >> (BITS - 1) else x for x in found]
            yield pa.record_batch([batch.column(0), pa.array(signed, pa.int64())], names=["doc_id", "fingerprint"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {key}, fingerprint bigint")


def segment_radii(distance: int, segments: int = SEGMENTS) -> list[int]:
    """How far to look around each segment's value; -1 if its table isn't needed.

    Fingerprints at most ``distance`` bits apart are within one of these radii:
    if they were farther apart in every segment, the sum would exceed ``distance``.
    """
    radius, rest = divmod(distance, segments)
    return [radius if i <= rest else radius - 1 for i in range(segments)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _ball(bits: range, radius: int) -> list[int]:
    """All masks of at most ``radius`` of the given bits, as signed longs."""
    return [_signed(sum(1 << b for b in some)) for n in range(radius + 1) for some in combinations(bits, n)]


def candidates(distinct: DataFrame, distance: int, segments: int = SEGMENTS) -> DataFrame:
    """Pairs of fingerprints that a segment's table brings together, at any complete distance.

    ``distinct`` has ``fingerprint`` and ``first``; pairs have both, and both again as
    ``other_fingerprint`` and ``other_first``. Every pair at most ``distance`` bits
    apart is among them.
    """
    width = BITS // segments
    long = lambda value: F.lit(value).cast("bigint")
    own = [_signed(((1 << width) - 1) << (i * width)) for i in range(segments)]
    radii = segment_radii(distance, segments)
    used = [i for i in range(segments) if radii[i] >= 0]
    held = lambda i: F.struct(F.lit(i).alias("segment"), F.col("fingerprint").bitwiseAND(long(own[i])).alias("value"), long(own[i]).alias("own"))
    table = distinct.select("*", F.explode(F.array(*[held(i) for i in used])).alias("at")).select("*", "at.*").drop("at")

    balls = [(i, m, _signed(1 << (m % (1 << BITS)).bit_length() - 1) if m else 0) for i in used for m in _ball(range(i * width, (i + 1) * width), radii[i])]
    # A constant table. Of two different values, only the one that has their highest differing bit looks for the other.
    masks = distinct.sparkSession.createDataFrame(balls, "segment int, mask bigint, top bigint")
    asked = table.join(F.broadcast(masks), "segment").where((F.col("mask") == 0) | (F.col("value").bitwiseAND(F.col("top")) != 0))
    asked = asked.withColumn("value", F.col("value").bitwiseXOR(F.col("mask")))

    shared = table.groupBy("segment", "value").agg(F.count("*").alias("n")).where(F.col("n") > SHARED).select("segment", "value", F.lit(True).alias("shared"))
    near = F.array(*[long(m) for m in _ball(range(BITS), distance - distance // 2)])

    def filed(rows: DataFrame, radius) -> DataFrame:
        """Add ``rest``: 0, or for shared values each member of the ball around the other segments' bits."""
        elsewhere = F.filter(near, lambda m: (m.bitwiseAND(F.col("own")) == 0) & (F.bit_count(m) <= F.col("radius")))
        others = F.col("fingerprint").bitwiseAND(F.bitwise_not("own"))
        keys = F.when(F.col("shared"), F.transform(elsewhere, lambda m: others.bitwiseXOR(m))).otherwise(F.array(long(0)))
        return rows.withColumn("radius", radius).join(shared, ["segment", "value"], "left").select("fingerprint", "first", "segment", "value", F.explode(keys).alias("rest"))

    # The ball of one side and that of the other reach across what the segment leaves of the distance.
    left = filed(asked, F.greatest(F.lit(0), F.lit(distance - distance // 2) - F.bit_count("mask")))
    right = filed(table, F.lit(distance // 2)).withColumnsRenamed({"fingerprint": "other_fingerprint", "first": "other_first"})
    return left.join(right, ["segment", "value", "rest"]).where("fingerprint != other_fingerprint").drop("segment", "value", "rest")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents link if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest ``doc_id`` that links reach, the
    document's own included. Texts without words, empty or null, share the
    fingerprint 0 and link like any other. Rows that repeat are all kept. A
    row with a null id takes the component of its fingerprint, but links none;
    if only such rows have the fingerprint, the component is null. Texts of
    any length are read whole. Other columns are ignored; an empty table gives
    no rows.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    # Exact copies and other equal fingerprints count once from here on.
    every = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "distinct-fingerprints")
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other_fingerprint")))
    pairs = candidates(every.where("first is not null").drop("copies"), distance)
    found = connected_components(pairs.where(apart <= distance).select("first", "other_first"))
    groups = every.join(found, every["first"] == found["node"], "left").select("fingerprint", "copies", F.coalesce("component", "first").alias("component_id"))
    return join_groups(marked, stored(groups, "fingerprint-groups"), "fingerprint", "copies", marked.count()).select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The documents without their near-duplicates: of each group, the one with the smallest id stays.

    Of rows that share that id, one stays; of rows with a null id, one for
    each text. All columns are returned.
    """
    found = near_duplicates(docs, shingle, distance)
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    # In one struct, the documents' columns can't clash with those made here.
    rows = docs.select(F.struct("*").alias("row"))
    chosen = rows.join(kept, F.col("row.doc_id") == F.col("kept_id"), "left").where("kept_id is not null or row.doc_id is null")
    nameless = F.when(F.col("row.doc_id").isNull(), F.xxhash64("row.text"))
    copies = Window.partitionBy("row.doc_id", nameless).orderBy(F.xxhash64("row.text"))
    return chosen.withColumn("copy", F.row_number().over(copies)).where("copy = 1").select("row.*")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, by three-word shingles and at most two differing bits."""
    found = near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
