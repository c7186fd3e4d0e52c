"""Removes exact copies of texts, within a delivery and against everything delivered before.

What is known of earlier texts is an index of their distinct digests. The
digests are spread over buckets, and each bucket has a minimal perfect hash
function: it gives every digest of the bucket a slot of its own, with no slot
left over. A slot holds the full digest, where the row that stays is found, and
the number of copies. A new digest is looked up in the slot that the function
names; only if the bytes there are equal is it a repeat. All others form new
groups.

The function is made of levels of bits. A digest is hashed to a bit of the first
level; bits that one digest alone has reached are set, and the other digests try
the next level. The slot is the number of bits set before the digest's own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.skew import join_groups
from podium.llm.storage import fresh_folder, stored, table

DIGEST_BYTES = 32
# Digests in a bucket of a new index. A merge brings at most ROOM times as many.
BUCKET_DIGESTS, ROOM = 20_000, 4

GROUPS = "digest binary, winner struct<doc_id:{key},row:bigint>, copies bigint"
BUCKETS = "bucket bigint, buckets bigint, levels array<int>, bits binary, digests binary, winners array<struct<doc_id:{key},row:bigint>>, copies array<bigint>"


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``digest``, the SHA-256 of the whole text in UTF-8 with A-Z lower-cased; null counts as empty."""

    def compute(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            # Lower-casing bytes changes ASCII letters only.
            found = [hashlib.sha256((t.as_py() or b"").lower()).digest() for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary())], names=["doc_id", "digest"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(compute, f"doc_id {key}, digest binary")


# The hash function of a bucket


def _words(digests: bytes):
    import numpy as np

    return np.frombuffer(digests, "<u8").reshape(-1, DIGEST_BYTES // 8)


def _bits_of(words, level: int, size: int):
    import numpy as np

    # The upper half changes with every level, also for digests that agree in their lowest bits.
    mixed = (words[:, 0] + np.uint64(level) * words[:, 1]) >> np.uint64(32)
    return (mixed * np.uint64(size) >> np.uint64(32)).astype(np.int64)


def fit_levels(digests: bytes) -> list:
    """The levels of a minimal perfect hash function over distinct digests."""
    import numpy as np

    levels, rest = [], _words(digests)
    while len(rest):
        reached = _bits_of(rest, len(levels), 2 * len(rest))
        alone = np.bincount(reached, minlength=2 * len(rest)) == 1
        levels.append(alone)
        rest = rest[~alone[reached]]
    return levels


def slots_of(digests: bytes, levels: list):
    """The slot of each digest; one that the function wasn't fitted to gets any slot, or -1."""
    import numpy as np

    words = _words(digests)
    slots, before = np.full(len(words), -1), 0
    for i, level in enumerate(levels):
        reached = _bits_of(words, i, len(level))
        mine = (slots < 0) & level[reached]
        slots[mine] = before + np.cumsum(level)[reached[mine]] - 1
        before += int(level.sum())
    return slots


# The index


def digest_groups(marked: DataFrame) -> DataFrame:
    """One row for each digest: the row with the largest ``doc_id`` (then the largest ``row``) wins."""
    return marked.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("winner"), F.count("*").alias("copies"))


def _key_type(groups: DataFrame) -> str:
    return groups.schema["winner"].dataType["doc_id"].dataType.simpleString()


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets))


def write_index(groups: DataFrame, path: str, expected: int = 0) -> DataFrame:
    """Write the index of ``groups`` to ``path``, sized for at least ``expected`` digests, and return it."""
    buckets = -(-max(groups.count(), expected, 1) // BUCKET_DIGESTS)

    def build(group):
        import numpy as np
        import pyarrow as pa

        digests = b"".join(group.column("digest").to_pylist())
        levels = fit_levels(digests)
        order = np.argsort(slots_of(digests, levels))
        placed = group.take(pa.array(order))
        row = {
            "bucket": group.column("bucket")[0].as_py(), "buckets": buckets, "levels": [len(level) for level in levels],
            "bits": np.packbits(np.concatenate(levels)).tobytes(), "digests": b"".join(placed.column("digest").to_pylist()),
            "winners": placed.column("winner").to_pylist(), "copies": placed.column("copies").to_pylist(),
        }
        winners = pa.list_(group.schema.field("winner").type)
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.binary(), pa.binary(), winners, pa.list_(pa.int64())]
        return pa.table([pa.array([v], k) for v, k in zip(row.values(), kinds)], names=list(row))

    schema = BUCKETS.format(key=_key_type(groups))
    groups.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInArrow(build, schema).write.parquet(path)
    return groups.sparkSession.read.schema(schema).parquet(path)


def indexed_groups(index: DataFrame) -> DataFrame:
    """The groups that an index holds."""
    digest = lambda slot: F.substring("digests", slot * DIGEST_BYTES + 1, F.lit(DIGEST_BYTES)).alias("digest")
    zipped = F.arrays_zip("winners", "copies")
    slots = F.transform(zipped, lambda held, slot: F.struct(digest(slot), held["winners"].alias("winner"), held["copies"].alias("copies")))
    return index.select(F.explode(slots).alias("slot")).select("slot.*")


def merge_groups(groups: DataFrame, index: DataFrame) -> DataFrame:
    """The groups of the index and new ones, as one table that can be written as the next index.

    A group whose digest the index holds joins the group there, and the later
    winner of the two stays. ``repeat`` tells these groups from others. An
    index too small for so many groups is written anew with more buckets
    first, so that no task gets an unbounded one.
    """
    buckets, count = index.agg(F.max("buckets")).first()[0] or 1, groups.count()
    if count > ROOM * BUCKET_DIGESTS * buckets:
        index = write_index(indexed_groups(index), f"{fresh_folder(groups.sparkSession, 'digests')}/index", expected=count)
        buckets = index.agg(F.max("buckets")).first()[0] or -(-count // BUCKET_DIGESTS)

    def merge(new, known):
        import numpy as np
        import pyarrow as pa

        rows = new.select(["digest", "winner", "copies"]).to_pylist()
        merged = []
        if known.num_rows:
            held = known.to_pylist()[0]
            bits = np.unpackbits(np.frombuffer(held["bits"], np.uint8)).astype(bool)
            levels = np.split(bits[: sum(held["levels"])], np.cumsum(held["levels"])[:-1])
            digest_at = lambda slot: held["digests"][slot * DIGEST_BYTES : (slot + 1) * DIGEST_BYTES]
            merged = [
                {"digest": digest_at(i), "winner": winner, "copies": copies, "repeat": False}
                for i, (winner, copies) in enumerate(zip(held["winners"], held["copies"]))
            ]
            slots = slots_of(b"".join(row["digest"] for row in rows), levels)
        else:
            slots = [-1] * len(rows)
        rank = lambda winner: (winner["doc_id"] is not None, winner["doc_id"], winner["row"])
        for row, slot in zip(rows, slots):
            if slot >= 0 and merged[slot]["digest"] == row["digest"]:
                group = merged[slot]
                group.update(winner=max(group["winner"], row["winner"], key=rank), copies=group["copies"] + row["copies"], repeat=True)
            else:
                merged.append(row | {"repeat": False})
        kinds = {"digest": pa.binary(), "winner": new.schema.field("winner").type, "copies": pa.int64(), "repeat": pa.bool_()}
        return pa.table([pa.array([m[c] for m in merged], k) for c, k in kinds.items()], names=list(kinds))

    placed = groups.withColumn("bucket", _bucket(buckets)).groupBy("bucket")
    return placed.cogroup(index.groupBy("bucket")).applyInArrow(merge, GROUPS.format(key=_key_type(groups)) + ", repeat boolean")


def exact_duplicates(docs: DataFrame, earlier: Column) -> DataFrame:
    """The group of equal texts of every document.

    Texts are equal if they are identical once A-Z are lower-cased. ``earlier``,
    a condition on ``doc_id``, tells the documents that the index is made of
    from those that are looked up in it; the result is the same for any
    condition. One row for each row of ``docs``: ``doc_id``; ``keep_id``, the
    largest ``doc_id`` of the group; ``group_size``; ``kept``, true for one row
    of the group, which has that id; ``digest``.

    A null text counts as empty, and empty texts are equal like any other.
    Rows that repeat are copies of one another. Null ids come before all
    others, so ``keep_id`` is null only if all ids of the group are. Texts of
    any length are read whole. Other columns are ignored; an empty table gives
    no rows.
    """
    marked = stored(text_digests(docs).withColumn("row", F.monotonically_increasing_id()), "digests")
    known, new = (stored(digest_groups(marked.where(rows)), "digest-groups") for rows in (F.coalesce(earlier, F.lit(False)), ~F.coalesce(earlier, F.lit(False))))
    index = write_index(known, f"{fresh_folder(docs.sparkSession, 'digests')}/index", expected=new.count())
    groups = stored(merge_groups(new, index), "merged-groups")
    found = join_groups(marked, groups, "digest", "copies", marked.count())
    return found.select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), F.col("copies").alias("group_size"), (F.col("row") == F.col("winner.row")).alias("kept"), "digest"
    )


def without_copies(docs: DataFrame, earlier: Column) -> DataFrame:
    """The documents that stay, with all their columns: of equal texts, the one with the largest ``doc_id``."""
    kept = exact_duplicates(docs, earlier).where("kept").select(F.col("doc_id").alias("kept_id"), F.lower(F.hex("digest")).alias("kept_text"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.sha2(F.translate(F.coalesce("row.text", F.lit("")), upper, upper.lower()), 256)
    # In one struct, the documents' columns can't clash with those made here.
    rows = docs.select(F.struct("*").alias("row")).withColumns({"own_text": text, "own_id": F.col("row.doc_id")})
    chosen = rows.join(kept, F.col("own_id").eqNullSafe(F.col("kept_id")) & (F.col("own_text") == F.col("kept_text")), "left_semi")
    return chosen.dropDuplicates(["own_id", "own_text"]).select("row.*")


def run_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Equal texts of all documents: the younger half is looked up in an index of the older half."""
    docs = table(spark, root, "documents")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    found = exact_duplicates(docs, F.col("doc_id") <= F.lit(middle))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
