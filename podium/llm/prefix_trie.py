"""Arranges conversations in a trie of shared openings.

A node of depth d stands for a distinct sequence of first d turns, and its
members are the conversations that start with it. Conversations that share an
opening can share its computation, so a node tells how many words that saves.

Turns are grouped in two steps. Blocks of BLOCK_TURNS successive turns are
hashed as a whole, and conversations that agree up to a block are compared by
it. Where all of them hold the same block, one of them speaks for all. Only
where they part are the single turns of that block grouped.

Of a node's members, the one with the smallest id represents it. The nodes that
a conversation represents are the last part of its path. A subtree's sum is
therefore the sum over its members of what each represents, less what the
node's own representative has above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.skew import join_groups
from podium.llm.storage import stored

BLOCK_TURNS = 4
# The root's id: what no turns hash to.
ROOT = "named_struct('a', 0L, 'b', 0L)"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def running(rows: DataFrame, key: str, order: str, values: list[str], fold=F.sum, join=lambda a, b: a + b) -> DataFrame:
    """Replace each value by its fold over the key's rows up to this one.

    Rows are cut into ranges of key and order, so a long key lies in several
    tasks; what earlier ranges hold of it is carried over in a table of fewer
    than two rows a range.
    """
    ranged = stored(rows.repartitionByRange(key, order).withColumn("_part", F.spark_partition_id()), "ranges")
    cut = F.broadcast(ranged.groupBy("_part").agg(F.max(key).alias(key)).select(key).distinct())
    totals = ranged.join(cut, key, "left_semi").groupBy("_part", key).agg(*[fold(v).alias(v) for v in values])
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("_part", key, *[fold(v).over(earlier).alias(f"_{v}") for v in values])
    upto = Window.partitionBy("_part", key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    found = {v: join(fold(v).over(upto), F.coalesce(f"_{v}", F.lit(0))) for v in values}
    return ranged.join(F.broadcast(carried), ["_part", key], "left").withColumns(found).select(*rows.columns)


def turn_blocks(turns: DataFrame) -> DataFrame:
    """One row for each block of a conversation's turns.

    ``conv_id``; ``start``, the number of turns before the block; ``parent``,
    the node there; ``nodes``, the ``id`` and ``words`` of the node at each turn.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    # Two hashes of 64 bits tell turns apart; texts go no further.
    digested = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(7), text, role).alias("b")).alias("at"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"), F.lit(1).cast("bigint").alias("depth"),
    )
    placed = running(digested, "conv_id", "at", ["depth"])
    block = F.floor((F.col("depth") - 1) / BLOCK_TURNS)
    blocks = placed.groupBy("conv_id", (block * BLOCK_TURNS).alias("start")).agg(F.sort_array(F.collect_list(F.struct("depth", "at.a", "at.b", "words"))).alias("turns"))
    upto = lambda side, i: F.slice(F.col("turns")[side], F.lit(1), i + 1)
    inner = F.transform("turns", lambda t, i: F.struct(F.xxhash64("start", upto("a", i)).alias("a"), F.xxhash64(F.lit(7), "start", upto("b", i)).alias("b"), t["words"].alias("words")))
    hashed = blocks.select("conv_id", "start", inner.alias("inner")).withColumns({side: F.element_at("inner", -1)[side] for side in "ab"})
    summed = running(hashed, "conv_id", "start", ["a", "b"], F.bit_xor, _xor)
    # What the block adds is taken out again, which leaves the node before it.
    before = {side: _xor(F.col(side), F.element_at("inner", -1)[side]) for side in "ab"}
    parent = F.struct(*[v.alias(k) for k, v in before.items()])
    node = lambda t: F.struct(F.struct(*[_xor(before[side], t[side]).alias(side) for side in "ab"]).alias("id"), t["words"].alias("words"))
    return summed.select("conv_id", "start", parent.alias("parent"), F.transform("inner", node).alias("nodes"))


def _exploded(blocks: DataFrame, *columns) -> DataFrame:
    """A row for each node of each block, with the node above it."""
    above = F.when(F.col("i") == 0, F.col("parent")).otherwise(F.get("nodes", F.col("i") - 1)["id"])
    return blocks.select("*", F.posexplode("nodes").alias("i", "node")).select(
        "node.id", above.alias("above"), (F.col("start") + F.col("i") + 1).alias("depth"), "node.words", "conv_id", *columns
    )


def _end_digests(ends: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of its ``conv_id`` in ascending order, joined by commas.

    One digest has to be taken in order, but its ids are only streamed through.
    """

    def digest(batches: Iterator) -> Iterator:
        import pyarrow as pa

        node = state = None
        found = []
        for batch in batches:
            for a, b, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) != node:
                    if node:
                        found.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256(str(conv_id).encode())
                else:
                    state.update(b",%d" % conv_id)
            if found:
                yield pa.record_batch([pa.array(c) for c in zip(*found)], names=["a", "b", "ends_sha256"])
                found = []
        if node:
            yield pa.record_batch([pa.array([v]) for v in (*node, state.hexdigest())], names=["a", "b", "ends_sha256"])

    ordered = ends.select("id.a", "id.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return ordered.mapInArrow(digest, "a bigint, b bigint, ends_sha256 string").select(F.struct("a", "b").alias("id"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The order within a
    conversation is by ``turn``, null first; turns with an equal number are
    ordered by role and content. ``conversations`` lists, in ``conv_id``, further
    ids that may have no turns.

    One row for each node: ``conv_id``, the smallest member; ``depth``, 0 for the
    root; ``parent_conv_id``, the parent's ``conv_id``, null for the root;
    ``n_convs``, members; ``n_children``; ``n_leaves``, the subtree's nodes without
    children, itself included; ``saved_tokens``, the words that the subtree's
    members needn't compute again; ``ends_sha256``, a digest of the ids of
    conversations that end at the node.

    A null role or text counts as empty; a turn without text is a turn like any
    other. Rows without a ``conv_id`` belong to no conversation. Repeated rows
    are repeated turns. Conversations and texts may have any length. Other
    columns are ignored; without conversations there are no nodes.
    """
    blocks = stored(turn_blocks(turns), "turn-blocks")
    end = F.element_at("nodes", -1)["id"]
    groups = blocks.groupBy("parent").agg(F.count("*").alias("n"), F.min("conv_id").alias("first"), (F.min(end) == F.max(end)).alias("alike"))
    # Of a block that all share, the representative's turns are enough.
    placed = stored(join_groups(blocks, stored(groups, "block-groups"), "parent", "n", blocks.count()), "placed-blocks")
    whole = _exploded(placed.where("alike and conv_id = first"), "n", F.struct(F.lit(True).alias("alike"), F.col("parent").alias("id")).alias("group"))
    parted = _exploded(placed.where("not alike")).groupBy("id").agg(
        *[F.min(c).alias(c) for c in ("above", "depth", "words", "conv_id")], F.count("*").alias("n")
    ).withColumn("group", F.struct(F.lit(False).alias("alike"), F.col("id").alias("id")))
    nodes = stored(whole.unionByName(parted), "nodes")
    children = nodes.groupBy(F.col("above").alias("id")).agg(F.count("*").alias("n_children"))
    value = (F.col("n") - 1) * F.col("words")
    nodes = stored(nodes.join(children, "id", "left").fillna(0, ["n_children"]).withColumn("value", value), "nodes")

    # What each conversation represents, added up over the members of every shared node.
    lengths = blocks.groupBy("conv_id").agg(F.count("*").alias("blocks"))
    chains = nodes.groupBy("conv_id").agg(F.sum("value").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves")).join(lengths, "conv_id")
    members = join_groups(placed.where("n > 1"), stored(chains, "chains"), "conv_id", "blocks", blocks.count())
    sums = [F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")]
    of_whole = members.where("alike").groupBy(F.struct("alike", F.col("parent").alias("id")).alias("group")).agg(*sums)
    of_parted = _exploded(members.where("not alike"), "saved", "leaves").groupBy(F.struct(F.lit(False).alias("alike"), "id").alias("group")).agg(*sums)
    shared = running(nodes.where("n > 1").withColumn("above_saved", F.col("value")), "conv_id", "depth", ["above_saved"])
    shared = shared.join(of_whole.unionByName(of_parted), "group").withColumns({
        "n_leaves": F.col("leaves"), "saved_tokens": F.col("saved") - F.col("above_saved") + F.col("value"),
    })
    ends = placed.select("conv_id", end.alias("id"), "n", "start").groupBy("conv_id").agg(F.max_by(F.struct("id", "n"), "start").alias("last"))
    digests = _end_digests(ends.where("last.n > 1").select("last.id", "conv_id"))
    columns = ["id", "above", "depth", "conv_id", "n", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    shared = shared.join(digests, "id", "left").select(*columns)
    own = F.when(F.col("n_children") == 0, F.sha2(F.col("conv_id").cast("string"), 256))
    alone = nodes.where("n = 1").withColumns({"n_leaves": F.lit(1).cast("bigint"), "saved_tokens": F.lit(0).cast("bigint"), "ends_sha256": own}).select(*columns)
    inner = stored(shared.unionByName(alone), "trie")

    every = blocks.select("conv_id").distinct()
    silent = every.limit(0) if conversations is None else (
        conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct().join(every, "conv_id", "left_anti")
    )
    members = every.unionByName(silent).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n")).where("n > 0")
    top = inner.agg(
        F.count_if(F.col("depth") == 1).alias("n_children"), F.greatest(F.count_if(F.col("n_children") == 0), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum(F.when(F.col("depth") == 1, F.col("saved_tokens"))), F.lit(0)).alias("saved_tokens"),
    )
    # Single rows on both sides.
    root = members.crossJoin(top).join(_end_digests(silent.withColumn("id", F.expr(ROOT))), F.lit(True), "left").select(
        F.expr(ROOT).alias("id"), F.lit(None).alias("above"), F.lit(0).cast("bigint").alias("depth"), *columns[3:]
    )
    trie = stored(inner.unionByName(root), "trie")
    parents = trie.select(F.col("id").alias("above"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings"))
    named = join_groups(trie.where("above is not null"), parents, "above", "siblings", trie.count())
    rows = named.drop("siblings").unionByName(trie.where("above is null").withColumn("parent_conv_id", F.lit(None).cast("bigint")))
    return rows.select(
        "conv_id", "depth", "parent_conv_id", F.col("n").alias("n_convs"), "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
