"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are gathered in blocks. A block keeps, for every dimension, its
vectors in order of that component. A query reads all lists from their better
end at once, scores each vector where it first appears, and stops when no
unread vector can reach its k-th result: the components at the reading
positions bound what an unread vector can score. The best of all blocks are
merged.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.storage import stored, table

BLOCK_VECTORS = 16384
BLOCK_QUERIES = 512
FIRST_DEPTH = 16
# The part of a block beyond which a query stops reading lists and scores all that is left.
MUCH_READ = 0.15
BLOCK = "block bigint, ids binary, width int, vectors binary"


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors of one width packed into blocks of at most ``rows``, as 64-bit integers; ``block`` is unique."""

    def pack(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        waiting: dict[int, tuple] = {}  # by width, ids and vectors that don't fill a block yet

        def block(ids, values):
            nonlocal number
            number += 1
            columns = [pa.array([number]), pa.array([ids.tobytes()]), pa.array([values.shape[1]], pa.int32()), pa.array([values.tobytes()])]
            return pa.record_batch(columns, names=["block", "ids", "width", "vectors"])

        for batch in batches:
            widths = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            for width in map(int, np.unique(widths)):
                some = batch.filter(pa.array(widths == width))
                ids = some.column(0).to_numpy(zero_copy_only=False)
                values = some.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                if width in waiting:
                    ids, values = (np.concatenate(x) for x in zip(waiting[width], (ids, values)))
                full = len(ids) // rows * rows
                for i in range(0, full, rows):
                    yield block(ids[i : i + rows], values[i : i + rows])
                waiting[width] = ids[full:], values[full:]
        for ids, values in waiting.values():
            if len(ids):
                yield block(ids, values)

    return vectors.mapInArrow(pack, BLOCK)


def _best(rows, scores, k: int) -> tuple:
    """The ``k`` highest scores and their rows; of equal scores, smaller rows win."""
    import numpy as np

    if len(rows) > k:
        able = scores >= np.partition(scores, -k)[-k]
        rows, scores = rows[able], scores[able]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


class SortedLists:
    """A block's vectors with a list of rows for each dimension, from its smallest component to its largest."""

    def __init__(self, ids, vectors):
        import numpy as np

        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.rows = np.argsort(self.vectors, axis=0, kind="stable").T
        self.values = np.take_along_axis(self.vectors, self.rows.T, axis=0).T
        self.largest = int(np.abs(vectors).max())
        self.floats = self.vectors.astype(float)

    def search(self, query, k: int, own: int | None = None) -> tuple:
        """Ids and scores of the ``k`` best vectors but the one with id ``own``; of equal scores, smaller ids win."""
        import numpy as np

        # Sums below 2^53 are exact in floating point, which is the faster way.
        exact = self.largest * int(np.abs(query).max()) * len(query) < 1 << 53
        vectors, asked = (self.floats, query.astype(float)) if exact else (self.vectors, query)
        n, used = len(self.ids), np.flatnonzero(query)
        low, unread = query[used] < 0, self.ids != own
        rows, scores, depth, step = np.zeros(0, np.int64), np.zeros(0, vectors.dtype), 0, FIRST_DEPTH
        while True:
            if np.count_nonzero(~unread) > MUCH_READ * n or depth + step >= n or not len(used):
                # The lists tell little about this query; what is left is quicker scored than looked for.
                new = np.flatnonzero(unread)
                rows, scores = _best(np.concatenate([rows, new]), np.concatenate([scores, (vectors @ asked)[new]]), k)
                break
            front, back = self.rows[used[low], depth : depth + step], self.rows[used[~low], n - depth - step : n - depth]
            shown = np.zeros(n, bool)
            shown[front] = shown[back] = True
            new = np.flatnonzero(shown & unread)
            unread[new] = False
            rows, scores = _best(np.concatenate([rows, new]), np.concatenate([scores, vectors[new] @ asked]), k)
            depth, step = depth + step, 2 * step
            edge = np.where(low, self.values[used, depth], self.values[used, n - 1 - depth])
            # An unread vector that only equals the k-th score may still have the smaller id.
            if len(rows) == k and edge @ query[used] < scores.min():
                break
        return self.ids[rows], scores.astype(np.int64)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` best candidates.

    Both tables have ``vec_id`` and ``vector``, an array of longs; the score is
    the inner product. A candidate with the query's own id is left out, ties go
    to the smaller id, and a query with fewer candidates gets all of them.
    Vectors are only compared with those of their own length. Rows without an
    id or vector take no part; of repeated rows each is a candidate. Other
    columns are ignored; an empty table on either side gives no rows.

    Every block of queries meets every block of candidates once, so a task
    holds one of each, however large the tables are.
    """
    valid = lambda df: df.select(F.col("vec_id").cast("bigint"), "vector").where("vec_id is not null and size(vector) > 0")
    blocks = stored(_packed(valid(candidates), BLOCK_VECTORS), "candidates")
    asked = stored(_packed(valid(queries), BLOCK_QUERIES), "queries").toDF("part", "query_ids", "width", "queries")
    known = blocks.select("block", "width")
    pairs = asked.join(known, "width").join(blocks, ["block", "width"]).select("block", "width", "ids", "vectors", "query_ids", "queries")

    def search(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        current, lists = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                block, width, ids, vectors, query_ids, asked = (c[i].as_py() for c in batch.columns)
                if block != current:
                    current, lists = block, SortedLists(np.frombuffer(ids, "<i8"), np.frombuffer(vectors, "<i8").reshape(-1, width))
                found = [(q, *lists.search(v, k, q)) for q, v in zip(np.frombuffer(query_ids, "<i8"), np.frombuffer(asked, "<i8").reshape(-1, width))]
                sizes = [len(x) for _, x, _ in found]
                columns = [np.repeat([q for q, _, _ in found], sizes), *(np.concatenate([f[j] for f in found]) for j in (1, 2))]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantized(embedding: str, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.when(F.forall(embedding, finite), F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def run_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every embedding whose id is divisible by 50, among all others."""
    vectors = table(spark, root, "embeddings").select("vec_id", quantized("embedding").alias("vector"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors)
