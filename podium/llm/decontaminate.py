"""Finds benchmark passages in documents, also with some words replaced.

Spaced seeds: a mask laid over the words selects some and ignores others. A
hash of the selected words is looked up among the hashes of the benchmark; as
the masks ignore different places, a replaced word spoils only some of them.
Around each hit the two texts are compared word by word, and an overlap counts
if enough of its words are the same.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from podium.llm.storage import table

# In every run of 8 to 16 words of which a fifth is replaced, wherever that is,
# at least one of these masks fits between the replaced words.
MASKS = ("11111", "111011", "11001011")
# An overlap has this many words, or the whole item if that is shorter.
OVERLAP_WORDS = 16
# With fewer words, one that is replaced leaves too little; such items are found as they are.
MIN_ITEM_WORDS = 8
# The part of the words in an overlap that must be the same.
MIN_SAME = 0.8
# The benchmark is searched for in blocks of about so many characters, which fit any executor.
BLOCK_CHARS = 20_000_000
# So many places of items over a text are compared at a time.
PLACEMENTS = 4_000_000
MATCHES = "array<struct<item_id:{key},first_word:bigint,n_words:bigint,same:double>>"

_words = re.compile(r"\w+").findall


class SeedIndex:
    """The masked word hashes of some benchmark items."""

    def __init__(self, items: list[tuple[object, str]]):
        import numpy as np

        split = [(key, _words(text.lower())) for key, text in items]
        split = [(key, words) for key, words in split if words]
        self.keys = [key for key, _ in split]
        # Words that no item has are 0 and match nothing.
        self.numbers: dict[str, int] = {}
        self.items = [np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int64) for _, words in split]
        self.seeds = []
        short = sorted({len(words) for words in self.items if len(words) < MIN_ITEM_WORDS})
        for mask in [*MASKS, *("1" * n for n in short)]:
            hashes, owners, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i, words in enumerate(self.items):
                # A short item is one seed, and other masks are for longer ones.
                if (len(words) < MIN_ITEM_WORDS and len(words) != len(mask)) or (len(words) >= MIN_ITEM_WORDS and mask not in MASKS):
                    continue
                at = np.arange(len(words) - len(mask) + 1)
                hashes.append(self._hash(words, at, mask)), owners.append(np.full(len(at), i)), places.append(at)
            hashes, owners, places = map(np.concatenate, (hashes, owners, places))
            order = np.argsort(hashes, kind="stable")
            table = hashes[order], owners[order], places[order]
            # In a run of one repeated word all seeds are the same; only the first of them begins it.
            goes_on = np.zeros(len(order), bool)
            goes_on[1:] = (np.diff(table[0]) == 0) & (np.diff(table[1]) == 0) & (np.diff(table[2]) == 1)
            self.seeds.append((mask, table, tuple(column[~goes_on] for column in table)))

    @staticmethod
    def _hash(words, at, mask: str):
        import numpy as np

        total = np.zeros(len(at), np.uint64)
        for i, chosen in enumerate(mask):
            if chosen == "1":
                total = (total ^ words[at + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                total ^= total >> np.uint64(29)
        return total

    def _overlap(self, words, item: int, shift: int) -> tuple[int, int, float] | None:
        """Where the item, laid over the text from word ``shift`` on, agrees well enough."""
        import numpy as np

        own = self.items[item]
        first, last = max(0, -shift), min(len(own), len(words) - shift)
        length = min(OVERLAP_WORDS, len(own))
        if last - first < length:
            return None
        same = own[first:last] == words[first + shift : last + shift]
        least = MIN_SAME if len(own) >= MIN_ITEM_WORDS else 1
        sums = np.concatenate([[0], np.cumsum(same)])
        good = np.flatnonzero(sums[length:] - sums[:-length] >= least * length)
        if not len(good):
            return None
        begin, end = int(good[0]), int(good[-1]) + length
        return begin + first + shift, end - begin, float(same[begin:end].mean())

    def _placements(self, words, known) -> list[tuple[int, int]]:
        """The items that share a seed with the text, each with the word on which the item's first one then lies."""
        import numpy as np

        span, keys = 2 * (len(words) + max(map(len, self.items), default=0)) + 1, []
        for mask, every, first in self.seeds:
            n = len(words) - len(mask) + 1
            if n < 1:
                continue
            fits = np.ones(n, bool)
            for i, chosen in enumerate(mask):
                if chosen == "1":
                    fits &= known[i : i + n]
            at = np.flatnonzero(fits)
            wanted = self._hash(words, at, mask)
            # Where a run of one word goes on in text and item alike, the placement is the one found a word before.
            goes_on = np.zeros(len(at), bool)
            goes_on[1:] = (np.diff(at) == 1) & (wanted[1:] == wanted[:-1])
            for (hashes, owners, places), part in ((every, ~goes_on), (first, goes_on)):
                low, high = np.searchsorted(hashes, wanted[part]), np.searchsorted(hashes, wanted[part], "right")
                hit = np.flatnonzero(high > low)
                low, sizes, begin = low[hit], (high - low)[hit], at[part][hit]
                ends = np.cumsum(sizes)
                # In slices of about PLACEMENTS, as phrases of a few words in turn can meet in very many ways.
                cuts = np.searchsorted(ends, np.arange(PLACEMENTS, ends[-1] if len(ends) else 0, PLACEMENTS))
                for some in np.split(np.arange(len(hit)), cuts):
                    if len(some):
                        size = sizes[some]
                        seed = np.repeat(low[some] - np.cumsum(size) + size, size) + np.arange(size.sum())
                        shift = np.repeat(begin[some], size) - places[seed]
                        keys.append(np.unique(owners[seed] * span + shift + span // 2))
        found = np.unique(np.concatenate(keys)) if keys else []
        return [(int(key // span), int(key % span) - span // 2) for key in found]

    def matches(self, text: str | None) -> list[dict]:
        """The best overlap of each item with the text, in order of the items."""
        import numpy as np

        number = self.numbers.get
        words = np.array([number(w, 0) for w in _words((text or "").lower())], np.int64)
        known, found = words > 0, {}
        for item, shift in self._placements(words, known):
            if found.get(item, (0, 0, 0.0))[1:] == (len(self.items[item]), 1.0):
                continue  # the whole item was found as it is
            over = self._overlap(words, item, shift)
            if over and over[1:] > found.get(item, (0, 0, 0.0))[1:]:
                found[item] = over
        return [{"item_id": self.keys[i], "first_word": a, "n_words": n, "same": s} for i, (a, n, s) in found.items()]


def benchmark_matches(benchmark: DataFrame, text: str = "text") -> list:
    """Columns that hold the benchmark items found in ``text``, one for each block of the benchmark.

    Most benchmarks are one block. Each column is an array of structs:
    ``item_id``; ``first_word`` and ``n_words``, the overlap's place in the
    text, counted in words from 0; ``same``, the part of its words that are the
    same. A null text and an item without words match nothing.
    """
    items = benchmark.where("text is not null").select("item_id", "text")
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    key = benchmark.schema["item_id"].dataType
    spark = benchmark.sparkSession

    def block(i: int):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).distinct().collect()
        shared = spark.sparkContext.broadcast(sorted([(r["item_id"], r["text"]) for r in rows], key=repr))
        kind = pa.list_(pa.struct([("item_id", to_arrow_type(key)), ("first_word", pa.int64()), ("n_words", pa.int64()), ("same", pa.float64())]))

        index: list[SeedIndex] = []  # made once in each task

        @F.arrow_udf(MATCHES.format(key=key.simpleString()))
        def find(texts: pa.Array) -> pa.Array:
            if not index:
                index.append(SeedIndex(shared.value))
            return pa.array([index[0].matches(t.as_py()) for t in texts], kind)

        return find(text)

    return [block(i) for i in range(blocks)]


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item whose words it repeats: ``doc_id`` and the match.

    An overlap has OVERLAP_WORDS words in a row, or the whole item if that is
    shorter, of which at least MIN_SAME are the same, or all if the item has
    fewer than MIN_ITEM_WORDS; case, marks and white space don't matter. Of several overlaps with one item the longest is
    given. Documents without a match have no row. Rows that repeat or have null
    ids are searched each on their own; other columns are ignored; an empty
    table on either side gives no rows.
    """
    found = benchmark_matches(benchmark)
    every = F.concat(*found) if found else F.array().cast(MATCHES.format(key=benchmark.schema["item_id"].dataType.simpleString()))
    return docs.select("doc_id", F.inline(every))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark item, with all their columns."""
    for found in benchmark_matches(benchmark):
        docs = docs.where(F.size(found) == 0)
    return docs


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold passages of the benchmark, with the items and places."""
    return contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))
