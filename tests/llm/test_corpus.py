"""Sharding, near-duplicates, language, decontamination and top-k search against plain versions."""

import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from podium.llm import simhash
from podium.llm.components import connected_components
from podium.llm.decontaminate import MASKS, SeedIndex, contaminated, without_benchmark
from podium.llm.language import fit_dictionaries, held_out, identify_language, in_known_language
from podium.llm.sharding import RECORD_OVERHEAD, balanced_shards
from podium.llm.simhash import candidates, near_duplicates, one_of_each, text_fingerprint
from podium.llm.topk import quantized, top_k
from tests.conftest import data_dir
from tests.llm.helpers import docs, parquet, rows

ODD = [None, "", " \n", "a", "a b", "A  b", "ümlaut Ä B C", "word " * 4000]


# Sharding


def test_shards_are_contiguous_and_equal(spark):
    found = balanced_shards(spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet"), shards=7).orderBy("doc_id").toPandas()
    source = parquet("sf0.001", "documents").sort_values("doc_id")
    assert list(found["size"]) == [len(t.encode()) + RECORD_OVERHEAD for t in source.text]
    assert list(found["text_crc32"]) == [zlib.crc32(t.encode()) for t in source.text]
    assert found.shard.is_monotonic_increasing
    for _, part in found.groupby("shard"):
        assert list(part.slot) == list(range(len(part)))
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and (abs(sizes - sizes.mean()) <= found["size"].max()).all()


def test_shards_of_odd_rows(spark):
    found = balanced_shards(docs(spark, ODD, size="clash", _part=1), shards=3)
    assert found.count() == len(ODD) and found.where("text_crc32 = 0").count() == 2
    assert balanced_shards(docs(spark, []), shards=3).count() == 0
    assert rows(balanced_shards(docs(spark, ["x"]), shards=40).select("slot")) == [(0,)]


# Near-duplicates


def test_fingerprint_by_definition():
    for text in [*ODD, *parquet("sf0.001", "documents").text[:40]]:
        words = (text or "").encode().lower().split()
        hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)] or [xxh64_intdigest(b" ".join(words), 42)] * bool(words)
        assert text_fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_by_all_pairs(spark):
    found = near_duplicates(spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")).toPandas()
    ids, prints = found.doc_id.to_numpy(), found.fingerprint.to_numpy().view(np.uint64)
    group = {i: i for i in ids}
    for _ in ids:
        before = dict(group)
        for i, p in zip(ids, prints):
            group[i] = min(group[j] for j in ids[np.bitwise_count(prints ^ p) <= 2])
        if group == before:
            break
    assert dict(zip(ids, found.component_id)) == group


@pytest.mark.parametrize("distance, shared", [(1, 100), (2, 100), (2, 3), (3, 3)])
def test_tables_find_every_close_pair_and_more(spark, monkeypatch, distance, shared):
    """Fingerprints around a few centres, so that many share a segment; with a small limit, shared values are split."""
    monkeypatch.setattr(simhash, "SHARED", shared)
    draw = random.Random(distance)
    centres = [draw.getrandbits(64) for _ in range(4)] + [0]
    prints = sorted({c ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(4))) for c in centres for _ in range(40)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame(list(zip(signed, range(len(prints)))), "fingerprint long, first long")
    found = {tuple(sorted(r)) for r in candidates(table, distance).select("first", "other_first").collect()}
    close = {(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if (a ^ b).bit_count() <= distance}
    assert {(j, i) for i, j in close} <= found
    # The complete distance has something to reject.
    assert any((prints[i] ^ prints[j]).bit_count() > distance for i, j in found)


def test_components_of_a_long_chain_and_a_hub(spark):
    draw = random.Random(2)
    chain = list(range(100, 160))
    edges = [(a, b) for a, b in zip(chain, chain[1:])] + [(7, i) for i in range(200, 300)] + [(5, 5), (3, 9), (9, 3)]
    draw.shuffle(edges)
    found = dict(rows(connected_components(spark.createDataFrame(edges, "a long, b long"))))
    assert found == {**{i: 100 for i in chain}, **{i: 7 for i in (7, *range(200, 300))}, 3: 3, 9: 3}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(spark):
    texts = ["the same words here", "The same  words here", None, "", "quite another text with words"]
    some = docs(spark, texts, kept_id=1, row="clash")
    twice = some.union(some).union(some.where("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long")))
    kept = one_of_each(twice)
    assert kept.columns == some.columns
    assert [r[0] for r in rows(kept.select("doc_id"))] == [0, 2, 4, None]
    assert one_of_each(docs(spark, [])).count() == 0


# Language


def test_language_on_held_out_documents(spark):
    source = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    found = identify_language(source.where(held_out()), fit_dictionaries(source.where(~held_out()))).join(source, "doc_id")
    right, least, most = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.97 and 0 <= least <= most <= 1


def test_language_of_odd_texts(spark):
    odd = docs(spark, [None, "", "123 !?", "x", "the and of with " * 50], sure="clash")
    known = [("en", b" the and of with "), ("fr", b" le la les et ")]
    found = {r["doc_id"]: (r["lang_pred"], r["sure"]) for r in identify_language(odd, known).collect()}
    assert [found[i] for i in range(3)] == [("und", False)] * 3 and found[4] == ("en", True)
    assert [r["doc_id"] for r in in_known_language(odd, known).collect()] == [4]
    assert {r["lang_pred"] for r in identify_language(odd, fit_dictionaries(odd.where("false"))).collect()} == {"und"}


# Decontamination


def test_masks_fit_between_replaced_words():
    from itertools import combinations

    for length in range(8, 17):
        for replaced in combinations(range(length), length // 5):
            assert any(
                not any(start + i in replaced for i, c in enumerate(mask) if c == "1")
                for mask in MASKS for start in range(length - len(mask) + 1)
            )


def test_short_items_are_found_as_they_are(spark):
    items = ["one two three four five", "Seven!", "eight nine", "--", "1 1 1 1 1"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = ["x one, two three FOUR five y", "one two three new five", "seven", "nine eight", "an eight nine and seven", "11 1 1 1 1 1", ""]
    assert set(rows(contaminated(docs(spark, texts), benchmark).select("doc_id", "item_id"))) == {(0, 0), (2, 1), (4, 1), (4, 2), (5, 4)}


def test_passages_are_found_by_comparing_every_window(spark):
    """Against a comparison of every 16 words of a text with every 16 of an item, whatever seeds they share."""
    draw = random.Random(9)
    word = lambda: draw.choice("abcdefghijklmnopqrstuvwxyz") * 3
    items = [[word() for _ in range(40)] for _ in range(3)]
    texts = [[word() for _ in range(30)] + items[i % 3][i % 7 : i % 7 + 12 + i % 9] + [word() for _ in range(20)] for i in range(30)]
    for text in texts[::2]:
        text[34] = "new"
    windows = lambda words: [words[i : i + 16] for i in range(len(words) - 15)]
    same = lambda a, b: sum(x == y for x, y in zip(a, b)) >= 0.8 * 16
    expected = {(i, j) for i, t in enumerate(texts) for j, item in enumerate(items) if any(same(a, b) for a in windows(t) for b in windows(item))}
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    assert set(rows(contaminated(docs(spark, [" ".join(t) for t in texts]), benchmark).select("doc_id", "item_id"))) == expected and expected


def test_passages_are_found_with_replaced_words(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    items = [[word() for _ in range(n)] for n in (8, 16, 40)]
    texts, expected = [None, "", " ".join(word() for _ in range(300)), " ".join(items[2][:12])], set()
    for i, item in enumerate(items):
        for _ in range(20):
            copy = list(item)
            # One word in five is replaced in any run of 16, wherever it is.
            for k in draw.sample(range(min(len(item), 16)), min(len(item), 16) // 5):
                copy[k] = "new"
            expected.add((len(texts), i))
            texts.append(" ".join([word(), *copy, word()]).upper().replace(" ", ", "))
    benchmark = spark.createDataFrame([*[(i, " ".join(x)) for i, x in enumerate(items)], (8, None), (9, "not in any text")], "item_id long, text string")
    source = docs(spark, texts, item_id="clash")
    assert set(rows(contaminated(source, benchmark).select("doc_id", "item_id"))) == expected
    assert [r[0] for r in rows(without_benchmark(source, benchmark).select("doc_id"))] == [0, 1, 2, 3]
    assert contaminated(source, benchmark.where("false")).count() == 0 and without_benchmark(source, benchmark.where("false")).count() == len(texts)
    assert contaminated(docs(spark, []), benchmark).count() == 0


def test_repeated_words_are_compared_once_for_each_place():
    """Texts made up of one or two words by the hundred thousand, against items of the same words."""
    begun = time.process_time()
    for item, text in (("aa " * 300, "b " + "aa " * 300_000), ("aa bb " * 150, "b aa bb " + "aa bb " * 50_000)):
        assert SeedIndex([(7, item)]).matches(text) == [{"item_id": 7, "first_word": 1, "n_words": 300, "same": 1.0}]
    assert SeedIndex([(7, "aa " * 20)]).matches("aa " * 15) == SeedIndex([]).matches("aa " * 15) == []
    assert time.process_time() - begun < 20


# Top-k search


def by_brute_force(vectors, queries, k):
    found = []
    for q in queries:
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return found


def test_top_k_by_brute_force(spark):
    draw = random.Random(3)
    # Few different components give many ties; some vectors dominate, so that reading stops early.
    vectors = {i: [draw.choice([-2, 0, 1, 3]) * (50 if i % 97 == 0 else 1) for _ in range(6)] for i in range(900)}
    vectors |= {i: [0] * 6 for i in range(900, 905)} | {i: [i % 7, 1] for i in range(1000, 1003)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    asked = [i for i in vectors if i % 50 == 0]
    assert rows(top_k(table.where("vec_id % 50 = 0"), table)) == sorted(by_brute_force(vectors, asked, 5))


def test_top_k_of_odd_vectors(spark):
    odd = [(0, [0.5, -0.001]), (1, None), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, [float("inf"), 1.0]), (5, []), (6, [0.25, 1.0])]
    table = spark.createDataFrame(odd, "vec_id long, embedding array<float>").withColumn("vector", quantized("embedding"))
    assert rows(top_k(table, table)) == [(0, 1, 6, 128 * 64 - 256), (6, 1, 0, 128 * 64 - 256)]
    assert top_k(table.where("false"), table).count() == 0
