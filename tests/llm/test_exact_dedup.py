"""Exact copies against a plain grouping, and the index's hash functions."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from podium.llm import exact_dedup, skew
from podium.llm.exact_dedup import DIGEST_BYTES, exact_duplicates, fit_levels, indexed_groups, merge_groups, slots_of, without_copies, write_index
from tests.llm.helpers import docs, parquet, rows


def digests(count, start=0):
    return [hashlib.sha256(str(i).encode()).digest() for i in range(start, start + count)]


@pytest.mark.parametrize("count", [1, 2, 3, 1000, 20000])
def test_every_digest_has_its_own_slot(count):
    known = b"".join(digests(count))
    levels = fit_levels(known)
    assert sorted(slots_of(known, levels)) == list(range(count))
    others = slots_of(b"".join(digests(500, count)), levels)
    assert others.min() >= -1 and others.max() < count


def by_hand(texts, ids=None):
    groups, ids = defaultdict(list), ids or list(range(len(texts)))
    digest = [hashlib.sha256("".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").encode()).hexdigest() for t in texts]
    for i, d in zip(ids, digest):
        groups[d].append(i)
    return sorted((i, max(groups[d]), len(groups[d]), i == max(groups[d]), d) for i, d in zip(ids, digest))


def found(df):
    return rows(df.withColumn("digest", F.lower(F.hex("digest"))))


@pytest.mark.parametrize("earlier", ["doc_id < 40", "doc_id % 3 = 0", "true", "false", "doc_id = 7"])
def test_groups_by_hand(spark, monkeypatch, earlier):
    # Few digests to a bucket, so that there are many buckets and the index grows; every second row counts as a share.
    monkeypatch.setattr(exact_dedup, "BUCKET_DIGESTS", 5)
    monkeypatch.setattr(skew, "SHARES", 8)
    texts = [None, "", "Äh", "äh", "ÄH", "x" * 100_000, "X" * 100_000, *["The same"] * 30, *parquet("sf0.001", "documents").text[:60]]
    assert found(exact_duplicates(docs(spark, texts, digest="clash", row=1), F.expr(earlier))) == by_hand(texts)


def test_a_small_index_takes_a_large_delivery(spark, monkeypatch, out_dir):
    monkeypatch.setattr(exact_dedup, "BUCKET_DIGESTS", 4)
    frame = lambda ds, base: spark.createDataFrame([(bytearray(d), (base + i, 0), 1) for i, d in enumerate(ds)], exact_dedup.GROUPS.format(key="bigint"))
    index = write_index(frame(digests(6), 0), f"{out_dir}/index")
    assert rows(indexed_groups(index).select("copies", F.hex("digest"), "winner.doc_id")) == sorted((1, d.hex().upper(), i) for i, d in enumerate(digests(6)))
    merged = merge_groups(frame(digests(100, 3), 50), index)
    got = {bytes(r["digest"]): (r["winner"]["doc_id"], r["copies"], r["repeat"]) for r in merged.collect()}
    assert len(got) == 103 and got[digests(1)[0]] == (0, 1, False) and got[digests(1, 4)[0]] == (51, 2, True) and got[digests(1, 90)[0]] == (137, 1, False)
    assert all(len(d) == DIGEST_BYTES for d in got)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    twice = docs(spark, ["A", "a", None]).union(docs(spark, ["A", "a", None]))
    nameless = twice.union(docs(spark, ["b", "b"]).selectExpr("null", "text", "lang", "source", "n_chars"))
    result = exact_duplicates(nameless, F.expr("doc_id = 0"))
    assert rows(result.groupBy("keep_id", "group_size").agg(F.count_if("kept"))) == [(1, 4, 1), (2, 2, 1), (None, 2, 1)]
    assert [r[:2] for r in rows(without_copies(nameless, F.expr("doc_id = 0")))] == [(1, "a"), (2, None), (None, "b")]
    assert exact_duplicates(docs(spark, []), F.expr("doc_id = 0")).count() == 0
