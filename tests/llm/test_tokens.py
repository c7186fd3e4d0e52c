"""Encoding, packing and the token store against the tokenizers library itself."""

import zlib
from array import array

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from podium.llm.packing import binary_lengths, pack_documents, packed_report, write_buckets
from podium.llm.token_store import read_store, write_store
from podium.llm.tokens import TextEncoder, tokenizer_path
from tests.conftest import data_dir
from tests.llm.helpers import docs, parquet, rows

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ODD = [None, "", " ", "one", "  two  spaces ", "Ünïcode ÀÉ ß ﬁ İstanbuĺ", "a\x1cb c　d\u0085e", "line\n\n  next\r\n\tend ", "don't we'll <|endoftext|>", "x" * 5000, "long words " * 3000]


def whole(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: array("I", tokenizer.encode(text or "", add_special_tokens=False).ids).tobytes()


@pytest.mark.parametrize("name", FILES)
def test_pieces_encode_as_whole_texts(name):
    encoder, plain = TextEncoder(tokenizer_path(name)), whole(name)
    for text in [*ODD, *parquet("sf0.001", "documents").text]:
        assert encoder.encode(text or "") == plain(text)


@pytest.mark.parametrize("name", FILES)
def test_any_text_encodes_as_a_whole(name):
    encoder, plain = TextEncoder(tokenizer_path(name)), whole(name)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from("aZé ß'.,!s\n\t  \x1c1²漢́İΣ"), max_size=30))
    def check(text):
        assert encoder.encode(text) == plain(text)

    check()


def test_binary_lengths():
    for total in range(1, 300):
        lengths = binary_lengths(total, 32)
        assert sum(lengths) == total and lengths == sorted(lengths, reverse=True) and all(n & (n - 1) == 0 for n in lengths)
        assert len([n for n in lengths if n < 32]) == bin(total % 32).count("1")


def test_packing_keeps_every_token_once(spark, out_dir):
    packed = pack_documents(docs(spark, ODD, start="clash"), tokenizer_path(FILES[0]), end_id=7)
    plain, found = whole(FILES[0]), {}
    every = packed.orderBy("doc_id", "start").collect()
    for r in every:
        assert r["start"] == len(found.get(r["doc_id"], b"")) // 4 and r["length"] == len(r["ids"]) // 4 == 2 ** r["bucket"] <= 1024
        found[r["doc_id"]] = found.get(r["doc_id"], b"") + r["ids"]
    assert found == {i: plain(t) + array("I", [7]).tobytes() for i, t in enumerate(ODD)}
    assert len({r["sequence_id"] for r in every}) == len(every)
    write_buckets(packed, f"{out_dir}/buckets")
    assert spark.read.parquet(f"{out_dir}/buckets/length=1024").count() == sum(r["length"] == 1024 for r in every)
    with pytest.raises(ValueError):
        pack_documents(docs(spark, []), tokenizer_path(FILES[0]), longest=100)


def test_packing_of_repeated_and_missing_rows(spark):
    some = docs(spark, ["same text"]).union(docs(spark, ["same text"])).union(docs(spark, ["x"]).selectExpr("null", "text", "lang", "source", "n_chars"))
    assert packed_report(some, tokenizer_path(FILES[0])).groupBy("doc_id").count().count() == 2
    assert packed_report(docs(spark, []), tokenizer_path(FILES[0])).count() == 0


def test_token_store_round_trip(spark, out_dir):
    write_store(docs(spark, ODD, part=1), tokenizer_path(FILES[1]), f"{out_dir}/store")
    plain, start = whole(FILES[1]), 0
    back = read_store(spark, f"{out_dir}/store").orderBy("doc_id").collect()
    for r, text in zip(back, ODD, strict=True):
        ids = plain(text) + array("I", [1]).tobytes()
        assert (bytes(r["ids"]), r["n_tokens"], r["start"]) == (ids, len(ids) // 4, start)
        start += len(ids) // 4
    one = read_store(spark, f"{out_dir}/store", [3, 8]).collect()
    assert {r["doc_id"]: zlib.crc32(r["ids"]) for r in one} == {i: zlib.crc32(back[i]["ids"]) for i in (3, 8)}


def test_token_store_learns_a_dictionary(spark, out_dir):
    """With enough documents the dictionary is trained, and short documents take fewer bytes than their ids."""
    write_store(spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet"), tokenizer_path(FILES[1]), f"{out_dir}/store")
    segments = spark.read.parquet(f"{out_dir}/store/segments").selectExpr("sum(length(frames))", "sum(tokens)").first()
    assert segments[0] < 2 * segments[1]
    assert spark.read.parquet(f"{out_dir}/store/dictionary").count() == 1


def test_empty_store(spark, out_dir):
    write_store(docs(spark, []), tokenizer_path(FILES[1]), f"{out_dir}/store")
    assert rows(read_store(spark, f"{out_dir}/store")) == []
