"""Alignment of two tokenizers against a plain version over all pairs of tokens."""

import hashlib
from collections import Counter

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from podium.llm import token_alignment
from podium.llm.token_alignment import align_tokenizers, aligner, merged_run, packed, unpacked
from podium.llm.tokens import tokenizer_path
from tests.llm.helpers import docs, parquet, rows

A, B = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
ODD = [None, "", " ", "one", "one", "  two  spaces ", "naïve ÀÉ ß ﬁ 漢字 🙂", "a\x1cb　c\u0085;\r\n\n  x", "<|endoftext|> <s> <0x0A>", "x" * 3000, "the cat " * 2000, "changed ▁ bytes"]


class Plain:
    """Tokens with their byte ranges, straight from the two libraries."""

    def __init__(self):
        self.a, self.b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
        self.a.encode_special_tokens = True

    def spans(self, text):
        if not text:
            return [], []
        whole = " " + text
        starts = [len(whole[:i].encode()) for i in range(len(whole) + 1)]
        side_a, at = [], 0
        for i, (_, end) in zip((e := self.a.encode(whole, add_special_tokens=False)).ids, e.offsets):
            # A token that ends inside a character is as long as its bytes, not as its character.
            size = len(self.a.id_to_token(i))
            side_a.append((i, at, at + size))
            at += size
        assert at == starts[-1]
        side_b, at, spelled = [], 0, b""
        for i in self.b.encode(text):
            piece = self.b.id_to_piece(i)
            part = bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            side_b.append((i, at, at + len(part)))
            at, spelled = at + len(part), spelled + part
        return (side_a, side_b) if spelled == whole.encode() else ([], [])

    def corpus(self, texts):
        every = [self.spans(t) for t in texts]
        links = [[(a, b) for a, s, e in x for b, t, f in y if s < f and t < e] for x, y in every]
        held = Counter(pair for each in links for pair in set(each))
        best = {}
        for (a, _), n in held.items():
            best[a] = max(n, best.get(a, 0))
        for i, ((x, y), each) in enumerate(zip(every, links)):
            cuts = sorted({e for _, _, e in x} & {e for _, _, e in y})
            spelled = [
                ",".join(str(a) for a, _, e in x if low < e <= high) + "|" + ",".join(str(b) for b, _, e in y if low < e <= high)
                for low, high in zip([0, *cuts], cuts)
            ]
            digest = hashlib.sha256(";".join(spelled).encode()).hexdigest() if spelled else ""
            yield i, len(x), len(y), len(cuts), len(each), sum(held[p] == best[p[0]] for p in each), sum(held[p] for p in each), digest


def test_alignment_by_all_pairs(spark, monkeypatch):
    # Small chunks and merges, so that runs are merged in several rounds.
    monkeypatch.setattr(token_alignment, "CHUNK_CHARS", 3000)
    monkeypatch.setattr(token_alignment, "FAN_IN", 3)
    texts = [*[t for t in ODD if t is None or len(t) < 4000], *[t for t in parquet("sf0.001", "documents").text if len(t) < 2000][:60]]
    assert rows(align_tokenizers(docs(spark, texts, part="clash", chunk=1), A, B)) == list(Plain().corpus(texts))


def test_special_strings_repeats_and_long_texts(spark):
    found = rows(align_tokenizers(docs(spark, ODD), A, B))
    assert [found[i] for i in (0, 1, 11)] == [(i, 0, 0, 0, 0, 0, 0, "") for i in (0, 1, 11)]
    assert found[3][1:] == found[4][1:] and found[10][1] > 4000 and found[8][1] > 3
    nameless = docs(spark, ["same"]).union(docs(spark, ["same"])).selectExpr("cast(null as long) doc_id", "text")
    assert [r["count_sum"] for r in align_tokenizers(nameless, A, B).collect()] == [2 * rows(align_tokenizers(docs(spark, ["same"]), A, B))[0][6]] * 2
    assert align_tokenizers(docs(spark, []), A, B).count() == 0


@pytest.mark.parametrize("alphabet", ["aZé ß'.,!s\n\t  \x1c1²漢́\r;", "ab "])
def test_any_text_aligns_as_by_hand(alphabet):
    plain = Plain()

    @settings(max_examples=150, deadline=None)
    @given(st.lists(st.text(st.sampled_from(alphabet), max_size=15), min_size=1, max_size=3))
    def check(texts):
        found, _, _ = aligner(A, B).align(texts)
        expected = list(zip(*plain.corpus(texts)))
        assert [list(map(int, found[k])) for k in token_alignment.MEASURES] == [list(c) for c in expected[1:5]]
        assert tuple(found["groups_sha256"]) == expected[7]

    check()


def test_merged_runs_add_up_counts():
    merged = merged_run([packed([1, 5], [2, 1]), packed([0, 5, 9], [1, 1, 4]), packed([5], [7])])
    assert unpacked(merged, 2).tolist() == [[0, 1, 5, 9], [1, 2, 9, 4]]
    assert unpacked(merged_run([packed(range(20000), range(20000))] * 2), 2)[1].tolist() == list(range(0, 40000, 2))
