"""Identifies the language of texts by how well dictionaries of known languages compress them.

Each language gets a zstandard dictionary of raw text. A text is compressed
with every dictionary; its language is the one that leaves the fewest bytes,
and it counts as unsure when the next best leaves hardly more.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.storage import table

LEVEL = 5
# A text is compressed in pieces of this many bytes, as a longer one would serve as its own dictionary.
PIECE_BYTES = 4096
# The least part of the second smallest size by which the smallest must be smaller.
MIN_MARGIN = 0.01
UNKNOWN = "und"

_not_letters = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> bytes:
    """The words of a text in lower case, without digits and marks; empty if it has no letter."""
    words = _not_letters.sub(" ", text.lower()).strip()
    return f" {words} ".encode("utf-8", "replace") if any(map(str.isalpha, words)) else b""


def fit_dictionaries(labelled: DataFrame, documents: int = 150, longest: int = 3000) -> list[tuple[str, bytes]]:
    """The languages in ``lang``, commonest first, each with the text of its dictionary.

    A dictionary is made of whole texts: those of up to ``documents`` documents
    of the language with at most ``longest`` characters each. So all
    dictionaries fit the driver. Of more documents, those whose ids hash lowest
    are taken, which doesn't depend on how the table is stored. Rows without a
    language or text are left out, and a language that only longer texts have
    gets no dictionary.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.char_length("text").between(1, longest))
    ranked = known.select("doc_id", "lang").withColumn(
        "_rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    )
    # At most ``documents`` rows for each language.
    chosen = F.broadcast(ranked.where(F.col("_rank") <= documents))
    rows = known.select("doc_id", "lang", "text").join(chosen, ["doc_id", "lang"])
    texts: dict[str, bytes] = {}
    for row in sorted(rows.collect(), key=lambda r: (r["lang"], r["_rank"], r["text"])):
        texts[row["lang"]] = texts.get(row["lang"], b"") + letters_only(row["text"])
    common = labelled.where("lang is not null and text is not null").groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    return [(r["lang"], texts[r["lang"]]) for r in common if texts.get(r["lang"])]


def language_of(text: str, dictionaries: list[tuple[str, bytes]]) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``sure`` for a text column, see identify_language."""
    encoders: list = []  # made once in each task
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("sure", pa.bool_())])

    def judge(text: str | None) -> tuple[str, float, bool]:
        words = letters_only(text or "")
        if not words or not encoders:
            return UNKNOWN, 0.0, False
        pieces = [words[i : i + PIECE_BYTES] for i in range(0, len(words), PIECE_BYTES)]
        sizes = [sum(len(encode(p)) for p in pieces) for encode in encoders]
        least = min(sizes)
        score = 1 / sum(0.5 ** min(8 * (s - least), 1000) for s in sizes)
        following = sorted(sizes)[1] if len(sizes) > 1 else len(words)
        return dictionaries[sizes.index(least)][0], score, following - least >= MIN_MARGIN * following

    @F.arrow_udf("lang_pred string, score double, sure boolean")
    def judged(texts: pa.Array) -> pa.Array:
        for _, content in dictionaries[len(encoders) :]:
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            encoders.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False).compress)
        columns = zip(*[judge(t.as_py()) for t in texts])
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind)) if len(texts) else pa.array([], kind)

    return judged(text)


def identify_language(docs: DataFrame, dictionaries: list[tuple[str, bytes]]) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``sure`` of every document.

    ``lang_pred`` is the language whose dictionary compresses the whole text
    best, of equal ones the commonest; ``score`` its probability, taking each
    saved bit as odds of two; ``sure`` tells whether the margin over the next
    best reaches MIN_MARGIN. A null text, a text without letters and any text
    when there are no dictionaries get ``und``, score 0 and unsure. Rows that
    repeat or have null ids are judged like others; other columns are ignored;
    an empty table gives no rows.
    """
    return docs.select("doc_id", language_of("text", dictionaries).alias("found")).select("doc_id", "found.*")


def in_known_language(docs: DataFrame, dictionaries: list[tuple[str, bytes]]) -> DataFrame:
    """The documents whose language is sure, with all their columns."""
    return docs.where(language_of("text", dictionaries)["sure"])


def held_out() -> Column:
    """Whether a document is kept from learning: one in four, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def run_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, root, "documents")
    found = identify_language(docs, fit_dictionaries(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "sure")
