"""Places of regular-expression matches in texts, with built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 256


def _sums(values: Column) -> Column:
    return F.aggregate(
        values, F.array().cast("array<bigint>"), lambda done, x: F.concat(done, F.array(x + F.coalesce(F.get(done, F.size(done) - 1), F.lit(0))))
    )


def running_sums(values: Column) -> Column:
    """The sums of an array column's first 1, 2, 3... values.

    An array grows by copying, so sums are taken within blocks and the blocks
    are moved up; a text with many thousand matches stays cheap.
    """
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / BLOCK).cast("int")),
        lambda b: _sums(F.slice(values, b * BLOCK + 1, BLOCK)),
    )
    totals = _sums(F.transform(blocks, lambda b: F.coalesce(F.get(b, F.size(b) - 1), F.lit(0))))
    return F.flatten(F.zip_with(blocks, totals, lambda b, t: F.transform(b, lambda x: x + t - F.get(b, F.size(b) - 1))))


@dataclass(frozen=True)
class Finder:
    """A kind of span: its pattern, and a text that all its matches contain, if there is one."""

    kind: str
    pattern: str
    contains: str | None = None


def with_matches(df: DataFrame, text: str, finders: list[Finder], around: int = 0) -> DataFrame:
    """``df`` with an array column for each finder, named for its kind.

    It holds the leftmost non-overlapping matches in order, as structs of
    ``start`` and ``end`` in code points (the end exclusive), ``value``, and,
    if ``around`` is set, up to so many characters ``before`` and ``after``
    it, back to the match before and up to the next. A null text has none.
    """
    none = F.array().cast("array<string>")

    def found(f: Finder) -> Column:
        every = F.regexp_extract_all(text, F.lit(f.pattern), F.lit(0))
        return F.coalesce(F.when(F.contains(F.col(text), F.lit(f.contains)), every) if f.contains else every, none)

    def steps(values: str) -> Column:
        """How far each match starts behind the start of the one before."""
        length = lambda match: F.coalesce(F.char_length(match), F.lit(0))
        return F.transform(values, lambda _, i: (length(F.get(f"{values}_gaps", i)) + length(F.get(values, i - 1))).cast("bigint"))

    # One step after the other, so that no regular expression runs twice.
    df = df.withColumns({f"_{f.kind}": found(f) for f in finders})
    df = df.withColumns({f"_{f.kind}_gaps": F.when(F.size(f"_{f.kind}") > 0, F.split(text, f.pattern, -1)).otherwise(none) for f in finders})
    df = df.withColumns({f"_{f.kind}_steps": steps(f"_{f.kind}") for f in finders})
    df = df.withColumns({f"_{f.kind}_starts": running_sums(F.col(f"_{f.kind}_steps")) for f in finders})

    def spans(f: Finder) -> Column:
        values, gaps, starts = f"_{f.kind}", f"_{f.kind}_gaps", f"_{f.kind}_starts"

        def span(value: Column, i: Column) -> Column:
            start = F.get(starts, i)
            fields = [start.alias("start"), (start + F.char_length(value)).alias("end"), value.alias("value")]
            if around:
                fields += [F.right(F.get(gaps, i), F.lit(around)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(around)).alias("after")]
            return F.struct(*fields)

        return F.transform(values, span)

    df = df.withColumns({f.kind: spans(f) for f in finders})
    return df.drop(*[f"_{f.kind}{x}" for f in finders for x in ("", "_gaps", "_steps", "_starts")])


def listed(spans: Column) -> Column:
    """Spans (structs with ``kind``, ``start`` and ``end``) as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
