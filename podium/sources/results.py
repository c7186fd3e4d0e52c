"""Typed ingest of the results feed.

The feed delivers results as text exported from CSV, repeats some rows byte
for byte, and restates some results later under the same ``resultId`` with a
later ``loaded_at``. The typed table keeps the current version of each result
and gives every column its real type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.scalars import missing_text, nan_to_null, parse_number, unparseable

# Text columns of the feed that hold numbers, and the type each parses to.
NUMERIC_TEXT = {
    "number": "int",
    "position": "int",
    "milliseconds": "bigint",
    "fastestLap": "int",
    "rank": "int",
    "fastestLapSpeed": "double",
}

# Text columns that stay text, with missing cells read as NULL.
PLAIN_TEXT = ["time", "fastestLapTime"]

TYPED_COLUMNS = [
    "resultId", "raceId", "driverId", "constructorId", "number", "grid", "position",
    "positionText", "positionOrder", "points", "laps", "time", "milliseconds",
    "fastestLap", "rank", "fastestLapTime", "fastestLapSpeed", "statusId", "loaded_at",
]


def latest_versions(raw: DataFrame, key: str = "resultId", version: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the values of the row with the greatest ``version``.

    Rows equal in key and version are copies, so taking each column's value
    at the greatest version rebuilds that row.
    This is a grouped aggregate: copies collapse map-side before the shuffle
    (a group of copies holding a large share of all rows still sends one row
    per partition), and a restatement wins whatever order the files arrived in.
    One ``max_by`` takes the whole row, so the version crosses the shuffle and
    stands in memory once, not once for each column.
    """
    row = F.max_by(F.struct(*[c for c in raw.columns if c not in (key, version)]), F.col(version)).alias("_row")
    latest = raw.groupBy(key).agg(F.max(version).alias(version), row)
    return latest.select(*[c if c in (key, version) else F.col(f"_row.{c}") for c in raw.columns])


def type_results(raw: DataFrame) -> DataFrame:
    """Give the feed's text columns their types; NaN points become NULL.

    Columns absent from ``raw`` are left out, so a projection can come first.
    """
    exprs = []
    for c in [c for c in TYPED_COLUMNS if c in raw.columns]:
        if c in NUMERIC_TEXT:
            exprs.append(parse_number(c, NUMERIC_TEXT[c]).alias(c))
        elif c in PLAIN_TEXT:
            exprs.append(missing_text(c).alias(c))
        elif c == "points":
            exprs.append(nan_to_null(c).alias(c))
        else:
            exprs.append(F.col(c))
    return raw.select(*exprs)


def typed_results(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current version of every result, typed.

    ``columns`` limits the output to the columns a job needs (plus the key).
    The latest version depends only on ``resultId`` and ``loaded_at``, so the
    projection happens before the deduplication: the scan reads, and the
    shuffle moves, only those columns. Typing also comes first, so numbers
    cross the shuffle as numbers rather than text.
    """
    if columns is None:
        return latest_versions(type_results(raw))
    keep = ["resultId", "loaded_at", *[c for c in columns if c not in ("resultId", "loaded_at")]]
    current = latest_versions(type_results(raw.select(*keep)))
    return current.select(*dict.fromkeys(["resultId", *columns]))


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows holding a value that does not parse, with the offending column names."""
    bad = F.array_compact(
        F.array(*[F.when(unparseable(c, t), F.lit(c)) for c, t in NUMERIC_TEXT.items()])
    )
    return raw.withColumn("bad_columns", bad).where(F.size("bad_columns") > 0)


# Reference SQL (DuckDB) for the typed results, as a common table expression
# body over the raw ``results`` table; tests compare the Spark plan with it.
TYPED_RESULTS_SQL = r"""
SELECT resultId, raceId, driverId, constructorId,
  TRY_CAST(NULLIF(NULLIF(regexp_replace(number, '^\s+|\s+$', '', 'g'), '\N'), '') AS INTEGER) AS number,
  grid,
  TRY_CAST(NULLIF(NULLIF(regexp_replace(position, '^\s+|\s+$', '', 'g'), '\N'), '') AS INTEGER) AS position,
  positionText, positionOrder,
  CASE WHEN isnan(points) THEN NULL ELSE points END AS points,
  laps,
  CASE WHEN regexp_replace(time, '^\s+|\s+$', '', 'g') IN ('\N', '') THEN NULL ELSE time END AS time,
  TRY_CAST(NULLIF(NULLIF(regexp_replace(milliseconds, '^\s+|\s+$', '', 'g'), '\N'), '') AS BIGINT) AS milliseconds,
  TRY_CAST(NULLIF(NULLIF(regexp_replace(fastestLap, '^\s+|\s+$', '', 'g'), '\N'), '') AS INTEGER) AS fastestLap,
  TRY_CAST(NULLIF(NULLIF(regexp_replace(rank, '^\s+|\s+$', '', 'g'), '\N'), '') AS INTEGER) AS rank,
  CASE WHEN regexp_replace(fastestLapTime, '^\s+|\s+$', '', 'g') IN ('\N', '') THEN NULL ELSE fastestLapTime END AS fastestLapTime,
  TRY_CAST(NULLIF(NULLIF(regexp_replace(fastestLapSpeed, '^\s+|\s+$', '', 'g'), '\N'), '') AS DOUBLE) AS fastestLapSpeed,
  statusId, loaded_at
FROM results
QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY loaded_at DESC) = 1
"""
