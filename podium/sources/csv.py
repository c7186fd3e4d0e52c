"""Header CSV sink and source.

Writing keeps strings exactly as they are (no trimming of edge spaces,
RFC 4180 quoting with doubled quotes), writes NULL as an empty field and an
empty string as a quoted empty field, and dates as yyyy-MM-dd. Reading takes a
declared schema, so nothing is inferred and a round trip returns the same
rows and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Stands for an empty string while a file is read, as the reader makes NULL of both kinds of empty fields.
_EMPTY = "\x00empty\x00"

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "timeZone": "UTC",
}
MAX_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str, null: str = "", compression: str = "none") -> None:
    """Replace the CSV folder at ``path`` with ``df`` (one header line per file).

    ``null`` is the unquoted field that stands for NULL. Files are kept to a
    size that one task reads well, as a file with quoted line breaks can't be
    split.
    """
    (
        df.write.mode("overwrite")
        .options(**_OPTIONS)
        .option("nullValue", null)
        .option("compression", compression)
        .option("maxRecordsPerFile", MAX_ROWS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quoteAll", "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType, null: str = "") -> DataFrame:
    """Read a header CSV folder with a declared schema; quoted fields may span lines.

    A quoted empty field is an empty string, an unquoted one NULL.
    """
    found = (
        spark.read.schema(schema)
        .options(**_OPTIONS)
        .option("nullValue", null)
        .option("emptyValue", _EMPTY)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    text = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    return found.withColumns({c: F.when(F.col(c) == _EMPTY, F.lit("")).otherwise(F.col(c)) for c in text})


def round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV and return the folder read back with ``df``'s schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
