"""Small corpora for the tests of the corpus operators."""

import os

import pandas
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs(spark, texts, **extra):
    """Documents numbered from 0 with the given texts, and constant extra columns."""
    from pyspark.sql import functions as F

    rows = [(i, t, "en", f"source{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumns({k: F.lit(v) for k, v in extra.items()})


def rows(df, *order):
    """A frame's rows as a list of tuples, sorted by the given columns or all."""
    found = [tuple(r) for r in df.select(*(order or df.columns), *[c for c in df.columns if order and c not in order]).collect()]
    return sorted(found, key=lambda r: tuple((x is None, x) for x in r))


def parquet(scale, table):
    return pandas.read_parquet(os.path.join(data_dir(scale), f"{table}.parquet"))
