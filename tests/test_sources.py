"""Sources and sinks: declared-schema reads, CSV and JDBC round trips, the run archive."""

import os
import tempfile
from podium.plans import intake
from podium.sources import csv, schemas
from podium.sources.feed import RaceFeed
from podium.sources.results import latest_versions
from tests.conftest import data_dir


def test_feed_reads_declared_schemas(spark):
    feed = RaceFeed(spark, data_dir("sf0.001"))
    for name, schema in schemas.RAW_TABLES.items():
        assert feed.table(name).schema.fieldNames() == schema.fieldNames()


def test_csv_round_trip_keeps_strings(spark):
    # made-up rows for the test: edge spaces, quotes, commas, Unicode, line breaks, NULLs
    df = spark.createDataFrame(
        [(" lead", 'say "hi", ok', None, 1.5), ("a\nb", "é,ü", "x", None)],
        "a string, b string, c string, d double",
    )
    path = os.path.join(tempfile.mkdtemp(prefix="podium-csv-"), "t")
    back = csv.round_trip(df, path)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    again = csv.round_trip(df, path)
    assert again.count() == 2


def test_the_latest_row_with_text_is_taken_whole(spark):
    rows = [(1, "old", 1, 5), (1, None, 2, 7), (1, None, 2, 7), (2, "only", None, 1)]
    latest = latest_versions(spark.createDataFrame(rows, "id int, a string, b int, at int"), key="id", version="at")
    assert sorted(tuple(r) for r in latest.collect()) == [(1, None, 2, 7), (2, "only", None, 1)]
    # The version crosses the shuffle beside the row, not beside each of its columns.
    assert latest._jdf.queryExecution().optimizedPlan().toString().count("max_by(") == 1


def test_the_latest_row_of_numbers_is_taken_whole(spark):
    rows = [(1, 4, 1.5, 5), (1, None, 2.5, 7), (1, None, 2.5, 7), (2, 3, None, 1)]
    latest = latest_versions(spark.createDataFrame(rows, "id int, a int, b double, at int"), key="id", version="at")
    assert sorted(tuple(r) for r in latest.collect()) == [(1, None, 2.5, 7), (2, 3, None, 1)]
    assert latest._jdf.queryExecution().optimizedPlan().toString().count("max_by(") == 1


def test_published_csv_is_compressed(spark, out_dir):
    intake.publish_csv(RaceFeed(spark, data_dir("sf0.001")), out_dir)
    files = [f for f in os.listdir(f"{out_dir}/results.csv") if f.startswith("part-")]
    assert files and all(f.endswith(".csv.gz") for f in files)
