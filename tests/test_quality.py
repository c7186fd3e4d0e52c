"""Data-quality jobs against their DuckDB reference queries, and ingest laws."""

import datetime

import pytest
from pyspark.sql import functions as F

from podium.plans import quality
from podium.sources import schemas
from podium.sources.results import typed_results
from tests.conftest import assert_matches_sql, data_dir

SCALES = ["sf0.001", "odd"]

EXACT = {
    "orphan_keys_report": (quality.run_orphan_keys_report, quality.ORPHAN_KEYS_REPORT_SQL),
    "driver_standings_check": (quality.run_driver_standings_check, quality.DRIVER_STANDINGS_CHECK_SQL),
    "constructor_standings_check": (quality.run_constructor_standings_check, quality.CONSTRUCTOR_STANDINGS_CHECK_SQL),
    "constructor_results_check": (quality.run_constructor_results_check, quality.CONSTRUCTOR_RESULTS_CHECK_SQL),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(EXACT))
def test_exact_checks(spark, scale, name):
    root = data_dir(scale)
    run, sql = EXACT[name]
    assert_matches_sql(run(spark, root), root, sql)


@pytest.mark.parametrize("scale", SCALES)
def test_results_typed_and_rules(spark, scale, out_dir):
    root = data_dir(scale)
    assert_matches_sql(quality.run_results_typed(spark, root, out_dir), root, quality.RESULTS_TYPED_SQL)
    again = quality.run_results_typed(spark, root, out_dir)
    assert again.count() == again.select("resultId").distinct().count()
    assert_matches_sql(quality.run_results_rule_violations(spark, root, out_dir), root, quality.RESULTS_RULE_VIOLATIONS_SQL)


def _raw_row(rid, loaded, position="1", points=10.0, ms="5400000", speed="200.5"):
    return (rid, 1, 1, 1, " 7 ", 1, position, "1", 1, points, 50, "1:30:00.000", ms, "12", "1",
            "1:20.000", speed, 1, loaded)


def test_restatement_wins_in_any_order_and_tokens_become_null(spark):
    t0 = datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc)
    t1 = datetime.datetime(2020, 6, 1, tzinfo=datetime.timezone.utc)
    rows = [
        _raw_row(1, t1, position="\\N", points=0.0),   # restatement arrives first
        _raw_row(1, t0),
        _raw_row(1, t0),                                # exact repeat
        _raw_row(2, t0, position="  ", ms="", speed="abc"),
        _raw_row(3, t0, points=float("nan")),
    ]
    raw = spark.createDataFrame(rows, schemas.RESULTS)
    got = {r["resultId"]: r for r in typed_results(raw).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["position"] is None and got[1]["points"] == 0.0
    assert got[1]["number"] == 7
    assert got[2]["position"] is None and got[2]["milliseconds"] is None and got[2]["fastestLapSpeed"] is None
    assert got[3]["points"] is None
    bad = quality.quarantine(raw).select("resultId", F.col("bad_columns")).collect()
    assert [(r["resultId"], r["bad_columns"]) for r in bad] == [(2, ["fastestLapSpeed"])]


def test_merge_results_keeps_latest(spark):
    t0 = datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc)
    t1 = datetime.datetime(2020, 6, 1, tzinfo=datetime.timezone.utc)
    current = typed_results(spark.createDataFrame([_raw_row(1, t1, points=0.0)], schemas.RESULTS))
    late_old = spark.createDataFrame([_raw_row(1, t0), _raw_row(4, t0)], schemas.RESULTS)
    merged = {r["resultId"]: r for r in quality.merge_results(current, late_old).collect()}
    assert merged[1]["points"] == 0.0 and set(merged) == {1, 4}
