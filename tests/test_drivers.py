"""Driver tables against their DuckDB reference queries."""

import re

import pytest
from pyspark.sql import functions as F

from podium.operators.windows import previous_rows
from podium.plans import drivers
from podium.sources.zones import stored
from tests.conftest import assert_matches_sql, data_dir

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_joined_and_clean(spark, scale, out_dir):
    root = data_dir(scale)
    assert_matches_sql(drivers.run_driver_results_joined(spark, root, out_dir), root, drivers.DRIVER_RESULTS_JOINED_SQL)
    assert_matches_sql(drivers.run_driver_results_clean(spark, root, out_dir), root, drivers.DRIVER_RESULTS_CLEAN_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_info(spark, scale, out_dir):
    root = data_dir(scale)
    assert_matches_sql(drivers.run_driver_results_info(spark, root, out_dir), root, drivers.DRIVER_RESULTS_INFO_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_features(spark, scale, out_dir):
    root = data_dir(scale)
    assert_matches_sql(drivers.run_driver_features(spark, root, out_dir), root, drivers.DRIVER_FEATURES_SQL)
    assert_matches_sql(drivers.run_zero_point_results(spark, root), root, drivers.ZERO_POINT_RESULTS_SQL)


def test_features_of_a_driver_with_a_third_of_all_rows(spark):
    """The yearly lags equal plain lags over each career, however long it is."""
    clean = drivers.clean_of(spark, data_dir("odd"))
    moved = clean.withColumn("driverId", F.when(F.col("resultId") % 3 == 0, F.lit(1)).otherwise(F.col("driverId")))
    lags = [f"finishPositionRM{k}" for k in (1, 2, 3)]
    found = drivers.driver_features(moved).select("resultId", *lags)
    plain = previous_rows(moved, {"finishPosition": "finishPosition"}, ["driverId"], drivers.CAREER_ORDER, n=3, default=999)
    assert sorted(found.collect()) == sorted(plain.select("resultId", *lags).collect())


def test_jobs_read_the_results_once(spark):
    root = data_dir("sf0.001")
    clean = drivers.clean_of(spark, root)
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("positionOrder#") > 0 and plan.count("Relation [resultId") == 1


def _dealt_by(df):
    """The keys by which a plan without broadcasts deals out rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)}


def test_joins_deal_the_rows_out_by_race_once(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean = drivers.with_race_measures(drivers.clean_of(spark, data_dir("sf0.001")))
        assert _dealt_by(clean) == {"resultId", "raceId"}
        features = drivers.zero_point_results(drivers.driver_features(stored(clean)))
        assert _dealt_by(features) == {"driverId", "driverId, _period"}
        assert "Join" not in features._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
