"""The refreshed driver feature table against a full rebuild."""

import pytest
from pyspark.sql import functions as F

from podium.plans import drivers, refresh
from podium.sources.feed import RaceFeed
from podium.sources.results import typed_results
from podium.sources.updates import UpdateLog
from podium.sources.zones import stored
from tests.conftest import assert_matches_sql, data_dir, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_match_their_sql(spark, scale):
    root = data_dir(scale)
    assert_matches_sql(refresh.run_driver_features_refresh(spark, root), root, refresh.DRIVER_FEATURES_REFRESH_SQL)


def test_refreshes_equal_a_full_rebuild(spark, out_dir):
    root = data_dir("sf0.001")
    feed = RaceFeed(spark, root)
    table, late = refresh.FeatureTable(feed, out_dir, buckets=4), F.col("loaded_at") >= "2016-06-01"
    table.refresh(feed.results().where(~late), 0)
    changes = rows_of_spark(table.refresh(feed.results().where(late), 1))
    whole = rows_of_spark(drivers.features_of(spark, root).select(*table.features().columns))
    assert rows_of_spark(table.features()) == whole and changes
    # The same refresh runs again after a stop, and once more as a new one.
    assert rows_of_spark(table.refresh(feed.results().where(late), 1)) == changes
    assert table.refresh(feed.results().where(late), 2).count() == 0
    assert rows_of_spark(table.features()) == whole


def test_an_update_log_reads_few_buckets_and_compacts(spark, out_dir):
    log = UpdateLog(spark, out_dir, ["k"], "k long, v long", buckets=8, compact_every=2)
    for batch in range(5):
        log.write(spark.range(batch, 40, 5).selectExpr("id as k", f"{batch} as v").union(spark.createDataFrame([(0, batch)], "k long, v long")), batch)
    assert rows_of_spark(log.before()) == [(k, 4 if k == 0 else k % 5) for k in range(40)]
    assert rows_of_spark(log.before(2).where("k < 4")) == [(0, 1), (1, 1)]
    some = log.before(touching=spark.createDataFrame([(7,)], "k long"))
    assert 7 in [r["k"] for r in some.collect()] and some.count() < 20
    assert len(log._folders(None)[-1][1]) <= 2 and len(log.batches()) == 5
    read = some.inputFiles()
    assert not any("batch=0" in f and "whole" not in f for f in read)


def test_an_update_log_of_one_batch_is_read_as_it_is(spark, out_dir):
    """Next to a table that was just filled, or is still empty, nothing has to be dealt out again."""
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    log = UpdateLog(spark, out_dir, ["k"], "k long, v long")
    assert "Join" not in plan(spark.range(3).withColumnRenamed("id", "k").join(log.before(), "k", "left"))
    log.write(spark.range(3).selectExpr("id as k", "id as v"), 0)
    assert "Aggregate" not in plan(log.before()) and rows_of_spark(log.before()) == [(0, 0), (1, 1), (2, 2)]


def test_a_result_given_to_another_driver_changes_both_careers(spark, out_dir):
    root = data_dir("sf0.001")
    feed = RaceFeed(spark, root)
    table = refresh.FeatureTable(feed, out_dir)
    table.refresh(feed.results(), 0)
    a, b = table.features().where("raceYear = 2010").orderBy("raceId", "resultId").limit(2).collect()
    # A restatement made up for the test: the first result now belongs to the second one's driver.
    moved = feed.results().where(F.col("resultId") == a["resultId"]).withColumns({
        "driverId": F.lit(b["driverId"]), "loaded_at": F.lit("2030-01-01").cast("timestamp")})
    changes = {r["resultId"]: r["change"] for r in table.refresh(moved, 1).collect()}
    rebuilt = drivers.driver_features(stored(drivers.driver_results_clean(drivers.driver_results_joined(
        typed_results(feed.results().unionByName(moved), drivers.RESULT_COLUMNS), feed.races(), feed.table("driver_standings"),
        feed.table("constructor_standings"), feed.table("pit_stops")))))
    assert changes[a["resultId"]] in ("changed", "removed")
    assert rows_of_spark(table.features()) == rows_of_spark(rebuilt.select(*table.features().columns))
