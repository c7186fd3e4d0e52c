"""Live jobs: after all files arrive, in any order and across restarts, the
streamed tables equal the same totals computed in batch."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from podium.sources.feed import RaceFeed
from podium.streaming import live
from tests.conftest import assert_matches_sql, data_dir


def _split_files(spark, df, folder, n, seed):
    """Write ``df`` as ``n`` files in a shuffled order of rows, one folder each, and return the folders."""
    shuffled = df.withColumn("_part", (F.rand(seed) * n).cast("int"))
    paths = []
    for i in range(n):
        path = os.path.join(folder, f"part{i}")
        shuffled.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(paths, landing):
    """Move staged files into the landing folder one by one (new files for the stream)."""
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.replace(os.path.join(p, name), os.path.join(landing, os.path.basename(p) + "-" + name))


@pytest.mark.parametrize("entity,sql", [
    ("driver", live.LIVE_DRIVER_STANDINGS_SQL),
    ("constructor", live.LIVE_CONSTRUCTOR_STANDINGS_SQL),
])
def test_standings_stream_survives_restart_and_any_order(spark, entity, sql):
    root = data_dir("odd")
    feed = RaceFeed(spark, root)
    work = tempfile.mkdtemp(prefix="podium-stream-")
    # newest versions first, so restatements often arrive before what they replace
    results = feed.results().orderBy(F.desc("loaded_at"))
    parts = _split_files(spark, results, os.path.join(work, "staged"), 4, seed=7)
    landing = os.path.join(work, "landing")
    location = os.path.join(work, "live")
    _land(parts[:2], landing)
    first = live.live_standings(spark, landing, feed.races(), entity, location, files_per_trigger=1)
    assert first.count() > 0
    _land(parts[2:], landing)
    final = live.live_standings(spark, landing, feed.races(), entity, location, files_per_trigger=1)
    assert_matches_sql(final, root, sql)
    again = live.live_standings(spark, landing, feed.races(), entity, location)
    assert_matches_sql(again, root, sql)


def test_pit_stop_stream_counts_repeats_once(spark):
    root = data_dir("odd")
    feed = RaceFeed(spark, root)
    work = tempfile.mkdtemp(prefix="podium-stream-")
    stops = feed.table("pit_stops")
    parts = _split_files(spark, stops.unionByName(stops.limit(50)), os.path.join(work, "staged"), 3, seed=3)
    landing = os.path.join(work, "landing")
    location = os.path.join(work, "live")
    _land(parts[:1], landing)
    live.live_pit_stop_summary(spark, landing, location, files_per_trigger=1)
    _land(parts[1:], landing)
    final = live.live_pit_stop_summary(spark, landing, location, files_per_trigger=1)
    assert_matches_sql(final, root, live.LIVE_PIT_STOP_SUMMARY_SQL)


def test_jobs_over_single_file_feed(spark, out_dir):
    root = data_dir("sf0.001")
    assert_matches_sql(live.run_live_driver_standings(spark, root, out_dir), root, live.LIVE_DRIVER_STANDINGS_SQL)
    assert_matches_sql(live.run_live_pit_stop_summary(spark, root, out_dir), root, live.LIVE_PIT_STOP_SUMMARY_SQL)
