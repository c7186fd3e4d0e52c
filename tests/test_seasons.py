"""Season reports and the intake of the feed, against their reference SQL and by hand."""

import datetime

import pytest

from podium.plans import intake, seasons
from podium.sources import schemas
from podium.sources.csv import round_trip
from podium.sources.results import TYPED_RESULTS_SQL, type_results
from tests.conftest import assert_matches_sql, data_dir, normalise

CASES = {
    "run_season_points_progression": (seasons, seasons.SEASON_POINTS_PROGRESSION_SQL),
    "run_driver_title_races": (seasons, seasons.DRIVER_TITLE_RACES_SQL),
    "run_constructor_title_races": (seasons, seasons.CONSTRUCTOR_TITLE_RACES_SQL),
    "run_team_mate_gaps": (seasons, seasons.TEAM_MATE_GAPS_SQL),
    "run_circuit_speed_trends": (seasons, seasons.CIRCUIT_SPEED_TRENDS_SQL),
    "run_pit_stop_outliers": (seasons, seasons.PIT_STOP_OUTLIERS_SQL),
    "run_results_merge": (intake, intake.RESULTS_CHANGES_SQL),
    "run_csv_feed_load": (intake, intake.NAMED_RESULTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", CASES)
def test_reports_match_their_sql(spark, job, scale):
    module, sql = CASES[job]
    root = data_dir(scale)
    assert_matches_sql(getattr(module, job)(spark, root), root, sql, digits=9)


def test_a_title_race_by_hand(spark):
    """Driver 1 leads, loses the lead in round 2, shares it in round 3 and wins on wins."""
    scored = [(1, 1, 25.0), (1, 2, 18.0), (2, 1, 0.0), (2, 2, 18.0), (3, 1, 11.0), (3, 2, 0.0)]
    current = spark.createDataFrame([(i, r, d, 7, p) for i, (r, d, p) in enumerate(scored)], "resultId long, raceId long, driverId long, constructorId long, points double")
    races = spark.createDataFrame([(i, 1, 2001, i) for i in (1, 2, 3)], "raceId long, seriesId long, year int, round int")
    drivers = spark.createDataFrame([(1, " Ann ", "Lee"), (2, "Bo", "Day")], "driverId long, forename string, surname string")
    teams = spark.createDataFrame([(8, "Other")], "constructorId long, name string")
    table = seasons.season_points_progression(current, races, drivers, teams)
    rows = {(r["entrant_type"], r["entrant_id"], r["round"]): (r["name"], r["points"]) for r in table.collect()}
    assert rows[("driver", 1, 2)] == ("Ann Lee", 25.0) and rows[("driver", 2, 2)] == ("Bo Day", 36.0)
    assert rows[("constructor", 7, 3)] == (None, 72.0) and len(rows) == 9
    wins = spark.createDataFrame([(1, 2001, 1, 1)], "seriesId long, year int, driverId long, wins long")
    assert [tuple(r) for r in seasons.driver_title_races(table, wins).collect()] == [(1, 2001, 1, "Ann Lee", 36.0, 1, 2, "Bo Day", 0.0, 3)]


def test_points_are_not_summed_before_they_are_dealt_out(spark):
    """A driver has a row in each race, so sums by round would hold every row in memory and merge next to none."""
    plan = seasons.run_season_points_progression(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "sum(points" not in plan


def test_two_races_of_one_round_count_together(spark):
    scored = [(1, 1, 25.0), (2, 1, 18.0), (3, 1, None), (3, 2, 4.0)]
    current = spark.createDataFrame([(i, r, d, 7, p) for i, (r, d, p) in enumerate(scored)], "resultId long, raceId long, driverId long, constructorId long, points double")
    races = spark.createDataFrame([(1, 1, 2001, 1), (2, 1, 2001, 1), (3, 1, 2001, 2)], "raceId long, seriesId long, year int, round int")
    names = spark.createDataFrame([], "driverId long, forename string, surname string"), spark.createDataFrame([], "constructorId long, name string")
    table = seasons.season_points_progression(current, races, *names).select("entrant_type", "entrant_id", "round", "points")
    assert sorted(tuple(r) for r in table.collect()) == [
        ("constructor", 7, 1, 43.0), ("constructor", 7, 2, 47.0), ("driver", 1, 1, 43.0), ("driver", 1, 2, 43.0), ("driver", 2, 1, 0.0), ("driver", 2, 2, 4.0)]


def test_gaps_between_three_team_mates_by_hand(spark):
    cars = [(1, 1, 1, 3, 5), (2, 1, 2, 5, 4), (3, 1, 3, 0, None), (4, 2, 2, 1, 1), (5, 2, 1, 2, None), (6, 2, 2, 9, 9), (7, 9, 1, 1, 1), (8, 9, 2, 2, 2)]
    current = spark.createDataFrame([(i, r, 7, d, g, p) for i, r, d, g, p in cars], "resultId long, raceId long, constructorId long, driverId long, grid int, position int")
    races = spark.createDataFrame([(1, 1, 2001), (2, 1, 2001)], "raceId long, seriesId long, year int")
    drivers = spark.createDataFrame([(1, " Ann ", "Lee"), (2, "Bo", "Day")], "driverId long, forename string, surname string")
    found = [tuple(r)[3:] for r in seasons.team_mate_gaps(current, races, drivers).orderBy("driver_id", "mate_id").collect()]
    assert found == [(1, 2, "Ann Lee", "Bo Day", 2, 2, 0.5, 1, -1.0), (1, 3, "Ann Lee", None, 1, 0, None, 0, None), (2, 3, "Bo Day", None, 1, 0, None, 0, None)]


def test_merging_a_batch_again_changes_nothing(spark, out_dir):
    raw = spark.read.schema(schemas.RESULTS).parquet(f"{data_dir('odd')}/results.parquet")
    cut = datetime.datetime(2015, 1, 1, tzinfo=datetime.timezone.utc)
    table = intake.ResultsTable(spark, f"{out_dir}/merge", type_results(raw))
    table.merge(raw.where(raw.loaded_at < cut), 0)
    table.merge(raw.where(raw.loaded_at >= cut), 1)
    assert_matches_sql(table.results(), data_dir("odd"), TYPED_RESULTS_SQL)
    changes = normalise(table.changes().toPandas())
    table.merge(raw.where(raw.loaded_at >= cut), 1)
    table.merge(raw.where(raw.loaded_at < cut), 2)
    assert normalise(table.changes().toPandas()) == changes
    assert_matches_sql(table.results(), data_dir("odd"), TYPED_RESULTS_SQL)


def test_csv_keeps_all_text(spark, out_dir):
    """Text made up to be hard for a CSV file."""
    texts = ["", " ", " x ", None, 'say "hi"', "a,b", "back\\slash\\", "line\nbreak", "\r", "ñ漢", '"', "''"]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "id int, a string, b string")
    assert sorted(round_trip(df, f"{out_dir}/csv").collect()) == sorted(df.collect())
