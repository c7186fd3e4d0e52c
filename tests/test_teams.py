"""Team tables against their DuckDB reference queries."""

import pytest

from podium.plans import teams
from tests.conftest import assert_matches_sql, data_dir, duck, normalise, rows_of_spark

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_season_champions(spark, scale):
    root = data_dir(scale)
    assert_matches_sql(teams.run_season_champions(spark, root), root, teams.SEASON_CHAMPIONS_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_constructor_info(spark, scale, out_dir):
    root = data_dir(scale)
    assert_matches_sql(teams.run_constructor_info(spark, root, out_dir), root, teams.CONSTRUCTOR_INFO_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_constructor_championships(spark, scale, out_dir):
    root = data_dir(scale)
    df = teams.run_constructor_championships(spark, root, out_dir)
    assert_matches_sql(df, root, teams.CONSTRUCTOR_CHAMPIONSHIPS_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_champion_reports(spark, scale):
    root = data_dir(scale)
    assert_matches_sql(teams.run_latest_champions(spark, root), root, teams.LATEST_CHAMPIONS_SQL)
    assert_matches_sql(teams.run_titles_per_constructor(spark, root), root, teams.TITLES_PER_CONSTRUCTOR_SQL)
    assert_matches_sql(teams.run_single_win_standings(spark, root), root, teams.SINGLE_WIN_STANDINGS_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_constructor_season_features(spark, scale, out_dir):
    root = data_dir(scale)
    df = teams.run_constructor_season_features(spark, root, out_dir)
    expected = duck(root).execute(teams.CONSTRUCTOR_SEASON_FEATURES_SQL).df()
    assert sorted(df.columns) == sorted(expected.columns)
    assert rows_of_spark(df) == normalise(expected[df.columns])
    gp = [c for c in df.columns if c.startswith("gp_")]
    assert gp == sorted(gp, key=lambda c: int(c[3:]))


def test_season_features_hand_cases(spark):
    from pyspark.sql import functions as F

    from podium.sources import schemas

    races = spark.createDataFrame(
        [(1, 2000, 1, 7, "A GP", "2000-03-01", None, 1), (2, 2000, 2, 8, "B GP", "2000-04-01", None, 1)],
        schemas.RACES,
    )
    teams_table = spark.createDataFrame([(10, "ten", "Ten", "X"), (11, "eleven", "Eleven", "Y")], schemas.CONSTRUCTORS)
    # team 11 is missing from the final round's table; team 10 has 2 and 3 wins in two rows at circuit 7
    standings = spark.createDataFrame([
        (100, 1, 10, 25.0, 1, "1", 2), (101, 1, 10, 25.0, 1, "1", 3), (102, 1, 11, 18.0, 2, "2", 0),
        (103, 2, 10, 43.0, 1, "1", 3),
    ], schemas.CONSTRUCTOR_STANDINGS)
    info = spark.createDataFrame([
        (1, 1, 1, 10, 2000, 10.0, 1, 1, "ten"), (2, 1, 2, 11, 2000, 6.0, 2, 5, "eleven"),
    ], "resultId long, raceId long, driverId long, constructorId long, year int, points double, "
       "position int, statusId long, constructorRef string").withColumns({
        "fastestLap": F.lit(None).cast("int"), "fastestLapSpeed": F.lit(None).cast("double"),
    })
    champ = teams.constructor_championships(standings, races, teams_table)
    rows = {r["constructorId"]: r for r in teams.constructor_season_features(info, champ, races).collect()}
    assert rows[10]["gp_7"] == 2.5 and rows[10]["gp_8"] == 3.0
    assert rows[11]["gp_8"] is None
    assert rows[10]["position"] == 1 and rows[10]["champion"] == 1
    assert rows[11]["position"] is None and rows[11]["champion"] == 0
    assert rows[11]["engineproblem"] == 1.0 and rows[11]["avg_fastestlap"] is None


@pytest.mark.parametrize("scale", SCALES)
def test_champions_from_standings_equal_the_table_route(spark, scale):
    from podium.sources.feed import RaceFeed

    feed = RaceFeed(spark, data_dir(scale))
    direct = teams.season_champions_from_standings(feed.table("constructor_standings"), feed.races(), feed.constructors())
    via_table = teams.season_champions(teams.championships_of(spark, data_dir(scale)))
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, via_table.collect()))


def test_season_features_carry_only_the_columns_they_use(spark):
    plan = teams.features_of(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "statusId#" in plan and "fastestLapTime#" not in plan.split("Relation")[0]
