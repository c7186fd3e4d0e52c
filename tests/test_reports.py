"""Reports and profiles against their DuckDB reference queries."""

import pytest

from podium.plans import reports
from tests.conftest import assert_matches_sql, data_dir, duck, rows_of_spark

SCALES = ["sf0.001", "odd"]

EXACT = {
    "distinct_counts": (reports.run_distinct_counts, reports.DISTINCT_COUNTS_SQL),
    "races_per_name": (reports.run_races_per_name, reports.RACES_PER_NAME_SQL),
    "retirement_reasons": (reports.run_retirement_reasons, reports.RETIREMENT_REASONS_SQL),
    "driver_career_summary": (reports.run_driver_career_summary, reports.DRIVER_CAREER_SUMMARY_SQL),
    "pit_stops_by_season": (reports.run_pit_stops_by_season, reports.PIT_STOPS_BY_SEASON_SQL),
    "engine_failures_by_season": (reports.run_engine_failures_by_season, reports.ENGINE_FAILURES_BY_SEASON_SQL),
    "late_results_report": (reports.run_late_results_report, reports.LATE_RESULTS_REPORT_SQL),
    "null_counts": (reports.run_null_counts, reports.NULL_COUNTS_SQL),
    "describe_driver_results": (reports.run_describe_driver_results, reports.DESCRIBE_DRIVER_RESULTS_SQL),
    "feature_correlations": (reports.run_feature_correlations, reports.FEATURE_CORRELATIONS_SQL),
    "grid_to_finish_gain": (reports.run_grid_to_finish_gain, reports.GRID_TO_FINISH_GAIN_SQL),
    "teammate_best_finishes": (reports.run_teammate_best_finishes, reports.TEAMMATE_BEST_FINISHES_SQL),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(EXACT))
def test_exact_reports(spark, scale, name):
    root = data_dir(scale)
    run, sql = EXACT[name]
    assert_matches_sql(run(spark, root), root, sql)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_drivers_within_5_percent(spark, scale):
    root = data_dir(scale)
    got = dict(rows_of_spark(reports.run_approx_distinct_drivers(spark, root)))
    exact = dict(duck(root).execute(
        "WITH typed AS (" + reports.TYPED_RESULTS_SQL + ") "
        "SELECT ra.year, count(DISTINCT driverId) FROM typed JOIN races ra USING (raceId) GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_approx_pit_stop_quantiles_rank_error(spark, scale):
    import math

    root = data_dir(scale)
    got = {r[0]: r[1:] for r in rows_of_spark(reports.run_approx_pit_stop_quantiles(spark, root))}
    con = duck(root)
    per_year = {}
    for year, ms in con.execute(
        "SELECT ra.year, p.milliseconds FROM (SELECT DISTINCT * FROM pit_stops) p JOIN races ra USING (raceId)"
    ).fetchall():
        per_year.setdefault(year, []).append(ms)
    assert set(got) == set(per_year)
    for year, values in per_year.items():
        values.sort()
        n = len(values)
        n_stops, p50, p90 = got[year]
        assert n_stops == n
        for q, v in ((0.5, p50), (0.9, p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 0) + 1e-9 or \
                min(abs(r - target) for r in ranks) == 0
