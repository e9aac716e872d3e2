"""Tests that analytical reports match their reference SQL and estimates meet their error bounds."""

from datetime import date

import pytest

from fleetflow.analytics import backtests, fleet_size, patterns, sql
from fleetflow.operators.sql import TRIP_CTES
from tests.awkward_data import write_trips
from tests.support import (
    assert_matches_sql,
    parse_ts,
    collect_sorted_rows,
    run_sql,
    make_trip,
)

CASES = {
    patterns.zone_demand_grid: sql.GAPLESS_DEMAND_SQL,
    patterns.weekly_demand_profile: sql.WEEKLY_PROFILE_SQL,
    patterns.top_routes_per_zone: sql.TOP_DESTINATIONS_SQL,
    patterns.route_asymmetry: sql.DIRECTION_COMPARISON_SQL,
    patterns.deficit_streaks: sql.DEFICIT_RUNS_SQL,
    patterns.demand_surges: sql.SURGES_SQL,
    patterns.borough_flows: sql.BOROUGH_FLOWS_SQL,
    patterns.borough_demand_rollup: sql.DEMAND_ROLLUP_SQL,
    fleet_size.zone_vehicle_stock: sql.REQUIRED_STOCK_SQL,
    fleet_size.vehicles_in_transit: sql.PEAK_IN_TRANSIT_SQL,
    backtests.forecast_accuracy: sql.FORECAST_ERRORS_SQL,
    backtests.order_backtest: sql.ORDER_EFFECTS_SQL,
    backtests.arrival_hour_error: sql.ARRIVAL_HOUR_OUTCOMES_SQL,
    backtests.seasonal_backtest: sql.LAST_WEEK_ERRORS_SQL,
    patterns.approx_busiest_routes: sql.BUSIEST_ROUTES_SQL,
}


@pytest.mark.parametrize("query", CASES)
def test_report_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, CASES[query])


def test_approx_duration_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact_sql = f"""WITH {TRIP_CTES}
        SELECT pu_zone, do_zone, list_sort(list(seconds)) AS seconds FROM trips GROUP BY ALL"""
    routes = run_sql(data_dir, exact_sql).to_pylist()
    durations = {(row["pu_zone"], row["do_zone"]): row["seconds"] for row in routes}
    estimates = patterns.approx_route_duration_quantiles(spark, data_dir).collect()

    assert len(estimates) == len(durations)
    for row in estimates:
        seconds = durations[row.pu_zone, row.do_zone]
        assert row.trips == len(seconds)
        assert row.p50_seconds <= row.p90_seconds
        for quantile, estimate in ((0.5, row.p50_seconds), (0.9, row.p90_seconds)):
            ranks = [
                rank for rank, value in enumerate(seconds, start=1) if value == estimate
            ]
            assert (
                min(abs(rank - quantile * row.trips) for rank in ranks)
                <= 0.01 * row.trips + 1
            )


def test_distinct_routes_are_estimated_within_five_percent(spark, data_dir):
    exact_sql = f"""WITH {TRIP_CTES}
        SELECT month, count(*) AS trips, count(DISTINCT route_key) AS routes,
            count(DISTINCT (route_key, pu_ts)) AS route_hours
        FROM (SELECT *, unnest([0, pu_period // 10000]) AS month FROM history) GROUP BY month"""
    expected = {row["month"]: row for row in run_sql(data_dir, exact_sql).to_pylist()}
    estimates = patterns.approx_active_routes(spark, data_dir).collect()

    assert sorted(row.month for row in estimates) == sorted(expected)
    for row in estimates:
        assert row.trips == expected[row.month]["trips"]
        assert row.asDict() == pytest.approx(expected[row.month], rel=0.05, abs=2)


def test_demand_grid_includes_hour_skipped_by_dst(spark, tmp_path):
    rows = [make_trip("2019-03-10 01:30", 1, 2), make_trip("2019-03-10 03:05", 1, 2)]
    grid = patterns.zone_demand_grid(spark, write_trips(tmp_path, rows))
    assert collect_sorted_rows(grid, "period", "demand") == [
        (2019031001, 1),
        (2019031002, 0),
        (2019031003, 1),
    ]


def test_deficit_streak_spans_year_boundary_and_ends_at_pickup_only_hour(
    spark, tmp_path
):
    deficit_hours = ["2018-12-31 23:10", "2019-01-01 00:10", "2019-01-01 02:10"]
    rows = [
        make_trip(start, *zones)
        for start in deficit_hours
        for zones in ((1, 2), (1, 1))
    ]
    rows.append(make_trip("2019-01-01 01:10", 1, 2))
    streaks = patterns.deficit_streaks(spark, write_trips(tmp_path, rows))
    assert collect_sorted_rows(streaks) == [
        (1, 2018123123, 2019010100, 2, 2, 1),
        (1, 2019010102, 2019010102, 1, 1, 1),
    ]


def test_dropoff_is_counted_before_pickup_at_same_timestamp(spark, tmp_path):
    rows = [
        make_trip("2019-06-01 08:00", 1, 2, minutes=30),
        make_trip("2019-06-01 08:30", 2, 1),
    ]
    assert collect_sorted_rows(
        fleet_size.zone_vehicle_stock(spark, write_trips(tmp_path, rows))
    ) == [
        (1, date(2019, 6, 1), 1, 1, 1, parse_ts("2019-06-01 08:00")),
        (2, date(2019, 6, 1), 1, 1, 0, None),
    ]


def test_in_transit_interval_spans_midnight_and_excludes_dropoff_time(spark, tmp_path):
    rows = [make_trip("2019-06-01 23:00", 1, 2, minutes=180)]
    rows += [make_trip("2019-06-02 01:30", 1, 2), make_trip("2019-06-02 02:00", 1, 2)]
    peaks = fleet_size.vehicles_in_transit(spark, write_trips(tmp_path, rows))
    expected = [(2019060123, 1), (2019060201, 2), (2019060202, 1)]
    assert collect_sorted_rows(peaks, "period", "peak_vehicles") == expected
