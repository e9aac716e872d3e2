"""Tests for cleaning, route, flow and balance operators against hand-computed results."""

from datetime import date

from fleetflow.defaults import HISTORY_WINDOW
from fleetflow.functions.clock import TimeWindow
from fleetflow.operators import balance, flows, quality, routes, trips
from fleetflow.plans import route_pairs
from fleetflow.sources import schemas
from tests.awkward_data import write_trips
from tests.support import (
    ZONED_TRIPS_SCHEMA,
    parse_ts,
    create_df,
    key,
    make_route,
    collect_sorted_rows,
    make_trip,
)

NOON = "2019-06-01 12:00"


def test_cleaning_drops_invalid_rows_but_keeps_duplicates_and_negative_durations(spark):
    valid = [
        make_trip(NOON, "", "N/A", minutes=-5),
        make_trip(NOON, "1", "2"),
        make_trip(NOON, "1", "2"),
    ]
    invalid_distances = (0.0, -1.0, None, float("nan"), float("inf"))
    invalid = [
        make_trip(NOON, "1", "2", distance=distance) for distance in invalid_distances
    ]
    invalid += [make_trip(NOON, None, "2"), (parse_ts(NOON), None, 1.0, "1", "2")]
    assert (
        collect_sorted_rows(
            trips.clean_trips(create_df(spark, schemas.TRIPS, valid + invalid))
        )
        == valid
    )


def test_history_window_ends_at_midnight_inclusive(spark):
    inside = make_trip("2019-06-30 00:00:00", 1, 2)
    outside = make_trip("2019-06-30 00:00:01", 1, 2)
    trips_df = create_df(spark, ZONED_TRIPS_SCHEMA, [inside, outside])
    assert collect_sorted_rows(
        trips_df.filter(HISTORY_WINDOW.contains("pickup_ts"))
    ) == [inside]


def test_rejected_zone_value_is_counted_once_per_trip(spark):
    rows = [
        make_trip(NOON, *zones)
        for zones in (("N/A", "N/A"), ("1", "N/A"), ("", "2"), ("1", "2"))
    ]
    rejected_df = routes.rejected_zone_values(
        routes.validate_route_zones(create_df(spark, schemas.TRIPS, rows))
    )
    assert collect_sorted_rows(rejected_df) == [("", 1), ("N/A", 2)]


def test_planning_routes_exclude_invalid_durations_from_travel_time(spark, tmp_path):
    rows = [
        make_trip(NOON, 1, 2, 10, 1.0),
        make_trip(NOON, 1, 2, 15, 2.0),
        make_trip(NOON, 1, 2, 10**7, 6.0),
    ]
    rows.append(make_trip(NOON, 2, 1, minutes=-5))
    routes_df = routes.planning_routes(spark, write_trips(tmp_path, rows))
    assert collect_sorted_rows(routes_df) == [
        make_route(1, 2, 3.0, 12),
        make_route(2, 1, 1.0, None),
    ]


def test_zone_links_deduplicates_zone_pairs_across_route_keys(spark):
    rows = [
        make_route(1, 2, 5.0),
        (7, 1, 2, 3.0, 10),
        make_route(2, 1, 4.0),
        (8, 2, 1, None, 10),
    ]
    links_df = routes.zone_links(create_df(spark, schemas.ZONE_ROUTES, rows), "a", "b")
    assert collect_sorted_rows(links_df) == [(1, 2, 3.0), (2, 1, None)]


def test_projected_dropoff_uses_route_duration_or_is_null_if_unknown(spark):
    route_rows = [
        make_route(1, 2, 1.0, 59),
        make_route(1, 3, 1.0, 60),
        make_route(1, 4, 1.0, None),
    ]
    forecast_rows = [(key(1, zone), 2019, 12, 31, 23, 5) for zone in (2, 3, 4, 5)]
    projected_df = flows.projected_flows(
        create_df(spark, schemas.ROUTE_FORECAST, forecast_rows),
        create_df(spark, schemas.ZONE_ROUTES, route_rows),
    )
    assert collect_sorted_rows(projected_df, "do_zone", "do_period", "do_ts") == [
        (2, 2019123123, parse_ts("2019-12-31 23:59")),
        (3, 2020010100, parse_ts("2020-01-01 00:00")),
        (4, None, None),
    ]


def test_forecast_pruning_keeps_earlier_days_with_possible_arrivals_in_window(spark):
    days = [(2019, 12, 29), (2019, 12, 30), (2019, 12, 31)]
    days += [(2020, 1, 1), (2020, 1, 2), (2020, 12, 1)]
    forecast_df = create_df(
        spark, schemas.ROUTE_FORECAST, [(key(1, 2), *day, 23, 1) for day in days]
    )
    slow_route_df = create_df(
        spark, schemas.ZONE_ROUTES, [make_route(1, 2, 1.0, minutes=25 * 60)]
    )
    pruned_df = flows.filter_forecast_affecting(
        forecast_df, slow_route_df, TimeWindow.of_days(date(2020, 1, 1), 1)
    )
    assert (
        collect_sorted_rows(pruned_df, "fcst_year", "fcst_month", "fcst_day")
        == days[1:4]
    )


def test_surplus_and_deficit_require_both_pickups_and_dropoffs(spark):
    pairs = [(1, 2), (3, 3), (4, 5), (4, 5), (5, 4)]
    observed_flows = flows.trip_flows(
        create_df(spark, ZONED_TRIPS_SCHEMA, [make_trip(NOON, *pair) for pair in pairs])
    )
    assert collect_sorted_rows(
        balance.zone_balance(observed_flows).drop("period", "period_ts")
    ) == [
        (1, 1, None, None, None),
        (2, None, 1, None, None),
        (3, 1, 1, None, None),
        (4, 2, 1, None, 1),
        (5, 1, 2, 1, None),
    ]


def test_every_inbound_route_is_compared_with_every_outbound_route(spark):
    counts = {(1, 9): 5, (2, 9): 1, (9, 3): 2, (9, 4): 3, (9, 5): 3}
    rows = [
        make_trip(NOON, *pair) for pair, count in counts.items() for _ in range(count)
    ]
    histograms = route_pairs.route_load_histograms(
        flows.trip_flows(create_df(spark, ZONED_TRIPS_SCHEMA, rows))
    )
    assert collect_sorted_rows(
        route_pairs.pair_surplus(histograms), "zone", "surplus"
    ) == [(9, 2), (9, 2), (9, 3)]
    assert collect_sorted_rows(
        route_pairs.pair_deficit(histograms), "zone", "deficit"
    ) == [(9, 1), (9, 2), (9, 2)]


def test_describe_columns_handles_dotted_and_conflicting_names(spark):
    df = create_df(spark, "a double, b string", [(float("nan"), ""), (None, "x")])
    assert collect_sorted_rows(
        quality.describe_columns(df.toDF("fare.net", "row_count"))
    ) == [
        (1, "fare.net", "double", 2, 1),
        (2, "row_count", "string", 2, 0),
    ]
