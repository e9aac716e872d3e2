"""Tests that the core queries match their reference SQL on typical, edge-case and empty tables."""

from collections import Counter

import pytest

from fleetflow.operators import (
    allocation,
    balance,
    flows,
    quality,
    reports,
    routes,
    sql,
    trips,
)
from tests.support import assert_matches_sql, collect_sorted_rows, run_sql

CASES = {
    quality.describe_trips: sql.TRIP_COLUMN_PROFILE_SQL,
    quality.delivery_lateness: sql.DELIVERY_DELAYS_SQL,
    quality.outlier_trips: sql.OUTLYING_TRIPS_SQL,
    routes.planning_routes: sql.PLANNING_ROUTES_SQL,
    routes.route_durations: sql.ROUTE_DURATIONS_SQL,
    routes.reconcile_uploaded_routes: sql.UPLOAD_COMPARISON_SQL,
    routes.zone_borough_lookup: sql.ZONE_BOROUGHS_SQL,
    flows.hourly_flows: sql.HOURLY_FLOWS_SQL,
    balance.observed_zone_balance: sql.OBSERVED_BALANCE_SQL,
    reports.observed_deployment_schedule: sql.OBSERVED_SCHEDULE_SQL,
    quality.validate_forecast: sql.FORECAST_PROBLEMS_SQL,
    flows.forecast_flows: sql.FORECAST_FLOWS_SQL,
    flows.hourly_zone_demand: sql.ZONE_DEMAND_SQL,
    flows.hourly_zone_supply: sql.ZONE_SUPPLY_SQL,
    balance.zone_surplus: sql.ZONE_SURPLUS_SQL,
    balance.zone_deficit: sql.ZONE_DEFICIT_SQL,
    balance.zero_filled_balance: sql.ZERO_FILLED_BALANCE_SQL,
    balance.deficit_queue: sql.DEFICIT_QUEUE_SQL,
    allocation.rank_donors: sql.DONOR_RANKS_SQL,
    allocation.allocate_nearest: sql.NEAREST_DRAWS_SQL,
    allocation.unmet_deficit: sql.UNMET_DEFICIT_SQL,
    allocation.donor_overcommitment: sql.DONOR_OVERCOMMITMENT_SQL,
    reports.rebalancing_distance: sql.REBALANCING_COST_SQL,
    reports.zone_status: sql.ZONE_STATUS_SQL,
    quality.validate_stored_orders: sql.ORDER_PROBLEMS_SQL,
    reports.replan_order_changes: sql.ORDER_CHANGES_SQL,
    reports.zone_balance_series: sql.ZONE_BALANCE_SERIES_SQL,
    reports.deployment_schedule: sql.ZONE_SCHEDULE_SQL,
}


@pytest.mark.parametrize("query", CASES)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, CASES[query])


def test_preview_returns_up_to_1000_clean_trips(spark, data_dir):
    clean_rows = run_sql(data_dir, sql.CLEAN_TRIPS_SQL).to_pylist()
    preview_rows = collect_sorted_rows(trips.preview_clean_trips(spark, data_dir))
    assert len(preview_rows) == min(1000, len(clean_rows))
    assert Counter(preview_rows) <= Counter(tuple(row.values()) for row in clean_rows)
