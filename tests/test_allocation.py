"""Tests for the three allocation policies, using hand-computed cases and reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from fleetflow.operators import allocation, reports, stock_allocation
from fleetflow.operators.balance import with_imbalance
from fleetflow.operators.sql import DONOR_RANKS_SQL, FORECAST_CTES
from fleetflow.plans.deployment import allocate_least_distance, plan_carry_over
from fleetflow.sources.schemas import ZONE_ROUTES
from tests.support import create_df, make_route, collect_sorted_rows, run_sql

PERIOD = 2019070108


def create_balance_df(spark, net_flows):
    """Create a balance DataFrame from ``{(period, zone): arrivals minus departures}``."""
    rows = [
        (period, zone, 100, 100 + net_flow)
        for (period, zone), net_flow in net_flows.items()
    ]
    return with_imbalance(
        create_df(spark, "period long, zone long, demand long, supply long", rows)
    )


@pytest.fixture
def small_city(spark):
    net_flows = {10: 4, 11: 5, 12: 6, 1: -7, 2: -4, 3: -20, 4: -2}
    inbound = [
        (10, 1, 1.0),
        (11, 1, 2.0),
        (12, 1, 2.0),
        (10, 2, 1.0),
        (11, 2, 3.0),
        (12, 3, 1.0),
    ]
    outbound = [(1, 10, 1.5), (2, 10, 1.2), (3, 12, 0.9), (4, 10, 0.5)]
    return (
        create_balance_df(
            spark, {(PERIOD, zone): net_flow for zone, net_flow in net_flows.items()}
        ),
        create_df(
            spark, ZONE_ROUTES, [make_route(*route) for route in inbound + outbound]
        ),
    )


def test_fills_each_deficit_from_nearest_donors(small_city):
    allocations = allocation.fill_deficits(*small_city)
    assert collect_sorted_rows(allocations, "zone", "from_zone", "needed", "qty") == [
        (1, 10, 7, 4),
        (1, 11, 3, 3),
        (2, 10, 4, 4),
        (3, 12, 20, 6),
    ]
    assert collect_sorted_rows(allocation.overcommitted_donors(allocations)) == [
        (PERIOD, 10, 4, 2, 8, 4)
    ]


def test_outbound_only_route_leaves_deficit_unmet(small_city):
    unmet = allocation.unmet_deficits(*small_city)
    assert collect_sorted_rows(unmet) == [
        (PERIOD, 3, 20, 1, 6, 14),
        (PERIOD, 4, 2, 0, 0, 2),
    ]


def test_schedule_joins_on_reverse_route_and_drops_unmatched_orders(small_city):
    balance, routes = small_city
    allocations = allocation.fill_deficits(balance, routes)
    schedule_rows = collect_sorted_rows(
        reports.schedule(allocations, routes), "zone", "from_zone", "avg_distance"
    )
    assert schedule_rows == [(1, 10, 1.5), (2, 10, 1.2), (3, 12, 0.9)]
    assert collect_sorted_rows(reports.rebalancing_cost(allocations, routes)) == [
        (PERIOD, 4, 17, 20.0, 3)
    ]


def test_balance_series_does_not_double_count_demand_with_multiple_orders(small_city):
    balance, routes = small_city
    series = reports.balance_series(balance, allocation.fill_deficits(balance, routes))
    assert collect_sorted_rows(series.filter(series.zone == 1).drop("zone")) == [
        (PERIOD, 100, 7, 0, 7)
    ]


def test_depleting_policy_assigns_farther_donors_to_later_recipients(small_city):
    allocations = stock_allocation.depleting_draws(
        allocation.donor_candidates(*small_city)
    )
    expected = [(1, 10, 4), (1, 11, 3), (2, 11, 2), (3, 12, 6)]
    assert collect_sorted_rows(allocations, "zone", "from_zone", "qty") == expected


def test_zone_reports_are_sorted(spark, city_dir):
    schedule = reports.deployment_schedule(spark, city_dir).collect()
    sort_keys = [
        (row.period, row.avg_distance is not None, row.avg_distance or 0)
        for row in schedule
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)
    periods = [
        row.period for row in reports.zone_balance_series(spark, city_dir).collect()
    ]
    assert periods and periods == sorted(periods)


def test_incremental_donor_search_matches_full_ranking(spark):
    rng = random.Random(8)
    zones = [*range(110), -4, 2**40]
    flow_values = [-900, -60, -3, 1, 1, 1, 2, 9]
    net_flows = {
        (period, zone): rng.choice(flow_values) for period in range(4) for zone in zones
    }
    distances = [None, math.nan, *range(30)]
    routes = [(0, *pair, rng.choice(distances), 5) for pair in product(zones, zones)]
    duplicate_routes = [
        (1, *route[1:3], rng.choice(distances), 5) for route in rng.sample(routes, 3000)
    ]
    inputs = create_balance_df(spark, net_flows), create_df(
        spark, ZONE_ROUTES, rng.sample(routes, 11_000) + duplicate_routes
    )

    allocations = allocation.fill_deficits(*inputs)
    expected = allocation.nearest_draws(allocation.donor_candidates(*inputs))
    assert str(collect_sorted_rows(allocations)) == str(collect_sorted_rows(expected))
    rows_per_deficit = Counter(
        collect_sorted_rows(allocations, "period", "zone")
    ).values()
    assert (
        min(rows_per_deficit) == 1
        and max(rows_per_deficit) > 3 * allocation.FIRST_ROUND_ROUTES
    )


def test_nearest_policy_matches_reference_implementation(spark):
    rng, zones = random.Random(5), range(1, 15)
    net_flows = {
        (period, zone): rng.randint(-12, 6) for period in range(150) for zone in zones
    }
    distances = {
        pair: rng.choice([None, 1.0, 1.0, 2.0, 3.5])
        for pair in product(zones, zones)
        if rng.random() < 0.6
    }
    expected = []
    for (period, zone), net_flow in net_flows.items():
        deficit = -net_flow
        inbound = [
            (miles or 0, donor)
            for (donor, to_zone), miles in distances.items()
            if to_zone == zone
        ]
        for _, donor in sorted(inbound):
            if (qty := min(deficit, net_flows[period, donor])) > 0:
                expected.append((period, zone, donor, qty))
                deficit -= qty

    routes = create_df(
        spark,
        ZONE_ROUTES,
        [make_route(*pair, miles) for pair, miles in distances.items()],
    )
    allocations = allocation.fill_deficits(create_balance_df(spark, net_flows), routes)
    assert collect_sorted_rows(allocations, *reports.ORDER_COLUMNS) == sorted(expected)


def test_depleting_policy_matches_reference_implementation(spark, data_dir):
    ranked = run_sql(data_dir, f"{DONOR_RANKS_SQL} ORDER BY period, zone, donor_rank")
    allocated, expected = Counter(), []
    for period, zone, donor, deficit, surplus, *_ in zip(*ranked.to_pydict().values()):
        if qty := min(
            deficit - allocated[period, zone], surplus - allocated[period, donor]
        ):
            allocated.update({(period, zone): qty, (period, donor): qty})
            expected.append((period, zone, donor, qty))
    assert collect_sorted_rows(
        stock_allocation.allocate_depleting_stock(spark, data_dir)
    ) == sorted(expected)


@settings(max_examples=200, deadline=None)
@given(
    arrays(
        float,
        (3, 3),
        elements=st.sampled_from([0.0, 0.1, 0.2, 0.3, 1.0, 7.5, math.inf]),
    ),
    arrays(np.int64, 3, elements=st.integers(1, 2)),
    arrays(np.int64, 3, elements=st.integers(1, 3)),
)
def test_min_cost_flow_matches_brute_force_optimum(cost, supply, demand):
    def score_plan(plan):
        return plan.sum(), -(plan[plan > 0] * cost[plan > 0]).sum()

    def is_feasible(plan):
        within_capacity = (plan.sum(axis=1) <= supply).all() and (
            plan.sum(axis=0) <= demand
        ).all()
        return within_capacity and (plan >= 0).all() and not plan[np.isinf(cost)].any()

    donor_options = [
        [row for row in product(range(3), repeat=3) if sum(row) <= capacity]
        for capacity in supply
    ]
    best_score = max(
        map(score_plan, filter(is_feasible, map(np.array, product(*donor_options))))
    )
    solution = stock_allocation.solve_min_cost_flow(cost, supply, demand)
    assert is_feasible(solution)
    assert score_plan(solution) == pytest.approx(best_score)


def reference_min_cost_flow(candidates):
    """Return the optimal vehicle count and distance, augmenting one unit per shortest path."""
    residual, cost = Counter(), {}
    for row in candidates:
        donor, zone = row["from_zone"], row["zone"]
        arcs = [("start", donor, row["surplus"], 0), (zone, "end", row["deficit"], 0)]
        for tail, head, capacity, miles in [
            *arcs,
            (donor, zone, math.inf, row["avg_distance"]),
        ]:
            residual[tail, head], cost[tail, head], cost[head, tail] = (
                capacity,
                miles,
                -miles,
            )
    vehicles = distance = 0
    while True:
        path_costs = {"start": 0}
        predecessor = {}
        changed = True
        while changed:
            changed = False
            for (tail, head), miles in cost.items():
                new_cost = path_costs.get(tail, math.inf) + miles
                if (
                    residual[tail, head]
                    and new_cost < path_costs.get(head, math.inf) - 1e-9
                ):
                    path_costs[head], predecessor[head], changed = new_cost, tail, True
        if "end" not in path_costs:
            return vehicles, distance
        vehicles = vehicles + 1
        distance = distance + path_costs["end"]
        node = "end"
        while node != "start":
            residual.update(
                {(predecessor[node], node): -1, (node, predecessor[node]): 1}
            )
            node = predecessor[node]


def test_least_distance_totals_match_reference_implementation(spark, data_dir):
    valid_candidates_sql = (
        f"{DONOR_RANKS_SQL} WHERE isfinite(avg_distance) AND avg_distance >= 0"
    )
    candidates_by_period = defaultdict(list)
    for row in run_sql(data_dir, valid_candidates_sql).to_pylist():
        candidates_by_period[row["period"]].append(row)

    totals = collect_sorted_rows(allocate_least_distance(spark, data_dir))

    assert [period for period, *_ in totals] == sorted(candidates_by_period)
    for period, *total in totals:
        assert total == pytest.approx(
            reference_min_cost_flow(candidates_by_period[period]), rel=1e-9
        )


def test_compares_policies_on_same_candidates(small_city):
    comparison = stock_allocation.compare_policies(
        allocation.donor_candidates(*small_city)
    )
    assert collect_sorted_rows(comparison) == [
        (20190701, "depleting", 15, 22.0),
        (20190701, "least_distance", 15, 20.0),
        (20190701, "nearest", 17, 20.0),
    ]


def test_least_distance_vehicle_count_is_between_depleting_and_nearest(spark, data_dir):
    comparison = stock_allocation.compare_allocation_policies(spark, data_dir)
    pivoted = comparison.groupBy("day").pivot(
        "policy", ["depleting", "least_distance", "nearest"]
    )
    assert all(
        lower <= optimal <= upper
        for _, lower, optimal, upper in pivoted.sum("vehicles").collect()
    )


def test_carry_over_plan_matches_reference_implementation(spark, warehouse, data_dir):
    def fetch_rows(statement):
        return [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]

    stock_by_day = defaultdict(Counter)
    net_flows = defaultdict(Counter)
    donors_by_zone = defaultdict(list)
    for _, day, zone, vehicles in fetch_rows(
        "SELECT DISTINCT * FROM opening_stock WHERE vehicles > 0"
    ):
        stock_by_day[day][zone] += vehicles
    for period, zone, demand, supply, *_ in fetch_rows(
        f"WITH {FORECAST_CTES} FROM balance"
    ):
        net_flows[period][zone] = (supply or 0) - (demand or 0)
    for _, donor, zone, *_ in fetch_rows(
        "FROM zone_routes ORDER BY avg_distance NULLS FIRST, pu_zone"
    ):
        donors_by_zone[zone].append(donor)
    expected = []
    for period in sorted(net_flows):
        stock = stock_by_day[period // 100]
        stock.update(net_flows[period])
        for zone in sorted(zone for zone in stock if stock[zone] < 0):
            for donor in donors_by_zone[zone]:
                if (qty := min(-stock[zone], stock[donor])) > 0:
                    stock.update({zone: qty, donor: -qty})
                    expected.append((period, zone, donor, qty, stock[donor]))
            stock[zone] = 0

    tables = "route_forecast", "zone_routes", "opening_stock"
    inputs = [spark.read.parquet(f"{data_dir}/{name}.parquet") for name in tables]
    assert collect_sorted_rows(plan_carry_over(warehouse, *inputs)) == sorted(expected)
    stored_orders = warehouse.read("deploy_orders").drop("period_day")
    assert collect_sorted_rows(stored_orders) == sorted(row[:4] for row in expected)
