"""Stock-constrained allocation: no zone supplies more vehicles than it has.

Recipients compete for donor stock, which cannot be expressed with window functions. Hours are
independent, so Spark builds the candidates for each hour and solves the hours in parallel. An hour
has at most one candidate per route, regardless of how many forecast rows it contains. When vehicles
carry over between hours, the same applies per day.
"""

import sys
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.functions.columns import is_finite, integer_divide
from fleetflow.operators.allocation import (
    donor_candidates,
    nearest_draws,
    with_donor_rank,
)
from fleetflow.operators.balance import zone_balance
from fleetflow.operators.flows import projected_flows
from fleetflow.operators.reports import ORDER_COLUMNS
from fleetflow.operators.routes import zone_links
from fleetflow.session import repartition_for_parallelism
from fleetflow.sources.schemas import ROUTE_FORECAST, ZONE_ROUTES

# Pickle the solvers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MOVES_SCHEMA = (
    "period bigint, zone bigint, from_zone bigint, avg_distance double, qty bigint"
)
_CARRY_OVER_COLUMNS = ["period", "zone", "from_zone", "qty", "remaining"]
_NO_PREDECESSOR = -1


def depleting_draws(candidates: DataFrame) -> DataFrame:
    """Fill each hour's deficits from the remaining stock, in zone order and nearest donor first."""
    return (
        with_donor_rank(candidates)
        .groupBy("period")
        .applyInArrow(_allocate_hour_greedy, _MOVES_SCHEMA)
    )


def least_distance_moves(candidates: DataFrame) -> DataFrame:
    """Return the hourly moves that maximize vehicles moved, then minimize total distance.

    Only routes with a finite, non-negative distance are used.
    """
    return (
        _filter_valid_distances(candidates)
        .groupBy("period")
        .applyInArrow(_optimize_hour, _MOVES_SCHEMA)
    )


def carry_over_draws(
    totals: DataFrame, stock: DataFrame, routes: DataFrame
) -> DataFrame:
    """Allocate vehicles hour by hour from zone ``totals``, starting from each day's opening stock.

    Each hour, arrivals are added to a zone's balance and departures are subtracted. Zones with a
    deficit draw from their nearest donors in zone order, and any unmet deficit is dropped. Balances
    carry over to the next hour, but not the next day. ``remaining`` is the donor's stock after a
    draw. ``stock`` rows are deduplicated, and those without a positive count are ignored.
    """
    opening_stock = (
        stock.filter(
            (F.col("vehicles") > 0) & F.isnotnull("stock_day") & F.isnotnull("zone_id")
        )
        .distinct()
        .groupBy(F.col("stock_day").alias("day"), F.col("zone_id").alias("zone"))
        .agg(F.sum("vehicles").alias("vehicles"))
    )
    net_flow = F.zeroifnull("supply") - F.zeroifnull("demand")
    daily_flows = totals.groupBy(
        integer_divide("period", 100).alias("day"), "zone"
    ).agg(F.collect_list(F.struct("period", net_flow.alias("net"))).alias("hours"))
    donors_by_distance = F.sort_array(
        F.collect_list(F.struct("avg_distance", "from_zone"))
    )
    donors = (
        zone_links(routes, origin="from_zone", destination="zone")
        .groupBy("zone")
        .agg(donors_by_distance["from_zone"].alias("donors"))
    )
    # Each day has one row per zone, regardless of the number of stands and forecast rows.
    zone_days = repartition_for_parallelism(
        daily_flows.join(opening_stock, ["day", "zone"], "full"), "day"
    )
    schema = ", ".join(f"{name} bigint" for name in _CARRY_OVER_COLUMNS)
    return (
        zone_days.join(donors, "zone", "left")
        .groupBy("day")
        .applyInArrow(_plan_day, schema)
    )


def plan_totals(moves: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``vehicles`` and ``empty_distance`` by ``keys``, treating null distances as 0."""
    return moves.groupBy(*keys).agg(
        F.sum("qty").alias("vehicles"),
        F.sum(F.col("qty") * F.zeroifnull("avg_distance")).alias("empty_distance"),
    )


def compare_policies(candidates: DataFrame) -> DataFrame:
    """Return the vehicles ordered and their empty distance per day (yyyyMMdd) and policy.

    Any excess of ``nearest`` over the other two policies is due to double-allocated vehicles.
    """
    policies = {
        "nearest": nearest_draws,
        "depleting": depleting_draws,
        "least_distance": least_distance_moves,
    }
    day = integer_divide("period", 100).alias("day")
    totals = [
        plan_totals(
            allocate(_filter_valid_distances(candidates)),
            day,
            F.lit(name).alias("policy"),
        )
        for name, allocate in policies.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def allocate_depleting_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build nearest-donor orders that deplete donor stock, so no vehicle is allocated twice."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    balance = zone_balance(projected_flows(forecast, routes))
    return depleting_draws(donor_candidates(balance, routes)).select(*ORDER_COLUMNS)


def compare_allocation_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily totals of the three allocation policies on routes with a valid distance."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    balance = zone_balance(projected_flows(forecast, routes))
    return compare_policies(donor_candidates(balance, routes))


def _filter_valid_distances(candidates: DataFrame) -> DataFrame:
    return candidates.filter((F.col("avg_distance") >= 0) & is_finite("avg_distance"))


def _allocate_hour_greedy(candidates: pa.Table) -> pa.Table:
    candidates = candidates.sort_by(
        [("zone", "ascending"), ("donor_rank", "ascending")]
    )
    donor_idx, stock = _amount_per_zone(candidates, "from_zone", "surplus")
    recipient_idx, deficits = _amount_per_zone(candidates, "zone", "deficit")
    donors_per_recipient = np.split(
        donor_idx, np.flatnonzero(np.diff(recipient_idx)) + 1
    )
    allocations = []
    for deficit, donors in zip(deficits, donors_per_recipient, strict=True):
        available = stock[donors]
        allocations.append(
            np.clip(deficit - (np.cumsum(available) - available), 0, available)
        )
        stock[donors] -= allocations[-1]
    return _build_moves_table(candidates, np.concatenate(allocations))


def _plan_day(zone_days: pa.Table) -> pa.Table:
    zone_days = zone_days.sort_by("zone")
    zones = zone_days["zone"].to_pylist()
    balance = dict(zip(zones, zone_days["vehicles"].fill_null(0).to_pylist()))
    donors = dict(zip(zones, zone_days["donors"]))
    net_flows_by_period = defaultdict(dict)
    for zone, hours in zip(zones, zone_days["hours"].to_pylist()):
        for hour in hours or []:
            net_flows_by_period[hour["period"]][zone] = hour["net"]

    draws = []
    for period, net_flows in sorted(net_flows_by_period.items()):
        for zone, net_flow in net_flows.items():
            balance[zone] += net_flow
        for zone in (zone for zone in net_flows if balance[zone] < 0):
            for donor in (
                donors[zone].values.to_numpy().tolist() if donors[zone].is_valid else []
            ):
                qty = min(-balance[zone], balance.get(donor, 0))
                if qty > 0:
                    balance[donor] -= qty
                    balance[zone] += qty
                    draws.append((period, zone, donor, qty, balance[donor]))
                if not balance[zone]:
                    break
            balance[zone] = 0
    columns = np.array(draws, np.int64).reshape(-1, len(_CARRY_OVER_COLUMNS)).T
    return pa.table(list(columns), names=_CARRY_OVER_COLUMNS)


def _optimize_hour(candidates: pa.Table) -> pa.Table:
    donor_idx, stock = _amount_per_zone(candidates, "from_zone", "surplus")
    recipient_idx, deficits = _amount_per_zone(candidates, "zone", "deficit")
    cost = np.full((len(stock), len(deficits)), np.inf)
    cost[donor_idx, recipient_idx] = candidates["avg_distance"].to_numpy()
    return _build_moves_table(
        candidates, solve_min_cost_flow(cost, stock, deficits)[donor_idx, recipient_idx]
    )


def solve_min_cost_flow(
    cost: np.ndarray, stock: np.ndarray, deficits: np.ndarray
) -> np.ndarray:
    """Compute a minimum-cost maximum flow from donors (rows) to recipients (columns).

    Uses the successive shortest path algorithm. Node potentials keep all reduced costs
    non-negative, so rounding cannot produce a negative cycle. Missing routes have infinite cost.
    """
    stock, deficits = stock.copy(), deficits.copy()
    flow = np.zeros(cost.shape, dtype=np.int64)
    donor_potential = np.zeros(len(stock))
    recipient_potential = np.zeros(len(deficits))
    while stock.any():
        reduced_cost = np.maximum(
            cost + donor_potential[:, None] - recipient_potential, 0
        )
        donor_dist, recipient_dist, donor_pred, recipient_pred = _shortest_paths(
            reduced_cost, flow, stock
        )
        targets = np.flatnonzero((deficits > 0) & np.isfinite(recipient_dist))
        if not targets.size:
            break
        donor_potential += np.nan_to_num(donor_dist, posinf=0)
        recipient_potential += np.nan_to_num(recipient_dist, posinf=0)
        # The shortest paths stay valid until one saturates before its target's deficit is filled.
        for target in targets[np.argsort(recipient_potential[targets], kind="stable")]:
            donors = [recipient_pred[target]]
            recipients = [target]
            while donor_pred[donors[-1]] != _NO_PREDECESSOR:
                recipients.append(donor_pred[donors[-1]])
                donors.append(recipient_pred[recipients[-1]])
            reverse_edges = (donors[:-1], recipients[1:])
            bottleneck = min(deficits[target], stock[donors[-1]], *flow[reverse_edges])
            flow[donors, recipients] += bottleneck
            flow[reverse_edges] -= bottleneck
            stock[donors[-1]] -= bottleneck
            deficits[target] -= bottleneck
            if deficits[target]:
                break
    return flow


def _shortest_paths(
    reduced_cost: np.ndarray, flow: np.ndarray, stock: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each donor's and recipient's distance from donors with stock, and its predecessor.

    The residual graph has a forward edge per route and a zero-cost reverse edge if it carries flow.
    """
    donor_dist = np.where(stock > 0, 0.0, np.inf)
    recipient_dist = np.full(reduced_cost.shape[1], np.inf)
    donor_pred = np.full(len(donor_dist), _NO_PREDECESSOR)
    recipient_pred = np.full(len(recipient_dist), _NO_PREDECESSOR)
    reverse_cost = np.where(flow.T > 0, 0.0, np.inf)
    donors = np.flatnonzero(stock)
    while donors.size:
        recipients = _relax(
            donors, donor_dist, reduced_cost, recipient_dist, recipient_pred
        )
        donors = _relax(
            recipients, recipient_dist, reverse_cost, donor_dist, donor_pred
        )
    return donor_dist, recipient_dist, donor_pred, recipient_pred


def _relax(
    sources: np.ndarray,
    source_dist: np.ndarray,
    cost: np.ndarray,
    dist: np.ndarray,
    pred: np.ndarray,
) -> np.ndarray:
    """Relax edges from ``sources``, updating ``dist`` and ``pred``; return the improved nodes."""
    if not sources.size:
        return sources
    candidate_dist = source_dist[sources, None] + cost[sources]
    min_dist = candidate_dist.min(axis=0)
    improved = np.flatnonzero(min_dist < dist)
    dist[improved] = min_dist[improved]
    pred[improved] = sources[candidate_dist[:, improved].argmin(axis=0)]
    return improved


def _amount_per_zone(
    candidates: pa.Table, zone_col: str, amount_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's zero-based index into the sorted distinct zones, and each zone's amount."""
    _, first_row_idx, zone_idx = np.unique(
        candidates[zone_col].to_numpy(), return_index=True, return_inverse=True
    )
    return zone_idx, candidates[amount_col].to_numpy()[first_row_idx]


def _build_moves_table(candidates: pa.Table, qty: np.ndarray) -> pa.Table:
    routes = candidates.select(["period", "zone", "from_zone", "avg_distance"])
    return routes.append_column("qty", pa.array(qty, pa.int64())).filter(qty > 0)
