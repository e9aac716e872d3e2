"""Planning jobs that turn a forecast into balance snapshots, orders and exported reports."""

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.defaults import PLAN_PERIODS, REPORT_ZONE
from fleetflow.functions.clock import PeriodRange, TimeWindow
from fleetflow.functions.zones import are_known_zones
from fleetflow.operators import reports
from fleetflow.operators.allocation import donor_candidates, fill_deficits
from fleetflow.operators.balance import (
    ZONE_HOUR_KEY,
    with_imbalance,
    zone_balance,
    zone_totals,
)
from fleetflow.operators.flows import projected_flows
from fleetflow.operators.reports import (
    ORDER_COLUMNS,
    RANKING_DECIMALS,
    SCHEDULE_SORT_COLUMNS,
)
from fleetflow.operators.routes import zone_links
from fleetflow.operators.stock_allocation import (
    carry_over_draws,
    least_distance_moves,
    plan_totals,
)
from fleetflow.plans.history import Sources, update_history
from fleetflow.plans.maintenance import merge_uploads, store_routes
from fleetflow.session import (
    reliable_checkpoint,
    computed_once,
    run_concurrently,
    scratch_folder,
)
from fleetflow.sources import layout
from fleetflow.sources.catalog import compute_control_totals
from fleetflow.sources.schemas import (
    OPENING_STOCK,
    ROUTE_DISTANCES,
    ROUTE_FORECAST,
    STORED_ORDERS,
    ZONE_ROUTES,
)
from fleetflow.sources.tables import CommitMarkers, StoredTable, TableSpec
from fleetflow.sources.warehouse import Warehouse

# Maps each snapshot table to the balance measure it stores.
SNAPSHOTS = {
    layout.ZONE_DEMAND: "demand",
    layout.SURPLUS: "surplus",
    layout.DEFICIT: "deficit",
}
SCHEDULE_SCHEMA = "period bigint, zone bigint, deficit bigint, qty bigint, from_zone bigint, avg_distance double"


def setup_planning(
    warehouse: Warehouse, forecast: DataFrame, routes: DataFrame
) -> DataFrame:
    """Reset the four planning tables to empty and create five layered views over the forecast.

    Returns ``(object_name, kind, row_count)`` for all nine objects. The views are session-scoped
    and not materialized, so they reflect rows added to the forecast table later.
    """
    tables = [warehouse.table(spec) for spec in (*SNAPSHOTS, layout.ORDERS)]
    run_concurrently(warehouse.spark, StoredTable.clear, tables)
    object_kinds = {table.name: "table" for table in tables}

    projected_flows(forecast, routes).createOrReplaceTempView("v_flows")
    object_kinds["v_flows"] = "view"
    balance = zone_balance(warehouse.spark.table("v_flows"))
    for measure in ("demand", "supply", "surplus", "deficit"):
        measure_df = balance.filter(F.isnotnull(measure)).select(
            *ZONE_HOUR_KEY, measure
        )
        measure_df.createOrReplaceTempView(f"v_{measure}")
        object_kinds[f"v_{measure}"] = "view"

    row_counts = [
        compute_control_totals(warehouse.spark, name).select(
            F.col("name").alias("object_name"), F.lit(kind).alias("kind"), "row_count"
        )
        for name, kind in object_kinds.items()
    ]
    with computed_once(balance):
        return reliable_checkpoint(reduce(DataFrame.unionByName, row_counts))


def refresh_snapshots(
    warehouse: Warehouse, forecast: DataFrame, routes: DataFrame
) -> DataFrame:
    """Fully refresh the demand, surplus and deficit snapshots and return the underlying balance.

    The forecast is read once for all three.
    """
    balance = reliable_checkpoint(zone_balance(projected_flows(forecast, routes)))

    def overwrite_snapshot(spec: TableSpec) -> None:
        warehouse.table(spec).overwrite(balance.filter(F.isnotnull(SNAPSHOTS[spec])))

    run_concurrently(warehouse.spark, overwrite_snapshot, SNAPSHOTS)
    return balance


def read_balance(warehouse: Warehouse) -> DataFrame:
    """Join the three snapshots into ``(period, zone, demand, surplus, deficit)``."""
    demand, surplus, deficit = (warehouse.table(spec).read() for spec in SNAPSHOTS)
    return demand.join(surplus, ZONE_HOUR_KEY, "left").join(
        deficit, ZONE_HOUR_KEY, "left"
    )


def read_routes(warehouse: Warehouse) -> DataFrame:
    """Read the route table. Raises if it is missing, as planning would then cancel all orders."""
    return warehouse.find(layout.ROUTES.name)


def read_drivable_routes(warehouse: Warehouse) -> DataFrame:
    """Read the stored routes on which vehicles can be dispatched.

    In routes derived from trips, zone 0 is the placeholder for unparseable IDs. Such trips count
    toward their known zone, but vehicles cannot be sent to or from zone 0. A directly loaded route
    table is returned unfiltered.
    """
    routes = read_routes(warehouse)
    is_trip_derived = layout.TRIPS.name in warehouse.table(layout.ROUTES).marks()
    return (
        routes.filter(are_known_zones("pu_zone", "do_zone"))
        if is_trip_derived
        else routes
    )


def read_plan(
    warehouse: Warehouse, periods: PeriodRange | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the chart data and dispatch schedule for all zones, using only stored tables."""
    in_range = periods.contains() if periods else F.lit(True)
    balance = read_balance(warehouse).filter(in_range)
    orders = warehouse.table(layout.ORDERS).read().filter(in_range)
    draws = orders.join(warehouse.table(layout.DEFICIT).read(), ZONE_HOUR_KEY)
    schedule = reports.schedule(draws, read_routes(warehouse))
    return reports.balance_series(balance, orders), schedule


def read_zone_reports(warehouse: Warehouse, zone: int) -> tuple[DataFrame, DataFrame]:
    """Return the sorted chart data and dispatch schedule for one zone, using only stored tables.

    Nothing is replanned, so the reports reflect the current orders, including manual edits.
    The schedule lists each order that matches a deficit, once per stored return route to its donor.
    """
    balance = read_balance(warehouse).filter(F.col("zone") == zone)
    orders = warehouse.table(layout.ORDERS).read().filter(F.col("zone") == zone)
    return_routes = (
        read_routes(warehouse)
        .filter(F.col("pu_zone") == zone)
        .select(F.col("do_zone").alias("from_zone"), "avg_distance")
    )
    schedule = (
        orders.join(balance.filter(F.isnotnull("deficit")), ZONE_HOUR_KEY)
        .join(return_routes, "from_zone")
        .select("period", "deficit", "qty", "from_zone", "avg_distance")
        .orderBy(*SCHEDULE_SORT_COLUMNS)
    )
    return (
        reports.balance_series(balance, orders).drop("zone").orderBy("period"),
        schedule,
    )


def plan_periods(
    warehouse: Warehouse,
    forecast: DataFrame,
    routes: DataFrame,
    periods: PeriodRange,
    drivable_routes: DataFrame | None = None,
) -> DataFrame:
    """Refresh the snapshots, replace the stored orders for ``periods`` and return the order table.

    The range filters balances rather than the forecast, since a trip that departs before the first
    period can still arrive within it. Orders are limited to ``drivable_routes`` (default: all).
    """
    balance = refresh_snapshots(warehouse, forecast, routes)
    orders = warehouse.table(layout.ORDERS)
    drivable_routes = routes if drivable_routes is None else drivable_routes
    orders.replace_periods(
        periods, fill_deficits(balance.filter(periods.contains()), drivable_routes)
    )
    return orders.read()


def replan_range(
    warehouse: Warehouse,
    forecast: DataFrame,
    periods: PeriodRange,
    markers: CommitMarkers | None = None,
) -> DataFrame:
    """Replace the snapshots and orders for ``periods`` using stored routes; return the new orders.

    Other periods and their reports are unaffected. ``forecast`` only needs to contain the flows
    that depart or arrive in the range. The orders are committed last, together with ``markers``.
    """
    in_range = periods.contains()
    flows = projected_flows(forecast, read_routes(warehouse))
    balance = reliable_checkpoint(zone_balance(flows).filter(in_range))

    def replace_snapshot_range(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        retained = table.read().filter(~in_range)
        updates = balance.filter(F.isnotnull(SNAPSHOTS[spec]))
        table.overwrite(retained.union(updates.select(retained.columns)))

    run_concurrently(warehouse.spark, replace_snapshot_range, SNAPSHOTS)
    orders = warehouse.table(layout.ORDERS)
    orders.replace_periods(
        periods, fill_deficits(balance, read_drivable_routes(warehouse)), markers
    )
    return orders.read().filter(in_range)


def plan_observed_hours(
    warehouse: Warehouse, sources: Sources, window: TimeWindow | None = None
) -> DataFrame:
    """Update the history and store the orders that would have balanced each observed hour.

    The plan uses only the stored route demand, route supply and routes, and overwrites all
    orders. Returns the stored orders, each with the ``avg_distance`` from its donor.
    """
    update_history(warehouse, sources, window)
    demand, supply = (
        warehouse.read(t.name) for t in (layout.ROUTE_DEMAND, layout.ROUTE_SUPPLY)
    )
    totals = (
        demand.unionByName(supply, allowMissingColumns=True)
        .groupBy(ZONE_HOUR_KEY)
        .agg(F.sum("demand").alias("demand"), F.sum("supply").alias("supply"))
    )
    rounded_distance = F.round("avg_distance", RANKING_DECIMALS)
    routes = read_drivable_routes(warehouse).withColumn(
        "avg_distance", rounded_distance
    )
    orders = warehouse.store(
        layout.ORDERS, fill_deficits(with_imbalance(totals), routes)
    )
    distances = zone_links(routes, origin="from_zone", destination="zone")
    return orders.join(distances, ["zone", "from_zone"]).select(
        *ORDER_COLUMNS, "avg_distance"
    )


def plan_days(
    warehouse: Warehouse,
    forecast: DataFrame,
    routes: DataFrame,
    days: Iterable[date],
    run_id: str,
    drivable_routes: DataFrame | None = None,
) -> list[date]:
    """Replace the stored orders one day at a time and return the days planned by this call.

    Each day's orders are committed atomically with ``run_id``. A retry with the same ID skips
    completed days, and an interrupted day leaves no partial writes in the table. Orders are limited
    to ``drivable_routes`` (default: all), but the full forecast is always used.
    """
    orders = warehouse.table(layout.ORDERS)
    markers = {day: {f"plan {day}": run_id} for day in days}
    pending = {
        day: PeriodRange.of_day(day)
        for day in markers
        if not orders.is_done(markers[day])
    }
    if pending:
        is_pending = reduce(or_, (periods.contains() for periods in pending.values()))
        balance = refresh_snapshots(warehouse, forecast, routes)
        drivable_routes = routes if drivable_routes is None else drivable_routes
        draws = reliable_checkpoint(
            fill_deficits(balance.filter(is_pending), drivable_routes)
        )
        for day, periods in pending.items():
            orders.replace_periods(periods, draws, markers[day])
    return list(pending)


def plan_least_distance(
    warehouse: Warehouse, forecast: DataFrame, routes: DataFrame
) -> DataFrame:
    """Overwrite the orders with each hour's optimal feasible plan and return the hourly totals."""
    balance = zone_balance(projected_flows(forecast, routes))
    moves = reliable_checkpoint(least_distance_moves(donor_candidates(balance, routes)))
    warehouse.table(layout.ORDERS).overwrite(moves)
    return plan_totals(moves, "period")


def plan_carry_over(
    warehouse: Warehouse, forecast: DataFrame, routes: DataFrame, stock: DataFrame
) -> DataFrame:
    """Plan all days from their opening ``stock``, store the draws as the orders and return them."""
    totals = zone_totals(projected_flows(forecast, routes))
    draws = reliable_checkpoint(carry_over_draws(totals, stock, routes))
    warehouse.table(layout.ORDERS).overwrite(draws)
    return draws


def export_schedule(schedule: DataFrame, output_dir: str) -> DataFrame:
    """Write a schedule to a new folder of CSV files, each sorted by zone, and read it back.

    Sorting within partitions avoids a shuffle. Nulls are written as empty fields and doubles keep
    full precision.
    """
    schedule.sortWithinPartitions("zone", *SCHEDULE_SORT_COLUMNS).write.csv(
        output_dir, header=True
    )
    return schedule.sparkSession.read.csv(
        output_dir, SCHEDULE_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
    )


def setup_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a warehouse with existing orders, then reset its planning tables and views."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    orders = spark.read.schema(STORED_ORDERS).parquet(
        f"{data_dir}/stored_orders.parquet"
    )
    orders = orders.withColumnsRenamed({"fcst_period": "period", "zone_id": "zone"})
    warehouse = Warehouse.scratch(spark)
    warehouse.table(layout.ORDERS).overwrite(orders)
    return setup_planning(warehouse, forecast, routes)


def refresh_balance_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the demand, surplus and deficit snapshots for every zone-hour from the forecast."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    warehouse = Warehouse.scratch(spark)
    refresh_snapshots(warehouse, forecast, routes)
    return read_balance(warehouse)


def plan_deployment(
    spark: SparkSession, data_dir: str, periods: PeriodRange = PLAN_PERIODS
) -> DataFrame:
    """Replan the stored orders for ``periods`` from the forecast and return all orders."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    orders = spark.read.schema(STORED_ORDERS).parquet(
        f"{data_dir}/stored_orders.parquet"
    )
    orders = orders.withColumnsRenamed({"fcst_period": "period", "zone_id": "zone"})
    warehouse = Warehouse.scratch(spark)
    warehouse.table(layout.ORDERS).overwrite(orders)
    return plan_periods(warehouse, forecast, routes, periods)


def allocate_least_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the orders that fill the most deficit at minimum empty distance; return the totals."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    return plan_least_distance(Warehouse.scratch(spark), forecast, routes)


def export_schedule_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dispatch schedule for all zones and forecast hours as CSV, and read it back."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    balance = zone_balance(projected_flows(forecast, routes))
    schedule = reports.schedule(fill_deficits(balance, routes), routes)
    return export_schedule(schedule, scratch_folder(spark))


def plan_with_carry_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each day from its opening stock, carrying unused vehicles over to the next hour."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    stock = spark.read.schema(OPENING_STOCK).parquet(
        f"{data_dir}/opening_stock.parquet"
    )
    return plan_carry_over(Warehouse.scratch(spark), forecast, routes, stock)


def plan_from_stored_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the full forecast on stored routes, after a reload that preserves merged uploads."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    uploads = spark.read.schema(ROUTE_DISTANCES).parquet(
        f"{data_dir}/route_uploads.parquet"
    )

    warehouse = Warehouse.scratch(spark)
    store_routes(warehouse, routes)
    merge_uploads(warehouse, uploads)
    store_routes(warehouse, routes)
    merged_routes = read_routes(warehouse)
    balance = refresh_snapshots(warehouse, forecast, merged_routes)
    return warehouse.store(layout.ORDERS, fill_deficits(balance, merged_routes))


def report_stored_plan(
    spark: SparkSession, data_dir: str, zone: int = REPORT_ZONE
) -> DataFrame:
    """Return the ``series`` and ``schedule`` reports for one zone from the stored orders."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    orders = spark.read.schema(STORED_ORDERS).parquet(
        f"{data_dir}/stored_orders.parquet"
    )
    orders = orders.withColumnsRenamed({"fcst_period": "period", "zone_id": "zone"})
    warehouse = Warehouse.scratch(spark)
    warehouse.table(layout.ORDERS).overwrite(orders)
    store_routes(warehouse, routes)
    refresh_snapshots(warehouse, forecast, routes)

    series, schedule = read_zone_reports(warehouse, zone)
    return (
        series.select(F.lit("series").alias("report"), "*")
        .withColumnRenamed("deployed", "qty")
        .unionByName(
            schedule.withColumn("report", F.lit("schedule")), allowMissingColumns=True
        )
    )
