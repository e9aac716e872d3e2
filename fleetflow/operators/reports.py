"""Rebalancing plan reports for dispatchers.

*Orders* are rows of ``(period, zone, from_zone, qty)``: in that hour, ``from_zone`` sends ``qty``
vehicles to ``zone``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.defaults import HISTORY_WINDOW, PLAN_PERIODS, REPORT_ZONE
from fleetflow.functions.clock import PeriodRange
from fleetflow.operators.allocation import fill_deficits
from fleetflow.operators.balance import ZONE_HOUR_KEY, zone_balance
from fleetflow.operators.flows import (
    filter_forecast_affecting,
    projected_flows,
    trip_flows,
)
from fleetflow.operators.routes import zone_links
from fleetflow.operators.trips import ZONE_COLUMNS, clean_trips, with_zone_ids
from fleetflow.session import reliable_checkpoint
from fleetflow.sources.schemas import (
    RAW_TRIPS,
    ROUTE_FORECAST,
    STORED_ORDERS,
    ZONE_ROUTES,
)

ORDER_KEY = ["period", "zone", "from_zone"]
ORDER_COLUMNS = [*ORDER_KEY, "qty"]
SCHEDULE_SORT_COLUMNS = ["period", "avg_distance", "from_zone"]
# Round averages so that donor ranking does not depend on floating-point summation order.
RANKING_DECIMALS = 8


def balance_series(balance: DataFrame, orders: DataFrame) -> DataFrame:
    """Return demand, deficit, surplus and deployments to chart per zone-hour with departures."""
    deployed = orders.groupBy(*ZONE_HOUR_KEY).agg(F.sum("qty").alias("deployed"))
    return (
        _zone_hours_with_demand(balance)
        .join(deployed, ZONE_HOUR_KEY, "left")
        .fillna(0, ["deployed"])
    )


def schedule(allocations: DataFrame, routes: DataFrame) -> DataFrame:
    """Build the dispatch schedule from orders that include the recipient's ``deficit``.

    ``avg_distance`` comes from the reverse route (recipient to donor), not the route the
    vehicles drive. Orders without a reverse route are dropped.
    """
    reverse_routes = zone_links(routes, origin="zone", destination="from_zone")
    return (
        allocations.drop("avg_distance")
        .join(reverse_routes, ["zone", "from_zone"])
        .select(*ZONE_HOUR_KEY, "deficit", "qty", "from_zone", "avg_distance")
    )


def rebalancing_cost(allocations: DataFrame, routes: DataFrame) -> DataFrame:
    """Return hourly totals of allocations, vehicles moved and distance driven empty.

    ``unreported`` counts vehicles omitted from the schedule because they have no reverse route.
    """
    reverse_routes = zone_links(routes, origin="zone", destination="from_zone").select(
        "zone", "from_zone", F.lit(True).alias("reported")
    )
    return (
        allocations.join(reverse_routes, ["zone", "from_zone"], "left")
        .groupBy("period")
        .agg(
            F.count("*").alias("draws"),
            F.sum("qty").alias("vehicles"),
            F.sum(F.col("qty") * F.zeroifnull("avg_distance")).alias("empty_distance"),
            F.sum(F.when(F.col("reported"), 0).otherwise(F.col("qty"))).alias(
                "unreported"
            ),
        )
    )


def zone_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast demand, deficit, surplus and incoming orders per zone-hour.

    Each zone-hour with departures has one row per incoming order, or a single row if it has none.
    """
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    balance = zone_balance(projected_flows(forecast, routes))
    orders = fill_deficits(balance, routes)

    return (
        _zone_hours_with_demand(balance)
        .join(orders.select(*ORDER_COLUMNS), ZONE_HOUR_KEY, "left")
        .fillna(0, ["qty"])
    )


def rebalancing_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan's hourly cost and the number of vehicles omitted from its schedule."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    balance = zone_balance(projected_flows(forecast, routes))
    return rebalancing_cost(fill_deficits(balance, routes), routes)


def replan_order_changes(
    spark: SparkSession, data_dir: str, periods: PeriodRange = PLAN_PERIODS
) -> DataFrame:
    """Diff the stored orders against a new plan for ``periods``.

    Returns added, cancelled and resized orders. Stored rows containing nulls are ignored.
    """
    orders = spark.read.schema(STORED_ORDERS).parquet(
        f"{data_dir}/stored_orders.parquet"
    )
    orders = orders.withColumnsRenamed({"fcst_period": "period", "zone_id": "zone"})
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")

    hours = periods.hours()
    flows = projected_flows(filter_forecast_affecting(forecast, routes, hours), routes)
    new_orders = fill_deficits(
        zone_balance(flows).filter(hours.contains("period_ts")), routes
    )
    existing_orders = orders.filter(periods.contains()).dropna()

    before = existing_orders.select(
        *ORDER_KEY, F.col("qty").alias("old"), F.lit(0).alias("new")
    )
    after = new_orders.select(
        *ORDER_KEY, F.lit(0).alias("old"), F.col("qty").alias("new")
    )
    return (
        before.unionByName(after)
        .groupBy(*ORDER_KEY)
        .agg(F.sum("old").alias("old_qty"), F.sum("new").alias("new_qty"))
        .filter(F.col("old_qty") != F.col("new_qty"))
    )


def zone_balance_series(
    spark: SparkSession,
    data_dir: str,
    zone: int = REPORT_ZONE,
    periods: PeriodRange = PLAN_PERIODS,
) -> DataFrame:
    """Return one zone's chart data for the full forecast, planning deployments for ``periods``."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    balance = zone_balance(projected_flows(forecast, routes))

    is_in_scope = periods.hours().contains("period_ts") | (F.col("zone") == zone)
    # Checkpoint to avoid rescanning the forecast: the two uses below apply different filters.
    balance = reliable_checkpoint(balance.filter(is_in_scope))
    series = balance_series(
        balance, fill_deficits(balance.filter(periods.contains()), routes)
    )
    return series.filter(F.col("zone") == zone).drop("zone").orderBy("period")


def deployment_schedule(
    spark: SparkSession,
    data_dir: str,
    zone: int = REPORT_ZONE,
    periods: PeriodRange = PLAN_PERIODS,
) -> DataFrame:
    """Return the hourly schedule for ``zone``, with donor zones, vehicle counts and distances."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")

    hours = periods.hours()
    flows = projected_flows(filter_forecast_affecting(forecast, routes, hours), routes)
    allocations = fill_deficits(
        zone_balance(flows).filter(hours.contains("period_ts")), routes
    )
    report = schedule(allocations, routes).filter(F.col("zone") == zone)
    return report.drop("zone").orderBy(*SCHEDULE_SORT_COLUMNS)


def observed_deployment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a retrospective dispatch schedule for every observed hour, using only trip data."""
    raw_trips = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw_trips))

    balance = zone_balance(
        trip_flows(trips.filter(HISTORY_WINDOW.contains("pickup_ts")))
    )
    # There are at most a million routes, so broadcast them regardless of Spark's size estimate.
    avg_distance = F.round(F.avg("distance"), RANKING_DECIMALS).alias("avg_distance")
    routes = F.broadcast(trips.groupBy(*ZONE_COLUMNS).agg(avg_distance))
    return schedule(fill_deficits(balance, routes), routes)


def _zone_hours_with_demand(balance: DataFrame) -> DataFrame:
    return (
        balance.filter(F.isnotnull("demand"))
        .select(*ZONE_HOUR_KEY, "demand", "deficit", "surplus")
        .fillna(0, ["deficit", "surplus"])
    )
