"""Hourly vehicle surplus and deficit per zone."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fleetflow.defaults import HISTORY_WINDOW
from fleetflow.functions.clock import hour_start, to_period
from fleetflow.functions.columns import explode_variants, integer_divide
from fleetflow.operators.flows import projected_flows, trip_flows
from fleetflow.operators.trips import clean_trips, with_zone_ids
from fleetflow.session import reliable_checkpoint
from fleetflow.sources.schemas import RAW_TRIPS, ROUTE_FORECAST, ZONE_ROUTES

ZONE_HOUR_KEY = ["period", "zone"]
# Round sums of doubles to this many decimals; further digits depend on the summation order.
_ROUNDING_DECIMALS = 6


def zone_totals(flows: DataFrame) -> DataFrame:
    """Sum departures and arrivals per zone-hour into ``(period, zone, period_ts, demand, supply)``.

    ``demand`` or ``supply`` is null when it has no flows, as distinct from flows that sum to zero.
    Both are computed with one scan and one shuffle.
    """
    null_long = F.lit(None).cast("long")
    events = flows.select(
        explode_variants(
            {"ts": "pu_ts", "zone": "pu_zone", "demand": "demand", "supply": null_long},
            {"ts": "do_ts", "zone": "do_zone", "demand": null_long, "supply": "demand"},
        )
    )
    return (
        events.groupBy("zone", hour_start("ts").alias("period_ts"))
        .agg(F.sum("demand").alias("demand"), F.sum("supply").alias("supply"))
        .select(to_period("period_ts").alias("period"), "*")
    )


def with_imbalance(totals: DataFrame) -> DataFrame:
    """Add ``surplus`` and ``deficit``, each null unless it is positive.

    Both are null for a zone-hour with only departures or only arrivals.
    """
    net = F.col("supply") - F.col("demand")
    return totals.withColumns(
        {"surplus": F.when(net > 0, net), "deficit": F.when(net < 0, -net)}
    )


def zone_balance(flows: DataFrame) -> DataFrame:
    """Return :func:`zone_totals` with each zone-hour's surplus and deficit as integers.

    Fractional flows are summed unrounded, and the net value per zone-hour is then truncated.
    Rounding per route would generate vehicle orders from rounding error alone.
    """
    totals = zone_totals(flows)
    if isinstance(totals.schema["demand"].dataType, IntegralType):
        return with_imbalance(totals)
    net = F.round(F.col("supply") - F.col("demand"), _ROUNDING_DECIMALS).cast("long")
    return totals.withColumns(
        {"surplus": F.when(net > 0, net), "deficit": F.when(net < 0, -net)}
    ).withColumns(
        {column: F.round(column).cast("long") for column in ("demand", "supply")}
    )


def observed_zone_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed pickups, drop-offs, surplus and deficit per zone-hour, with nulls as 0."""
    raw_trips = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw_trips)).filter(
        HISTORY_WINDOW.contains("pickup_ts")
    )
    balance = zone_balance(trip_flows(trips))
    return balance.drop("period_ts").fillna(
        0, ["demand", "supply", "surplus", "deficit"]
    )


def zone_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone-hours with a forecast vehicle surplus."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    balance = zone_balance(projected_flows(forecast, routes))
    return balance.filter(F.isnotnull("surplus")).select(*ZONE_HOUR_KEY, "surplus")


def zone_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone-hours with a forecast vehicle deficit."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    balance = zone_balance(projected_flows(forecast, routes))
    return balance.filter(F.isnotnull("deficit")).select(*ZONE_HOUR_KEY, "deficit")


def zero_filled_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast departures and arrivals per zone-hour, with nulls as 0.

    Includes zone-hours with only departures or only arrivals, which planning ignores.
    """
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    totals = zone_totals(projected_flows(forecast, routes))

    demand = F.zeroifnull("demand")
    supply = F.zeroifnull("supply")
    return totals.select(
        *ZONE_HOUR_KEY,
        demand.alias("demand"),
        supply.alias("supply"),
        (supply - demand).alias("net"),
        (F.isnull("demand") | F.isnull("supply")).alias("one_sided"),
    )


def deficit_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each forecast deficit a global row number in processing order.

    Positions start at 1, ordered by period and then zone. Rows are numbered within each month and
    offset by the row count of all earlier months. Only the monthly counts are collected to the
    driver, and this avoids sorting the whole queue in a single partition.
    """
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    balance = zone_balance(projected_flows(forecast, routes))
    deficits = balance.filter(F.isnotnull("deficit")).select(*ZONE_HOUR_KEY, "deficit")

    queue = reliable_checkpoint(
        deficits.withColumn("month", integer_divide("period", 10_000))
    )
    monthly_counts = dict(sorted(queue.groupBy("month").count().collect()))
    rows_before = [0, *accumulate(monthly_counts.values())][:-1]
    offsets = spark.createDataFrame(
        pa.table({"month": list(monthly_counts), "rows_before": rows_before}),
        "month bigint, rows_before bigint",
    )
    month_row_number = F.row_number().over(
        Window.partitionBy("month").orderBy(*ZONE_HOUR_KEY)
    )
    return queue.join(offsets, "month").select(
        (F.col("rows_before") + month_row_number).alias("position"),
        *ZONE_HOUR_KEY,
        "deficit",
    )
