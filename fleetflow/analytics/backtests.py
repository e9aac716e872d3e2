"""Backtests of forecasts, orders and planning rules against observed trips."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.defaults import HISTORY_WINDOW, PLAN_DAY
from fleetflow.functions.clock import (
    HOURS_PER_WEEK,
    TimeWindow,
    add_hours,
    epoch_hour,
    hour_start,
)
from fleetflow.functions.columns import explode_variants, positive_part
from fleetflow.functions.zones import is_valid_route_key, pickup_zone, route_key
from fleetflow.operators.balance import zone_totals
from fleetflow.operators.flows import (
    forecast_departures,
    filter_forecast_by_days,
    route_demand,
    trip_flows,
)
from fleetflow.operators.trips import ZONE_COLUMNS, clean_trips, with_zone_ids
from fleetflow.sources.schemas import (
    RAW_TRIPS,
    ROUTE_FORECAST,
    STORED_ORDERS,
    ZONE_ROUTES,
)


def forecast_accuracy(
    spark: SparkSession, data_dir: str, first_day: date = PLAN_DAY, days: int = 7
) -> DataFrame:
    """Compute forecast error against actual trips, per day and pickup zone.

    Absolute errors are computed per route and hour, then summed.
    """
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw))
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    window = TimeWindow.of_days(first_day, days)

    actual = trips.filter(window.contains("pickup_ts")).select(
        route_key().alias("route_key"),
        hour_start("pickup_ts").alias("pu_ts"),
        F.lit(0).alias("forecast"),
        F.lit(1).alias("actual"),
    )
    departures = forecast_departures(filter_forecast_by_days(forecast, window))
    predicted = departures.filter(
        is_valid_route_key() & window.contains("pu_ts")
    ).select(
        "route_key",
        "pu_ts",
        F.col("demand").alias("forecast"),
        F.lit(0).alias("actual"),
    )
    sum_exprs = [F.sum("forecast").alias("forecast"), F.sum("actual").alias("actual")]
    return (
        actual.unionByName(predicted)
        .groupBy("route_key", "pu_ts")
        .agg(*sum_exprs)
        .groupBy(F.to_date("pu_ts").alias("day"), pickup_zone().alias("zone"))
        .agg(
            *sum_exprs,
            F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("abs_error"),
        )
        .withColumn("relative_error", F.try_divide("abs_error", "actual"))
    )


def order_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether the stored orders would have reduced the observed vehicle shortages.

    For each period with orders, return the shortage before and after applying them.
    """
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw))
    orders = spark.read.schema(STORED_ORDERS).parquet(
        f"{data_dir}/stored_orders.parquet"
    )
    orders = orders.withColumnsRenamed({"fcst_period": "period", "zone_id": "zone"})

    null_long = F.lit(None).cast("long")
    qty = F.col("qty")
    gaps = zone_totals(trip_flows(trips)).select(
        "period", "zone", (F.zeroifnull("demand") - F.zeroifnull("supply")).alias("gap")
    )
    adjustments = orders.dropna().select(
        "period",
        explode_variants(
            {"zone": "zone", "shift": -qty, "vehicles": qty},
            {"zone": "from_zone", "shift": qty, "vehicles": null_long},
        ),
    )
    return (
        gaps.unionByName(adjustments, allowMissingColumns=True)
        .groupBy("period", "zone")
        .agg(*(F.sum(name).alias(name) for name in ("gap", "shift", "vehicles")))
        .fillna(0, ["gap", "shift"])
        .groupBy("period")
        .agg(
            F.sum("vehicles").alias("vehicles"),
            F.sum(positive_part("gap")).alias("shortage_before"),
            F.sum(positive_part(F.col("gap") + F.col("shift"))).alias("shortage_after"),
        )
        .filter(F.isnotnull("vehicles"))
    )


def arrival_hour_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per route that arrive before, during or after the projected arrival hour."""
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw))
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")

    actual_offset = epoch_hour("dropoff_ts") - epoch_hour("pickup_ts")
    projected_offsets = (
        routes.filter(F.isnotnull("avg_minutes"))
        .groupBy(*ZONE_COLUMNS)
        .agg(F.floor(F.min("avg_minutes") / 60).alias("projected"))
    )
    delay_hours = F.col("hours_later") - F.col("projected")
    outcomes = {
        "earlier": delay_hours < 0,
        "same_hour": delay_hours == 0,
        "later": delay_hours > 0,
    }
    outcome_counts = (
        F.sum(F.when(condition, F.col("trips")).otherwise(0)).alias(name)
        for name, condition in outcomes.items()
    )
    return (
        trips.groupBy(*ZONE_COLUMNS, actual_offset.alias("hours_later"))
        .agg(F.count("*").alias("trips"))
        .join(projected_offsets, list(ZONE_COLUMNS))
        .groupBy(*ZONE_COLUMNS)
        .agg(F.sum("trips").alias("trips"), *outcome_counts)
    )


def seasonal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily errors of a seasonal naive forecast (same hour of the previous week).

    Only complete days with at least one week of prior history are evaluated.
    """
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw)).filter(HISTORY_WINDOW.contains("pickup_ts"))
    pickups = route_demand(trip_flows(trips))
    first_day = HISTORY_WINDOW.start.date() + timedelta(weeks=1)
    last_day = HISTORY_WINDOW.end.date() - timedelta(days=1)

    zero = F.lit(0).cast("long")
    next_week = add_hours("period_ts", F.lit(HOURS_PER_WEEK))
    sum_exprs = [F.sum("actual").alias("actual"), F.sum("predicted").alias("predicted")]
    error = F.col("actual") - F.col("predicted")
    return (
        pickups.select(
            "route_key",
            explode_variants(
                {"ts": "period_ts", "actual": "demand", "predicted": zero},
                {"ts": next_week, "actual": zero, "predicted": "demand"},
            ),
        )
        .filter(F.to_date("ts").between(first_day, last_day))
        .groupBy("route_key", "ts")
        .agg(*sum_exprs)
        .groupBy(F.to_date("ts").alias("day"))
        .agg(
            *sum_exprs,
            F.sum(F.abs(error)).alias("abs_error"),
            F.sum(error * error).alias("squared_error"),
        )
    )
