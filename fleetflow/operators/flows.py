"""Observed and forecast vehicle flows between zones, and their hourly aggregates.

A *flow* is a row of ``(pu_ts, do_ts, pu_zone, do_zone, demand)``, where ``demand`` is the number of
vehicles traveling from the pickup zone to the drop-off zone. Individual trips, hourly counts and
forecast rows are all represented as flows, so they share the same aggregation and planning logic.
"""

from collections.abc import Callable
from dataclasses import astuple
from datetime import datetime, timedelta
from operator import gt, lt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.defaults import HISTORY_WINDOW
from fleetflow.functions.clock import (
    TimeWindow,
    add_minutes,
    calendar_fields,
    hour_from_fields,
    hour_start,
    is_valid_hour,
    to_period,
    shift_clamped,
)
from fleetflow.functions.columns import all_not_null
from fleetflow.functions.zones import pickup_zone, route_key
from fleetflow.operators.trips import ZONE_COLUMNS, clean_trips, with_zone_ids
from fleetflow.session import broadcast_if_small
from fleetflow.sources.schemas import RAW_TRIPS, ROUTE_FORECAST, ZONE_ROUTES

FORECAST_HOUR_COLUMNS = ("fcst_year", "fcst_month", "fcst_day", "fcst_hour")


def observed_flag() -> Column:
    """Return a flag that distinguishes historical rows from forecast rows with the same schema."""
    return F.lit(1).alias("observed")


def trip_flows(trips: DataFrame) -> DataFrame:
    """Convert each trip to a flow of one vehicle, without a shuffle."""
    return trips.select(
        F.col("pickup_ts").alias("pu_ts"),
        F.col("dropoff_ts").alias("do_ts"),
        *ZONE_COLUMNS,
        F.lit(1).cast("long").alias("demand"),
    )


def count_flows(trips: DataFrame) -> DataFrame:
    """Count trips per pickup hour, drop-off hour and route."""
    counts = (
        trips.withColumn("pu_ts", hour_start("pickup_ts"))
        .withColumn("do_ts", hour_start("dropoff_ts"))
        .groupBy("pu_ts", "do_ts", *ZONE_COLUMNS)
        .agg(F.count("*").alias("demand"))
    )
    return _with_periods(counts.withColumn("route_key", route_key()))


def forecast_departures(forecast: DataFrame) -> DataFrame:
    """Return ``(route_key, pu_ts, demand)`` for forecast rows with no nulls and a valid hour."""
    is_valid = all_not_null("route_key", "demand") & is_valid_hour(
        *FORECAST_HOUR_COLUMNS
    )
    pickup_hour = hour_from_fields(*FORECAST_HOUR_COLUMNS)
    return forecast.filter(is_valid).select(
        "route_key", pickup_hour.alias("pu_ts"), "demand"
    )


def projected_flows(forecast: DataFrame, routes: DataFrame) -> DataFrame:
    """Build one flow per forecast row with no nulls, a valid hour and a known route.

    Vehicles depart at the start of the hour and arrive after the route's ``avg_minutes``. If
    ``avg_minutes`` is null, no arrival is projected and ``do_ts`` is null.
    """
    flows = forecast_departures(forecast).join(broadcast_if_small(routes), "route_key")
    return _with_periods(flows.withColumn("do_ts", add_minutes("pu_ts", "avg_minutes")))


def filter_forecast_by_days(forecast: DataFrame, window: TimeWindow) -> DataFrame:
    """Filter the forecast to the days in ``window``, with predicates pushed down to the scan."""
    year, month, day = map(F.col, FORECAST_HOUR_COLUMNS[:3])

    def compare_date_inclusive(
        op: Callable[[Column, int], Column], bound: datetime
    ) -> Column:
        day_condition = op(day, bound.day) | (day == bound.day)
        month_condition = op(month, bound.month) | (
            (month == bound.month) & day_condition
        )
        return op(year, bound.year) | ((year == bound.year) & month_condition)

    if "period_day" in forecast.columns:
        # Prune partitions: stored forecasts use yyyyMMdd, or yyyyMM00 for a whole month.
        first, last = (
            ts.year * 10_000 + ts.month * 100 + ts.day for ts in astuple(window)
        )
        partition = F.col("period_day")
        first_month = first // 100 * 100
        forecast = forecast.filter(
            partition.between(first, last) | (partition == first_month)
        )
    return forecast.filter(
        compare_date_inclusive(gt, window.start)
        & compare_date_inclusive(lt, window.end)
    )


def travel_time_range(routes: DataFrame) -> tuple[timedelta, timedelta]:
    """Return the min and max route travel times, widened to include 0 for the departure itself."""
    min_max_minutes = routes.agg(F.min("avg_minutes"), F.max("avg_minutes")).first()
    lags = [timedelta(minutes=minutes or 0) for minutes in (0, *min_max_minutes)]
    return min(lags), max(lags)


def filter_forecast_affecting(
    forecast: DataFrame, routes: DataFrame, window: TimeWindow
) -> DataFrame:
    """Filter the forecast to the days whose flows can depart or arrive within ``window``."""
    min_lag, max_lag = travel_time_range(routes)
    departure_window = TimeWindow(
        shift_clamped(window.start, -max_lag), shift_clamped(window.end, -min_lag)
    )
    return filter_forecast_by_days(forecast, departure_window)


def route_demand(flows: DataFrame) -> DataFrame:
    """Sum observed pickups per hour and route, adding calendar features for model training."""
    return _hourly_totals(flows, "pu_ts", *ZONE_COLUMNS).select(
        "period",
        F.col("pu_zone").alias("zone"),
        route_key().alias("route_key"),
        "period_ts",
        *calendar_fields("period_ts"),
        F.col("total").alias("demand"),
        observed_flag(),
    )


def route_supply(flows: DataFrame) -> DataFrame:
    """Sum observed drop-offs per hour and route: the vehicles that become available in ``zone``."""
    return _hourly_totals(flows, "do_ts", *ZONE_COLUMNS).select(
        "period",
        F.col("do_zone").alias("zone"),
        route_key().alias("route_key"),
        "period_ts",
        F.col("total").alias("supply"),
        observed_flag(),
    )


def zone_demand(flows: DataFrame) -> DataFrame:
    """Sum departures per zone and hour into ``(period, zone, period_ts, demand)``."""
    return _hourly_totals(flows, "pu_ts", "pu_zone").select(
        "period",
        F.col("pu_zone").alias("zone"),
        "period_ts",
        F.col("total").alias("demand"),
    )


def zone_supply(flows: DataFrame) -> DataFrame:
    """Sum arrivals per zone and hour into ``(period, zone, period_ts, supply)``."""
    return _hourly_totals(flows, "do_ts", "do_zone").select(
        "period",
        F.col("do_zone").alias("zone"),
        "period_ts",
        F.col("total").alias("supply"),
    )


def forecast_by_zone(forecast: DataFrame) -> DataFrame:
    """Sum the raw forecast per hour and pickup zone, without validation."""
    return forecast.groupBy(*FORECAST_HOUR_COLUMNS, pickup_zone().alias("zone")).agg(
        F.sum("demand").alias("demand")
    )


def hourly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed trips per pickup hour, drop-off hour and route."""
    raw_trips = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw_trips)).filter(
        HISTORY_WINDOW.contains("pickup_ts")
    )
    return count_flows(trips)


def forecast_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid forecast rows with their pickup and drop-off zones and expected arrival time."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    return projected_flows(forecast, routes)


def hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast departures per zone and hour."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    return zone_demand(projected_flows(forecast, routes)).drop("period_ts")


def hourly_zone_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast arrivals per zone and hour."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    return zone_supply(projected_flows(forecast, routes)).drop("period_ts")


def _hourly_totals(flows: DataFrame, ts_col: str, *group_keys: str) -> DataFrame:
    return (
        flows.groupBy(hour_start(ts_col).alias("period_ts"), *group_keys)
        .agg(F.sum("demand").alias("total"))
        .withColumn("period", to_period("period_ts"))
    )


def _with_periods(flows: DataFrame) -> DataFrame:
    return flows.select(
        to_period("pu_ts").alias("pu_period"),
        F.when(F.isnotnull("do_ts"), to_period("do_ts")).alias("do_period"),
        *ZONE_COLUMNS,
        "pu_ts",
        "do_ts",
        *calendar_fields("pu_ts"),
        "route_key",
        "demand",
    )
