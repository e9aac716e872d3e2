"""Fleet size requirements, derived from running sums of observed pickups and drop-offs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.defaults import HISTORY_WINDOW
from fleetflow.functions.clock import add_hours, hour_start, to_period
from fleetflow.functions.columns import ColumnOrName, explode_variants, positive_part
from fleetflow.operators.trips import (
    MAX_PLAUSIBLE_HOURS,
    clean_trips,
    has_plausible_duration,
    with_zone_ids,
)
from fleetflow.sources.schemas import RAW_TRIPS


def zone_vehicle_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vehicles each zone needs at midnight to cover the day without rebalancing.

    This is the peak running sum of pickups minus drop-offs; ``lowest_at`` is when it first occurs.
    """
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw)).filter(HISTORY_WINDOW.contains("pickup_ts"))

    events = trips.select(
        explode_variants(
            {"zone": "pu_zone", **_event_columns("pickup_ts", change=1, pickups=1)},
            {"zone": "do_zone", **_event_columns("dropoff_ts", change=-1)},
        )
    )
    minute_peaks = _aggregate_by_minute(events, "zone").withColumn(
        "day", F.to_date("minute")
    )
    return _merge_intervals(minute_peaks, ["day", "zone"], order="minute").select(
        "zone",
        "day",
        "pickups",
        (F.col("pickups") - F.col("change")).alias("dropoffs"),
        positive_part("peak").alias("needed_stock"),
        F.when(F.col("peak") > 0, F.col("peak_at")).alias("lowest_at"),
    )


def vehicles_in_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrently occupied vehicles per hour.

    Only trips with a plausible duration are included. Each trip emits a carry-over event at the
    start of every later hour it spans. This makes the hours independent and avoids a global running
    sum over the full history.
    """
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = clean_trips(raw)

    later_hours = (
        add_hours("first_hour", F.lit(n + 1)) for n in range(MAX_PLAUSIBLE_HOURS)
    )
    events = (
        trips.filter(has_plausible_duration())
        .withColumn("first_hour", hour_start("pickup_ts"))
        .select(
            explode_variants(
                _event_columns("pickup_ts", change=1, pickups=1),
                _event_columns("dropoff_ts", change=-1),
                *(
                    _event_columns(F.when(ts <= F.col("dropoff_ts"), ts), change=1)
                    for ts in later_hours
                ),
            )
        )
        .dropna()
    )
    minute_peaks = _aggregate_by_minute(events).withColumn(
        "period", to_period("minute")
    )
    return (
        _merge_intervals(minute_peaks, ["period"], order="minute")
        .filter(F.col("pickups") > 0)
        .select("period", "pickups", F.col("peak").alias("peak_vehicles"), "peak_at")
    )


def _event_columns(
    ts: ColumnOrName, change: int, pickups: int = 0
) -> dict[str, ColumnOrName]:
    return {"ts": ts, "change": F.lit(change), "pickups": F.lit(pickups)}


def _aggregate_by_minute(events: DataFrame, *keys: str) -> DataFrame:
    """Compute each minute's peak running sum of ``change``, evaluated at pickup timestamps.

    Partitioning by minute spreads the sort for a skewed zone or hour across many tasks. Timestamps
    are nearly unique per event, so pre-aggregating by timestamp would hold a scan's entire input in
    memory. Instead, the range frame applies events with the same timestamp together.
    """
    minute_window = Window.partitionBy("minute", *keys).orderBy("ts")
    running_window = minute_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sum = F.when(F.col("pickups") > 0, F.sum("change").over(running_window))
    with_minute = events.withColumn("minute", F.window("ts", "1 minute")["start"])
    return _aggregate_peaks(
        with_minute.withColumns({"level": running_sum, "peak_at": F.col("ts")}),
        ["minute", *keys],
    )


def _merge_intervals(intervals: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Merge consecutive intervals, each with a ``peak`` relative to its own start."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjusted_peak = F.col("peak") + F.coalesce(
        F.sum("change").over(preceding_window), F.lit(0)
    )
    return _aggregate_peaks(intervals.withColumn("level", adjusted_peak), keys)


def _aggregate_peaks(levels: DataFrame, keys: list[str]) -> DataFrame:
    """Return each group's totals, its maximum ``level`` and when that maximum first occurs."""
    peak_sort_key = F.when(F.isnotnull("level"), F.struct(-F.col("level"), "peak_at"))
    return levels.groupBy(*keys).agg(
        F.sum("change").alias("change"),
        F.sum("pickups").alias("pickups"),
        F.max("level").alias("peak"),
        F.min(peak_sort_key)["peak_at"].alias("peak_at"),
    )
