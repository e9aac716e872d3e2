"""Temporal and spatial demand patterns by zone, borough and route.

Every report pre-aggregates trips into counts or small, mergeable sketches before any shuffle.
Window functions run only on those aggregates, so partition size is bounded by the number of zones
or hours in the history, regardless of skew in trip volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.defaults import HISTORY_WINDOW
from fleetflow.functions.clock import (
    HOURS_PER_WEEK,
    add_hours,
    epoch_hour,
    hour_start,
    iso_weekday,
    to_year_month,
    to_period,
    seconds_between,
)
from fleetflow.functions.columns import replicate_rows
from fleetflow.functions.zones import is_valid_zone, route_key
from fleetflow.operators.balance import zone_balance, zone_totals
from fleetflow.operators.flows import trip_flows, zone_demand
from fleetflow.operators.routes import match_boroughs
from fleetflow.operators.trips import ZONE_COLUMNS, clean_trips, with_zone_ids
from fleetflow.session import repartition_for_parallelism
from fleetflow.sources.schemas import BOROUGHS, RAW_TRIPS, RAW_ZONES

SURGE_WEEKS = 4

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500
# 2^14 registers give distinct counts with a standard error of about 0.8%.
HLL_PRECISION = 14
ALL_MONTHS = 0


def zone_demand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense hourly time series of pickups per zone, filling missing hours with zero.

    Each series spans the zone's first to last pickup. Every observed hour is expanded to fill the
    gap before the next one, which avoids joining a calendar table.
    """
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw)).filter(HISTORY_WINDOW.contains("pickup_ts"))
    pickups = zone_demand(trip_flows(trips))

    zone_window = Window.partitionBy("zone").orderBy("hour_no")
    hours_to_next = F.coalesce(
        F.lead("hour_no").over(zone_window) - F.col("hour_no"), F.lit(1)
    )
    return (
        repartition_for_parallelism(pickups, "zone")
        .withColumn("hour_no", epoch_hour("period_ts"))
        .withColumn("hours", hours_to_next)
        .withColumn("offset", replicate_rows(F.col("hours")))
        .withColumn("period_ts", add_hours("period_ts", "offset"))
        .select(
            to_period("period_ts").alias("period"),
            "zone",
            "period_ts",
            F.when(F.col("offset") == 0, F.col("demand")).otherwise(0).alias("demand"),
        )
    )


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each zone's pickups and drop-offs by weekday and hour."""
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw)).filter(HISTORY_WINDOW.contains("pickup_ts"))
    totals = zone_totals(trip_flows(trips))

    time_keys = [
        iso_weekday("period_ts").alias("weekday"),
        F.hour("period_ts").alias("hour"),
    ]
    zone_pickups = F.sum("pickups").over(Window.partitionBy("zone"))
    return (
        totals.groupBy("zone", *time_keys)
        .agg(F.sum("demand").alias("pickups"), F.sum("supply").alias("dropoffs"))
        .fillna(0, ["pickups", "dropoffs"])
        .withColumn("pickup_share", F.try_divide("pickups", zone_pickups))
    )


def top_routes_per_zone(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top ``count`` destinations by trip count for each pickup zone and month.

    Ties are broken by the lowest drop-off zone id.
    """
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw)).filter(HISTORY_WINDOW.contains("pickup_ts"))

    origin_window = Window.partitionBy("month", "pu_zone")
    rank = F.row_number().over(origin_window.orderBy(F.desc("trips"), "do_zone"))
    share = F.col("trips") / F.sum("trips").over(origin_window)
    return (
        trips.groupBy(to_year_month("pickup_ts").alias("month"), "pu_zone", "do_zone")
        .agg(F.count("*").alias("trips"))
        .withColumns({"route_rank": rank, "share": share})
        .filter(F.col("route_rank") <= count)
        .select("month", "pu_zone", "route_rank", "do_zone", "trips", "share")
    )


def route_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip counts and average distances in both directions of every zone pair.

    Asymmetry matters because planning ranks by one direction while the schedule shows the other.
    """
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw))

    is_a_to_b = F.col("pu_zone") < F.col("do_zone")
    return (
        trips.groupBy("pu_zone", "do_zone")
        .agg(F.count("*").alias("trips"), F.avg("distance").alias("distance"))
        .groupBy(
            F.least("pu_zone", "do_zone").alias("zone_a"),
            F.greatest("pu_zone", "do_zone").alias("zone_b"),
        )
        .agg(
            F.sum(F.when(is_a_to_b, F.col("trips")).otherwise(0)).alias("trips_ab"),
            F.sum(F.when(~is_a_to_b, F.col("trips")).otherwise(0)).alias("trips_ba"),
            F.max(F.when(is_a_to_b, F.col("distance"))).alias("distance_ab"),
            F.max(F.when(~is_a_to_b, F.col("distance"))).alias("distance_ba"),
        )
        .filter(F.col("zone_a") != F.col("zone_b"))
        .withColumn("net_vehicles", F.col("trips_ab") - F.col("trips_ba"))
    )


def deficit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours in which a zone had a vehicle deficit."""
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw)).filter(HISTORY_WINDOW.contains("pickup_ts"))
    balance = zone_balance(trip_flows(trips))

    # Gaps and islands: epoch hour minus row number is constant within a run, so it is the run id.
    row_number = F.row_number().over(Window.partitionBy("zone").orderBy("period"))
    return (
        balance.filter(F.isnotnull("deficit"))
        .withColumn("run", epoch_hour("period_ts") - row_number)
        .groupBy("zone", "run")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.count("*").alias("hours"),
            F.sum("deficit").alias("total_deficit"),
            F.max("deficit").alias("peak_deficit"),
        )
        .drop("run")
    )


def demand_surges(
    spark: SparkSession, data_dir: str, min_demand: int = 5, factor: float = 3
) -> DataFrame:
    """Find zone-hours with at least ``min_demand`` pickups and more than ``factor`` times baseline.

    The baseline is the mean for the same hour of the week over the previous four weeks. Hours
    without pickups count as 0.
    """
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw))
    pickups = zone_demand(trip_flows(trips))

    baseline_window = (
        Window.partitionBy("zone", F.pmod("hour_no", F.lit(HOURS_PER_WEEK)))
        .orderBy("hour_no")
        .rangeBetween(-SURGE_WEEKS * HOURS_PER_WEEK, -HOURS_PER_WEEK)
    )
    baseline = F.coalesce(F.sum("demand").over(baseline_window), F.lit(0)) / SURGE_WEEKS
    return (
        pickups.withColumn("hour_no", epoch_hour("period_ts"))
        .select("period", "zone", "demand", baseline.alias("usual"))
        .filter(
            (F.col("demand") >= min_demand)
            & (F.col("demand") > factor * F.col("usual"))
        )
    )


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily origin-destination table between boroughs.

    A zone that matches multiple boroughs is assigned to the lowest borough id. Unmatched zones are
    grouped under a null borough.
    """
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw)).filter(HISTORY_WINDOW.contains("pickup_ts"))
    zones = spark.read.schema(RAW_ZONES).parquet(f"{data_dir}/raw_zones.parquet")
    boroughs = spark.read.schema(BOROUGHS).parquet(f"{data_dir}/boroughs.parquet")
    # Safe to broadcast: the lookup has at most one row for each of the 1,000 zone ids.
    lookup = F.broadcast(
        match_boroughs(zones, boroughs)
        .filter(is_valid_zone("zone"))
        .groupBy("zone")
        .agg(F.min("borough_id").alias("borough_id"))
    )

    return (
        trips.join(lookup.toDF("pu_zone", "pu_borough"), "pu_zone", "left")
        .join(lookup.toDF("do_zone", "do_borough"), "do_zone", "left")
        .groupBy(F.to_date("pickup_ts").alias("day"), "pu_borough", "do_borough")
        .agg(F.count("*").alias("trips"), F.avg("distance").alias("avg_distance"))
    )


def borough_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly pickups per zone, with borough and city subtotals.

    A zone that matches multiple boroughs is assigned to the lowest borough id. Unmatched zones are
    grouped under a null borough.
    """
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw)).filter(HISTORY_WINDOW.contains("pickup_ts"))
    zones = spark.read.schema(RAW_ZONES).parquet(f"{data_dir}/raw_zones.parquet")
    boroughs = spark.read.schema(BOROUGHS).parquet(f"{data_dir}/boroughs.parquet")
    # Safe to broadcast: the lookup has at most one row for each of the 1,000 zone ids.
    lookup = F.broadcast(
        match_boroughs(zones, boroughs)
        .filter(is_valid_zone("zone"))
        .groupBy("zone")
        .agg(F.min("borough_id").alias("borough_id"))
    )

    month = to_year_month("pickup_ts").alias("month")
    zone = F.col("pu_zone").alias("zone")
    monthly_demand = trips.groupBy(month, zone).agg(F.count("*").alias("demand"))
    rollup_keys = ["month", "borough_id", "zone"]
    scope = (
        F.when(F.grouping("borough_id") == 1, "city")
        .when(F.grouping("zone") == 1, "borough")
        .otherwise("zone")
    )
    city_demand = F.max("demand").over(Window.partitionBy("month"))
    return (
        monthly_demand.join(lookup, "zone", "left")
        .groupingSets([rollup_keys, rollup_keys[:2], rollup_keys[:1]], *rollup_keys)
        .agg(scope.alias("scope"), F.sum("demand").alias("demand"))
        .select("month", "scope", "borough_id", "zone", "demand")
        .withColumn("share", F.col("demand") / city_demand)
    )


def approx_route_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50 and p90 trip durations per route, which are robust to timestamp outliers."""
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw))

    duration_seconds = seconds_between("pickup_ts", "dropoff_ts")
    quantiles = F.percentile_approx(duration_seconds, [0.5, 0.9], QUANTILE_ACCURACY)
    return trips.groupBy(*ZONE_COLUMNS).agg(
        F.count("*").alias("trips"),
        quantiles[0].alias("p50_seconds"),
        quantiles[1].alias("p90_seconds"),
    )


def approx_active_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct routes and route-hours with trips, per month and overall.

    The overall row (month 0) is computed by merging the monthly HyperLogLog sketches, so trips are
    scanned only once.
    """
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw)).filter(HISTORY_WINDOW.contains("pickup_ts"))

    sketch_inputs = {
        "routes": F.col("route_key"),
        "route_hours": F.xxhash64("route_key", "hour"),
    }
    sketches = (
        F.hll_sketch_agg(expr, HLL_PRECISION).alias(name)
        for name, expr in sketch_inputs.items()
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in sketch_inputs
    )
    return (
        trips.select(
            route_key().alias("route_key"), hour_start("pickup_ts").alias("hour")
        )
        .groupBy(to_year_month("hour").alias("month"))
        .agg(F.count("*").alias("trips"), *sketches)
        .withColumn("month", F.explode(F.array("month", F.lit(ALL_MONTHS))))
        .groupBy("month")
        .agg(F.sum("trips").alias("trips"), *estimates)
    )


def approx_busiest_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips.

    Counts are exact: route cardinality is so low that per-route counters are as small as a sketch.
    """
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw))

    counts = trips.groupBy(route_key().alias("route_key")).agg(
        F.count("*").alias("trips")
    )
    with_total = counts.withColumn("total_trips", counts.agg(F.sum("trips")).scalar())
    return with_total.filter(F.col("trips") / F.col("total_trips") >= min_share)
