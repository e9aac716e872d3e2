"""Observed imbalance between the individual inbound and outbound routes of a zone.

The reports have one row per (inbound, outbound) route pair in a zone-hour whose trip counts differ.
Route keys are not included, so routes with equal counts are interchangeable. Only distinct counts
are compared, and rows are replicated at the end, after the last shuffle.

These rows do not sum to a zone's balance; planning uses :mod:`fleetflow.operators.balance`.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.defaults import HISTORY_WINDOW
from fleetflow.functions.clock import hour_start, to_period
from fleetflow.functions.columns import replicate_rows, explode_variants
from fleetflow.operators.balance import ZONE_HOUR_KEY
from fleetflow.operators.flows import observed_flag, trip_flows
from fleetflow.operators.trips import clean_trips, with_zone_ids
from fleetflow.sources import layout
from fleetflow.sources.schemas import RAW_TRIPS
from fleetflow.sources.warehouse import Warehouse


def route_load_histograms(flows: DataFrame, summed: bool = False) -> DataFrame:
    """Build ``inbound`` and ``outbound`` histograms of ``(trips, routes)`` for each zone-hour.

    A histogram has at most one entry per route of the zone, so it never exceeds 1,000 entries.

    Set ``summed`` if departures and arrivals are each pre-aggregated to one row per route and hour.
    Aggregating again would not reduce the data and would hold all of a task's input rows in memory.
    """
    endpoints = explode_variants(
        {
            "ts": "pu_ts",
            "zone": "pu_zone",
            "other": "do_zone",
            "is_inbound": F.lit(False),
        },
        {
            "ts": "do_ts",
            "zone": "do_zone",
            "other": "pu_zone",
            "is_inbound": F.lit(True),
        },
    )
    counts = flows.select(F.col("demand").alias("trips"), endpoints).withColumn(
        "period_ts", hour_start("ts")
    )
    if not summed:
        counts = counts.groupBy("period_ts", "zone", "other", "is_inbound").agg(
            F.sum("trips").alias("trips")
        )
    entry = F.struct("trips", "routes")
    return (
        counts.repartition("period_ts", "zone")
        .groupBy("period_ts", "zone", "is_inbound", "trips")
        .agg(F.count("*").alias("routes"))
        .groupBy("period_ts", "zone")
        .agg(
            F.collect_list(F.when(F.col("is_inbound"), entry)).alias("inbound"),
            F.collect_list(F.when(~F.col("is_inbound"), entry)).alias("outbound"),
        )
        .select(to_period("period_ts").alias("period"), "zone", "inbound", "outbound")
    )


def pair_surplus(loads: DataFrame) -> DataFrame:
    """Return inbound minus outbound trips for each route pair in a zone-hour, where positive."""
    return _pairwise_excess(loads, "inbound", "outbound", "surplus")


def pair_deficit(loads: DataFrame) -> DataFrame:
    """Return outbound minus inbound trips for each route pair in a zone-hour, where positive."""
    return _pairwise_excess(loads, "outbound", "inbound", "deficit")


def route_pair_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the surplus of each (inbound, outbound) route pair per zone-hour."""
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw)).filter(HISTORY_WINDOW.contains("pickup_ts"))
    surplus = pair_surplus(route_load_histograms(trip_flows(trips)))
    # Written once and never updated, so skip monthly partitioning and the sort it requires.
    return Warehouse.scratch(spark).store(
        replace(layout.PAIR_SURPLUS, period=None), surplus
    )


def route_pair_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the deficit of each (inbound, outbound) route pair per zone-hour."""
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw)).filter(HISTORY_WINDOW.contains("pickup_ts"))
    deficit = pair_deficit(route_load_histograms(trip_flows(trips)))
    # Written once and never updated, so skip monthly partitioning and the sort it requires.
    return Warehouse.scratch(spark).store(
        replace(layout.PAIR_DEFICIT, period=None), deficit
    )


def _pairwise_excess(
    loads: DataFrame, larger_col: str, smaller_col: str, output_col: str
) -> DataFrame:
    excess = F.col("larger.trips") - F.col("smaller.trips")
    num_pairs = F.col("larger.routes") * F.col("smaller.routes")
    return (
        loads.withColumn("larger", F.explode(larger_col))
        .withColumn("smaller", F.explode(smaller_col))
        .filter(excess > 0)
        .select(*ZONE_HOUR_KEY, excess.alias(output_col), replicate_rows(num_pairs))
        .select(*ZONE_HOUR_KEY, output_col, observed_flag())
    )
