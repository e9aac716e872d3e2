"""Cleaning raw trip records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.functions.columns import ColumnOrName, as_column, is_finite, all_not_null
from fleetflow.functions.zones import parse_zone_lenient
from fleetflow.sources.schemas import RAW_TRIPS

TRIP_COLUMNS = ("pickup_ts", "dropoff_ts", "distance", "pu_zone", "do_zone")
ZONE_COLUMNS = ("pu_zone", "do_zone")
STATUS_KEPT = "kept"
MAX_PLAUSIBLE_HOURS = 3


def is_valid_distance(distance: ColumnOrName) -> Column:
    return (as_column(distance) > 0) & is_finite(distance)


def clean_trips(raw_trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop rows with a null timestamp, a null zone or an invalid distance.

    Values are not modified. Duplicates, outliers and trips with a negative duration are retained.
    Returns the five trip columns plus ``extra_cols``.
    """
    is_valid = all_not_null(*TRIP_COLUMNS) & is_valid_distance("distance")
    return raw_trips.filter(is_valid).select(*TRIP_COLUMNS, *extra_cols)


def cleaning_status() -> Column:
    """Return the first reason :func:`clean_trips` rejects a raw row, or ``kept`` if it is valid."""
    return (
        F.when(F.isnull("pickup_ts"), "no_pickup_time")
        .when(F.isnull("dropoff_ts"), "no_dropoff_time")
        .when(F.isnull("pu_zone"), "no_pickup_zone")
        .when(F.isnull("do_zone"), "no_dropoff_zone")
        .when(is_valid_distance("distance"), STATUS_KEPT)
        .otherwise("bad_distance")
    )


def with_zone_ids(trips: DataFrame) -> DataFrame:
    """Parse zone strings into numeric IDs, mapping invalid values to the unknown zone."""
    return trips.withColumns({name: parse_zone_lenient(name) for name in ZONE_COLUMNS})


def has_plausible_duration() -> Column:
    """Check that the duration is positive and at most three hours, to exclude clock errors."""
    max_dropoff_ts = F.col("pickup_ts") + F.make_dt_interval(
        hours=F.lit(MAX_PLAUSIBLE_HOURS)
    )
    return (F.col("dropoff_ts") > F.col("pickup_ts")) & (
        F.col("dropoff_ts") <= max_dropoff_ts
    )


def preview_clean_trips(
    spark: SparkSession, data_dir: str, rows: int = 1000
) -> DataFrame:
    """Return up to ``rows`` arbitrary cleaned trips for inspection before a full load."""
    raw_trips = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    return clean_trips(raw_trips).limit(rows)
