"""Data profiling and row-level data quality checks for input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.functions.clock import is_valid_hour, is_valid_period, minutes_between
from fleetflow.functions.columns import all_not_null, explode_variants
from fleetflow.functions.zones import (
    dropoff_zone,
    is_valid_route_key,
    pickup_zone,
    route_key,
)
from fleetflow.operators.flows import FORECAST_HOUR_COLUMNS
from fleetflow.operators.reports import ORDER_COLUMNS, ORDER_KEY
from fleetflow.operators.routes import zone_links
from fleetflow.operators.trips import (
    ZONE_COLUMNS,
    clean_trips,
    cleaning_status,
    has_plausible_duration,
    with_zone_ids,
)
from fleetflow.session import broadcast_if_small, reliable_checkpoint
from fleetflow.sources.schemas import (
    RAW_TRIPS,
    ROUTE_FORECAST,
    STORED_ORDERS,
    ZONE_ROUTES,
)

DELIVERY_COLUMNS = ("pu_year", "pu_month")


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count and null count, computed in a single scan."""
    fields = dict(enumerate(df.schema.fields, start=1))
    # Rename columns by position to avoid quoting names that contain dots or backticks.
    renamed = df.toDF(*(f"c{ordinal}" for ordinal in fields))
    counts = renamed.agg(
        F.count("*").alias("row_count"),
        *(F.count(name).alias(name) for name in renamed.columns),
    )
    column_profiles = (
        {
            "ordinal": F.lit(ordinal),
            "column_name": F.lit(field.name),
            "data_type": F.lit(field.dataType.simpleString()),
            "row_count": "row_count",
            "null_count": F.col("row_count") - F.col(f"c{ordinal}"),
        }
        for ordinal, field in fields.items()
    )
    return counts.select(explode_variants(*column_profiles))


def summarize_deliveries(raw_trips: DataFrame) -> DataFrame:
    """Return the row count, pickup time range and out-of-month count per monthly delivery."""
    is_out_of_month = (F.year("pickup_ts") != F.col("pu_year")) | (
        F.month("pickup_ts") != F.col("pu_month")
    )
    return raw_trips.groupBy(*DELIVERY_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.min("pickup_ts").alias("first_pickup"),
        F.max("pickup_ts").alias("last_pickup"),
        F.count_if(is_out_of_month).alias("stray_rows"),
    )


def delivery_quality(raw_trips: DataFrame) -> DataFrame:
    """Count rows, exact duplicates and negative durations per delivery and cleaning status."""
    row_counts = raw_trips.groupBy(*raw_trips.columns).agg(F.count("*").alias("copies"))
    has_negative_duration = F.col("dropoff_ts") < F.col("pickup_ts")
    return row_counts.groupBy(*DELIVERY_COLUMNS, cleaning_status().alias("status")).agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.col("copies") - 1).alias("repeated"),
        F.sum(F.when(has_negative_duration, F.col("copies")).otherwise(0)).alias(
            "backwards"
        ),
    )


def forecast_problems(forecast: DataFrame, routes: DataFrame) -> DataFrame:
    """Return forecast rows that planning would skip or misuse, with their first failed check."""
    known_routes = routes.select(
        "route_key", F.isnotnull("avg_minutes").alias("has_minutes")
    )
    failure_reason = (
        F.when(~all_not_null(*forecast.columns), "null_field")
        .when(~is_valid_hour(*FORECAST_HOUR_COLUMNS), "bad_hour")
        .when(~is_valid_route_key(), "bad_key")
        .when(F.isnull("has_minutes"), "unknown_route")
        .when(~F.col("has_minutes"), "no_duration")
        .when(F.col("demand") < 0, "negative_demand")
        .when(F.col("is_repeated"), "repeated")
    )
    return (
        _flag_duplicates(forecast, ["route_key", *FORECAST_HOUR_COLUMNS])
        .join(broadcast_if_small(known_routes), "route_key", "left")
        .select(
            *forecast.columns,
            F.when(is_valid_route_key(), pickup_zone()).alias("pu_zone"),
            F.when(is_valid_route_key(), dropoff_zone()).alias("do_zone"),
            failure_reason.alias("problem"),
        )
        .filter(F.isnotnull("problem"))
    )


def order_problems(orders: DataFrame, routes: DataFrame) -> DataFrame:
    """Return orders that cannot be dispatched, with their first failed check."""
    links = zone_links(routes, origin="from_zone", destination="zone")
    failure_reason = (
        F.when(~all_not_null(*ORDER_COLUMNS), "null_field")
        .when(~is_valid_period("period"), "bad_hour")
        .when(F.col("qty") <= 0, "no_vehicles")
        .when(F.col("zone") == F.col("from_zone"), "same_zone")
        .when(F.isnull("has_route"), "no_route")
        .when(F.col("is_repeated"), "repeated")
    )
    return (
        _flag_duplicates(orders, ORDER_KEY)
        .join(links.withColumn("has_route", F.lit(True)), ["zone", "from_zone"], "left")
        .select(*ORDER_COLUMNS, failure_reason.alias("problem"))
        .filter(F.isnotnull("problem"))
    )


def describe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw trip column types and null counts, using the schema stored in the files."""
    return describe_columns(spark.read.parquet(f"{data_dir}/raw_trips.parquet"))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of the delay, in months, between pickup and data delivery.

    This shows how far back stored counts must be restated for late-arriving data. A negative
    delay indicates an incorrect timestamp.
    """
    raw_trips = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")

    years_late = F.col("pu_year").cast("long") - F.year("pickup_ts")
    months_late = 12 * years_late + F.col("pu_month") - F.month("pickup_ts")
    counts = (
        raw_trips.filter(F.isnotnull("pickup_ts"))
        .groupBy(months_late.alias("months_late"))
        .agg(F.count("*").alias("row_count"))
    )
    return counts.withColumn(
        "share", F.col("row_count") / counts.agg(F.sum("row_count")).scalar()
    )


def outlier_trips(spark: SparkSession, data_dir: str, factor: float = 5) -> DataFrame:
    """Return trips that pass cleaning but are outliers for their route.

    Outliers have an implausible duration, or exceed ``factor`` times the route's average
    distance or duration. They distort route averages.
    """
    raw_trips = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw_trips))
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")

    duration_minutes = minutes_between("pickup_ts", "dropoff_ts")
    outlier_reason = (
        F.when(~has_plausible_duration(), "broken_clock")
        .when(F.col("distance") > factor * F.col("avg_distance"), "too_far")
        .when(
            duration_minutes > factor * F.col("avg_minutes").cast("double"), "too_slow"
        )
    )
    return (
        trips.withColumn("route_key", route_key())
        .join(broadcast_if_small(routes.drop(*ZONE_COLUMNS)), "route_key", "left")
        .withColumn("problem", outlier_reason)
        .filter(F.isnotnull("problem"))
    )


def validate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the forecast and return its invalid rows, each with a failure reason."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    return forecast_problems(forecast, routes)


def validate_stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored orders and return the invalid ones, each with a failure reason."""
    orders = spark.read.schema(STORED_ORDERS).parquet(
        f"{data_dir}/stored_orders.parquet"
    )
    orders = orders.withColumnsRenamed({"fcst_period": "period", "zone_id": "zone"})
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    return order_problems(orders, routes)


def _flag_duplicates(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Add ``is_repeated``: true for duplicate keys that contain no nulls, otherwise null.

    Duplicate keys are checkpointed before the join because Spark's skew join optimization only
    applies between plain shuffles, not when one side is already aggregated by the join key.
    """
    duplicate_keys = reliable_checkpoint(
        df.filter(all_not_null(*key_columns))
        .groupBy(*key_columns)
        .agg((F.count("*") > 1).alias("is_repeated"))
        .filter(F.col("is_repeated"))
    )
    return df.join(duplicate_keys, key_columns, "left")
