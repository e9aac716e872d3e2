"""Route tables built from trips or manual uploads, and the zone-to-borough lookup.

Functions that take ``trips`` expect numeric zone ids, as returned by :func:`with_zone_ids`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.functions.clock import seconds_between
from fleetflow.functions.columns import integer_divide
from fleetflow.functions.exact_sums import (
    DIGITS,
    exponent_band,
    digit_sums,
    mean_from_bands,
)
from fleetflow.functions.zones import is_valid_zone, route_key, parse_zone_strict
from fleetflow.operators.trips import (
    ZONE_COLUMNS,
    clean_trips,
    has_plausible_duration,
    is_valid_distance,
    with_zone_ids,
)
from fleetflow.session import broadcast_if_small
from fleetflow.sources.schemas import BOROUGHS, RAW_TRIPS, RAW_ZONES, ROUTE_DISTANCES

ROUTE_SUM_COLUMNS = ("trips", *DIGITS, "timed_trips", "seconds")


def route_distances(trips: DataFrame) -> DataFrame:
    """Return ``(route_key, pu_zone, do_zone, avg_distance)``. The average includes outliers."""
    return routes_from_totals(route_totals(trips)).drop("avg_minutes")


def route_totals(trips: DataFrame) -> DataFrame:
    """Compute exact ``ROUTE_SUM_COLUMNS`` totals per route and distance exponent band."""
    seconds = F.when(
        has_plausible_duration(), seconds_between("pickup_ts", "dropoff_ts")
    )
    return (
        trips.withColumn("band", exponent_band("distance"))
        .groupBy(*ZONE_COLUMNS, "band")
        .agg(
            F.count("*").alias("trips"),
            *digit_sums("distance"),
            F.count(seconds).alias("timed_trips"),
            F.sum(seconds).alias("seconds"),
        )
    )


def update_route_totals(
    totals: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Incrementally update ``totals`` for added and removed trips, with no rounding error."""
    retractions = route_totals(removed).withColumns(
        {name: -F.col(name) for name in ROUTE_SUM_COLUMNS}
    )
    return (
        totals.unionByName(route_totals(added))
        .unionByName(retractions)
        .groupBy(*ZONE_COLUMNS, "band")
        .agg(*(F.sum(name).alias(name) for name in ROUTE_SUM_COLUMNS))
        .filter(F.col("trips") > 0)
    )


def routes_from_totals(totals: DataFrame) -> DataFrame:
    """Build the route table from aggregated trip ``totals``.

    Distances are bitwise identical regardless of how the trips were partitioned or ordered.
    """
    minutes = integer_divide(F.sum("seconds"), 60 * F.nullifzero(F.sum("timed_trips")))
    route_averages = totals.groupBy(*ZONE_COLUMNS).agg(
        mean_from_bands("trips").alias("avg_distance"),
        minutes.cast("int").alias("avg_minutes"),
    )
    return route_averages.select(route_key().alias("route_key"), "*")


def validate_route_zones(cleaned_trips: DataFrame) -> DataFrame:
    """Strictly parse zone strings and compute the trip count and average distance per route.

    Invalid ids become null, with the raw value kept in ``pu_refused`` or ``do_refused``, so a
    single scan serves both :func:`valid_route_distances` and :func:`rejected_zone_values`.
    """
    parsed_trips = cleaned_trips.select(
        "distance",
        F.col("pu_zone").alias("pu_text"),
        F.col("do_zone").alias("do_text"),
        *(parse_zone_strict(name).alias(name) for name in ZONE_COLUMNS),
    )
    return parsed_trips.groupBy(
        *ZONE_COLUMNS,
        F.when(F.isnull("pu_zone"), F.col("pu_text")).alias("pu_refused"),
        F.when(F.isnull("do_zone"), F.col("do_text")).alias("do_refused"),
    ).agg(F.count("*").alias("trips"), F.avg("distance").alias("avg_distance"))


def valid_route_distances(route_stats: DataFrame) -> DataFrame:
    """Like :func:`route_distances`, but only for trips where both zone ids are valid."""
    routes = route_stats.select(
        route_key().alias("route_key"), *ZONE_COLUMNS, "avg_distance"
    )
    return routes.filter(F.isnotnull("route_key"))


def rejected_zone_values(route_stats: DataFrame) -> DataFrame:
    """Return each invalid zone value and its trip count as ``(zone_text, trips)``."""
    rejected_values = F.array_distinct(
        F.array_compact(F.array("pu_refused", "do_refused"))
    )
    return (
        route_stats.select(F.explode(rejected_values).alias("zone_text"), "trips")
        .groupBy("zone_text")
        .agg(F.sum("trips").alias("trips"))
    )


def zone_links(routes: DataFrame, origin: str, destination: str) -> DataFrame:
    """Return one ``avg_distance`` per zone pair, aliasing zones to ``origin`` and ``destination``.

    Pairs listed under multiple route keys are deduplicated to the smallest distance, nulls
    first, so joining on the pair never duplicates an order.
    """
    has_no_nulls = F.count("avg_distance") == F.count("*")
    return (
        broadcast_if_small(routes)
        .groupBy(F.col("pu_zone").alias(origin), F.col("do_zone").alias(destination))
        .agg(F.when(has_no_nulls, F.min("avg_distance")).alias("avg_distance"))
    )


def is_valid_upload() -> Column:
    """Check that an uploaded row has valid zones, a matching route key and a valid distance."""
    is_valid = F.when(
        is_valid_zone("pu_zone") & is_valid_zone("do_zone"),
        F.col("route_key") == route_key(),
    ) & is_valid_distance("avg_distance")
    return F.coalesce(is_valid, F.lit(False))


def uploaded_distances(uploads: DataFrame) -> DataFrame:
    """Return the average distance per uploaded route, ignoring invalid rows."""
    return (
        uploads.filter(is_valid_upload())
        .groupBy("route_key", *ZONE_COLUMNS)
        .agg(F.avg("avg_distance").alias("avg_distance"))
    )


def upsert_distances(routes: DataFrame, distances: DataFrame) -> DataFrame:
    """Upsert ``distances`` into a route table, recording each row's change type in ``change``.

    Existing routes keep their zones and ``avg_minutes``. New routes have null ``avg_minutes``.
    """
    target = routes.alias("old")
    source = distances.alias("new")
    return target.join(source, "route_key", "full").select(
        "route_key",
        F.coalesce("old.pu_zone", "new.pu_zone").alias("pu_zone"),
        F.coalesce("old.do_zone", "new.do_zone").alias("do_zone"),
        F.coalesce("new.avg_distance", "old.avg_distance").alias("avg_distance"),
        "old.avg_minutes",
        F.when(F.isnull("old.route_key"), "inserted")
        .when(F.isnotnull("new.route_key"), "updated")
        .alias("change"),
    )


def match_boroughs(raw_zones: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Join zones to boroughs on borough name, ignoring case, accents and trailing spaces.

    Returns ``(zone, borough_id)``. Unmatched zones are dropped; duplicate zones and ambiguous
    names produce multiple rows.
    """
    join_key = F.collate(F.rtrim("borough"), "UNICODE_CI_AI").alias("name")
    zones = raw_zones.select(F.col("zone_id").alias("zone"), join_key)
    return zones.join(boroughs.select("borough_id", join_key), "name").drop("name")


def planning_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the planning route table from observed trip distances and durations.

    ``avg_minutes`` includes only plausible durations, since one bad timestamp could shift all of
    a route's arrivals into another year. It is null for routes with no plausible duration.
    """
    raw_trips = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    return routes_from_totals(route_totals(with_zone_ids(clean_trips(raw_trips))))


def route_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's average duration in whole minutes, over all cleaned trips."""
    raw_trips = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw_trips))

    return trips.groupBy(*ZONE_COLUMNS).agg(
        F.count("*").alias("trips"),
        _mean_whole_minutes(seconds_between("pickup_ts", "dropoff_ts")).alias(
            "avg_minutes"
        ),
    )


def reconcile_uploaded_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare uploaded route distances with those observed in trips.

    Returns one row for each zone pair present in either source.
    """
    raw_trips = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw_trips))
    uploads = spark.read.schema(ROUTE_DISTANCES).parquet(
        f"{data_dir}/route_uploads.parquet"
    )

    observed = trips.select(*ZONE_COLUMNS, F.col("distance").alias("observed"))
    uploaded = (
        uploads.filter(is_valid_distance("avg_distance"))
        .select(*ZONE_COLUMNS, F.col("avg_distance").alias("uploaded"))
        .dropna()
    )
    return (
        observed.unionByName(uploaded, allowMissingColumns=True)
        .groupBy(*ZONE_COLUMNS)
        .agg(
            F.count("observed").alias("trips"),
            F.count("uploaded").alias("uploads"),
            F.avg("observed").alias("observed_distance"),
            F.avg("uploaded").alias("uploaded_distance"),
        )
        .withColumn("ratio", F.try_divide("uploaded_distance", "observed_distance"))
    )


def zone_borough_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each zone to a borough id using its free-text borough name."""
    zones = spark.read.schema(RAW_ZONES).parquet(f"{data_dir}/raw_zones.parquet")
    boroughs = spark.read.schema(BOROUGHS).parquet(f"{data_dir}/boroughs.parquet")
    return match_boroughs(zones, boroughs)


def _mean_whole_minutes(seconds: Column) -> Column:
    return integer_divide(F.sum(seconds), 60 * F.nullifzero(F.count(seconds)))
