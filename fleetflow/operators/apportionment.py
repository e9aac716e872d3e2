"""Apportionment of zone-level forecasts into integer trip counts per route."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.clock import is_valid_hour
from fleetflow.functions.columns import all_not_null, integer_divide
from fleetflow.operators.flows import FORECAST_HOUR_COLUMNS


def split_by_route(zone_forecast: DataFrame, route_demand: DataFrame) -> DataFrame:
    """Split each zone-hour's ``demand`` across its routes, weighted by pickups at that hour of day.

    ``zone_forecast`` has the forecast hour columns, ``zone`` and ``demand``. Rows with a null or an
    invalid hour are dropped, and the rest are summed per zone-hour. The largest remainder method
    preserves each total: shares are rounded down, then the remaining trips go one each to the
    routes with the largest remainders, with ties broken by the lower ``route_key``.

    Returns the hour columns, ``zone``, ``route_key`` and ``demand`` for each positive share. If a
    zone has no pickup history for that hour, its total is returned with a null ``route_key``.
    """
    zone_hour_key = [*FORECAST_HOUR_COLUMNS, "zone"]
    totals = (
        zone_forecast.filter(
            all_not_null("zone", "demand") & is_valid_hour(*FORECAST_HOUR_COLUMNS)
        )
        .groupBy(zone_hour_key)
        .agg(F.sum("demand").alias("total"))
        .filter(F.col("total") > 0)
    )
    # A zone has at most a thousand routes, so window partitions do not grow with trip volume.
    profile_window = Window.partitionBy("zone", "fcst_hour")
    route_profile = (
        route_demand.groupBy("zone", F.col("hour").alias("fcst_hour"), "route_key")
        .agg(F.sum("demand").alias("pickups"))
        .withColumn("all_pickups", F.sum("pickups").over(profile_window))
        .withColumn(
            "place",
            F.row_number().over(profile_window.orderBy(F.desc("pickups"), "route_key")),
        )
    )

    # No route gets more trips than a busier one, so n trips can only go to the top n routes.
    is_eligible = F.isnull("place") | (F.col("place") <= F.col("total"))
    quota_numerator = F.col("total").cast("decimal(19,0)") * F.col("pickups").cast(
        "decimal(18,0)"
    )
    share_window = Window.partitionBy(zone_hour_key)
    unallocated = F.col("total") - F.sum("whole").over(share_window)
    remainder_rank = F.row_number().over(
        share_window.orderBy(F.desc("remainder"), "route_key")
    )
    share = F.coalesce(
        F.col("whole") + (remainder_rank <= unallocated).cast("long"), "total"
    )
    return (
        totals.join(route_profile, ["zone", "fcst_hour"], "left")
        .filter(is_eligible)
        .withColumn("whole", integer_divide(quota_numerator, F.col("all_pickups")))
        .withColumn("remainder", (quota_numerator % F.col("all_pickups")).cast("long"))
        .select(*zone_hour_key, "route_key", share.alias("demand"))
        .filter(F.col("demand") > 0)
    )
