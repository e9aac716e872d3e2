"""Greedy allocation of vehicles to each deficit from the nearest surplus (donor) zones.

Each deficit is allocated independently against every donor's full surplus, so the same vehicles
can be allocated more than once. :func:`overcommitted_donors` reports where that happens;
:mod:`fleetflow.operators.stock_allocation` provides strategies that prevent it.

Cost scales with the number of hours and routes, not with the number of trips or forecast rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fleetflow.operators.balance import ZONE_HOUR_KEY, zone_balance
from fleetflow.operators.flows import projected_flows
from fleetflow.operators.routes import zone_links
from fleetflow.session import broadcast_if_small, repartition_for_parallelism
from fleetflow.sources.schemas import ROUTE_FORECAST, ZONE_ROUTES

# Number of routes in the first round of the donor search, and the multiplier for each later round.
FIRST_ROUND_ROUTES = 16
ROUND_GROWTH_FACTOR = 4

_DRAWS_TYPE = "array<struct<from_zone bigint, surplus bigint, avg_distance double, needed bigint>>"


def donor_candidates(balance: DataFrame, routes: DataFrame) -> DataFrame:
    """Pair each deficit with all surplus zones in the same hour that have a route to it.

    The balance is shuffled once, by period. Each deficit-donor pair then takes one route lookup,
    and the candidates need no further shuffle, even for ranking.
    """
    return _with_inbound_donors(_deficits_with_donors(balance), routes).drop(
        "is_linked"
    )


def with_donor_rank(candidates: DataFrame) -> DataFrame:
    """Add ``donor_rank``, starting at 1 for each deficit's nearest donor."""
    return candidates.withColumn(
        "donor_rank", F.row_number().over(_nearest_donor_window())
    )


def nearest_draws(candidates: DataFrame) -> DataFrame:
    """Allocate from the nearest candidates first and return those used, with their ``qty``.

    ``needed`` is the remaining deficit before each allocation: the deficit minus the running sum
    of the surplus of all nearer donors.
    """
    preceding_rows = _nearest_donor_window().rowsBetween(Window.unboundedPreceding, -1)
    remaining = F.col("deficit") - F.coalesce(
        F.sum("surplus").over(preceding_rows), F.lit(0)
    )
    return (
        candidates.withColumn("needed", remaining)
        .filter(F.col("needed") > 0)
        .withColumn("qty", F.least("surplus", "needed"))
    )


def fill_deficits(balance: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute :func:`nearest_draws` for all deficits without materializing every candidate.

    Each zone's inbound routes are sorted once and reused for all hours. They are searched for the
    hour's donors in rounds of increasing size, nearest first, until the deficit is filled.
    """

    def remaining_deficit(allocations: Column) -> Column:
        last = F.try_element_at(allocations, F.lit(-1))
        return F.coalesce(last["needed"] - last["surplus"], F.col("deficit"))

    def allocate_from_donor(acc: Column, donor: Column) -> Column:
        surplus = _lookup_value(donor, "donors", "surpluses")
        distance = _lookup_value(donor, "origins", "distances")
        allocation = F.array(
            F.struct(donor, surplus, distance, remaining_deficit(acc))
        ).cast(_DRAWS_TYPE)
        return F.when(remaining_deficit(acc) > 0, F.concat(acc, allocation)).otherwise(
            acc
        )

    def allocate_round(acc: Column, origins: Column) -> Column:
        extended = F.aggregate(
            F.array_intersect(origins, "donors"), acc, allocate_from_donor
        )
        return F.when(remaining_deficit(acc) > 0, extended).otherwise(acc)

    all_allocations = F.aggregate("rounds", F.array().cast(_DRAWS_TYPE), allocate_round)
    return (
        _deficits_with_donors(balance)
        .filter(F.size("donors") > 0)
        .join(_inbound_search_rounds(routes), "zone")
        .select(*ZONE_HOUR_KEY, "deficit", F.inline(all_allocations))
        .select(
            *ZONE_HOUR_KEY, "from_zone", "deficit", "surplus", "avg_distance", "needed"
        )
        .withColumn("qty", F.least("surplus", "needed"))
    )


def unmet_deficits(balance: DataFrame, routes: DataFrame) -> DataFrame:
    """Return deficits that exceed their total reachable surplus, which orders alone do not show."""
    reachable_qty = F.when(F.col("is_linked"), F.col("surplus"))
    return (
        _with_inbound_donors(_deficits_with_donors(balance), routes, how="left")
        .groupBy(*ZONE_HOUR_KEY, "deficit")
        .agg(
            F.count(reachable_qty).alias("donors"),
            F.zeroifnull(F.sum(reachable_qty)).alias("reachable"),
        )
        .withColumn("unmet", F.col("deficit") - F.col("reachable"))
        .filter(F.col("unmet") > 0)
    )


def overcommitted_donors(allocations: DataFrame) -> DataFrame:
    """Return donors whose total allocations in an hour exceed their surplus."""
    return (
        allocations.groupBy("period", "from_zone", "surplus")
        .agg(F.count("*").alias("recipients"), F.sum("qty").alias("promised"))
        .withColumn("excess", F.col("promised") - F.col("surplus"))
        .filter(F.col("excess") > 0)
    )


def rank_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate donor zones for each forecast deficit, nearest first."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    balance = zone_balance(projected_flows(forecast, routes))
    return with_donor_rank(donor_candidates(balance, routes))


def allocate_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate vehicles to each forecast deficit from the nearest surplus zones."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    balance = zone_balance(projected_flows(forecast, routes))
    return fill_deficits(balance, routes).select(
        *ZONE_HOUR_KEY, "from_zone", "needed", "qty"
    )


def unmet_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast deficits that exceed the combined surplus of all reachable donors."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    balance = zone_balance(projected_flows(forecast, routes))
    return unmet_deficits(balance, routes)


def donor_overcommitment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return donor zones whose surplus the plan over-allocates across multiple recipients."""
    forecast = spark.read.schema(ROUTE_FORECAST).parquet(
        f"{data_dir}/route_forecast.parquet"
    )
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    balance = zone_balance(projected_flows(forecast, routes))
    return overcommitted_donors(fill_deficits(balance, routes))


def _deficits_with_donors(balance: DataFrame) -> DataFrame:
    """Return each deficit with parallel arrays of its hour's ``donors`` and their ``surpluses``.

    The arrays have at most one entry per zone, regardless of trip volume.
    """
    period_window = Window.partitionBy("period")
    donor = F.when(F.isnotnull("surplus"), F.col("zone"))
    imbalanced = balance.filter(F.isnotnull("surplus") | F.isnotnull("deficit"))
    return (
        repartition_for_parallelism(imbalanced, "period")
        .select(
            *ZONE_HOUR_KEY,
            "deficit",
            F.collect_list(donor).over(period_window).alias("donors"),
            F.collect_list("surplus").over(period_window).alias("surpluses"),
        )
        .filter(F.isnotnull("deficit"))
    )


def _with_inbound_donors(
    deficits: DataFrame, routes: DataFrame, how: str = "inner"
) -> DataFrame:
    links = zone_links(routes, origin="from_zone", destination="zone")
    donors = F.inline_outer(F.arrays_zip("donors", "surpluses")).alias(
        "from_zone", "surplus"
    )
    return (
        deficits.select(*ZONE_HOUR_KEY, "deficit", donors)
        .join(links.withColumn("is_linked", F.lit(True)), ["zone", "from_zone"], how)
        .select(
            *ZONE_HOUR_KEY,
            "from_zone",
            "deficit",
            "surplus",
            "avg_distance",
            "is_linked",
        )
    )


def _inbound_search_rounds(routes: DataFrame) -> DataFrame:
    """Collect each zone's inbound ``origins`` and ``distances``, nearest first.

    ``rounds`` splits the origins into search batches, deduplicated to keep the first occurrence.
    """
    sorted_inbound = F.sort_array(F.collect_list(F.struct("avg_distance", "pu_zone")))
    distinct_origins = F.array_distinct("origins")

    def slice_origins(round_index: Column) -> Column:
        length = (FIRST_ROUND_ROUTES * F.pow(ROUND_GROWTH_FACTOR, round_index)).cast(
            "int"
        )
        offset = ((length - FIRST_ROUND_ROUTES) / (ROUND_GROWTH_FACTOR - 1)).cast("int")
        return F.slice(distinct_origins, offset + 1, length)

    last_round = F.ceil(
        F.log(
            float(ROUND_GROWTH_FACTOR), F.ceil(F.size("origins") / FIRST_ROUND_ROUTES)
        )
    )
    return (
        broadcast_if_small(routes)
        .groupBy(F.col("do_zone").alias("zone"))
        .agg(sorted_inbound.alias("inbound"))
        .select("zone", "inbound.pu_zone", "inbound.avg_distance")
        .toDF("zone", "origins", "distances")
        .withColumn(
            "rounds", F.transform(F.sequence(F.lit(0), last_round), slice_origins)
        )
    )


def _lookup_value(key: Column, keys_col: str, values_col: str) -> Column:
    return F.element_at(values_col, F.array_position(keys_col, key).cast("int"))


def _nearest_donor_window() -> WindowSpec:
    return Window.partitionBy(*ZONE_HOUR_KEY).orderBy(
        F.asc_nulls_first("avg_distance"), "from_zone"
    )
