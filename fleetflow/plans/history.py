"""Load observed trip history from raw deliveries into the tables used by models and reports.

Each table derived from the stored trips records the upstream version it was built from. Updates are
therefore incremental: they read only changed trip batches and rewrite only the affected months. An
interrupted update is completed by the next run.
"""

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.defaults import HISTORY_WINDOW
from fleetflow.functions.clock import TimeWindow
from fleetflow.functions.zones import dropoff_zone, pickup_zone
from fleetflow.operators import routes
from fleetflow.operators.flows import (
    count_flows,
    route_demand,
    route_supply,
    trip_flows,
)
from fleetflow.operators.quality import delivery_quality
from fleetflow.operators.trips import (
    STATUS_KEPT,
    TRIP_COLUMNS,
    ZONE_COLUMNS,
    clean_trips,
    cleaning_status,
    with_zone_ids,
)
from fleetflow.plans.ingest import TripSource, load_source, read_trips_in_window
from fleetflow.plans.maintenance import store_routes
from fleetflow.plans.route_pairs import (
    pair_deficit,
    pair_surplus,
    route_load_histograms,
)
from fleetflow.session import reliable_checkpoint, computed_once
from fleetflow.sources import layout
from fleetflow.sources.catalog import compute_control_totals, publish_permanent_view
from fleetflow.sources.schemas import BOROUGHS, RAW_TRIPS, RAW_ZONES
from fleetflow.sources.tables import StoredTable
from fleetflow.sources.warehouse import Warehouse

# A directory of monthly deliveries, or a sequence of source definitions.
Sources = str | Sequence[TripSource]

OPEN_WINDOW = TimeWindow(HISTORY_WINDOW.start, datetime.max)

# The six history tables, each mapped to the column summed for its control total.
HISTORY_TABLES = {
    layout.TRIPS: None,
    layout.ROUTES: None,
    layout.ROUTE_DEMAND: "demand",
    layout.ROUTE_SUPPLY: "supply",
    layout.PAIR_SURPLUS: "surplus",
    layout.PAIR_DEFICIT: "deficit",
}


def update_history(
    warehouse: Warehouse,
    sources: Sources,
    window: TimeWindow | None = None,
    afresh: bool = False,
) -> None:
    """Incrementally update trips, routes, route demand and route supply from ``sources``.

    The result matches a full rebuild. Trips from unlisted sources are preserved. Demand and supply
    cover the pickups within ``window``, which defaults to the warehouse's stored window.
    """
    if isinstance(sources, str):
        sources = [TripSource.of_deliveries(warehouse.spark, sources)]
    for source in sources:
        load_source(warehouse, source, afresh)
    if not warehouse.table(layout.TRIPS).exists():
        raise LookupError(f"No trips have been loaded into {warehouse.location}")
    _update_routes(warehouse)
    _update_hourly_counts(
        warehouse, window or get_stored_window(warehouse) or OPEN_WINDOW
    )


def build_history(
    warehouse: Warehouse, sources: Sources, window: TimeWindow | None = None
) -> None:
    """Fully rebuild and register all six history tables, which also repairs corrupted ones."""
    update_history(warehouse, sources, window, afresh=True)
    _update_route_pairs(warehouse)


def resume_history(
    warehouse: Warehouse, sources: Sources, window: TimeWindow | None = None
) -> set[str]:
    """Complete or update all six history tables; return the names of those already up to date."""
    tables = [warehouse.table(spec) for spec in HISTORY_TABLES]
    old_versions = {table: table.version_mark() for table in tables}
    update_history(warehouse, sources, window)
    _update_route_pairs(warehouse)
    return {
        table.spec.name
        for table in tables
        if table.version_mark() == old_versions[table]
    }


def get_stored_window(warehouse: Warehouse) -> TimeWindow | None:
    """Return the pickup time window covered by the stored route demand, if any."""
    marker = warehouse.table(layout.ROUTE_DEMAND).marks().get("window")
    return (
        TimeWindow(*map(datetime.fromisoformat, marker.split(" to ")))
        if marker
        else None
    )


def read_demand_history(warehouse: Warehouse, window: TimeWindow) -> DataFrame:
    """Return route demand within ``window``, even if it extends beyond the stored window.

    Pickups outside the stored window are aggregated from the stored trips without modifying any
    table. An hour that spans a boundary of the stored window may be split across two rows.
    """
    stored_window = get_stored_window(warehouse)
    epsilon = timedelta.resolution
    gaps = []
    if window.start < stored_window.start:
        gaps.append(TimeWindow(window.start, stored_window.start - epsilon))
    if window.end > stored_window.end:
        gaps.append(TimeWindow(stored_window.end + epsilon, window.end))
    history = warehouse.table(layout.ROUTE_DEMAND).read()
    for gap in gaps:
        trips = with_zone_ids(read_trips_in_window(warehouse, gap))
        history = history.unionByName(route_demand(trip_flows(trips)))
    return history.filter(window.contains("period_ts"))


def build_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the mean trip distance for each ordered zone pair, keyed by route key."""
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw))
    return Warehouse.scratch(spark).store(
        layout.ROUTE_DISTANCES, routes.route_distances(trips)
    )


def route_distances_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean route distances, rejecting invalid zone ids instead of mapping them to zone 0."""
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    return strict_route_distances(Warehouse.scratch(spark), clean_trips(raw))


def quarantine_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid and rejected trips separately, and report data quality per monthly delivery."""
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    return quarantine_trips(Warehouse.scratch(spark), raw)


def publish_history_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven history views for SQL users, and return the row count of each."""
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    zones = spark.read.schema(RAW_ZONES).parquet(f"{data_dir}/raw_zones.parquet")
    boroughs = spark.read.schema(BOROUGHS).parquet(f"{data_dir}/boroughs.parquet")
    return publish_views(raw, zones, boroughs, HISTORY_WINDOW)


def publish_views(
    raw: DataFrame, zones: DataFrame, boroughs: DataFrame, window: TimeWindow
) -> DataFrame:
    """Register the history views as temporary views, and return their ``(view_name, row_count)``.

    The views are not materialized, so they reflect rows added to the underlying tables later.
    """
    spark = raw.sparkSession
    trips = with_zone_ids(clean_trips(raw)).filter(window.contains("pickup_ts"))
    count_flows(trips).createOrReplaceTempView("flows")
    flows = spark.table("flows")
    loads = route_load_histograms(flows)
    views = {
        "route_demand": route_demand(flows),
        "route_supply": route_supply(flows),
        "pair_surplus": pair_surplus(loads),
        "pair_deficit": pair_deficit(loads),
        "route_distances": routes.valid_route_distances(
            routes.validate_route_zones(clean_trips(raw))
        ),
        "zone_lookup": routes.match_boroughs(zones, boroughs),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    with computed_once(flows):
        counts = reduce(
            DataFrame.unionByName,
            [compute_control_totals(spark, name) for name in ("flows", *views)],
        )
        return reliable_checkpoint(
            counts.select(F.col("name").alias("view_name"), "row_count")
        )


def hourly_route_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store observed pickups per hour and route as training data for demand models."""
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw)).filter(HISTORY_WINDOW.contains("pickup_ts"))
    return Warehouse.scratch(spark).store(
        layout.ROUTE_DEMAND, route_demand(trip_flows(trips))
    )


def hourly_route_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store observed drop-offs per hour and route."""
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw)).filter(HISTORY_WINDOW.contains("pickup_ts"))
    return Warehouse.scratch(spark).store(
        layout.ROUTE_SUPPLY, route_supply(trip_flows(trips))
    )


def _get_incremental_base_version(trips: StoredTable, downstream: StoredTable) -> int:
    """Return the trips version ``downstream`` was built from, or 0 if trips were rebuilt since."""
    version = trips.version_in(downstream)
    return version if version >= int(trips.marks().get("rebuilt", 0)) else 0


def _read_changed_trips(
    trips: StoredTable, base_version: int
) -> tuple[DataFrame, DataFrame]:
    """Return the current and previous rows of the batches changed since ``base_version``."""
    batches = trips.changed_since(base_version)
    return with_zone_ids(trips.read(batches)), with_zone_ids(
        trips.read(batches, base_version)
    )


def _update_routes(warehouse: Warehouse) -> None:
    trips = warehouse.table(layout.TRIPS)
    totals = warehouse.table(layout.ROUTE_TOTALS)
    markers = trips.version_mark()
    if not totals.is_done(markers):
        if base_version := _get_incremental_base_version(trips, totals):
            new_totals = routes.update_route_totals(
                totals.read(), *_read_changed_trips(trips, base_version)
            )
        else:
            new_totals = routes.route_totals(with_zone_ids(trips.read()))
        totals.overwrite(new_totals, markers)
    if not warehouse.table(layout.ROUTES).is_done(markers):
        store_routes(warehouse, routes.routes_from_totals(totals.read()), markers)


def _update_hourly_counts(warehouse: Warehouse, window: TimeWindow) -> None:
    """Update route demand and supply with the count deltas (new minus old) of changed batches."""
    trips = warehouse.table(layout.TRIPS)
    markers = trips.version_mark() | {"window": f"{window.start} to {window.end}"}
    flow_deltas = {}
    for spec, aggregate, measure_name in (
        (layout.ROUTE_DEMAND, route_demand, "demand"),
        (layout.ROUTE_SUPPLY, route_supply, "supply"),
    ):
        table = warehouse.table(spec)
        if table.is_done(markers):
            continue
        is_same_window = table.marks().get("window") == markers["window"]
        base_version = (
            _get_incremental_base_version(trips, table) if is_same_window else 0
        )
        if base_version not in flow_deltas:
            in_window = window.contains("pickup_ts")
            new, old = (
                count_flows(df.filter(in_window))
                for df in _read_changed_trips(trips, base_version)
            )
            retractions = old.withColumn("demand", -F.col("demand"))
            flows = new.unionByName(retractions).select(
                "pu_ts", "do_ts", *ZONE_COLUMNS, "demand"
            )
            flow_deltas[base_version] = reliable_checkpoint(flows)
        is_nonzero = F.col(measure_name) != 0
        deltas = aggregate(flow_deltas[base_version]).filter(is_nonzero)
        if base_version:
            table.add(
                reliable_checkpoint(deltas), [measure_name], markers, keep=is_nonzero
            )
        else:
            table.overwrite(deltas, markers)


def _update_route_pairs(warehouse: Warehouse) -> None:
    """Recompute route pair surplus and deficit for the months in which demand or supply changed."""
    demand = warehouse.table(layout.ROUTE_DEMAND)
    supply = warehouse.table(layout.ROUTE_SUPPLY)
    markers = demand.version_mark() | supply.version_mark()
    for spec, compare in (
        (layout.PAIR_SURPLUS, pair_surplus),
        (layout.PAIR_DEFICIT, pair_deficit),
    ):
        table = warehouse.table(spec)
        if table.is_done(markers):
            continue
        months = set()
        for upstream in (demand, supply):
            months |= upstream.changed_since(upstream.version_in(table))
        outbound = demand.read(months).withColumnRenamed("period_ts", "pu_ts")
        inbound = supply.read(months).withColumnsRenamed(
            {"period_ts": "do_ts", "supply": "demand"}
        )
        endpoints = outbound.unionByName(inbound, allowMissingColumns=True).withColumns(
            {"pu_zone": pickup_zone(), "do_zone": dropoff_zone()}
        )
        # Range-partition by time before exploding the pairs to avoid shuffling the expanded rows.
        loads = route_load_histograms(endpoints, summed=True).repartitionByRange(
            "period", "zone"
        )
        table.replace_partitions(months, compare(loads), markers)


def summarize_history(
    warehouse: Warehouse, reused: Collection[str] | None = None
) -> DataFrame:
    """Return each history table's row count and control total, flagging those in ``reused``."""
    counts = [
        compute_control_totals(
            warehouse.spark, warehouse.name_of(spec.name), measure_name
        )
        for spec, measure_name in HISTORY_TABLES.items()
    ]
    summary = reduce(DataFrame.unionByName, counts).withColumnRenamed(
        "name", "table_name"
    )
    if reused is None:
        return summary
    return summary.withColumn("reused", F.col("table_name").isin(list(reused)))


def strict_route_distances(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Return mean distances for trips with two valid zone ids, and store rejected zone values."""
    validated = reliable_checkpoint(routes.validate_route_zones(trips))
    warehouse.table(layout.REFUSED_ZONES).overwrite(
        routes.rejected_zone_values(validated)
    )
    return routes.valid_route_distances(validated)


def quarantine_trips(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Store valid and rejected trips separately, then store and return a delivery quality report.

    A single scan of ``raw`` writes one partition per status, exposed as the ``kept_trips`` and
    ``quarantined_trips`` views. Rejected rows are unchanged. Notes can be long, so they are nulled
    in valid rows, and duplicates are detected by the note's SHA-256 plus the other nine columns.
    """
    screened = warehouse.table(layout.SCREENED_TRIPS)
    screened.overwrite(
        raw.withColumn("status", cleaning_status())
        .withColumn("note_digest", F.sha2("meter_note", 256))
        .withColumn(
            "meter_note", F.when(F.col("status") != STATUS_KEPT, F.col("meter_note"))
        )
    )
    for view, columns, comparison in (
        ("kept_trips", ", ".join(TRIP_COLUMNS), "="),
        ("quarantined_trips", "* EXCEPT (note_digest)", "<>"),
    ):
        query = f"SELECT {columns} FROM $db.{screened.spec.name} WHERE status {comparison} '{STATUS_KEPT}'"
        publish_permanent_view(warehouse.spark, warehouse.database, view, query)
    report = delivery_quality(screened.read().drop("meter_note", "status"))
    return warehouse.store(layout.DELIVERY_QUALITY, report)
