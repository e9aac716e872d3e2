"""Keep stored tables up to date with new deliveries, late-arriving trips and uploads."""

import logging
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.functions.clock import PeriodRange
from fleetflow.operators.flows import route_demand, trip_flows, zone_demand
from fleetflow.operators.routes import (
    is_valid_upload,
    uploaded_distances,
    upsert_distances,
)
from fleetflow.operators.trips import clean_trips, with_zone_ids
from fleetflow.plans.ingest import TripSource, load_source, read_trips_in_window
from fleetflow.session import reliable_checkpoint
from fleetflow.sources import catalog, layout
from fleetflow.sources.deliveries import (
    Delivery,
    delivery_fingerprints,
    read_deliveries,
)
from fleetflow.sources.schemas import ROUTE_DISTANCES, ZONE_ROUTES
from fleetflow.sources.tables import CommitMarkers
from fleetflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UPLOADS_TABLE = "uploaded_routes"


class MergeCounts(NamedTuple):
    """Counts of routes updated and inserted by a merge, and of uploaded rows it rejected."""

    updated: int
    inserted: int
    refused: int


def merge_deliveries(
    warehouse: Warehouse, source_dir: str, deliveries: Iterable[Delivery] | None = None
) -> list[Delivery]:
    """Merge deliveries into the stored pickup counts per route and hour; return the new ones.

    Defaults to all deliveries under ``source_dir``. Already merged deliveries are skipped without
    being read. Late-arriving trips are added to the counts of the earlier months they belong to.

    This merge cannot retract counts, so it raises ``ValueError`` if a delivery's files have changed
    since it was merged. Use ``update_history`` for such corrections.
    """
    table = warehouse.table(layout.ROUTE_PICKUPS)
    fingerprints = delivery_fingerprints(warehouse.spark, source_dir)
    markers = table.marks()
    candidates = sorted(
        fingerprints if deliveries is None else fingerprints.keys() & set(deliveries)
    )
    if changed := [
        str(d)
        for d in candidates
        if markers.get(str(d), fingerprints[d]) != fingerprints[d]
    ]:
        raise ValueError(
            f"The files of the deliveries {changed} have changed since their merge"
        )
    new_deliveries = [
        delivery for delivery in candidates if str(delivery) not in markers
    ]
    if new_deliveries:
        raw = read_deliveries(warehouse.spark, source_dir, new_deliveries)
        trips = with_zone_ids(clean_trips(raw))
        pickups = route_demand(trip_flows(trips)).select(
            "period", "route_key", "demand"
        )
        table.add(
            reliable_checkpoint(pickups),
            ["demand"],
            {str(d): fingerprints[d] for d in new_deliveries},
        )
    return new_deliveries


def store_zone_pickups(warehouse: Warehouse, raw: DataFrame) -> None:
    """Overwrite the stored pickups per zone and hour with counts computed from ``raw``."""
    trips = with_zone_ids(clean_trips(raw))
    warehouse.table(layout.ZONE_PICKUPS).overwrite(zone_demand(trip_flows(trips)))


def restate_zone_pickups(
    warehouse: Warehouse, raw: DataFrame, periods: PeriodRange
) -> DataFrame:
    """Recompute ``periods`` from ``raw``, preserving all other periods, and return the table."""
    table = warehouse.table(layout.ZONE_PICKUPS)
    trips = with_zone_ids(clean_trips(raw)).filter(
        periods.hours().contains("pickup_ts")
    )
    table.replace_periods(periods, zone_demand(trip_flows(trips)))
    return table.read()


def restate_from_deliveries(
    warehouse: Warehouse, source_dir: str, periods: PeriodRange
) -> DataFrame:
    """Load the new files under ``source_dir``, and restate ``periods`` from the stored trips.

    Only batches with a pickup in the months of ``periods`` are scanned.
    """
    load_source(warehouse, TripSource.of_deliveries(warehouse.spark, source_dir))
    return restate_zone_pickups(
        warehouse, read_trips_in_window(warehouse, periods.hours()), periods
    )


def import_uploads(warehouse: Warehouse, uploads_dir: str) -> DataFrame:
    """Register uploaded route distances in place as an external table with the declared schema."""
    name = warehouse.name_of(UPLOADS_TABLE)
    catalog.register_folder(
        warehouse.spark, name, uploads_dir, ROUTE_DISTANCES, replace=True
    )
    return warehouse.spark.table(name)


def store_routes(
    warehouse: Warehouse, routes: DataFrame, markers: CommitMarkers | None = None
) -> None:
    """Overwrite the stored routes, reapplying previously accepted uploads as overrides."""
    accepted = warehouse.table(layout.ACCEPTED_UPLOADS).read()
    warehouse.table(layout.ROUTES).overwrite(
        upsert_distances(routes, accepted), markers
    )


def merge_uploads(
    warehouse: Warehouse, uploads: DataFrame, decimals: int | None = 8
) -> MergeCounts:
    """Upsert the valid uploaded distances into the stored routes. The operation is idempotent.

    Accepted uploads are also stored in a separate table so they survive reloads of the routes.
    Means are rounded to ``decimals`` so that floating-point summation order cannot affect which
    donor zone is nearest.
    """
    distances = uploaded_distances(uploads)
    if decimals is not None:
        distances = distances.withColumn(
            "avg_distance", F.round("avg_distance", decimals)
        )
    distances = reliable_checkpoint(distances)
    accepted = warehouse.table(layout.ACCEPTED_UPLOADS)
    table = warehouse.table(layout.ROUTES)
    accepted.overwrite(
        accepted.read().join(distances, "route_key", "anti").unionByName(distances)
    )
    merged = reliable_checkpoint(upsert_distances(table.read(), distances))
    table.overwrite(merged, table.marks())
    rejected = uploads.filter(~is_valid_upload()).select(
        F.lit("refused").alias("change")
    )
    changes = merged.select("change").union(rejected)
    count_exprs = (
        F.count_if(F.col("change") == change) for change in MergeCounts._fields
    )
    counts = MergeCounts(*changes.agg(*count_exprs).first())
    log.info("Merged uploads into %s: %s", table.name, counts)
    return counts


def register_demand_folders(
    warehouse: Warehouse, locations: Mapping[str, str], replace: bool = False
) -> DataFrame:
    """Register existing demand directories as external tables in the warehouse's database.

    An existing table keeps its location unless ``replace`` is set; no files are modified either
    way. Returns ``(table_name, row_count, total_demand)`` as queried from each registered table.
    """
    spark = warehouse.spark
    for table, location in locations.items():
        catalog.register_folder(
            spark, warehouse.name_of(table), location, replace=replace
        )
    totals = (
        catalog.compute_control_totals(spark, warehouse.name_of(table), "demand")
        for table in locations
    )
    return reduce(DataFrame.unionByName, totals).toDF(
        "table_name", "row_count", "total_demand"
    )


def merge_uploaded_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded distances into a stored copy of the route table."""
    routes = spark.read.schema(ZONE_ROUTES).parquet(f"{data_dir}/zone_routes.parquet")
    uploads = spark.read.schema(ROUTE_DISTANCES).parquet(
        f"{data_dir}/route_uploads.parquet"
    )
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(layout.ROUTES)
    table.overwrite(routes)
    merge_uploads(warehouse, uploads, decimals=None)
    return table.read()
