"""Incrementally ingest trip files into the trips table, loading each file once.

The ``source_files`` table is the manifest of loaded files. Each load joins it with a listing of the
source and reads only new or modified files. Every stored trip carries its source file id, so trips
from a removed or modified file can be deleted without rereading the source.

Trips are partitioned by *batch*: the rows that one load read from one directory. New files
therefore append batches without rewriting existing ones. ``pickup_index`` records the pickup months
in each batch, so a job can prune batches by month and still find late-arriving trips.
"""

import json
import logging
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetflow.functions.clock import TimeWindow, to_year_month, timestamp_ntz_literal
from fleetflow.operators.trips import TRIP_COLUMNS, clean_trips
from fleetflow.session import reliable_checkpoint
from fleetflow.sources import files, layout, schemas
from fleetflow.sources.deliveries import DELIVERY_GLOB, read_with_required_columns
from fleetflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_BROADCAST_FILES = 2_000_000
# A batch id is the load id followed by a ten-digit checksum of the source directory path.
BATCHES_PER_LOAD = 10**10
# A file is considered already loaded only if all of these columns match the manifest.
_FILE_IDENTITY_COLUMNS = ["source", "path", "file_id", "bytes", "modified", "mapping"]


class TripSource(NamedTuple):
    """Parquet trip directories matching a glob ``pattern`` such as ``/data/meters/yr=*/mo=*``.

    ``columns`` maps trip columns to source column names (case-insensitive) where they differ.
    With a mapping, source types are cast to the trip schema, so numeric zones become strings.
    Without one, the files must match the declared column names and types.
    """

    name: str
    pattern: str
    columns: Mapping[str, str] | None = None

    @classmethod
    def of_deliveries(cls, spark: SparkSession, base_dir: str) -> Self:
        """Create the default source: year/month partitions of ``base_dir``, or else all of it."""
        pattern = f"{base_dir}/{DELIVERY_GLOB}"
        return cls(
            "deliveries", pattern if files.glob_paths(spark, pattern) else base_dir
        )


class LoadReport(NamedTuple):
    """Counts of files read and removed by a load, and of trips then stored across all sources."""

    files_read: int
    files_withdrawn: int
    stored_trips: int


def ingest_trips(warehouse: Warehouse, source_dir: str) -> DataFrame:
    """Load the deliveries under ``source_dir``, and return all stored trips."""
    load_source(warehouse, TripSource.of_deliveries(warehouse.spark, source_dir))
    return warehouse.table(layout.TRIPS).read().select(*TRIP_COLUMNS)


def load_source(
    warehouse: Warehouse, source: TripSource, full_refresh: bool = False
) -> LoadReport:
    """Sync the stored trips for ``source`` with the valid trips in its current files.

    Other sources are unaffected. Trips from a modified file are deleted and reloaded, and
    ``full_refresh`` treats every file as modified. If a file is missing a trip column, the load
    fails and nothing changes.
    """
    if not re.fullmatch(r"[A-Za-z][\w-]*", source.name, re.ASCII):
        raise ValueError(f"A source's name must be a plain word, not {source.name!r}")
    if unknown := sorted(set(source.columns or ()) - set(TRIP_COLUMNS)):
        raise ValueError(f"Trips have no columns {unknown}")
    trips = warehouse.table(layout.TRIPS)
    manifest = warehouse.table(layout.SOURCE_FILES)
    load_id = trips.versions.latest().number + 1
    loaded_files = read_loaded_files(warehouse)
    in_source = F.col("source") == source.name
    source_files = loaded_files.filter(in_source).withColumn(
        "mapping", F.when(F.lit(not full_refresh), F.col("mapping"))
    )
    listing = _list_files(warehouse.spark, source, load_id)
    file_diff = reliable_checkpoint(
        source_files.join(listing, _FILE_IDENTITY_COLUMNS, "full")
    )
    is_new = F.isnull("batch")
    is_removed = F.isnull("new_batch")

    # Spark's reader needs the paths on the driver, which already holds them for file listing.
    new_paths = [path for (path,) in file_diff.filter(is_new).select("path").collect()]
    affected_batches = (
        file_diff.groupBy(F.col("batch").cast("string").alias("batch"))
        .agg(
            F.count_if(is_removed).alias("gone"),
            F.count_if(~is_removed).alias("staying"),
        )
        .filter(F.col("gone") > 0)
        .collect()
    )
    num_removed = sum(row.gone for row in affected_batches)
    if new_paths or num_removed or not trips.exists():
        removed_ids = file_diff.filter(is_removed).select("file_id")
        updated_trips = trips.read(
            [row.batch for row in affected_batches if row.staying]
        ).join(
            (
                F.broadcast(removed_ids)
                if num_removed <= MAX_BROADCAST_FILES
                else removed_ids
            ),
            "file_id",
            "anti",
        )
        if new_paths:
            updated_trips = updated_trips.unionByName(
                _read_files(warehouse.spark, source, new_paths, load_id)
            )
        current_files = file_diff.filter(~is_removed).withColumn(
            "batch", F.coalesce("batch", "new_batch")
        )
        # The new manifest takes effect only once the trips commit references its version.
        manifest.overwrite(
            loaded_files.filter(~in_source).unionByName(current_files.drop("new_batch"))
        )
        markers = manifest.version_mark() | (
            {"rebuilt": str(load_id)} if full_refresh else {}
        )
        trips.replace_partitions(
            [row.batch for row in affected_batches], updated_trips, markers
        )
    else:
        trips.register()

    _update_pickup_index(warehouse)
    report = LoadReport(len(new_paths), num_removed, sum(trips.row_counts().values()))
    log.info("Loaded the source %s: %s", source.name, report)
    return report


def read_loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return the committed manifest of loaded files, each with its ``file_id`` and ``batch``."""
    manifest = warehouse.table(layout.SOURCE_FILES)
    return manifest.read(version=manifest.version_in(warehouse.table(layout.TRIPS)))


def read_trips_in_window(warehouse: Warehouse, window: TimeWindow) -> DataFrame:
    """Return the stored trips with a pickup in ``window``, pruning batches by pickup month."""
    _update_pickup_index(warehouse)
    first, last = (
        to_year_month(timestamp_ntz_literal(ts)) for ts in (window.start, window.end)
    )
    index = warehouse.table(layout.PICKUP_INDEX).read()
    batches = (
        index.filter(F.col("pickup_month").between(first, last))
        .select("batch")
        .distinct()
    )
    trips = warehouse.table(layout.TRIPS).read(
        [str(batch) for (batch,) in batches.collect()]
    )
    return trips.filter(window.contains("pickup_ts"))


def _update_pickup_index(warehouse: Warehouse) -> None:
    trips = warehouse.table(layout.TRIPS)
    index = warehouse.table(layout.PICKUP_INDEX)
    if index.is_done(trips.version_mark()):
        return
    changed_batches = trips.changed_since(trips.version_in(index))
    entries = (
        trips.read(changed_batches)
        .groupBy("batch", to_year_month("pickup_ts").alias("pickup_month"))
        .agg(F.count("*").alias("trips"))
    )
    if trips.partitions() - changed_batches:
        entries = entries.unionByName(
            index.read().filter(~F.col("batch").isin(list(map(int, changed_batches))))
        )
    index.overwrite(entries.hint("rebalance"), trips.version_mark())


def _list_files(spark: SparkSession, source: TripSource, load_id: int) -> DataFrame:
    """List the source's files without opening them, each with its ``new_batch`` for this load."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    file_id, batch = _lineage_columns(load_id)
    return reader.load(source.pattern).select(
        F.lit(source.name).alias("source"),
        "path",
        file_id.alias("file_id"),
        F.col("length").alias("bytes"),
        F.col("modificationTime").alias("modified"),
        F.lit(json.dumps(dict(source.columns or {}), sort_keys=True)).alias("mapping"),
        batch.alias("new_batch"),
    )


def _read_files(
    spark: SparkSession, source: TripSource, paths: Sequence[str], load_id: int
) -> DataFrame:
    paths = list(map(files.without_wildcards, paths))
    target_schema = source_schema = StructType.fromDDL(schemas.TRIPS)
    if source.columns is not None:
        inferred_schema = spark.read.option("mergeSchema", True).parquet(*paths).schema
        fields_by_name = {field.name.lower(): field for field in inferred_schema}
        source_names = [source.columns.get(column, column) for column in TRIP_COLUMNS]
        if missing := [
            name for name in source_names if name.lower() not in fields_by_name
        ]:
            raise ValueError(f"{paths[0]} lacks the column {missing[0]}")
        source_schema = StructType(
            [fields_by_name[name.lower()] for name in source_names]
        )

    file_id, batch = _lineage_columns(load_id)
    lineage = {"source": F.lit(source.name), "file_id": file_id, "batch": batch}
    raw = read_with_required_columns(
        spark.read, paths, source_schema, source_schema.names
    ).select(
        *(
            F.col(f"`{name}`").cast(target_field.dataType).alias(target_field.name)
            for name, target_field in zip(source_schema.names, target_schema)
        ),
        *(value.alias(name) for name, value in lineage.items()),
    )
    return clean_trips(raw, *lineage)


def _lineage_columns(load_id: int) -> tuple[Column, Column]:
    """Return column expressions for a row's source file id and its batch id in this load."""
    path = F.col("_metadata.file_path")
    directory = F.left(
        path, F.length(path) - F.length(F.substring_index(path, "/", -1))
    )
    return F.xxhash64(path), load_id * BATCHES_PER_LOAD + F.crc32(
        directory.cast("binary")
    )
