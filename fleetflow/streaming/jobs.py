"""Streaming jobs that apply trips, forecasts and scoring requests to stored tables exactly once.

Trips can arrive months late and some timestamps are years ahead, so no watermark is safe. Counts
are therefore kept in date-partitioned tables rather than Spark's state store, where they would
grow without bound. Each batch ID is committed atomically with the batch's changes, so an already
committed batch is skipped when Spark replays it after a restart.

Every job takes a trigger interval, ``every``: a value such as ``"5 minutes"`` keeps it running,
while ``None`` processes the available files and stops. Both modes resume from the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetflow.functions.clock import to_period
from fleetflow.functions.columns import positive_part, integer_divide
from fleetflow.functions.zones import route_key
from fleetflow.models.base import Model
from fleetflow.models.scoring import LINE_KEY, score_lines
from fleetflow.operators.allocation import fill_deficits
from fleetflow.operators.balance import with_imbalance, zone_totals
from fleetflow.operators.flows import count_flows, projected_flows, trip_flows
from fleetflow.operators.trips import clean_trips, with_zone_ids
from fleetflow.session import reliable_checkpoint
from fleetflow.sources import files, layout
from fleetflow.sources.catalog import publish_permanent_view
from fleetflow.sources.deliveries import read_with_required_columns
from fleetflow.sources.schemas import OPTIONAL_COLUMNS, SCORE_INPUTS, TRIPS
from fleetflow.sources.tables import StoredTable, TableSpec
from fleetflow.sources.warehouse import Warehouse

FILES_PER_BATCH = 1_000
# By default Spark ignores files a week older than the newest, and moving a file keeps its mtime.
_MAX_FILE_AGE = "365000d"

LIVE_TRIPS = "live_trips"

FLOW_TOTALS_VIEW = "v_live_flows"
# Compact once there are FOLD_PARTS delta partitions and their row count reaches COMPACTION_RATIO
# of the compacted rows, which bounds write amplification. MAX_PARTS forces compaction regardless
# of size to cap the partition count.
FOLD_PARTS = 8
COMPACTION_RATIO = 0.25
MAX_PARTS = 256
_FLOW_KEY_COLUMNS = ["pu_period", "do_period", "route_key"]

# Each state store partition commits files every batch; a few partitions fit a million routes.
_ROUTE_STATE_PARTITIONS = 8

PREDICTIONS = "live_predictions"
REJECTED_LINES = "live_rejected_lines"
# Consecutive request IDs share a partition. Block numbers wrap around to cap the partition count.
REQUESTS_PER_BLOCK = 100_000
NUM_BLOCKS = 4096

_SCHEMAS = {
    PREDICTIONS: "request_id bigint, row_no int, prediction double",
    REJECTED_LINES: f"{SCORE_INPUTS}, error string",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``folder``, which may be a glob pattern.

    Files are read regardless of age. A file missing a required column fails the query before its
    batch is written; replace the file and restart the stream.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    struct_type = StructType.fromDDL(schema)
    return read_with_required_columns(
        reader, [folder], struct_type, set(struct_type.names) - set(OPTIONAL_COLUMNS)
    )


def start_trip_ingest(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append valid trips to the ``live_trips`` table exactly once."""
    folder = warehouse.append_only(LIVE_TRIPS, TRIPS)
    trips = clean_trips(raw)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        trips.writeStream.format("parquet")
        .queryName(warehouse.name_of(LIVE_TRIPS))
        .option("checkpointLocation", warehouse.path_of(f"_streams/{LIVE_TRIPS}"))
        .trigger(**trigger)
        .start(folder)
    )


def start_flow_counts(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain trip counts by pickup hour, drop-off hour and route in the ``v_live_flows`` view.

    Late trips affect months of counts, so batches avoid rewriting them. Each batch appends a delta
    partition with a negative ``part`` value, and the view sums across all partitions. Deltas are
    periodically compacted into the partitions for their pickup months.
    """
    trips = with_zone_ids(clean_trips(raw))
    table = warehouse.table(layout.LIVE_FLOWS)
    if table.exists():
        table.register()
    else:
        table.clear()
    keys = ", ".join(_FLOW_KEY_COLUMNS)
    view_sql = f"SELECT {keys}, sum(demand) AS demand FROM $db.{table.spec.name} GROUP BY {keys}"
    publish_permanent_view(
        warehouse.spark, warehouse.database, FLOW_TOTALS_VIEW, view_sql
    )

    def append_counts(batch_df: DataFrame, batch_id: int) -> None:
        commit_markers = {f"stream {table.spec.name}": str(batch_id)}
        if not table.is_done(commit_markers):
            counts = count_flows(batch_df).withColumn("part", F.lit(-1 - batch_id))
            table.replace_partitions([], counts, commit_markers)
        _compact_flows_if_needed(table)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        trips.writeStream.foreachBatch(append_counts)
        .queryName(warehouse.name_of(table.spec.name))
        .option("checkpointLocation", warehouse.path_of(f"_streams/{table.spec.name}"))
        .trigger(**trigger)
        .start()
    )


def start_sliding_demand(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain pickup counts per zone over 60-minute windows that slide every 15 minutes."""
    trips = with_zone_ids(clean_trips(raw))
    table = warehouse.table(layout.LIVE_SLIDING_DEMAND)

    def merge_counts(batch_df: DataFrame, batch_id: int) -> None:
        commit_markers = {f"stream {table.spec.name}": str(batch_id)}
        if table.is_done(commit_markers):
            return
        window_start = F.window("pickup_ts", "60 minutes", "15 minutes")["start"]
        counts = (
            batch_df.groupBy(
                window_start.alias("window_start"), F.col("pu_zone").alias("zone")
            )
            .agg(F.count("*").alias("demand"))
            .withColumn("period", to_period("window_start"))
        )
        table.add(reliable_checkpoint(counts), ["demand"], commit_markers)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        trips.writeStream.foreachBatch(merge_counts)
        .queryName(warehouse.name_of(table.spec.name))
        .option("checkpointLocation", warehouse.path_of(f"_streams/{table.spec.name}"))
        .trigger(**trigger)
        .start()
    )


def start_zone_imbalance(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of imbalanced zone-hours, deleting rows once supply matches demand."""

    def compute_imbalance(totals: DataFrame) -> DataFrame:
        imbalanced = totals.filter(F.col("demand") != F.col("supply"))
        return with_imbalance(imbalanced).fillna(0, ["surplus", "deficit"])

    return _start_incremental_totals_stream(
        trip_flows(with_zone_ids(clean_trips(raw))),
        layout.LIVE_ZONE_TOTALS,
        compute_imbalance,
        layout.LIVE_IMBALANCE,
        warehouse,
        every,
    )


def start_route_statistics(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the trip count, mean distance and latest pickup time for each route.

    Route cardinality is bounded, so the running aggregates fit in Spark's state store. Each batch
    emits the full aggregates for the routes it changed, so the upsert is idempotent on replay.
    """
    table = warehouse.table(layout.LIVE_ROUTES)
    statistics = (
        with_zone_ids(clean_trips(raw))
        .groupBy(route_key().alias("route_key"))
        .agg(
            F.count("*").alias("trips"),
            F.avg("distance").alias("avg_distance"),
            F.max("pickup_ts").alias("last_pickup"),
        )
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        commit_markers = {f"stream {table.spec.name}": str(batch_id)}
        updates = reliable_checkpoint(batch_df)
        table.overwrite(
            table.read().join(updates, "route_key", "anti").unionByName(updates),
            commit_markers,
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    # A streaming query's shuffle partition count is fixed when it starts.
    conf = raw.sparkSession.conf
    original_partitions = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", _ROUTE_STATE_PARTITIONS)
    try:
        return (
            statistics.writeStream.outputMode("update")
            .foreachBatch(upsert)
            .queryName(warehouse.name_of(table.spec.name))
            .option(
                "checkpointLocation", warehouse.path_of(f"_streams/{table.spec.name}")
            )
            .trigger(**trigger)
            .start()
        )
    finally:
        conf.set("spark.sql.shuffle.partitions", original_partitions)


def start_replanning(
    forecast: DataFrame,
    routes: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Replan every departure and arrival hour affected by new forecast rows.

    Each hour is planned from its stored zone totals, so earlier forecast files are never reread.
    """

    def plan_orders(totals: DataFrame) -> DataFrame:
        # Checkpoint so that allocation does not inherit the low partition count of the totals.
        return fill_deficits(with_imbalance(reliable_checkpoint(totals)), routes)

    flows = projected_flows(forecast, routes)
    return _start_incremental_totals_stream(
        flows, layout.LIVE_FORECAST_TOTALS, plan_orders, layout.ORDERS, warehouse, every
    )


def start_scoring(
    lines: DataFrame, model: Model, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append predictions to one table, and invalid lines with their errors to a dead-letter table.

    The model is loaded once at startup. Lines are deduplicated against stored output, which handles
    both late retries and batches replayed after a restart. Output is partitioned into blocks of
    request IDs, and each batch scans only the partitions for its own requests.
    """
    model = model.pinned()
    spark = warehouse.spark
    folders = {
        name: warehouse.append_only(name, _SCHEMAS[name], nested=True)
        for name in _SCHEMAS
    }

    def score_batch(batch_df: DataFrame, _: int) -> None:
        is_invalid = F.isnotnull("error")
        pruned = score_lines(batch_df, model).withColumn(
            "inputs", F.when(is_invalid, F.col("inputs"))
        )
        block = F.pmod(
            integer_divide("request_id", REQUESTS_PER_BLOCK), F.lit(NUM_BLOCKS)
        )
        scored = reliable_checkpoint(pruned.distinct().withColumn("block", block))
        batch_partitions = {
            f"block={n}" for (n,) in scored.select("block").distinct().collect()
        }
        for name, condition in (
            (PREDICTIONS, ~is_invalid),
            (REJECTED_LINES, is_invalid),
        ):
            paths = files.glob_paths(spark, f"{folders[name]}/block=*")
            batch_paths = [
                path for path in paths if path.rpartition("/")[2] in batch_partitions
            ]
            existing = spark.read.schema(_SCHEMAS[name]).parquet(*batch_paths)
            # Semi join on the batch's keys first to keep whole partitions out of the anti join.
            already_written = existing.join(scored, LINE_KEY, "semi")
            (
                scored.filter(condition)
                .join(already_written, LINE_KEY, "anti")
                .select(*existing.columns, "block")
                .sortWithinPartitions("block", *LINE_KEY)
                .write.parquet(folders[name], mode="append", partitionBy="block")
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        lines.writeStream.foreachBatch(score_batch)
        .queryName(warehouse.name_of(PREDICTIONS))
        .option("checkpointLocation", warehouse.path_of(f"_streams/{PREDICTIONS}"))
        .trigger(**trigger)
        .start()
    )


def _compact_flows_if_needed(table: StoredTable) -> None:
    row_counts = table.row_counts()
    delta_parts = [part for part in row_counts if int(part) < 0]
    delta_rows = sum(row_counts[part] for part in delta_parts)
    meets_ratio = delta_rows >= COMPACTION_RATIO * (
        sum(row_counts.values()) - delta_rows
    )
    if len(delta_parts) < (FOLD_PARTS if meets_ratio else MAX_PARTS):
        return
    month = positive_part(integer_divide("pu_period", 10_000))
    month_parts = [
        str(m) for (m,) in table.read(delta_parts).select(month).distinct().collect()
    ]
    totals = (
        table.read(delta_parts + month_parts)
        .groupBy(_FLOW_KEY_COLUMNS)
        .agg(F.sum("demand").alias("demand"))
    )
    compacted = totals.withColumn("part", month).hint("rebalance", "part")
    table.replace_partitions(delta_parts + month_parts, compacted)


def _start_incremental_totals_stream(
    flows: DataFrame,
    totals_spec: TableSpec,
    transform: Callable[[DataFrame], DataFrame],
    derived_spec: TableSpec,
    warehouse: Warehouse,
    every: str | None,
) -> StreamingQuery:
    """Merge streaming flows into stored zone totals and materialize ``transform(totals)``.

    ``transform`` must process each period independently. After each batch it runs only on the
    affected departure and arrival periods, and its result overwrites all rows for those periods.
    The tables have separate commit markers, so replay recovers from a crash between the two writes.
    """
    totals = warehouse.table(totals_spec)
    derived = warehouse.table(derived_spec)

    def update_tables(batch_df: DataFrame, batch_id: int) -> None:
        commit_markers = {f"stream {derived_spec.name}": str(batch_id)}
        if derived.is_done(commit_markers):
            return
        increments = reliable_checkpoint(zone_totals(batch_df))
        if not totals.is_done(commit_markers):
            totals.add(increments, ["demand", "supply"], commit_markers)
        periods = increments.select("period").distinct()
        derived.replace_listed_periods(
            periods, transform(totals.read_listed_periods(periods)), commit_markers
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        flows.writeStream.foreachBatch(update_tables)
        .queryName(warehouse.name_of(derived_spec.name))
        .option(
            "checkpointLocation", warehouse.path_of(f"_streams/{derived_spec.name}")
        )
        .trigger(**trigger)
        .start()
    )
