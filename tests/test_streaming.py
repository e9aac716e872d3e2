"""Tests that streaming results match batch results regardless of micro-batch boundaries or restarts."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fleetflow.models.demand import AdditiveModel
from fleetflow.models.sql import SCORED_LINES_SQL
from fleetflow.operators.flows import count_flows
from fleetflow.operators.sql import CLEAN_TRIPS_SQL, NEAREST_DRAWS_SQL
from fleetflow.operators.trips import clean_trips, with_zone_ids
from fleetflow.sources import layout, tables
from fleetflow.sources.schemas import INPUT_SCHEMAS, RAW_TRIPS
from fleetflow.streaming import jobs
from tests.awkward_data import VALID_LINE
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    parse_ts,
    corrupt_file_preserving_metadata,
    make_raw_trip,
    key,
    collect_sorted_rows,
    make_trip,
)


class StreamInputFolder:
    """A streaming source folder for one input table, processed as one micro-batch per file.

    Each delivery's modification time is a year before the previous one, to simulate moved or copied files.
    """

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder / "inbox"
        self.table = table
        self.folder.mkdir()
        self.modified = time.time()

    def deliver(self, *batches):
        for batch in batches:
            file = self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
            pq.write_table(batch, file)
            os.utime(file, (self.modified, self.modified))
        self.modified -= 365 * 86_400

    def deliver_trips(self, *rows):
        self.deliver(
            create_arrow_table(RAW_TRIPS, [make_raw_trip(row) for row in rows])
        )

    def catch_up(self, start_query, *args):
        stream_df = jobs.read_parquet_stream(
            self.spark, str(self.folder), INPUT_SCHEMAS[self.table], 1
        )
        start_query(stream_df, *args).awaitTermination()


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path, "raw_trips")


def split_into_three_batches(folder, table):
    rows = pq.read_table(f"{folder}/{table}.parquet")
    return [rows.take(list(range(offset, len(rows), 3))) for offset in range(3)]


def test_ingest_appends_each_trip_once_across_restarts(
    spark, warehouse, inbox, awkward_dir
):
    counts = []
    for batch in split_into_three_batches(awkward_dir, "raw_trips"):
        inbox.deliver(batch)
        inbox.catch_up(jobs.start_trip_ingest, warehouse)
        counts.append(warehouse.read(jobs.LIVE_TRIPS).count())
    inbox.catch_up(jobs.start_trip_ingest, warehouse)

    assert counts[0] < counts[1] < counts[2]
    assert_matches_sql(warehouse.read(jobs.LIVE_TRIPS), awkward_dir, CLEAN_TRIPS_SQL)


@pytest.mark.parametrize("after_publishing", [False, True])
def test_interrupted_batch_is_counted_exactly_once(
    warehouse, inbox, stop_at, after_publishing, awkward_dir, raw_trips
):
    inbox.deliver(*split_into_three_batches(awkward_dir, "raw_trips"))
    stop_at(layout.LIVE_FLOWS.name, skip=1, after=after_publishing)
    with pytest.raises(StreamingQueryException):
        inbox.catch_up(jobs.start_flow_counts, warehouse)
    inbox.catch_up(jobs.start_flow_counts, warehouse)

    stored_df = warehouse.read(jobs.FLOW_TOTALS_VIEW)
    expected_df = count_flows(with_zone_ids(clean_trips(raw_trips)))
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        expected_df, *stored_df.columns
    )


def test_zone_hour_imbalance_is_deleted_when_late_trips_balance_it(warehouse, inbox):
    table = warehouse.table(layout.LIVE_IMBALANCE)
    inbox.deliver_trips(
        make_trip("2019-06-01 08:00", "1", "1"), make_trip("2019-06-01 08:00", "1", "2")
    )
    inbox.deliver_trips(make_trip("2203-01-01 00:00", "1", "2"))
    inbox.catch_up(jobs.start_zone_imbalance, warehouse)
    assert collect_sorted_rows(table.read()) == [(2019060108, 1, 2, 1, 0, 1)]

    inbox.deliver_trips(make_trip("2019-06-01 08:00", "3", "1"))
    inbox.catch_up(jobs.start_zone_imbalance, warehouse)
    assert collect_sorted_rows(table.read()) == []


def test_route_means_are_weighted_by_trip_count_across_batches(
    warehouse, inbox, stop_at
):
    outbound_trip = make_trip("2019-06-02 08:00", "1", "2")
    return_trip = make_trip("2019-06-02 09:00", "2", "1")
    inbox.deliver_trips(outbound_trip, outbound_trip, outbound_trip, return_trip)
    inbox.catch_up(jobs.start_route_statistics, warehouse)
    inbox.deliver_trips(make_trip("2019-06-01 08:00", "1", "2", distance=5.0))
    stop_at(layout.LIVE_ROUTES.name, after=True)
    with pytest.raises(StreamingQueryException):
        inbox.catch_up(jobs.start_route_statistics, warehouse)
    inbox.catch_up(jobs.start_route_statistics, warehouse)

    assert collect_sorted_rows(warehouse.table(layout.LIVE_ROUTES).read()) == [
        (key(1, 2), 4, 2.0, parse_ts("2019-06-02 08:00")),
        (key(2, 1), 1, 1.0, parse_ts("2019-06-02 09:00")),
    ]


def test_each_pickup_counts_in_four_sliding_windows(warehouse, inbox):
    inbox.deliver_trips(make_trip("2019-03-10 03:00", "1", "2"))
    inbox.catch_up(jobs.start_sliding_demand, warehouse)
    inbox.deliver_trips(make_trip("2019-03-10 02:59:59", "1", "2"))
    inbox.catch_up(jobs.start_sliding_demand, warehouse)

    stored_df = warehouse.table(layout.LIVE_SLIDING_DEMAND).read()
    counts = [
        (f"{start:%H:%M}", n)
        for start, n in collect_sorted_rows(stored_df, "window_start", "demand")
    ]
    assert counts == [
        ("02:00", 1),
        ("02:15", 2),
        ("02:30", 2),
        ("02:45", 2),
        ("03:00", 1),
    ]


def test_replanning_recovers_from_failure_between_table_writes(
    spark, warehouse, tmp_path, stop_at, awkward_dir, zone_routes
):
    inbox = StreamInputFolder(spark, tmp_path, "route_forecast")
    *early_batches, late_batch = split_into_three_batches(awkward_dir, "route_forecast")
    inbox.deliver(*early_batches)
    stop_at(layout.ORDERS.name, skip=1)
    with pytest.raises(StreamingQueryException):
        inbox.catch_up(jobs.start_replanning, zone_routes, warehouse)
    inbox.deliver(late_batch)
    inbox.catch_up(jobs.start_replanning, zone_routes, warehouse)

    expected_orders_sql = f"SELECT * EXCLUDE needed FROM ({NEAREST_DRAWS_SQL})"
    assert_matches_sql(
        warehouse.table(layout.ORDERS).read(), awkward_dir, expected_orders_sql
    )


def test_scoring_deduplicates_retries_and_quarantines_invalid_lines(
    spark, warehouse, tmp_path, awkward_dir
):
    inbox = StreamInputFolder(spark, tmp_path, "score_inputs")
    model = AdditiveModel(spark.read.parquet(f"{awkward_dir}/saved_model.parquet"))
    first, second, third = split_into_three_batches(awkward_dir, "score_inputs")
    for batches in ([first, second], [first.slice(0, 0), third, first]):
        inbox.deliver(*batches)
        inbox.catch_up(jobs.start_scoring, model, warehouse)

    rejected_df = warehouse.read(jobs.REJECTED_LINES)
    stored_df = warehouse.read(jobs.PREDICTIONS).unionByName(
        rejected_df, allowMissingColumns=True
    )
    deduplicated_sql = f"SELECT DISTINCT * FROM ({SCORED_LINES_SQL})"
    assert_matches_sql(stored_df.drop("inputs"), awkward_dir, deduplicated_sql)
    assert rejected_df.filter(F.isnull("inputs")).count() == 1


@pytest.mark.parametrize("start", [jobs.start_trip_ingest, jobs.start_flow_counts])
def test_stream_fails_on_file_with_missing_trip_column(warehouse, inbox, start):
    rows = create_arrow_table(
        RAW_TRIPS, [make_raw_trip(make_trip("2019-06-01 08:00", "1", "2"))]
    )
    inbox.deliver(rows.drop_columns("do_zone"))
    with pytest.raises(StreamingQueryException, match="lacks the column do_zone"):
        inbox.catch_up(start, warehouse)
    flows_table = warehouse.table(layout.LIVE_FLOWS)
    assert not flows_table.partitions() and not flows_table.marks()


def test_late_trip_rewrites_only_its_daily_partition_in_large_month(
    warehouse, inbox, monkeypatch
):
    monkeypatch.setattr(tables, "WHOLE_MONTH_BYTES", 0)
    daily_trips = [make_trip(f"2019-06-0{day} 08:00", "1", "2") for day in (1, 2, 3)]
    inbox.deliver_trips(*daily_trips)
    inbox.deliver_trips(*daily_trips)
    inbox.catch_up(jobs.start_sliding_demand, warehouse)
    table = warehouse.table(layout.LIVE_SLIDING_DEMAND)
    version = table.versions.latest().number

    inbox.deliver_trips(daily_trips[1])
    inbox.catch_up(jobs.start_sliding_demand, warehouse)
    assert table.changed_since(version) == {"20190602"}
    assert [demand for *_, demand in collect_sorted_rows(table.read())] == [2] * 4 + [
        3
    ] * 4 + [2] * 4


def test_late_flows_are_appended_until_compaction_threshold(
    warehouse, inbox, monkeypatch
):
    monkeypatch.setattr(jobs, "FOLD_PARTS", 1)
    table = warehouse.table(layout.LIVE_FLOWS)
    april_trips, may_trips = (
        [make_trip(f"2019-0{m}-01 08:00", "1", str(n)) for n in range(6)]
        for m in (4, 5)
    )

    def ingest_and_get_row_counts(*trips) -> dict[str, int]:
        inbox.deliver_trips(*trips)
        inbox.catch_up(jobs.start_flow_counts, warehouse)
        return table.row_counts()

    assert ingest_and_get_row_counts(*april_trips, *may_trips) == {
        "201904": 6,
        "201905": 6,
    }
    version = table.versions.latest().number
    assert ingest_and_get_row_counts(*may_trips[:2]) == {
        "201904": 6,
        "201905": 6,
        "-2": 2,
    }
    assert table.changed_since(version) == {"-2"}
    assert [
        n for *_, n in collect_sorted_rows(warehouse.read(jobs.FLOW_TOTALS_VIEW))[6:]
    ] == [2, 2, 1, 1, 1, 1]
    assert ingest_and_get_row_counts(may_trips[0]) == {"201904": 6, "201905": 6}
    assert table.changed_since(version) == {"201905"}
    assert [
        n for *_, n in collect_sorted_rows(warehouse.read(jobs.FLOW_TOTALS_VIEW))[6:]
    ] == [3, 2, 1, 1, 1, 1]


def test_retry_of_old_request_reads_only_its_predictions_partition(
    spark, warehouse, tmp_path, awkward_dir
):
    inbox = StreamInputFolder(spark, tmp_path, "score_inputs")
    model = AdditiveModel(spark.read.parquet(f"{awkward_dir}/saved_model.parquet"))
    folder = tmp_path / "warehouse" / jobs.PREDICTIONS

    def score_blocks(*blocks):
        lines = [(block * jobs.REQUESTS_PER_BLOCK, 1, VALID_LINE) for block in blocks]
        inbox.deliver(create_arrow_table(INPUT_SCHEMAS["score_inputs"], lines))
        inbox.catch_up(jobs.start_scoring, model, warehouse)

    score_blocks(0, 1)
    corrupt_file_preserving_metadata(next(folder.glob("block=1/*.parquet")))
    score_blocks(0, 2)
    assert [pq.read_table(folder / f"block={block}").num_rows for block in (0, 2)] == [
        1,
        1,
    ]
