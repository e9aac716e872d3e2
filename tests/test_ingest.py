"""Tests for incremental trip file ingestion and the derived history tables."""

import math
import random
from fractions import Fraction
from pathlib import Path

import pytest

from fleetflow.defaults import HISTORY_WINDOW
from fleetflow.functions.clock import PeriodRange
from fleetflow.operators import routes
from fleetflow.plans import history, maintenance
from fleetflow.plans.ingest import TripSource, load_source, read_loaded_files
from fleetflow.sources import layout
from fleetflow.sources.warehouse import Warehouse
from tests.support import (
    ZONED_TRIPS_SCHEMA,
    SimulatedCrash,
    corrupt_file_preserving_metadata,
    deliver,
    get_table_files,
    create_df,
    collect_sorted_rows,
    make_trip,
)

APRIL, MAY, JUNE, JULY = (
    make_trip(f"2019-0{month}-10 08:55", "1", "2") for month in (4, 5, 6, 7)
)


@pytest.fixture
def source(tmp_path) -> Path:
    return tmp_path / "the source"


def load(warehouse, source: Path) -> tuple:
    return load_source(
        warehouse, TripSource.of_deliveries(warehouse.spark, str(source))
    )


def collect_warehouse_rows(warehouse) -> list[list[tuple]]:
    tables = (warehouse.table(spec).read() for spec in history.HISTORY_TABLES)
    return [collect_sorted_rows(df.drop("batch")) for df in tables]


def test_incremental_load_reads_only_new_file_and_matches_full_rebuild(
    spark, warehouse, source
):
    rng = random.Random(2)

    def generate_trips(month: int) -> list[tuple]:
        start = f"2019-0{month}-10 08:55"
        pairs = [rng.choices("123", k=2) for _ in range(40)]
        return [make_trip(start, *pair, distance=rng.random()) for pair in pairs]

    old_files = [
        deliver(source, 5, *generate_trips(5)),
        deliver(source, 6, *generate_trips(6)),
    ]
    history.resume_history(warehouse, str(source), HISTORY_WINDOW)
    deliver(source, 6, *generate_trips(5), *generate_trips(6), name="late [1] 100%")
    rebuilt = Warehouse.scratch(spark)
    history.build_history(rebuilt, str(source), HISTORY_WINDOW)

    backups = {
        file: file.read_bytes()
        for file in get_table_files(warehouse.table(layout.TRIPS))
    }
    for file in [*old_files, *backups]:
        corrupt_file_preserving_metadata(file)
    assert load(warehouse, source) == (1, 0, 160)
    history.resume_history(warehouse, str(source))
    assert load(warehouse, source) == (0, 0, 160)
    for file, content in backups.items():
        file.write_bytes(content)

    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(rebuilt)
    lineage_df = warehouse.read("trips").join(read_loaded_files(warehouse), "file_id")
    assert [
        count for _, count in collect_sorted_rows(lineage_df.groupBy("path").count())
    ] == [40, 40, 80]


def test_load_handles_deleted_and_modified_files_without_reading_unchanged_files(
    warehouse, source
):
    unchanged_file = deliver(source, 5, MAY)
    deleted_file = deliver(source, 5, MAY, MAY, name="b")
    deliver(source, 5, APRIL, name="c")
    assert load(warehouse, source) == (3, 0, 4)

    corrupt_file_preserving_metadata(unchanged_file)
    deleted_file.unlink()
    deliver(source, 5, JUNE, JULY, name="c")
    assert load(warehouse, source) == (1, 2, 3)
    assert collect_sorted_rows(warehouse.read("trips"), "pickup_ts") == [
        MAY[:1],
        JUNE[:1],
        JULY[:1],
    ]


def test_load_recovers_from_crash_after_manifest_write_and_retains_referenced_files(
    warehouse, source, stop_at
):
    deliver(source, 5, MAY)
    history.update_history(warehouse, str(source))
    original_files = get_table_files(warehouse.table(layout.TRIPS)), get_table_files(
        warehouse.table(layout.SOURCE_FILES)
    )

    def get_unused_flags() -> list[bool]:
        unused = {
            Path(folder.removeprefix("file:")) for folder in warehouse.unused_folders()
        }
        return [
            any(file.parent in unused for file in files) for files in original_files
        ]

    deliver(source, 5, APRIL, APRIL)
    stop_at(layout.TRIPS.name)
    with pytest.raises(SimulatedCrash):
        load(warehouse, source)
    assert get_unused_flags() == [False, False]
    assert load(warehouse, source) == (1, 1, 2)
    assert get_unused_flags() == [False, True]
    history.update_history(warehouse, str(source))
    assert get_unused_flags() == [True, True]
    assert collect_sorted_rows(warehouse.read("route_demand"), "period", "demand") == [
        (2019041008, 2)
    ]


def test_full_rebuild_replaces_corrupt_files(warehouse, source):
    outbound_trip = make_trip("2019-05-10 08:00", "1", "2")
    return_trip = make_trip("2019-05-10 08:00", "2", "1")
    deliver(source, 5, outbound_trip, outbound_trip, return_trip)
    history.build_history(warehouse, str(source))
    before = collect_warehouse_rows(warehouse)
    for spec in (*history.HISTORY_TABLES, layout.ROUTE_TOTALS, layout.PICKUP_INDEX):
        for file in get_table_files(warehouse.table(spec)):
            corrupt_file_preserving_metadata(file)

    history.build_history(warehouse, str(source))
    assert all(before) and collect_warehouse_rows(warehouse) == before


def test_monthly_restatement_prunes_batches_and_includes_late_arriving_trips(
    warehouse, source
):
    deliveries = [deliver(source, 4, APRIL), deliver(source, 6, JUNE, APRIL)]
    load(warehouse, source)
    files_without_may = get_table_files(warehouse.table(layout.TRIPS))
    deliveries += [deliver(source, 5, MAY, APRIL), deliver(source, 7, JULY, MAY)]
    load(warehouse, source)
    for file in [*deliveries, *files_without_may]:
        corrupt_file_preserving_metadata(file)
    deliver(source, 12, MAY)

    may_periods = PeriodRange(2019050100, 2019053124)
    restated_df = maintenance.restate_from_deliveries(
        warehouse, str(source), may_periods
    )
    assert collect_sorted_rows(restated_df) == [(2019051008, 1, 3)]


def test_mean_distances_are_bitwise_identical_regardless_of_row_order(spark):
    rng = random.Random(6)
    typical = [round(rng.lognormvariate(1, 2), 2) + 0.01 for _ in range(3000)]
    edge_cases = [
        math.nextafter(2.0**n, toward)
        for n in range(-40, 40)
        for toward in (0, math.inf)
    ]
    distances = {
        1: typical,
        2: typical[::-1],
        3: [*typical, 1e17, 1e-30],
        4: [1.7e308] * 3 + [5e-324],
        5: edge_cases,
        **{6 + n: [value] * 3 for n, value in enumerate(edge_cases)},
    }
    rows = [
        make_trip("2019-06-01", zone, 9, distance=d)
        for zone, values in distances.items()
        for d in values
    ]
    trips_df = create_df(spark, ZONED_TRIPS_SCHEMA, rows)

    means = dict(
        collect_sorted_rows(
            routes.route_distances(trips_df.coalesce(1)), "pu_zone", "avg_distance"
        )
    )
    shuffled_df = create_df(
        spark, ZONED_TRIPS_SCHEMA, rng.sample(rows, len(rows))
    ).repartition(13)
    long_df = trips_df.filter(trips_df.distance > 3)
    short_df = trips_df.filter(trips_df.distance <= 3)
    totals_df = routes.update_route_totals(
        routes.route_totals(long_df.union(long_df)), short_df, removed=long_df
    )
    for result_df in (
        routes.route_distances(shuffled_df),
        routes.routes_from_totals(totals_df),
    ):
        assert dict(collect_sorted_rows(result_df, "pu_zone", "avg_distance")) == means
    assert means[1] == means[2]
    exact_means = {
        zone: float(sum(map(Fraction, values)) / len(values))
        for zone, values in distances.items()
    }
    assert means == pytest.approx(exact_means, rel=1e-15, abs=0)
