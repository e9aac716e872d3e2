"""Tests for tables and the catalog: overwrites, merges and crash recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetflow.functions.clock import PeriodRange
from fleetflow.sources import catalog, layout, tables
from fleetflow.sources.warehouse import Warehouse
from tests.support import ORDERS_SCHEMA, SimulatedCrash, create_df, collect_sorted_rows

JUNE = (2019063023, 1, 2, 3)
JULY_1 = (2019070108, 1, 2, 3)
JULY_2 = (2019070200, 1, 2, 3)
NULL_PERIOD_ROW = (None, 1, 2, 3)
FIRST_OF_JULY = PeriodRange(2019070100, 2019070124)


@pytest.fixture
def orders(spark, warehouse):
    table = warehouse.table(layout.ORDERS)
    table.overwrite(
        create_df(spark, ORDERS_SCHEMA, [NULL_PERIOD_ROW, JUNE, JUNE, JULY_1, JULY_2])
    )
    return table


def content(table):
    """Return the table's sorted rows, asserting that file and catalog reads match."""
    rows = collect_sorted_rows(table.read())
    assert (
        collect_sorted_rows(table.spark.table(table.name), *table.read().columns)
        == rows
    )
    return rows


def test_replace_periods_preserves_other_rows_and_is_idempotent(spark, orders):
    new_row = (2019070124, 5, 6, 7)
    out_of_range_row = (2019070300, 5, 6, 7)
    for _ in range(2):
        orders.replace_periods(
            FIRST_OF_JULY, create_df(spark, ORDERS_SCHEMA, [new_row, out_of_range_row])
        )
        assert content(orders) == [NULL_PERIOD_ROW, JUNE, JUNE, new_row, JULY_2]


def test_replace_periods_with_empty_input_deletes_range(spark, orders):
    orders.replace_periods(
        PeriodRange(0, 2019070124), create_df(spark, ORDERS_SCHEMA, [])
    )
    assert content(orders) == [NULL_PERIOD_ROW, JULY_2]


def test_replace_periods_rewrites_only_affected_partitions(spark, orders):
    files_before = set(orders.read().inputFiles())
    orders.replace_periods(FIRST_OF_JULY, create_df(spark, ORDERS_SCHEMA, []))
    (replaced_file,) = files_before - set(orders.read().inputFiles())
    (unused_dir,) = orders.unused_folders()
    assert Path(replaced_file).parent == Path(unused_dir) and unused_dir.endswith(
        "=20190700"
    )


def test_large_month_is_split_into_daily_partitions_without_data_loss(
    spark, orders, monkeypatch
):
    monkeypatch.setattr(tables, "WHOLE_MONTH_BYTES", 0)
    orders.replace_periods(
        PeriodRange(0, 2019070100),
        create_df(spark, ORDERS_SCHEMA, [JUNE, (7, 1, 2, 3)]),
    )
    files_before = set(orders.read().inputFiles())
    orders.replace_periods(FIRST_OF_JULY, create_df(spark, ORDERS_SCHEMA, []))
    (replaced_file,) = files_before - set(orders.read().inputFiles())
    assert Path(replaced_file).parent.name == "period_day=20190701"
    assert content(orders) == [NULL_PERIOD_ROW, (7, 1, 2, 3), JUNE, JULY_2]


def test_new_partitions_extend_current_catalog_entry_and_repair_stale_entry(
    spark, orders, stop_at, monkeypatch
):
    def add_month(month: int) -> tuple:
        row = (2019000108 + 10_000 * month, 1, 2, 3)
        orders.replace_periods(
            PeriodRange(row[0], row[0]), create_df(spark, ORDERS_SCHEMA, [row])
        )
        return row

    add_month(8)
    stop_at(layout.ORDERS.name, after=True)
    with pytest.raises(SimulatedCrash):
        add_month(9)
    assert add_month(10) in content(orders)

    monkeypatch.delattr(catalog, "unregister")
    assert add_month(11) in content(orders)
    orders.register()
    assert len(content(orders)) == 9


def test_latest_returns_most_recent_version(warehouse):
    versions = warehouse.versioned("report")
    for number in range(1, 20):
        versions.publish({"number": number}, after=versions.latest())
        assert versions.latest().number == versions.latest().record["number"] == number


def test_crash_before_commit_leaves_table_unchanged(spark, orders, stop_at):
    rows_before = content(orders)
    stop_at(layout.ORDERS.name)
    with pytest.raises(SimulatedCrash):
        orders.replace_periods(
            FIRST_OF_JULY, create_df(spark, ORDERS_SCHEMA, []), {"run": "a"}
        )
    assert content(orders) == rows_before
    assert not orders.is_done({"run": "a"})


def test_is_done_repairs_catalog_after_post_commit_crash(spark, orders, stop_at):
    stop_at(layout.ORDERS.name, after=True)
    with pytest.raises(SimulatedCrash):
        orders.replace_periods(
            FIRST_OF_JULY, create_df(spark, ORDERS_SCHEMA, []), {"run": "a"}
        )
    assert orders.is_done({"run": "a"}) and not orders.is_done({"run": "b"})
    assert JULY_1 not in content(orders)


def test_snapshot_remains_readable_after_table_is_cleared(orders):
    snapshot_df = orders.read()
    orders.clear()
    assert snapshot_df.count() == 5
    assert content(orders) == []


def test_add_sums_matching_keys_and_keeps_all_null_measures_null(spark, warehouse):
    table = warehouse.table(layout.LIVE_ZONE_TOTALS)
    first_batch = [(2019053123, 1, 2, None), (2019060100, 1, 1, None)]
    second_batch = [
        (2019053123, 1, 3, None),
        (2019060100, 1, None, 4),
        (2019070100, 2, None, 0),
    ]
    for rows in (first_batch, second_batch):
        table.add(create_df(spark, table.spec.schema, rows), ["demand", "supply"])
    assert content(table) == [
        (2019053123, 1, 5, None),
        (2019060100, 1, 1, 4),
        (2019070100, 2, None, 0),
    ]


def test_store_writes_snappy_parquet_with_declared_schema(spark, warehouse):
    input_df = create_df(
        spark, "demand int, extra string, zone int, period int", [(3, "x", 2, 1)]
    )
    stored_df = warehouse.store(layout.ZONE_DEMAND, input_df)
    assert stored_df.dtypes == [
        ("period", "bigint"),
        ("zone", "bigint"),
        ("demand", "bigint"),
    ]
    assert collect_sorted_rows(stored_df) == [(1, 2, 3)]
    (file,) = stored_df.inputFiles()
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


def test_second_concurrent_writer_fails(warehouse):
    versions = warehouse.versioned("report")
    base_version = versions.latest()
    versions.publish({"by": "first"}, after=base_version)
    with pytest.raises(FileExistsError):
        versions.publish({"by": "second"}, after=base_version)
    assert versions.latest().record == {"by": "first"}


def test_location_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the fleet's data"), "awkward_location")
    for spec in (layout.ORDERS, layout.SURPLUS):
        table = warehouse.table(spec)
        table.overwrite(
            create_df(spark, f"{ORDERS_SCHEMA}, surplus bigint", [(*JUNE, 1)])
        )
        assert len(content(table)) == 1


def test_location_changes_only_with_replace_and_unregister_keeps_files(
    spark, warehouse, tmp_path
):
    name = warehouse.name_of("counts")
    old_path = str(tmp_path / "old")
    new_path = str(tmp_path / "new")
    spark.range(1).write.parquet(old_path)
    spark.range(2).write.parquet(new_path)

    catalog.register_folder(spark, name, old_path)
    catalog.register_folder(spark, name, new_path)
    assert spark.table(name).count() == 1
    catalog.register_folder(spark, name, new_path, replace=True)
    assert spark.table(name).count() == 2
    catalog.unregister(spark, name)
    assert spark.read.parquet(old_path, new_path).count() == 3


def test_register_folder_discovers_partitions(spark, warehouse, tmp_path):
    path = str(tmp_path / "by_zone")
    name = warehouse.name_of("by_zone")
    create_df(spark, ORDERS_SCHEMA, [JUNE, JULY_1]).write.parquet(
        path, partitionBy="zone"
    )
    catalog.register_folder(spark, name, path)
    assert spark.table(name).count() == 2


def test_register_folder_does_not_drop_managed_table(spark, warehouse, tmp_path):
    name = warehouse.name_of("precious")
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_folder(spark, name, str(tmp_path), "id bigint", replace=True)
    assert spark.table(name).count() == 3


def test_register_tables_rebuilds_catalog_from_storage(spark, warehouse, orders):
    reopened = Warehouse(spark, warehouse.location, f"{warehouse.database}_again")
    reopened.register_tables()
    names = [
        table.name
        for table in spark.catalog.listTables(reopened.database)
        if table.namespace
    ]
    assert names == [layout.ORDERS.name]
    assert content(reopened.table(layout.ORDERS)) == content(orders)
