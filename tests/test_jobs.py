"""Tests for batch job results, idempotency and crash recovery."""

import csv
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetflow.defaults import HISTORY_WINDOW, PLAN_DAY, PLAN_PERIODS
from fleetflow.functions.clock import PeriodRange, TimeWindow
from fleetflow.operators.quality import summarize_deliveries
from fleetflow.operators.reports import ORDER_COLUMNS
from fleetflow.operators.sql import CLEAN_TRIPS_SQL
from fleetflow.operators.trips import clean_trips
from fleetflow.plans import (
    deployment,
    history,
    ingest,
    maintenance,
    publishing,
    route_pairs,
    sql,
)
from fleetflow.plans.daily import run_daily
from fleetflow.sources import layout, schemas
from fleetflow.sources.deliveries import Delivery, read_raw_trips
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    parse_ts,
    corrupt_file_preserving_metadata,
    make_raw_trip,
    create_df,
    key,
    make_route,
    collect_sorted_rows,
    make_trip,
    write_deliveries,
)

CASES = {
    history.build_route_distances: sql.ROUTE_DISTANCES_SQL,
    history.route_distances_strict: sql.STRICT_ROUTE_DISTANCES_SQL,
    history.quarantine_raw_trips: sql.DELIVERY_QUALITY_SQL,
    history.publish_history_views: sql.HISTORY_VIEW_COUNTS_SQL,
    history.hourly_route_demand: sql.ROUTE_DEMAND_SQL,
    history.hourly_route_supply: sql.ROUTE_SUPPLY_SQL,
    route_pairs.route_pair_surplus: sql.PAIR_SURPLUS_SQL,
    route_pairs.route_pair_deficit: sql.PAIR_DEFICIT_SQL,
    deployment.setup_warehouse: sql.PLANNING_OBJECT_COUNTS_SQL,
    deployment.refresh_balance_snapshots: sql.BALANCE_SNAPSHOTS_SQL,
    deployment.plan_deployment: sql.PLANNED_ORDERS_SQL,
    deployment.export_schedule_csv: sql.FULL_SCHEDULE_SQL,
    maintenance.merge_uploaded_routes: sql.MERGED_ROUTES_SQL,
    deployment.plan_from_stored_routes: sql.ORDERS_ON_MERGED_ROUTES_SQL,
    deployment.report_stored_plan: sql.STORED_PLAN_REPORTS_SQL,
    publishing.publish_lasting_warehouse: sql.ZONE_TRAFFIC_SQL,
}
MAY_TRIP = make_trip("2019-05-31 23:10", "1", "2")
JUNE_TRIP = make_trip("2019-06-01 08:10", "1", "2")


@pytest.fixture
def source(tmp_path, raw_trips):
    return write_deliveries(raw_trips, tmp_path / "source")


@pytest.mark.parametrize("query", CASES)
def test_job_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, CASES[query])


def test_ingest_reads_all_delivery_partitions(warehouse, source, awkward_dir):
    assert_matches_sql(
        ingest.ingest_trips(warehouse, source), awkward_dir, CLEAN_TRIPS_SQL
    )


def test_valid_and_quarantined_trips_reconcile_with_source(warehouse, raw_trips):
    history.quarantine_trips(warehouse, raw_trips)
    valid_df = warehouse.read("kept_trips")
    quarantined_df = warehouse.read("quarantined_trips")
    report_df = warehouse.read("delivery_quality")
    assert report_df.agg(F.sum("row_count")).first()[0] == raw_trips.count()
    assert valid_df.count() + quarantined_df.count() == raw_trips.count()
    assert quarantined_df.drop("status").exceptAll(raw_trips).isEmpty()


def test_partition_keys_are_read_as_columns(spark, tmp_path):
    raw_df = create_df(
        spark, schemas.RAW_TRIPS, [make_raw_trip(MAY_TRIP), make_raw_trip(JUNE_TRIP)]
    )
    summary_df = summarize_deliveries(
        read_raw_trips(spark, write_deliveries(raw_df, tmp_path / "source"))
    )
    assert collect_sorted_rows(summary_df) == [
        (2019, 6, 2, parse_ts("2019-05-31 23:10"), parse_ts("2019-06-01 08:10"), 1)
    ]


def test_history_load_resumes_after_crash(
    spark, warehouse, source, awkward_dir, stop_at
):
    stop_at(layout.ROUTE_SUPPLY.name)
    with pytest.raises(SimulatedCrash):
        history.build_history(warehouse, source, HISTORY_WINDOW)
    assert not spark.catalog.tableExists(warehouse.name_of("route_supply"))
    trip_files = warehouse.table(layout.TRIPS).read().inputFiles()

    reused_tables = history.resume_history(warehouse, source, HISTORY_WINDOW)

    assert reused_tables == {"trips", "routes", "route_demand"}
    assert warehouse.table(layout.TRIPS).read().inputFiles() == trip_files
    for table, statement in {
        "route_demand": sql.ROUTE_DEMAND_SQL,
        "route_supply": sql.ROUTE_SUPPLY_SQL,
        "pair_surplus": sql.PAIR_SURPLUS_SQL,
        "pair_deficit": sql.PAIR_DEFICIT_SQL,
    }.items():
        assert_matches_sql(
            warehouse.read(table).drop("period_month"), awkward_dir, statement
        )


def test_changing_history_window_recomputes_hourly_aggregates(warehouse, source):
    history.build_history(warehouse, source, HISTORY_WINDOW)
    one_day = TimeWindow.of_days(date(2019, 6, 1), 1)
    assert history.resume_history(warehouse, source, one_day) == {"trips", "routes"}

    totals = dict(
        collect_sorted_rows(history.summarize_history(warehouse), "table_name", "total")
    )
    trips_df = (
        warehouse.table(layout.TRIPS).read().filter(one_day.contains("pickup_ts"))
    )
    assert totals["route_demand"] == totals["route_supply"] == trips_df.count() > 0


def test_planning_is_idempotent_for_orders_and_snapshots(
    warehouse, awkward_dir, route_forecast, zone_routes, stored_orders
):
    warehouse.table(layout.ORDERS).overwrite(stored_orders)
    inputs = route_forecast, zone_routes, PLAN_PERIODS
    deployment.plan_periods(warehouse, *inputs)
    orders_df = deployment.plan_periods(warehouse, *inputs)
    assert_matches_sql(orders_df, awkward_dir, sql.PLANNED_ORDERS_SQL)
    assert_matches_sql(
        deployment.read_balance(warehouse), awkward_dir, sql.BALANCE_SNAPSHOTS_SQL
    )


def test_plan_days_skips_days_completed_before_crash(
    warehouse, awkward_dir, stop_at, route_forecast, zone_routes, stored_orders
):
    orders_table = warehouse.table(layout.ORDERS)
    orders_table.overwrite(stored_orders)
    days = [PLAN_DAY + timedelta(days=offset) for offset in range(4)]
    inputs = route_forecast, zone_routes, days, "week"
    stop_at(layout.ORDERS.name, skip=2)
    with pytest.raises(SimulatedCrash):
        deployment.plan_days(warehouse, *inputs)

    assert deployment.plan_days(warehouse, *inputs) == days[2:]
    assert deployment.plan_days(warehouse, *inputs) == []
    replace_where = "period // 100 BETWEEN 20190701 AND 20190704 AND period % 100 <= 24"
    assert_matches_sql(
        orders_table.read(), awkward_dir, sql.replanned_orders_sql(replace_where)
    )


def test_schedule_export_writes_header_and_sorted_rows(spark, tmp_path):
    rows = [(2, 1, 5, 5, 9, 0.1 + 0.2), (1, 1, 5, 2, 8, 1e-7), (1, 1, 5, 3, 9, None)]
    schedule_df = create_df(spark, deployment.SCHEDULE_SCHEMA, rows).coalesce(1)
    assert collect_sorted_rows(
        deployment.export_schedule(schedule_df, str(tmp_path / "out"))
    ) == collect_sorted_rows(schedule_df)
    (file,) = (tmp_path / "out").glob("*.csv")
    header, *lines = csv.reader(file.read_text().splitlines())
    assert header == schedule_df.columns
    assert [line[-1] for line in lines] == ["", "1.0E-7", "0.30000000000000004"]


def test_delivery_merge_is_idempotent_and_incremental(spark, warehouse, tmp_path):
    may_df = create_df(spark, schemas.RAW_TRIPS, [make_raw_trip(MAY_TRIP, 2019, 5)])
    source = write_deliveries(may_df, tmp_path / "source")
    assert maintenance.merge_deliveries(warehouse, source) == [Delivery(2019, 5)]
    corrupt_file_preserving_metadata(next(Path(source).rglob("*.parquet")))
    june_df = create_df(
        spark, schemas.RAW_TRIPS, [make_raw_trip(MAY_TRIP), make_raw_trip(JUNE_TRIP)]
    )
    write_deliveries(june_df, Path(source))

    assert maintenance.merge_deliveries(warehouse, source) == [Delivery(2019, 6)]
    assert maintenance.merge_deliveries(warehouse, source, [Delivery(2019, 6)]) == []
    pickups_df = warehouse.table(layout.ROUTE_PICKUPS).read()
    assert collect_sorted_rows(pickups_df) == [
        (2019053123, key(1, 2), 2),
        (2019060108, key(1, 2), 1),
    ]

    write_deliveries(june_df, Path(source))
    with pytest.raises(ValueError, match="201906.* have changed"):
        maintenance.merge_deliveries(warehouse, source)


def test_restatement_overwrites_only_requested_periods(spark, warehouse):
    raw_df = create_df(
        spark, schemas.RAW_TRIPS, [make_raw_trip(MAY_TRIP), make_raw_trip(JUNE_TRIP)]
    )
    maintenance.store_zone_pickups(warehouse, raw_df)
    may_periods = PeriodRange(2019050100, 2019053124)
    restated_df = maintenance.restate_zone_pickups(
        warehouse, raw_df.union(raw_df), may_periods
    )
    assert collect_sorted_rows(restated_df) == [(2019053123, 1, 2), (2019060108, 1, 1)]


def test_route_upsert_reports_updated_inserted_and_rejected_counts(
    spark, warehouse, tmp_path
):
    table = warehouse.table(layout.ROUTES)
    table.overwrite(
        create_df(
            spark, schemas.ZONE_ROUTES, [make_route(1, 2, 1.0), make_route(2, 1, 1.0)]
        )
    )
    rows = [
        make_route(*upload)[:4]
        for upload in ((1, 2, 2.0), (1, 2, 4.0), (3, 4, 5.0), (2, 1, 0.0))
    ]
    upload_dir = str(tmp_path / "uploads")
    create_df(spark, schemas.ROUTE_DISTANCES, rows).write.parquet(
        upload_dir, compression="gzip"
    )
    uploads = maintenance.import_uploads(warehouse, upload_dir)

    for expected_counts in ((1, 1, 1), (2, 0, 1)):
        assert maintenance.merge_uploads(warehouse, uploads) == expected_counts
        assert collect_sorted_rows(table.read()) == [
            make_route(1, 2, 3.0),
            make_route(2, 1, 1.0),
            make_route(3, 4, 5.0, None),
        ]


def test_daily_run_resumes_after_crash_and_exports_orders(
    spark, warehouse, city_dir, stop_at
):
    source = f"{city_dir}/raw_trips.parquet"
    existing_df = spark.read.parquet(f"{city_dir}/stored_orders.parquet").toDF(
        *ORDER_COLUMNS
    )
    orders_table = warehouse.table(layout.ORDERS)
    orders_table.overwrite(existing_df)
    args = warehouse, source, PLAN_DAY, HISTORY_WINDOW.start, "night"
    stop_at(layout.MODEL_FORECAST.name)
    with pytest.raises(SimulatedCrash):
        run_daily(*args)

    exported = run_daily(*args)

    assert run_daily(*args) == exported
    for dataset_name in ("trips", "models/route_demand", "model_forecast", "deficit"):
        assert warehouse.versioned(dataset_name).latest().number == 1
    is_plan_day = PLAN_PERIODS.contains().eqNullSafe(True)
    assert collect_sorted_rows(
        orders_table.read().filter(~is_plan_day)
    ) == collect_sorted_rows(existing_df.filter(~is_plan_day))
    schedule_df = spark.read.options(
        header=True, enforceSchema=False, mode="FAILFAST"
    ).csv(exported.schedule, deployment.SCHEDULE_SCHEMA)
    planned_orders = collect_sorted_rows(orders_table.read().filter(is_plan_day))
    assert (
        set()
        < set(collect_sorted_rows(schedule_df, *orders_table.read().columns))
        <= set(planned_orders)
    )
    assert all(zone and from_zone for _, zone, from_zone, _ in planned_orders)
    balance_df = spark.read.csv(exported.balance_series, header=True)
    assert balance_df.agg(F.sum("deployed")).first()[0] == sum(
        qty for *_, qty in planned_orders
    )
    forecast_trips = (
        warehouse.table(layout.MODEL_FORECAST).read().agg(F.sum("demand")).first()[0]
    )
    trips_df = clean_trips(spark.read.parquet(source))
    actual_df = trips_df.filter(PLAN_PERIODS.hours().contains("pickup_ts"))
    assert forecast_trips == pytest.approx(actual_df.count(), rel=0.2)
