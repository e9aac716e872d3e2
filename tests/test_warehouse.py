"""Warehouse tests: incremental updates, multiple sources, stored plans and cross-session views."""

import logging
from datetime import timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from fleetflow.defaults import HISTORY_WINDOW, PLAN_DAY, PLAN_PERIODS
from fleetflow.models.demand import AdditiveModel
from fleetflow.models.registry import ROUTE_DEMAND_MODEL, ModelStore
from fleetflow.operators.flows import forecast_by_zone
from fleetflow.plans import (
    daily,
    deployment,
    history,
    ingest,
    maintenance,
    publishing,
    sql,
)
from fleetflow.sources import layout, schemas
from tests.support import (
    ORDERS_SCHEMA,
    SimulatedCrash,
    create_arrow_table,
    corrupt_file_preserving_metadata,
    deliver,
    create_df,
    key,
    make_route,
    collect_sorted_rows,
    run_sql,
    make_trip,
)

HISTORY_TABLES = (layout.TRIPS, layout.ROUTES, layout.ROUTE_DEMAND, layout.ROUTE_SUPPLY)
MARCH, APRIL, MAY, JUNE = (
    make_trip(f"2019-0{month}-10 08:55", "1", "2") for month in (3, 4, 5, 6)
)


def get_latest_version_numbers(warehouse, specs=HISTORY_TABLES) -> list[int]:
    return [warehouse.table(spec).versions.latest().number for spec in specs]


def test_update_history_processes_changes_incrementally(warehouse, tmp_path, stop_at):
    source_dir = tmp_path / "source"
    march_file = deliver(source_dir, 3, MARCH)
    deliver(source_dir, 4, APRIL)
    bad_files = [
        deliver(
            source_dir,
            4,
            APRIL,
            make_trip("2019-04-11 09:00", "1", "2", distance=1e17),
            name="b",
        ),
        deliver(source_dir, 2, make_trip("2019-02-11 09:00", "8", "9")),
    ]
    deliver(source_dir, 5, MAY)
    history.update_history(warehouse, str(source_dir), HISTORY_WINDOW)
    demand_table = warehouse.table(layout.ROUTE_DEMAND)
    files_before = set(demand_table.read().inputFiles())

    corrupt_file_preserving_metadata(march_file)
    for file in bad_files:
        file.unlink()
    deliver(source_dir, 5, APRIL, APRIL, name="late")
    deliver(
        source_dir, 6, make_trip("2019-06-10 08:55", "1", "2", minutes=16, distance=7.0)
    )
    stop_at(layout.ROUTE_SUPPLY.name)
    with pytest.raises(SimulatedCrash):
        history.update_history(warehouse, str(source_dir), HISTORY_WINDOW)
    history.update_history(warehouse, str(source_dir), HISTORY_WINDOW)

    pickups = [(2019031008, 1), (2019041008, 3), (2019051008, 1), (2019061008, 1)]
    assert (
        collect_sorted_rows(warehouse.read("route_demand"), "period", "demand")
        == pickups
    )
    drop_offs = [(period + 1, count) for period, count in pickups]
    assert (
        collect_sorted_rows(warehouse.read("route_supply"), "period", "supply")
        == drop_offs
    )
    assert collect_sorted_rows(warehouse.read("routes")) == [make_route(1, 2, 2.0, 11)]
    assert warehouse.read("trips").count() == 6
    unchanged_partitions = {
        Path(file).parent.name
        for file in files_before & set(demand_table.read().inputFiles())
    }
    assert unchanged_partitions == {"period_month=201903", "period_month=201905"}

    versions_before = get_latest_version_numbers(warehouse)
    history.update_history(warehouse, str(source_dir), HISTORY_WINDOW)
    assert get_latest_version_numbers(warehouse) == versions_before


def test_ingest_rejects_file_missing_required_column(warehouse, tmp_path, caplog):
    caplog.set_level(logging.INFO, "fleetflow")
    deliver(
        tmp_path / "source",
        5,
        MAY,
        MAY,
        make_trip("2019-05-01 00:00", "1", "2", distance=None),
    )
    ingest.ingest_trips(warehouse, f"{tmp_path}/source")
    assert f"Stored 2 rows in {warehouse.name_of('trips')}" in caplog.text

    # The file must be rejected even though cleaning would drop its only row for a null zone.
    deliver(
        tmp_path / "source", 5, (*MAY[:4], None), name="short", without=["distance"]
    )
    with pytest.raises(
        SparkRuntimeException, match="short.parquet lacks the column distance"
    ):
        ingest.ingest_trips(warehouse, f"{tmp_path}/source")
    assert warehouse.read("trips").count() == 2


def test_column_mapped_sources_are_loaded_and_validated_independently(
    warehouse, tmp_path
):
    source_columns = ["Begun", "dropoff_ts", "trip.miles", "pu_zone", "do_zone"]
    int_zone_trips = create_arrow_table(
        schemas.TRIPS.replace("string", "int"), [(*MAY[:3], 7, 161)]
    )
    (tmp_path / "cabs/2019/05").mkdir(parents=True)
    pq.write_table(
        int_zone_trips.rename_columns(source_columns),
        tmp_path / "cabs/2019/05/a.parquet",
    )
    cabs_source = (
        "cabs",
        f"{tmp_path}/cabs/*/*",
        {"pickup_ts": "BEGUN", "distance": "trip.miles"},
    )
    deliver(tmp_path / "meters", 6, JUNE)

    def load_source(*source_args) -> None:
        ingest.load_source(warehouse, ingest.TripSource(*source_args))

    load_source(*cabs_source)
    load_source("meters", f"{tmp_path}/meters", {})
    load_source(*cabs_source)
    with pytest.raises(ValueError, match="lacks the column km"):
        load_source("meters", f"{tmp_path}/meters", {"distance": "km"})
    trips_without_pickup_ts = int_zone_trips.rename_columns(
        source_columns
    ).drop_columns("Begun")
    pq.write_table(trips_without_pickup_ts, tmp_path / "cabs/2019/05/b.parquet")
    with pytest.raises(ValueError, match="b.parquet lacks the column BEGUN"):
        load_source(*cabs_source)
    pq.write_table(
        int_zone_trips.rename_columns(source_columns),
        tmp_path / "cabs/2019/05/c.parquet",
    )
    with pytest.raises(SparkRuntimeException, match="b.parquet lacks the column Begun"):
        load_source(*cabs_source)

    stored_df = warehouse.read("trips")
    assert collect_sorted_rows(stored_df, "source", *int_zone_trips.column_names) == [
        ("cabs", *MAY[:3], "7", "161"),
        ("meters", *JUNE),
    ]


def test_daily_runs_use_uploaded_routes_selected_model_and_stored_history(
    spark, warehouse, tmp_path
):
    # Each morning, trips to and from unparseable zones leave zone 1 with a net outflow of 10
    # vehicles, and zones 2 and 3 with a net inflow of 20 each.
    morning_trips = [("1", "?", 1.0)] * 12 + [("?", "2", 1.0), ("?", "3", 1.0)] * 21
    morning_trips += [("2", "1", 1.0), ("3", "1", 2.0)]
    trips = [
        make_trip(f"2019-06-{day} 08:00", origin, destination, distance=distance)
        for day, (origin, destination, distance) in product(
            range(17, 31), morning_trips
        )
    ]
    deliver(tmp_path / "source", 6, *trips)
    model_store = ModelStore(warehouse, ROUTE_DEMAND_MODEL)

    def plan_morning_orders(day) -> list[tuple]:
        daily.run_daily(warehouse, f"{tmp_path}/source", day, HISTORY_WINDOW.start)
        orders_df = warehouse.read("deploy_orders").filter(
            F.col("period") == int(f"{day:%Y%m%d}08")
        )
        return collect_sorted_rows(orders_df, "zone", "from_zone", "qty")

    # Allow a tolerance because the model smooths part of each peak across the other hours.
    expected_qty = pytest.approx(9, abs=1)
    assert plan_morning_orders(PLAN_DAY) == [(1, 2, expected_qty)]
    maintenance.merge_uploads(
        warehouse, create_df(spark, schemas.ZONE_ROUTES, [make_route(3, 1, 0.5)])
    )
    model_store.save(model_store.load(), candidate="seasonal_responsive")
    versions_before = get_latest_version_numbers(warehouse)
    assert plan_morning_orders(PLAN_DAY + timedelta(days=1)) == [(1, 3, expected_qty)]
    assert get_latest_version_numbers(warehouse) == versions_before
    assert (model_store.latest_number(), model_store.notes()["candidate"]) == (
        3,
        "seasonal_responsive",
    )
    assert not warehouse.table(layout.PAIR_SURPLUS).exists()

    deliver(
        tmp_path / "source", 7, make_trip("2019-07-01 08:00", "3", "1", distance=9.0)
    )
    history.update_history(warehouse, f"{tmp_path}/source", HISTORY_WINDOW)
    assert make_route(3, 1, 0.5) in collect_sorted_rows(warehouse.read("routes"))


def test_plan_uses_requested_model_version_and_skips_balanced_zones(spark, warehouse):
    routes = [
        make_route(a, b, 1.0 + abs(a - b)) for a, b in product(range(1, 31), repeat=2)
    ]
    maintenance.store_routes(warehouse, create_df(spark, schemas.ZONE_ROUTES, routes))
    model_store = ModelStore(warehouse, ROUTE_DEMAND_MODEL)
    base_weight = ("base", 0, 0.1)
    for weights in ([base_weight], [base_weight, ("route", key(4, 9), 2.7)]):
        model_store.save(
            AdditiveModel(create_df(spark, schemas.MODEL_WEIGHTS, weights))
        )

    assert daily.plan_from_model(warehouse, PLAN_DAY, version=1).isEmpty()
    assert set(collect_sorted_rows(warehouse.read("model_forecast"), "demand")) == {
        (0.1,)
    }
    orders_df = daily.plan_from_model(warehouse, PLAN_DAY)
    assert collect_sorted_rows(orders_df) == [
        (2019070100 + hour, 4, 9, 2) for hour in range(24)
    ]
    assert model_store.latest_number() == 2


def test_zone_reports_reflect_updated_order(spark, warehouse):
    with pytest.raises(LookupError):
        deployment.read_routes(warehouse)
    two_way_routes_df = create_df(
        spark, schemas.ZONE_ROUTES, [make_route(1, 2, 1.5), make_route(2, 1, 2.5)]
    )
    maintenance.store_routes(warehouse, two_way_routes_df)
    rows = [(key(1, 2), 2019, 7, 1, 8, 5), (key(2, 1), 2019, 7, 1, 8, 2)]
    forecast_df = create_df(spark, schemas.ROUTE_FORECAST, rows)
    routes_df = deployment.read_routes(warehouse)
    orders_df = deployment.plan_periods(warehouse, forecast_df, routes_df, PLAN_PERIODS)
    assert collect_sorted_rows(orders_df) == [(2019070108, 1, 2, 3)]

    warehouse.table(layout.ORDERS).overwrite(
        create_df(spark, ORDERS_SCHEMA, [(2019070108, 1, 2, 40)])
    )
    versions_before = get_latest_version_numbers(warehouse, layout.ALL_TABLES)
    series_df, schedule_df = deployment.read_zone_reports(warehouse, zone=1)
    assert collect_sorted_rows(series_df) == [(2019070108, 5, 3, 0, 40)]
    assert collect_sorted_rows(schedule_df) == [(2019070108, 3, 40, 2, 1.5)]
    assert get_latest_version_numbers(warehouse, layout.ALL_TABLES) == versions_before


def test_all_views_expose_later_loads_to_other_sessions(spark, warehouse, awkward_dir):
    publish_args = spark, warehouse.database, warehouse.location
    publishing.publish_warehouse(*publish_args)
    assert publishing.zone_traffic(spark.newSession(), warehouse.database).isEmpty()
    publishing.publish_warehouse(*publish_args, awkward_dir)
    publishing.publish_warehouse(*publish_args)

    history_counts = run_sql(awkward_dir, sql.HISTORY_VIEW_COUNTS_SQL).to_pylist()
    expected = {f"v_{row['view_name']}": row["row_count"] for row in history_counts}
    expected["v_trip_flows"] = expected.pop("v_flows")
    for row in run_sql(awkward_dir, sql.PLANNING_OBJECT_COUNTS_SQL).to_pylist():
        if row["kind"] == "view":
            expected[row["object_name"]] = row["row_count"]
    other_session = spark.newSession()
    views = publishing.HISTORY_VIEWS | publishing.FORECAST_VIEWS
    assert {
        view: other_session.table(warehouse.name_of(view)).count() for view in views
    } == expected


def test_plan_least_distance_stores_orders(warehouse, route_forecast, zone_routes):
    totals_df = deployment.plan_least_distance(warehouse, route_forecast, zone_routes)
    stored_df = warehouse.read("deploy_orders").groupBy("period").sum("qty")
    assert (
        collect_sorted_rows(stored_df)
        == collect_sorted_rows(totals_df, "period", "vehicles")
        != []
    )


def test_invalid_zone_values_are_stored_with_counts(spark, warehouse):
    rows = [
        make_trip("2019-06-01 08:00", *zones)
        for zones in (("1", "2"), ("x", "2"), ("x", "1000"))
    ]
    history.strict_route_distances(warehouse, create_df(spark, schemas.TRIPS, rows))
    assert collect_sorted_rows(warehouse.read("refused_zones")) == [
        ("1000", 1),
        ("x", 2),
    ]


def test_register_demand_folders_creates_table_and_returns_totals(
    spark, warehouse, tmp_path
):
    rows = [(key(*zones), 2019, 7, 1, 8, 5) for zones in ((1, 2), (1, 3), (2, 1))]
    forecast_by_zone(create_df(spark, schemas.ROUTE_FORECAST, rows)).write.parquet(
        f"{tmp_path}/zones"
    )
    totals_df = maintenance.register_demand_folders(
        warehouse, {"by_zone": f"{tmp_path}/zones"}
    )
    assert collect_sorted_rows(totals_df) == [("by_zone", 2, 15)]
    assert collect_sorted_rows(warehouse.read("by_zone"), "zone", "demand") == [
        (1, 10),
        (2, 5),
    ]
