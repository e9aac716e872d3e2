"""Tests for the CLI and the session settings that jobs rely on."""

from functools import partial
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from fleetflow.cli import main
from fleetflow.operators.reports import deployment_schedule, zone_balance_series
from fleetflow.operators.sql import (
    NEAREST_DRAWS_SQL,
    PLAN_DAY_PREDICATE,
    ROUTE_DURATIONS_SQL,
)
from fleetflow.operators.trips import clean_trips
from fleetflow.session import CHECKPOINT_DIR_KEY, scratch_folder, get_checkpoint_dir
from fleetflow.sources import layout
from tests.support import (
    ZONED_TRIPS_SCHEMA,
    assert_matches_sql,
    create_df,
    collect_sorted_rows,
    make_trip,
    write_deliveries,
)


def run(command, **options):
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_query_command_writes_parquet(spark, awkward_dir, tmp_path):
    run("query", name="route_durations", data=awkward_dir, output=tmp_path / "out")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), awkward_dir, ROUTE_DURATIONS_SQL
    )


@pytest.fixture
def job(warehouse):
    return partial(run, warehouse=warehouse.location, database=warehouse.database)


def test_plan_and_plan_days_write_same_orders(job, warehouse, capsys, awkward_dir):
    inputs = {
        "forecast": f"{awkward_dir}/route_forecast.parquet",
        "routes": f"{awkward_dir}/zone_routes.parquet",
    }
    expected_sql = (
        f"SELECT * EXCLUDE needed FROM ({NEAREST_DRAWS_SQL}) WHERE {PLAN_DAY_PREDICATE}"
    )

    job("plan", first=2019070100, last=2019070124, **inputs)
    assert_matches_sql(warehouse.table(layout.ORDERS).read(), awkward_dir, expected_sql)
    job("plan-days", day="2019-07-01", days=1, run_id="first", **inputs)
    assert_matches_sql(warehouse.table(layout.ORDERS).read(), awkward_dir, expected_sql)

    capsys.readouterr()
    job("unused-folders")
    assert len(capsys.readouterr().out.split()) == 4


def test_reports_requested_zone_after_planning_with_stored_routes(
    spark, job, tmp_path, awkward_dir
):
    job("load-routes", folder=f"{awkward_dir}/zone_routes.parquet")
    job(
        "plan",
        forecast=f"{awkward_dir}/route_forecast.parquet",
        first=2019070100,
        last=2019070124,
    )
    job("report", zone=7, to=tmp_path / "out")

    for name, query in (
        ("balance_series", zone_balance_series),
        ("schedule", deployment_schedule),
    ):
        expected = query(spark, awkward_dir, zone=7)
        actual = spark.read.csv(f"{tmp_path}/out/{name}", expected.schema, header=True)
        rows = collect_sorted_rows(actual.drop("avg_distance"))
        assert rows and rows == collect_sorted_rows(expected.drop("avg_distance"))
        assert rows != collect_sorted_rows(
            query(spark, awkward_dir).drop("avg_distance")
        )


def test_merge_restate_and_stream_produce_same_trip_count(
    job, warehouse, tmp_path, raw_trips
):
    source = write_deliveries(raw_trips, tmp_path / "source")
    job("merge-deliveries", source=source)
    job("restate", source=source, first=0, last=9999123124)
    job("stream-trips", inbox=source, keep="flows")

    trip_count = clean_trips(raw_trips).count()
    for spec in (layout.ROUTE_PICKUPS, layout.ZONE_PICKUPS, layout.LIVE_FLOWS):
        assert (
            warehouse.read(spec.name).groupBy().sum("demand").first()[0] == trip_count
        )


def test_replans_from_stored_forecast(job, warehouse, awkward_dir):
    expected_sql = f"SELECT * EXCLUDE needed FROM ({NEAREST_DRAWS_SQL})"
    orders = warehouse.table(layout.ORDERS)
    job("load-routes", folder=f"{awkward_dir}/zone_routes.parquet")
    job("deliver-forecast", forecast=f"{awkward_dir}/route_forecast.parquet")
    assert_matches_sql(orders.read(), awkward_dir, expected_sql)

    orders.clear()
    job(
        "plan",
        first=2019070100,
        last=2019070124,
        database=f"{warehouse.database}_later",
    )
    assert_matches_sql(
        orders.read(), awkward_dir, f"{expected_sql} WHERE {PLAN_DAY_PREDICATE}"
    )


def test_daily_run_uses_mapped_source_and_imported_model_between_history_updates(
    spark, job, warehouse, tmp_path
):
    trips = create_df(
        spark,
        ZONED_TRIPS_SCHEMA,
        [make_trip("2019-06-30 08:00", n, 3 - n) for n in (1, 2)],
    )
    trips.withColumnRenamed("distance", "km").write.parquet(f"{tmp_path}/cabs")
    # Stub model that predicts hourly trips as five times the pickup zone ID.
    model = SimpleNamespace(predict=lambda features: 5 * features[:, 1].astype(int))
    (tmp_path / "model.pkl").write_bytes(cloudpickle.dumps(model))

    job(
        "ingest-source",
        source_name="cabs",
        pattern=tmp_path / "cabs",
        map="distance=km",
    )
    job("import-model", model=tmp_path / "model.pkl")
    job("daily", day="2019-07-01", run_id="first")
    job("update-history")
    assert warehouse.table(layout.ROUTE_DEMAND).versions.latest().number == 1
    orders = collect_sorted_rows(warehouse.table(layout.ORDERS).read())
    assert orders == [(2019070100 + hour, 2, 1, 5) for hour in range(24)]


def test_registers_folder_as_named_table(spark, job, warehouse, awkward_dir):
    folder = f"{awkward_dir}/boroughs.parquet"
    job("register", table="borough_list", folder=folder)
    assert warehouse.read("borough_list").count() == spark.read.parquet(folder).count()


def test_error_lists_missing_options(capsys):
    with pytest.raises(SystemExit):
        run("daily", source="trips", day="2019-07-01")
    assert "--warehouse, --run-id" in capsys.readouterr().err


def mock_cluster_session(settings):
    """Return a mock cluster session that tracks its checkpoint directory."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_folders_and_checkpoints_use_configured_shared_dir():
    session = mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared"})
    assert scratch_folder(session).startswith("hdfs:///shared/")
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared"


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(mock_cluster_session({}))
