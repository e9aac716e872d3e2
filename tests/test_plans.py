"""Tests for physical plan properties that matter at scale."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from fleetflow import session
from fleetflow.analytics import fleet_size
from fleetflow.defaults import HISTORY_WINDOW
from fleetflow.models import scoring
from fleetflow.operators import allocation, balance, flows, quality, reports
from fleetflow.operators.sql import NEAREST_DRAWS_SQL
from fleetflow.plans import deployment, history
from fleetflow.queries import QUERIES
from fleetflow.sources.schemas import ROUTE_FORECAST, ZONE_ROUTES
from tests.support import ORDERS_SCHEMA, assert_matches_sql, create_df, key, make_route

REPORT_QUERIES = [
    query
    for query in QUERIES.values()
    if query.__module__.startswith(("fleetflow.operators.", "fleetflow.analytics."))
]


def get_executed_plan(df) -> str:
    df.toArrow()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.split(r"^\+- == Initial Plan", plan, flags=re.MULTILINE)[0]


@pytest.mark.parametrize("query", [*REPORT_QUERIES, scoring.score_requests])
def test_reports_avoid_cross_joins_row_udfs_and_unpartitioned_windows(
    spark, awkward_dir, query
):
    plan = query(spark, awkward_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [flows.hourly_flows, balance.observed_zone_balance, balance.zero_filled_balance],
)
def test_flows_and_balances_shuffle_once_after_partial_aggregation(
    spark, city_dir, query
):
    plan = get_executed_plan(query(spark, city_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*HashAggregate.*partial_", plan)


@pytest.mark.parametrize(
    "query", [fleet_size.zone_vehicle_stock, fleet_size.vehicles_in_transit]
)
def test_fleet_size_queries_do_not_aggregate_or_sort_in_scan_stage(
    spark, awkward_dir, query
):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert not re.search("Aggregate|Sort", plan.rpartition("Exchange")[2])
    assert plan.count("Exchange hashpartitioning") == 2


def test_allocation_scans_forecast_once_and_never_shuffles_candidates(spark, city_dir):
    plan = get_executed_plan(allocation.allocate_nearest(spark, city_dir))
    assert len(re.findall(r"FileScan parquet \[route_key#\w+,fcst_year", plan)) == 1
    assert "Exchange" not in plan[: plan.index("BroadcastHashJoin")]


def test_daily_schedule_pushes_down_date_filters_to_forecast_scan(
    spark, city_dir, capsys
):
    reports.deployment_schedule(spark, city_dir).explain("formatted")
    assert re.search(
        r"PushedFilters: .*EqualTo\(fcst_day,30\)", capsys.readouterr().out
    )


def test_trip_scans_prune_columns_and_push_down_filters(spark, city_dir, capsys):
    flows.hourly_flows(spark, city_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "meter_note" not in plan
    assert "GreaterThan(distance,0.0)" in plan


def test_scoring_scans_and_broadcasts_model_once(spark, city_dir):
    plan = get_executed_plan(scoring.score_demand(spark, city_dir))
    assert plan.count("FileScan parquet [feature") == 1
    assert plan.count("BroadcastHashJoin") == plan.count("ReusedExchange") + 1


def test_route_table_above_broadcast_limit_uses_shuffle_join(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(session, "BROADCAST_LIMIT_BYTES", 0)
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    allocations_df = allocation.allocate_nearest(no_broadcast_session, awkward_dir)
    assert "Broadcast" not in get_executed_plan(allocations_df)
    assert_matches_sql(allocations_df, awkward_dir, NEAREST_DRAWS_SQL)


@pytest.mark.parametrize(
    ("validate", "schema", "row"),
    [
        (quality.forecast_problems, ROUTE_FORECAST, (key(1, 2), 2019, 7, 1, 8, 5)),
        (quality.order_problems, ORDERS_SCHEMA, (2019070108, 2, 1, 5)),
    ],
    ids=["forecast", "orders"],
)
def test_validators_split_skewed_key_across_tasks(spark, validate, schema, row):
    skew_session = spark.newSession()
    skew_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skew_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    skew_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    column_names = create_df(skew_session, schema, []).columns
    # Select between two identical values to prevent constant folding of the key.
    values = (
        F.element_at(F.lit([value] * 2), (F.col("id") % 2 + 1).cast("int"))
        for value in row
    )
    duplicates_df = (
        skew_session.range(100_000, numPartitions=8).select(*values).toDF(*column_names)
    )

    problems_df = validate(
        duplicates_df, create_df(skew_session, ZONE_ROUTES, [make_route(1, 2, 1.0)])
    )
    actual = problems_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert actual["problem"].to_pylist() == ["repeated"] * 100_000
    assert len(actual["task"].unique()) >= 4


def count_scans(df, job) -> float:
    """Return how many times ``job`` scans ``df`` across all Spark jobs it triggers."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    job(df.mapInArrow(count_rows, df.schema)).collect()
    return rows_read.value / df.count()


def test_row_counts_share_source_scans(
    spark, warehouse, awkward_dir, raw_trips, route_forecast, zone_routes
):
    lookup_dfs = [
        spark.read.parquet(f"{awkward_dir}/{t}.parquet")
        for t in ("raw_zones", "boroughs")
    ]
    setup = partial(deployment.setup_planning, warehouse, routes=zone_routes)
    assert (
        count_scans(
            raw_trips,
            lambda raw_df: history.publish_views(raw_df, *lookup_dfs, HISTORY_WINDOW),
        )
        == 2
    )
    assert count_scans(route_forecast, setup) == 2
    assert count_scans(raw_trips, partial(history.quarantine_trips, warehouse)) == 1
