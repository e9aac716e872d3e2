"""Tests for incremental planning from forecast deliveries, zone forecasts and the daily run."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetflow.defaults import HISTORY_WINDOW, PLAN_DAY, PLAN_PERIODS
from fleetflow.functions.clock import PeriodRange, TimeWindow
from fleetflow.models.demand import AdditiveModel
from fleetflow.models.registry import ROUTE_DEMAND_MODEL, ModelStore
from fleetflow.operators.apportionment import split_by_route
from fleetflow.plans import daily, deployment, forecasts, history, maintenance, sql
from fleetflow.plans.ingest import TripSource
from fleetflow.sources import layout, schemas
from tests.support import (
    ZONED_TRIPS_SCHEMA,
    create_arrow_table,
    assert_matches_sql,
    corrupt_file_preserving_metadata,
    deliver,
    get_table_files,
    create_df,
    key,
    make_route,
    collect_sorted_rows,
    make_trip,
)

ZONE_FORECAST_SCHEMA = (
    "fcst_year int, fcst_month int, fcst_day int, fcst_hour int, zone long, demand long"
)
PICKUPS_SCHEMA = "zone long, hour int, route_key long, demand long"


def test_out_of_order_deliveries_match_full_forecast_plan(
    warehouse, awkward_dir, route_forecast, zone_routes
):
    maintenance.store_routes(warehouse, zone_routes)
    day = F.array("fcst_year", "fcst_month", "fcst_day")
    split_day = F.lit([2019, 7, 1])
    outdated_df = route_forecast.filter(day == split_day).withColumn(
        "demand", F.col("route_key") % 7
    )
    earlier_df = route_forecast.filter(day <= split_day)
    later_df = route_forecast.filter(day > split_day)
    for delivery_df in (later_df, outdated_df, earlier_df):
        forecasts.plan_delivery(warehouse, delivery_df)

    assert collect_sorted_rows(
        warehouse.table(layout.FORECAST).read()
    ) == collect_sorted_rows(route_forecast)
    assert_matches_sql(
        deployment.read_balance(warehouse), awkward_dir, sql.BALANCE_SNAPSHOTS_SQL
    )
    assert_matches_sql(
        deployment.read_plan(warehouse)[1], awkward_dir, sql.FULL_SCHEDULE_SQL
    )


def test_daily_plan_includes_previous_evening_and_prunes_other_months(spark, warehouse):
    routes = [make_route(1, 2, 1.0, 70), make_route(2, 1, 1.0, 70)]
    maintenance.store_routes(warehouse, create_df(spark, schemas.ZONE_ROUTES, routes))
    with pytest.raises(LookupError, match="route_forecast has not been loaded"):
        forecasts.plan_stored_forecast(warehouse, PLAN_PERIODS)

    def write_forecast(*month_day_hour: int) -> None:
        rows = [
            (key(1, 2), 2019, *month_day_hour, 9),
            (key(2, 1), 2019, *month_day_hour, 2),
        ]
        forecasts.store_forecast(
            warehouse, create_df(spark, schemas.ROUTE_FORECAST, rows)
        )

    write_forecast(5, 31, 23)
    write_forecast(8, 1, 0)
    for file in get_table_files(warehouse.table(layout.FORECAST)):
        corrupt_file_preserving_metadata(file)
    write_forecast(6, 30, 23)
    write_forecast(7, 1, 0)
    forecasts.plan_stored_forecast(warehouse, PLAN_PERIODS)
    assert collect_sorted_rows(warehouse.table(layout.ORDERS).read()) == [
        (2019070100, 1, 2, 7)
    ]


def test_all_views_reflect_rows_added_after_creation(spark, warehouse):
    def write_forecast(day: int) -> None:
        rows = [(key(1, 2), 2019, 7, day, 8, 5), (key(2, 1), 2019, 7, day, 8, 2)]
        forecasts.store_forecast(
            warehouse, create_df(spark, schemas.ROUTE_FORECAST, rows)
        )

    write_forecast(1)
    routes_df = create_df(
        spark, schemas.ZONE_ROUTES, [make_route(1, 2, 1.0), make_route(2, 1, 1.0)]
    )
    counts_df = deployment.setup_planning(
        warehouse, warehouse.read("route_forecast"), routes_df
    )
    write_forecast(2)
    view_counts = dict(
        collect_sorted_rows(
            counts_df.filter(F.col("kind") == "view"), "object_name", "row_count"
        )
    )
    assert len(view_counts) == 5 and all(view_counts.values())
    assert {name: spark.table(name).count() / 2 for name in view_counts} == view_counts

    warehouse.append_only("raw", schemas.TRIPS)
    lookup_dfs = create_df(spark, schemas.RAW_ZONES, []), create_df(
        spark, schemas.BOROUGHS, []
    )
    history.publish_views(warehouse.read("raw"), *lookup_dfs, HISTORY_WINDOW)
    new_trips = [make_trip("2019-06-01", *zones) for zones in ("12", "12", "21")]
    create_df(spark, schemas.TRIPS, new_trips).write.insertInto(
        warehouse.name_of("raw")
    )
    view_names = "flows route_demand route_supply pair_surplus pair_deficit route_distances".split()
    assert [spark.table(name).count() for name in view_names] == [2, 2, 2, 1, 1, 2]


def test_zone_totals_are_apportioned_by_largest_remainder(spark):
    rng = random.Random(9)
    pickups = {
        (zone, hour): {
            key(zone, do_zone): rng.choice([1, 1, 2, 7, 10**12])
            for do_zone in range(zone)
        }
        for zone, hour in product(range(1, 12), (8, 9))
    }
    totals = {
        (day, hour, zone): rng.choice([-3, 0, 1, 2, 3, 5, 17, 2**61])
        for day, hour, zone in product(range(1, 9), (8, 9, 10), range(1, 12))
    }
    expected = []
    for (day, hour, zone), total in totals.items():
        weights = pickups.get((zone, hour), {None: 1})
        quotas = {
            route_key: divmod(total * weight, sum(weights.values()))
            for route_key, weight in weights.items()
        }
        shares = Counter(
            {route_key: quotient for route_key, (quotient, _) in quotas.items()}
        )
        shares.update(
            sorted(quotas, key=lambda route_key: -quotas[route_key][1])[
                : total - shares.total()
            ]
        )
        expected += [
            (2019, 7, day, hour, zone, *share)
            for share in (+shares).items()
            if total > 0
        ]

    forecast_rows = [
        (2019, 7, *zone_hour, demand)
        for zone_hour in totals
        for demand in (totals[zone_hour] - 1, 1, None)
    ]
    forecast_rows += [
        (2019, 7, 1, 24, 1, 5),
        (2019, 9, 31, 8, 1, 5),
        (2019, 7, 1, 8, None, 5),
    ]
    pickup_rows = [
        (*zone_hour, *route_weight)
        for zone_hour, weights in pickups.items()
        for route_weight in weights.items()
    ]
    shares = split_by_route(
        create_df(spark, ZONE_FORECAST_SCHEMA, forecast_rows),
        create_df(spark, PICKUPS_SCHEMA, pickup_rows),
    )
    assert Counter(collect_sorted_rows(shares)) == Counter(expected)


def test_column_mapped_source_produces_orders_directly_and_via_zone_forecast(
    spark, warehouse, tmp_path
):
    deliver(
        tmp_path / "meters",
        6,
        *[make_trip("2019-06-01 08:00", "1", zone) for zone in "222?"],
    )
    cab_trips = create_arrow_table(
        ZONED_TRIPS_SCHEMA, [make_trip("2019-06-01 08:00", 2, 1, 5, 2.5)]
    )
    pq.write_table(
        cab_trips.rename_columns({"distance": "km"}), tmp_path / "cabs.parquet"
    )
    sources = [
        TripSource.of_deliveries(spark, f"{tmp_path}/meters"),
        TripSource("cabs", f"{tmp_path}/cabs.parquet", {"distance": "km"}),
    ]
    observed_plan_df = deployment.plan_observed_hours(warehouse, sources)
    assert collect_sorted_rows(observed_plan_df) == [(2019060108, 1, 2, 2, 2.5)]

    zone_forecast_rows = [
        (2019, 7, 1, 8, 1, 9),
        (2019, 7, 1, 8, 2, 1),
        (2019, 7, 1, 8, 3, 4),
    ]
    create_df(spark, ZONE_FORECAST_SCHEMA, zone_forecast_rows).write.saveAsTable(
        warehouse.name_of("by_zone")
    )
    assert collect_sorted_rows(
        forecasts.split_stored_forecast(warehouse, "by_zone").drop("period")
    ) == [
        (1, key(1, 0), 2),
        (1, key(1, 2), 7),
        (2, key(2, 1), 1),
        (3, None, 4),
    ]
    forecasts.plan_stored_forecast(warehouse, PLAN_PERIODS)
    orders_df = warehouse.table(layout.ORDERS).read()
    assert collect_sorted_rows(orders_df) == [
        (2019060108, 1, 2, 2),
        (2019070108, 1, 2, 6),
    ]


@pytest.mark.parametrize("candidate", ["seasonal_steady", "recent_demand"])
def test_balanced_long_routes_have_no_deficit_after_midnight(
    spark, warehouse, tmp_path, candidate
):
    hours = [
        f"2019-06-{day} {hour:02}:00" for day, hour in product(range(17, 31), range(24))
    ]
    trips = [
        make_trip(hour, *zones, minutes=70)
        for hour, zones in product(hours, ("12", "21"))
    ]
    deliver(tmp_path / "source", 6, *trips * 20)
    untrained_model = AdditiveModel(create_df(spark, schemas.MODEL_WEIGHTS, []))
    ModelStore(warehouse, ROUTE_DEMAND_MODEL).save(untrained_model, candidate=candidate)

    daily.run_daily(warehouse, f"{tmp_path}/source", PLAN_DAY, HISTORY_WINDOW.start)
    series_df, schedule_df = deployment.read_plan(warehouse)
    assert collect_sorted_rows(series_df) == [
        (2019070100 + h, z, 20, 0, 0, 0) for h in range(24) for z in (1, 2)
    ]
    assert schedule_df.isEmpty() and warehouse.read("model_forecast").count() == 48


def test_later_runs_preserve_reports_and_history_window_and_exclude_zone_0_from_orders(
    warehouse, tmp_path
):
    zone_pairs = ["12"] * 9 + ["21"] + ["?2"] * 20 + ["2?"]
    days = [f"2019-06-{day} 08:00" for day in range(17, 31)]
    deliver(
        tmp_path / "source",
        6,
        *(make_trip(day, *zones) for day, zones in product(days, zone_pairs)),
    )
    source = f"{tmp_path}/source"
    one_day_window = TimeWindow.of_days(date(2019, 6, 20), 1)
    history.update_history(warehouse, source, one_day_window)
    demand_df = history.read_demand_history(warehouse, history.OPEN_WINDOW)
    assert demand_df.agg(F.sum("demand")).first()[0] == len(days) * len(zone_pairs)

    def collect_first_day_outputs() -> list[list[tuple]]:
        forecast_df = warehouse.read("model_forecast").filter(F.col("fcst_day") == 1)
        reports = deployment.read_zone_reports(warehouse, zone=1)
        return [
            collect_sorted_rows(forecast_df),
            *(
                collect_sorted_rows(df.filter(PLAN_PERIODS.contains()))
                for df in reports
            ),
        ]

    daily.run_daily(warehouse, source, PLAN_DAY, HISTORY_WINDOW.start)
    before = collect_first_day_outputs()
    history.update_history(warehouse, source)
    daily.run_daily(
        warehouse, source, PLAN_DAY + timedelta(days=1), HISTORY_WINDOW.start
    )
    daily.plan_from_model(warehouse, PLAN_DAY + timedelta(days=2))

    assert all(before) and collect_first_day_outputs() == before
    assert warehouse.table(layout.ROUTE_DEMAND).versions.latest().number == 1
    _, schedule_df = deployment.read_plan(
        warehouse, PeriodRange(2019070100, 2019070324)
    )
    expected_orders = [(2019070008 + 100 * day, 1, 2) for day in (1, 2, 3)]
    assert (
        collect_sorted_rows(schedule_df, "period", "zone", "from_zone")
        == expected_orders
    )
    assert (
        collect_sorted_rows(
            warehouse.read("deploy_orders"), "period", "zone", "from_zone"
        )
        == expected_orders
    )
    assert (0,) in collect_sorted_rows(warehouse.read("deficit"), "zone")
