"""End-to-end daily pipeline, from raw trips to the next day's orders and reports."""

import math
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fleetflow.defaults import HISTORY_WINDOW, PLAN_DAY
from fleetflow.functions.clock import (
    HOURS_PER_DAY,
    PeriodRange,
    TimeWindow,
    start_of_day,
)
from fleetflow.models.registry import ROUTE_DEMAND_MODEL, ModelStore
from fleetflow.models.scoring import fractional_forecast, predict_routes
from fleetflow.models.selection import refit_selected
from fleetflow.operators.flows import filter_forecast_by_days, travel_time_range
from fleetflow.plans.deployment import (
    SCHEDULE_SCHEMA,
    export_schedule,
    replan_range,
    read_plan,
    read_routes,
)
from fleetflow.plans.forecasts import store_forecast
from fleetflow.plans.history import (
    Sources,
    read_demand_history,
    get_stored_window,
    update_history,
)
from fleetflow.session import reliable_checkpoint
from fleetflow.sources import layout
from fleetflow.sources.schemas import STORED_ORDERS
from fleetflow.sources.tables import CommitMarkers
from fleetflow.sources.warehouse import Warehouse


class DailyReports(NamedTuple):
    """Paths to the CSV folders containing a day's reports for all zones."""

    balance_series: str
    schedule: str


def run_daily(
    warehouse: Warehouse,
    sources: Sources,
    day: date,
    history_start: datetime,
    run_id: str = "daily",
) -> DailyReports:
    """Update the history, refit the selected model, then forecast, plan and report on ``day``.

    Only new and changed files are read. Forecasts, orders and reports for other days are preserved.
    Each later step commits its output with the run ID, making the call idempotent: a retry resumes
    an interrupted run and does not replan a successful one. Pass a different ``run_id`` to replan
    the day, for example after late-arriving data.
    """
    run_id = f"{run_id} for {day} from {sources} since {history_start}"
    # The window is open-ended, so it is the same for all days. Training is cut off at ``day``.
    window = TimeWindow(history_start, datetime.max)
    update_history(warehouse, sources, get_stored_window(warehouse) or window)

    markers = {f"plan {day}": run_id}
    if not warehouse.table(layout.ORDERS).is_done(markers):
        model_store = ModelStore(warehouse, ROUTE_DEMAND_MODEL)
        history = read_demand_history(warehouse, window)
        if model_store.notes().get("run_id") != run_id:
            refit_selected(model_store, history, start_of_day(day), run_id=run_id)
        # Look back to include trips that depart the previous evening and arrive early in the day.
        routes = read_routes(warehouse)
        lookback = math.ceil(travel_time_range(routes)[1] / timedelta(hours=1))
        first_hour = start_of_day(day) - timedelta(hours=lookback)
        hours = lookback + HOURS_PER_DAY
        predictions = predict_routes(
            model_store.load(), routes, first_hour, hours, history
        )
        _plan_day(warehouse, predictions, day, markers)
    return _export_reports(warehouse, day, run_id)


def plan_from_model(
    warehouse: Warehouse, day: date, version: int | None = None
) -> DataFrame:
    """Replace and return the orders for ``day`` using a stored model version (default: latest).

    No training is performed. The forecast covers all stored routes for the 24 hours of ``day``
    only, and is stored unrounded.
    """
    model = ModelStore(warehouse, ROUTE_DEMAND_MODEL).load(version)
    routes = read_routes(warehouse)
    history = warehouse.table(layout.ROUTE_DEMAND).read()
    predictions = predict_routes(
        model, routes, start_of_day(day), HOURS_PER_DAY, history
    )
    return _plan_day(warehouse, predictions, day)


def trips_to_deployment(
    spark: SparkSession, data_dir: str, day: date = PLAN_DAY
) -> DataFrame:
    """Run the pipeline from raw trips to orders for ``day`` and return the exported schedule."""
    orders = spark.read.schema(STORED_ORDERS).parquet(
        f"{data_dir}/stored_orders.parquet"
    )
    orders = orders.withColumnsRenamed({"fcst_period": "period", "zone_id": "zone"})
    warehouse = Warehouse.scratch(spark)
    warehouse.table(layout.ORDERS).overwrite(orders)
    report_paths = run_daily(
        warehouse, f"{data_dir}/raw_trips.parquet", day, HISTORY_WINDOW.start
    )
    return spark.read.csv(
        report_paths.schedule,
        SCHEDULE_SCHEMA,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def _plan_day(
    warehouse: Warehouse,
    predictions: DataFrame,
    day: date,
    markers: CommitMarkers | None = None,
) -> DataFrame:
    forecast = reliable_checkpoint(fractional_forecast(predictions))
    day_forecast = filter_forecast_by_days(forecast, TimeWindow.of_days(day, 1))
    store_forecast(warehouse, day_forecast, layout.MODEL_FORECAST)
    return replan_range(warehouse, forecast, PeriodRange.of_day(day), markers)


def _export_reports(warehouse: Warehouse, day: date, run_id: str) -> DailyReports:
    versions = warehouse.versioned(f"reports/{day}")
    latest = versions.latest()
    is_exported = latest.record.get("run_id") == run_id
    subfolder = latest.record["folder"] if is_exported else versions.new_subfolder()
    folders = DailyReports(
        *(versions.path(f"{subfolder}/{name}") for name in DailyReports._fields)
    )
    if not is_exported:
        series, schedule = read_plan(warehouse, PeriodRange.of_day(day))
        series.sortWithinPartitions("zone", "period").write.csv(
            folders.balance_series, header=True
        )
        export_schedule(schedule, folders.schedule)
        versions.publish({"run_id": run_id, "folder": subfolder}, after=latest)
    return folders
