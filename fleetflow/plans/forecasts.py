"""Jobs that load the forecast table incrementally by date and plan from it."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.defaults import HISTORY_WINDOW
from fleetflow.functions.clock import (
    HOURS_PER_DAY,
    PeriodRange,
    TimeWindow,
    hour_from_fields,
    is_valid_hour,
    to_period,
    shift_clamped,
    timestamp_ntz_literal,
)
from fleetflow.models.registry import ROUTE_DEMAND_MODEL, ModelStore
from fleetflow.models.scoring import fractional_forecast
from fleetflow.models.training import train_recent_demand
from fleetflow.operators.apportionment import split_by_route
from fleetflow.operators.flows import (
    FORECAST_HOUR_COLUMNS,
    filter_forecast_affecting,
    route_demand,
    travel_time_range,
    trip_flows,
)
from fleetflow.operators.trips import clean_trips, with_zone_ids
from fleetflow.plans.deployment import replan_range, read_routes
from fleetflow.session import reliable_checkpoint
from fleetflow.sources import layout
from fleetflow.sources.schemas import RAW_TRIPS
from fleetflow.sources.tables import TableSpec
from fleetflow.sources.warehouse import Warehouse

LAST_TWO_DAYS_START = HISTORY_WINDOW.end - timedelta(days=2)

_DATE_COLUMNS = FORECAST_HOUR_COLUMNS[:3]


def store_forecast(
    warehouse: Warehouse, batch: DataFrame, spec: TableSpec = layout.FORECAST
) -> None:
    """Overwrite the stored forecast for the dates in ``batch``, leaving other dates unchanged.

    ``batch`` is evaluated several times, so checkpoint it if it is expensive to compute.
    """
    dates = batch.select(*_DATE_COLUMNS).distinct()
    warehouse.table(spec).replace_listed_periods(dates, batch)


def plan_stored_forecast(
    warehouse: Warehouse, periods: PeriodRange, table_name: str = layout.FORECAST.name
) -> None:
    """Replace the snapshots and orders for ``periods`` using the forecast in ``table_name``.

    Only days whose departures can affect those periods are read, regardless of when they were
    loaded.
    """
    forecast = filter_forecast_affecting(
        warehouse.find(table_name), read_routes(warehouse), periods.hours()
    )
    replan_range(warehouse, forecast, periods)


def plan_delivery(warehouse: Warehouse, batch: DataFrame) -> PeriodRange | None:
    """Store a forecast batch, then replan and return the affected periods, if any.

    These include the hours on adjacent days in which its vehicles can arrive, so batches can be
    processed in any order with the same result as planning the full forecast at once.
    """
    min_travel_time, max_travel_time = travel_time_range(read_routes(warehouse))
    store_forecast(warehouse, batch)
    day = F.when(is_valid_hour(*_DATE_COLUMNS, F.lit(0)), F.make_date(*_DATE_COLUMNS))
    first_day, last_day = batch.agg(F.min(day), F.max(day)).first()
    if first_day is None:
        return None
    days = TimeWindow.of_days(first_day, (last_day - first_day).days + 1)
    last_departure = days.end.replace(minute=0, second=0, microsecond=0)
    periods = PeriodRange.between(
        shift_clamped(days.start, min_travel_time),
        shift_clamped(last_departure, max_travel_time),
    )
    plan_stored_forecast(warehouse, periods)
    return periods


def split_stored_forecast(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Apportion the zone forecast in ``table_name`` to routes, weighted by stored route demand.

    Shares assigned to a route overwrite their dates in the forecast table used for planning.
    Returns all shares as ``(period, zone, route_key, demand)``, including unassigned ones.
    """
    history = warehouse.find(layout.ROUTE_DEMAND.name)
    shares = reliable_checkpoint(split_by_route(warehouse.find(table_name), history))
    store_forecast(warehouse, shares.filter(F.isnotnull("route_key")))
    period = to_period(hour_from_fields(*FORECAST_HOUR_COLUMNS))
    return shares.select(period.alias("period"), "zone", "route_key", "demand")


def forecast_from_recent_demand(
    spark: SparkSession,
    data_dir: str,
    first_hour: datetime = LAST_TWO_DAYS_START,
    hours: int = 2 * HOURS_PER_DAY,
) -> DataFrame:
    """Train an autoregressive route demand model and store its recursive forecast.

    Returns every known route for each forecast hour, with its lags and the ``actual`` pickups.
    """
    raw_trips = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = clean_trips(raw_trips).filter(
        F.col("pickup_ts") >= timestamp_ntz_literal(HISTORY_WINDOW.start)
    )
    history = route_demand(trip_flows(with_zone_ids(trips)))

    warehouse = Warehouse.scratch(spark)
    model_store = ModelStore(warehouse, ROUTE_DEMAND_MODEL)
    predictions = train_recent_demand(
        model_store, history, first_hour, hours
    ).predictions
    warehouse.table(layout.MODEL_FORECAST).overwrite(fractional_forecast(predictions))
    return predictions.drop("period_ts")
