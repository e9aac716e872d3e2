"""Schemas and partitioning of the warehouse tables."""

from fleetflow.sources import schemas
from fleetflow.sources.tables import TableSpec

ALL_TABLES: list[TableSpec] = []


def _register_table(name: str, schema: str, **spec_options) -> TableSpec:
    ALL_TABLES.append(TableSpec(name, schema, **spec_options))
    return ALL_TABLES[-1]


_ZONE_HOUR_DDL = "period bigint, zone bigint"
_ROUTE_HOUR_DDL = f"{_ZONE_HOUR_DDL}, route_key bigint, period_ts timestamp_ntz"
_CALENDAR_DDL = "year int, month int, day int, hour int"
_PARTITION_BY_MONTH = {"period": "period"}
_PARTITION_BY_DAY = {"period": "period", "by_day": True}
_PARTITION_BY_FORECAST_DAY = {
    "period": "fcst_year * 1000000L + fcst_month * 10000L + fcst_day * 100L",
    "by_day": True,
}

# Observed history
SOURCE_FILES = _register_table(
    "source_files",
    "source string, path string, bytes bigint, modified timestamp, mapping string, "
    "file_id bigint, batch bigint",
)
TRIPS = _register_table(
    "trips",
    f"source string, {schemas.TRIPS}, file_id bigint, batch bigint",
    key="batch",
    counted=True,
)
PICKUP_INDEX = _register_table(
    "pickup_index", "batch bigint, pickup_month int, trips bigint"
)
ROUTE_DEMAND = _register_table(
    "route_demand",
    f"{_ROUTE_HOUR_DDL}, {_CALENDAR_DDL}, demand bigint, observed int",
    **_PARTITION_BY_MONTH,
)
ROUTE_SUPPLY = _register_table(
    "route_supply",
    f"{_ROUTE_HOUR_DDL}, supply bigint, observed int",
    **_PARTITION_BY_MONTH,
)
PAIR_SURPLUS = _register_table(
    "pair_surplus",
    f"{_ZONE_HOUR_DDL}, surplus bigint, observed int",
    rebalanced=False,
    **_PARTITION_BY_MONTH,
)
PAIR_DEFICIT = _register_table(
    "pair_deficit",
    f"{_ZONE_HOUR_DDL}, deficit bigint, observed int",
    rebalanced=False,
    **_PARTITION_BY_MONTH,
)
ROUTE_PICKUPS = _register_table(
    "route_pickups",
    "period bigint, route_key bigint, demand bigint",
    **_PARTITION_BY_MONTH,
)
ZONE_PICKUPS = _register_table(
    "zone_pickups", f"{_ZONE_HOUR_DDL}, demand bigint", **_PARTITION_BY_MONTH
)

# Data quality
SCREENED_TRIPS = _register_table(
    "screened_trips",
    f"{schemas.RAW_TRIPS}, note_digest string, status string",
    key="status",
)
DELIVERY_QUALITY = _register_table(
    "delivery_quality",
    "pu_year int, pu_month int, status string, row_count bigint, repeated bigint, backwards bigint",
)
REFUSED_ZONES = _register_table(
    "refused_zones", "zone_text string, trips bigint", counted=True
)

# Routes and zones
ROUTES = _register_table("routes", schemas.ZONE_ROUTES)
ROUTE_DISTANCES = _register_table(
    "route_distances", schemas.ROUTE_DISTANCES, counted=True
)
ROUTE_TOTALS = _register_table(
    "route_totals",
    "pu_zone bigint, do_zone bigint, band int, trips bigint, low_digit bigint, "
    "middle_digit bigint, high_digit bigint, timed_trips bigint, seconds bigint",
)
ACCEPTED_UPLOADS = _register_table("accepted_uploads", schemas.ROUTE_DISTANCES)
ZONES = _register_table("zones", schemas.INPUT_SCHEMAS["raw_zones"])
BOROUGHS = _register_table("boroughs", schemas.INPUT_SCHEMAS["boroughs"])

# Planning and scoring
FORECAST = _register_table(
    "route_forecast", schemas.ROUTE_FORECAST, **_PARTITION_BY_FORECAST_DAY
)
MODEL_FORECAST = _register_table(
    "model_forecast",
    FORECAST.schema.replace("demand bigint", "demand double"),
    **_PARTITION_BY_FORECAST_DAY,
)
ZONE_DEMAND = _register_table("zone_demand", f"{_ZONE_HOUR_DDL}, demand bigint")
SURPLUS = _register_table("surplus", f"{_ZONE_HOUR_DDL}, surplus bigint")
DEFICIT = _register_table("deficit", f"{_ZONE_HOUR_DDL}, deficit bigint")
ORDERS = _register_table(
    "deploy_orders",
    f"{_ZONE_HOUR_DDL}, from_zone bigint, qty bigint",
    **_PARTITION_BY_DAY,
)
PREDICTIONS = _register_table(
    "predictions",
    "request_id bigint, row_no int, prediction double, model_version int",
    key="model_version",
)

# Maintained by streaming jobs
LIVE_FLOWS = _register_table(
    "live_flows",
    "pu_period bigint, do_period bigint, route_key bigint, demand bigint, part bigint",
    key="part",
    counted=True,
)
LIVE_ZONE_TOTALS = _register_table(
    "live_zone_totals",
    f"{_ZONE_HOUR_DDL}, demand bigint, supply bigint",
    **_PARTITION_BY_DAY,
)
LIVE_IMBALANCE = _register_table(
    "live_imbalance",
    f"{LIVE_ZONE_TOTALS.schema}, surplus bigint, deficit bigint",
    **_PARTITION_BY_DAY,
)
LIVE_ROUTES = _register_table(
    "live_routes",
    "route_key bigint, trips bigint, avg_distance double, last_pickup timestamp_ntz",
)
LIVE_SLIDING_DEMAND = _register_table(
    "live_sliding_demand",
    f"{_ZONE_HOUR_DDL}, window_start timestamp_ntz, demand bigint",
    **_PARTITION_BY_DAY,
)
LIVE_FORECAST_TOTALS = _register_table(
    "live_forecast_totals", LIVE_ZONE_TOTALS.schema, **_PARTITION_BY_DAY
)
