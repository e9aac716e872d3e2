"""DDL schemas of the input tables. All columns are nullable."""

TRIPS = (
    "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, distance double, "
    "pu_zone string, do_zone string"
)
RAW_TRIPS = f"{TRIPS}, passengers int, fare double, meter_note string, pu_year int, pu_month int"
# Columns that raw trip files may omit. All columns are required for every other input.
OPTIONAL_COLUMNS = ("passengers", "fare", "meter_note", "pu_year", "pu_month")
ROUTE_DISTANCES = (
    "route_key bigint, pu_zone bigint, do_zone bigint, avg_distance double"
)
ZONE_ROUTES = f"{ROUTE_DISTANCES}, avg_minutes int"
ROUTE_FORECAST = "route_key bigint, fcst_year int, fcst_month int, fcst_day int, fcst_hour int, demand bigint"
SCORE_INPUTS = "request_id bigint, row_no int, inputs array<string>"
MODEL_WEIGHTS = "feature string, feature_value bigint, weight double"
STORED_ORDERS = "fcst_period bigint, zone_id bigint, from_zone bigint, qty bigint"
RAW_ZONES = "zone_id bigint, borough string, zone_name string"
BOROUGHS = "borough_id bigint, borough string"
OPENING_STOCK = "stand_id bigint, stock_day bigint, zone_id bigint, vehicles bigint"

INPUT_SCHEMAS = {
    "raw_trips": RAW_TRIPS,
    "route_forecast": ROUTE_FORECAST,
    "zone_routes": ZONE_ROUTES,
    "route_uploads": ROUTE_DISTANCES,
    "stored_orders": STORED_ORDERS,
    "score_inputs": SCORE_INPUTS,
    "saved_model": MODEL_WEIGHTS,
    "raw_zones": RAW_ZONES,
    "boroughs": BOROUGHS,
    "opening_stock": OPENING_STOCK,
}
