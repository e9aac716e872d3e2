"""Column expressions for zone ids and route keys. A route is an ordered pair of zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetflow.functions.columns import ColumnOrName, as_column, integer_divide

# Zone ids range from 0 to 999, and a route key is 1000000 + 1000 * pickup zone + drop-off zone.
# This bounds cardinality at a thousand zones and a million routes, regardless of trip volume.
ZONE_LIMIT = 1_000
ROUTE_KEY_BASE = 1_000_000
UNKNOWN_ZONE = 0

_ZONE_PATTERN = r"\A *0*[0-9]{1,3} *\z"


def parse_zone_strict(text: ColumnOrName) -> Column:
    """Parse a zone id (0 to 999, ASCII digits, optionally space-padded). Return null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_ZONE_PATTERN), text.cast("long"))


def parse_zone_lenient(text: ColumnOrName) -> Column:
    """Like :func:`parse_zone_strict`, but return ``UNKNOWN_ZONE`` for null or invalid input."""
    return F.coalesce(parse_zone_strict(text), F.lit(UNKNOWN_ZONE))


def is_valid_zone(zone: ColumnOrName) -> Column:
    return as_column(zone).between(0, ZONE_LIMIT - 1)


def are_known_zones(origin: str, destination: str) -> Column:
    return (F.col(origin) != UNKNOWN_ZONE) & (F.col(destination) != UNKNOWN_ZONE)


def route_key(
    pu_zone: ColumnOrName = "pu_zone", do_zone: ColumnOrName = "do_zone"
) -> Column:
    return ROUTE_KEY_BASE + ZONE_LIMIT * as_column(pu_zone) + as_column(do_zone)


def is_valid_route_key(key: ColumnOrName = "route_key") -> Column:
    return as_column(key).between(ROUTE_KEY_BASE, ROUTE_KEY_BASE + ZONE_LIMIT**2 - 1)


def pickup_zone(key: ColumnOrName = "route_key") -> Column:
    return integer_divide(as_column(key) - ROUTE_KEY_BASE, ZONE_LIMIT)


def dropoff_zone(key: ColumnOrName = "route_key") -> Column:
    return (as_column(key) - ROUTE_KEY_BASE) % ZONE_LIMIT
