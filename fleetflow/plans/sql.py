"""DuckDB reference queries that tests use to cross-check the output of the batch jobs."""

from fleetflow.operators.sql import (
    BOROUGH_CTES,
    FORECAST_CTES,
    PLAN_DAY_PREDICATE,
    TRIP_CTES,
)

HISTORY_CTES = f"""{TRIP_CTES},
outbound AS (
    SELECT pu_period AS period, pu_zone AS zone, route_key, pu_ts AS period_ts,
        year(pu_ts)::INT AS year, month(pu_ts)::INT AS month, day(pu_ts)::INT AS day,
        hour(pu_ts)::INT AS hour, count(*) AS demand, 1 AS observed
    FROM history GROUP BY ALL
),
inbound AS (
    SELECT do_period AS period, do_zone AS zone, route_key, do_ts AS period_ts,
        count(*) AS supply, 1 AS observed
    FROM history GROUP BY ALL
),
pairs AS (
    SELECT period, zone, supply - demand AS net FROM inbound JOIN outbound USING (period, zone)
),
strict_means AS (
    SELECT route_key, pu_zone, do_zone, avg(distance) AS avg_distance
    FROM trips WHERE pu_id IS NOT NULL AND do_id IS NOT NULL GROUP BY ALL
)"""


def replanned_orders_sql(predicate: str) -> str:
    """Return SQL for the stored orders after replanning the periods that match ``predicate``."""
    return f"""WITH {FORECAST_CTES},
standing AS (SELECT fcst_period AS period, zone_id AS zone, from_zone, qty FROM stored_orders)
SELECT * FROM standing WHERE ({predicate}) IS NOT TRUE
UNION ALL SELECT period, zone, from_zone, qty FROM draws WHERE {predicate}"""


ROUTE_DISTANCES_SQL = f"WITH {TRIP_CTES} SELECT * EXCLUDE trips FROM route_means"

STRICT_ROUTE_DISTANCES_SQL = f"WITH {HISTORY_CTES} SELECT * FROM strict_means"

DELIVERY_QUALITY_SQL = """
SELECT pu_year, pu_month,
    CASE WHEN pickup_ts IS NULL THEN 'no_pickup_time' WHEN dropoff_ts IS NULL THEN 'no_dropoff_time'
         WHEN pu_zone IS NULL THEN 'no_pickup_zone' WHEN do_zone IS NULL THEN 'no_dropoff_zone'
         WHEN isfinite(distance) AND distance > 0 THEN 'kept' ELSE 'bad_distance' END AS status,
    count(*) AS row_count, count(*) - count(DISTINCT whole_row) AS repeated,
    count(*) FILTER (dropoff_ts < pickup_ts) AS backwards
FROM raw_trips whole_row GROUP BY ALL"""

HISTORY_VIEW_COUNTS_SQL = f"""WITH {HISTORY_CTES}, {BOROUGH_CTES}
SELECT 'flows' AS view_name, count(DISTINCT (pu_ts, do_ts, route_key)) AS row_count FROM history
UNION ALL SELECT 'route_demand', count(*) FROM outbound
UNION ALL SELECT 'route_supply', count(*) FROM inbound
UNION ALL SELECT 'pair_surplus', count(*) FROM pairs WHERE net > 0
UNION ALL SELECT 'pair_deficit', count(*) FROM pairs WHERE net < 0
UNION ALL SELECT 'route_distances', count(*) FROM strict_means
UNION ALL SELECT 'zone_lookup', count(*) FROM matches"""

ROUTE_DEMAND_SQL = f"WITH {HISTORY_CTES} SELECT * FROM outbound"

ROUTE_SUPPLY_SQL = f"WITH {HISTORY_CTES} SELECT * FROM inbound"

PAIR_SURPLUS_SQL = f"""WITH {HISTORY_CTES}
SELECT period, zone, net AS surplus, 1 AS observed FROM pairs WHERE net > 0"""

PAIR_DEFICIT_SQL = f"""WITH {HISTORY_CTES}
SELECT period, zone, -net AS deficit, 1 AS observed FROM pairs WHERE net < 0"""

PLANNING_OBJECT_COUNTS_SQL = f"""WITH {FORECAST_CTES}
SELECT unnest(['zone_demand', 'surplus', 'deficit', 'deploy_orders']) AS object_name,
    'table' AS kind, 0 AS row_count
UNION ALL SELECT 'v_flows', 'view', count(*) FROM planned
UNION ALL SELECT 'v_demand', 'view', count(*) FROM departures
UNION ALL SELECT 'v_supply', 'view', count(*) FROM arrivals
UNION ALL SELECT 'v_surplus', 'view', count(surplus) FROM balance
UNION ALL SELECT 'v_deficit', 'view', count(deficit) FROM balance"""

BALANCE_SNAPSHOTS_SQL = f"""WITH {FORECAST_CTES}
SELECT period, zone, demand, surplus, deficit FROM balance WHERE demand IS NOT NULL"""

PLANNED_ORDERS_SQL = replanned_orders_sql(PLAN_DAY_PREDICATE)

FULL_SCHEDULE_SQL = f"WITH {FORECAST_CTES} SELECT * FROM schedule"

_MERGED_ROUTES_TEMPLATE = """
WITH uploaded AS (
    SELECT route_key, pu_zone, do_zone, {mean} AS distance FROM route_uploads
    WHERE pu_zone BETWEEN 0 AND 999 AND do_zone BETWEEN 0 AND 999
      AND route_key = 1000000 + 1000 * pu_zone::HUGEINT + do_zone
      AND isfinite(avg_distance) AND avg_distance > 0
    GROUP BY ALL
)
SELECT r.* REPLACE (coalesce(distance, avg_distance) AS avg_distance)
FROM zone_routes r LEFT JOIN uploaded USING (route_key)
UNION ALL SELECT *, NULL FROM uploaded ANTI JOIN zone_routes USING (route_key)"""

MERGED_ROUTES_SQL = _MERGED_ROUTES_TEMPLATE.format(mean="avg(avg_distance)")

ORDERS_ON_MERGED_ROUTES_SQL = f"""
WITH merged_routes AS ({_MERGED_ROUTES_TEMPLATE.format(mean="round(avg(avg_distance), 8)")}),
{FORECAST_CTES.replace("zone_routes", "merged_routes")}
SELECT period, zone, from_zone, qty FROM draws"""


def stored_plan_reports_sql(zone: int) -> str:
    """Return SQL for the series and schedule reports on one zone's stored orders."""
    return f"""WITH {FORECAST_CTES},
own AS (SELECT fcst_period AS period, from_zone, qty FROM stored_orders WHERE zone_id = {zone})
SELECT 'series' AS report, period, demand, coalesce(deficit, 0) AS deficit,
    coalesce(surplus, 0) AS surplus,
    (SELECT coalesce(sum(qty), 0) FROM own WHERE own.period = balance.period)::BIGINT AS qty,
    NULL::BIGINT AS from_zone, NULL::DOUBLE AS avg_distance
FROM balance WHERE zone = {zone} AND demand IS NOT NULL
UNION ALL SELECT 'schedule', period, NULL, deficit, NULL, qty, from_zone, avg_distance
FROM own JOIN balance USING (period) JOIN zone_routes ON pu_zone = zone AND do_zone = from_zone
WHERE zone = {zone} AND deficit > 0"""


STORED_PLAN_REPORTS_SQL = stored_plan_reports_sql(161)

ZONE_TRAFFIC_SQL = f"""WITH {TRIP_CTES}, {FORECAST_CTES}
SELECT 1 AS observed, period, zone, coalesce(demand, 0) AS demand, coalesce(supply, 0) AS supply
FROM observed
UNION ALL SELECT 0, period, zone, coalesce(demand, 0), coalesce(supply, 0) FROM balance"""
