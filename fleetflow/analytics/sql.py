"""DuckDB SQL reference implementations of the analytics reports, used to verify them in tests."""

from fleetflow.operators.sql import (
    BOROUGH_CTES,
    FORECAST_CTES,
    PLAUSIBLE_DURATION_PREDICATE,
    TRIP_CTES,
)

_EVENT_CTES = f"""{TRIP_CTES},
events AS (
    SELECT pu_zone AS zone, pickup_ts AS ts, 1 AS pickup, 0 AS dropoff FROM history
    UNION ALL SELECT do_zone, dropoff_ts, 0, 1 FROM history
)"""

GAPLESS_DEMAND_SQL = f"""WITH {TRIP_CTES},
calendar AS (
    SELECT pu_zone AS zone,
        unnest(generate_series(min(pu_ts), max(pu_ts), INTERVAL 1 HOUR)) AS period_ts
    FROM history GROUP BY pu_zone
)
SELECT strftime(period_ts, '%Y%m%d%H')::BIGINT AS period, zone, period_ts,
    coalesce(demand, 0) AS demand
FROM calendar LEFT JOIN observed USING (zone, period_ts)"""

WEEKLY_PROFILE_SQL = f"""WITH {_EVENT_CTES},
slots AS (
    SELECT zone, isodow(ts)::INT AS weekday, hour(ts)::INT AS hour,
        sum(pickup)::BIGINT AS pickups, sum(dropoff)::BIGINT AS dropoffs
    FROM events GROUP BY ALL
)
SELECT *, pickups / nullif(sum(pickups) OVER (PARTITION BY zone), 0) AS pickup_share FROM slots"""

TOP_DESTINATIONS_SQL = f"""WITH {TRIP_CTES},
counts AS (
    SELECT (pu_period // 10000)::INT AS month, pu_zone, do_zone, count(*) AS trips
    FROM history GROUP BY ALL
)
SELECT month, pu_zone,
    row_number() OVER (PARTITION BY month, pu_zone ORDER BY trips DESC, do_zone)::INT AS route_rank,
    do_zone, trips, trips / sum(trips) OVER (PARTITION BY month, pu_zone) AS share
FROM counts QUALIFY route_rank <= 5"""

DIRECTION_COMPARISON_SQL = f"""WITH {TRIP_CTES},
ab AS (SELECT pu_zone AS zone_a, do_zone AS zone_b, * FROM route_means WHERE pu_zone < do_zone),
ba AS (SELECT do_zone AS zone_a, pu_zone AS zone_b, * FROM route_means WHERE pu_zone > do_zone)
SELECT zone_a, zone_b, coalesce(ab.trips, 0) AS trips_ab, coalesce(ba.trips, 0) AS trips_ba,
    ab.avg_distance AS distance_ab, ba.avg_distance AS distance_ba,
    trips_ab - trips_ba AS net_vehicles
FROM ab FULL JOIN ba USING (zone_a, zone_b)"""

DEFICIT_RUNS_SQL = f"""WITH {TRIP_CTES},
starts AS (
    SELECT *, lag(period_ts) OVER (PARTITION BY zone ORDER BY period)
        IS DISTINCT FROM period_ts - INTERVAL 1 HOUR AS opens_run
    FROM observed WHERE deficit > 0
),
runs AS (SELECT *, sum(opens_run::INT) OVER (PARTITION BY zone ORDER BY period) AS run FROM starts)
SELECT zone, min(period) AS first_period, max(period) AS last_period, count(*) AS hours,
    sum(deficit)::BIGINT AS total_deficit, max(deficit) AS peak_deficit
FROM runs GROUP BY zone, run"""

SURGES_SQL = f"""WITH {TRIP_CTES},
counts AS (
    SELECT pu_period AS period, pu_ts, pu_zone AS zone, count(*) AS demand FROM trips GROUP BY ALL
),
lookups AS (SELECT *, pu_ts - to_days(unnest([7, 14, 21, 28])) AS earlier FROM counts)
SELECT now.period, now.zone, now.demand, avg(coalesce(past.demand, 0)) AS usual
FROM lookups now LEFT JOIN counts past ON past.zone = now.zone AND past.pu_ts = now.earlier
GROUP BY ALL HAVING now.demand >= 5 AND now.demand > 3 * usual"""

BOROUGH_FLOWS_SQL = f"""WITH {TRIP_CTES}, {BOROUGH_CTES}
SELECT pickup_ts::DATE AS day, a.borough_id AS pu_borough, b.borough_id AS do_borough,
    count(*) AS trips, avg(distance) AS avg_distance
FROM history
LEFT JOIN zone_boroughs a ON a.zone = pu_zone LEFT JOIN zone_boroughs b ON b.zone = do_zone
GROUP BY ALL"""

DEMAND_ROLLUP_SQL = f"""WITH {TRIP_CTES}, {BOROUGH_CTES},
located AS (
    SELECT (pu_period // 10000)::INT AS month, borough_id, pu_zone AS zone
    FROM history LEFT JOIN zone_boroughs b ON b.zone = pu_zone
),
scopes AS (
    SELECT month, 'zone' AS scope, borough_id, zone, count(*) AS demand FROM located GROUP BY ALL
    UNION ALL SELECT month, 'borough', borough_id, NULL, count(*) FROM located GROUP BY ALL
    UNION ALL SELECT month, 'city', NULL, NULL, count(*) FROM located GROUP BY ALL
)
SELECT *, demand / sum(demand) OVER (PARTITION BY month, scope) AS share FROM scopes"""

REQUIRED_STOCK_SQL = f"""WITH {_EVENT_CTES},
running AS (
    SELECT *, sum(dropoff - pickup) OVER (PARTITION BY zone, ts::DATE ORDER BY ts) AS balance
    FROM events
)
SELECT zone, ts::DATE AS day, sum(pickup)::BIGINT AS pickups, sum(dropoff)::BIGINT AS dropoffs,
    greatest(-min(balance), 0)::BIGINT AS needed_stock,
    CASE WHEN min(balance) < 0 THEN first(ts ORDER BY balance, ts) END AS lowest_at
FROM running GROUP BY ALL"""

PEAK_IN_TRANSIT_SQL = f"""WITH {TRIP_CTES},
plausible AS (SELECT * FROM trips WHERE {PLAUSIBLE_DURATION_PREDICATE}),
running AS (
    SELECT *, sum(change) OVER (ORDER BY ts) AS under_way
    FROM (SELECT pickup_ts AS ts, 1 AS change, pu_period AS period FROM plausible
          UNION ALL SELECT dropoff_ts, -1, NULL FROM plausible)
)
SELECT period, count(*) AS pickups, max(under_way)::BIGINT AS peak_vehicles,
    first(ts ORDER BY under_way DESC, ts) AS peak_at
FROM running WHERE change = 1 GROUP BY period"""

FORECAST_ERRORS_SQL = f"""WITH {TRIP_CTES}, {FORECAST_CTES},
expected AS (
    SELECT route_key, pu_ts, sum(demand) AS n FROM dated
    WHERE demand IS NOT NULL AND route_key BETWEEN 1000000 AND 1999999 GROUP BY ALL
),
counted AS (SELECT route_key, pu_ts, count(*) AS n FROM trips GROUP BY ALL)
SELECT pu_ts::DATE AS day, route_key // 1000 - 1000 AS zone,
    sum(coalesce(e.n, 0))::BIGINT AS forecast, sum(coalesce(c.n, 0))::BIGINT AS actual,
    sum(abs(coalesce(e.n, 0) - coalesce(c.n, 0)))::BIGINT AS abs_error,
    abs_error / nullif(actual, 0) AS relative_error
FROM expected e FULL JOIN counted c USING (route_key, pu_ts)
WHERE pu_ts::DATE BETWEEN DATE '2019-07-01' AND DATE '2019-07-07' GROUP BY 1, 2"""

ORDER_EFFECTS_SQL = f"""WITH {TRIP_CTES},
complete AS (SELECT * FROM stored_orders WHERE COLUMNS(*) IS NOT NULL),
entries AS (
    SELECT pu_period AS period, pu_zone AS zone, 1 AS gap, 1 AS adjusted FROM trips
    UNION ALL SELECT do_period, do_zone, -1, -1 FROM trips
    UNION ALL SELECT fcst_period, zone_id, 0, -qty FROM complete
    UNION ALL SELECT fcst_period, from_zone, 0, qty FROM complete
),
gaps AS (SELECT period, zone, sum(gap) AS gap, sum(adjusted) AS adjusted FROM entries GROUP BY ALL),
moved AS (SELECT fcst_period AS period, sum(qty)::BIGINT AS vehicles FROM complete GROUP BY ALL)
SELECT period, vehicles, sum(greatest(gap, 0))::BIGINT AS shortage_before,
    sum(greatest(adjusted, 0))::BIGINT AS shortage_after
FROM moved JOIN gaps USING (period) GROUP BY ALL"""

ARRIVAL_HOUR_OUTCOMES_SQL = f"""WITH {TRIP_CTES},
projected AS (
    SELECT pu_zone, do_zone, do_ts, date_trunc('hour', pu_ts + to_minutes(avg_minutes)) AS due
    FROM trips JOIN zone_routes USING (pu_zone, do_zone) WHERE avg_minutes IS NOT NULL
)
SELECT pu_zone, do_zone, count(*) AS trips, count(*) FILTER (do_ts < due) AS earlier,
    count(*) FILTER (do_ts = due) AS same_hour, count(*) FILTER (do_ts > due) AS later
FROM projected GROUP BY ALL"""

LAST_WEEK_ERRORS_SQL = f"""WITH {TRIP_CTES},
counted AS (SELECT route_key, pu_ts, count(*) AS n FROM history GROUP BY ALL),
shifted AS (SELECT * REPLACE (pu_ts + INTERVAL 7 DAY AS pu_ts) FROM counted),
paired AS (
    SELECT pu_ts::DATE AS day, coalesce(c.n, 0) AS a, coalesce(s.n, 0) AS p
    FROM counted c FULL JOIN shifted s USING (route_key, pu_ts)
)
SELECT day, sum(a)::BIGINT AS actual, sum(p)::BIGINT AS predicted,
    sum(abs(a - p))::BIGINT AS abs_error, sum((a - p) * (a - p))::BIGINT AS squared_error
FROM paired WHERE day BETWEEN DATE '2017-01-08' AND DATE '2019-06-29' GROUP BY day"""

BUSIEST_ROUTES_SQL = f"""WITH {TRIP_CTES}
SELECT route_key, trips, sum(trips) OVER ()::BIGINT AS total_trips
FROM route_means QUALIFY 500 * trips >= total_trips"""
