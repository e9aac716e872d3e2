"""DuckDB SQL reference implementations of the core queries, used to cross-check results in tests.

The queries read the input tables directly and favour simplicity over mirroring the Spark code.
"""

# CTEs that derive the observed balance from raw trips; downstream packages build on them.
TRIP_CTES = """
clean AS (
    SELECT * FROM raw_trips
    WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
      AND pu_zone IS NOT NULL AND do_zone IS NOT NULL AND isfinite(distance) AND distance > 0
),
parsed AS (
    SELECT * EXCLUDE (pu_zone, do_zone), pu_zone AS pu_text, do_zone AS do_text,
        CASE WHEN regexp_full_match(pu_zone, ' *[0-9]+ *') AND try_cast(pu_zone AS BIGINT) <= 999
             THEN try_cast(pu_zone AS BIGINT) END AS pu_id,
        CASE WHEN regexp_full_match(do_zone, ' *[0-9]+ *') AND try_cast(do_zone AS BIGINT) <= 999
             THEN try_cast(do_zone AS BIGINT) END AS do_id
    FROM clean
),
trips AS (
    SELECT *, coalesce(pu_id, 0) AS pu_zone, coalesce(do_id, 0) AS do_zone,
        1000000 + 1000 * coalesce(pu_id, 0) + coalesce(do_id, 0) AS route_key,
        date_trunc('hour', pickup_ts) AS pu_ts, date_trunc('hour', dropoff_ts) AS do_ts,
        strftime(pickup_ts, '%Y%m%d%H')::BIGINT AS pu_period,
        strftime(dropoff_ts, '%Y%m%d%H')::BIGINT AS do_period,
        (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) // 1000000 AS seconds
    FROM parsed
),
history AS (
    SELECT * FROM trips
    WHERE pickup_ts BETWEEN TIMESTAMP '2017-01-01' AND TIMESTAMP '2019-06-30'
),
route_means AS (
    SELECT route_key, pu_zone, do_zone, count(*) AS trips, avg(distance) AS avg_distance
    FROM trips GROUP BY ALL
),
observed AS (
    SELECT period, zone, period_ts, demand, supply,
        CASE WHEN supply > demand THEN supply - demand END AS surplus,
        CASE WHEN demand > supply THEN demand - supply END AS deficit
    FROM (SELECT pu_period AS period, pu_zone AS zone, pu_ts AS period_ts, count(*) AS demand
          FROM history GROUP BY ALL)
    FULL JOIN (SELECT do_period AS period, do_zone AS zone, do_ts AS period_ts, count(*) AS supply
               FROM history GROUP BY ALL) USING (period, zone, period_ts)
)"""

BOROUGH_CTES = """
matches AS (
    SELECT z.zone_id AS zone, b.borough_id
    FROM raw_zones z JOIN boroughs b
      ON lower(strip_accents(rtrim(z.borough, ' '))) = lower(strip_accents(rtrim(b.borough, ' ')))
),
zone_boroughs AS (SELECT zone, min(borough_id) AS borough_id FROM matches GROUP BY zone)"""


def build_draw_ctes(balance: str, routes: str) -> str:
    return f"""
candidates AS (
    SELECT short.period, short.zone, spare.zone AS from_zone, short.deficit, spare.surplus,
        r.avg_distance,
        row_number() OVER (PARTITION BY short.period, short.zone
                           ORDER BY r.avg_distance NULLS FIRST, spare.zone)::INT AS donor_rank
    FROM {balance} short
    JOIN {balance} spare ON spare.period = short.period
    JOIN {routes} r ON r.pu_zone = spare.zone AND r.do_zone = short.zone
    WHERE short.deficit > 0 AND spare.surplus > 0
),
draws AS (
    SELECT *, least(surplus, needed) AS qty
    FROM (SELECT *, (deficit + surplus - sum(surplus)
                     OVER (PARTITION BY period, zone ORDER BY donor_rank))::BIGINT AS needed
          FROM candidates)
    WHERE needed > 0
),
schedule AS (
    SELECT period, zone, deficit, qty, from_zone, back.avg_distance
    FROM draws JOIN {routes} back ON back.pu_zone = zone AND back.do_zone = from_zone
)"""


# CTEs that derive allocations and the dispatch schedule from the forecast.
FORECAST_CTES = f"""
dated AS (
    SELECT *, CASE WHEN fcst_year BETWEEN 1 AND 9999 AND fcst_hour BETWEEN 0 AND 23
                   THEN try(make_date(fcst_year, fcst_month, fcst_day)) + to_hours(fcst_hour)
              END AS pu_ts
    FROM route_forecast
),
planned AS (
    SELECT *, strftime(pu_ts, '%Y%m%d%H')::BIGINT AS pu_period,
        strftime(do_ts, '%Y%m%d%H')::BIGINT AS do_period
    FROM (SELECT *, pu_ts + to_minutes(avg_minutes) AS do_ts
          FROM dated JOIN zone_routes USING (route_key)
          WHERE pu_ts IS NOT NULL AND demand IS NOT NULL)
),
departures AS (
    SELECT pu_period AS period, pu_zone AS zone, sum(demand)::BIGINT AS demand
    FROM planned GROUP BY ALL
),
arrivals AS (
    SELECT do_period AS period, do_zone AS zone, sum(demand)::BIGINT AS supply
    FROM planned WHERE do_period IS NOT NULL GROUP BY ALL
),
balance AS (
    SELECT period, zone, demand, supply,
        CASE WHEN supply > demand THEN supply - demand END AS surplus,
        CASE WHEN demand > supply THEN demand - supply END AS deficit
    FROM departures FULL JOIN arrivals USING (period, zone)
),{build_draw_ctes("balance", "zone_routes")}"""

PLAN_DAY_PREDICATE = "period BETWEEN 2019070100 AND 2019070124"

CLEAN_TRIPS_SQL = f"""WITH {TRIP_CTES}
SELECT pickup_ts, dropoff_ts, distance, pu_zone, do_zone FROM clean"""

TRIP_COLUMN_PROFILE_SQL = """
WITH counts AS (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM raw_trips),
filled AS (UNPIVOT counts ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled)
SELECT (cid + 1)::INT AS ordinal, column_name,
    CASE type WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'VARCHAR' THEN 'string'
              WHEN 'INTEGER' THEN 'int' ELSE lower(type) END AS data_type,
    row_count, row_count - filled AS null_count
FROM filled JOIN pragma_table_info('raw_trips') ON name = column_name"""

DELIVERY_DELAYS_SQL = """
SELECT date_diff('month', pickup_ts, make_date(pu_year, pu_month, 1)) AS months_late,
    count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM raw_trips WHERE pickup_ts IS NOT NULL GROUP BY 1"""

PLAUSIBLE_DURATION_PREDICATE = (
    "dropoff_ts > pickup_ts AND dropoff_ts <= pickup_ts + INTERVAL 3 HOUR"
)

OUTLYING_TRIPS_SQL = f"""WITH {TRIP_CTES}
SELECT route_key, pickup_ts, dropoff_ts, distance, t.pu_zone, t.do_zone, avg_distance, avg_minutes,
    CASE WHEN NOT ({PLAUSIBLE_DURATION_PREDICATE}) THEN 'broken_clock'
         WHEN distance > 5 * avg_distance THEN 'too_far'
         WHEN dropoff_ts > pickup_ts + to_minutes(5 * avg_minutes) THEN 'too_slow' END AS problem
FROM trips t LEFT JOIN zone_routes USING (route_key) WHERE problem IS NOT NULL"""

PLANNING_ROUTES_SQL = f"""WITH {TRIP_CTES}
SELECT route_key, pu_zone, do_zone, avg(distance) AS avg_distance,
    floor(avg(seconds) FILTER ({PLAUSIBLE_DURATION_PREDICATE}) / 60)::INT AS avg_minutes
FROM trips GROUP BY ALL"""

ROUTE_DURATIONS_SQL = f"""WITH {TRIP_CTES}
SELECT pu_zone, do_zone, count(*) AS trips, (sum(seconds) // (60 * count(*)))::BIGINT AS avg_minutes
FROM trips GROUP BY ALL"""

UPLOAD_COMPARISON_SQL = f"""WITH {TRIP_CTES},
uploaded AS (
    SELECT pu_zone, do_zone, count(*) AS uploads, avg(avg_distance) AS uploaded_distance
    FROM route_uploads
    WHERE pu_zone IS NOT NULL AND do_zone IS NOT NULL
      AND isfinite(avg_distance) AND avg_distance > 0
    GROUP BY ALL
)
SELECT pu_zone, do_zone, coalesce(trips, 0) AS trips, coalesce(uploads, 0) AS uploads,
    avg_distance AS observed_distance, uploaded_distance, uploaded_distance / avg_distance AS ratio
FROM route_means FULL JOIN uploaded USING (pu_zone, do_zone)"""

ZONE_BOROUGHS_SQL = f"WITH {BOROUGH_CTES} SELECT zone, borough_id FROM matches"

HOURLY_FLOWS_SQL = f"""WITH {TRIP_CTES}
SELECT pu_period, do_period, pu_zone, do_zone, pu_ts, do_ts, year(pu_ts)::INT AS year,
    month(pu_ts)::INT AS month, day(pu_ts)::INT AS day, hour(pu_ts)::INT AS hour, route_key,
    count(*) AS demand
FROM history GROUP BY ALL"""

OBSERVED_BALANCE_SQL = f"""WITH {TRIP_CTES}
SELECT period, zone, coalesce(demand, 0) AS demand, coalesce(supply, 0) AS supply,
    coalesce(surplus, 0) AS surplus, coalesce(deficit, 0) AS deficit
FROM observed"""

OBSERVED_SCHEDULE_SQL = f"""WITH {TRIP_CTES},
rounded_means AS (SELECT * REPLACE (round(avg_distance, 8) AS avg_distance) FROM route_means),
{build_draw_ctes("observed", "rounded_means")}
SELECT * FROM schedule"""

FORECAST_PROBLEMS_SQL = f"""WITH {FORECAST_CTES},
checked AS (
    SELECT f.*, f.route_key BETWEEN 1000000 AND 1999999 AS good_key,
        r.route_key IS NOT NULL AS known, r.avg_minutes,
        count(*) OVER (PARTITION BY f.route_key, pu_ts) AS copies
    FROM dated f LEFT JOIN zone_routes r ON r.route_key = f.route_key
)
SELECT route_key, fcst_year, fcst_month, fcst_day, fcst_hour, demand,
    CASE WHEN good_key THEN route_key // 1000 - 1000 END AS pu_zone,
    CASE WHEN good_key THEN route_key % 1000 END AS do_zone,
    CASE WHEN list_count([route_key, fcst_year, fcst_month, fcst_day, fcst_hour, demand]) < 6
            THEN 'null_field'
         WHEN pu_ts IS NULL THEN 'bad_hour'
         WHEN NOT good_key THEN 'bad_key'
         WHEN NOT known THEN 'unknown_route'
         WHEN avg_minutes IS NULL THEN 'no_duration'
         WHEN demand < 0 THEN 'negative_demand'
         WHEN copies > 1 THEN 'repeated' END AS problem
FROM checked WHERE problem IS NOT NULL"""

FORECAST_FLOWS_SQL = f"""WITH {FORECAST_CTES}
SELECT pu_period, do_period, pu_zone, do_zone, pu_ts, do_ts, fcst_year AS year,
    fcst_month AS month, fcst_day AS day, fcst_hour AS hour, route_key, demand
FROM planned"""

ZONE_DEMAND_SQL = f"WITH {FORECAST_CTES} SELECT * FROM departures"

ZONE_SUPPLY_SQL = f"WITH {FORECAST_CTES} SELECT * FROM arrivals"

ZONE_SURPLUS_SQL = f"""WITH {FORECAST_CTES}
SELECT period, zone, surplus FROM balance WHERE surplus > 0"""

ZONE_DEFICIT_SQL = f"""WITH {FORECAST_CTES}
SELECT period, zone, deficit FROM balance WHERE deficit > 0"""

ZERO_FILLED_BALANCE_SQL = f"""WITH {FORECAST_CTES}
SELECT period, zone, coalesce(b.demand, 0) AS demand, coalesce(b.supply, 0) AS supply,
    coalesce(b.supply, 0) - coalesce(b.demand, 0) AS net,
    b.demand IS NULL OR b.supply IS NULL AS one_sided
FROM balance b"""

DEFICIT_QUEUE_SQL = f"""WITH {FORECAST_CTES}
SELECT row_number() OVER (ORDER BY period, zone) AS position, period, zone, deficit
FROM balance WHERE deficit > 0"""

DONOR_RANKS_SQL = f"WITH {FORECAST_CTES} SELECT * FROM candidates"

NEAREST_DRAWS_SQL = (
    f"WITH {FORECAST_CTES} SELECT period, zone, from_zone, needed, qty FROM draws"
)

UNMET_DEFICIT_SQL = f"""WITH {FORECAST_CTES}
SELECT period, zone, b.deficit, count(from_zone) AS donors,
    coalesce(sum(c.surplus), 0)::BIGINT AS reachable, b.deficit - reachable AS unmet
FROM balance b LEFT JOIN candidates c USING (period, zone)
GROUP BY period, zone, b.deficit HAVING b.deficit > reachable"""

DONOR_OVERCOMMITMENT_SQL = f"""WITH {FORECAST_CTES}
SELECT period, from_zone, surplus, count(*) AS recipients, sum(qty)::BIGINT AS promised,
    promised - surplus AS excess
FROM draws GROUP BY period, from_zone, surplus HAVING promised > surplus"""

REBALANCING_COST_SQL = f"""WITH {FORECAST_CTES}
SELECT period, count(*) AS draws, sum(qty)::BIGINT AS vehicles,
    sum(qty * coalesce(d.avg_distance, 0)) AS empty_distance,
    sum(CASE WHEN back.route_key IS NULL THEN qty ELSE 0 END)::BIGINT AS unreported
FROM draws d LEFT JOIN zone_routes back ON back.pu_zone = zone AND back.do_zone = from_zone
GROUP BY period"""

ZONE_STATUS_SQL = f"""WITH {FORECAST_CTES}
SELECT period, zone, demand, coalesce(b.deficit, 0) AS deficit, coalesce(b.surplus, 0) AS surplus,
    from_zone, coalesce(qty, 0) AS qty
FROM balance b LEFT JOIN draws USING (period, zone) WHERE demand IS NOT NULL"""

ORDER_PROBLEMS_SQL = """
SELECT fcst_period AS period, zone_id AS zone, from_zone, qty,
    CASE WHEN list_count([fcst_period, zone_id, from_zone, qty]) < 4 THEN 'null_field'
         WHEN strftime(try_strptime(fcst_period::TEXT, '%Y%m%d%H'), '%Y%m%d%H')::BIGINT
            IS DISTINCT FROM fcst_period THEN 'bad_hour'
         WHEN qty <= 0 THEN 'no_vehicles'
         WHEN zone_id = from_zone THEN 'same_zone'
         WHEN route_key IS NULL THEN 'no_route'
         WHEN count(*) OVER (PARTITION BY fcst_period, zone_id, from_zone) > 1 THEN 'repeated'
    END AS problem
FROM stored_orders LEFT JOIN zone_routes ON pu_zone = from_zone AND do_zone = zone_id
QUALIFY problem IS NOT NULL"""

ORDER_CHANGES_SQL = f"""WITH {FORECAST_CTES},
standing AS (
    SELECT fcst_period AS period, zone_id AS zone, from_zone, sum(qty)::BIGINT AS qty
    FROM stored_orders WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT period, zone, from_zone, coalesce(s.qty, 0) AS old_qty, coalesce(d.qty, 0) AS new_qty
FROM standing s FULL JOIN draws d USING (period, zone, from_zone)
WHERE {PLAN_DAY_PREDICATE} AND old_qty <> new_qty"""

ZONE_BALANCE_SERIES_SQL = f"""WITH {FORECAST_CTES},
sent AS (SELECT period, zone, sum(qty)::BIGINT AS qty FROM draws WHERE {PLAN_DAY_PREDICATE} GROUP BY ALL)
SELECT period, demand, coalesce(deficit, 0) AS deficit, coalesce(surplus, 0) AS surplus,
    coalesce(qty, 0) AS deployed
FROM balance LEFT JOIN sent USING (period, zone)
WHERE zone = 161 AND demand IS NOT NULL ORDER BY period"""

ZONE_SCHEDULE_SQL = f"""WITH {FORECAST_CTES}
SELECT * EXCLUDE zone FROM schedule WHERE zone = 161 AND {PLAN_DAY_PREDICATE}
ORDER BY period, avg_distance NULLS FIRST, from_zone"""
