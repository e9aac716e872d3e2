"""DuckDB SQL reference implementation of scoring with the saved weights, used in tests."""

from fleetflow.operators.sql import TRIP_CTES

WEIGHT_SUM_EXPR = " + ".join(
    f"coalesce((SELECT weight FROM saved_model "
    f"WHERE feature = '{feature}' AND feature_value = {value}), 0)"
    for feature, value in [
        ("base", "0"),
        ("zone", "zone"),
        ("route", "route_key"),
        ("month", "month"),
        ("hour", "hour"),
        ("weekday", "isodow(ts)"),
    ]
)

SCORING_CTES = f"""
entries AS (
    SELECT *, try_cast(inputs[2] AS BIGINT) AS zone, try_cast(inputs[3] AS BIGINT) AS route_key,
        try_cast(inputs[6] AS BIGINT) AS month, try_cast(inputs[8] AS BIGINT) AS hour,
        try_strptime(inputs[4], '%Y-%m-%dT%H:%M') AS ts
    FROM score_inputs
),
checked AS (
    SELECT *,
        CASE WHEN len(inputs) IS DISTINCT FROM 10 THEN 'length' ELSE 'entry_' || list_position(
        [coalesce(CASE WHEN n = 4 THEN strftime(ts, '%Y-%m-%dT%H:%M') = inputs[4] AND year(ts) > 0
                       ELSE regexp_full_match(inputs[n], '-?[0-9]{{1,18}}') END, false)
         FOR n IN range(1, 11)], false) END AS error
    FROM entries
),
scored AS (
    SELECT request_id, row_no, CASE WHEN error IS NULL THEN {WEIGHT_SUM_EXPR} END AS prediction, error
    FROM checked
)"""

INVALID_LINES_SQL = f"""WITH {SCORING_CTES}
SELECT request_id, row_no, inputs, error FROM checked WHERE error IS NOT NULL"""

SCORED_LINES_SQL = f"WITH {SCORING_CTES} SELECT * FROM scored"

REQUEST_ANSWERS_SQL = f"""WITH {SCORING_CTES}
SELECT request_id, count(*) AS line_count,
    CASE WHEN count(error) = 0 THEN list(prediction ORDER BY row_no) END AS predictions,
    min(row_no) FILTER (error IS NOT NULL) AS first_bad_row,
    arg_min('line ' || row_no || ' is invalid: ' || error, row_no) AS error
FROM (SELECT DISTINCT * FROM scored) GROUP BY request_id"""

NEXT_DAY_FORECAST_SQL = f"""WITH {TRIP_CTES},
route_hours AS (
    SELECT route_key, pu_zone AS zone, DATE '2019-07-01' AS ts, 2019 AS year, 7 AS month, 1 AS day,
        unnest(range(24))::INT AS hour
    FROM route_means
)
SELECT route_key, year, month, day, hour, greatest(round({WEIGHT_SUM_EXPR}), 0)::BIGINT AS demand
FROM route_hours"""
