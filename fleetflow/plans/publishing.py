"""Publish a warehouse for SQL users: five stored tables and twelve permanent views.

The catalog stores views as SQL text, so they are defined in SQL. They reference tables rather than
files, and so reflect later loads. Any session on the same catalog can query them; with a metastore
they also persist across applications. As usual in Spark, a session that read a table before it was
reloaded must run ``REFRESH TABLE``.
"""

from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.defaults import HISTORY_WINDOW
from fleetflow.functions.clock import TimeWindow
from fleetflow.plans.ingest import ingest_trips
from fleetflow.plans.maintenance import store_routes
from fleetflow.sources import layout
from fleetflow.sources.catalog import publish_permanent_view
from fleetflow.sources.warehouse import Warehouse

TABLES = (layout.TRIPS, layout.FORECAST, layout.ROUTES, layout.ZONES, layout.BOROUGHS)

_zone_id_sql = (
    r"CASE WHEN {0} RLIKE r'\A *0*[0-9]{{1,3}} *\z' THEN bigint({0}) END".format
)
_hour_start_sql = (
    "make_timestamp_ntz(year({0}), month({0}), day({0}), hour({0}), 0, 0)".format
)
_period_sql = (
    "year({0}) * 1000000L + month({0}) * 10000 + day({0}) * 100 + hour({0})".format
)

HISTORY_VIEWS = {
    "v_trip_flows": f"""
        SELECT {_period_sql("pu_ts")} AS pu_period, {_period_sql("do_ts")} AS do_period,
               pu_zone, do_zone, pu_ts, do_ts, 1000000 + 1000 * pu_zone + do_zone AS route_key,
               count(*) AS demand
        FROM (SELECT {_hour_start_sql("pickup_ts")} AS pu_ts, {_hour_start_sql("dropoff_ts")} AS do_ts,
                     coalesce({_zone_id_sql("pu_zone")}, 0) AS pu_zone,
                     coalesce({_zone_id_sql("do_zone")}, 0) AS do_zone
              FROM $db.trips
              WHERE pickup_ts BETWEEN TIMESTAMP_NTZ '$start' AND TIMESTAMP_NTZ '$end')
        GROUP BY pu_ts, do_ts, pu_zone, do_zone""",
    "v_route_demand": """
        SELECT pu_period AS period, pu_zone AS zone, route_key, pu_ts AS period_ts,
               year(pu_ts) AS year, month(pu_ts) AS month, day(pu_ts) AS day, hour(pu_ts) AS hour,
               sum(demand) AS demand, 1 AS observed
        FROM $db.v_trip_flows
        GROUP BY pu_period, pu_zone, route_key, pu_ts""",
    "v_route_supply": """
        SELECT do_period AS period, do_zone AS zone, route_key, do_ts AS period_ts,
               sum(demand) AS supply, 1 AS observed
        FROM $db.v_trip_flows
        GROUP BY do_period, do_zone, route_key, do_ts""",
    "v_pair_surplus": """
        SELECT period, zone, supply - demand AS surplus, 1 AS observed
        FROM $db.v_route_supply JOIN $db.v_route_demand USING (period, zone)
        WHERE supply > demand""",
    "v_pair_deficit": """
        SELECT period, zone, demand - supply AS deficit, 1 AS observed
        FROM $db.v_route_supply JOIN $db.v_route_demand USING (period, zone)
        WHERE supply < demand""",
    "v_route_distances": f"""
        SELECT 1000000 + 1000 * pu_zone + do_zone AS route_key, pu_zone, do_zone,
               avg(distance) AS avg_distance
        FROM (SELECT {_zone_id_sql("pu_zone")} AS pu_zone, {_zone_id_sql("do_zone")} AS do_zone, distance
              FROM $db.trips)
        WHERE pu_zone IS NOT NULL AND do_zone IS NOT NULL
        GROUP BY pu_zone, do_zone""",
    "v_zone_lookup": """
        SELECT z.zone_id AS zone, b.borough_id
        FROM $db.zones z JOIN $db.boroughs b
          ON rtrim(z.borough) COLLATE UNICODE_CI_AI = rtrim(b.borough) COLLATE UNICODE_CI_AI""",
}

FORECAST_VIEWS = {
    "v_flows": f"""
        WITH departures AS (
            SELECT route_key, demand,
                   try_make_timestamp_ntz(fcst_year, fcst_month, fcst_day, fcst_hour, 0, 0) AS pu_ts
            FROM $db.route_forecast
            WHERE demand IS NOT NULL AND fcst_year BETWEEN 1 AND 9999
              AND fcst_month BETWEEN 1 AND 12 AND fcst_hour BETWEEN 0 AND 23
        )
        SELECT {_period_sql("pu_ts")} AS pu_period, {_period_sql("do_ts")} AS do_period,
               pu_zone, do_zone, pu_ts, do_ts, route_key, demand
        FROM (SELECT *, timestampadd(MINUTE, avg_minutes, pu_ts) AS do_ts
              FROM departures JOIN $db.routes USING (route_key))
        WHERE pu_ts IS NOT NULL""",
    "v_demand": """
        SELECT pu_period AS period, pu_zone AS zone, sum(demand) AS demand
        FROM $db.v_flows
        GROUP BY pu_period, pu_zone""",
    "v_supply": """
        SELECT do_period AS period, do_zone AS zone, sum(demand) AS supply
        FROM $db.v_flows
        WHERE do_ts IS NOT NULL
        GROUP BY do_period, do_zone""",
    "v_surplus": """
        SELECT period, zone, supply - demand AS surplus
        FROM $db.v_supply JOIN $db.v_demand USING (period, zone)
        WHERE supply > demand""",
    "v_deficit": """
        SELECT period, zone, demand - supply AS deficit
        FROM $db.v_supply JOIN $db.v_demand USING (period, zone)
        WHERE supply < demand""",
}


def publish_warehouse(
    spark: SparkSession,
    database: str,
    location: str,
    data_dir: str | None = None,
    window: TimeWindow = HISTORY_WINDOW,
) -> Warehouse:
    """Create any missing tables, create or replace all views, then load ``data_dir``.

    If ``data_dir`` is omitted, existing table data is left unchanged.
    """
    warehouse = Warehouse(spark, location, database)
    for table in map(warehouse.table, TABLES):
        if table.exists():
            table.register()
        else:
            table.clear()
    for name, query in (HISTORY_VIEWS | FORECAST_VIEWS).items():
        rendered_query = Template(query).safe_substitute(
            start=window.start, end=window.end
        )
        publish_permanent_view(spark, database, name, rendered_query)

    if data_dir is not None:
        ingest_trips(warehouse, f"{data_dir}/raw_trips.parquet")
        store_routes(warehouse, spark.read.parquet(f"{data_dir}/zone_routes.parquet"))
        for spec, name in (
            (layout.FORECAST, "route_forecast"),
            (layout.ZONES, "raw_zones"),
            (layout.BOROUGHS, "boroughs"),
        ):
            warehouse.table(spec).overwrite(
                spark.read.parquet(f"{data_dir}/{name}.parquet")
            )
    return warehouse


def zone_traffic(spark: SparkSession, database: str) -> DataFrame:
    """Query the views for observed (1) and forecast (0) departures and arrivals per zone-hour."""
    traffic = spark.sql(
        """
        SELECT observed, period, zone, demand, 0 AS supply FROM IDENTIFIER(:db || '.v_route_demand')
        UNION ALL SELECT observed, period, zone, 0, supply FROM IDENTIFIER(:db || '.v_route_supply')
        UNION ALL SELECT 0, period, zone, demand, 0 FROM IDENTIFIER(:db || '.v_demand')
        UNION ALL SELECT 0, period, zone, 0, supply FROM IDENTIFIER(:db || '.v_supply')
        """,
        args={"db": database},
    )
    return traffic.groupBy("observed", "period", "zone").agg(
        F.sum("demand").alias("demand"), F.sum("supply").alias("supply")
    )


def publish_lasting_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and load a warehouse, and read its zone traffic from another session."""
    warehouse = Warehouse.scratch(spark)
    publish_warehouse(spark, warehouse.database, warehouse.location, data_dir)
    return zone_traffic(spark.newSession(), warehouse.database)
