"""Command-line interface with one subcommand per schedulable job."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetflow.defaults import HISTORY_WINDOW, REPORT_ZONE
from fleetflow.functions.clock import PeriodRange, TimeWindow
from fleetflow.models.outside import load_external_model
from fleetflow.models.registry import ROUTE_DEMAND_MODEL, ModelStore
from fleetflow.models.scoring import score_with_file, score_with_version
from fleetflow.models.selection import select_model
from fleetflow.plans import deployment, forecasts, history, ingest, maintenance
from fleetflow.plans.daily import plan_from_model, run_daily
from fleetflow.plans.publishing import publish_warehouse
from fleetflow.queries import QUERIES
from fleetflow.session import build_session
from fleetflow.sources import catalog, exports, layout, schemas
from fleetflow.sources.deliveries import read_with_required_columns, read_raw_trips
from fleetflow.sources.jdbc import Database
from fleetflow.sources.warehouse import Warehouse
from fleetflow.streaming.jobs import (
    read_parquet_stream,
    start_flow_counts,
    start_replanning,
    start_route_statistics,
    start_scoring,
    start_sliding_demand,
    start_trip_ingest,
    start_zone_imbalance,
)

MAX_DISPLAY_ROWS = 50
# Credentials come from the environment, which keeps them out of process lists and shell history.
CREDENTIAL_ENV_VARS = {"user": "FLEETFLOW_DB_USER", "password": "FLEETFLOW_DB_PASSWORD"}

_TRIP_STREAMS = {
    "trips": start_trip_ingest,
    "flows": start_flow_counts,
    "imbalance": start_zone_imbalance,
    "routes": start_route_statistics,
    "sliding-demand": start_sliding_demand,
}

_parse_datetime = datetime.fromisoformat

# An option without a default is required, unless a command lists it with a "?" suffix.
_OPTIONS = {
    "warehouse": {"help": "base location of the stored tables"},
    "database": {"help": "catalog database of the stored tables", "default": "fleet"},
    "source": {"help": "raw trips, in year and month folders"},
    "forecast": {"help": "Parquet forecast per route and hour"},
    "routes": {
        "help": "Parquet route table; without it, the stored one",
        "default": None,
    },
    "stock": {"help": "Parquet vehicles per stand at the start of each day"},
    "model": {"help": "a pickled predictor, an ONNX file or a saved MLlib pipeline"},
    "resume": {
        "help": "keep all current tables",
        "action": "store_true",
        "default": False,
    },
    "lines": {"help": "Parquet input lines of scoring requests"},
    "version": {
        "help": "model version; without it, the latest",
        "type": int,
        "default": None,
    },
    "zone": {"help": "the zone to report on", "type": int, "default": REPORT_ZONE},
    "source-name": {"help": "name under which the source's trips are stored"},
    "pattern": {"help": "the source's Parquet folders, with wildcards"},
    "map": {
        "help": "a column's name there, as distance=Miles",
        "action": "append",
        "default": [],
    },
    "load": {"help": "folder of input tables to load", "default": None},
    "uploads": {"help": "folder of uploaded route distances"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "start": {"help": "first pickup time", "type": _parse_datetime, "default": None},
    "end": {"help": "last pickup time", "type": _parse_datetime, "default": None},
    "first": {"help": "first period, as yyyyMMddHH", "type": int},
    "last": {"help": "last period, as yyyyMMddHH", "type": int},
    "day": {"help": "the (first) day to plan", "type": date.fromisoformat},
    "days": {"help": "number of days", "type": int, "default": 7},
    "run-id": {
        "help": "repeat it to finish a run that stopped; change it to start over"
    },
    "keep": {"help": "the table to keep current", "choices": _TRIP_STREAMS},
    "every": {"help": "batch interval; without it, catch up and stop", "default": None},
    "url": {"help": "JDBC URL of the database"},
    "table": {"help": "name of the table"},
    "folder": {"help": "folder of Parquet files"},
    "replace": {
        "help": "repoint a name that is taken",
        "action": "store_true",
        "default": False,
    },
    "to": {"help": "new table or folder to write"},
    "split-by": {
        "help": "integer columns by which to divide the reading",
        "nargs": "+",
    },
    "name": {"help": "the query", "choices": QUERIES, "metavar": "NAME"},
    "data": {"help": "folder of input tables"},
    "output": {
        "help": "new Parquet folder for the result; without it, show rows",
        "default": None,
    },
}

# Maps each command to its description and options.
_COMMANDS = {
    "daily": (
        "Go from raw trips to a day's orders and reports.",
        ["warehouse", "database", "source?", "start", "day", "run-id"],
    ),
    "ingest": (
        "Store the usable trips of new and changed files.",
        ["warehouse", "database", "source"],
    ),
    "ingest-source": (
        "Store the usable trips of a source with other column names or folders.",
        ["warehouse", "database", "source-name", "pattern", "map"],
    ),
    "publish": (
        "Publish the history and forecast views in the catalog, and optionally load their tables.",
        ["warehouse", "database", "load", "start", "end"],
    ),
    "update-history": (
        "Update trips, routes, route demand and route supply from the files that changed.",
        ["warehouse", "database", "source?", "start", "end"],
    ),
    "history": (
        "Write all six history tables anew, or resume a load that stopped.",
        ["warehouse", "database", "source", "start", "end", "resume"],
    ),
    "quarantine": (
        "Store kept and rejected trips apart, and report on each delivery.",
        ["warehouse", "database", "source"],
    ),
    "select-model": (
        "Compare demand models on the stored history and save the best.",
        ["warehouse", "database", "end"],
    ),
    "import-model": (
        "Store a model that was fitted elsewhere as the next version of the demand model.",
        ["warehouse", "database", "model"],
    ),
    "deliver-forecast": (
        "Replace the stored forecast of a delivery's dates, and plan the hours that it affects.",
        ["warehouse", "database", "forecast"],
    ),
    "split-forecast": (
        "Divide a table of zone forecasts among routes, and store it as the forecast of its dates.",
        ["warehouse", "database", "table"],
    ),
    "plan": (
        "Replace the stored orders of a period range, from a given forecast or the stored one.",
        ["warehouse", "database", "forecast?", "routes", "first", "last"],
    ),
    "plan-observed": (
        "Replace all orders by those that would have balanced every hour of the history.",
        ["warehouse", "database", "source?", "start", "end"],
    ),
    "plan-days": (
        "Replace the stored orders day by day.",
        ["warehouse", "database", "forecast?", "routes", "day", "days", "run-id"],
    ),
    "plan-from-model": (
        "Replace a day's orders by a plan from a stored model version, without training.",
        ["warehouse", "database", "day", "version"],
    ),
    "plan-carry-over": (
        "Replace all orders by a plan that starts each day from the vehicles at its stands.",
        ["warehouse", "database", "forecast?", "routes", "stock"],
    ),
    "report": (
        "Write one zone's chart data and schedule as CSV, from the stored orders and snapshots.",
        ["warehouse", "database", "zone", "to"],
    ),
    "score": (
        "Store the predictions of a stored model version for a table of input lines.",
        ["warehouse", "database", "lines", "version"],
    ),
    "score-file": (
        "Write each input line's prediction or error under a model that was fitted elsewhere.",
        ["model", "lines", "to"],
    ),
    "load-routes": (
        "Replace the stored routes by a Parquet route table, keeping accepted uploads.",
        ["warehouse", "database", "folder"],
    ),
    "merge-deliveries": (
        "Add all new monthly deliveries to the stored route pickups.",
        ["warehouse", "database", "source"],
    ),
    "restate": (
        "Recount the stored zone pickups of a period range.",
        ["warehouse", "database", "source", "first", "last"],
    ),
    "merge-uploads": (
        "Upsert uploaded distances into the stored routes.",
        ["warehouse", "database", "uploads"],
    ),
    "register": (
        "Name an existing Parquet folder as a table.",
        ["warehouse", "database", "table", "folder", "replace"],
    ),
    "unused-folders": (
        "List the superseded and half-written folders of all tables.",
        ["warehouse", "database"],
    ),
    "stream-trips": (
        "Keep a table current from arriving trip files.",
        ["warehouse", "database", "inbox", "keep", "every"],
    ),
    "stream-orders": (
        "Replan as forecast files arrive.",
        ["warehouse", "database", "inbox", "routes", "every"],
    ),
    "stream-scores": (
        "Score arriving input lines with the warehouse's latest demand model.",
        ["warehouse", "database", "inbox", "every"],
    ),
    "export-table": (
        "Export a database table to gzip Parquet and audit the files.",
        ["url", "table", "to", "split-by"],
    ),
    "backup-table": (
        "Copy a database table to a new one and verify the copy.",
        ["url", "table", "to", "split-by"],
    ),
    "query": (
        "Run a named query over a folder of input tables.",
        ["name", "data", "output"],
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (description, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        for option_spec in options:
            option = option_spec.removesuffix("?")
            is_required = option == option_spec and "default" not in _OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required=is_required, **_OPTIONS[option]
            )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetflow").setLevel(logging.INFO)
    result = run_command(build_session(), args)
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif result is not None:
        print(result)


def run_command(spark: SparkSession, args: argparse.Namespace) -> object:
    """Run the job selected by ``args`` and return the result to display, if any."""
    if "warehouse" in args:
        warehouse = Warehouse(spark, args.warehouse, args.database)
    if "url" in args:
        env_vars = CREDENTIAL_ENV_VARS.items()
        credentials = {
            key: os.environ[name] for key, name in env_vars if name in os.environ
        }
        database = Database(spark, args.url, credentials)

    match args.command:
        case "daily":
            start = args.start or HISTORY_WINDOW.start
            return run_daily(warehouse, args.source or [], args.day, start, args.run_id)
        case "ingest":
            source = ingest.TripSource.of_deliveries(spark, args.source)
            return ingest.load_source(warehouse, source)
        case "ingest-source":
            column_mapping = dict(pair.split("=", 1) for pair in args.map)
            source = ingest.TripSource(args.source_name, args.pattern, column_mapping)
            return ingest.load_source(warehouse, source)
        case "publish":
            window = _resolve_window(args, HISTORY_WINDOW)
            publish_warehouse(spark, args.database, args.warehouse, args.load, window)
        case "update-history":
            history.update_history(
                warehouse, args.source or [], _resolve_history_window(warehouse, args)
            )
        case "history":
            load_history = (
                history.resume_history if args.resume else history.build_history
            )
            reused = load_history(
                warehouse, args.source, _resolve_history_window(warehouse, args)
            )
            return history.summarize_history(warehouse, reused)
        case "quarantine":
            return history.quarantine_trips(
                warehouse, read_raw_trips(spark, args.source)
            )
        case "select-model":
            demand = warehouse.table(layout.ROUTE_DEMAND).read()
            end = args.end or HISTORY_WINDOW.end
            return select_model(ModelStore(warehouse, ROUTE_DEMAND_MODEL), demand, end)
        case "import-model":
            model = load_external_model(spark, args.model)
            return ModelStore(warehouse, ROUTE_DEMAND_MODEL).save(
                model, imported_from=args.model
            )
        case "deliver-forecast":
            return forecasts.plan_delivery(warehouse, _load_forecast(warehouse, args))
        case "split-forecast":
            return forecasts.split_stored_forecast(warehouse, args.table)
        case "plan":
            periods = PeriodRange(args.first, args.last)
            inputs = _load_planning_inputs(warehouse, args)
            drivable_routes = _load_drivable_routes(warehouse, args)
            orders = deployment.plan_periods(
                warehouse, *inputs, periods, drivable_routes
            )
            return orders.filter(periods.contains())
        case "plan-observed":
            window = _resolve_history_window(warehouse, args)
            return deployment.plan_observed_hours(warehouse, args.source or [], window)
        case "plan-days":
            days = [args.day + timedelta(days=offset) for offset in range(args.days)]
            inputs = _load_planning_inputs(warehouse, args)
            drivable_routes = _load_drivable_routes(warehouse, args)
            return deployment.plan_days(
                warehouse, *inputs, days, args.run_id, drivable_routes
            )
        case "plan-from-model":
            return plan_from_model(warehouse, args.day, args.version)
        case "plan-carry-over":
            stock = spark.read.parquet(args.stock)
            inputs = _load_planning_inputs(warehouse, args)
            return deployment.plan_carry_over(warehouse, *inputs, stock)
        case "report":
            series, schedule = deployment.read_zone_reports(warehouse, args.zone)
            series.write.csv(f"{args.to}/balance_series", header=True)
            schedule.write.csv(f"{args.to}/schedule", header=True)
        case "score":
            return score_with_version(
                warehouse, spark.read.parquet(args.lines), args.version
            )
        case "score-file":
            score_with_file(spark.read.parquet(args.lines), args.model).write.parquet(
                args.to
            )
        case "load-routes":
            maintenance.store_routes(warehouse, spark.read.parquet(args.folder))
        case "merge-deliveries":
            return maintenance.merge_deliveries(warehouse, args.source)
        case "restate":
            periods = PeriodRange(args.first, args.last)
            pickups = maintenance.restate_from_deliveries(
                warehouse, args.source, periods
            )
            return pickups.filter(periods.contains())
        case "merge-uploads":
            uploads = maintenance.import_uploads(warehouse, args.uploads)
            return maintenance.merge_uploads(warehouse, uploads)
        case "register":
            table_name = warehouse.name_of(args.table)
            catalog.register_folder(
                spark, table_name, args.folder, replace=args.replace
            )
            return spark.table(table_name)
        case "unused-folders":
            return "\n".join(warehouse.unused_folders())
        case "stream-trips":
            raw_trips = read_parquet_stream(spark, args.inbox, schemas.RAW_TRIPS)
            _TRIP_STREAMS[args.keep](
                raw_trips, warehouse, args.every
            ).awaitTermination()
        case "stream-orders":
            forecast = read_parquet_stream(spark, args.inbox, schemas.ROUTE_FORECAST)
            routes = _load_routes(warehouse, args)
            start_replanning(forecast, routes, warehouse, args.every).awaitTermination()
        case "stream-scores":
            lines = read_parquet_stream(spark, args.inbox, schemas.SCORE_INPUTS)
            model = ModelStore(warehouse, ROUTE_DEMAND_MODEL).load()
            start_scoring(lines, model, warehouse, args.every).awaitTermination()
        case "export-table":
            exports.export_table(database, args.table, args.to, args.split_by)
        case "backup-table":
            exports.backup_table(database, args.table, args.to, args.split_by)
        case "query":
            result = QUERIES[args.name](spark, args.data)
            return result.write.parquet(args.output) if args.output else result
    return None


def _resolve_window(args: argparse.Namespace, default: TimeWindow) -> TimeWindow:
    return TimeWindow(args.start or default.start, args.end or default.end)


def _resolve_history_window(
    warehouse: Warehouse, args: argparse.Namespace
) -> TimeWindow:
    """Return the history window, defaulting omitted bounds to those stored in the warehouse."""
    return _resolve_window(
        args, history.get_stored_window(warehouse) or history.OPEN_WINDOW
    )


def _load_planning_inputs(
    warehouse: Warehouse, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return _load_forecast(warehouse, args), _load_routes(warehouse, args)


def _load_forecast(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    if args.forecast is None:
        return warehouse.find(layout.FORECAST.name)
    schema = StructType.fromDDL(schemas.ROUTE_FORECAST)
    return read_with_required_columns(
        warehouse.spark.read, [args.forecast], schema, schema.names
    )


def _load_drivable_routes(
    warehouse: Warehouse, args: argparse.Namespace
) -> DataFrame | None:
    return deployment.read_drivable_routes(warehouse) if args.routes is None else None


def _load_routes(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    if args.routes is None:
        return deployment.read_routes(warehouse)
    schema = StructType.fromDDL(schemas.ZONE_ROUTES)
    return read_with_required_columns(
        warehouse.spark.read, [args.routes], schema, schema.names
    )
