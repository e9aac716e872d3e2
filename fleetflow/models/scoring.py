"""Demand model inference: request scoring and route forecasting.

An input line is ``(request_id, row_no, inputs)``, where ``inputs`` holds ten positional strings.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.defaults import PLAN_DAY
from fleetflow.functions.clock import HOURS_PER_DAY, calendar_fields, start_of_day
from fleetflow.functions.columns import positive_part, integer_divide
from fleetflow.functions.zones import route_key
from fleetflow.models.base import LINE_FIELDS, Model, expand_hourly_grid
from fleetflow.models.demand import AdditiveModel, delivery_lag_hours
from fleetflow.models.outside import load_external_model
from fleetflow.models.recent_demand import RecentDemandModel
from fleetflow.models.registry import ROUTE_DEMAND_MODEL, ModelStore
from fleetflow.operators.flows import FORECAST_HOUR_COLUMNS
from fleetflow.operators.trips import ZONE_COLUMNS, clean_trips, with_zone_ids
from fleetflow.session import repartition_for_parallelism
from fleetflow.sources import layout
from fleetflow.sources.schemas import MODEL_WEIGHTS, RAW_TRIPS, SCORE_INPUTS
from fleetflow.sources.warehouse import Warehouse

FIRST_FORECAST_HOUR = start_of_day(PLAN_DAY)
LINE_KEY = ["request_id", "row_no"]
BAD_INPUT = "bad_input"

_LINES_PER_BLOCK = 1_024
_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])T([01]\d|2[0-3]):[0-5]\d\z"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the ten input fields into typed columns and set ``error`` on invalid lines.

    The error is ``length`` for a wrong field count, or ``entry_N`` for the first invalid field.
    """
    error = F.when(~F.array_size("inputs").eqNullSafe(len(LINE_FIELDS)), "length")
    for position, name in enumerate(LINE_FIELDS, start=1):
        error = error.when(F.isnull(name), f"entry_{position}")
    parsed_fields = {
        name: _parse_field(name, F.get("inputs", i))
        for i, name in enumerate(LINE_FIELDS)
    }
    return lines.withColumns(parsed_fields).withColumn("error", error)


def score_lines(lines: DataFrame, model: Model) -> DataFrame:
    """Add ``prediction`` to each line, or ``error`` if it cannot be scored. Requires no shuffle."""
    return model.score(parse_lines(lines)).select(*lines.columns, "prediction", "error")


def score_with_file(lines: DataFrame, model_path: str) -> DataFrame:
    """Score lines with the external model at ``model_path`` and deduplicate the results.

    Returns ``(request_id, row_no, prediction, error)``. Invalid lines are not passed to the model
    and get the error ``bad_input``. Lines on which the model fails get the model's error message.
    """
    model = load_external_model(lines.sparkSession, model_path)
    parsed = parse_lines(lines).withColumn(
        "error", F.when(F.isnotnull("error"), BAD_INPUT)
    )
    # Duplicates from retries are rare, so scoring them is cheaper than shuffling all inputs first.
    return (
        model.score(parsed)
        .select(*LINE_KEY, "prediction", "error")
        .dropDuplicates(LINE_KEY)
    )


def score_with_version(
    warehouse: Warehouse, lines: DataFrame, version: int | None = None
) -> DataFrame:
    """Score valid lines with a stored demand model version (default: latest) and deduplicate.

    Writes and returns ``(request_id, row_no, prediction, model_version)``. Predictions from other
    versions are retained for comparison. Lines on which an imported model fails get no prediction;
    use :func:`score_with_file` to see the error.
    """
    store = ModelStore(warehouse, ROUTE_DEMAND_MODEL)
    version = store.latest_number() if version is None else version
    predictions = (
        score_lines(lines, store.load(version))
        .filter(F.isnull("error"))
        .select(*LINE_KEY, "prediction", F.lit(version).alias("model_version"))
        .distinct()
    )
    table = warehouse.table(layout.PREDICTIONS)
    table.replace_partitions([str(version)], predictions)
    return table.read([str(version)])


def build_responses(scored_lines: DataFrame) -> DataFrame:
    """Build one response per request, with its predictions in line order or its first error.

    Lines are deduplicated and sorted in blocks to distribute very large requests across tasks.
    The final aggregation only has to concatenate the per-block prediction arrays.
    """
    distinct_lines = F.sort_array(
        F.collect_set(F.struct("row_no", "prediction", "error"))
    )
    first_block_error = F.get(
        F.filter("lines", lambda line: line["error"].isNotNull()), 0
    )
    blocks = (
        scored_lines.groupBy(
            "request_id", integer_divide("row_no", _LINES_PER_BLOCK).alias("block")
        )
        .agg(distinct_lines.alias("lines"))
        .withColumn("bad", first_block_error)
        .withColumn("predictions", F.when(F.isnull("bad"), F.col("lines.prediction")))
    )
    # flatten returns null if any block's predictions are null.
    sorted_predictions = F.sort_array(F.collect_list(F.struct("block", "predictions")))[
        "predictions"
    ]
    first_error = F.min("bad")
    return blocks.groupBy("request_id").agg(
        F.sum(F.size("lines")).alias("line_count"),
        F.flatten(sorted_predictions).alias("predictions"),
        first_error["row_no"].alias("first_bad_row"),
        _format_line_error(first_error["row_no"], first_error["error"]).alias("error"),
    )


def validate_scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid input lines with their validation errors. Does not require a model."""
    lines = spark.read.schema(SCORE_INPUTS).parquet(f"{data_dir}/score_inputs.parquet")
    return (
        parse_lines(lines).filter(F.isnotnull("error")).select(*lines.columns, "error")
    )


def score_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's prediction or a validation error for every input line."""
    lines = spark.read.schema(SCORE_INPUTS).parquet(f"{data_dir}/score_inputs.parquet")
    weights = spark.read.schema(MODEL_WEIGHTS).parquet(
        f"{data_dir}/saved_model.parquet"
    )
    return score_lines(lines, AdditiveModel(weights)).drop("inputs")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions for each request, or an error if any of its lines is invalid."""
    lines = spark.read.schema(SCORE_INPUTS).parquet(f"{data_dir}/score_inputs.parquet")
    weights = spark.read.schema(MODEL_WEIGHTS).parquet(
        f"{data_dir}/saved_model.parquet"
    )
    return build_responses(score_lines(lines, AdditiveModel(weights)))


def forecast_route_demand(
    spark: SparkSession,
    data_dir: str,
    first_hour: datetime = FIRST_FORECAST_HOUR,
    hours: int = HOURS_PER_DAY,
) -> DataFrame:
    """Write and return the saved model's forecast for every route with at least one trip."""
    raw_trips = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw_trips))
    weights = spark.read.schema(MODEL_WEIGHTS).parquet(
        f"{data_dir}/saved_model.parquet"
    )

    routes = trips.select(*ZONE_COLUMNS).distinct()
    predictions = predict_routes(AdditiveModel(weights), routes, first_hour, hours)
    forecast = Warehouse.scratch(spark).store(
        layout.FORECAST, rounded_forecast(predictions)
    )
    return forecast.toDF(*(name.removeprefix("fcst_") for name in forecast.columns))


def _format_line_error(row_no: Column, error: Column) -> Column:
    return F.when(
        error.isNotNull(), F.format_string("line %d is invalid: %s", row_no, error)
    )


def _parse_field(name: str, raw_value: Column) -> Column:
    pattern, data_type = (
        (_TIMESTAMP_PATTERN, "timestamp_ntz")
        if name == "period_ts"
        else (_INTEGER_PATTERN, "long")
    )
    return F.when(raw_value.rlike(pattern), raw_value.try_cast(data_type))


def predict_routes(
    model: Model,
    routes: DataFrame,
    first_hour: datetime,
    hours: int,
    history: DataFrame | None = None,
) -> DataFrame:
    """Predict hourly demand for each ``(pu_zone, do_zone)`` row of ``routes``.

    Models with lag features read them from ``history``, up to the last delivered hour.
    """
    key_col = F.col("route_key") if "route_key" in routes.columns else route_key()
    series = routes.select(F.col("pu_zone").alias("zone"), key_col.alias("route_key"))
    if history is not None and isinstance(model, RecentDemandModel):
        delivery_lag = delivery_lag_hours(history, first_hour)
        return model.forecast(series, history, first_hour, hours, delivery_lag)
    return model.predict(
        expand_hourly_grid(repartition_for_parallelism(series), first_hour, hours)
    )


def rounded_forecast(predictions: DataFrame) -> DataFrame:
    """Build a forecast, rounding each prediction half up and clipping negative values to 0."""
    return _to_forecast(predictions, positive_part(F.floor(F.col("prediction") + 0.5)))


def fractional_forecast(predictions: DataFrame) -> DataFrame:
    """Build a forecast from unrounded predictions, clipping negative values to 0.

    Most routes expect far less than half a trip per hour, so planning rounds only zone balances.
    """
    return _to_forecast(predictions, positive_part("prediction"))


def _to_forecast(predictions: DataFrame, demand: Column) -> DataFrame:
    forecast = predictions.select("route_key", *calendar_fields("period_ts"), demand)
    return forecast.toDF("route_key", *FORECAST_HOUR_COLUMNS, "demand")
