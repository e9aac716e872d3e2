"""Tests for scoring with externally trained models, using synthetic test models."""

import math
import os
import sys
import uuid
from collections import Counter
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from fleetflow.models import outside
from fleetflow.models.registry import ROUTE_DEMAND_MODEL, ModelStore
from fleetflow.models.scoring import predict_routes, score_with_file, score_with_version
from fleetflow.models.selection import refit_selected
from fleetflow.models.sql import SCORING_CTES
from fleetflow.sources.schemas import SCORE_INPUTS
from fleetflow.streaming import jobs
from tests.awkward_data import VALID_LINE
from tests.support import create_df, collect_sorted_rows, run_sql

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FailingModel:
    """Predicts from zone, timestamp and hour, and fails the batch if any hour is a multiple of 7."""

    def __init__(self, log_folder: Path | None = None):
        self.log_folder = log_folder

    def __setstate__(self, state: dict) -> None:
        if state["log_folder"]:
            (state["log_folder"] / f"{os.getpid()}.{uuid.uuid4().hex}").touch()

    def predict(self, lines: np.ndarray) -> np.ndarray:
        hours = lines[:, 7].astype(int)
        if (hours % 7 == 0).any():
            raise LookupError(f"no data for hour {hours[hours % 7 == 0][0]}")
        minutes = [
            datetime.strptime(timestamp, "%Y-%m-%dT%H:%M").minute
            for timestamp in lines[:, 3]
        ]
        return (lines[:, 1].astype(int) / 4 + hours + minutes)[:, None]


class NaNModel:
    def predict(self, lines: np.ndarray) -> list[float]:
        return [math.nan] * len(lines)


def save_model(model: object, folder: Path) -> str:
    (folder / "model.pkl").write_bytes(cloudpickle.dumps(model))
    return str(folder / "model.pkl")


def make_input_line(zone: int = 161, hour: int = 8) -> list[str]:
    return [VALID_LINE[0], str(zone), *VALID_LINE[2:7], str(hour), *VALID_LINE[8:]]


def test_batch_scoring_matches_per_line_predictions(spark, data_dir, tmp_path):
    validation_sql = f"WITH {SCORING_CTES} SELECT DISTINCT request_id, row_no, inputs, error FROM checked"
    expected = []
    for *line_key, inputs, error in map(
        dict.values, run_sql(data_dir, validation_sql).to_pylist()
    ):
        try:
            prediction = (
                None if error else FailingModel().predict(np.array([inputs])).item()
            )
            result = prediction, error and "bad_input"
        except LookupError as exc:
            result = None, str(exc)
        expected.append((*line_key, *result))

    input_df = spark.read.parquet(f"{data_dir}/score_inputs.parquet")
    assert collect_sorted_rows(
        score_with_file(input_df, save_model(FailingModel(), tmp_path))
    ) == sorted(expected)


def test_model_is_loaded_once_per_worker_and_never_on_driver(spark, tmp_path):
    (tmp_path / "loads").mkdir()
    input_df = spark.range(400_000, numPartitions=40).select(
        F.col("id").alias("request_id"),
        F.lit(1).alias("row_no"),
        F.lit(make_input_line()).alias("inputs"),
    )
    scored_df = score_with_file(
        input_df, save_model(FailingModel(tmp_path / "loads"), tmp_path)
    )
    assert scored_df.filter(F.col("prediction") == 161 / 4 + 8).count() == 400_000
    loads_by_pid = Counter(int(file.stem) for file in (tmp_path / "loads").iterdir())
    assert (
        set(loads_by_pid.values()) == {1}
        and len(loads_by_pid) < 40
        and os.getpid() not in loads_by_pid
    )


def test_failing_line_is_isolated_in_logarithmic_number_of_calls():
    batch_sizes = []

    def predict(batch: np.ndarray) -> np.ndarray:
        batch_sizes.append(len(batch))
        return FailingModel().predict(batch)

    lines = np.array(
        [",".join(make_input_line(hour=14 if n == 700 else 8)) for n in range(1024)]
        + [None]
    )
    result = outside.predict_with_error_isolation(predict, lines)
    failures = {
        index: message for index, message in enumerate(result["failure"]) if message
    }
    assert failures == {700: "no data for hour 14"}
    assert np.flatnonzero(np.isnan(result["prediction"])).tolist() == [700, 1024]
    assert len(batch_sizes) == 21 and sum(batch_sizes) < 3 * 1024


def test_shape_mismatches_and_empty_errors_are_recorded_but_memory_errors_propagate():
    lines = np.array([",".join(make_input_line())] * 3, object)

    def score_with_error(error: Exception):
        def predict(_):
            raise error

        return outside.predict_with_error_isolation(predict, lines)

    assert all(
        outside.predict_with_error_isolation(lambda batch: [1.0] * 5, lines)["failure"]
    )
    assert set(score_with_error(ArithmeticError())["failure"]) == {"ArithmeticError"}
    with pytest.raises(MemoryError):
        score_with_error(MemoryError())


def test_accepts_nan_prediction_and_rejects_oversized_model_file(
    spark, tmp_path, monkeypatch
):
    input_df = create_df(spark, SCORE_INPUTS, [(1, 1, make_input_line())])
    path = save_model(NaNModel(), tmp_path)
    [(prediction, error)] = collect_sorted_rows(
        score_with_file(input_df, path), "prediction", "error"
    )
    assert math.isnan(prediction) and error is None
    monkeypatch.setattr(outside, "MODEL_LIMIT_BYTES", 10)
    with pytest.raises(ValueError, match="too many for every worker"):
        score_with_file(input_df, path)


def test_saved_pipeline_rejects_only_unknown_categories_and_malformed_lines(
    spark, warehouse, tmp_path
):
    training_rows = [
        (zone, hour, zone + 2.0 * hour) for zone in (7, 161) for hour in range(12)
    ]
    stages = [
        StringIndexer(inputCol="zone", outputCol="zone_index"),
        OneHotEncoder(inputCols=["zone_index", "hour"], outputCols=["zones", "hours"]),
        VectorAssembler(inputCols=["zones", "hours"], outputCol="features"),
        LinearRegression(labelCol="demand"),
    ]
    path = str(tmp_path / "pipeline")
    schema = "zone long, hour int, demand double"
    Pipeline(stages=stages).fit(create_df(spark, schema, training_rows)).save(path)
    inputs = [
        make_input_line(161, 8),
        make_input_line(7, 11),
        make_input_line(5, 8),
        make_input_line(7, 12),
        make_input_line(7, -1),
        make_input_line()[:9],
    ]
    input_df = create_df(
        spark,
        SCORE_INPUTS,
        [(1, row_no, line) for row_no, line in enumerate(inputs)] * 2,
    )

    assert [
        row[2:] for row in collect_sorted_rows(score_with_file(input_df, path))
    ] == [
        (pytest.approx(177), None),
        (pytest.approx(29), None),
        (None, "unknown zone 5"),
        (None, "unknown hour 12"),
        (None, "unknown hour -1"),
        (None, "bad_input"),
    ]
    ModelStore(warehouse, ROUTE_DEMAND_MODEL).save(
        outside.load_external_model(spark, path)
    )
    assert collect_sorted_rows(score_with_version(warehouse, input_df), "row_no") == [
        (0,),
        (1,),
    ]


def encode_protobuf_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message, the format of an ONNX file."""

    def encode_varint(number: int) -> bytes:
        high_bits, low_bits = divmod(number, 128)
        return (
            bytes([low_bits + 128]) + encode_varint(high_bits)
            if high_bits
            else bytes([low_bits])
        )

    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def test_onnx_model_binds_inputs_by_name_and_preserves_error_messages(spark, tmp_path):
    def encode_value_info(name: str, element_type: int) -> bytes:
        shape = encode_protobuf_message((1, encode_protobuf_message((2, "lines"))))
        return encode_protobuf_message(
            (1, name),
            (
                2,
                encode_protobuf_message(
                    (1, encode_protobuf_message((1, element_type), (2, shape)))
                ),
            ),
        )

    # The graph uses the hour as an index into 24 weights. In ONNX, type 7 is int64 and 11 is double.
    weights = encode_protobuf_message(
        (1, 24), (2, 11), (8, "weights"), (9, (np.arange(24) / 4).tobytes())
    )
    gather_node = encode_protobuf_message(
        (1, "weights"), (1, "hour"), (2, "prediction"), (4, "Gather")
    )
    io_fields = (11, encode_value_info("hour", 7)), (
        12,
        encode_value_info("prediction", 11),
    )
    graph = encode_protobuf_message(
        (1, gather_node), (2, "by hour"), (5, weights), *io_fields
    )
    (tmp_path / "model.onnx").write_bytes(
        encode_protobuf_message(
            (1, 8), (7, graph), (8, encode_protobuf_message((2, 13)))
        )
    )

    input_df = create_df(
        spark,
        SCORE_INPUTS,
        [(1, hour, make_input_line(hour=hour)) for hour in (8, 23, 99)],
    )
    *scored_rows, (prediction, error) = [
        row[2:]
        for row in collect_sorted_rows(
            score_with_file(input_df, f"{tmp_path}/model.onnx")
        )
    ]
    assert scored_rows == [(2.0, None), (5.75, None)]
    assert prediction is None and "idx=99" in error


def test_scoring_stream_quarantines_lines_with_model_errors(spark, warehouse, tmp_path):
    input_df = create_df(
        spark, SCORE_INPUTS, [(1, hour, make_input_line(4, hour)) for hour in (7, 8)]
    )
    input_df.write.parquet(f"{tmp_path}/inbox")
    stream_df = jobs.read_parquet_stream(spark, f"{tmp_path}/inbox", SCORE_INPUTS)
    model = outside.load_external_model(spark, save_model(FailingModel(), tmp_path))
    jobs.start_scoring(stream_df, model, warehouse).awaitTermination()
    assert collect_sorted_rows(warehouse.read(jobs.PREDICTIONS)) == [(1, 8, 9.0)]
    rejected_df = warehouse.read(jobs.REJECTED_LINES)
    assert collect_sorted_rows(rejected_df) == [
        (1, 7, make_input_line(4, 7), "no data for hour 7")
    ]


def test_imported_model_raises_on_incomplete_forecast_and_is_never_refitted(
    spark, warehouse, tmp_path
):
    store = ModelStore(warehouse, ROUTE_DEMAND_MODEL)
    store.save(outside.load_external_model(spark, save_model(FailingModel(), tmp_path)))
    routes_df = create_df(spark, "pu_zone long, do_zone long", [(4, 9)])

    forecast_df = predict_routes(store.load(), routes_df, datetime(2019, 3, 10, 2), 2)
    assert collect_sorted_rows(forecast_df, "hour", "prediction") == [
        (2, 3.0),
        (3, 4.0),
    ]
    with pytest.raises(SparkRuntimeException, match="no data for hour 7"):
        predict_routes(store.load(), routes_df, datetime(2019, 7, 1, 6), 2).collect()
    assert (
        refit_selected(store, routes_df, datetime(2019, 7, 1))
        == store.latest_number()
        == 1
    )
