"""Adapters for externally trained, black-box demand models that score ten-field lines.

Unlike the built-in models, they can fail on a valid line. That line gets the model's error
message, and all other lines are still scored.
"""

import pickle
import sys
from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property
from typing import Self

import numpy as np
from pyspark import cloudpickle
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoderModel, StringIndexerModel
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetflow.functions.clock import calendar_fields, to_period
from fleetflow.models.base import LINE_FIELDS, Model
from fleetflow.operators.flows import observed_flag
from fleetflow.sources import files

# Serialize the scoring code with its tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_SIZE = 4_096
MODEL_LIMIT_BYTES = 512 * 1024**2

_TENSOR_TYPES = {
    "tensor(int32)": np.int32,
    "tensor(int64)": np.int64,
    "tensor(float)": np.float32,
    "tensor(double)": np.float64,
    "tensor(string)": object,
}


def load_external_model(spark: SparkSession, path: str) -> "OutsideModel":
    """Load ``path`` as a saved MLlib pipeline directory, an ``.onnx`` file or otherwise a pickle.

    Unpickling runs arbitrary code on the executors, so only use trusted files.
    """
    if files.is_folder(spark, path):
        return PipelinePredictor(PipelineModel.load(path))
    if (size := files.size(spark, path)) > MODEL_LIMIT_BYTES:
        raise ValueError(f"{path} has {size} bytes, too many for every worker to hold")
    predictor_cls = OnnxPredictor if path.endswith(".onnx") else PickledPredictor
    return predictor_cls(spark, files.read_bytes(spark, path))


@dataclass(frozen=True)
class OutsideModel(Model):
    """Base class for external models. To forecast, each route-hour is formatted as a scoring line."""

    @abstractmethod
    def score(self, lines: DataFrame) -> DataFrame:
        """Add ``prediction``, or set ``error`` on failure, for each parsed line without an error."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``. Any failure raises, as an incomplete forecast would mislead planning."""
        lines = df.select(
            F.struct("*").alias("row"),
            to_period("period_ts").alias("period"),
            "zone",
            "route_key",
            "period_ts",
            *calendar_fields("period_ts"),
            F.lit(0).alias("demand"),
            observed_flag(),
            F.lit(None).cast("string").alias("error"),
        )
        string_cols = {name: F.col(name).cast("string") for name in LINE_FIELDS}
        string_cols["period_ts"] = F.translate(
            F.substring(string_cols["period_ts"], 1, 16), " ", "T"
        )
        scored_df = self.score(
            lines.withColumn("inputs", F.array(*string_cols.values()))
        )
        prediction = F.coalesce("prediction", F.raise_error(F.col("error")))
        return scored_df.select("row.*", prediction.alias("prediction"))


@dataclass(frozen=True)
class FilePredictor(OutsideModel):
    """A serialized model that maps an N x 10 string array to N predictions.

    The driver never deserializes it. Each Python worker loads it once and reuses it across tasks.
    """

    spark: SparkSession
    content: bytes = field(repr=False)
    batch_lines: int = BATCH_SIZE

    @staticmethod
    @abstractmethod
    def open(content: bytes) -> Callable:
        """Deserialize the model and return its batch prediction function."""

    def score(self, lines: DataFrame) -> DataFrame:
        # Valid fields contain no commas, and one string per line is cheapest to transfer to Python.
        valid_line = F.when(F.isnull("error"), F.array_join("inputs", ","))
        error = F.coalesce("error", "outcome.failure")
        # Restore NaN predictions, which the pandas conversion turns into nulls.
        prediction = F.when(
            error.isNull(), F.coalesce("outcome.prediction", F.lit(np.nan))
        )
        return (
            lines.withColumn("outcome", self._outcome(valid_line))
            .withColumns({"prediction": prediction, "error": error})
            .drop("outcome")
        )

    @cached_property
    def _outcome(self) -> Callable[[Column], Column]:
        broadcast_model = self.spark.sparkContext.broadcast(self.content)
        load_model = self.open

        def make_predict_fn() -> Callable:
            predict = load_model(broadcast_model.value)
            return lambda lines: predict_with_error_isolation(predict, lines)

        result_schema = StructType.fromDDL("prediction double, failure string")
        score_udf = predict_batch_udf(
            make_predict_fn, return_type=result_schema, batch_size=self.batch_lines
        )
        # Mark as nondeterministic, or a filter on the result makes Spark evaluate the UDF twice.
        return score_udf.asNondeterministic()

    def write(self, folder: str) -> None:
        files.create_binary_file(self.spark, f"{folder}/predictor", self.content)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        return cls(spark, files.read_bytes(spark, f"{folder}/predictor"))


class PickledPredictor(FilePredictor):
    """Any pickled object with a ``predict`` method."""

    @staticmethod
    def open(content: bytes) -> Callable:
        return pickle.loads(content).predict


class OnnxPredictor(FilePredictor):
    """An ONNX graph whose first output is the prediction. Requires ``onnxruntime`` on executors.

    An input named after one of the ten fields receives that field, cast to the input's type. Any
    other input receives the full N x 10 string array.
    """

    @staticmethod
    def open(content: bytes) -> Callable:
        import onnxruntime

        # Use a single thread, since Spark already runs one worker per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            content, options, ["CPUExecutionProvider"]
        )

        def build_tensor(input_spec, lines: np.ndarray) -> np.ndarray:
            if input_spec.name not in LINE_FIELDS:
                return lines.astype(object)
            column = lines[:, LINE_FIELDS.index(input_spec.name)].astype(
                _TENSOR_TYPES[input_spec.type]
            )
            return column if len(input_spec.shape) == 1 else column[:, None]

        inputs = session.get_inputs()
        return lambda lines: session.run(
            None, {spec.name: build_tensor(spec, lines) for spec in inputs}
        )[0]


@dataclass(frozen=True)
class PipelinePredictor(OutsideModel):
    """An MLlib pipeline that takes the ten fields as typed columns and outputs ``prediction``.

    It runs in the JVM, where a single exception would fail the job. Lines with a category unknown
    to one of its indexers or encoders are therefore flagged with an error before it can raise.
    """

    pipeline: PipelineModel

    def score(self, lines: DataFrame) -> DataFrame:
        line_struct = F.struct(*lines.drop("error").columns).alias("line")
        valid_df = lines.where(F.isnull("error")).select(
            line_struct, *LINE_FIELDS, "error"
        )
        prediction = F.when(F.isnull("error"), F.col("prediction").cast("double"))
        return (
            _safe_transform(self.pipeline, valid_df)
            .select("line.*", "error", prediction.alias("prediction"))
            .unionByName(lines.where(F.isnotnull("error")), allowMissingColumns=True)
        )

    def write(self, folder: str) -> None:
        self.pipeline.save(f"{folder}/pipeline")

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        return cls(PipelineModel.load(f"{folder}/pipeline"))


def predict_with_error_isolation(
    predict: Callable, lines: np.ndarray
) -> dict[str, np.ndarray]:
    """Return a ``prediction`` or ``failure`` for each comma-separated line; null lines get neither.

    A failing batch is bisected until the bad lines are isolated, so each of them costs
    O(log batch size) extra calls.
    """
    predictions = np.full(len(lines), np.nan)
    failures = np.full(len(lines), None, object)
    valid_indices = np.flatnonzero([isinstance(line, str) for line in lines])
    inputs = np.array([line.split(",") for line in lines[valid_indices]])
    pending_ranges = [(0, len(valid_indices))] if len(valid_indices) else []
    while pending_ranges:
        start, end = pending_ranges.pop()
        try:
            output = predict(inputs[start:end].copy())
            predictions[valid_indices[start:end]] = np.asarray(output, float).reshape(
                end - start
            )
        except MemoryError:
            # Not a data error, so fail the task and let Spark retry it.
            raise
        except Exception as exc:
            if end - start == 1:
                failures[valid_indices[start]] = str(exc) or type(exc).__name__
            else:
                mid = (start + end) // 2
                pending_ranges += [(mid, end), (start, mid)]
    return {"prediction": predictions, "failure": failures}


def _safe_transform(stage: Transformer, df: DataFrame) -> DataFrame:
    """Apply a stage. Rows with an unknown category get an ``error`` and fall back to category 0."""

    def flag_unknown_categories(
        df: DataFrame, index_col: str, num_categories: int, input_col: str
    ) -> DataFrame:
        is_known = F.col(index_col).between(0, num_categories - 1)
        error_message = F.when(
            ~is_known, F.concat_ws(" ", F.lit(f"unknown {input_col}"), input_col)
        )
        category = F.when(is_known, F.col(index_col)).otherwise(0)
        return df.withColumns(
            {"error": F.coalesce("error", error_message), index_col: category}
        )

    if isinstance(stage, PipelineModel):
        for nested_stage in stage.stages:
            df = _safe_transform(nested_stage, df)
        return df
    if isinstance(stage, StringIndexerModel) and stage.getHandleInvalid() != "keep":
        df = stage.transform(df, {stage.handleInvalid: "keep"})
        columns = zip(
            _get_stage_columns(stage, "inputCol"),
            _get_stage_columns(stage, "outputCol"),
            stage.labelsArray,
        )
        for input_col, index_col, labels in columns:
            df = flag_unknown_categories(df, index_col, len(labels), input_col)
        return df
    if isinstance(stage, OneHotEncoderModel) and stage.getHandleInvalid() != "keep":
        for input_col, num_categories in zip(
            _get_stage_columns(stage, "inputCol"), stage.categorySizes
        ):
            df = flag_unknown_categories(df, input_col, num_categories, input_col)
    return stage.transform(df)


def _get_stage_columns(stage: Transformer, param_name: str) -> list[str]:
    """Return a stage's column names from its single-column or multi-column MLlib param."""
    is_single_col = stage.isSet("inputCol")
    return (
        [stage.getOrDefault(param_name)]
        if is_single_col
        else stage.getOrDefault(f"{param_name}s")
    )
