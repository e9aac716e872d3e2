"""Base class and helpers for models that store parameters as DataFrames and predict with joins.

A *weight table* has the schema ``(feature, feature_value, weight)``. A row's score is the sum of
its matching weights.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.functions.clock import (
    HOURS_PER_WEEK,
    epoch_hour,
    iso_weekday,
    timestamp_ntz_literal,
)
from fleetflow.session import broadcast_if_small, reliable_checkpoint

# Lookback window of the baselines used for comparison. The models train on the full history.
RECENT_WEEKS = 4
RECENT_HOURS = RECENT_WEEKS * HOURS_PER_WEEK
# Fields of a scoring line, in order. They mirror the stored route demand schema; "demand" is only
# a placeholder for the prediction target.
LINE_FIELDS = (
    "period",
    "zone",
    "route_key",
    "period_ts",
    "year",
    "month",
    "day",
    "hour",
    "demand",
    "observed",
)
_SATURDAY = 6
_CALENDAR_SCHEMA = (
    "array<struct<period_ts timestamp_ntz, month int, weekday int, hour int>>"
)


@dataclass(frozen=True)
class Model(ABC):
    """A fitted model whose parameters are stored in its ``DataFrame`` fields."""

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""

    def score(self, lines: DataFrame) -> DataFrame:
        """Add ``prediction`` to parsed scoring lines; it is null for those with an ``error``."""
        scored_df = self.predict(lines.withColumn("weekday", iso_weekday("period_ts")))
        return scored_df.withColumn(
            "prediction", F.when(F.isnull("error"), F.col("prediction"))
        )

    def pinned(self) -> Self:
        """Return a copy with checkpointed parameter tables, for reuse across jobs."""
        return replace(
            self,
            **{
                name: reliable_checkpoint(getattr(self, name))
                for name in self._tables()
            },
        )

    def write(self, folder: str) -> None:
        for name in self._tables():
            getattr(self, name).write.parquet(f"{folder}/{name}")

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        return cls(
            **{name: spark.read.parquet(f"{folder}/{name}") for name in cls._tables()}
        )

    @classmethod
    def _tables(cls) -> list[str]:
        return [field.name for field in fields(cls) if field.type is DataFrame]


def with_time_features(df: DataFrame, ts_col: str = "period_ts") -> DataFrame:
    """Add ``month``, ``weekday`` and ``hour`` columns."""
    return df.withColumns(
        {
            "month": F.month(ts_col),
            "weekday": iso_weekday(ts_col),
            "hour": F.hour(ts_col),
        }
    )


def expand_hourly_grid(
    series_df: DataFrame, first_hour: datetime, hours: int
) -> DataFrame:
    """Expand each row to one row per consecutive hour, adding ``period_ts`` and time features."""
    timestamps = (first_hour + timedelta(hours=offset) for offset in range(hours))
    calendar = [
        {
            "period_ts": str(ts),
            "month": ts.month,
            "weekday": ts.isoweekday(),
            "hour": ts.hour,
        }
        for ts in timestamps
    ]
    # Pass the calendar as a single literal so it is evaluated once instead of once per series.
    return series_df.select(
        "*", F.inline(F.from_json(F.lit(json.dumps(calendar)), _CALENDAR_SCHEMA))
    )


def weeks_before(cutoff: datetime) -> Column:
    """Return the week index of ``period_ts``, counting back from ``cutoff``.

    It is 0 for the preceding 168 hours, 1 for the week before, and negative at or after ``cutoff``.
    """
    hours_before = (
        epoch_hour(timestamp_ntz_literal(cutoff)) - epoch_hour("period_ts") - 1
    )
    return F.floor(hours_before / HOURS_PER_WEEK)


def is_weekend() -> Column:
    return F.col("weekday") >= _SATURDAY


def with_weight_sum(
    df: DataFrame, weights: DataFrame, features: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Add ``output_col`` as the sum of the feature weights, treating missing weights as 0.

    The weights are pivoted by feature value into one lookup table shared by all features, so Spark
    reads and broadcasts the table only once.
    """
    weight_aggs = (
        F.max(F.when(F.col("feature") == name, F.col("weight"))) for name in features
    )
    lookup_df = (
        broadcast_if_small(weights).groupBy("feature_value").agg(F.array(*weight_aggs))
    )
    input_cols, total = df.columns, F.lit(0.0)
    for index, (feature, value) in enumerate(features.items()):
        join_key = f"{feature}_value"
        weights_col = f"{feature}_weights"
        df = df.join(
            lookup_df.toDF(join_key, weights_col), F.col(join_key) == value, "left"
        )
        total += F.zeroifnull(F.col(weights_col)[index])
    return df.select(*input_cols, total.alias(output_col))


def build_feature_weights(
    df: DataFrame, feature: str, value: Column, weight: Column
) -> DataFrame:
    """Build one feature's weight table rows by aggregating ``weight`` per ``value``."""
    weights = df.groupBy(value.cast("long").alias("feature_value")).agg(
        weight.alias("weight")
    )
    return weights.select(F.lit(feature).alias("feature"), "*")


def intercept_feature(required_col: str) -> Column:
    """Return the intercept's feature value: 0 where ``required_col`` is not null, else null."""
    return F.when(F.isnotnull(required_col), 0)
