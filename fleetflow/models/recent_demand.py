"""An autoregressive demand model with lags of one hour, one day and one week.

The seasonal model gives the *expected* demand for each route and hour. A lag's *residual* is the
log ratio of actual to expected pickups at that lag. An MLlib pipeline one-hot encodes the hour and
weekday, assembles them with the three residuals, and fits a Poisson regression on the ratio of
actual to expected demand. Multi-step forecasts are recursive: predictions replace the lags that
have not been observed yet.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    TimeWindow,
    add_hours,
    epoch_hour,
    timestamp_ntz_literal,
)
from fleetflow.functions.columns import (
    replicate_rows,
    explode_variants,
    positive_part,
    integer_divide,
)
from fleetflow.models.base import Model, with_time_features
from fleetflow.models.demand import (
    BY_ROUTE,
    VOLUME_HALF_LIFE_WEEKS,
    SeasonalModel,
    history_with_age,
    decay_weight,
)
from fleetflow.session import reliable_checkpoint, repartition_for_parallelism

LAG_HOURS = (1, HOURS_PER_DAY, HOURS_PER_WEEK)
LAG_COLUMNS = tuple(f"lag_{hours}" for hours in LAG_HOURS)
# Clip residuals to a factor of about 55 in either direction so recursive forecasts cannot diverge.
MAX_LAG_RESIDUAL = 4.0
# Cap on the sum of absolute lag coefficients, so residuals decay over the forecast horizon.
MAX_LAG_PERSISTENCE = 0.9
# Training examples are binned by their residuals, rounded to a multiple of this width.
RESIDUAL_BIN_WIDTH = 0.25

_RESIDUAL_COLUMNS = [f"surprise_{hours}" for hours in LAG_HOURS]
# Slots start on Monday, but the Unix epoch was a Thursday.
_EPOCH_SLOT_OFFSET = 3 * HOURS_PER_DAY


@dataclass(frozen=True)
class RecentDemandModel(Model):
    """Models demand as a route's expected pickups times a regression factor for the hour and lags.

    ``levels`` is ``(zone, route_key, level)``. ``rhythms`` holds each zone's 168 seasonal
    ``factors``, indexed by *slot*: the hour of the week from Monday 00:00. Both tables are bounded
    by the number of zones and are broadcast. Predictions are finite and non-negative, and 0 for an
    unseen route.
    """

    levels: DataFrame
    rhythms: DataFrame
    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        history: DataFrame,
        cutoff: datetime,
        half_life_weeks: float = 8,
        prior_trips: float = 40,
        lagged: DataFrame | None = None,
    ) -> Self:
        """Fit on all route-hours before ``cutoff``, including those without trips.

        The hyperparameters are those of :meth:`SeasonalModel.fit`. ``prior_trips`` also sets the
        regression's regularization strength, relative to the trip volume. Multiple fits on the same
        history can reuse its :func:`lagged_hours` through ``lagged``, regardless of their cutoffs.
        """
        aged_df, span_hours = history_with_age(history, cutoff)
        seasonal_model = SeasonalModel.fit_aged(
            aged_df, span_hours, BY_ROUTE, half_life_weeks, prior_trips
        )
        slot_struct = F.struct(
            "weekday", "hour", F.zeroifnull("factor").alias("factor")
        )
        factors = F.sort_array(F.collect_list(slot_struct))["factor"].alias("factors")
        levels = reliable_checkpoint(seasonal_model.levels)
        seasonality = reliable_checkpoint(
            seasonal_model.rhythm.groupBy("zone").agg(factors)
        )

        train_df = reliable_checkpoint(
            build_training_examples(aged_df, span_hours, levels, seasonality, lagged)
        )
        encoder = OneHotEncoder(
            inputCols=["slot_hour", "slot_day"],
            outputCols=["hours", "days"],
            dropLast=False,
        )
        assembler = VectorAssembler(
            inputCols=[*_RESIDUAL_COLUMNS, "hours", "days"], outputCol="features"
        )
        regression = GeneralizedLinearRegression(
            family="poisson",
            labelCol="ratio",
            weightCol="expected",
            predictionCol="factor",
            regParam=prior_trips / train_df.agg(F.sum("expected")).first()[0],
            tol=1e-3,
        )
        return cls(
            levels,
            seasonality,
            Pipeline(stages=[encoder, assembler, regression]).fit(train_df),
        )

    def lag_effects(self) -> dict[int, float]:
        """Return the damped coefficient of each lag's residual, keyed by lag in hours."""
        return dict(
            zip(LAG_HOURS, (self._damping() * self._lag_coefficients()).tolist())
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a one-step-ahead ``prediction``. A null or missing lag has a residual of 0."""
        slot = F.when(F.col("hour").between(0, HOURS_PER_DAY - 1), _slot())
        lags = {
            hours: F.col(f"row.{name}") if name in df.columns else F.lit(None)
            for hours, name in zip(LAG_HOURS, LAG_COLUMNS)
        }
        keyed_df = df.select(*BY_ROUTE, slot.alias("slot"), F.struct("*").alias("row"))
        damping = self._damping()
        residuals = _lag_residuals(F.col("slot"), lags)
        damped_residuals = {
            name: damping * residual for name, residual in residuals.items()
        }
        features_df = _with_seasonal_components(
            keyed_df, self.levels, self.rhythms
        ).select(
            "row",
            _expected_demand(F.col("slot")).alias("expected"),
            *_features(F.zeroifnull("slot"), damped_residuals),
        )
        prediction = (F.col("expected") * F.col("factor")).alias("prediction")
        return self.pipeline.transform(features_df).select("row.*", prediction)

    def forecast(
        self,
        series_df: DataFrame,
        history: DataFrame,
        first_hour: datetime,
        hours: int,
        delivery_lag_hours: int = 0,
    ) -> DataFrame:
        """Return hourly lags and predictions for each ``(zone, route_key)`` row of ``series_df``.

        Lags before ``first_hour`` come from ``history``, and are null within the last
        ``delivery_lag_hours``. Later lags use that hour's prediction; no later history is read.

        This is equivalent to calling :meth:`predict` recursively for each hour. Since routes are
        independent, each task forecasts the full horizon for a batch, avoiding one job per hour.
        """
        step = F.col("step")
        lags = (
            F.when(step >= lag, F.get("predicted", step - lag))
            .when(
                step - lag < -delivery_lag_hours,
                F.zeroifnull(F.col("observed")[step - lag]),
            )
            .alias(name)
            for lag, name in zip(LAG_HOURS, LAG_COLUMNS)
        )
        return with_time_features(
            self.forecast_lists(
                series_df, history, first_hour, hours, delivery_lag_hours
            )
            # Plain posexplode would add an emptiness check that computes the array twice.
            .select(
                "*", F.posexplode_outer("predicted").alias("step", "prediction")
            ).select(
                *series_df.columns,
                add_hours(timestamp_ntz_literal(first_hour), step).alias("period_ts"),
                *lags,
                "prediction",
            )
        )

    def forecast_lists(
        self,
        series_df: DataFrame,
        history: DataFrame,
        first_hour: datetime,
        hours: int,
        delivery_lag_hours: int = 0,
    ) -> DataFrame:
        """Like :meth:`forecast`, but returns one row per route with an hourly ``predicted`` array."""
        if hours < 1:
            raise ValueError(f"A forecast needs at least one hour, not {hours}")
        lookback_window = TimeWindow.of_hours(
            first_hour - timedelta(weeks=1), HOURS_PER_WEEK
        )
        last_week_df = history.filter(lookback_window.contains("period_ts"))
        observed_df = pickups_by_step(last_week_df, first_hour, "observed")
        routes_df = repartition_for_parallelism(
            series_df.join(observed_df, list(BY_ROUTE), "left")
        )
        predicted = self._fed_back(first_hour, hours, delivery_lag_hours)
        return _with_seasonal_components(
            routes_df, self.levels, self.rhythms
        ).withColumn("predicted", predicted)

    def write(self, folder: str) -> None:
        super().write(folder)
        self.pipeline.save(f"{folder}/pipeline")

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        tables = (spark.read.parquet(f"{folder}/{name}") for name in cls._tables())
        return cls(*tables, PipelineModel.load(f"{folder}/pipeline"))

    def _fed_back(
        self, first_hour: datetime, hours: int, delivery_lag_hours: int
    ) -> Column:
        """Build a route's recursive forecast array from ``level``, ``factors`` and ``observed``."""
        baseline_df = self.pipeline.transform(
            _zero_residual_features(self.levels.sparkSession)
        )
        baseline_factors = np.array(
            [factor for (factor,) in baseline_df.select("factor").collect()]
        )
        coefficients = np.array(list(self.lag_effects().values()))
        steps = np.arange(-HOURS_PER_WEEK, hours)
        slots = (
            first_hour.weekday() * HOURS_PER_DAY + first_hour.hour + steps
        ) % HOURS_PER_WEEK

        @F.arrow_udf("array<double>")
        def predict_hours(
            level: pa.Array, factors: pa.Array, observed: pa.Array
        ) -> pa.Array:
            expected = (
                factors.flatten().to_numpy().reshape(-1, HOURS_PER_WEEK).T
                * level.to_numpy()
            )
            demand, residuals = np.zeros((2, len(steps), len(level)))
            observed_steps, pickups = (
                field.to_numpy() for field in observed.flatten().flatten()
            )
            demand[
                observed_steps - steps[0], observed.value_parent_indices().to_numpy()
            ] = pickups
            for t, (step, slot) in enumerate(zip(steps, slots)):
                if step >= 0:
                    lag_term = coefficients @ residuals[t - np.array(LAG_HOURS)]
                    demand[t] = (
                        expected[slot] * baseline_factors[slot] * np.exp(lag_term)
                    )
                if not -delivery_lag_hours <= step < 0:
                    log_ratio = np.log((demand[t] + 1) / (expected[slot] + 1))
                    residuals[t] = log_ratio.clip(-MAX_LAG_RESIDUAL, MAX_LAG_RESIDUAL)
            offsets = np.arange(len(level) + 1, dtype=np.int32) * hours
            return pa.ListArray.from_arrays(offsets, demand[-hours:].T.ravel())

        return predict_hours(
            F.zeroifnull("level"),
            F.coalesce("factors", F.array_repeat(F.lit(0.0), HOURS_PER_WEEK)),
            F.map_entries("observed"),
        )

    def _lag_coefficients(self) -> np.ndarray:
        return self.pipeline.stages[-1].coefficients.toArray()[: len(LAG_HOURS)]

    def _damping(self) -> float:
        """Return the residual multiplier that caps lag persistence at ``MAX_LAG_PERSISTENCE``."""
        persistence = float(np.abs(self._lag_coefficients()).sum())
        return MAX_LAG_PERSISTENCE / max(persistence, MAX_LAG_PERSISTENCE)


def pickups_by_step(history: DataFrame, first_hour: datetime, name: str) -> DataFrame:
    """Return one row per route, with a map column ``name`` of pickups by hours since ``first_hour``."""
    step = (
        epoch_hour("period_ts") - epoch_hour(timestamp_ntz_literal(first_hour))
    ).cast("int")
    return (
        history.groupBy(*BY_ROUTE, step.alias("step"))
        .agg(F.sum("demand").alias("demand"))
        .groupBy(*BY_ROUTE)
        .agg(F.map_from_entries(F.collect_list(F.struct("step", "demand"))).alias(name))
    )


def lagged_hours(history: DataFrame) -> DataFrame:
    """Return ``trips`` and its three lags for each route and ``hour_no`` where any is nonzero."""
    demand_cols = ("trips", *LAG_COLUMNS)
    shifted_variants = (
        {
            "hour_no": F.col("hour_no") + lag,
            **{name: F.col("demand") * int(name == target_col) for name in demand_cols},
        }
        for lag, target_col in zip((0, *LAG_HOURS), demand_cols)
    )
    return (
        history.withColumn("hour_no", epoch_hour("period_ts"))
        .select(*BY_ROUTE, explode_variants(*shifted_variants))
        .groupBy(*BY_ROUTE, "hour_no")
        .agg(*(F.sum(name).alias(name) for name in demand_cols))
    )


def build_training_examples(
    aged_df: DataFrame,
    span_hours: int,
    levels: DataFrame,
    seasonality: DataFrame,
    lagged: DataFrame | None = None,
) -> DataFrame:
    """Bin all route-hours of a :func:`history_with_age` result by slot and rounded residuals.

    With its rows approximated by their mean residuals, a bin's ``expected`` trips and its ``ratio``
    of actual to expected trips are sufficient statistics for a Poisson regression. The training set
    size is therefore bounded regardless of history length.

    Most route-hours are *inactive* (the ``quiet`` column): they have no trips in that hour or at
    any lag, and are never materialized. The weights for a route and slot sum to 1 across weeks, so
    the inactive hours' weight is 1 minus that of the active hours.

    ``lagged`` may be the :func:`lagged_hours` of a history that extends past ``aged_df``. Lags only
    look backward, so no future data leaks into the training set.
    """
    hour = F.col("hour_no")
    (last_hour,) = aged_df.select(epoch_hour("period_ts") + F.col("age")).first() or (
        None,
    )
    active_df = (
        (lagged_hours(aged_df) if lagged is None else lagged)
        .filter(hour.between(F.lit(last_hour) - span_hours + 1, F.lit(last_hour)))
        .withColumn("age", F.lit(last_hour) - hour)
        .withColumn(
            "slot", F.pmod(hour + _EPOCH_SLOT_OFFSET, F.lit(HOURS_PER_WEEK)).cast("int")
        )
        .withColumn(
            "weight", decay_weight(F.col("age"), span_hours, VOLUME_HALF_LIFE_WEEKS)
        )
    )

    slot, zero = F.col("slot"), F.lit(0.0)
    weighted_expected = F.col("weight") * _expected_demand(slot)
    active_cols = _lag_residuals(slot, dict(zip(LAG_HOURS, map(F.col, LAG_COLUMNS))))
    active_cols |= {
        "trips": F.col("weight") * F.col("trips"),
        "active": weighted_expected,
        "quiet": zero,
    }
    inactive_cols = _lag_residuals(slot, dict.fromkeys(LAG_HOURS, zero)) | {
        "trips": zero,
        "active": zero,
    }
    active_variants_df = _with_seasonal_components(
        active_df, levels, seasonality
    ).select(
        "slot",
        explode_variants(active_cols, inactive_cols | {"quiet": -weighted_expected}),
    )
    # Most routes have such low volume that an empty hour's residual rounds to 0. Merge them per zone.
    is_low_volume = (
        F.log1p(F.col("level") * F.array_max("factors")) < RESIDUAL_BIN_WIDTH / 2
    )
    route_groups_df = (
        levels.join(F.broadcast(seasonality), "zone")
        .groupBy("zone", F.when(~is_low_volume, F.col("route_key")))
        .agg(
            F.sum("level").alias("joint_level"),
            _weighted_mean("level", "level").alias("level"),
        )
    )
    all_inactive_df = (
        repartition_for_parallelism(route_groups_df)
        .join(F.broadcast(seasonality), "zone")
        .withColumn("slot", replicate_rows(HOURS_PER_WEEK))
        .withColumns(
            inactive_cols | {"quiet": F.col("joint_level") * F.col("factors")[slot]}
        )
        .select(active_variants_df.columns)
    )

    bin_keys = (
        F.floor(F.col(name) / RESIDUAL_BIN_WIDTH + 0.5) for name in _RESIDUAL_COLUMNS
    )
    expected = F.sum("active") + positive_part(F.sum("quiet"))
    # The weighted mean is unstable when weights nearly cancel, so clamp it to the bin's min and max.
    mean_residuals = (
        F.least(
            F.greatest(_weighted_mean(name, "either"), F.min(name)), F.max(name)
        ).alias(name)
        for name in _RESIDUAL_COLUMNS
    )
    ratio = F.try_divide(F.sum("trips"), expected)
    binned_df = (
        active_variants_df.union(all_inactive_df)
        .withColumn("either", F.col("active") + F.col("quiet"))
        .groupBy("slot", *bin_keys)
        .agg(*mean_residuals, expected.alias("expected"), ratio.alias("ratio"))
        .filter(F.col("expected") > 0)
        .select(
            *_features(slot, {name: F.col(name) for name in _RESIDUAL_COLUMNS}),
            "expected",
            "ratio",
        )
    )
    # Add pseudo-observations worth one trip so the encoder sees every slot, even for an empty history.
    prior_cols = {"expected": F.lit(1 / HOURS_PER_WEEK), "ratio": F.lit(1.0)}
    return binned_df.unionByName(
        _zero_residual_features(aged_df.sparkSession).withColumns(prior_cols)
    )


def _weighted_mean(value: str, weight: str) -> Column:
    return F.try_divide(F.sum(F.col(value) * F.col(weight)), F.sum(weight))


def _with_seasonal_components(
    df: DataFrame, levels: DataFrame, seasonality: DataFrame
) -> DataFrame:
    with_level_df = df.join(F.broadcast(levels), list(BY_ROUTE), "left")
    return with_level_df.join(F.broadcast(seasonality), "zone", "left")


def _slot() -> Column:
    return ((F.col("weekday") - 1) * HOURS_PER_DAY + F.col("hour")).cast("int")


def _expected_demand(slot: Column) -> Column:
    return F.zeroifnull(
        F.col("level") * F.get("factors", F.pmod(slot, F.lit(HOURS_PER_WEEK)))
    )


def _lag_residuals(slot: Column, lags: Mapping[int, Column]) -> dict[str, Column]:
    """Return the clipped log ratio of actual to expected demand for each lag.

    Add-one smoothing keeps a single trip on a low-volume route from looking like a spike.
    """
    log_ratios = (
        F.zeroifnull(F.ln((lags[lag] + 1) / (_expected_demand(slot - lag) + 1)))
        for lag in lags
    )
    limit = F.lit(MAX_LAG_RESIDUAL)
    return {
        name: F.greatest(F.least(value, limit), -limit)
        for name, value in zip(_RESIDUAL_COLUMNS, log_ratios)
    }


def _features(slot: Column, residuals: Mapping[str, Column]) -> list[Column]:
    return [
        (slot % HOURS_PER_DAY).alias("slot_hour"),
        integer_divide(slot, HOURS_PER_DAY).alias("slot_day"),
        *(residual.alias(name) for name, residual in residuals.items()),
    ]


def _zero_residual_features(spark: SparkSession) -> DataFrame:
    """Return feature rows for all 168 slots, in order, with every residual set to 0."""
    slots_df = spark.range(HOURS_PER_WEEK, numPartitions=1)
    return slots_df.select(
        *_features(F.col("id"), dict.fromkeys(_RESIDUAL_COLUMNS, F.lit(0.0)))
    )
