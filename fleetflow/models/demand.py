"""Models of hourly pickup demand.

They train on a *history* of ``(<series>, period_ts, demand)``, where a series is a zone or a
route, and predict rows with the same series columns plus ``month``, ``weekday`` and ``hour``.

The history is sparse: hours without trips have no rows. They still count as zero demand, because
all rates divide by elapsed hours rather than by row count. Fitting therefore takes only a few
aggregations and never materializes the dense route-by-hour grid. The fitted tables have at most one
row per route or per zone and hour of the week, about a million in total, so they can be broadcast.

The full history is used, with weights that decay weekly going back from the last delivered hour.
Hours between that one and the cutoff are treated as missing rather than zero, so a stale history
still produces a forecast. Delivered days are detected by trip volume, so a day with only a few
outlier trips does not count as delivered.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from statistics import median
from typing import Self

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fleetflow.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    epoch_hour,
    timestamp_ntz_literal,
)
from fleetflow.functions.columns import explode_variants
from fleetflow.models.base import (
    Model,
    expand_hourly_grid,
    intercept_feature,
    is_weekend,
    with_time_features,
    with_weight_sum,
)
from fleetflow.session import reliable_checkpoint

BY_ZONE = ("zone",)
BY_ROUTE = ("zone", "route_key")
VOLUME_HALF_LIFE_WEEKS = 1
# A day below this fraction of the reference volume is an outlier. The reference is the median of
# up to REFERENCE_WINDOW_DAYS adjacent delivered days, and requires at least MIN_ACTIVE_DAYS.
OUTLIER_VOLUME_RATIO = 0.05
REFERENCE_WINDOW_DAYS = 28
MIN_ACTIVE_DAYS = 3

_EPOCH = datetime(1970, 1, 1)
_SLOT_KEY = ["zone", "weekday", "hour"]


@dataclass(frozen=True)
class AdditiveModel(Model):
    """Models demand as an intercept plus zone, route, month, hour and weekday weights."""

    weights: DataFrame

    @classmethod
    def fit(
        cls, history: DataFrame, cutoff: datetime, half_life_weeks: float = 2
    ) -> Self:
        """Fit by least squares over all route-hours, halving weights every ``half_life_weeks``.

        On a complete grid, the solution is each route's mean plus the mean deviations of the hour
        and the weekday. Their common offset is absorbed into the intercept.
        """
        aged_df, span_hours = history_with_age(history, cutoff)
        # Feature name -> (value expression, hours per week covered by each value).
        features = {
            "base": (F.lit(0), HOURS_PER_WEEK),
            "route": (F.col("route_key"), HOURS_PER_WEEK),
            "hour": (F.col("hour"), 7),
            "weekday": (F.col("weekday"), 24),
        }
        variants = (
            {
                "feature": F.lit(name),
                "feature_value": value.cast("long"),
                "hours": F.lit(hours),
            }
            for name, (value, hours) in features.items()
        )
        weighted_trips = decay_weighted_demand(
            F.col("age"), span_hours, half_life_weeks
        )
        means_df = reliable_checkpoint(
            aged_df.select(weighted_trips.alias("trips"), explode_variants(*variants))
            .groupBy("feature", "feature_value")
            .agg(F.sum(F.col("trips") / F.col("hours")).alias("mean"))
        )
        is_route = F.col("feature") == "route"
        num_routes = max(means_df.filter(is_route).count(), 1)
        weight = (
            F.when(is_route, F.col("mean"))
            .when(F.col("feature") == "base", -2 * F.col("mean") / num_routes)
            .otherwise(F.col("mean") / num_routes)
        )
        return cls(
            F.broadcast(
                means_df.select("feature", "feature_value", weight.alias("weight"))
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        features = {
            "base": intercept_feature("zone"),
            "zone": F.col("zone"),
            "route": F.col("route_key"),
            "month": F.col("month"),
            "hour": F.col("hour"),
            "weekday": F.col("weekday"),
        }
        return with_weight_sum(df, self.weights, features, "prediction")


@dataclass(frozen=True)
class SeasonalModel(Model):
    """Models demand as a series' mean hourly pickups times its zone's hour-of-week factor.

    ``levels`` is ``(<series>, level)`` and ``rhythm`` holds the seasonal factors as
    ``(zone, weekday, hour, factor)``. Predictions are non-negative, and 0 for an unseen series.
    """

    levels: DataFrame
    rhythm: DataFrame

    @classmethod
    def fit(
        cls,
        history: DataFrame,
        cutoff: datetime,
        series_keys: Sequence[str] = BY_ROUTE,
        half_life_weeks: float = 4,
        prior_trips: float = 20,
        volume_half_life_weeks: float = VOLUME_HALF_LIFE_WEEKS,
    ) -> Self:
        """Fit on all hours before ``cutoff``.

        Weights for citywide volume halve every ``volume_half_life_weeks``. Its distribution across
        series and hours is more stable, and those weights halve every ``half_life_weeks``. Each
        group's seasonality is shrunk toward its parent's, with a prior strength of ``prior_trips``.
        """
        fit_args = series_keys, half_life_weeks, prior_trips, volume_half_life_weeks
        return cls.fit_aged(*history_with_age(history, cutoff), *fit_args)

    @classmethod
    def fit_aged(
        cls,
        aged_df: DataFrame,
        span_hours: int,
        series_keys: Sequence[str],
        half_life_weeks: float,
        prior_trips: float,
        volume_half_life_weeks: float = VOLUME_HALF_LIFE_WEEKS,
    ) -> Self:
        """Like :meth:`fit`, but takes the output of :func:`history_with_age`."""
        agg_df = reliable_checkpoint(
            aged_df.groupBy(*series_keys, "weekday", "hour").agg(
                F.sum(
                    decay_weighted_demand(F.col("age"), span_hours, half_life_weeks)
                ).alias("weighted"),
                F.sum(
                    decay_weighted_demand(
                        F.col("age"), span_hours, volume_half_life_weeks
                    )
                ).alias("volume"),
            )
        )
        total_weighted, total_volume = agg_df.agg(
            F.sum("weighted"), F.sum("volume")
        ).first()
        hourly_scale = (
            total_volume / total_weighted / HOURS_PER_WEEK if total_weighted else 0.0
        )
        levels = agg_df.groupBy(*series_keys).agg(
            (F.sum("weighted") * hourly_scale).alias("level")
        )

        observed_df = agg_df.groupBy(*_SLOT_KEY).agg(
            F.sum("weighted").alias("observed")
        )
        zone_means_df = agg_df.groupBy("zone").agg(
            (F.sum("weighted") / HOURS_PER_WEEK).alias("expected")
        )
        slots_df = (
            expand_hourly_grid(zone_means_df, _EPOCH, HOURS_PER_WEEK)
            .join(observed_df, _SLOT_KEY, "left")
            .fillna(0, ["observed"])
            .repartition("hour")
        )
        weekly_prior = F.lit(prior_trips / effective_weeks(span_hours, half_life_weeks))
        return cls(
            levels,
            with_weekly_seasonality(slots_df, weekly_prior).select(
                *_SLOT_KEY, "factor"
            ),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        series_keys = [name for name in self.levels.columns if name != "level"]
        prediction = F.zeroifnull(F.col("level") * F.col("factor"))
        return (
            df.join(F.broadcast(self.levels), series_keys, "left")
            .join(F.broadcast(self.rhythm), _SLOT_KEY, "left")
            .select(*df.columns, prediction.alias("prediction"))
        )


def decay_weighted_demand(
    age: Column, span_hours: int, half_life_weeks: float
) -> Column:
    """Return the contribution of a row ``age`` hours old to its hour-of-week weighted mean."""
    return F.col("demand") * decay_weight(age, span_hours, half_life_weeks)


def decay_weight(age: Column, span_hours: int, half_life_weeks: float) -> Column:
    """Return an hour's normalized exponential decay weight.

    Weights within ``span_hours`` sum to 1 for each hour of the week, so a partial week in the
    history does not overweight any of them.
    """
    decay = 0.5 ** (1 / half_life_weeks)
    week = F.floor(age / HOURS_PER_WEEK)
    offset = age % HOURS_PER_WEEK
    weeks_covered = F.ceil((span_hours - offset) / HOURS_PER_WEEK)
    return F.pow(decay, week) * (1 - decay) / (1 - F.pow(decay, weeks_covered))


def effective_weeks(span_hours: int, half_life_weeks: float) -> float:
    """Return the effective number of weeks in a decay-weighted mean over ``span_hours``."""
    decay = 0.5 ** (1 / half_life_weeks)
    return (1 - decay ** (span_hours / HOURS_PER_WEEK)) / (1 - decay)


def with_weekly_seasonality(
    slots_df: DataFrame, weekly_prior: Column, *group_keys: str
) -> DataFrame:
    """Add a seasonal ``factor`` that averages 1 over each zone's 168 slots.

    Each slot has ``observed`` trips and the trips ``expected`` without seasonality. Factors are
    refined by hour, weekend flag and weekday, first citywide and then per zone, so each zone is
    shrunk toward the citywide profile. Each combination of ``group_keys`` is fitted separately.
    """
    fitted_df = slots_df.withColumns(
        {"weekend": is_weekend(), "fitted": F.col("expected")}
    )
    for area_keys in (group_keys, (*group_keys, "zone")):
        # The window partitions are nested, so one sort serves all three.
        fitted_df = fitted_df.sortWithinPartitions(
            *area_keys, "hour", "weekend", "weekday"
        )
        for time_keys in (
            ["hour"],
            ["hour", "weekend"],
            ["hour", "weekend", "weekday"],
        ):
            window = Window.partitionBy(*area_keys, *time_keys)
            observed_sum = F.sum("observed").over(window)
            fitted_sum = F.sum("fitted").over(window)
            correction = (observed_sum + weekly_prior) / (fitted_sum + weekly_prior)
            fitted_df = fitted_df.withColumn("fitted", F.col("fitted") * correction)
    zone_mean = F.avg("fitted").over(Window.partitionBy(*group_keys, "zone"))
    return fitted_df.select(
        *slots_df.columns, F.try_divide("fitted", zone_mean).alias("factor")
    )


def history_with_age(history: DataFrame, cutoff: datetime) -> tuple[DataFrame, int]:
    """Return delivered rows before ``cutoff`` with their ``age`` in hours, and the hours spanned."""
    past_df = with_time_features(
        history.filter(F.col("period_ts") < timestamp_ntz_literal(cutoff))
    )
    last_hour, span_hours = delivered_hour_span(collect_daily_volumes(past_df, cutoff))
    return (
        past_df.withColumn("age", last_hour - epoch_hour("period_ts")).filter(
            F.col("age") >= 0
        ),
        span_hours,
    )


def delivery_lag_hours(history: DataFrame, cutoff: datetime) -> int:
    """Return the number of hours between the last delivered hour and ``cutoff``."""
    last_hour, _ = delivered_hour_span(collect_daily_volumes(history, cutoff))
    return (cutoff - _EPOCH) // timedelta(hours=1) - last_hour - 1


def collect_daily_volumes(history: DataFrame, cutoff: datetime) -> list[Row]:
    """Collect one row per ``day`` with trips, oldest first; -1 is the day before ``cutoff``.

    Each row has the day's total ``trips`` and its ``first`` and ``last`` epoch hour with trips.
    """
    hour = epoch_hour("period_ts")
    day = F.floor((hour - epoch_hour(timestamp_ntz_literal(cutoff))) / HOURS_PER_DAY)
    volumes_df = (
        history.filter(F.col("period_ts") < timestamp_ntz_literal(cutoff))
        .groupBy(day.alias("day"))
        .agg(
            F.sum("demand").alias("trips"),
            F.min(hour).alias("first"),
            F.max(hour).alias("last"),
        )
    )
    return sorted(volumes_df.collect())


def delivered_hour_span(daily_volumes: Sequence[Row]) -> tuple[int, int]:
    """Return the last delivered epoch hour and the delivered span in hours (at least one week)."""
    newest_first = _drop_outlier_days(_drop_outlier_days(daily_volumes)[::-1])
    if not newest_first:
        return 0, HOURS_PER_WEEK
    last_hour = newest_first[0].last
    return last_hour, max(last_hour - newest_first[-1].first + 1, HOURS_PER_WEEK)


def _drop_outlier_days(daily_volumes: Sequence[Row]) -> list[Row]:
    valid_days = []
    for day in daily_volumes:
        window_trips = [
            valid_day.trips for valid_day in valid_days[-REFERENCE_WINDOW_DAYS:]
        ]
        if len(
            window_trips
        ) < MIN_ACTIVE_DAYS or day.trips >= OUTLIER_VOLUME_RATIO * median(window_trips):
            valid_days.append(day)
    return valid_days
