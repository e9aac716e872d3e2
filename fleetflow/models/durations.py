"""A model of trip duration by route and departure time."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.clock import HOURS_PER_DAY, minutes_between
from fleetflow.functions.zones import route_key
from fleetflow.models.base import (
    Model,
    intercept_feature,
    is_weekend,
    build_feature_weights,
    with_time_features,
    with_weight_sum,
)
from fleetflow.operators.trips import ZONE_COLUMNS
from fleetflow.session import reliable_checkpoint

# Prior strength per feature: the trip count at which an observed effect is shrunk by half.
_PRIOR_TRIPS = {
    "base": 0,
    "origin": 10,
    "destination": 10,
    "pair": 0.3,
    "route": 3,
    "slot": 10,
}


def aggregate_durations(trips: DataFrame) -> DataFrame:
    """Compute sufficient statistics per route and time slot. Trip durations must be positive."""
    minutes = minutes_between("pickup_ts", "dropoff_ts")
    return (
        _with_slot(trips)
        .groupBy(*ZONE_COLUMNS, "slot")
        .agg(
            F.count("*").alias("trips"),
            F.sum(minutes).alias("minutes"),
            F.sum(F.log(minutes)).alias("log_minutes"),
        )
    )


@dataclass(frozen=True)
class DurationModel(Model):
    """Multiplicative model of trip minutes for rows of ``(pu_zone, do_zone, pickup_ts)``.

    An unseen route falls back on the effects of its zones and its reverse route.
    """

    weights: DataFrame

    @classmethod
    def fit(cls, agg_df: DataFrame) -> Self:
        """Fit on the checkpointed output of :func:`aggregate_durations`.

        Log durations limit the influence of outliers. Features are fitted from general to
        specific, each on the residuals of the previous ones.
        """
        agg_df = agg_df.withColumnRenamed("log_minutes", "unexplained")
        weight_dfs = []
        for feature, value in _features().items():
            effect = F.sum("unexplained") / (F.sum("trips") + _PRIOR_TRIPS[feature])
            weight_dfs.append(
                reliable_checkpoint(
                    build_feature_weights(agg_df, feature, value, effect)
                )
            )
            # Safe to broadcast: feature cardinality is bounded by the million possible routes.
            agg_df = (
                agg_df.join(
                    F.broadcast(weight_dfs[-1]), F.col("feature_value") == value
                )
                .withColumn(
                    "unexplained",
                    F.col("unexplained") - F.col("trips") * F.col("weight"),
                )
                .select(*agg_df.columns)
            )
        return cls(reduce(DataFrame.unionByName, weight_dfs))

    def predict(self, df: DataFrame) -> DataFrame:
        scored_df = with_weight_sum(
            _with_slot(df), self.weights, _features(), "log_minutes"
        )
        return scored_df.select(*df.columns, F.exp("log_minutes").alias("prediction"))


def _with_slot(df: DataFrame) -> DataFrame:
    """Add ``slot``: the departure hour, offset by 24 on weekends."""
    slot = F.col("hour") + is_weekend().cast("int") * HOURS_PER_DAY
    return with_time_features(df, "pickup_ts").withColumn("slot", slot)


def _features() -> dict[str, Column]:
    return {
        "base": intercept_feature("slot"),
        "origin": F.col("pu_zone"),
        "destination": F.col("do_zone"),
        "pair": route_key(F.least(*ZONE_COLUMNS), F.greatest(*ZONE_COLUMNS)),
        "route": route_key(),
        "slot": F.col("slot"),
    }
