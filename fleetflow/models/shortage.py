"""Shortage model: the probability that a zone has more pickups than drop-offs in an hour."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.functions.clock import HOURS_PER_WEEK
from fleetflow.models.base import (
    Model,
    expand_hourly_grid,
    is_weekend,
    weeks_before,
    with_time_features,
)
from fleetflow.session import reliable_checkpoint, repartition_for_parallelism

_SLOT_KEY = ["zone", "weekday", "hour"]
_RATE_COLUMNS = ("city_rate", "zone_rate", "daily_rate", "weekly_rate")
_PRIOR_HOURS = 4


def is_short() -> Column:
    """Return whether departures exceed arrivals in zone totals, treating nulls as 0."""
    return F.zeroifnull("demand") > F.zeroifnull("supply")


@dataclass(frozen=True)
class ShortageModel(Model):
    """Logistic regression on historical shortage rates by zone and hour.

    ``rates`` holds those rates for each ``(zone, weekday, hour)``.
    """

    rates: DataFrame
    classifier: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        totals: DataFrame,
        zones: DataFrame,
        cutoff: datetime,
        half_life_weeks: float = 2,
        training_weeks: int = 4,
    ) -> Self:
        """Fit the model on the hourly ``totals`` of ``zones`` before ``cutoff``.

        Shortage rates cover all weeks, with weights that halve every ``half_life_weeks``. The
        regression has only five coefficients, and its training set is limited to the hours in the
        last ``training_weeks`` weeks of history. Each example's rates exclude its own week
        (leave-one-week-out), so the regression learns how well they generalize to an unseen week.
        """
        week = weeks_before(cutoff)
        history = totals.filter(week >= 0)
        newest_week, oldest_week = history.agg(
            F.zeroifnull(F.min(week)), F.zeroifnull(F.max(week))
        ).first()
        end = cutoff - timedelta(weeks=newest_week)
        decay = 0.5 ** (1 / half_life_weeks)
        weight = F.pow(decay, weeks_before(end))
        total_weight = (1 - decay ** (oldest_week - newest_week + 1)) / (1 - decay)
        training_weeks = min(training_weeks, oldest_week - newest_week + 1)

        # Small enough to broadcast: one row per hour of the week for at most 1,000 zones.
        slot_stats = (
            with_time_features(history.filter(is_short()))
            .withColumn("week", weeks_before(end))
            .groupBy(*_SLOT_KEY)
            .agg(
                F.sum(weight).alias("short_weight"),
                F.collect_list(
                    F.when(F.col("week") < training_weeks, F.col("week"))
                ).alias("short"),
            )
        )
        start = end - timedelta(weeks=training_weeks)
        had_shortage = F.array_contains("short", F.col("week")).eqNullSafe(True)
        zone_hours = (
            expand_hourly_grid(
                repartition_for_parallelism(zones, "zone"),
                start,
                (training_weeks + 1) * HOURS_PER_WEEK,
            )
            .join(F.broadcast(slot_stats), _SLOT_KEY, "left")
            .withColumns({"week": weeks_before(end), "weight": weight})
            .withColumn(
                "label", F.when(F.col("week") >= 0, had_shortage.cast("double"))
            )
        )
        features = reliable_checkpoint(
            _with_rates(zone_hours, total_weight).select(
                *_SLOT_KEY, *_RATE_COLUMNS, "label"
            )
        )
        # One neutral example per class keeps the coefficients finite when only one class occurs.
        neutral_examples = totals.sparkSession.range(2, numPartitions=1).select(
            *(F.lit(0.5).alias(name) for name in _RATE_COLUMNS),
            F.col("id").cast("double").alias("label"),
        )
        training_set = (
            features.filter(F.isnotnull("label"))
            .select(neutral_examples.columns)
            .union(neutral_examples)
        )
        classifier = LogisticRegression(regParam=1e-4, tol=1e-4).fit(
            _with_features(training_set)
        )
        return cls(features.filter(F.isnull("label")).drop("label"), classifier)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the shortage probability as ``prediction``, or null for zones unseen in training."""
        probabilities = self.classifier.transform(_with_features(self.rates)).select(
            *_SLOT_KEY, vector_to_array(F.col("probability"))[1].alias("prediction")
        )
        return df.join(probabilities, _SLOT_KEY, "left").select(
            *df.columns, "prediction"
        )

    def write(self, folder: str) -> None:
        super().write(folder)
        self.classifier.save(f"{folder}/classifier")

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        classifier = LogisticRegressionModel.load(f"{folder}/classifier")
        return cls(spark.read.parquet(f"{folder}/rates"), classifier)


def _with_rates(zone_hours: DataFrame, total_weight: float) -> DataFrame:
    excluded_weight = F.when(F.isnotnull("label"), F.col("weight"))
    leave_one_out_cols = {
        "short_hours": F.zeroifnull("short_weight")
        - F.zeroifnull(excluded_weight * F.col("label")),
        "all_hours": total_weight - F.zeroifnull(excluded_weight),
    }

    def smoothed_rate(prior: Column, *group_cols: str) -> Column:
        window = Window.partitionBy("week", *group_cols)
        shortage_hours = F.sum("short_hours").over(window) + _PRIOR_HOURS * prior
        return shortage_hours / (F.sum("all_hours").over(window) + _PRIOR_HOURS)

    return (
        zone_hours.withColumns({"weekend": is_weekend(), **leave_one_out_cols})
        .withColumn("zone_rate", smoothed_rate(F.lit(0.25), "zone"))
        .withColumn(
            "daily_rate", smoothed_rate(F.col("zone_rate"), "zone", "weekend", "hour")
        )
        .withColumn("weekly_rate", smoothed_rate(F.col("daily_rate"), *_SLOT_KEY))
        .withColumn("city_rate", smoothed_rate(F.lit(0.25), "weekday", "hour"))
    )


def _with_features(rates: DataFrame) -> DataFrame:
    log_odds = (F.log(F.col(name) / (1 - F.col(name))) for name in _RATE_COLUMNS)
    return rates.withColumn("features", array_to_vector(F.array(*log_odds)))
