"""Training jobs: fit on data before a cutoff, save, reload, and evaluate on the holdout after it.

This module also clusters zones by their daily pickup profile, which needs no holdout.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.defaults import HISTORY_WINDOW
from fleetflow.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    TimeWindow,
    epoch_hour,
    minutes_between,
    to_period,
    timestamp_ntz_literal,
)
from fleetflow.functions.columns import integer_divide
from fleetflow.models.base import (
    RECENT_HOURS,
    RECENT_WEEKS,
    Model,
    expand_hourly_grid,
    weeks_before,
)
from fleetflow.models.demand import BY_ROUTE, BY_ZONE, SeasonalModel
from fleetflow.models.durations import DurationModel, aggregate_durations
from fleetflow.models.recent_demand import (
    LAG_COLUMNS,
    RecentDemandModel,
    pickups_by_step,
)
from fleetflow.models.registry import ROUTE_DEMAND_MODEL, ModelStore
from fleetflow.models.shortage import ShortageModel, is_short
from fleetflow.operators.balance import zone_totals
from fleetflow.operators.flows import route_demand, trip_flows, zone_demand
from fleetflow.operators.trips import (
    ZONE_COLUMNS,
    clean_trips,
    has_plausible_duration,
    with_zone_ids,
)
from fleetflow.session import reliable_checkpoint, repartition_for_parallelism
from fleetflow.sources.schemas import RAW_TRIPS
from fleetflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LAST_DAY_START = HISTORY_WINDOW.end - timedelta(days=1)
LAST_WEEK_START = HISTORY_WINDOW.end - timedelta(weeks=1)
_KMEANS_SEEDS = range(20)


class Evaluation(NamedTuple):
    """Holdout rows with ``actual`` and ``prediction``, plus the mean model and baseline losses.

    The losses are ``None`` if the holdout is empty.
    """

    predictions: DataFrame
    loss: float | None
    baseline_loss: float | None


def build_demand_holdout(
    history: DataFrame, series_cols: Sequence[str], cutoff: datetime, hours: int
) -> DataFrame:
    """Build an hourly holdout with ``actual`` pickups for every series seen before ``cutoff``.

    ``baseline`` is the series mean over the last four weeks, including hours with no demand.
    """
    join_keys = [*series_cols, "period_ts"]
    actuals = history.filter(
        TimeWindow.of_hours(cutoff, hours).contains("period_ts")
    ).select(*join_keys, F.col("demand").alias("actual"))
    grid = expand_hourly_grid(
        repartition_for_parallelism(_series_baselines(history, series_cols, cutoff)),
        cutoff,
        hours,
    )
    return grid.join(actuals, join_keys, "left").fillna(0, ["actual"])


def train_demand(
    store: ModelStore,
    history: DataFrame,
    series_cols: Sequence[str],
    cutoff: datetime,
    hours: int,
) -> Evaluation:
    """Train a :class:`SeasonalModel` and compare its MSE with the recent-mean baseline."""
    history = reliable_checkpoint(history.select(*series_cols, "period_ts", "demand"))
    model = _save_and_reload(
        store, SeasonalModel.fit(history, cutoff, series_cols), cutoff
    )
    predictions = model.predict(
        build_demand_holdout(history, series_cols, cutoff, hours)
    )
    output_cols = [to_period("period_ts").alias("period"), *series_cols]
    return _evaluate(store, predictions, output_cols, power=2)


def build_recursive_holdout(
    model: RecentDemandModel, history: DataFrame, cutoff: datetime, hours: int
) -> DataFrame:
    """Return the :func:`build_demand_holdout` rows with recursive forecast lags and predictions.

    Actual pickups are joined to each route before expansion, so the hourly grid is never shuffled.
    """
    routes = _routes_with_actuals(history, cutoff, hours)
    step = (epoch_hour("period_ts") - epoch_hour(timestamp_ntz_literal(cutoff))).cast(
        "int"
    )
    return (
        model.forecast(routes, history, cutoff, hours)
        .withColumn("actual", F.zeroifnull(F.try_element_at("actuals", step)))
        .drop("actuals")
    )


def recursive_losses(
    model: RecentDemandModel, history: DataFrame, cutoff: datetime, hours: int
) -> tuple[float, float]:
    """Return the model and baseline MSE of :func:`build_recursive_holdout` on the model's routes.

    Most hours have no trips, so the squared error is expanded algebraically to avoid hourly rows.
    """
    routes = _routes_with_actuals(history, cutoff, hours).join(
        model.levels, list(BY_ROUTE), "semi"
    )

    def array_sum(terms: Column) -> Column:
        return F.zeroifnull(F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x))

    def mse(
        sum_of_squares: Column, prediction_at: Callable[[Column], Column]
    ) -> Column:
        terms = F.transform_values(
            "actuals", lambda step, actual: actual * (actual - 2 * prediction_at(step))
        )
        return F.zeroifnull(
            F.avg(sum_of_squares + array_sum(F.map_values(terms))) / hours
        )

    predicted = F.col("predicted")
    baseline = F.col("baseline")
    losses = model.forecast_lists(routes, history, cutoff, hours).agg(
        mse(
            array_sum(F.transform(predicted, lambda x: x * x)),
            lambda step: predicted[step],
        ),
        mse(hours * baseline**2, lambda _: baseline),
    )
    return tuple(losses.first())


def train_recent_demand(
    store: ModelStore, history: DataFrame, cutoff: datetime, hours: int
) -> Evaluation:
    """Train a :class:`RecentDemandModel` and compare its MSE with the recent-mean baseline."""
    history = reliable_checkpoint(history.select(*BY_ROUTE, "period_ts", "demand"))
    model = _save_and_reload(store, RecentDemandModel.fit(history, cutoff), cutoff)
    log.info(
        "Effects of the lags in model %s, by hours: %s", store.name, model.lag_effects()
    )
    output_cols = [
        to_period("period_ts").alias("period"),
        "period_ts",
        "route_key",
        *LAG_COLUMNS,
    ]
    return _evaluate(
        store,
        build_recursive_holdout(model, history, cutoff, hours),
        output_cols,
        power=2,
    )


def train_durations(
    store: ModelStore, trips: DataFrame, cutoff: datetime
) -> Evaluation:
    """Train a :class:`DurationModel` and compare its MAE with the global-mean baseline."""
    valid_trips = trips.filter(has_plausible_duration())
    is_before_cutoff = F.col("pickup_ts") < timestamp_ntz_literal(cutoff)
    duration_stats = reliable_checkpoint(
        aggregate_durations(valid_trips.filter(is_before_cutoff))
    )
    model = _save_and_reload(store, DurationModel.fit(duration_stats), cutoff)
    mean_minutes = duration_stats.agg(F.sum("minutes") / F.sum("trips")).scalar()
    predictions = model.predict(valid_trips.filter(~is_before_cutoff)).withColumns(
        {"actual": minutes_between("pickup_ts", "dropoff_ts"), "baseline": mean_minutes}
    )
    return _evaluate(store, predictions, ["pickup_ts", *ZONE_COLUMNS], power=1)


def train_shortage(
    store: ModelStore, trips: DataFrame, start: datetime, cutoff: datetime, hours: int
) -> Evaluation:
    """Train a :class:`ShortageModel` for zones with a pickup between ``start`` and ``cutoff``.

    Its MSE is compared with a baseline that predicts the recent shortage rate across those zones.
    """
    # Filtering by pickup also excludes later trips with invalid drop-off times before the cutoff.
    training_trips = trips.filter(F.col("pickup_ts") < timestamp_ntz_literal(cutoff))
    history = reliable_checkpoint(
        zone_totals(trip_flows(training_trips)).filter(weeks_before(cutoff) >= 0)
    )
    has_pickup = F.isnotnull("demand") & (
        F.col("period_ts") >= timestamp_ntz_literal(start)
    )
    zones = reliable_checkpoint(
        history.groupBy("zone")
        .agg(
            F.bool_or(has_pickup).alias("has_pickup"),
            F.count_if(is_short() & (weeks_before(cutoff) < RECENT_WEEKS)).alias(
                "lately_short"
            ),
        )
        .filter(F.col("has_pickup"))
    )
    training_totals = history.filter(F.col("period_ts") >= timestamp_ntz_literal(start))
    model = _save_and_reload(
        store, ShortageModel.fit(training_totals, zones, cutoff), cutoff
    )

    holdout = TimeWindow.of_hours(cutoff, hours)
    holdout_trips = trips.filter(
        holdout.contains("pickup_ts") | holdout.contains("dropoff_ts")
    )
    shortage_rate = zones.agg(F.avg("lately_short") / RECENT_HOURS).scalar()
    actuals = (
        expand_hourly_grid(zones.select("zone"), cutoff, hours)
        .join(zone_totals(trip_flows(holdout_trips)), ["zone", "period_ts"], "left")
        .withColumns({"actual": is_short().cast("int"), "baseline": shortage_rate})
    )
    output_cols = [to_period("period_ts").alias("period"), "zone"]
    return _evaluate(store, model.predict(actuals), output_cols, power=2)


def mean_loss(prediction_col: str, power: int) -> Column:
    """Return the mean absolute (``power=1``) or squared (``power=2``) error against ``actual``."""
    return F.avg(F.pow(F.abs(F.col(prediction_col) - F.col("actual")), power))


def train_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on hourly pickups per route and predict the held-out last day of history."""
    raw_trips = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw_trips)).filter(
        HISTORY_WINDOW.contains("pickup_ts")
    )
    history = route_demand(trip_flows(trips))
    store = ModelStore(Warehouse.scratch(spark), ROUTE_DEMAND_MODEL)
    return train_demand(
        store, history, BY_ROUTE, LAST_DAY_START, HOURS_PER_DAY
    ).predictions.drop("zone")


def train_zone_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on hourly pickups per zone and predict the held-out last week of history."""
    raw_trips = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw_trips)).filter(
        HISTORY_WINDOW.contains("pickup_ts")
    )
    history = zone_demand(trip_flows(trips))
    store = ModelStore(Warehouse.scratch(spark), "zone_demand")
    return train_demand(
        store, history, BY_ZONE, LAST_WEEK_START, HOURS_PER_WEEK
    ).predictions


def forecast_error_by_horizon(
    spark: SparkSession,
    data_dir: str,
    first_hour: datetime = LAST_WEEK_START,
    days: int = 7,
) -> DataFrame:
    """Report the lag model's MSE for each day of the forecast horizon.

    Also reports the MSE of the same model without lags and of the recent-mean baseline. The metrics
    cover routes known at ``first_hour`` and indicate how often to refresh the forecast.
    """
    raw_trips = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw_trips)).filter(
        HISTORY_WINDOW.contains("pickup_ts")
    )
    history = reliable_checkpoint(
        route_demand(trip_flows(trips)).select(*BY_ROUTE, "period_ts", "demand")
    )

    model = RecentDemandModel.fit(history, first_hour)
    forecast = build_recursive_holdout(model, history, first_hour, days * HOURS_PER_DAY)
    predictions = model.predict(
        forecast.drop(*LAG_COLUMNS).withColumnRenamed("prediction", "with_lags")
    )
    hours_ahead = epoch_hour("period_ts") - epoch_hour(
        timestamp_ntz_literal(first_hour)
    )
    return predictions.groupBy(
        (integer_divide(hours_ahead, HOURS_PER_DAY) + 1).alias("days_ahead")
    ).agg(
        F.sum("actual").alias("actual"),
        F.sum("with_lags").alias("predicted"),
        mean_loss("with_lags", power=2).alias("squared_error"),
        mean_loss("prediction", power=2).alias("squared_error_without_lags"),
        mean_loss("baseline", power=2).alias("baseline_squared_error"),
    )


def train_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the duration model and score all trips from the last week of history onward."""
    raw_trips = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw_trips))
    store = ModelStore(Warehouse.scratch(spark), "duration")
    column_renames = {"actual": "actual_minutes", "prediction": "predicted_minutes"}
    return train_durations(
        store, trips, LAST_WEEK_START
    ).predictions.withColumnsRenamed(column_renames)


def predict_deficit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the shortage model and predict each zone's risk for the last week of history."""
    raw_trips = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw_trips))
    store = ModelStore(Warehouse.scratch(spark), "shortage")
    evaluation = train_shortage(
        store, trips, HISTORY_WINDOW.start, LAST_WEEK_START, HOURS_PER_WEEK
    )
    return evaluation.predictions.select(
        "period",
        "zone",
        F.col("actual").cast("boolean").alias("is_short"),
        F.col("prediction").alias("risk"),
    )


def cluster_zone_profiles(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster zones by daily pickup profile so that similar zones can share a forecast."""
    raw_trips = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw_trips)).filter(
        HISTORY_WINDOW.contains("pickup_ts")
    )
    return cluster_profiles(daily_profiles(trips), num_clusters)


def _series_baselines(
    history: DataFrame, series_cols: Sequence[str], cutoff: datetime
) -> DataFrame:
    week = weeks_before(cutoff)
    recent_demand = F.sum(F.when(week < RECENT_WEEKS, F.col("demand")).otherwise(0))
    return (
        history.filter(week >= 0)
        .groupBy(*series_cols)
        .agg((recent_demand / RECENT_HOURS).alias("baseline"))
    )


def _routes_with_actuals(history: DataFrame, cutoff: datetime, hours: int) -> DataFrame:
    holdout = history.filter(TimeWindow.of_hours(cutoff, hours).contains("period_ts"))
    actuals = pickups_by_step(holdout, cutoff, "actuals")
    return _series_baselines(history, BY_ROUTE, cutoff).join(
        actuals, list(BY_ROUTE), "left"
    )


def _save_and_reload(store: ModelStore, model: Model, cutoff: datetime) -> Model:
    return store.load(store.save(model, trained_until=cutoff.isoformat()))


def _evaluate(
    store: ModelStore,
    predictions: DataFrame,
    output_cols: Sequence[Column | str],
    power: int,
) -> Evaluation:
    results = reliable_checkpoint(
        predictions.select(*output_cols, "actual", "prediction", "baseline")
    )
    losses = results.agg(
        mean_loss("prediction", power), mean_loss("baseline", power)
    ).first()
    log.info(
        "Holdout loss of model %s: %s, against %s for the baseline", store.name, *losses
    )
    return Evaluation(results.drop("baseline"), *losses)


def daily_profiles(trips: DataFrame) -> DataFrame:
    """Return ``(zone, pickups, profile)``, where ``profile`` holds the 24 hourly pickup shares."""
    pickups_by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "count")))
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)),
        lambda hour: F.coalesce(F.try_element_at("by_hour", hour), F.lit(0))
        / F.col("pickups"),
    )
    return (
        trips.groupBy(F.col("pu_zone").alias("zone"), F.hour("pickup_ts").alias("hour"))
        .count()
        .groupBy("zone")
        .agg(F.sum("count").alias("pickups"), pickups_by_hour.alias("by_hour"))
        .select("zone", "pickups", shares.alias("profile"))
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence and return ``(zone, pickups, cluster, centre_distance)``.

    Every cluster is non-empty, provided there are enough distinct profiles.
    """
    shares = _assign_clusters(reliable_checkpoint(profiles), num_clusters).select(
        "zone", "pickups", "cluster", F.posexplode("profile").alias("hour", "share")
    )
    centroid = F.avg("share").over(Window.partitionBy("cluster", "hour"))
    return (
        shares.withColumn("offset", F.col("share") - centroid)
        .groupBy("zone", "pickups", "cluster")
        .agg(F.sqrt(F.sum(F.pow("offset", 2))).alias("centre_distance"))
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    num_clusters = min(num_clusters, profiles.select("profile").distinct().count())
    if num_clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))
    features = profiles.withColumn("features", array_to_vector(F.col("profile")))
    kmeans = KMeans(
        k=num_clusters,
        predictionCol="cluster",
        initSteps=num_clusters,
        tol=1e-9,
        maxIter=500,
    )
    # A poor initialization can leave a cluster empty, so retry with a different seed.
    for seed in _KMEANS_SEEDS:
        model = kmeans.setSeed(seed).fit(features)
        if all(model.summary.clusterSizes):
            return model.transform(features)
    raise RuntimeError(f"No start filled all {num_clusters} clusters")
