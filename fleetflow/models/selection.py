"""Route demand model selection by backtesting on the most recent weeks."""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.defaults import HISTORY_WINDOW
from fleetflow.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    epoch_hour,
    timestamp_ntz_literal,
)
from fleetflow.models.base import (
    RECENT_HOURS,
    Model,
    expand_hourly_grid,
    with_time_features,
)
from fleetflow.models.demand import (
    BY_ROUTE,
    VOLUME_HALF_LIFE_WEEKS,
    AdditiveModel,
    SeasonalModel,
    collect_daily_volumes,
    delivered_hour_span,
    effective_weeks,
    decay_weighted_demand,
    with_weekly_seasonality,
)
from fleetflow.models.outside import OutsideModel
from fleetflow.models.recent_demand import RecentDemandModel, lagged_hours
from fleetflow.models.registry import ROUTE_DEMAND_MODEL, ModelStore
from fleetflow.models.training import recursive_losses
from fleetflow.operators.flows import route_demand, trip_flows
from fleetflow.operators.trips import clean_trips, with_zone_ids
from fleetflow.session import (
    reliable_checkpoint,
    run_concurrently,
    scratch_folder,
    repartition_for_parallelism,
)
from fleetflow.sources.schemas import RAW_TRIPS
from fleetflow.sources.warehouse import Warehouse

ROUTE_HOURS_PER_TASK = 250_000


class Candidate(NamedTuple):
    """Hyperparameters for a seasonal model, with lag features if ``with_lags`` is set.

    Omitting ``prior_trips`` selects an additive model instead.
    """

    half_life_weeks: float
    prior_trips: float | None = None
    with_lags: bool = False

    def fit(
        self, history: DataFrame, cutoff: datetime, lagged: DataFrame | None = None
    ) -> Model:
        if self.with_lags:
            hyperparams = self.half_life_weeks, self.prior_trips
            return RecentDemandModel.fit(history, cutoff, *hyperparams, lagged)
        if self.prior_trips is None:
            return AdditiveModel.fit(history, cutoff, self.half_life_weeks)
        return SeasonalModel.fit(
            history, cutoff, BY_ROUTE, self.half_life_weeks, self.prior_trips
        )


Trials = Sequence[tuple[Candidate, datetime]]

CANDIDATES = {
    "additive_responsive": Candidate(half_life_weeks=1),
    "additive_steady": Candidate(half_life_weeks=2),
    "seasonal_responsive": Candidate(half_life_weeks=2, prior_trips=5),
    "seasonal_steady": Candidate(half_life_weeks=8, prior_trips=40),
    "recent_demand": Candidate(half_life_weeks=8, prior_trips=40, with_lags=True),
}

_TRIAL_SCHEMA = pa.schema(
    {
        "candidate": pa.string(),
        "holdout_start": pa.date32(),
        "mean_squared_error": pa.float64(),
        "baseline_squared_error": pa.float64(),
        "selected": pa.bool_(),
        "saved_version": pa.int32(),
    }
)


def select_model(
    store: ModelStore,
    history: DataFrame,
    end: datetime,
    weeks: int = 3,
    candidates: Mapping[str, Candidate] = CANDIDATES,
) -> DataFrame:
    """Backtest each candidate on each of the ``weeks`` weeks before ``end`` and save the best.

    Each trial trains on all data before its holdout week. The candidate with the lowest total error
    is refitted up to ``end`` and saved as the store's next version. Returns one row per trial, with
    the mean squared error (MSE) of the candidate and of the recent-mean baseline. Both are 0 for a
    week with no prior history.
    """
    history = _materialize_by_route(history)
    lags = (
        _materialize_lags(history)
        if any(candidate.with_lags for candidate in candidates.values())
        else None
    )
    cutoffs = [end - timedelta(weeks=weeks_ago) for weeks_ago in range(weeks, 0, -1)]
    trials = list(product(candidates, cutoffs))
    # Models without lags share one aggregation. Lag models need a recursive forecast per trial.
    recursive_groups = [[trial] for trial in trials if candidates[trial[0]].with_lags]
    aggregated_group = [trial for trial in trials if not candidates[trial[0]].with_lags]

    def evaluate_group(group: list[tuple[str, datetime]]) -> dict:
        loss_fn = (
            _aggregated_trial_losses
            if group is aggregated_group
            else partial(_recursive_trial_losses, lagged=lags)
        )
        return dict(
            zip(
                group,
                loss_fn(
                    history, [(candidates[name], cutoff) for name, cutoff in group]
                ),
            )
        )

    losses = ChainMap(
        *run_concurrently(
            history.sparkSession,
            evaluate_group,
            filter(None, [aggregated_group, *recursive_groups]),
        )
    )

    best_name = min(
        candidates, key=lambda name: sum(losses[name, cutoff][0] for cutoff in cutoffs)
    )
    model = candidates[best_name].fit(history, end, lags)
    saved_versions = {
        best_name: store.save(model, candidate=best_name, trained_until=end.isoformat())
    }
    rows = [
        (
            name,
            cutoff.date(),
            *losses[name, cutoff],
            name == best_name,
            saved_versions.get(name),
        )
        for name, cutoff in trials
    ]
    # Spark reads an Arrow table directly, whereas a list of rows would start Python workers.
    return history.sparkSession.createDataFrame(
        pa.table(list(zip(*rows)), schema=_TRIAL_SCHEMA)
    )


def refit_selected(
    store: ModelStore, history: DataFrame, end: datetime, **notes: str
) -> int:
    """Refit the currently selected model on data up to ``end`` and save it as the next version.

    Uses the candidate recorded in the latest version, falling back to that version's model class
    with default hyperparameters. An empty store defaults to a seasonal model. An externally trained
    model cannot be refitted and remains the latest version.
    """
    candidate_name = store.notes().get("candidate")
    if candidate_name in CANDIDATES:
        fit = CANDIDATES[candidate_name].fit
    else:
        current_model = store.load() if store.latest_number() else SeasonalModel
        if isinstance(current_model, OutsideModel):
            return store.latest_number()
        candidate_name, fit = None, current_model.fit
    model = fit(history, end)
    return store.save(
        model, candidate=candidate_name, trained_until=end.isoformat(), **notes
    )


def select_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest route demand models on the last weeks of history and save the best for scoring."""
    raw_trips = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir}/raw_trips.parquet")
    trips = with_zone_ids(clean_trips(raw_trips)).filter(
        HISTORY_WINDOW.contains("pickup_ts")
    )
    store = ModelStore(Warehouse.scratch(spark), ROUTE_DEMAND_MODEL)
    return select_model(store, route_demand(trip_flows(trips)), HISTORY_WINDOW.end)


def _materialize_by_route(history: DataFrame) -> DataFrame:
    """Materialize history clustered by route, so training sums are fully combined map-side."""
    partitioned = history.select(*BY_ROUTE, "period_ts", "demand").repartition(
        *BY_ROUTE
    )
    return _materialize(partitioned.sortWithinPartitions("route_key", "period_ts"))


def _materialize_lags(history: DataFrame) -> DataFrame:
    """Materialize lags for all trials, partitioning by route first to avoid shuffling 4x rows."""
    parallelism = history.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(history.count() // ROUTE_HOURS_PER_TASK + 1, parallelism)
    return _materialize(lagged_hours(history.repartition(num_partitions, *BY_ROUTE)))


def _materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, which is much smaller and faster to rescan than a checkpoint."""
    path = scratch_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _recursive_trial_losses(
    history: DataFrame, trials: Trials, lagged: DataFrame
) -> list[tuple[float, float]]:
    return [
        recursive_losses(
            candidate.fit(history, cutoff, lagged), history, cutoff, HOURS_PER_WEEK
        )
        for candidate, cutoff in trials
    ]


def _aggregated_trial_losses(
    history: DataFrame, trials: Trials
) -> list[tuple[float, float]]:
    errors = _trial_errors(
        _aggregate_by_slot(history, trials), len(trials), week_start=trials[0][1]
    )
    losses = {
        trial_id: (error, baseline_error)
        for trial_id, error, baseline_error in errors.collect()
    }
    return [losses.get(trial_id, (0.0, 0.0)) for trial_id in range(len(trials))]


def _aggregate_by_slot(history: DataFrame, trials: Trials) -> DataFrame:
    """Compute sufficient statistics for fitting and evaluation per trial, zone and hour of week.

    All trials share one aggregation of the history. A holdout week contains each hour of the week
    once, so a route's ``actual`` trips fall in the same group as the history used to predict them.
    """
    hour = epoch_hour("period_ts")
    demand = F.col("demand")
    latest_cutoff = max(cutoff for _, cutoff in trials)
    daily_volumes = collect_daily_volumes(history, latest_cutoff)

    route_window = Window.partitionBy(*BY_ROUTE)
    agg_exprs, trial_structs = [], []
    for trial_id, ((half_life, prior_trips, _), cutoff) in enumerate(trials):
        last_hour, span = delivered_hour_span(
            [row for row in daily_volumes if row.day < (cutoff - latest_cutoff).days]
        )
        age = last_hour - F.col("hour_no")
        hours_ahead = F.col("hour_no") - epoch_hour(timestamp_ntz_literal(cutoff))
        measures = {
            "weighted": F.when(age >= 0, decay_weighted_demand(age, span, half_life)),
            "volume": F.when(
                age >= 0, decay_weighted_demand(age, span, VOLUME_HALF_LIFE_WEEKS)
            ),
            "recent": F.when(hours_ahead.between(-RECENT_HOURS, -1), demand).otherwise(
                0
            ),
            "actual": F.when(
                hours_ahead.between(0, HOURS_PER_WEEK - 1), demand
            ).otherwise(0),
        }
        agg_exprs += [
            F.sum(value).alias(f"{name}_{trial_id}") for name, value in measures.items()
        ]
        weekly_prior = F.lit(prior_trips).cast("double") / effective_weeks(
            span, half_life
        )
        trial_structs.append(
            F.struct(
                F.lit(trial_id).alias("trial"),
                weekly_prior.alias("weekly_prior"),
                F.col(f"weighted_{trial_id}").alias("weighted"),
                F.col(f"volume_{trial_id}").alias("volume"),
                F.col(f"actual_{trial_id}").alias("actual"),
                (
                    F.sum(f"weighted_{trial_id}").over(route_window) / HOURS_PER_WEEK
                ).alias("level"),
                (F.sum(f"recent_{trial_id}").over(route_window) / RECENT_HOURS).alias(
                    "mean"
                ),
            )
        )
    route_slots = (
        with_time_features(history.withColumn("hour_no", hour))
        .groupBy(*BY_ROUTE, "weekday", "hour")
        .agg(*agg_exprs)
    )

    # Split route-level terms evenly across the route's slots to avoid double counting.
    level, mean, share, actual = map(F.col, ("level", "mean", "share", "actual"))
    baseline_error = HOURS_PER_WEEK * share * mean**2 - 2 * mean * actual + actual**2
    # An additive model has the same seasonality in every zone, so evaluate all zones as one group.
    zone_key = F.when(F.col("weekly_prior").isNull(), 0).otherwise(F.col("zone"))
    # Skew is bounded: a zone has at most 168 slots for each of 1,000 routes, regardless of volume.
    return reliable_checkpoint(
        repartition_for_parallelism(route_slots, "zone")
        .withColumns(
            {
                "share": 1 / F.count("*").over(route_window),
                "trials": F.array(*trial_structs),
            }
        )
        .select("zone", "weekday", "hour", "share", F.inline("trials"))
        .filter(level.isNotNull())
        .groupBy("trial", "weekly_prior", zone_key.alias("zone"), "weekday", "hour")
        .agg(
            F.sum(share).alias("routes"),
            F.sum(share * level**2).alias("level_squares"),
            F.sum("weighted").alias("observed"),
            F.sum("volume").alias("volume"),
            F.sum(actual).alias("actual"),
            F.sum(level * actual).alias("level_by_actual"),
            F.sum(actual**2).alias("actual_squares"),
            F.sum(baseline_error).alias("baseline_error"),
        )
    )


def _trial_errors(slots: DataFrame, trials: int, week_start: datetime) -> DataFrame:
    """Compute the model and baseline MSE for each trial, over all known routes and all hours.

    Both model types predict ``level * scale + offset``, where only the level depends on the route.
    The squared error expands into sums over a zone's routes, so the sparse route-by-hour grid is
    never materialized.
    """
    zone_stats = slots.groupBy("trial", "weekly_prior", "zone").agg(
        F.sum("routes").alias("routes"),
        F.sum("level_squares").alias("level_squares"),
        (F.sum("observed") / HOURS_PER_WEEK).alias("expected"),
    )
    slot_stats = slots.drop("weekly_prior", "routes", "level_squares")
    grid = (
        expand_hourly_grid(zone_stats, week_start, HOURS_PER_WEEK)
        .join(slot_stats, ["trial", "zone", "weekday", "hour"], "left")
        .fillna(0, ["observed", "actual", "level_by_actual", "actual_squares"])
        .repartitionById(trials, "trial")
    )

    # A trial has at most 168 slots for each of 1,000 zones, regardless of history length.
    trial_window = Window.partitionBy("trial")
    observed = F.sum("observed")
    time_effects = (
        observed.over(Window.partitionBy("trial", "hour")) / 7
        + observed.over(Window.partitionBy("trial", "weekday")) / HOURS_PER_DAY
        - 2 * observed.over(trial_window) / HOURS_PER_WEEK
    )
    route_count = F.sum("routes").over(trial_window) / HOURS_PER_WEEK
    growth = F.zeroifnull(
        F.try_divide(F.sum("volume").over(trial_window), observed.over(trial_window))
    )
    is_additive = F.col("weekly_prior").isNull()
    additive = grid.filter(is_additive).withColumns(
        {"scale": F.lit(1.0), "offset": time_effects / route_count}
    )
    seasonal = (
        with_weekly_seasonality(
            grid.filter(~is_additive), F.col("weekly_prior"), "trial"
        )
        .withColumns({"scale": F.zeroifnull("factor") * growth, "offset": F.lit(0.0)})
        .drop("factor")
    )
    fitted = additive.unionByName(seasonal)

    scale, offset = F.col("scale"), F.col("offset")
    squared_error = (
        scale**2 * F.col("level_squares")
        + 2 * scale * offset * F.col("expected")
        + offset**2 * F.col("routes")
        - 2 * (scale * F.col("level_by_actual") + offset * F.col("actual"))
        + F.col("actual_squares")
    )
    return fitted.groupBy("trial").agg(
        (F.sum(squared_error) / F.sum("routes")).alias("error"),
        (F.sum("baseline_error") / F.sum("routes")).alias("baseline_error"),
    )
