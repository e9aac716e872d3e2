"""Tests for the lagged demand model against a dense hourly grid, a reference loop and holdout data."""

import math
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetflow.models import recent_demand, selection
from fleetflow.models.demand import history_with_age
from fleetflow.models.recent_demand import (
    LAG_COLUMNS,
    LAG_HOURS,
    MAX_LAG_PERSISTENCE,
    RESIDUAL_BIN_WIDTH,
    RecentDemandModel,
    build_training_examples,
)
from fleetflow.models.registry import ModelStore
from fleetflow.models.scoring import predict_routes, score_lines
from fleetflow.models.selection import Candidate, select_model
from fleetflow.models.training import (
    forecast_error_by_horizon,
    mean_loss,
    build_recursive_holdout,
    recursive_losses,
)
from fleetflow.operators.sql import TRIP_CTES
from fleetflow.plans.forecasts import forecast_from_recent_demand
from fleetflow.sources.schemas import SCORE_INPUTS
from tests.awkward_data import VALID_LINE
from tests.support import get_data_folder, create_df, key, collect_sorted_rows, run_sql

CUTOFF = datetime(2019, 7, 3, 5)
HOUR = timedelta(hours=1)
HISTORY_SCHEMA = "zone bigint, route_key bigint, period_ts timestamp_ntz, demand bigint"
SERIES_SCHEMA = "zone bigint, route_key bigint"
ROUTES = [(1 + n % 3, key(1 + n % 3, n)) for n in range(12)]
NUM_WEEKS = 6


@pytest.fixture(scope="module")
def pickups() -> dict[tuple, int]:
    """Generate hourly counts with daily seasonality, AR(1) noise (coefficient 0.7) and one sparse route."""
    rng, counts = np.random.default_rng(11), {}
    for route_index, series in enumerate(ROUTES):
        noise = 0.0
        for step in range(-NUM_WEEKS * 168, 0):
            ts = CUTOFF + step * HOUR
            noise = 0.7 * noise + rng.normal(0, 0.3)
            rate = (
                (200 if route_index else 0.02)
                * (1.5 + math.sin(ts.hour / 4))
                * math.exp(noise)
            )
            counts[*series, ts] = int(rng.poisson(rate))
    return {route_hour: count for route_hour, count in counts.items() if count}


@pytest.fixture(scope="module")
def history(spark, pickups):
    return create_df(
        spark,
        HISTORY_SCHEMA,
        [(*route_hour, count) for route_hour, count in pickups.items()],
    )


@pytest.fixture(scope="module")
def model(history):
    return RecentDemandModel.fit(history, CUTOFF)


def test_fit_recovers_simulated_one_hour_lag_effect(model):
    assert model.lag_effects() == pytest.approx({1: 0.7, 24: 0, 168: 0}, abs=0.06)


def test_aggregated_examples_match_dense_route_hour_grid(model, history, pickups):
    levels = {(zone, route): level for zone, route, level in model.levels.collect()}
    seasonal_factors = dict(model.rhythms.collect())

    def get_expected_demand(series: tuple, ts: datetime) -> float:
        return levels[series] * seasonal_factors[series[0]][24 * ts.weekday() + ts.hour]

    def get_residual_bin(series: tuple, ts: datetime) -> int:
        ratio = (pickups.get((*series, ts), 0) + 1) / (
            get_expected_demand(series, ts) + 1
        )
        return round(np.clip(math.log(ratio), -4, 4) / RESIDUAL_BIN_WIDTH)

    pseudocounts = {(slot % 24, slot // 24, 0, 0, 0): 1 / 168 for slot in range(168)}
    expected = Counter(pseudocounts)
    observed = Counter(pseudocounts)
    for series in ROUTES:
        for age in range(NUM_WEEKS * 168):
            ts, weight = CUTOFF - (age + 1) * HOUR, 0.5 ** (age // 168 + 1) / (
                1 - 0.5**NUM_WEEKS
            )
            residuals = (get_residual_bin(series, ts - lag * HOUR) for lag in LAG_HOURS)
            group_key = ts.hour, ts.weekday(), *residuals
            expected[group_key] += weight * get_expected_demand(series, ts)
            observed[group_key] += weight * pickups.get((*series, ts), 0)

    examples_df = build_training_examples(
        *history_with_age(history, CUTOFF), model.levels, model.rhythms
    )
    for hour, day, *residuals, expected_demand, ratio in examples_df.collect():
        group_key = (
            hour,
            day,
            *(round(residual / RESIDUAL_BIN_WIDTH) for residual in residuals),
        )
        expected[group_key] -= expected_demand
        observed[group_key] -= expected_demand * ratio
    assert max(map(abs, [*expected.values(), *observed.values()])) < 1e-8


def test_lags_precomputed_on_longer_history_yield_same_examples(model, history):
    training_args = (
        *history_with_age(history, CUTOFF - 200 * HOUR),
        model.levels,
        model.rhythms,
    )
    differences = Counter()
    for sign, lagged_df in ((1, None), (-1, recent_demand.lagged_hours(history))):
        for hour, day, *residuals, expected, ratio in build_training_examples(
            *training_args, lagged_df
        ).collect():
            group_key = (
                hour,
                day,
                *(round(residual / RESIDUAL_BIN_WIDTH) for residual in residuals),
            )
            for index, value in enumerate((1, ratio, *residuals)):
                differences[group_key, index] += sign * expected * value
    assert len(differences) > 5 * 168 and max(map(abs, differences.values())) < 1e-9


def test_model_selection_computes_lags_once_for_all_fits(
    warehouse, history, monkeypatch
):
    calls = []
    original_lagged_hours = recent_demand.lagged_hours

    def spy_lagged_hours(df):
        calls.append(df)
        return original_lagged_hours(df)

    for module in (recent_demand, selection):
        monkeypatch.setattr(module, "lagged_hours", spy_lagged_hours)
    candidate = Candidate(8, 40, with_lags=True)
    holdout_start = CUTOFF - 168 * HOUR
    store = ModelStore(warehouse, "demand")
    (trial,) = select_model(store, history, CUTOFF, 1, {"lags": candidate}).collect()
    assert len(calls) == 1
    expected_losses = recursive_losses(
        candidate.fit(history, holdout_start), history, holdout_start, 168
    )
    assert (trial.mean_squared_error, trial.baseline_squared_error) == pytest.approx(
        expected_losses
    )


def test_reloaded_model_forecast_matches_stepwise_predictions(
    spark, warehouse, model, history, pickups
):
    store = ModelStore(warehouse, "demand")
    reloaded_model = store.load(store.save(model))
    routes = [*ROUTES[:2], (7, key(7, 7))]
    forecast_df = reloaded_model.forecast(
        create_df(spark, SERIES_SCHEMA, routes), history, CUTOFF, 200
    ).cache()

    # Each hour's lags must be past observations or predictions, and its forecast a one-step prediction.
    demand_by_route_hour = dict(pickups)
    for row in sorted(forecast_df.collect(), key=lambda row: row.period_ts):
        expected_lags = (
            demand_by_route_hour.get((*row[:2], row.period_ts - lag * HOUR), 0)
            for lag in LAG_HOURS
        )
        assert [row[name] for name in LAG_COLUMNS] == list(expected_lags)
        demand_by_route_hour[*row[:2], row.period_ts] = row.prediction
    comparison_df = model.predict(forecast_df.withColumnRenamed("prediction", "folded"))
    recursive, stepwise = zip(
        *collect_sorted_rows(comparison_df, "folded", "prediction")
    )
    assert len(recursive) == 600 and recursive == pytest.approx(stepwise, rel=1e-9)
    assert set(
        collect_sorted_rows(comparison_df.where(F.col("zone") == 7), "prediction")
    ) == {(0.0,)}


def test_holdout_trips_do_not_leak_into_model_or_forecast(spark, model, history):
    holdout_rows = [
        (*series, CUTOFF + step * HOUR, 9000) for series in ROUTES for step in range(30)
    ]
    extended_df = history.union(create_df(spark, HISTORY_SCHEMA, holdout_rows))
    series_df = create_df(spark, SERIES_SCHEMA, ROUTES)
    before, after = (
        collect_sorted_rows(
            fitted_model.forecast(series_df, history_df, CUTOFF, 48),
            "route_key",
            "period_ts",
            "prediction",
        )
        for fitted_model, history_df in (
            (model, history),
            (RecentDemandModel.fit(extended_df, CUTOFF), extended_df),
        )
    )
    assert [row[2] for row in after] == pytest.approx([row[2] for row in before])


def test_missing_lags_are_treated_as_zero_residuals(spark, model, history):
    routes_df = create_df(spark, "pu_zone long, do_zone long", [(2, 1)])
    forecast_start = CUTOFF + 336 * HOUR
    stale_history_df = predict_routes(model, routes_df, forecast_start, 1, history)
    no_history_df = predict_routes(model, routes_df, forecast_start, 1)
    assert collect_sorted_rows(stale_history_df, *LAG_COLUMNS) == [(None, None, None)]
    assert stale_history_df.first().prediction == pytest.approx(
        no_history_df.first().prediction
    )

    line = [
        VALID_LINE[0],
        "2",
        str(key(2, 1)),
        f"{CUTOFF:%Y-%m-%dT%H:%M}",
        *VALID_LINE[4:7],
    ]
    lines = [
        (1, 1, [*line, "5", "0", "1"]),
        (1, 2, [*line, "9" * 18, "0", "1"]),
        (1, 3, None),
    ]
    scored_rows = collect_sorted_rows(
        score_lines(create_df(spark, SCORE_INPUTS, lines), model),
        "row_no",
        "prediction",
    )
    assert scored_rows == [
        (1, pytest.approx(no_history_df.first().prediction)),
        (2, 0.0),
        (3, None),
    ]


def test_recursive_losses_match_dense_route_hour_grid(model, history):
    holdout_args = model, history, CUTOFF - 30 * HOUR, 30
    expected_df = build_recursive_holdout(*holdout_args).agg(
        mean_loss("prediction", 2), mean_loss("baseline", 2)
    )
    assert recursive_losses(*holdout_args) == pytest.approx(tuple(expected_df.first()))


def test_lag_model_is_selected_after_permanent_level_shift(spark, warehouse):
    # Ten days before the cutoff, demand shifts from one half of the routes to the other.
    rows = [
        (
            *series,
            CUTOFF + step * HOUR,
            100 + (step > -240) * (70 if route_index < 6 else -70),
        )
        for route_index, series in enumerate(ROUTES)
        for step in range(-NUM_WEEKS * 168, 0)
    ]
    store = ModelStore(warehouse, "demand")
    candidates = {
        "seasonal": Candidate(8, 40),
        "lags": Candidate(8, 40, with_lags=True),
    }
    trials = select_model(
        store, create_df(spark, HISTORY_SCHEMA, rows), CUTOFF, 1, candidates
    ).collect()
    assert [trial.selected for trial in trials] == [False, True]
    assert trials[0].baseline_squared_error == pytest.approx(
        trials[1].baseline_squared_error
    )
    assert sum(map(abs, store.load().lag_effects().values())) == pytest.approx(
        MAX_LAG_PERSISTENCE
    )


@pytest.mark.parametrize("tables", ["sf0.1", "awkward_dir", "empty_dir"])
def test_two_day_forecast_has_correct_lags_and_beats_recent_mean_baseline(
    spark, request, tables
):
    folder = (
        get_data_folder(tables)
        if tables == "sf0.1"
        else request.getfixturevalue(tables)
    )
    lag_counts_sql = ", ".join(
        f"coalesce((SELECT n FROM counts c WHERE c.route_key = grid.route_key "
        f"AND c.pu_ts = grid.pu_ts - INTERVAL {lag} HOUR), 0) AS back_{lag}"
        for lag in (0, *LAG_HOURS)
    )
    holdout_sql = f"""WITH {TRIP_CTES},
        counts AS (SELECT route_key, pu_ts, count(*) AS n FROM history GROUP BY ALL),
        grid AS (
            SELECT route_key, TIMESTAMP '2019-06-28' + to_hours(unnest(range(48))) AS pu_ts,
                sum(if(pu_ts >= TIMESTAMP '2019-05-31', n, 0)) / 672 AS baseline
            FROM counts WHERE counts.pu_ts < TIMESTAMP '2019-06-28' GROUP BY route_key)
        SELECT route_key, strftime(pu_ts, '%Y%m%d%H')::BIGINT AS period, baseline, {lag_counts_sql}
        FROM grid ORDER BY 1, 2"""
    expected, result = (
        {name: table[name].to_numpy().reshape(-1, 48) for name in table.column_names}
        for table in (
            run_sql(folder, holdout_sql),
            forecast_from_recent_demand(spark, folder)
            .orderBy("route_key", "period")
            .toArrow(),
        )
    )

    for result_col, expected_col in (
        ("route_key", "route_key"),
        ("period", "period"),
        ("actual", "back_0"),
    ):
        np.testing.assert_array_equal(result[result_col], expected[expected_col])
    for lag, name in zip(LAG_HOURS, LAG_COLUMNS):
        expected_lags = np.hstack(
            [expected[f"back_{lag}"][:, :lag], result["prediction"][:, :-lag]]
        )
        np.testing.assert_array_equal(result[name], expected_lags)
    assert np.isfinite(result["prediction"]).all() and (result["prediction"] >= 0).all()
    if tables == "sf0.1":
        error, baseline_error = (
            ((estimate - result["actual"]) ** 2).sum()
            for estimate in (result["prediction"], expected["baseline"])
        )
        assert result["actual"].sum() >= 2000 and error < baseline_error


def test_one_week_recursive_forecast_preserves_trip_volume(spark, city_dir):
    daily_counts_sql = f"""WITH {TRIP_CTES}
        SELECT count(*) AS trips, count(*) FILTER (route_key IN (
            SELECT route_key FROM history WHERE pu_period < 2019062300)) AS on_known_routes
        FROM history WHERE pu_period BETWEEN 2019062300 AND 2019062923
        GROUP BY day(pu_ts) ORDER BY day(pu_ts)"""
    expected = run_sql(city_dir, daily_counts_sql).to_pandas()
    daily_metrics = (
        forecast_error_by_horizon(spark, city_dir)
        .orderBy("days_ahead")
        .toArrow()
        .to_pandas()
    )
    assert list(daily_metrics.actual) == list(expected.on_known_routes)
    assert daily_metrics.predicted.sum() == pytest.approx(expected.trips.sum(), rel=0.1)
    assert (
        daily_metrics.squared_error.sum() < daily_metrics.baseline_squared_error.sum()
    )
