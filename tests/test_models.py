"""Tests comparing scoring with reference SQL and evaluating models on holdout trips."""

import logging
from datetime import datetime, timedelta

import numpy as np
import pytest

from fleetflow.models import sql
from fleetflow.models.base import expand_hourly_grid
from fleetflow.models.demand import BY_ROUTE, BY_ZONE, AdditiveModel, SeasonalModel
from fleetflow.models.registry import ROUTE_DEMAND_MODEL, ModelStore
from fleetflow.models.scoring import (
    build_responses,
    forecast_route_demand,
    predict_routes,
    rounded_forecast,
    score_demand,
    score_requests,
    score_with_version,
    validate_scoring_input,
)
from fleetflow.models.selection import (
    CANDIDATES,
    Candidate,
    refit_selected,
    select_demand_model,
    select_model,
)
from fleetflow.models.training import (
    cluster_profiles,
    cluster_zone_profiles,
    daily_profiles,
    build_demand_holdout,
    mean_loss,
    predict_deficit_risk,
    train_demand,
    train_demand_model,
    train_duration_model,
    train_zone_demand_model,
)
from fleetflow.operators.sql import TRIP_CTES
from fleetflow.sources.schemas import MODEL_WEIGHTS, RAW_TRIPS, SCORE_INPUTS
from tests.awkward_data import VALID_LINE
from tests.support import (
    ZONED_TRIPS_SCHEMA,
    SimulatedCrash,
    assert_matches_sql,
    get_data_folder,
    make_raw_trip,
    create_df,
    key,
    collect_sorted_rows,
    run_sql,
    make_trip,
)

MONDAY = datetime(2019, 7, 1)
HISTORY_SCHEMA = "zone bigint, route_key bigint, period_ts timestamp_ntz, demand bigint"

CASES = {
    validate_scoring_input: sql.INVALID_LINES_SQL,
    score_demand: sql.SCORED_LINES_SQL,
    score_requests: sql.REQUEST_ANSWERS_SQL,
    forecast_route_demand: sql.NEXT_DAY_FORECAST_SQL,
}


@pytest.mark.parametrize("query", CASES)
def test_scoring_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, CASES[query])


def test_large_request_returns_ordered_predictions_or_first_error(spark):
    row_numbers = range(-1500, 3000)
    lines = [
        (request_id, n, n / 2, None)
        for request_id in (1, 2)
        for n in reversed(row_numbers)
    ]
    lines += [(2, 9000, None, "length"), (2, 5000, None, "entry_4")]
    scored_df = create_df(
        spark, "request_id long, row_no int, prediction double, error string", lines * 2
    )
    assert collect_sorted_rows(build_responses(scored_df)) == [
        (1, 4500, [n / 2 for n in row_numbers], None, None),
        (2, 4502, None, 5000, "line 5000 is invalid: entry_4"),
    ]


def make_commuter_history(days=42):
    """Return demand rows for one route: 100 trips at 08:00 only, on each day before ``MONDAY``."""
    timestamps = (
        MONDAY - timedelta(days=offset + 1, hours=-8) for offset in range(days)
    )
    return [(1, key(1, 2), ts, 100) for ts in timestamps]


def predict_next_day(spark, model):
    routes_df = create_df(spark, "pu_zone bigint, do_zone bigint", [(1, 2)])
    predictions_df = predict_routes(model, routes_df, MONDAY, 24)
    return dict(collect_sorted_rows(predictions_df, "hour", "prediction"))


@pytest.mark.parametrize("kind", [AdditiveModel, SeasonalModel])
def test_missing_hours_are_treated_as_zero_demand(spark, kind):
    predictions = predict_next_day(
        spark,
        kind.fit(create_df(spark, HISTORY_SCHEMA, make_commuter_history()), MONDAY),
    )
    assert predictions == pytest.approx(
        {hour: 100 * (hour == 8) for hour in range(24)}, abs=5
    )


@pytest.mark.parametrize("days", [7, 8, 13, 14])
def test_learns_weekly_seasonality_across_history_lengths(
    spark, warehouse, caplog, days
):
    caplog.set_level(logging.INFO, "fleetflow")
    timestamps = [MONDAY + timedelta(days=day, hours=8) for day in range(-days, 7)]
    rows = [(1, key(1, 2), ts, 3000 if ts.weekday() == 0 else 10) for ts in timestamps]
    store = ModelStore(warehouse, "demand")
    evaluation = train_demand(
        store, create_df(spark, HISTORY_SCHEMA, rows), BY_ZONE, MONDAY, 168
    )
    assert evaluation.loss < 0.05 * evaluation.baseline_loss
    assert f"{evaluation.loss}, against {evaluation.baseline_loss}" in caplog.text


@pytest.mark.parametrize("kind", [AdditiveModel, SeasonalModel])
def test_forecasts_from_stale_history(spark, kind):
    model = kind.fit(
        create_df(spark, HISTORY_SCHEMA, make_commuter_history(days=240)[40:]), MONDAY
    )
    assert predict_next_day(spark, model)[8] == pytest.approx(100, abs=5)


@pytest.mark.parametrize("kind", [AdditiveModel, SeasonalModel])
@pytest.mark.parametrize(
    "stray",
    [
        (9, key(9, 9), MONDAY - timedelta(hours=1), 1),
        (1, key(1, 2), MONDAY - timedelta(400), 1),
    ],
    ids=["after", "before"],
)
def test_outlier_timestamp_does_not_extend_training_window(spark, kind, stray):
    stale_rows = make_commuter_history(days=36)[28:]
    clean_model = kind.fit(create_df(spark, HISTORY_SCHEMA, stale_rows), MONDAY)
    outlier_model = kind.fit(
        create_df(spark, HISTORY_SCHEMA, [*stale_rows, stray]), MONDAY
    )
    assert predict_next_day(spark, outlier_model) == pytest.approx(
        predict_next_day(spark, clean_model), abs=0.001
    )


@pytest.mark.parametrize("kind", [AdditiveModel, SeasonalModel])
def test_months_old_trips_contribute_to_forecast(spark, kind):
    old_row = (1, key(1, 2), MONDAY - timedelta(weeks=10, hours=-15), 5000)
    model = kind.fit(
        create_df(spark, HISTORY_SCHEMA, [*make_commuter_history(days=70), old_row]),
        MONDAY,
    )
    assert predict_next_day(spark, model)[15] > 5


def test_seasonal_model_learns_daily_volume_from_one_week(spark):
    model = SeasonalModel.fit(
        create_df(spark, HISTORY_SCHEMA, make_commuter_history(days=7)), MONDAY
    )
    assert sum(predict_next_day(spark, model).values()) == pytest.approx(100, abs=5)


@pytest.mark.parametrize(
    ("query", "series", "cutoff", "hours", "scale", "error_ratio"),
    [
        (train_demand_model, "route_key", "2019-06-29", 24, "sf0.1", 1.0),
        (train_zone_demand_model, "zone", "2019-06-23", 168, "sf0.01", 0.9),
    ],
)
def test_demand_models_outperform_recent_mean_baseline(
    spark, query, series, cutoff, hours, scale, error_ratio
):
    holdout_sql = f"""WITH {TRIP_CTES},
        seen AS (SELECT *, pu_zone AS zone, TIMESTAMP '{cutoff}' AS cutoff FROM history),
        grid AS (
            SELECT {series}, cutoff + to_hours(unnest(range({hours}))) AS pu_ts, baseline
            FROM (SELECT {series}, cutoff,
                      count(*) FILTER (pu_ts >= cutoff - INTERVAL 672 HOUR) / 672 AS baseline
                  FROM seen WHERE pu_ts < cutoff GROUP BY ALL))
        SELECT strftime(pu_ts, '%Y%m%d%H')::BIGINT AS period, {series}, count(cutoff) AS actual,
            baseline
        FROM grid LEFT JOIN seen USING ({series}, pu_ts) GROUP BY ALL ORDER BY 1, 2"""
    expected = run_sql(get_data_folder(scale), holdout_sql).to_pandas()
    result = (
        query(spark, get_data_folder(scale))
        .orderBy("period", series)
        .toArrow()
        .to_pandas()
    )

    assert result.drop(columns="prediction").equals(expected.drop(columns="baseline"))
    assert np.isfinite(result.prediction).all() and (result.prediction >= 0).all()
    assert result.actual.sum() >= 2000
    baseline_error = ((expected.baseline - result.actual) ** 2).sum()
    assert (
        (result.prediction - result.actual) ** 2
    ).sum() < error_ratio * baseline_error


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_duration_model_outperforms_global_mean_baseline(spark, scale):
    valid_durations_sql = f"""WITH {TRIP_CTES} SELECT seconds / 60 AS minutes,
        pickup_ts >= TIMESTAMP '2019-06-23' AS later FROM trips WHERE seconds BETWEEN 1 AND 10800"""
    trips = run_sql(get_data_folder(scale), valid_durations_sql).to_pandas()
    result = train_duration_model(spark, get_data_folder(scale)).toArrow().to_pandas()

    np.testing.assert_allclose(
        np.sort(result.actual_minutes), np.sort(trips.minutes[trips.later])
    )
    assert (
        np.isfinite(result.predicted_minutes).all()
        and (result.predicted_minutes > 0).all()
    )
    baseline_error = (
        (result.actual_minutes - trips.minutes[~trips.later].mean()).abs().mean()
    )
    assert (
        result.actual_minutes - result.predicted_minutes
    ).abs().mean() <= 0.8 * baseline_error


def test_deficit_risk_model_outperforms_base_rate(spark, city_dir):
    deficit_hours_sql = f"""WITH {TRIP_CTES} SELECT period, zone FROM (
            SELECT pu_period AS period, pu_zone AS zone, 1 AS gap FROM trips
            UNION ALL SELECT do_period, do_zone, -1 FROM trips)
        GROUP BY ALL HAVING sum(gap) > 0"""
    result = predict_deficit_risk(spark, city_dir).toArrow().to_pandas()
    deficits = run_sql(city_dir, deficit_hours_sql).to_pandas()
    deficits = deficits[deficits.zone.isin(result.zone)]
    holdout = deficits[deficits.period.between(2019062300, 2019062923)]
    base_rate = deficits.period.between(2019052600, 2019062223).sum() / (
        672 * result.zone.nunique()
    )

    assert len(result) == 168 * result.zone.nunique()
    assert (
        result.is_short.sum()
        == len(holdout)
        == len(holdout.merge(result[result.is_short]))
    )
    assert result.risk.between(0, 1).all()
    baseline_error = ((base_rate - result.is_short) ** 2).mean()
    assert ((result.risk - result.is_short) ** 2).mean() <= 0.95 * baseline_error


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (train_demand_model, ["period", "route_key", "prediction"]),
        (train_zone_demand_model, ["period", "zone", "prediction"]),
        (predict_deficit_risk, ["period", "zone", "risk"]),
        (
            train_duration_model,
            ["pickup_ts", "pu_zone", "do_zone", "predicted_minutes"],
        ),
    ],
)
def test_holdout_trips_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query, columns
):
    # The second synthetic trip has an invalid drop-off timestamp that falls in the training window.
    pickup = "2019-06-29 09:00"
    holdout_trips = [
        make_trip(pickup, "161", "7", 170),
        make_trip(pickup, "7", "161", -19_300),
    ]
    extra_df = create_df(
        spark, RAW_TRIPS, [make_raw_trip(row) for row in holdout_trips * 900]
    )
    raw_df = spark.read.parquet(f"{awkward_dir}/raw_trips.parquet")
    raw_df.union(extra_df).write.parquet(str(tmp_path / "raw_trips.parquet"))

    before, after = (
        {
            row[:-1]: row[-1]
            for row in collect_sorted_rows(query(spark, input_dir), *columns)
        }
        for input_dir in (awkward_dir, str(tmp_path))
    )
    assert before and {row_key: after[row_key] for row_key in before} == pytest.approx(
        before
    )


def test_zones_are_assigned_to_nearest_centroid(spark, city_dir):
    counts_sql = f"""WITH {TRIP_CTES}
        SELECT pu_zone AS zone, hour(pu_ts) AS hour, count(*) AS n FROM history GROUP BY ALL"""
    pickups = (
        run_sql(city_dir, counts_sql)
        .to_pandas()
        .pivot_table("n", "zone", "hour", fill_value=0)
    )
    profiles = pickups.div(pickups.sum(axis=1), axis=0).to_numpy()
    result = (
        cluster_zone_profiles(spark, city_dir).orderBy("zone").toArrow().to_pandas()
    )

    assert set(result.cluster) == {0, 1, 2, 3}
    assert list(result.pickups) == list(pickups.sum(axis=1))
    centroids = np.array(
        [profiles[result.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(result.centre_distance, distances.min(axis=1), atol=1e-6)


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_cluster_count_matches_distinct_profile_count(spark, distinct):
    rows = [
        make_trip(f"2019-06-01 0{n % distinct}:00", n, 1) for n in range(5 * distinct)
    ]
    clusters_df = cluster_profiles(
        daily_profiles(create_df(spark, ZONED_TRIPS_SCHEMA, rows)), 4
    )
    assert set(collect_sorted_rows(clusters_df, "cluster", "centre_distance")) == {
        (n, 0) for n in range(distinct)
    }


def test_rounding_is_half_up_and_never_negative(spark):
    predictions_df = create_df(
        spark, "route_key bigint, prediction double", [(1, -0.7), (2, 0.5), (3, 2.49)]
    )
    forecast_df = rounded_forecast(expand_hourly_grid(predictions_df, MONDAY, 1))
    assert collect_sorted_rows(forecast_df, "route_key", "demand") == [
        (1, 0),
        (2, 1),
        (3, 2),
    ]


def test_scoring_stores_predictions_per_version_and_rejects_unknown_versions(
    spark, warehouse, stop_at
):
    store = ModelStore(warehouse, ROUTE_DEMAND_MODEL)
    stop_at(ROUTE_DEMAND_MODEL, skip=2)
    with pytest.raises(SimulatedCrash):
        for base in (1.5, 2.5, 3.5):
            store.save(
                AdditiveModel(create_df(spark, MODEL_WEIGHTS, [("base", 0, base)]))
            )
    input_df = create_df(
        spark, SCORE_INPUTS, [(9, 1, VALID_LINE), (9, 1, VALID_LINE), (9, 2, [])]
    )

    assert collect_sorted_rows(score_with_version(warehouse, input_df, 1)) == [
        (9, 1, 1.5, 1)
    ]
    assert collect_sorted_rows(score_with_version(warehouse, input_df)) == [
        (9, 1, 2.5, 2)
    ]
    assert collect_sorted_rows(warehouse.read("predictions")) == [
        (9, 1, 1.5, 1),
        (9, 1, 2.5, 2),
    ]
    for version in (0, 3, 99):
        with pytest.raises(LookupError):
            score_with_version(warehouse, input_df, version)


@pytest.mark.parametrize(
    ("notes", "fit"),
    [
        ({}, AdditiveModel.fit),
        ({"candidate": "seasonal_steady"}, CANDIDATES["seasonal_steady"].fit),
    ],
)
def test_refit_uses_selected_candidate_or_falls_back_to_model_type(
    spark, warehouse, notes, fit
):
    store = ModelStore(warehouse, "demand")
    store.save(AdditiveModel(create_df(spark, MODEL_WEIGHTS, [])), **notes)
    history_df = create_df(spark, HISTORY_SCHEMA, make_commuter_history())
    assert refit_selected(store, history_df, MONDAY) == 2
    assert predict_next_day(spark, store.load()) == pytest.approx(
        predict_next_day(spark, fit(history_df, MONDAY))
    )


def test_model_store_loads_latest_and_previous_versions(spark, warehouse):
    store = ModelStore(warehouse, "demand")
    with pytest.raises(LookupError):
        store.load()
    for base in (1.0, 2.0):
        store.save(
            AdditiveModel(create_df(spark, MODEL_WEIGHTS, [("base", 0, base)])),
            base=base,
        )

    assert store.notes() == {"base": 2.0}
    assert predict_next_day(spark, store.load())[0] == 2.0
    assert predict_next_day(spark, store.load(1))[0] == 1.0


def test_model_selection_saves_lowest_error_candidate(spark, warehouse):
    evening_rows = [
        (2, key(2, 1), ts + timedelta(hours=10), 40)
        for _, _, ts, _ in make_commuter_history()
    ]
    history_df = create_df(
        spark, HISTORY_SCHEMA, make_commuter_history() + evening_rows
    )
    store = ModelStore(warehouse, "demand")
    candidates = {"additive": Candidate(2), "seasonal": Candidate(4, prior_trips=20)}

    trials_df = select_model(store, history_df, MONDAY, weeks=2, candidates=candidates)

    assert collect_sorted_rows(trials_df, "candidate", "selected", "saved_version") == [
        *[("additive", False, None)] * 2,
        *[("seasonal", True, 1)] * 2,
    ]
    assert predict_next_day(spark, store.load())[8] == pytest.approx(100, abs=10)

    cutoff = MONDAY - timedelta(weeks=1)
    holdout_df = build_demand_holdout(history_df, BY_ROUTE, cutoff, 168)
    for trial in trials_df.where(trials_df.holdout_start == cutoff.date()).collect():
        predictions_df = (
            candidates[trial.candidate].fit(history_df, cutoff).predict(holdout_df)
        )
        losses = predictions_df.agg(
            mean_loss("prediction", 2), mean_loss("baseline", 2)
        ).first()
        assert trial[2:4] == pytest.approx(tuple(losses))


def test_selected_model_outperforms_recent_mean_in_every_holdout_week(spark, city_dir):
    trials = select_demand_model(spark, city_dir).collect()
    selected = [row for row in trials if row.selected]
    assert len(trials) == 3 * len(CANDIDATES) and len(selected) == 3
    assert all(row.mean_squared_error < row.baseline_squared_error for row in selected)
