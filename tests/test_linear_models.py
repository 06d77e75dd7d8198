"""Test the linear and Poisson models, and the queries built on them, against in-memory NumPy references."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from demandcast.columns import FORECAST, LABEL
from demandcast.models.evaluation import rolling_backtest
from demandcast.models.formula import DEMAND_FORMULA, EmptyTrainingSetError
from demandcast.models.linear import fit_linear, two_sided_p_value
from demandcast.models.poisson import ConvergenceError, fit_poisson
from demandcast.queries import models, series, streams
from demandcast.sources.inputs import TRAIN_ROWS
from tests import brute_force as plain
from tests.compare import run_expected_query, to_pandas

TOLERANCES = {"rtol": 1e-8, "atol": 1e-8}


@pytest.fixture
def train(spark, odd_dir):
    return TRAIN_ROWS.load(spark, odd_dir)


def test_train_and_test_scores_match_reference(spark, odd_dir):
    train, test = plain.load_train_and_test(odd_dir)
    scores = to_pandas(models.linear_fit_and_score(spark, odd_dir), "id")
    for split, rows in (("train", train), ("test", test)):
        actual = scores[scores.split == split]
        assert list(actual.id) == list(rows.id)
        assert_allclose(actual[LABEL], rows[LABEL])
        assert_allclose(
            actual[FORECAST], plain.compute_linear_forecasts(train, rows), **TOLERANCES
        )


def test_streaming_scores_match_batch_scores(spark, odd_dir):
    scores = to_pandas(streams.stream_score_rows(spark, odd_dir), "id")
    assert_allclose(
        scores[FORECAST],
        plain.compute_linear_forecasts(*plain.load_train_and_test(odd_dir)),
        **TOLERANCES,
    )


def test_coefficients_and_fit_statistics_match_reference(spark, odd_dir):
    input_rows = plain.read(odd_dir, "model_train_rows")
    rows = plain.fittable(input_rows)
    design = plain.build_design_matrix(rows)
    label = rows[LABEL].to_numpy()
    estimates = plain.solve_least_squares(design, label)
    n = len(rows)
    rss = np.sum((design @ estimates - label) ** 2)
    tss = np.sum((label - label.mean()) ** 2)
    variance = rss / (n - 45)
    std_errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * variance)

    table = to_pandas(models.linear_coefficients(spark, odd_dir))
    assert list(table.term) == list(design.columns)
    assert_allclose(
        table[["estimate", "std_error", "t_value"]].T,
        [estimates, std_errors, estimates / std_errors],
        **TOLERANCES,
    )
    assert_allclose(
        table.p_value,
        [math.erfc(abs(t) / math.sqrt(2)) for t in table.t_value],
        atol=1e-3,
    )
    assert_allclose(
        to_pandas(streams.stream_linear_refit(spark, odd_dir)).estimate,
        estimates,
        **TOLERANCES,
    )

    fit_stats = [
        1 - rss / tss,
        1 - variance / (tss / (n - 1)),
        math.sqrt(variance),
        (tss - rss) / 44 / variance,
    ]
    assert_allclose(
        models.linear_fit_statistics(spark, odd_dir).first(),
        [n, len(input_rows) - n, n - 45, *fit_stats],
        **TOLERANCES,
    )


@pytest.mark.parametrize("t", [0, 0.1, -1, 2.5, 7, 50, 1e9])
def test_p_values_match_closed_forms(t):
    assert two_sided_p_value(t, 1) == pytest.approx(
        1 - 2 / math.pi * math.atan(abs(t)), abs=1e-12
    )
    assert two_sided_p_value(t, 2) == pytest.approx(
        1 - abs(t) / math.sqrt(2 + t * t), abs=1e-12
    )
    assert two_sided_p_value(t, 4) == pytest.approx(
        1 - abs(t) * (t * t + 6) / (t * t + 4) ** 1.5, abs=1e-12
    )
    assert two_sided_p_value(t, 10**12) == pytest.approx(
        math.erfc(abs(t) / math.sqrt(2)), abs=1e-10
    )


def test_perfect_fit_recovers_coefficients_with_null_t_values(spark, train):
    label = "10 + 2 * pickups_hour_lag_0 + 3 * pickups_date_lag_1"
    effects = "5 * int(target_pickup_hour = 8) + 7 * int(target_pickup_dw = 1)"
    model = fit_linear(train.withColumn(LABEL, F.expr(f"{label} + {effects}")))
    expected = {
        "intercept": 10,
        "pickups_hour_lag_0": 2,
        "pickups_date_lag_1": 3,
        "hour_8": 5,
        "dw_1": 7,
    }
    for row in model.coefficient_table(spark).collect():
        assert row.estimate == pytest.approx(expected.get(row.term, 0), abs=1e-9)
        assert (row.std_error, row.t_value, row.p_value) == (0, None, None)
    statistics = model.fit_statistics(spark, model.fit_rows).first()
    assert (
        statistics.r_squared,
        statistics.residual_std_error,
        statistics.f_statistic,
    ) == (1, 0, None)


def test_rank_deficient_fit_returns_forecasts_but_null_coefficients(spark, train):
    df = train.where("target_pickup_hour != 3").withColumn(
        "pickups_hour_lag_2", F.expr("2 * pickups_hour_lag_1 + 1")
    )
    model, pdf = fit_linear(df), to_pandas(df, "id")
    assert model.coefficient_table(spark).dropna(thresh=2).isEmpty()
    assert model.estimates(spark).where("estimate IS NOT NULL").isEmpty()
    assert model.fit_statistics(spark, 0).first().residual_df == model.fit_rows - 43
    assert_allclose(
        to_pandas(model.score(df), "id")[FORECAST],
        plain.compute_linear_forecasts(pdf, pdf),
        **TOLERANCES,
    )


def test_slopes_are_invariant_to_large_offset_and_repartitioning(train):
    shifted_df = train.withColumn(
        "pickups_date_lag_7", F.col("pickups_date_lag_7") + 10**9
    ).repartition(70)
    assert_allclose(
        fit_linear(shifted_df).coefficients[1:],
        fit_linear(train).coefficients[1:],
        atol=1e-6,
    )


@pytest.mark.parametrize("fit", [fit_linear, fit_poisson])
def test_fit_raises_without_valid_training_rows(train, fit):
    with pytest.raises(EmptyTrainingSetError):
        fit(train.withColumn("target_pickup_dw", F.lit(8)))


def test_reports_return_nulls_for_empty_input(spark, empty_dir):
    assert tuple(models.linear_fit_statistics(spark, empty_dir).first()) == (
        0,
        0,
        0,
        None,
        None,
        None,
        None,
    )
    assert [
        tuple(row)[1:] for row in models.linear_coefficients(spark, empty_dir).collect()
    ] == [(None,) * 4] * 45
    assert [
        tuple(row)[1:]
        for row in streams.stream_linear_refit(spark, empty_dir).collect()
    ] == [(None, 0)] * 45


def test_ablation_rmse_matches_reference(spark, odd_dir):
    train, test = map(plain.fittable, plain.load_train_and_test(odd_dir))
    patterns = {
        "none": "^$",
        "hour": "^hour_",
        "weekday": "^dw_",
        "hour_lags": "hour_lag",
        "date_lags": "date_lag",
    }
    actual = {
        name: errors
        for name, *errors in models.predictor_group_ablation(spark, odd_dir).collect()
    }
    assert actual.keys() == patterns.keys()
    for name, pattern in patterns.items():
        expected = [
            plain.rmse(plain.compute_linear_forecasts(train, rows, pattern), rows)
            for rows in (train, test)
        ]
        assert_allclose(actual[name], expected, **TOLERANCES)


@pytest.mark.parametrize("horizon", [5, 30])
def test_backtest_matches_daily_refit(train, odd_dir, horizon):
    rows = plain.fittable(plain.read(odd_dir, "model_train_rows"))
    expected = []
    dates = rows.pickup_datetime.dt.normalize()
    for day in sorted(dates.unique())[21:]:
        history = rows[rows.pickup_datetime + pd.Timedelta(hours=horizon) < day]
        holdout = rows[dates == day]
        forecasts = plain.compute_linear_forecasts(history, holdout)
        errors = (
            plain.rmse(forecasts, holdout),
            np.abs(forecasts - holdout[LABEL]).mean(),
            plain.naive_rmse(holdout),
        )
        expected.append((day.date(), len(history), len(holdout), *errors))
    actual = sorted(rolling_backtest(train.repartition(5), horizon).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected] and len(
        actual
    ) == 5
    assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], **TOLERANCES
    )


def test_prediction_intervals_use_per_market_residuals(spark, odd_dir):
    train, test = plain.load_train_and_test(odd_dir)
    fit_rows = plain.fittable(train)
    forecasts = plain.compute_linear_forecasts(train, test)
    residuals = (
        fit_rows[LABEL] - plain.compute_linear_forecasts(train, fit_rows)
    ).groupby(fit_rows.market_id)
    actual = to_pandas(models.forecast_intervals(spark, odd_dir), "id")
    for column, ventile in (("lower_pickups", 1), ("upper_pickups", 19)):
        offsets = {
            market: sorted(group)[math.ceil(len(group) * ventile / 20) - 1]
            for market, group in residuals
        }
        assert_allclose(
            actual[column], forecasts + test.market_id.map(offsets), **TOLERANCES
        )
    assert_allclose(actual[FORECAST], forecasts, **TOLERANCES)


def test_fits_one_model_per_market_with_enough_dates(spark, odd_dir):
    train, test = plain.load_train_and_test(odd_dir)
    actual = to_pandas(models.market_linear_forecasts(spark, odd_dir), "id")
    assert list(actual.id) == list(test.id)
    assert set(actual[actual.fit_rows > 0].market_id) == {1, 2, 3}
    for market, rows in test.groupby("market_id"):
        market_train = plain.fittable(train[train.market_id == market])
        scored = actual[actual.market_id == market]
        has_enough_dates = market_train.pickup_datetime.dt.date.nunique() >= 21
        assert set(scored.fit_rows) == {len(market_train) if has_enough_dates else 0}
        assert_allclose(
            scored[FORECAST],
            (
                plain.compute_linear_forecasts(market_train, rows)
                if has_enough_dates
                else np.nan
            ),
            **TOLERANCES,
        )


def _log_lag_design_matrix(rows: pd.DataFrame) -> np.ndarray:
    return plain.build_design_matrix(
        rows.assign(**np.log1p(rows[plain.LAGS].where(rows[plain.LAGS] >= 0)))
    ).to_numpy()


def test_poisson_forecasts_match_maximum_likelihood_fit(spark, odd_dir):
    train, test = plain.load_train_and_test(odd_dir)
    train = plain.fittable(train[(train[[*plain.LAGS, LABEL]] >= 0).all(axis=1)])
    design = _log_lag_design_matrix(train)
    label = train[LABEL].to_numpy()
    weights = plain.solve_least_squares(design, np.log1p(label))
    for _ in range(30):
        mean = np.exp(design @ weights)
        weights += np.linalg.solve(
            design.T @ (design * mean[:, None]), design.T @ (label - mean)
        )
    expected = np.where(
        plain.is_complete(test), np.exp(_log_lag_design_matrix(test) @ weights), np.nan
    )
    assert_allclose(
        to_pandas(models.poisson_fit_and_score(spark, odd_dir), "id")[FORECAST],
        expected,
        **TOLERANCES,
    )


def test_poisson_forecasts_near_zero_for_hour_without_trips(train):
    df = DEMAND_FORMULA.fittable(train).withColumn(
        LABEL, F.expr(f"if(target_pickup_hour = 3, 0, {LABEL})")
    )
    forecasts = to_pandas(fit_poisson(df).score(df.where("target_pickup_hour = 3")))[
        FORECAST
    ]
    assert 0 < forecasts.min() <= forecasts.max() < 1e-6


def test_poisson_raises_when_not_converged(train):
    with pytest.raises(ConvergenceError):
        fit_poisson(train, max_passes=2)


def test_trips_to_forecasts_matches_reference(spark, sample_dir):
    rows = to_pandas(run_expected_query("build_training_table", sample_dir), "id")
    train = rows[rows.target_pickup_datetime < "2013-03-25"]
    test = rows[rows.pickup_datetime >= "2013-03-25"]
    combined = pd.concat([train, test])
    actual = to_pandas(series.trips_to_forecasts(spark, sample_dir), "id")
    assert list(actual.id) == list(combined.id)
    assert list(actual.split) == ["train"] * len(train) + ["test"] * len(test)
    assert_allclose(
        actual[FORECAST], plain.compute_linear_forecasts(train, combined), **TOLERANCES
    )
