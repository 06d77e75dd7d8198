"""Test jobs that publish to the catalog or a database, accept a custom formula, promote models or reconcile forecasts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from demandcast.columns import FORECAST, LABEL, hour_lag_columns
from demandcast.models.formula import build_demand_formula
from demandcast.models.market_linear import score_market_linear
from demandcast.plans import forecasting, modelling, serving
from demandcast.queries.catalog import QUERIES
from demandcast.queries.common import TEST_START
from demandcast.sources.inputs import (
    SAVED_MODELS,
    TEST_ROWS,
    TRAIN_ROWS,
    TRIPS,
    ZONES,
    SchemaError,
)
from demandcast.sources.table import Table
from tests import brute_force as plain
from tests.compare import assert_tables_equal, run_expected_query, to_pandas
from tests.made_up import DAY, HOUR, NAN, make_table, write_data_dir


def test_each_scoring_call_appends_to_database_table(spark, odd_dir):
    train, test = plain.load_train_and_test(odd_dir)
    actual = to_pandas(QUERIES["append_scores_to_database"](spark, odd_dir), "id")
    pd.testing.assert_frame_equal(
        actual[["id", "pickup_datetime", LABEL]], test[["id", "pickup_datetime", LABEL]]
    )
    assert list(actual.copies) == list(1 + (test.pickup_datetime.dt.day == 28))
    assert_allclose(actual[FORECAST], plain.compute_linear_forecasts(train, test))


def test_models_with_30_hourly_lags_are_fitted_saved_reloaded_and_scored(
    spark, sample_dir
):
    series = to_pandas(
        run_expected_query("zone_clean_series", sample_dir),
        "zone_id",
        "pickup_datetime",
    )
    rows = plain.build_training_rows(
        series.rename(columns={"zone_id": "area"}), hour_lags=30
    )
    design = (
        plain.build_design_matrix(rows)
        .drop(columns=plain.LAGS)
        .join(rows[list(hour_lag_columns(30))])
    )
    train = rows[(rows.pickup_datetime + 5 * HOUR < TEST_START) & rows[LABEL].notna()]
    test = rows[rows.pickup_datetime >= TEST_START]

    actual = to_pandas(
        QUERIES["train_from_query"](spark, sample_dir), "zone_id", "pickup_datetime"
    )
    expected = design.loc[test.index] @ plain.solve_least_squares(
        design.loc[train.index], train[LABEL]
    )
    assert_allclose(actual.linear_pickups, expected, atol=1e-9)
    assert set(zip(actual.fit_rows, actual.n_trees, actual.tree_depth)) == {
        (len(train), 20, 4)
    }
    test = test.assign(boosted=actual.boosted_pickups.to_numpy()).dropna(subset=LABEL)
    assert plain.rmse(test.boosted, test) < min(
        plain.naive_rmse(test), plain.rmse(train[LABEL].mean(), test)
    )


def test_rejects_incompatible_formula_or_settings(spark, odd_dir, output):
    train = TRAIN_ROWS.load(spark, odd_dir)
    with pytest.raises(SchemaError, match="pickups_hour_lag_8 is missing"):
        modelling.train_and_store(spark, train, output, formula=build_demand_formula(8))
    with pytest.raises(SchemaError, match="must be numeric"):
        non_numeric_df = train.selectExpr("*", "'many' AS pickups_hour_lag_8")
        modelling.train_and_store(
            spark, non_numeric_df, output, formula=build_demand_formula(8)
        )
    with pytest.raises(ValueError, match="unknown tree settings"):
        modelling.train_and_store(spark, train, output, "linear", trees={"n_trees": 3})


def test_reconciled_forecasts_match_weighted_least_squares(spark, sample_dir, output):
    series = to_pandas(run_expected_query("zone_clean_series", sample_dir))
    districts = series.zone_id.map(
        plain.read(sample_dir, "pickup_zones").set_index("zone_id").district
    )
    areas = {
        "all": "all",
        "district": districts.fillna("unknown"),
        "zone": series.zone_id.astype(str),
    }
    base_forecasts, summing_matrix = [], []
    for area in areas.values():
        area_series = (
            series.assign(area=area)
            .groupby(["area", "pickup_datetime"], as_index=False)
            .pickups.sum()
        )
        rows = plain.build_training_rows(area_series)
        forecast_rows = rows[
            rows.pickup_datetime + 5 * HOUR > rows.pickup_datetime.max()
        ]
        base_forecasts.append(
            plain.compute_linear_forecasts(rows, forecast_rows).reshape(-1, 5)
        )
        summing_matrix.append(
            pd.crosstab(series.assign(area=area).area, series.zone_id).to_numpy() > 0
        )
    base_forecasts = np.vstack(base_forecasts)
    summing_matrix = np.vstack(summing_matrix)
    scales = summing_matrix.sum(axis=1, keepdims=True) ** -0.5
    expected = summing_matrix @ plain.solve_least_squares(
        scales * summing_matrix, scales * base_forecasts
    )

    for _ in range(2):
        forecasting.forecast_areas(
            spark, TRIPS.path_in(sample_dir), ZONES.path_in(sample_dir), output
        )
    actual = to_pandas(
        Table(spark, output, "area_forecasts").read(),
        "level",
        "area",
        "target_pickup_datetime",
    )
    assert list(actual.n_zones) == list(summing_matrix.sum(axis=1).repeat(5))
    assert_allclose(actual.base_pickups, base_forecasts.ravel(), atol=1e-8)
    assert_allclose(actual[FORECAST], expected.ravel(), atol=1e-8)


def test_challenger_is_promoted_only_if_better_and_rerun_is_idempotent(
    spark, odd_dir, tmp_path, output
):
    def make_saved_model(
        model_id: int, market_id: int, days_before_test: int, intercept: float
    ) -> dict:
        """Build a saved model record. An intercept of 2.5 gives the model that generated the labels in `odd_dir`."""
        hour_effects = [15 * (hour % 5 == 1) for hour in range(24)]
        lag_weights = [0, 0, 0, 0.5, *[0] * 10, 0.2]
        coefficients = {
            "intercept": intercept,
            "hour_effects": hour_effects,
            "weekday_effects": [0] * 7,
            "lag_weights": lag_weights,
        }
        return dict(
            model_id=model_id,
            market_id=market_id,
            saved_at=TEST_START - days_before_test * DAY,
            coefficients=coefficients,
        )

    model_specs = [
        (1, 1, 2, 99),
        (2, 1, 2, 2.5),
        (3, 1, 0, 99),
        (4, 1, 1, NAN),
        (5, 2, 1, 99),
        (6, 6, 1, 99),
        (7, 77, 1, 0),
    ]
    models_dir = write_data_dir(
        tmp_path,
        {
            SAVED_MODELS.name: make_table(
                SAVED_MODELS, [make_saved_model(*spec) for spec in model_specs]
            )
        },
    )
    input_paths = (
        TRAIN_ROWS.path_in(odd_dir),
        TEST_ROWS.path_in(odd_dir),
        SAVED_MODELS.path_in(models_dir),
    )
    for _ in range(2):
        outcomes = sorted(
            serving.promote_market_models(
                spark, *input_paths, output, TEST_START
            ).collect()
        )
    assert [
        (row.market_id, row.incumbent_model_id, row.decision) for row in outcomes
    ] == [
        (-4, None, "unserved"),
        (1, 2, "kept"),
        (2, 5, "promoted"),
        (3, None, "promoted"),
        (6, 6, "kept"),
        (77, 7, "kept"),
        (2**40, None, "unserved"),
    ]

    serving_table, displaced_table = (
        Table(spark, output, name)
        for name in (serving.SERVING_TABLE, serving.DISPLACED_TABLE)
    )
    assert serving_table.version().number == displaced_table.version().number == 1
    assert_tables_equal(
        displaced_table.read(),
        SAVED_MODELS.load(spark, models_dir).where("model_id = 5"),
    )
    train, test = (plain.fittable(rows) for rows in plain.load_train_and_test(odd_dir))
    scores = to_pandas(
        score_market_linear(TEST_ROWS.load(spark, odd_dir), serving_table.read())
    ).dropna()
    for row in outcomes[1:4]:
        market_train, market_test, market_scores = (
            rows[rows.market_id == row.market_id] for rows in (train, test, scores)
        )
        assert row.test_rows == len(market_test)
        assert row.challenger_rmse == pytest.approx(
            plain.rmse(
                plain.compute_linear_forecasts(market_train, market_test), market_test
            )
        )
        winner_rmse = (
            row.incumbent_rmse if row.decision == "kept" else row.challenger_rmse
        )
        assert plain.rmse(market_scores[FORECAST], market_scores) == pytest.approx(
            winner_rmse
        )
