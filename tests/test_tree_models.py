"""Tests for tree models: holdout accuracy with default hyperparameters, and exact behaviour of small models."""

from __future__ import annotations

import json

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from demandcast.columns import FORECAST, LABEL
from demandcast.models import market_boosted
from demandcast.models.ensembles import bootstrap_weight, error_curve, out_of_bag_error
from demandcast.models.flat_trees import (
    FlatTrees,
    QuantizationGrid,
    TrainingBlock,
    choose_split,
    grow,
    profile,
)
from demandcast.models.formula import DEMAND_FORMULA, EmptyTrainingSetError
from demandcast.models.market_boosted import fit_market_boosted, score_market_boosted
from demandcast.models.market_linear import score_market_linear
from demandcast.models.trees import (
    BoostingSettings,
    ForestSettings,
    fit_boosted,
    fit_forest,
)
from demandcast.plans.modelling import fit_and_score, forecast_markets, tune_and_store
from demandcast.plans.reports import get_report_table
from demandcast.sources.inputs import TEST_ROWS, TRAIN_ROWS
from demandcast.sources.table import Table
from tests import brute_force as plain
from tests.compare import assert_tables_equal, started_queries, to_pandas

SMALL_BOOSTING_SETTINGS = BoostingSettings(n_trees=3, max_depth=3)
STANDARD_QUERIES = (
    "boosted_fit_and_score",
    "forest_fit_and_score",
    "boosting_error_curve",
    "ensemble_summary",
    "compare_model_families",
    "train_and_store_model",
    "score_with_stored_model",
    "tune_boosted_trees",
    "forest_out_of_bag_error",
    "market_boosted_forecasts",
)


@pytest.fixture(scope="module")
def result(spark, sample_dir):
    with started_queries(
        spark, [(name, sample_dir) for name in STANDARD_QUERIES]
    ) as futures:
        yield lambda name, *sort_cols: to_pandas(
            futures[name, sample_dir].result(), *sort_cols
        )


@pytest.fixture(scope="module")
def sample(sample_dir):
    return dict(zip(("train", "test"), plain.load_train_and_test(sample_dir)))


@pytest.fixture
def train(spark, odd_dir):
    return TRAIN_ROWS.load(spark, odd_dir)


def _error_relative_to_naive(scores, input_pdf) -> float:
    """Return the ratio of model RMSE to naive RMSE, after asserting that all and only complete rows have a forecast."""
    assert list(scores.id) == list(input_pdf.id)
    assert list(scores[FORECAST].notna()) == list(plain.is_complete(input_pdf))
    valid_pdf = plain.fittable(input_pdf.assign(forecast=scores[FORECAST].to_numpy()))
    return plain.rmse(valid_pdf.forecast, valid_pdf) / plain.naive_rmse(input_pdf)


@pytest.mark.parametrize("family, train_limit", [("boosted", 0.5), ("forest", 0.75)])
def test_models_outperform_naive_baseline(result, sample, family, train_limit):
    scores = result(f"{family}_fit_and_score", "id")
    assert (
        _error_relative_to_naive(scores[scores.split == "train"], sample["train"])
        <= train_limit
    )
    assert (
        _error_relative_to_naive(scores[scores.split == "test"], sample["test"]) <= 0.75
    )


def test_training_error_decreases_with_each_tree(result, sample):
    curve = result("boosting_error_curve", "n_trees")
    assert list(curve.n_trees) == list(range(1, 51))
    assert (curve.train_mse.diff().dropna() < 0).all()
    for split, max_ratio in (("train", 0.5), ("test", 0.75)):
        assert set(curve[f"{split}_rows"]) == {len(plain.fittable(sample[split]))}
        assert curve[f"{split}_mse"].iloc[-1] ** 0.5 <= max_ratio * plain.naive_rmse(
            sample[split]
        )


def test_summary_covers_every_predictor(result, sample):
    summaries = dict(list(result("ensemble_summary").groupby("algorithm")))
    assert {name: set(summary.n_trees) for name, summary in summaries.items()} == {
        "boosted": {50},
        "forest": {20},
    }
    for summary in summaries.values():
        assert tuple(summary.predictor) == DEMAND_FORMULA.predictors
        assert (
            summary.importance.min() >= 0
            and summary.importance.sum() == pytest.approx(1)
        )
        assert summary.train_rmse.max() <= 0.5 * plain.naive_rmse(sample["train"])


def test_model_families_are_compared_on_same_rows(result, sample):
    train_pdf = plain.fittable(sample["train"])
    comparison = result("compare_model_families", "split")
    assert list(comparison.split) == ["test", "train"]
    for row in comparison.itertuples():
        split_pdf = plain.fittable(sample[row.split])
        baselines = [
            train_pdf[LABEL].mean(),
            split_pdf.pickups_hour_lag_0,
            plain.compute_linear_forecasts(train_pdf, split_pdf),
        ]
        assert_allclose(
            [row.mean_rmse, row.naive_rmse, row.linear_rmse],
            [plain.rmse(baseline, split_pdf) for baseline in baselines],
        )
        assert (
            row.n_rows == len(split_pdf)
            and max(row.boosted_rmse, row.forest_rmse) <= 0.75 * row.naive_rmse
        )
        assert getattr(row, f"{row.best_model}_rmse") == min(
            row.linear_rmse, row.boosted_rmse, row.forest_rmse
        )


def test_saved_model_is_registered_and_usable_for_scoring(result, sample):
    (registry_entry,) = result("train_and_store_model").itertuples(index=False)
    assert registry_entry[:4] == (
        1,
        "boosted",
        50,
        len(plain.fittable(sample["train"])),
    )
    assert registry_entry.naive_rmse == pytest.approx(plain.naive_rmse(sample["train"]))
    assert registry_entry.train_rmse <= 0.5 * registry_entry.naive_rmse
    scores = result("score_with_stored_model", "id")
    assert set(scores.copies) == set(scores.model_version) == {2}
    assert _error_relative_to_naive(scores, sample["test"]) <= 0.75


def test_tuning_selects_lowest_validation_error(result, sample):
    trials = result("tune_boosted_trees", "validation_rmse")
    train_pdf = plain.fittable(sample["train"])
    validation_pdf = train_pdf[train_pdf.pickup_datetime >= "2013-03-18"]
    assert list(trials.chosen) == [True] + [False] * 8
    assert set(trials.fit_rows) == {
        (train_pdf.pickup_datetime < "2013-03-17 19:00").sum()
    }
    assert set(trials.validation_rows) == {len(validation_pdf)}
    assert trials.validation_rmse[0] <= 0.75 * plain.naive_rmse(validation_pdf)


def test_out_of_bag_error_decreases_with_more_trees(result):
    curve = result("forest_out_of_bag_error", "n_trees")
    first, last = curve.iloc[0], curve.iloc[-1]
    assert first.oob_rows / first.fit_rows == pytest.approx(np.exp(-1), abs=0.05)
    assert last.oob_rows / last.fit_rows > 0.99
    assert last.oob_rmse < first.oob_rmse and last.oob_rmse <= 0.75 * last.naive_rmse


def test_market_models_outperform_naive_baseline(result, sample):
    train_pdf = plain.fittable(sample["train"])
    scores = result("market_boosted_forecasts", "id")
    days_per_market = train_pdf.pickup_datetime.dt.date.groupby(
        train_pdf.market_id
    ).nunique()
    has_model = sample["test"].market_id.map(days_per_market) >= 21
    assert scores[~has_model][FORECAST].isna().all()
    assert (
        _error_relative_to_naive(scores[has_model], sample["test"][has_model]) <= 0.75
    )


def test_out_of_bag_error_exposes_overfitting_on_random_labels(train):
    noise_df = DEMAND_FORMULA.fittable(train).withColumn(
        LABEL, F.expr("pmod(xxhash64(id, 'noise'), 100)")
    )
    curve = to_pandas(
        out_of_bag_error(
            noise_df, ForestSettings(n_trees=4, max_depth=10, min_leaf_rows=1)
        )
    )
    assert curve.oob_rmse.min() > noise_df.agg(F.stddev_pop(LABEL)).first()[0]


def test_bootstrap_weights_follow_poisson_distribution(spark):
    weights_df = spark.range(100_000).select(
        bootstrap_weight(1).alias("a"), bootstrap_weight(2).alias("b")
    )
    assert_allclose(
        weights_df.agg(F.avg("a"), F.var_pop("a"), F.corr("a", "b")).first(),
        [1, 1, 0],
        atol=0.02,
    )


def test_hour_is_treated_as_unordered_categorical_feature(train):
    train_df = DEMAND_FORMULA.fittable(train).withColumn(
        LABEL, F.expr("100L * (target_pickup_hour % 2)")
    )
    stump = fit_boosted(train_df, settings=BoostingSettings(n_trees=1, max_depth=1))
    assert stump.score(train_df).where(f"abs({FORECAST} - {LABEL}) > 1e-9").isEmpty()


@pytest.mark.parametrize("fit", [fit_boosted, fit_forest, out_of_bag_error])
def test_fit_raises_when_no_valid_training_rows(train, fit):
    with pytest.raises(EmptyTrainingSetError):
        fit(train.withColumn(LABEL, F.lit(None).cast("bigint")))


def test_error_curve_ends_at_model_mse_and_test_mse_is_null_without_test_rows(train):
    model = fit_boosted(train, settings=SMALL_BOOSTING_SETTINGS)
    last = error_curve(model, train, train.limit(0)).collect()[-1]
    scored_pdf = plain.fittable(to_pandas(model.score(train)))
    assert last.train_mse == pytest.approx(
        plain.rmse(scored_pdf[FORECAST], scored_pdf) ** 2
    )
    assert (last.test_rows, last.test_mse) == (0, None)


def test_fit_and_score_writes_ensemble_summary_and_error_curve(
    spark, train, odd_dir, output
):
    tree_params = {"n_trees": 3, "max_depth": 1}
    scores = to_pandas(
        fit_and_score(
            spark,
            train,
            TEST_ROWS.path_in(odd_dir),
            output,
            "boosted",
            trees=tree_params,
        )
    ).dropna()
    squared_errors = ((scores[FORECAST] - scores[LABEL]) ** 2).groupby(scores.split)
    curve = sorted(
        get_report_table(spark, output, "boosted_error_by_trees").read().collect()
    )
    assert [row.n_trees for row in curve] == [1, 2, 3]
    assert curve[-1][1:] == pytest.approx(
        [
            *squared_errors.size()[["train", "test"]],
            *squared_errors.mean()[["train", "test"]],
        ]
    )

    summary = (
        get_report_table(spark, output, "boosted_ensemble_summary").read().collect()
    )
    # The synthetic label depends mostly on these two predictors, and three stumps have nine nodes in total.
    assert len(summary) == 17
    assert {row.predictor for row in summary if row.importance} == {
        "pickups_date_lag_7",
        "target_pickup_hour",
    }
    assert summary[0][3:] == pytest.approx(
        (squared_errors.size()["train"], 3, 9, squared_errors.mean()["train"] ** 0.5)
    )


@pytest.mark.parametrize(
    "family, score",
    [("linear", score_market_linear), ("boosted", score_market_boosted)],
)
def test_reloaded_market_models_reproduce_saved_scores(
    spark, train, odd_dir, output, family, score
):
    scores_df = forecast_markets(
        spark, train, TEST_ROWS.path_in(odd_dir), output, family
    )
    new_session = spark.newSession()
    models_df = Table(new_session, output, f"market_{family}_models").read()
    rows_per_market = (
        plain.fittable(plain.read(odd_dir, "model_train_rows"))
        .market_id.value_counts()
        .drop(-4)
    )
    assert (
        dict(models_df.select("market_id", "fit_rows").collect())
        == rows_per_market.to_dict()
    )
    assert_tables_equal(
        score(TEST_ROWS.load(new_session, odd_dir), models_df), scores_df, tolerance=0
    )


def test_distributed_fit_matches_single_task_fit_with_constant_job_count(
    spark, train, monkeypatch
):
    def fit_and_count_jobs(in_task_rows: int) -> tuple[list, int]:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"fit {in_task_rows}")
        models = sorted(
            fit_market_boosted(
                train, SMALL_BOOSTING_SETTINGS, in_task_rows=in_task_rows
            ).collect()
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return models, len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"fit {in_task_rows}")
        )

    monkeypatch.setattr(market_boosted, "_TREES_PER_WRITE", 2)
    (
        (single_task, single_task_jobs),
        (one_distributed, one_distributed_jobs),
        (three_distributed, three_distributed_jobs),
    ) = map(fit_and_count_jobs, (10_000, 600, 200))
    assert len(single_task) == 4 and single_task == one_distributed == three_distributed
    assert single_task_jobs < one_distributed_jobs == three_distributed_jobs


def test_distributed_fit_of_one_market_does_not_affect_others(spark, train, odd_dir):
    test_df = TEST_ROWS.load(spark, odd_dir)
    scores_df = score_market_boosted(
        test_df, fit_market_boosted(train, SMALL_BOOSTING_SETTINGS, in_task_rows=600)
    )
    other_models_df = fit_market_boosted(
        train.where("market_id != 1").repartition(3), SMALL_BOOSTING_SETTINGS
    )
    assert_tables_equal(
        scores_df.where("market_id != 1"),
        score_market_boosted(test_df.where("market_id != 1"), other_models_df),
    )

    actual = to_pandas(scores_df, "id")
    test_pdf = plain.read(odd_dir, "model_test_rows")
    rows_per_market = plain.fittable(
        plain.read(odd_dir, "model_train_rows")
    ).market_id.value_counts()[[1, 2, 3]]
    assert list(actual.fit_rows) == list(
        test_pdf.market_id.map(rows_per_market).fillna(0)
    )
    assert list(actual[FORECAST].notna()) == list(
        plain.is_complete(test_pdf) & (actual.fit_rows > 0)
    )


def _brute_force_tree_predictions(
    features: np.ndarray, residual: np.ndarray, depth: int
) -> np.ndarray:
    """Return each row's leaf mean, searching all category subsets of the first column and all thresholds of the rest."""
    split_masks = [
        (subset >> features[:, 0].astype(int)) & 1 == 1 for subset in range(2**5)
    ]
    split_masks += [
        column > threshold
        for column in features[:, 1:].T
        for threshold in np.unique(column)
    ]
    split_masks = [mask for mask in split_masks if 0 < mask.sum() < len(mask)]
    predictions = np.full(len(residual), residual.mean())
    if depth and split_masks:
        best_mask = min(
            split_masks,
            key=lambda mask: sum(
                residual[child].var() * child.sum() for child in (mask, ~mask)
            ),
        )
        for child in (best_mask, ~best_mask):
            predictions[child] = _brute_force_tree_predictions(
                features[child], residual[child], depth - 1
            )
    return predictions


def test_single_task_boosting_matches_exhaustive_search():
    rng = np.random.default_rng(3)
    features = (
        np.column_stack(
            [rng.integers(0, 5, 200), rng.integers(-9, 9, (200, 2)), np.full(200, 4)]
        )
        * 1.0
    )
    label = 5 * (features[:, 0] % 2) + np.abs(features[:, 1]) + rng.normal(size=200)
    expected = np.full(200, label.mean())
    for _ in range(8):
        expected += 0.1 * _brute_force_tree_predictions(
            features, label - expected, depth=3
        )
    trees = grow(
        features, label, n_factors=1, settings=BoostingSettings(n_trees=8, max_depth=3)
    )
    assert_allclose(
        FlatTrees.from_record(trees.to_record()).predict(features), expected
    )


def test_split_requires_at_least_two_rows():
    features = np.array([[0.0, 1], [0, 2]])
    settings = BoostingSettings(n_trees=50)
    assert_allclose(
        grow(features, np.array([0.0, 10]), 1, settings).predict(features),
        [5 * 0.9**50, 10 - 5 * 0.9**50],
    )
    assert_allclose(
        grow(features[:1], np.array([3.0]), 1, settings).predict(features), [3, 3]
    )


def test_root_histogram_terms_are_reusable_at_every_depth():
    matrix = np.random.default_rng(5).integers(0, 7, (300, 4)) * 1.0
    grid = QuantizationGrid.of(profile(matrix), n_factors=1)
    block = TrainingBlock.on(grid, matrix)
    root_terms = block.terms()
    for depth in range(SMALL_BOOSTING_SETTINGS.max_depth):
        assert np.array_equal(
            block.histogram(depth, root_terms), block.histogram(depth)
        )
        block = block.after(
            choose_split(block.histogram(depth), grid, SMALL_BOOSTING_SETTINGS)
        )
