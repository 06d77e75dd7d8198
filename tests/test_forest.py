"""A random forest trained on binned blocks matches MLlib's own fit and caches far less data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.columns import LABEL
from demandcast.functions.factors import Factor
from demandcast.models import binned_rows
from demandcast.models.binned_rows import bootstrap_counts, kept
from demandcast.models.formula import DEMAND_FORMULA, Formula
from demandcast.models.trees import (
    ForestSettings,
    cache_binned_training_rows,
    fit_forest,
    build_forest_estimator,
    prepare_training_examples,
)
from demandcast.sources.inputs import TRAIN_ROWS


def _assert_equals_mllib(train_df, formula, settings):
    actual = fit_forest(train_df, formula, settings).ensemble
    expected = build_forest_estimator(formula, settings).fit(
        prepare_training_examples(train_df, formula)[0]
    )
    assert (
        actual.toDebugString.splitlines()[1:] == expected.toDebugString.splitlines()[1:]
    )
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray(), rel=1e-12
    )


@pytest.mark.parametrize(
    "copies, settings",
    [(1, ForestSettings()), (90, ForestSettings(n_trees=3, max_depth=4, seed=-7))],
)
def test_forest_matches_mllib(spark, odd_dir, copies, settings):
    shifted_columns = {
        name: F.col(name) + F.col("shift") for name in (*DEMAND_FORMULA.numeric, LABEL)
    }
    train_df = TRAIN_ROWS.load(spark, odd_dir).withColumn(
        "shift", F.explode(F.lit(list(range(copies))))
    )
    _assert_equals_mllib(
        train_df.withColumns(shifted_columns), DEMAND_FORMULA, settings
    )


def test_forest_matches_mllib_with_empty_partitions_and_samples(spark):
    single_row_df = spark.range(1).selectExpr("0 AS kind", "id AS x", f"5 AS {LABEL}")
    _assert_equals_mllib(
        single_row_df,
        Formula(LABEL, (Factor("kind", "kind", (0,), ("only",)),), ("x",)),
        ForestSettings(n_trees=8),
    )


def test_forest_caches_about_one_byte_per_feature_and_tree_per_row(spark, odd_dir):
    with cache_binned_training_rows(
        TRAIN_ROWS.load(spark, odd_dir), DEMAND_FORMULA, seed=1
    ) as binned:
        with kept(bootstrap_counts(binned, 20, seed=1)) as counts:
            spark._jsc.sc().listenerBus().waitUntilEmpty()
            cached_bytes = {
                info.id(): info.memSize()
                for info in spark._jsc.sc().getRDDStorageInfo()
            }
            assert (
                0
                < cached_bytes[binned.blocks.id()] + cached_bytes[counts.id()]
                < 50 * binned.n_rows
            )


def test_forest_matches_mllib_with_paired_feature_histograms(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(binned_rows, "_LEAST_PAIRED_ROWS", 1)
    monkeypatch.setattr(binned_rows, "_BLOCK_ROWS", 50)
    _assert_equals_mllib(
        TRAIN_ROWS.load(spark, odd_dir),
        DEMAND_FORMULA,
        ForestSettings(n_trees=3, min_leaf_rows=1),
    )


@pytest.mark.parametrize("least_paired_rows", [1, 10**6])
@pytest.mark.parametrize(
    "scale, carries_weights",
    [(np.uint32(1), True), (np.uint32(2**25), False), (-0.5, False)],
)
def test_histogram_packs_weights_only_when_sums_stay_exact(
    monkeypatch, least_paired_rows, scale, carries_weights
):
    rng = np.random.default_rng(1)
    original_drawn_sums = binned_rows._drawn_sums
    recorded_units = []

    def spy_drawn_sums(*args):
        recorded_units.append(args[-2])
        return original_drawn_sums(*args)

    monkeypatch.setattr(binned_rows, "_drawn_sums", spy_drawn_sums)
    monkeypatch.setattr(binned_rows, "_LEAST_PAIRED_ROWS", least_paired_rows)
    bins = rng.integers(0, 4, (4, 500), np.uint8)
    sample_weights = rng.poisson(1, 500).astype(np.uint8)
    labels = rng.integers(0, 100, 500, np.uint32) * scale
    candidate_features = [3, 0, 2]
    stump = binned_rows.Routes(
        np.zeros(3, int), np.array([[1, 1, 2, 2], [1] * 4, [2] * 4]), np.zeros(3), 1
    )
    actual = binned_rows._bootstrap_histogram(
        stump,
        [2],
        np.array([candidate_features]),
        [(bins, labels, sample_weights, None)],
    )
    moment_terms = [
        (bins[0] >= 2) * sample_weights * labels.astype(float) ** power
        for power in range(3)
    ]
    assert np.array_equal(
        actual,
        [
            [[np.bincount(bins[feature], term)] for feature in candidate_features]
            for term in moment_terms
        ],
    )
    assert all(recorded_units) == carries_weights
