"""Test that trees trained on binned blocks match MLlib's and don't depend on how the rows are partitioned."""

from __future__ import annotations

import gc

import numpy as np
import pytest
from numpy.testing import assert_allclose
from py4j.protocol import Py4JJavaError
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from demandcast.columns import FORECAST, LABEL
from demandcast.models import binned_rows, pooled_trees
from demandcast.models.binned_rows import (
    bin_rows,
    build_column_blocks,
    find_bin_thresholds,
    kept,
)
from demandcast.models.formula import DEMAND_FORMULA, Formula
from demandcast.models.trees import (
    BINS,
    BOOSTED,
    BoostingSettings,
    TreeModel,
    fit_boosted,
    prepare_training_examples,
)
from demandcast.sources.inputs import TEST_ROWS, TRAIN_ROWS
from tests.compare import assert_tables_equal, to_pandas

SINGLE_FEATURE_FORMULA = Formula(LABEL, (), ("x",))


@pytest.mark.parametrize("copies", [1, 12])
def test_boosted_trees_match_mllib(spark, odd_dir, copies):
    shifted_cols = {
        name: F.col(name) + F.col("shift") for name in (*DEMAND_FORMULA.numeric, LABEL)
    }
    train = TRAIN_ROWS.load(spark, odd_dir)
    test = TEST_ROWS.load(spark, odd_dir)
    train = train.withColumn(
        "shift", F.explode(F.lit(list(range(copies))))
    ).withColumns(shifted_cols)
    model, (examples, count) = fit_boosted(
        train, settings=BoostingSettings(n_trees=6)
    ), prepare_training_examples(train, DEMAND_FORMULA)
    ensemble = GBTRegressor(
        featuresCol="_features", labelCol="_label", maxIter=6, maxDepth=6, seed=42
    ).fit(examples)
    expected = TreeModel(BOOSTED, DEMAND_FORMULA, count, model.settings, ensemble)
    assert model.ensemble.totalNumNodes == ensemble.totalNumNodes
    assert model.importances() == pytest.approx(expected.importances())
    assert_tables_equal(
        model.score_table(test), expected.score_table(test), tolerance=0
    )


def test_cached_blocks_use_under_30_bytes_per_row(spark, odd_dir):
    df = DEMAND_FORMULA.fittable(TRAIN_ROWS.load(spark, odd_dir))
    column_blocks = build_column_blocks(df, DEMAND_FORMULA)
    with kept(
        bin_rows(
            column_blocks,
            DEMAND_FORMULA,
            find_bin_thresholds(column_blocks, DEMAND_FORMULA, BINS),
        )
    ) as blocks:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        (storage_info,) = (
            info
            for info in spark._jsc.sc().getRDDStorageInfo()
            if info.id() == blocks.id()
        )
        assert 0 < storage_info.memSize() < 30 * df.count()


def test_high_cardinality_feature_is_binned_near_quantiles(spark):
    df = spark.range(0, 200_000, numPartitions=40).selectExpr(
        "id * 7919 % 200000 / 2e5 AS x", f"0 AS {LABEL}"
    )
    (thresholds,) = find_bin_thresholds(
        build_column_blocks(df, SINGLE_FEATURE_FORMULA), SINGLE_FEATURE_FORMULA, BINS
    )
    assert_allclose(thresholds, np.arange(1, BINS) / BINS, atol=1e-3)


def test_histogram_subtraction_and_lineage_truncation_preserve_forecasts(
    spark, odd_dir, monkeypatch
):
    train = TRAIN_ROWS.load(spark, odd_dir)
    settings = BoostingSettings(n_trees=4, max_depth=3)
    expected = to_pandas(fit_boosted(train, settings=settings).score_table(train), "id")
    monkeypatch.setattr(pooled_trees, "LEAST_DERIVED_ROWS", 1)
    monkeypatch.setattr(pooled_trees, "_LONGEST_LINEAGE", 2)
    actual = to_pandas(fit_boosted(train, settings=settings).score_table(train), "id")
    assert_allclose(actual[FORECAST], expected[FORECAST], rtol=1e-9)


def test_rejects_non_finite_values(spark):
    with pytest.raises(Py4JJavaError, match="must not be NaN"):
        fit_boosted(
            spark.range(9).selectExpr(
                "if(id = 3, double('NaN'), id) AS x", f"id AS {LABEL}"
            ),
            SINGLE_FEATURE_FORMULA,
        )


def test_paired_feature_histograms_produce_same_model(spark, odd_dir, monkeypatch):
    train = TRAIN_ROWS.load(spark, odd_dir)
    settings = BoostingSettings(n_trees=3, max_depth=3)
    unpaired_model = fit_boosted(train, settings=settings)
    monkeypatch.setattr(binned_rows, "_LEAST_PAIRED_ROWS", 1)
    monkeypatch.setattr(binned_rows, "_histogram", None)
    paired_model = fit_boosted(train, settings=settings)
    assert paired_model.importances() == pytest.approx(unpaired_model.importances())
    assert_tables_equal(
        paired_model.score_table(train), unpaired_model.score_table(train)
    )


def test_fit_scans_input_once_to_count_and_once_to_load(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    df = spark.range(0, 100, numPartitions=2).selectExpr(
        "id AS x", f"id % 7 AS {LABEL}"
    )
    fit_boosted(
        df.mapInArrow(count_rows, df.schema),
        SINGLE_FEATURE_FORMULA,
        BoostingSettings(n_trees=2, max_depth=1),
    )
    assert rows_scanned.value == 2 * 100


@pytest.mark.parametrize("depth", [0, 1, 6, 7])
def test_columnar_leaf_lookup_matches_per_row_traversal(depth):
    rng = np.random.default_rng(depth)
    n_nodes = 2 ** (depth + 1) - 1
    child = np.arange(n_nodes)[:, None].repeat(BINS, axis=1)
    for node in range(n_nodes // 2):
        goes_right = (
            rng.random(BINS) < 0.5 if node % 2 else np.arange(BINS) > rng.integers(BINS)
        )
        child[node] = 2 * node + 1 + goes_right
    routes = binned_rows.Routes(
        rng.integers(0, 3, n_nodes), child, np.zeros(n_nodes), depth
    )
    bins = rng.integers(0, BINS, (3, 5000), np.uint8)
    row_indices = np.arange(0, 5000, 3)
    assert np.array_equal(routes.leaf_finder()(bins), routes.leaves(bins))
    assert np.array_equal(
        routes.leaf_finder()(bins, row_indices), routes.leaves(bins)[row_indices]
    )


def test_large_fit_runs_one_root_histogram_pass_and_produces_same_trees(
    spark, odd_dir, monkeypatch
):
    train = TRAIN_ROWS.load(spark, odd_dir)
    settings = BoostingSettings(n_trees=4, max_depth=3)
    nodes_per_pass = []

    def histograms_spy(blocks, routes, nodes, *args):
        nodes_per_pass.append(nodes)
        return binned_rows.histograms(blocks, routes, nodes, *args)

    monkeypatch.setattr(binned_rows, "_LEAST_PAIRED_ROWS", 1)
    monkeypatch.setattr(binned_rows, "_BLOCK_ROWS", 100)
    monkeypatch.setattr(pooled_trees, "LEAST_DERIVED_ROWS", 1)
    monkeypatch.setattr(pooled_trees, "_LONGEST_LINEAGE", 2)
    monkeypatch.setattr(pooled_trees, "histograms", histograms_spy)
    actual = fit_boosted(train, settings=settings).ensemble
    assert nodes_per_pass.count([0]) == 1

    monkeypatch.setattr(pooled_trees, "is_worth_pairing", lambda *sizes: False)
    expected = fit_boosted(train, settings=settings).ensemble
    assert nodes_per_pass.count([0]) == 1 + settings.n_trees
    assert (
        actual.toDebugString.splitlines()[1:] == expected.toDebugString.splitlines()[1:]
    )


@pytest.mark.parametrize("level, leaves", [(0, [1, 1]), (1, [3, 4])])
def test_leaf_lookup_skips_branches_with_no_rows(level, leaves):
    child = np.array([[1, 2, 1], [1, 1, 1], [3, 4, 4], [3, 3, 3], [4, 4, 4]])
    routes = binned_rows.Routes(np.array([0, 0, 1, 0, 0]), child, np.zeros(5), 2)
    # Only level 1 leads to a split on the second feature, so the level 0 block omits that feature.
    bins = np.array([[level, level], [0, 2]], np.uint8)[: level + 1]
    assert routes.leaf_finder()(bins).tolist() == leaves


def test_counts_are_packed_three_per_64_bit_word(spark, odd_dir):
    df = DEMAND_FORMULA.fittable(TRAIN_ROWS.load(spark, odd_dir))
    packable_sql = " AND ".join(
        f"{name} BETWEEN 0 AND {2**21 - 1}" for name in DEMAND_FORMULA.columns
    )
    sizes_df = df.selectExpr(
        f"{packable_sql} AS are_counts",
        f"size({binned_rows.pack_row_sql(df, DEMAND_FORMULA)}) AS size",
    )
    assert sorted(sizes_df.distinct().collect()) == [(False, 18), (True, 6)]


@pytest.mark.parametrize("width, kind", [(2, "bigint"), (7, "bigint"), (7, "double")])
def test_row_packing_round_trips_values_of_any_magnitude(spark, width, kind):
    formula = Formula(LABEL, (), tuple(f"x{i}" for i in range(1, width)))
    values = [0, 2**21 - 1, 2**21, -1, 2**63 - 1, -(2**63), 5]
    expected = np.tile(np.arange(1, width + 1), (width, len(values), 1))
    for i in range(width):
        expected[i, :, i] = values
    expected = expected.reshape(-1, width) * (0.5 if kind == "double" else 1)
    df = spark.createDataFrame(
        expected.tolist(), ", ".join(f"{name} {kind}" for name in formula.columns)
    )
    (block,) = build_column_blocks(df.coalesce(1), formula).collect()
    assert np.array_equal(np.column_stack(block), expected.astype(np.float64))


def test_worker_gc_freezes_objects_loaded_after_first_task():
    try:
        binned_rows._reduce_task_overhead()
        loaded_objects = [[] for _ in range(50_000)]
        binned_rows._reduce_task_overhead()
        assert len(gc.get_objects()) < len(loaded_objects)
        task_local_object = []
        binned_rows._reduce_task_overhead()
        assert any(obj is task_local_object for obj in gc.get_objects())
    finally:
        gc.unfreeze()
