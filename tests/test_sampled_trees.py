"""Test that the trees used for out-of-bag error match MLlib's given the same bootstrap samples and seeds."""

from __future__ import annotations

from dataclasses import replace

from demandcast.models.ensembles import POISSON_HASH_BOUNDS, bootstrap_weight
from demandcast.models.formula import DEMAND_FORMULA
from demandcast.models.trees import (
    ForestSettings,
    build_forest_estimator,
    score_by_tree,
    prepare_training_examples,
    prepare_training_rows,
)
from demandcast.sources.inputs import TRAIN_ROWS
from tests.compare import assert_tables_equal


def test_tree_for_each_bootstrap_sample_matches_mllib(spark, odd_dir):
    train = TRAIN_ROWS.load(spark, odd_dir)
    settings = ForestSettings(n_trees=2)
    seeds = {"first": settings.seed, "second": settings.seed + 1}
    (rows, _), (examples, _) = prepare_training_rows(
        train, DEMAND_FORMULA, ["id"]
    ), prepare_training_examples(train, DEMAND_FORMULA, ["id"])
    hash_exprs = {name: f"xxhash64(id, {seed})" for name, seed in seeds.items()}
    scored_df = score_by_tree(
        rows, DEMAND_FORMULA, settings, hash_exprs, POISSON_HASH_BOUNDS
    )
    for name, seed in seeds.items():
        estimator = build_forest_estimator(
            DEMAND_FORMULA, replace(settings, n_trees=1, seed=seed)
        )
        estimator.setParams(bootstrap=False, weightCol="draws", predictionCol=name)
        tree = estimator.fit(
            examples.withColumn("draws", bootstrap_weight(seed)).filter("draws > 0")
        )
        assert_tables_equal(
            scored_df.select("id", name),
            tree.transform(examples).select("id", name),
            tolerance=0,
        )
