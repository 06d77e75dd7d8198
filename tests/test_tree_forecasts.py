"""Tests that vectorised tree scoring matches MLlib's row-by-row predictions."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from demandcast.columns import FORECAST, LABEL
from demandcast.models.formula import DEMAND_FORMULA, Formula
from demandcast.models.trees import (
    BoostingSettings,
    ForestSettings,
    fit_boosted,
    fit_forest,
    prepare_training_examples,
)
from demandcast.sources.inputs import TEST_ROWS, TRAIN_ROWS
from tests.compare import assert_tables_equal


@pytest.mark.parametrize(
    "fit, settings",
    [(fit_boosted, BoostingSettings(3, 4)), (fit_forest, ForestSettings(3, 8))],
)
def test_vectorised_scoring_matches_mllib_without_shuffle(
    spark, odd_dir, capsys, fit, settings
):
    model = fit(TRAIN_ROWS.load(spark, odd_dir), settings=settings)
    test_df = TEST_ROWS.load(spark, odd_dir)
    scored_df, (examples_df, _) = model.score(test_df).select(
        "id", FORECAST
    ), prepare_training_examples(test_df, DEMAND_FORMULA, ["id"])
    expected_df = model.ensemble.transform(examples_df).selectExpr(
        "id", f"prediction AS {FORECAST}"
    )
    assert_tables_equal(scored_df.dropna(), expected_df, tolerance=1e-13)
    scored_df.explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "Exchange" not in plan


@pytest.mark.parametrize("depth", [0, 3])
def test_predictions_match_mllib_for_threshold_and_extreme_values(spark, depth):
    train_df = spark.range(-4, 4).selectExpr("id AS x", f"id * 1e-9 AS {LABEL}")
    model = fit_boosted(
        train_df,
        Formula(LABEL, (), ("x",)),
        BoostingSettings(n_trees=1, max_depth=depth),
    )
    values = [
        *(i / 2 for i in range(-9, 9)),
        1e300,
        float("inf"),
        float("-inf"),
        float("nan"),
    ]
    test_df = spark.range(1).select(F.explode(F.lit(values)).alias("x"))
    scored_rows = model.ensemble.transform(
        model.score(test_df).withColumn("_features", array_to_vector(F.array("x")))
    ).collect()
    assert [row[FORECAST] for row in scored_rows] == [
        row.prediction for row in scored_rows
    ]


def test_error_by_trees_matches_mllib_in_single_scan(spark, odd_dir, rows_read):
    model = fit_boosted(
        TRAIN_ROWS.load(spark, odd_dir), settings=BoostingSettings(3, 3)
    )
    test_df = TEST_ROWS.load(spark, odd_dir)
    expected = model.ensemble.evaluateEachIteration(
        prepare_training_examples(test_df, DEMAND_FORMULA)[0], "squared"
    )
    assert model.error_by_trees(test_df) == pytest.approx(list(expected), rel=1e-12)
    assert rows_read(lambda: model.error_by_trees(test_df)) == test_df.count()
