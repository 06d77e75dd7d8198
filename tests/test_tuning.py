"""Tests that hyperparameter tuning prepares the training data once for all candidates and the selected model."""

from __future__ import annotations

from pyspark.sql import functions as F

from demandcast.columns import LABEL
from demandcast.models.ensembles import tune_boosted
from demandcast.models.trees import BoostingSettings, fit_boosted
from demandcast.sources.inputs import TEST_ROWS, TRAIN_ROWS
from tests.compare import assert_tables_equal


def test_tuning_reuses_prepared_data_for_all_depths_and_best_model(spark, odd_dir):
    rows_scanned = spark.sparkContext.accumulator(0)
    noise_label = F.expr("pmod(xxhash64(id), 100)")

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    train_df, validation_df = (
        spec.load(spark, odd_dir).withColumn(LABEL, noise_label)
        for spec in (TRAIN_ROWS, TEST_ROWS)
    )
    best_model, _ = tune_boosted(
        train_df.mapInArrow(count_scanned_rows, train_df.schema),
        validation_df,
        depths=[3, 4],
        sizes=[1, 4],
    )
    assert rows_scanned.value == 2 * train_df.count()
    assert best_model.settings["n_trees"] == best_model.ensemble.getNumTrees == 1
    refitted_model = fit_boosted(
        train_df, settings=BoostingSettings(**best_model.settings)
    )
    assert_tables_equal(
        best_model.score_table(validation_df),
        refitted_model.score_table(validation_df),
        tolerance=0,
    )
