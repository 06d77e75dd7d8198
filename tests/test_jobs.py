"""Test the tables that batch jobs write and how the jobs behave when rerun or interrupted."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from demandcast.cli import BATCH_JOBS, STREAM_JOBS, build_parser, main
from demandcast.models.keyed_store import KeyedModelStore
from demandcast.plans import forecasting, modelling, preparation
from demandcast.plans.reports import get_report_table
from demandcast.sources.inputs import (
    ISSUED_FORECASTS,
    SAVED_MODELS,
    TEST_ROWS,
    TRAIN_ROWS,
    TRIPS,
    SchemaError,
)
from demandcast.sources.table import MissingTableError, Table
from tests.compare import assert_tables_equal, run_expected_query, to_spark
from tests.made_up import HOUR, odd_tables

CUTOFF = datetime(2013, 3, 22)


@pytest.fixture
def train(spark, odd_dir):
    return TRAIN_ROWS.load(spark, odd_dir)


@pytest.fixture
def test_rows(spark, odd_dir):
    return TEST_ROWS.load(spark, odd_dir)


def _get_table_versions(spark, output: str) -> dict[str, int]:
    return {
        path.parent.name: Table(spark, path.parent).version().number
        for path in Path(output).glob("*/_versions")
    }


def test_training_table_is_built_from_stored_series(
    spark, odd_dir, output, stop_before
):
    with pytest.raises(MissingTableError):
        preparation.build_training_table(spark, output)
    stop_before("pickups_train")
    with pytest.raises(InterruptedError):
        preparation.build_training_table(spark, output, TRIPS.path_in(odd_dir))
    assert_tables_equal(
        preparation.build_training_table(spark, output),
        run_expected_query("build_training_table", odd_dir),
    )
    assert_tables_equal(
        Table(spark, output, "pickups_by_hour_lag").read(),
        run_expected_query("lag_features", odd_dir),
    )
    assert_tables_equal(
        get_report_table(spark, output, "incomplete_days").read(),
        run_expected_query("incomplete_days_audit", odd_dir),
    )
    assert_tables_equal(
        get_report_table(spark, output, "zero_hours").read(),
        run_expected_query("zero_hours_report", odd_dir),
    )
    assert _get_table_versions(spark, output)["pickups_by_hour"] == 1


def test_rejects_timezone_aware_pickup_timestamps(spark, odd_dir, output):
    tz_aware_df = TRIPS.load(spark, odd_dir).withColumn(
        "pickup_datetime", F.col("pickup_datetime").cast("timestamp")
    )
    with pytest.raises(
        SchemaError, match="pickup_datetime is timestamp, not timestamp_ntz"
    ):
        preparation.build_hourly_series(spark, tz_aware_df, output)


def test_time_column_keys_horizon_and_lag_counts_are_configurable(
    spark, odd_dir, output
):
    events_df = TRIPS.load(spark, odd_dir).selectExpr(
        "pickup_datetime AS `seen at`", "string(zone_id) AS `the area`", "true AS paid"
    )
    key_columns = ["the area", "paid"]
    training_df = preparation.build_zone_training_table(
        spark, events_df, output, "seen at", key_columns, 24, hour_lags=30, date_lags=0
    )
    assert training_df.columns[-2:] == ["pickups_hour_lag_30", "target_pickups"]
    labels_df = to_spark(
        spark, run_expected_query("multi_horizon_labels", odd_dir)
    ).filter("horizon = 24")
    common_columns = ["pickup_datetime", "target_pickup_dw", "target_pickups"]
    assert_tables_equal(
        training_df.selectExpr("bigint(`the area`) AS zone_id", *common_columns),
        labels_df.select("zone_id", *common_columns),
    )


def test_split_tables_keep_all_columns_and_exclude_gap_rows(spark, train, output):
    split_df = preparation.split_by_time(spark, train, output, CUTOFF, horizon=7)
    for split in ("train", "test"):
        assert_tables_equal(
            Table(spark, output, f"split_{split}").read(),
            split_df.filter(F.col("split") == split).drop("split"),
        )
    gap_bounds = (
        split_df.filter("split = 'gap'")
        .agg(F.min("pickup_datetime"), F.max("pickup_datetime"))
        .first()
    )
    assert tuple(gap_bounds) == (CUTOFF - 7 * HOUR, CUTOFF - HOUR)


def test_every_row_is_either_clean_or_quarantined_once(spark, train, test_rows, output):
    problems_df = modelling.validate_model_input(spark, train, test_rows, output)
    for split, input_df in (("train", train), ("test", test_rows)):
        clean_df, quarantined_df = (
            Table(spark, output, f"{prefix}_{split}").read()
            for prefix in ("clean", "quarantined")
        )
        assert_tables_equal(clean_df.union(quarantined_df.drop("problems")), input_df)
        assert_tables_equal(
            quarantined_df.select("id"),
            problems_df.filter(F.col("split") == split).select("id").distinct(),
        )


def test_model_store_keeps_first_model_per_key_and_is_idempotent(
    spark, odd_dir, output
):
    requests_df = SAVED_MODELS.load(spark, odd_dir)
    store = KeyedModelStore(spark, output)
    outcomes_df = modelling.save_models_by_key(spark, requests_df, output)
    assert (
        store.models.read()
        .select(*requests_df.columns)
        .exceptAll(requests_df)
        .isEmpty()
    )
    rejected_df = outcomes_df.filter("status != 'stored'").select("model_id", "status")
    assert_tables_equal(store.refused.read().select(*rejected_df.columns), rejected_df)
    versions_before = _get_table_versions(spark, output)
    store.save(requests_df)
    assert _get_table_versions(spark, output) == versions_before
    year_earlier = F.expr("saved_at - INTERVAL 1 YEAR")
    backdated_df = requests_df.withColumns(
        {"model_id": -F.col("model_id") - 1, "saved_at": year_earlier}
    )
    assert (
        modelling.save_models_by_key(spark, backdated_df, output)
        .filter("status = 'stored'")
        .isEmpty()
    )


def test_pipeline_resumes_and_rebuilds_stale_stages(
    spark, tmp_path, output, stop_before
):
    def run_pipeline(**options):
        return forecasting.trips_to_forecasts(
            spark, str(path), output, **{"cutoff": CUTOFF, **options}
        )

    def run_and_get_rebuilt_tables(**options) -> set[str]:
        versions_before = _get_table_versions(spark, output)
        run_pipeline(**options)
        return {
            name
            for name, version in _get_table_versions(spark, output).items()
            if version != versions_before.get(name)
        }

    path = tmp_path / "trips.parquet"
    trips = odd_tables()[TRIPS.name]
    pq.write_table(trips, path)
    stop_before("models/_versions")
    with pytest.raises(InterruptedError):
        run_pipeline()
    model_tables = {"models", "pickups_score_train", "pickups_score_test"}
    all_tables = model_tables | {
        "pickups_by_hour",
        "pickups_by_hour_lag",
        "pickups_train",
    }
    assert run_and_get_rebuilt_tables() == model_tables
    assert run_and_get_rebuilt_tables() == set()
    assert run_and_get_rebuilt_tables(cutoff=CUTOFF + HOUR) == model_tables
    assert run_and_get_rebuilt_tables(horizon=6) == all_tables
    pq.write_table(trips.slice(1), path)
    assert run_and_get_rebuilt_tables(horizon=6) == all_tables


def test_forecast_compaction_picks_up_new_rows_and_is_idempotent(
    spark, odd_dir, output
):
    forecasts_df = ISSUED_FORECASTS.load(spark, odd_dir)
    forecasting.compact_forecasts(
        spark,
        forecasts_df.filter("scored_at < TIMESTAMP_NTZ '2013-03-28 12:00:00'"),
        output,
    )
    for _ in range(2):
        assert_tables_equal(
            forecasting.compact_forecasts(spark, forecasts_df, output),
            run_expected_query("compact_issued_forecasts", odd_dir),
        )
    assert _get_table_versions(spark, output) == {"current_forecasts": 2}


def test_cli_runs_end_to_end_from_trips_to_scores(spark, odd_dir, output, capsys):
    main(
        [
            "build-training-table",
            "--trips",
            TRIPS.path_in(odd_dir),
            "--output",
            output,
            "--horizon",
            "3",
        ]
    )
    main(
        [
            "split-by-time",
            "--rows",
            f"{output}/pickups_train",
            "--output",
            output,
            "--cutoff",
            "2013-03-22",
        ]
    )
    main(
        [
            "train-and-store",
            "--train",
            f"{output}/split_train",
            "--store",
            output,
            "--family",
            "linear",
        ]
    )
    scoring_args = [
        "score-with-stored-model",
        "--query",
        "SELECT * FROM recent",
        "--store",
        output,
        "--output",
        output,
    ]
    main(["--view", f"recent={output}/split_test", *scoring_args])
    main(["show", "--table", f"{output}/pickups_score_test"])
    assert "forecasted_pickups" in capsys.readouterr().out
    assert_tables_equal(
        *[
            Table(spark, output, name).read().select("id")
            for name in ("pickups_score_test", "split_test")
        ]
    )


@pytest.mark.parametrize("job", [*BATCH_JOBS, *STREAM_JOBS])
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
    assert "options:" in capsys.readouterr().out
