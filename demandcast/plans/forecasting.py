"""End-to-end jobs that turn trips into stored forecasts, plus compaction of published forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.columns import FORECAST, HORIZON, LABEL, ZONE
from demandcast.functions.clock import HOURS_PER_DAY, to_date, timestamp_ntz_literal
from demandcast.functions.errors import forecast_error, rmse
from demandcast.models.base import Model
from demandcast.models.families import get_model_family
from demandcast.models.linear import LINEAR
from demandcast.models.store import ModelStore
from demandcast.operators.accuracy import FORECAST_KEY, current_forecasts
from demandcast.operators.areas import (
    AREA_LEVELS,
    build_area_series,
    reconcile_forecasts,
)
from demandcast.operators.features import (
    FeatureSettings,
    build_clean_series,
    lag_features,
    build_training_rows,
)
from demandcast.operators.series import HourlySeries
from demandcast.operators.splits import TEST, TRAIN, split_train_test, union_splits
from demandcast.plans.modelling import TEST_SCORES_TABLE, TRAIN_SCORES_TABLE
from demandcast.plans.preparation import (
    LAG_TABLE,
    SERIES_TABLE,
    TRAINING_TABLE,
    read_trips,
    stored_series,
    write_series,
)
from demandcast.plans.recipes import build, is_up_to_date, compute_build_fingerprint
from demandcast.session import run_concurrently
from demandcast.sources.folders import stage
from demandcast.sources.inputs import (
    ISSUED_FORECASTS,
    ZONES,
    Source,
    fingerprint_source,
)
from demandcast.sources.outputs import destination
from demandcast.sources.table import Table


def trips_to_forecasts(
    spark: SparkSession,
    trips: Source,
    output: str,
    cutoff: datetime,
    horizon: int = HORIZON,
    family: str = LINEAR,
) -> DataFrame:
    """Run the full pipeline for the overall series: count, impute, add lags, split, fit, save the model and score.

    Each stage is stored with a fingerprint of its input files and arguments. A rerun skips the stages whose fingerprint
    still matches, so it resumes after a failure but never reuses stale output.
    """
    fit = get_model_family(family).fit
    settings = FeatureSettings(horizon)
    store = ModelStore(spark, output)
    data_fingerprint = compute_build_fingerprint(
        fingerprint_source(spark, trips), settings
    )
    model_fingerprint = compute_build_fingerprint(
        data_fingerprint, cutoff.isoformat(), family
    )

    hourly_table = Table(spark, output, SERIES_TABLE)
    if not is_up_to_date(hourly_table, data_fingerprint):
        series = HourlySeries.from_events(read_trips(spark, trips))
        write_series(
            series, horizon, hourly_table, output, notes={"recipe": data_fingerprint}
        )
    get_series = cache(partial(stored_series, hourly_table))
    training_df = build(
        Table(spark, output, TRAINING_TABLE),
        data_fingerprint,
        lambda: build_training_rows(get_series(), settings),
    )
    train_df, test_df = split_train_test(training_df, cutoff, horizon)

    def fit_and_save_model() -> None:
        if not store.has_key(model_fingerprint):
            store.save(fit(train_df), key=model_fingerprint)

    lag_table = Table(spark, output, LAG_TABLE)
    run_concurrently(
        spark,
        [
            fit_and_save_model,
            partial(
                build,
                lag_table,
                data_fingerprint,
                lambda: lag_features(get_series(), settings),
            ),
        ],
    )
    model = store.load(key=model_fingerprint).model

    def write_scores(df: DataFrame, table_name: str) -> DataFrame:
        scored_df = model.score(df).select("id", "pickup_datetime", LABEL, FORECAST)
        return build(
            Table(spark, output, table_name), model_fingerprint, lambda: scored_df
        )

    score_dfs = run_concurrently(
        spark,
        [
            partial(write_scores, train_df, TRAIN_SCORES_TABLE),
            partial(write_scores, test_df, TEST_SCORES_TABLE),
        ],
    )
    return union_splits(*score_dfs).select(
        "id", "split", "pickup_datetime", LABEL, FORECAST
    )


def publish_zone_tables(
    spark: SparkSession,
    trips: Source,
    output: str,
    cutoff: datetime,
    horizon: int = HORIZON,
    family: str = LINEAR,
    series_table: str = f"table:{SERIES_TABLE}",
    training_table: str = f"table:{TRAINING_TABLE}",
    train_scores: str = f"table:{TRAIN_SCORES_TABLE}",
    test_scores: str = f"table:{TEST_SCORES_TABLE}",
) -> DataFrame:
    """Publish per-zone series, training rows and scores, to the catalog by default, for downstream SQL queries.

    Returns a summary of the published tables per zone and date: row counts for each table, total pickups and RMSE.
    """

    def publish(table_name: str, df: DataFrame) -> DataFrame:
        return destination(spark, output, table_name).replace(df).read()

    fit = get_model_family(family).fit
    settings = FeatureSettings(horizon)
    series = HourlySeries.from_events(read_trips(spark, trips, by=ZONE), by=ZONE)
    data_outputs = (series_table, build_clean_series(series, horizon)), (
        training_table,
        build_training_rows(series, settings),
    )
    hourly_df, training_df = run_concurrently(
        spark, [partial(publish, *args) for args in data_outputs]
    )
    train_df, test_df = split_train_test(training_df, cutoff, horizon)
    model, key_cols = fit(train_df), [*ZONE, "id"]
    score_outputs = (train_scores, model.score_table(train_df, key_cols)), (
        test_scores,
        model.score_table(test_df, key_cols),
    )
    scores_df = union_splits(
        *run_concurrently(spark, [partial(publish, *args) for args in score_outputs])
    )

    group_cols = [*ZONE, "pickup_date"]
    scores_by_day = scores_df.join(
        training_df.select(*key_cols, "pickup_date"), key_cols
    ).groupBy(*group_cols)
    split_counts = {
        f"{split}_scores": F.count_if(F.col("split") == split)
        for split in (TRAIN, TEST)
    }
    summary_dfs = [
        hourly_df.groupBy(*group_cols).agg(
            F.count("*").alias("series_rows"), F.sum("pickups").alias("pickups")
        ),
        training_df.groupBy(*group_cols).agg(F.count("*").alias("training_rows")),
        scores_by_day.agg(
            *[expr.alias(name) for name, expr in split_counts.items()],
            rmse(forecast_error(FORECAST)).alias("rmse"),
        ),
    ]
    return reduce(
        partial(DataFrame.join, on=group_cols, how="left"), summary_dfs
    ).fillna(0, ["training_rows", *split_counts])


def _is_future_target(series: HourlySeries) -> Column:
    return F.col("target_pickup_datetime") > timestamp_ntz_literal(
        series.calendar.last_hour
    )


def _forecast_future_hours(
    series: HourlySeries, model: Model, settings: FeatureSettings
) -> DataFrame:
    recent_series = series.on(
        series.calendar.dates[-(settings.horizon // HOURS_PER_DAY + 2) :]
    )
    return model.score(
        build_training_rows(recent_series, settings).filter(_is_future_target(series))
    )


def forecast_next_hours(
    spark: SparkSession,
    trips: Source,
    output: str,
    by: Sequence[str] = ZONE,
    horizon: int = HORIZON,
    family: str = LINEAR,
    forecast_table: str = "zone_forecasts",
) -> DataFrame:
    """Fit and save one model on all zones, and upsert each zone's forecasts for the hours after the data ends."""
    fit = get_model_family(family).fit
    settings = FeatureSettings(horizon)
    series = HourlySeries.from_events(read_trips(spark, trips, by=by), by=by)
    model = fit(build_training_rows(series, settings))
    ModelStore(spark, output).save(model)

    forecasts = _forecast_future_hours(series, model, settings)
    table = Table(
        spark, output, forecast_table, partition_by=to_date("target_pickup_datetime")
    )
    key_cols = [*by, "target_pickup_datetime"]
    table.upsert(
        forecasts.select(*by, "pickup_datetime", "target_pickup_datetime", FORECAST),
        key_cols,
    )
    return table.read().filter(_is_future_target(series))


def forecast_areas(
    spark: SparkSession,
    trips: Source,
    zones: Source,
    output: str,
    horizon: int = HORIZON,
    family: str = LINEAR,
    forecast_table: str = "area_forecasts",
) -> DataFrame:
    """Forecast the next hours by zone, by district and overall, then reconcile the levels to add up and upsert them.

    Each level has its own model, whose unreconciled forecast is kept as ``base_pickups``.
    """
    fit = get_model_family(family).fit
    settings = FeatureSettings(horizon)
    zone_series = HourlySeries.from_events(read_trips(spark, trips, by=ZONE), by=ZONE)
    area_series = build_area_series(
        zone_series, ZONES.read(spark, zones, needed=["zone_id", "district"])
    )

    def forecast_level(level: str) -> DataFrame:
        return _forecast_future_hours(
            area_series[level],
            fit(build_training_rows(area_series[level], settings)),
            settings,
        )

    base_df = reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, [partial(forecast_level, level) for level in AREA_LEVELS]
        ),
    )
    table = Table(
        spark, output, forecast_table, partition_by=to_date("target_pickup_datetime")
    )
    table.upsert(
        reconcile_forecasts(stage(base_df)), ["level", "area", "target_pickup_datetime"]
    )
    return table.read().filter(_is_future_target(zone_series))


def compact_forecasts(
    spark: SparkSession,
    issued: Source,
    output: str,
    forecast_table: str = "current_forecasts",
) -> DataFrame:
    """Upsert the latest forecast for each model, zone and target time from the append-only log into a table."""
    table = Table(
        spark, output, forecast_table, partition_by=to_date("target_pickup_datetime")
    )
    return table.upsert(
        current_forecasts(ISSUED_FORECASTS.read(spark, issued)), FORECAST_KEY
    ).read()
