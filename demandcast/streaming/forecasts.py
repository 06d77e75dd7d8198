"""Streaming jobs for scoring, model retraining and forecast error tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandcast.columns import ZONE
from demandcast.functions.clock import to_date
from demandcast.models.base import Model
from demandcast.models.families import get_model_family
from demandcast.models.formula import DEMAND_FORMULA, EmptyTrainingSetError
from demandcast.models.linear import LINEAR, LinearModel
from demandcast.models.store import ModelStore, StoredModel
from demandcast.operators.accuracy import get_timely_forecasts, join_actuals
from demandcast.operators.counts import count_by_hour
from demandcast.plans.incremental import get_count_table
from demandcast.session import run_concurrently
from demandcast.sources.inputs import ISSUED_FORECASTS
from demandcast.sources.table import BatchId, Table
from demandcast.streaming.batches import POLL_SECONDS, for_each_batch

LIVE_SCORES_TABLE = "live_scores"
FORECAST_ERRORS_TABLE = "forecast_errors"


def stream_scores(
    rows: DataFrame, store: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Score incoming rows and append each forecast exactly once, with the ``model_version`` that produced it.

    Each batch uses the latest model in the store, so saving a new model hot-swaps it without a restart.
    """
    model_store, scores_table = ModelStore(rows.sparkSession, store), Table(
        rows.sparkSession, output, LIVE_SCORES_TABLE
    )
    active_model: StoredModel = model_store.load()

    def score_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        nonlocal active_model
        if model_store.newest_version() != active_model.version:
            active_model = model_store.load()
        scored_df = active_model.model.score_table(batch_df).selectExpr(
            "*", f"{active_model.version}L AS model_version"
        )
        scores_table.append(scored_df, batch_id).compact()

    return for_each_batch(rows, output, LIVE_SCORES_TABLE, score_batch, every)


def stream_training(
    labelled: DataFrame, store: str, family: str = LINEAR, every: str | None = None
) -> StreamingQuery:
    """Save a new model, fitted on all rows so far, after each batch that contains a complete, labelled row.

    The linear model is updated incrementally from the latest stored model without rereading earlier rows. Other
    families are refitted on the full training history, which is kept in the model store directory.
    """
    fit = get_model_family(family).fit
    model_store = ModelStore(labelled.sparkSession, store)
    history_table = Table(labelled.sparkSession, store, "labelled_history")

    def refit_model(
        batch_df: DataFrame, batch_id: BatchId, latest_model: Model | None
    ) -> Model:
        if family != LINEAR:
            return fit(
                history_table.append(DEMAND_FORMULA.fittable(batch_df), batch_id)
                .compact()
                .read()
            )
        if latest_model is not None and not isinstance(latest_model, LinearModel):
            raise ValueError(
                f"the newest model in {store} is {latest_model.algorithm}, so it can't be extended"
            )
        return latest_model.extended_by(batch_df) if latest_model else fit(batch_df)

    def train_on_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if model_store.has_taken(batch_id):
            return
        latest_model = (
            model_store.load().model if model_store.newest_version() else None
        )
        try:
            model = refit_model(batch_df, batch_id, latest_model)
        except EmptyTrainingSetError:
            return
        if latest_model is None or (model.algorithm, model.fit_rows) != (
            latest_model.algorithm,
            latest_model.fit_rows,
        ):
            model_store.save(model, batch=batch_id)

    return for_each_batch(
        labelled.select(*DEMAND_FORMULA.columns),
        store,
        "training",
        train_on_batch,
        every,
    )


def stream_retrain_and_swap(
    labelled: DataFrame,
    rows: DataFrame,
    output: str,
    family: str = LINEAR,
    every: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Run training and scoring concurrently, sharing only the model store so that a slow fit never blocks scoring.

    Scoring starts once the first model is available. If it fails to start, training is stopped. Returns both queries.
    """
    training_query = stream_training(labelled, output, family, every)
    model_store = ModelStore(rows.sparkSession, output)
    try:
        while not model_store.newest_version() and not training_query.awaitTermination(
            POLL_SECONDS
        ):
            continue
        return training_query, stream_scores(rows, output, output, every)
    except BaseException:
        training_query.stop()
        raise


def stream_forecast_errors(
    issued: DataFrame, trips: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Join each timely forecast to the running pickup count for its target hour, regardless of arrival order."""
    spark = trips.sparkSession
    actuals_table = get_count_table(spark, output, "actual_hourly_counts")
    errors_table = Table(
        spark,
        output,
        FORECAST_ERRORS_TABLE,
        partition_by=to_date("target_pickup_datetime"),
    )

    def update_errors(batch_df: DataFrame, batch_id: BatchId) -> None:
        errors_version = errors_table.version()
        if errors_version.has_taken(batch_id):
            return
        forecasts_df = batch_df.filter(F.isnotnull("model_name")).select(
            *ISSUED_FORECASTS.columns
        )
        _, forecast_dates = run_concurrently(
            spark,
            [
                lambda: actuals_table.accumulate(
                    count_by_hour(batch_df, by=ZONE), {"pickups": F.sum}, batch_id
                ),
                lambda: errors_table.partitions_of(forecasts_df),
            ],
        )
        changed_actuals_dates = actuals_table.partitions_changed_since(
            errors_version.notes.get("actuals", 0)
        )
        affected_dates = set(forecast_dates) | (
            set(changed_actuals_dates) & set(errors_version.folders)
        )
        if errors_version.folders:
            forecasts_df = forecasts_df.unionByName(
                errors_table.read(affected_dates).select(*ISSUED_FORECASTS.columns)
            )
        errors_df = join_actuals(
            get_timely_forecasts(forecasts_df), actuals_table.read(affected_dates)
        )
        errors_table.replace(
            errors_df,
            affected_dates,
            batch_id,
            notes={"actuals": actuals_table.version().number},
        )

    combined_df = issued.unionByName(
        trips.select(*ZONE, "pickup_datetime"), allowMissingColumns=True
    )
    return for_each_batch(
        combined_df, output, FORECAST_ERRORS_TABLE, update_errors, every
    )
