"""Per-market gradient-boosted models.

All markets use the same algorithm. Most are fitted many to a task, while very large ones are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.columns import FORECAST, LABEL, MARKET
from demandcast.functions.clock import to_date
from demandcast.models import flat_trees
from demandcast.models.flat_trees import (
    FLAT_TREES_TYPE,
    FlatTrees,
    QuantizationGrid,
    TrainingBlock,
    LevelSplit,
)
from demandcast.models.formula import DEMAND_FORMULA
from demandcast.models.market_linear import MIN_TRAINING_DATES
from demandcast.models.trees import BoostingSettings
from demandcast.operators import summaries
from demandcast.operators.skew import SALT_COL, HotKeys
from demandcast.operators.summaries import (
    SUMMARY_SCHEMA,
    Summariser,
    to_matrix,
    to_struct,
)
from demandcast.session import choose_num_partitions
from demandcast.sources.folders import staged

_MODEL_SCHEMA = f"{MARKET} bigint, fit_rows bigint, trees {FLAT_TREES_TYPE}"
_SCORE_SCHEMA = (
    f"id bigint, {MARKET} bigint, {LABEL} bigint, fit_rows bigint, {FORECAST} double"
)

# One task can train on this many rows in seconds using about 200 MB. That is nearly 30 years of a market's hourly data.
MAX_SINGLE_TASK_ROWS = 250_000

_MIN_ROWS_PER_TASK = 1_000
_MAX_ROWS_PER_TASK = 500_000

# Checkpoint interval for distributed training. Rows are written with their residuals after this many trees, so each
# pass replays only the splits since the last checkpoint.
_TREES_PER_WRITE = 5


def _build_model_row(market: int, fit_rows: int, trees: FlatTrees) -> pa.Table:
    return pa.table(
        {
            MARKET: [market],
            "fit_rows": [fit_rows],
            "trees": to_struct(trees.to_record()),
        }
    )


def _fit_single_task(
    indexed_df: DataFrame, settings: BoostingSettings, least_dates: int
) -> DataFrame:
    def fit_market(rows: pa.Table) -> pa.Table:
        if pc.count_distinct(rows["pickup_date"]).as_py() < least_dates:
            return pa.table({})
        matrix = to_matrix(rows.select(DEMAND_FORMULA.columns).columns)
        trees = flat_trees.grow(
            matrix[:, :-1], matrix[:, -1], len(DEMAND_FORMULA.factors), settings
        )
        return _build_model_row(rows[MARKET][0].as_py(), len(matrix), trees)

    return indexed_df.groupBy(MARKET).applyInArrow(fit_market, _MODEL_SCHEMA)


def _bin_batches(
    grids: Mapping[int, QuantizationGrid], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for market, matrix in summaries.iter_group_matrices(batches):
        yield summaries.serialize_summaries(
            {market: tuple(TrainingBlock.on(grids[market], matrix))}
        )


def _apply_splits(
    splits: Mapping[int, Sequence[LevelSplit]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for market, block in summaries.deserialize_summaries(batches):
        yield summaries.serialize_summaries(
            {
                market: tuple(
                    reduce(TrainingBlock.after, splits[market], TrainingBlock(*block))
                )
            }
        )


def _histogram(
    splits: Mapping[int, Sequence[LevelSplit]], depth: int, market: int, part: tuple
) -> np.ndarray:
    return reduce(TrainingBlock.after, splits[market], TrainingBlock(*part)).histogram(
        depth
    )


def _fit_distributed(
    indexed_df: DataFrame, settings: BoostingSettings, num_partitions: int
) -> DataFrame:
    """Fit a few large markets together, aggregating all their histograms in one pass per level of each tree."""
    profiler = Summariser(flat_trees.profile, flat_trees.merge_profiles)
    profiles = summaries.collect_summaries(
        indexed_df, F.col(MARKET), DEMAND_FORMULA.columns, profiler
    )
    grids = {
        market: QuantizationGrid.of(profile, len(DEMAND_FORMULA.factors))
        for market, profile in profiles.items()
    }
    repartitioned_df = indexed_df.select(MARKET, *DEMAND_FORMULA.columns).repartition(
        num_partitions
    )
    blocks_df, splits = repartitioned_df.mapInArrow(
        partial(_bin_batches, grids), SUMMARY_SCHEMA
    ), {market: [] for market in grids}
    with ExitStack() as checkpoint_stack:
        for n_fitted_trees in range(0, settings.n_trees, _TREES_PER_WRITE):
            with checkpoint_stack.pop_all():
                blocks_df = checkpoint_stack.enter_context(staged(blocks_df))
            new_splits = {market: [] for market in grids}
            for depth in [*range(settings.max_depth)] * min(
                _TREES_PER_WRITE, settings.n_trees - n_fitted_trees
            ):
                for market, histogram in summaries.collect_sums(
                    blocks_df, partial(_histogram, new_splits, depth)
                ).items():
                    new_splits[market].append(
                        flat_trees.choose_split(histogram, grids[market], settings)
                    )
            splits = {market: splits[market] + new_splits[market] for market in grids}
            blocks_df = blocks_df.mapInArrow(
                partial(_apply_splits, new_splits), SUMMARY_SCHEMA
            )
    model_rows = [
        _build_model_row(
            market_id, grid.n_rows, flat_trees.assemble_trees(grid, splits[market_id])
        )
        for market_id, grid in grids.items()
    ]
    return indexed_df.sparkSession.createDataFrame(pa.concat_tables(model_rows))


def fit_market_boosted(
    rows: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    least_dates: int = MIN_TRAINING_DATES,
    in_task_rows: int = MAX_SINGLE_TASK_ROWS,
) -> DataFrame:
    """Fit a model for each market whose complete, labelled rows cover at least ``least_dates`` distinct dates.

    Returns one row per fitted market, with ``fit_rows`` and ``trees``. A market that exceeds both ``in_task_rows`` and
    one task's share of the rows is treated as a hot key and trained across many tasks. The number of such markets is
    bounded by the cluster's parallelism, and each gets exactly the same trees as a single-task fit would produce.
    """
    indexed_df = DEMAND_FORMULA.indexed(DEMAND_FORMULA.fittable(rows)).select(
        MARKET, to_date("pickup_datetime").alias("pickup_date"), *DEMAND_FORMULA.columns
    )
    hot_keys = HotKeys.find(rows, [MARKET], least=in_task_rows)
    num_partitions = choose_num_partitions(
        rows.sparkSession, rows.count(), _MIN_ROWS_PER_TASK, _MAX_ROWS_PER_TASK
    )
    models_df = _fit_single_task(
        indexed_df.filter(~hot_keys.is_hot()).repartition(num_partitions, MARKET),
        settings,
        least_dates,
    )

    date_counts_df = (
        indexed_df.filter(hot_keys.is_hot())
        .groupBy(MARKET)
        .agg(F.count_distinct("pickup_date"))
    )
    if eligible_markets := [
        market for market, n_dates in date_counts_df.collect() if n_dates >= least_dates
    ]:
        models_df = models_df.unionByName(
            _fit_distributed(
                indexed_df.filter(F.col(MARKET).isin(eligible_markets)),
                settings,
                num_partitions,
            )
        )
    return models_df


def _score_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score batches sorted by market, where each market's model row, if any, precedes its data rows."""
    model_market, fit_rows, trees = None, 0, None
    for batch in batches:
        markets = batch[MARKET].to_numpy()
        predictors = to_matrix(batch.select(DEMAND_FORMULA.predictors).columns)
        is_model = batch["fit_rows"].is_valid().to_numpy(zero_copy_only=False)
        is_complete = ~np.isnan(predictors).any(axis=1)
        fit_row_counts = np.zeros(len(markets), np.int64)
        forecasts = np.full(len(markets), np.nan)
        for group_idx in np.split(
            np.arange(len(markets)), np.flatnonzero(markets[1:] != markets[:-1]) + 1
        ):
            first_idx = group_idx[0]
            if is_model[first_idx]:
                model_market = markets[first_idx]
                fit_rows = batch["fit_rows"][first_idx].as_py()
                trees = FlatTrees.from_record(
                    {
                        name: field.values
                        for name, field in batch["trees"][first_idx].items()
                    }
                )
            if markets[first_idx] == model_market:
                complete_idx = group_idx[is_complete[group_idx]]
                fit_row_counts[group_idx], forecasts[complete_idx] = (
                    fit_rows,
                    trees.predict(predictors[complete_idx]),
                )
        scored_batch = batch.select(["id", MARKET, LABEL]).append_column(
            "fit_rows", pa.array(fit_row_counts)
        )
        yield scored_batch.append_column(
            FORECAST, pa.array(forecasts, mask=np.isnan(forecasts))
        ).filter(~is_model)


def score_market_boosted(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Score each row with its market's model. If the market has no model, ``fit_rows`` is 0 and the forecast is null.

    A join would copy the whole ensemble onto every row. Instead, each model is shuffled to the partitions that hold
    its market's rows and sorted ahead of them, so they can be scored in one streaming pass.
    """
    hot_keys = HotKeys.find(rows, [MARKET])
    num_partitions = choose_num_partitions(
        rows.sparkSession, rows.count(), _MIN_ROWS_PER_TASK, _MAX_ROWS_PER_TASK
    )
    return (
        hot_keys.split(
            DEMAND_FORMULA.indexed(rows).select("id", MARKET, *DEMAND_FORMULA.columns),
            unique="id",
        )
        .unionByName(hot_keys.copy(models), allowMissingColumns=True)
        .repartition(num_partitions, MARKET, SALT_COL)
        .sortWithinPartitions(MARKET, F.asc_nulls_last("fit_rows"))
        .mapInArrow(_score_sorted_batches, _SCORE_SCHEMA)
    )
