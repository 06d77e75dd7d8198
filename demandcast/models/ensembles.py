"""Summaries, hyperparameter tuning and evaluation for tree ensembles."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.columns import FORECAST, LABEL, NAIVE_FORECAST
from demandcast.functions.errors import forecast_error, rmse
from demandcast.models.formula import DEMAND_FORMULA, EmptyTrainingSetError
from demandcast.models.trees import (
    BoostingSettings,
    ForestSettings,
    TreeModel,
    cache_binned_training_rows,
    fit_staged_boosted_models,
    score_by_tree,
    prepare_training_rows,
)
from demandcast.session import run_concurrently, create_small_df
from demandcast.sources.folders import stage, staged

# Poisson(1) CDF: the probability that a large bootstrap sample contains a given row at most 0, 1, 2, ... times.
_POISSON_CDF = tuple(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
)

# The CDF scaled to the signed 64-bit range, for mapping a uniform hash to a Poisson count.
POISSON_HASH_BOUNDS = tuple(
    int((probability - 0.5) * 2**64) for probability in _POISSON_CDF
)


def ensemble_summary(model: TreeModel, scored_train_df: DataFrame) -> DataFrame:
    """Return one row per predictor with its importance, the model's size and the training RMSE."""
    (train_rmse,) = scored_train_df.agg(
        rmse(forecast_error(FORECAST, model.formula.label))
    ).first()
    size_stats = (
        model.fit_rows,
        model.settings["n_trees"],
        model.ensemble.totalNumNodes,
    )
    return create_small_df(
        scored_train_df.sparkSession,
        [
            (model.algorithm, predictor, importance, *size_stats, train_rmse)
            for predictor, importance in model.importances().items()
        ],
        "algorithm string, predictor string, importance double, fit_rows bigint, n_trees int, n_nodes bigint,"
        " train_rmse double",
    )


def error_curve(model: TreeModel, train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return a boosted model's training and test mean squared error after each boosting iteration."""
    spark = train_df.sparkSession
    error_tasks = [partial(model.error_by_trees, df) for df in (train_df, test_df)]
    n_test_rows, *curves = run_concurrently(
        spark, [model.formula.fittable(test_df).count, *error_tasks]
    )
    return create_small_df(
        spark,
        [
            (n, model.fit_rows, n_test_rows, *errors)
            for n, errors in enumerate(zip(*curves), start=1)
        ],
        "n_trees int, train_rows bigint, test_rows bigint, train_mse double, test_mse double",
    )


def tune_boosted(
    train_df: DataFrame,
    validation_df: DataFrame,
    depths: Sequence[int],
    sizes: Sequence[int],
) -> tuple[TreeModel, DataFrame]:
    """Grid-search depth and tree count, returning the model with the lowest validation error and one row per trial.

    A smaller model is a prefix of a larger one, so each depth is fitted once, and all fits share the cached training
    data. Ties are broken by lower depth, then fewer trees.
    """
    spark = train_df.sparkSession
    n_validation_rows = DEMAND_FORMULA.fittable(validation_df).count()
    if n_validation_rows == 0:
        raise EmptyTrainingSetError("no complete, labelled row is left to validate on")

    def evaluate_depth(depth: int) -> tuple[Callable[[int], TreeModel], list[float]]:
        get_model = fit_staged_boosted_models(
            binned, BoostingSettings(n_trees=max(sizes), max_depth=depth)
        )
        return get_model, get_model(max(sizes)).error_by_trees(validation_df)

    with cache_binned_training_rows(
        train_df, DEMAND_FORMULA, BoostingSettings.seed
    ) as binned:
        results_by_depth = dict(
            zip(
                depths,
                run_concurrently(
                    spark, [partial(evaluate_depth, depth) for depth in depths]
                ),
            )
        )
    grid = [
        (math.sqrt(errors[size - 1]), depth, size)
        for depth, (_, errors) in results_by_depth.items()
        for size in sizes
    ]
    _, best_depth, best_size = best_trial = min(grid)
    get_model, _ = results_by_depth[best_depth]
    best_model = get_model(best_size)
    return best_model, create_small_df(
        spark,
        [
            (
                *trial[1:],
                best_model.fit_rows,
                n_validation_rows,
                trial[0],
                trial == best_trial,
            )
            for trial in grid
        ],
        "max_depth int, n_trees int, fit_rows bigint, validation_rows bigint, validation_rmse double, chosen boolean",
    )


def _row_hash_sql(seed: int) -> str:
    """Return SQL for a deterministic, uniformly distributed 64-bit hash of the row's id and the seed."""
    return f"xxhash64(id, {seed})"


def _is_out_of_bag_sql(seed: int) -> str:
    return f"{_row_hash_sql(seed)} < {POISSON_HASH_BOUNDS[0]}L"


def bootstrap_weight(seed: int) -> Column:
    """Return each row's bootstrap sample weight, a Poisson count with mean 1."""
    return F.expr(
        " + ".join(
            f"int({_row_hash_sql(seed)} >= {bound}L)" for bound in POISSON_HASH_BOUNDS
        )
    )


def out_of_bag_error(
    rows: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Compute the error of a forest's first ``n_trees`` trees, scoring each row only with trees not trained on it.

    MLlib does not expose its bootstrap samples, so the trees are fitted in parallel on samples derived from hashed row
    ids. ``oob_rows`` counts the rows that are out-of-bag for at least one tree; ``naive_rmse`` uses the same rows.
    """
    train_df, _ = prepare_training_rows(rows, DEMAND_FORMULA, keep=["id"])
    with staged(train_df) as staged_df:
        return stage(_out_of_bag_curve(staged_df, settings))


def _out_of_bag_curve(train_df: DataFrame, settings: ForestSettings) -> DataFrame:
    seeds = {f"tree_{tree}": settings.seed + tree for tree in range(settings.n_trees)}
    hash_exprs = {name: _row_hash_sql(seed) for name, seed in seeds.items()}
    scored_df = score_by_tree(
        train_df, DEMAND_FORMULA, settings, hash_exprs, POISSON_HASH_BOUNDS
    )
    scored_df = scored_df.selectExpr("*", "0D AS total", "0 AS votes")
    for name, seed in seeds.items():
        updates = {
            "total": f"total + if({_is_out_of_bag_sql(seed)}, {name}, 0)",
            "votes": f"votes + int({_is_out_of_bag_sql(seed)})",
        }
        scored_df = scored_df.withColumns(
            {column: F.expr(sql) for column, sql in updates.items()}
        )
        scored_df = scored_df.withColumn(name, F.try_divide("total", "votes"))
    return (
        scored_df.selectExpr(
            LABEL,
            NAIVE_FORECAST,
            f"posexplode(array({', '.join(seeds)})) AS (place, {FORECAST})",
        )
        .groupBy(F.expr("place + 1 AS n_trees"))
        .agg(
            F.count("*").alias("fit_rows"),
            F.count(FORECAST).alias("oob_rows"),
            rmse(forecast_error(FORECAST)).alias("oob_rmse"),
            rmse(F.when(F.isnotnull(FORECAST), forecast_error(NAIVE_FORECAST))).alias(
                "naive_rmse"
            ),
        )
    )
