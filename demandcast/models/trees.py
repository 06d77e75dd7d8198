"""Gradient-boosted trees and random forests, trained on pooled rows and exposed as MLlib models."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.columns import FORECAST
from demandcast.models.base import Model
from demandcast.models.binned_rows import (
    BinnedRows,
    bin_rows,
    bootstrap_counts,
    cached_bins,
    build_column_blocks,
    find_bin_thresholds,
    kept,
)
from demandcast.models.candidates import make_predictor_sampler
from demandcast.models.formula import DEMAND_FORMULA, Formula, EmptyTrainingSetError
from demandcast.models.pooled_trees import TreeGrower, to_mllib_ensemble
from demandcast.models.tree_forecasts import ArrayEnsemble
from demandcast.session import choose_num_partitions, run_concurrently
from demandcast.sources import folders

BOOSTED = "boosted"
FOREST = "forest"

# Maximum number of quantile bins per numeric predictor, giving at most BINS - 1 thresholds.
BINS = 32

_FEATURES_COL = "_features"
_LABEL_COL = "_label"

# Training runs hundreds of short passes, so each task needs enough rows to amortize its startup overhead.
_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 1_000_000
_MAX_BINNED_ROWS_PER_TASK = 4_000_000
_MAX_CACHED_SAMPLES = 4


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Defaults to 50 trees of depth 6, with squared loss and at least two rows per split."""

    n_trees: int = 50
    max_depth: int = 6
    learning_rate: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each split considers a third of the predictors."""

    n_trees: int = 20
    max_depth: int = 10
    min_leaf_rows: int = 5
    seed: int = 42


def _encode_predictors(formula: Formula) -> list[Column]:
    """Encode the predictors as doubles, replacing nulls with 0."""
    return [
        F.expr(f"coalesce(double({input_sql}), 0D)") for input_sql in formula.inputs_sql
    ]


def _features(formula: Formula) -> Column:
    """Assemble the predictors into a feature vector whose metadata marks the factors as nominal."""
    nominal = [
        {"idx": idx, "num_vals": len(factor.levels)}
        for idx, factor in enumerate(formula.factors)
    ]
    numeric = [{"idx": idx} for idx in range(len(nominal), len(formula.predictors))]
    metadata = {
        "ml_attr": {
            "num_attrs": len(formula.predictors),
            "attrs": {"nominal": nominal, "numeric": numeric},
        }
    }
    return array_to_vector(F.array(_encode_predictors(formula))).alias(
        _FEATURES_COL, metadata=metadata
    )


def _add_features_and_label(rows: DataFrame, formula: Formula) -> DataFrame:
    return rows.select(
        "*", _features(formula), F.col(formula.label).cast("double").alias(_LABEL_COL)
    )


@dataclass(frozen=True, eq=False)
class TreeModel(Model):
    """A fitted gradient-boosted or random forest model."""

    ensemble: GBTRegressionModel | RandomForestRegressionModel

    @cached_property
    def _routed(self) -> ArrayEnsemble:
        return ArrayEnsemble.of(self.ensemble, self.formula)

    def score(self, rows: DataFrame, output: str = FORECAST) -> DataFrame:
        total = self._routed.total(_encode_predictors(self.formula))
        forecast = (
            total
            if isinstance(self.ensemble, GBTRegressionModel)
            else total / len(self._routed.trees)
        )
        return rows.withColumn(output, F.when(self.formula.is_complete(), forecast))

    def importances(self) -> dict[str, float]:
        """Return feature importances: each predictor's share of the squared-error reduction from splits."""
        return dict(
            zip(
                self.formula.predictors,
                self.ensemble.featureImportances.toArray().tolist(),
            )
        )

    def error_by_trees(self, rows: DataFrame) -> list[float | None]:
        """Compute a boosted model's MSE on the complete, labelled rows after each tree, in a single pass."""
        mse_by_tree = dict(
            self._routed.mean_squared_errors(
                self.formula.fittable(rows), self.formula
            ).collect()
        )
        return [
            mse_by_tree.get(tree_idx) for tree_idx in range(len(self._routed.trees))
        ]

    def save_parameters(self, folder: str) -> dict:
        self.ensemble.save(folders.join(folder, "ensemble"))
        return {"boosted": isinstance(self.ensemble, GBTRegressionModel)}

    @classmethod
    def load_parameters(
        cls, spark: SparkSession, folder: str, saved_params: dict
    ) -> dict:
        model_class = (
            GBTRegressionModel
            if saved_params["boosted"]
            else RandomForestRegressionModel
        )
        return {
            "ensemble": model_class.read()
            .session(spark)
            .load(folders.join(folder, "ensemble"))
        }


def prepare_training_rows(
    rows: DataFrame,
    formula: Formula,
    keep: Sequence[str] = (),
    task_rows: int = _MAX_BINNED_ROWS_PER_TASK,
) -> tuple[DataFrame, int]:
    """Return the complete, labelled rows in balanced partitions of at most ``task_rows`` rows, and the row count."""
    training_df = formula.fittable(rows).select(*keep, *formula.columns)
    n_rows = training_df.count()
    if n_rows == 0:
        raise EmptyTrainingSetError()
    return (
        training_df.repartition(
            choose_num_partitions(
                rows.sparkSession, n_rows, _MIN_ROWS_PER_TASK, task_rows
            )
        ),
        n_rows,
    )


def prepare_training_examples(
    rows: DataFrame, formula: Formula, keep: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Return the complete, labelled rows with MLlib feature and label columns, and the row count.

    MLlib matches rows to their bootstrap counts by position, so a partition recomputed after an executor is lost must
    have the same row order. A shuffle alone doesn't guarantee that, hence the sort within partitions.
    """
    training_df, n_rows = prepare_training_rows(rows, formula, keep, _MAX_ROWS_PER_TASK)
    return (
        _add_features_and_label(
            training_df.sortWithinPartitions(*training_df.columns), formula
        ),
        n_rows,
    )


def cache_binned_training_rows(
    rows: DataFrame,
    formula: Formula,
    seed: int,
    task_rows: int = _MAX_BINNED_ROWS_PER_TASK,
) -> AbstractContextManager[BinnedRows]:
    """Bin the complete, labelled rows and cache them for the duration of a ``with`` block."""
    training_df, _ = prepare_training_rows(rows, formula, task_rows=task_rows)
    return cached_bins(training_df, formula, _get_max_bins(formula), seed)


def _get_max_bins(formula: Formula, thresholds: Sequence[Sequence[float]] = ()) -> int:
    return max(
        [
            BINS,
            *[len(factor.levels) for factor in formula.factors],
            *[len(values) + 1 for values in thresholds],
        ]
    )


def _get_shared_params(
    formula: Formula, settings: BoostingSettings | ForestSettings
) -> dict:
    max_bins = _get_max_bins(formula)
    return dict(
        featuresCol=_FEATURES_COL,
        labelCol=_LABEL_COL,
        maxBins=max_bins,
        maxDepth=settings.max_depth,
        seed=settings.seed,
    )


def fit_boosted(
    rows: DataFrame,
    formula: Formula = DEMAND_FORMULA,
    settings: BoostingSettings = BoostingSettings(),
) -> TreeModel:
    """Fit gradient-boosted regression trees on all complete, labelled rows.

    As in MLlib, the first tree has weight 1 and the rest are fitted to the squared-error gradient. That gradient is
    twice the residual, so the training loss falls faster than in textbook boosting.
    """
    _validate_boosting_settings(settings)
    with cache_binned_training_rows(rows, formula, settings.seed) as binned:
        return fit_staged_boosted_models(binned, settings)(settings.n_trees)


def fit_staged_boosted_models(
    rows: BinnedRows, settings: BoostingSettings
) -> Callable[[int], TreeModel]:
    """Train the trees of :func:`fit_boosted` and return a function that builds a model from the first ``n_trees``."""
    _validate_boosting_settings(settings)
    formula = rows.formula
    learning_rate = float(settings.learning_rate)
    weights = [1.0] + [learning_rate] * (settings.n_trees - 1)
    fitted_trees = TreeGrower(
        formula, _get_max_bins(formula, rows.cuts), settings.max_depth
    ).boost(rows, weights)
    trees = [(tree, rows.cuts, weight) for tree, weight in zip(fitted_trees, weights)]

    def build_model(n_trees: int) -> TreeModel:
        _validate_boosting_settings(
            stage_settings := replace(settings, n_trees=n_trees)
        )
        parameters = dict(
            _get_shared_params(formula, stage_settings),
            maxIter=n_trees,
            stepSize=learning_rate,
        )
        ensemble = to_mllib_ensemble(rows.spark, formula, trees[:n_trees], parameters)
        return TreeModel(
            BOOSTED, formula, rows.n_rows, asdict(stage_settings), ensemble
        )

    return build_model


def _validate_boosting_settings(settings: BoostingSettings) -> None:
    if settings.n_trees < 1 or not 0 < settings.learning_rate <= 1:
        raise ValueError(
            "a boosted model needs a tree or more, and a learning rate above 0 and at most 1"
        )


def _get_forest_params(formula: Formula, settings: ForestSettings) -> dict:
    return dict(
        _get_shared_params(formula, settings),
        numTrees=settings.n_trees,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy="onethird",
    )


def build_forest_estimator(
    formula: Formula, settings: ForestSettings
) -> RandomForestRegressor:
    """Build the MLlib estimator equivalent to :func:`fit_forest`, to be fitted on :func:`prepare_training_examples`."""
    return RandomForestRegressor(**_get_forest_params(formula, settings))


def score_by_tree(
    rows: DataFrame,
    formula: Formula,
    settings: ForestSettings,
    samples: Mapping[str, str],
    bounds: Sequence[int],
) -> DataFrame:
    """Fit one randomized tree per sample and add its forecasts as a column named after the sample.

    ``rows`` comes from :func:`prepare_training_rows`. ``samples`` maps each name to a SQL expression for a row's random
    draw. The row is sampled once for each of the ascending ``bounds`` that is at or below its draw. The trees use
    consecutive seeds.
    """
    parameters = _get_shared_params(formula, settings)
    n_predictors = len(formula.predictors)
    grower = TreeGrower(
        formula, parameters["maxBins"], settings.max_depth, settings.min_leaf_rows
    )

    def fit_tree(sample_idx: int) -> tuple:
        thresholds = find_bin_thresholds(
            column_blocks, formula, grower.n_bins, sample_idx
        )
        predictor_sampler = make_predictor_sampler(
            settings.seed + sample_idx, n_predictors, math.ceil(n_predictors / 3)
        )
        with kept(
            bin_rows(column_blocks, formula, thresholds, sample_idx)
        ) as binned_blocks:
            return grower.grow(binned_blocks, predictor_sampler), thresholds, 1.0

    with kept(
        build_column_blocks(rows, formula, samples.values(), bounds)
    ) as column_blocks:
        fit_jobs = [partial(fit_tree, sample_idx) for sample_idx in range(len(samples))]
        trees = run_concurrently(rows.sparkSession, fit_jobs, _MAX_CACHED_SAMPLES)
    scored_df = rows.select("*", _features(formula))
    for name, tree in zip(
        samples, to_mllib_ensemble(rows.sparkSession, formula, trees, parameters).trees
    ):
        scored_df = tree.setPredictionCol(name).transform(scored_df)
    return scored_df.drop(_FEATURES_COL)


def fit_forest(
    rows: DataFrame,
    formula: Formula = DEMAND_FORMULA,
    settings: ForestSettings = ForestSettings(),
) -> TreeModel:
    """Fit a random forest regressor on all complete, labelled rows.

    A cached row needs one byte per predictor and one per tree. The trees match MLlib's for the same seed, unless a
    level has so many nodes (over 50,000 with the demand formula) that MLlib would sample their predictors across
    several passes.
    """
    if settings.n_trees < 1:
        raise ValueError("a forest needs a tree or more")
    n_predictors = len(formula.predictors)
    predictor_sampler = make_predictor_sampler(
        settings.seed, n_predictors, math.ceil(n_predictors / 3)
    )
    with cache_binned_training_rows(
        rows, formula, settings.seed, _MAX_ROWS_PER_TASK
    ) as binned:
        grower = TreeGrower(
            formula,
            _get_max_bins(formula, binned.cuts),
            settings.max_depth,
            settings.min_leaf_rows,
        )
        with kept(bootstrap_counts(binned, settings.n_trees, settings.seed)) as counts:
            trees = [
                (tree, binned.cuts, 1.0)
                for tree in grower.bag(
                    binned, counts, settings.n_trees, predictor_sampler
                )
            ]
    parameters = _get_forest_params(formula, settings)
    ensemble = to_mllib_ensemble(
        rows.sparkSession, formula, trees, parameters, RandomForestRegressionModel
    )
    return TreeModel(FOREST, formula, binned.n_rows, asdict(settings), ensemble)
