"""Diagnostic tables that jobs write under ``reports`` for manual inspection."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.factors import TARGET_WEEKDAY
from demandcast.models.base import Model
from demandcast.models.ensembles import ensemble_summary, error_curve
from demandcast.models.formula import Formula
from demandcast.models.linear import LINEAR
from demandcast.models.trees import BOOSTED, FOREST
from demandcast.operators.profiling import MISSING_LEVEL, InputProfile
from demandcast.operators.splits import TEST, TRAIN, union_splits
from demandcast.sources.table import Table

log = logging.getLogger(__name__)

Reports = Mapping[str, Callable[[], DataFrame]]


def get_report_table(spark: SparkSession, output: str, name: str) -> Table:
    """Return the named report table under a job's output directory."""
    return Table(spark, output, f"reports/{name}")


def build_report_steps(
    spark: SparkSession, output: str, reports: Reports
) -> list[Callable[[], None]]:
    """Return one callable per report that computes the report and overwrites its table."""

    def write_report(name: str) -> None:
        log.info(
            "wrote %s",
            get_report_table(spark, output, name).replace(reports[name]()).path,
        )

    return [partial(write_report, name) for name in reports]


def check_factor_levels(level_counts: DataFrame, split: str) -> DataFrame:
    """Warn about rows without a valid factor level, and return the level counts with a ``split`` column."""
    for row in level_counts.collect():
        if row.level == MISSING_LEVEL and row.n_rows:
            log.warning(
                "%d %s rows have no valid %s and get no forecast",
                row.n_rows,
                split,
                row.variable,
            )
    return level_counts.select(F.lit(split).alias("split"), "*")


def build_input_reports(
    train_profile: InputProfile, test_profile: InputProfile, formula: Formula
) -> Reports:
    """Return the data profiling reports for model input. Values outside a factor's levels count as ``missing``."""
    reports = {
        "variable_info": lambda: union_splits(
            train_profile.variable_info(), test_profile.variable_info()
        ),
        "factor_counts": lambda: check_factor_levels(
            train_profile.factor_counts(), TRAIN
        ).union(check_factor_levels(test_profile.factor_counts(), TEST)),
        "label_summary": train_profile.label_summary,
        "label_histogram": train_profile.label_histogram,
    }
    if TARGET_WEEKDAY in formula.factors:
        reports["label_histogram_by_weekday"] = partial(
            train_profile.label_histogram, TARGET_WEEKDAY
        )
    return reports


def build_model_reports(
    model: Model,
    train: DataFrame,
    test: DataFrame,
    n_train_rows: int,
    train_scores: DataFrame,
) -> Reports:
    """Return the diagnostic reports for the model's family. Only the boosted model's error curve rereads the inputs."""
    spark, reports = train.sparkSession, {}
    if model.algorithm == LINEAR:
        reports["coefficients"] = lambda: model.coefficient_table(spark)
        reports["fit_statistics"] = lambda: model.fit_statistics(spark, n_train_rows)
    if model.algorithm in (BOOSTED, FOREST):
        reports["ensemble_summary"] = lambda: ensemble_summary(model, train_scores)
    if model.algorithm == BOOSTED:
        reports["error_by_trees"] = lambda: error_curve(model, train, test)
    return {f"{model.algorithm}_{name}": report for name, report in reports.items()}
