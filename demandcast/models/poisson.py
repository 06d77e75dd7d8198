"""Poisson regression on log-transformed lags: a count model whose forecasts are always positive."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.columns import FORECAST
from demandcast.functions.literals import quoted
from demandcast.models.base import Model
from demandcast.models.formula import DEMAND_FORMULA, Formula, EmptyTrainingSetError
from demandcast.models.least_squares import (
    LeastSquaresSummary,
    merge_summaries,
    compute_r_factor,
)
from demandcast.models.linear import build_linear_sql
from demandcast.operators.summaries import Summariser, collect_summaries

POISSON = "poisson"

# Prevents exp() from overflowing when a Newton step overshoots, so the step can still be evaluated and halved.
_MAX_EXPONENT = 300


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit fails to converge."""


@dataclass(frozen=True, eq=False)
class PoissonModel(Model):
    """Poisson GLM with a log link, linear in the factors and ln(1 + lag). Negative lags are treated as missing."""

    coefficients: np.ndarray

    def score(self, rows: DataFrame, output: str = FORECAST) -> DataFrame:
        log_mean_sql = build_linear_sql(
            self.formula, self.coefficients, transform="if({0} >= 0, log1p({0}), NULL)"
        )
        return rows.withColumn(output, F.expr(f"exp({log_mean_sql})"))

    def save_parameters(self, folder: str) -> dict:
        return {"coefficients": self.coefficients.tolist()}

    @classmethod
    def load_parameters(
        cls, spark: SparkSession, folder: str, saved_params: dict
    ) -> dict:
        return {"coefficients": np.array(saved_params["coefficients"])}


def _make_irls_summariser(
    formula: Formula, coefficients: np.ndarray | None
) -> Summariser:
    """Build a summariser for one IRLS iteration's weighted least-squares problem and the current deviance."""

    def summarise(indexed: np.ndarray) -> tuple:
        design = formula.design_matrix(indexed[:, :-1])
        label = indexed[:, -1]
        log_mean = (
            np.log(label + 0.5) if coefficients is None else design @ coefficients
        )
        log_mean = np.clip(log_mean, -_MAX_EXPONENT, _MAX_EXPONENT)
        mean = np.exp(log_mean)
        deviance = 2 * np.sum(
            label * (np.log(np.where(label > 0, label, 1)) - log_mean) - label + mean
        )
        weighted_system = (
            np.column_stack([design, log_mean + label / mean - 1])
            * np.sqrt(mean)[:, None]
        )
        return compute_r_factor(weighted_system), len(label), float(deviance)

    return Summariser(summarise, merge_summaries)


def fit_poisson(
    rows: DataFrame,
    formula: Formula = DEMAND_FORMULA,
    max_passes: int = 60,
    tolerance: float = 1e-10,
) -> PoissonModel:
    """Fit by maximum likelihood on complete rows with non-negative lags and labels, using one pass per Newton step.

    The fit converges once a step's predicted relative decrease in deviance is below ``tolerance``. A step that
    increases the deviance is halved.
    """
    non_negative_sql = " AND ".join(
        f"{quoted(name)} >= 0" for name in (*formula.numeric, formula.label)
    )
    training_df = formula.indexed(
        formula.fittable(rows).filter(non_negative_sql)
    ).withColumns({name: F.log1p(name) for name in formula.numeric})
    trial_coefs = None
    accepted_coefs = None
    best_deviance = math.inf
    for _ in range(max_passes):
        summaries = collect_summaries(
            training_df,
            F.lit(0),
            formula.columns,
            _make_irls_summariser(formula, trial_coefs),
        )
        if not summaries:
            raise EmptyTrainingSetError()
        r_factor, fit_rows, deviance = summaries[0]
        if deviance > best_deviance + tolerance * (best_deviance + 1):
            trial_coefs = (trial_coefs + accepted_coefs) / 2
            continue
        next_coefs = LeastSquaresSummary(r_factor, fit_rows).solve().coefficients
        if trial_coefs is not None:
            if np.sum(
                np.square(r_factor[:, :-1] @ (next_coefs - trial_coefs))
            ) <= tolerance * (deviance + 1):
                return PoissonModel(POISSON, formula, fit_rows, {}, next_coefs)
            accepted_coefs = trial_coefs
            best_deviance = deviance
        trial_coefs = next_coefs
    raise ConvergenceError(f"the Poisson fit didn't converge in {max_passes} passes")
