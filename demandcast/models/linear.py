"""The linear demand model: ordinary least squares with an intercept."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.columns import FORECAST
from demandcast.functions.literals import double, double_array_sql, quoted
from demandcast.models.base import Model
from demandcast.models.formula import DEMAND_FORMULA, Formula, EmptyTrainingSetError
from demandcast.models.least_squares import LeastSquaresSummary
from demandcast.session import create_small_df

LINEAR = "linear"

# In tables that hold many demand-formula models, each model is a struct with an intercept and these array fields.
EFFECT_FIELDS = ("hour_effects", "weekday_effects")
WEIGHT_FIELD = "lag_weights"


def split_coefficients(
    formula: Formula, coefficients: np.ndarray
) -> tuple[float, list[list[float]], list[float]]:
    """Split coefficients into the intercept, each factor's level effects (0 for its last level) and numeric weights."""
    boundaries = np.cumsum([1, *[len(factor.levels) - 1 for factor in formula.factors]])
    intercept, *effects, weights = [
        segment.tolist() for segment in np.split(coefficients, boundaries)
    ]
    return intercept[0], [[*level_effects, 0.0] for level_effects in effects], weights


def build_linear_sql(
    formula: Formula, coefficients: np.ndarray, transform: str = "{}"
) -> str:
    """Build the SQL expression for the weighted sum of the terms, which is null for incomplete rows.

    ``transform`` is a format string applied to each numeric column.
    """
    intercept, effects, weights = split_coefficients(formula, coefficients)
    sql_terms = [
        f"get({double_array_sql(level_effects)}, {factor.index_sql})"
        for factor, level_effects in zip(formula.factors, effects)
    ]
    sql_terms += [
        f"{double(weight)} * {transform.format(quoted(name))}"
        for name, weight in zip(formula.numeric, weights)
    ]
    return " + ".join([double(intercept), *sql_terms])


def coefficients_to_record(coefficients: np.ndarray) -> dict:
    """Convert demand-formula coefficients to a value for the ``coefficients`` struct column."""
    intercept, effects, weights = split_coefficients(DEMAND_FORMULA, coefficients)
    return {
        "intercept": intercept,
        **dict(zip(EFFECT_FIELDS, effects)),
        WEIGHT_FIELD: weights,
    }


def predict_from_coefficients(coefficients_col: str) -> Column:
    """Compute each row's forecast from its coefficients struct. Null if the row is incomplete or has no model."""
    sql_terms = [
        f"get({coefficients_col}.{name}, {factor.index_sql})"
        for name, factor in zip(EFFECT_FIELDS, DEMAND_FORMULA.factors)
    ]
    sql_terms += [
        f"{coefficients_col}.{WEIGHT_FIELD}[{i}] * {name}"
        for i, name in enumerate(DEMAND_FORMULA.numeric)
    ]
    return F.expr(" + ".join([f"{coefficients_col}.intercept", *sql_terms])).alias(
        FORECAST
    )


def two_sided_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value of ``t`` under Student's t-distribution with ``dof`` degrees of freedom.

    With t = sqrt(dof) * tan(angle), the density is proportional to cos(angle) ** (dof - 1). This is smooth and
    negligible beyond 40 / sqrt(dof), so Gauss-Legendre quadrature is accurate for any degrees of freedom.
    """
    nodes, weights = np.polynomial.legendre.leggauss(96)
    end = min(math.pi / 2, 40 / math.sqrt(dof))

    def integrate_tail(start: float) -> float:
        angles = start + (end - start) * (nodes + 1) / 2
        return (
            (end - start)
            * weights
            @ np.exp((1 - dof) / 2 * np.log1p(np.tan(angles) ** 2))
        )

    return float(
        integrate_tail(min(math.atan(abs(t) / math.sqrt(dof)), end)) / integrate_tail(0)
    )


def _safe_divide(numerator: float | None, denominator: float | None) -> float | None:
    return numerator / denominator if numerator is not None and denominator else None


@dataclass(frozen=True, eq=False)
class LinearModel(Model):
    """A least-squares model. It retains its training summary, so a saved copy supports diagnostics and updates."""

    summary: LeastSquaresSummary

    @classmethod
    def from_summary(
        cls, summary: LeastSquaresSummary, formula: Formula = DEMAND_FORMULA
    ) -> LinearModel:
        """Build a model from a least-squares summary, which may be empty."""
        return cls(LINEAR, formula, summary.rows, {}, summary)

    @property
    def coefficients(self) -> np.ndarray:
        """One coefficient per term of the formula."""
        return self.summary.solve().coefficients

    def extended_by(self, rows: DataFrame) -> LinearModel:
        """Return a model fitted on the existing training data plus ``rows``. Only the new rows are read."""
        return self.from_summary(
            self.summary + LeastSquaresSummary.of(rows, self.formula), self.formula
        )

    def score(self, rows: DataFrame, output: str = FORECAST) -> DataFrame:
        return rows.withColumn(
            output, F.expr(build_linear_sql(self.formula, self.coefficients))
        )

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return each term's estimate, classical standard error, t-value and two-sided p-value.

        All four are null if the fit is rank-deficient or has no residual degrees of freedom.
        """
        terms = list(self.formula.terms)
        estimates, rank = self.summary.solve()
        dof = self.fit_rows - len(terms)
        records = [(term, None, None, None, None) for term in terms]
        if rank == len(terms) and dof > 0:
            std_errors = np.sqrt(
                self.summary.variance_factors()
                * self.summary.squared_error(estimates)
                / dof
            ).tolist()
            t_values = list(map(_safe_divide, estimates.tolist(), std_errors))
            p_values = [
                None if t is None else two_sided_p_value(t, dof) for t in t_values
            ]
            records = zip(terms, estimates.tolist(), std_errors, t_values, p_values)
        schema = "term string, estimate double, std_error double, t_value double, p_value double"
        return create_small_df(spark, records, schema)

    def estimates(self, spark: SparkSession) -> DataFrame:
        """Return each term's estimate and the training row count. All estimates are null for a rank-deficient fit."""
        estimates, rank = self.summary.solve()
        is_full_rank = rank == len(estimates)
        records = [
            (term, value if is_full_rank else None, self.fit_rows)
            for term, value in zip(self.formula.terms, estimates)
        ]
        return create_small_df(
            spark, records, "term string, estimate double, fit_rows bigint"
        )

    def fit_statistics(self, spark: SparkSession, n_input_rows: int) -> DataFrame:
        """Return one row of goodness-of-fit statistics. Division by zero yields null.

        ``n_input_rows`` is the row count before incomplete and unlabelled rows were dropped.
        """
        estimates, rank = self.summary.solve()
        rss = self.summary.squared_error(estimates)
        tss = self.summary.label_spread()
        dof = self.fit_rows - rank
        residual_variance = _safe_divide(rss, dof)
        unexplained_ratio = _safe_divide(
            residual_variance, _safe_divide(tss, self.fit_rows - 1)
        )
        stats = {
            "fit_rows bigint": self.fit_rows,
            "dropped_rows bigint": n_input_rows - self.fit_rows,
            "residual_df bigint": dof,
            "r_squared double": _safe_divide(tss - rss, tss),
            "adj_r_squared double": (
                None if unexplained_ratio is None else 1 - unexplained_ratio
            ),
            "residual_std_error double": (
                None if residual_variance is None else math.sqrt(residual_variance)
            ),
            "f_statistic double": _safe_divide(
                _safe_divide(tss - rss, rank - 1), residual_variance
            ),
        }
        return create_small_df(spark, [list(stats.values())], ", ".join(stats))

    def save_parameters(self, folder: str) -> dict:
        return {"triangle": self.summary.triangle.tolist(), "rows": self.summary.rows}

    @classmethod
    def load_parameters(cls, spark: SparkSession, folder: str, params: dict) -> dict:
        return {
            "summary": LeastSquaresSummary(np.array(params["triangle"]), params["rows"])
        }


def fit_linear(rows: DataFrame, formula: Formula = DEMAND_FORMULA) -> LinearModel:
    """Fit a linear model on all complete, labelled rows in one pass."""
    summary = LeastSquaresSummary.of(rows, formula)
    if summary.rows == 0:
        raise EmptyTrainingSetError()
    return LinearModel.from_summary(summary, formula)
