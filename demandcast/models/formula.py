"""Model formulas: the label and predictor columns of a model, and their numeric encoding."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.columns import (
    DATE_LAGS,
    HOUR_LAGS,
    LABEL,
    date_lag_columns,
    hour_lag_columns,
)
from demandcast.functions.factors import TARGET_FACTORS, Factor
from demandcast.functions.literals import quoted

INTERCEPT = "intercept"


class EmptyTrainingSetError(ValueError):
    """Raised when no row has both a label and valid values for all predictors."""

    def __init__(
        self,
        message: str = "no row can be fitted: each lacks its label or a valid predictor",
    ):
        super().__init__(message)


@dataclass(frozen=True)
class Formula:
    """A label with its categorical (factor) and numeric predictors.

    A row is complete if no predictor is null and every factor has a valid level. Linear models are additive, with an
    intercept and one-hot encoded factors, dropping the last level of each.
    """

    label: str
    factors: tuple[Factor, ...]
    numeric: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(
                f"a formula reads each column once, but got {', '.join(self.columns)}"
            )

    @property
    def predictors(self) -> tuple[str, ...]:
        """The predictor columns, factors first."""
        return (*[factor.column for factor in self.factors], *self.numeric)

    @property
    def columns(self) -> tuple[str, ...]:
        """The predictor columns followed by the label column."""
        return (*self.predictors, self.label)

    @property
    def terms(self) -> dict[str, str | None]:
        """An ordered mapping from each linear model term to its source predictor."""
        indicators = {
            f"{factor.prefix}_{level}": factor.column
            for factor in self.factors
            for level in factor.levels[:-1]
        }
        return {INTERCEPT: None, **indicators, **{name: name for name in self.numeric}}

    def terms_without(self, predictors: Iterable[str]) -> list[int]:
        """Return the indexes of the terms that remain after excluding the given predictors."""
        excluded = set(predictors)
        return [
            i
            for i, predictor in enumerate(self.terms.values())
            if predictor not in excluded
        ]

    @property
    def inputs_sql(self) -> list[str]:
        """A numeric SQL expression per predictor: the level index for a factor, otherwise the column itself."""
        return [
            *[factor.index_sql for factor in self.factors],
            *map(quoted, self.numeric),
        ]

    def is_complete(self) -> Column:
        """Return a boolean column that is true if the row is complete and can be scored."""
        not_null_checks = [f"{quoted(name)} IS NOT NULL" for name in self.predictors]
        return F.expr(
            " AND ".join(
                [*not_null_checks, *[factor.is_level_sql for factor in self.factors]]
            )
        )

    def fittable(self, df: DataFrame) -> DataFrame:
        """Filter to complete, labelled rows."""
        return df.filter(self.is_complete() & F.isnotnull(self.label))

    def indexed(self, df: DataFrame) -> DataFrame:
        """Replace each factor column with its level index."""
        return df.withColumns(
            {factor.column: factor.index() for factor in self.factors}
        )

    def design_column(self) -> Column:
        """Return the linear terms, excluding the intercept, as an array column. Null for incomplete rows."""
        indicators = [
            f"{quoted(factor.column)} = {level}"
            for factor in self.factors
            for level in factor.levels[:-1]
        ]
        elements_sql = ", ".join(
            f"double({term_sql})"
            for term_sql in [*indicators, *map(quoted, self.numeric)]
        )
        return F.when(self.is_complete(), F.expr(f"array({elements_sql})"))

    def design_matrix(self, matrix: np.ndarray) -> np.ndarray:
        """Expand a matrix of :meth:`indexed` rows into a design matrix, keeping any columns after the predictors."""
        indicators = [
            matrix[:, [i]] == np.arange(len(factor.levels) - 1)
            for i, factor in enumerate(self.factors)
        ]
        return np.hstack(
            [np.ones((len(matrix), 1)), *indicators, matrix[:, len(self.factors) :]]
        )

    def to_json(self) -> dict:
        """Return the JSON-serializable dict that is saved with a model."""
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict) -> Formula:
        """Deserialize the output of :meth:`to_json`."""
        factors = [
            Factor(
                spec["column"],
                spec["prefix"],
                tuple(spec["levels"]),
                tuple(spec["labels"]),
            )
            for spec in data["factors"]
        ]
        return cls(data["label"], tuple(factors), tuple(data["numeric"]))


def build_demand_formula(
    hour_lags: int = HOUR_LAGS, date_lags: int = DATE_LAGS
) -> Formula:
    """Build the demand formula from the target hour and weekday and the given numbers of hourly and daily lags."""
    return Formula(
        LABEL, TARGET_FACTORS, hour_lag_columns(hour_lags) + date_lag_columns(date_lags)
    )


DEMAND_FORMULA = build_demand_formula()
