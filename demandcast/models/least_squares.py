"""Least-squares regression from mergeable summaries.

A summary is the R factor of a QR decomposition of the design matrix and the label (Demmel, Grigori, Hoemmen and Langou,
2012). Its size is independent of the row count, and two summaries are merged by stacking them and decomposing again.
A single pass therefore supports a pooled fit, fits per market, backtest day or subset of terms, and incremental
streaming updates. Unlike the normal equations, it is numerically stable when lags are nearly collinear, and it reveals
rank deficiency when they are exactly collinear.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.models.formula import Formula
from demandcast.operators.summaries import Summariser, collect_summaries

# Values smaller than this, relative to the scale of the data, are treated as floating-point noise.
RANK_TOLERANCE = 1e-11

# Rows are decomposed in blocks that fit in the CPU cache.
_BLOCK_ROWS = 1024


class LeastSquaresSolution(NamedTuple):
    """The coefficients that minimise the squared error, and the rank of the design matrix."""

    coefficients: np.ndarray
    rank: int


def compute_r_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the square, upper-triangular R factor of the QR decomposition, which has the input's Gram matrix."""
    r_factor = np.zeros((matrix.shape[1], matrix.shape[1]))
    for start in range(0, len(matrix), _BLOCK_ROWS):
        r_factor = np.linalg.qr(
            np.vstack([r_factor, matrix[start : start + _BLOCK_ROWS]]), mode="r"
        )
    return r_factor


def merge_summaries(left: tuple, right: tuple) -> tuple:
    """Merge two summaries, each an R factor followed by additive statistics."""
    r_factor = np.linalg.qr(np.vstack([left[0], right[0]]), mode="r")
    return r_factor, *[a + b for a, b in zip(left[1:], right[1:])]


def make_least_squares_summariser(formula: Formula) -> Summariser:
    """Build a summariser that reduces indexed rows to the fields of :class:`LeastSquaresSummary`.

    Incomplete and unlabelled rows are skipped.
    """

    def summarise(matrix: np.ndarray) -> tuple:
        valid_rows = matrix[~np.isnan(matrix).any(axis=1)]
        return compute_r_factor(formula.design_matrix(valid_rows)), len(valid_rows)

    return Summariser(summarise, merge_summaries)


@dataclass(frozen=True, eq=False)
class LeastSquaresSummary:
    """Sufficient statistics for a linear fit. The R factor's first column is the intercept and its last the label."""

    triangle: np.ndarray
    rows: int

    @classmethod
    def empty(cls, formula: Formula) -> LeastSquaresSummary:
        """Return the summary of an empty dataset."""
        return cls(np.zeros((len(formula.terms) + 1,) * 2), 0)

    @classmethod
    def of(cls, df: DataFrame, formula: Formula) -> LeastSquaresSummary:
        """Summarise the complete, labelled rows in one pass."""
        summaries = collect_summaries(
            formula.indexed(df),
            F.lit(0),
            formula.columns,
            make_least_squares_summariser(formula),
        )
        return cls(*summaries[0]) if summaries else cls.empty(formula)

    def __add__(self, other: LeastSquaresSummary) -> LeastSquaresSummary:
        return LeastSquaresSummary(
            *merge_summaries((self.triangle, self.rows), (other.triangle, other.rows))
        )

    def solve(self, term_indexes: Sequence[int] | None = None) -> LeastSquaresSolution:
        """Solve for the given terms (all by default), setting the other coefficients to 0.

        If the solution is not unique, return the one with minimum norm after column scaling.
        """
        n_terms = len(self.triangle) - 1
        term_indexes = list(range(n_terms) if term_indexes is None else term_indexes)
        design = self.triangle[:, term_indexes]
        scale = np.linalg.norm(design, axis=0)
        scale[scale == 0] = 1
        scaled_coefficients, _, rank, _ = np.linalg.lstsq(
            design / scale, self.triangle[:, -1], rcond=RANK_TOLERANCE
        )
        coefficients = np.zeros(n_terms)
        coefficients[term_indexes] = scaled_coefficients / scale
        return LeastSquaresSolution(coefficients, int(rank))

    def squared_error(self, coefficients: np.ndarray) -> float:
        """Return the residual sum of squares of the given coefficients on the summarised rows."""
        return self._sum_of_squares(self.triangle @ np.append(coefficients, -1))

    def label_spread(self) -> float:
        """Return the total sum of squares of the labels about their mean."""
        return self._sum_of_squares(self.triangle[1:, -1])

    def variance_factors(self) -> np.ndarray:
        """Return each coefficient's variance per unit of residual variance. Requires a full-rank design matrix."""
        return np.square(np.linalg.inv(self.triangle[:-1, :-1])).sum(axis=1)

    def _sum_of_squares(self, vector: np.ndarray) -> float:
        norm = np.linalg.norm(vector)
        return (
            float(norm**2)
            if norm > RANK_TOLERANCE * np.linalg.norm(self.triangle[:, -1])
            else 0.0
        )
