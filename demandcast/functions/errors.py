"""Forecast error metrics. Each aggregate returns null for empty input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandcast.columns import LABEL
from demandcast.functions.literals import quoted


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def forecast_error(forecast_col: str, actual_col: str = LABEL) -> Column:
    """Return forecast minus actual as a double, so that squaring large counts doesn't overflow."""
    return F.expr(f"double({quoted(forecast_col)}) - double({quoted(actual_col)})")


def mae(error: Column) -> Column:
    """Compute the mean absolute error."""
    return F.avg(F.abs(error))


def rmse(error: Column) -> Column:
    """Compute the root mean squared error."""
    return F.sqrt(F.avg(error * error))
