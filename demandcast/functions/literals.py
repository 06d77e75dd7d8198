"""Helpers for embedding identifiers and literals in SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format a finite number as a SQL double literal that round-trips exactly."""
    return f"{float(value)!r}D"


def double_array_sql(values: Iterable[float]) -> str:
    """Format finite numbers as a SQL array of doubles."""
    return f"array({', '.join(map(double, values))})"


def array_literal(values: Iterable, element_type: str) -> Column:
    """Create an array literal as a single expression regardless of its length. Dates are serialized in ISO format."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )
