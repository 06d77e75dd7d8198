"""Categorical features with predefined rather than fitted levels, so training and scoring use the same encoding."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.literals import array_literal, quoted


@dataclass(frozen=True)
class Factor:
    """An integer column treated as an unordered categorical feature. Values outside ``levels`` count as missing.

    ``labels`` are the display names of the levels, and ``prefix`` is the prefix of its term names in a linear model.
    """

    column: str
    prefix: str
    levels: tuple[int, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if not 0 < len(self.levels) == len(set(self.levels)) == len(self.labels):
            raise ValueError(
                f"{self.column} needs distinct levels, with one label each"
            )

    @property
    def is_level_sql(self) -> str:
        """SQL predicate that checks whether the value is one of the declared levels."""
        if self._is_range():
            return (
                f"{quoted(self.column)} BETWEEN {self.levels[0]} AND {self.levels[-1]}"
            )
        return f"{quoted(self.column)} IN ({', '.join(map(str, self.levels))})"

    @property
    def index_sql(self) -> str:
        """SQL expression for the zero-based level index, or null for an unknown level."""
        if self._is_range():
            return f"if({self.is_level_sql}, int({quoted(self.column)} - {self.levels[0]}), NULL)"
        when_clauses = " ".join(
            f"WHEN {level} THEN {i}" for i, level in enumerate(self.levels)
        )
        return f"CASE {quoted(self.column)} {when_clauses} END"

    def index(self) -> Column:
        """Return the zero-based level index, or null for an unknown level."""
        return F.expr(self.index_sql)

    def label(self) -> Column:
        """Return the level's label, or null for an unknown level."""
        return F.get(array_literal(self.labels, "string"), self.index())

    def _is_range(self) -> bool:
        return all(level == self.levels[0] + i for i, level in enumerate(self.levels))


# Declared levels: hours 0 to 23, and weekdays 1 to 7 labelled by name.
HOURS = tuple(range(24))
WEEKDAYS = tuple(range(1, 8))
WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

TARGET_HOUR = Factor("target_pickup_hour", "hour", HOURS, tuple(map(str, HOURS)))
TARGET_WEEKDAY = Factor("target_pickup_dw", "dw", WEEKDAYS, WEEKDAY_NAMES)
TARGET_FACTORS = (TARGET_HOUR, TARGET_WEEKDAY)


def apply_factors(
    df: DataFrame, factors: Iterable[Factor] = TARGET_FACTORS
) -> DataFrame:
    """Replace the values in each factor's column with their labels."""
    return df.withColumns({factor.column: factor.label() for factor in factors})
