"""The common interface for fitted models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from demandcast.columns import FORECAST
from demandcast.models.formula import Formula


@dataclass(frozen=True, eq=False)
class Model(ABC):
    """Base class for fitted models. Stores the formula so that scoring uses the same category levels as training."""

    algorithm: str
    formula: Formula
    fit_rows: int
    settings: dict

    @abstractmethod
    def score(self, df: DataFrame, output_col: str = FORECAST) -> DataFrame:
        """Add the unrounded forecast, null if and only if a row is incomplete. Needs no shuffle; supports streaming."""

    @abstractmethod
    def save_parameters(self, path: str) -> dict:
        """Write large parameters under ``path`` and return the rest as JSON-serialisable values."""

    @classmethod
    @abstractmethod
    def load_parameters(
        cls, spark: SparkSession, path: str, saved_params: dict
    ) -> dict:
        """Load the parameters saved by :meth:`save_parameters` and return them as constructor keyword arguments."""

    def score_table(self, df: DataFrame, id_cols: Sequence[str] = ("id",)) -> DataFrame:
        """Score the rows and return only the id columns, label and forecast."""
        return self.score(df).select(*id_cols, self.formula.label, FORECAST)
