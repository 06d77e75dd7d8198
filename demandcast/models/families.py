"""Registry of model families, keyed by name."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import fields
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from demandcast.models.base import Model
from demandcast.models.formula import Formula
from demandcast.models.linear import LINEAR, LinearModel, fit_linear
from demandcast.models.poisson import POISSON, PoissonModel, fit_poisson
from demandcast.models.trees import (
    BOOSTED,
    FOREST,
    BoostingSettings,
    ForestSettings,
    TreeModel,
    fit_boosted,
    fit_forest,
)

TreeSettings = Mapping[str, int | float]


class ModelFamily(NamedTuple):
    """A family's fit function (defaulting to the demand formula), model class and optional tree settings class."""

    fit: Callable[..., Model]
    model_class: type[Model]
    settings_class: type[BoostingSettings | ForestSettings] | None = None

    def fitter(
        self, formula: Formula, tree_overrides: TreeSettings | None = None
    ) -> Callable[[DataFrame], Model]:
        """Return the fit function bound to ``formula`` and any overrides of the default tree settings."""
        valid_names = (
            [field.name for field in fields(self.settings_class)]
            if self.settings_class
            else []
        )
        if unknown_names := [
            name for name in tree_overrides or () if name not in valid_names
        ]:
            raise ValueError(
                f"unknown tree settings {unknown_names}; this family has {valid_names}"
            )
        return partial(
            self.fit,
            formula=formula,
            **(
                {"settings": self.settings_class(**tree_overrides)}
                if tree_overrides
                else {}
            ),
        )


MODEL_FAMILIES = {
    LINEAR: ModelFamily(fit_linear, LinearModel),
    BOOSTED: ModelFamily(fit_boosted, TreeModel, BoostingSettings),
    FOREST: ModelFamily(fit_forest, TreeModel, ForestSettings),
    POISSON: ModelFamily(fit_poisson, PoissonModel),
}


def get_model_family(name: str) -> ModelFamily:
    """Look up a model family by name, raising ``ValueError`` if it is unknown."""
    if name not in MODEL_FAMILIES:
        raise ValueError(
            f"unknown model family {name!r}; choose from {', '.join(MODEL_FAMILIES)}"
        )
    return MODEL_FAMILIES[name]
