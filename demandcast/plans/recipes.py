"""Fingerprint-based caching that rebuilds a table only when its inputs or settings change."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from demandcast.sources.table import Table

log = logging.getLogger(__name__)


def compute_build_fingerprint(*dependencies: object) -> str:
    """Return a SHA-256 fingerprint of a result's dependencies."""
    return hashlib.sha256(repr(dependencies).encode()).hexdigest()


def is_up_to_date(table: Table, recipe: str) -> bool:
    """Return whether the table was last written with the build fingerprint ``recipe``."""
    up_to_date = table.version().notes.get("recipe") == recipe
    log.info("%s %s", "keeping" if up_to_date else "building", table.path)
    return up_to_date


def build(table: Table, recipe: str, rows: Callable[[], DataFrame]) -> DataFrame:
    """Read the table, first rebuilding it from ``rows()`` unless its build fingerprint matches ``recipe``."""
    if not is_up_to_date(table, recipe):
        table.replace(rows(), notes={"recipe": recipe})
    return table.read()
