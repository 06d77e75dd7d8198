"""Data directory fixtures for the corpus tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path of a sample dataset with enough labels to evaluate a classifier."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
