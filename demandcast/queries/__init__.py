"""Every job and analysis with its default settings, exposed as a function of a SparkSession and a data directory.

The data directory holds each input as ``<name>.parquet``, either a file or a directory. Queries that write tables use
a new directory under ``spark.checkpoint.dir``; call the underlying job to choose the destination or other settings.

Where plain SQL can express a query, ``sql/<name>.sql`` holds a DuckDB equivalent, and the tests compare the results.
"""

from __future__ import annotations

import re
from importlib import resources


def load_expected_sql(name: str) -> str:
    """Load the named reference SQL, recursively replacing each ``{{other}}`` placeholder with the SQL of that name."""
    template = (
        resources.files(__name__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"\n{load_expected_sql(match[1])}", template
    )
