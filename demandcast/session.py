"""SparkSession creation and helpers for partition sizing, concurrency and caching."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_STEPS = 8

# Disable DataFrame debugging: capturing a column expression's Python call site takes longer than building it.
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str = "demandcast", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library does not depend on these settings, so any other session also works."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SETTINGS, **(conf or {})})
        .getOrCreate()
    )


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver process and share its memory and disks."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def choose_num_partitions(spark: SparkSession, rows: int, least: int, most: int) -> int:
    """Return a partition count of at least two, targeting ``least`` to ``most`` rows per partition.

    Uses up to one partition per core while each has at least ``least`` rows. If the ``most`` limit requires more
    partitions than cores, rounds up to a multiple of the core count so that the last wave of tasks leaves no core idle.
    """
    num_cores = spark.sparkContext.defaultParallelism
    min_partitions = math.ceil(rows / most)
    return max(
        2,
        min(rows // least, num_cores),
        (
            min_partitions
            if min_partitions <= num_cores
            else math.ceil(min_partitions / num_cores) * num_cores
        ),
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Any]],
    most: int = MAX_CONCURRENT_STEPS,
) -> list[Any]:
    """Run independent Spark actions on up to ``most`` threads to use idle cores. Return results in input order."""
    with ThreadPoolExecutor(most) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model terms, so that its size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
