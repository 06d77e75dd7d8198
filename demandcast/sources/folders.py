"""File system helpers, and staging of intermediate tables in a shared directory.

All operations use the Hadoop FileSystem API, so paths resolve the same way as in ``spark.read``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from demandcast.session import is_single_process

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def join(folder: str, *names: str) -> str:
    """Join path segments onto a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, which resolves the same way in any session."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by renaming a temporary file. Raise ``FileExistsError`` if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="demandcast-"))
    return spark.sparkContext.getCheckpointDir()


def make_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return join(get_shared_folder(spark), "demandcast", f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path in the shared directory and delete it on exit."""
    scratch_dir = make_temp_path(spark, "scratch")
    try:
        yield scratch_dir
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def _write_and_read(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame in the shared directory and read it back. The files are deleted on application exit.

    Unlike a cached DataFrame, the result survives executor loss and gives the optimizer accurate size statistics.
    """
    staging_dir = make_temp_path(rows.sparkSession, "stage")
    staged_df = _write_and_read(rows, staging_dir, partition_by)
    fs, hadoop_path = _get_fs_and_path(rows.sparkSession, staging_dir)
    fs.deleteOnExit(hadoop_path)
    return staged_df


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stage`, but delete the files when the block exits, so long-running streams don't accumulate them."""
    staging_dir = make_temp_path(rows.sparkSession, "stage")
    staged_df = _write_and_read(rows, staging_dir)
    try:
        yield staged_df
    finally:
        fs, hadoop_path = _get_fs_and_path(rows.sparkSession, staging_dir)
        fs.delete(hadoop_path, True)
