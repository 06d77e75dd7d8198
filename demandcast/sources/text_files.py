"""Read raw text files with line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.sources.folders import stage


def read_numbered_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's files as rows of ``file_name``, 1-based ``line_no``, ``line_text`` and ``received_at``.

    ``received_at`` is the file's modification time in the session time zone. Spark splits large files across tasks,
    so a line's number is its position within its split plus the line count of the file's preceding splits.
    """
    split_key = ["file_name", "split_start"]
    lines_df = stage(
        spark.read.text(str(input_dir), lineSep="\n").selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
            "CAST(_metadata.file_modification_time AS timestamp_ntz) AS received_at",
        )
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    offsets_df = (
        lines_df.groupBy(*split_key)
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            *split_key,
            (F.sum("lines").over(cumulative_window) - F.col("last_serial")).alias(
                "shift"
            ),
        )
    )
    return lines_df.join(offsets_df, split_key).selectExpr(
        "file_name", "serial + shift AS line_no", "line_text", "received_at"
    )
