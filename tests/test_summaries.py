"""Tests that wide rows are passed to a summariser as a single array column without losing values."""

from __future__ import annotations

import re

import numpy as np
from numpy.testing import assert_array_equal
from pyspark.sql import functions as F

from demandcast.operators.summaries import (
    Summariser,
    compute_partial_summaries,
    deserialize_summaries,
)


def test_wide_rows_are_packed_into_array_column_with_nulls_as_nan(spark, capsys):
    wide_df = spark.range(0, 6, numPartitions=1).selectExpr(
        "id", *[f"nullif(id + {n}, 3) AS x{n}" for n in range(34)]
    )
    partials_df = compute_partial_summaries(
        wide_df, F.col("id") % 2, wide_df.columns[1:], Summariser(np.array, np.add)
    )
    expected = np.add.outer(np.arange(6.0), np.arange(34))
    expected[expected == 3] = np.nan
    actual = dict(deserialize_summaries(partials_df.toArrow().to_batches()))
    assert_array_equal([actual[0], actual[1]], [expected[::2], expected[1::2]])
    partials_df.explain()
    assert re.search(
        r"summarise_task\(_group#\w+, _values#\w+\)", capsys.readouterr().out
    )
