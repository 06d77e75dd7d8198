"""Test profiles and factors on small handcrafted columns, including floating-point edge cases."""

from __future__ import annotations

from statistics import fmean

import pytest

from demandcast.functions.factors import TARGET_WEEKDAY, Factor, apply_factors
from demandcast.session import create_small_df


def _make_single_column_df(spark, values, schema: str = "x bigint"):
    return create_small_df(spark, [(value,) for value in values], schema)


def _expected_drift(train: list, test: list) -> tuple:
    def ecdf(values: list, threshold: int) -> float:
        return sum(value <= threshold for value in values) / len(values)

    ks_statistic = (
        max(abs(ecdf(train, value) - ecdf(test, value)) for value in {*train, *test})
        if train and test
        else None
    )
    return (
        len(train),
        len(test),
        fmean(train) if train else None,
        fmean(test) if test else None,
        ks_statistic,
    )


def test_factor_levels_are_explicit_and_need_not_be_consecutive(spark):
    days_df = _make_single_column_df(
        spark, [1, 7, 0, 8, -1, None], "target_pickup_dw int"
    )
    assert [day for (day,) in apply_factors(days_df, [TARGET_WEEKDAY]).collect()] == [
        "Sunday",
        "Saturday",
        *[None] * 4,
    ]
    weekend = Factor("target_pickup_dw", "dw", (7, 1), ("Saturday", "Sunday"))
    assert [index for (index,) in days_df.select(weekend.index()).collect()] == [
        1,
        0,
        *[None] * 4,
    ]
    with pytest.raises(ValueError, match="distinct levels"):
        Factor("x", "x", (1, 1), ("one", "again"))
