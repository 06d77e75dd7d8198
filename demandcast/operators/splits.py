"""Time-based train/test splitting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.columns import HORIZON
from demandcast.functions.clock import add_hours, timestamp_ntz_literal

TRAIN = "train"
TEST = "test"
GAP = "gap"


def _build_split_conditions(cutoff: datetime, horizon: int) -> tuple[Column, Column]:
    # Shift the literal rather than the column, so that both predicates are pushed down to the scan.
    time_col = F.col("pickup_datetime")
    return time_col < add_hours(
        timestamp_ntz_literal(cutoff), -horizon
    ), time_col >= timestamp_ntz_literal(cutoff)


def assign_split(cutoff: datetime, horizon: int = HORIZON) -> Column:
    """Return ``train`` if a row's label is known before the cutoff, ``test`` from the cutoff on, otherwise ``gap``."""
    is_train, is_test = _build_split_conditions(cutoff, horizon)
    return F.when(is_train, TRAIN).when(is_test, TEST).otherwise(GAP)


def split_train_test(
    df: DataFrame, cutoff: datetime, horizon: int = HORIZON
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets. Gap rows are dropped to avoid leakage: their labels fall in the test period."""
    is_train, is_test = _build_split_conditions(cutoff, horizon)
    return df.filter(is_train), df.filter(is_test)


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test sets, adding a leading ``split`` column to identify each."""
    return train_df.selectExpr(f"'{TRAIN}' AS split", "*").unionByName(
        test_df.selectExpr(f"'{TEST}' AS split", "*")
    )
