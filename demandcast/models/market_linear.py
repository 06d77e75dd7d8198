"""Per-market linear models, stored as table rows and applied with a join."""

from __future__ import annotations

from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.columns import LABEL, MARKET
from demandcast.functions.clock import to_date
from demandcast.models.formula import DEMAND_FORMULA
from demandcast.models.least_squares import (
    LeastSquaresSummary,
    merge_summaries,
    make_least_squares_summariser,
)
from demandcast.models.linear import (
    EFFECT_FIELDS,
    WEIGHT_FIELD,
    coefficients_to_record,
    predict_from_coefficients,
)
from demandcast.operators.skew import (
    SALT_COL,
    HotKeys,
    add_running_aggregates,
    salted_join,
)
from demandcast.operators.summaries import (
    Summariser,
    compute_partial_summaries,
    to_struct,
    deserialize_summaries,
)
from demandcast.session import choose_num_partitions
from demandcast.sources.inputs import COEFFICIENTS_TYPE

# Seven daily lags and seven weekday effects aren't identifiable from less than about three weeks of history.
MIN_TRAINING_DATES = 21

_MIN_ROWS_PER_TASK = 2_000
_MAX_ROWS_PER_TASK = 2_000_000


def _summarise_with_dates(indexed: np.ndarray) -> tuple:
    """Return the least-squares summary and the row count per date. The extra last column holds the day number."""
    days, row_counts = np.unique(indexed[:, -1], return_counts=True)
    return *make_least_squares_summariser(DEMAND_FORMULA).summarise(
        indexed[:, :-1]
    ), Counter(dict(zip(days.tolist(), row_counts.tolist())))


def fit_market_linear(
    rows: DataFrame, least_dates: int = MIN_TRAINING_DATES
) -> DataFrame:
    """Fit a linear model for each market whose complete, labelled rows cover at least ``least_dates`` dates.

    Returns one row per market with ``fit_rows`` and ``coefficients``. Large markets are salted across partitions, so
    only their partial summaries are merged in a single task.
    """

    def fit_market(partials: pa.Table) -> pa.Table:
        r_factor, fit_rows, date_counts = reduce(
            merge_summaries,
            [summary for _, summary in deserialize_summaries(partials.to_batches())],
        )
        if len(date_counts) < least_dates:
            return pa.table({})
        coefficients = coefficients_to_record(
            LeastSquaresSummary(r_factor, fit_rows).solve().coefficients
        )
        return pa.table(
            {
                MARKET: partials["group"][:1],
                "fit_rows": [fit_rows],
                "coefficients": to_struct(coefficients),
            }
        )

    indexed_df = DEMAND_FORMULA.indexed(DEMAND_FORMULA.fittable(rows)).withColumn(
        "day", F.unix_date(to_date("pickup_datetime"))
    )
    num_partitions = choose_num_partitions(
        rows.sparkSession, rows.count(), _MIN_ROWS_PER_TASK, _MAX_ROWS_PER_TASK
    )
    salted_df = (
        HotKeys.find(rows, [MARKET])
        .split(indexed_df, unique="id")
        .repartition(num_partitions, MARKET, SALT_COL)
    )
    summariser = Summariser(_summarise_with_dates, merge_summaries)
    return (
        compute_partial_summaries(
            salted_df.sortWithinPartitions(MARKET),
            F.col(MARKET),
            [*DEMAND_FORMULA.columns, "day"],
            summariser,
        )
        .groupBy("group")
        .applyInArrow(
            fit_market,
            f"{MARKET} bigint, fit_rows bigint, coefficients {COEFFICIENTS_TYPE}",
        )
    )


def score_market_linear(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Score each row with its market's model. If the market has none, ``fit_rows`` is 0 and the forecast is null."""
    return salted_join(rows, models, [MARKET], unique="id").select(
        "id",
        MARKET,
        LABEL,
        F.zeroifnull("fit_rows").alias("fit_rows"),
        predict_from_coefficients("coefficients"),
    )


def filter_valid_models(saved_models: DataFrame) -> DataFrame:
    """Keep saved models with a non-null market and a finite value for every coefficient of the demand formula."""
    expected_sizes = {
        name: len(factor.levels)
        for name, factor in zip(EFFECT_FIELDS, DEMAND_FORMULA.factors)
    }
    expected_sizes[WEIGHT_FIELD] = len(DEMAND_FORMULA.numeric)
    arrays_sql = ", ".join(
        [
            "array(coefficients.intercept)",
            *[f"coefficients.{name}" for name in expected_sizes],
        ]
    )
    conditions = [
        f"size(coefficients.{name}) = {size}" for name, size in expected_sizes.items()
    ]
    conditions.append(
        f"forall(concat({arrays_sql}), number -> abs(number) < double('Infinity'))"
    )
    return saved_models.filter(" AND ".join([f"{MARKET} IS NOT NULL", *conditions]))


def score_as_of(rows: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Score each row with its market's latest valid model as of the row's time; ties go to the highest ``model_id``.

    The as-of join unions models and rows into one timeline per market and forward-fills the latest model. This avoids
    pairing a row with any model other than the one that scores it.
    """
    model_events_df = filter_valid_models(saved_models).selectExpr(
        MARKET,
        "saved_at AS pickup_datetime",
        "false AS is_row",
        "model_id AS id",
        "struct(saved_at, model_id, coefficients) AS model",
    )
    timeline_df = model_events_df.unionByName(
        rows.withColumn("is_row", F.lit(True)), allowMissingColumns=True
    )
    hot_keys = HotKeys.find(
        rows.select(MARKET).union(saved_models.select(MARKET)), [MARKET]
    )
    return (
        add_running_aggregates(
            timeline_df,
            [MARKET],
            ["pickup_datetime", "is_row", "id"],
            ["model"],
            hot_keys,
            F.max,
        )
        .filter("is_row")
        .select(
            "id",
            MARKET,
            LABEL,
            "model_so_far.model_id",
            predict_from_coefficients("model_so_far.coefficients"),
        )
    )
