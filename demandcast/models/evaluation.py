"""Out-of-sample model evaluation."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.columns import (
    FORECAST,
    HORIZON,
    LABEL,
    MARKET,
    NAIVE_FORECAST,
    date_lag_columns,
    hour_lag_columns,
)
from demandcast.functions.clock import HOURS_PER_DAY, to_date
from demandcast.functions.errors import forecast_error, mae, rmse
from demandcast.functions.factors import TARGET_HOUR, TARGET_WEEKDAY
from demandcast.models.base import Model
from demandcast.models.families import get_model_family
from demandcast.models.formula import DEMAND_FORMULA
from demandcast.models.least_squares import (
    LeastSquaresSummary,
    make_least_squares_summariser,
)
from demandcast.models.linear import (
    LINEAR,
    coefficients_to_record,
    predict_from_coefficients,
)
from demandcast.models.trees import BOOSTED, FOREST
from demandcast.operators.skew import HotKeys, add_running_aggregates, salted_join
from demandcast.operators.splits import union_splits
from demandcast.operators.summaries import iterate_summaries
from demandcast.session import run_concurrently, create_small_df
from demandcast.sources.inputs import COEFFICIENTS_TYPE

PREDICTOR_GROUPS = {
    "none": (),
    "hour": (TARGET_HOUR.column,),
    "weekday": (TARGET_WEEKDAY.column,),
    "hour_lags": hour_lag_columns(),
    "date_lags": date_lag_columns(),
}


def compare_families(
    train_df: DataFrame,
    test_df: DataFrame,
    families: Sequence[str] = (LINEAR, BOOSTED, FOREST),
) -> DataFrame:
    """Return the RMSE of each model family and of the mean and naive baselines, per split.

    Only complete, labelled rows are evaluated. ``best_model`` is the family with the lowest RMSE; ties go to the one
    listed first.
    """
    models = run_concurrently(
        train_df.sparkSession,
        [partial(get_model_family(name).fit, train_df) for name in families],
    )
    (mean_label,) = DEMAND_FORMULA.fittable(train_df).agg(F.avg(LABEL)).first()

    def evaluate_split(df: DataFrame) -> DataFrame:
        scored_df = DEMAND_FORMULA.fittable(df).withColumns(
            {"mean": F.lit(mean_label), "naive": F.col(NAIVE_FORECAST)}
        )
        for model in models:
            scored_df = model.score(scored_df, model.algorithm)
        rmse_cols = [
            rmse(forecast_error(name)).alias(f"{name}_rmse")
            for name in ("mean", "naive", *families)
        ]
        return scored_df.agg(F.count("*").alias("n_rows"), *rmse_cols)

    min_rmse_sql = f"array_min(array({', '.join(f'{name}_rmse' for name in families)}))"
    when_clauses = " ".join(f"WHEN {name}_rmse THEN '{name}'" for name in families)
    return union_splits(evaluate_split(train_df), evaluate_split(test_df)).selectExpr(
        "*", f"CASE {min_rmse_sql} {when_clauses} END AS best_model"
    )


def run_ablation(
    train_df: DataFrame,
    test_df: DataFrame,
    groups: Mapping[str, Sequence[str]] = PREDICTOR_GROUPS,
) -> DataFrame:
    """Return the linear model's train and test RMSE with each predictor group excluded in turn.

    All variants use the same rows. Each input is scanned once, since every fit and RMSE is derived from the two
    least-squares summaries.
    """
    spark = train_df.sparkSession
    summaries = run_concurrently(
        spark,
        [
            partial(LeastSquaresSummary.of, df, DEMAND_FORMULA)
            for df in (train_df, test_df)
        ],
    )
    results = []
    for name, predictors in groups.items():
        coefficients = (
            summaries[0].solve(DEMAND_FORMULA.terms_without(predictors)).coefficients
        )
        rmse_values = [
            (
                math.sqrt(summary.squared_error(coefficients) / summary.rows)
                if summary.rows and summaries[0].rows
                else None
            )
            for summary in summaries
        ]
        results.append((name, *rmse_values))
    return create_small_df(
        spark, results, "left_out string, train_rmse double, test_rmse double"
    )


def _iter_nightly_fits(
    df: DataFrame, horizon: int, warm_up_dates: int
) -> Iterator[tuple[int, int, dict]]:
    """Yield the epoch day, training row count and coefficients for each day after the warm-up period.

    Each fit uses only the labels available at the start of its day. A day's rows are summarised in two buckets,
    because the labels for its last hours become available one day later than the rest. Every fit is then a cumulative
    merge of those summaries.
    """
    horizon_days, remainder_hours = divmod(horizon, HOURS_PER_DAY)
    bucket_col = F.expr(
        f"2 * unix_date(date(pickup_datetime)) + int(hour(pickup_datetime) + {remainder_hours} >= {HOURS_PER_DAY})"
    )
    train_summary = LeastSquaresSummary.empty(DEMAND_FORMULA)
    pending = deque()
    seen_days = []
    for bucket, summary in iterate_summaries(
        DEMAND_FORMULA.indexed(df),
        bucket_col,
        DEMAND_FORMULA.columns,
        make_least_squares_summariser(DEMAND_FORMULA),
    ):
        day, crosses_midnight = divmod(bucket, 2)
        if not seen_days or day != seen_days[-1]:
            seen_days.append(day)
            while pending and pending[0][0] < day:
                train_summary += pending.popleft()[1]
            if len(seen_days) > warm_up_dates:
                yield day, train_summary.rows, coefficients_to_record(
                    train_summary.solve().coefficients
                )
        pending.append(
            (day + horizon_days + crosses_midnight, LeastSquaresSummary(*summary))
        )


def rolling_backtest(
    df: DataFrame, horizon: int = HORIZON, warm_up_dates: int = 21
) -> DataFrame:
    """Backtest the linear model by refitting nightly on all available labels and evaluating on the following day.

    The input is scanned twice regardless of the number of days: once to fit and once to evaluate.
    """
    df = DEMAND_FORMULA.fittable(df)
    schema = f"day int, fit_rows bigint, coefficients {COEFFICIENTS_TYPE}"
    # One row per calendar date, so this is small enough to broadcast.
    folds_df = F.broadcast(
        create_small_df(
            df.sparkSession, _iter_nightly_fits(df, horizon, warm_up_dates), schema
        )
    )
    return (
        df.withColumn("day", F.unix_date(to_date("pickup_datetime")))
        .join(folds_df, "day")
        .select("*", predict_from_coefficients("coefficients"))
        .groupBy(F.date_from_unix_date("day").alias("fold_date"), "fit_rows")
        .agg(
            F.count("*").alias("test_rows"),
            rmse(forecast_error(FORECAST)).alias("rmse"),
            mae(forecast_error(FORECAST)).alias("mae"),
            rmse(forecast_error(NAIVE_FORECAST)).alias("naive_rmse"),
        )
    )


def forecast_with_intervals(
    model: Model,
    train_df: DataFrame,
    test_df: DataFrame,
    coverage_percent: int = 90,
    group_col: str = MARKET,
) -> DataFrame:
    """Score the test set and add prediction intervals from the exact quantiles of each group's training residuals.

    Errors scale with market size, so a single global interval would be miscalibrated for individual markets.
    """
    residuals_df = (
        model.score(model.formula.fittable(train_df))
        .select(
            group_col,
            "id",
            (-forecast_error(FORECAST, model.formula.label)).alias("residual"),
        )
        .withColumn("rank", F.lit(1))
    )
    quantile_numerators = {
        "lower_pickups": 100 - coverage_percent,
        "upper_pickups": 100 + coverage_percent,
    }
    quantile_template = "max(if(rank_so_far = (rank_in_all * {share} + 199) div 200, residual, NULL)) AS {name}"
    offsets_df = (
        add_running_aggregates(
            residuals_df,
            [group_col],
            ["residual", "id"],
            ["rank"],
            HotKeys.find(train_df, [group_col]),
        )
        .groupBy(group_col)
        .agg(
            *[
                F.expr(quantile_template.format(name=name, share=numerator))
                for name, numerator in quantile_numerators.items()
            ]
        )
    )
    output_cols = ["id", group_col, model.formula.label, FORECAST]
    joined_df = salted_join(
        model.score(test_df).select(*output_cols), offsets_df, [group_col], unique="id"
    )
    return joined_df.select(
        *output_cols,
        *[F.expr(f"{FORECAST} + {name} AS {name}") for name in quantile_numerators],
    )
