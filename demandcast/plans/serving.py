"""Champion/challenger selection of the serving model for each market."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.columns import LABEL, MARKET
from demandcast.functions.clock import timestamp_ntz_literal
from demandcast.functions.errors import rmse
from demandcast.models.formula import DEMAND_FORMULA
from demandcast.models.linear import predict_from_coefficients
from demandcast.models.market_linear import (
    MIN_TRAINING_DATES,
    fit_market_linear,
    filter_valid_models,
)
from demandcast.operators.skew import salted_join
from demandcast.plans.recipes import build, compute_build_fingerprint
from demandcast.sources.folders import stage
from demandcast.sources.inputs import (
    SAVED_MODELS,
    TEST_ROWS,
    TRAIN_ROWS,
    Source,
    fingerprint_source,
)
from demandcast.sources.table import Table

COMPARISON_TABLE = "market_model_contest"
SERVING_TABLE = "serving_models"
DISPLACED_TABLE = "displaced_models"


def promote_market_models(
    spark: SparkSession,
    train: Source,
    test: Source,
    saved: Source,
    output: str,
    cutoff: datetime,
    least_dates: int = MIN_TRAINING_DATES,
) -> DataFrame:
    """Refit each market's model, and promote it if it outperforms the latest model saved before the cutoff.

    ``serving_models`` holds each market's selected model in the format that ``score_market_linear`` expects, and
    ``displaced_models`` archives the superseded models. A rerun on the same files writes nothing. Returns both models'
    test RMSE and the decision: ``promoted``, ``kept``, or ``unserved`` if the market has no usable model.
    """
    inputs = (TRAIN_ROWS, train), (TEST_ROWS, test), (SAVED_MODELS, saved)
    fingerprint = compute_build_fingerprint(
        *[fingerprint_source(spark, source) for _, source in inputs],
        cutoff.isoformat(),
        least_dates,
    )
    comparison_df = build(
        Table(spark, output, COMPARISON_TABLE),
        fingerprint,
        lambda: _compare_champion_challenger(
            *[spec.read(spark, source) for spec, source in inputs], cutoff, least_dates
        ),
    )
    promoted_df = comparison_df.filter("decision = 'promoted'")
    retained_df = comparison_df.filter("decision = 'kept'")
    displaced_df = (
        promoted_df.filter(F.isnotnull("incumbent"))
        .select("incumbent.*")
        .select(*SAVED_MODELS.columns)
    )
    Table(spark, output, DISPLACED_TABLE).upsert(displaced_df, ["model_id"])
    serving_df = promoted_df.select(MARKET, "challenger.*").unionByName(
        retained_df.select(MARKET, "incumbent.coefficients", "incumbent.model_id"),
        allowMissingColumns=True,
    )
    build(Table(spark, output, SERVING_TABLE), fingerprint, lambda: serving_df)
    return comparison_df.selectExpr(
        MARKET,
        "incumbent.model_id AS incumbent_model_id",
        "test_rows",
        "incumbent_rmse",
        "challenger_rmse",
        "decision",
    )


def _compare_champion_challenger(
    train: DataFrame,
    test: DataFrame,
    saved: DataFrame,
    cutoff: datetime,
    least_dates: int,
) -> DataFrame:
    """Return each market's ``incumbent`` and ``challenger``, their RMSE on the same test rows, and the decision."""
    markets = (
        train.select(MARKET)
        .union(test.select(MARKET))
        .union(saved.select(MARKET))
        .dropna()
        .distinct()
    )
    latest_model = F.max(
        F.struct("saved_at", "model_id", "model_key", MARKET, "coefficients")
    ).alias("incumbent")
    incumbents = (
        filter_valid_models(saved)
        .filter(F.col("saved_at") < timestamp_ntz_literal(cutoff))
        .groupBy(MARKET)
        .agg(latest_model)
    )
    challenger = F.struct("fit_rows", "coefficients").alias("challenger")
    challengers = fit_market_linear(train, least_dates).select(MARKET, challenger)
    candidates = stage(
        markets.join(incumbents, MARKET, "left").join(challengers, MARKET, "left")
    )

    rmse_exprs = [
        rmse(predict_from_coefficients(f"{role}.coefficients") - F.col(LABEL)).alias(
            f"{role}_rmse"
        )
        for role in ("incumbent", "challenger")
    ]
    test_by_market = salted_join(
        DEMAND_FORMULA.fittable(test), candidates, [MARKET], unique="id"
    ).groupBy(MARKET)
    decision = """CASE WHEN challenger_rmse < incumbent_rmse THEN 'promoted'
                       WHEN incumbent IS NOT NULL THEN 'kept'
                       WHEN challenger_rmse IS NOT NULL THEN 'promoted' ELSE 'unserved' END AS decision"""
    evaluated_df = candidates.join(
        test_by_market.agg(F.count("*").alias("test_rows"), *rmse_exprs), MARKET, "left"
    )
    return evaluated_df.fillna(0, "test_rows").selectExpr("*", decision)
