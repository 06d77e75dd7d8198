"""Queries that fit, summarize, store and evaluate the demand models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.columns import FORECAST, LABEL, NAIVE_FORECAST
from demandcast.functions.errors import forecast_error, rmse
from demandcast.models import ensembles, evaluation
from demandcast.models.families import get_model_family
from demandcast.models.formula import DEMAND_FORMULA, build_demand_formula
from demandcast.models.least_squares import LeastSquaresSummary
from demandcast.models.linear import LINEAR, LinearModel, fit_linear
from demandcast.models.market_linear import score_as_of
from demandcast.models.poisson import fit_poisson
from demandcast.models.store import ModelStore
from demandcast.models.trees import BOOSTED, FOREST, fit_boosted
from demandcast.operators.splits import split_train_test
from demandcast.plans import modelling, preparation, serving
from demandcast.queries.common import (
    TEST_START,
    VALIDATION_START,
    as_view,
    load_train_and_test,
)
from demandcast.session import run_concurrently
from demandcast.sources.database import Database
from demandcast.sources.folders import make_temp_path
from demandcast.sources.inputs import SAVED_MODELS, TEST_ROWS, TRAIN_ROWS, TRIPS
from demandcast.sources.table import Table


def linear_fit_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the inputs, fit the linear model, and store the scores of the train and test rows."""
    return modelling.fit_and_score(
        spark,
        *load_train_and_test(spark, data_dir),
        make_temp_path(spark, LINEAR),
        LINEAR,
    )


def boosted_fit_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the inputs, fit the boosted trees, and store the scores of the train and test rows."""
    return modelling.fit_and_score(
        spark,
        *load_train_and_test(spark, data_dir),
        make_temp_path(spark, BOOSTED),
        BOOSTED,
    )


def forest_fit_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the inputs, fit the random forest, and store the scores of the train and test rows."""
    return modelling.fit_and_score(
        spark,
        *load_train_and_test(spark, data_dir),
        make_temp_path(spark, FOREST),
        FOREST,
    )


def poisson_fit_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test rows with a Poisson regression, whose forecasts are never negative."""
    train, test = load_train_and_test(spark, data_dir)
    return fit_poisson(train).score_table(test)


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's coefficients with their standard errors and significance."""
    return LinearModel.from_summary(
        LeastSquaresSummary.of(TRAIN_ROWS.load(spark, data_dir), DEMAND_FORMULA)
    ).coefficient_table(spark)


def linear_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's goodness-of-fit statistics on the training rows."""
    train = TRAIN_ROWS.load(spark, data_dir)
    return LinearModel.from_summary(
        LeastSquaresSummary.of(train, DEMAND_FORMULA)
    ).fit_statistics(spark, train.count())


def boosting_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted model's train and test error after each boosting iteration."""
    train, test = load_train_and_test(spark, data_dir)
    return ensembles.error_curve(fit_boosted(train), train, test)


def ensemble_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, training error and feature importances of the boosted model and the random forest."""
    train = TRAIN_ROWS.load(spark, data_dir)

    def fit_and_summarize(family: str) -> DataFrame:
        model = get_model_family(family).fit(train)
        return ensembles.ensemble_summary(model, model.score(train))

    boosted_summary, forest_summary = run_concurrently(
        spark, [partial(fit_and_summarize, BOOSTED), partial(fit_and_summarize, FOREST)]
    )
    return boosted_summary.unionByName(forest_summary)


def forest_out_of_bag_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's out-of-bag error by number of trees."""
    return ensembles.out_of_bag_error(TRAIN_ROWS.load(spark, data_dir))


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search three depths and three tree counts on the validation week, and store the best boosted model."""
    return modelling.tune_and_store(
        spark,
        TRAIN_ROWS.path_in(data_dir),
        make_temp_path(spark, "tuning"),
        VALIDATION_START,
    )


def train_and_store_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the boosted model to a new store, and return its metadata with the reloaded model's training RMSE."""
    train = TRAIN_ROWS.load(spark, data_dir)
    store = ModelStore(spark, make_temp_path(spark, "store"))
    modelling.train_and_store(spark, train, store.folder)
    scored_df = store.load().model.score(DEMAND_FORMULA.fittable(train))
    naive_rmse, train_rmse = scored_df.agg(
        rmse(forecast_error(NAIVE_FORECAST)), rmse(forecast_error(FORECAST))
    ).first()
    metadata_df = store.listing().select("version", "algorithm", "n_trees", "fit_rows")
    return metadata_df.withColumns(
        {"naive_rmse": F.lit(naive_rmse), "train_rmse": F.lit(train_rmse)}
    )


def score_with_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a linear and then a boosted model, score the test rows twice with the latest, and count duplicates."""
    (train, test), output_dir = load_train_and_test(spark, data_dir), make_temp_path(
        spark, "scoring"
    )
    for family in (LINEAR, BOOSTED):
        modelling.train_and_store(spark, train, output_dir, family)
    with as_view(test) as view:
        for _ in range(2):
            version = modelling.score_with_stored_model(
                spark, f"SELECT * FROM {view}", store=output_dir, output=output_dir
            )
    scores = Table(spark, output_dir, modelling.TEST_SCORES_TABLE).read()
    return scores.groupBy(*scores.columns).agg(
        F.count("*").alias("copies"), F.expr(f"{version}L AS model_version")
    )


def append_scores_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a stored linear model's scores for two overlapping periods to a database table, and count duplicates."""
    (train, test), store_dir = load_train_and_test(spark, data_dir), make_temp_path(
        spark, "scoring"
    )
    modelling.train_and_store(spark, train, store_dir, LINEAR)
    database = Database.of_session(spark)
    table_name = modelling.TEST_SCORES_TABLE
    passthrough_columns = ["id", "pickup_datetime"]
    database.create_table(
        spark,
        table_name,
        f"{FORECAST} double, {LABEL} bigint, id bigint, pickup_datetime timestamp_ntz",
    )
    with as_view(test) as view:
        for time_filter in (
            "< TIMESTAMP_NTZ '2013-03-29'",
            ">= TIMESTAMP_NTZ '2013-03-28'",
        ):
            query = f"SELECT * FROM {view} WHERE pickup_datetime {time_filter}"
            modelling.score_with_stored_model(
                spark,
                query,
                store_dir,
                store_dir,
                None,
                f"database:{table_name}",
                passthrough_columns,
                database,
            )
    return (
        database.read_table(spark, table_name, "id")
        .groupBy(*passthrough_columns, LABEL, FORECAST)
        .agg(F.count("*").alias("copies"))
    )


def train_from_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear and a small boosted model on 31 hourly lags from a SQL query, and score with the reloaded models."""
    store = ModelStore(spark, make_temp_path(spark, "own-formula"))
    features_df = preparation.build_zone_training_table(
        spark, TRIPS.path_in(data_dir), store.folder, hour_lags=30
    )
    formula = build_demand_formula(hour_lags=30, date_lags=0)
    tree_settings = {"n_trees": 20, "max_depth": 4, "learning_rate": 0.2}
    with as_view(features_df) as view:
        query = f"sql:SELECT * FROM {view} WHERE target_pickup_datetime < TIMESTAMP_NTZ '{TEST_START}'"
        modelling.train_and_store(
            spark, query, store.folder, LINEAR, key=LINEAR, formula=formula
        )
        modelling.train_and_store(
            spark,
            query,
            store.folder,
            BOOSTED,
            key=BOOSTED,
            formula=formula,
            trees=tree_settings,
        )

    linear_model = store.load(LINEAR).model
    boosted_model = store.load(BOOSTED).model
    _, test = split_train_test(features_df, TEST_START)
    return boosted_model.score(
        linear_model.score(test, "linear_pickups"), "boosted_pickups"
    ).selectExpr(
        "zone_id",
        "pickup_datetime",
        LABEL,
        f"{linear_model.fit_rows}L AS fit_rows",
        "linear_pickups",
        "boosted_pickups",
        f"{boosted_model.ensemble.getNumTrees} AS n_trees",
        f"{max(tree.depth for tree in boosted_model.ensemble.trees)} AS tree_depth",
    )


def save_and_load_models_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the markets' existing models by key, and return each request's status and the model stored under its key."""
    outcomes = modelling.save_models_by_key(
        spark, SAVED_MODELS.path_in(data_dir), make_temp_path(spark, "keyed-store")
    )
    return outcomes.selectExpr(
        "model_id",
        "status",
        "loaded.model_id AS loaded_model_id",
        "loaded.coefficients.lag_weights AS loaded_lag_weights",
    )


def market_linear_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a linear model per market, and score each test row with its market's model."""
    return modelling.forecast_markets(
        spark,
        *load_train_and_test(spark, data_dir),
        make_temp_path(spark, "markets"),
        LINEAR,
    )


def market_boosted_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a boosted model per market, and score each test row with its market's model."""
    return modelling.forecast_markets(
        spark,
        *load_train_and_test(spark, data_dir),
        make_temp_path(spark, "markets"),
        BOOSTED,
    )


def promote_market_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each market's model, and promote it only if it outperforms the saved model on the test rows."""
    input_paths = [
        spec.path_in(data_dir) for spec in (TRAIN_ROWS, TEST_ROWS, SAVED_MODELS)
    ]
    return serving.promote_market_models(
        spark, *input_paths, make_temp_path(spark, "serving"), TEST_START
    )


def score_with_market_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test row with its market's latest saved model as of the row's timestamp."""
    return score_as_of(
        TEST_ROWS.load(spark, data_dir), SAVED_MODELS.load(spark, data_dir)
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linear forecasts for the test rows, with 90 percent prediction intervals from each market's residuals."""
    train, test = load_train_and_test(spark, data_dir)
    return evaluation.forecast_with_intervals(fit_linear(train), train, test)


def compare_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of the linear, boosted and random forest models and two baselines on the same rows."""
    return evaluation.compare_families(*load_train_and_test(spark, data_dir))


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model with a refit before each day, and return the daily errors."""
    return evaluation.rolling_backtest(TRAIN_ROWS.load(spark, data_dir))


def predictor_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's errors with each feature group dropped: hour, weekday, hourly lags or daily lags."""
    return evaluation.run_ablation(*load_train_and_test(spark, data_dir))
