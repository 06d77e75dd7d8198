"""Jobs that validate model input, fit and store models, and write scores."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from demandcast.columns import HORIZON
from demandcast.models.ensembles import tune_boosted
from demandcast.models.families import TreeSettings, get_model_family
from demandcast.models.formula import DEMAND_FORMULA, Formula
from demandcast.models.keyed_store import KeyedModelStore
from demandcast.models.linear import LINEAR
from demandcast.models.market_boosted import fit_market_boosted, score_market_boosted
from demandcast.models.market_linear import (
    MIN_TRAINING_DATES,
    fit_market_linear,
    score_market_linear,
)
from demandcast.models.store import ModelStore
from demandcast.models.trees import BOOSTED
from demandcast.operators.profiling import InputProfile, factor_counts
from demandcast.operators.quality import split_valid_and_invalid
from demandcast.operators.repair import repair_rows
from demandcast.operators.splits import TEST, TRAIN, split_train_test, union_splits
from demandcast.plans.reports import (
    check_factor_levels,
    build_input_reports,
    build_model_reports,
    build_report_steps,
)
from demandcast.session import run_concurrently
from demandcast.sources.database import Database
from demandcast.sources.folders import staged
from demandcast.sources.inputs import (
    MODEL_COLUMNS,
    SAVED_MODELS,
    TEST_ROWS,
    TRAIN_ROWS,
    InputSpec,
    SchemaError,
    Source,
)
from demandcast.sources.outputs import destination
from demandcast.sources.table import Table

TRAIN_SCORES_TABLE = "pickups_score_train"
TEST_SCORES_TABLE = "pickups_score_test"

_MARKET_FIT_AND_SCORE = {
    LINEAR: (fit_market_linear, score_market_linear),
    BOOSTED: (fit_market_boosted, score_market_boosted),
}


def validate_model_input(
    spark: SparkSession,
    train: Source,
    test: Source,
    output: str,
    horizon: int = HORIZON,
) -> DataFrame:
    """Split each input into a clean table and a quarantine table that lists each invalid row once with its problems.

    Returns one row per invalid row and problem.
    """

    def validate_split(split: str, rows: DataFrame) -> DataFrame:
        valid_df, invalid_df = split_valid_and_invalid(
            rows, needs_label=split == TRAIN, horizon=horizon
        )
        clean_table = Table(spark, output, f"clean_{split}")
        quarantine_table = Table(spark, output, f"quarantined_{split}")
        run_concurrently(
            spark,
            [
                partial(clean_table.replace, valid_df),
                partial(quarantine_table.replace, invalid_df),
            ],
        )
        return quarantine_table.read().selectExpr(
            "id", "explode(problems) AS problem", "market_id"
        )

    inputs = {TRAIN: TRAIN_ROWS.read(spark, train), TEST: TEST_ROWS.read(spark, test)}
    return union_splits(
        *run_concurrently(
            spark, [partial(validate_split, *item) for item in inputs.items()]
        )
    )


def repair_model_rows(
    spark: SparkSession,
    train: Source,
    test: Source,
    output: str,
    horizon: int = HORIZON,
    train_table: str = "repaired_train",
    test_table: str = "repaired_test",
) -> DataFrame:
    """Fill missing lags, labels and calendar values from each market's other rows, and overwrite a table per split."""
    train = TRAIN_ROWS.read(spark, train)
    test = TEST_ROWS.read(spark, test)
    combined_df = union_splits(
        train.select(*MODEL_COLUMNS), test.select(*MODEL_COLUMNS)
    )

    def write_split(split: str, table_name: str) -> DataFrame:
        return (
            destination(spark, output, table_name)
            .replace(repaired_df.filter(F.col("split") == split).drop("split"))
            .read()
        )

    with staged(repair_rows(combined_df, ["split", "id"], horizon)) as repaired_df:
        split_dfs = run_concurrently(
            spark,
            [
                partial(write_split, TRAIN, train_table),
                partial(write_split, TEST, test_table),
            ],
        )
    return union_splits(*split_dfs)


def read_model_rows(
    spark: SparkSession,
    source: Source,
    name: str,
    formula: Formula,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Read model input and validate its schema.

    The formula's columns must be present and numeric, ``extra_columns`` must be present, and any standard model
    columns must have their declared types.
    """
    df = InputSpec(name, MODEL_COLUMNS).read(
        spark, source, needed=(*extra_columns, *formula.columns)
    )
    if non_numeric := [
        column
        for column in formula.columns
        if not isinstance(df.schema[column].dataType, NumericType)
    ]:
        raise SchemaError(f"{name}: {', '.join(non_numeric)} must be numeric")
    return df


def fit_and_score(
    spark: SparkSession,
    train: Source,
    test: Source,
    output: str,
    family: str = LINEAR,
    train_scores: str = TRAIN_SCORES_TABLE,
    test_scores: str = TEST_SCORES_TABLE,
    formula: Formula = DEMAND_FORMULA,
    trees: TreeSettings | None = None,
) -> DataFrame:
    """Profile the inputs, fit a model on the training rows, overwrite both score tables, and write model reports."""
    fit = get_model_family(family).fitter(formula, trees)
    train = read_model_rows(spark, train, TRAIN_ROWS.name, formula, ["id"])
    test = read_model_rows(spark, test, TEST_ROWS.name, formula, ["id"])

    def profile_inputs() -> int:
        steps = [
            partial(InputProfile, df, formula.label, formula.factors)
            for df in (train, test)
        ]
        profiles = run_concurrently(spark, steps)
        run_concurrently(
            spark,
            build_report_steps(spark, output, build_input_reports(*profiles, formula)),
        )
        return profiles[0].n_rows

    def write_scores(rows: DataFrame, table_name: str) -> DataFrame:
        return (
            destination(spark, output, table_name)
            .replace(model.score_table(rows))
            .read()
        )

    model, n_train_rows = run_concurrently(spark, [partial(fit, train), profile_inputs])
    scores = run_concurrently(
        spark,
        [
            partial(write_scores, train, train_scores),
            partial(write_scores, test, test_scores),
        ],
    )
    run_concurrently(
        spark,
        build_report_steps(
            spark,
            output,
            build_model_reports(model, train, test, n_train_rows, scores[0]),
        ),
    )
    return union_splits(*scores)


def train_and_store(
    spark: SparkSession,
    train: Source,
    store: str,
    family: str = BOOSTED,
    key: str | None = None,
    formula: Formula = DEMAND_FORMULA,
    trees: TreeSettings | None = None,
) -> int:
    """Fit a model, save it with its formula and settings as a new version in the store, and return that version.

    Earlier versions are kept. Rows excluded for a value outside the declared factor levels appear as ``missing`` in
    the store's ``factor_counts`` report.
    """
    fit = get_model_family(family).fitter(formula, trees)
    train = read_model_rows(spark, train, "the training input", formula)
    reports = {
        "factor_counts": lambda: check_factor_levels(
            factor_counts(train, formula.factors), TRAIN
        )
    }
    model, *_ = run_concurrently(
        spark, [partial(fit, train), *build_report_steps(spark, store, reports)]
    )
    return ModelStore(spark, store).save(model, key)


def score_with_stored_model(
    spark: SparkSession,
    query: str,
    store: str,
    output: str,
    key: str | None = None,
    scores: str = TEST_SCORES_TABLE,
    keep: Sequence[str] = ("id",),
    database: Database | None = None,
) -> int:
    """Score the rows of a SQL query with the latest stored model, or the one under ``key``, and append the scores.

    Each output row has the ``keep`` columns, the label and the forecast. Returns the model version used. The write is
    not idempotent: scoring the same rows twice produces duplicates.
    """
    version, model = ModelStore(spark, store).load(key)
    df = read_model_rows(spark, spark.sql(query), "the query", model.formula, keep)
    destination(spark, output, scores, database).append(model.score_table(df, keep))
    return version


def save_models_by_key(spark: SparkSession, requests: Source, store: str) -> DataFrame:
    """Save a batch of models by key in an insert-only store, and return each request's outcome."""
    requests = SAVED_MODELS.read(spark, requests)
    keyed_store = KeyedModelStore(spark, store)
    keyed_store.save(requests)
    return keyed_store.outcomes(requests)


def tune_and_store(
    spark: SparkSession,
    rows: Source,
    store: str,
    cutoff: datetime,
    depths: Sequence[int] = (2, 4, 6),
    sizes: Sequence[int] = (10, 25, 50),
    horizon: int = HORIZON,
) -> DataFrame:
    """Tune the boosted model's depth and tree count, validating on rows from the cutoff on, and store the best."""
    rows = TRAIN_ROWS.read(
        spark, rows, needed=("pickup_datetime", *DEMAND_FORMULA.columns)
    )
    best_model, trials = tune_boosted(
        *split_train_test(rows, cutoff, horizon), depths, sizes
    )
    ModelStore(spark, store).save(best_model)
    return trials


def forecast_markets(
    spark: SparkSession,
    train: Source,
    test: Source,
    output: str,
    family: str = LINEAR,
    least_dates: int = MIN_TRAINING_DATES,
) -> DataFrame:
    """Fit and store a linear or boosted model per market, and overwrite the test scores."""
    if family not in _MARKET_FIT_AND_SCORE:
        raise ValueError(
            f"models per market are {' or '.join(_MARKET_FIT_AND_SCORE)}, not {family!r}"
        )
    fit, score = _MARKET_FIT_AND_SCORE[family]
    train = TRAIN_ROWS.read(spark, train)
    test = TEST_ROWS.read(spark, test)
    model_table = Table(spark, output, f"market_{family}_models").replace(
        fit(train, least_dates=least_dates)
    )
    return (
        Table(spark, output, f"market_{family}_scores")
        .replace(score(test, model_table.read()))
        .read()
    )
