"""Queries that profile, validate and prepare the model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.columns import LABEL, LAG_COLUMNS
from demandcast.functions.factors import TARGET_HOUR, TARGET_WEEKDAY
from demandcast.models.formula import DEMAND_FORMULA
from demandcast.operators import profiling, sketches
from demandcast.operators.splits import union_splits
from demandcast.plans import modelling, preparation
from demandcast.queries.common import VALIDATION_START, load_train_and_test
from demandcast.sources.folders import make_temp_path
from demandcast.sources.inputs import TRAIN_ROWS

PREVIEW_ROWS = 100
COUNT_COLUMNS = (*LAG_COLUMNS, LABEL)


def preview_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 training rows, ordered by pickup time and id."""
    train_df = TRAIN_ROWS.load(spark, data_dir)
    return (
        train_df.select(*TRAIN_ROWS.columns)
        .orderBy("pickup_datetime", "id")
        .limit(PREVIEW_ROWS)
    )


def validate_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid and invalid train and test rows separately, and return the validation errors."""
    return modelling.validate_model_input(
        spark,
        *load_train_and_test(spark, data_dir),
        make_temp_path(spark, "validation"),
    )


def repair_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test sets, imputing missing lags, labels and calendar values from each market's other rows."""
    return modelling.repair_model_rows(
        spark, *load_train_and_test(spark, data_dir), make_temp_path(spark, "repair")
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training data at the start of the validation week, write both splits, and return each row's split."""
    split_df = preparation.split_by_time(
        spark,
        TRAIN_ROWS.path_in(data_dir),
        make_temp_path(spark, "split"),
        VALIDATION_START,
    )
    return split_df.select("id", "market_id", "pickup_datetime", "split")


def apply_factor_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factor level label and index of each training row's target hour and weekday."""
    return TRAIN_ROWS.load(spark, data_dir).select(
        "id",
        TARGET_HOUR.label().alias("hour_level"),
        TARGET_HOUR.index().alias("hour_index"),
        TARGET_WEEKDAY.label().alias("weekday_name"),
        TARGET_WEEKDAY.index().alias("weekday_index"),
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's 44-element feature vector and the label for each training row."""
    return TRAIN_ROWS.load(spark, data_dir).select(
        "id", DEMAND_FORMULA.design_column().alias("features"), LABEL
    )


def variable_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variable type, declared levels and range of every column in the train and test sets."""
    return union_splits(
        *map(profiling.variable_info, load_train_and_test(spark, data_dir))
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the label and each lag feature."""
    return profiling.numeric_summary(TRAIN_ROWS.load(spark, data_dir), COUNT_COLUMNS)


def factor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows per declared level of target hour and target weekday."""
    return profiling.factor_counts(TRAIN_ROWS.load(spark, data_dir))


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the training label with ten equal-width bins."""
    return profiling.histogram(TRAIN_ROWS.load(spark, data_dir), LABEL)


def label_histogram_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the training label per target weekday, using the same ten bins for each."""
    histogram_df = profiling.histogram(
        TRAIN_ROWS.load(spark, data_dir), LABEL, by=TARGET_WEEKDAY
    )
    return histogram_df.withColumnRenamed(TARGET_WEEKDAY.column, "weekday_name")


def approx_label_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the training label, overall and per target weekday."""
    train_df = TRAIN_ROWS.load(spark, data_dir)
    quantiles_df = sketches.compute_quantiles_by_level(
        train_df, LABEL, TARGET_WEEKDAY, percents=(5, 25, 50, 75, 95, 99)
    )
    return quantiles_df.withColumnsRenamed(
        {"level": "weekday_name", "value": "label_value"}
    )


def predictor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the lag features and the label."""
    return profiling.correlations(TRAIN_ROWS.load(spark, data_dir), COUNT_COLUMNS)


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each market's lag features and label between the train and test sets."""
    return profiling.drift(*load_train_and_test(spark, data_dir), COUNT_COLUMNS)
