"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from demandcast.columns import DATE_LAGS, HOUR_LAGS
from demandcast.functions.factors import Factor
from demandcast.models.formula import DEMAND_FORMULA, Formula, build_demand_formula
from demandcast.plans import (
    exchange,
    feeds,
    forecasting,
    incremental,
    modelling,
    preparation,
    serving,
)
from demandcast.queries.catalog import QUERIES
from demandcast.session import start_session
from demandcast.sources.inputs import (
    FEED_LINES,
    FILES_PER_BATCH,
    ISSUED_FORECASTS,
    TEST_ROWS,
    TRAIN_ROWS,
    TRIPS,
    Source,
    read_source,
)
from demandcast.sources.table import Table
from demandcast.streaming import forecasts, trips
from demandcast.streaming.batches import await_all


def query(
    spark: SparkSession, name: str, data_dir: str, save_as: str | None = None
) -> DataFrame:
    """Run a named query with its default settings on a data directory, and optionally save the result."""
    if name not in QUERIES:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    result_df = QUERIES[name](spark, data_dir)
    return Table(spark, save_as).replace(result_df).read() if save_as else result_df


def show(spark: SparkSession, table: Source) -> DataFrame:
    """Print the first rows of a stored table, such as a report."""
    return read_source(spark, table)


def unused_folders(spark: SparkSession, table: str, keep_versions: int = 2) -> str:
    """List the folders referenced only by superseded versions of a stored table."""
    return "\n".join(Table(spark, table).unused_folders(keep_versions))


BATCH_JOBS = (
    feeds.load_trip_feed,
    feeds.merge_trip_feed,
    preparation.build_hourly_series,
    preparation.build_training_table,
    preparation.build_zone_series,
    preparation.build_zone_training_table,
    preparation.split_by_time,
    incremental.upsert_hourly_counts,
    incremental.upsert_monthly_arrivals,
    incremental.refresh_training_table,
    modelling.validate_model_input,
    modelling.repair_model_rows,
    modelling.fit_and_score,
    modelling.train_and_store,
    modelling.score_with_stored_model,
    modelling.save_models_by_key,
    modelling.tune_and_store,
    modelling.forecast_markets,
    serving.promote_market_models,
    forecasting.trips_to_forecasts,
    forecasting.publish_zone_tables,
    forecasting.forecast_next_hours,
    forecasting.forecast_areas,
    forecasting.compact_forecasts,
    exchange.export_to_database,
    exchange.import_from_database,
    query,
    show,
    unused_folders,
)
STREAM_JOBS = (
    trips.stream_trip_feed,
    trips.stream_hourly_counts,
    trips.stream_corrected_counts,
    trips.stream_late_routing,
    trips.stream_latest_features,
    forecasts.stream_scores,
    forecasts.stream_training,
    forecasts.stream_retrain_and_swap,
    forecasts.stream_forecast_errors,
)

# Maps each streaming job parameter to the input table definition used to read its directory.
_STREAMING_INPUT_TABLES = {
    "trips": TRIPS,
    "lines": FEED_LINES,
    "issued": ISSUED_FORECASTS,
    "labelled": TRAIN_ROWS,
    "rows": TEST_ROWS,
}

# The database connection comes from the session config, which keeps credentials out of shell history.
_NON_OPTION_PARAMS = ("spark", "database")
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    bool: {"action": "store_true"},
    datetime: {"type": datetime.fromisoformat},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
}


def _category(text: str) -> Factor:
    column, _, levels_csv = text.partition("=")
    labels = tuple(levels_csv.split(","))
    return Factor(column, column, tuple(map(int, labels)), labels)


def _setting(text: str) -> tuple[str, float]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


# Options used to build a job's model formula and tree hyperparameters.
_MODEL_OPTIONS = {
    "--label": {"default": DEMAND_FORMULA.label, "help": "default: %(default)s"},
    "--categories": {
        "type": _category,
        "nargs": "*",
        "default": DEMAND_FORMULA.factors,
        "metavar": "COLUMN=LEVEL,LEVEL",
    },
    "--numeric": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "default: the hourly and daily lags",
    },
    "--hour-lags": {"type": int, "default": HOUR_LAGS, "help": "default: %(default)s"},
    "--date-lags": {"type": int, "default": DATE_LAGS, "help": "default: %(default)s"},
    "--trees": {
        "type": _setting,
        "nargs": "+",
        "default": (),
        "metavar": "NAME=VALUE",
        "help": "such as n_trees=20",
    },
}


def _pop_model_arguments(options: dict) -> dict:
    lag_columns = build_demand_formula(
        options.pop("hour_lags"), options.pop("date_lags")
    ).numeric
    formula = Formula(
        options.pop("label"),
        tuple(options.pop("categories")),
        tuple(options.pop("numeric") or lag_columns),
    )
    return {"formula": formula, "trees": dict(options.pop("trees"))}


def _add_command(subparsers: argparse.Action, job: Callable) -> None:
    docstring = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=docstring.splitlines()[0],
        description=docstring,
    )
    subparser.set_defaults(job=job)
    type_hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "formula":
            for option, option_kwargs in _MODEL_OPTIONS.items():
                subparser.add_argument(option, **option_kwargs)
        elif name not in (*_NON_OPTION_PARAMS, "trees"):
            required = parameter.default is parameter.empty
            default_kwargs = (
                {}
                if required
                else {"default": parameter.default, "help": "default: %(default)s"}
            )
            type_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(type_hints[name], {})
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                **default_kwargs,
                **type_kwargs,
            )
    if job in STREAM_JOBS:
        subparser.add_argument(
            "--files-per-batch",
            type=int,
            default=FILES_PER_BATCH,
            help="default: %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="demandcast", description="Hourly demand forecasting on Spark."
    )
    parser.add_argument(
        "--print-rows",
        type=int,
        default=10,
        help="rows of the result to print; default: %(default)s",
    )
    parser.add_argument(
        "--view",
        action="append",
        default=[],
        metavar="NAME=SOURCE",
        help="name a source for SQL",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in (*BATCH_JOBS, *STREAM_JOBS):
        _add_command(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    print_rows = options.pop("print_rows")
    views = options.pop("view")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("demandcast").setLevel(logging.INFO)
    spark = start_session(f"demandcast {job.__name__}")
    for name, _, source in (view.partition("=") for view in views):
        read_source(spark, source).createOrReplaceTempView(name)

    if "categories" in options:
        options.update(_pop_model_arguments(options))
    if job in STREAM_JOBS:
        files_per_batch = options.pop("files_per_batch")
        for name in _STREAMING_INPUT_TABLES.keys() & options.keys():
            options[name] = _STREAMING_INPUT_TABLES[name].stream(
                spark, options[name], files_per_batch
            )
        streaming_queries = job(**options)
        await_all(
            streaming_queries
            if isinstance(streaming_queries, tuple)
            else [streaming_queries]
        )
        return
    result = job(spark, **options)
    if not isinstance(result, DataFrame):
        print(result)
    elif print_rows:
        result.show(print_rows, truncate=False)
