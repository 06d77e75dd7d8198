"""Input schemas, schema validation, and batch and streaming readers."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.columns import LABEL, LAG_COLUMNS
from demandcast.functions.trip_lines import LINE_FIELDS
from demandcast.sources import folders
from demandcast.sources.database import Database
from demandcast.sources.table import Table

Source = DataFrame | str

CATALOG_PREFIX = "table:"
DATABASE_PREFIX = "database:"
SQL_PREFIX = "sql:"
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

# Limit the files per micro-batch, so that stopping a stream during a backlog loses a bounded amount of work.
FILES_PER_BATCH = 10_000

# By default, Spark ignores files over a week older than the newest one, such as backfills with their original mtimes.
_MAX_FILE_AGE = "365000d"


class SchemaError(ValueError):
    """Raised when an input is missing a required column or has a column of an incompatible type."""


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read any supported source as a DataFrame.

    A source is a DataFrame, ``table:NAME`` for a table or view in the catalog, ``database:NAME`` for a table in the
    session's relational database, ``sql:QUERY`` for a Spark SQL query, or the path to a stored table or to
    Parquet data.
    """
    if isinstance(source, DataFrame):
        return source
    source = str(source)
    if source.startswith(SQL_PREFIX):
        return spark.sql(source.removeprefix(SQL_PREFIX))
    if source.startswith(CATALOG_PREFIX):
        return spark.table(source.removeprefix(CATALOG_PREFIX))
    if source.startswith(DATABASE_PREFIX):
        return Database.of_session(spark).read_table(
            spark, source.removeprefix(DATABASE_PREFIX)
        )
    table = Table(spark, source)
    return (
        table.read()
        if not folders.is_file(spark, source) and table.exists()
        else spark.read.parquet(source)
    )


def fingerprint_source(spark: SparkSession, source: Source) -> str:
    """Fingerprint a source from its file paths, sizes and modification times, without reading file contents.

    Changes to non-path sources can't be detected, so they get a new fingerprint on every call.
    """
    if isinstance(source, DataFrame) or str(source).startswith(
        (CATALOG_PREFIX, DATABASE_PREFIX, SQL_PREFIX)
    ):
        return uuid.uuid4().hex
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(source))
    )
    count, checksum = files_df.select(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{checksum}"


def _can_upcast(from_type: str, to_type: str) -> bool:
    return {from_type, to_type} <= set(INTEGER_TYPES) and INTEGER_TYPES.index(
        from_type
    ) < INTEGER_TYPES.index(to_type)


@dataclass(frozen=True)
class InputSpec:
    """The name and schema of an input table. ``columns`` maps column names to SQL types."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def check(self, df: DataFrame, needed: Iterable[str] | None = None) -> DataFrame:
        """Validate the schema, raising a ``SchemaError`` that lists every missing column and type mismatch.

        ``needed`` lists the required columns, by default all declared columns. Narrower integer types are upcast.
        """
        actual_types = dict(df.dtypes)
        errors = [
            f"{name} is missing"
            for name in (self.columns if needed is None else needed)
            if name not in actual_types
        ]
        mismatches = {
            name: expected
            for name, expected in self.columns.items()
            if actual_types.get(name, expected) != expected
        }
        errors += [
            f"{name} is {actual_types[name]}, not {expected}"
            for name, expected in mismatches.items()
            if not _can_upcast(actual_types[name], expected)
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return df.withColumns(
            {name: F.col(name).cast(expected) for name, expected in mismatches.items()}
        )

    def read(
        self, spark: SparkSession, source: Source, needed: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a source and validate its schema."""
        return self.check(read_source(spark, source), needed)

    def path_in(self, data_dir: str) -> str:
        """Return the path of this input under ``data_dir``."""
        return folders.join(data_dir, f"{self.name}.parquet")

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this input from ``data_dir`` and validate its schema."""
        return self.read(spark, self.path_in(data_dir))

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Read a directory of Parquet files, or a single file, as a stream with the declared schema.

        Every file is read once, regardless of age. Stored tables are rejected because they are not append-only.
        """
        path = str(path)
        if folders.is_file(spark, path):
            # The file source requires a directory or a glob, so convert a single file to a glob that matches only it.
            parent_dir, separator, file_name = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{file_name}}}"
        elif Table(spark, path).exists():
            raise ValueError(
                f"{path} is a stored table; a stream can only follow a folder that files are added to"
            )
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": _MAX_FILE_AGE}
        return spark.readStream.schema(self.ddl).options(**options).parquet(path)


TRIPS = InputSpec(
    "taxi_trips",
    {
        **LINE_FIELDS,
        "store_and_fwd_flag": "string",
        "meter_note": "string",
        "received_at": "timestamp_ntz",
    },
)
FEED_LINES = InputSpec(
    "trip_feed_lines",
    {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
        "received_at": "timestamp_ntz",
    },
)
ZONES = InputSpec(
    "pickup_zones", {"zone_id": "bigint", "zone_name": "string", "district": "string"}
)

MODEL_COLUMNS = {
    "id": "bigint",
    "market_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "target_pickup_hour": "int",
    "target_pickup_dw": "int",
    **dict.fromkeys(LAG_COLUMNS, "bigint"),
    LABEL: "bigint",
}
TRAIN_ROWS = InputSpec("model_train_rows", MODEL_COLUMNS)
TEST_ROWS = InputSpec("model_test_rows", MODEL_COLUMNS)

COEFFICIENTS_TYPE = "struct<intercept:double,hour_effects:array<double>,weekday_effects:array<double>,lag_weights:array<double>>"
SAVED_MODELS = InputSpec(
    "saved_models",
    {
        "model_id": "bigint",
        "model_key": "string",
        "market_id": "bigint",
        "saved_at": "timestamp_ntz",
        "coefficients": COEFFICIENTS_TYPE,
    },
)
ISSUED_FORECASTS = InputSpec(
    "issued_forecasts",
    {
        "zone_id": "bigint",
        "target_pickup_datetime": "timestamp_ntz",
        "model_name": "string",
        "issued_pickups": "double",
        "scored_at": "timestamp_ntz",
    },
)
