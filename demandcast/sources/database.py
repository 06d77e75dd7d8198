"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType, TimestampNTZType

from demandcast.functions.factors import Factor, apply_factors
from demandcast.functions.literals import quoted
from demandcast.session import is_single_process, create_small_df

# Rows per database round trip, used as both the JDBC fetch size and the write batch size.
ROWS_PER_FETCH = 5000

JDBC_URL_SETTING = "spark.demandcast.jdbc.url"
_MAX_WRITE_ATTEMPTS = 3

# SQL templates for (string to timestamp, timestamp to string). Derby's casts go through the JVM time zone, so its
# templates parse with the TIMESTAMP function and format field by field.
_STANDARD_TIMESTAMP_CASTS = ("CAST({0} AS TIMESTAMP)", "CAST({0} AS CHAR(32))")
_DERBY_TIMESTAMP_CASTS = (
    "TIMESTAMP(CAST({0} AS VARCHAR(32)))",
    "SUBSTR(CHAR(10000 + YEAR({0})), 2, 4) || '-' || TRIM(CHAR(MONTH({0}))) || '-' || TRIM(CHAR(DAY({0}))) || ' ' || "
    "TRIM(CHAR(HOUR({0}))) || ':' || TRIM(CHAR(MINUTE({0}))) || ':' || "
    "TRIM(CHAR(CAST(SECOND({0}) + 0.0000005 AS DECIMAL(8, 6))))",
)


@dataclass(frozen=True)
class Database:
    """A JDBC database, with its connection settings and maximum number of concurrent connections.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. The options and the URL are excluded from
    ``repr``, so logging this object does not leak credentials.

    JDBC converts timestamps through the JVM time zone, which shifts times that daylight saving skips or repeats. To
    avoid this, ``timestamp_ntz`` values are transferred as strings and converted in the database. ``time_sql``
    overrides the default SQL templates for those conversions.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    identifier_quote: str = '"'
    time_sql: tuple[str, str] | None = None

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``spark.demandcast.jdbc.url``, or an embedded in-memory one if unset.

        The fallback uses the Derby engine bundled with Spark. It needs no server, but executors in other processes
        can't access it, so the setting is required on a cluster.
        """
        if url := spark.conf.get(JDBC_URL_SETTING, None):
            return cls(url)
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {JDBC_URL_SETTING}: executors can't see a database inside another process"
            )
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls("jdbc:derby:memory:demandcast;create=true")

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists and is readable."""
        with self._statement(spark) as statement:
            try:
                return statement.execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
            except Py4JJavaError:
                return False

    def create_table(
        self, spark: SparkSession, table: str, schema: str | StructType
    ) -> None:
        """Create an empty table with the given schema and column order, replacing any existing table of that name."""
        self._writer(create_small_df(spark, [], schema), table).mode("overwrite").save()

    def replace_table(self, df: DataFrame, table: str) -> None:
        """Overwrite the table, writing each row exactly once. The old table is kept until all rows are staged."""
        with self._uploaded(df) as staging_table:
            self.create_table(df.sparkSession, table, df.schema.toNullable())
            self._insert(df, staging_table, table)

    def append_to_table(self, df: DataFrame, table: str) -> None:
        """Append rows atomically, matching columns by name. Create the table if it does not exist."""
        with self._uploaded(df) as staging_table:
            self._writer(
                create_small_df(df.sparkSession, [], df.schema.toNullable()), table
            ).mode("ignore").save()
            self._insert(df, staging_table, table)

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str | None = None,
        factors: Iterable[Factor] = (),
        fetch_size: int = ROWS_PER_FETCH,
    ) -> DataFrame:
        """Read a table in parallel and apply factor labels.

        The read is range-partitioned on the integer ``partition_column``, by default the table's first integer column.
        """
        schema = self._reader(spark).option("dbtable", table).load().schema
        partition_column = partition_column or next(
            (col.name for col in schema if isinstance(col.dataType, IntegralType)), None
        )
        subquery = f"(SELECT {self._select_list(schema, self._time_templates()[1])} FROM {table}) stored_rows"
        partition_options = self._ranges(spark, table, partition_column)
        df = (
            self._reader(spark)
            .options(dbtable=subquery, fetchsize=fetch_size, **partition_options)
            .load()
        )
        return apply_factors(_cast_timestamps(df, schema, "timestamp_ntz"), factors)

    def read_query(self, spark: SparkSession, query: str) -> DataFrame:
        """Push a query down to the database and read the result over a single connection."""
        return self._reader(spark).options(query=query, fetchsize=ROWS_PER_FETCH).load()

    @contextmanager
    def _uploaded(self, df: DataFrame) -> Iterator[str]:
        """Write each row exactly once to a new staging table, yield its name, and drop it on exit.

        Each task commits its rows in one transaction, so if an executor is lost just after committing, the task retry
        inserts duplicates. A row count check detects this, and the staging table is then rewritten.
        """
        spark = df.sparkSession
        staging_table = f"upload_{uuid.uuid4().hex[:20]}"
        expected_count = df.count()
        writer = self._writer(
            _cast_timestamps(df, df.schema, "string").repartition(self.connections),
            staging_table,
        )
        try:
            for _ in range(_MAX_WRITE_ATTEMPTS):
                writer.mode("overwrite").save()
                (actual_count,) = self.read_query(
                    spark, f"SELECT COUNT(*) AS n_rows FROM {staging_table}"
                ).first()
                if actual_count == expected_count:
                    yield staging_table
                    return
            raise RuntimeError(
                f"the database holds {actual_count} rows after {expected_count} were written"
            )
        finally:
            if self.has_table(spark, staging_table):
                with self._statement(spark) as statement:
                    statement.execute(f"DROP TABLE {staging_table}")

    def _insert(self, df: DataFrame, staging_table: str, table: str) -> None:
        """Copy the staged rows into the target table with a single atomic INSERT statement."""
        select_list = self._select_list(df.schema, self._time_templates()[0])
        with self._statement(df.sparkSession) as statement:
            columns = ", ".join(map(self._quoted, df.columns))
            statement.execute(
                f"INSERT INTO {table} ({columns}) SELECT {select_list} FROM {staging_table}"
            )

    @contextmanager
    def _statement(self, spark: SparkSession) -> Iterator:
        if "driver" in self.options:
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.options["driver"]
            )
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.options))
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection.createStatement()

    def _time_templates(self) -> tuple[str, str]:
        return self.time_sql or (
            _DERBY_TIMESTAMP_CASTS
            if self.url.startswith("jdbc:derby:")
            else _STANDARD_TIMESTAMP_CASTS
        )

    def _select_list(self, schema: StructType, cast_template: str) -> str:
        templates = dict.fromkeys(
            _get_timestamp_columns(schema), cast_template + " AS {0}"
        )
        return ", ".join(
            templates.get(name, "{0}").format(self._quoted(name))
            for name in schema.names
        )

    def _quoted(self, column: str) -> str:
        quote = self.identifier_quote
        return quote + column.replace(quote, 2 * quote) + quote

    def _ranges(self, spark: SparkSession, table: str, column: str | None) -> dict:
        if column is None:
            return {}
        quoted_column = self._quoted(column)
        bounds_df = self.read_query(
            spark,
            f"SELECT MIN({quoted_column}) AS low_end, MAX({quoted_column}) AS high_end FROM {table}",
        )
        lower, upper = bounds_df.first()
        if lower is None:
            return {}
        return dict(
            partitionColumn=column,
            lowerBound=int(lower),
            upperBound=int(upper),
            numPartitions=self.connections,
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            url=self.url, preferTimestampNTZ=True, **self.options
        )

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        return df.write.format("jdbc").options(
            url=self.url, dbtable=table, batchsize=ROWS_PER_FETCH, **self.options
        )


def _get_timestamp_columns(schema: StructType) -> list[str]:
    return [col.name for col in schema if isinstance(col.dataType, TimestampNTZType)]


def _cast_timestamps(df: DataFrame, schema: StructType, sql_type: str) -> DataFrame:
    return df.withColumns(
        {
            name: F.col(quoted(name)).cast(sql_type)
            for name in _get_timestamp_columns(schema)
        }
    )
