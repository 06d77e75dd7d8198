"""Parsing and validation of the lines in trip feed files.

Spark's CSV reader is too permissive for this feed: it accepts quotes, exponents and loosely formatted dates, and it
doesn't report why a line was rejected. These rules are plain column expressions that assign each line one status.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.errors import is_finite

# Line schema: field names and SQL types, in order.
LINE_FIELDS = {
    "trip_id": "bigint",
    "cab_id": "bigint",
    "zone_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "trip_time_in_secs": "int",
    "passenger_count": "int",
    "trip_distance": "double",
}

# Accepted format for each type. The subsequent cast rejects overflows and invalid dates such as 30 February.
_TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}
_HEADER_PATTERN = r"(?i)\Atrip_id\z"

STATUS_OK = "ok"
STATUS_HEADER = "header"


def _parse_field(raw: Column, sql_type: str) -> Column:
    value = F.when(
        raw.rlike(rf"\A{_TYPE_PATTERNS[sql_type]}\z"), raw.try_cast(sql_type)
    )
    return F.when(is_finite(value), value) if sql_type == "double" else value


def parse_trip_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into a ``status`` and the seven trip fields. The fields are null unless the status is ``ok``.

    The first matching status is used: ``header``, ``bad_shape`` (not seven fields), ``bad_value`` (a field fails to
    parse), ``incomplete`` (missing trip ID or pickup time) or ``ok``. Fields are trimmed of spaces and carriage
    returns, and empty fields become null.
    """
    raw_cols = {name: F.col(f"_{name}_text") for name in LINE_FIELDS}
    trim_exprs = [
        f"nullif(btrim(get(_fields, {position}), ' \\r'), '') AS _{name}_text"
        for position, name in enumerate(LINE_FIELDS)
    ]
    parsed_df = (
        lines_df.withColumn("_fields", F.split("line_text", ",", len(LINE_FIELDS) + 1))
        .selectExpr("*", *trim_exprs)
        .withColumns(
            {
                name: _parse_field(raw_cols[name], sql_type)
                for name, sql_type in LINE_FIELDS.items()
            }
        )
    )
    status = (
        F.when(raw_cols["trip_id"].rlike(_HEADER_PATTERN), STATUS_HEADER)
        .when(
            F.isnull("line_text") | (F.size("_fields") != len(LINE_FIELDS)), "bad_shape"
        )
        .when(
            reduce(
                or_,
                [raw.isNotNull() & F.isnull(name) for name, raw in raw_cols.items()],
            ),
            "bad_value",
        )
        .when(F.isnull("trip_id") | F.isnull("pickup_datetime"), "incomplete")
        .otherwise(STATUS_OK)
    )
    field_cols = [
        F.expr(f"if(status = '{STATUS_OK}', {name}, NULL) AS {name}")
        for name in LINE_FIELDS
    ]
    # The explode blocks predicate pushdown, which would inline the parsing into filters and split each line many times.
    return parsed_df.withColumn("status", F.explode(F.array(status))).select(
        *lines_df.columns, "status", *field_cols
    )
