"""Imputation of missing model input values from other rows covering the same market and hour or date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.columns import (
    HORIZON,
    LABEL,
    MARKET,
    date_lag_columns,
    hour_lag_columns,
)
from demandcast.functions.clock import HOURS_PER_DAY, add_hours
from demandcast.functions.factors import TARGET_HOUR, TARGET_WEEKDAY
from demandcast.operators.skew import salted_join

_PERIOD_KEY = (MARKET, "is_date", "period")


def _get_periods_by_column(horizon: int) -> dict[str, tuple[bool, str]]:
    """Map each count column to whether it is daily rather than hourly, and SQL for the epoch day or hour it covers."""
    epoch_day_sql = "bigint(unix_date(CAST(pickup_datetime AS date)))"
    epoch_hour_sql = f"{epoch_day_sql} * {HOURS_PER_DAY} + hour(pickup_datetime)"
    hourly_periods = {
        name: (False, f"{epoch_hour_sql} - {lag}")
        for lag, name in enumerate(hour_lag_columns())
    }
    daily_periods = {
        name: (True, f"{epoch_day_sql} - {lag}")
        for lag, name in enumerate(date_lag_columns(), start=1)
    }
    return {
        **hourly_periods,
        **daily_periods,
        LABEL: (False, f"{epoch_hour_sql} + {horizon}"),
    }


def repair_rows(
    df: DataFrame, key_cols: Sequence[str] = ("id",), horizon: int = HORIZON
) -> DataFrame:
    """Recompute the target calendar columns from each row's timestamp, and impute null or negative lags and labels.

    Each invalid value is replaced with the count that the market's rows hold for the same hour or date, or null if
    there is none or the counts conflict. ``repaired_values`` counts a row's values that changed to a non-null value,
    and ``missing_values`` those left null. Only incomplete rows are joined; complete rows just contribute their counts,
    which are partially aggregated before the shuffle.
    """
    periods = _get_periods_by_column(horizon)
    struct_exprs = [
        "struct({} AS is_date, {} AS period, {} AS n)".format(*period, name)
        for name, period in periods.items()
    ]
    exploded_cells = F.expr(
        f"posexplode(array({', '.join(struct_exprs)})) AS (place, cell)"
    )
    is_complete = F.expr(
        " AND ".join(f"coalesce({name} >= 0, false)" for name in periods)
    )

    valid_cells = (
        df.select(MARKET, exploded_cells).select(MARKET, "cell.*").filter("n >= 0")
    )
    period_counts = valid_cells.groupBy(*_PERIOD_KEY).agg(
        F.expr("if(min(n) = max(n), min(n), NULL) AS agreed")
    )
    invalid_cells = (
        df.filter(~is_complete)
        .select(*key_cols, MARKET, exploded_cells)
        .select("*", "cell.*")
        .filter("n IS NULL OR n < 0")
    )
    fills_by_row = salted_join(
        invalid_cells, period_counts, _PERIOD_KEY, unique=key_cols[-1]
    ).groupBy(*key_cols)
    incomplete_with_fills = df.filter(~is_complete).join(
        fills_by_row.agg(
            F.expr("map_from_entries(collect_list(struct(place, agreed))) AS fills")
        ),
        list(key_cols),
    )

    target_time = add_hours("pickup_datetime", horizon)
    new_values = {
        TARGET_HOUR.column: F.hour(target_time),
        TARGET_WEEKDAY.column: F.dayofweek(target_time),
    }
    new_values |= {
        name: F.expr(f"if({name} >= 0, {name}, fills[{index}])")
        for index, name in enumerate(periods)
    }
    repaired_count = sum(
        (value.isNotNull() & ~value.eqNullSafe(F.col(name))).cast("int")
        for name, value in new_values.items()
    )
    missing_count = sum(value.isNull().cast("int") for value in new_values.values())
    combined = df.filter(is_complete).unionByName(
        incomplete_with_fills, allowMissingColumns=True
    )
    return combined.withColumns(
        {
            **new_values,
            "repaired_values": repaired_count,
            "missing_values": missing_count,
        }
    ).drop("fills")
