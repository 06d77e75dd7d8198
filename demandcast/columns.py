"""Column names and default settings shared across jobs."""

ZONE = ("zone_id",)
MARKET = "market_id"
LABEL = "target_pickups"
FORECAST = "forecasted_pickups"

# The default model forecasts five hours ahead using the current hour, seven hourly lags and seven daily lags.
HORIZON = 5
HOUR_LAGS = 7
DATE_LAGS = 7


def hour_lag_columns(num_lags: int = HOUR_LAGS) -> tuple[str, ...]:
    """Return the hourly lag column names. Lag 0 is the hour from which the forecast is made."""
    return tuple(f"pickups_hour_lag_{lag}" for lag in range(num_lags + 1))


def date_lag_columns(num_lags: int = DATE_LAGS) -> tuple[str, ...]:
    """Return the daily lag column names. They start at 1 because the current date's total isn't known yet."""
    return tuple(f"pickups_date_lag_{lag}" for lag in range(1, num_lags + 1))


LAG_COLUMNS = hour_lag_columns() + date_lag_columns()

# Naive (persistence) baseline: the forecast equals the current hour's demand.
NAIVE_FORECAST = LAG_COLUMNS[0]
