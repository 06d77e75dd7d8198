"""Single-process reference implementations of logic that SQL can't express, written for clarity rather than speed."""

from __future__ import annotations

import numpy as np
import pandas as pd

from demandcast.columns import LABEL, LAG_COLUMNS

LAGS = list(LAG_COLUMNS)


def read(data_dir: str, name: str, **options) -> pd.DataFrame:
    """Read a table from a data directory, sorted by its first column."""
    rows = pd.read_parquet(f"{data_dir}/{name}.parquet", **options)
    return rows.sort_values(rows.columns[0], ignore_index=True)


def load_train_and_test(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    return read(data_dir, "model_train_rows"), read(data_dir, "model_test_rows")


def is_complete(rows: pd.DataFrame) -> pd.Series:
    has_valid_categories = rows.target_pickup_hour.between(
        0, 23
    ) & rows.target_pickup_dw.between(1, 7)
    return has_valid_categories & rows[LAGS].notna().all(axis=1)


def fittable(rows: pd.DataFrame) -> pd.DataFrame:
    return rows[is_complete(rows) & rows[LABEL].notna()]


def build_design_matrix(rows: pd.DataFrame) -> pd.DataFrame:
    """Build the design matrix, with a named column for each of the 45 terms."""
    hour_dummies = {
        f"hour_{hour}": rows.target_pickup_hour == hour for hour in range(23)
    }
    weekday_dummies = {f"dw_{day}": rows.target_pickup_dw == day for day in range(1, 7)}
    return pd.DataFrame(
        {
            "intercept": 1,
            **hour_dummies,
            **weekday_dummies,
            **{name: rows[name] for name in LAGS},
        }
    ).astype(float)


def solve_least_squares(design_matrix, labels) -> np.ndarray:
    return np.linalg.lstsq(
        np.asarray(design_matrix, float), np.asarray(labels, float), rcond=None
    )[0]


def compute_linear_forecasts(
    train: pd.DataFrame, rows: pd.DataFrame, exclude_regex: str = "^$"
) -> np.ndarray:
    """Fit on ``train`` without the terms matching ``exclude_regex`` and predict ``rows``. Incomplete rows get NaN."""
    train = fittable(train)
    feature_cols = build_design_matrix(train).columns.difference(
        build_design_matrix(train).filter(regex=exclude_regex).columns
    )
    forecasts = build_design_matrix(rows)[
        feature_cols
    ].to_numpy() @ solve_least_squares(
        build_design_matrix(train)[feature_cols], train[LABEL]
    )
    return np.where(is_complete(rows), forecasts, np.nan)


def rmse(forecasts, rows: pd.DataFrame) -> float:
    return float(
        np.sqrt(np.mean((np.asarray(forecasts) - rows[LABEL].to_numpy()) ** 2))
    )


def naive_rmse(rows: pd.DataFrame) -> float:
    return rmse(fittable(rows).pickups_hour_lag_0, fittable(rows))


def build_training_rows(series: pd.DataFrame, hour_lags: int = 7) -> pd.DataFrame:
    """Build lags, target calendar features and labels from each ``area``'s hourly ``pickups``, from day eight on."""
    area_frames = []
    for _, rows in series.sort_values(["area", "pickup_datetime"]).groupby("area"):
        dates, target_times = (
            rows.pickup_datetime.dt.date,
            rows.pickup_datetime + pd.Timedelta(hours=5),
        )
        daily_totals = rows.pickups.groupby(dates).sum()
        columns = {
            f"pickups_hour_lag_{lag}": rows.pickups.shift(lag)
            for lag in range(hour_lags + 1)
        }
        columns |= {
            f"pickups_date_lag_{lag}": dates.map(daily_totals.shift(lag))
            for lag in range(1, 8)
        }
        columns |= {
            "target_pickup_hour": target_times.dt.hour,
            "target_pickup_dw": (target_times.dt.dayofweek + 1) % 7 + 1,
        }
        area_frames.append(
            rows.assign(
                **columns,
                **{LABEL: target_times.map(rows.set_index("pickup_datetime").pickups)},
            )
        )
    return pd.concat(area_frames).dropna(subset="pickups_date_lag_7")
