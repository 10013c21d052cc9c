"""A seasonal model for a time series of daily counts, shared by forecasting and change point detection."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, month, unix_date, weekday

DAYS_PER_YEAR = 365.25
# Minimum days of history needed to separate a trend from yearly seasonality.
TWO_YEARS = 730
# With nine months of history, the seasonality and trend penalties are 10,000 times as large as with two years.
_SHORT_HISTORY_PENALTY_EXPONENT = 32


def with_calendar_features(df: DataFrame) -> DataFrame:
    day = col("calendar_day")
    years = unix_date(day) / DAYS_PER_YEAR
    return df.withColumns(
        {"weekday": weekday(day), "month": month(day), "years": years}
    )


def build_seasonal_design_matrix(
    series: pd.DataFrame, history_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix (intercept, weekday, seasonality and trend) and a ridge penalty for each column.

    A partial year says little about seasonality and trend, so their penalties rise steeply as the history gets shorter.
    """
    years = series["years"].to_numpy()
    angles = 2 * np.pi * np.outer(years, [1, 2])
    penalty_scale = (
        1 + (DAYS_PER_YEAR / max(history_days, 1)) ** _SHORT_HISTORY_PENALTY_EXPONENT
    )
    blocks = [
        (np.ones((len(series), 1)), 0.0),
        (np.eye(7)[series["weekday"]], 10.0),
        (np.column_stack([np.sin(angles), np.cos(angles)]), 20.0 * penalty_scale),
        (np.eye(12)[series["month"] - 1], 400.0 * penalty_scale),
        ((years - years.mean())[:, None], 100.0 * penalty_scale),
    ]
    penalties = np.concatenate(
        [np.full(columns.shape[1], penalty) for columns, penalty in blocks]
    )
    return np.column_stack([columns for columns, _ in blocks]), penalties


def clip_outliers(counts: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Clip outlier counts, such as those from storms and outages, to the expected daily range around `mean`."""
    margin = 2 + 3 * np.sqrt(mean) + mean / 4
    return np.clip(counts, mean - margin, mean + margin)


def fit_robust_poisson(
    design: np.ndarray, counts: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a Poisson regression that is robust to outliers. Return the coefficients and the clipped counts."""
    coefficients = np.zeros(design.shape[1])
    coefficients[0] = np.log(counts.mean())
    for _ in range(50):
        mean = np.exp(design @ coefficients)
        clipped_counts = clip_outliers(counts, mean)
        fisher_information = design.T * mean @ design + np.diag(penalties)
        step = np.linalg.solve(
            fisher_information,
            (clipped_counts - mean) @ design - penalties * coefficients,
        )
        coefficients += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return coefficients, clipped_counts
