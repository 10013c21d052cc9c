"""Trends and forecasts of daily request volume.

Spark aggregates requests to daily counts. Each series then has one row per day and is fitted in a single task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from civiclake.analysis.seasonality import count_by_day
from civiclake.functions.numbers import zero_below
from civiclake.models.counts import (
    TWO_YEARS,
    clip_outliers,
    fit_robust_poisson,
    build_seasonal_design_matrix,
    with_calendar_features,
)
from civiclake.schema import DATE, DOUBLE, LONG, TEXT, make_schema

_TREND_SCHEMA = make_schema(
    complaint_type=TEXT,
    mean_daily=DOUBLE,
    trend_per_year=DOUBLE,
    r_squared=DOUBLE,
    cyclic_r_squared=DOUBLE,
)
_FORECAST_SCHEMA = make_schema(
    agency=TEXT, calendar_day=DATE, actual_requests=LONG, forecast_requests=DOUBLE
)


def fit_trends(requests: DataFrame) -> DataFrame:
    """Return each complaint type's least-squares daily volume trend and R-squared, adjusted for weekday and month."""

    def fit_group(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
        counts = series["requests"].to_numpy(float)
        trend_stats = [None, None, None]
        if len(counts) >= TWO_YEARS and counts.min() < counts.max():
            seasonal_dummies = np.column_stack(
                [np.eye(7)[series["weekday"]], np.eye(12)[series["month"] - 1][:, 1:]]
            )
            coefficients, r_squared = _fit_least_squares(
                np.column_stack([seasonal_dummies, series["years"]]), counts
            )
            trend_stats = [
                coefficients[-1],
                r_squared,
                _fit_least_squares(seasonal_dummies, counts)[1],
            ]
        return pd.DataFrame(
            [(*key, counts.mean(), *trend_stats)], columns=_TREND_SCHEMA.names
        )

    daily_counts = count_by_day(requests, "complaint_type")
    trends = (
        with_calendar_features(daily_counts)
        .groupBy("complaint_type")
        .applyInPandas(fit_group, _TREND_SCHEMA)
    )
    return trends.withColumns(
        {name: zero_below(col(name), 1e-9) for name in _TREND_SCHEMA.names[2:]}
    )


def forecast_volume(requests: DataFrame, horizon_days: int = 56) -> DataFrame:
    """Forecast each agency's last `horizon_days` from the preceding history, and return forecasts with actuals.

    Weekday, seasonality and trend are fitted on the full history; the level is adjusted using its most recent weeks.
    """

    def forecast_group(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("calendar_day")
        train_size = max(len(series) - horizon_days, 0)
        history = series["requests"].to_numpy(float)[:train_size]
        holdout = series.iloc[train_size:]
        forecast = np.zeros(len(holdout))
        if history.any():
            design, penalties = build_seasonal_design_matrix(series, train_size)
            coefficients, _ = fit_robust_poisson(
                design[:train_size], history, penalties
            )
            fitted = np.exp(design @ coefficients)
            forecast = fitted[train_size:] * _recent_level_factor(
                history[-horizon_days:], fitted[:train_size][-horizon_days:]
            )
        columns = (*key, holdout["calendar_day"], holdout["requests"], forecast)
        return pd.DataFrame(dict(zip(_FORECAST_SCHEMA.names, columns, strict=True)))

    daily_counts = count_by_day(requests, "agency")
    return (
        with_calendar_features(daily_counts)
        .groupBy("agency")
        .applyInPandas(forecast_group, _FORECAST_SCHEMA)
    )


def _recent_level_factor(counts: np.ndarray, fitted: np.ndarray) -> float:
    """Return the ratio of recent counts to fitted values, with outliers clipped.

    The ratio is shrunk towards 1, so that a deviation of two standard errors gets half weight.
    """
    expected = fitted.sum()
    excess = clip_outliers(counts, fitted * counts.sum() / expected).sum() - expected
    shrinkage_factor = excess**2 / (excess**2 + 4 * expected)
    return 1 + shrinkage_factor * excess / expected


def _fit_least_squares(
    design: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the least-squares coefficients and R-squared."""
    coefficients = np.linalg.lstsq(design, values)[0]
    return coefficients, 1 - np.var(values - design @ coefficients) / np.var(values)
