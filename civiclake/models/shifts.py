"""Detect persistent level shifts in volume, as distinct from seasonality, trend, spikes and ingestion gaps."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from civiclake.functions.clock import day_of
from civiclake.functions.parsing import normalize_text
from civiclake.models.counts import (
    TWO_YEARS,
    fit_robust_poisson,
    build_seasonal_design_matrix,
    with_calendar_features,
)
from civiclake.operators.ranking import best_by
from civiclake.operators.series import date_span, fill_calendar
from civiclake.quality.gaps import drop_gap_days
from civiclake.schema import BOOLEAN, DATE, DOUBLE, TEXT, make_schema
from civiclake.storage import materialize

# Minimum duration of a shift, and minimum factor by which it must raise or lower the level.
MIN_DAYS = 91
MIN_RATIO = 1.15

# The z-score threshold rises to account for multiple comparisons: one known date, all dates for about a dozen
# agencies, or all dates for about a hundred complaint types.
MIN_Z_SCORE_KNOWN_DATE = 2.5
MIN_Z_SCORE_AGENCY = 4.2
MIN_Z_SCORE_COMPLAINT_TYPE = 5.0

_CHANGE_POINT_SCHEMA = make_schema(
    name=TEXT,
    change_date=DATE,
    level_ratio=DOUBLE,
    z_score=DOUBLE,
    is_agency_wide=BOOLEAN,
    mean_daily_before=DOUBLE,
    mean_daily_after=DOUBLE,
)


def detect_change_points(
    requests: DataFrame, log: DataFrame, min_days: int = MIN_DAYS
) -> DataFrame:
    """Detect the dates from which a complaint type's volume stayed at `level_ratio` times its expected level.

    Type spellings are normalized, so relabelling is not reported as a shift. Policy changes often affect a whole
    agency and show more clearly in its total than in low-volume types, so agencies are searched first. Their change
    dates are then tested for each type they primarily handle. A shift must persist for `min_days`, so it needs that
    much history on both sides. With under two years of data, `may_be_seasonal` flags that it could be seasonality.
    """
    complaint_type = normalize_text("complaint_type").alias("kind")
    day = day_of("created_date").alias("calendar_day")
    counts = materialize(
        requests.groupBy("agency", complaint_type, day).agg(
            count("*").alias("requests")
        )
    )
    span = date_span(counts, "calendar_day")
    unpivoted = counts.unpivot(
        ["calendar_day", "requests"], ["agency", "kind"], "level", "name"
    )
    daily_counts = drop_gap_days(
        fill_calendar(unpivoted, ["level", "name"], "calendar_day", span), log, span
    )
    series = with_calendar_features(daily_counts)

    agency_series = series.where(col("level") == "agency").withColumn(
        "is_given", lit(False)
    )
    agency_change_points = _detect_per_series(
        agency_series, MIN_Z_SCORE_AGENCY, min_days
    ).withColumnRenamed("name", "agency")
    known_dates = (
        counts.groupBy("kind", "agency")
        .agg(F.sum("requests").alias("requests"))
        .groupBy(col("kind").alias("name"))
        .agg(best_by("agency", "requests").alias("agency"))
        .join(agency_change_points, "agency")
        .select(
            "name",
            col("change_date").alias("calendar_day"),
            lit(True).alias("is_given"),
        )
    )
    type_series = series.where(col("level") == "kind").join(
        known_dates, ["name", "calendar_day"], "left"
    )
    change_points = _detect_per_series(
        type_series.fillna(False, ["is_given"]), MIN_Z_SCORE_COMPLAINT_TYPE, min_days
    )
    flagged = change_points.withColumn("may_be_seasonal", lit(span.days < TWO_YEARS))
    return flagged.withColumnRenamed("name", "complaint_type")


def _detect_per_series(
    series: DataFrame, min_z_score: float, min_days: int
) -> DataFrame:
    """Detect change points in each series. A series has at most one row per day and is processed in a single task."""

    def detect_in_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        change_points = _find_change_points(
            pdf.sort_values("calendar_day", ignore_index=True), min_z_score, min_days
        )
        return pd.DataFrame(
            [(*key, *point) for point in change_points],
            columns=_CHANGE_POINT_SCHEMA.names,
        )

    change_points = series.groupBy("name").applyInPandas(
        detect_in_group, _CHANGE_POINT_SCHEMA
    )
    return change_points.where(~col("level_ratio").between(1 / MIN_RATIO, MIN_RATIO))


def _find_change_points(
    series: pd.DataFrame, min_z_score: float, min_days: int
) -> Iterator[tuple]:
    """Add significant step terms to the seasonal model by forward selection, and yield the statistics of each."""
    counts = series["requests"].to_numpy(float)
    day_indices = np.arange(len(series))
    if not counts.any():
        return
    thresholds = np.where(series["is_given"], MIN_Z_SCORE_KNOWN_DATE, min_z_score)
    design, penalties = build_seasonal_design_matrix(series, len(series))
    change_points: dict[int, float] = {}
    while True:
        coefficients, clipped_counts = fit_robust_poisson(design, counts, penalties)
        scores = _step_scores(
            design, clipped_counts, np.exp(design @ coefficients), penalties
        )
        for boundary in (0, *change_points, len(day_indices)):
            scores[np.abs(day_indices - boundary) < min_days] = 0
        start = int(np.abs(scores / thresholds).argmax())
        if abs(scores[start]) < thresholds[start]:
            break
        change_points[start] = scores[start]
        design = np.column_stack([design, day_indices >= start])
        penalties = np.append(penalties, 0.1)

    boundaries = sorted((0, *change_points, len(day_indices)))
    for (start, score), log_ratio in zip(
        change_points.items(),
        coefficients[len(coefficients) - len(change_points) :],
        strict=True,
    ):
        previous_boundary = boundaries[boundaries.index(start) - 1]
        next_boundary = boundaries[boundaries.index(start) + 1]
        segment_means = (
            counts[previous_boundary:start].mean(),
            counts[start:next_boundary].mean(),
        )
        yield series["calendar_day"][start], np.exp(log_ratio), score, series[
            "is_given"
        ][start], *segment_means


def _step_scores(
    design: np.ndarray, counts: np.ndarray, fitted: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the score test's z-score for a step starting on each day, vectorized with reverse cumulative sums."""

    def reverse_cumsum(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1], axis=0)[::-1]

    cross_products = reverse_cumsum(design * fitted[:, None])
    explained = (
        cross_products
        * np.linalg.solve(
            design.T * fitted @ design + np.diag(penalties), cross_products.T
        ).T
    )
    # Estimate dispersion from first differences so that the step being tested does not inflate it.
    dispersion = max(
        1.0, np.mean(np.diff((counts - fitted) / np.sqrt(fitted), prepend=0) ** 2) / 2
    )
    variance = dispersion * (reverse_cumsum(fitted) - explained.sum(axis=1))
    return reverse_cumsum(counts - fitted) / np.sqrt(np.maximum(variance, 1.0))
