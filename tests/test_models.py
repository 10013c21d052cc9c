"""Test models against row-level reference solutions where an exact answer exists, and on held-out data otherwise."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array_repeat, col, explode, lit

from civiclake.catalog import QUERIES
from civiclake.definitions import load_sql_definitions
from civiclake.models import borders, districts, outcomes, queries, volume
from civiclake.models.shifts import detect_change_points
from civiclake.plans.staging import locate_requests
from civiclake.schema import LOG_SCHEMA, LONG, TEXT, TIME, make_schema
from civiclake.storage import materialize, run_concurrently, create_small_dataframe
from tests.builders import (
    make_df,
    make_lake_df,
    make_requests_df,
    make_lake_row,
    values,
)
from tests.comparing import assert_same_table, select

CUTOFF = date(2024, 1, 1)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_to_pandas(data_dir, statement) -> pd.DataFrame:
    return pd.DataFrame(select(data_dir, statement))


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_dir):
    names = sorted(QUERIES.keys() - load_sql_definitions().keys())
    row_counts = run_concurrently(
        spark, lambda name: QUERIES[name](spark, empty_dir).count(), names
    )
    assert dict(zip(names, row_counts, strict=True)) == dict.fromkeys(names, 0)


@pytest.mark.parametrize(("scale", "max_error"), [("sf0.001", 0.8), ("sf0.01", 0.65)])
def test_response_time_model_beats_mean_baseline(spark, data_root, scale, max_error):
    valid = query_to_pandas(
        data_root / scale,
        "SELECT unique_key, minutes, created_day FROM requests WHERE minutes IS NOT NULL",
    )
    held_out = valid[valid.created_day >= CUTOFF]
    result = queries.response_time_model(spark, str(data_root / scale)).toPandas()
    assert sorted(zip(result.unique_key, result.actual_minutes)) == sorted(
        zip(held_out.unique_key, held_out.minutes)
    )
    actual = np.log1p(result.actual_minutes)
    baseline = np.log1p(valid[valid.created_day < CUTOFF].minutes).mean()
    assert (result.predicted_minutes >= 0).all()
    assert root_mean_square(
        actual - np.log1p(result.predicted_minutes)
    ) <= max_error * root_mean_square(actual - baseline)


@pytest.mark.parametrize(("scale", "min_area"), [("sf0.001", 0.65), ("sf0.01", 0.8)])
def test_risk_ranks_slow_requests_first_and_is_calibrated(
    spark, data_root, scale, min_area
):
    result = queries.slow_request_model(spark, str(data_root / scale)).toPandas()
    slow_count = result.is_slow.sum()
    roc_auc = (result.risk.rank()[result.is_slow].mean() - (slow_count + 1) / 2) / (
        len(result) - slow_count
    )
    assert roc_auc >= min_area
    assert result.risk.between(0, 1).all() and result.risk.mean() == pytest.approx(
        result.is_slow.mean(), abs=0.05
    )


def test_predictions_avoid_target_leakage_and_handle_unseen_categories(spark):
    training_rows = [
        make_lake_row(f"old {n}", "2023-05-01", f"2023-05-01T0{n}:00:00", agency="AAA")
        for n in range(5)
    ]
    same_feature_rows = [
        make_lake_row("a", "2024-05-06", agency="AAA"),
        make_lake_row("b", "2024-05-06", "2024-05-06T00:01:00", agency="AAA"),
    ]
    requests = make_requests_df(
        spark,
        *training_rows,
        *same_feature_rows,
        make_lake_row("c", "2024-05-07", agency="new", complaint_type=None),
    )
    risks = dict(
        values(
            outcomes.predict_slow_request_risks(requests, CUTOFF, datetime(2025, 1, 1)),
            "unique_key",
            "risk",
        )
    )
    assert risks["a"] == risks["b"] and all(0 <= risk <= 1 for risk in risks.values())


def test_predictions_are_null_without_training_data(spark):
    row = make_lake_row(
        "a",
        "2024-05-06",
        "2024-05-06T00:01:00",
        community_board="01 BRONX",
        latitude="40",
        longitude="-73",
    )
    assert values(
        outcomes.predict_response_times(make_requests_df(spark, row), CUTOFF),
        "predicted_minutes",
    ) == [None]
    assert values(
        borders.predict_boards(locate_requests(make_lake_df(spark, row)), CUTOFF),
        "predicted_board",
    ) == [None]


def test_effects_match_row_level_least_squares(spark, data_dir):
    pdf = query_to_pandas(
        data_dir,
        """SELECT community_board, complaint_type, ln(1 + minutes) AS y FROM requests
           WHERE minutes IS NOT NULL AND is_residential AND complaint_type IS NOT NULL""",
    )
    result = (
        queries.board_type_effects(spark, data_dir)
        .toPandas()
        .set_index(["factor", "factor_value"])
    )
    board_effects, type_effects = (
        pdf[name].map(np.log(result.multiplier[name]))
        for name in ("community_board", "complaint_type")
    )
    design_matrix = pd.get_dummies(pdf[["community_board", "complaint_type"]]).to_numpy(
        float
    )
    assert np.allclose(
        board_effects + type_effects,
        design_matrix @ np.linalg.lstsq(design_matrix, pdf.y)[0],
        atol=1e-8,
    )
    assert board_effects.mean() == pytest.approx(0, abs=1e-9)
    assert (
        result.valid_requests["complaint_type"].to_dict()
        == pdf.complaint_type.value_counts().to_dict()
    )


def test_districts_with_no_shared_complaint_type_are_centred_separately(spark):
    observations = [("A", "Leak", 0), ("B", "Leak", 3), ("C", "Rats", 59)]
    rows = [
        make_lake_row(
            board,
            "2024-01-01",
            f"2024-01-01T00:{minutes:02}:00",
            community_board=board,
            complaint_type=complaint_type,
        )
        for board, complaint_type, minutes in observations
    ]
    result = dict(
        values(
            districts.two_way_effects(make_requests_df(spark, *rows)),
            "factor_value",
            "multiplier",
        )
    )
    assert result == pytest.approx({"A": 0.5, "B": 2, "C": 1, "Leak": 2, "Rats": 60})


def test_peer_groups_are_deterministic_and_reduce_within_group_variance(
    spark, data_dir
):
    pdf = query_to_pandas(
        data_dir,
        "SELECT community_board, [complaint_type]::JSON AS kind FROM requests WHERE is_residential",
    )
    counts = pd.crosstab(pdf.community_board, pdf.kind)
    profiles = counts.div(counts.sum(axis=1), axis=0)[counts.sum(axis=1) >= 10]
    groups_df = queries.board_peer_groups(spark, data_dir)
    result = groups_df.toPandas().set_index("community_board").sort_index()
    assert list(result.index) == list(profiles.index)

    centroids = profiles.groupby(result.peer_group).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert len(centroids) == 5 and all(
        name == min(members)
        for name, members in result.groupby("peer_group").groups.items()
    )
    assert np.allclose(
        result.distance,
        np.linalg.norm(profiles - centroids.loc[result.peer_group].to_numpy(), axis=1),
    )
    assert np.allclose(result.distance, distances.min(axis=1))
    assert (result.distance**2).sum() <= 0.85 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    assert_same_table(queries.board_peer_groups(spark, data_dir), groups_df)


def test_equal_profiles_share_a_peer_group(spark):
    boards = [
        ("A", None, 10),
        ("B", None, 20),
        ("C", "Leak", 10),
        ("too small", "Rats", 9),
    ]
    rows = [
        make_lake_row(
            f"{board}{n}",
            "2024-01-01",
            community_board=board,
            complaint_type=complaint_type,
        )
        for board, complaint_type, request_count in boards
        for n in range(request_count)
    ]
    groups_df = districts.peer_groups(make_requests_df(spark, *rows))
    assert values(groups_df, "community_board", "peer_group", "distance") == [
        ("A", "A", 0),
        ("B", "A", 0),
        ("C", "C", 0),
    ]


def test_district_models_handle_high_cardinality_district_codes(spark):
    def make_closed_row(key, board, complaint_type, minutes):
        return make_lake_row(
            key,
            "2024-01-01",
            f"2024-01-01T00:{minutes:02}:00",
            community_board=board,
            complaint_type=complaint_type,
        )

    regular_rows = [
        make_closed_row(
            f"{board}{n}", board, "Leak" if n < 2 * board_index else "Rats", 3
        )
        for board_index, board in enumerate("ABCDEF")
        for n in range(10)
    ]
    rare_code_rows = [
        make_closed_row(f"stray {n}", f"odd {n}", "Leak", 7 if n % 2 else 1)
        for n in range(10_000)
    ]
    requests = materialize(make_requests_df(spark, *regular_rows, *rare_code_rows))

    effects = dict(
        values(districts.two_way_effects(requests), "factor_value", "multiplier")
    )
    rare_code_effects = {f"odd {n}": 2 if n % 2 else 0.5 for n in range(10_000)}
    assert effects == pytest.approx(
        {**dict.fromkeys("ABCDEF", 1), "Leak": 4, "Rats": 4, **rare_code_effects}
    )
    groups = values(districts.peer_groups(requests), "community_board", "peer_group")
    assert [board for board, _ in groups] == list("ABCDEF") and len(
        {group for _, group in groups}
    ) == 5


@pytest.mark.parametrize(
    ("scale", "min_accuracy"), [("sf0.001", 0.7), ("sf0.01", 0.85)]
)
def test_districts_are_predicted_from_coordinates(
    spark, data_root, scale, min_accuracy
):
    to_predict = query_to_pandas(
        data_root / scale,
        """SELECT unique_key, north, east FROM located
           WHERE is_unresolved OR is_residential AND created_day >= '2024-07-01'""",
    )
    result = queries.board_from_coordinates(spark, str(data_root / scale)).toPandas()
    assert (
        sorted(result.unique_key) == sorted(to_predict.unique_key)
        and result.predicted_board.notna().all()
    )
    assert (
        result.merge(to_predict)
        .groupby(["north", "east"])
        .predicted_board.nunique()
        .max()
        == 1
    )
    held_out = result[result.row_kind == "test"]
    assert (held_out.predicted_board == held_out.community_board).mean() >= min_accuracy


def test_district_is_predicted_for_antipodal_coordinates(spark):
    training_row = make_lake_row(
        "a", "2023-01-01", community_board="01 BRONX", latitude="90", longitude="180"
    )
    located_df = locate_requests(
        make_lake_df(
            spark,
            training_row,
            make_lake_row(None, "2023-01-01", latitude="-90", longitude="-180"),
        )
    )
    result = borders.predict_boards(located_df, CUTOFF)
    assert values(result, "row_kind", "predicted_board") == [("unresolved", "01 BRONX")]


def test_zones_match_ten_row_level_kmeans_iterations(spark, data_dir):
    pdf = query_to_pandas(
        data_dir, "SELECT community_board, is_residential, north, east FROM located"
    )
    boards = pdf[pdf.is_residential].groupby("community_board")[["north", "east"]]
    centroids = boards.mean()[boards.size() >= 5]
    positions = pdf[["north", "east"]]
    for _ in range(10):
        offsets = (positions.to_numpy()[:, None] - centroids.to_numpy()) * [
            111_000,
            84_000,
        ]
        zones = centroids.index[np.linalg.norm(offsets, axis=2).argmin(axis=1)]
        centroids.update(positions.groupby(zones).mean())

    result = (
        queries.service_zones(spark, data_dir)
        .toPandas()
        .set_index("zone_name")
        .sort_index()
    )
    assert list(result.index) == list(centroids.index)
    assert np.allclose(
        result[["centre_latitude", "centre_longitude"]], centroids, rtol=0, atol=1e-9
    )
    assert list(result.requests) == [(zones == name).sum() for name in centroids.index]
    assert list(result.from_own_board) == [
        (zones[pdf.community_board == name] == name).sum() for name in centroids.index
    ]


def test_zones_are_unchanged_when_centroids_exceed_broadcast_limit(spark):
    locations = [
        ("A", "40.7", "-74"),
        ("B", "40.7", "-74"),
        ("C", "40.71", "-73.99"),
    ] * 5 + [(None, "40.9", "-73.7")]
    rows = [
        make_lake_row(
            str(n),
            "2024-01-01",
            community_board=board,
            latitude=latitude,
            longitude=longitude,
        )
        for n, (board, latitude, longitude) in enumerate(locations)
    ]
    located_df = locate_requests(make_lake_df(spark, *rows))
    assert_same_table(
        *(
            borders.demand_zones(located_df, iterations=2, max_shipped=limit)
            for limit in (2, 3)
        )
    )


def test_trends_match_regression_over_full_date_range(spark, data_dir):
    pdf = query_to_pandas(
        data_dir,
        "SELECT coalesce('type ' || complaint_type, 'none') AS kind, created_day FROM requests",
    )
    days = pd.date_range(pdf.created_day.min(), pdf.created_day.max())
    counts = pd.crosstab(pd.to_datetime(pdf.created_day), pdf.kind).reindex(
        days, fill_value=0
    )
    # Drop the first month dummy: it is collinear, so the pseudoinverse would depend on platform-specific rounding.
    seasonal_features = np.column_stack(
        [pd.get_dummies(days.weekday), pd.get_dummies(days.month, drop_first=True)]
    ).astype(float)
    design_matrix = np.column_stack([seasonal_features, np.arange(len(days)) / 365.25])

    def compute_r_squared(features):
        return (
            1
            - (counts - features @ np.linalg.pinv(features) @ counts.to_numpy()).var()
            / counts.var()
        )

    result = queries.volume_trend_model(spark, data_dir).toPandas()
    result = result.set_index(("type " + result.complaint_type).fillna("none")).loc[
        counts.columns
    ]
    assert np.allclose(result.mean_daily, counts.mean())
    assert np.allclose(
        result.trend_per_year, (np.linalg.pinv(design_matrix) @ counts.to_numpy())[-1]
    )
    assert np.allclose(
        result.r_squared, compute_r_squared(design_matrix)
    ) and np.allclose(result.cyclic_r_squared, compute_r_squared(seasonal_features))


def make_daily_requests_df(
    spark, key_column: str, daily_counts: dict[str | None, np.ndarray]
):
    """Build requests starting on 2022-01-01, with the given daily counts for each value of `key_column`."""
    rows = [
        (name, datetime(2022, 1, 1) + timedelta(days=day), int(count))
        for name, series in daily_counts.items()
        for day, count in enumerate(series)
    ]
    df = create_small_dataframe(
        spark, rows, make_schema(**{key_column: TEXT}, created_date=TIME, count=LONG)
    )
    return df.withColumn(
        "copy", explode(array_repeat(lit(0), col("count").cast("int")))
    )


@pytest.mark.parametrize(
    ("counts", "mean"), [(np.full(800, 2), 2.0), (np.arange(729) % 3 + 1, 2.0)]
)
def test_trend_is_null_for_constant_or_short_series(spark, counts, mean):
    result = volume.fit_trends(
        make_daily_requests_df(spark, "complaint_type", {None: counts})
    )
    assert values(result, *result.columns) == [(None, mean, None, None, None)]


@pytest.mark.parametrize(("scale", "max_error"), [("sf0.001", 1.2), ("sf0.1", 0.8)])
def test_forecast_error_is_bounded_relative_to_agency_mean_baseline(
    spark, data_root, scale, max_error
):
    pdf = query_to_pandas(
        data_root / scale,
        "SELECT coalesce(agency, 'none') AS agency, created_day FROM requests",
    )
    days = pd.date_range(pdf.created_day.min(), pdf.created_day.max())
    counts = pd.crosstab(pd.to_datetime(pdf.created_day), pdf.agency).reindex(
        days, fill_value=0
    )
    result = (
        queries.volume_forecast(spark, str(data_root / scale))
        .toPandas()
        .fillna({"agency": "none"})
    )
    result = result.pivot(index="calendar_day", columns="agency")
    assert np.array_equal(result.actual_requests, counts[-56:]) and (
        result.forecast_requests >= 0
    ).all(axis=None)
    rmse = root_mean_square(
        (result.forecast_requests - result.actual_requests).to_numpy()
    )
    assert rmse <= max_error * root_mean_square(
        (counts[-56:] - counts[:-56].mean()).to_numpy()
    )


def test_forecast_does_not_train_on_held_out_days(spark):
    counts = {
        "steady": [5] * 156,
        "surges": [5] * 100 + [50] * 56,
        "new": [0] * 100 + [9] * 56,
    }
    result = (
        volume.forecast_volume(make_daily_requests_df(spark, "agency", counts))
        .groupBy("agency")
        .avg("forecast_requests")
    )
    assert dict(result.collect()) == pytest.approx({"steady": 5, "surges": 5, "new": 0})


def test_forecast_tracks_level_shifts_and_ignores_spikes(spark):
    counts = {"grew": [2] * 200 + [40] * 126, "storm": [40] * 260 + [400] + [40] * 65}
    result = (
        volume.forecast_volume(make_daily_requests_df(spark, "agency", counts))
        .groupBy("agency")
        .avg("forecast_requests")
    )
    assert dict(result.collect()) == pytest.approx({"grew": 40, "storm": 40}, rel=0.05)


def test_only_sustained_level_shifts_are_change_points(spark):
    day = np.arange(1_096)
    seasonality = 1 + 0.5 * np.cos(2 * np.pi * day / 365.25)
    month = pd.date_range("2022-01-01", periods=len(day)).month
    levels = {
        "Rises": 30 * seasonality * np.where(day >= 600, 1.5, 1),
        "Stops": 10.0 * (day < 450),
        "Grows": 30 * seasonality * 1.2 ** (day / 365),
        "Heating": np.where((month >= 10) | (month <= 4), 60, 6),
        "Storms": np.where(day % 200 < 3, 400, 20),
        "Renamed": 20.0 * (day < 500),
        "RENAMED ": 20.0 * (day >= 500),
    }
    was_loaded = (day < 800) | (day >= 920)
    counts = {
        name: np.random.default_rng(1).poisson(level) * was_loaded
        for name, level in levels.items()
    }
    log_rows = [
        {
            "batch_start": start + timedelta(days=start_day),
            "batch_end": start + timedelta(days=end_day),
            "status": "success",
        }
        for start in [datetime(2022, 1, 1)]
        for start_day, end_day in ((0, 800), (920, 1_096))
    ]
    requests = make_daily_requests_df(spark, "complaint_type", counts).withColumn(
        "agency", lit(None).cast(TEXT)
    )
    result = detect_change_points(requests, make_df(spark, log_rows, LOG_SCHEMA))
    shifts = values(result, "complaint_type", "change_date", "level_ratio")
    assert [shift[0] for shift in shifts] == ["RISES", "STOPS"]
    assert [(shift[1] - date(2022, 1, 1)).days for shift in shifts] == pytest.approx(
        [600, 450], abs=7
    )
    assert [shift[2] for shift in shifts] == pytest.approx([1.5, 0], abs=0.1)


def test_agency_wide_shift_is_detected_in_rare_complaint_types(spark):
    rng = np.random.default_rng(2)
    step = np.where(np.arange(1_096) >= 600, 1.6, 1)
    levels = {
        "Common": 30 * step,
        "Rare": 0.8 * step,
        "Unaffected": np.full(len(step), 10),
    }
    counts = {name: rng.poisson(level) for name, level in levels.items()}
    requests = make_daily_requests_df(spark, "complaint_type", counts).withColumn(
        "agency", lit("AAA")
    )
    result = detect_change_points(requests, make_df(spark, [], LOG_SCHEMA))
    assert values(result, "complaint_type", "is_agency_wide") == [
        ("COMMON", True),
        ("RARE", True),
    ]


@pytest.mark.parametrize(("days", "ratio"), [(240, 2), (500, 2), (729, 10), (730, 10)])
def test_shift_in_short_history_is_detected_and_flagged_as_possibly_seasonal(
    spark, days, ratio
):
    counts = np.random.default_rng(3).poisson(
        np.where(np.arange(days) >= days // 2, 20 * ratio, 20)
    )
    requests = make_daily_requests_df(
        spark, "complaint_type", {"Rats": counts}
    ).withColumn("agency", lit(None).cast(TEXT))
    (shift,) = detect_change_points(requests, make_df(spark, [], LOG_SCHEMA)).collect()
    assert (shift.change_date - date(2022, 1, 1)).days == pytest.approx(
        days // 2, abs=5
    )
    assert (shift.level_ratio, shift.may_be_seasonal) == (
        pytest.approx(ratio, rel=0.2),
        days < 730,
    )
