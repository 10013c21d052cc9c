"""Tests for landed API pages and the live reader. Response bodies, URLs and tokens are fake; no network is used."""

import io
import json
from datetime import date
from unittest.mock import patch
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlparse

import pytest

from civiclake.jobs.ingest import IngestError, LoadOptions, ingest
from civiclake.jobs.page_load import PageLoader
from civiclake.schema import REQUEST_COLUMNS
from civiclake.sources import live
from civiclake.sources.lake import Lake
from civiclake.sources.pages import (
    IncompleteFetch,
    fetch_outcomes,
    landed_source,
    extract_window_records,
)
from tests.awkward import MALFORMED_BODIES
from tests.builders import at, page, make_pages_df, make_api_record, values

JANUARY = date(2025, 1, 1), date(2025, 2, 1)
NO_WAIT_PAGING = live.Paging(page_size=2, wait_seconds=0, connections=2)


def test_extracts_records_only_from_valid_json_arrays_of_objects(spark):
    valid_body = json.dumps([make_api_record("a")])
    bodies = [
        *MALFORMED_BODIES,
        valid_body[1:-1],
        valid_body[:-1],
        f"{valid_body}]",
        f"{valid_body[:-1]}, null]",
        f" {valid_body}\n",
    ]
    pages = [
        *(page(page_id, body) for page_id, body in enumerate(bodies)),
        page(-1, valid_body, http_status=503),
    ]
    assert values(extract_window_records(make_pages_df(spark, *pages)), "page_id") == [
        len(bodies) - 1
    ]


def test_extraction_preserves_record_index_and_raw_values(spark):
    records = [
        make_api_record("at start", "2025-01-01T00:00:00"),
        make_api_record(
            "at end",
            "2025-02-01T00:00:00",
            latitude=40.5,
            descriptor={"a": [1]},
            Status="x",
            borough=" BRONX",
        ),
    ]
    records_df = extract_window_records(make_pages_df(spark, page(1, records)))
    assert values(
        records_df, "record_index", "latitude", "descriptor", "status", "borough"
    ) == [(1, "40.5", '{"a":[1]}', None, " BRONX")]


def test_extraction_preserves_numeric_literals(spark):
    fields = r"""
        "latitude" : 40.70 , "longitude":-0.00005,"agency": 40.123456789012345678, "borough": 1E+3, "status": true,
        "descriptor": {"a": [1.50, "2,]"]}, "street_name": "say \\\" 3, or 4} \\", "unique_key": 7"""
    body = f'[{{"created_date": "2025-01-10T10:00:00", {fields}}}]'
    malformed_pages = [
        page(page_id, body.replace("40.70", literal))
        for page_id, literal in enumerate(["040", "4.", "1, 2: 3"])
    ]
    records_df = extract_window_records(
        make_pages_df(spark, page(9, body), *malformed_pages)
    )
    assert values(
        records_df, "latitude", "longitude", "agency", "borough", "status", "unique_key"
    ) == [("40.70", "-0.00005", "40.123456789012345678", "1E+3", "true", "7")]
    assert values(records_df, "descriptor", "street_name") == [
        ('{"a":[1.50,"2,]"]}', 'say \\" 3, or 4} \\')
    ]


def test_parses_full_size_page(spark):
    records = [
        *(make_api_record(str(i)) for i in range(49_999)),
        make_api_record("last", latitude=1.5),
    ]
    assert values(
        extract_window_records(make_pages_df(spark, page(1, records))).dropna(
            subset="latitude"
        ),
        "unique_key",
    ) == ["last"]


def test_fetch_outcomes(spark):
    full_page_records = [make_api_record("a"), make_api_record("b")]
    pages = [
        page(1, None, http_status=None),
        page(2, full_page_records, attempt=3),
        page(3, [make_api_record("landed twice")]),
        page(4, [make_api_record("a")], page_offset=2),
        page(5, full_page_records, fetch_id=2),
        page(6, [], fetch_id=2, page_offset=2, attempt=4),
        page(7, [], fetch_id=3),
    ]
    outcomes_df = fetch_outcomes(make_pages_df(spark, *pages))
    assert values(
        outcomes_df, "fetch_id", "status", "pages_read", "records", "distinct_keys"
    ) == [
        (1, "success", 2, 3, 2),
        (2, "failed", 1, 0, 0),
        (3, "empty", 1, 0, 0),
    ]


def test_incomplete_fetch_raises_until_its_date_range_is_refetched(spark):
    incomplete_fetch_page = page(1, [make_api_record("a"), make_api_record("b")])
    with pytest.raises(IncompleteFetch, match="2025-01-01"):
        landed_source(make_pages_df(spark, incomplete_fetch_page))(*JANUARY)
    refetched_pages_df = make_pages_df(
        spark, incomplete_fetch_page, page(2, [make_api_record("c")], fetch_id=2)
    )
    assert values(landed_source(refetched_pages_df)(*JANUARY), "unique_key") == ["c"]


def test_empty_fetch_preserves_request_columns(spark):
    records_df = landed_source(make_pages_df(spark, page(1, [])))(*JANUARY)
    assert records_df.isEmpty() and set(REQUEST_COLUMNS) <= set(records_df.columns)


def make_flaky_reader(failures: int):
    """Return a page reader with five records per day that fails `failures` times per page before succeeding."""
    attempt_counts = {}

    def read_page(since, until, offset, limit):
        attempt_counts[since, offset] = attempt_counts.get((since, offset), 0) + 1
        if attempt_counts[since, offset] <= failures:
            return (
                (200, '[{"unique_key": "cut')
                if attempt_counts[since, offset] == 1
                else (None, None)
            )
        records = [
            {"unique_key": f"{since} {n}", "created_date": f"{since}T1{n}:00:00"}
            for n in range(5)
        ]
        return 200, json.dumps(records[offset : offset + limit])

    return read_page


def test_live_load_paginates_each_day_and_retries(spark, lake, progress):
    source = live.live_source(spark, make_flaky_reader(failures=2), NO_WAIT_PAGING)
    entries = ingest(
        source, lake, progress, since=at("2025-01-30"), until=at("2025-02-02T09:00")
    )
    assert [(entry.records, entry.mark) for entry in entries] == [
        (10, date(2025, 1, 31)),
        (5, date(2025, 2, 1)),
    ]
    assert lake.read().select("unique_key").distinct().count() == 15


def test_load_fails_after_three_failed_page_attempts(spark, lake, progress):
    source = live.live_source(spark, make_flaky_reader(failures=3), NO_WAIT_PAGING)
    with pytest.raises(IngestError, match="after 3 attempts"):
        ingest(source, lake, progress, since=at("2025-01-30"), until=at("2025-01-31"))
    assert progress.mark() is None
    assert values(progress.log(), "status") == ["failed"]


@pytest.mark.parametrize(
    ("answer", "cause"),
    [
        ((403, "Forbidden"), "HTTP 403 Forbidden"),
        ((None, "URLError: unknown host"), "no answer (URLError: unknown host)"),
        (
            (200, '{"error": "bad token"}'),
            'not an array of records: {"error": "bad token"}',
        ),
    ],
)
def test_logs_failure_cause(spark, lake, progress, caplog, answer, cause):
    source = live.live_source(spark, lambda *_: answer, NO_WAIT_PAGING)
    with pytest.raises(IngestError):
        ingest(source, lake, progress, since=at("2025-01-30"), until=at("2025-01-31"))
    assert progress.log().first().detail.endswith(f"offset 0 after 3 attempts: {cause}")
    assert [
        f"2025-01-30, offset 0, attempt {attempt}: {cause}" for attempt in (1, 2, 3)
    ] == caplog.messages[-3:]


def make_recording_reader(reader, log_path):
    """Wrap `reader` to append each request's start date, offset and limit to `log_path`."""

    def read_page(since, until, offset, limit):
        with log_path.open("a") as file:
            print(since, offset, limit, file=file)
        return reader(since, until, offset, limit)

    return read_page


@pytest.mark.parametrize(
    ("cap", "asked"),
    [(5, ["2025-01-01 0 5"]), (7, ["2025-01-01 0 7", "2025-01-02 0 2"])],
)
def test_max_records_limits_api_requests(spark, lake, progress, tmp_path, cap, asked):
    source = live.live_source(
        spark, make_recording_reader(make_flaky_reader(failures=0), tmp_path / "asked")
    )
    ingest(
        source,
        lake,
        progress,
        since=at("2025-01-01"),
        until=at("2025-04-01"),
        options=LoadOptions(max_records=cap),
    )
    assert (tmp_path / "asked").read_text().splitlines() == asked
    assert lake.read().count() == cap


def crash_on_second_upsert():
    original_upsert, calls = Lake.upsert, []

    def crashing_upsert(*args, **kwargs):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return original_upsert(*args, **kwargs)

    return patch.object(Lake, "upsert", crashing_upsert)


def test_interrupted_live_backfill_resumes_from_watermark(
    spark, lake, progress, tmp_path
):
    with crash_on_second_upsert(), pytest.raises(KeyboardInterrupt):
        ingest(
            live.live_source(spark, make_flaky_reader(0)),
            lake,
            progress,
            since=at("2025-01-25"),
            until=at("2025-02-03"),
        )
    ingest(
        live.live_source(
            spark, make_recording_reader(make_flaky_reader(0), tmp_path / "asked")
        ),
        lake,
        progress,
        until=at("2025-02-03"),
    )
    assert min((tmp_path / "asked").read_text().splitlines()).startswith("2025-01-31")
    assert lake.read().count() == 9 * 5


def test_page_loader_loads_by_month_and_resumes_after_interruption(
    spark, lake, tmp_path, caplog
):
    february_window = {"window_start": date(2025, 2, 3), "window_end": date(2025, 2, 4)}
    retry_fields = {"fetched_at": at("2025-02-01T09:00:07.5")}
    january_pages = [
        page(8, None, http_status=None),
        page(9, [make_api_record("a", status="wins")], attempt=2, **retry_fields),
    ]
    february_pages = [
        page(
            1,
            [make_api_record("a", status="loses"), make_api_record("b", "unreadable")],
            fetch_id=2,
            **february_window,
        ),
        page(2, [make_api_record(None)], fetch_id=2, page_offset=2, **february_window),
        page(
            3,
            [make_api_record("c"), make_api_record("d")],
            fetch_id=3,
            **february_window,
        ),
        page(4, "[", fetch_id=4, **february_window),
        page(5, None, fetch_id=4, attempt=2, http_status=503, **february_window),
        page(6, [], fetch_id=4, attempt=4, **february_window, **retry_fields),
    ]
    with crash_on_second_upsert(), pytest.raises(KeyboardInterrupt):
        PageLoader(lake, str(tmp_path)).run(
            make_pages_df(spark, *january_pages, *february_pages)
        )

    job = PageLoader(lake, str(tmp_path))
    job.run(
        make_pages_df(
            spark, page(9, [make_api_record("must not be read again")]), *february_pages
        )
    )
    log_df = job.log(make_pages_df(spark, *january_pages, *february_pages))
    assert values(log_df, *log_df.columns) == [
        (1, "success", 1, 1, 1, 7.5, None, None),
        (2, "success", 3, 1, 0, 0.0, None, None),
        (3, "failed", 0, 0, 0, 0.0, 2, "no_answer"),
        (4, "failed", 0, 0, 1, 0.0, 0, "http_503"),
    ]
    assert values(lake.read(), "unique_key", "status") == [(None, None), ("a", "wins")]
    assert {
        "Fetch 1, offset 0, attempt 1: timeout.",
        "Fetch 3 failed at offset 2: no_answer.",
    } <= set(caplog.messages)


def test_page_load_truncated_by_max_records_does_not_advance_watermark(
    spark, lake, tmp_path
):
    job = PageLoader(lake, str(tmp_path))
    job.run(
        make_pages_df(
            spark, page(1, [make_api_record("a"), make_api_record("b")], page_limit=3)
        ),
        max_records=1,
    )
    assert (values(lake.read(), "unique_key"), job.progress.mark()) == (["a"], None)


def test_default_page_size_and_retry_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(live.time, "sleep", delays.append)
    attempts = list(
        live.read_day(make_flaky_reader(failures=9), date(2025, 1, 1), live.Paging())
    )
    assert [(attempt["attempt"], attempt["page_limit"]) for attempt in attempts] == [
        (n, 50_000) for n in (1, 2, 3)
    ]
    assert delays == [0, 5, 10]


def test_http_reader_requests_one_ordered_page(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        response = io.BytesIO('[{"borough": "é"}]'.encode())
        response.status = 200
        return response

    monkeypatch.setattr(live, "urlopen", fake_urlopen)
    reader = live.HttpPageReader(
        "https://data.invalid/requests.json", {"X-App-Token": "made-up"}
    )
    assert reader(*JANUARY, 100, 50) == (200, '[{"borough": "é"}]')
    query = parse_qs(urlparse(sent_requests[0].full_url).query)
    assert query["$where"] == [
        "created_date > '2025-01-01' AND created_date <= '2025-02-01'"
    ]
    assert (query["$offset"], query["$limit"], query["$order"]) == (
        ["100"],
        ["50"],
        ["created_date,unique_key"],
    )
    assert sent_requests[0].get_header(
        "X-app-token"
    ) == "made-up" and "made-up" not in repr(reader)


@pytest.mark.parametrize(
    ("error", "status"),
    [(HTTPError("", 429, "busy", {}, None), 429), (TimeoutError(), None)],
)
def test_http_reader_returns_failures_instead_of_raising(monkeypatch, error, status):
    def failing_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(live, "urlopen", failing_urlopen)
    assert (
        live.HttpPageReader("https://data.invalid/requests.json")(*JANUARY, 0, 1)[0]
        == status
    )
