import json
import re
import shlex
from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from civiclake.catalog import QUERIES
from civiclake.cli import main
from civiclake.schema import FEED_SCHEMA, PAGE_SCHEMA
from civiclake.sources.progress import Progress
from civiclake.sources.warehouse import Warehouse
from civiclake.streaming.open_requests import OpenRequests
from tests.builders import (
    at,
    make_feed_row,
    make_lake_df,
    page,
    make_api_record,
    make_lake_row,
    values,
    write_parquet,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that passes each name in `path_options` as `--<name>=<tmp_path>/<name>`."""

    def run_command(command: str, *path_options: str) -> int:
        return main(
            [
                *shlex.split(command),
                *(f"--{name}={tmp_path / name}" for name in path_options),
            ]
        )

    return run_command


def test_end_to_end_from_initial_load_to_export(run, spark, tmp_path):
    rows = [
        make_feed_row(1, "a", "2025-01-05T10:00:00"),
        make_feed_row(2, "b", "2025-02-05T10:00:00", borough="BRONX"),
    ]
    null_key_row = make_feed_row(3, None, "2025-02-05T11:00:00")
    write_parquet(
        tmp_path / "feed" / "rows.parquet", [*rows, null_key_row], FEED_SCHEMA
    )
    ingest_options = "feed", "lake", "checkpoint", "log"
    sql_options = "lake", "warehouse", "output"

    assert run("ingest --until 2025-02-01", *ingest_options) == 1
    assert run("build", "lake", "warehouse") == 1
    assert run("ingest --since 2025-01-01 --until 2025-02-01", *ingest_options) == 0
    assert run("freshness --as-of 2025-02-06", "lake") == 1
    assert (
        run(
            "refresh --until 2025-02-06",
            *ingest_options,
            "warehouse",
            "dashboard",
            "quarantine",
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "quarantine")), "arrival_id") == [3]
    assert run("freshness --as-of 2025-02-06", "lake") == 0
    assert tuple(
        Warehouse(spark, str(tmp_path / "dashboard")).table("report_totals").first()
    ) == (1, 2)
    assert (
        run(
            "sql 'SELECT unique_key FROM stg_requests JOIN mart_geo_borough_overall USING (borough)'",
            *sql_options,
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "output")), "unique_key") == ["b"]
    assert run("compact", "lake") == 0
    assert run("export", "warehouse", "export-dir") == 0
    assert len(list((tmp_path / "export-dir").glob("mart_*"))) == 5


def test_replay_loads_archived_pages(run, lake, tmp_path):
    write_parquet(
        tmp_path / "pages" / "rows.parquet",
        [page(1, [make_api_record("a")])],
        PAGE_SCHEMA,
    )
    assert run("replay", "pages", "lake", "job-dir") == 0
    assert values(lake.read(), "unique_key") == ["a"]


def test_blocked_build_exits_with_error(run, spark, lake):
    lake.write(make_lake_df(spark, make_lake_row(None, "2024-01-01")))
    assert run("build", "lake", "warehouse") == 1
    assert run("publish", "warehouse", "dashboard") == 1


def test_migrate_imports_lake_checkpoint_and_log_only_once(run, spark, lake, tmp_path):
    (tmp_path / "old-lake").mkdir()
    legacy_pdf = pd.DataFrame(
        {"unique_key": ["a"], "created_date": pd.to_datetime(["2025-01-05"])}
    )
    legacy_pdf.to_parquet(tmp_path / "old-lake" / "part.parquet")
    (tmp_path / "old-checkpoint").write_text(
        json.dumps({"last_created_date": "2025-01-05"})
    )
    (tmp_path / "old-log").write_text(
        "run_at,batch_start,batch_end,records,seconds,status,detail\n"
        "2025-01-06T09:00:01.5+00:00,2025-01-01 00:00:00,2025-01-06 09:00:00.25,1,0.8,success,\n"
    )
    path_options = "old-lake", "old-checkpoint", "old-log", "lake", "checkpoint", "log"
    assert [run("migrate", *path_options) for _ in range(2)] == [0, 1]

    progress = Progress(spark, str(tmp_path / "checkpoint"), str(tmp_path / "log"))
    assert values(lake.read(), "unique_key") == ["a"]
    assert progress.mark() == date(2025, 1, 5)
    assert values(progress.log(), "run_at", "records", "detail") == [
        (at("2025-01-06T09:00:01.5"), 1, None)
    ]


def test_stream_bootstraps_from_lake_on_first_run(run, spark, lake, tmp_path):
    lake.write(make_lake_df(spark, make_lake_row("old", "2024-01-01")))
    write_parquet(
        tmp_path / "inbox" / "rows.parquet",
        [make_feed_row(1, "new", "2025-01-05T10:00:00")],
        FEED_SCHEMA,
    )
    assert run("stream open-requests", "inbox", "job-dir") == 1
    assert run("stream open-requests", "inbox", "job-dir", "lake") == 0
    assert values(
        OpenRequests(spark, str(tmp_path / "job-dir")).result(), "unique_key"
    ) == ["new", "old"]


def test_query_prints_results(run, sample_dir, capsys):
    assert run(f"query report_totals --data-dir {sample_dir}") == 0
    assert "total_requests" in capsys.readouterr().out


def test_every_query_is_documented():
    query_docs = (
        (Path(__file__).parents[1] / "docs" / "queries.md")
        .read_text()
        .partition("\n## ")[2]
    )
    assert re.findall(r"^\| `(\w+)` ", query_docs, re.MULTILINE) == list(QUERIES)
