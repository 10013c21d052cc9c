import csv
import logging
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import raise_error

from civiclake.jobs.build import CHECKS_TABLE, build_warehouse
from civiclake.jobs.export import export_warehouse
from civiclake.jobs.mart_refresh import (
    find_affected_cells,
    refresh_monthly_mart,
    select_versions_to_stage,
)
from civiclake.jobs.publish import build_and_publish, publish
from civiclake.jobs.refresh import refresh
from civiclake.plans import reports
from civiclake.plans.marts import MARTS, MONTHLY_MART, monthly_volume
from civiclake.plans.staging import (
    ENRICHED_NAME,
    STAGING_NAME,
    enrich_requests,
    stage_requests,
)
from civiclake.schema import LONG, TEXT, make_schema
from civiclake.sources.csv_files import read_csv, write_csv
from civiclake.sources.progress import Progress
from civiclake.sources.records import feed_source
from civiclake.sources.warehouse import Warehouse
from civiclake.storage import create_small_dataframe
from tests.awkward import EDGE_CASE_TEXTS
from tests.builders import (
    at,
    get_data_file_mtimes,
    make_feed_row,
    make_feed_df,
    make_lake_df,
    make_lake_row,
    values,
)
from tests.comparing import assert_same_table
from tests.scans import measure_scan_rows

VALID_ROW = make_lake_row(
    "a",
    "2024-01-01",
    "2024-01-01T01:00:00",
    borough="BRONX",
    community_board="01 BRONX",
)


def read_csv_records(directory: Path) -> list[dict]:
    records = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def test_failed_build_leaves_marts_and_dashboard_unchanged(spark, warehouse, tmp_path):
    dashboard = Warehouse(spark, str(tmp_path / "dashboard"))
    assert not publish(warehouse, dashboard)

    assert build_warehouse(make_lake_df(spark, VALID_ROW), warehouse).passed
    assert set(warehouse.table_names()) == {*MARTS, CHECKS_TABLE}
    assert spark.table(STAGING_NAME).count() == spark.table(ENRICHED_NAME).count() == 1
    assert publish(warehouse, dashboard)
    assert values(dashboard.table("report_totals"), "boroughs", "total_requests") == [
        (1, 1)
    ]
    assert len(dashboard.table_names()) == 5

    def get_output_mtimes():
        return {
            name: mtime
            for name, mtime in get_data_file_mtimes(tmp_path).items()
            if CHECKS_TABLE not in name
        }

    mtimes_before = get_output_mtimes()
    assert not build_warehouse(
        make_lake_df(spark, VALID_ROW, make_lake_row(None, "2024-01-02")), warehouse
    ).passed
    assert not publish(warehouse, dashboard)
    assert get_output_mtimes() == mtimes_before


@pytest.mark.parametrize("failing", ["mart", "dataset"])
def test_write_failure_preserves_previous_tables(
    spark, warehouse, tmp_path, monkeypatch, failing
):
    dashboard = Warehouse(spark, str(tmp_path / "dashboard"))

    def snapshot_tables():
        tables = warehouse.tables() | dashboard.tables()
        return {name: values(df, *df.columns) for name, df in tables.items()}

    def inject_failure(transform):
        return lambda df: transform(df).withColumn(
            "total_requests", raise_error("disk full").cast("long")
        )

    build_and_publish(make_lake_df(spark, VALID_ROW), warehouse, dashboard)
    tables_before = snapshot_tables()
    updated_df = make_lake_df(
        spark, VALID_ROW, VALID_ROW, make_lake_row("b", "2024-02-02")
    )
    if failing == "mart":
        monkeypatch.setitem(MARTS, MONTHLY_MART, inject_failure(monthly_volume))
        with pytest.raises(Exception, match="disk full"):
            build_warehouse(updated_df, warehouse)
    else:
        monkeypatch.setattr(reports, "totals", inject_failure(reports.totals))
    with pytest.raises(Exception, match="disk full"):
        build_and_publish(updated_df, warehouse, dashboard)
    assert snapshot_tables() == tables_before and len(tables_before) == 11

    monkeypatch.undo()
    build_and_publish(updated_df, warehouse, dashboard)
    assert values(dashboard.table("report_totals"), "total_requests") == [2]


def test_replace_table_cleans_up_old_versions(spark, warehouse):
    versions = [
        warehouse.replace_table("numbers", spark.range(size, numPartitions=1))
        for size in range(1, 7)
    ]
    assert (
        versions[-2].count(),
        warehouse.table("numbers").count(),
        len(get_data_file_mtimes(warehouse.root)),
    ) == (5, 6, 3)


def test_historical_correction_stages_only_affected_cell_and_writes_only_its_period(
    spark, lake, warehouse
):
    rows = [
        make_lake_row(
            f"{complaint_type} {month} {i}",
            f"2024-{month:02}-10",
            complaint_type=complaint_type,
        )
        for month in range(1, 13)
        for complaint_type in ("Noise", "Rats")
        for i in range(3)
    ]
    lake.write(make_lake_df(spark, *rows, make_lake_row("Noise 1 2", "2024-07-01")))
    warehouse.replace_table(
        MONTHLY_MART, monthly_volume(enrich_requests(stage_requests(lake.read())))
    )
    mtimes_before = get_data_file_mtimes(warehouse.root)
    batch_df = make_lake_df(
        spark,
        make_lake_row("Noise 1 0", "2024-01-10", "2024-01-10T00:30:00", arrival_id=999),
    )

    staged_df = select_versions_to_stage(
        lake.read(),
        batch_df,
        find_affected_cells(lake.read(), batch_df),
        [date(2024, 1, 1)],
    )
    assert values(staged_df, "unique_key") == [
        "Noise 1 0",
        "Noise 1 0",
        "Noise 1 1",
        "Noise 1 2",
        "Noise 1 2",
    ]
    refreshed_df = refresh_monthly_mart(warehouse, lake.read(), batch_df)
    rebuilt_df = monthly_volume(
        enrich_requests(
            stage_requests(lake.read().unionByName(batch_df, allowMissingColumns=True))
        )
    )
    assert_same_table(refreshed_df.select(*rebuilt_df.columns), rebuilt_df)
    written_files = get_data_file_mtimes(warehouse.root).items() - mtimes_before.items()
    assert mtimes_before.items() <= get_data_file_mtimes(warehouse.root).items()
    assert (
        spark.read.parquet(
            *(f"{warehouse.root}/{name}" for name, _ in written_files)
        ).count()
        == 2
    )


def test_staging_recent_correction_prunes_older_partitions(spark, lake):
    lake.write(
        make_lake_df(
            spark,
            *(
                make_lake_row(str(month), f"2024-{month:02}-10")
                for month in range(1, 13)
            ),
        )
    )
    batch_df = make_lake_df(spark, make_lake_row("11", "2024-11-10"))
    staged_df = select_versions_to_stage(
        lake.read(),
        batch_df,
        find_affected_cells(lake.read(), batch_df),
        [date(2024, 11, 1)],
    )
    assert max(measure_scan_rows(staged_df)) == 2


@pytest.mark.parametrize(("single_file", "files"), [(False, 3), (True, 1)])
def test_single_file_option_controls_export_file_count(
    spark, warehouse, tmp_path, single_file, files
):
    warehouse.replace_table("mart_numbers", spark.range(3, numPartitions=3))
    export_warehouse(warehouse, str(tmp_path / "export"), single_file=single_file)
    assert len(get_data_file_mtimes(tmp_path / "export")) == files


def test_refresh_is_idempotent_when_interrupted_before_checkpoint(
    spark, lake, progress, warehouse, tmp_path
):
    dashboard = Warehouse(spark, str(tmp_path / "dashboard"))
    lake.write(make_lake_df(spark, VALID_ROW))
    progress.save_mark(date(2024, 1, 1))
    refresh_args = (
        feed_source(make_feed_df(spark, make_feed_row(1, "b", "2024-01-02T10:00:00"))),
        lake,
        progress,
        warehouse,
    )

    with patch.object(
        Progress, "save_mark", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        refresh(*refresh_args, dashboard, until=at("2024-01-03"))
    assert refresh(*refresh_args, dashboard, until=at("2024-01-03")).passed
    assert values(lake.read(), "unique_key") == ["a", "b"]
    assert values(dashboard.table("report_totals"), "total_requests") == [2]


def test_rebuild_refreshes_materialized_enriched_table(spark, warehouse):
    build_warehouse(make_lake_df(spark, VALID_ROW), warehouse, enriched_as_table=True)
    raw_df = make_lake_df(spark, VALID_ROW, make_lake_row("b", "2024-01-02"))
    build_warehouse(raw_df, warehouse)
    assert_same_table(
        warehouse.table(ENRICHED_NAME), enrich_requests(stage_requests(raw_df))
    )


def test_strict_build_raises_on_malformed_column_unused_by_marts(spark, warehouse):
    with pytest.raises(Exception, match="Unreadable longitude: 73,9"):
        build_warehouse(
            make_lake_df(spark, {**VALID_ROW, "longitude": "73,9"}),
            warehouse,
            strict=True,
        )
    assert not warehouse.exists()


def test_mart_refresh_replaces_only_affected_cells(spark, warehouse):
    raw_df = make_lake_df(
        spark,
        make_lake_row("moves", "2024-01-01"),
        make_lake_row("stays", "2024-02-01"),
        make_lake_row("wins", "2024-04-01"),
    )
    batch_df = make_lake_df(
        spark, make_lake_row("moves", "2024-03-01"), make_lake_row("wins", "2024-02-05")
    )
    warehouse.replace_table(
        MONTHLY_MART, monthly_volume(enrich_requests(stage_requests(raw_df)))
    )
    for _ in range(2):
        mart_df = refresh_monthly_mart(warehouse, raw_df, batch_df)
        cells = values(mart_df, "month_number", "total_requests", "refreshed")
        assert cells == [(2, 1, False), (3, 1, True), (4, 1, False)]
    assert date(2024, 1, 1) not in values(warehouse.table(MONTHLY_MART), "period")


def test_export_selects_tables_by_name_and_overwrites_existing_files(
    spark, warehouse, tmp_path
):
    warehouse.replace_tables(
        dict.fromkeys(
            ["MART_upper", "int_rows", "martian", "ingest_log"], spark.range(3)
        )
    )
    warehouse.replace_view("mart_view", spark.range(3))
    export_dir = tmp_path / "export"
    assert values(
        export_warehouse(warehouse, str(export_dir)), "table_name", "row_count"
    ) == [("MART_upper", 3)]

    warehouse.replace_table("MART_upper", spark.range(1))
    mtimes_before = get_data_file_mtimes(warehouse.root)
    manifest_df = export_warehouse(warehouse, str(export_dir), include_enriched=True)
    assert values(manifest_df, "table_name", "row_count", "header") == [
        ("MART_upper", 1, "id"),
        ("int_rows", 3, "id"),
    ]
    assert read_csv_records(export_dir / "MART_upper") == [{"id": "0"}]
    assert get_data_file_mtimes(warehouse.root) == mtimes_before


def test_export_raises_on_missing_warehouse_and_warns_when_no_tables_match(
    spark, warehouse, tmp_path, caplog
):
    with pytest.raises(FileNotFoundError):
        export_warehouse(warehouse, str(tmp_path / "export"))
    warehouse.replace_table("other", spark.range(1))
    with caplog.at_level(logging.WARNING, "civiclake"):
        assert export_warehouse(warehouse, str(tmp_path / "export")).isEmpty()
    assert "No table" in caplog.text


def test_csv_text_round_trips_with_spark_and_python_readers(spark, tmp_path):
    tokens = ["", "a", " ", '"', ",", "\\", "\n", "\r", "\t", "#", "\ufeff"]
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 20_000,
        *(a + b + c for a in tokens for b in tokens for c in tokens),
    ]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    df = create_small_dataframe(
        spark, rows, make_schema(first=TEXT, number=LONG, last=TEXT)
    )
    write_csv(df, str(tmp_path / "texts"))
    assert_same_table(read_csv(spark, str(tmp_path / "texts"), df.schema), df)
    assert [record["last"] for record in read_csv_records(tmp_path / "texts")] == [
        text or "" for text in texts
    ]
