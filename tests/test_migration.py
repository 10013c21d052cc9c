"""Migration tests using synthetic legacy monthly files, some of them deliberately corrupted."""

import io
import logging

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from civiclake.jobs.migration import MigrationError, migrate
from civiclake.jobs.queries import migrate_lake
from civiclake.schema import FILE_SCHEMA, REQUEST_COLUMNS
from civiclake.sources.legacy import list_pandas_lake
from civiclake.storage import create_small_dataframe
from tests.builders import at, make_lake_df, make_lake_row, values

NANOSECOND_TIMESTAMP = pa.timestamp("ns")


def make_month_file(
    timestamps: list[str | None],
    data_type: pa.DataType = NANOSECOND_TIMESTAMP,
    **columns,
) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(
        pa.table({**columns, "created_date": pa.array(timestamps).cast(data_type)}),
        buffer,
        row_group_size=2,
    )
    return buffer.getvalue()


def make_files_df(spark, contents: dict[int, bytes]):
    return create_small_dataframe(
        spark,
        [(file_id, f"old/{file_id}", content) for file_id, content in contents.items()],
        FILE_SCHEMA,
    )


def test_preserves_row_order_and_truncates_timestamps_to_microseconds(spark, lake):
    timestamps = [
        "2020-03-31 23:59:59.999999999",
        None,
        "2020-03-08 02:30:00",
        "1969-12-31 23:59:59.999999999",
    ]
    first_file = make_month_file(
        timestamps,
        unique_key=["a", "b", None, "a"],
        closed_date=pa.nulls(4),
        intake_desk=[1, 2, 3, 4],
    )
    second_file = make_month_file(
        ["2020-03-01 00:00:00"],
        pa.timestamp("us"),
        unique_key=pa.array(["a"]).dictionary_encode(),
    )
    for _ in range(2):
        migrated_df = migrate(
            make_files_df(spark, {2**62: second_file, -5: first_file}), lake
        )
        result = values(
            migrated_df,
            "arrival_id",
            "file_id",
            "row_index",
            "unique_key",
            "created_date",
            "created_month",
        )
        assert [row[1:] for row in result] == [
            (-5, 0, "a", at("2020-03-31T23:59:59.999999"), 3),
            (-5, 2, None, at("2020-03-08T02:30"), 3),
            (-5, 3, "a", at("1969-12-31T23:59:59.999999"), 12),
            (2**62, 0, "a", at("2020-03-01"), 3),
        ]


def test_invalid_files_are_logged_and_skipped(spark, lake, caplog):
    valid_file = make_month_file(["2020-01-01 10:00:00"] * 5)
    last_row_group_offset = (
        pq.ParquetFile(io.BytesIO(valid_file))
        .metadata.row_group(2)
        .column(0)
        .dictionary_page_offset
    )
    invalid_files = [
        b"",
        valid_file[:-9],
        valid_file[:last_row_group_offset]
        + b"\xff" * 8
        + valid_file[last_row_group_offset + 8 :],
        make_month_file(["2020-01-01"], pa.string()),
        make_month_file(["2020-01-01 10:00:00Z"], pa.timestamp("us", "UTC")),
        make_month_file(["2020-01-01 10:00:00"], latitude=[40.5]),
    ]
    with caplog.at_level(logging.WARNING, "civiclake"):
        migrated_df = migrate(
            make_files_df(spark, dict(enumerate([valid_file, *invalid_files]))), lake
        )
    assert values(migrated_df, "file_id") == [0] * 5
    assert sorted(message.split()[0] for message in caplog.messages) == [
        f"old/{file_id}" for file_id in range(1, 7)
    ]
    assert "latitude is double, not text" in caplog.text


def test_raises_when_lake_has_rows_not_in_source_files(spark, lake):
    lake.write(make_lake_df(spark, make_lake_row("there before", "2024-01-01")))
    with pytest.raises(MigrationError):
        migrate(
            make_files_df(spark, {1: make_month_file(["2020-01-01 10:00:00"])}), lake
        )


def test_files_written_by_pandas_are_read_in_order(spark, lake, tmp_path):
    for month, closed_dates in (
        ("01", [None, None]),
        ("02", ["2024-02-03T00:00:00.000", None]),
    ):
        created_dates = pd.to_datetime(
            [f"2024-{month}-02 10:00:00.123456", f"2024-{month}-01 00:00:00.000000"]
        )
        partition_dir = (
            tmp_path / "old" / "created_year=2024" / f"created_month={month}"
        )
        partition_dir.mkdir(parents=True)
        df = pd.DataFrame(
            {
                "created_date": created_dates,
                "unique_key": ["a", "b"],
                "closed_date": closed_dates,
                "extra": 1,
            }
        )
        df.to_parquet(partition_dir / "part.parquet", index=False)
    df = migrate(list_pandas_lake(spark, str(tmp_path / "old")), lake)
    assert [
        row[1:]
        for row in values(df, "arrival_id", "unique_key", "created_date", "closed_date")
    ] == [
        ("a", at("2024-01-02T10:00:00.123456"), None),
        ("b", at("2024-01-01"), None),
        ("a", at("2024-02-02T10:00:00.123456"), "2024-02-03T00:00:00.000"),
        ("b", at("2024-02-01"), None),
    ]


def test_migrated_sample_files_match_pandas_reference(spark, sample_dir):
    expected = []
    for file in pq.read_table(f"{sample_dir}/lake_files.parquet").to_pylist():
        if len(file["content"]) > 8 and file["content"].endswith(b"PAR1"):
            pdf = pd.read_parquet(io.BytesIO(file["content"])).reindex(
                columns=REQUEST_COLUMNS
            )
            pdf["created_date"] = pd.to_datetime(pdf.created_date).dt.floor("us")
            pdf = pdf.dropna(subset="created_date").astype(object)
            expected += [
                (file["file_id"], *row)
                for row in pdf.where(pdf.notna(), None).itertuples()
            ]
    result = values(
        migrate_lake(spark, sample_dir),
        "arrival_id",
        "file_id",
        "row_index",
        *REQUEST_COLUMNS,
    )
    assert [row[1:] for row in result] == sorted(expected) != []
