"""Builders for small test input tables. All requests, addresses and pages built with these helpers are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civiclake import schema
from civiclake.plans.staging import enrich_requests, stage_requests
from civiclake.storage import create_small_dataframe

ARCHIVE_SCHEMA = schema.make_schema(
    unique_key=schema.TEXT,
    status=schema.TEXT,
    created_date=schema.TIME,
    borough=schema.TEXT,
    intake_desk=schema.TEXT,
)
SCHEMAS = {
    "request_lake": schema.LAKE_SCHEMA,
    "request_archive": ARCHIVE_SCHEMA,
    "request_feed": schema.FEED_SCHEMA,
    "api_pages": schema.PAGE_SCHEMA,
    "ingest_log": StructType(schema.LOG_SCHEMA.fields[:-1]),
    "lake_files": schema.FILE_SCHEMA,
    "ingest_checkpoint": schema.CHECKPOINT_SCHEMA,
}

at = datetime.fromisoformat


def make_lake_row(
    key: str | None, created: str | datetime, closed: str | None = None, **fields
) -> dict:
    """Build a lake row. Its arrival id is assigned later from its position in the table."""
    created = at(created) if isinstance(created, str) else created
    return {
        "unique_key": key,
        "created_date": created,
        "closed_date": closed,
        "complaint_type": "Noise",
        **fields,
    }


def make_feed_row(
    delivery_id: int,
    key: str | None,
    created: str | None,
    closed: str | None = None,
    **fields,
) -> dict:
    """Build a feed row."""
    row = {
        "delivery_id": delivery_id,
        "unique_key": key,
        "created_date": created,
        "closed_date": closed,
    }
    return {
        **row,
        "fetched_at": datetime(2025, 1, 1),
        "complaint_type": "Noise",
        **fields,
    }


def page(page_id: int, body: list | str | None, **fields) -> dict:
    """Build a landed API page. Defaults to fetch 1, attempt 1, offset 0, limit 2 and a January 2025 window."""
    defaults = {
        "fetch_id": 1,
        "window_start": date(2025, 1, 1),
        "window_end": date(2025, 2, 1),
        "page_offset": 0,
        "page_limit": 2,
        "attempt": 1,
        "fetched_at": datetime(2025, 2, 1, 9),
        "http_status": 200,
    }
    return {
        **defaults,
        "page_id": page_id,
        "body": json.dumps(body) if isinstance(body, list) else body,
        **fields,
    }


def make_api_record(
    key: str | None, created: str = "2025-01-10T10:00:00", **fields
) -> dict:
    """Build a record for the JSON body of an API page."""
    return {"unique_key": key, "created_date": created, **fields}


def assign_arrival_ids(rows: Iterable[dict]) -> list[dict]:
    """Assign sequential arrival ids to lake rows in the order given."""
    return [{"arrival_id": arrival_id, **row} for arrival_id, row in enumerate(rows)]


def make_df(
    spark: SparkSession, rows: Iterable[dict], table_schema: StructType
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing fields with null."""
    return create_small_dataframe(
        spark,
        [[row.get(name) for name in table_schema.names] for row in rows],
        table_schema,
    )


def make_lake_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, assign_arrival_ids(rows), schema.LAKE_SCHEMA)


def make_feed_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, schema.FEED_SCHEMA)


def make_pages_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, schema.PAGE_SCHEMA)


def make_requests_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return enrich_requests(stage_requests(make_lake_df(spark, *rows)))


def write_parquet(path: Path, rows: Iterable[dict], table_schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema)), path
    )


def write_data_dir(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a data directory. Omitted tables are empty, except the checkpoint, which defaults to 2024-12-28."""
    tables.setdefault(
        "ingest_checkpoint",
        [{"last_created_date": date(2024, 12, 28), "saved_at": at("2024-12-29")}],
    )
    for name, table_schema in SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), table_schema)
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples for multiple columns, sorted with nulls first."""
    tuples = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in tuples] if len(columns) == 1 else tuples


def get_data_file_mtimes(root: Path | str) -> dict[str, int]:
    """Map each data file under `root` to its modification time, so tests can detect rewrites."""
    files = (path for path in Path(root).rglob("part-*") if path.is_file())
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in files}
