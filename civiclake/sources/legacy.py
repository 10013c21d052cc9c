"""Readers for migrating from the legacy single-node loader: a pandas-written lake, a JSON checkpoint and a CSV log."""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civiclake.operators.ranking import with_position
from civiclake.schema import (
    DATE,
    LOG_SCHEMA,
    LONG,
    REQUEST_COLUMNS,
    STORED_RECORD_SCHEMA,
    TEXT,
    make_schema,
)

_DECODED_SCHEMA = StructType(
    [
        *make_schema(
            file_id=LONG,
            row_index=LONG,
            path=TEXT,
            rows=LONG,
            undated=LONG,
            problem=TEXT,
        ),
        *STORED_RECORD_SCHEMA,
    ]
)
_TEXT_TYPES = (pa.string(), pa.large_string(), pa.string_view(), pa.null())


def list_pandas_lake(spark: SparkSession, root: str) -> DataFrame:
    """List the Parquet files under `root` as `file_id`, `path` and `content`, with ids assigned in path order.

    The maximum file size is 2 GB.
    """
    files_df = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    positions_df = with_position(files_df.select("path"), ["path"])
    return files_df.join(positions_df, "path").select(
        col("position").cast(LONG).alias("file_id"), "path", "content"
    )


def decode_files(files_df: DataFrame) -> DataFrame:
    """Decode each file into request rows with `file_id` and `row_index`, followed by one summary row.

    The summary row has a null `row_index`. It holds the `path`, the `rows` and `undated` counts, and a `problem`
    if the file cannot be decoded; in that case, any rows already emitted for the file must be ignored.

    pandas writes nanosecond timestamps and uses the null type for all-null columns. Spark's reader rejects
    both, so each task decodes its files with Arrow.
    """
    arrow_schema = to_arrow_schema(_DECODED_SCHEMA)

    def build_record_batch(num_rows: int, **columns: pa.Array | list) -> pa.RecordBatch:
        all_columns = {
            name: columns.get(name, pa.nulls(num_rows)) for name in arrow_schema.names
        }
        return pa.record_batch(all_columns).cast(arrow_schema)

    def decode_file(
        file_id: int, path: str, content: pa.Buffer
    ) -> Iterator[pa.RecordBatch]:
        expected_rows = 0
        rows_read = 0
        undated_count = 0
        error_message = None
        try:
            parquet_file = pq.ParquetFile(pa.BufferReader(content))
            expected_rows = parquet_file.metadata.num_rows
            for batch in parquet_file.iter_batches(
                columns=_request_columns(parquet_file.schema_arrow)
            ):
                columns = dict(zip(batch.schema.names, batch.columns, strict=True))
                if batch["created_date"].type.unit == "ns":
                    columns["created_date"] = pc.floor_temporal(
                        batch["created_date"], unit="microsecond"
                    )
                row_indices = np.arange(rows_read, rows_read + len(batch))
                yield build_record_batch(
                    len(batch),
                    file_id=pa.repeat(file_id, len(batch)),
                    row_index=row_indices,
                    **columns,
                )
                rows_read, undated_count = (
                    rows_read + len(batch),
                    undated_count + batch["created_date"].null_count,
                )
        except (pa.ArrowException, OSError, ValueError) as error:
            error_message = f"{type(error).__name__}: {error}"
        yield build_record_batch(
            1,
            file_id=[file_id],
            path=[path],
            rows=[expected_rows],
            undated=[undated_count],
            problem=[error_message],
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, path, content in zip(*batch.columns, strict=True):
                yield from decode_file(
                    file_id.as_py(), path.as_py(), content.as_buffer()
                )

    return files_df.select("file_id", "path", "content").mapInArrow(
        decode_partition, _DECODED_SCHEMA
    )


def _request_columns(schema: pa.Schema) -> list[str]:
    """Return the request columns in `schema`. Raise ValueError unless they have the types the legacy loader wrote."""
    column_types = {
        field.name: field.type for field in schema if field.name in REQUEST_COLUMNS
    }
    created_type = column_types.get("created_date", pa.null())
    if not pa.types.is_timestamp(created_type) or created_type.tz is not None:
        raise ValueError(
            f"created_date is {created_type}, not a timestamp without a zone"
        )
    for name, data_type in column_types.items():
        if (
            name != "created_date"
            and (
                data_type.value_type if pa.types.is_dictionary(data_type) else data_type
            )
            not in _TEXT_TYPES
        ):
            raise ValueError(f"{name} is {data_type}, not text")
    return list(column_types)


def read_json_watermark(spark: SparkSession, path: str) -> date:
    """Read `last_created_date` from a checkpoint stored as a single JSON object."""
    checkpoint_df = spark.read.json(
        path, make_schema(last_created_date=TEXT), multiLine=True, mode="FAILFAST"
    )
    return date.fromisoformat(checkpoint_df.first().last_created_date)


def read_csv_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a legacy CSV load log with a header into `LOG_SCHEMA`. It recorded no watermarks, so `mark` is null."""
    log_df = spark.read.csv(path, header=True, multiLine=True, escape='"').withColumn(
        "mark", lit(None).cast(DATE)
    )
    return log_df.select([col(field.name).cast(field.dataType) for field in LOG_SCHEMA])
