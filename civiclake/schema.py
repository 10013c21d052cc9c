"""Schemas for the records and tables that the library reads and writes."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Service request fields, in the column order used by every table.
REQUEST_COLUMNS = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "location_type",
    "incident_zip",
    "incident_address",
    "street_name",
    "borough",
    "status",
    "resolution_action_updated_date",
    "community_board",
    "open_data_channel_type",
    "latitude",
    "longitude",
)
REQUIRED_COLUMNS = ("unique_key", "created_date")
TIME_COLUMNS = ("created_date", "closed_date", "resolution_action_updated_date")
NUMBER_COLUMNS = ("latitude", "longitude")

TEXT = StringType()
TIME = TimestampNTZType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_DELIVERED_TYPES = dict.fromkeys(REQUEST_COLUMNS, TEXT)
_STORED_TYPES = {**_DELIVERED_TYPES, "created_date": TIME}

RECORD_SCHEMA = make_schema(**_DELIVERED_TYPES)
STORED_RECORD_SCHEMA = make_schema(**_STORED_TYPES)
LAKE_SCHEMA = make_schema(arrival_id=LONG, **_STORED_TYPES)
FEED_SCHEMA = make_schema(delivery_id=LONG, fetched_at=TIME, **_DELIVERED_TYPES)
PAGE_SCHEMA = make_schema(
    page_id=LONG,
    fetch_id=LONG,
    window_start=DATE,
    window_end=DATE,
    page_offset=LONG,
    page_limit=INT,
    attempt=INT,
    fetched_at=TIME,
    http_status=INT,
    body=TEXT,
)
LOG_SCHEMA = make_schema(
    run_at=TIME,
    batch_start=TIME,
    batch_end=TIME,
    records=LONG,
    seconds=DOUBLE,
    status=TEXT,
    detail=TEXT,
    mark=DATE,
)
FILE_SCHEMA = make_schema(file_id=LONG, path=TEXT, content=BinaryType())
CHECKPOINT_SCHEMA = make_schema(last_created_date=DATE, saved_at=TIME)
