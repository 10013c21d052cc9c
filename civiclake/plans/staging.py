"""Deduplicate, cast and enrich raw lake records into one row per request."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from civiclake.functions import built_once
from civiclake.functions.clock import (
    day_part,
    is_weekend,
    minutes_between,
    weekday_name,
)
from civiclake.functions.parsing import typed_field
from civiclake.functions.places import grid_cell_index
from civiclake.operators.ranking import latest_per_key
from civiclake.schema import NUMBER_COLUMNS, REQUEST_COLUMNS, TEXT
from civiclake.sources.tables import read_lake

STAGING_NAME = "stg_requests"
ENRICHED_NAME = "int_requests"

# For each key, the row with the greatest values in these columns is the current version.
VERSION_ORDER = ("created_date", "arrival_id")


def select_current_versions(raw: DataFrame) -> DataFrame:
    """Deduplicate by key, keeping the latest `created_date`, then the highest `arrival_id`. Null keys count as one key.

    Apply filters after this step; filtering first can let superseded versions through.
    """
    return latest_per_key(raw, ["unique_key"], VERSION_ORDER)


def cast_columns(df: DataFrame, strict: bool = False) -> DataFrame:
    """Cast string request columns to their target types. Malformed values become null, or raise if `strict`."""
    string_cols = [
        field.name
        for field in df.schema
        if field.name in REQUEST_COLUMNS and field.dataType == TEXT
    ]
    return df.withColumns({name: typed_field(name, strict) for name in string_cols})


def stage_requests(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Return one typed row per request. With `strict`, a malformed value in a current version raises an error.

    Otherwise casting runs first: typed rows are smaller to shuffle, and downstream filters do not parse them again.
    """
    staged = (
        cast_columns(select_current_versions(raw), strict=True)
        if strict
        else select_current_versions(cast_columns(raw))
    )
    return staged.select(*REQUEST_COLUMNS)


def enrich_requests(staged: DataFrame) -> DataFrame:
    """Add the response time in minutes, its validity flag and calendar features. No rows are dropped."""
    return staged.withColumns(_derived_columns())


@built_once
def _derived_columns() -> dict[str, Column]:
    created = col("created_date")
    closed = col("closed_date")
    return {
        "response_time": minutes_between(created, closed),
        "is_response_time_valid": closed.isNotNull() & (closed >= created),
        "day_of_week": weekday_name(created),
        "time_of_day": day_part(created),
        "is_weekend": is_weekend(created),
    }


def valid_response_minutes() -> Column:
    """Return an enriched request's response time, or null if it is still open or was closed before it was created."""
    return when(col("is_response_time_valid"), col("response_time"))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Filter enriched requests to those with a valid response time."""
    return requests.where("is_response_time_valid")


def closed_before_created() -> Column:
    """Return whether a typed row's `closed_date` precedes its `created_date`. False for open requests."""
    return coalesce(col("closed_date") < col("created_date"), lit(False))


def locate_requests(raw: DataFrame) -> DataFrame:
    """Return enriched requests with parseable, in-range coordinates, plus `arrival_id`, `cell_row` and `cell_col`.

    Coordinates are doubles here because the 32-bit floats used in staging are only accurate to about half a metre.
    """
    with_grid_cells = raw.withColumns(
        {
            "cell_row": grid_cell_index("latitude", limit=90),
            "cell_col": grid_cell_index("longitude", limit=180),
            **{name: col(name).try_cast("double") for name in NUMBER_COLUMNS},
        }
    )
    return enrich_requests(
        select_current_versions(cast_columns(with_grid_cells))
    ).dropna(subset=["cell_row", "cell_col"])


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake in `data_dir` and return enriched requests."""
    return enrich_requests(stage_requests(read_lake(spark, data_dir)))


def read_located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake in `data_dir` and return enriched requests with valid coordinates and their grid cells."""
    return locate_requests(read_lake(spark, data_dir))
