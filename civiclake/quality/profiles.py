"""Raw data profiling, schema drift detection and cross-column consistency checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    map_entries,
    struct,
    trim,
    when,
    year,
)
from pyspark.sql.types import MapType

from civiclake.functions.clock import month_start
from civiclake.functions.parsing import normalize_text
from civiclake.functions.places import is_known_borough, is_unresolved_board
from civiclake.operators.ranking import best_by
from civiclake.schema import REQUEST_COLUMNS, TEXT
from civiclake.sources.pages import page_records


def profile_text_columns(raw: DataFrame) -> DataFrame:
    """Profile each text column by year: null, blank and distinct counts, maximum length and most frequent value.

    All metrics derive from per-value counts, so there is a single scan and no distinct aggregate per column.
    """
    text_columns = [name for name in REQUEST_COLUMNS if name != "created_date"]
    value, row_count = col("value"), col("count")
    return (
        raw.unpivot(
            [year("created_date").alias("created_year")],
            text_columns,
            "column_name",
            "value",
        )
        .groupBy("created_year", "column_name", "value")
        .count()
        .groupBy("created_year", "column_name")
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(when(value.isNull(), row_count).otherwise(0)).alias("n_null"),
            F.sum(when(trim(value) == "", row_count).otherwise(0)).alias("n_blank"),
            count(value).alias("n_distinct"),
            F.max(length(value)).alias("max_length"),
            best_by(value, row_count).alias("top_value"),
            F.max(when(value.isNotNull(), row_count).otherwise(0)).alias("top_count"),
        )
    )


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Count how often the source omitted an expected field or sent an unexpected one, by month and field."""
    field_name = col("field_name")
    is_total = col("field_name").isNull()
    # Append a null-keyed sentinel entry to every record to count total records and pages in the same pass.
    sentinel = struct(lit(None).cast(TEXT).alias("key"), lit("").alias("value"))
    field_counts = (
        pages.withColumn("period", month_start("window_start"))
        .select(
            "period",
            "page_id",
            explode(page_records(MapType(TEXT, TEXT))).alias("record"),
        )
        .select(
            "period", "page_id", inline(array_append(map_entries("record"), sentinel))
        )
        .groupBy("period", "page_id", col("key").alias("field_name"))
        .agg(count("value").alias("records"))
        .groupBy("period", "field_name")
        .agg(
            F.sum("records").alias("records"),
            count_if(col("records") > 0).alias("pages"),
        )
    )

    def field_total(count_col: str) -> Column:
        return F.sum(when(~is_total, col(count_col)).otherwise(0))

    def month_total(count_col: str) -> Column:
        return F.max(F.max(count_col)).over(Window.partitionBy("period"))

    # Explode each month's totals row into one row per expected field, so fields that were never sent still appear.
    field_names = when(is_total, lit(list(REQUEST_COLUMNS))).otherwise(
        array(field_name)
    )
    return (
        field_counts.withColumn("listed", explode(field_names))
        .groupBy(
            "period",
            "listed",
            col("listed").isin(*REQUEST_COLUMNS).alias("is_expected"),
        )
        .agg(
            month_total("records").alias("records_total"),
            field_total("records").alias("records_filled"),
            (month_total("pages") - field_total("pages")).alias("pages_without"),
        )
        .withColumnRenamed("listed", "field_name")
    )


def find_inconsistencies(requests: DataFrame) -> DataFrame:
    """Count requests with conflicting field values by agency. Single-column checks cannot detect these."""
    has_closed_date = col("closed_date").isNotNull()
    status = col("status")
    has_borough_mismatch = ~col("community_board").endswith(
        concat(lit(" "), normalize_text("borough"))
    )
    violations = {
        "closed_without_date": (status == "Closed") & ~has_closed_date,
        "dated_but_not_closed": ~status.isin("Closed", "Canceled") & has_closed_date,
        "board_in_other_borough": is_known_borough()
        & ~is_unresolved_board()
        & has_borough_mismatch,
    }
    return requests.groupBy("agency").agg(
        count("*").alias("requests"),
        *(count_if(condition).alias(name) for name, condition in violations.items())
    )
