"""Column helpers shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, lit


def array_sum(array_col: Column, data_type: str = "double") -> Column:
    """Sum the elements of an array column as `data_type`."""
    return aggregate(array_col, lit(0).cast(data_type), lambda acc, x: acc + x)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, appending underscores to `name` until it is unused in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `df` as a top-level column."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
