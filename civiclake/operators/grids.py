"""Neighbourhood operations on grid cells."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit


def explode_to_neighbour_cells(cells: DataFrame, row: str, column: str) -> DataFrame:
    """Explode each row to its own cell and the eight adjacent cells, with the offsets in `north` and `east`.

    Grouping or joining on the shifted cell can then replace a range join.
    """
    return (
        cells.withColumn("north", explode(lit([-1, 0, 1])))
        .withColumn("east", explode(lit([-1, 0, 1])))
        .withColumns({row: col(row) + col("north"), column: col(column) + col("east")})
    )
