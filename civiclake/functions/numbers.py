"""Arithmetic helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when


def zero_below(value: Column, tolerance: float) -> Column:
    """Replace `value` with 0 if its absolute value is below `tolerance`, to suppress floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)
