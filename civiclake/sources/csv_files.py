"""Read and write CSV in a dialect that other tools can parse losslessly.

Spark's defaults trim whitespace, escape quotes with a backslash and truncate timestamps to milliseconds. This dialect
follows RFC 4180 for quoting, and writes null as an empty field and the empty string as `""`.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the directory `path` with one CSV file per partition, each with a header."""
    df.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by `write_csv`, failing on malformed records."""
    # Spark also reads a quoted empty field as null unless `nullValue` is a sentinel that never occurs in the data.
    null_sentinel = uuid.uuid4().hex
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=schema, multiLine=True, mode="FAILFAST", nullValue=null_sentinel
    )
