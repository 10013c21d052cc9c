"""Parse timestamps and numbers from source strings.

Spark's casts accept values that are invalid for this source, such as padded strings, bare dates, timezone offsets
and `NaN`. Strings are therefore validated against the exact source format before casting.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)

from civiclake.functions import ColumnOrName, as_column, built_once
from civiclake.schema import NUMBER_COLUMNS, TIME_COLUMNS

TIMESTAMP_PATTERN = r"\A\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
NUMBER_PATTERN = r"\A-?\d+(?:\.\d+)?\z"


def has_time_format(text: ColumnOrName) -> Column:
    """Check for `YYYY-MM-DDTHH:MM:SS[.ffffff]` with a nonzero year. Does not check that the date and time are valid."""
    text = as_column(text)
    return text.rlike(TIMESTAMP_PATTERN) & ~text.startswith("0000")


def try_parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a string as `timestamp_ntz`, returning null for malformed input or an invalid date or time."""
    return when(has_time_format(text), as_column(text).try_cast("timestamp_ntz"))


def try_parse_number(text: ColumnOrName, data_type: str = "float") -> Column:
    """Parse a plain decimal string as `data_type`, returning null for any other input."""
    text = as_column(text)
    return when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))


@built_once
def typed_field(name: str, strict: bool = False) -> Column:
    """Cast the request's string field `name` to its target type. Malformed values become null, or raise if `strict`."""
    if name in TIME_COLUMNS:
        parsed = try_parse_timestamp(name)
    elif name in NUMBER_COLUMNS:
        parsed = try_parse_number(name)
    else:
        return col(name)
    if strict:
        parse_error = raise_error(concat(lit(f"Unreadable {name}: "), col(name)))
        parsed = when(col(name).isNotNull(), coalesce(parsed, parse_error))
    return parsed.alias(name)


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and collapse spaces and uppercase ASCII letters, leaving all other characters unchanged."""
    # Regular expressions and `translate` are slow, so apply them only to the few labels that need them.
    trimmed = trim(text)
    collapsed = when(
        trimmed.contains("  "), regexp_replace(trimmed, " +", " ")
    ).otherwise(trimmed)
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, upper(collapsed)).otherwise(
        translate(collapsed, ascii_lowercase, ascii_uppercase)
    )
