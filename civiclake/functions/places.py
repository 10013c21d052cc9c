"""Column expressions for boroughs, districts and coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, octet_length, regexp_replace, sqrt, when

from civiclake.functions import ColumnOrName, as_column
from civiclake.functions.parsing import NUMBER_PATTERN
from civiclake.vocabulary import PARK_AND_AIRPORT_BOARDS, UNSPECIFIED

# The city is small enough for a planar approximation with these scale factors.
METRES_PER_DEGREE_LATITUDE = 111_000.0
METRES_PER_DEGREE_LONGITUDE = 84_000.0

MAP_CELLS_PER_DEGREE = 200


def is_known_borough(borough: ColumnOrName = "borough") -> Column:
    """Return true unless the borough is unspecified. Null input returns null."""
    return as_column(borough) != UNSPECIFIED


def is_unresolved_board(board: ColumnOrName = "community_board") -> Column:
    """Return true if the community board is null or unspecified."""
    board = as_column(board)
    return board.isNull() | board.contains(UNSPECIFIED)


def is_residential_board(board: ColumnOrName = "community_board") -> Column:
    """Return true for a resolved district that is neither a park nor an airport."""
    return ~is_unresolved_board(board) & ~as_column(board).isin(
        *PARK_AND_AIRPORT_BOARDS
    )


def parse_coordinate(text: ColumnOrName) -> Column:
    """Parse a coordinate string as a decimal without changing its grid cell, returning null if unparseable.

    Binary floating point would put 40.705 just below its cell boundary. Non-zero digits after the ninth decimal place
    are replaced with a single trailing 1, since rounding them could move the value onto a boundary.
    """
    text = as_column(text)
    truncated = regexp_replace(text, r"(?<kept>\.\d{9})0*[1-9]\d*", "${kept}1")
    decimal_text = when(octet_length(text) <= 12, text).otherwise(truncated)
    return when(text.rlike(NUMBER_PATTERN), decimal_text.try_cast("decimal(13,10)"))


def grid_cell_index(text: ColumnOrName, limit: int) -> Column:
    """Return the grid row or column of a coordinate string, or null if unparseable or outside +/- `limit` degrees."""
    degrees = parse_coordinate(text)
    return when(
        F.abs(degrees) <= limit, floor(degrees * MAP_CELLS_PER_DEGREE).cast("int")
    )


def metres(latitude_delta: Column, longitude_delta: Column) -> Column:
    """Convert latitude and longitude offsets in degrees to a planar distance in metres."""
    north = latitude_delta * METRES_PER_DEGREE_LATITUDE
    east = longitude_delta * METRES_PER_DEGREE_LONGITUDE
    return sqrt(north * north + east * east)


def metres_between(point_a: Column, point_b: Column) -> Column:
    """Return the planar distance in metres between two structs with `latitude` and `longitude` fields."""
    return metres(
        point_a["latitude"] - point_b["latitude"],
        point_a["longitude"] - point_b["longitude"],
    )
