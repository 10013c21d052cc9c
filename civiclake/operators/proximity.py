"""Distance and time thresholds for neighbouring points, and the spatial grid used to search for them.

Points have the non-null columns `group`, `time`, `id` (unique; breaks ties on time), `latitude`, `longitude` and
`label`. Two points are neighbours if they share a group and are within the `ProximityThreshold`. Grid cells are sized
so that any two points in the same cell are within the distance threshold.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, floor, sequence, shiftright

from civiclake.functions.places import (
    METRES_PER_DEGREE_LATITUDE,
    METRES_PER_DEGREE_LONGITUDE,
)

POINT_FIELDS = ("time", "id", "latitude", "longitude", "label")

METRES_PER_DEGREE_BY_AXIS = {
    "latitude": METRES_PER_DEGREE_LATITUDE,
    "longitude": METRES_PER_DEGREE_LONGITUDE,
}
# Cell width as a fraction of the search radius: just under 1/sqrt(2), so the diagonal fits within the radius.
_CELL_TO_RADIUS_RATIO = 0.7
# Search radius in cells, with a margin for rounding error.
_CELLS_PER_RADIUS = 1 / _CELL_TO_RADIUS_RATIO + 1e-6

# A tile is 8 by 8 cells, so a bitmask of its cells fits in a long.
TILE_BITS = 3


@dataclass(frozen=True)
class ProximityThreshold:
    """Maximum distance and time difference between two neighbours. Both limits are inclusive."""

    metres: float = 100.0
    time: timedelta = timedelta(minutes=60)

    def in_cells(self, axis: str, degrees: Column | None = None) -> Column:
        """Convert a coordinate, by default the `axis` column, from degrees to cell widths."""
        return (col(axis) if degrees is None else degrees) * (
            METRES_PER_DEGREE_BY_AXIS[axis] / (self.metres * _CELL_TO_RADIUS_RATIO)
        )

    def cell(self, axis: str) -> Column:
        """Return the point's cell index along `axis`."""
        return floor(self.in_cells(axis))

    def first_cell(self, axis: str, degrees: Column | None = None) -> Column:
        """Return the lowest cell index along `axis` that can contain a neighbour."""
        return floor(self.in_cells(axis, degrees) - _CELLS_PER_RADIUS)

    def last_cell(self, axis: str, degrees: Column | None = None) -> Column:
        """Return the highest cell index along `axis` that can contain a neighbour."""
        return floor(self.in_cells(axis, degrees) + _CELLS_PER_RADIUS)


def each(first: Column, last: Column, bits: int = 0) -> Column:
    """Explode the inclusive range from `first` to `last` into one row per bucket of size 2**bits that it overlaps."""
    return explode(sequence(shiftright(first, bits), shiftright(last, bits)))
