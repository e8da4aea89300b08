"""Equal-width binning of numeric columns."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, lit, rint, try_divide, when


@dataclass(frozen=True)
class Grid:
    """Evenly spaced bin edges, indexed 0 to ``bins``, from ``low`` to exactly ``high``.

    Floating-point division can put a boundary value in either adjacent bin, so it is only used
    to find the nearest edge. The bin is then assigned by comparing the value with that edge.
    """

    low: Column
    high: Column
    bins: Column

    @classmethod
    def unit(cls, num_bins: int) -> "Grid":
        return cls(lit(0.0), lit(1.0), lit(num_bins))

    def edge(self, index: Column) -> Column:
        return when(index == self.bins, self.high).otherwise(
            self.low + index * self._width()
        )

    def last_edge_reached(self, value: Column) -> Column:
        """Return the index of the highest edge at or below the value."""
        nearest_idx = self._nearest_edge(value)
        return nearest_idx - (self.edge(nearest_idx) > value).cast("long")

    def left_closed_bin(self, value: Column) -> Column:
        """Return the bin index, assigning values on an interior edge to the upper bin."""
        return least(self.last_edge_reached(value), self.bins - 1)

    def right_closed_bin(self, value: Column) -> Column:
        """Return the bin index, assigning values on an interior edge to the lower bin."""
        nearest_idx = self._nearest_edge(value)
        return greatest(
            nearest_idx - (self.edge(nearest_idx) >= value).cast("long"), lit(0)
        )

    def _width(self) -> Column:
        return (self.high - self.low) / self.bins

    def _nearest_edge(self, value: Column) -> Column:
        return coalesce(
            rint(try_divide(value - self.low, self._width())).cast("long"), lit(0)
        )
