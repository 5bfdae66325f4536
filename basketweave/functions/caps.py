"""Per-basket pair caps and overflow policies for oversized baskets."""

import math
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default pair cap: the maximum signed 32-bit integer, which allows 65,536 rows per basket.
DEFAULT_ITEM_SET_MAX = 2_147_483_647


class OverflowPolicy(StrEnum):
    """Determines which of a basket's n rows are kept when the row limit is L."""

    WRAP = "wrap"  # reset the basket on every (L+1)th row, keeping the last n mod (L+1) rows
    OMIT = "omit"  # all rows if n <= L, otherwise none
    OMIT_PLUS_ONE = "omit_plus_one"  # all rows if n <= L+1, otherwise none
    NONE = "none"  # all rows

    def rows_kept(self, size: Column, max_rows: Column | int) -> Column:
        """Return the number of rows kept from a basket of ``size`` rows."""
        match self:
            case OverflowPolicy.WRAP:
                return size % (max_rows + 1)
            case OverflowPolicy.OMIT:
                return F.when(size <= max_rows, size).otherwise(0)
            case OverflowPolicy.OMIT_PLUS_ONE:
                return F.when(size <= max_rows + 1, size).otherwise(0)
            case OverflowPolicy.NONE:
                return size


def max_rows_for_cap(item_set_max: int) -> int:
    """Return the largest basket size that generates at most ``item_set_max`` pairs."""
    if item_set_max < 0:
        raise ValueError(f"the pair cap must not be negative, got {item_set_max}")
    num_rows = math.isqrt(2 * item_set_max) + 1
    return num_rows if math.comb(num_rows, 2) <= item_set_max else num_rows - 1


def num_pairs(num_rows: Column) -> Column:
    """Compute n(n-1)/2 using 64-bit integer arithmetic."""
    n = num_rows.cast("bigint")
    return F.shiftright(n * (n - 1), 1)


@dataclass(frozen=True)
class PairCap:
    """A limit on the number of pairs (not rows) per basket, with its overflow policy."""

    item_set_max: int
    overflow: OverflowPolicy

    def __post_init__(self) -> None:
        max_rows_for_cap(self.item_set_max)
        object.__setattr__(self, "overflow", OverflowPolicy(self.overflow))

    @property
    def max_rows(self) -> int:
        return max_rows_for_cap(self.item_set_max)

    @property
    def largest_basket(self) -> int | None:
        """The maximum basket size after applying the cap, or None if unbounded."""
        if self.overflow is OverflowPolicy.NONE:
            return None
        return (
            self.max_rows + 1
            if self.overflow is OverflowPolicy.OMIT_PLUS_ONE
            else self.max_rows
        )

    def rows_kept(self, size: Column) -> Column:
        return self.overflow.rows_kept(size, self.max_rows)
