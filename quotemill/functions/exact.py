"""Exact sums and quotients, so that ties and signs never depend on floating-point rounding."""

from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices have four decimal places, so one tick is 0.0001.
TICKS_PER_UNIT = 10_000
MAX_SORT_KEY = 2**63 - 1


@dataclass(frozen=True)
class Ratio:
    """A quotient of exact numbers with up to four decimal places and a non-negative denominator.

    Evaluates to null when the numerator is null or the denominator is zero.
    """

    numerator: Column
    denominator: Column

    def __sub__(self, other: "Ratio") -> "Ratio":
        return Ratio(
            self.numerator * other.denominator - other.numerator * self.denominator,
            _as_decimal(self.denominator) * other.denominator,
        )

    def value(self) -> Column:
        """Return the quotient as a double, dividing integer ticks so it is rounded only once."""
        return F.try_divide(
            _to_double_ticks(self.numerator), _to_double_ticks(self.denominator)
        )

    def sign(self) -> Column:
        return F.signum(self.numerator)

    def sort_key(self) -> Column:
        """Return a struct whose ascending order puts the largest quotient first and nulls last.

        Two steps of long division give 27 decimal places, far more than one Spark division keeps.
        Equal quotients always get equal keys. The quotient must be within +/- 9e9.
        """
        scaled = self.numerator * Decimal(-1_000_000_000)
        high = F.try_divide(scaled, self.denominator).cast("bigint")
        remainder = scaled - _as_decimal(high) * self.denominator
        low = F.try_divide(remainder * 1_000_000_000_000, self.denominator)
        return _sort_key(high, (low * 1_000_000).cast("bigint"))


def count_sort_key(count: Column) -> Column:
    """Return a sort key for an integer, in the same format as ``Ratio.sort_key``."""
    return _sort_key(-count, F.lit(0).cast("bigint"))


def to_ticks(price: Column) -> Column:
    """Convert a price to integer ticks, several times faster to sort and sum than a decimal."""
    # A price has at most 13 digits, so a double represents its ticks exactly.
    return _to_double_ticks(price).cast("bigint")


def from_ticks(ticks: Column) -> Column:
    return ticks * (Decimal(1) / TICKS_PER_UNIT)


def split_for_exact_sum(value: Column) -> list[Column]:
    """Split a double into three low-precision parts that each sum exactly over millions of rows."""
    rounded = [F.rint(value * 2.0**bits) / 2.0**bits for bits in (24, 56, 88)]
    return [rounded[0], *[finer - coarser for coarser, finer in pairwise(rounded)]]


def _sort_key(high: Column, low: Column) -> Column:
    return F.struct(
        F.coalesce(high, F.lit(MAX_SORT_KEY)).alias("key_high"), low.alias("key_low")
    )


def _as_decimal(value: Column) -> Column:
    """Widen to decimal, since a product of two ``bigint`` values can overflow for large groups."""
    return value * Decimal(1)


def _to_double_ticks(amount: Column) -> Column:
    return F.rint(amount.cast("double") * TICKS_PER_UNIT)
