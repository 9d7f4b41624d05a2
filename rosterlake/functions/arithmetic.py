"""Column helpers for flags, predicates and exact integer ratios."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, try_divide, when


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def bit_mask(position: Column) -> Column:
    """Return a bigint with only the bit at `position` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def to_exact_numeric(count: Column) -> Column:
    """Cast a count to decimal so it can be multiplied without overflow or precision loss."""
    return count.cast("decimal(38, 0)")


@dataclass(frozen=True)
class Ratio:
    """A ratio of two integer columns, with division deferred so it is rounded only once.

    The denominator must be non-negative. A zero denominator yields null.
    """

    numerator: Column
    denominator: Column

    @classmethod
    def of_parts(cls, name: str) -> Ratio:
        """Rebuild a ratio from the columns produced by `parts`."""
        return cls(col(f"{name}_numerator"), col(f"{name}_denominator"))

    def parts(self, name: str) -> list[Column]:
        """Return named numerator and denominator columns. Unlike the quotient, they are additive."""
        return [
            self.numerator.alias(f"{name}_numerator"),
            self.denominator.alias(f"{name}_denominator"),
        ]

    def summed(self) -> Ratio:
        """Aggregate over a group by summing the numerators and denominators."""
        return Ratio(F.sum(self.numerator), F.sum(self.denominator))

    def percent(self) -> Ratio:
        """Scale the ratio to a percentage."""
        return Ratio(self.numerator * 100, self.denominator)

    def value(self) -> Column:
        """Return the ratio as the nearest double. Equal ratios yield equal doubles."""
        return try_divide(self.numerator, self.denominator)

    def rounded(self, decimals: int) -> Column:
        """Round the ratio to `decimals` places, with ties rounded away from zero.

        Floating-point division can fall just below a tie, as with 201 / 200. This decimal division
        keeps 19 places, enough to distinguish a tie from any other ratio of row counts.
        """
        quotient = try_divide(
            self.numerator.cast("decimal(19, 0)"),
            self.denominator.cast("decimal(18, 0)"),
        )
        return F.round(quotient, decimals).cast("double")

    def is_below(self, other: Ratio) -> Column:
        """Check whether this ratio is strictly less than `other`, using cross-multiplication."""
        return (
            to_exact_numeric(self.numerator) * other.denominator
            < to_exact_numeric(other.numerator) * self.denominator
        )


def growth_rate(current: Column, previous: Column) -> Ratio:
    """Return the change in a count relative to its previous value."""
    return Ratio(current - previous, previous)
