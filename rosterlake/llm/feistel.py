"""A keyed permutation of tuples of bounded integers, as a column expression.

Implements an FFX-style Feistel network with position-wise addition. The even and odd positions form
the two halves. Each round shifts one half, modulo each position's radix, by an amount derived from
a SHA-256 of the key and the other half. Arbitrary ranges are supported, so no cycle walking is
needed. This is not a certified implementation of FF1 or FF3.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    get,
    lit,
    pmod,
    sha2,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rosterlake.llm.expressions import bind

ROUNDS = 10


def place(value: Column, low: Column | int, high: Column | int) -> Column:
    """Encode a tuple element in the inclusive range `low` to `high` as a mixed-radix digit."""
    low = lit(low).cast("int")
    high = lit(high).cast("int")
    return struct(
        (value.cast("int") - low).alias("digit"),
        low.alias("low"),
        (high - low + 1).alias("radix"),
    )


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation determined by the key, tweak and ranges. Set `inverse` to decrypt."""

    key: str = field(repr=False)
    tweak: str
    inverse: bool = False

    def __call__(self, places: Column) -> Column:
        """Map an array of `place` structs to an array of encrypted or decrypted values."""
        # Bind the radices once; extracting them again for each position would be quadratic.
        return bind(
            places,
            lambda arr: bind(arr["radix"], lambda radices: self._permute(arr, radices)),
        )

    def _permute(self, places: Column, radices: Column) -> Column:
        direction = -1 if self.inverse else 1

        def apply_round(digits: Column, round_idx: Column) -> Column:
            fixed_half = F.filter(digits, lambda _, i: i % 2 != round_idx % 2)
            parts = [lit(self.key), lit(self.tweak), radices, round_idx, fixed_half]
            digest = sha2(concat_ws("|", *(part.cast("string") for part in parts)), 256)

            def shift_digit(seed: Column, digit: Column, i: Column) -> Column:
                radix = get(radices, i)
                shift = pmod(xxhash64(seed, i), radix).cast("int")
                shifted = pmod(digit + direction * shift, radix)
                return when(i % 2 == round_idx % 2, shifted).otherwise(digit)

            return bind(
                digest,
                lambda seed: transform(
                    digits, lambda digit, i: shift_digit(seed, digit, i)
                ),
            )

        digits = aggregate(
            lit(list(range(ROUNDS))[::direction]), places["digit"], apply_round
        )
        return zip_with(digits, places["low"], lambda digit, low: digit + low)
