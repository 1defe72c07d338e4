"""A keyed permutation of mixed-radix numbers, as an expression of built-in functions."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.columns import let

NUM_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """An alternating Feistel network whose halves are the digits at even and at odd places.

    Each round adds to one half a keyed SHA-256 of the other, digit by digit and modulo each digit's own
    radix. So every result is again a number of the same shape, and the rounds can be undone.
    """

    key: str = field(repr=False)
    inverse: bool = False

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError("pseudonyms need a key")

    def __call__(self, digits: Column, radices: Column, tweak: Column | str) -> Column:
        """Permute an array of digits. Each ``tweak`` and each array of ``radices`` has its own permutation."""
        given = F.struct(
            radices.cast("array<int>").alias("radices"), F.lit(tweak).alias("tweak")
        )
        rounds = F.lit(sorted(range(NUM_ROUNDS), reverse=self.inverse))
        return let(
            given,
            lambda shape: F.aggregate(
                rounds,
                digits.cast("array<int>"),
                lambda state, n: self._round(state, n, shape),
            ),
        )

    def _round(self, digits: Column, number: Column, shape: Column) -> Column:
        def shifted(seed: Column) -> Column:
            def shift(digit: Column, place: Column) -> Column:
                step = F.conv(
                    F.substring(self._keyed_hash(seed, place), 1, 15), 16, 10
                ).cast("bigint")
                moved = F.pmod(
                    digit - step if self.inverse else digit + step, shape.radices[place]
                )
                return F.when(place % 2 == number % 2, moved.cast("int")).otherwise(
                    digit
                )

            return F.transform(digits, shift)

        resting = F.filter(digits, lambda _, place: place % 2 != number % 2)
        return let(
            self._keyed_hash(number, resting, shape.radices, shape.tweak), shifted
        )

    def _keyed_hash(self, *parts: Column) -> Column:
        secret = F.lit(hashlib.sha256(self.key.encode()).hexdigest())
        return F.sha2(
            F.concat_ws("|", secret, *(part.cast("string") for part in parts)), 256
        )
