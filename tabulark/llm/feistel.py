"""Keyed, format-preserving permutations as Spark SQL expressions.

A value is a mixed-radix array of symbols. The even and odd positions form the two halves of a
Feistel network: each round adds a keyed digest of one half to the symbols of the other. Every round
is invertible, so distinct values with the same format never map to the same pseudonym.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    char,
    concat,
    concat_ws,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

_ROUNDS = 10
_ALPHANUMERIC = "[0-9A-Za-z]"


class FeistelCipher:
    """Format-preserving cipher keyed by a secret. Set ``inverse`` to decrypt."""

    def __init__(self, secret: str, *, inverse: bool = False) -> None:
        if not secret:
            raise ValueError("The secret is empty")
        self._key = hashlib.sha256(secret.encode()).hexdigest()
        self._inverse = inverse

    def permute(self, symbols: Column, radices: Column, tweak: str) -> Column:
        """Apply the cipher to symbol arrays. The tweak and radices select the permutation."""
        first_round, last_round, sign = (
            (_ROUNDS - 1, 0, -1) if self._inverse else (0, _ROUNDS - 1, 1)
        )

        def apply_all_rounds(radices: Column) -> Column:
            def apply_round(state: Column, round_index: Column) -> Column:
                def apply_digest(digest: Column) -> Column:
                    def shift_symbol(symbol: Column, position: Column) -> Column:
                        offset = sign * pmod(
                            xxhash64(digest, position), radices[position]
                        )
                        shifted = pmod(symbol + offset, radices[position])
                        return when(
                            (position + round_index) % 2 == 0, shifted
                        ).otherwise(symbol)

                    return transform(state, shift_symbol)

                fixed_half = F.filter(
                    state, lambda _, position: (position + round_index) % 2 == 1
                )
                parts = (
                    part.cast("string") for part in (round_index, radices, fixed_half)
                )
                message = concat(lit(self._key + tweak), *parts, lit(self._key))
                return evaluate_once(sha2(message, 256), apply_digest)

            rounds = sequence(lit(first_round), lit(last_round))
            return aggregate(rounds, symbols.cast("array<bigint>"), apply_round)

        return evaluate_once(radices, apply_all_rounds)

    def permute_characters(self, value: Column, tweak: str) -> Column:
        """Map digits to digits and ASCII letters to letters of the same case.

        All other characters are unchanged. Neither they nor letter case affect the permutation.
        """

        def to_symbol(code: Column) -> Column:
            return when(code <= ord("9"), code - ord("0")).otherwise(code % 32 - 1)

        def permute_codes(codes: Column) -> Column:
            radices = transform(
                codes, lambda code: when(code <= ord("9"), 10).otherwise(26)
            )
            symbols = self.permute(transform(codes, to_symbol), radices, tweak)
            return zip_with(
                codes,
                symbols,
                lambda code, symbol: char(code - to_symbol(code) + symbol),
            )

        codes = transform(
            extract_alphanumerics(value), lambda character: F.ascii(character)
        )
        return replace_alphanumerics(value, evaluate_once(codes, permute_codes))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def extract_alphanumerics(value: Column) -> Column:
    """Return the digits and ASCII letters of a string as an array."""
    return regexp_extract_all(value, lit(_ALPHANUMERIC), 0)


def replace_alphanumerics(value: Column, replacements: Column) -> Column:
    """Replace each digit and ASCII letter with the corresponding element of ``replacements``."""
    return interleave(split(value, _ALPHANUMERIC), replacements)


def interleave(segments: Column, values: Column) -> Column:
    """Concatenate ``segments``, inserting the next of ``values`` between each adjacent pair."""
    return array_join(
        zip_with(
            segments, values, lambda segment, value: concat_ws("", segment, value)
        ),
        "",
    )
