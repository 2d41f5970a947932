"""Keyed permutations of integers and strings, as column expressions.

A Feistel round updates one half of a value using a keyed function of the other half. Rounds are
invertible for any round function, so every mapping here is a permutation.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.llm.frames import div, evaluate_once

ROUNDS = 10

# Maps the round index and the unchanged half to a pseudo-random long.
RoundFunction = Callable[[Column, Column], Column]

# Inclusive character ranges, given as first and last character. Characters stay in their range.
ALPHANUMERIC = ("09", "AZ", "az")
HEX_PRESERVING_CLASSES = ("09", "AF", "GZ", "af", "gz")


def permute_grid(
    value: Column,
    height: Column,
    width: Column,
    round_fn: RoundFunction,
    inverse: bool = False,
) -> Column:
    """Permute the integers in ``[0, height * width)``; each factor is the domain size of one half."""

    def forward_round(state: Column, round_index: Column) -> Column:
        fixed_half = state % width
        shift = F.pmod(round_fn(round_index, fixed_half), height)
        return fixed_half * height + (div(state, width) + shift) % height

    def inverse_round(state: Column, round_index: Column) -> Column:
        fixed_half = div(state, height)
        shift = F.pmod(round_fn(round_index, fixed_half), height)
        return F.pmod(state - shift, height) * width + fixed_half

    return F.aggregate(
        _round_indices(inverse),
        value.cast("long"),
        inverse_round if inverse else forward_round,
    )


def permute_range(
    value: Column, size: int, round_fn: RoundFunction, inverse: bool = False
) -> Column:
    """Permute the integers in ``[0, size)`` by cycle walking on a slightly larger grid.

    An out-of-range result is permuted again until it is in range. The grid has fewer than
    ``sqrt(size)`` extra cells and a walk never revisits one, so that many steps always suffice.
    """
    height = math.isqrt(max(size - 1, 0)) + 1
    width = max(1, -(-size // height))
    extra_cells = height * width - size

    def permute_once(state: Column) -> Column:
        return permute_grid(state, F.lit(height), F.lit(width), round_fn, inverse)

    def cycle_walk(start: Column) -> Column:
        result = F.aggregate(
            F.array_repeat(start, extra_cells),
            start,
            lambda state, _: F.when(state < size, state).otherwise(permute_once(state)),
        )
        return F.when(start < size, start).otherwise(result)

    return evaluate_once(permute_once(value), cycle_walk)


def permute_characters(
    text: Column,
    round_fn: RoundFunction,
    inverse: bool = False,
    char_classes: tuple = ALPHANUMERIC,
) -> Column:
    """Apply a format-preserving permutation: ASCII digits and letters stay within their class.

    The Feistel halves are the even and odd positions. Other characters are unchanged, and inputs
    that differ only in case produce outputs that differ only in case.
    """

    def apply_round(chars: Column, round_index: Column) -> Column:
        def is_active(position: Column) -> Column:
            return (position + round_index) % 2 == 0

        def rotate_active_half(round_hash: Column) -> Column:
            def rotate_if_active(char: Column, position: Column) -> Column:
                rotated = _rotate_character(
                    char, F.xxhash64(round_hash, position), inverse, char_classes
                )
                return F.when(is_active(position), rotated).otherwise(char)

            return F.transform(chars, rotate_if_active)

        fixed_half = F.filter(chars, lambda _, position: ~is_active(position))
        return evaluate_once(
            round_fn(round_index, F.lower(F.array_join(fixed_half, ""))),
            rotate_active_half,
        )

    chars = F.split(text, "").cast("array<string>")
    return F.array_join(F.aggregate(_round_indices(inverse), chars, apply_round), "")


def _rotate_character(
    char: Column, hash_value: Column, inverse: bool, char_classes: tuple
) -> Column:
    branches = []
    for first, last in char_classes:
        radix = ord(last) - ord(first) + 1
        shift = F.pmod(hash_value, radix) * (-1 if inverse else 1)
        code_point = ord(first) + F.pmod(F.ascii(char) - ord(first) + shift, radix)
        branches.append(F.when(char.between(first, last), F.char(code_point)))
    return F.coalesce(*branches, char)


def _round_indices(inverse: bool) -> Column:
    first, last = (ROUNDS, 1) if inverse else (1, ROUNDS)
    return F.sequence(F.lit(first), F.lit(last))
