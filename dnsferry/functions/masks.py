"""Decode the text feed's hex category bitmasks, in which bit n represents category n.

Masks have arbitrary length, so they are never converted to a single integer. Delivery ignores the two most
significant bits of a mask's value, for backward compatibility with the verdicts tenant systems have always received.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IGNORED_LEADING_BITS = 2

_WORD_DIGITS = 15
_WORD_BITS = 4 * _WORD_DIGITS


def is_hex(text: Column) -> Column:
    """Check whether a string is non-empty and contains only ASCII hex digits; never null."""
    return text.isNotNull() & text.rlike(r"\A[0-9A-Fa-f]+\z")


def hex_to_long(digits: Column) -> Column:
    """Convert up to 15 hex digits to a bigint."""
    return F.conv(digits, 16, 10).cast("bigint")


def set_bits(mask: Column) -> Column:
    """Return the positions of all set bits in ascending order; null for an invalid mask."""

    def get_word(index: Column) -> Column:
        return hex_to_long(
            F.substr(mask, -_WORD_DIGITS * (index + 1), F.lit(_WORD_DIGITS))
        )

    def get_bit_positions(word: Column, index: Column) -> Column:
        # The position of the nth lowest set bit is the length of the suffix after the nth '1' from the right.
        def get_position(n: Column) -> Column:
            return _WORD_BITS * index + F.length(
                F.call_function("substring_index", F.bin(word), F.lit("1"), -n)
            )

        return F.when(
            word != 0,
            F.transform(F.sequence(F.lit(1), F.bit_count(word)), get_position),
        ).otherwise(F.array())

    last_word_index = ((F.length(mask) - 1) / _WORD_DIGITS).cast("int")
    words = F.transform(F.sequence(F.lit(0), last_word_index), get_word)
    return F.when(is_hex(mask), F.flatten(F.transform(words, get_bit_positions)))


def highest_decoded_bit(mask: Column) -> Column:
    """Return the highest bit position that is decoded from a valid mask; negative if there is none."""
    digits = F.ltrim(mask, F.lit("0"))
    leading_bits = F.coalesce(
        F.length(F.conv(F.left(digits, F.lit(1)), 16, 2)), F.lit(0)
    )
    return 4 * (F.length(digits) - 1) + leading_bits - (1 + IGNORED_LEADING_BITS)


def mask_categories(mask: Column) -> Column:
    """Decode a mask into the categories used for delivery, in ascending order; null for an invalid mask."""
    return F.filter(set_bits(mask), lambda bit: bit <= highest_decoded_bit(mask))


def mask_has_category(mask: Column, category: int) -> Column:
    """Check whether `mask_categories` of a valid mask contains `category`, without decoding the other bits."""
    digit = hex_to_long(F.substr(mask, F.lit(-1 - category // 4), F.lit(1)))
    return (highest_decoded_bit(mask) >= category) & (
        F.bit_get(digit, F.lit(category % 4)) == 1
    )
