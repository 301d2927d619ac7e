"""Bit-word expressions for pixel grids, evaluated by Spark SQL.

A grid row is split into words of ``WORD_BITS`` pixels: pixel ``x`` of row ``y``
is bit ``x % 63`` of word ``y * words_per_row + x div 63``. Using 63 of the 64
bits keeps every word non-negative, so shifts, subtraction and comparisons never
touch the sign bit and ANSI overflow checks never fire.
"""

from __future__ import annotations

WORD_BITS = 63
ALL_BITS = (1 << WORD_BITS) - 1


def words_per_row(width: str = "width") -> str:
    return f"CAST((CAST({width} AS BIGINT) + {WORD_BITS - 1}) DIV {WORD_BITS} AS INT)"


def word_index(x: str = "x", y: str = "y", width: str = "width") -> str:
    """A BIGINT, so that no delivered size or position overflows it."""
    return f"(CAST({y} AS BIGINT) * {words_per_row(width)} + {x} DIV {WORD_BITS})"


def bit_of(x: str = "x") -> str:
    """The word holding only pixel ``x``'s bit."""
    return f"shiftleft(1L, CAST({x} % {WORD_BITS} AS INT))"


def test_bit(words: str, x: str = "x", y: str = "y", width: str = "width") -> str:
    """True when pixel (x, y) is set in the word array ``words``."""
    return (
        f"(shiftright(get({words}, CAST({word_index(x, y, width)} AS INT)), CAST({x} % {WORD_BITS} AS INT)) & 1L) = 1L"
    )
