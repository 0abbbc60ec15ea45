"""Words, characters and lines of texts as Spark column expressions.

A word is a run of characters other than the ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return). Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words, as a bigint."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("bigint")


def words(text: Column) -> Column:
    """All words in order (an empty array for a text without words)."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_PATTERN))


def without(text: Column, chars: str) -> Column:
    """``text`` without any of the characters ``chars``."""
    for char in chars:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def symbol_count(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are one of the ASCII characters ``chars``."""
    text = F.coalesce(text, F.lit(""))
    return (F.octet_length(text) - F.octet_length(without(text, chars))).cast("bigint")


def held(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once.

    An array that is used inside a lambda function is otherwise computed again
    for each element that the lambda is called for.
    """
    return F.transform(F.array(value), use)[0]
