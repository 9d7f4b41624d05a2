"""Text and array column expressions that use only Spark built-in functions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    get,
    lit,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def index_range(stop: Column, step: Column | int = 1) -> Column:
    """Return the array 0, step, 2 * step, ... below `stop`. Empty unless `stop` is positive."""
    return when(stop > 0, sequence(lit(0), stop - 1, lit(step))).otherwise(array())


def tokenize_words(text: Column) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z.

    Null text produces an empty array.
    """
    normalized = translate(
        coalesce(text, lit("")),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def gram_hashes(words: Column, length: int) -> Column:
    """Return a 64-bit hash of each n-gram of `length` words, in text order."""
    return bind(
        words,
        lambda tokens: transform(
            index_range(size(tokens) - length + 1),
            lambda start: xxhash64(
                *(get(tokens, start + offset) for offset in range(length))
            ),
        ),
    )
