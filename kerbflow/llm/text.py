"""Text and array column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\f\r"

# In Spark's regular expressions, \s matches exactly the characters in WHITESPACE.
_WORD_PATTERN = r"\S+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column, pattern: str = _WORD_PATTERN) -> Column:
    """Split ``text`` into words matching ``pattern``, whitespace-delimited by default."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count(text: Column, pattern: str = _WORD_PATTERN) -> Column:
    """Count the words in ``text``, as tokenized by :func:`split_words`."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def split_lines(text: Column) -> Column:
    """Split ``text`` into lines. An empty string yields one empty line."""
    return F.split(text, "\n")


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Without this, Spark re-evaluates an expression for each array element that references it.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def index_range(stop: Column, step: int = 1) -> Column:
    """Return ``range(0, stop, step)`` as an array column."""
    indices = F.sequence(F.lit(0), stop - 1, F.lit(step))
    return F.when(stop > 0, indices).otherwise(F.array().cast("array<int>"))


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def remove_positions(items: Column, positions: Column) -> Column:
    """Remove the elements at the zero-based ``positions`` from ``items``, in linear time."""
    return bind_once(
        items,
        lambda array: F.transform(
            F.array_except(index_range(F.size(array)), positions), lambda i: array[i]
        ),
    )


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at zero-based ``line_numbers`` from ``text``; a null array is a no-op."""
    remaining = F.array_join(remove_positions(split_lines(text), line_numbers), "\n")
    return F.when(line_numbers.isNull(), text).otherwise(remaining)


def hash128(value: Column) -> tuple[Column, Column]:
    """Return a 128-bit hash as two halves. A 64-bit hash would collide on billions of values."""
    return F.xxhash64(value), F.xxhash64(F.lit(1), value)
