"""Text and array column expressions that run in near-linear time in the document length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    call_function,
    ceil,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    split,
    transform,
    when,
)

from flowgauge.functions.numbers import as_column
from flowgauge.functions.rows import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = " \t\n\v\f\r"


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 up to but excluding ``count``."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(empty_array("int"))


def empty_array(element_type: str) -> Column:
    """Return an empty array with the given element type."""
    return F.array().cast(f"array<{element_type}>")


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with ``combine``, in O(log n) doubling steps."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(get(acc, i - stride), value)
            ),
        )

    def scan(array: Column) -> Column:
        n_steps = ceil(log2(size(array) + 1)).cast("int")
        return aggregate(index_range(n_steps), array, scan_step)

    return let(values, scan)


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return coalesce(as_column(text), lit(""))


def split_lines(text: Column | str) -> Column:
    """Split the text on line feeds. Null gives a single empty line."""
    return split(null_to_empty(text), "\n")


def has_word(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(WORD_PATTERN)


def remove_lines(text: Column | str, line_numbers: Column) -> Column:
    """Remove the given zero-based lines. The text is unchanged if ``line_numbers`` is null."""

    def join_remaining(lines: Column) -> Column:
        keep_indices = array_except(index_range(size(lines)), line_numbers)
        return array_join(transform(keep_indices, lambda i: lines[i]), "\n")

    return when(line_numbers.isNull(), as_column(text)).otherwise(
        let(split_lines(text), join_remaining)
    )
