"""Tokenize flow log lines and parse their fields. Every parser returns null for invalid input."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_remove,
    coalesce,
    concat_ws,
    expr,
    left,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rpad,
    split,
    substring_index,
    try_add,
    try_multiply,
    when,
)

from flowgauge.functions.numbers import any_of, div

ARROW = "->"

_UNSIGNED_DECIMAL = r"\d+(?:\.\d+)?"

# Further digits cannot change a truncated product with 2**20, 10**9 or any other divisor of 10**20.
_FRACTION_DIGITS = 20


def split_words(line: Column) -> Column:
    """Split a line on spaces and drop standalone ``->`` tokens. Tabs are not delimiters."""
    return array_remove(regexp_extract_all(line, lit("[^ ]++"), 0), ARROW)


def normalize_tokens(words: Column, suffixes: Iterable[str]) -> Column:
    """Drop tokens containing ``->`` and merge standalone unit suffixes into the preceding token.

    Almost all lines have neither and skip the two regex passes, which cost several times as much
    as splitting the line.
    """
    suffix_chars = "".join(suffixes)
    joined = concat_ws(" ", lit(""), words)
    has_standalone_unit = any_of(
        array_contains(words, suffix) for suffix in suffix_chars
    )
    without_arrows = ltrim(regexp_replace(joined, f" [^ ]*{ARROW}[^ ]*", ""))
    normalized = split(
        regexp_replace(without_arrows, f" (?=[{suffix_chars}](?![^ ]))", ""), " "
    )
    return when(has_standalone_unit | joined.contains(ARROW), normalized).otherwise(
        words
    )


def parse_milliseconds(token: Column) -> Column:
    """Parse unsigned decimal seconds into whole milliseconds, rounding half up."""
    seconds = when(
        token.rlike(rf"\A{_UNSIGNED_DECIMAL}\z"), token.try_cast("decimal(15,3)")
    )
    return (seconds * 1000).cast("bigint")


def endpoint_address(token: Column) -> Column:
    """Extract an endpoint's address: the text before the first colon."""
    return substring_index(token, ":", 1)


def endpoint_port(token: Column) -> Column:
    """Extract an endpoint's port: the text between the first and second colons."""
    return when(
        token.contains(":"), substring_index(substring_index(token, ":", 2), ":", -1)
    )


def is_plain_count(token: Column) -> Column:
    """Check whether a count consists only of digits."""
    return token.rlike(r"\A\d+\z")


def parse_count(token: Column, units: Mapping[str, int]) -> Column:
    """Parse an integer, or a decimal with a unit suffix, to a truncated long; null on overflow."""
    suffixes = "".join(units)
    has_unit = token.rlike(rf"\A{_UNSIGNED_DECIMAL}[{suffixes}]\z")
    multiplier = coalesce(
        *(
            when(token.endswith(suffix), lit(units[suffix]).cast("bigint"))
            for suffix in suffixes
        )
    )
    decimal_text = left(token, length(token) - 1)
    integer_part = substring_index(decimal_text, ".", 1).try_cast("bigint")
    fraction_digits = regexp_extract(decimal_text, r"\.(\d+)", 1)
    can_use_fast_path = all(10**_FRACTION_DIGITS % unit == 0 for unit in units.values())
    scale_fraction = (
        _scale_fraction_fast if can_use_fast_path else _scale_fraction_exact
    )
    # Scale the integer and fractional parts separately, as no decimal type holds both exactly.
    scaled = try_add(
        try_multiply(integer_part, multiplier),
        scale_fraction(fraction_digits, multiplier),
    )
    return when(is_plain_count(token), token.try_cast("bigint")).when(has_unit, scaled)


def _scale_fraction_fast(digits: Column, multiplier: Column) -> Column:
    """Compute ``floor(0.<digits> * multiplier)`` for a divisor of 10**20, with codegen support."""
    numerator = rpad(digits, _FRACTION_DIGITS, "0").try_cast(
        f"decimal({_FRACTION_DIGITS},0)"
    )
    return div(numerator * multiplier, expr(f"{10**_FRACTION_DIGITS}BD"))


def _scale_fraction_exact(digits: Column, multiplier: Column) -> Column:
    """Compute ``floor(0.<digits> * multiplier)`` for any multiplier.

    The result is the final carry of a right-to-left long multiplication.
    """
    reversed_digits = reverse(regexp_extract_all(digits, lit(r"\d"), 0)).cast(
        "array<bigint>"
    )
    return aggregate(
        reversed_digits,
        lit(0).cast("bigint"),
        lambda carry, digit: div(digit * multiplier + carry, 10),
    )
