"""Integer arithmetic and aggregates with defined results for nulls and empty groups."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    when,
    zip_with,
)

MAX_BIGINT = 2**63 - 1

# Wide enough to sum any realistic number of 64-bit counts without overflow.
WIDE_DECIMAL_TYPE = "decimal(38,0)"


def as_column(value: Column | str | int | float) -> Column:
    """Coerce a column, column name or numeric literal to a ``Column``."""
    return col(value) if isinstance(value, str) else lit(value)


def div(dividend: Column | str, divisor: Column | str | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", as_column(dividend), as_column(divisor))


def wide(value: Column | str) -> Column:
    """Cast a 64-bit integer to decimal so that adding or multiplying two cannot overflow."""
    return as_column(value).cast("decimal(19,0)")


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 for all-null or empty groups."""
    filtered = as_column(value) if where is None else when(where, as_column(value))
    return coalesce(F.sum(filtered), lit(0))


def wide_total(value: Column | str, where: Column | None = None) -> Column:
    """Compute :func:`total` as a decimal so that even corrupt router counters cannot overflow."""
    return total(as_column(value).cast(WIDE_DECIMAL_TYPE), where)


def narrow(value: Column | str) -> Column:
    """Cast a wide decimal to ``bigint``, or null on overflow."""
    return as_column(value).try_cast("bigint")


def weighted_covariance(x: Column, y: Column, weight: Column) -> Column:
    """Compute the population covariance of ``x`` and ``y`` with ``weight`` as frequency weights.

    Over n rows the weighted products sum to n * (cov(w * x, y) - mean(x) * cov(w, y)). Spark
    accumulates covariances around running means, so unlike subtracting two large sums, this is
    numerically stable for large values that are close together, and exactly 0 for a constant ``y``.
    """
    weighted_x = x * weight
    mean_x = F.sum(weighted_x) / F.sum(weight)
    return (
        count(x)
        * (covar_pop(weighted_x, y) - mean_x * covar_pop(weight, y))
        / F.sum(weight)
    )


def weighted_stddev(value: Column, weight: Column) -> Column:
    """Compute the population standard deviation with ``weight`` as frequency weights."""
    return sqrt(greatest(weighted_covariance(value, value, weight), lit(0.0)))


def adjacent_differences(running_totals: Iterable[Column]) -> list[Column]:
    """Return the difference between each running total and the previous one, starting from 0."""
    return [
        current - previous for previous, current in pairwise([lit(0), *running_totals])
    ]


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two arrays of doubles."""
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def zero_below(value: Column, threshold: float) -> Column:
    """Replace values below ``threshold`` with exactly 0 to suppress floating-point noise."""
    return when(value < threshold, 0.0).otherwise(value)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of several columns."""
    return reduce(operator.add, terms)
