"""Helpers for reshaping rows, mainly exploding one row into several in a single scan."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, inline, struct, transform, when

from flowgauge.functions.numbers import as_column


def record(**fields: Column | str | int | float) -> Column:
    """Build a struct with the given field names. String values are treated as column names."""
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def explode_records(*records: Column) -> Column:
    """Emit one row per struct. Unlike a union, this scans the input only once."""
    return inline(array(*records))


def explode_endpoints() -> Column:
    """Explode a flow into sender and receiver rows with ``host_ip``, ``peer_ip`` and ``sent``."""
    return explode_records(
        record(host_ip="src_ip", peer_ip="dst_ip", sent=True),
        record(host_ip="dst_ip", peer_ip="src_ip", sent=False),
    )


def if_else(condition: Column | str, if_true: str, if_false: str) -> Column:
    """Select column ``if_true`` where ``condition`` is true and ``if_false`` otherwise."""
    return when(as_column(condition), col(if_true)).otherwise(col(if_false))


def direction_name() -> Column:
    """Return ``sent`` or ``received`` for a row produced by :func:`explode_endpoints`."""
    return when(col("sent"), "sent").otherwise("received")


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown through it.

    Catalyst pushes a filter below a projection by inlining the projected expressions into it,
    which re-evaluates an expensive expression at every reference.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Otherwise Catalyst may inline a column into a lambda that uses it and recompute it per element.
    """
    return transform(array(value), lambda x: body(x))[0]
