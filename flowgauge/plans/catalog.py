"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowgauge.plans import (
    estimates,
    features,
    flows,
    graph,
    learning,
    ledger,
    quality,
    runs,
    security,
    traffic,
)

_MODULES = (
    flows,
    features,
    ledger,
    runs,
    quality,
    traffic,
    security,
    graph,
    estimates,
    learning,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in _MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
