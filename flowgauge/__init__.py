"""Spark jobs that build traffic features, reports and models from router flow logs."""

from flowgauge.operators.features import host_minute_features
from flowgauge.operators.parsing import parse_flows, rejected_lines
from flowgauge.settings import Site
from flowgauge.sinks.split_text import SplitTextFolder
from flowgauge.sources.ledger import Ledger, read_text_ledger
from flowgauge.sources.logs import LogFolder, LogTable

__all__ = [
    "Ledger",
    "LogFolder",
    "LogTable",
    "Site",
    "SplitTextFolder",
    "host_minute_features",
    "parse_flows",
    "read_text_ledger",
    "rejected_lines",
]
