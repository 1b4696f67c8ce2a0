"""Output sinks. All writes are idempotent, so retries never duplicate rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame

OnStored = Callable[[Sequence[str]], None]


def ignore(filenames: Sequence[str]) -> None:
    """No-op default for the ``on_stored`` callback."""


class FileSink(Protocol):
    """A table whose rows are overwritten per source log file."""

    def replace(
        self, df: DataFrame, filenames: Sequence[str], on_stored: OnStored = ignore
    ) -> None:
        """Overwrite the rows for ``filenames`` with ``df``, clearing files with no new rows.

        ``on_stored`` is called for each file, individually or in batches, once all of its rows
        are written.
        """

    def filenames(self) -> DataFrame:
        """Return the distinct source filenames in the table."""

    def read(self) -> DataFrame:
        """Read all rows."""
