"""Site-specific configuration."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# An address is monitored if it contains any of these substrings.
DEFAULT_MARKERS = ("202.113.", "59.67.")

# Multipliers for the unit suffixes on large counts. The defaults are about 1000 times smaller
# than the suffixes suggest, but existing feature tables were built with these values.
DEFAULT_UNITS = {"M": 1024, "G": 1048576}
DECIMAL_UNITS = {"M": 1000000, "G": 1000000000}

# Keeps the product of a multiplier and a 20-digit fraction within Spark's 38-digit decimals.
MAX_MULTIPLIER = 10**17


@dataclass(frozen=True)
class Site:
    """A site's monitored networks and the unit suffixes its routers use for counts."""

    markers: tuple[str, ...] = DEFAULT_MARKERS
    units: Mapping[str, int] = field(default_factory=DEFAULT_UNITS.copy)

    def __post_init__(self) -> None:
        if isinstance(self.markers, str) or not self.markers or not all(self.markers):
            raise ValueError(
                "markers must be a sequence of one or more non-empty texts"
            )
        if not self.units:
            raise ValueError("units must name at least one suffix")
        for suffix, multiplier in self.units.items():
            if not (len(suffix) == 1 and suffix.isascii() and suffix.isalpha()):
                raise ValueError(f"a unit suffix must be one letter, not {suffix!r}")
            if not 1 <= multiplier <= MAX_MULTIPLIER:
                raise ValueError(
                    f"the multiplier of {suffix} must be from 1 to {MAX_MULTIPLIER}"
                )


DEFAULT_SITE = Site()
