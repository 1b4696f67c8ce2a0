"""Column expressions for IP addresses and ports, which flow tables store as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    left,
    length,
    shiftleft,
    shiftright,
    substring_index,
    when,
)

from flowgauge.functions.numbers import any_of, as_column, sum_of
from flowgauge.settings import Site

IPV4_BITS = 32

LAST_WELL_KNOWN_PORT = 1023

# Standard destination ports for each service.
SERVICE_PORTS = {
    "web": ("80", "443"),
    "dns": ("53",),
    "mail": ("25", "993"),
    "remote": ("22", "3389"),
    "files": ("445",),
    "time": ("123",),
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4 = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
_OCTET_SHIFTS = (24, 16, 8, 0)


def is_monitored(text: Column | str, site: Site) -> Column:
    """Check whether an address or a full log line contains one of the site's markers."""
    text = as_column(text)
    return any_of(text.contains(marker) for marker in site.markers)


def has_monitored_endpoint(site: Site) -> Column:
    """Check whether either endpoint of a flow is monitored."""
    return is_monitored("src_ip", site) | is_monitored("dst_ip", site)


def address_scope(address: Column | str, site: Site) -> Column:
    """Return ``inner`` for a monitored address and ``outer`` otherwise."""
    return when(is_monitored(address, site), "inner").otherwise("outer")


def subnet(address: Column | str) -> Column:
    """Return the part of an address before its last dot."""
    address = as_column(address)
    last_octet = substring_index(address, ".", -1)
    return left(address, length(address) - length(last_octet) - 1)


def ipv4_to_long(address: Column | str) -> Column:
    """Convert a dotted-decimal IPv4 address to a long, or null if it is invalid."""
    address = as_column(address)
    octets = (
        substring_index(substring_index(address, ".", position), ".", -1).cast("bigint")
        for position in range(1, 5)
    )
    return when(address.rlike(_IPV4), sum_of(map(shiftleft, octets, _OCTET_SHIFTS)))


def long_to_ipv4(number: Column) -> Column:
    """Convert a long to a dotted-decimal IPv4 address."""
    return concat_ws(
        ".", *(shiftright(number, bits).bitwiseAND(255) for bits in _OCTET_SHIFTS)
    )


def parse_port(port: Column | str, max_digits: int = 5) -> Column:
    """Parse a port as an integer, or null if it is not plain digits (e.g. ICMP code ``8.0``)."""
    port = as_column(port)
    return when(port.rlike(rf"\A\d{{1,{max_digits}}}\z"), port.try_cast("int"))
