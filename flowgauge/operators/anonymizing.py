"""Keyed, prefix-preserving pseudonymization of IP addresses."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    concat_ws,
    conv,
    lit,
    sha2,
    shiftleft,
    shiftright,
    substring,
    when,
)

from flowgauge.functions.addresses import ipv4_to_long, is_monitored
from flowgauge.functions.numbers import as_column, sum_of
from flowgauge.functions.rows import let
from flowgauge.settings import DEFAULT_SITE, Site

_OCTET_BITS = 8
_OTHER_ALIAS_DIGITS = 32


def anonymize_records(
    records: DataFrame, key: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Drop the filename, deduplicate, and replace addresses using :func:`pseudonymize_address`."""
    output_cols = [
        "record_id",
        "start_ts",
        "duration_ms",
        "protocol",
        pseudonymize_address("src_ip", key).alias("src_alias"),
        "src_port",
        pseudonymize_address("dst_ip", key).alias("dst_alias"),
        "dst_port",
        "packets",
        "bytes",
        is_monitored("src_ip", site).alias("src_monitored"),
        is_monitored("dst_ip", site).alias("dst_monitored"),
    ]
    return records.drop("filename", "flows").distinct().select(output_cols)


def pseudonymize_address(address: Column | str, key: str) -> Column:
    """Return a pseudonym that depends only on the address and the key.

    Two IPv4 pseudonyms share exactly as many leading bits as their addresses, because a keyed hash
    of the preceding bits decides whether each bit is flipped (Xu et al., 2002). Any other address
    becomes 32 hex digits. A digest of the key appears in the query plan, so Spark's logs are as
    sensitive as the key itself.
    """
    if not key:
        raise ValueError("the key must not be empty")
    key_digest = lit(hashlib.sha256(key.encode()).hexdigest())

    def keyed_hash(*parts: Column) -> Column:
        return sha2(concat_ws(":", key_digest, *parts, key_digest), 256)

    def pseudonymize_octet(ip_long: Column, shift: int) -> Column:
        octet = shiftright(ip_long, shift).bitwiseAND(255).cast("int")
        prefix_hash = keyed_hash(lit(shift), shiftright(ip_long, shift + _OCTET_BITS))
        return let(
            prefix_hash,
            lambda digest: octet.bitwiseXOR(_octet_flip_mask(digest, octet)),
        )

    def build_pseudonym(ip_long: Column) -> Column:
        dotted_quad = concat_ws(
            ".", *(pseudonymize_octet(ip_long, shift) for shift in (24, 16, 8, 0))
        )
        fallback_hash = substring(
            keyed_hash(lit("text"), as_column(address)), 1, _OTHER_ALIAS_DIGITS
        )
        return when(ip_long.isNull(), fallback_hash).otherwise(dotted_quad)

    return let(ipv4_to_long(address), build_pseudonym)


def _octet_flip_mask(digest: Column, octet: Column) -> Column:
    """Build an octet's XOR mask. One digest supplies a bit for each of the 255 proper prefixes."""

    def mask_bit(prefix_length: int) -> Column:
        prefix = shiftright(octet + 256, _OCTET_BITS - prefix_length)
        digit = conv(substring(digest, shiftright(prefix, 2) + 1, 1), 16, 10).cast(
            "int"
        )
        return shiftleft(bit_get(digit, prefix % 4), _OCTET_BITS - 1 - prefix_length)

    return sum_of(map(mask_bit, range(_OCTET_BITS)))
