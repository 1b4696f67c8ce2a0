"""Compute the 32 traffic features per host and minute."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    shiftright,
    sqrt,
    transform,
    try_add,
    try_divide,
    try_multiply,
    try_sum,
    when,
    zeroifnull,
)

from flowgauge import schemas
from flowgauge.functions import clock
from flowgauge.functions.addresses import address_scope, has_monitored_endpoint
from flowgauge.functions.numbers import MAX_BIGINT, div, adjacent_differences, wide
from flowgauge.functions.rows import if_else, record
from flowgauge.schemas import DIRECTIONS, RECEIVED, SENT, DirectionColumns
from flowgauge.settings import DEFAULT_SITE, Site

# Flow columns required to compute the features.
FEATURE_INPUTS = ("start_ts", "duration_ms", "src_ip", "dst_ip", "packets", "bytes")

# Boundaries, in bytes, of the four disjoint flow size buckets.
SIZE_LIMITS = (100, 500, 1000)

# A flow is long if it lasts more than this; exactly one second is still short.
SHORT_FLOW_MS = 1000

# Sizes are summed in three limbs of this many bits, which is exact for a trillion flows per group.
_LIMB_BITS = 21
_HIGH_PART_MULTIPLIER = 2 ** (2 * _LIMB_BITS)


def explode_flows_by_host(flows: DataFrame) -> DataFrame:
    """Explode each flow into one row per endpoint (``keyIp``) and add its end ``minute``.

    ``is_forward`` is true for the source host, so both rows of a self-flow are forward.
    """
    return (
        flows.withColumn("minute", clock.flow_end_window(clock.MINUTE))
        .withColumn("keyIp", explode(array("src_ip", "dst_ip")))
        .withColumn("is_forward", col("keyIp") == col("src_ip"))
    )


def get_host_flow_details(flows: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the flows that contribute to each feature row, labelled with that row's key."""
    return explode_flows_by_host(
        flows.withColumn("tstamp", clock.minute_label(clock.flow_end()))
    ).select(
        "filename",
        "keyIp",
        "tstamp",
        address_scope("keyIp", site).alias("scope"),
        "is_forward",
        if_else("is_forward", "dst_ip", "src_ip").alias("peer_ip"),
        "duration_ms",
        "packets",
        "bytes",
    )


def host_minute_features(
    flows: DataFrame, by: Sequence[str] = ("filename",)
) -> DataFrame:
    """Compute the 32 features, grouped by host, minute and the ``by`` columns.

    Features are zero for a direction with no flows. Intermediate results never overflow: a
    feature is null only if it is an integer whose final value exceeds 64 bits.

    All features derive from sums, counts, minima and maxima, so the job needs one shuffle of
    fixed-size partial aggregates. Even a heavily skewed host shuffles one row per task and minute.
    """
    aggregates, intermediates, features = _build_feature_stages()
    return (
        explode_flows_by_host(flows)
        .groupBy(*by, "keyIp", "minute")
        .agg(*aggregates)
        .select("*", *intermediates)
        .select(*by, "keyIp", *features)
    )


@cache
def _build_feature_stages() -> tuple[list[Column], ...]:
    """Build the expressions for each stage, cached for reuse across file groups and batches."""
    passthrough = {name: col(name) for name in schemas.FEATURES}
    derived = _derived_features(SENT) | _derived_features(RECEIVED)
    squared_deviations = {
        f"{cols.bytes}_spread": _sum_squared_deviations(cols) for cols in DIRECTIONS
    }
    stages = (
        feature_aggregates(),
        {"huge": _oversized_byte_features()} | squared_deviations,
        {"tstamp": clock.minute_label("minute")} | passthrough | derived,
    )
    return tuple([expr.alias(name) for name, expr in stage.items()] for stage in stages)


def filter_measurable_flows(records: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Keep records with a monitored endpoint and non-null, non-negative duration and counters."""
    return records.filter(
        has_monitored_endpoint(site)
        & (col("duration_ms") >= 0)
        & (col("packets") >= 0)
        & (col("bytes") >= 0)
    )


def compute_merged_host_minute_features(
    records: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute features across files, so late-arriving flows count in their event-time minute."""
    return host_minute_features(filter_measurable_flows(records, site), by=())


def feature_aggregates() -> dict[str, Column]:
    """Return the base aggregates over :func:`explode_flows_by_host` rows.

    The remaining features are derived from these.
    """
    is_forward = col("is_forward")
    return _direction_aggregates(SENT, is_forward) | _direction_aggregates(
        RECEIVED, ~is_forward
    )


def _direction_aggregates(
    cols: DirectionColumns, condition: Column
) -> dict[str, Column]:
    """Build one direction's aggregates over the rows that match ``condition``.

    Bytes are split as ``high * 2**42 + low`` and summed in limbs to avoid overflow. Only corrupt
    counters have a nonzero high part, so normal flows update just one decimal sum.
    """

    def zero_if_excluded(value: Column) -> Column:
        return when(condition, value).otherwise(0)

    size = when(condition, col("bytes"))
    high, low = _split_high_low(size)
    bucket_counts = adjacent_differences(
        [*(count_if(size < limit) for limit in SIZE_LIMITS), count(size)]
    )
    return {
        cols.flows: count(size),
        cols.packets: try_sum(zero_if_excluded(col("packets"))),
        cols.bytes: try_sum(zero_if_excluded(col("bytes"))),
        cols.min_size: coalesce(F.min(size), lit(0)),
        cols.max_size: coalesce(F.max(size), lit(0)),
        **dict(zip(cols.size_buckets, bucket_counts, strict=True)),
        cols.total_seconds: F.sum(zero_if_excluded(col("duration_ms").cast("double")))
        / 1000,
        cols.long_flows: count_if(condition & (col("duration_ms") > SHORT_FLOW_MS)),
        f"{cols.bytes}_high": F.sum(high),
        f"{cols.bytes}_middle": F.sum(shiftright(low, _LIMB_BITS)),
        f"{cols.bytes}_bottom": F.sum(low.bitwiseAND(2**_LIMB_BITS - 1)),
        f"{cols.bytes}_low_squares": F.sum(wide(low) * wide(low)),
        f"{cols.bytes}_high_squares": F.sum(when(high != 0, high * (wide(size) + low))),
    }


def _split_high_low(size: Column) -> tuple[Column, Column]:
    return shiftright(size, 2 * _LIMB_BITS), size.bitwiseAND(_HIGH_PART_MULTIPLIER - 1)


def _has_oversized_bytes(cols: DirectionColumns) -> Column:
    return (col(f"{cols.bytes}_high") != 0) | isnull(cols.bytes)


def _sum_squared_deviations(cols: DirectionColumns) -> Column:
    """Compute the exact sum((x - m)^2) about the truncated mean m in a single pass.

    With sum(x) = n * m + r, this equals sum(x^2) - m * (sum(x) + r). The result is null if there
    are fewer than two flows or the sums are too large for this formula.
    """
    flow_count = col(cols.flows)
    total_bytes = col(cols.bytes)
    mean = wide(div(total_bytes, flow_count))
    remainder = wide(total_bytes % flow_count)
    sum_squares = col(f"{cols.bytes}_low_squares")
    return when(
        (flow_count > 1) & ~_has_oversized_bytes(cols),
        sum_squares - mean * (wide(total_bytes) + remainder),
    )


def _oversized_byte_features() -> Column:
    """Compute ``rate``, ``mean`` and ``variance`` per direction for groups with a corrupt counter.

    Applying the standard formulas to high and low parts keeps every product within the 38-digit
    decimal precision limit.
    """

    def build_sums_struct(cols: DirectionColumns) -> Column:
        return record(
            flows=cols.flows,
            high=wide(f"{cols.bytes}_high"),
            low=wide(f"{cols.bytes}_middle") * 2**_LIMB_BITS
            + col(f"{cols.bytes}_bottom"),
            high_squares=zeroifnull(f"{cols.bytes}_high_squares"),
            low_squares=f"{cols.bytes}_low_squares",
        )

    def with_mean(sums: Column) -> Column:
        total = sums.high * _HIGH_PART_MULTIPLIER + sums.low
        return record(sums=sums, total=total, mean=div(total, sums.flows))

    def with_squared_deviations(stats: Column) -> Column:
        sums, (mean_high, mean_low) = stats.sums, map(wide, _split_high_low(stats.mean))
        high = 2 * sums.high - sums.flows * mean_high
        low = 2 * sums.low - sums.flows * mean_low
        upper = sums.high_squares - stats.mean * high - mean_high * low
        return record(known=stats, upper=upper, lower=sums.low_squares - mean_low * low)

    def compute_features(deviations: Column) -> Column:
        total = deviations.known.total
        flow_count = deviations.known.sums.flows
        exact_sum = try_add(
            try_multiply(deviations.upper, lit(_HIGH_PART_MULTIPLIER)), deviations.lower
        )
        # Beyond 38 digits the two parts cannot cancel, so falling back to doubles is safe.
        approx_variance = (
            deviations.upper.cast("double") * _HIGH_PART_MULTIPLIER + deviations.lower
        ) / flow_count
        return record(
            rate=when(total < lit(Decimal(60 * (MAX_BIGINT + 1))), div(total, 60)),
            mean=deviations.known.mean,
            variance=coalesce(
                (exact_sum - exact_sum % flow_count).cast("double") / flow_count,
                approx_variance,
            ),
        )

    direction_sums = array(build_sums_struct(SENT), build_sums_struct(RECEIVED))
    features = reduce(
        transform,
        (with_mean, with_squared_deviations, compute_features),
        direction_sums,
    )
    return when(_has_oversized_bytes(SENT) | _has_oversized_bytes(RECEIVED), features)


def _derived_features(cols: DirectionColumns) -> dict[str, Column]:
    """Derive one direction's remaining features from its aggregates."""
    flow_count = col(cols.flows)
    oversized = col("huge")[DIRECTIONS.index(cols)]
    divisor = greatest(flow_count, lit(1))
    variance = coalesce(
        _floor_divide(col(f"{cols.bytes}_spread"), flow_count), oversized.variance
    )
    return {
        cols.byte_rate: coalesce(div(cols.bytes, 60), oversized.rate),
        cols.mean_size: coalesce(div(cols.bytes, divisor), oversized.mean),
        cols.size_deviation: when(flow_count > 1, sqrt(variance)).otherwise(0.0),
        cols.mean_seconds: col(cols.total_seconds) / divisor,
        cols.short_flows: flow_count - col(cols.long_flows),
    }


def _floor_divide(dividend: Column, divisor: Column) -> Column:
    """Return floor(dividend / divisor) as a double, for a decimal ``dividend``.

    Decimal division is slow, so integer division is used where possible. A decimal quotient holds
    32 digits; beyond that, double division is as precise as the result type allows.
    """
    divisible = dividend - dividend % divisor
    return coalesce(
        when(
            dividend <= MAX_BIGINT, div(dividend.cast("bigint"), divisor).cast("double")
        ),
        try_divide(divisible, divisor).cast("double"),
        divisible.cast("double") / divisor,
    )


def format_feature_lines(features: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Format each feature row's 34 fields as a comma-separated ``line``, with its key and scope."""
    fields = (col(name).cast("string") for name in schemas.FEATURE_LINE)
    return features.select(
        *schemas.FEATURE_KEY,
        address_scope("keyIp", site).alias("scope"),
        array_join(array(*fields), ",", null_replacement="").alias("line"),
    )
