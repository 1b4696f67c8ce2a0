"""Port-independent flow classification, to detect services running on non-standard ports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    log2,
    max_by,
    min_by,
    shiftright,
    struct,
    transform,
    when,
)

from flowgauge.functions import clock
from flowgauge.functions.addresses import SERVICE_PORTS
from flowgauge.functions.rows import record
from flowgauge.operators.skew import salted_join
from flowgauge.storage import checkpoint

# The finest grid has this many cells per doubling of a metric; each coarser grid has half
# as many, down to a single cell.
_CELLS_PER_DOUBLING = 4
_GRID_SHIFTS = (0, 1, 2, 3, 4, 16)


def port_blind_services(
    records: DataFrame,
    train_before: datetime,
    service_ports: Mapping[str, Sequence[str]] = SERVICE_PORTS,
    min_examples: int = 20,
) -> DataFrame:
    """Return the port-based and predicted service of each flow from ``train_before`` onwards.

    Flows are binned into nested grids by protocol, duration, packets and packet length. The
    prediction is the most frequent service in the finest enclosing cell with at least
    ``min_examples`` training flows. Training only computes counts, so it takes one pass and does
    not depend on row order.
    """
    service = coalesce(
        *(
            when(col("dst_port").isin(*ports), name)
            for name, ports in service_ports.items()
        )
    )
    metrics = (col("duration_ms"), col("packets"), col("bytes") / col("packets"))
    bin_indices = (
        floor(log2(1.0 + metric) * _CELLS_PER_DOUBLING) for metric in metrics
    )
    examples = checkpoint(
        records.filter(
            (col("packets") > 0) & (col("bytes") >= 0) & (col("duration_ms") >= 0)
        )
        .select(
            "record_id",
            service.alias("service"),
            (
                clock.timestamp_to_micros("start_ts")
                < clock.datetime_to_micros(train_before)
            ).alias("is_training"),
            record(protocol="protocol", position=array(*bin_indices)).alias("cell"),
        )
        .filter(isnotnull("service"))
        .distinct()
    )
    test_df = examples.filter(~col("is_training"))
    predictions = checkpoint(_predict_by_cell(examples, min_examples))
    return salted_join(
        test_df, predictions, ["cell"], ["record_id"], "flows", how="left"
    ).select("record_id", "service", "predicted_service")


def _predict_by_cell(examples: DataFrame, min_examples: int) -> DataFrame:
    """Return the test flow count and predicted service of each finest-grid cell with test flows."""

    def enclosing_cell(shift: int) -> Column:
        bin_indices = transform("cell.position", lambda index: shiftright(index, shift))
        protocol = when(lit(shift != _GRID_SHIFTS[-1]), col("cell.protocol"))
        return record(shift=shift, protocol=protocol, position=bin_indices)

    enclosing_cells = explode(array(*map(enclosing_cell, _GRID_SHIFTS))).alias("area")
    majority_votes = (
        examples.filter("is_training")
        .groupBy("cell", "service")
        .count()
        .select(enclosing_cells, "service", "count")
        .groupBy("area", "service")
        .agg(F.sum("count").alias("count"))
        .groupBy("area")
        .agg(
            max_by("service", struct("count", "service")).alias("guess"),
            F.sum("count").alias("votes"),
        )
        .filter(
            (col("votes") >= min_examples) | (col("area.shift") == _GRID_SHIFTS[-1])
        )
    )
    return (
        examples.filter(~col("is_training"))
        .groupBy("cell")
        .agg(count("*").alias("flows"))
        .select("cell", "flows", enclosing_cells)
        .join(majority_votes, "area")
        .groupBy("cell", "flows")
        .agg(min_by("guess", "area.shift").alias("predicted_service"))
    )
