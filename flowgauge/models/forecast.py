"""Forecasts of each monitored subnet's load, one hour ahead."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from flowgauge.functions import clock
from flowgauge.functions.addresses import is_monitored, subnet
from flowgauge.functions.numbers import div
from flowgauge.settings import DEFAULT_SITE, Site
from flowgauge.storage import checkpoint_with_metrics

HOURS_PER_DAY = 24

# Moving-average weights for smoothing the daily seasonality, keyed by hour offset.
_SEASONAL_SMOOTHING_WEIGHTS = {-2: 1 / 9, -1: 2 / 9, 0: 3 / 9, 1: 2 / 9, 2: 1 / 9}


def subnet_load_forecast(
    records: DataFrame,
    test_day: datetime,
    training_days: int = 2,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Backtest hourly forecasts of each monitored subnet's sent flows over ``test_day``.

    The forecast is the site's daily seasonality times the subnet's level. Seasonality is estimated
    from all subnets over the training days, because a single subnet's hourly counts are too noisy.
    The level is the subnet's cumulative flows divided by the cumulative seasonality, using only
    completed hours. ``baseline_flows``, the subnet's mean over the training hours, is the
    benchmark for the forecast.
    """
    training_hours = training_days * HOURS_PER_DAY
    last_hour = training_hours + HOURS_PER_DAY - 1
    training_start = clock.datetime_to_micros(test_day) - training_hours * clock.HOUR
    hour, flows = col("hour"), col("actual_flows")
    is_training = hour < training_hours

    def sum_training_flows(hour_of_day: int) -> Column:
        return F.sum(when(is_training & (hour % HOURS_PER_DAY == hour_of_day), flows))

    hourly_counts, *site_flows = checkpoint_with_metrics(
        records.filter(is_monitored("src_ip", site))
        .groupBy(
            subnet("src_ip").alias("subnet"),
            div(clock.flow_end_window(clock.HOUR) - training_start, clock.HOUR).alias(
                "hour"
            ),
        )
        .agg(count("*").alias("actual_flows"))
        .filter(hour.between(0, last_hour)),
        *map(sum_training_flows, range(HOURS_PER_DAY)),
    )
    seasonality = get(
        lit(_daily_seasonality(site_flows)), (hour % HOURS_PER_DAY).cast("int")
    )
    history_window = (
        Window.partitionBy("subnet")
        .orderBy(hour)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    level = try_divide(
        F.sum(flows).over(history_window), F.sum(seasonality).over(history_window)
    )
    return (
        hourly_counts.groupBy("subnet")
        .agg(
            map_from_entries(collect_list(struct(hour, flows))).alias("by_hour"),
            (F.sum(when(is_training, flows)) / training_hours).alias("baseline_flows"),
        )
        .filter(isnotnull("baseline_flows"))
        .withColumn("hour", explode(sequence(lit(0).cast("bigint"), lit(last_hour))))
        .withColumn("actual_flows", coalesce(try_element_at("by_hour", hour), lit(0)))
        .withColumn("forecast_flows", seasonality * level)
        .filter(~is_training)
        .select(
            "subnet",
            clock.micros_to_timestamp(training_start + hour * clock.HOUR).alias(
                "hour_start"
            ),
            "actual_flows",
            "baseline_flows",
            "forecast_flows",
        )
    )


def _daily_seasonality(site_flows: list[int | None]) -> list[float]:
    return [
        sum(
            weight * (site_flows[(hour + offset) % HOURS_PER_DAY] or 0)
            for offset, weight in _SEASONAL_SMOOTHING_WEIGHTS.items()
        )
        for hour in range(HOURS_PER_DAY)
    ]
