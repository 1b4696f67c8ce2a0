"""Attack classification for host-minutes, trained on labels from incident tickets."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from flowgauge import schemas
from flowgauge.functions import clock
from flowgauge.operators.connections import assign_run_ids
from flowgauge.operators.features import compute_merged_host_minute_features
from flowgauge.settings import DEFAULT_SITE, Site
from flowgauge.storage import cached, write_table_with_metrics

_EXAMPLES_PER_TASK = 250_000
_MIN_TASKS = 8


def attack_minute_scores(
    records: DataFrame,
    incidents: DataFrame,
    train_before: datetime,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Predict the attack probability of each host-minute at or after ``train_before``.

    A random forest is trained on the 32 features of the earlier minutes. A minute is labelled as
    an attack if a ticket for the host covers it; an open ticket covers only its first minute.
    ``label`` holds this ground truth, for evaluating the scores.
    """
    is_training = col("tstamp") < clock.minute_label(
        lit(clock.datetime_to_micros(train_before))
    )
    examples, num_positive, num_negative = write_table_with_metrics(
        _label_minutes(compute_merged_host_minute_features(records, site), incidents),
        count_if(is_training & col("label")),
        count_if(is_training & ~col("label")),
    )
    scoring_df = examples.filter(~is_training)
    score = lit(1.0 if num_positive else 0.0)
    if num_positive and num_negative:
        model = _fit_forest(examples.filter(is_training), num_positive, num_negative)
        scoring_df = model.transform(
            scoring_df.withColumn("features", _feature_vector())
        )
        score = vector_to_array("probability")[1]
    return scoring_df.select("keyIp", "tstamp", "label", score.alias("score"))


def _fit_forest(
    training_df: DataFrame, num_positive: int, num_negative: int
) -> RandomForestClassificationModel:
    """Fit a random forest with balanced class weights, since attacks are rare.

    Bootstrap sampling depends on row order. Identical examples are aggregated, then partitioned
    and sorted by value, so that the same examples always give the same model.
    """
    key_columns = [*schemas.FEATURES, "label"]
    weight = col("count") * when(col("label"), num_negative / num_positive).otherwise(
        1.0
    )
    weighted_df = (
        training_df.groupBy(*key_columns)
        .count()
        .repartition(
            max((num_positive + num_negative) // _EXAMPLES_PER_TASK, _MIN_TASKS),
            *key_columns,
        )
        .sortWithinPartitions(xxhash64(*key_columns))
        .select(
            _feature_vector().alias("features"),
            col("label").cast("double").alias("label"),
            weight.alias("weight"),
        )
    )
    with cached(weighted_df):
        classifier = RandomForestClassifier(
            weightCol="weight", numTrees=30, maxDepth=6, seed=0
        )
        # Copy the model to drop its training summary, which cannot be serialised to the executors.
        return classifier.fit(weighted_df).copy()


def _feature_vector() -> Column:
    return array_to_vector(array(*schemas.FEATURES))


def _label_minutes(features: DataFrame, incidents: DataFrame) -> DataFrame:
    """Label each host-minute by whether an incident ticket covers it.

    A host's overlapping tickets are merged first, so that the join does not duplicate rows.
    """
    tickets = incidents.groupBy(
        "host_ip",
        clock.floor_to_window(
            clock.timestamp_to_micros("begin_ts"), clock.MINUTE
        ).alias("start"),
    ).agg(F.max(clock.timestamp_to_micros(coalesce("end_ts", "begin_ts"))).alias("end"))
    attack_intervals = (
        assign_run_ids(tickets, ["host_ip"], max_gap=0)
        .groupBy("host_ip", "run")
        .agg(
            clock.minute_label(F.min("start")).alias("first_minute"),
            clock.minute_label(F.max("end")).alias("last_minute"),
        )
    )
    in_interval = col("tstamp").between(col("first_minute"), col("last_minute"))
    return features.join(
        attack_intervals, (col("keyIp") == col("host_ip")) & in_interval, "left"
    ).select(*features.columns, isnotnull("host_ip").alias("label"))
