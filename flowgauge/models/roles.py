"""Role classification for monitored hosts, trained on their traffic and a partial inventory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    sqrt,
    when,
)

from flowgauge.functions.addresses import (
    LAST_WELL_KNOWN_PORT,
    SERVICE_PORTS,
    is_monitored,
    parse_port,
)
from flowgauge.functions.numbers import any_of, dot_product
from flowgauge.functions.rows import explode_records, record
from flowgauge.settings import DEFAULT_SITE, Site
from flowgauge.storage import checkpoint_with_metrics

# Hosts whose address ends in one of these suffixes are held out of training to measure accuracy.
HOLDOUT_SUFFIXES = ("0", "3", "7")


def host_roles(
    records: DataFrame,
    inventory: DataFrame,
    site: Site = DEFAULT_SITE,
    holdout_suffixes: Sequence[str] = HOLDOUT_SUFFIXES,
) -> DataFrame:
    """Predict the role of each monitored sender that is unlabelled or in the holdout set.

    A multinomial logistic regression is trained on the services that labelled hosts provide and
    use. Addresses are not used as features. With no labelled hosts, the prediction is null.
    """
    is_holdout = any_of(col("host_ip").endswith(suffix) for suffix in holdout_suffixes)
    is_training = isnotnull("known_role") & ~is_holdout
    known_roles = inventory.select("host_ip", col("host_role").alias("known_role"))
    hosts, min_role, max_role = checkpoint_with_metrics(
        _build_host_features(records, site).join(known_roles, "host_ip", "left"),
        F.min(when(is_training, col("known_role"))),
        F.max(when(is_training, col("known_role"))),
    )
    prediction = lit(min_role).cast("string")
    if min_role != max_role:
        training_df = hosts.filter(is_training).withColumn(
            "features", array_to_vector("features")
        )
        indexer = StringIndexer(inputCol="known_role", outputCol="label").fit(
            training_df
        )
        classifier = LogisticRegression(family="multinomial", regParam=0.01, maxIter=30)
        margins = zip(
            _class_margins(classifier.fit(indexer.transform(training_df))),
            indexer.labels,
            strict=True,
        )
        prediction = greatest(
            *(record(margin=m, role=lit(role)) for m, role in margins)
        )["role"]
    scoring_df = hosts.filter(~is_training)
    return scoring_df.select(
        "host_ip", "known_role", prediction.alias("predicted_role")
    )


def _class_margins(model: LogisticRegressionModel) -> list[Column]:
    """Return each class's linear score for the ``features`` array as a standalone expression."""
    weights = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    return [
        dot_product("features", lit(row)) + bias
        for row, bias in zip(weights.tolist(), intercepts.tolist(), strict=True)
    ]


def _build_host_features(records: DataFrame, site: Site) -> DataFrame:
    """Build features per monitored sender: flow count, share by category and typical flow size."""
    own_port = col("own_port")
    other_port = col("other_port")
    flow_conditions = [
        col("sent"),
        col("protocol") == "TCP",
        col("protocol") == "UDP",
        col("own_number") < col("other_number"),
        col("own_number") <= LAST_WELL_KNOWN_PORT,
        least("own_number", "other_number") > LAST_WELL_KNOWN_PORT,
        *(own_port.isin(*ports) for ports in SERVICE_PORTS.values()),
        *(other_port.isin(*ports) for ports in SERVICE_PORTS.values()),
    ]
    metrics = ("bytes", "packets", "duration_ms")
    feature_cols = [
        log(count("*")),
        *(sqrt(count_if(condition) / count("*")) for condition in flow_conditions),
        *(avg(log1p(greatest(metric, lit(0)))) for metric in metrics),
    ]
    endpoints = explode_records(
        record(host_ip="src_ip", own_port="src_port", other_port="dst_port", sent=True),
        record(
            host_ip="dst_ip", own_port="dst_port", other_port="src_port", sent=False
        ),
    )
    return (
        records.select("*", endpoints)
        .filter(is_monitored("host_ip", site))
        .withColumns(
            {"own_number": parse_port(own_port), "other_number": parse_port(other_port)}
        )
        .groupBy("host_ip")
        .agg(array(*feature_cols).alias("features"), bool_or("sent").alias("sends"))
        .filter("sends")
        .drop("sends")
    )
