"""Unsupervised clustering of host behaviour from the traffic features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, lit, sqrt, zip_with

from flowgauge import schemas
from flowgauge.functions.numbers import dot_product
from flowgauge.models.vectors import (
    NUM_FEATURES,
    fit_scaling,
    standardised_features,
    select_training_rows,
)
from flowgauge.storage import write_table


def behaviour_clusters(
    features: DataFrame, clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Return each host-minute's k-means ``cluster`` and its ``distance`` from the centroid."""
    training_df = write_table(select_training_rows(features))
    scaling = fit_scaling(training_df)
    if not scaling.inverse_deviation.any():
        single_cluster_columns = {"cluster": lit(0), "distance": lit(0.0)}
        return training_df.select(*schemas.FEATURE_KEY).withColumns(
            single_cluster_columns
        )
    vectors = training_df.select(
        *schemas.FEATURE_KEY, array(*standardised_features(scaling)).alias("vector")
    )
    examples = vectors.withColumn("features", array_to_vector("vector"))
    model = KMeans(k=clusters, seed=seed, tol=0.01, predictionCol="cluster").fit(
        examples
    )
    assignments = model.transform(examples)

    # Recompute the centroids, since the final assignment moves some rows between clusters.
    # There is only one per cluster, so they are small enough to broadcast.
    elements = (col("vector")[i] for i in range(NUM_FEATURES))
    centroids = assignments.groupBy("cluster").agg(
        array(*map(avg, elements)).alias("mean")
    )
    return (
        assignments.join(broadcast(centroids), "cluster")
        .withColumn(
            "offset", zip_with("vector", "mean", lambda value, mean: value - mean)
        )
        .select(
            *schemas.FEATURE_KEY,
            "cluster",
            sqrt(dot_product("offset", "offset")).alias("distance"),
        )
    )
