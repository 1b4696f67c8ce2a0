"""Anomaly detection for host-minutes, using PCA and Mahalanobis distance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    lit,
    nanvl,
    stddev_pop,
    when,
)

from flowgauge import schemas
from flowgauge.functions.numbers import zero_below
from flowgauge.models.vectors import (
    NUM_FEATURES,
    FEATURE_NAMES,
    Moments,
    fit_scaling,
    projected_squared_norm,
    standardised_features,
    select_training_rows,
)
from flowgauge.storage import checkpoint_with_metrics, write_table

# Loadings and scores below this magnitude are treated as floating-point noise.
EPSILON = 1e-9

_LOADINGS_SCHEMA = pa.schema(
    {
        "component": pa.int32(),
        "feature": pa.string(),
        "loading": pa.float64(),
        "explained_share": pa.float64(),
    }
)


def principal_axes(scaling: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return the correlation matrix's eigenvalues, descending, and its eigenvectors as columns.

    Each eigenvector is signed so that its largest-magnitude entry is positive. Ties go to the
    first entry.
    """
    variances, axes = np.linalg.eigh(scaling.correlation)
    variances = np.maximum(variances[::-1], 0)
    axes = axes[:, ::-1]
    magnitudes = np.abs(axes)
    max_indices = np.argmax(magnitudes >= magnitudes.max(axis=0) * (1 - 1e-12), axis=0)
    axes = axes * np.sign(axes[max_indices, np.arange(NUM_FEATURES)])
    return variances, np.where(magnitudes < EPSILON, 0.0, axes)


def principal_components(features: DataFrame, components: int = 5) -> DataFrame:
    """Return the loadings and explained variance ratio of the top principal components."""
    variances, axes = principal_axes(fit_scaling(select_training_rows(features)))
    loadings = [
        {
            "component": component + 1,
            "feature": name,
            "loading": loading,
            "explained_share": variances[component] / variances.sum(),
        }
        for component in range(components if variances.any() else 0)
        for name, loading in zip(FEATURE_NAMES, axes[:, component], strict=True)
    ]
    return features.sparkSession.createDataFrame(
        pa.Table.from_pylist(loadings, _LOADINGS_SCHEMA)
    )


def anomaly_scores(
    features: DataFrame, components: int = 3, deviations: float = 3
) -> DataFrame:
    """Score each row by its squared reconstruction error from the top principal ``components``.

    A row is an anomaly if its score is more than ``deviations`` standard deviations above the mean.
    """
    training_df = write_table(select_training_rows(features))
    scaling = fit_scaling(training_df)
    _, axes = principal_axes(scaling)
    reconstruction_error = projected_squared_norm(
        axes[:, components:], array(*standardised_features(scaling))
    )
    scores, threshold = checkpoint_with_metrics(
        training_df.select(
            *schemas.FEATURE_KEY,
            zero_below(reconstruction_error, EPSILON).alias("score"),
        ),
        avg("score") + deviations * stddev_pop("score"),
    )
    return scores.withColumn("is_anomaly", col("score") > lit(threshold))


def score_against_baseline(
    features: DataFrame,
    baseline: Moments,
    ridge: float = 0.01,
    alert_above: float = 100,
) -> DataFrame:
    """Score new feature rows by their squared Mahalanobis distance from ``baseline`` traffic.

    ``ridge`` is added to every variance, since several features are sums of others. The score is
    null if the baseline was fitted on no rows, or if the row's totals overflowed.
    """
    variances, axes = np.linalg.eigh(
        baseline.correlation + ridge * np.eye(NUM_FEATURES)
    )
    vector = array(
        *(coalesce(element, lit(np.nan)) for element in standardised_features(baseline))
    )
    distance = projected_squared_norm(axes / np.sqrt(variances), vector)
    score = when(lit(baseline.count > 0), nanvl(distance, lit(None)))
    scores = features.select(*schemas.FEATURE_KEY, score.alias("score"))
    return scores.withColumn("is_alert", col("score") > alert_above)
