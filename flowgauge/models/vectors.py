"""Conversion of feature rows to standardised vectors.

Traffic is heavy-tailed, so models use ln(1 + x) of each feature, scaled to zero mean and unit
variance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, log1p

from flowgauge import schemas, storage
from flowgauge.functions.numbers import weighted_covariance
from flowgauge.operators.quality import has_valid_features

FEATURE_NAMES = [name.lower() for name in schemas.FEATURES]
NUM_FEATURES = len(FEATURE_NAMES)


def select_training_rows(features: DataFrame) -> DataFrame:
    """Drop rows with a negative or non-finite feature and deduplicate the rest."""
    return features.filter(has_valid_features()).distinct()


def log_features() -> list[Column]:
    """Return ln(1 + x) of each feature."""
    return [log1p(name) for name in schemas.FEATURES]


@dataclass(frozen=True)
class Moments:
    """The count, mean and population covariance of a set of 32-element vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, vector: Column) -> Moments:
        """Compute the moments of ``vector`` in one pass. Each task produces a 32 by 32 matrix."""
        entries = _merge_partial_moments(
            _compute_partial_moments(df.select(vector))
        ).collect()
        mean = np.zeros(NUM_FEATURES)
        covariance = np.zeros((NUM_FEATURES, NUM_FEATURES))
        for entry in entries:
            mean[entry.i] = entry.mean
            covariance[entry.i, entry.j] = entry.covariance
        return cls(entries[0].rows if entries else 0, mean, covariance)

    @property
    def inverse_deviation(self) -> np.ndarray:
        """The reciprocal of each element's standard deviation, or 0 for a constant element."""
        stddev = np.sqrt(np.diag(self.covariance))
        return np.divide(1, stddev, out=np.zeros(NUM_FEATURES), where=stddev > 0)

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix, with 0 wherever an element is constant."""
        return self.covariance * np.outer(
            self.inverse_deviation, self.inverse_deviation
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the moments as a new single-row Parquet table."""
        row = {
            "count": self.count,
            "mean": self.mean,
            "covariance": self.covariance.ravel(),
        }
        spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Moments:
        """Load moments written by :meth:`save`."""
        row = spark.read.parquet(storage.literal_path(path)).first()
        covariance = np.reshape(row["covariance"], (NUM_FEATURES, NUM_FEATURES))
        return cls(row["count"], np.array(row["mean"]), covariance)


def fit_scaling(training_df: DataFrame) -> Moments:
    """Compute the moments of the log-transformed features from :func:`select_training_rows`."""
    return Moments.of(training_df, array(*log_features()))


def standardised_features(scaling: Moments) -> list[Column]:
    """Return the standardised log features. A feature that was constant in training maps to 0."""
    terms = zip(log_features(), scaling.mean, scaling.inverse_deviation, strict=True)
    return [(value - float(mean)) * float(factor) for value, mean, factor in terms]


def projected_squared_norm(matrix: np.ndarray, vector: Column) -> Column:
    """Compute |vector @ matrix|^2 in batches. Equal vectors give equal results in any batch."""

    @arrow_udf("double")
    def squared_length(vectors: pa.Array) -> pa.Array:
        rows = vectors.flatten().to_numpy().reshape(-1, NUM_FEATURES)
        return pa.array(np.square(np.einsum("ni,ij->nj", rows, matrix)).sum(axis=1))

    return squared_length(vector)


def _compute_partial_moments(vectors: DataFrame) -> DataFrame:
    """Compute the row count, both means and centred product sum per partition and element pair.

    Values are shifted by the partition's first vector before summing. This avoids catastrophic
    cancellation and makes the variance of a constant element exactly 0.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count, origin, sums, products = 0, None, 0.0, 0.0
        for batch in filter(len, batches):
            rows = batch.column(0).flatten().to_numpy().reshape(-1, NUM_FEATURES)
            origin = rows[0].copy() if origin is None else origin
            rows = rows - origin
            count = count + len(rows)
            sums = sums + rows.sum(0)
            products = products + rows.T @ rows
        if count:
            mean = origin + sums / count
            i, j = np.divmod(np.arange(NUM_FEATURES**2), NUM_FEATURES)
            centred = (products - np.outer(sums, sums) / count).ravel()
            columns = [i, j, np.full_like(i, count), mean[i], mean[j], centred]
            yield pa.record_batch(
                columns, ["i", "j", "rows", "mean_i", "mean_j", "centred"]
            )

    schema = (
        "i bigint, j bigint, rows bigint, mean_i double, mean_j double, centred double"
    )
    return vectors.mapInArrow(summarise_partition, schema)


def _merge_partial_moments(partial_moments: DataFrame) -> DataFrame:
    """Merge partial moments by adding the within-partition and between-partition covariances."""
    row_count = col("rows")
    mean_i = col("mean_i")
    mean_j = col("mean_j")
    covariance = F.sum("centred") / F.sum(row_count) + weighted_covariance(
        mean_i, mean_j, row_count
    )
    return partial_moments.groupBy("i", "j").agg(
        F.sum(row_count).alias("rows"),
        (F.sum(mean_i * row_count) / F.sum(row_count)).alias("mean"),
        covariance.alias("covariance"),
    )
