"""Gradient-boosted trees that score candidate PII spans, compiled to a SQL expression."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import groupby

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    exists,
    expr,
    inline,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from flowgauge.llm.expressions import null_to_empty
from flowgauge.llm.pii_candidates import CANDIDATE_GENERATORS, find_candidates
from flowgauge.llm.pii_examples import generate_synthetic_examples
from flowgauge.storage import write_table

_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class SpanModel:
    """The ensemble margin as SQL over the ``features`` array, and per-kind redaction thresholds."""

    margin_sql: str
    thresholds: Mapping[str, float]

    def scores(self, feature_arrays: str) -> Column:
        """Return a score from 0 to 1 for each array in the SQL expression ``feature_arrays``."""
        probability = f"1 / (1 + exp(-2 * ({self.margin_sql})))"
        return expr(f"transform({feature_arrays}, features -> {probability})")

    def accepts(self, kind: Column, score: Column) -> Column:
        """Return whether ``score`` meets the threshold for ``kind``."""
        threshold_map = map_from_arrays(
            lit([*self.thresholds]), lit([*self.thresholds.values()])
        )
        return score >= threshold_map[kind]


@lru_cache(maxsize=1)
def default_model(spark: SparkSession) -> SpanModel:
    """Return the model trained on synthetic examples. It is deterministic and cached per session."""
    return fit_span_model(generate_synthetic_examples(spark))


def fit_span_model(
    examples: DataFrame, min_precision: float = 0.98, max_candidates: int = 50_000
) -> SpanModel:
    """Train on rows of ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end``.

    A candidate is a positive example if it exactly matches a labelled span. Candidates strictly
    contained in a labelled span are ambiguous and are excluded. At most ``max_candidates`` are
    sampled by hash. Candidates from two thirds of the texts are used to train the trees. The rest
    calibrate each kind's threshold: the lowest at which precision reaches ``min_precision``. A kind
    that never reaches that precision is not redacted.
    """
    start, end = col("start"), col("end")

    def strictly_contains_candidate(gold: Column) -> Column:
        return (
            (gold.start <= start)
            & (end <= gold.end)
            & (end - start < gold.end - gold.start)
        )

    span = struct("kind", "start", "end")
    is_positive = exists(
        "spans", lambda gold: struct(gold.kind, gold.start, gold.end) == span
    )
    sample_df = write_table(
        examples.select("text", "spans", inline(find_candidates(null_to_empty("text"))))
        .filter(~exists("spans", strictly_contains_candidate).eqNullSafe(True))
        .select(
            "kind",
            "features",
            zeroifnull(is_positive.cast("int")).alias("label"),
            (pmod(xxhash64("text"), lit(3)) == 0).alias("calibrates"),
            xxhash64("text", span).alias("draw"),
        )
        .orderBy("draw")
        .limit(max_candidates)
    )
    train_df = sample_df.filter(~col("calibrates")).coalesce(1)
    if train_df.isEmpty():
        raise ValueError("the examples hold no candidates to learn from")
    classifier = GBTClassifier(
        maxIter=12, maxDepth=5, stepSize=0.4, minInstancesPerNode=5, seed=0
    )
    gbt_model = classifier.fit(
        train_df.withColumn("features", array_to_vector(col("features")))
    )
    terms = (
        f"{weight!r}D * {_tree_to_sql(_NODE.finditer(tree.toDebugString))}"
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights, strict=True)
    )
    model = SpanModel(" + ".join(terms), {})

    score = model.scores("array(features)")[0].alias("score")
    calibration_rows = (
        sample_df.filter("calibrates").select("kind", score, "label").collect()
    )
    thresholds = {
        kind: calibrate_threshold(
            [row[1:] for row in calibration_rows if row.kind == kind], min_precision
        )
        for kind in (generator.kind for generator in CANDIDATE_GENERATORS)
    }
    return replace(model, thresholds=thresholds)


def calibrate_threshold(
    scores_and_labels: Sequence[tuple[float, int]], min_precision: float
) -> float:
    """Return the threshold that maximises recall while meeting ``min_precision``.

    The threshold is the midpoint between the lowest accepted score and the next lower score.
    """
    ranked = groupby(sorted(scores_and_labels, reverse=True), lambda pair: pair[0])
    score_groups = [(score, [label for _, label in group]) for score, group in ranked]
    threshold = math.inf
    n_accepted = 0
    true_positives = 0
    for (score, labels), (next_score, _) in zip(
        score_groups, [*score_groups[1:], (0.0, [])]
    ):
        n_accepted = n_accepted + len(labels)
        true_positives = true_positives + sum(labels)
        if any(labels) and true_positives >= min_precision * n_accepted:
            threshold = (score + next_score) / 2
    return threshold


def _tree_to_sql(nodes: Iterator[re.Match[str]]) -> str:
    """Compile a decision tree, given as nodes in preorder, to nested SQL ``if`` expressions."""
    feature, threshold, prediction = next(nodes).groups()
    if prediction is not None:
        return f"{prediction}D"
    return f"if(features[{feature}] <= {threshold}D, {_tree_to_sql(nodes)}, {_tree_to_sql(nodes)})"
