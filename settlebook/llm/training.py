"""Shared training utilities for the two text classifiers: bounded sampling of labelled texts and logistic regression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from settlebook.llm.columns import sanitize_text
from settlebook.storage.scratch import materialize

_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class SampleBounds:
    """Size limits for a classifier's training sample, which must fit in driver memory."""

    rows: int = 10_000
    characters: int = 40_000_000


def collect_labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    bounds: SampleBounds,
    key: str,
    text: str,
) -> tuple[list[str], np.ndarray]:
    """Collect full texts and whether each has `label` 1, sampling by key hash until a limit in `bounds` is reached.

    The sample and its order do not depend on partitioning. Labels other than 0 and 1, null keys and labels without
    a matching document are skipped. Duplicate keys are collapsed to their maximum label and text.
    """
    id_col = col(key).alias("id")
    texts = documents.select(id_col, sanitize_text(text).alias("text"))
    valid_labels = labels.select(
        id_col, col(label).try_cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    candidates = (
        valid_labels.groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id"), "id", "left_semi")
    )
    sampled = (
        candidates.withColumn("draw", xxhash64("id")).orderBy("draw").limit(bounds.rows)
    )
    sampled = (
        texts.join(broadcast(sampled), "id")
        .groupBy("draw", "id", "label")
        .agg(F.max("text").alias("text"))
    )
    sampled = materialize(sampled.filter(length("text") <= bounds.characters), "sample")

    sizes = (
        sampled.select("draw", length("text").alias("size")).toArrow().sort_by("draw")
    )
    over_limit_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > bounds.characters
    ]
    if len(over_limit_hashes):
        sampled = sampled.filter(col("draw") < int(over_limit_hashes[0]))
    sample_table = sampled.toArrow().sort_by("draw")
    return sample_table["text"].to_pylist(), sample_table["label"].to_numpy() == 1


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, is_positive: np.ndarray, prior: np.ndarray, stiffness: float
) -> np.ndarray:
    """Fit one logistic regression weight per column of `features`, with L2 penalty `stiffness` centred on `prior`."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = np.logaddexp(0, np.where(is_positive, -log_odds, log_odds)).sum()
        return log_loss + stiffness / 2 * np.square(weights - prior).sum()

    weights = prior.astype(float)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - is_positive) + stiffness * (weights - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + stiffness * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
