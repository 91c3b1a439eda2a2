"""Shared classifier training utilities: loading and sampling labelled texts, and calibrating raw scores."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    length,
    lit,
    pmod,
    tanh,
    xxhash64,
)

from linkloom.llm.rows import content_hash, text_or_empty
from linkloom.operators.joins import skew_join, prefiltered_join
from linkloom.storage.scratch import materialize

_CALIBRATION_MODULUS = 4
_PRIOR_STRENGTH = 1.0
_NEWTON_STEPS = 60
_BINS_PER_UNIT = 4096


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size in bytes for a quality classifier's training sample."""

    rows: int = 8_000
    bytes: int = 16 * 2**20


def join_labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(key, text, label, calibrates)`` for every labelled document, with no row or size limit.

    Labels are handled as in ``sample_labelled_texts``. Duplicate texts are retained and share ``key`` and ``label``.
    """
    texts = documents.select("doc_id", text_or_empty().cast("binary").alias("text"))
    labelled = prefiltered_join(
        texts, materialize(_deduplicate_labels(labels)), ["doc_id"]
    )
    keyed_texts = materialize(
        labelled.select(content_hash(col("text")).alias("key"), "text", "label")
    )
    min_label = F.min("label").alias("lowest")
    max_label = F.max("label").alias("highest")
    conflicts = materialize(
        keyed_texts.groupBy("key").agg(min_label, max_label).filter("lowest < highest")
    )
    label = coalesce("highest", "label")
    is_calibration = pmod(xxhash64("text"), _CALIBRATION_MODULUS) == 0
    joined = skew_join(keyed_texts, conflicts, "key", "left")
    return joined.select(
        "key", "text", label.alias("label"), is_calibration.alias("calibrates")
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("label").cast("int").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max(col("label").cast("int")).alias("label")
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return a hash-based sample of untruncated texts within ``limits``, as ``(text, label, draw, calibrates)``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 and null ids are ignored. Texts are
    deduplicated, and conflicting labels resolve to 1. ``text`` is UTF-8, ``draw`` is its hash, and ``calibrates``
    holds out a quarter of the texts for calibration. Only the sampled documents are shuffled.
    """
    sampled = (
        _deduplicate_labels(labels)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limits.rows)
    )
    texts = documents.select(
        "doc_id", text_or_empty().cast("binary").alias("text")
    ).join(broadcast(sampled), "doc_id")
    deduplicated = (
        texts.filter(length("text") <= limits.bytes)
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    candidates = materialize(
        deduplicated.withColumns({"draw": xxhash64("text"), "size": length("text")})
    )

    sizes = candidates.select("draw", "size").orderBy("draw").limit(limits.rows)
    cumulative_sizes = sizes.withColumn(
        "filled", F.sum("size").over(Window.orderBy("draw"))
    )
    cutoff = (
        cumulative_sizes.filter(col("filled") <= limits.bytes)
        .agg(F.max("draw"))
        .first()[0]
    )
    is_calibration = pmod("draw", _CALIBRATION_MODULUS) == 0
    return candidates.filter(col("draw") <= lit(cutoff)).select(
        "text", "label", "draw", is_calibration.alias("calibrates")
    )


def collect_sample(sample: DataFrame) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Collect the texts, labels and ``calibrates`` flags from ``sample_labelled_texts`` in deterministic order."""
    table = sample.toArrow().sort_by("draw")
    return (
        table["text"].to_pylist(),
        table["label"].to_numpy().astype(float),
        table["calibrates"].to_numpy(),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic function that maps raw scores to probabilities."""

    slope: float = 1.0
    intercept: float = 0.0

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)

    def of_column(self, scores: Column) -> Column:
        return 0.5 + 0.5 * tanh(0.5 * (self.slope * scores + self.intercept))

    def fitted_to_rows(self, df: DataFrame, scores: Column) -> "Calibration":
        """Fit a calibration to a DataFrame of any size with a ``label`` column. Scores must have a modest range.

        Spark aggregates the scores into narrow bins. Only each bin's count and mean are collected to the driver.
        """
        mean = avg(scores.cast("decimal(20, 12)")).cast("double").alias("mean")
        bins = df.groupBy("label", floor(scores * _BINS_PER_UNIT).alias("bin")).agg(
            mean, count("*").alias("n")
        )
        table = bins.toArrow().sort_by([("label", "ascending"), ("bin", "ascending")])
        return self.fitted(*(table[name].to_numpy() for name in ("mean", "label", "n")))

    def fitted(
        self, scores: np.ndarray, labels: np.ndarray, counts: np.ndarray | int = 1
    ) -> "Calibration":
        """Fit a calibration to held-out scores with Newton's method, using ``counts`` as sample weights.

        The current parameters act as a weak prior, so the result is finite for separable, single-class or empty input.
        """
        features = np.column_stack([scores, np.ones(len(scores))])
        prior = np.array([self.slope, self.intercept])

        def loss(params: np.ndarray) -> float:
            logits = features @ params
            log_losses = counts * (np.logaddexp(0, logits) - labels * logits)
            return log_losses.sum() + _PRIOR_STRENGTH / 2 * sum((params - prior) ** 2)

        params = prior
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(features @ params)
            gradient = features.T @ (counts * (probs - labels)) + _PRIOR_STRENGTH * (
                params - prior
            )
            hessian = (
                features.T * (counts * probs * (1 - probs))
            ) @ features + _PRIOR_STRENGTH * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            current_loss = loss(params)
            while loss(params - step) > current_loss:
                step /= 2
            params = params - step
            if np.abs(step).max() < 1e-7:
                break
        return Calibration(*params.tolist())
