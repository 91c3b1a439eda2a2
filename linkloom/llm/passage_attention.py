"""Quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. Passages are encoded, pooled with gated
attention, and the pooled encoding is scored. The network learns to attend to the passages that determine
the label, so a low-quality section is not averaged out in a long document.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from linkloom.llm.batches import (
    BLANKS,
    chunk_ranges,
    combine_hashes,
    lengths,
    group_member_indices,
    pieces,
    group_offsets,
    apply_text_kernel,
    hash_words,
)
from linkloom.llm.training import (
    SampleLimits,
    collect_sample,
    sample_labelled_texts,
    sigmoid,
)

_BYTE_BINS, _WORD_BINS, _SCALE_BINS = 256, 128, 16
NUM_FEATURES = _BYTE_BINS + _WORD_BINS + 3 * _SCALE_BINS

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class AttentionConfig:
    """Hyperparameters for the network architecture and the AdamW optimiser."""

    passage_words: int = 64
    encoding_size: int = 32
    attention_size: int = 16
    steps: int = 1200
    batch_documents: int = 32
    learning_rate: float = 0.01
    weight_decay: float = 0.05
    seed: int = 0


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per passage and the last two are per document."""

    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """A trained attention network. Its size depends only on the architecture (about 120 KB by default)."""

    weights: Weights
    passage_words: int

    def __call__(self, texts: list[bytes]) -> dict:
        features, bag_sizes = extract_passage_features(texts, self.passage_words)
        activations = forward(self.weights, features, bag_sizes)
        attention = np.split(
            activations.attention.astype(np.float32), group_offsets(bag_sizes)[1:]
        )
        # Round the logits because floating-point error in matrix products varies with the batch shape.
        return {"score": sigmoid(activations.logits.round(8)), "attention": attention}


def fit_attention(
    documents: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    config: AttentionConfig = AttentionConfig(),
) -> AttentionModel:
    """Train on the ``(doc_id, label)`` rows selected by ``sample_labelled_texts``. Label 1 means good quality.

    The model does not depend on input partitioning. If there are no labels, every score is 0.5.
    """
    texts, targets, _ = collect_sample(
        sample_labelled_texts(documents, labels, sample_limits)
    )
    return train(texts, targets, config)


def score_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``attention`` (the attention weights in passage order).

    The passages cover every word. A null text or one with no words is scored as a single empty passage.
    """
    return apply_text_kernel(documents, model, "score double, attention array<float>")


def extract_passage_features(
    texts: list[bytes], passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most ``passage_words`` words. The features are the square roots of
    five normalised histograms: bytes, word hashes, word lengths, word repeat distances and trigram repeat distances.
    """
    word_counts, word_hashes, word_lengths = _word_hashes_and_lengths(texts)
    bag_sizes = np.maximum(-(-word_counts // passage_words), 1)
    doc_idx, passage_idx = group_member_indices(bag_sizes)
    word_offsets = np.append(
        group_offsets(word_counts)[doc_idx]
        - (-passage_idx * word_counts[doc_idx] // bag_sizes[doc_idx]),
        len(word_hashes),
    )
    byte_offsets = np.append(0, np.cumsum(word_lengths))[word_offsets]
    positions = group_member_indices(word_counts)[1].astype(np.int32)
    trigram_hashes = word_hashes
    for lag in (1, 2):
        trigram_hashes = combine_hashes(
            trigram_hashes, np.where(positions >= lag, np.roll(word_hashes, lag), 0)
        )

    histogram_specs = (
        (
            np.frombuffer(b"".join(texts).translate(None, BLANKS), np.uint8),
            byte_offsets,
            _BYTE_BINS,
        ),
        ((word_hashes % _WORD_BINS).astype(np.uint8), word_offsets, _WORD_BINS),
        (
            np.minimum(word_lengths, _SCALE_BINS).astype(np.uint8) - 1,
            word_offsets,
            _SCALE_BINS,
        ),
        (_repeat_distance_bins(word_hashes, positions), word_offsets, _SCALE_BINS),
        (_repeat_distance_bins(trigram_hashes, positions), word_offsets, _SCALE_BINS),
    )
    features = np.empty((bag_sizes.sum(), NUM_FEATURES), np.float32)
    for chunk in chunk_ranges(np.diff(byte_offsets)):
        bounds = slice(chunk.start, chunk.stop + 1)
        features[chunk] = np.hstack(
            [
                _sqrt_histograms(bins, offsets[bounds], num_bins)
                for bins, offsets, num_bins in histogram_specs
            ]
        )
    return features, bag_sizes


def _word_hashes_and_lengths(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word count of each text, and flat arrays of all word hashes and word lengths."""
    word_counts = np.zeros(len(texts), np.int64)
    word_hashes = []
    word_lengths = []
    for doc_idx, text in enumerate(texts):
        for words in map(bytes.split, pieces(text)):
            word_counts[doc_idx] += len(words)
            word_hashes.append(hash_words([words]))
            word_lengths.append(np.fromiter(map(len, words), np.int32))
    return word_counts, np.concatenate(word_hashes), np.concatenate(word_lengths)


def _sqrt_histograms(
    bins: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return the square root of the normalised histogram of ``bins`` between each pair of consecutive offsets."""
    segment_sizes = np.diff(offsets)
    flat_indices = (
        np.repeat(np.arange(len(segment_sizes)) * num_bins, segment_sizes)
        + bins[offsets[0] : offsets[-1]]
    )
    histograms = (
        np.bincount(flat_indices, minlength=len(segment_sizes) * num_bins)
        .reshape(-1, num_bins)
        .astype(np.float32)
    )
    return np.sqrt(histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1))


def _repeat_distance_bins(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Bin each value by the bit length of the distance to its previous occurrence in the same text (0 if none)."""
    order = np.argsort(values, kind="stable").astype(np.int32)
    distances = np.zeros(len(values), np.int32)
    distances[order[1:]] = np.diff(order) * (np.diff(values[order]) == 0)
    return np.minimum(
        np.frexp(distances * (distances <= positions))[1], _SCALE_BINS - 1
    ).astype(np.uint8)


def forward(
    weights: Weights, features: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Run the forward pass on passage features. ``bag_sizes`` holds the passage count of each document."""
    bag_offsets = group_offsets(bag_sizes)
    encodings = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encodings @ weights["content"])
    gate = sigmoid(encodings @ weights["gate"])
    attention_logits = (content * gate) @ weights["attention"]
    attention = np.exp(
        attention_logits
        - np.repeat(np.maximum.reduceat(attention_logits, bag_offsets), bag_sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, bag_offsets), bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * encodings, bag_offsets)
    return Activations(
        encodings,
        content,
        gate,
        attention,
        pooled,
        pooled @ weights["output"] + weights["output_bias"],
    )


def compute_gradients(
    weights: Weights, features: np.ndarray, bag_sizes: np.ndarray, targets: np.ndarray
) -> Weights:
    """Compute the gradient of the mean per-document log loss with respect to each weight."""
    encodings, content, gate, attention, pooled, logits = forward(
        weights, features, bag_sizes
    )
    doc_idx, _ = group_member_indices(bag_sizes)
    d_logits = (sigmoid(logits) - targets) / len(bag_sizes)
    d_pooled = np.outer(d_logits, weights["output"])[doc_idx]
    d_attention_logits = attention * ((encodings - pooled[doc_idx]) * d_pooled).sum(
        axis=1
    )
    d_gated = np.outer(d_attention_logits, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encodings = (
        attention[:, None] * d_pooled
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_encoder = d_encodings * (1 - encodings**2)
    return {
        "encoder": features.T @ d_encoder,
        "encoder_bias": d_encoder.sum(axis=0),
        "content": encodings.T @ d_content,
        "gate": encodings.T @ d_gate,
        "attention": (content * gate).T @ d_attention_logits,
        "output": pooled.T @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }


def init_weights(config: AttentionConfig, rng: np.random.Generator) -> Weights:
    """Initialise the hidden weights to small random values, and the biases and output layer to zero."""
    encoding_size = config.encoding_size
    attention_size = config.attention_size
    return {
        "encoder": rng.normal(0, NUM_FEATURES**-0.5, (NUM_FEATURES, encoding_size)),
        "encoder_bias": np.zeros(encoding_size),
        "content": rng.normal(0, encoding_size**-0.5, (encoding_size, attention_size)),
        "gate": rng.normal(0, encoding_size**-0.5, (encoding_size, attention_size)),
        "attention": rng.normal(0, attention_size**-0.5, attention_size),
        "output": np.zeros(encoding_size),
        "output_bias": np.zeros(1),
    }


def train(
    texts: list[bytes], targets: np.ndarray, config: AttentionConfig
) -> AttentionModel:
    """Jointly train the encoder, attention and output layers on random mini-batches of whole documents."""
    rng, bags = np.random.default_rng(config.seed), []
    for chunk in chunk_ranges(lengths(texts)):
        features, bag_sizes = extract_passage_features(
            texts[chunk], config.passage_words
        )
        bags += np.split(features.astype(np.float16), group_offsets(bag_sizes)[1:])
    weights = init_weights(config, rng)
    exp_avg = dict.fromkeys(weights, 0.0)
    exp_avg_sq = dict.fromkeys(weights, 0.0)
    for step in range(1, config.steps + 1 if bags else 0):
        batch_indices = rng.integers(len(bags), size=config.batch_documents)
        batch = [bags[index] for index in batch_indices]
        grads = compute_gradients(
            weights,
            np.concatenate(batch, dtype=float),
            lengths(batch),
            targets[batch_indices],
        )
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        for name, grad in grads.items():
            exp_avg[name], exp_avg_sq[name] = (
                0.9 * exp_avg[name] + 0.1 * grad,
                0.999 * exp_avg_sq[name] + 0.001 * grad**2,
            )
            update = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-8)
            )
            weights[name] -= learning_rate * (
                update + config.weight_decay * weights[name]
            )
    return AttentionModel(weights, config.passage_words)
