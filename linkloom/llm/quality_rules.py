"""Quality filtering with fixed thresholds on text statistics and a calibrated n-gram logistic regression."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, product

import numpy as np
from pyspark.sql import DataFrame

from linkloom.llm.batches import (
    BLANKS,
    combine_hashes,
    tokenise_and_hash,
    lengths,
    group_offsets,
    apply_text_kernel,
    iter_words,
)
from linkloom.llm.training import (
    Calibration,
    SampleLimits,
    collect_sample,
    sample_labelled_texts,
    sigmoid,
)

_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = b"#*$%&|<>"
_BLANKS_AND_CONTINUATION_BYTES = BLANKS + bytes(range(0x80, 0xC0))
_NGRAMS_AT_ONCE = 2**18


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramFeatures:
    """Relative frequencies of word and UTF-8 character n-grams, hashed into ``2**bits`` buckets.

    Character n-gram sizes are measured in bytes, so the same sizes work for every script. All consecutive
    duplicate words share one bucket, so the model can detect repetition even in unseen words.
    """

    word_sizes: tuple[int, ...] = (1, 2)
    character_sizes: tuple[int, ...] = (2, 3, 4)
    bits: int = 20

    def blocks(
        self, texts: list[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the flattened n-gram bucket indices of all texts in bounded blocks, one n-gram type and size per block.

        Each block includes two counts per text: its n-grams in the block, and its total n-grams of that type and size.
        """
        byte_tokens = lengths(texts), np.frombuffer(b"".join(texts), np.uint8)
        for sizes, bucket_fn, (token_counts, tokens) in (
            (self.word_sizes, self._word_buckets, tokenise_and_hash(texts)),
            (self.character_sizes, self._character_buckets, byte_tokens),
        ):
            offsets = group_offsets(token_counts)
            for size, start in product(sizes, range(0, len(tokens), _NGRAMS_AT_ONCE)):
                totals = np.maximum(token_counts - size + 1, 0)
                end = start + _NGRAMS_AT_ONCE
                span_lengths = np.diff(
                    np.column_stack(
                        [offsets, offsets + totals, offsets + token_counts]
                    ).clip(start, end)
                )
                within_text = np.repeat(
                    np.tile([True, False], len(texts)), span_lengths.ravel()
                )
                buckets = bucket_fn(tokens[start : end + size - 1], size)[
                    :_NGRAMS_AT_ONCE
                ]
                yield buckets[within_text], span_lengths[:, 0], totals

    def vector(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse feature vector of a text as ``(bucket indices, values)``."""
        block_buckets = [np.empty(0, np.int32)]
        block_frequencies = [np.empty(0)]
        for block, _, (total,) in self.blocks([text]):
            buckets, counts = np.unique(block.astype(np.int32), return_counts=True)
            block_buckets.append(buckets)
            block_frequencies.append(counts / total)
        buckets, inverse = np.unique(np.concatenate(block_buckets), return_inverse=True)
        return buckets, np.bincount(inverse, np.concatenate(block_frequencies)).astype(
            np.float16
        )

    def _word_buckets(self, word_hashes: np.ndarray, size: int) -> np.ndarray:
        ngram_hashes = combine_hashes(word_hashes, size)
        for offset in range(1, size):
            next_hashes = np.roll(word_hashes, -offset)
            ngram_hashes = np.where(
                next_hashes == word_hashes,
                offset,
                combine_hashes(ngram_hashes, next_hashes),
            )
        return combine_hashes(ngram_hashes, size) >> (64 - self.bits)

    def _character_buckets(self, data: np.ndarray, size: int) -> np.ndarray:
        ngram_hashes = np.full(len(data), size, np.uint32)
        for offset in range(size):
            ngram_hashes *= np.uint32(0x01000193)
            ngram_hashes += np.roll(data, -offset)
        ngram_hashes *= np.uint32(0x9E3779B1)
        return ngram_hashes >> (32 - self.bits)


@dataclass(frozen=True)
class NgramModel:
    """A linear model with one weight per bucket (4 MB by default) and a margin-to-probability calibration."""

    features: NgramFeatures
    weights: np.ndarray
    bias: float
    calibration: Calibration = Calibration()

    def margins(self, texts: list[bytes]) -> np.ndarray:
        margins = np.full(len(texts), self.bias)
        for buckets, counts, totals in self.features.blocks(texts):
            non_empty = counts > 0
            sums = np.add.reduceat(
                self.weights.take(buckets),
                group_offsets(counts)[non_empty],
                dtype=float,
            )
            margins[non_empty] += sums / totals[non_empty]
        return margins


def fit_ngram_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    features: NgramFeatures = NgramFeatures(),
) -> NgramModel:
    """Train on the ``(doc_id, label)`` rows selected by ``sample_labelled_texts``. Label 1 means good quality.

    The model does not depend on input partitioning. If there are no labels, every probability is 0.5.
    """
    return train(
        *collect_sample(sample_labelled_texts(documents, labels, sample_limits)),
        features,
    )


def train(
    texts: list[bytes],
    targets: np.ndarray,
    calibration_mask: np.ndarray,
    features: NgramFeatures,
    steps: int = 20_000,
    learning_rate: float = 10.0,
    damping: float = 0.01,
) -> NgramModel:
    """Minimise log loss with AdaGrad, one text per step, then calibrate on the texts in ``calibration_mask``.

    ``damping`` slows updates to rare n-grams relative to common ones, as they would only overfit their texts.
    """
    vectors = [features.vector(text) for text in texts]
    train_indices = np.flatnonzero(~calibration_mask)
    weights = np.zeros(2**features.bits, np.float32)
    grad_sq_sums = np.full(2**features.bits, damping**2, np.float32)
    bias = float(
        np.log(
            (targets[train_indices].sum() + 1)
            / ((1 - targets[train_indices]).sum() + 1)
        )
    )

    def compute_margin(index: int) -> float:
        buckets, values = vectors[index]
        return bias + float(weights.take(buckets) @ values.astype(np.float32))

    for index in np.resize(train_indices, steps if len(train_indices) else 0):
        buckets, values = vectors[index]
        grads = np.float32(sigmoid(compute_margin(index)) - targets[index]) * values
        grad_sq_sums[buckets] = updated_sums = grad_sq_sums.take(buckets) + grads**2
        weights[buckets] -= learning_rate * grads / np.sqrt(updated_sums)
    margins = np.array(
        [compute_margin(index) for index in np.flatnonzero(calibration_mask)]
    )
    return NgramModel(
        features,
        weights,
        bias,
        Calibration().fitted(margins, targets[calibration_mask]),
    )


def apply_quality_rules(
    documents: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the ``text_statistics`` columns, the model's ``probability`` of good quality, and two filter flags.

    ``base_failed`` is true if the text is too short or too repetitive. ``kept`` is true if it passes both checks
    and meets the probability threshold. A null text or one with no words has all-zero statistics and fails.
    """

    def evaluate_batch(texts: list[bytes]) -> dict[str, np.ndarray]:
        stats = dict(zip(_STATISTICS, np.array(list(map(text_statistics, texts))).T))
        is_repetitive = (
            100 * stats["n_repeat_words"]
            > thresholds.max_repeat_percent * stats["n_words"]
        )
        base_failed = is_repetitive | (stats["n_words"] < thresholds.min_words)
        probability = model.calibration(model.margins(texts))
        passed = ~base_failed & (probability >= thresholds.min_probability)
        return stats | {
            "base_failed": base_failed,
            "kept": passed,
            "probability": probability,
        }

    stats_schema = ", ".join(f"{name} long" for name in _STATISTICS)
    return apply_text_kernel(
        documents,
        evaluate_batch,
        f"{stats_schema}, base_failed boolean, kept boolean, probability double",
    )


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Compute five statistics for a text, splitting words on ASCII whitespace.

    Returns ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters from ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by
    a trigram that occurs more than once).
    """
    lines = [line for line in text.split(b"\n") if line.strip()]
    # Use the position of each word's first occurrence as its id.
    word_ids = np.fromiter(map({}.setdefault, iter_words(text), count()), np.int32)
    num_chars = len(text.translate(None, _BLANKS_AND_CONTINUATION_BYTES))
    num_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(word_ids),
        num_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_trigram_words(word_ids),
    )


def _count_repeated_trigram_words(words: np.ndarray) -> int:
    """Count the words covered by a repeated trigram. Sorts the word id trigrams so that duplicates are adjacent."""
    bigrams = words[:-2].astype(np.int64) << 32 | words[1:-1]
    third_words = words[2:]
    order = np.lexsort([third_words, bigrams])
    equals_next = (np.diff(bigrams[order]) == 0) & (np.diff(third_words[order]) == 0)
    starts = np.concatenate([order[:-1][equals_next], order[1:][equals_next]])
    covered = np.zeros(len(words), bool)
    for offset in range(3):
        covered[starts + offset] = True
    return np.count_nonzero(covered)
