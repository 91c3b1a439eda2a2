"""Byte-level interpolated Kneser-Ney language models, one per class, with shared backoff counts.

An n-gram is up to seven bytes packed into an integer, with the predicted byte least significant. Each class keeps
only the counts *retained* after discounting. The mass discounted from all classes forms the *shared* counts:

    P(x | h, class) = (retained(hx) + pooled(h) * P(x | h)) / (retained(h) + pooled(h))
    P(x | h)        = (max(shared(hx) - D, 0) + D * followers(h) * P(x | shorter h)) / shared(h)

``pooled(h)`` is the class's share of ``shared(h)``, or more if the class has seen many distinct bytes after
``h``: a stem with many suffixes may take an unseen one, but a word that only shares a prefix with an insult gains
nothing. Below the highest order, the shared counts are continuation counts (distinct contexts per n-gram). An
expression for which neither class retains a count is equally likely in both, so its noise cancels in their ratio.
"""

from dataclasses import dataclass

import numpy as np

from linkloom.llm.batches import lengths, group_offsets

MAX_ORDER = 7
_BYTE_VALUES = 256
_PAD = b" "


@dataclass(frozen=True)
class NgramTable:
    """Lookup table from sorted integer keys to rows of values."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, query_keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full((len(query_keys), self.values.shape[1]), default)
        indices = np.minimum(np.searchsorted(self.keys, query_keys), len(self.keys) - 1)
        return np.where(
            (self.keys[indices] == query_keys)[:, None], self.values[indices], default
        )


@dataclass(frozen=True)
class _InterpolationLayer:
    """One interpolation step: discounted probabilities for n-grams of one size, and their contexts' backoff weights."""

    size: int
    direct: NgramTable
    backoff: NgramTable


@dataclass(frozen=True)
class ClassModels:
    """Per-class models: the shared layers from unigrams up, followed by a layer with one column per class."""

    order: int
    layers: tuple[_InterpolationLayer, ...] = ()

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of the last byte given the preceding bytes, per n-gram and class."""
        probs = np.full((len(ngrams), 1), 1 / _BYTE_VALUES)
        for layer in self.layers:
            suffixes = ngrams & (_BYTE_VALUES**layer.size - 1)
            probs = (
                layer.direct.get(suffixes, 0.0)
                + layer.backoff.get(suffixes >> 8, 1.0) * probs
            )
        return np.broadcast_to(probs, (len(ngrams), 2))

    def word_logs(self, words: list[bytes]) -> np.ndarray:
        """Return the log-probability of each word under each class, including the end-of-word marker."""
        if not words:
            return np.zeros((0, 2))
        ngrams, inverse = np.unique(word_ngrams(words, self.order), return_inverse=True)
        return np.add.reduceat(
            np.log(self.probabilities(ngrams))[inverse],
            group_offsets(lengths(words) + 1),
        )


@dataclass(frozen=True)
class GlobalCounts:
    """Global statistics needed to estimate a shard: discounted mass per class and byte bigram continuation counts."""

    given_up: np.ndarray
    pairs: np.ndarray
    continuations: np.ndarray


def word_ngrams(words: list[bytes], order: int) -> np.ndarray:
    """Return the n-grams ending at each byte of each word and at its trailing space. Words are left-padded with spaces."""
    data = np.frombuffer(
        _PAD * (order - 1) + (_PAD * order).join(words) + _PAD, np.uint8
    )
    ngrams = np.zeros(len(data) - order + 1, np.int64)
    for offset in range(order):
        ngrams <<= 8
        ngrams |= data[offset : offset + len(ngrams)]
    in_word = data[order - 1 :] != _PAD[0]
    return ngrams[in_word | np.r_[False, in_word[:-1]]]


def estimate_models(
    ngrams: np.ndarray,
    counts: np.ndarray,
    retained_counts: np.ndarray,
    order: int,
    discount: float,
    global_counts: GlobalCounts | None = None,
) -> ClassModels:
    """Estimate the models from sorted, distinct n-grams. ``counts`` and ``retained_counts`` have one column per class.

    If ``global_counts`` is given, the n-grams may be a single shard, partitioned by the two bytes before the last.
    """
    low_order_layers = (
        _build_shared_layers(
            global_counts.pairs,
            global_counts.continuations[:, None],
            range(2, 0, -1),
            discount,
        )
        if global_counts
        else []
    )
    if not len(ngrams):
        return ClassModels(order, tuple(reversed(low_order_layers)))
    discounted_mass = counts - retained_counts
    shared_counts = np.maximum(discounted_mass.sum(axis=1, keepdims=True), 1)
    mass_by_class = (
        global_counts.given_up if global_counts else discounted_mass.sum(axis=0)
    )

    contexts, starts, context_ids = np.unique(
        ngrams >> 8, return_index=True, return_inverse=True
    )
    retained_totals = np.add.reduceat(retained_counts, starts)
    class_shares = (mass_by_class + 1) / (mass_by_class.sum() + 2)
    follower_counts = np.add.reduceat(np.minimum(retained_counts, 1), starts)
    pooled = np.maximum(
        np.add.reduceat(shared_counts, starts) * class_shares,
        np.minimum(retained_totals, follower_counts * (follower_counts - 1)),
    )
    totals = retained_totals + pooled
    layers = [
        _build_layer(
            order,
            ngrams,
            retained_counts / totals[context_ids],
            contexts,
            pooled / totals,
        )
    ]
    layers += (
        _build_shared_layers(
            ngrams, shared_counts, range(order, len(low_order_layers), -1), discount
        )
        + low_order_layers
    )
    return ClassModels(order, tuple(reversed(layers)))


def _build_shared_layers(
    ngrams: np.ndarray, shared_counts: np.ndarray, sizes: range, discount: float
) -> list[_InterpolationLayer]:
    layers = []
    for size in sizes:
        contexts, starts, follower_counts = np.unique(
            ngrams >> 8, return_index=True, return_counts=True
        )
        totals = np.add.reduceat(shared_counts, starts)
        discounted_probs = (shared_counts - discount) / np.repeat(
            totals, follower_counts, axis=0
        )
        layers.append(
            _build_layer(
                size,
                ngrams,
                discounted_probs,
                contexts,
                discount * follower_counts[:, None] / totals,
            )
        )
        ngrams, continuation_counts = np.unique(
            ngrams & (_BYTE_VALUES ** (size - 1) - 1), return_counts=True
        )
        shared_counts = continuation_counts[:, None]
    return layers


def _build_layer(
    size: int,
    ngrams: np.ndarray,
    discounted_probs: np.ndarray,
    contexts: np.ndarray,
    backoff_weights: np.ndarray,
) -> _InterpolationLayer:
    return _InterpolationLayer(
        size,
        NgramTable(ngrams, discounted_probs.astype(np.float32)),
        NgramTable(contexts, backoff_weights.astype(np.float32)),
    )
