"""Tests for chunked processing of long texts, which must bound memory usage without changing results."""

import tracemalloc
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import batches, quality_rules
from linkloom.llm.kneser_ney import estimate_models, word_ngrams
from linkloom.llm.passage_attention import extract_passage_features
from linkloom.llm.quality_rules import NgramFeatures, NgramModel, text_statistics
from linkloom.llm.simhash import fingerprint
from linkloom.llm.toxicity import ToxicityModel
from tests.llm.corpora import make_prose

TEXTS = st.lists(
    st.text("abÉ#  \n\x0b ", max_size=60).map(str.encode), min_size=1, max_size=4
)
NGRAMS = NgramModel(
    NgramFeatures(bits=10), np.random.default_rng(0).normal(size=1024), 0.5
)


def build_spelling_model():
    ngrams, counts = np.unique(
        word_ngrams(make_prose(1, 300).encode().split(), 3), return_counts=True
    )
    class_counts = np.column_stack([counts - counts // 3, counts // 3])
    return ToxicityModel(
        estimate_models(ngrams, class_counts, class_counts / 2, 3, 0.75)
    )


SPELLING_MODEL = build_spelling_model()
KERNELS = {
    "words": lambda texts: batches.tokenise_and_hash(texts)[1],
    "fingerprints": lambda texts: np.array(list(map(fingerprint, texts))).view(
        np.uint8
    ),
    "toxicity": lambda texts: SPELLING_MODEL(texts)["evidence"],
    "passages": lambda texts: extract_passage_features(texts, 64)[0],
    "statistics": lambda texts: np.array(list(map(text_statistics, texts))),
    "margins": NGRAMS.margins,
    "vector": lambda texts: np.concatenate(NGRAMS.features.vector(texts[0])),
}


@pytest.mark.parametrize("kernel", KERNELS.values(), ids=KERNELS)
@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS, size=st.integers(1, 9))
def test_results_are_independent_of_chunk_size(kernel, texts, size):
    expected = kernel(texts)
    with patch.object(batches, "CHUNK_BYTES", size), patch.object(
        quality_rules, "_NGRAMS_AT_ONCE", size
    ):
        np.testing.assert_allclose(kernel(texts), expected, atol=1e-9)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([b"a", b"b", b"ab"]), max_size=14))
def test_repeated_word_count_matches_brute_force_trigram_count(words):
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    covered = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    assert text_statistics(b" ".join(words))[-1] == len(covered)


@pytest.mark.parametrize("name", ["margins", "vector"])
def test_ngram_peak_memory_is_bounded_for_long_text(name):
    text = f"{make_prose(1, 100_000)} ".encode() * 12
    tracemalloc.start()
    try:
        KERNELS[name]([text])
        assert tracemalloc.get_traced_memory()[1] < 6 * len(text)
    finally:
        tracemalloc.stop()
