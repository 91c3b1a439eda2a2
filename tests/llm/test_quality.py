"""Tests for the attention classifier and the quality rules."""

import numpy as np
import pytest

from linkloom.llm import passage_attention
from linkloom.llm.passage_attention import (
    AttentionConfig,
    fit_attention,
    extract_passage_features,
    score_quality,
)
from linkloom.llm.quality_rules import (
    NgramFeatures,
    NgramModel,
    QualityThresholds,
    apply_quality_rules,
    fit_ngram_model,
)
from linkloom.llm.training import Calibration, sigmoid
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_corrupted_text,
    labels,
    make_prose,
)


def make_partly_corrupted_text(seed, words_before, words_after):
    return f"{make_prose(seed, words_before)} {make_corrupted_text(seed, 64)} {make_prose(-seed, words_after)}"


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        (
            make_prose(n, 100 + n)
            if n % 4
            else make_partly_corrupted_text(n, n % 3 * 40, n % 7 * 30)
        )
        for n in range(400)
    ]
    return documents(spark, enumerate(texts)), labels(
        spark, [(n, int(n % 4 > 0)) for n in range(400)]
    )


@pytest.fixture(scope="module")
def attention(training):
    return fit_attention(*training)


@pytest.fixture(scope="module")
def ngrams(training):
    return fit_ngram_model(*training)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = passage_attention.init_weights(
        AttentionConfig(encoding_size=5, attention_size=3), rng
    )
    weights = {
        name: rng.normal(0, 0.5, value.shape) for name, value in initial_weights.items()
    }
    features, bags = extract_passage_features(
        [make_prose(1, 30).encode(), b"", make_corrupted_text(2, 50).encode()], 8
    )
    targets = np.array([1.0, 0.0, 0.0])

    def compute_loss(overrides):
        logits = passage_attention.forward(weights | overrides, features, bags).logits
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for name, gradient in passage_attention.compute_gradients(
        weights, features, bags, targets
    ).items():
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = (
            compute_loss({name: weights[name] + perturbation})
            - compute_loss({name: weights[name] - perturbation})
        ) / 2
        assert loss_delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        ), name


def test_attention_detects_corrupted_passage_at_end_of_long_text(spark, attention):
    docs_df = documents(
        spark,
        [
            (0, make_partly_corrupted_text(3000, 64 * 15, 0)),
            (1, make_prose(3000, 64 * 16)),
            (2, make_prose(1, 300_000)),
        ],
    )
    corrupted_doc, clean_doc, long_doc = sorted(
        score_quality(docs_df, attention).drop("text").collect()
    )
    assert corrupted_doc.score < 0.3 < min(clean_doc.score, long_doc.score)
    assert (
        len(corrupted_doc.attention) == 16
        and np.argmax(corrupted_doc.attention) == 15
        and sum(corrupted_doc.attention) == pytest.approx(1)
    )
    assert len(long_doc.attention) == -(-300_000 // 64)


def test_both_models_are_accurate_on_unseen_texts(spark, attention, ngrams):
    docs_df = documents(
        spark,
        [
            (n, make_prose(n, 150) if n % 2 else make_partly_corrupted_text(n, 50, 60))
            for n in range(1000, 1200)
        ],
    )
    assert (
        sum(
            (row.score >= 0.5) == row.doc_id % 2
            for row in score_quality(docs_df, attention).collect()
        )
        >= 196
    )
    assert (
        sum(
            row.kept == row.doc_id % 2
            for row in apply_quality_rules(docs_df, ngrams).collect()
        )
        >= 196
    )


def test_models_are_independent_of_partitioning(training, attention, ngrams):
    repartitioned_dfs = [df.repartition(5) for df in training]
    assert np.array_equal(
        fit_attention(*repartitioned_dfs).weights["encoder"],
        attention.weights["encoder"],
    )
    assert np.array_equal(fit_ngram_model(*repartitioned_dfs).weights, ngrams.weights)


def test_scores_are_independent_of_other_texts_in_batch(attention):
    texts = [(row[1] or "").encode() for row in EDGE_CASE_ROWS] + [
        b"x x",
        b"x",
        make_corrupted_text(2, 70).encode(),
        make_corrupted_text(2, 70).encode(),
    ]
    assert attention(texts)["score"] == pytest.approx(
        [attention([text])["score"][0] for text in texts]
    )
    features = NgramFeatures(bits=10)
    model = NgramModel(features, np.random.default_rng(0).normal(size=1024), 0.5)
    expected_margins = [
        0.5 + model.weights[buckets] @ values
        for buckets, values in map(features.vector, texts)
    ]
    assert model.margins(texts) == pytest.approx(expected_margins, abs=0.01)


def test_models_fitted_without_labels_predict_one_half(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    empty_labels_df = labels(spark, [])
    assert {
        row.score
        for row in score_quality(
            docs_df, fit_attention(docs_df, empty_labels_df)
        ).collect()
    } == {0.5}
    assert {
        row.probability
        for row in apply_quality_rules(
            docs_df, fit_ngram_model(docs_df, empty_labels_df)
        ).collect()
    } == {0.5}


def test_calibration_recovers_true_slope_and_intercept():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 4, 20_000)
    calibration = Calibration().fitted(
        scores, rng.random(20_000) < sigmoid(0.4 * scores - 1)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (0.4, -1), abs=0.05
    )


def test_statistics_and_thresholds_match_hand_computed_values(spark, ngrams):
    fifty_words = " ".join(f"w{n}" for n in range(50))
    cases = {
        None: (0, 0, 0, 0, 0, True),
        "é😀 <b>#\n\n \né😀 <b>#\né😀 <b>#\r\n \n": (6, 18, 9, 1, 6, True),
        "a a a": (3, 3, 0, 0, 0, True),
        "a a a a b": (5, 5, 0, 0, 4, True),
        fifty_words: (50, 140, 0, 0, 0, False),
        fifty_words[3:]: (49, 138, 0, 0, 0, True),
        fifty_words + " x" * 50: (100, 190, 0, 0, 50, False),
        fifty_words + " x" * 51: (101, 191, 0, 0, 51, True),
        "ab cd\n" * 300_000: (600_000, 1_200_000, 0, 299_999, 600_000, True),
    }
    results = apply_quality_rules(
        documents(spark, enumerate(cases)), ngrams, QualityThresholds(min_probability=0)
    ).collect()
    assert {row.text: row[3:9] for row in results} == cases
    assert all(row.kept != row.base_failed for row in results)
