"""Tests for the Kneser-Ney models and the toxicity classifier built on them. All insults are synthetic."""

from collections import Counter

import numpy as np
import pytest

from linkloom.llm.kneser_ney import estimate_models, word_ngrams
from linkloom.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.helpers import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    make_toxic_text,
    labels,
    make_prose,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        make_prose(n, 120) if n % 5 else make_toxic_text(n, 120) for n in range(400)
    ]
    return documents(spark, enumerate(texts)), labels(
        spark, [(n, int(n % 5 == 0)) for n in range(400)]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def reference_probability(counts, ngram, discount):
    if not ngram:
        return 1 / 256
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:], discount
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_shared_counts_match_reference_kneser_ney():
    words = make_prose(1, 300).encode().split()
    counts = Counter(
        (b"  " + word + b" ")[i : i + 3] for word in words for i in range(len(word) + 1)
    )
    ngrams, totals = np.unique(word_ngrams(words, 3), return_counts=True)
    class_counts = np.column_stack([totals - totals // 3, totals // 3])
    models = estimate_models(
        ngrams, class_counts, np.zeros(class_counts.shape), 3, 0.75
    )
    for ngram in [*list(counts)[:30], b"bax", b"xba", b"xyz", b"  q"]:
        probabilities = models.probabilities(np.array([int.from_bytes(ngram, "big")]))[
            0
        ]
        assert probabilities == pytest.approx(
            [reference_probability(counts, ngram, 0.75)] * 2, rel=1e-5
        )


@pytest.mark.parametrize("context", [b"     ", b"    g", b" grox", b"   ba", b"?????"])
def test_probabilities_sum_to_one_per_class_for_any_context(model, context):
    ngrams = (int.from_bytes(context, "big") << 8) + np.arange(256)
    assert model.classes.probabilities(ngrams).sum(axis=0) == pytest.approx(
        [1, 1], abs=1e-5
    )


def test_drop_toxic_removes_unseen_inflections_and_keeps_clean_texts(spark, model):
    rows = [
        (
            n,
            (
                make_prose(n, 90)
                if n % 2
                else make_toxic_text(n, 90, SYLLABLES[8:]).upper()
            ),
        )
        for n in range(1000, 1200)
    ]
    rows += [
        (1, make_prose(1, 400_000)),
        (2, f"{make_prose(2, 3000)} {make_toxic_text(2, 900)}"),
        (3, "qqqq 0123456789abcdef " * 9),
    ]
    assert to_multiset(
        drop_toxic(documents(spark, rows), model).select("doc_id")
    ) == to_multiset((n,) for n, _ in rows if n % 2)


def test_word_sharing_prefix_with_insult_is_not_toxic(spark):
    texts = [
        f"{make_prose(n, 100)} {'' if n % 5 else f'blarg {n} blarg'}"
        for n in range(300)
    ]
    model = fit_toxicity(
        documents(spark, enumerate(texts)),
        labels(spark, [(n, int(n % 5 == 0)) for n in range(300)]),
    )
    scores = model([b"a blank black blazer", b"a blarg"])["score"]
    assert scores[0] < 0.5 < scores[1]


def test_texts_without_words_score_zero(spark, model):
    scored_df = score_toxicity(
        documents(spark, [*EDGE_CASE_ROWS[:3], (4, "?!")]), model
    )
    assert {row[3:] for row in scored_df.collect()} == {(0, 0, 0, 0)}


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark, training):
    near_duplicates = [
        (n, f"{make_toxic_text(0, 120)} quixotic {n}") for n in range(1000, 1300)
    ]
    docs_df = training[0].union(documents(spark, near_duplicates))
    labels_df = training[1].union(labels(spark, [(n, 1) for n, _ in near_duplicates]))
    scores = fit_toxicity(docs_df, labels_df)(
        [f"{make_prose(0, 120)} quixotic".encode(), make_toxic_text(7777, 120).encode()]
    )["score"]
    assert scores[0] < 0.5 < scores[1]


def test_model_fitted_without_toxic_examples_scores_near_zero(training):
    model = fit_toxicity(training[0], training[1].filter("label = 0"))
    assert model([make_toxic_text(1, 100).encode()])["score"][0] < 0.05


def test_fit_is_independent_of_partitioning_and_respects_max_ngrams(training, model):
    texts = [make_toxic_text(5000, 60).encode(), make_prose(5000, 60).encode()]
    refitted_model = fit_toxicity(*(df.repartition(5) for df in training))
    assert refitted_model(texts)["score"].tolist() == model(texts)["score"].tolist()
    limit = len(model.classes.layers[-1].direct.keys) - 1
    sharded = fit_toxicity(*training, max_ngrams=limit).classes
    assert (
        0 < len(sharded.frequent.keys) <= limit
        and sharded.shards.counts.count() == limit + 1
    )


def test_sharded_model_matches_in_memory_model_scores(spark, training, model):
    rows = [
        (n, make_prose(n, 90) if n % 2 else make_toxic_text(n, 90, SYLLABLES[8:]))
        for n in range(1000, 1040)
    ]
    input_df = with_clashing_columns(
        documents(spark, [*rows, *EDGE_CASE_ROWS, (1, make_prose(1, 400_000))])
    )
    sharded = fit_toxicity(*training, max_ngrams=500)
    assert len(sharded.classes.frequent.keys) <= 500
    actual, expected = (
        score_toxicity(input_df, scorer).orderBy("doc_id", "text").collect()
        for scorer in (sharded, model)
    )
    assert [row[:-4] for row in actual] == [row[:-4] for row in expected]
    assert np.allclose(
        [row[-4:] for row in actual], [row[-4:] for row in expected], rtol=0, atol=1e-5
    )
    assert (
        score_toxicity(documents(spark, EDGE_CASE_ROWS[:3]), sharded)
        .filter("score = 0")
        .count()
        == 3
    )


def test_fit_includes_ngrams_from_every_labelled_text(spark):
    labelled_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "string(id + 10000) AS text", "int(id % 2) AS label"
    )
    fitted_model = fit_toxicity(labelled_df.drop("label"), labelled_df.drop("text"))
    expected = np.unique(word_ngrams([b"%d" % n for n in range(10_000, 70_000)], 6))
    assert np.array_equal(fitted_model.classes.layers[-1].direct.keys, expected)


def test_fit_deduplicates_texts_and_prefers_toxic_label(spark, training, model):
    duplicates_df = documents(
        spark, [(n, make_toxic_text(n % 20 * 5, 120)) for n in range(1000, 1060)]
    )
    refitted_model = fit_toxicity(
        training[0].union(duplicates_df),
        training[1].union(duplicates_df.selectExpr("doc_id", "0")),
    )
    texts = [make_toxic_text(5000, 60).encode(), make_prose(5000, 60).encode()]
    assert refitted_model(texts)["score"].tolist() == model(texts)["score"].tolist()
