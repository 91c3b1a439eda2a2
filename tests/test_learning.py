"""Tests that evaluate the models on held-out data against simple baselines."""

import zlib
from collections import Counter, defaultdict

import pytest

from linkloom.edition import ENTITY_CLASSES, get_class_labels
from linkloom.learning.disambiguation import disambiguate
from linkloom.operators.sentences import label_sentences
from linkloom.queries.annotation_sql import EXTRACT_LINKS
from linkloom.queries.corpus_sql import CORPUS_COLUMN_FORMAT, GOLD_COLUMN_FORMAT
from linkloom.queries.knowledge_sql import CLASS_PRECEDENCE, SELECTED_CLASSES
from linkloom.queries.markup_sql import PLAIN_ARTICLES
from linkloom.sources.tables import read_table
from linkloom.storage.scratch import materialize
from tests.helpers import to_multiset, connect_duckdb, make_df

LABELS = get_class_labels(ENTITY_CLASSES)


@pytest.fixture(scope="module")
def tables(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="module")
def fetch(tables):
    connection = connect_duckdb(tables)
    return lambda sql: connection.sql(sql).fetchall()


@pytest.fixture(scope="module")
def silver(fetch):
    return fetch(f"SELECT token, label FROM ({CORPUS_COLUMN_FORMAT})")


@pytest.fixture(scope="module")
def gold(fetch):
    return fetch(f"SELECT gold_id, token_no, token, label FROM ({GOLD_COLUMN_FORMAT})")


def f1(pairs):
    true_positives = sum(label == predicted != "O" for label, predicted in pairs)
    return (
        2
        * true_positives
        / sum((label != "O") + (predicted != "O") for label, predicted in pairs)
    )


def most_frequent(pairs):
    """Return the most frequent value for each key, breaking ties by the smallest value."""
    counts = defaultdict(Counter)
    for key, value in pairs:
        counts[key][value] += 1
    return {
        key: max(sorted(value_counts), key=value_counts.get)
        for key, value_counts in counts.items()
    }


def is_held_out(iri):
    return zlib.crc32(iri.encode()) % 5 == 0


def test_disambiguation_uses_context_without_leaking_held_out_targets(spark):
    iris = [f"article{i}" for i in range(400)]
    train_iris = (iri for iri in iris if not is_held_out(iri))
    articles = [(next(train_iris), [("Bo", "river"), ("Mar", "sea")]) for _ in range(4)]
    articles += [
        (next(train_iris), [("Bo", "town"), ("Rua", "street")]) for _ in range(5)
    ]
    articles += [(iri, [(iri, iri + "x"), ("Y", "y")]) for iri in train_iris]
    held_out_a, held_out_b = [iri for iri in iris if is_held_out(iri)][:2]
    articles += [
        (held_out_a, [("Bo", "town"), ("Mar", "street")]),
        (held_out_b, [("Bo", "river"), ("Novo", "sea")]),
    ]
    links = [
        (iri, iri, link_no, *link)
        for iri, article_links in articles
        for link_no, link in enumerate(article_links)
    ]
    predictions_df = disambiguate(
        make_df(
            spark,
            "article_id string, iri string, link_no int, form string, entity string",
            links,
        ),
        make_df(spark, "iri string", [("river",), ("town",)]),
    )
    assert to_multiset(predictions_df) == to_multiset(
        [(held_out_a, "Bo", "town", 2, "river"), (held_out_b, "Bo", "river", 2, "town")]
    )


def test_disambiguation_materializes_no_table_with_more_rows_than_input(
    spark, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("linkloom.learning.disambiguation.materialize", materialize_spy)
    rows = [
        (
            n // 10,
            f"article{n // 10}",
            n % 10,
            f"name{n % 197 // 2}",
            f"entity{n % 197}",
        )
        for n in range(1000)
    ]
    links_df = make_df(
        spark,
        "article_id long, iri string, link_no int, form string, entity string",
        rows,
    )
    assert disambiguate(links_df, links_df.selectExpr("entity AS iri")).count() > 0
    assert max(df.count() for df in materialized_dfs) <= len(rows)
