"""Tests for how operators handle edge-case rows, empty DataFrames and column name collisions."""

import uuid

import pytest
from pyspark.sql.functions import col, concat, lit
from linkloom.llm.mixing import cyclic_weights, mix_sources
from linkloom.llm.simhash import find_near_duplicate_groups
from linkloom.llm.training import SampleLimits, sample_labelled_texts
from tests.helpers import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    make_prose,
    with_clashing_columns,
)


def make_sample_labels(docs_df):
    return labels(
        docs_df.sparkSession,
        [(9001, 1), (9004, 0), (9005, 1), (9005, 0), (None, 1), (-7, None), (9003, 5)],
    )


def make_docs_with_clashing_columns(spark, rows):
    return with_clashing_columns(documents(spark, rows)).withColumn(
        "url", concat(lit("x://"), "text")
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_reports_have_one_row_per_input_row(spark, rows):
    docs_df = make_docs_with_clashing_columns(spark, rows)
    expected_ids = to_multiset(row[:1] for row in rows)
    assert (
        to_multiset(find_near_duplicate_groups(docs_df).select("doc_id"))
        == expected_ids
    )
    assert (
        to_multiset(
            mix_sources(docs_df, cyclic_weights(docs_df, (2, 1)))
            .usage()
            .select("doc_id")
        )
        == expected_ids
    )


def test_sample_ignores_invalid_labels_and_deduplicates_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    sample_df = sample_labelled_texts(
        docs_df, make_sample_labels(docs_df), SampleLimits()
    )
    expected = [
        ("", 1),
        ("One", 0),
        ("the same row twice", 1),
        ("another text under that id", 1),
    ]
    assert to_multiset(
        sample_df.select(col("text").cast("string"), "label")
    ) == to_multiset(expected)


def test_sample_respects_row_and_byte_limits_without_truncating_texts(spark):
    texts = [make_prose(seed, 20) for seed in range(200)] + [make_prose(0, 5000)]
    docs_df = documents(spark, enumerate(texts))
    labels_df = labels(spark, [(n, n % 2) for n in range(201)])
    assert (
        sample_labelled_texts(docs_df, labels_df, SampleLimits(rows=30)).count() == 30
    )
    sampled_texts = [
        row.text.decode()
        for row in sample_labelled_texts(
            docs_df, labels_df, SampleLimits(bytes=3000)
        ).collect()
    ]
    assert 2800 < len("".join(sampled_texts).encode()) <= 3000 and set(
        sampled_texts
    ) <= set(texts)
