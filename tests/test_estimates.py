"""Tests that compare approximate aggregations with exact results."""

import pytest

from linkloom.operators.sketches import estimate_distinct_counts, find_frequent_targets
from linkloom.queries.annotation_sql import ARTICLE_SENTENCES, EXTRACT_LINKS
from linkloom.queries.corpus import approx_name_counts, approx_sentence_lengths
from linkloom.queries.knowledge import approx_hot_targets
from linkloom.queries.knowledge_sql import CLASS_PRECEDENCE, PAGE_LINKS


def assert_hot_targets(rows, exact_counts, total):
    estimates = {row.target: row.n_links for row in rows}
    assert {row.n_total for row in rows} == {total}
    assert {
        target for target, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for target, estimate in estimates.items():
        assert exact_counts[target] >= 0.004 * total
        assert estimate == pytest.approx(exact_counts[target], abs=0.001 * total)


def test_approx_hot_targets_are_within_error_bounds(spark, snapshot, duck):
    exact_counts = dict(
        duck.sql(
            f"SELECT object, count(*) FROM ({PAGE_LINKS}) GROUP BY object"
        ).fetchall()
    )
    assert_hot_targets(
        approx_hot_targets(spark, snapshot).collect(),
        exact_counts,
        sum(exact_counts.values()),
    )


def test_finds_hot_targets_when_cardinality_exceeds_sketch_capacity(spark):
    target_case_sql = "CASE WHEN id % 1000 < 333 THEN 'hot' WHEN id % 1000 < 338 THEN 'warm' WHEN id % 1000 < 341 THEN 'cool'"
    links_df = spark.range(1_000_000, numPartitions=16).selectExpr(
        f"{target_case_sql} ELSE string(id) END AS target"
    )
    assert_hot_targets(
        find_frequent_targets(links_df).collect(),
        {"hot": 333_000, "warm": 5_000, "cool": 3_000},
        1_000_000,
    )


def test_empty_input_returns_no_hot_targets(spark):
    assert (
        find_frequent_targets(
            spark.range(8).filter("id * id < 0").selectExpr("string(id) AS target")
        ).collect()
        == []
    )


def test_approx_name_counts_are_within_error_bounds(spark, snapshot, duck):
    exact_rows = duck.sql(f"""
        SELECT coalesce(cls, 'All'), count(*), count(DISTINCT instance), count(DISTINCT form), count(DISTINCT links.iri)
        FROM ({EXTRACT_LINKS}) links JOIN ({CLASS_PRECEDENCE}) winners ON instance = winners.iri GROUP BY ROLLUP (cls)
        """).fetchall()
    for estimated, expected in zip(
        sorted(approx_name_counts(spark, snapshot).collect()),
        sorted(exact_rows),
        strict=True,
    ):
        assert estimated[:2] == expected[:2]
        assert estimated[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_distinct_count_estimates_are_accurate_at_high_cardinality(spark):
    columns = (
        "'Place' AS cls",
        "string(id) AS instance",
        "string(id % 50000) AS form",
        "'one' AS iri",
    )
    for row in estimate_distinct_counts(
        spark.range(400_000).selectExpr(*columns)
    ).collect():
        assert row[1:] == pytest.approx((400_000, 400_000, 50_000, 1), rel=0.03)


def test_approx_sentence_lengths_match_exact_percentiles(spark, snapshot, duck):
    sql = f"SELECT tagged, list(len(string_split(sentence, ' '))) FROM ({ARTICLE_SENTENCES}) GROUP BY 1"
    lengths = dict(duck.sql(sql).fetchall())
    rows = approx_sentence_lengths(spark, snapshot).collect()
    assert len(rows) == 12
    for tagged, pct, n_tokens, n_sentences in rows:
        assert n_sentences == len(lengths[tagged])
        assert n_tokens == sorted(lengths[tagged])[(pct * n_sentences - 1) // 100]
