"""Tests for dictionary matching, including comparison with a naive reference scan."""

import random
import re

import pytest

from linkloom.edition import ENTITY_CLASSES
from linkloom.operators.matching import (
    find_all_matches,
    count_unlinked_mentions,
    compute_link_rates,
    match_names,
    build_name_dictionary,
    match_names_in_articles,
    annotate_unlinked_mentions,
)
from linkloom.plans.corpus import CorpusPlan
from linkloom.queries.corpus import corpus_with_repeats
from linkloom.queries.corpus_sql import CORPUS_ALL_SENTENCES
from linkloom.queries.names_sql import REPEAT_MENTIONS
from linkloom.queries.snapshot import build_full_plan
from linkloom.storage.scratch import materialize
from tests.helpers import (
    EDITION,
    to_multiset,
    connect_duckdb,
    get_executed_plan,
    make_df,
    make_knowledge_base,
    type_line,
)
from tests.odd_rows import iri

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


def make_stored_articles(spark, rows):
    articles = materialize(make_df(spark, "title string, body string", rows))
    return CorpusPlan(
        articles, make_knowledge_base(spark), EDITION, filter_pages=False
    ).stored


def make_split_articles(spark, rows):
    schema = "article_id bigint, iri string, gaps array<string>, links array<struct<form: string, instance: string>>"
    return materialize(
        make_df(
            spark, schema, [(article_id, *row) for article_id, row in enumerate(rows)]
        )
    )


def count_scans(executed_plan, column):
    return len(re.findall(rf"ReadSchema: .*\b{column}:", executed_plan))


def reference_longest_matches(tokens, names):
    start = 0
    while start < len(tokens):
        longest = max(
            (
                name
                for name in names
                if tuple(tokens[start : start + len(name)]) == name
            ),
            key=len,
            default=(),
        )
        if longest:
            yield start + 1, len(longest), " ".join(longest), "Place"
        start += max(len(longest), 1)


def test_overlapping_names_match_reference_scan(spark):
    rng = random.Random(5)
    documents = [(doc_id, rng.choices("abc", k=doc_id * 7)) for doc_id in range(30)] + [
        (30, ["a"] * 301)
    ]
    names = {tuple(rng.choices("abc", k=rng.randint(2, 7))) for _ in range(60)}
    names |= {("c",), ("a", "a"), tuple(documents[29][1][:150])}
    dictionary = make_df(
        spark, "name string, cls string", [(" ".join(name), "Place") for name in names]
    )
    matches = match_names(
        make_df(spark, "id int, tokens array<string>", documents), dictionary, "id"
    )
    assert to_multiset(matches) == to_multiset(
        (doc_id, *match)
        for doc_id, tokens in documents
        for match in reference_longest_matches(tokens, names)
    )


@pytest.mark.parametrize(
    "bitmap_words", [2**21, 1], ids=["sparse bitmap", "full bitmap"]
)
@pytest.mark.parametrize("own_names", [False, True], ids=["shared names", "own names"])
def test_find_all_matches_handles_edge_case_documents_and_names(
    spark, monkeypatch, own_names, bitmap_words
):
    monkeypatch.setattr("linkloom.operators.joins._BITMAP_WORDS", bitmap_words)
    rows = [
        (1, [*"abcde"]),
        (2, [*"xabcd"]),
        (3, []),
        (4, None),
        (5, [None, "e"]),
        (None, [*"abcde"]),
    ]
    names = [
        ("a b c d e", "Place"),
        ("b c d", None),
        ("e", "Person"),
        ("e", "Person"),
        ("", "Place"),
        (None, "Place"),
    ]
    dictionary = make_df(
        spark,
        "name string, cls string",
        names + [(f"n{i}", "Place") for i in range(500)],
    )
    if own_names:
        dictionary = dictionary.crossJoin(make_df(spark, "id int", rows))
    matches = find_all_matches(
        make_df(spark, "id int, tokens array<string>", rows), dictionary, "id"
    )
    assert to_multiset(
        matches.select("id", "token_no", "n_tokens", "name", "cls")
    ) == to_multiset(
        [
            (1, 1, 5, "a b c d e", "Place"),
            (1, 2, 3, "b c d", None),
            (2, 3, 3, "b c d", None),
        ]
        + [(1, 5, 1, "e", "Person"), (5, 2, 1, "e", "Person")] * 2
    )


def test_matching_scans_text_once_and_builds_short_and_long_ngrams_once_each(
    spark, configure
):
    configure(LARGE_TABLE_SETTINGS)
    articles = make_stored_articles(
        spark, [("A", "Ka de Vila Bo do Sul e [[Ka]]")] * 2 + [("B", None), ("C", "")]
    )
    dictionary = make_df(
        spark,
        "name string, cls string",
        [("Ka", "Person"), ("Ka de Vila Bo do Sul", "Place")],
    )
    matches = match_names_in_articles(articles, dictionary)
    assert to_multiset(matches) == to_multiset(
        [(iri("A"), 1, "Ka de Vila Bo do Sul", "Place"), (iri("A"), 8, "Ka", "Person")]
        * 2
    )
    executed_plan = get_executed_plan(matches)
    assert (
        count_scans(executed_plan, "gaps"),
        count_scans(executed_plan, "tokens"),
        count_scans(executed_plan, "name"),
    ) == (1, 0, 3)
    assert executed_plan.count("array_join(slice(tokens") == 2


def test_names_with_equal_tokens_get_highest_precedence_class(spark):
    entries = make_df(
        spark,
        "name string, cls string",
        [("Bo (sul)", "Place"), ("Bo( sul )", "Person"), (" ", "Place")],
    )
    assert to_multiset(build_name_dictionary(entries, ENTITY_CLASSES)) == to_multiset(
        [("Bo ( sul )", "Person")]
    )


def test_unlinked_mentions_become_typed_links(spark):
    body = "Vila  Bo, Ka e [[Vila Bo]] Vila [[Bo]] ([[Ka]]) Kas Vila Bo"
    articles = make_df(
        spark, "title string, body string", [("A", body), ("B", "Ka em [[Vila Bo]]")]
    )
    knowledge_base = make_knowledge_base(
        spark, instance_types=[type_line("Vila Bo", "Place"), type_line("Ka", "Person")]
    )
    plan = CorpusPlan(
        articles, knowledge_base, EDITION, filter_pages=False, tag_repeats=True
    )
    assert [row.text for row in sorted(plan.typed.collect())] == [
        "<[Vila Bo|Place]>, <[Ka|Person]> e <[Vila Bo|Place]> Vila Bo ( <[Ka|Person]> ) Kas <[Vila Bo|Place]>",
        "Ka em <[Vila Bo|Place]>",
    ]


def test_count_unlinked_mentions_handles_edge_case_articles(spark):
    ka_link = ("Ka", "ka")
    blank_link = (" ", "ka")
    long_link = (" (Ka)de Vila  Bo", "bo")
    rows = [
        *[("A", ["Ka e ", " e ", " Ka"], [ka_link, ka_link])] * 2,
        ("A", ["Ka sem elo"], []),
        (
            "B",
            ["( Ka ) de Vila Bo, (Ka) de ", " Vila Bo Kas ", ""],
            [long_link, blank_link],
        ),
        ("C", ["Ka Lu ", "", "", ""], [("Lu", "untyped"), ("Ka", None), (None, "ka")]),
        ("D", ["Ka", None, ""], [ka_link, None]),
        ("E", None, [ka_link]),
        ("F", ["Ka"], None),
        (None, ["", "", "Ka"], [("Ka", "bo"), ka_link]),
    ]
    articles = make_split_articles(spark, rows)
    resolved_classes = make_df(
        spark, "iri string, cls string", [("ka", "Person"), ("bo", "Place")]
    )
    assert to_multiset(
        count_unlinked_mentions(articles, resolved_classes, ENTITY_CLASSES)
    ) == to_multiset(
        [("B", "( Ka ) de Vila Bo", "Place", 1)]
        + [
            (page, "Ka", "Person", n_mentions)
            for page, n_mentions in (("A", 4), ("D", 1), (None, 1))
        ]
    )
    assert count_unlinked_mentions(
        articles.filter("iri = 'F'"), resolved_classes, ENTITY_CLASSES
    ).isEmpty()


def test_unlinked_mention_candidates_are_prefiltered_by_first_token(spark):
    articles = make_stored_articles(
        spark, [("A", "[[Ka]] e Ka em [[Vila Bo]]"), ("B", "[[Ka]] em Vila Bo")]
    )
    resolved_classes = make_df(
        spark,
        "iri string, cls string",
        [(iri("Ka"), "Person"), (iri("Vila Bo"), "Place")],
    )
    mention_counts = count_unlinked_mentions(articles, resolved_classes, ENTITY_CLASSES)
    assert to_multiset(mention_counts) == to_multiset([(iri("A"), "Ka", "Person", 1)])
    n_articles = n_names = 1
    assert (
        spark.read.parquet(*mention_counts.inputFiles()).count() == n_articles + n_names
    )


def test_count_unlinked_mentions_builds_short_and_long_ngrams_once_each(spark):
    articles = make_stored_articles(
        spark, [("A", "Ka de Vila Bo do Sul, [[Ka|Ka de Vila Bo do Sul]], [[Ka]] e Ka")]
    )
    mention_counts = count_unlinked_mentions(
        articles,
        make_df(spark, "iri string, cls string", [(iri("Ka"), "Person")]),
        ENTITY_CLASSES,
    )
    assert get_executed_plan(mention_counts).count("array_join(slice(tokens") == 2


def test_annotate_unlinked_mentions_marks_every_mention_and_preserves_text(
    spark, snapshot, duck
):
    closing_pattern = r"\|(?:Person|Place|Organisation)\]>"

    def strip_annotations(articles):
        return {
            row.article_id: [
                re.sub(rf"{closing_pattern}|[<\[]", "", gap) for gap in row.gaps
            ]
            for row in articles
        }

    plan = build_full_plan(spark, snapshot)
    annotated_rows = annotate_unlinked_mentions(
        plan.stored, plan.knowledge.winners, ENTITY_CLASSES
    ).collect()
    assert strip_annotations(annotated_rows) == strip_annotations(plan.stored.collect())
    n_annotations = sum(
        len(re.findall(closing_pattern, gap))
        for row in annotated_rows
        for gap in row.gaps
    )
    assert [(n_annotations,)] == duck.sql(
        f"SELECT sum(n_repeats) FROM ({REPEAT_MENTIONS})"
    ).fetchall()


def test_tagging_unlinked_mentions_adds_sentences_to_the_same_articles(
    spark, data_folder
):
    folder = str(data_folder / "sf0.001")
    enriched_rows = corpus_with_repeats(spark, folder).collect()
    baseline_rows = connect_duckdb(folder).sql(CORPUS_ALL_SENTENCES).fetchall()
    assert {row[0] for row in enriched_rows} == {row[0] for row in baseline_rows}
    assert len(enriched_rows) > len(baseline_rows)


def test_link_rates_avoid_higher_order_functions_and_prune_link_targets(
    spark, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    articles = make_df(
        spark,
        "title string, body string",
        [("A", "[[Vila Bo]] e [[Ka|Vila Bo]]"), ("B", "Vila Bo Vila")],
    )
    plan = CorpusPlan(
        materialize(articles), make_knowledge_base(spark), EDITION, filter_pages=False
    )
    rates = compute_link_rates(
        plan.stored, make_df(spark, "name string, cls string", [("Vila Bo", "Place")])
    )
    assert to_multiset(rates) == to_multiset([("Vila Bo", 1, 2, 0.5)])
    executed_plan = get_executed_plan(rates)
    assert "lambdafunction" not in executed_plan and "instance" not in executed_plan


def test_link_rates_reuse_ngrams_and_dictionary_across_joins(spark, configure):
    configure(LARGE_TABLE_SETTINGS)
    articles = make_stored_articles(spark, [("A", "Ka de Vila Bo do Sul e [[Ka]]")])
    dictionary = make_df(
        spark,
        "name string, cls string",
        [("Ka", "Person"), ("Ka de Vila Bo do Sul", "Place")],
    )
    executed_plan = get_executed_plan(compute_link_rates(articles, dictionary))
    assert (
        count_scans(executed_plan, "tokens"),
        count_scans(executed_plan, "name"),
        count_scans(executed_plan, "iri"),
    ) == (1, 3, 1)
    assert executed_plan.count("array_join(slice(tokens") == 2


def test_link_rates_handle_edge_case_articles(spark):
    ka_link = ("Ka", "ka")
    rows = [
        *[("A", ["Ka e ", " e ", ""], [ka_link, (" Ka ", None)])] * 2,
        ("A", ["Ka em Vila Bo"], []),
        ("B", ["os ", "s"], [ka_link]),
        ("C", ["Ka Ka ", "", ""], [(None, "ka"), (" ", "ka")]),
        ("D", None, [("Vila  Bo", "bo")]),
        ("E", None, None),
        (None, ["", " Bo"], [ka_link]),
        (None, ["Ka"], []),
    ]
    names = [
        ("Ka", "Person"),
        ("Ka", "Place"),
        ("Vila Bo", None),
        ("Bo", "Place"),
        ("Lu", "Place"),
        (None, "Place"),
    ]
    dictionary = make_df(spark, "name string, cls string", names)
    rates = compute_link_rates(make_split_articles(spark, rows), dictionary)
    assert to_multiset(rates) == to_multiset(
        [("Ka", 3, 4, 0.75), ("Vila Bo", 1, 2, 0.5), ("Bo", 0, 2, 0.0)]
    )
    assert compute_link_rates(make_split_articles(spark, []), dictionary).isEmpty()
