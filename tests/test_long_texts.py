"""Performance tests on synthetic pathological pages that would take hours if any text step were quadratic."""

import time

import pytest
from linkloom.functions.markup import basic_grammar
from linkloom.operators.articles import (
    filter_content_articles,
    split_at_links,
    convert_to_plain_text,
)
from linkloom.operators.matching import match_names
from linkloom.storage.scratch import materialize
from tests.helpers import EDITION, make_df

PAGE_BYTES = 2_000_000
TIME_LIMIT = 60


@pytest.fixture(autouse=True)
def within_time_limit():
    start = time.monotonic()
    yield
    assert time.monotonic() - start < TIME_LIMIT


@pytest.mark.parametrize("grammar", [basic_grammar])
def test_handles_repeated_unclosed_delimiters(spark, grammar):
    fragments = [
        "{[0]} ",
        "<ref a ",
        "<math x ",
        "{{ ",
        "[[a| [",
        "[[File: ",
        "[http://a ",
    ]
    rows = [
        (
            fragment,
            f"[[Ka]] <br/> {fragment * (PAGE_BYTES // len(fragment))} </ref> </math> fim",
        )
        for fragment in fragments
    ]
    articles_df = materialize(make_df(spark, "title string, body string", rows))
    split_articles = split_at_links(
        convert_to_plain_text(
            filter_content_articles(articles_df, EDITION), EDITION, grammar
        )
    ).collect()
    assert len(split_articles) == len(fragments)
    for article in split_articles:
        assert [link.form for link in article.links] == ["Ka"] and article.gaps[
            -1
        ].endswith("fim")


def test_matches_long_sequence_of_overlapping_names(spark):
    docs_df = materialize(
        make_df(spark, "id int, tokens array<string>", [(1, ["a"] * 400_001)])
    )
    dictionary_df = make_df(
        spark, "name string, cls string", [("a a", "Place"), ("a a a", "Place")]
    )
    matches_df = match_names(docs_df, dictionary_df, "id").selectExpr(
        "token_no % 3", "n_tokens"
    )
    assert sorted(matches_df.groupBy(*matches_df.columns).count().collect()) == [
        (1, 2, 1),
        (1, 3, 133_333),
    ]
