"""Tests for the basic markup grammar and title-to-IRI conversion. All malformed markup is synthetic."""

import pandas as pd
import pytest
from pyspark.sql.functions import pandas_udf, upper

from linkloom.edition import Edition
from linkloom.functions import markup
from linkloom.functions.titles import title_iri
from linkloom.operators.articles import (
    filter_content_articles,
    split_at_links,
    on_body,
    make_title_step,
    convert_to_plain_text,
    transform_articles,
)
from tests.helpers import EDITION, to_multiset, apply_steps, evaluate_on_text, make_df
from tests.odd_rows import iri

ARTICLE_SCHEMA = "title string, body string"

STEP_CASES = {
    "blocks": (
        markup.BLOCKS,
        {
            "a<!-- <ref> -->b</ref>": "ab</ref>",
            'a<ref name="x"/>b<ref>\nc</ref>d': "a b d",
            "<references/><REF>x</REF>": "<references/><REF>x</REF>",
            "a<source lang=c>x</source>b<math>y</math>c": "aSource code.bmath expressionc",
            "<math>a</math> <math>b": "math expression <math>b",
            "<!-->a": "<!-->a",
        },
    ),
    "images": (
        markup.IMAGES,
        {
            "a[[FICHEIRO:x.jpg|thumb|de\n[[B]] e [[C|d]]]]e": "ae",
            "[[File:x [y] z]]": "[[File:x [y] z]]",
        },
    ),
    "templates": (
        markup.TEMPLATES,
        {"a {{b\n}} c": "a  c", "{{a{{b}}c}} d": "c}} d", "x {{a {{b": "x a {{b"},
    ),
    "headings and lists": (
        markup.HEADINGS_AND_LISTS,
        {
            "== [[A]] == \r\n** a\n * b\n=": "\n a\n * b\n=",
            "a\r*b": "a\r*b",
            "#redirect [[B]]": "redirect [[B]]",
        },
    ),
    "tables": (
        markup.TABLES,
        {
            "{| x\n|+ t\n! a !! b\n|-\n|w=1|a||[[B|c]]\n|}\nx|y": "\n t\n a   b\n\na [[B|c]]\n\nx|y",
            "|a|||b": "a b",
        },
    ),
    "inline": (
        markup.INLINE,
        {
            "a<br\n/>b < 3 > '''c'''&nbsp;d'e&amp;": "a b < 3 >  c  d'e&amp;",
            "[http://a.example b c][https://a.example]": "b c",
        },
    ),
    "links": (
        [markup.mark_links(EDITION)],
        {
            "[[ Vila Bo | Bo ]]s": f" {{[Bo|{iri('Vila Bo')}]}} s",
            "[[a#b]][[|c]][[ | ]][[d": f" {{[a#b|{iri('a%23b')}]}}  {{[c|{iri('c')}]}} [[d",
        },
    ),
}


@pytest.mark.parametrize("name", STEP_CASES)
def test_markup_step_produces_expected_text(spark, name):
    steps, cases = STEP_CASES[name]
    cases = {**cases, None: None, "": ""}
    assert apply_steps(spark, steps, cases) == cases


@pytest.mark.parametrize(
    ("edition", "title", "expected"),
    [
        (
            Edition("pt"),
            "São Bo (vila) 100%?[x]",
            "http://pt.dbpedia.org/resource/São_Bo_(vila)_100%25%3F%5Bx%5D",
        ),
        (Edition("en"), "%20 a", "http://dbpedia.org/resource/%2520_a"),
        (
            Edition(""),
            '"#<>\\^`{|}$&',
            "http://dbpedia.org/resource/%22%23%3C%3E%5C%5E%60%7B%7C%7D$&",
        ),
    ],
)
def test_title_iri(spark, edition, title, expected):
    assert (
        evaluate_on_text(spark, lambda text: title_iri(text, edition), title)
        == expected
    )


def test_drops_redirects_before_and_after_plain_text_conversion(spark):
    rows = [
        ("Ka", "'''Ka''' vive em [[Vila Bo|'''Bo''']], sim.<ref>{{fonte}}</ref>"),
        ("Prosa", "Só prosa."),
        ("A", "#REDIRECT [[Ka]]"),
        ("B", "{{x}} #Redirect [[Ka]]"),
        ("C", "<!-- nada -->\n"),
        ("D", None),
    ]
    plain_df = convert_to_plain_text(
        filter_content_articles(make_df(spark, ARTICLE_SCHEMA, rows), EDITION), EDITION
    )
    assert to_multiset(plain_df) == to_multiset(
        [
            (iri("Ka"), f"Ka vive em {{[Bo|{iri('Vila Bo')}]}} , sim."),
            (iri("Prosa"), "Só prosa."),
        ]
    )


def test_redirect_keywords_are_configurable(spark):
    articles_df = make_df(spark, ARTICLE_SCHEMA, [("A", "#REDIRECIONAMENTO [[B]]")])
    assert filter_content_articles(articles_df, EDITION).count() == 1
    assert (
        filter_content_articles(
            articles_df, Edition("pt", redirect_keywords=("#REDIRECIONAMENTO",))
        ).count()
        == 0
    )


def test_large_article_with_unclosed_delimiters_is_not_truncated(spark):
    unclosed_markup = "<!-- {{ [[File: {[ a " * 20_000
    body = (
        "[[File:x|"
        + "a [[b]] " * 20_000
        + "]]<!-- -->"
        + "[[Ka]] e " * 20_000
        + unclosed_markup
        + "fim"
    )
    split_df = split_at_links(
        convert_to_plain_text(
            filter_content_articles(
                make_df(spark, ARTICLE_SCHEMA, [("A", body)]), EDITION
            ),
            EDITION,
        )
    )
    article = split_df.first()
    assert len(article.links) == 20_000
    assert article.gaps[-1].count("{[ a") == 20_000
    assert article.gaps[-1].endswith("fim")


def test_transform_articles_chains_builtin_steps_and_udfs(spark):
    @pandas_udf("string")
    def reverse(text: pd.Series) -> pd.Series:
        return text.str[::-1]

    articles_df = make_df(spark, ARTICLE_SCHEMA, [("a", "x}}t{{y"), ("b", None)])
    strip_templates = on_body(*markup.TEMPLATES)
    assert to_multiset(transform_articles(articles_df, [])) == to_multiset(articles_df)
    assert to_multiset(
        transform_articles(
            articles_df, [on_body(reverse), strip_templates, make_title_step(upper)]
        )
    ) == to_multiset([("A", "yx"), ("B", None)])
    assert to_multiset(
        transform_articles(
            articles_df, [strip_templates, lambda title, body: (body, title)]
        )
    ) == to_multiset([("x}}ty", "a"), (None, "b")])
