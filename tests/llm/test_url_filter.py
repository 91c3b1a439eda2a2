"""Tests for URL rules, word segmentation and the naive Bayes classifier. All hosts are fictitious."""

from collections import Counter
from itertools import product
from math import log

import pytest

from linkloom.llm.recipe import URL_RULES
from linkloom.llm.url_filter import UrlRule, filter_urls, segment_words
from linkloom.storage.scratch import materialize
from tests.helpers import get_executed_plan, make_df

COUNTS = {
    "best": 40,
    "casino": 5,
    "win": 9,
    "big": 30,
    "city": 50,
    "library": 20,
    "news": 60,
    "a": 200,
    "sin": 9,
}


def make_lexicon(spark, counts=COUNTS):
    return make_df(spark, "word string, count long", counts.items())


def pages(spark, urls):
    return make_df(spark, "page_id long, url string", enumerate(urls))


def all_segmentations(text):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        yield from ([text[:end], *rest] for rest in all_segmentations(text[end:]))


def test_viterbi_finds_most_likely_segmentation(spark):
    counts = {"a": 30, "ab": 11, "ba": 7, "abc": 2, "cab": 5, "bb": 1}
    texts = [
        "".join(letters)
        for length in (1, 4, 6)
        for letters in product("abc", repeat=length)
    ]

    def neg_log_likelihood(words):
        return -sum(
            log(counts.get(word, 10 ** -len(word)) / sum(counts.values()))
            for word in words
        )

    segmentations = dict(
        segment_words(
            make_df(spark, "run string", zip(texts)), make_lexicon(spark, counts)
        ).collect()
    )
    for text in texts:
        assert "".join(segmentations[text]) == text
        assert neg_log_likelihood(segmentations[text]) == pytest.approx(
            min(map(neg_log_likelihood, all_segmentations(text))), abs=1e-4
        )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.NET/en/1?x=/de/": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/#top": ("notexample.net", "/en/", "net/", "block"),
        "http://a.example.com/de/x://y": (
            "a.example.com",
            "/de/x://y",
            "example.com/de/",
            "block",
        ),
        "://org/fr/\nx": ("org", "/fr/\nx", "org/fr/", "allow"),
        "http://example.net?/": ("example.net", "", None),
        "http://Élan.planet:80/": ("Élan.planet:80", "/", None),
        "http://planet/": ("planet", "/", None),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://" + "citynews" * 20_000: ("citynews" * 20_000, "", None),
    }
    for row in filter_urls(
        pages(spark, cases), URL_RULES, make_lexicon(spark)
    ).collect():
        assert row[2 : 2 + len(cases[row.url])] == cases[row.url]


def test_log_odds_match_hand_computed_naive_bayes(spark):
    examples = [
        ("x://bestcasino/win", True),
        ("x://bigwin/win", True),
        ("x://citynews/best", False),
        (None, None),
    ]
    labelled_df = make_df(spark, "url string, blocked boolean", examples)
    unlabelled_df = pages(spark, ["x://casinowin/library", "x://bigcitynews"])
    results = sorted(
        filter_urls(
            unlabelled_df, [], make_lexicon(spark), labelled_df, smoothing=1
        ).collect()
    )
    assert [row.words for row in results] == [
        ["casino", "win", "library"],
        ["big", "city", "news"],
    ]
    assert [row.verdict for row in results] == ["block", "allow"]
    blocked_counts = Counter("best casino win big win win".split())
    allowed_counts = Counter("city news best".split())
    for row in results:
        ratios = [
            (blocked_counts[word] + 1) / 12 / ((allowed_counts[word] + 1) / 9)
            for word in row.words
            if word != "library"
        ]
        assert row.block_log_odds == pytest.approx(
            log(2) + sum(map(log, ratios)), abs=1e-4
        )


def test_block_terms_generalise_to_cooccurring_words_and_rules_take_precedence(spark):
    urls = [
        f"http://{host}.example/{n}"
        for host in ("bigcasinowin", "citynews", "citylibrary")
        for n in range(30)
    ]
    urls += [
        "http://bigwin.example/",
        "http://librarynews.example/",
        "http://bigcasinowin.example/help/",
    ]
    rules = [UrlRule("allow", "example", "/help/")]
    results = sorted(
        filter_urls(pages(spark, urls), rules, make_lexicon(spark)).collect()
    )
    assert [row.verdict for row in results] == ["block"] * 30 + ["allow"] * 60 + [
        "block",
        "allow",
        "allow",
    ]


def test_unused_columns_are_pruned(spark):
    pages_df = materialize(
        make_df(spark, "url string, html string", [("x://citynews", "<p>")])
    )
    assert "html" not in get_executed_plan(
        filter_urls(pages_df, [], make_lexicon(spark)).select("url", "verdict")
    )
