"""Tests for recompression and substring deduplication against brute-force window counts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm.batches import hash_words
from linkloom.llm.recompression import select_anchors
from linkloom.llm.rows import WORD
from linkloom.llm.substring_dedup import remove_repeated_passages
from linkloom.storage.scratch import materialize
from tests.helpers import get_executed_plan
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_prose

PERIODS = st.tuples(st.text("abc", min_size=1, max_size=25), st.integers(1, 12))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(PERIODS, min_size=1, max_size=5),
    st.text("abcd", max_size=9),
    st.sampled_from([1, 2, 10, 20, 35, 60]),
)
def test_identical_windows_get_same_anchor_signature_in_distinct_rows(
    periods, separator, window
):
    passage = "".join(unit * repeats for unit, repeats in periods)
    text = passage + separator + passage[len(separator) :]
    starts = np.arange(max(len(text) - window + 1, 0))
    anchors = select_anchors(
        hash_words([[letter.encode() for letter in text]]), starts, window
    )
    anchors_by_window = defaultdict(list)
    covered_starts = []
    for row, (signature, first, last) in enumerate(zip(*anchors)):
        for start in range(first, last + 1):
            anchors_by_window[text[start : start + window]].append((signature, row))
            covered_starts.append(start)
    assert sorted(covered_starts) == starts.tolist()
    for occurrences in anchors_by_window.values():
        signatures, rows = zip(*occurrences)
        assert len(set(signatures)) == 1 and len(set(rows)) == len(rows)


def test_prose_anchors_are_sparse_and_rarely_collide():
    signatures, _, _ = select_anchors(
        hash_words([make_prose(1, 200_000).encode().split()]),
        np.arange(200_000 - 34),
        35,
    )
    assert len(signatures) < 200_000 / 9
    assert len(set(signatures)) > 0.999 * len(signatures)


@pytest.mark.parametrize("window", [1, 5, 35])
def test_removed_passages_match_brute_force(spark, window):
    rng = random.Random(window)
    shared_passages = [make_prose(-size, size) for size in (34, 35, 36, 80)]
    passages = [
        *shared_passages,
        "la " * 34,
        "lo " * 35,
        "li " * 36,
        "ping pong " * 18,
        "tic tac toe " * 13,
    ]
    rows = [
        (
            n,
            " ".join(
                [make_prose(n, n % 50), *rng.sample(shared_passages, n % 3), f"end{n}"]
            ),
        )
        for n in range(200)
    ]
    rows += [(300 + n, f"a{n} {passage} z{n}") for n, passage in enumerate(passages)]
    rows += [*EDGE_CASE_ROWS, *[(400, make_prose(400, 60))] * 2]
    rows += [
        (
            401,
            f"{make_prose(401, 40)}\n\t{make_prose(402, 150_000)} {make_prose(401, 40)}",
        )
    ]
    passage_words = make_prose(403, 40).split()
    rows += [
        (402, " ".join(passage_words[:20])),
        (403, " ".join(passage_words[20:])),
        (404, " ".join(passage_words)),
    ]

    def extract_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    ngram_counts = Counter(
        ngram
        for row in rows
        for ngram in extract_ngrams(re.findall(WORD, row[1] or ""))
    )
    result = remove_repeated_passages(
        documents(spark, rows).repartition(4), window
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        words = re.findall(WORD, row.text or "")
        expected_removed = {
            i + offset
            for i, ngram in enumerate(extract_ngrams(words))
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        assert (row.n_words, row.n_removed) == (len(words), len(expected_removed))
        assert {
            position for start, end in row.removed for position in range(start, end)
        } == expected_removed
        assert re.findall(WORD, row.kept_text) == [
            word
            for position, word in enumerate(words)
            if position not in expected_removed
        ]


def test_detects_repeated_passage_at_any_offset_in_long_text(spark):
    words = [f"w{n}" for n in range(300_000)]
    starts = [0, 2**17 - 20, 2**18 - 1, len(words) - 40]
    rows = [
        (-1, " ".join(words)),
        *((start, " ".join(words[start : start + 40])) for start in starts),
    ]
    removed_spans = dict(
        remove_repeated_passages(documents(spark, rows))
        .select("doc_id", "removed")
        .collect()
    )
    assert removed_spans == {
        -1: [(start, start + 40) for start in starts]
    } | dict.fromkeys(starts, [(0, 40)])


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = documents(
        spark,
        [
            (1, " Title\n\nx y\tz  rest\n"),
            (2, "so x y z"),
            (3, " as\tit  is\n"),
            (4, None),
        ],
    )
    kept_text_by_id = dict(
        remove_repeated_passages(docs_df, 3).select("doc_id", "kept_text").collect()
    )
    assert kept_text_by_id == {
        1: " Title\n\nrest\n",
        2: "so ",
        3: " as\tit  is\n",
        4: "",
    }


def test_texts_are_shuffled_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = materialize(
        documents(
            spark, [(n, f"{make_prose(0, 60)} {make_prose(n, 60)}") for n in range(200)]
        )
    )
    assert re.search(
        r"ReusedExchange \[input:doc_id#",
        get_executed_plan(remove_repeated_passages(docs_df)),
    )
