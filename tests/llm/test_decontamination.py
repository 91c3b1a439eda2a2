"""Tests for spaced-seed decontamination against a brute-force comparison of all window pairs."""

import random
import re
from itertools import combinations

import pytest

from linkloom.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    mark_contamination,
)
from tests.helpers import to_multiset, get_executed_plan, make_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_prose

ITEM = [f"t{n}" for n in range(13)]


def benchmark(spark, texts):
    return make_df(spark, "item_id long, text string", enumerate(texts))


def replace_words(words, positions):
    return " ".join(
        "other" if position in positions else word
        for position, word in enumerate(words)
    )


def brute_force_coverage(text, items):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    covered = set()
    for item in (item.split() for item in items if item and len(item.split()) >= 7):
        window_size, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 0)
        for start in range(len(tokens) - window_size + 1):
            for offset in range(len(item) - window_size + 1):
                if (
                    sum(
                        map(
                            str.__ne__,
                            tokens[start : start + window_size],
                            item[offset:],
                        )
                    )
                    <= max_mismatches
                ):
                    covered.update(range(start, start + window_size))
    return covered


def test_matches_up_to_two_substitutions_but_not_three(spark):
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    docs_df = documents(
        spark,
        [
            (len(positions), replace_words(ITEM, positions))
            for positions in substitutions
        ],
    )
    for row in mark_contamination(
        docs_df, benchmark(spark, [" ".join(ITEM)])
    ).collect():
        assert list(map(tuple, row.overlaps)) == (
            [(0, 13, 0, row.doc_id)] if row.doc_id < 3 else []
        )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**26])
def test_overlaps_match_brute_force(spark, configure, max_broadcast_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    items = [make_prose(500 + size, size) for size in (3, 7, 10, 13, 20, 40, 40)] + [
        "ba " * 15
    ]
    rows = list(EDGE_CASE_ROWS)
    for n in range(150):
        words = rng.choice(items).split()[rng.choice([0, 0, 2]) :]
        injected = replace_words(
            words, rng.sample(range(len(words)), rng.randrange(1 + len(words) // 3))
        )
        rows.append(
            (
                n,
                f"{make_prose(n, n % 3 * 9)} {injected.upper().replace(' ', ', ')}\n{make_prose(-n, n % 4 * 5)}",
                "web",
            )
        )
    items += [None, ""]
    marked_df = mark_contamination(
        documents(spark, rows),
        benchmark(spark, items),
        SpacedSeeds(),
        max_broadcast_bytes,
    )
    marked_rows = marked_df.collect()
    for row in marked_rows:
        expected = brute_force_coverage(row.text, items)
        assert {
            position
            for span in row.overlaps
            for position in range(span.start, span.end)
        } == expected
        assert (row.contaminated, row.overlap_tokens) == (bool(expected), len(expected))
    assert 40 < sum(
        row.contaminated for row in marked_rows
    ) < 130 and "Python" not in get_executed_plan(marked_df)


def test_detects_overlap_at_end_of_long_text_and_across_many_duplicates(spark):
    clean_rows = [(1, make_prose(1, 300_000), "web"), *EDGE_CASE_ROWS]
    rows = [
        *clean_rows,
        (2, f"{make_prose(1, 300_000)} {' '.join(ITEM)}"),
        *((n, " ".join(ITEM)) for n in range(10, 2000)),
    ]
    assert to_multiset(
        drop_contaminated(
            documents(spark, rows), benchmark(spark, [" ".join(ITEM)] * 500)
        )
    ) == to_multiset(clean_rows)
    assert drop_contaminated(
        documents(spark, rows), benchmark(spark, [])
    ).count() == len(rows)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("1111111",))
