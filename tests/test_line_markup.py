"""Tests that compare line-based markup rewriting with a multiline regex reference implementation."""

import random
import re

from pyspark.sql.functions import col

from linkloom.functions.markup import _CELL_START, HEADINGS_AND_LISTS, flatten_tables
from linkloom.storage.scratch import materialize
from tests.helpers import to_multiset, get_executed_plan, make_df


def by_patterns(text):
    def flatten_cells(line_match):
        return re.sub(_CELL_START, " ", "||" + (line_match[1] or ""))[1:]

    stripped = re.sub(r"(?m)^(?:=.*=[ \t\r]*$|[*#:;]+)", "", text)
    return (
        text,
        stripped,
        re.sub(r"(?m)^(?:(?:\{\||\|[}-]).*|(?:\|\+|[|!])(.*))", flatten_cells, text),
    )


def test_line_rewrites_match_reference_without_using_multiline_regex(spark):
    # Generate random malformed markup.
    rng, text = random.Random(7), col("text")
    texts = [
        "".join(rng.choices("\n\n\n==||!{}+-*#:; \r\x85aé", k=rng.randint(0, 14)))
        for _ in range(3000)
    ]
    input_df = materialize(
        make_df(spark, "text string", [(body,) for body in (*texts, None)])
    )
    rewritten_df = input_df.select(
        text,
        HEADINGS_AND_LISTS[0](text).alias("bare"),
        flatten_tables(text).alias("flat"),
    )
    assert to_multiset(rewritten_df) == to_multiset(
        [*map(by_patterns, texts), (None, None, None)]
    )
    assert "(?m" not in get_executed_plan(rewritten_df)
