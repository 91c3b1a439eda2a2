"""Tests for range-partitioned running totals against a sequential prefix sum."""

from itertools import accumulate

from pyspark.sql.functions import col

from linkloom.llm.running_totals import (
    assign_sorted_ranges,
    with_group_running_total,
    with_running_total,
)
from tests.helpers import make_df

SCHEMA = "kind string, id long, size long"
ROWS = [("tied" if n % 10 else "rare", n, n % 7) for n in range(4000)]


def expected_running_totals(rows):
    sorted_rows = sorted(rows)
    return dict(
        zip(
            (row[1] for row in sorted_rows),
            accumulate((row[2] for row in sorted_rows), initial=0),
        )
    )


def test_running_total_accumulates_across_partitions(spark):
    totals_df = with_running_total(
        make_df(spark, SCHEMA, ROWS).repartition(5), ["kind", "id"]
    )
    assert dict(totals_df.select("id", "before").collect()) == expected_running_totals(
        ROWS
    )
    assert with_running_total(make_df(spark, SCHEMA, []), ["kind", "id"]).isEmpty()


def test_running_total_resets_for_each_group(spark):
    totals_df = with_group_running_total(
        make_df(spark, SCHEMA, ROWS), "kind", col("id") / len(ROWS), ["id"]
    )
    expected = expected_running_totals(ROWS[::10]) | expected_running_totals(
        set(ROWS) - set(ROWS[::10])
    )
    assert dict(totals_df.select("id", "before").collect()) == expected


def test_skewed_leading_sort_key_is_spread_across_ranges(spark):
    range_counts_df = (
        assign_sorted_ranges(make_df(spark, SCHEMA, ROWS), ["kind", "id"])
        .groupBy("range")
        .count()
    )
    assert max(row["count"] for row in range_counts_df.collect()) < len(ROWS) / 4
