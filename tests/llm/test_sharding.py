"""Tests for sharding by histogram sort."""

from itertools import accumulate, groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from linkloom.llm.mixing import cyclic_weights, mix_sources
from linkloom.llm.sharding import shard_documents, write_shards
from tests.helpers import to_multiset, get_executed_plan
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_prose

ROWS = [
    (n**3 - 5000, make_prose(n, 1 + n % 40), make_prose(n, 2)[: n % 9])
    for n in range(3000)
] + EDGE_CASE_ROWS


def check_and_collect_shards(sharded_df, shards, tolerance=0.001):
    """Assert that slots are contiguous and shard boundaries are near their ideal byte offsets; return the sorted rows."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    shard_sizes = [0] * shards
    for shard, shard_rows in groupby(rows, lambda row: row.shard):
        for slot, row in enumerate(shard_rows):
            assert row.slot == slot
            shard_sizes[shard] += row.size
    target_size = sum(shard_sizes) / shards
    max_row_size = max(row.size for row in rows)
    for count, cumulative_size in enumerate(accumulate(shard_sizes), 1):
        assert (
            abs(cumulative_size - count * target_size)
            <= max(tolerance * target_size, max_row_size / 2) + 1e-6
        )
    return rows


def test_shards_are_balanced_by_bytes_regardless_of_partitioning(spark, configure):
    rows = check_and_collect_shards(shard_documents(documents(spark, ROWS), 7), 7)
    assert to_multiset(row[:3] for row in rows) == to_multiset(ROWS)
    assert all(row.size == len((row.text or "").encode()) + 16 for row in rows)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert to_multiset(
        shard_documents(
            documents(spark, ROWS[::-1]).repartition(5), 7, piece_bytes=9000
        )
    ) == to_multiset(rows)


@pytest.mark.parametrize("key", ["doc_id", "source"])
def test_skewed_keys_are_globally_sorted(spark, key):
    rows = check_and_collect_shards(
        shard_documents(documents(spark, ROWS), 5, col(key), piece_bytes=20_000), 5
    )
    assert rows == sorted(rows, key=lambda row: (row[key] is not None, row[key]))


def test_heavily_duplicated_row_is_split_across_shards(spark):
    assert (
        len(
            check_and_collect_shards(
                shard_documents(
                    documents(spark, ROWS + [(1, "x" * 90, None)] * 3000), 10
                ),
                10,
            )
        )
        == 6010
    )


@pytest.mark.parametrize("shards", [1, 40])
def test_handles_few_rows_with_one_oversized_text(spark, shards):
    assert (
        len(
            check_and_collect_shards(
                shard_documents(
                    documents(spark, [*EDGE_CASE_ROWS, (1, "é" * 2_000_000)]), shards
                ),
                shards,
            )
        )
        == 11
    )


def test_shuffles_once_and_sorts_each_shard_across_multiple_tasks(spark):
    sharded_df = shard_documents(documents(spark, ROWS), 2, piece_bytes=20_000)
    plan = get_executed_plan(sharded_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan
    partition_stats = (
        sharded_df.groupBy(spark_partition_id())
        .agg(F.sum("size"), F.max("slot"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) <= 30_000


def test_written_shards_preserve_slot_order(spark, tmp_path):
    write_shards(
        shard_documents(documents(spark, ROWS), 3, piece_bytes=30_000),
        str(tmp_path / "shards"),
    )
    total_rows = 0
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))
        total_rows += len(slots)
    assert total_rows == len(ROWS)


def test_sharding_mix_by_position_preserves_source_proportions_per_shard(spark):
    docs_df = documents(spark, [(n, "w " * 10, "ab"[n % 2]) for n in range(2000)])
    mix = mix_sources(docs_df, cyclic_weights(docs_df, (3, 1)))
    sharded_rows = check_and_collect_shards(
        shard_documents(mix.documents(), 5, key=col("position")), 5
    )
    assert [row.position for row in sharded_rows] == list(range(0, 20_000, 10))
    for _, shard_rows in groupby(sharded_rows, lambda row: row.shard):
        assert sum(row.source == "a" for row in shard_rows) == pytest.approx(300, abs=2)
