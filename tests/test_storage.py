"""Tests for atomic folder writes, scratch tables and keyed tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from linkloom.storage.keyed_table import KeyedTable
from linkloom.storage.outputs import append_batch, read_batches, read_or_build_stage
from linkloom.storage.scratch import (
    IterationCheckpoint,
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from tests.helpers import to_multiset, make_df

SCHEMA = "key string, n bigint"


def first_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_failed_write_leaves_no_partial_output(spark, folder, tmp_path):
    def write_then_fail(path):
        spark.range(3).write.parquet(path)
        raise OSError

    with pytest.raises(OSError):
        (folder / "result").publish(write_then_fail)
    assert list(tmp_path.iterdir()) == []


def test_completed_stage_is_not_rebuilt(spark, folder):
    read_or_build_stage(folder / "stage", lambda: spark.range(3))
    assert read_or_build_stage(folder / "stage", pytest.fail).count() == 3


def test_append_batch_is_idempotent(spark, folder):
    assert read_batches(folder / "log", "id bigint").count() == 0
    for batch_id, size in (("a", 2), ("a", 5), ("b", 1)):
        append_batch(spark.range(size), folder / "log", batch_id)
    assert read_batches(folder / "log", "id bigint").count() == 3


def test_scratch_tables_use_checkpoint_folder_and_are_deleted_on_scope_exit(spark):
    outer_file = first_file(materialize(spark.range(2)))
    with scratch_scope():
        inner_file = first_file(materialize(spark.range(2)))
        assert inner_file.exists() and inner_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert outer_file.exists() and not inner_file.exists()


def test_iteration_checkpoint_deletes_previous_state(spark):
    checkpoint = IterationCheckpoint(spark.range(2))
    previous_file = first_file(checkpoint.rows)
    checkpoint.advance(checkpoint.rows.selectExpr("id + 5 AS id"))
    assert (
        to_multiset(checkpoint.rows) == to_multiset([(5,), (6,)])
        and not previous_file.exists()
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_keyed_table_upserts_and_deletes(spark, folder):
    table = KeyedTable(folder, SCHEMA, ["key"])
    original = [("a", 1), ("a", 1), ("b", 2), ("c", 3)]
    table.create(make_df(spark, SCHEMA, original))
    table.replace(
        "1",
        make_df(spark, SCHEMA, [("b", 4), ("b", 5), ("d", 6)]),
        make_df(spark, "key string", ["b", "c"]),
    )
    table.replace("2", make_df(spark, SCHEMA, [("d", 7)]))
    table.replace("1", make_df(spark, SCHEMA, [("a", 0)]))
    expected = to_multiset([("a", 1), ("a", 1), ("b", 4), ("b", 5), ("d", 7)])
    assert to_multiset(table.read()) == expected

    table.compact()
    assert to_multiset(table.read()) == expected and table.has_batch("1")
    assert to_multiset(table.read_original()) == to_multiset(original)
    with pytest.raises(FileExistsError):
        table.create(make_df(spark, SCHEMA, []))


def test_counts_are_added_once_per_batch_across_compactions(spark, folder):
    table = KeyedTable(folder, SCHEMA, ["key"], max_change_folders=2)
    for batch_id in ("0", "1", "1", "2"):
        table.add(batch_id, make_df(spark, SCHEMA, [("all", 1), (batch_id, 10)]))
    assert to_multiset(table.read()) == to_multiset(
        [("all", 3), ("0", 10), ("1", 10), ("2", 10)]
    )
    assert [name.split("-", 3)[3] for name in folder.children()] == [
        "batch-0",
        "batch-1",
        "base",
        "batch-2",
    ]


def test_single_key_lookup_reads_one_bucket(spark, folder):
    table = KeyedTable.fixed(
        folder, spark.range(1000).selectExpr("string(id) AS key", "id AS n"), "key"
    )
    matched_df = table.read(make_df(spark, "key string", [("7",)]))
    assert to_multiset(matched_df) == to_multiset([("7", 7)])
    assert [
        len({Path(file).parent for file in df.inputFiles()})
        for df in (matched_df, table.read())
    ] == [1, 8]


def test_compaction_bounds_folder_count_without_rewriting_large_base(spark, folder):
    table = KeyedTable(folder, SCHEMA, ["key"], max_change_folders=8)
    table.create(
        spark.range(50_000).selectExpr("string(id) AS key", "xxhash64(id) AS n")
    )
    base_files, expected = set(table.read().inputFiles()), {}
    for batch_id in range(100):
        upserted_key = str(batch_id % 30)
        deleted_key = str(batch_id * 7 % 30 + 15)
        table.replace(
            str(batch_id),
            make_df(spark, SCHEMA, [(upserted_key, batch_id)]),
            make_df(spark, "key string", [(deleted_key,)]),
        )
        expected |= {deleted_key: None, upserted_key: batch_id}
        assert len(folder.children()) <= 1 + 8 + 8
    assert base_files <= set(table.read().inputFiles())
    assert to_multiset(table.read().filter("int(key) < 45")) == to_multiset(
        row for row in expected.items() if row[1] is not None
    )
    reopened_table = KeyedTable(folder, SCHEMA, ["key"])
    assert all(
        reopened_table.has_batch(str(batch_id)) for batch_id in range(100)
    ) and not reopened_table.has_batch("100")


def test_superseded_folders_from_previous_run_are_listed_but_not_deleted(spark, folder):
    KeyedTable(folder, SCHEMA, ["key"]).replace("1", make_df(spark, SCHEMA, [("a", 1)]))
    table = KeyedTable(folder, SCHEMA, ["key"])
    for _ in range(3):
        table.compact()
    assert table.superseded()[0].path.endswith("batch-1") and to_multiset(
        table.read()
    ) == to_multiset([("a", 1)])
