"""Tests for the queries and the corpus pipeline, using a Parquet corpus with edge-case rows added."""

import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from linkloom.llm import queries, queries_sql, recipe
from linkloom.storage.scratch import materialize, get_checkpoint_folder
from tests.helpers import assert_matches_sql, to_multiset
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_toxic_text,
    make_prose,
    with_clashing_columns,
)
from tests.llm.test_simhash import reference_duplicate_groups, reference_fingerprint


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def copy_corpus(source, target, **changes):
    for name in ("documents", "labels", "benchmark", "pages"):
        table = pq.read_table(f"{source}/{name}.parquet")
        rows = changes.get(name, list)(table.to_pylist())
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), f"{target}/{name}.parquet"
        )
    return str(target)


def stored(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def corpus(data_folder, tmp_path_factory):
    edge_case_docs = [
        dict(zip(("doc_id", "text", "source"), row)) for row in EDGE_CASE_ROWS
    ]
    changes = {
        name: lambda rows: [*rows, rows[0], {}]
        for name in ("labels", "benchmark", "pages")
    }
    target = tmp_path_factory.mktemp("corpus")
    return copy_corpus(
        data_folder / "sf0.01",
        target,
        documents=lambda rows: rows + edge_case_docs,
        **changes,
    )


@pytest.fixture(scope="module")
def database(corpus):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'")
    return connection


def test_repeated_passages_match_sql(spark, corpus, database):
    assert_matches_sql(
        queries.repeated_passages(spark, corpus),
        database,
        queries_sql.REPEATED_PASSAGES,
    )


def test_quality_verdicts_match_sql_and_held_out_labels(spark, corpus, database):
    verdicts_df = materialize(queries.quality_verdicts(spark, corpus))
    assert_matches_sql(
        verdicts_df.drop("kept", "probability"), database, queries_sql.TEXT_STATISTICS
    )
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in stored(corpus, "labels")
        if is_held_out(row["doc_id"])
    }
    passed_rows = verdicts_df.filter("NOT base_failed").collect()
    is_correct = [
        row.kept == true_labels[row.doc_id]
        for row in passed_rows
        if row.doc_id in true_labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


@pytest.mark.parametrize(
    "query, label, threshold",
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_scores_are_accurate_on_held_out_labels_without_leakage(
    spark, corpus, tmp_path, query, label, threshold
):
    scored_rows = query(spark, corpus).collect()
    for row in scored_rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        assert row.held_out == is_held_out(row.doc_id)
    true_labels = {row["doc_id"]: row[label] for row in stored(corpus, "labels")}
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in true_labels
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.95 * confusion_matrix.total()
    )

    def flip_held_out_labels(rows):
        return [
            row | {label: 1 - row[label]} if is_held_out(row["doc_id"]) else row
            for row in rows
        ]

    assert to_multiset(
        query(spark, copy_corpus(corpus, tmp_path, labels=flip_held_out_labels))
    ) == to_multiset(scored_rows)


def test_near_duplicates_match_brute_force(spark, corpus):
    fingerprints = [
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in stored(corpus, "documents")
    ]
    group_by_fingerprint = reference_duplicate_groups(
        [value for _, value in fingerprints], 4
    )
    min_id_by_group = {}
    for doc_id, value in sorted(pair for pair in fingerprints if pair[0] is not None):
        min_id_by_group.setdefault(group_by_fingerprint[value], doc_id)
    expected = [
        (
            doc_id,
            f"{value % 2**64:016x}",
            min_id_by_group.get(group_by_fingerprint[value]),
        )
        for doc_id, value in fingerprints
    ]
    assert to_multiset(queries.near_duplicates(spark, corpus)) == to_multiset(expected)


def test_benchmark_overlaps_flag_documents_containing_a_benchmark_item(spark, corpus):
    def normalise(text):
        return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))

    items = [
        normalise(row["text"]) for row in stored(corpus, "benchmark") if row["text"]
    ]
    texts = [
        (row["doc_id"], normalise(row["text"])) for row in stored(corpus, "documents")
    ]
    exact_match_ids = {
        doc_id for doc_id, text in texts if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_overlaps(spark, corpus).collect()
        if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )


def test_url_verdicts_block_gambling_hosts_and_allow_most_others(spark, corpus):
    model_verdicts = (
        queries.url_verdicts(spark, corpus).filter("rule IS NULL").collect()
    )
    assert {
        row.verdict for row in model_verdicts if re.search("casino|bets", row.host)
    } == {"block"}
    assert sum(row.verdict == "allow" for row in model_verdicts) > 0.8 * len(
        model_verdicts
    )


def test_mixed_word_counts_are_close_to_source_targets(spark, corpus):
    rows = queries.mixed_words(spark, corpus).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert all(
            row.taken <= 2 * row.size and target <= 2 * row.source_size
            for row in source_rows
        )


def test_shard_slots_include_sizes_and_checksums(spark, corpus):
    rows = queries.shard_slots(spark, corpus).collect()
    texts = [
        (row["doc_id"], (row["text"] or "").encode())
        for row in stored(corpus, "documents")
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes") for doc_id, text in texts
    )
    assert {row.shard for row in rows} == set(range(40))


def test_pipeline_applies_every_stage(spark, data_folder):
    folder = str(data_folder / "sf0.01")
    texts = {row["doc_id"]: row["text"] for row in stored(folder, "documents")}
    non_toxic_ids = sorted(
        row.doc_id
        for row in queries.toxicity_scores(spark, folder)
        .filter("predicted = 0")
        .collect()
    )
    fingerprints = {
        doc_id: reference_fingerprint(texts[doc_id]) for doc_id in non_toxic_ids
    }
    group_by_fingerprint = reference_duplicate_groups(fingerprints.values(), 4)
    deduplicated_ids = set(
        {
            group_by_fingerprint[fingerprints[doc_id]]: doc_id
            for doc_id in reversed(non_toxic_ids)
        }.values()
    )
    clean_ids = deduplicated_ids - {
        row.doc_id
        for row in queries.benchmark_overlaps(spark, folder)
        .filter("contaminated")
        .collect()
    }
    assert (
        len(texts)
        > len(non_toxic_ids)
        > len(deduplicated_ids)
        > len(clean_ids)
        > 0.7 * len(texts)
    )
    docs_df = recipe.read(spark, folder, "documents")
    usage = (
        recipe.plan_source_mix(docs_df.filter(docs_df.doc_id.isin(clean_ids)))
        .usage()
        .collect()
    )

    sharded_rows = corpus_pipeline.run(spark, folder).collect()
    assert Counter(row.doc_id for row in sharded_rows) == +Counter(
        {row.doc_id: row.taken // row.size for row in usage}
    )
    assert all(row.text == texts[row.doc_id] for row in sharded_rows)
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)


def test_toxicity_stage_handles_severe_class_imbalance(spark, tmp_path):
    ids = [
        row.id
        for row in spark.sql(
            "SELECT id FROM range(65400) ORDER BY xxhash64(id) DESC"
        ).collect()
    ]
    texts = [
        make_prose(n, 120) if n % 5 else make_toxic_text(n, 120) for n in range(400)
    ] + ["ba de"] * 65_000
    toxic_labels = [int(n < 400 and n % 5 == 0) for n in range(len(ids))]
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": toxic_labels}), tmp_path / "labels.parquet"
    )
    input_df = documents(
        spark, [(1, make_prose(5000, 120)), (2, make_toxic_text(5001, 120))]
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.toxicity(spark, input_df, str(tmp_path)).collect()
    ] == [1]


def test_pipeline_writes_shards_and_cleans_up_checkpoints(spark, data_folder, tmp_path):
    checkpoints_before = get_checkpoint_folder(spark).children()
    corpus_pipeline.write(spark, str(data_folder / "sf0.001"), str(tmp_path / "shards"))
    assert get_checkpoint_folder(spark).children() == checkpoints_before
    assert spark.read.parquet(str(tmp_path / "shards")).filter("slot = 0").count() == 40
    with pytest.raises(FileExistsError):
        corpus_pipeline.write(
            spark, str(data_folder / "sf0.001"), str(tmp_path / "shards")
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_clashing_columns_and_empty_input(
    spark, corpus, name, stage
):
    input_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (1, "the and of to " * 100_000, "long")])
    )
    result_df = materialize(stage(spark, input_df, corpus))
    assert result_df.count() == {"simhash_near_dedup": 7, "source_mixing": 13}.get(
        name, 11
    )
    assert name == "sharding" or result_df.columns == input_df.columns
    assert stage(spark, input_df.limit(0), corpus).collect() == []
