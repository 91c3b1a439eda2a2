"""Tests for the streaming jobs. Each job crashes after writing its first micro-batch, before Spark commits it."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linkloom.sources import feeds
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming.edits import MentionCountsJob, NewNamesJob, SentenceFeedJob
from linkloom.streaming.knowledge import EntityClassesJob, SelectedPagesJob
from tests.feeds import timestamp_at, make_edit, make_type_change
from tests.helpers import (
    EDITION,
    address_line,
    make_arrow_table,
    to_multiset,
    edge_line,
    make_df,
    make_knowledge_base,
    type_line,
)
from tests.odd_rows import iri

FIRST_EDIT = make_edit(1, 30, "A", "Em [[Bo]] e [[Bo]]. Nada. Com [[Ka|Kã]].")
LATE_EDIT = make_edit(2, 2, "A", "De [[Ka|Kã]].", delay=25)
EDITS = [
    [
        FIRST_EDIT,
        FIRST_EDIT,
        make_edit(3, 31, "A", "Só {x_1} e [[Nada]]."),
        make_edit(4, 32, "A", "[[Bo|apagado]]", "delete"),
    ],
    [
        FIRST_EDIT,
        LATE_EDIT,
        LATE_EDIT,
        make_edit(5, 33, "B", "Por [[Vila]].", delay=24),
        make_edit(6, 34, "C", "#REDIRECT [[Bo|r]]"),
    ],
]


@pytest.fixture
def knowledge(spark):
    return make_knowledge_base(
        spark,
        instance_types=[
            type_line("Bo", "Place"),
            type_line("Ka", "Person"),
            type_line("Ka", "Place"),
        ],
        redirects_transitive=[
            edge_line("Vila", "Bo"),
            edge_line("Dois", "Bo"),
            edge_line("Dois", "Ka"),
        ],
        wikipedia_links=[address_line("A"), address_line("B")],
    )


@pytest.fixture
def follow(spark, tmp_path, monkeypatch):
    """Return a function that runs a job over two input batches, with a crash and a restart in between."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_with_restart(job, open_stream, input_batches, table_name=None):
        def write_input_batch(index):
            if table_name:
                pq.write_table(
                    make_arrow_table(SCHEMAS[table_name], input_batches[index]),
                    input_dir / f"{index}.parquet",
                )
            else:
                (input_dir / f"{index}.ttl").write_text("\n".join(input_batches[index]))

        def apply_then_crash(batch_df, batch_id):
            type(job).apply(job, batch_df, batch_id)
            raise InterruptedError

        write_input_batch(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(job, "apply", apply_then_crash)
            job.catch_up(open_stream(spark, str(input_dir)))
        write_input_batch(1)
        job.catch_up(open_stream(spark, str(input_dir)))
        return job

    return run_with_restart


def test_sentences_are_emitted_exactly_once_per_revision(folder, knowledge, follow):
    job = follow(
        SentenceFeedJob(folder, knowledge, EDITION),
        feeds.edit_stream,
        EDITS,
        "article_edits",
    )
    assert to_multiset(job.read()) == to_multiset(
        [
            (1, 1, iri("A"), "Em { Bo_PLACE } e { Bo_PLACE } ."),
            (1, 3, iri("A"), "Com { Kã_PERSON } ."),
            (2, 1, iri("A"), "De { Kã_PERSON } ."),
            (5, 1, iri("B"), "Por { Vila_PLACE } ."),
        ]
    )


def test_daily_counts_route_late_revisions_to_side_output(
    spark, folder, knowledge, follow
):
    job = follow(
        MentionCountsJob(folder, knowledge, EDITION),
        feeds.edit_stream,
        EDITS,
        "article_edits",
    )
    assert to_multiset(job.read()) == to_multiset(
        [(date(2024, 3, 2), "Place", 3, 2), (date(2024, 3, 2), "Person", 1, 1)]
    )
    assert to_multiset(spark.read.parquet(job.late.path).drop("batch")) == to_multiset(
        [LATE_EDIT]
    )


def test_late_revision_backdates_first_seen_time_of_new_name(spark, folder, follow):
    articles = make_df(spark, SCHEMAS["articles"], [("X", "[[Bo]] [[Nada]] [[Ka]]")])
    job = follow(
        NewNamesJob(folder, articles, EDITION),
        feeds.edit_stream,
        EDITS,
        "article_edits",
    )
    assert to_multiset(job.read()) == to_multiset(
        [
            (iri("Ka"), "Kã", timestamp_at(2), 2),
            (iri("Vila"), "Vila", timestamp_at(33), 1),
        ]
    )
    state_dir = Path(folder.path, "checkpoint", "state")
    assert [operator.name for operator in state_dir.iterdir()] == [
        "0"
    ], "only revision numbers are kept as state"
    assert list(state_dir.rglob("*.changelog")) and not list(
        state_dir.rglob("*.delta")
    ), "and those in RocksDB"


def test_link_files_are_counted_exactly_once(spark, folder, knowledge, follow):
    files = [
        [
            edge_line("A", "Ka"),
            edge_line("A", "Ka"),
            edge_line("B", "Nada"),
            edge_line("C", "Bo"),
            "cut off",
        ],
        [edge_line("A", "Vila"), "# comment"],
    ]
    job = follow(SelectedPagesJob(folder, knowledge), feeds.line_stream, files)
    assert to_multiset(job.read()) == to_multiset([(iri("A"), 3)])
    assert to_multiset(
        spark.read.parquet(job.quarantine.path).select("line")
    ) == to_multiset([("cut off",)])


def test_removed_class_falls_back_to_next_and_redirects_track_all_targets(
    folder, knowledge, follow
):
    changes = [
        [
            make_type_change(1, 5, "remove", "Ka", "Person"),
            make_type_change(2, 5, "add", "Lu", "Person"),
        ],
        [
            make_type_change(3, 1, "add", "Ka", "Person"),
            make_type_change(4, 6, "remove", "Bo", "Place"),
        ],
    ]
    job = follow(
        EntityClassesJob(folder, knowledge),
        feeds.type_change_stream,
        changes,
        "type_changes",
    )
    assert to_multiset(job.changed()) == to_multiset(
        [
            (iri("Ka"), "Person", "Place"),
            (iri("Dois"), "Person", "Place"),
            (iri("Lu"), None, "Person"),
            (iri("Bo"), "Place", None),
            (iri("Vila"), "Place", None),
        ]
    )
