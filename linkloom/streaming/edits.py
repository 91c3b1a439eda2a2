"""Streaming jobs that consume the page edit feed.

A revision may be redelivered at any time, so the stream is deduplicated on revision ID without a watermark.
The only streaming state is an eight-byte key per revision, stored in RocksDB.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit, to_date

from linkloom.edition import Edition
from linkloom.functions.sentences import SentenceRules
from linkloom.operators.annotation import annotate, extract_mentions, with_classes
from linkloom.operators.articles import (
    explode_article_links,
    filter_content_articles,
    split_at_links,
    convert_to_plain_text,
)
from linkloom.operators.changes import is_deletion
from linkloom.operators.joins import skew_join
from linkloom.operators.names import extract_alternative_names
from linkloom.operators.sentences import tag_articles, tagged_sentences
from linkloom.plans.knowledge import KnowledgeBase
from linkloom.storage.files import Folder
from linkloom.storage.keyed_table import KeyedTable
from linkloom.storage.outputs import append_batch, read_batches
from linkloom.storage.scratch import materialize
from linkloom.streaming.job import FeedJob


def _convert_articles(articles: DataFrame, edition: Edition) -> DataFrame:
    return split_at_links(
        convert_to_plain_text(filter_content_articles(articles, edition), edition)
    )


def _deduplicate_saved_revisions(feed: DataFrame) -> DataFrame:
    return feed.filter(~is_deletion()).dropDuplicates(["rev_id"])


class SentenceFeedJob(FeedJob):
    """Appends the tagged sentences of every saved revision to the ``sentences`` table."""

    def __init__(self, folder: Folder, knowledge: KnowledgeBase, edition: Edition):
        super().__init__(folder)
        self.winners = KeyedTable.fixed(folder / "winners", knowledge.winners, "iri")
        self.rules = SentenceRules(knowledge.classes)
        self.edition = edition
        self.sentences = folder / "sentences"

    def transform(self, feed: DataFrame) -> DataFrame:
        revisions = _deduplicate_saved_revisions(feed).select(
            col("rev_id").alias("article_id"), "title", "body"
        )
        return _convert_articles(revisions, self.edition)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        entity_classes = self.winners.read(
            batch_df.select(explode("links.instance").alias("iri"))
        )
        annotated = annotate(
            batch_df, entity_classes, pool_by_iri=False
        ).withColumnRenamed("article_id", "rev_id")
        append_batch(
            tagged_sentences(tag_articles(annotated, self.rules), self.rules),
            self.sentences,
            batch_id,
        )

    def read(self) -> DataFrame:
        return read_batches(
            self.sentences,
            "rev_id bigint, sentence_no int, iri string, sentence string",
        )


class MentionCountsJob(FeedJob):
    """Maintains typed link counts by edit date and class. Late revisions are routed to the ``late`` table instead.

    Lateness compares a revision's ``published_at`` and ``edited_at``. A watermark would depend on arrival order.
    """

    def __init__(
        self,
        folder: Folder,
        knowledge: KnowledgeBase,
        edition: Edition,
        allowed_delay: timedelta = timedelta(hours=24),
    ):
        super().__init__(folder)
        self.winners = KeyedTable.fixed(folder / "winners", knowledge.winners, "iri")
        self.edition = edition
        self.allowed_delay = allowed_delay
        self.late = folder / "late"
        schema = "edit_day date, cls string, n_links bigint, n_revisions bigint"
        self.counts = KeyedTable(folder / "counts", schema, ["edit_day", "cls"])

    def transform(self, feed: DataFrame) -> DataFrame:
        return feed.dropDuplicates(["rev_id"])

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        is_late = col("published_at") > col("edited_at") + lit(self.allowed_delay)
        append_batch(batch_df.filter(is_late), self.late, batch_id)
        revisions = batch_df.filter(~is_late & ~is_deletion()).select(
            "rev_id", to_date("edited_at").alias("edit_day"), "title", "body"
        )
        links = explode_article_links(
            _convert_articles(revisions, self.edition), "rev_id", "edit_day"
        )
        links = materialize(links.select("rev_id", "edit_day", "instance"))
        counts = (
            with_classes(
                links, self.winners.read(links.select(col("instance").alias("iri")))
            )
            .groupBy("edit_day", "cls")
            .agg(
                count("*").alias("n_links"),
                count_distinct("rev_id").alias("n_revisions"),
            )
        )
        self.counts.add(batch_id, counts)

    def read(self) -> DataFrame:
        return self.counts.read()


class NewNamesJob(FeedJob):
    """Tracks resource names (surface forms) that appear in edits but not in the ``articles`` snapshot."""

    def __init__(self, folder: Folder, articles: DataFrame, edition: Edition):
        super().__init__(folder)
        snapshot_names = extract_alternative_names(
            explode_article_links(_convert_articles(articles, edition))
        )
        self.known = KeyedTable.fixed(
            folder / "known_names", snapshot_names, "instance", "form"
        )
        self.edition = edition
        schema = (
            "instance string, form string, first_seen timestamp_ntz, n_revisions bigint"
        )
        self.names = KeyedTable(folder / "names", schema, ["instance", "form"])

    def transform(self, feed: DataFrame) -> DataFrame:
        revisions = _convert_articles(
            _deduplicate_saved_revisions(feed).select("edited_at", "title", "body"),
            self.edition,
        )
        return extract_mentions(revisions, "edited_at").drop("iri")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        keys = self.names.keys
        new_names = skew_join(
            batch_df, self.known.read(batch_df.select(*keys)), keys, "left_anti"
        ).groupBy(*keys)
        counts = new_names.agg(
            F.min("edited_at").alias("first_seen"), count("*").alias("n_revisions")
        )
        self.names.add(batch_id, counts, combine={"first_seen": F.min})

    def read(self) -> DataFrame:
        return self.names.read()
