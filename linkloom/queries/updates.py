"""Queries that apply change feeds to a snapshot. Tables are written to ``store``, or a scratch folder by default."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.changes import split_feed_into_batches
from linkloom.operators.revisions import compute_link_changes
from linkloom.plans import reports
from linkloom.plans.stores import ArticleStore, CorpusStore, TypeStore
from linkloom.queries.snapshot import (
    get_edition,
    load_knowledge_base,
    get_output_folder,
    build_full_plan,
)
from linkloom.sources.tables import read_table

_BATCHES = 3


def merge_article_edits(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Merge the edit feed into the article store in batches, in publication order, and return the updated articles."""
    article_store = ArticleStore(get_output_folder(spark, store))
    article_store.load(read_table(spark, folder, "articles"))
    for batch_id, edits_df in split_feed_into_batches(
        read_table(spark, folder, "article_edits"), _BATCHES
    ):
        article_store.merge(edits_df, batch_id)
    return article_store.read()


def merge_type_changes(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Merge the type feed into the type store in batches, in publication order, and return the updated triples."""
    type_store = TypeStore(get_output_folder(spark, store))
    type_store.load(load_knowledge_base(spark, folder).types)
    for batch_id, changes_df in split_feed_into_batches(
        read_table(spark, folder, "type_changes"), _BATCHES
    ):
        type_store.merge(changes_df, batch_id)
    return type_store.read()


def corpus_refresh(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored corpus of all articles from the edit feed, reprocessing only edited pages."""
    corpus_store = CorpusStore(
        get_output_folder(spark, store),
        load_knowledge_base(spark, folder),
        get_edition(spark),
    )
    corpus_store.load(read_table(spark, folder, "articles"))
    for batch_id, edits_df in split_feed_into_batches(
        read_table(spark, folder, "article_edits"), 1
    ):
        corpus_store.refresh(edits_df, batch_id)
    return corpus_store.read()


def corpus_retag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the corpus lines added or removed by applying the pending type changes."""
    return reports.diff_corpus_after_type_changes(
        build_full_plan(spark, folder), read_table(spark, folder, "type_changes")
    )


def page_link_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the links added and removed by each revision, for keeping the link file up to date."""
    articles_df, edits_df = (
        read_table(spark, folder, table_name)
        for table_name in ("articles", "article_edits")
    )
    return compute_link_changes(articles_df, edits_df, get_edition(spark))
