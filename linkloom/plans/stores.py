"""Stores for articles, types, classes and corpus lines, updated incrementally from the change feeds.

Updates are idempotent. Each takes a batch ID, and batches that were already applied are skipped. Only a
strictly later change replaces a stored one, so replaying the same rows under a new ID is also a no-op.
Deleted pages and removed triples are kept as tombstones, so a late-arriving older change cannot restore them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, replace

from linkloom.edition import Edition
from linkloom.operators import changes
from linkloom.operators import classes as class_operators
from linkloom.operators.articles import with_iri
from linkloom.operators.joins import skew_join
from linkloom.operators.triples import TERMS
from linkloom.plans.corpus import CorpusPlan
from linkloom.plans.knowledge import KnowledgeBase
from linkloom.storage.files import Folder
from linkloom.storage.keyed_table import KeyedTable
from linkloom.storage.outputs import append_batch
from linkloom.storage.scratch import materialize, scratch_scope


def _page_key() -> Column:
    """Return the normalized title, which is the same for all titles that share an IRI."""
    return replace(col("title"), lit(" "), lit("_")).alias("page")


class ArticleStore:
    """Articles, updated incrementally from the edit feed. Titles that share an IRI are stored together."""

    def __init__(self, folder: Folder):
        schema = "page string, title string, body string, rev_id bigint, edited_at timestamp_ntz, deleted boolean"
        self.table = KeyedTable(folder, schema, ["page", "title"])

    def load(self, articles: DataFrame) -> None:
        """Load the initial ``(title, body)`` snapshot, unless the store is already loaded."""
        if not self.table.exists():
            snapshot_columns = {
                "page": _page_key(),
                "rev_id": lit(None),
                "edited_at": lit(None),
                "deleted": lit(False),
            }
            self.table.create(articles.withColumns(snapshot_columns))

    def merge(self, edits: DataFrame, batch_id: str) -> None:
        """Upsert edit feed rows, keeping the latest edit per title by ``edited_at``, then ``rev_id``."""
        edits = edits.select(
            _page_key(),
            "title",
            "body",
            "rev_id",
            "edited_at",
            changes.is_deletion().alias("deleted"),
        )
        existing_df = self.table.read(edits.select(*self.table.keys))
        self.table.replace(
            batch_id,
            changes.get_latest_changes(
                edits, existing_df, self.table.keys, ["edited_at", "rev_id"]
            ),
        )

    def read(self, titles: DataFrame | None = None) -> DataFrame:
        """Return ``(title, body, rev_id)`` for all articles, or those sharing an IRI with a ``title`` in ``titles``.

        ``rev_id`` is null for rows from the initial snapshot.
        """
        df = self.table.read(None if titles is None else titles.select(_page_key()))
        return df.filter(~col("deleted")).select("title", "body", "rev_id")


class TypeStore:
    """Type triples, updated incrementally from the type feed. Invalid changes go to the ``quarantine`` table."""

    def __init__(self, folder: Folder):
        schema = (
            "subject string, predicate string, object string, "
            "change_id bigint, changed_at timestamp_ntz, present boolean"
        )
        self.table = KeyedTable(folder / "triples", schema, TERMS)
        self.quarantine = folder / "quarantine"

    def load(self, types: DataFrame) -> None:
        """Load the initial snapshot of parsed triples, unless the store is already loaded."""
        if not self.table.exists():
            snapshot_columns = {
                "change_id": lit(None),
                "changed_at": lit(None),
                "present": lit(True),
            }
            self.table.create(types.distinct().withColumns(snapshot_columns))

    def merge(self, feed: DataFrame, batch_id: str) -> None:
        """Upsert type feed rows, keeping the latest change per triple by ``changed_at``, then ``change_id``."""
        append_batch(changes.invalid_type_changes(feed), self.quarantine, batch_id)
        with scratch_scope():
            valid_df = materialize(changes.valid_type_changes(feed))
            existing_df = self.table.read(valid_df.select(*TERMS))
            self.table.replace(
                batch_id,
                changes.get_latest_changes(
                    valid_df, existing_df, TERMS, ["changed_at", "change_id"]
                ),
            )

    def read(self, subjects: DataFrame | None = None) -> DataFrame:
        """Return ``(subject, predicate, object, change_id)`` for all subjects, or only those in ``subjects``.

        ``change_id`` is null for rows from the initial snapshot.
        """
        return self.table.read(subjects).filter("present").select(*TERMS, "change_id")


class ClassStore:
    """Each entity's resolved class, updated incrementally from the type feed. The ``redirects`` are static."""

    def __init__(self, folder: Folder, redirects: DataFrame, classes: Sequence[str]):
        self.types = TypeStore(folder / "types")
        self.table = KeyedTable(folder / "winners", "iri string, cls string", ["iri"])
        self.redirects_from = KeyedTable.fixed(
            folder / "redirects_from", redirects.distinct(), "source"
        )
        self.redirects_to = KeyedTable.fixed(
            folder / "redirects_to", self.redirects_from.read(), "target"
        )
        self.classes = classes

    def load(self, types: DataFrame) -> None:
        """Load the initial snapshot of parsed triples and resolve its classes, unless the store is already loaded."""
        self.types.load(types)
        if not self.table.exists():
            direct_classes = class_operators.direct_classes(
                self.types.read(), self.classes
            )
            entities = class_operators.build_class_bitmasks(
                direct_classes, self.redirects_from.read(), self.classes
            )
            self.table.create(
                class_operators.resolve_entity_classes(entities, self.classes)
            )

    def merge(self, feed: DataFrame, batch_id: str) -> None:
        """Apply type feed rows, recomputing classes only for their subjects and the redirects to them."""
        if self.table.has_batch(batch_id):
            return
        self.types.merge(feed, batch_id)
        with scratch_scope():
            class_sources = materialize(self._donors(feed))
            types = self.types.read(class_sources.select("subject"))
            candidates = class_operators.direct_classes(types, self.classes).toDF(
                "subject", "cls"
            )
            resolved_class = class_operators.highest_precedence_class(
                self.classes
            ).alias("cls")
            self.table.replace(
                batch_id,
                skew_join(class_sources, candidates, "subject", "left")
                .groupBy("iri")
                .agg(resolved_class),
            )

    def read(self) -> DataFrame:
        """Return ``(iri, cls)`` for every entity."""
        return self.table.read().filter(col("cls").isNotNull())

    def _donors(self, feed: DataFrame) -> DataFrame:
        """Return ``(iri, subject)``, pairing each resource the feed may affect with every source of its classes.

        A redirect may have a second target that is not in the feed but whose classes still apply.
        """
        direct_classes = class_operators.direct_classes(
            changes.valid_type_changes(feed), self.classes
        )
        changed_iris = materialize(direct_classes.select("iri").distinct())
        redirect_sources = self.redirects_to.read(changed_iris.toDF("target")).select(
            "source"
        )
        affected_iris = materialize(changed_iris.union(redirect_sources).distinct())
        outgoing_redirects = self.redirects_from.read(affected_iris.toDF("source"))
        return affected_iris.withColumn("subject", col("iri")).union(
            outgoing_redirects.select("source", "target")
        )


class CorpusStore:
    """The corpus of all articles, updated incrementally from the edit feed. The knowledge base is static."""

    def __init__(self, folder: Folder, knowledge: KnowledgeBase, edition: Edition):
        self.articles = ArticleStore(folder / "articles")
        self.table = KeyedTable(
            folder / "sentences", "iri string, sentence string", ["iri"]
        )
        self.knowledge = knowledge.with_stored_entities(folder / "entities")
        self.edition = edition

    def load(self, articles: DataFrame) -> None:
        """Load the initial ``(title, body)`` snapshot and build its corpus, unless the store is already loaded."""
        self.articles.load(articles)
        if not self.table.exists():
            with scratch_scope():
                self.table.create(self._corpus_of(articles))

    def refresh(self, edits: DataFrame, batch_id: str) -> None:
        """Apply edit feed rows, reprocessing only the articles with an affected IRI.

        Updates are keyed by IRI rather than title, because titles that share an IRI are kept or dropped together.
        """
        if self.table.has_batch(batch_id):
            return
        self.articles.merge(edits, batch_id)
        with scratch_scope():
            titles = materialize(edits.select("title").distinct())
            affected_iris = with_iri(titles, self.edition).select("iri")
            self.table.replace(
                batch_id,
                self._corpus_of(self.articles.read(titles)),
                cleared_keys=affected_iris,
            )

    def read(self) -> DataFrame:
        """Return ``(iri, sentence)``, with one row per article in the corpus."""
        return self.table.read()

    def _corpus_of(self, articles: DataFrame) -> DataFrame:
        plan = CorpusPlan(
            articles.select("title", "body"),
            self.knowledge,
            self.edition,
            filter_pages=False,
        )
        return plan.last_sentences
