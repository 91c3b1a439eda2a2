"""Streaming jobs that consume knowledge base changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from linkloom.operators.changes import diff_entity_classes
from linkloom.operators.classes import filter_links_to_entities
from linkloom.operators.joins import skew_join
from linkloom.operators.triples import parse_edges, find_malformed_lines
from linkloom.plans.knowledge import KnowledgeBase
from linkloom.plans.stores import ClassStore
from linkloom.storage.files import Folder
from linkloom.storage.keyed_table import KeyedTable
from linkloom.storage.outputs import append_batch
from linkloom.storage.scratch import materialize
from linkloom.streaming.job import FeedJob


class SelectedPagesJob(FeedJob):
    """Maintains the pages selected for conversion and their typed link counts as link files arrive.

    Malformed lines are routed to the ``quarantine`` table.
    """

    def __init__(self, folder: Folder, knowledge: KnowledgeBase):
        super().__init__(folder)
        self.entities = KeyedTable.fixed(
            folder / "entities", knowledge.entities.select("iri"), "iri"
        )
        self.addressed = KeyedTable.fixed(
            folder / "addressed", knowledge.addresses.select("iri").distinct(), "iri"
        )
        self.quarantine = folder / "quarantine"
        self.pages = KeyedTable(
            folder / "pages", "iri string, n_typed_links bigint", ["iri"]
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        append_batch(find_malformed_lines(batch_df), self.quarantine, batch_id)
        links = materialize(parse_edges(batch_df))
        typed_links = filter_links_to_entities(
            links, self.entities.read(links.select(col("target").alias("iri")))
        )
        counts = materialize(
            typed_links.groupBy(col("source").alias("iri")).agg(
                count("*").alias("n_typed_links")
            )
        )
        self.pages.add(
            batch_id,
            skew_join(
                counts, self.addressed.read(counts.select("iri")), "iri", "left_semi"
            ),
        )

    def read(self) -> DataFrame:
        return self.pages.read()


class EntityClassesJob(FeedJob):
    """Updates each entity's highest-precedence class from the type change feed."""

    def __init__(self, folder: Folder, knowledge: KnowledgeBase):
        super().__init__(folder)
        self.store = ClassStore(folder, knowledge.redirects, knowledge.classes)
        self.store.load(knowledge.types)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.store.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.store.read()

    def changed(self) -> DataFrame:
        """Return ``(iri, old_cls, new_cls)`` for entities whose class differs from the snapshot."""
        return diff_entity_classes(self.store.table.read_original(), self.read())
