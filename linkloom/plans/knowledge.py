"""Knowledge base views used to build a corpus."""

from collections.abc import Callable, Iterable, Sequence
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkloom.edition import ENTITY_CLASSES
from linkloom.functions.triples import match_ontology_class
from linkloom.operators import classes as class_operators
from linkloom.operators import triples
from linkloom.sources.triple_files import (
    ADDRESSES,
    PAGE_LINKS,
    REDIRECTS,
    TRIPLE_FILES,
    TYPES,
)
from linkloom.storage.files import Folder
from linkloom.storage.outputs import read_or_build_stage
from linkloom.storage.scratch import materialize

# Maps each triple file to the view of its (subject, object) pairs and that view's column names.
_PAIR_VIEWS = {
    TYPES: ("direct_classes", ("iri", "cls")),
    REDIRECTS: ("redirects", ("source", "target")),
    ADDRESSES: ("addresses", ("iri", "url")),
    PAGE_LINKS: ("page_links", ("source", "target")),
}


class KnowledgeBase:
    """Lazy views of the triple files. A file is opened only when a view needs it.

    ``read_lines`` maps a file name to a DataFrame with a ``line`` column; ``classes`` lists the entity
    classes, highest precedence first.
    """

    def __init__(
        self,
        read_lines: Callable[[str], DataFrame],
        classes: Sequence[str] = ENTITY_CLASSES,
    ):
        self.lines = read_lines
        self.classes = tuple(classes)

    def with_stored_entities(self, folder: Folder | None = None) -> "KnowledgeBase":
        """Return a copy with ``entities`` materialized as a stage in ``folder`` if given, or as a scratch table."""
        knowledge = copy(self)
        knowledge.entities = (
            read_or_build_stage(folder, lambda: self.entities)
            if folder
            else materialize(self.entities)
        )
        return knowledge

    def with_stored_classes(self) -> "KnowledgeBase":
        """Return a copy with ``direct_classes`` and ``redirects`` materialized as scratch tables."""
        knowledge = copy(self)
        knowledge.direct_classes, knowledge.redirects = materialize(
            self.direct_classes
        ), materialize(self.redirects)
        return knowledge

    def read_once(
        self, files: Sequence[str], materialize_fn: Callable[[DataFrame], DataFrame]
    ) -> tuple["KnowledgeBase", DataFrame]:
        """Parse the files in a single scan and return the resulting knowledge base and rejected lines.

        ``materialize_fn`` persists the parsed rows. Their ``file`` column is a good partition key.
        """
        parsed_by_file = {
            name: triples.parse_edges_and_rejects(self._relevant_lines(name))
            for name in files
        }
        matched_types = parsed_by_file[TYPES].withColumn(
            "target", match_ontology_class(col("target"), self.classes)
        )
        parsed_by_file[TYPES] = matched_types.filter(
            col("target").isNotNull() | col("line").isNotNull()
        )
        parsed_df = materialize_fn(triples.union_with_file_name(parsed_by_file))

        knowledge = KnowledgeBase(self.lines, self.classes)
        for name in files:
            view_name, columns = _PAIR_VIEWS[name]
            pairs = parsed_df.filter(
                (col("file") == name) & col("source").isNotNull()
            ).select("source", "target")
            setattr(knowledge, view_name, pairs.toDF(*columns))
        return knowledge, parsed_df.filter(col("line").isNotNull()).select(
            "file", "line", "n_fields"
        )

    def with_stored_selection(self) -> "KnowledgeBase":
        """Return a copy with ``selected_pages`` materialized as a scratch table."""
        knowledge = copy(self)
        knowledge.selected_pages = materialize(self.selected_pages)
        return knowledge

    def rejects(self, files: Iterable[str] = TRIPLE_FILES) -> DataFrame:
        """Return ``(file, line, n_fields)`` for each malformed line among those a job needs to parse."""
        return triples.union_with_file_name(
            {
                name: triples.find_malformed_lines(self._relevant_lines(name))
                for name in files
            }
        )

    def _relevant_lines(self, name: str) -> DataFrame:
        return (
            triples.filter_address_lines(self.lines(name))
            if name == ADDRESSES
            else self.lines(name)
        )

    @cached_property
    def types(self) -> DataFrame:
        """``(subject, predicate, object)`` parsed from the type file."""
        return triples.parse_triples(self.lines(TYPES))

    @cached_property
    def redirects(self) -> DataFrame:
        """``(source, target)`` parsed from the redirect file."""
        return triples.parse_edges(self.lines(REDIRECTS))

    @cached_property
    def page_links(self) -> DataFrame:
        """``(source, target)`` parsed from the link file."""
        return triples.parse_edges(self.lines(PAGE_LINKS))

    @cached_property
    def addresses(self) -> DataFrame:
        """``(iri, url)``: the encyclopedia page URLs of each resource."""
        return triples.parse_edges(self._relevant_lines(ADDRESSES)).toDF("iri", "url")

    @cached_property
    def direct_classes(self) -> DataFrame:
        """``(iri, cls)``: the classes asserted in the type file, including duplicates."""
        return class_operators.direct_classes(self.types, self.classes)

    @cached_property
    def instance_classes(self) -> DataFrame:
        """``(iri, cls, via)``: direct classes and those propagated to redirects, including duplicates."""
        return class_operators.propagate_through_redirects(
            self.direct_classes, self.redirects
        )

    @cached_property
    def entities(self) -> DataFrame:
        """``(iri, bits)``: one row per resource that has a class, with a bitmask of its classes."""
        return class_operators.build_class_bitmasks(
            self.direct_classes, self.redirects, self.classes
        )

    @cached_property
    def winners(self) -> DataFrame:
        """``(iri, cls, n_classes)``: each entity's resolved (highest-precedence) class, used for tagging."""
        return class_operators.resolve_entity_classes(self.entities, self.classes)

    @cached_property
    def linked_classes(self) -> DataFrame:
        """Distinct ``(iri, cls)`` pairs where the page links to an entity of that class."""
        return class_operators.linked_classes(
            self.page_links, self.entities, self.classes
        )

    @cached_property
    def selected_pages(self) -> DataFrame:
        """``(iri)``: the pages that pass the page filter."""
        return class_operators.selected_pages(
            self.page_links, self.entities, self.addresses
        )
