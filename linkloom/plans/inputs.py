"""Input files for the batch jobs."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from linkloom.edition import ENTITY_CLASSES, Edition
from linkloom.plans.corpus import CorpusPlan
from linkloom.plans.knowledge import KnowledgeBase
from linkloom.sources import sequence_files, xml_export
from linkloom.sources.tables import (
    SCHEMAS,
    read_with_min_parallelism,
    read_table,
    table_path,
)
from linkloom.sources.triple_files import read_lines, triple_path

ARTICLE_FORMATS = ("sequence", "xml", "parquet")
TRIPLE_FORMATS = ("text", "parquet")


def require_choice(option: str, value: object, choices: Iterable) -> None:
    if value not in choices:
        raise ValueError(f"{option} must be one of {tuple(choices)}, not {value!r}")


@dataclass(frozen=True)
class InputFiles:
    """The paths and formats of an edition's articles and triples. Triples are text files or snapshot tables.

    Set ``page_separator`` for XML files that contain individual pages terminated by that string, not a full export.
    """

    edition: Edition
    articles: str
    triples: str
    article_format: str = "sequence"
    triple_format: str = "text"
    page_separator: str | None = None

    def __post_init__(self) -> None:
        require_choice("article_format", self.article_format, ARTICLE_FORMATS)
        require_choice("triple_format", self.triple_format, TRIPLE_FORMATS)

    def read_articles(self, spark: SparkSession) -> DataFrame:
        """Read the articles as ``(title, body)``. Invalid pages in an XML export are dropped."""
        if self.article_format == "sequence":
            return sequence_files.read_articles(spark, self.articles)
        if self.article_format == "xml":
            pages = xml_export.read_pages(spark, self.articles, self.page_separator)
            return xml_export.filter_valid_pages(pages).drop("page_id")
        return read_with_min_parallelism(spark, self.articles, SCHEMAS["articles"])

    def read_lines(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a triple file as a DataFrame with a ``line`` column."""
        if self.triple_format == "parquet":
            return read_table(spark, self.triples, name)
        return read_lines(spark, self._triple_path(name))

    def knowledge(
        self, spark: SparkSession, classes: Sequence[str] = ENTITY_CLASSES
    ) -> KnowledgeBase:
        return KnowledgeBase(partial(self.read_lines, spark), classes)

    def plan(
        self, spark: SparkSession, filter_pages: bool = True, all_classes: bool = False
    ) -> CorpusPlan:
        """Build a corpus plan for these files with the default classes and settings.

        Set ``all_classes`` if every class assertion will be needed in addition to each entity's resolved class.
        """
        knowledge = self.knowledge(spark)
        if all_classes:
            knowledge = knowledge.with_stored_classes()
        if filter_pages:
            # Materialize the entities, since both the page filter and link annotation read them.
            knowledge = knowledge.with_stored_entities()
        return CorpusPlan(
            self.read_articles(spark), knowledge, self.edition, filter_pages
        )

    def fingerprint(
        self, spark: SparkSession, triple_files: Sequence[str]
    ) -> int | None:
        """Return a hash that changes when an input file is added, removed or rewritten. Reads only file metadata."""
        has_part_files = self.article_format == "sequence"
        articles_path = (
            sequence_files.part_files_glob(self.articles)
            if has_part_files
            else self.articles
        )
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        files = reader.load([articles_path, *map(self._triple_path, triple_files)])
        return files.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def _triple_path(self, name: str) -> str:
        if self.triple_format == "parquet":
            return table_path(self.triples, name)
        return triple_path(self.triples, name, self.edition.language)
