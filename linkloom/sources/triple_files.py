"""Readers for knowledge base text files with one triple per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.edition import Edition

TYPES = "instance_types"
REDIRECTS = "redirects_transitive"
ADDRESSES = "wikipedia_links"
PAGE_LINKS = "page_links"
TRIPLE_FILES = (TYPES, REDIRECTS, ADDRESSES, PAGE_LINKS)


def triple_path(folder: str, dataset_name: str, language: str) -> str:
    """Return the path of a file in a knowledge base dump, such as ``instance_types_pt.ttl``."""
    return f"{folder}/{dataset_name}_{language or 'en'}.ttl"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder into a ``line`` column, splitting on line feeds only."""
    return spark.read.text(path, lineSep="\n").toDF("line")


def require_edition(lines: DataFrame, edition: Edition) -> None:
    """Raise ``ValueError`` if no subject has the edition's resource prefix. The scan stops at the first match."""
    if lines.filter(col("line").startswith(f"<{edition.resource_prefix}")).isEmpty():
        raise ValueError(
            f"no triple has a subject under {edition.resource_prefix}; check the language and the host"
        )
