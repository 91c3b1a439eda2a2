"""Helpers for loading a Parquet snapshot folder as a knowledge base or corpus plan."""

from pyspark.sql import SparkSession

from linkloom.edition import Edition
from linkloom.plans.corpus import CorpusPlan
from linkloom.plans.inputs import InputFiles
from linkloom.plans.knowledge import KnowledgeBase
from linkloom.sources.tables import table_path
from linkloom.storage.files import Folder
from linkloom.storage.scratch import create_scratch_folder


def get_edition(spark: SparkSession) -> Edition:
    """Return the snapshot's edition from the ``spark.linkloom.language`` and ``spark.linkloom.host`` settings."""
    return Edition(
        spark.conf.get("spark.linkloom.language", "pt"),
        spark.conf.get("spark.linkloom.host", "dbpedia.example"),
    )


def get_input_files(spark: SparkSession, folder: str) -> InputFiles:
    return InputFiles(
        get_edition(spark), table_path(folder, "articles"), folder, "parquet", "parquet"
    )


def load_knowledge_base(spark: SparkSession, folder: str) -> KnowledgeBase:
    return get_input_files(spark, folder).knowledge(spark)


def build_full_plan(spark: SparkSession, folder: str) -> CorpusPlan:
    """Build a corpus plan for all articles."""
    return get_input_files(spark, folder).plan(spark, filter_pages=False)


def build_filtered_plan(spark: SparkSession, folder: str) -> CorpusPlan:
    """Build a corpus plan for the articles that pass the page filter."""
    return get_input_files(spark, folder).plan(spark)


def get_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return a query's output folder: ``path`` if given, otherwise a new scratch folder."""
    return Folder(spark, path or create_scratch_folder(spark))
