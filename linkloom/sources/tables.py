"""Schemas and readers for a Parquet snapshot, stored as one ``NAME.parquet`` per table in a single folder."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.storage.files import Folder

SCHEMAS = {
    "articles": "title string, body string",
    "instance_types": "line string",
    "redirects_transitive": "line string",
    "wikipedia_links": "line string",
    "page_links": "line string",
    "class_tree": "line string",
    "dump_pages": "page_xml string",
    "gold_docs": "gold_id bigint, genre string, markup string",
    "article_edits": (
        "rev_id bigint, edited_at timestamp_ntz, published_at timestamp_ntz, "
        "title string, op string, body string"
    ),
    "type_changes": (
        "change_id bigint, changed_at timestamp_ntz, published_at timestamp_ntz, op string, line string"
    ),
}

_MIN_SPLIT_BYTES = 128 * 1024
_SUFFICIENT_BYTES_PER_CORE = 16 * 1024 * 1024


def table_path(folder: str, table_name: str) -> str:
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a snapshot table by name."""
    return read_with_min_parallelism(
        spark, table_path(folder, table_name), SCHEMAS[table_name]
    )


def read_with_min_parallelism(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with enough partitions to keep all cores busy.

    Text processing costs far more per byte than Spark assumes when it splits files. A table too small to give
    every core a split is therefore repartitioned round-robin; larger ones are read without a shuffle.
    """
    df = spark.read.schema(schema).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    size_bytes = Folder(spark, path).size()
    partitions = min(cores, size_bytes // _MIN_SPLIT_BYTES)
    return (
        df.repartition(partitions)
        if partitions > 1 and size_bytes < cores * _SUFFICIENT_BYTES_PER_CORE
        else df
    )
