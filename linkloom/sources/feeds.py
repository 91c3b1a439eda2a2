"""Structured Streaming file sources for the change feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from linkloom.sources.tables import SCHEMAS

# A backlog is processed in micro-batches of about this size, which also bounds the data per batch for a hot key.
DEFAULT_BATCH_BYTES = 4 * 1024**3


def _stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest, but late-arriving files must be processed.
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d", recursiveFileLookup=True
    )


def edit_stream(
    spark: SparkSession, folder: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream ``(rev_id, edited_at, published_at, title, op, body)`` from Parquet files."""
    return (
        _stream_reader(spark, batch_bytes)
        .schema(SCHEMAS["article_edits"])
        .parquet(folder)
    )


def type_change_stream(
    spark: SparkSession, folder: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream ``(change_id, changed_at, published_at, op, line)`` from Parquet files."""
    return (
        _stream_reader(spark, batch_bytes)
        .schema(SCHEMAS["type_changes"])
        .parquet(folder)
    )


def line_stream(
    spark: SparkSession, folder: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream ``(line)`` from text files of triples."""
    return _stream_reader(spark, batch_bytes).text(folder, lineSep="\n").toDF("line")
