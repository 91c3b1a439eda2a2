"""Helpers for hashing rows by content and passing input columns through joins unchanged."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, first, lit, struct, xxhash64

from linkloom.operators.columns import with_pushdown_barrier

WORD = r"[^\x20\x09-\x0D]+"

_INPUT_PREFIX = "input:"
# Name of the ``text`` column after ``prefix_input_columns``.
PREFIXED_TEXT_COLUMN = f"{_INPUT_PREFIX}text"


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column_name).cast("string"), lit(""))


def content_hash(*columns: Column) -> Column:
    """Return a 128-bit hash of the columns. Unlike a row number, it is deterministic across task retries."""
    # Cast to the type of a stored key so that joins against one can reuse the existing partitioning.
    return struct(xxhash64(lit(1), *columns), xxhash64(lit(2), *columns)).cast(
        "struct<high: long, low: long>"
    )


def row_hash(rows: DataFrame) -> Column:
    """Return a ``content_hash`` of all columns, so identical rows get the same hash."""
    hash_inputs = []
    for name, dtype in rows.dtypes:
        column = _quoted_column(name)
        # Spark's hash functions skip nulls and do not support map or variant types.
        hash_inputs += [
            column.isNull(),
            column.cast("string") if "map<" in dtype or "variant" in dtype else column,
        ]
    return content_hash(*hash_inputs)


def prefix_input_columns(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Prefix the input column names to avoid collisions, and append ``extra_columns``.

    The inputs remain separate columns, so Spark can prune unused ones instead of reading and shuffling them.
    """
    prefixed_columns = (
        _quoted_column(name).alias(_INPUT_PREFIX + name) for name in rows.columns
    )
    return rows.select(
        *prefixed_columns,
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def get_input_columns(rows: DataFrame) -> dict[str, Column]:
    """Return the columns renamed by ``prefix_input_columns``, keyed by their original names."""
    return {
        name.removeprefix(_INPUT_PREFIX): _quoted_column(name)
        for name in rows.columns
        if name.startswith(_INPUT_PREFIX)
    }


def restore_input_columns(
    rows: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the input columns and append ``results``, which replace input columns of the same name."""
    results = dict(results or {})
    input_columns = {
        name: column
        for name, column in get_input_columns(rows).items()
        if name.lower() not in results
    }
    return rows.select(
        *(column.alias(name) for name, column in (input_columns | results).items())
    )


def restore_with_struct_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Restore the input columns and append the fields of the ``result`` struct, which is evaluated only once."""
    rows = with_pushdown_barrier(rows, "result", result)
    return restore_input_columns(
        rows,
        {name: col("result")[name] for name in rows.schema["result"].dataType.names},
    )


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Return the distinct rows with prefixed columns, their ``row_hash`` as ``key`` and their count as ``copies``.

    The result is partitioned by ``key``.
    """
    rows = prefix_input_columns(rows, key=row_hash(rows))
    first_row = first(struct(*get_input_columns(rows).values()))
    return (
        rows.groupBy("key")
        .agg(first_row.alias("row"), count("*").alias("copies"))
        .select("row.*", "key", "copies")
    )


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
