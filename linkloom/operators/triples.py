"""Parse and validate RDF triple lines."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, when

from linkloom.functions.triples import (
    split_fields,
    is_comment,
    is_simple_triple,
    is_triple,
    term_of,
)
from linkloom.operators.columns import cached_expression, with_pushdown_barrier

TERMS = ("subject", "predicate", "object")

# Predicate name that identifies the lines mapping a resource to its page URL.
ADDRESS_PREDICATE = "isPrimaryTopicOf"


class MalformedTripleError(ValueError):
    """Raised in strict mode for a line that is neither a comment nor a triple."""


def split_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line``, adding ``n_fields``, ``is_triple`` and the subject, predicate and object of each triple."""
    line, fields = col("line"), col("fields")
    term_cols = {
        term: cached_expression(lines, term_of, "fields", index)
        for index, term in enumerate(TERMS)
    }
    validation_cols = {
        "n_fields": size(fields),
        "is_triple": ~is_comment(line) & is_triple(line, fields),
    }
    return (
        with_pushdown_barrier(lines, "fields", split_fields(line))
        .withColumns(validation_cols | term_cols)
        .drop("fields")
    )


def parse_triples(lines: DataFrame) -> DataFrame:
    """Return ``(subject, predicate, object)`` for every valid triple, keeping duplicates."""
    return split_lines(lines).filter("is_triple").select(*TERMS)


def parse_edges(lines: DataFrame) -> DataFrame:
    """Return ``(source, target)`` for every triple in a single-predicate file."""
    return parse_triples(lines).select(
        col("subject").alias("source"), col("object").alias("target")
    )


def filter_address_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines that contain ``ADDRESS_PREDICATE``. Other lines are neither parsed nor validated."""
    return lines.filter(col("line").contains(ADDRESS_PREDICATE))


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return ``(line, n_fields)`` for every line that is neither a comment nor a triple."""
    line = col("line")
    parsed = split_lines(lines.filter(~is_comment(line) & ~is_simple_triple(line)))
    return parsed.filter(~col("is_triple")).select("line", "n_fields")


def parse_edges_and_rejects(lines: DataFrame) -> DataFrame:
    """Parse in one pass, populating ``(source, target)`` for triples and ``(line, n_fields)`` for malformed lines."""
    parsed = split_lines(lines.filter(~is_comment(col("line"))))
    is_valid = col("is_triple")
    return parsed.select(
        when(is_valid, col("subject")).alias("source"),
        when(is_valid, col("object")).alias("target"),
        *(when(~is_valid, col(name)).alias(name) for name in ("line", "n_fields")),
    )


def union_with_file_name(dfs_by_file: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames of several files, adding the file name as the first column."""
    return reduce(
        DataFrame.union,
        (df.select(lit(name).alias("file"), "*") for name, df in dfs_by_file.items()),
    )


def require_well_formed(rejects: DataFrame) -> None:
    """Raise ``MalformedTripleError`` with one offending ``(file, line)`` if ``rejects`` is not empty."""
    if (reject := rejects.first()) is not None:
        raise MalformedTripleError(
            f"malformed line in {reject['file']}: {reject['line']!r}"
        )
