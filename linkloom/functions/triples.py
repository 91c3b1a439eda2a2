"""Column expressions for parsing ``<subject> <predicate> <object> .`` lines and their class IRIs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    nullif,
    regexp_extract,
    size,
    substring,
    when,
)

from linkloom.functions.strings import regexp_find_all, replace_literals

# Substring that identifies class IRIs from the knowledge base's own ontology.
ONTOLOGY_NAMESPACE = "dbpedia"

_FIELDS_PER_TRIPLE = 4
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def is_comment(line: Column) -> Column:
    return line.startswith("#")


def split_fields(line: Column) -> Column:
    """Split a line into non-empty fields on ASCII whitespace."""
    return regexp_find_all(line, r"\S+")


def is_simple_triple(line: Column) -> Column:
    """Fast-path check that matches nearly all triples with no false positives, at half the cost of splitting fields."""
    return line.rlike(r"\A[!-\uD7FF]+ [!-\uD7FF]+ [!-\uD7FF]+ \.\z")


def is_triple(line: Column, fields: Column) -> Column:
    """Check whether a line is a triple: three terms and a terminator, with no leading whitespace."""
    return (size(fields) == _FIELDS_PER_TRIPLE) & ~substring(line, 1, 1).isin(
        *_WHITE_SPACE
    )


def term_of(fields: Column, index: int) -> Column:
    """Return the field at ``index`` with all angle brackets removed.

    A missing field yields an empty string rather than null, so joins do not add null checks that evaluate it twice.
    """
    return replace_literals(coalesce(get(fields, index), lit("")), {"<": "", ">": ""})


def in_ontology(class_iri: Column) -> Column:
    return class_iri.contains(ONTOLOGY_NAMESPACE)


def class_name(class_iri: Column) -> Column:
    """Extract the text after the last slash that has a character on each side, or null if there is no such slash."""
    return nullif(regexp_extract(class_iri, r"(?s)\A.+/(.+)\z", 1), lit(""))


def match_ontology_class(class_iri: Column, classes: Sequence[str]) -> Column:
    """Return the class in ``classes`` that an ontology IRI refers to, or null if none matches."""
    candidates = (when(class_iri.endswith(f"/{name}"), name) for name in classes)
    return when(in_ontology(class_iri), coalesce(*candidates))
