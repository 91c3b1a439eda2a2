"""Resolve the entity classes of knowledge base resources and find the pages that link to them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    getbit,
    lit,
    try_element_at,
    when,
)

from linkloom.functions.triples import class_name, in_ontology, match_ontology_class
from linkloom.operators.columns import with_pushdown_barrier
from linkloom.operators.joins import skew_join

# Class sets are bitmasks stored as arrays of longs, which lets a hash aggregate compute their union.
_CLASSES_PER_WORD = 63


def summarise_classes(types: DataFrame) -> DataFrame:
    """Return the line count and distinct instance count for every class in the type triples."""
    class_iri = col("object")
    class_counts = types.groupBy(class_iri).agg(
        count("*").alias("n_lines"), count_distinct("subject").alias("n_instances")
    )
    return class_counts.select(
        class_iri.alias("class_iri"),
        class_name(class_iri).alias("class_name"),
        in_ontology(class_iri).alias("in_namespace"),
        "n_lines",
        "n_instances",
    )


def direct_classes(types: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return ``(iri, cls)`` for every type triple that matches one of ``classes``, without deduplicating."""
    classified = with_pushdown_barrier(
        types, "cls", match_ontology_class(col("object"), classes)
    )
    return classified.filter(col("cls").isNotNull()).select(
        col("subject").alias("iri"), "cls"
    )


def propagate_through_redirects(direct: DataFrame, redirects: DataFrame) -> DataFrame:
    """Return ``(iri, cls, via)`` for the direct classes and those that redirects inherit from their targets."""
    inherited = skew_join(
        redirects, direct.withColumnRenamed("iri", "target"), "target"
    )
    return direct.select("iri", "cls", lit("direct").alias("via")).union(
        inherited.select("source", "cls", lit("redirect"))
    )


def build_class_bitmasks(
    direct: DataFrame, redirects: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Return one ``(iri, bits)`` row per entity, with a bitmask of the ``classes`` it has directly or via a redirect.

    Classes are aggregated before the join, so duplicate type and redirect lines don't cause join fan-out.
    """
    mask_words = (
        coalesce(
            *(when(col("cls") == name, 1 << bit) for bit, name in enumerate(names)),
            lit(0)
        ).cast("long")
        for names in _chunk_classes(classes)
    )
    direct_masks = (
        direct.withColumn("bits", array(*mask_words))
        .groupBy("iri")
        .agg(_merge_bitmasks(classes))
    )
    inherited_masks = skew_join(
        redirects, direct_masks.withColumnRenamed("iri", "target"), "target"
    ).select("source", "bits")
    return (
        direct_masks.union(inherited_masks).groupBy("iri").agg(_merge_bitmasks(classes))
    )


def _chunk_classes(classes: Sequence[str]) -> list[Sequence[str]]:
    return [
        classes[start : start + _CLASSES_PER_WORD]
        for start in range(0, len(classes), _CLASSES_PER_WORD)
    ]


def _bitmask_words(classes: Sequence[str]) -> list[Column]:
    return [col("bits")[index] for index, _ in enumerate(_chunk_classes(classes))]


def _merge_bitmasks(classes: Sequence[str]) -> Column:
    return array(*map(bit_or, _bitmask_words(classes))).alias("bits")


def _decode_class_names(classes: Sequence[str]) -> list[Column]:
    """Return one column per class, in order, holding its name if its bit is set in ``bits`` and null otherwise."""
    chunks = zip(_bitmask_words(classes), _chunk_classes(classes))
    return [
        when(getbit(word, lit(bit)) == 1, name)
        for word, names in chunks
        for bit, name in enumerate(names)
    ]


def resolve_entity_classes(entities: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Decode ``build_class_bitmasks`` output to ``(iri, cls, n_classes)``: highest-precedence class and class count."""
    n_classes = sum(map(bit_count, _bitmask_words(classes)))
    return entities.select(
        "iri",
        coalesce(*_decode_class_names(classes)).alias("cls"),
        n_classes.alias("n_classes"),
    )


def highest_precedence_class(classes: Sequence[str]) -> Column:
    """Aggregate a group's ``cls`` values to the one listed first in ``classes``, or null if it has none."""
    names = lit(list(classes))
    return try_element_at(names, F.min(array_position(names, col("cls"))).cast("int"))


def linked_classes(
    page_links: DataFrame, entities: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Return the distinct ``(iri, cls)`` pairs where the page links to an entity of that class."""
    typed_links = skew_join(
        page_links, entities.withColumnRenamed("iri", "target"), "target"
    )
    page_masks = typed_links.groupBy(col("source").alias("iri")).agg(
        _merge_bitmasks(classes)
    )
    return page_masks.select(
        "iri", explode(array(*_decode_class_names(classes))).alias("cls")
    ).dropna()


def filter_links_to_entities(page_links: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the ``(source, target)`` rows whose target is in ``entities``."""
    return skew_join(
        page_links, entities.select(col("iri").alias("target")), "target", "left_semi"
    )


def selected_pages(
    page_links: DataFrame, entities: DataFrame, page_urls: DataFrame
) -> DataFrame:
    """Return the distinct pages that link to an entity and have an encyclopedia URL."""
    linking_pages = (
        filter_links_to_entities(page_links, entities)
        .select(col("source").alias("iri"))
        .distinct()
    )
    return linking_pages.join(page_urls.select("iri").distinct(), "iri")
