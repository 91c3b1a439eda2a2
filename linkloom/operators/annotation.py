"""Annotate links in article text with the entity classes of their targets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exists,
    get,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from linkloom.functions.links import build_annotated_text
from linkloom.operators.joins import join_document_results, skew_join


def with_classes(links: DataFrame, classes: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``cls`` by joining ``instance`` to the ``(iri, cls)`` rows of ``classes``, with one row per match."""
    return skew_join(
        links, classes.select(col("iri").alias("instance"), "cls"), "instance", how
    )


def extract_mentions(articles: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``(iri, form, instance)`` for the distinct links of each article."""
    # array_distinct compares every pair of structs, so deduplicate by sorting and comparing adjacent elements.
    sorted_links = col("links")
    distinct_links = F.filter(
        sorted_links, lambda link, index: ~link.eqNullSafe(get(sorted_links, index - 1))
    )
    return articles.withColumn("links", sort_array("links")).select(
        "iri", *keep_cols, inline(distinct_links)
    )


def resolve_link_classes(articles: DataFrame, entity_classes: DataFrame) -> DataFrame:
    """Return ``(article_id, iri, classes)`` with each link's class in text order, or null for untyped targets.

    Only the link targets are shuffled for the join, and each group is limited to a single article.
    """
    targets = articles.select(
        "article_id",
        "iri",
        posexplode_outer("links.instance").alias("position", "instance"),
    )
    # Keep the article IRI on the first link only, which halves the shuffle size.
    targets = targets.withColumn(
        "iri", when(coalesce("position", lit(0)) == 0, col("iri"))
    )
    ordered_classes = sort_array(collect_list(struct("position", "cls")))
    return (
        with_classes(targets, entity_classes, "left")
        .groupBy("article_id")
        .agg(F.max("iri").alias("iri"), ordered_classes["cls"].alias("classes"))
    )


def annotate(
    articles: DataFrame, entity_classes: DataFrame, pool_by_iri: bool = True
) -> DataFrame:
    """Return ``(article_id, iri, text)`` with typed links rendered as ``<[form|Class]>`` and others as plain text.

    ``articles`` must be split at their links and have a stable ``article_id``; ``entity_classes`` has one
    ``(iri, cls)`` row per entity. An article is kept if it has a typed link or, with ``pool_by_iri``,
    if any article with the same IRI has one.
    """
    # The final join infers this filter for only one branch; applying it explicitly lets both reuse one shuffle.
    link_classes = resolve_link_classes(
        articles.filter(col("article_id").isNotNull()), entity_classes
    )
    selected = link_classes.filter(exists("classes", isnotnull))
    if pool_by_iri:
        selected = skew_join(
            link_classes, selected.select("iri").distinct(), "iri", "left_semi"
        )
    texts = articles.select("article_id", "gaps", col("links.form").alias("forms"))
    text = build_annotated_text(col("gaps"), col("forms"), col("classes"))
    return join_document_results(texts, selected, "article_id").select(
        "article_id", "iri", text.alias("text")
    )
