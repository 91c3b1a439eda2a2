"""Surface forms of linked resources: alternative names, the gazetteer, and name statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    format_string,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from linkloom.functions.arrays import array_scan
from linkloom.operators.annotation import with_classes
from linkloom.operators.articles import article_plain_text
from linkloom.operators.columns import explode_with_position
from linkloom.operators.components import connected_components
from linkloom.operators.joins import join_document_results, skew_join
from linkloom.storage.scratch import materialize


def extract_alternative_names(links: DataFrame) -> DataFrame:
    """Return the distinct ``(instance, form)`` pairs of the links."""
    return links.select("instance", "form").distinct()


def with_label_line(names: DataFrame) -> DataFrame:
    """Add ``line``, the name formatted as an ``rdfs:label`` statement. Neither value is escaped."""
    return names.withColumn(
        "line", format_string('%s rdfs:label "%s" .', "instance", "form")
    )


def gazetteer(links: DataFrame, classes: DataFrame) -> DataFrame:
    """Return ``(name, iri, cls)``, one row per alternative name and ``(iri, cls)`` row of its resource."""
    typed_names = with_classes(extract_alternative_names(links), classes)
    return typed_names.select(
        col("form").alias("name"), col("instance").alias("iri"), "cls"
    )


def resolve_entities(links: DataFrame, redirects: DataFrame) -> DataFrame:
    """Replace ``instance`` with ``entity`` by following one redirect, using the minimum target if there are several."""
    redirect_targets = redirects.groupBy(col("source").alias("instance")).agg(
        F.min("target").alias("entity")
    )
    resolved = skew_join(links, redirect_targets, "instance", "left")
    return resolved.withColumn("entity", coalesce("entity", "instance")).drop(
        "instance"
    )


def build_linked_texts(
    articles: DataFrame, entity_classes: DataFrame, redirects: DataFrame
) -> DataFrame:
    """Return ``(iri, text, spans)``: the plain text and ordered typed links of each materialized article that has any.

    A span is ``(link_no, span_start, span_end, form, entity, cls)``. Offsets are in code points, end-exclusive.
    """

    def gap_and_link_length(link: Column, index: Column) -> Column:
        return F.length(col("gaps")[index]) + F.length(link["form"])

    end_offsets = F.slice(
        array_scan(
            transform("links", gap_and_link_length),
            lit(0),
            lambda acc, length: acc + length,
        ),
        2,
        size("links"),
    )
    links = explode_with_position(
        articles,
        arrays_zip("links", end_offsets.alias("span_end")),
        "link_no",
        "link",
        "article_id",
    )
    links = links.select(
        "article_id",
        "link_no",
        "link.span_end",
        "link.links.form",
        "link.links.instance",
    )
    start_offset = (col("span_end") - F.length("form")).alias("span_start")
    spans = sort_array(
        collect_list(
            struct("link_no", start_offset, "span_end", "form", "entity", "cls")
        )
    )
    article_spans = (
        resolve_entities(with_classes(links, entity_classes), redirects)
        .groupBy("article_id")
        .agg(spans.alias("spans"))
    )
    texts = articles.select("article_id", "iri", article_plain_text().alias("text"))
    return join_document_results(texts, article_spans, "article_id").drop("article_id")


def _count_links(links: DataFrame) -> DataFrame:
    return links.groupBy("form", "instance").agg(count("*").alias("n_links"))


def count_names(links: DataFrame, redirects: DataFrame) -> DataFrame:
    """Return ``(form, entity, n_links)``, counting links to a redirect towards its target."""
    resolved = resolve_entities(_count_links(links), redirects)
    return resolved.groupBy("form", "entity").agg(F.sum("n_links").alias("n_links"))


def with_name_priors(name_counts: DataFrame) -> DataFrame:
    """Add ``prior`` to the output of ``count_names``: the entity's fraction of all links with that surface form.

    Totals are joined back instead of computed over a window, because one form may refer to very many entities.
    """
    totals = name_counts.groupBy("form").agg(F.sum("n_links").alias("total"))
    prior = col("n_links") / col("total")
    return skew_join(name_counts, totals, "form").select(
        "form", "entity", "n_links", prior.alias("prior")
    )


def build_entity_profiles(
    entities: DataFrame, name_counts: DataFrame, redirects: DataFrame
) -> DataFrame:
    """Return the redirect, name and link counts and the most linked name for each ``(iri, cls)``."""
    redirect_counts = redirects.groupBy(col("target").alias("iri")).agg(
        count_distinct("source").alias("n_redirects")
    )
    name_stats = name_counts.groupBy(col("entity").alias("iri")).agg(
        count("*").alias("n_names"),
        F.sum("n_links").alias("n_links"),
        F.min(struct(-col("n_links"), "form"))["form"].alias("usual_name"),
    )
    profiles = (
        entities.select("iri", "cls")
        .join(redirect_counts, "iri", "left")
        .join(name_stats, "iri", "left")
    )
    return profiles.fillna(0, ["n_redirects", "n_names", "n_links"])


def find_ambiguous_names(
    links: DataFrame, entity_classes: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Return the surface forms linked to at least two ``classes``, with per-class link counts and ``n_instances``."""
    class_counts = [
        F.sum(when(col("cls") == name, col("n_links")).otherwise(0)).alias(
            f"n_{name.lower()}"
        )
        for name in classes
    ]
    totals = (
        with_classes(_count_links(links), entity_classes)
        .groupBy("form")
        .agg(*class_counts, count("*").alias("n_instances"))
    )
    n_classes = sum((col(f"n_{name.lower()}") > 0).cast("int") for name in classes)
    return totals.filter(n_classes > 1)


def cluster_by_shared_names(entries: DataFrame) -> DataFrame:
    """Return ``(iri, cluster_iri, cluster_size)`` for gazetteer entities transitively connected by shared names.

    Each entity gets an edge only to the minimum IRI per name, which connects them all without generating every pair.
    """
    name_iris = materialize(entries.select("name", "iri").distinct())
    min_iris = name_iris.groupBy("name").agg(F.min("iri").alias("first"))
    edges = skew_join(name_iris, min_iris, "name").select("iri", "first")
    components = connected_components(edges.toDF("source", "target")).withColumnRenamed(
        "node", "iri"
    )
    members = skew_join(name_iris.select("iri").distinct(), components, "iri", "left")
    members = materialize(members.withColumn("component", coalesce("component", "iri")))
    clusters = members.groupBy("component").agg(
        F.min("iri").alias("cluster_iri"), count("*").alias("cluster_size")
    )
    return skew_join(members, clusters, "component").drop("component")
