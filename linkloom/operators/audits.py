"""Data quality checks for the assumptions that the corpus job makes about its inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    octet_length,
    replace,
    when,
)

from linkloom.functions.nesting import nesting_profile
from linkloom.operators.articles import article_plain_text
from linkloom.operators.columns import with_pushdown_barrier
from linkloom.operators.joins import skew_join

# Delimiters that remain in plain text only when the markup was malformed or nested.
RESIDUAL_MARKUP_TOKENS = ("{{", "}}", "[[", "]]", "{[", "<[", "<!--")


def find_untyped_targets(
    links: DataFrame, entities: DataFrame, types: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return ``(instance, reason, n_links, n_articles)`` for link targets missing from ``entities``.

    The reason is ``other_class`` if the target is a subject in ``types``, ``no_type`` if it only
    appears as an ``iri`` in ``pages``, and ``no_page`` otherwise.
    """
    known_iris = (
        entities.select("iri", lit(0))
        .union(types.select("subject", lit(1)))
        .union(pages.select("iri", lit(2)))
        .toDF("instance", "level")
        .groupBy("instance")
        .agg(F.min("level").alias("level"))
    )
    target_counts = links.groupBy("instance").agg(
        count("*").alias("n_links"), count_distinct("iri").alias("n_articles")
    )
    level = col("level")
    reason = (
        when(level == 1, "other_class").when(level == 2, "no_type").otherwise("no_page")
    )
    return (
        target_counts.join(known_iris, "instance", "left")
        .filter(~level.eqNullSafe(0))
        .select("instance", reason.alias("reason"), "n_links", "n_articles")
    )


def compute_link_agreement(links: DataFrame, page_links: DataFrame) -> DataFrame:
    """Count each page's distinct link targets found in its text only, in the link file only, and in both."""
    in_text = col("in_text")
    in_file = col("in_file")
    return (
        links.select("iri", "instance", lit(True).alias("in_text"))
        .union(page_links.select("source", "target", lit(False)))
        .groupBy("iri", "instance")
        .agg(bool_or(in_text).alias("in_text"), bool_or(~in_text).alias("in_file"))
        .groupBy("iri")
        .agg(
            count_if(in_text & in_file).alias("n_both"),
            count_if(~in_file).alias("n_text_only"),
            count_if(~in_text).alias("n_file_only"),
        )
    )


def find_invalid_redirects(redirects: DataFrame) -> DataFrame:
    """Return redirect sources that have multiple targets, point to themselves, or point to another redirect."""
    pairs = redirects.select("source", "target").distinct()
    sources = pairs.select(
        col("source").alias("target"), lit(True).alias("redirected")
    ).distinct()
    is_self_loop = col("source") == col("target")
    return (
        skew_join(pairs, sources, "target", "left")
        .groupBy("source")
        .agg(
            count("*").alias("n_targets"),
            bool_or(is_self_loop).alias("self_loop"),
            bool_or(~is_self_loop & col("redirected").isNotNull()).alias("unresolved"),
        )
        .filter((col("n_targets") > 1) | col("self_loop") | col("unresolved"))
    )


def find_residual_markup(articles: DataFrame) -> DataFrame:
    """Count ``RESIDUAL_MARKUP_TOKENS`` in articles split at their links, returning ``(iri, mark, n_found)``."""
    text, token = col("text"), col("mark")
    matched_bytes = octet_length(text) - octet_length(replace(text, token))
    return (
        articles.select("iri", article_plain_text().alias("text"))
        .withColumn(
            "mark",
            explode(
                F.filter(lit(list(RESIDUAL_MARKUP_TOKENS)), lambda t: text.contains(t))
            ),
        )
        .groupBy("iri", "mark")
        .agg(F.sum((matched_bytes / octet_length(token)).cast("long")).alias("n_found"))
    )


def with_nesting(articles: DataFrame, depth_limit: int) -> DataFrame:
    """Add the ``nesting_profile`` fields of ``body`` and a ``too_deep`` flag for depths above ``depth_limit``."""
    profiled = with_pushdown_barrier(
        articles, "profile", nesting_profile(col("body"))
    ).select(*articles.columns, "profile.*")
    return profiled.withColumn("too_deep", col("max_depth") > depth_limit)
