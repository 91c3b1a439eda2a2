"""Title and wiki markup queries, covering the individual conversion steps and the full pipeline."""

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, regexp_replace, struct

from linkloom.functions import markup
from linkloom.functions.full_markup import full_grammar
from linkloom.functions.strings import TextStep
from linkloom.functions.titles import title_iri
from linkloom.operators import audits
from linkloom.operators.articles import (
    on_body,
    make_title_step,
    article_plain_text,
    transform_articles,
)
from linkloom.operators.columns import apply_text_steps
from linkloom.queries.snapshot import get_edition, build_full_plan
from linkloom.sources.tables import read_table


def _rewrite_articles(
    spark: SparkSession, folder: str, steps: Iterable[TextStep]
) -> DataFrame:
    return apply_text_steps(
        read_table(spark, folder, "articles").toDF("title", "text"), "text", steps
    )


def title_to_iri(spark: SparkSession, folder: str) -> DataFrame:
    """Return each title's IRI for the snapshot's language, for English, and for an empty language code."""
    edition = get_edition(spark)
    iri_structs = (
        struct(
            lit(language).alias("language"),
            title_iri(col("title"), replace(edition, language=language)).alias("iri"),
        )
        for language in dict.fromkeys((edition.language, "en", ""))
    )
    titles_df = read_table(spark, folder, "articles").select("title").distinct()
    return titles_df.select("title", inline(array(*iri_structs)))


def markup_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies without comments and footnotes, and with fixed words in place of code and formulas."""
    return _rewrite_articles(spark, folder, markup.BLOCKS)


def markup_images(spark: SparkSession, folder: str) -> DataFrame:
    """Remove embedded images and their captions from article bodies."""
    return _rewrite_articles(spark, folder, markup.IMAGES)


def remove_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Remove template calls from article bodies, ending each call at its first closing delimiter."""
    return _rewrite_articles(spark, folder, markup.TEMPLATES)


def markup_headings_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Remove section headings and list markers from article bodies."""
    return _rewrite_articles(spark, folder, markup.HEADINGS_AND_LISTS)


def markup_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten tables in article bodies to their cell text."""
    return _rewrite_articles(spark, folder, markup.TABLES)


def markup_inline(spark: SparkSession, folder: str) -> DataFrame:
    """Strip HTML tags, emphasis and external link markup from article bodies, keeping the enclosed text."""
    return _rewrite_articles(spark, folder, markup.INLINE)


def markup_links(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite internal links in article bodies as markers containing the anchor text and target IRI."""
    return _rewrite_articles(spark, folder, [markup.mark_links(get_edition(spark))])


def plain_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every article to plain text, preserving internal links."""
    return build_full_plan(spark, folder).plain


def full_markup_text(
    spark: SparkSession, folder: str, depth_limit: int = 40
) -> DataFrame:
    """Convert every article to plain text with links using the full grammar, which handles nested and broken markup.

    Markup is converted at any depth. ``too_deep`` flags articles that exceed ``depth_limit``; most are malformed.
    """
    plan = build_full_plan(spark, folder)
    flagged_df = audits.with_nesting(plan.articles, depth_limit).select(
        "title", "body", "too_deep"
    )
    return replace(plan, articles=flagged_df, grammar=full_grammar).plain


def markup_depth(spark: SparkSession, folder: str, depth_limit: int = 2) -> DataFrame:
    """Report each article's template, link and table nesting depth, unmatched delimiter count and ``too_deep`` flag."""
    return audits.with_nesting(
        build_full_plan(spark, folder).content, depth_limit
    ).drop("title", "body")


def unlinked_text(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every article to plain text without markup or links."""
    return build_full_plan(spark, folder).cut.select(
        "iri", article_plain_text().alias("text")
    )


def markup_residue(spark: SparkSession, folder: str) -> DataFrame:
    """Find articles with residual markup after conversion, which would leak into the corpus."""
    return audits.find_residual_markup(build_full_plan(spark, folder).cut)


def article_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Chain built-in and custom steps: convert titles to English IRIs, remove templates and replace digits with 0."""

    def zero_digits(title: Column, body: Column) -> tuple[Column, Column]:
        return title, regexp_replace(body, "[1-9]", "0")

    to_english_iri = partial(
        title_iri, edition=replace(get_edition(spark), language="en")
    )
    steps = [
        make_title_step(to_english_iri),
        *map(on_body, markup.TEMPLATES),
        zero_digits,
    ]
    return transform_articles(read_table(spark, folder, "articles"), steps)
