"""Convert raw articles to plain text and extract their links."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from linkloom.edition import Edition
from linkloom.functions.links import (
    split_on_link_markers,
    marked_links,
    marker_contents,
)
from linkloom.functions.markup import basic_grammar
from linkloom.functions.strings import TextStep, interleave
from linkloom.functions.titles import starts_with_redirect, title_iri
from linkloom.operators.columns import (
    cached_expression,
    explode_with_position,
    apply_text_steps,
    with_pushdown_barrier,
)

Grammar = Callable[[Edition], Iterable[TextStep]]
ArticleStep = Callable[[Column, Column], tuple[Column, Column]]


def is_content(edition: Edition) -> Column:
    """Return whether ``body`` is non-null and not a redirect."""
    return col("body").isNotNull() & ~starts_with_redirect(col("body"), edition)


def with_iri(articles: DataFrame, edition: Edition) -> DataFrame:
    return with_pushdown_barrier(
        articles, "iri", cached_expression(articles, title_iri, "title", edition)
    )


def filter_content_articles(articles: DataFrame, edition: Edition) -> DataFrame:
    """Drop redirects and null bodies, and add ``iri`` as the first column."""
    return with_iri(articles.where(is_content(edition)), edition).select(
        "iri", *articles.columns
    )


def convert_to_plain_text(
    articles: DataFrame, edition: Edition, grammar: Grammar = basic_grammar
) -> DataFrame:
    """Replace ``title`` and ``body`` with a ``text`` column of plain text with link markers.

    Articles that are empty or turn out to be redirects once markup is removed are dropped.
    """
    converted = apply_text_steps(
        articles.drop("title").withColumnRenamed("body", "text"),
        "text",
        grammar(edition),
    )
    text = col("text")
    return converted.where((text != "") & ~starts_with_redirect(text, edition))


def split_at_links(articles: DataFrame) -> DataFrame:
    """Split ``text`` into ``links`` and ``gaps``, the text segments around the links.

    The split is lossless and enables column pruning: a step that needs only the link targets, or only
    the text, reads just that column of a stored table.
    """
    with_contents = articles.withColumn(
        "contents", cached_expression(articles, marker_contents, "text")
    )
    split_columns = {
        "gaps": split_on_link_markers(col("text"), col("contents")),
        "links": cached_expression(articles, marked_links, "contents"),
    }
    return with_contents.withColumns(split_columns).drop("text", "contents")


def with_article_id(articles: DataFrame) -> DataFrame:
    """Add a unique ``article_id`` to each row, including duplicates. IDs are stable only once materialized."""
    return articles.withColumn("article_id", monotonically_increasing_id())


def explode_article_links(articles: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``(iri, link_no, form, instance)`` for every link in the output of ``split_at_links``."""
    links = explode_with_position(
        articles, "links", "link_no", "link", "iri", *keep_cols
    )
    return links.select("iri", *keep_cols, "link_no", "link.form", "link.instance")


def article_plain_text() -> Column:
    """Rebuild an article's text from ``gaps`` and ``links``, replacing each link with its anchor text."""
    return interleave(col("gaps"), col("links.form"))


def transform_articles(articles: DataFrame, steps: Iterable[ArticleStep]) -> DataFrame:
    """Apply ``steps`` in order to the ``title`` and ``body`` columns."""
    for step in steps:
        title, body = step(col("title"), col("body"))
        articles = articles.withColumns({"title": title, "body": body})
    return articles


def make_title_step(step: TextStep) -> ArticleStep:
    """Build an article step that transforms only the title. ``step`` may be an expression or a (pandas) UDF."""
    return lambda title, body: (step(title), body)


def on_body(step: TextStep) -> ArticleStep:
    """Build an article step that transforms only the body. ``step`` may be an expression or a (pandas) UDF."""
    return lambda title, body: (title, step(body))
