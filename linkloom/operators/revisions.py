"""Compute the links added and removed by each page revision."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode_outer,
    lag,
    spark_partition_id,
    struct,
    when,
)

from linkloom.edition import Edition
from linkloom.operators.articles import (
    filter_content_articles,
    split_at_links,
    convert_to_plain_text,
    with_iri,
)
from linkloom.operators.changes import is_deletion, diff_row_counts
from linkloom.operators.joins import skew_join, approx_semi_join_filter
from linkloom.storage.scratch import materialize

_ORDER_COLUMNS = ("edited_at", "rev_id")


def with_previous_revision(revisions: DataFrame) -> DataFrame:
    """Add ``previous`` to distinct revisions: the preceding ``rev_id`` of the same ``title``, or null for the first.

    Revisions are range partitioned so that no single task has to sort a heavily edited page. A page's first
    revision in each partition takes its predecessor from the page's last revision in the preceding partition.
    """
    partitioned = materialize(
        revisions.repartitionByRange("title", *_ORDER_COLUMNS).withColumn(
            "range", spark_partition_id()
        )
    )
    last_per_partition = partitioned.groupBy("title", "range").agg(
        F.max(struct(*_ORDER_COLUMNS))["rev_id"].alias("last")
    )
    previous_partition_last = last_per_partition.withColumn(
        "last", lag("last").over(Window.partitionBy("title").orderBy("range"))
    )
    previous_in_partition = lag("rev_id").over(
        Window.partitionBy("title", "range").orderBy(*_ORDER_COLUMNS)
    )
    joined = partitioned.join(previous_partition_last, ["title", "range"])
    return joined.select(
        *revisions.columns, coalesce(previous_in_partition, "last").alias("previous")
    )


def compute_link_changes(
    articles: DataFrame, edits: DataFrame, edition: Edition
) -> DataFrame:
    """Return ``(rev_id, target, iri, change, edited_at)`` for each link target that a revision adds or removes.

    A title's first revision is diffed against the union of its rows in ``articles``. A deletion has no targets.
    Each revision is converted to plain text once, and only the edited articles are converted.
    """
    history = materialize(
        with_previous_revision(edits.select("title", *_ORDER_COLUMNS).distinct())
    )
    upserts = (
        edits.filter(~is_deletion())
        .select("rev_id", "title", "body")
        .dropDuplicates(["rev_id"])
    )
    current_targets = materialize(_extract_link_targets(upserts, edition))

    first_revisions = history.filter(col("previous").isNull()).select("title", "rev_id")
    baseline_targets = _extract_link_targets(
        skew_join(
            approx_semi_join_filter(first_revisions.select("title"))(articles),
            first_revisions,
            "title",
        ),
        edition,
    ).distinct()
    previous_targets = current_targets.toDF("previous", "target").join(
        history.select("previous", "rev_id"), "previous"
    )
    deltas = diff_row_counts(
        baseline_targets.union(previous_targets.select("rev_id", "target")),
        current_targets,
    )
    change = when(col("delta") > 0, "add").otherwise("remove").alias("change")
    return deltas.join(with_iri(history, edition), "rev_id").select(
        "rev_id", "target", "iri", change, "edited_at"
    )


def _extract_link_targets(pages: DataFrame, edition: Edition) -> DataFrame:
    """Return ``(rev_id, target)`` for the distinct link targets of each row."""
    parsed = split_at_links(
        convert_to_plain_text(filter_content_articles(pages, edition), edition)
    )
    targets = parsed.select(
        "rev_id", explode_outer(array_distinct("links.instance")).alias("target")
    )
    return targets.filter(col("target").isNotNull())
