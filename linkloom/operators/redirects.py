"""Derive a transitive redirect file from redirect pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, struct, when

from linkloom.edition import Edition
from linkloom.functions.titles import extract_redirect_title, title_iri
from linkloom.operators.columns import with_pushdown_barrier
from linkloom.operators.joins import skew_join
from linkloom.storage.scratch import IterationCheckpoint


def extract_redirect_hops(articles: DataFrame, edition: Edition) -> DataFrame:
    """Return ``(source, target)`` for each redirect page's next hop, using the minimum target if there are several."""
    redirect_pages = with_pushdown_barrier(
        articles, "hop", extract_redirect_title(col("body"), edition)
    ).filter(col("hop") != "")
    return redirect_pages.groupBy(title_iri(col("title"), edition).alias("source")).agg(
        F.min(title_iri(col("hop"), edition)).alias("target")
    )


def resolve_redirect_chains(hops: DataFrame) -> DataFrame:
    """Return ``(source, target, hops)`` with each source's final target, or nulls if its chain reaches a cycle.

    Uses pointer jumping: each unresolved source advances to its target's current target, doubling the distance
    covered per iteration. Once an iteration resolves no source, all remaining chains must lead into cycles.
    """
    is_finished = col("finished")
    checkpoint = IterationCheckpoint(
        hops.withColumns({"hops": lit(1).cast("long"), "finished": lit(False)})
    )
    n_unfinished = None
    while True:
        checkpoint.advance(
            checkpoint.rows.filter(is_finished).unionByName(
                _jump_pointers(checkpoint.rows)
            )
        )
        previous_n_unfinished = n_unfinished
        n_unfinished = checkpoint.rows.filter(~is_finished).count()
        if n_unfinished in (0, previous_n_unfinished):
            break
    return checkpoint.rows.select(
        "source",
        when(is_finished, col("target")).alias("target"),
        when(is_finished, col("hops")).cast("int").alias("hops"),
    )


def _jump_pointers(chains: DataFrame) -> DataFrame:
    successors = chains.select(
        col("source").alias("target"),
        struct("target", "hops", "finished").alias("next"),
    )
    return skew_join(
        chains.filter(~col("finished")), successors, "target", "left"
    ).select(
        "source",
        coalesce("next.target", "target").alias("target"),
        (col("hops") + coalesce("next.hops", lit(0))).alias("hops"),
        coalesce("next.finished", lit(True)).alias("finished"),
    )


def format_redirect_line(edition: Edition) -> Column:
    """Format ``source`` and ``target`` as a line of the redirect file."""
    predicate = lit(f"http://{edition.host}/ontology/wikiPageRedirects")
    return format_string("<%s> <%s> <%s> .", "source", predicate, "target")
