"""Batch, validate, deduplicate and apply change feeds."""

from collections.abc import Iterator, Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, md5, struct, xxhash64

from linkloom.operators.joins import skew_join
from linkloom.operators.triples import TERMS, split_lines


def split_feed_into_batches(
    feed: DataFrame, num_batches: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split a stored feed into ``num_batches`` equal ``published_at`` intervals, yielding ``(name, batch)`` pairs.

    Batch names include an order-independent digest of all rows, so that a different feed is never mistaken for
    one that was already applied.
    """
    published_at = col("published_at")
    digest = md5(F.sum(xxhash64("*").cast("decimal(38, 0)")).cast("string"))
    min_ts, max_ts, digest = feed.agg(
        F.min(published_at), F.max(published_at), digest
    ).first()
    if min_ts is None:
        return
    duration = max_ts - min_ts + timedelta(seconds=1)
    bounds = [
        lit((min_ts + duration * i / num_batches).isoformat()).cast("timestamp_ntz")
        for i in range(num_batches + 1)
    ]
    for batch_number, (start, end) in enumerate(pairwise(bounds), 1):
        batch_name = f"{max_ts:%Y%m%dT%H%M%S%f}-{digest}-{batch_number}of{num_batches}"
        yield batch_name, feed.filter((published_at >= start) & (published_at < end))


def get_latest_changes(
    changes: DataFrame, applied: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest change per key by the ``order`` columns, unless ``applied`` has the same or a newer version.

    Rows in ``applied`` that did not originate from a change have null ``order`` columns.
    """
    value_cols = [column for column in changes.columns if column not in keys]
    latest = changes.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order)).alias("change")
    )
    applied_versions = applied.filter(col(order[0]).isNotNull()).select(
        *keys, struct(*order).alias("known")
    )
    joined = skew_join(latest.select(*keys, "change.*"), applied_versions, keys, "left")
    return joined.filter(col("known").isNull() | (struct(*order) > col("known"))).drop(
        "known"
    )


def is_deletion() -> Column:
    """Return whether an edit feed row is a page deletion."""
    return col("op") == "delete"


def _is_valid_type_change() -> Column:
    return coalesce(col("is_triple") & col("op").isin("add", "remove"), lit(False))


def valid_type_changes(feed: DataFrame) -> DataFrame:
    """Return ``(subject, predicate, object, change_id, changed_at, present)`` for each triple addition or removal."""
    valid = split_lines(feed).filter(_is_valid_type_change())
    return valid.select(
        *TERMS, "change_id", "changed_at", (col("op") == "add").alias("present")
    )


def invalid_type_changes(feed: DataFrame) -> DataFrame:
    """Return the original type feed rows whose line is not a valid triple or whose operation is unknown."""
    return split_lines(feed).filter(~_is_valid_type_change()).select(*feed.columns)


def apply_type_changes(types: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply the entire feed to ``types`` and return the resulting distinct triples."""
    history = valid_type_changes(feed).unionByName(
        types.withColumn("present", lit(True)), allowMissingColumns=True
    )
    latest = F.max(struct("changed_at", "change_id", "present"))
    return (
        history.groupBy(*TERMS)
        .agg(latest["present"].alias("present"))
        .filter("present")
        .drop("present")
    )


def diff_entity_classes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(iri, old_cls, new_cls)`` for changed entities, given one ``(iri, cls)`` row per entity in each input."""
    joined = old.select("iri", col("cls").alias("old_cls")).join(
        new.select("iri", col("cls").alias("new_cls")), "iri", "full"
    )
    return joined.filter(~col("old_cls").eqNullSafe(col("new_cls")))


def diff_row_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each row whose occurrence count changed, with ``delta`` as its count in ``new`` minus that in ``old``."""
    deltas = old.withColumn("delta", lit(-1)).unionByName(
        new.withColumn("delta", lit(1))
    )
    return (
        deltas.groupBy(*old.columns)
        .agg(F.sum("delta").alias("delta"))
        .filter(col("delta") != 0)
    )
