"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its shuffled documents, one epoch after another. A document's virtual finish time is
its source's cumulative word count, including the document, divided by the source's target. Sorting by finish time
and truncating at the budget gives the target proportions both overall and in every contiguous range of the sequence.

Only built-in functions are used. The queues are built and merged on narrow, range-partitioned rows, so neither
one huge source nor millions of small ones with the same finish time cause task skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from linkloom.llm.rows import (
    WORD,
    deduplicate_with_counts,
    row_hash,
    text_or_empty,
    restore_input_columns,
)
from linkloom.llm.running_totals import with_group_running_total, with_running_total
from linkloom.operators.joins import skew_join
from linkloom.storage.scratch import materialize


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix.

    ``units`` holds each distinct row's ``key``, ``size`` and number of ``copies``, ``targets`` has one row per
    source, and ``schedule`` has one row for each time a copy is sampled.
    """

    source_rows: DataFrame
    units: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source)`` per input row; ``taken`` is words sampled over all epochs."""
        sampled_totals = self.schedule.groupBy("key", "copy").agg(
            F.sum("size").alias("taken")
        )
        joined = _explode_copies(skew_join(self.units, self.targets, "queue")).join(
            sampled_totals, ["key", "copy"], "left"
        )
        sampled_words = coalesce("taken", lit(0)).alias("taken")
        return joined.select(
            "doc_id", "size", "source_size", "target", sampled_words, "queue.source"
        )

    def documents(self, position: str | None = "position") -> DataFrame:
        """Return each document once for every time it is sampled.

        The column named by ``position``, if any, holds the document's word offset in the mix. Sharding by
        that key preserves the mix order.
        """
        distinct_rows = deduplicate_with_counts(self.source_rows)
        samples = self.schedule.select("key", "copy", "position")
        # A row's first copy is sampled only a few times. Its duplicates can be very numerous, so they use a skew join.
        # Both branches reference ``copies`` so that they reuse one shuffle of the documents.
        first_copies = distinct_rows.filter(col("copies") > 0).join(
            samples.filter(col("copy") == 1), "key"
        )
        duplicates = skew_join(
            samples.filter(col("copy") > 1),
            distinct_rows.filter(col("copies") > 1),
            "key",
        )
        return restore_input_columns(
            first_copies.unionByName(duplicates),
            {position: col("position")} if position else None,
        )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    budget_words: float | None = None,
    max_epochs: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of documents that have a ``source`` column, according to the ``(source, weight)`` rows.

    The budget is ``budget_words`` if given, otherwise ``budget_ratio`` times the total word count. It is allocated
    by weight, with each target capped at ``max_epochs`` times its source's size and the excess redistributed. The
    mix never exceeds the budget and samples whole documents, so it misses a target by less than one of that
    source's documents. The result is deterministic for the same rows and seed, regardless of partitioning.

    Null is treated as a regular source. A source without a positive weight has target 0, and duplicate weights are
    summed. A null text or one without words has size 0 and is never sampled. Duplicate rows are queued separately.
    """
    if max_epochs < 1 or budget_ratio < 0 or (budget_words or 0) < 0:
        raise ValueError(
            "a mix needs at least one epoch and a budget that is not negative"
        )
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("long")
    projected = documents.select(
        row_hash(documents).alias("key"),
        "doc_id",
        _source_key(),
        word_count.alias("size"),
    )
    units = materialize(
        projected.groupBy(*projected.columns).agg(count("*").alias("copies"))
    )

    source_sizes = units.groupBy("queue").agg(
        F.sum(col("size") * col("copies")).alias("source_size")
    )
    positive_weights = (
        weights.filter(col("weight") > 0)
        .groupBy(_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        source_sizes.join(positive_weights, "queue", "left").fillna({"weight": 0.0})
    )
    if budget_words is None:
        budget_words = budget_ratio * (
            sources.agg(F.sum("source_size")).first()[0] or 0
        )
    targets = _compute_source_targets(sources, budget_words, max_epochs)

    queued = materialize(
        _compute_finish_times(skew_join(units, targets, "queue"), max_epochs, seed)
    )
    merged = with_running_total(queued, ["finish", "draw", "key", "copy"])
    within_budget = merged.filter(col("before") + col("size") <= budget_words)
    return MixPlan(
        documents, units, targets, within_budget.withColumnRenamed("before", "position")
    )


def cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` by cycling ``pattern`` over the distinct sources in code point order, nulls last."""
    sources = documents.select(col("source").cast("string")).distinct()
    ranked = with_running_total(
        sources.withColumn("size", lit(1)), [asc_nulls_last("source")]
    )
    return ranked.select(
        "source", lit(list(pattern))[col("before") % len(pattern)].alias("weight")
    )


def _source_key() -> Column:
    # Wrap the source in a struct to make the join key null-safe.
    return struct(col("source").cast("string").alias("source")).alias("queue")


def _explode_copies(units: DataFrame) -> DataFrame:
    """Explode to one row per ``copy``, numbered from 1. Two stages keep the arrays small for any number of copies."""
    block_size = 2**16
    blocks = units.withColumn(
        "copy", explode(sequence(lit(1), "copies", lit(block_size)))
    )
    return blocks.withColumn(
        "copy", explode(sequence("copy", least("copies", col("copy") + block_size - 1)))
    )


def _compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit weight until uncapped sources absorb the remainder."""
    capacity = (col("source_size") * max_epochs).cast("double")
    weight = col("weight")
    weighted_sources = sources.filter(weight > 0)
    words_per_weight = 0.0
    prev_uncapped_count = None
    while True:
        is_capped = capacity <= words_per_weight * weight
        aggregates = (
            count_if(~is_capped),
            F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))),
            F.sum(when(is_capped, capacity)),
        )
        uncapped_count, uncapped_weight, capped_words = weighted_sources.agg(
            *aggregates
        ).first()
        if uncapped_count in (0, prev_uncapped_count):
            return sources.select(
                "queue",
                "source_size",
                least(capacity, words_per_weight * weight).alias("target"),
            )
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / float(uncapped_weight)
        )
        prev_uncapped_count = uncapped_count


def _compute_finish_times(units: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Return each source's samples with their finish times, reshuffled every epoch, up to the one that reaches its target."""
    copies = _explode_copies(units.filter((col("size") > 0) & (col("target") > 0)))
    samples = copies.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
    samples = samples.filter(col("epoch") * col("source_size") < col("target"))
    samples = samples.withColumn(
        "draw", shiftrightunsigned(xxhash64(lit(seed), "epoch", "key", "copy"), 12)
    )
    progress = col("epoch") + col("draw") / 2**52
    queued = with_group_running_total(
        samples, "queue", progress, ["epoch", "draw", "key", "copy"]
    )
    finish_time = ((col("before") + col("size")) / col("target")).alias("finish")
    return queued.filter(col("before") < col("target")).select(
        "key", "copy", "epoch", "draw", "size", finish_time
    )
