"""Sharded Kneser-Ney models for n-gram tables that are too large for a single process.

The counts stay in a DataFrame. An n-gram's probability depends only on the fixed-size ``GlobalCounts`` and on
the n-grams that share its last two context bytes. Each task can therefore estimate one shard of the models and
score the n-grams routed to it. The results match those of the unsharded models.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, least, lit, shiftright

from linkloom.llm.batches import group_member_indices, group_offsets
from linkloom.llm.kneser_ney import (
    ClassModels,
    NgramTable,
    GlobalCounts,
    estimate_models,
)

REQUESTS_SCHEMA = "array<struct<shard: int, grams: array<long>>>"
_COUNT_LEVELS = 2**12
_HASH_MULTIPLIER = 2_654_435_761
# Sum log-probabilities as fixed-point integers so that the result does not depend on row order.
_LOG_PROB_SCALE = 2**26


@dataclass(frozen=True)
class _Shards:
    counts: DataFrame
    order: int
    discount: float
    summary: GlobalCounts
    number: int

    def sums(self, requests: DataFrame) -> DataFrame:
        """Score ``(id, shard, grams)`` requests and return ``(id, logs)``, the per-class log-likelihoods for each id."""
        counts = self.counts.withColumn("shard", self.shard())
        partitioned = counts.unionByName(
            requests, allowMissingColumns=True
        ).repartitionById(self.number, "shard")
        score_shard = partial(
            _score_shard_requests,
            order=self.order,
            discount=self.discount,
            summary=self.summary,
        )
        partial_sums = partitioned.sortWithinPartitions("id").mapInArrow(
            score_shard, "id long, first long, second long"
        )
        return partial_sums.groupBy("id").agg(
            array(
                F.sum("first") / _LOG_PROB_SCALE, F.sum("second") / _LOG_PROB_SCALE
            ).alias("logs")
        )

    def shard(self) -> Column:
        """Return the shard id for the ``gram`` column. Must match the hashing in ``build_shard_requests``."""
        context_hash = shiftright(
            shiftright("gram", 8).bitwiseAND(0xFFFF) * _HASH_MULTIPLIER, 16
        )
        return (context_hash % self.number).cast("int").alias("shard")


@dataclass(frozen=True)
class ShardedModels:
    """Model ``shards`` plus precomputed scores for the most ``frequent`` n-grams, which then need no shuffle."""

    shards: _Shards
    frequent: NgramTable


def class_models(
    counts: DataFrame, order: int, discount: float, max_ngrams: int
) -> ClassModels | ShardedModels:
    """Build models from a materialised ``(gram, counts)`` table, collecting at most ``max_ngrams`` n-grams to the driver.

    The ``counts`` column holds the count for each of the two classes, followed by each class's own part of that
    count. Models of order 1 or 2 are always small, so they are never sharded.
    """
    num_ngrams = counts.count()
    if num_ngrams <= max_ngrams or order <= 2:
        return estimate_models(*_counts_to_arrays(counts.toArrow()), order, discount)
    num_shards = max(
        ceil(num_ngrams / max_ngrams),
        counts.sparkSession.sparkContext.defaultParallelism,
    )
    shards = _Shards(
        counts, order, discount, _collect_global_counts(counts), num_shards
    )
    request_columns = (
        col("gram").alias("id"),
        shards.shard(),
        array("gram").alias("grams"),
    )
    frequent_scores = (
        shards.sums(
            _filter_frequent_ngrams(counts, max_ngrams).select(*request_columns)
        )
        .toArrow()
        .sort_by("id")
    )
    return ShardedModels(
        shards,
        NgramTable(
            frequent_scores["id"].to_numpy(),
            _lists_to_matrix(frequent_scores["logs"], 2),
        ),
    )


def build_shard_requests(
    ngrams: np.ndarray, counts: np.ndarray, shards: int
) -> pa.Array:
    """Group each text's n-grams by shard as ``REQUESTS_SCHEMA``. ``ngrams`` is flat, with ``counts`` entries per text."""
    keys = (
        group_member_indices(counts)[0] * shards
        + ((ngrams >> 8 & 0xFFFF) * _HASH_MULTIPLIER >> 16) % shards
    )
    sort_indices = np.argsort(keys, kind="stable")
    keys, starts = np.unique(keys[sort_indices], return_index=True)
    ngram_lists = pa.ListArray.from_arrays(
        np.append(starts, len(ngrams)), ngrams[sort_indices]
    )
    requests = pa.StructArray.from_arrays(
        [(keys % shards).astype(np.int32), ngram_lists], ["shard", "grams"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(keys, np.arange(len(counts) + 1) * shards), requests
    )


def _collect_global_counts(counts: DataFrame) -> GlobalCounts:
    class_counts = col("counts")
    discounted_mass = counts.agg(
        *(F.sum(class_counts[index] - class_counts[index + 2]) for index in range(2))
    ).first()
    trigrams = counts.select(col("gram").bitwiseAND(0xFFFFFF).alias("gram")).distinct()
    bigrams = (
        trigrams.groupBy(col("gram").bitwiseAND(0xFFFF).alias("pair"))
        .count()
        .toArrow()
        .sort_by("pair")
    )
    return GlobalCounts(
        np.array(discounted_mass),
        bigrams["pair"].to_numpy(),
        bigrams["count"].to_numpy(),
    )


def _filter_frequent_ngrams(counts: DataFrame, max_ngrams: int) -> DataFrame:
    capped_count = least(col("counts")[0] + col("counts")[1], lit(_COUNT_LEVELS))
    count_values, num_ngrams = np.array(
        sorted(counts.groupBy(capped_count).count().collect(), reverse=True)
    ).T
    return counts.filter(
        capped_count > float(count_values[np.cumsum(num_ngrams) > max_ngrams][0])
    )


def _score_shard_requests(
    batches: Iterator[pa.RecordBatch],
    order: int,
    discount: float,
    summary: GlobalCounts,
) -> Iterator[pa.RecordBatch]:
    """Buffer a shard's count rows, which must arrive first, then score its requests batch by batch."""
    count_batches, models = [], None
    for batch in batches:
        requests = batch.filter(batch["id"].is_valid())
        if models is None:
            count_batches.append(batch.filter(batch["id"].is_null()))
        if len(requests):
            models = models or estimate_models(
                *_counts_to_arrays(pa.Table.from_batches(count_batches)),
                order,
                discount,
                summary,
            )
            ngrams, inverse = np.unique(
                requests["grams"].flatten().to_numpy(), return_inverse=True
            )
            log_probs = np.rint(
                np.log(models.probabilities(ngrams)) * _LOG_PROB_SCALE
            ).astype(np.int64)[inverse]
            first_sums, second_sums = np.add.reduceat(
                log_probs, group_offsets(requests["grams"].value_lengths().to_numpy())
            ).T
            yield pa.record_batch(
                {"id": requests["id"], "first": first_sums, "second": second_sums}
            )


def _counts_to_arrays(counts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ngrams = counts["gram"].to_numpy()
    sort_indices = np.argsort(ngrams)
    count_matrix = _lists_to_matrix(counts["counts"], 4)[sort_indices]
    return ngrams[sort_indices], count_matrix[:, :2], count_matrix[:, 2:]


def _lists_to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.concatenate(
        [np.empty(0), *(chunk.flatten().to_numpy() for chunk in lists.chunks)]
    ).reshape(-1, width)
