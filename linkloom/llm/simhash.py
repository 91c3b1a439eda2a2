"""Near-duplicate detection using SimHash (Charikar, 2002) and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints are split into segments, each indexed in its own hash table. Two fingerprints within the maximum
Hamming distance must be within a much smaller radius in at least one segment. Candidates are therefore found by
probing the small Hamming ball around each segment value, then verified on the full distance. No match is missed.

Exact duplicates share a fingerprint and are indexed once. Oversized buckets are split into blocks, and each block
pair emits only a spanning forest of its edges, so a large cluster of near-duplicates causes neither task skew nor
a quadratic number of output pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, combinations, repeat
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from linkloom.llm.batches import pieces, apply_text_kernel
from linkloom.llm.rows import deduplicate_with_counts, row_hash, restore_input_columns
from linkloom.operators.components import connected_components
from linkloom.operators.joins import skew_join
from linkloom.storage.scratch import materialize

FINGERPRINT_BITS = 64
_HASH_SEED = 42
_HASH_BATCH_SIZE = 2**15


def with_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a long ``fingerprint`` column in which each bit is set if over half of the shingles' XXH64 hashes set it.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle is treated as
    a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def kernel(texts: list[bytes]) -> dict[str, list[int]]:
        return {"fingerprint": [fingerprint(text, shingle_words) for text in texts]}

    return apply_text_kernel(documents, kernel, "fingerprint long")


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Compute the SimHash fingerprint of one UTF-8 text, as described in ``with_fingerprints``."""
    shingles = chain.from_iterable(_iter_shingles(text, shingle_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, labelling each connected component by its minimum id.

    Fingerprints are connected if they differ in at most ``max_distance`` bits; fingerprint 0 is not a special case.
    Rows with null ids are included, and ``component_id`` is null only if every id in the group is null.
    """
    members_df = _assign_groups(documents, shingle_words, max_distance)
    component_ids_df = members_df.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_join(members_df, component_ids_df, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with its columns unchanged.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by row hash.
    """
    members_df = _assign_groups(documents, shingle_words, max_distance)
    representative = F.min(struct(col("doc_id").isNull(), "doc_id", "key"))
    representatives_df = members_df.groupBy("group").agg(
        representative["key"].alias("key")
    )
    return restore_input_columns(
        deduplicate_with_counts(documents).join(representatives_df, "key", "left_semi")
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int | None = None,
    block_size: int = 512,
) -> DataFrame:
    """Return ``(source, target)`` edges with the same connected components as all pairs within ``max_distance``.

    ``segments`` only affects performance. By default, a segment has roughly as many possible values as there are
    distinct fingerprints, which keeps random collisions rare at any scale.
    """
    if (
        not 0 <= max_distance < FINGERPRINT_BITS
        or not 2 <= (segments or 2) <= FINGERPRINT_BITS
    ):
        raise ValueError(
            f"the distance must be below {FINGERPRINT_BITS}, and the number of segments 2 to {FINGERPRINT_BITS}"
        )
    distinct_df = materialize(fingerprints.select("fingerprint").distinct())
    if segments is None:
        segments = max(
            2,
            min(
                round(FINGERPRINT_BITS / log2(distinct_df.count() + 2)),
                max_distance // 2 + 1,
            ),
        )
    buckets, probe_masks = _multi_index(max_distance, segments)

    entries_df = distinct_df.withColumn("bucket", explode(buckets))
    block_counts_df = entries_df.groupBy("bucket").agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    entries_df = skew_join(
        entries_df, block_counts_df.filter(col("blocks") > 1), "bucket", "left"
    ).fillna({"blocks": 1})
    entries_df = entries_df.withColumn("block", pmod(xxhash64("fingerprint"), "blocks"))
    members = collect_list("fingerprint").alias("members")
    index_df = materialize(entries_df.groupBy("bucket", "block", "blocks").agg(members))

    # Compare each bucket pair once, probing from the lower bucket. Skip self-comparison for singleton buckets.
    probes_df = index_df.withColumn(
        "flip", explode(probe_masks[shiftright("bucket", 32).cast("int")])
    )
    neighbour = col("bucket").bitwiseXOR(col("flip"))
    is_singleton_self_probe = (
        (col("flip") == 0) & (col("blocks") == 1) & (size("members") == 1)
    )
    probes_df = probes_df.filter(
        (neighbour >= col("bucket")) & ~is_singleton_self_probe
    ).select(
        neighbour.alias("bucket"),
        when(col("flip") == 0, col("block")).otherwise(0).alias("first_block"),
        col("members").alias("visitors"),
    )
    matched_probes_df = probes_df.join(
        index_df.select("bucket", "blocks").distinct(), "bucket"
    )
    block_probes_df = matched_probes_df.withColumn(
        "block", explode(sequence("first_block", col("blocks") - 1))
    )
    block_pairs_df = block_probes_df.join(index_df, ["bucket", "block"]).select(
        "visitors", "members"
    )

    def has_match(probe: Column) -> Column:
        return exists(
            "members",
            lambda member: bit_count(probe.bitwiseXOR(member)).between(1, max_distance),
        )

    matched_pairs_df = block_pairs_df.filter(exists("visitors", has_match))
    edges_df = matched_pairs_df.mapInArrow(
        partial(_spanning_forests, max_distance=max_distance),
        "source long, target long",
    )
    # A retried task may produce a different spanning forest. Materialize so readers never see a mix of two attempts.
    return materialize(edges_df)


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``(doc_id, key, fingerprint, group)`` per row, where ``group`` is a fingerprint identifying its component."""
    keyed_df = documents.select("doc_id", "text", row_hash(documents).alias("key"))
    members_df = materialize(with_fingerprints(keyed_df, shingle_words).drop("text"))
    components_df = materialize(
        connected_components(find_hamming_edges(members_df, max_distance))
    ).toDF("fingerprint", "group")
    return skew_join(members_df, components_df, "fingerprint", "left").withColumn(
        "group", coalesce("group", "fingerprint")
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """For each chunk of the text, yield the shingles that end in that chunk."""
    words, has_shingle = [], False
    for chunk in pieces(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        has_shingle |= len(words) >= shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if words and not has_shingle:
        yield [b" ".join(words)]


def _multi_index(max_distance: int, segments: int) -> tuple[Column, Column]:
    """Return a fingerprint's bucket keys and, per segment, the XOR masks that enumerate its Hamming ball.

    A bucket key packs the segment index into the high 32 bits and the segment value into the low 32 bits. The sum
    of ``radius + 1`` over all segments exceeds ``max_distance``, so every match is within at least one radius.
    """
    buckets, probe_masks, shift = [], [], 0
    for segment in range(min(segments, max_distance + 1)):
        width, radius = (
            len(range(segment, FINGERPRINT_BITS, segments)),
            (max_distance - segment) // segments,
        )
        value = shiftrightunsigned("fingerprint", shift).bitwiseAND(2**width - 1)
        bit_flips = (
            bits
            for count in range(radius + 1)
            for bits in combinations(range(width), count)
        )
        buckets.append(value + (segment << 32))
        probe_masks.append(
            lit([sum(1 << bit for bit in bits) for bits in bit_flips]).cast(
                "array<long>"
            )
        )
        shift += width
    return array(*buckets), array(*probe_masks)


def _spanning_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest for each batch of block pairs, with at most one outgoing edge per fingerprint."""
    for batch in filter(len, batches):
        block_pairs = zip(batch["visitors"], batch["members"])
        edges = [
            _find_block_edges(
                left.values.to_numpy(), right.values.to_numpy(), max_distance
            )
            for left, right in block_pairs
        ]
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        roots = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
            endpoints = roots[endpoints[:, roots[endpoints[0]] != roots[endpoints[1]]]]
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"source": nodes[is_non_root], "target": nodes[roots][is_non_root]}
        )


def _find_block_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Compare all pairs across two blocks and return an edge from each fingerprint to its local component's minimum."""
    adjacency = (
        np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance
    )
    sentinel = np.iinfo(np.int64).max
    left_roots, previous_roots = left, None
    while not np.array_equal(left_roots, previous_roots):
        right_roots = np.minimum(
            right, np.where(adjacency, left_roots[:, None], sentinel).min(axis=0)
        )
        previous_roots = left_roots
        left_roots = np.minimum(
            left, np.where(adjacency, right_roots, sentinel).min(axis=1)
        )
    edges = np.block([[left, right], [left_roots, right_roots]])
    return edges[:, edges[0] != edges[1]]
