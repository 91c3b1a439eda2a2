"""Substring deduplication within and across documents using recompression.

Shuffling every window would move many times the size of the corpus. Instead, the job identifies unique windows
in two passes and removes the rest:

1. Count anchors (high-level symbols, about one per ten words) across the corpus. A window whose anchor occurs
   only once must be unique.
2. Compute and count full 128-bit hashes only for the windows around repeated anchors.

Both passes need only the values that occur once, which a single aggregation returns along with their positions.
Even a passage found in a third of all documents is therefore aggregated map-side, and never joined or collected.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    get,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    zip_with,
)

from linkloom.llm.batches import (
    chunks,
    tokenise_and_hash,
    limit_arrow_batch_size,
    group_member_indices,
    pieces,
    group_offsets,
    make_text_udf,
)
from linkloom.llm.recompression import select_anchors, hash_windows
from linkloom.llm.rows import (
    PREFIXED_TEXT_COLUMN,
    WORD,
    content_hash,
    prefix_input_columns,
    row_hash,
    text_or_empty,
    restore_with_struct_fields,
)
from linkloom.operators.joins import skew_join
from linkloom.storage.scratch import materialize

_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: int, end: int>>, kept_text string"
# `stretch` packs a span of consecutive windows into a long: start index in the high 32 bits, window count in the low 32.
_SPAN_SCHEMA = "high long, low long, stretch long"
_WORD_BYTES = re.compile(WORD.encode())
_WINDOW_BATCH_SIZE = 2**17


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove repeated passages, adding ``n_words``, ``n_removed``, ``removed`` and ``kept_text`` columns.

    Words are split on ASCII whitespace and compared without normalisation. A word is removed if it is part of
    ``window`` consecutive words that also occur elsewhere in the input, in the same document or another. Every
    occurrence is removed, including those in duplicate documents and rows; deduplicate first to keep one copy.

    ``removed`` lists half-open ``(start, end)`` word ranges. ``kept_text`` omits each removed word and its
    trailing whitespace. Texts shorter than a window are unchanged, and null texts become empty strings.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    limit_arrow_batch_size(documents.sparkSession)
    keyed_df = prefix_input_columns(documents, key=content_hash(text_or_empty()))
    text = text_or_empty(PREFIXED_TEXT_COLUMN)
    text_bytes = text.cast("binary").alias("text")

    anchors_df = keyed_df.select("key.*", text_bytes).mapInArrow(
        partial(_generate_anchor_rows, window=window), f"name long, {_SPAN_SCHEMA}"
    )
    anchor_spans_df = materialize(_find_unique_spans(anchors_df, "name"))

    # Referencing every column makes this document shuffle identical to the one below, so Spark reuses the exchange.
    candidates_df = skew_join(keyed_df, anchor_spans_df, "key", "left").select(
        "key.*", text_bytes, "unique", row_hash(keyed_df).alias("row_key")
    )
    windows_df = candidates_df.mapInArrow(
        partial(_generate_window_rows, window=window),
        f"name long, check long, {_SPAN_SCHEMA}",
    )
    combined_spans_df = anchor_spans_df.union(
        _find_unique_spans(windows_df, "name", "check")
    )
    unique_spans_df = combined_spans_df.groupBy("key").agg(
        flatten(collect_list("unique")).alias("unique")
    )

    dedup_udf = make_text_udf(
        partial(_remove_duplicate_spans, window=window), _RESULT_SCHEMA
    )
    return restore_with_struct_fields(
        skew_join(keyed_df, unique_spans_df, "key", "left"),
        dedup_udf(text, col("unique")),
    )


def _find_unique_spans(spans_df: DataFrame, *hash_columns: str) -> DataFrame:
    """Return ``(key, unique)`` per text, listing the window spans whose hash occurs exactly once."""
    span_aggregates = (
        F.max(field).alias(field) for field in ("high", "low", "stretch")
    )
    singletons_df = (
        spans_df.groupBy(*hash_columns)
        .agg(count("*").alias("count"), *span_aggregates)
        .filter(col("count") == 1)
    )
    sorted_spans = sort_array(collect_list("stretch")).alias("unique")
    return (
        singletons_df.groupBy(struct("high", "low").alias("key"))
        .agg(sorted_spans)
        .withColumn("unique", _merge_adjacent_spans("unique"))
    )


def _merge_adjacent_spans(column_name: str) -> Column:
    """Merge adjacent spans in a sorted array. Most texts reduce to a single span."""

    def span_start(span: Column) -> Column:
        return shiftright(span, 32)

    def span_end(span: Column) -> Column:
        return span_start(span) + span.bitwiseAND(0xFFFFFFFF)

    first_spans = F.filter(
        column_name,
        lambda span, i: ~span_end(get(column_name, i - 1)).eqNullSafe(span_start(span)),
    )
    last_spans = F.filter(
        column_name,
        lambda span, i: ~span_start(get(column_name, i + 1)).eqNullSafe(span_end(span)),
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda first, last: shiftleft(span_start(first), 32)
        + span_end(last)
        - span_start(first),
    )


def _generate_anchor_rows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk, word_counts, word_hashes in _tokenise_batches(batches):
        for offset, block_hashes, starts in _iter_window_blocks(
            word_hashes, _candidate_window_starts(word_counts, window), window
        ):
            signatures, first_windows, last_windows = select_anchors(
                block_hashes, starts, window
            )
            span_columns = _build_span_columns(
                chunk,
                word_counts,
                offset + first_windows,
                last_windows - first_windows + 1,
            )
            yield pa.record_batch({"name": signatures.view(np.int64), **span_columns})


def _generate_window_rows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk, word_counts, word_hashes in _tokenise_batches(batches):
        for offset, block_hashes, starts in _iter_window_blocks(
            word_hashes,
            _candidate_window_starts(word_counts, window, chunk["unique"]),
            window,
        ):
            primary_hash, secondary_hash = (
                hash_windows(block_hashes, window, salt)[starts].view(np.int64)
                for salt in (1, 2)
            )
            yield pa.record_batch(
                {
                    "name": primary_hash,
                    "check": secondary_hash,
                    **_build_span_columns(chunk, word_counts, offset + starts, 1),
                }
            )


def _iter_window_blocks(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(offset, word hashes, relative window starts)`` for blocks of at most ``_WINDOW_BATCH_SIZE`` windows.

    Anchors and hashes depend only on the words within a window, so blocks of a long text need no extra context.
    """
    for i in range(0, len(starts), _WINDOW_BATCH_SIZE):
        block_starts = starts[i : i + _WINDOW_BATCH_SIZE]
        yield block_starts[0], word_hashes[
            block_starts[0] : block_starts[-1] + window
        ], block_starts - block_starts[0]


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield small chunks of documents with their per-document word counts and concatenated word hashes."""
    for batch in batches:
        for row_slice in chunks(batch["text"]):
            yield batch[row_slice], *tokenise_and_hash(
                batch["text"][row_slice].to_pylist()
            )


def _build_span_columns(
    chunk: pa.RecordBatch,
    word_counts: np.ndarray,
    span_starts: np.ndarray,
    span_lengths: np.ndarray | int,
) -> dict:
    """Build the ``_SPAN_SCHEMA`` columns, converting chunk-relative span starts to text-relative ones."""
    text_indices = np.searchsorted(np.cumsum(word_counts), span_starts, "right")
    spans = (
        span_starts - group_offsets(word_counts)[text_indices]
    ) << 32 | span_lengths
    return {
        "high": chunk["high"].take(text_indices),
        "low": chunk["low"].take(text_indices),
        "stretch": spans,
    }


def _candidate_window_starts(
    word_counts: np.ndarray, window: int, unique: pa.Array | None = None
) -> np.ndarray:
    """Return the start indices of windows that fit within one text and are outside its ``unique`` spans."""
    text_indices, positions = group_member_indices(word_counts)
    is_candidate = positions <= word_counts[text_indices] - window
    if unique is not None:
        spans = unique.flatten().to_numpy()
        span_counts = pc.list_value_length(unique).fill_null(0).to_numpy()
        span_starts = np.repeat(group_offsets(word_counts), span_counts) + (spans >> 32)
        span_indices, positions_in_span = group_member_indices(spans & 0xFFFFFFFF)
        is_candidate[span_starts[span_indices] + positions_in_span] = False
    return np.flatnonzero(is_candidate)


def _remove_duplicate_spans(texts: list[bytes], unique: pa.Array, window: int) -> dict:
    word_counts = np.array(
        [sum(len(piece.split()) for piece in pieces(text)) for text in texts], np.int64
    )
    offsets = group_offsets(word_counts)
    duplicate_starts = _candidate_window_starts(word_counts, window, unique)
    starts_by_text = np.split(
        duplicate_starts, np.searchsorted(duplicate_starts, offsets[1:])
    )
    removed_ranges = [
        _covered_ranges(starts - offset, window) if len(starts) else []
        for starts, offset in zip(starts_by_text, offsets)
    ]
    return {
        "n_words": word_counts,
        "n_removed": [
            sum(end - start for start, end in ranges) for ranges in removed_ranges
        ],
        "removed": removed_ranges,
        "kept_text": pa.array(
            list(map(_remove_word_ranges, texts, removed_ranges)), pa.binary()
        ).view(pa.string()),
    }


def _covered_ranges(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into half-open word ranges."""
    gaps = np.flatnonzero(np.diff(starts) > window)
    return list(
        zip(
            starts[np.r_[0, gaps + 1]].tolist(),
            (starts[np.r_[gaps, -1]] + window).tolist(),
        )
    )


def _remove_word_ranges(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    if not ranges:
        return text
    byte_offsets = np.append(
        np.fromiter(map(re.Match.start, _WORD_BYTES.finditer(text)), np.int64),
        len(text),
    )
    boundaries = [
        0,
        *(byte_offsets[word_index] for bounds in ranges for word_index in bounds),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
