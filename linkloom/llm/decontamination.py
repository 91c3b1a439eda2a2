"""Detect benchmark contamination in training text using spaced seeds (Ma, Tromp and Li, 2002).

A mask such as ``111010111`` hashes the tokens at its ones and ignores those at its zeros, so it still matches
where a word was substituted. Both sides are hashed with every mask and joined on the hash, and the window
around each hit is verified token by token. Only built-in functions are used, and hashes that are absent from
the benchmark are filtered out map-side, before any shuffle.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from linkloom.llm.rows import (
    content_hash,
    prefix_input_columns,
    text_or_empty,
    restore_input_columns,
)
from linkloom.operators.columns import with_pushdown_barrier
from linkloom.operators.joins import skew_join, approx_semi_join_filter
from linkloom.storage.scratch import materialize

_TOKEN = r"[\p{L}\p{M}\p{N}]+"


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Matching parameters: an overlap is ``window`` consecutive item tokens with at most ``substitutions`` replaced.

    The masks must be lossless: for any substitution positions, some placement of a mask avoids them all. This is
    validated on construction. An item shorter than the window must match exactly and in full. An item shorter
    than the shortest contiguous (all-ones) mask is ignored, since such short sequences also match by chance.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")

    def __post_init__(self):
        if not self.masks or any(
            mask.strip("01") or mask.strip("0") != mask or not mask
            for mask in self.masks
        ):
            raise ValueError(
                "a mask consists of ones and zeros, and starts and ends with a one"
            )
        hashed_positions = [
            {offset + position for position in _mask_positions(mask)}
            for mask, offset in self.placements
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(
                positions.isdisjoint(replaced) for positions in hashed_positions
            ):
                raise ValueError(
                    f"the masks miss a window whose tokens {replaced} are replaced"
                )

    @property
    def placements(self) -> list[tuple[str, int]]:
        """All ``(mask, offset)`` pairs for which the mask fits inside a window."""
        return [
            (mask, offset)
            for mask in self.masks
            for offset in range(self.window - len(mask) + 1)
        ]

    @property
    def shortest_item(self) -> int:
        return min(
            [self.window, *(len(mask) for mask in self.masks if "0" not in mask)]
        )


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    max_broadcast_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Add ``contaminated``, ``overlap_tokens`` and ``overlaps`` by matching against an ``(item_id, text)`` benchmark.

    Tokens are lowercased runs of letters and digits, so matching ignores case, punctuation and layout.
    ``overlaps`` lists the spans ``(start, end, item_id, substitutions)`` covered by matching windows: token
    positions (end exclusive), the smallest matching item ID, and the minimum substitution count of any
    window. Null and empty texts never match on either side, and an empty benchmark flags no documents.

    The benchmark index is broadcast if its measured size fits in ``max_broadcast_bytes``. Otherwise a
    skew-aware shuffle join splits the hot seeds. Both strategies give the same result.
    """
    overlaps = _merge_overlapping_windows(
        _find_matching_windows(documents, benchmark, seeds, max_broadcast_bytes)
    )
    joined = skew_join(
        prefix_input_columns(documents, key=content_hash(text_or_empty())),
        materialize(overlaps),
        "key",
        "left",
    )
    result_columns = {
        "contaminated": col("overlaps").isNotNull(),
        "overlap_tokens": coalesce("overlap_tokens", lit(0)),
        "overlaps": coalesce("overlaps", array()),
    }
    return restore_input_columns(joined, result_columns)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the documents that ``mark_contamination`` does not flag, with all their columns unchanged."""
    marked = mark_contamination(
        prefix_input_columns(documents, text=col("text")), benchmark, seeds
    )
    return restore_input_columns(marked.filter(~col("contaminated")))


def _tokenise(df: DataFrame, id_col: Column) -> DataFrame:
    """Return ``id_col`` and ``tokens``, the 64-bit hashes of each text's tokens."""
    tokens = transform(
        regexp_extract_all(lower("text"), lit(_TOKEN), 0), lambda token: xxhash64(token)
    )
    return with_pushdown_barrier(
        df.select(id_col, text_or_empty().alias("text")), "tokens", tokens
    ).drop("text")


def _seed_hash(tokens_col: str, start: Column, mask: str) -> Column:
    return xxhash64(
        xxhash64(lit(mask)),
        *(get(tokens_col, start + position) for position in _mask_positions(mask)),
    )


def _build_seed_index(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return ``(window, item_id, seed, offset)`` for each mask placement in each distinct benchmark window."""
    items = _tokenise(benchmark, col("item_id")).filter(
        F.size("tokens") >= seeds.shortest_item
    )
    last_start = greatest(F.size("tokens") - seeds.window + 1, lit(1))
    starts = items.withColumn("start", explode(sequence(lit(1), last_start)))
    window = F.slice("tokens", col("start"), seeds.window).alias("window")
    windows = starts.groupBy(window).agg(F.min("item_id").alias("item_id"))
    return _explode_seeds(windows, "window", "offset", seeds)


def _explode_seeds(
    df: DataFrame, tokens_col: str, position_col: str, seeds: SpacedSeeds
) -> DataFrame:
    """Explode to one row, with its ``seed`` hash, per token position and mask that fits at that position."""
    df = df.withColumn(position_col, explode(sequence(lit(0), F.size(tokens_col) - 1)))
    position = col(position_col)
    hashes = (
        when(
            position + len(mask) <= F.size(tokens_col),
            _seed_hash(tokens_col, position, mask),
        )
        for mask in seeds.masks
    )
    return df.withColumn("seed", explode(array(*hashes))).filter(
        col("seed").isNotNull()
    )


def _find_matching_windows(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Return ``(key, start, end, item_id, substitutions)`` for each verified window of each distinct text."""
    index = materialize(_build_seed_index(benchmark, seeds))
    texts = _tokenise(documents, content_hash(text_or_empty()).alias("key")).filter(
        F.size("tokens") >= seeds.shortest_item
    )
    hits = approx_semi_join_filter(index.select("seed"))(
        _explode_seeds(texts, "tokens", "at", seeds)
    )
    max_offset = seeds.window - min(map(len, seeds.masks))
    hits = hits.withColumn("origin", greatest(col("at") - max_offset, lit(0)))
    hits = hits.withColumn(
        "context", F.slice("tokens", col("origin") + 1, max_offset + seeds.window)
    ).drop("tokens")

    row_bytes = 8 * (seeds.window + 10)
    can_broadcast = index.count() * row_bytes <= max_broadcast_bytes
    candidates = (
        hits.join(broadcast(index), "seed")
        if can_broadcast
        else skew_join(hits, index, "seed")
    )

    start = col("at") - col("offset")
    size = F.size("window")
    token_matches = (
        get("window", i) == get("context", start - col("origin") + i)
        for i in range(seeds.window)
    )
    substitutions = size - reduce(
        add, (when(is_match, 1).otherwise(0) for is_match in token_matches)
    )
    in_bounds = (start >= 0) & (start + size <= col("origin") + F.size("context"))
    max_substitutions = when(size == seeds.window, seeds.substitutions).otherwise(0)
    verified = candidates.filter(in_bounds & (substitutions <= max_substitutions))
    return verified.groupBy("key", start.alias("start")).agg(
        F.max(start + size).alias("end"),
        F.min("item_id").alias("item_id"),
        F.min(substitutions).alias("substitutions"),
    )


def _merge_overlapping_windows(windows: DataFrame) -> DataFrame:
    """Merge overlapping windows into spans and return ``(key, overlap_tokens, overlaps)``."""
    window_spec = Window.partitionBy("key").orderBy("start")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    windows = windows.withColumn(
        "opens", when(col("start") < previous_max_end, 0).otherwise(1)
    )
    spans = (
        windows.withColumn("stretch", F.sum("opens").over(window_spec))
        .groupBy("key", "stretch")
        .agg(
            F.max("end").alias("end"),
            *(
                F.min(name).alias(name)
                for name in ("start", "item_id", "substitutions")
            ),
        )
    )
    return spans.groupBy("key").agg(
        F.sum(col("end") - col("start")).alias("overlap_tokens"),
        array_sort(
            collect_list(struct("start", "end", "item_id", "substitutions"))
        ).alias("overlaps"),
    )
