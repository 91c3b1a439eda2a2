"""Sharding into ranges of equal bytes by histogram sort (Kalé and Krishnan, 1993).

Splitters are found by counting, not sampling. Each pass probes sixteen boundaries inside every range of keys
that still hides a splitter, and sums the exact bytes below each, on a narrow table of keys and sizes. When all
splitters are near enough, the rows are exchanged once. The counts also give every row's slot, so a shard is
sorted by several tasks and may be far larger than one machine. Only built-in functions are used.
"""

from bisect import bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    row_number,
    split,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DataType, IntegralType, StringType

from linkloom.llm.rows import prefix_input_columns, text_or_empty, restore_input_columns
from linkloom.operators.joins import get_shuffle_partitions
from linkloom.storage.files import Folder
from linkloom.storage.scratch import materialize

ROW_OVERHEAD_BYTES = 16
# Keys are compared as hexadecimal strings. These marks sort before all digits, and the first before the second.
_JUST_ABOVE, _TIE_MARK = "!", "/"
_PARTITION_TOLERANCE = 0.25


@dataclass(frozen=True)
class SplitPoint:
    """A boundary between keys, with the exact number of rows and bytes whose keys are smaller."""

    rows: int
    bytes: int
    key: str


@dataclass(frozen=True)
class _KeyRange:
    """The rows from the smallest key ``start.key`` to the largest, ``last``."""

    start: SplitPoint
    last: str
    rows: int
    bytes: int

    @property
    def end(self) -> SplitPoint:
        return SplitPoint(
            self.start.rows + self.rows,
            self.start.bytes + self.bytes,
            self.last + _JUST_ABOVE,
        )


@dataclass(frozen=True)
class _SplitTarget:
    """Wants a cut that has these bytes below it, give or take the slack."""

    bytes: float
    slack: float

    def miss(self, cut: SplitPoint) -> float:
        return abs(cut.bytes - self.bytes)


def shard_documents(
    documents: DataFrame,
    shards: int,
    key: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.001,
    piece_bytes: int = 256 * 2**20,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``. Shards, and the gapless slots of each, follow the order of the key.

    ``key`` is an integer, string or binary column, by default a hash of the id and text, which shuffles the
    documents. ``size`` is by default the UTF-8 bytes of the text plus ``ROW_OVERHEAD_BYTES``. Every boundary lies
    within ``tolerance`` of a shard's bytes, or half the largest row, of its ideal place. A task sorts about
    ``piece_bytes`` at most, and the partitions of the result are in order.

    Null keys come first, and a null or negative size is 0. Shards stay empty if there are too few rows. Rows
    with equal keys are in no set order, and stay together unless that would break the tolerance; in that case
    the input is stored once with a tie-breaker, so that even a key with most of the rows is split.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError(
            "sharding needs at least one shard and a tolerance that is not negative"
        )
    key = xxhash64("doc_id", text_or_empty()) if key is None else key
    size = (
        octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES
        if size is None
        else size
    )
    rows = prefix_input_columns(
        documents, key=key, size=greatest(size.cast("long"), lit(0))
    )
    rows = rows.withColumn(
        "key", _to_sortable_hex(col("key"), rows.schema["key"].dataType)
    )

    weights = materialize(rows.select("key", "size"))
    everything, largest = _compute_full_range(weights)
    per_shard = everything.bytes / shards
    pieces = max(
        ceil(per_shard / piece_bytes),
        ceil(get_shuffle_partitions(rows.sparkSession) / shards),
    )
    shard_goals = [
        _SplitTarget(per_shard * shard, tolerance * per_shard)
        for shard in range(1, shards)
    ]
    per_piece = per_shard / pieces
    piece_goals = [
        _SplitTarget(per_piece * n, _PARTITION_TOLERANCE * per_piece)
        for n in range(shards * pieces)
        if n % pieces
    ]
    goals = shard_goals + piece_goals

    cuts = _find_split_points(weights, everything, goals)
    if any(goal.miss(cut) > max(goal.slack, largest / 2) for goal, cut in cuts.items()):
        tie_breaker = lpad(F.hex(xxhash64(monotonically_increasing_id())), 16, "0")
        rows = materialize(
            rows.withColumn("key", concat("key", lit(_TIE_MARK), tie_breaker))
        )
        cuts = _find_split_points(rows, _compute_full_range(rows)[0], goals)
    return _repartition_by_split_points(
        rows, sorted(cuts[goal].rows for goal in shard_goals), cuts.values()
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new folder, whole or not at all. The files of its subfolder ``shard=N``, by name, are in slot order."""
    writer = sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard")
    Folder(sharded.sparkSession, path).publish(writer.parquet)


def _to_sortable_hex(key: Column, kind: DataType) -> Column:
    """Digits that sort as the key does."""
    if isinstance(kind, IntegralType):
        digits = lpad(F.hex(key.cast("long").bitwiseXOR(-(2**63))), 16, "0")
    elif isinstance(kind, (StringType, BinaryType)):
        digits = concat(lit("0"), F.hex(key))
    else:
        raise TypeError(
            f"a sharding key is an integer, a string or binary, not {kind.simpleString()}"
        )
    return coalesce(digits, lit(""))


def _range_aggregates() -> tuple[Column, ...]:
    return (
        F.min("key").alias("first"),
        F.max("key").alias("last"),
        count("*"),
        F.sum("size"),
    )


def _compute_full_range(weights: DataFrame) -> tuple[_KeyRange, int]:
    """The range of all rows, and the size of the largest."""
    first, last, rows, total, largest = weights.agg(
        *_range_aggregates(), F.max("size")
    ).first()
    return (
        _KeyRange(SplitPoint(0, 0, first or ""), last or "", rows, total or 0),
        largest or 0,
    )


def _find_split_points(
    weights: DataFrame, everything: _KeyRange, goals: list[_SplitTarget]
) -> dict[_SplitTarget, SplitPoint]:
    """Narrow each goal's range until one of its ends is near enough, or it holds a single key."""
    cuts, ranges = {}, [everything]
    while True:
        starts = [part.start.bytes for part in ranges]
        wide = set()
        for goal in goals:
            part = ranges[bisect_right(starts, goal.bytes) - 1]
            nearest = min(part.start, part.end, key=goal.miss)
            if goal.miss(nearest) <= goal.slack or part.start.key == part.last:
                cuts[goal] = nearest
            else:
                wide.add(part)
        goals = [goal for goal in goals if goal not in cuts]
        if not goals:
            return cuts
        ranges = _subdivide_ranges(weights, wide)


def _subdivide_ranges(weights: DataFrame, ranges: set[_KeyRange]) -> list[_KeyRange]:
    """One pass of the histogram: the ranges divided by their next digit, in order. Each gives 18 rows at most."""
    depth = min(len(commonprefix([part.start.key, part.last])) for part in ranges)
    by_prefix = {part.start.key[:depth]: part for part in ranges}
    # There is at most one prefix for each task of the exchange.
    prefixes = broadcast(
        weights.sparkSession.range(1).select(
            explode(_array_literal(by_prefix, "string")).alias("prefix")
        )
    )
    inside = weights.join(
        prefixes, substring("key", 1, depth) == col("prefix"), "left_semi"
    )
    counted = (
        inside.groupBy(substring("key", 1, depth + 1))
        .agg(*_range_aggregates())
        .collect()
    )
    parts = []
    for prefix, bins in groupby(sorted(counted), lambda row: row[0][:depth]):
        below = by_prefix[prefix].start
        for _, first, last, rows, total in bins:
            parts.append(
                _KeyRange(SplitPoint(below.rows, below.bytes, first), last, rows, total)
            )
            below = parts[-1].end
    return parts


def _repartition_by_split_points(
    rows: DataFrame, shard_starts: list[int], cuts: Iterable[SplitPoint]
) -> DataFrame:
    """Send each piece between two cuts to a task of its own, which sorts and numbers it."""
    key_at = {cut.rows: cut.key for cut in cuts} | {0: ""}
    starts = sorted(key_at)
    shard_of = [bisect_right(shard_starts, start) for start in starts]
    first_slot = [
        start - (shard_starts[shard - 1] if shard else 0)
        for start, shard in zip(starts, shard_of)
    ]

    splitters = _array_literal(map(key_at.get, starts), "string")
    strides = _array_literal(
        (2**power for power in reversed(range(len(starts).bit_length()))), "int"
    )

    def advance(piece: Column, stride: Column) -> Column:
        return when(
            get(splitters, piece + stride) <= col("key"), piece + stride
        ).otherwise(piece)

    dealt = rows.withColumn(
        "piece", aggregate(strides, lit(0), advance)
    ).repartitionById(len(starts), "piece")
    piece = col("piece")
    place = row_number().over(Window.partitionBy("piece").orderBy("key")) - 1
    shard = _array_literal(shard_of, "int")[piece]
    slot = _array_literal(first_slot, "long")[piece] + place
    return restore_input_columns(
        dealt, {"size": col("size"), "shard": shard, "slot": slot}
    )


def _array_literal(values: Iterable, kind: str) -> Column:
    """A constant array, handed to the JVM as one string rather than element by element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")
