"""Locally consistent parsing of word sequences by recompression (Jeż, 2016).

Each level is built from the previous one in two steps. First, each run of equal symbols is collapsed into one
symbol. Then symbols are classified as left or right, and each adjacent left-right pair is merged. A new symbol's
name is a hash of the symbols it replaces, and its class is one bit of that hash, so all tasks in a job produce
the same names without a shared dictionary.

Identical passages therefore parse to the same symbols, except near their boundaries. To bound this effect, each
symbol tracks its *support*: the range of words it depends on. Wherever those words recur, so does the symbol.
"""

from typing import NamedTuple

import numpy as np

from linkloom.llm.batches import combine_hashes

_INT32_MAX = np.iinfo(np.int32).max
_MAX_SUPPORT_FRACTION = 0.4


class Level(NamedTuple):
    """A sequence of symbols. ``names`` holds their hashes, and each support is the word range ``[first, end)``."""

    names: np.ndarray
    first: np.ndarray
    end: np.ndarray


def compress_runs(level: Level) -> Level:
    """Collapse each maximal run of equal symbols. The support includes both neighbours, which delimit the run."""
    starts = np.flatnonzero(np.r_[True, level.names[1:] != level.names[:-1]])
    ends = np.r_[starts[1:], len(level.names)]
    hashes = combine_hashes(level.names[starts], (ends - starts).astype(np.uint64))
    return Level(
        hashes, np.r_[-1, level.first][starts], np.r_[level.end, _INT32_MAX][ends]
    )


def compress_pairs(level: Level) -> Level:
    """Merge each adjacent left-right pair. Left symbols depend on the next symbol, right symbols on the previous."""
    is_left = (level.names & 1).astype(bool)
    is_pair_start = is_left & np.r_[~is_left[1:], False]
    starts = np.flatnonzero(np.r_[True, ~is_pair_start[:-1]])
    hashes = level.names[starts]
    is_paired = is_pair_start[starts]
    hashes[is_paired] = combine_hashes(
        hashes[is_paired], level.names[starts[is_paired] + 1]
    )
    support_indices = starts + is_left[starts]
    return Level(
        hashes,
        np.r_[-1, level.first][support_indices],
        np.r_[level.end, _INT32_MAX][support_indices],
    )


def recompress(word_hashes: np.ndarray, height: int) -> list[Level]:
    """Build the parse levels bottom-up, starting with the words themselves. ``word_hashes`` must be non-empty."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    levels = [Level(word_hashes, positions, positions + 1)]
    for _ in range(height):
        levels.append(compress_pairs(compress_runs(levels[-1])))
    return levels


def height_for_window(window: int) -> int:
    """Return the highest level whose supports are typically small enough for many sliding windows to share an anchor.

    Each level merges a quarter of all adjacent pairs and widens a support by three symbols of the level below.
    """
    height = 0
    while 1 + 9 * ((4 / 3) ** (height + 1) - 1) <= _MAX_SUPPORT_FRACTION * window:
        height += 1
    return height


def select_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select an anchor for each window, and return each anchor's signature, first window and last window.

    ``starts`` holds the window start positions in ascending order. The anchor is the leftmost minimum-hash symbol
    whose support fits inside the window, taken from the highest level that has one. It depends only on the window's
    words, so identical windows get the same anchor at any position. The signature hashes the symbol and its support.
    """
    prefix_sums = np.r_[np.uint64(0), np.cumsum(word_hashes)]
    anchors = [(np.empty(0, np.uint64), starts[:0], starts[:0])]
    for level in reversed(
        recompress(word_hashes, height_for_window(window)) if len(starts) else []
    ):
        low = np.searchsorted(level.first, starts)
        high = np.searchsorted(level.end, starts + window, "right")
        has_anchor = low < high
        anchored_starts = starts[has_anchor]
        starts = starts[~has_anchor]
        if not len(anchored_starts):
            continue
        sort_keys = np.r_[
            level.names >> 32 << 32 | np.arange(len(level.names), dtype=np.uint64),
            np.uint64(0),
        ]
        min_indices = np.minimum.reduceat(
            sort_keys, np.column_stack([low, high])[has_anchor].ravel()
        )[::2].astype(np.uint32)
        run_starts = np.flatnonzero(
            np.r_[True, (np.diff(min_indices) != 0) | (np.diff(anchored_starts) != 1)]
        )
        anchor_idx = min_indices[run_starts]
        signatures = combine_hashes(
            level.names[anchor_idx],
            prefix_sums[level.end[anchor_idx]] - prefix_sums[level.first[anchor_idx]],
        )
        anchors.append(
            (
                signatures,
                anchored_starts[run_starts],
                anchored_starts[np.r_[run_starts[1:], len(anchored_starts)] - 1],
            )
        )
    return tuple(np.concatenate(parts) for parts in zip(*anchors))


def hash_windows(word_hashes: np.ndarray, window: int, salt: int) -> np.ndarray:
    """Hash every full sliding window by prefix doubling, combining the hashes of two possibly overlapping halves."""
    hashes = combine_hashes(word_hashes, salt)
    span = 1
    while span < window:
        step = min(span, window - span)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        span = span + step
    return hashes
