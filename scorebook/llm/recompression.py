"""Recompress word sequences to find an anchor symbol for each window of words.

Each phase replaces runs of one symbol, and then pairs of a left and a right symbol, with new symbols
(Jeż, "Recompression: a simple and powerful technique for word equations", 2016). A new symbol's
name is a hash of its parts, and a hash of that name assigns it to the left or right set. All tasks
in a job therefore name the same runs and pairs identically, without sharing a dictionary.

Identical passages compress to identical symbols, except at their boundaries. A window's *core* is
what remains after each phase drops the boundary symbols that could have merged with a neighbour.
The core depends only on the window's own words, as does its *anchor*: the longest symbol of its
last sufficiently long core. Identical windows therefore have the same anchor at the same offset.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np

from scorebook.llm.arrays import changes, combine_hashes, run_lengths

# Choosing among this many symbols gives long anchors, which many neighbouring windows share.
MIN_CORE_LENGTH = 6


@dataclass(frozen=True)
class CompressionLevel:
    """Symbols, their word offsets, and the ``first`` and ``last`` symbol index of each core."""

    names: np.ndarray
    starts: np.ndarray
    first: np.ndarray
    last: np.ndarray


def compress_runs(level: CompressionLevel) -> CompressionLevel:
    """Collapse each run to one symbol. Trim each core's outer runs, which may extend beyond it."""
    is_run_start = changes(level.names)
    run_starts = np.flatnonzero(is_run_start)
    run_indices = np.cumsum(is_run_start) - 1
    lengths = run_lengths(run_starts, len(is_run_start))
    names = level.names[run_starts]
    repeated = np.flatnonzero(lengths > 1)
    names[repeated] = combine_hashes(
        names[repeated], lengths[repeated].view(np.uint64), salt=1
    )
    return CompressionLevel(
        names,
        level.starts[run_starts],
        run_indices[level.first] + 1,
        run_indices[level.last] - 1,
    )


def compress_pairs(level: CompressionLevel, phase: int) -> CompressionLevel:
    """Merge adjacent left-right pairs. Trim boundary symbols that could pair outside their core."""
    is_left = combine_hashes(level.names, 0, salt=3 + phase).view(np.int64) < 0
    is_pair_start = np.ones(len(is_left), bool)
    is_pair_start[1:] = is_left[1:] | ~is_left[:-1]
    pair_starts = np.flatnonzero(is_pair_start)
    pair_indices = np.cumsum(is_pair_start) - 1
    names = level.names[pair_starts]
    right_indices = np.flatnonzero(~is_pair_start)
    names[pair_indices[right_indices]] = combine_hashes(
        level.names[right_indices - 1], level.names[right_indices], salt=2
    )
    # An empty core may point just past either end; it stays empty after clipping.
    first = (pair_indices + ~is_left).take(level.first, mode="clip")
    last = (pair_indices - is_left).take(level.last, mode="clip")
    return CompressionLevel(names, level.starts[pair_starts], first, last)


def _find_longest_symbols(
    level: CompressionLevel, core_indices: np.ndarray, n_words: int
) -> np.ndarray:
    """Return the index of each given core's longest symbol. Break ties by name, then last index."""
    lengths = np.minimum(run_lengths(level.starts, n_words), 2**15 - 1)
    name_bits = (level.names >> np.uint64(48)).view(np.int64)
    rank = np.append(lengths << 48 | name_bits << 32 | np.arange(len(lengths)), 0)
    bounds = np.column_stack(
        [level.first[core_indices], level.last[core_indices] + 1]
    ).ravel()
    return np.maximum.reduceat(rank, bounds)[::2] & (2**32 - 1)


def find_window_anchors(
    words: np.ndarray, window_starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the name and word offset of each window's anchor. ``window_starts`` must be sorted."""
    names = np.zeros(len(window_starts), np.uint64)
    positions = np.full(len(window_starts), -1)
    pending = np.arange(len(window_starts))
    level = CompressionLevel(
        words, np.arange(len(words)), window_starts, window_starts + window - 1
    )
    for phase in count():
        if not len(pending):
            break
        next_level = compress_pairs(compress_runs(level), phase)
        is_active = next_level.last - next_level.first >= MIN_CORE_LENGTH - 1
        if len(finished := np.flatnonzero(~is_active)):
            anchor_indices = _find_longest_symbols(level, finished, len(words))
            names[pending[finished]] = level.names[anchor_indices]
            positions[pending[finished]] = level.starts[anchor_indices]
        # Adjacent windows with the same core get the same anchor, so track one representative.
        representatives = np.flatnonzero(
            is_active & (changes(next_level.first) | changes(next_level.last))
        )
        level = CompressionLevel(
            next_level.names,
            next_level.starts,
            next_level.first[representatives],
            next_level.last[representatives],
        )
        pending = pending[representatives]
    fill_indices = np.maximum.accumulate(
        np.where(positions >= 0, np.arange(len(positions)), 0)
    )
    return names[fill_indices], positions[fill_indices]
