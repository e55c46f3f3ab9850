"""Small numpy and Arrow helpers that tasks share."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Two odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in even slices of about ``size`` bytes of ``column``. No row is ever split."""
    for batch in filter(len, batches):
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1)
        shares = np.linspace(0, ends[-1], -(-ends[-1] // size) + 1)
        for start, stop in pairwise(
            np.unique(np.searchsorted(ends, shares, side="right"))
        ):
            yield batch.slice(start, stop - start)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, null as empty, and the offsets at which they begin and end."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start``, ``start + 1``, ... of every stretch, one stretch after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """True where a value is the first or differs from the one before."""
    flags = np.ones(len(values), bool)
    flags[1:] = values[1:] != values[:-1]
    return flags


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    """The lengths of consecutive stretches that begin at ``starts`` and end at ``total``."""
    return np.diff(starts, append=total)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stable order of 64-bit hashes, and the hashes in it.

    Sorting values is ten times faster than sorting indexes, so each index rides in the low bits of
    its hash. The rare hashes that differ only in those bits are put right afterwards.
    """
    low_bits = np.uint64(2 ** len(hashes).bit_length() - 1)
    tagged = (hashes & ~low_bits) | np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    order = (tagged & low_bits).view(np.int64)
    ordered = hashes[order]
    if (ordered[1:] < ordered[:-1]).any():
        correction = np.argsort(ordered, kind="stable")
        order = order[correction]
        ordered = ordered[correction]
    return order, ordered


def combine_hashes(left: np.ndarray, right: np.ndarray | int, salt: int) -> np.ndarray:
    """A 64-bit name for each ordered pair of hashes. Each ``salt`` gives other names."""
    names = left ^ np.uint64(salt * _GOLDEN_RATIO_64 % 2**64)
    names *= _MIX_MULTIPLIER
    names ^= names >> np.uint64(31)
    names += right
    return names


def hash_ngrams(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` values from each position that has as many, built by doubling."""
    hashes, width = values, 1
    while width < size:
        step = min(width, size - width)
        width += step
        hashes = combine_hashes(hashes[:-step], hashes[step:], salt=width)
    return hashes
