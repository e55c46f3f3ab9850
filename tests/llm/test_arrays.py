"""Tests for the array helpers that the operators rely on for exact results."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from scorebook.llm.arrays import hash_ngrams, split_batches_by_size, sort_hashes
from scorebook.llm.chunks import pack_ints, unpack_ints
from scorebook.llm.recompression import find_window_anchors

HASHES = st.lists(st.integers(0, 20) | st.integers(0, 2**64 - 1))


def random_words(size, alphabet, seed=0):
    rng = np.random.default_rng(seed)
    return rng.integers(2**64, size=alphabet, dtype=np.uint64)[
        rng.choice(alphabet, size)
    ]


@given(HASHES)
def test_pack_ints_round_trips(values):
    assert unpack_ints(pack_ints(np.array(values, np.uint64))).tolist() == values


@given(HASHES)
def test_hashes_sort_stably_even_if_they_differ_only_in_low_bits(values):
    sort_indices, sorted_hashes = sort_hashes(np.array(values, np.uint64))
    assert sort_indices.tolist() == sorted(range(len(values)), key=values.__getitem__)
    assert sorted_hashes.tolist() == sorted(values)


@given(st.lists(st.none() | st.text(max_size=30)), st.integers(1, 50))
def test_split_batches_preserves_rows_and_order(texts, size):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    slices = [
        part["text"].to_pylist()
        for part in split_batches_by_size([batch], "text", size)
    ]
    assert all(slices) and sum(slices, []) == texts


def test_ngram_hashes_match_only_for_equal_ngrams():
    sequence, hashed_ngrams = random_words(3000, 2), set()
    for size in (1, 2, 3, 4, 5, 7, 35):
        hashes = hash_ngrams(sequence, size)
        assert len(hashes) == len(sequence) - size + 1
        hashed_ngrams |= {
            (h, sequence[i : i + size].tobytes()) for i, h in enumerate(hashes)
        }
    assert (
        len(hashed_ngrams)
        == len({h for h, _ in hashed_ngrams})
        == len({ngram for _, ngram in hashed_ngrams})
    )
    assert len(hash_ngrams(sequence[:20], 35)) == 0


@pytest.mark.parametrize("alphabet", [1, 2, 3, 10, 5000])
@pytest.mark.parametrize("window", [1, 4, 12, 35, 50])
def test_equal_windows_have_equal_anchors_regardless_of_context(alphabet, window):
    rng = np.random.default_rng(window)
    source = random_words(300, alphabet)
    spans = zip(rng.integers(200, size=150), rng.integers(1, 100, size=150))
    sequence = np.concatenate(
        [source[start : start + length] for start, length in spans]
    )
    starts = np.flatnonzero(rng.random(len(sequence) - window + 1) < 0.9)
    anchors_by_window = defaultdict(set)
    for start, anchor_hash, position in zip(
        starts, *find_window_anchors(sequence, starts, window)
    ):
        assert start <= position < start + window
        anchors_by_window[sequence[start : start + window].tobytes()].add(
            (anchor_hash, position - start)
        )
    assert len(anchors_by_window) < len(starts) and all(
        len(anchors) == 1 for anchors in anchors_by_window.values()
    )


def test_anchors_are_sparse_and_rarely_collide():
    sequence = random_words(50_000, 200)
    hashes, positions = find_window_anchors(sequence, np.arange(len(sequence) - 34), 35)
    assert len(set(positions)) < len(sequence) / 7
    assert len(set(hashes)) > 0.99 * len(set(positions))
