"""Tests for sequence packing: tokenizer parity, optimal splits and a lossless round trip."""

import zlib
from functools import cache
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorebook.llm.packing import find_optimal_splits, pack_sequences
from scorebook.llm.queries import default_tokenizer, packed_sequences
from scorebook.llm.tokens import CachedTokenizer
from tests.llm.support import create_corpus_df, sort_rows, make_edge_case_rows
from tests.support.datasets import read_rows

TEXT_FRAGMENTS = [
    *" \n\t\r.'\u00a0\u2003\u3000\x85\x1c",
    "  ",
    "'s",
    "word",
    "é",
    "漢",
    "😀",
    "12",
]
TEXT_FRAGMENTS += ["<|endoftext|>", " <next word>", " <next", "x" * 300, " " * 300]


@cache
def tokenizers():
    return Tokenizer.from_file(default_tokenizer()), CachedTokenizer(
        default_tokenizer()
    )


def encode_text(text):
    return tokenizers()[0].encode(text or "", add_special_tokens=False).ids


def assert_contiguous(chunks, max_length):
    for _, sequence_chunks in groupby(chunks, key=lambda chunk: chunk.sequence_id):
        sequence_chunks = list(sequence_chunks)
        ends = list(accumulate(chunk.length for chunk in sequence_chunks))
        assert [chunk.offset for chunk in sequence_chunks] == [0, *ends[:-1]] and ends[
            -1
        ] <= max_length


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_cached_tokenizer_matches_reference_tokenizer(texts):
    ids, offsets = tokenizers()[1].encode(pa.array(["before", *texts], pa.string())[1:])
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        encode_text(text) for text in texts
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        CachedTokenizer(default_tokenizer().replace("byte_bpe_50k", "word_bpe_49k"))


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=40)
)
def test_split_cost_matches_quadratic_search(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))
    min_cost = {0: 0}
    for end in positions[1:]:
        costs = (
            cost + 10 - (end - start)
            for start, cost in min_cost.items()
            if end - start <= 10
        )
        min_cost[end] = min(costs) + penalties[end]
    splits = find_optimal_splits(positions, list(penalties.values()), 10)
    assert (splits[0], splits[-1]) == (0, positions[-1]) and max(np.diff(splits)) <= 10
    assert (
        sum(10 - (b - a) + penalties[b] for a, b in pairwise(splits))
        == min_cost[positions[-1]]
    )


def test_chunks_reconstruct_every_document_in_order(spark):
    rows = [
        (n, "A short one. And then a longer sentence!\n" * (n % 13)) for n in range(60)
    ]
    docs_df = create_corpus_df(spark, rows + make_edge_case_rows())
    packed_df = pack_sequences(
        docs_df, default_tokenizer(), window=64, order_by=["doc_id"], block_bytes=5000
    )
    chunks = packed_df.orderBy("sequence_id", "offset").collect()
    assert_contiguous(chunks, 64)

    reconstructed = []
    for chunk in chunks:
        reconstructed += [(chunk.doc_id, chunk.doc_tokens, [])] * (chunk.start == 0)
        token_ids = reconstructed[-1][2]
        assert chunk.start == len(token_ids)
        if chunk.start and chunk.doc_id in range(60):
            assert tokenizers()[0].decode(token_ids).endswith((".", "\n"))
        token_ids += np.frombuffer(chunk.ids, "<u4").tolist()
    encoded_docs = (
        (row[0], [*encode_text(row[1]), 0]) for row in rows + make_edge_case_rows()
    )
    expected = sort_rows((doc_id, len(ids), ids) for doc_id, ids in encoded_docs)
    assert sort_rows(reconstructed) == expected
    assert [row[0] for row in reconstructed] == [row[0] for row in expected]


def test_packed_sequences_query_covers_all_tokens_with_little_padding(spark, small_dir):
    ids_by_doc = {
        row["doc_id"]: [*encode_text(row["text"]), 0]
        for row in read_rows(small_dir, "documents")
    }
    chunks = packed_sequences(spark, small_dir).collect()
    assert_contiguous(chunks, 1024)
    for chunk in chunks:
        expected_ids = np.array(
            ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length], "<u4"
        )
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids_by_doc[chunk.doc_id]),
        )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert total_tokens > 0.96 * 1024 * len({chunk.sequence_id for chunk in chunks})


def test_sequence_ids_do_not_collide_when_partitions_are_coalesced(spark):
    packed_df = pack_sequences(
        create_corpus_df(spark, enumerate(["One. Two."] * 30)), default_tokenizer(), 16
    )
    assert_contiguous(
        sorted(packed_df.coalesce(1).collect(), key=lambda chunk: chunk[-2:]), 16
    )
