"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

A target n-gram model is trained on the target documents and a background model on all documents.
They share the same order, smoothing and vocabulary: the words that recur in the target, plus an
unknown token for all others. Background counts are scaled to the target's size, so that neither
model benefits from more training data. Every n-gram of every document is counted, and neither the
vocabulary nor a model is ever collected or broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.arrays import (
    changes,
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
)
from scorebook.llm.chunks import (
    PACKED_WRITE_OPTIONS,
    Chunk,
    KeyCounts,
    build_chunk_row,
    store_global_counts,
    store_word_chunks,
    map_chunks_with_counts,
)
from scorebook.llm.steps import checkpoint_to_storage
from scorebook.workspace import delete_checkpoints

# Sentinel hashes for the document boundary tokens (BOS, EOS) and for out-of-vocabulary words.
_BEGIN, _END, _UNKNOWN = np.arange(1, 4, dtype=np.uint64)

SCORES_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"


@dataclass(frozen=True)
class Smoothing:
    """Smoothing pseudocounts: ``word_prior`` per word and ``context_prior`` per context.

    A context's pseudocounts are distributed according to the next lower-order model.
    """

    word_prior: float = 0.1
    context_prior: float = 200.0

    def losses(
        self, counts: Sequence[np.ndarray], size: np.ndarray, vocab_size: int
    ) -> np.ndarray:
        """Return each position's loss in bits, from the 1-gram, 2-gram, ... counts ending there."""
        probs = (counts[0] + self.word_prior) / (size + self.word_prior * vocab_size)
        for lower_order_counts, ngram_counts in zip(counts, counts[1:]):
            context_counts = np.roll(lower_order_counts, 1)
            probs = (ngram_counts + self.context_prior * probs) / (
                context_counts + self.context_prior
            )
        return -np.log2(probs)


def _replace_rare_words(chunks: DataFrame, min_count: int) -> DataFrame:
    """Replace words seen fewer than ``min_count`` times in the target with the unknown token."""

    def count_target_words(chunk: Chunk) -> tuple[np.ndarray, list[np.ndarray]]:
        words = KeyCounts(chunk.array("vocabulary"))
        tokens = chunk.array("tokens").view(np.int64)
        target_counts = np.bincount(
            tokens[_target_mask(chunk, extra=0)], minlength=len(words.order)
        )
        return words.keys, [words.sums(target_counts)]

    def rewrite_chunk(chunk: Chunk, counts: list[np.ndarray]) -> pa.Table:
        words = chunk.array("vocabulary")
        tokens = chunk.array("tokens").view(np.int64)
        in_vocab = KeyCounts(words).spread(counts[0][0] >= min_count)
        arrays = {
            "lengths": chunk.lengths,
            "vocabulary": np.append(_UNKNOWN, words[in_vocab]),
            "tokens": (np.cumsum(in_vocab) * in_vocab)[tokens],
        }
        size = len(tokens) + 2 * len(chunk.lengths)
        return pa.table(build_chunk_row(chunk.id, size, chunk.documents, arrays))

    totals = store_global_counts(chunks, count_target_words)
    rewritten = checkpoint_to_storage(
        map_chunks_with_counts(chunks, [totals], rewrite_chunk, chunks.schema.toDDL()),
        PACKED_WRITE_OPTIONS,
    )
    delete_checkpoints(chunks, totals)
    return rewritten


def _group_ngrams(chunk: Chunk, size: int) -> KeyCounts:
    """Group by hash the n-grams ending at each document's BOS token, words and EOS token."""
    offsets = lengths_to_offsets(chunk.lengths + size + 1)
    padded = np.full(offsets[-1], _BEGIN)
    padded[concat_ranges(offsets[:-1] + size, chunk.lengths)] = chunk.words
    padded[offsets[1:] - 1] = _END
    return KeyCounts(
        hash_ngrams(padded, size)[concat_ranges(offsets[:-1], chunk.lengths + 2)]
    )


def _target_mask(chunk: Chunk, extra: int = 2) -> np.ndarray:
    """Repeat each document's ``in_target`` flag for its words and ``extra`` special tokens."""
    return np.repeat(
        chunk.documents.field("in_target").to_numpy(False), chunk.lengths + extra
    )


def _count_ngrams(size: int, chunk: Chunk) -> tuple[np.ndarray, list[np.ndarray]]:
    ngrams = _group_ngrams(chunk, size)
    return ngrams.keys, [ngrams.sums(_target_mask(chunk)), ngrams.counts]


def _count_within_document(ngrams: KeyCounts, doc_indices: np.ndarray) -> np.ndarray:
    """Return, for each occurrence, the frequency of that n-gram within its own document."""
    is_first = ngrams.is_first | changes(doc_indices[ngrams.order])
    counts = np.empty(len(doc_indices), np.int64)
    counts[ngrams.order] = run_lengths(np.flatnonzero(is_first), len(doc_indices))[
        np.cumsum(is_first) - 1
    ]
    return counts


def score_documents(
    documents: DataFrame,
    target_col: str = "in_target",
    order: int = 2,
    min_count: int = 2,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Score each ``doc_id`` and ``text`` row against those flagged by the boolean ``target_col``.

    Returns ``doc_id``, ``n_tokens`` (the ASCII-lowercased words plus an EOS token),
    ``target_loss`` and ``background_loss`` in bits per token, and their difference ``score``.
    Lower scores mean closer to the target. Scoring is leave-one-out: a document's own counts are
    excluded from both models to prevent memorization. Its duplicates still count, so deduplicate
    first.

    Null text is treated as empty and a null flag as false. With no target documents, all scores
    are 0. Duplicate rows are each counted and get the same score. Null IDs are kept, and other
    columns are ignored.
    """
    if order < 1:
        raise ValueError("The order must be 1 or more")
    target_flag = F.coalesce(F.col(target_col), F.lit(False)).alias("in_target")
    input_df = documents.select(F.col("doc_id").cast("long"), target_flag, "text")
    chunks = _replace_rare_words(store_word_chunks(input_df, lower=True), min_count)
    totals = [
        store_global_counts(chunks, partial(_count_ngrams, size), kinds=2)
        for size in range(1, order + 1)
    ]

    # The BOS token is counted once per document as a context, but is never predicted.
    num_distinct_tokens, *token_totals = (
        totals[0]
        .agg(F.sum("distinct_keys"), F.sum(F.get("sums", 0)), F.sum(F.get("sums", 1)))
        .fillna(0)
        .first()
    )
    doc_counts = (
        chunks.select(F.inline("documents"))
        .agg(F.count_if("in_target"), F.count("*"))
        .first()
    )
    target_size, corpus_size = np.subtract(token_totals, doc_counts)
    scale = target_size / max(corpus_size, 1)

    def score_chunk(chunk: Chunk, counts: list[np.ndarray]) -> pa.Table:
        doc_indices = np.repeat(np.arange(len(chunk.lengths)), chunk.lengths + 2)
        in_target = _target_mask(chunk)
        n_tokens = chunk.lengths + 1
        target_counts, background_counts = [], []
        for size, (target_totals, corpus_totals) in enumerate(counts, start=1):
            ngrams = _group_ngrams(chunk, size)
            within_doc_counts = _count_within_document(ngrams, doc_indices)
            target_counts.append(
                ngrams.spread(target_totals) - within_doc_counts * in_target
            )
            background_counts.append(
                (ngrams.spread(corpus_totals) - within_doc_counts) * scale
            )

        def mean_loss(model_counts: list[np.ndarray], size: np.ndarray) -> np.ndarray:
            losses = smoothing.losses(model_counts, size, num_distinct_tokens - 1)
            return np.bincount(doc_indices, losses * ~changes(doc_indices)) / n_tokens

        target_loss = mean_loss(
            target_counts, target_size - n_tokens[doc_indices] * in_target
        )
        background_loss = mean_loss(
            background_counts, (corpus_size - n_tokens[doc_indices]) * scale
        )
        return pa.table(
            {
                "doc_id": chunk.documents.field("doc_id"),
                "n_tokens": n_tokens,
                "target_loss": target_loss,
                "background_loss": background_loss,
                "score": target_loss - background_loss,
            }
        )

    scores = checkpoint_to_storage(
        map_chunks_with_counts(chunks, totals, score_chunk, SCORES_SCHEMA, kinds=2)
    )
    delete_checkpoints(chunks, *totals)
    return scores
