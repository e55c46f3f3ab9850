"""Substring deduplication: use recompression to find and remove every repeated passage.

Identical windows have the same anchor symbol, and a corpus has only about one anchor per ten words,
so anchors are counted first. Only windows whose anchor occurs more than once can be duplicates.
These candidates are verified by counting fingerprints of the full window. There are no pairwise
comparisons, so a passage in a third of all documents costs no more than other text of that size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.arrays import changes, hash_ngrams
from scorebook.llm.chunks import (
    PACKED_WRITE_OPTIONS,
    Chunk,
    KeyCounts,
    build_chunk_row,
    chunk_schema,
    store_global_counts,
    store_word_chunks,
    map_chunks_with_counts,
)
from scorebook.llm.columns import (
    DOCUMENT_KEY,
    bind_once,
    restore_columns,
    set_aside,
    split_words_with_whitespace,
    text_key,
    text_or_empty,
    word_count,
)
from scorebook.llm.recompression import find_window_anchors
from scorebook.llm.steps import checkpoint_to_storage
from scorebook.operators.joins import lookup_join
from scorebook.workspace import delete_checkpoints


def _find_chunk_anchors(chunk: Chunk, window: int) -> tuple[KeyCounts, np.ndarray]:
    """Count anchors once per run of windows sharing one, and return each window's run index."""
    names, positions = find_window_anchors(
        chunk.words, chunk.window_starts(window), window
    )
    is_new_anchor = changes(names) | changes(positions)
    return KeyCounts(names[is_new_anchor]), np.cumsum(is_new_anchor) - 1


def _find_candidate_windows(chunks: DataFrame, window: int) -> DataFrame:
    """Return chunks containing only the windows with a repeated anchor, and their fingerprints."""

    def count_anchors(chunk: Chunk) -> tuple[np.ndarray, list[np.ndarray]]:
        anchors, _ = _find_chunk_anchors(chunk, window)
        return anchors.keys, [anchors.counts]

    def select_candidates(chunk: Chunk, global_counts: list[np.ndarray]) -> pa.Table:
        anchors, anchor_indices = _find_chunk_anchors(chunk, window)
        starts = chunk.window_starts(window)[
            anchors.spread(global_counts[0][0] > 1)[anchor_indices]
        ]
        arrays = {
            "lengths": chunk.lengths,
            "gaps": np.diff(starts, prepend=0),
            "fingerprints": hash_ngrams(chunk.words, window)[starts],
        }
        return pa.table(build_chunk_row(chunk.id, len(starts), chunk.documents, arrays))

    global_counts = store_global_counts(chunks, count_anchors)
    schema = chunk_schema(dict(chunks.dtypes)["documents"], ["gaps", "fingerprints"])
    candidates = checkpoint_to_storage(
        map_chunks_with_counts(chunks, [global_counts], select_candidates, schema),
        PACKED_WRITE_OPTIONS,
    )
    delete_checkpoints(global_counts)
    return candidates


def _merge_windows_into_spans(
    chunk: Chunk, starts: np.ndarray, window: int
) -> pa.Table:
    """Merge overlapping or adjacent windows at ``starts`` into a list of spans per document."""
    doc_indices = np.searchsorted(chunk.offsets, starts, side="right") - 1
    starts = starts - chunk.offsets[doc_indices]
    is_span_start = changes(doc_indices) | (np.diff(starts, prepend=0) > window)
    is_span_end = np.roll(is_span_start, -1)
    first_span_indices = np.flatnonzero(changes(doc_indices[is_span_start]))
    list_offsets = np.append(first_span_indices, is_span_start.sum())
    documents = pa.RecordBatch.from_struct_array(
        chunk.documents.take(doc_indices[is_span_start][first_span_indices])
    )
    return (
        pa.table(documents)
        .append_column(
            "span_starts", pa.ListArray.from_arrays(list_offsets, starts[is_span_start])
        )
        .append_column(
            "span_ends",
            pa.ListArray.from_arrays(list_offsets, starts[is_span_end] + window),
        )
    )


def find_repeated_spans(documents: DataFrame, window: int = 35) -> DataFrame:
    """Find spans covered by sequences of ``window`` words that occur more than once in the corpus.

    Returns one row per affected ``doc_id`` and ``text_key``, with ``span_starts`` and exclusive
    ``span_ends`` as word offsets in ascending order.
    """
    if window < 1:
        raise ValueError("A window holds at least one word")
    chunks = store_word_chunks(
        documents.select(F.col("doc_id").cast("long"), text_key(), "text")
    )
    candidates = _find_candidate_windows(chunks, window)
    delete_checkpoints(chunks)

    def count_fingerprints(chunk: Chunk) -> tuple[np.ndarray, list[np.ndarray]]:
        fingerprints = KeyCounts(chunk.array("fingerprints"))
        return fingerprints.keys, [fingerprints.counts]

    def verify_candidates(chunk: Chunk, global_counts: list[np.ndarray]) -> pa.Table:
        is_repeated = KeyCounts(chunk.array("fingerprints")).spread(
            global_counts[0][0] > 1
        )
        starts = np.cumsum(chunk.array("gaps").view(np.int64))
        return _merge_windows_into_spans(chunk, starts[is_repeated], window)

    global_counts = store_global_counts(candidates, count_fingerprints)
    schema = (
        "doc_id long, text_key long, span_starts array<long>, span_ends array<long>"
    )
    spans = checkpoint_to_storage(
        map_chunks_with_counts(
            candidates, [global_counts], verify_candidates, schema
        ).distinct()
    )
    delete_checkpoints(candidates, global_counts)
    return spans


def _remove_spans(text: Column, starts: Column, ends: Column) -> Column:
    def join_remaining_words(words: Column) -> Column:
        remaining_slices = F.zip_with(
            F.array_prepend(ends.cast("array<int>"), 0),
            F.array_append(starts.cast("array<int>"), F.size(words)),
            lambda start, end: F.slice(words, start + 1, end - start),
        )
        return F.btrim(
            F.concat_ws("", F.flatten(remaining_slices)), F.lit(" \t\n\v\f\r")
        )

    return F.when(starts.isNull(), text).otherwise(
        bind_once(split_words_with_whitespace(text), join_remaining_words)
    )


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from rows of ``doc_id`` and ``text``.

    All occurrences are removed, including repeats within one document. Remaining words keep their
    trailing whitespace. Adds ``n_words`` (before removal) and ``n_removed``. Other columns pass
    through unless they have one of these names. Null text and text without repeats are unchanged.
    Duplicate rows count as repeats of each other, and null ids are treated as regular ids.
    """
    keyed_docs = set_aside(documents, "doc_id", "text").select("*", text_key())
    docs_with_spans = lookup_join(
        keyed_docs,
        find_repeated_spans(documents, window),
        DOCUMENT_KEY,
        match_nulls=True,
    )
    starts = F.col("span_starts")
    ends = F.col("span_ends")
    zero = F.lit(0).cast("long")
    n_removed = F.aggregate(
        F.zip_with(ends, starts, lambda end, start: end - start),
        zero,
        lambda acc, x: acc + x,
    )
    output_columns = {
        "text": _remove_spans(F.col("text"), starts, ends),
        "n_words": word_count(text_or_empty()),
        "n_removed": F.coalesce(n_removed, zero),
    }
    return restore_columns(docs_with_spans, documents, output_columns)
