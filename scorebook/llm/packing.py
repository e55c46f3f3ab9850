"""Pack documents into training sequences, preserving document order.

Each task tokenizes its own rows and splits them block by block, so there is no shuffle and task
memory does not grow with input size. Splits are optimal within a block. A block fills hundreds of
sequences, so its final partial sequence adds less than 0.1% padding.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.arrays import split_batches_by_size
from scorebook.llm.tokens import CachedTokenizer

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)


@dataclass(frozen=True)
class SplitPenalties:
    """Split costs, measured in padding tokens. Splitting at a document boundary is free.

    A sentence of up to ``whole_sentence`` tokens is never split unless it exceeds the sequence
    length. Longer sentences, such as unpunctuated lists, may be split every quarter of that limit.
    """

    between_sentences: int = 8
    inside_sentence: int = 32
    whole_sentence: int = 64


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the splits, from first to last position, that minimize padding plus penalties.

    Positions must be ascending and at most ``window`` apart. A window from ``i`` to ``j`` costs
    ``cost[i] + positions[i]`` plus terms that depend only on ``j``. The best start is therefore a
    sliding-window minimum of that sum, which a monotonic queue gives in amortized constant time.
    """
    best_start = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])
    for idx in range(1, len(positions)):
        position = positions[idx]
        while queue[0][1] < position - window:
            queue.popleft()
        min_cost, _, best_start[idx] = queue[0]
        cost = min_cost + window + penalties[idx]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, idx))
    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(best_start[split_indices[-1]])
    return [positions[idx] for idx in reversed(split_indices)]


def _find_candidate_splits(
    document_offsets: np.ndarray,
    sentence_ends: np.ndarray,
    window: int,
    penalties: SplitPenalties,
) -> tuple[list[int], list[int]]:
    """Return the positions where a sequence may end and the penalty for each."""
    costs = np.full(document_offsets[-1] + 1, -1, np.int32)
    costs[sentence_ends] = penalties.between_sentences
    # Keep the EOS token with the last sentence of its document.
    costs[document_offsets[1:] - 1] = -1
    costs[document_offsets] = 0
    boundaries = np.flatnonzero(costs >= 0)
    max_unsplit_length = min(penalties.whole_sentence, window)
    step = max(max_unsplit_length // 4, 1)
    for idx in np.flatnonzero(np.diff(boundaries) > max_unsplit_length):
        costs[boundaries[idx] + step : boundaries[idx + 1] : step] = (
            penalties.inside_sentence
        )
    positions = np.flatnonzero(costs >= 0)
    return positions.tolist(), costs[positions].tolist()


def _build_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    splits: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    """Build one row per token span that lies within a single document and a single sequence."""
    boundaries = np.union1d(offsets, splits)
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    sequence_indices = np.searchsorted(splits, starts, side="right") - 1
    buffers = [
        None,
        pa.py_buffer(4 * boundaries),
        pa.py_buffer(token_ids.astype("<u4")),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - offsets[doc_indices],
            "length": np.diff(boundaries),
            "ids": pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
                pa.binary()
            ),
            "doc_tokens": np.diff(offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - splits[sequence_indices],
        }
    )


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    eos_token_id: int = 0,
    penalties: SplitPenalties = SplitPenalties(),
    order_by: Sequence[str] = (),
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Pack rows of ``doc_id`` and ``text`` into sequences of at most ``window`` tokens.

    Each document is encoded as its token ids followed by ``eos_token_id``. Returns one row per
    piece: ``doc_id``, ``start`` in the document, ``length``, ``ids`` (little-endian uint32),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Sequence ids are monotonically
    increasing but not consecutive.

    Rows are packed in storage order, which is stable across task retries. Shuffle output has no
    deterministic order, so pass ``order_by`` columns to range-partition and sort it first.

    Null or empty text yields only the EOS token. Each row is a separate document, so duplicate
    rows are packed again and rows with a null ``doc_id`` are kept. Other columns are ignored.
    """
    if window < 1 or min(penalties.between_sentences, penalties.inside_sentence) < 0:
        raise ValueError("The window must be positive, and no penalty may be negative")
    if order_by:
        sort_keys = [*order_by, F.xxhash64("doc_id", "text")]
        documents = documents.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
    tokenizer = CachedTokenizer(tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for block in split_batches_by_size(batches, "text", block_bytes):
            token_ids, offsets = tokenizer.encode(block["text"])
            sentence_ends = tokenizer.sentence_ends(token_ids)
            sentence_ends += np.searchsorted(offsets[1:], sentence_ends, side="right")
            token_ids = np.insert(token_ids, offsets[1:], eos_token_id)
            offsets += np.arange(len(offsets))
            splits = find_optimal_splits(
                *_find_candidate_splits(offsets, sentence_ends, window, penalties),
                window
            )
            first_sequence_id = (block["part"][0].as_py() << 32) + n_sequences
            yield _build_pieces(
                block["doc_id"], token_ids, offsets, np.array(splits), first_sequence_id
            )
            n_sequences += len(splits) - 1

    partition_id = F.spark_partition_id().alias("part")
    return documents.select(
        F.col("doc_id").cast("long"), "text", partition_id
    ).mapInArrow(pack_partition, PIECES_SCHEMA)
