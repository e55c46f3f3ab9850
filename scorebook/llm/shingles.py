"""Build document shingle sets, keeping only the data needed for a Jaccard similarity join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.arrays import (
    changes,
    combine_hashes,
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
)
from scorebook.llm.chunks import (
    Chunk,
    KeyCounts,
    store_global_counts,
    store_word_chunks,
    map_chunks_with_counts,
)
from scorebook.llm.columns import text_key
from scorebook.llm.steps import checkpoint_to_storage
from scorebook.workspace import delete_checkpoints

SHINGLE_SETS_SCHEMA = "doc_id long, text_key long, set_id long, size long, typicality double, shared array<long>"

# Hashes do not compress, and small row groups allow more read parallelism.
HASH_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
}


def _extract_shingles(
    chunk: Chunk, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk's distinct shingles and the shingle and document index of each set member."""
    doc_range = np.arange(len(chunk.lengths))
    hashes = [hash_ngrams(chunk.words, shingle_size)[chunk.window_starts(shingle_size)]]
    doc_index_parts = [
        np.repeat(doc_range, np.maximum(chunk.lengths - shingle_size + 1, 0))
    ]
    for length in range(1, shingle_size):
        short_docs = doc_range[chunk.lengths == length]
        words = chunk.words[
            concat_ranges(chunk.offsets[short_docs], chunk.lengths[short_docs])
        ]
        hashes.append(hash_ngrams(words, length)[::length])
        doc_index_parts.append(short_docs)
    key_counts = KeyCounts(np.concatenate(hashes))
    doc_indices = np.concatenate(doc_index_parts)[key_counts.order]
    is_first_in_doc = key_counts.is_first | changes(doc_indices)
    return (
        key_counts.keys,
        np.cumsum(key_counts.is_first[is_first_in_doc]) - 1,
        doc_indices[is_first_in_doc],
    )


def store_shingle_sets(
    documents: DataFrame, shingle_size: int, threshold_percent: int
) -> DataFrame:
    """Checkpoint each row's ``doc_id``, ``text_key``, shingle set ``size`` and set hash ``set_id``.

    ``shared`` lists the shingles that also occur in another document, rarest first. It is empty if
    they make up less than ``threshold_percent`` of the set, since such a set cannot match another.
    ``typicality`` is the mean log document frequency of the shingles, which is highest for the
    original in a group of near duplicates.
    """
    keyed_docs = documents.select(F.col("doc_id").cast("long"), text_key(), "text")
    chunks = store_word_chunks(keyed_docs, lower=True)

    def count_shingles(chunk: Chunk) -> tuple[np.ndarray, list[np.ndarray]]:
        keys, shingle_indices, _ = _extract_shingles(chunk, shingle_size)
        return keys, [np.bincount(shingle_indices)]

    def build_sets(chunk: Chunk, global_counts: list[np.ndarray]) -> pa.Table:
        keys, shingle_indices, doc_indices = _extract_shingles(chunk, shingle_size)
        hashes = keys[shingle_indices]
        doc_freq = global_counts[0][0][shingle_indices]
        n_documents = len(chunk.lengths)
        set_ids = np.zeros(n_documents, np.uint64)
        np.add.at(set_ids, doc_indices, combine_hashes(hashes, 0, salt=0))
        sizes = np.bincount(doc_indices, minlength=n_documents)

        shared = np.flatnonzero(doc_freq > 1)
        may_match = (
            100 * np.bincount(doc_indices[shared], minlength=n_documents)
            >= threshold_percent * sizes
        )
        shared = shared[may_match[doc_indices[shared]]]
        hashes = hashes[shared]
        doc_freq = doc_freq[shared]
        doc_indices = doc_indices[shared]
        # Shingles are already ordered by hash, so the stable sort breaks ties by hash.
        rarest_first = hashes[np.lexsort([doc_freq, doc_indices])].view(np.int64)
        list_offsets = lengths_to_offsets(
            np.bincount(doc_indices, minlength=n_documents)
        )
        typicality = np.bincount(
            doc_indices, np.log(doc_freq), n_documents
        ) / np.maximum(sizes, 1)
        return pa.table(
            {
                "doc_id": chunk.documents.field("doc_id"),
                "text_key": chunk.documents.field("text_key"),
                "set_id": set_ids.view(np.int64),
                "size": sizes,
                "typicality": typicality,
                "shared": pa.ListArray.from_arrays(list_offsets, rarest_first),
            }
        )

    global_counts = store_global_counts(chunks, count_shingles)
    shingle_sets = checkpoint_to_storage(
        map_chunks_with_counts(
            chunks, [global_counts], build_sets, SHINGLE_SETS_SCHEMA
        ),
        HASH_WRITE_OPTIONS,
    )
    delete_checkpoints(chunks, global_counts)
    return shingle_sets
