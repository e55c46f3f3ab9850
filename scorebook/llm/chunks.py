"""Corpus-wide counts of per-token keys, such as n-grams.

Shuffling one row per word would take many times the space of the text. Instead, documents are
stored in chunks of a few megabytes with hashed words, and counts are shuffled as packed arrays:

1. Each chunk pre-aggregates its keys and sends each shard a request with those in its hash range.
2. Each shard sums the partial counts and responds to every chunk with the totals for its keys.
3. The responses are cogrouped with their chunk, giving it the global count of each of its keys.

A chunk sends each distinct key only once, so frequent words, repeated passages and duplicate
documents do not cause skew. The number of shards scales to keep each at a fixed size, and a task
holds one chunk or one shard at a time. Two distinct values collide on a 64-bit key with a
probability of about 5e-20.

With very many shards, each request would shrink to a few keys, so fan-out is capped at
``MAX_FAN_OUT``. Beyond that, requests pass through relays, each of which merges one partition of
the hash range for one group of chunks and then acts as a chunk itself. Two hops handle about 40 TB
of text and three far more. The counts do not depend on the number of hops.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.arrays import (
    changes,
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    split_batches_by_size,
    sort_hashes,
)
from scorebook.llm.steps import checkpoint_to_storage
from scorebook.workspace import delete_checkpoints

CHUNK_BYTES = 4 * 2**20
SHARD_KEYS = 1_500_000
MAX_FAN_OUT = 2048

# Packed rows are large and already compressed, so use small row groups and no Parquet compression.
PACKED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def pack_ints(values: np.ndarray) -> bytes:
    """Downcast non-negative integers to their narrowest width, then byte-shuffle and compress."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    byte_planes = values.astype(f"<u{width}", order="C").reshape(-1, 1).view(np.uint8).T
    return bytes([width]) + zstandard.compress(
        np.ascontiguousarray(byte_planes).tobytes(), 1
    )


def unpack_ints(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_ints` into a flat uint64 array."""
    width = packed[0]
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        width, -1
    )
    return (
        np.stack(byte_planes, axis=1)
        .view(f"<u{width}")
        .ravel()
        .astype(np.uint64, copy=False)
    )


class Chunk:
    """A stored row holding a batch of documents, their word counts and related packed arrays."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self._row = row
        self.id: int = row["chunk"][0].as_py()
        self.documents: pa.StructArray = row["documents"][0].values
        self.lengths = self.array("lengths").view(np.int64)
        self.offsets = lengths_to_offsets(self.lengths)

    def array(self, name: str) -> np.ndarray:
        """Unpack the array stored in column ``name``."""
        return unpack_ints(self._row[name][0].as_py())

    @cached_property
    def words(self) -> np.ndarray:
        """The hash of every word, concatenated in document order."""
        return self.array("vocabulary")[self.array("tokens").view(np.int64)]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start offsets of all ``size``-word windows that fit within one document."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.lengths - size + 1, 0))


def chunk_schema(documents: str, array_names: Sequence[str]) -> str:
    """Return the DDL schema for :func:`build_chunk_row`, given the type of ``documents``."""
    packed_fields = "".join(f", {name} binary" for name in ("lengths", *array_names))
    return f"chunk long, size long, documents {documents}{packed_fields}"


def build_chunk_row(
    chunk_id: int,
    size: int,
    documents: pa.StructArray,
    arrays: Mapping[str, np.ndarray],
) -> pa.RecordBatch:
    """Serialize a chunk as one row. ``size`` is the maximum number of keys it requests at once."""
    return pa.record_batch(
        {
            "chunk": [chunk_id],
            "size": [size],
            "documents": pa.ListArray.from_arrays([0, len(documents)], documents),
            **{name: [pack_ints(values)] for name, values in arrays.items()},
        }
    )


def _build_word_arrays(texts: pa.Array) -> dict[str, np.ndarray]:
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten().dictionary_encode()
    hashes = map(
        xxhash.xxh3_64_intdigest, words.dictionary.cast(pa.binary()).to_numpy(False)
    )
    return {
        "lengths": pc.list_value_length(word_lists).fill_null(0).to_numpy(),
        "vocabulary": np.fromiter(hashes, np.uint64, len(words.dictionary)),
        "tokens": words.indices.to_numpy(),
    }


def store_word_chunks(documents: DataFrame, lower: bool = False) -> DataFrame:
    """Tokenize ``text`` and checkpoint the words as chunks, along with the other columns.

    Text is split on ASCII whitespace, with null treated as empty. ``lower`` lowercases A-Z only.
    """

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        for chunk_id, batch in enumerate(
            split_batches_by_size(batches, "text", CHUNK_BYTES), first_id
        ):
            arrays = _build_word_arrays(
                pc.ascii_lower(batch["text"]) if lower else batch["text"]
            )
            metadata = batch.drop_columns(["text"]).to_struct_array()
            yield build_chunk_row(
                chunk_id, len(arrays["tokens"]) + 2 * len(batch), metadata, arrays
            )

    metadata_type = f"array<{documents.drop('text').schema.simpleString()}>"
    schema = chunk_schema(metadata_type, ["vocabulary", "tokens"])
    return checkpoint_to_storage(
        documents.mapInArrow(encode_chunks, schema), PACKED_WRITE_OPTIONS
    )


class KeyCounts:
    """Occurrences grouped by key with a stable sort. ``keys`` is distinct and ascending."""

    def __init__(self, occurrences: np.ndarray):
        self.order, sorted_keys = sort_hashes(occurrences)
        self.is_first = changes(sorted_keys)
        self._starts = np.flatnonzero(self.is_first)
        self.keys = sorted_keys[self._starts]
        self.counts = run_lengths(self._starts, len(sorted_keys))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-occurrence ``values`` by key."""
        return np.diff(
            lengths_to_offsets(values[self.order])[np.append(self._starts, len(values))]
        )

    def spread(self, per_key: np.ndarray) -> np.ndarray:
        """Map per-key values back to the occurrences, in their original order."""
        values = np.empty(len(self.order), per_key.dtype)
        values[self.order] = per_key[np.cumsum(self.is_first) - 1]
        return values


CountFunction = Callable[[Chunk], tuple[np.ndarray, Sequence[np.ndarray]]]

_REQUEST_SCHEMA = "chunk long, shard long, keys binary, counts binary"
_RESPONSE_SCHEMA = "chunk long, shard long, totals binary"


def _build_count_requests(
    chunks: DataFrame, count: CountFunction, num_partitions: int, num_groups: int
) -> DataFrame:
    """Partition each chunk's counts by hash range and route them to the shards of its group."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            Chunk(batch.slice(i, 1)) for batch in batches for i in range(len(batch))
        ):
            keys, counts = count(chunk)
            partition_ids = (keys // np.uint64(2**64 // num_partitions + 1)).view(
                np.int64
            )
            group_id = xxhash.xxh3_64_intdigest(chunk.id.to_bytes(8)) % num_groups
            if len(starts := np.flatnonzero(changes(partition_ids))):
                key_deltas = (
                    np.diff(part, prepend=np.uint64(0))
                    for part in np.split(keys, starts[1:])
                )
                yield pa.record_batch(
                    {
                        "chunk": np.full(len(starts), chunk.id),
                        "shard": partition_ids[starts] * num_groups + group_id,
                        "keys": [pack_ints(part) for part in key_deltas],
                        "counts": [
                            pack_ints(part)
                            for part in np.hsplit(np.stack(counts), starts[1:])
                        ],
                    }
                )

    return chunks.mapInArrow(build_requests, _REQUEST_SCHEMA)


def _merge_requests(questions: pa.Table) -> tuple[KeyCounts, np.ndarray, np.ndarray]:
    """Return a shard's grouped keys, their sums for each count type, and each request's length."""
    keys = [np.cumsum(unpack_ints(packed.as_py())) for packed in questions["keys"]]
    lengths = np.array([len(part) for part in keys])
    key_counts = KeyCounts(np.concatenate(keys))
    counts = np.hstack(
        [
            unpack_ints(packed.as_py()).view(np.int64).reshape(-1, length)
            for packed, length in zip(questions["counts"], lengths)
        ]
    )
    return key_counts, np.stack([key_counts.sums(row) for row in counts]), lengths


def _build_responses(
    shard: int, chunk_ids: pa.Array, lengths: np.ndarray, totals: np.ndarray
) -> pa.Table:
    packed = [pack_ints(part) for part in np.hsplit(totals, np.cumsum(lengths)[:-1])]
    return pa.table(
        {"chunk": chunk_ids, "shard": np.full(len(chunk_ids), shard), "totals": packed}
    )


def _aggregate_shard(questions: pa.Table) -> pa.Table:
    """Return one shard's responses. The first also holds its distinct key count and count sums."""
    key_counts, sums, lengths = _merge_requests(questions)
    totals = np.stack([key_counts.spread(row) for row in sums])
    null_padding = [None] * (len(lengths) - 1)
    return (
        _build_responses(
            questions["shard"][0].as_py(), questions["chunk"], lengths, totals
        )
        .append_column("distinct_keys", pa.array([len(key_counts.keys), *null_padding]))
        .append_column("sums", pa.array([sums.sum(axis=1), *null_padding]))
    )


def _build_relay_chunk(questions: pa.Table) -> pa.Table:
    """Merge requests into a chunk that stores the senders as documents, plus their key indices."""
    key_counts, sums, lengths = _merge_requests(questions)
    key_indices = key_counts.spread(np.arange(len(key_counts.keys)))
    arrays = {
        "lengths": lengths,
        "gaps": np.diff(key_counts.keys, prepend=np.uint64(0)),
        "counts": sums,
        "steps": np.diff(key_indices, prepend=0) % len(key_counts.keys),
    }
    senders = questions.select(["chunk"]).to_struct_array().combine_chunks()
    return pa.table(
        build_chunk_row(
            questions["shard"][0].as_py(), len(key_counts.keys), senders, arrays
        )
    )


def _get_relay_counts(relay: Chunk) -> tuple[np.ndarray, np.ndarray]:
    keys = np.cumsum(relay.array("gaps"))
    return keys, relay.array("counts").reshape(-1, len(keys))


def _build_relay_responses(relay: Chunk, totals: list[np.ndarray]) -> pa.Table:
    key_indices = np.cumsum(relay.array("steps").view(np.int64)) % totals[0].shape[1]
    return _build_responses(
        relay.id,
        relay.documents.field("chunk"),
        relay.lengths,
        totals[0][:, key_indices],
    )


def store_global_counts(
    chunks: DataFrame, count: CountFunction, kinds: int = 1
) -> DataFrame:
    """Sum counts by key across all chunks and checkpoint them for :func:`map_chunks_with_counts`.

    ``count`` must return a chunk's distinct keys in ascending order and ``kinds`` count arrays.
    Summing the result's ``distinct_keys`` and ``sums`` columns gives the corpus-wide values.
    """
    total_size = chunks.agg(F.sum("size")).first()[0] or 0
    num_shards = max(
        total_size / SHARD_KEYS, chunks.sparkSession.sparkContext.defaultParallelism, 2
    )
    num_hops = math.ceil(math.log(num_shards, MAX_FAN_OUT))
    fan_out = math.ceil(num_shards ** (1 / num_hops))

    def exchange_counts(
        senders: DataFrame, count_fn: CountFunction, hop: int
    ) -> DataFrame:
        requests = _build_count_requests(
            senders, count_fn, fan_out**hop, fan_out ** (num_hops - hop)
        ).groupBy("shard")
        if hop == num_hops:
            totals_schema = f"{_RESPONSE_SCHEMA}, distinct_keys long, sums array<long>"
            return checkpoint_to_storage(
                requests.applyInArrow(_aggregate_shard, totals_schema),
                PACKED_WRITE_OPTIONS,
            )
        schema = chunk_schema("array<struct<chunk:long>>", ["gaps", "counts", "steps"])
        relays = checkpoint_to_storage(
            requests.applyInArrow(_build_relay_chunk, schema), PACKED_WRITE_OPTIONS
        )
        totals = exchange_counts(relays, _get_relay_counts, hop + 1)
        forwarded = map_chunks_with_counts(
            relays.drop("gaps", "counts"),
            [totals],
            _build_relay_responses,
            _RESPONSE_SCHEMA,
            kinds,
        )
        shard_stats = totals.select("distinct_keys", "sums").dropna()
        responses = checkpoint_to_storage(
            forwarded.unionByName(shard_stats, allowMissingColumns=True),
            PACKED_WRITE_OPTIONS,
        )
        delete_checkpoints(relays, totals)
        return responses

    return exchange_counts(chunks, count, 1)


def map_chunks_with_counts(
    chunks: DataFrame,
    totals: Sequence[DataFrame],
    func: Callable[[Chunk, list[np.ndarray]], pa.Table],
    schema: str,
    kinds: int = 1,
) -> DataFrame:
    """Apply ``func`` to each chunk and its global counts from every DataFrame in ``totals``.

    Each counts array has ``kinds`` rows, one per count type, and one column per requested key.
    """
    indexed_totals = (df.withColumn("table", F.lit(i)) for i, df in enumerate(totals))
    num_tables = len(totals)

    def process_chunk(row: pa.Table, responses: pa.Table) -> pa.Table:
        parts_by_table = [[np.zeros((kinds, 0), np.int64)] for _ in range(num_tables)]
        for response in sorted(
            responses.to_pylist(), key=lambda response: response["shard"]
        ):
            parts_by_table[response["table"]].append(
                unpack_ints(response["totals"]).view(np.int64).reshape(kinds, -1)
            )
        return func(Chunk(row), [np.hstack(parts) for parts in parts_by_table])

    responses = reduce(DataFrame.union, indexed_totals).dropna(subset="chunk")
    return (
        chunks.groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(process_chunk, schema)
    )
