"""Near-duplicate detection for same-label embeddings, using binary codes and exact rescoring.

Identical vectors are deduplicated first. Each label is then split into blocks, and each task
compares one pair of blocks: binary codes prune nearly all pairs, and the remaining candidates are
rescored in double precision. A task returns a link count and one spanning edge per vector, never
the pairs themselves.

When cheaper than comparing all block pairs, a label is first hashed into LSH buckets by random sign
bits, over several bands. The false-negative probability has the same bound with or without LSH.

Neither codes nor buckets can separate a dense cluster of nearly identical vectors. Those within
half the threshold angle of its centroid form a *core*: every pair in it is guaranteed to match, so
they are counted instead of compared.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.binary_codes import Quantizer
from scorebook.llm.columns import index_range
from scorebook.llm.steps import checkpoint_to_storage
from scorebook.operators.graph import EDGE_COLUMNS, connected_components
from scorebook.operators.joins import lookup_join
from scorebook.workspace import delete_checkpoints

# Approximate cost of one extra shuffle of a vector, measured in similarity estimates.
_SHUFFLE_COST = 2000

# Per-label sample size for finding dense clusters, and the minimum sampled vectors per cluster.
# Undetected clusters are compared like any other vectors, so these values never affect results.
_SAMPLE_SIZE = 256
_MIN_CLUSTER_SIZE = 8
_NO_CORE = -1


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Normalize same-dimension vectors to unit length, rescaling first to avoid overflow."""
    values = _to_matrix(vectors).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _choose_band_bits(num_vectors: Column, quantizer: Quantizer) -> Column:
    """Return the number of sign bits per band that minimizes cost for a label of this size."""

    def find_optimal_bits(size: int) -> int:
        return min(
            range(40), key=lambda b: quantizer.bands(b) * (_SHUFFLE_COST + size / 2**b)
        )

    return F.lit([find_optimal_bits(2**power) for power in range(48)])[
        F.floor(F.log2(num_vectors)).cast("int")
    ]


def _find_dense_centroids(
    vectors: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Find dense clusters in each ``space`` larger than one block.

    Returns one row per space that has any, with their unit centroids flattened into ``centres``.
    """

    def find_centroids(sample: pa.Table) -> pa.Table:
        unit_vectors = _l2_normalize(sample.sort_by("slot")["vector"])
        centroids = []
        is_similar = unit_vectors @ unit_vectors.T >= threshold
        while (
            cluster_mask := is_similar[is_similar.sum(axis=1).argmax()]
        ).sum() >= _MIN_CLUSTER_SIZE:
            vector_sum = unit_vectors[cluster_mask].sum(axis=0)
            centroids.extend(vector_sum / np.linalg.norm(vector_sum))
            is_similar = is_similar & ~cluster_mask
        centroid_array = pa.array([centroids], pa.list_(pa.float64()))
        return pa.table({"space": sample["space"][:1], "centres": centroid_array})

    samples = vectors.groupBy(
        "space", F.pmod("node", F.lit(_SAMPLE_SIZE)).alias("slot")
    ).agg(F.min_by("vector", "node").alias("vector"), F.count("*").alias("members"))
    return (
        samples.withColumn(
            "members", F.sum("members").over(Window.partitionBy("space"))
        )
        .filter(F.col("members") > block_size)
        .groupBy("space")
        .applyInArrow(find_centroids, "space long, centres array<double>")
        .filter(F.size("centres") > 0)
    )


def _assign_cores(
    unit_vectors: np.ndarray, centres: pa.ListScalar, threshold: float
) -> np.ndarray:
    """Assign each vector to the first centroid within half the threshold angle, if any.

    A small margin guards against floating-point rounding.
    """
    if not centres.is_valid:
        return np.full(len(unit_vectors), _NO_CORE)
    cosines = (
        unit_vectors @ centres.values.to_numpy().reshape(-1, unit_vectors.shape[1]).T
    )
    in_core = cosines >= math.sqrt((1 + threshold) / 2) + 1e-9
    return np.where(in_core.any(axis=1), in_core.argmax(axis=1), _NO_CORE)


def _encode_vectors(
    vectors: DataFrame,
    centres: DataFrame,
    quantizer: Quantizer,
    bucket_bits: int | None,
) -> DataFrame:
    """Add ``code``, correction ``factor``, ``buckets`` and ``core`` to the distinct vectors."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = pc.list_value_length(batch["vector"])
            clustered_space = pc.if_else(batch["centres"].is_valid(), batch["space"], 0)
            group_keys = np.column_stack([dimensions, batch["bits"], clustered_space])
            for group_key in np.unique(group_keys, axis=0):
                group = batch.filter((group_keys == group_key).all(axis=1))
                unit_vectors = _l2_normalize(group["vector"])
                codes, factors = quantizer.encode(unit_vectors)
                cores = _assign_cores(
                    unit_vectors, group["centres"][0], quantizer.threshold
                )
                yield (
                    group.select(["node", "space", "copies", "vector"])
                    .append_column("code", pa.array(map(bytes, codes), pa.binary()))
                    .append_column("factor", pa.array(factors))
                    .append_column(
                        "buckets",
                        pa.array(list(quantizer.buckets(unit_vectors, group_key[1]))),
                    )
                    .append_column("core", pa.array(cores))
                )

    bits = (
        _choose_band_bits(F.count("*"), quantizer)
        if bucket_bits is None
        else F.lit(bucket_bits)
    )
    encoding_params = (
        vectors.groupBy("space").agg(bits.alias("bits")).join(centres, "space", "left")
    )
    schema = (
        f"node long, space long, copies long, vector {dict(vectors.dtypes)['vector']}, "
        "code binary, factor float, buckets array<long>, core long"
    )
    return checkpoint_to_storage(
        lookup_join(vectors, encoding_params, "space").mapInArrow(
            encode_batches, schema
        )
    )


def _tiles(encoded: DataFrame, block_size: int) -> DataFrame:
    """Replicate each vector to every block pair (``low``, ``high``) that includes its block.

    Each core has its own blocks, which are paired only with blocks outside that core.
    """
    bucketed = encoded.select(
        "*", F.posexplode("buckets").alias("band", "bucket")
    ).withColumn("cell", F.struct("space", "band", "bucket"))
    block_counts = bucketed.groupBy("cell", "core").agg(
        F.ceil(F.count("*") / block_size).alias("own")
    )
    num_core_blocks = F.col("own")
    first_block = F.col("first")
    other_block = F.col("other")
    cell_window = Window.partitionBy("cell")
    block_counts = block_counts.withColumns(
        {
            "blocks": F.sum(num_core_blocks).over(cell_window),
            "first": F.sum(num_core_blocks).over(cell_window.orderBy("core"))
            - num_core_blocks,
        }
    )
    block = first_block + F.pmod("node", num_core_blocks)
    num_skipped = F.when(F.col("core") == _NO_CORE, 0).otherwise(num_core_blocks)
    paired = (
        lookup_join(bucketed, block_counts, ["cell", "core"])
        .withColumn("other", F.explode(index_range(F.col("blocks") - num_skipped)))
        .withColumn(
            "other",
            F.when(other_block < first_block, other_block).otherwise(
                other_block + num_skipped
            ),
        )
    )
    return paired.select(
        *("cell", "node", "copies", "vector", "code", "factor"),
        F.slice("buckets", 1, F.col("band")).alias("earlier"),
        F.least(block, "other").alias("low"),
        F.greatest(block, "other").alias("high"),
        block.alias("block"),
    )


def _find_tile_edges(
    tile: pa.Table, quantizer: Quantizer
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each matched row index in the low block with its matching rows in the high block."""
    low_rows, high_rows = (
        np.flatnonzero(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    unit_vectors = _l2_normalize(tile["vector"])
    factors = tile["factor"].to_numpy()[low_rows]
    codes = np.frombuffer(b"".join(tile["code"].to_numpy()), np.uint8).reshape(
        len(tile), -1
    )
    cutoffs = quantizer.threshold - quantizer.error_bounds(
        factors, unit_vectors.shape[1]
    )
    is_candidate = (
        quantizer.estimates(codes[low_rows], factors, unit_vectors[high_rows])
        >= cutoffs[:, None]
    )
    if tile["low"][0] == tile["high"][0]:
        is_candidate = np.triu(is_candidate, 1)
    earlier_buckets = _to_matrix(tile["earlier"])
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        row = low_rows[i]
        candidates = high_rows[is_candidate[i]]
        # Count a pair only in the first band where it shares a bucket.
        candidates = candidates[
            (earlier_buckets[candidates] != earlier_buckets[row]).all(axis=1)
        ]
        if len(
            matches := candidates[
                unit_vectors[candidates] @ unit_vectors[row] >= quantizer.threshold
            ]
        ):
            yield row, matches


def _summarize_tile(tile: pa.Table, quantizer: Quantizer) -> pa.Table:
    """Return each matched ``source`` vector, its ``links`` count and component root ``target``."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = nodes.copy()
    for row, matches in _find_tile_edges(tile, quantizer):
        link_counts[row] += copies[matches].sum()
        link_counts[matches] += copies[row]
        if (roots[matches] != roots[row]).any():
            merged_roots = np.append(roots[matches], roots[row])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return pa.table({"source": nodes, "target": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _summarize_cores(encoded: DataFrame) -> DataFrame:
    """Summarize the links within each core, in the same layout as :func:`_summarize_tile`."""
    core_members = encoded.filter(F.col("core") != _NO_CORE).select(
        "node", "space", "core", "copies"
    )
    cores = core_members.groupBy("space", "core").agg(
        F.min("node").alias("target"), F.sum("copies").alias("members")
    )
    link_count = (F.col("members") - F.col("copies")).alias("links")
    return lookup_join(core_members, cores, ["space", "core"]).select(
        "node", "target", link_count
    )


def find_embedding_duplicates(
    embeddings: DataFrame,
    quantizer: Quantizer = Quantizer(),
    block_size: int = 2048,
    bucket_bits: int | None = None,
) -> DataFrame:
    """Link same-label embeddings whose cosine similarity meets the quantizer's threshold.

    For each row of ``vec_id``, ``embedding`` and ``label``, returns ``vec_id``, ``n_links``,
    ``component_id`` (the minimum ID in its connected component) and ``kept`` (whether that is its
    own ID). ``bucket_bits`` overrides the cost-based choice of LSH bits per band.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions never link. Duplicate rows link to each
    other. A row with a null ID links like any other but is never kept. Other columns are ignored.
    """
    vector = F.col("embedding")
    is_valid = (
        F.col("label").isNotNull()
        & F.forall(vector, lambda value: F.abs(value) < float("inf"))
        & F.exists(vector, lambda value: value != 0)
    )
    keyed_df = embeddings.select(
        "vec_id",
        F.when(is_valid, F.xxhash64("label", vector)).alias("node"),
        F.xxhash64("label", F.size(vector)).alias("space"),
        vector.alias("vector"),
    )
    vectors = checkpoint_to_storage(
        keyed_df.filter(F.col("node").isNotNull())
        .groupBy("node", "space")
        .agg(F.count("*").alias("copies"), F.first("vector").alias("vector"))
    )
    centroids = checkpoint_to_storage(
        _find_dense_centroids(vectors, quantizer.threshold, block_size)
    )
    encoded = _encode_vectors(vectors, centroids, quantizer, bucket_bits)
    tiles = _tiles(encoded, block_size).groupBy("cell", "low", "high")
    edge_schema = "source long, target long, links long"
    tile_edges = tiles.applyInArrow(
        lambda tile: _summarize_tile(tile, quantizer), edge_schema
    )
    edges = checkpoint_to_storage(tile_edges.union(_summarize_cores(encoded)))
    delete_checkpoints(centroids, encoded)

    components = connected_components(edges.select(*EDGE_COLUMNS))
    node_stats = (
        vectors.select("node", (F.col("copies") - 1).alias("links"))
        .union(edges.select("source", "links"))
        .unionByName(components, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.sum("links").alias("links"),
            F.coalesce(F.max("group"), "node").alias("group"),
        )
    )
    members = checkpoint_to_storage(
        lookup_join(keyed_df.select("vec_id", "node"), node_stats, "node")
    )
    delete_checkpoints(vectors, edges)
    min_ids = members.groupBy("group").agg(F.min("vec_id").alias("lowest"))
    component_id = F.coalesce("lowest", "vec_id").cast("long")
    return lookup_join(members, min_ids, "group").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )
