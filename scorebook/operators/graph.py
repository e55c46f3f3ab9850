"""Graph algorithms built from joins and aggregations on an edge list (``source``, ``target``).

Intermediate results are checkpointed to shared storage to truncate lineage, so losing an executor
costs a few steps at most. Messages are aggregated before the shuffle, and the joins handle skew
from high-degree nodes.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.numbers import total
from scorebook.operators.joins import broadcast_if_small, lookup_join
from scorebook.operators.totals import sum_by
from scorebook.workspace import (
    delete_checkpoints,
    iterate,
    materialize,
    materialize_and_measure,
)

EDGE_COLUMNS = ["source", "target"]


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge together with its reverse."""
    both_directions = F.array(
        F.struct("source", "target"),
        F.struct(F.col("target").alias("source"), F.col("source").alias("target")),
    )
    return edges.select(
        F.inline(both_directions),
        *(name for name in edges.columns if name not in EDGE_COLUMNS),
    )


def _relabel_nodes(df: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its ``group`` from ``mapping``, if it has one."""
    joined = lookup_join(df, mapping.toDF(column, "_group"), column)
    return joined.withColumn(column, F.coalesce("_group", column)).drop("_group")


def _resolve_final_groups(mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose the per-iteration ``node`` to ``group`` mappings into each node's final group.

    Later mappings are smaller, so they are composed first and the largest table is joined once.
    """
    groups = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        groups = _relabel_nodes(mapping, groups, "group")
    return groups


def _hash_endpoints(seed: int) -> list[Column]:
    return [F.xxhash64(F.lit(seed), endpoint) for endpoint in EDGE_COLUMNS]


def _reduce_to_star_edges(
    edges: DataFrame, seed: int, batches_at_once: int
) -> DataFrame:
    """Reduce the edges within each partition while preserving connectivity.

    Each task runs union-find on up to ``batches_at_once`` Arrow batches at a time, and links every
    node directly to the node with the lowest hash in its local component.
    """

    def build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_at_once)):
            columns = [
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            ]
            nodes, first_index, endpoints = np.unique(
                columns[:2], return_index=True, return_inverse=True
            )
            hash_order = np.argsort(np.concatenate(columns[2:])[first_index])
            nodes = nodes[hash_order]
            endpoints = np.argsort(hash_order)[endpoints.reshape(2, -1)]
            parent = np.arange(len(nodes))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                endpoints = parent[endpoints]
            yield pa.record_batch({"source": nodes, "target": nodes[parent]})

    hashed = edges.select(*EDGE_COLUMNS, *_hash_endpoints(seed))
    return hashed.mapInArrow(build_star_edges, "source long, target long")


def connected_components(edges: DataFrame, batches_at_once: int = 100) -> DataFrame:
    """Return each ``node`` with its connected component label in ``group``.

    Each iteration merges every node into the lowest-hashed of itself and its neighbours, then
    rewrites the edges between the merged nodes. Reseeding the hash per iteration shrinks the graph
    by a constant factor regardless of topology, so even a long chain takes O(log n) iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Paths are first
    compressed within each partition, which saves most iterations.

    Node ids are 64-bit integers. An isolated node needs a self-loop to be included.
    """
    mappings = []
    edges = edges.select(*EDGE_COLUMNS).distinct()
    remaining = True
    while remaining:
        star_edges = materialize(
            _reduce_to_star_edges(edges, len(mappings), batches_at_once)
        )
        delete_checkpoints(edges)
        source_hash, target_hash = _hash_endpoints(len(mappings))
        min_hash_node = F.when(target_hash < source_hash, F.col("target")).otherwise(
            F.col("source")
        )
        mapping = materialize(
            add_reverse_edges(star_edges)
            .groupBy(F.col("source").alias("node"))
            .agg(
                F.min_by(min_hash_node, F.least(source_hash, target_hash)).alias(
                    "group"
                )
            )
        )
        mappings.append(mapping)
        contracted_edges = (
            _relabel_nodes(
                _relabel_nodes(star_edges, mapping, "source"), mapping, "target"
            )
            .filter(F.col("source") != F.col("target"))
            .select(
                F.least(*EDGE_COLUMNS).alias("source"),
                F.greatest(*EDGE_COLUMNS).alias("target"),
            )
        )
        edges, remaining = materialize_and_measure(
            contracted_edges.distinct(), F.count("*")
        )
        delete_checkpoints(star_edges)
    return _resolve_final_groups(mappings)


def label_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``lowest`` node id and ``size`` of its connected component."""
    labels = materialize(connected_components(edges))
    component_stats = labels.groupBy("group").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    return lookup_join(labels, component_stats, "group").select(
        "node", "lowest", "size"
    )


def detect_communities(edges: DataFrame, min_share: float) -> DataFrame:
    """Return each ``node`` with its community label in ``group``. Edges must have a ``weight``.

    Groups start as single nodes. In each iteration, a group merges into its most strongly connected
    neighbour if that neighbour has a larger total weight (ties broken by id) and their edge carries
    at least ``min_share`` of the group's total weight. The rule is local, so unlike with modularity
    optimisation, community sizes do not depend on the size of the graph.
    """
    mappings, stale_checkpoints = [], []
    group_edges = add_reverse_edges(edges)
    external_weight = F.when(F.col("source") != F.col("target"), F.col("weight"))
    while True:
        group_edges = materialize(sum_by(group_edges, EDGE_COLUMNS, ["weight"]))
        delete_checkpoints(*stale_checkpoints)
        stale_checkpoints = [group_edges]
        sizes = group_edges.groupBy("source").agg(total("weight").alias("size"))
        candidates = lookup_join(
            group_edges, sizes.toDF("target", "target_size"), "target"
        )
        best = candidates.groupBy(F.col("source").alias("node")).agg(
            total("weight").alias("size"),
            F.max(
                F.struct(external_weight.alias("weight"), "target_size", "target")
            ).alias("best"),
        )
        size = F.col("size")
        neighbour = F.col("best.target")
        is_larger = (F.col("best.target_size") > size) | (
            (F.col("best.target_size") == size) & (neighbour > F.col("node"))
        )
        should_merge = is_larger & (F.col("best.weight") >= min_share * size)
        mapping, merge_count = materialize_and_measure(
            best.select(
                "node",
                F.when(should_merge, neighbour).otherwise(F.col("node")).alias("group"),
            ),
            F.count_if(F.col("group") != F.col("node")),
        )
        mappings.append(mapping)
        if not merge_count:
            return _resolve_final_groups(mappings)
        group_edges = _relabel_nodes(
            _relabel_nodes(group_edges, mapping, "source"), mapping, "target"
        )


def _transition_probabilities(
    edges: DataFrame, nodes: DataFrame, node_count: float
) -> DataFrame:
    """Return the transition probability from each source to each target as ``share``.

    A virtual node with a null id represents all dangling nodes. It distributes its score uniformly
    and receives a copy of every contribution to a dangling node, so its score is always the sum
    of theirs.
    """
    edge_transitions = lookup_join(
        edges, nodes.toDF("source", "outgoing"), "source"
    ).select(*EDGE_COLUMNS, (F.col("weight") / F.col("outgoing")).alias("share"))
    transitions = edge_transitions.union(
        nodes.select(F.lit(None), "node", F.lit(1 / max(node_count, 1)))
    )

    dangling_nodes = nodes.filter(F.col("outgoing").isNull()).select(
        F.col("node").alias("target")
    )
    to_virtual_node = sum_by(
        lookup_join(transitions, dangling_nodes, "target", "left_semi"),
        ["source"],
        ["share"],
    )
    return materialize(
        transitions.unionByName(to_virtual_node, allowMissingColumns=True)
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node`` with its weighted PageRank ``score``.

    Edges must be distinct and have a ``weight``. A dangling node (one without outgoing edges)
    distributes its score over all nodes, so the scores sum to 1.
    """
    endpoints = F.posexplode(F.array(*EDGE_COLUMNS)).alias("end", "node")
    out_weight = F.sum(F.when(F.col("end") == 0, F.col("weight"))).alias("outgoing")
    nodes, node_count = materialize_and_measure(
        edges.select("weight", endpoints).groupBy("node").agg(out_weight), F.count("*")
    )
    transitions = _transition_probabilities(edges, nodes, node_count)
    is_virtual_source = F.col("source").isNull()
    damped_score = damping * F.col("score") + F.when(
        is_virtual_source, 1 - damping
    ).otherwise(0.0)

    def propagate_scores(scores: DataFrame) -> DataFrame:
        source_scores = broadcast_if_small(
            scores.toDF("source", "score"), node_count + 1
        )
        messages = lookup_join(transitions, source_scores, "source", match_nulls=True)
        new_score = F.sum(F.col("share") * damped_score).alias("score")
        return messages.groupBy(F.col("target").alias("node")).agg(new_score)

    initial_scores = (
        transitions.filter(is_virtual_source)
        .select("target", "share")
        .toDF("node", "score")
    )
    return iterate(initial_scores, propagate_scores, iterations, store_every=4).filter(
        F.col("node").isNotNull()
    )
