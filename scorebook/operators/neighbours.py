"""Exact k-nearest-neighbour search for low-dimensional data.

Points are partitioned into cells with roughly equal counts: they are bucketed by quantiles of the
first coordinate, each bucket by its own quantiles of the second, and so on. Searching a point's own
cell gives an upper bound on the distance to its neighbours, and only the other cells within that
radius are then searched. Tasks process one cell at a time, however clustered the points are.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.joins import lookup_join
from scorebook.operators.ranking import top_n_per_group
from scorebook.workspace import materialize, materialize_and_measure

# Splitting on another axis costs a pass over the points, which pays off above this many buckets.
_BUCKETS_PER_AXIS = 8
_MAX_DISTANCES_PER_BATCH = 2_000_000
_ROUNDING_MARGIN = 1e-12


def nearest_neighbours(
    points: DataFrame,
    id_column: str,
    coordinates: Sequence[str],
    k: int,
    cell_size: int = 1000,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each point, excluding the point itself.

    The result has ``id_column``, ``position``, ``neighbour`` and the Euclidean ``distance``. Ids
    must be unique integers. Points with identical coordinates are queried once, and only enough of
    them to fill a result are kept as candidates.
    """
    points, point_count = materialize_and_measure(
        points.select(F.col(id_column).alias("id"), *coordinates), F.count("*")
    )
    candidates = top_n_per_group(points, coordinates, ["id"], k + 1)
    target_cells = max(point_count / cell_size, 2)
    num_levels = min(
        math.ceil(math.log(target_cells, _BUCKETS_PER_AXIS)), len(coordinates)
    )
    num_buckets = math.ceil(target_cells ** (1 / num_levels))

    first_axis, *other_axes = coordinates[:num_levels]
    root_splits = F.lit(
        candidates.select(_quantile_boundaries(first_axis, num_buckets)).first().cuts
    ).cast("array<double>")
    root_cell = {"cell": F.lit(0).cast("long"), "cuts": root_splits}
    indexed = _assign_child_cells(
        candidates.withColumns(root_cell), first_axis, num_buckets
    )
    splits = {}
    for axis in other_axes:
        splits[axis] = materialize(
            indexed.groupBy("cell").agg(_quantile_boundaries(axis, num_buckets))
        )
        indexed = _assign_child_cells(
            lookup_join(indexed, splits[axis], "cell", "inner"), axis, num_buckets
        )
    indexed = materialize(indexed)
    queries = indexed.filter(F.col("position") == 1).drop("position")

    same_cell_matches = materialize(
        _find_nearest_in_cells(queries, indexed, coordinates, k + 1)
    )
    radii = same_cell_matches.groupBy(F.col("spot").alias("id")).agg(
        F.when(F.count("*") > k, F.max("distance")).otherwise(math.inf).alias("radius")
    )
    radius = F.col("radius") + _ROUNDING_MARGIN
    probes = queries.join(radii, "id").withColumnRenamed("cell", "home")
    probes = _assign_child_cells(
        probes.withColumns(root_cell), first_axis, num_buckets, radius
    )
    for axis in other_axes:
        probes = _assign_child_cells(
            lookup_join(probes, splits[axis], "cell", "inner"),
            axis,
            num_buckets,
            radius,
        )
    other_cell_matches = _find_nearest_in_cells(
        probes.filter(F.col("cell") != F.col("home")), indexed, coordinates, k + 1
    )

    order_by = ["distance", "neighbour"]
    nearest = top_n_per_group(
        same_cell_matches.union(other_cell_matches), ["spot"], order_by, k + 1
    ).drop("position")
    point_to_query = lookup_join(
        points, queries.select(F.col("id").alias("spot"), *coordinates), coordinates
    )
    neighbours = lookup_join(point_to_query, nearest, "spot", "inner").filter(
        F.col("neighbour") != F.col("id")
    )
    return top_n_per_group(neighbours, ["id"], order_by, k).select(
        F.col("id").alias(id_column), "position", "neighbour", "distance"
    )


def _quantile_boundaries(axis: str, num_buckets: int) -> Column:
    """Return an aggregate for the approximate quantiles that split ``axis`` into equal buckets."""
    return F.percentile_approx(
        axis, [index / num_buckets for index in range(1, num_buckets)]
    ).alias("cuts")


def _assign_child_cells(
    df: DataFrame, axis: str, num_buckets: int, radius: Column | float = 0.0
) -> DataFrame:
    """Split each ``cell`` at its ``cuts`` and assign rows to all child cells within ``radius``."""

    def get_bucket_index(value: Column) -> Column:
        return F.size(F.filter("cuts", lambda boundary: boundary < value))

    buckets_in_range = F.sequence(
        get_bucket_index(F.col(axis) - radius), get_bucket_index(F.col(axis) + radius)
    )
    return (
        df.withColumn("slab", F.explode(buckets_in_range))
        .withColumn("cell", F.col("cell") * num_buckets + F.col("slab"))
        .drop("cuts", "slab")
    )


def _find_nearest_in_cells(
    queries: DataFrame, candidates: DataFrame, coordinates: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` nearest candidates within each query row's ``cell``."""
    max_distances = _MAX_DISTANCES_PER_BATCH

    def search_cell(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        candidate_table = candidate_table.sort_by("id")
        query_coords, candidate_coords = (
            np.column_stack([table[axis].to_numpy() for axis in coordinates])
            for table in (query_table, candidate_table)
        )
        cell_k = min(k, len(candidate_coords))
        nearest = np.zeros((len(query_coords), cell_k), int)
        sq_distances = np.zeros((len(query_coords), cell_k))
        batch_size = max(1, max_distances // max(len(candidate_coords), 1))
        for start in range(0, len(query_coords) if cell_k else 0, batch_size):
            batch = slice(start, start + batch_size)
            sq_distance_matrix = sum(
                (a[:, None] - b) ** 2
                for a, b in zip(query_coords[batch].T, candidate_coords.T)
            )
            nearest[batch] = np.argpartition(sq_distance_matrix, cell_k - 1, axis=1)[
                :, :cell_k
            ]
            sq_distances[batch] = np.take_along_axis(
                sq_distance_matrix, nearest[batch], axis=1
            )
        return pa.table(
            {
                "spot": np.repeat(query_table["id"].to_numpy(), cell_k),
                "neighbour": candidate_table["id"].to_numpy()[nearest.ravel()],
                "distance": np.sqrt(sq_distances.ravel()),
            }
        )

    query_df, candidate_df = (
        df.select(*(F.col(name).alias(name) for name in ("cell", "id", *coordinates)))
        for df in (queries, candidates)
    )
    cells = query_df.groupBy("cell").cogroup(candidate_df.groupBy("cell"))
    return cells.applyInArrow(search_cell, "spot long, neighbour long, distance double")
