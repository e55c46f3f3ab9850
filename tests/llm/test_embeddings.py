"""Tests for binary quantization and embedding deduplication against exact cosine similarity."""

import numpy as np
import pytest

from scorebook.llm import embeddings
from scorebook.llm.binary_codes import Quantizer
from scorebook.llm.embeddings import find_embedding_duplicates
from tests.llm.support import sort_rows, min_component_ids
from tests.support.compare import collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_pairs_with_cosine(cosine, num_pairs, dim, rng):
    """Generate pairs of unit vectors with exactly the given cosine similarity."""
    planes, _ = np.linalg.qr(rng.standard_normal((num_pairs, dim, 2)))
    return planes[..., 0], planes @ [cosine, np.sqrt(1 - cosine**2)]


def test_estimates_are_unbiased_over_rotations():
    vector, query = generate_pairs_with_cosine(0.6, 1, 32, np.random.default_rng(0))
    quantizers = [Quantizer(seed=seed) for seed in range(600)]
    estimates = [
        quantizer.estimates(*quantizer.encode(vector), query)
        for quantizer in quantizers
    ]
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.015)


@pytest.mark.parametrize("size", [2, 9, 64, 300])
def test_bounds_and_buckets_keep_pairs_at_the_threshold(size):
    quantizer = Quantizer()
    vectors, queries = generate_pairs_with_cosine(
        0.98, 1000, size, np.random.default_rng(size)
    )
    codes, factors = quantizer.encode(vectors)
    bounds = quantizer.error_bounds(factors, size)[:, None]
    is_candidate = quantizer.estimates(codes, factors, queries) + bounds >= 0.98
    assert is_candidate.diagonal().all()
    assert size < 64 or is_candidate.mean() < 0.002
    assert (
        (quantizer.buckets(vectors, 12) == quantizer.buckets(queries, 12))
        .any(axis=1)
        .all()
    )


def brute_force_dedup(rows):
    def normalize(vector):
        values = np.array(vector or [0], float)
        return (
            values / np.linalg.norm(values)
            if np.isfinite(values).all() and values.any()
            else []
        )

    unit_vectors = [normalize(row[1]) for row in rows]
    ids = [row[0] for row in rows]
    edges = [
        (i, j)
        for i, left in enumerate(rows)
        for j, right in enumerate(rows)
        if i != j and left[2] is not None and left[2] == right[2]
        if 0 < len(unit_vectors[i]) == len(unit_vectors[j])
        and unit_vectors[i] @ unit_vectors[j] >= 0.98
    ]
    degrees = np.bincount([i for i, _ in edges], minlength=len(rows))
    for vec_id, degree, component_id in zip(
        ids, degrees, min_component_ids(ids, edges)
    ):
        yield vec_id, degree, component_id, vec_id is not None and vec_id == component_id


@pytest.mark.parametrize("bucket_bits", [None, 3])
def test_duplicates_match_brute_force(spark, bucket_bits):
    rng = np.random.default_rng(5)
    vectors = list(rng.standard_normal((12, 20)))
    for _ in range(250):
        vectors.append(vectors[rng.integers(len(vectors))] + rng.normal(0, 0.15, 20))
    rows = [(n, vector.tolist(), n % 5 // 4) for n, vector in enumerate(vectors)]
    base_vector = rows[0][1]
    edge_cases = [
        None,
        [],
        [0.0] * 20,
        base_vector,
        [3 * x for x in base_vector],
        base_vector[:7],
    ]
    edge_cases += [
        [invalid, *base_vector[1:]] for invalid in (None, float("nan"), float("-inf"))
    ]
    rows += [(500 + n, vector, 0) for n, vector in enumerate(edge_cases * 2)]
    rows += [
        (600, base_vector, None),
        (601, base_vector, None),
        (None, base_vector, 0),
        rows[3],
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    df = df.selectExpr("*", "1 AS node", "2 AS vector", "3 AS n_links").coalesce(2)
    actual = find_embedding_duplicates(df, block_size=50, bucket_bits=bucket_bits)
    assert collect_sorted_rows(actual) == sort_rows(brute_force_dedup(rows))


@pytest.mark.parametrize("bucket_bits", [None, 2])
def test_noisy_clusters_match_brute_force(spark, bucket_bits):
    """Each label has two clusters whose cores are partially connected, and one isolated cluster."""
    rng = np.random.default_rng(6)
    centroids = np.vstack(
        [
            *generate_pairs_with_cosine(0.965, 1, 20, rng),
            generate_pairs_with_cosine(0, 1, 20, rng)[0],
        ]
    )
    vectors = [
        centroids[n % 3] + rng.normal(0, rng.uniform(0, 0.05), 20) for n in range(420)
    ]
    rows = [
        (n, vector.tolist(), n % 2) for n, vector in enumerate(vectors + vectors[:30])
    ]
    df = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    actual = find_embedding_duplicates(df, block_size=25, bucket_bits=bucket_bits)
    assert collect_sorted_rows(actual) == sort_rows(brute_force_dedup(rows))


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    shuffled_row_counts = []
    original_tiles = embeddings._tiles

    def tiles_spy(*args):
        shuffled_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(embeddings, "_tiles", tiles_spy)
    rng = np.random.default_rng(7)
    vectors = np.vstack(
        [rng.normal(1, 0.02, (2000, 20)), rng.standard_normal((40, 20))]
    )
    df = spark.createDataFrame(
        [(n, v, 0) for n, v in enumerate(vectors.tolist())], SCHEMA
    )
    actual = find_embedding_duplicates(df.coalesce(2), block_size=50, bucket_bits=0)
    expected = [(n, 1999, 0) for n in range(2000)] + [
        (n, 0, n) for n in range(2000, 2040)
    ]
    assert collect_sorted_rows(actual, "vec_id", "n_links", "component_id") == expected
    assert sum(shuffled_row_counts) < 2 * len(vectors)
