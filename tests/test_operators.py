"""Test the generic operators against brute-force results, using inputs that hit boundary cases."""

import random
from collections import Counter
from itertools import combinations, groupby, pairwise, product
from string import ascii_lowercase

import duckdb
import numpy as np
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorebook.operators import graph, spelling
from scorebook.operators.entries import join_with_multiplicity, get_latest_records
from scorebook.operators.joins import BROADCAST_BYTES, broadcast_if_small, lookup_join
from scorebook.operators.neighbours import nearest_neighbours
from scorebook.operators.profiling import fingerprint, profile_nulls, describe_schema
from scorebook.operators.ranking import bottom_k, top_k, with_rank
from scorebook.operators.sampling import stratified_sample
from scorebook.operators.sequences import collapse_consecutive_runs, with_previous_rows
from scorebook.operators.spelling import deletion_signatures, find_similar_texts
from scorebook.operators.totals import running_total
from tests.support.compare import get_final_plan, collect_sorted_rows

TEXT_SCHEMA = "text_id long, block int, text string"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_against_aggregate_splits_skewed_partition(spark, settings, how):
    settings({**NO_BROADCAST_CONF, **TINY_PARTITIONS_CONF})
    key = (
        F.when(F.col("id") % 3 == 0, 7)
        .when(F.col("id") > 1, F.col("id") % 5000)
        .alias("key")
    )
    df = spark.range(0, 120_000, 1, 8).select(key, F.xxhash64("id").alias("value"))
    lookup_df = df.groupBy("key").agg(F.count("*").alias("size"))
    joined = (
        lookup_join(df, lookup_df, "key", how).groupBy("key").agg(F.max(F.hash("*")))
    )
    assert "skew=true" in get_final_plan(joined)


def test_lookup_join_matches_null_keys_only_when_null_safe(spark):
    df = spark.createDataFrame([(1,), (None,), (0,)], "key int")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key int, name string"
    )
    assert collect_sorted_rows(lookup_join(df, lookup_df, "key")) == [
        (None, None),
        (0, None),
        (1, "one"),
    ]
    assert collect_sorted_rows(lookup_join(df, lookup_df, "key", "inner", True)) == [
        (None, "none"),
        (1, "one"),
    ]


def test_broadcast_if_small_respects_size_limit(spark, settings):
    settings(NO_BROADCAST_CONF)
    state_df = spark.range(3)
    max_rows = BROADCAST_BYTES // 16
    at_limit_plan, over_limit_plan = (
        get_final_plan(
            lookup_join(
                spark.range(9), broadcast_if_small(state_df, row_count), "id", "inner"
            )
        )
        for row_count in (max_rows, max_rows + 1)
    )
    assert "Broadcast" in at_limit_plan and "Broadcast" not in over_limit_plan


def test_get_latest_records_preserves_null_values(spark):
    records = [(1, 1, "old"), (1, 2, None), (None, 3, "no key"), (2, 4, "only")]
    df = spark.createDataFrame(records, "id int, sk int, name string")
    assert collect_sorted_rows(get_latest_records(df, ["id"], ["sk"], ["name"])) == [
        (1, None),
        (2, "only"),
    ]


def test_join_with_multiplicity_scales_measures_without_duplicating_rows(spark):
    totals = spark.createDataFrame([(1, 10), (2, None), (3, 5)], "id int, runs long")
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "b"), (2, "c")], "id int, name string"
    )
    joined = join_with_multiplicity(totals, lookup_df, ["id"], ["runs"], ["name"])
    assert collect_sorted_rows(joined) == [(1, 10, "b"), (1, 20, "a"), (2, None, "c")]


nullable_small_ints = st.none() | st.integers(-1, 3)


@example_settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(nullable_small_ints, nullable_small_ints, nullable_small_ints),
        max_size=40,
    )
)
def test_running_total_matches_range_window(spark, rows):
    df = spark.createDataFrame(rows, "key int, step int, value int")
    expected = df.selectExpr(
        "*", "sum(value) OVER (PARTITION BY key ORDER BY step) AS total"
    )
    assert collect_sorted_rows(
        running_total(df, ["key"], "step", "value", "total")
    ) == collect_sorted_rows(expected)


def test_top_k_and_bottom_k_sort_nulls_last_and_break_ties(spark):
    rows = [("a", 2), ("b", 1), ("c", None), ("d", 1), ("e", 1)]
    df = spark.createDataFrame(rows, "name string, value int")
    tie_breakers = [F.col("name")]

    def concat_names(ranked_df):
        return "".join(
            name for _, name in collect_sorted_rows(ranked_df, "position", "name")
        )

    assert concat_names(bottom_k(df, "value", 2, tie_breakers)) == "bd"
    assert concat_names(bottom_k(df, "value", 9, tie_breakers)) == "bdeac"
    assert concat_names(top_k(df, "value", 5, tie_breakers)) == "abdec"


def test_with_rank_matches_rank_window(spark):
    df = spark.range(300).selectExpr(
        "id", "nullif(id % 3, 0) AS key", "id * id % 11 AS points"
    )
    expected = df.selectExpr(
        "*", "rank() OVER (PARTITION BY key ORDER BY points DESC) AS rank"
    )
    assert collect_sorted_rows(
        with_rank(df, ["key"], "points", "rank", highest_first=True)
    ) == collect_sorted_rows(expected)


@pytest.fixture(scope="module")
def histories():
    """Return rows for one hot key (half the rows, long runs of equal values) and many small groups."""
    rng = random.Random(1)
    hot_key_rows = [
        (0, step, step // 70 % 2 if step % 97 else 2) for step in range(300)
    ]
    return hot_key_rows + [
        (1 + step // 9, step, rng.randrange(2)) for step in range(300)
    ]


@pytest.mark.parametrize("slices", [1, 7, 250])
def test_with_previous_rows_looks_back_across_slice_boundaries(
    spark, histories, slices
):
    df = spark.createDataFrame(histories, "key int, step int, value int")
    actual = with_previous_rows(df, ["key"], ["step"], ["step"], depth=5, slices=slices)
    expected = []
    for key, group in groupby(histories, key=lambda row: row[0]):
        steps = [row[1] for row in group]
        expected += [
            (key, step, steps[:index][::-1][:5]) for index, step in enumerate(steps)
        ]
    assert (
        collect_sorted_rows(
            actual.select("key", "step", F.col("previous.step").alias("before"))
        )
        == expected
    )


@pytest.mark.parametrize("slices", [1, 7, 250])
def test_consecutive_runs_collapse_across_slice_boundaries(spark, histories, slices):
    df = spark.createDataFrame(histories, "key int, step int, value int")
    actual = collapse_consecutive_runs(df, ["key"], ["step"], "value", slices=slices)
    expected = []
    for key, group in groupby(histories, key=lambda row: row[0]):
        for run_number, (value, run) in enumerate(
            groupby(group, key=lambda row: row[2]), start=1
        ):
            steps = [row[1] for row in run]
            expected.append(
                (key, run_number, value, len(steps), (steps[0],), (steps[-1],))
            )
    assert collect_sorted_rows(actual) == expected


def test_stratified_sample_selects_lowest_hashes_per_stratum(spark):
    df = spark.range(60_001).selectExpr("id", "nullif(least(id % 50, 2), 0) AS stratum")
    expected = df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY stratum ORDER BY xxhash64(5, id)) AS place",
        "count(*) OVER (PARTITION BY stratum) AS size",
    ).where("place <= ceil(size / 10)")
    actual = stratified_sample(df, "id", ["stratum"], 10, seed=5)
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected, "id", "stratum")


@pytest.mark.parametrize("edges_at_once", [3, 10_000])
def test_connected_components_handles_long_chain_star_and_self_loop(
    spark, settings, edges_at_once
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_at_once)})
    chain = list(range(600))
    leaves = list(range(1000, 1300))
    edges = [*pairwise(chain), *((2**40, leaf) for leaf in leaves), (-5, -5), (1, 0)]
    edges_df = spark.createDataFrame(edges, "source long, target long")
    components = graph.connected_components(edges_df, batches_at_once=1)
    members = components.groupBy("group").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert collect_sorted_rows(members, "nodes") == [
        ([-5],),
        (chain,),
        ([*leaves, 2**40],),
    ]


def assert_finds_all_near_pairs(spark, texts):
    rows = [
        (text_id, block, text) for text_id, (block, text) in enumerate(sorted(texts))
    ]
    blocks = (list(members) for _, members in groupby(rows, key=lambda row: row[1]))
    pairs = [pair for members in blocks for pair in combinations(members, 2)]
    query_params = [[a[2] for a, _ in pairs], [b[2] for _, b in pairs]]
    distances = duckdb.execute(
        "SELECT levenshtein(unnest(?), unnest(?))", query_params
    ).fetchall()
    expected = [(a[0], b[0], d) for (a, b), (d,) in zip(pairs, distances) if d <= 2]
    assert (
        collect_sorted_rows(
            find_similar_texts(spark.createDataFrame(rows, TEXT_SCHEMA))
        )
        == expected
    )


def test_find_similar_texts_matches_all_pairs_comparison(spark):
    rng = random.Random(2)

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            insertion = rng.choice(["", "a", "b"])
            delete_count = rng.randrange(2)
            text = text[:position] + insertion + text[position + delete_count :]
        return text

    originals = [
        "".join(rng.choices("abc", k=length))
        for length in (1, 3, 9, 30, 32, 33, 35, 400)
    ]
    variants = {
        (n % 2, apply_random_edits(text)) for text in originals for n in range(40)
    }
    assert_finds_all_near_pairs(
        spark, [(block, text) for block, text in variants if text]
    )


def test_find_similar_texts_handles_blocks_with_only_two_texts(spark):
    words = [
        "".join(letters)
        for length in range(1, 7)
        for letters in product("ab", repeat=length)
    ]
    pair_blocks = enumerate(combinations(words, 2))
    assert_finds_all_near_pairs(
        spark, [(block, word) for block, pair in pair_blocks for word in pair]
    )


def test_candidate_pairs_for_common_signature_are_distributed_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(spelling, "PAIRS_PER_PART", 200)
    signatures = spark.range(95).selectExpr(
        "id AS text_id", "greatest(id, 89) AS signature"
    )
    pairs = spelling.generate_candidate_pairs(signatures)
    actual = collect_sorted_rows(pairs.withColumn("task", F.spark_partition_id()))
    assert [row[:2] for row in actual] == list(combinations(range(90), 2))
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 3


def test_shared_suffix_does_not_cause_signature_collisions(spark):
    rng = random.Random(4)
    suffix = "detailsnotrecordedbythescorer" * 5
    names = ["".join(rng.choices(ascii_lowercase, k=8)) + suffix for _ in range(1000)]
    texts = spark.createDataFrame(
        [(text_id, 0, name) for text_id, name in enumerate(names)], TEXT_SCHEMA
    )
    signatures = deletion_signatures(texts).toPandas().signature
    assert signatures.is_unique and len(signatures) < 30 * len(names)


@pytest.mark.parametrize(("size", "cell_size"), [(1, 10), (4, 10), (900, 12)])
def test_nearest_neighbours_handles_duplicates_ties_and_outliers(
    spark, size, cell_size
):
    points = np.random.default_rng(3).normal(size=(size, 3)).round(1)
    points[: size // 3] = 0.5
    points[size // 2 :, 2] = 0.0
    points[-1] = 40.0
    rows = [(point_id, *point) for point_id, point in enumerate(points.tolist())]
    df = spark.createDataFrame(rows, "id long, x double, y double, z double")
    neighbours = nearest_neighbours(df, "id", ["x", "y", "z"], 5, cell_size)
    assert "NestedLoop" not in get_final_plan(neighbours)
    actual = collect_sorted_rows(neighbours)

    distances = np.linalg.norm(points[:, None] - points, axis=2)
    nearest_distances = np.sort(distances)[:, 1:6]
    np.testing.assert_allclose(
        [row[3] for row in actual], nearest_distances.ravel(), atol=1e-12
    )
    assert all(
        src != dst and np.isclose(distances[src, dst], d) for src, _, dst, d in actual
    )
    assert len({(src, dst) for src, _, dst, _ in actual}) == len(actual)


def test_profiling_handles_special_characters_in_column_names(spark):
    df = spark.createDataFrame(
        [(None, " null "), (1, ""), (2, "x")], "`it's` int, `a.b` string"
    )
    assert collect_sorted_rows(describe_schema(df)) == [
        ("a.b", 2, "string", True),
        ("it's", 1, "int", True),
    ]
    counts = collect_sorted_rows(
        profile_nulls(df), "position", "row_count", "null_count", "placeholder_count"
    )
    assert counts == [(1, 3, 1, 0), (2, 3, 0, 2)]


def test_fingerprint_ignores_row_order_but_detects_content_changes(spark):
    def compute_checksum(*rows):
        return (
            fingerprint(spark.createDataFrame(rows, "`a.b` int, c int"))
            .first()
            .checksum
        )

    row_a, row_b = (1, None), (2, 3)
    assert compute_checksum(row_a, row_b) == compute_checksum(row_b, row_a)
    variants = [(row_a, row_b), ((None, 1), row_b), (row_a, row_b, row_b, row_b), ()]
    assert len({compute_checksum(*rows) for rows in variants}) == len(variants)
