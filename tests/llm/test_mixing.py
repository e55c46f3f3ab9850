"""Tests for source mixing: hand-computed targets, exact word budgets and document sampling."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scorebook.llm.mixing import (
    mix_sources,
    plan_mix,
    assign_cyclic_weights,
    with_prefix_sum,
)
from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    words,
)
from tests.support.compare import collect_sorted_rows


def create_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def test_prefix_sums_span_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(300).selectExpr("id", "if(id < 280, NULL, 1) AS kind")
    actual = collect_sorted_rows(
        with_prefix_sum(df, ["kind"], ["id"], F.col("id")), "id", "before"
    )
    assert actual == [(n, sum(range(0 if n < 280 else 280, n))) for n in range(300)]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    names = ["", "Z", "a", "src10", "src2", "\uff5e", "😀", None]
    weights_df = assign_cyclic_weights(
        create_corpus_df(spark, [(1, "x", name) for name in names * 2]), (5, 2, 1)
    )
    assert dict(weights_df.collect()) == dict(zip(names, [5, 2, 1] * 3))


def test_redistributes_excess_budget_from_capped_sources(spark):
    doc_counts = {"a": 1, "b": 8, "c": 60, "d": 30, "unwanted": 1}
    rows = [
        (n, prose(10, n), name)
        for name, count in doc_counts.items()
        for n in range(count)
    ]
    weights_df = create_weights_df(
        spark, {"a": 5.0, "b": 2.0, "c": 1.0, "d": 2.0, "absent": 9.0}
    )
    grouped_plan = plan_mix(create_corpus_df(spark, rows), weights_df).groupBy(
        "source", "source_size", "target"
    )
    assert collect_sorted_rows(grouped_plan.agg(F.sum("taken"))) == [
        ("a", 10, 30, 30),
        ("b", 80, 240, 240),
        ("c", 600, pytest.approx(730 / 3), 243),
        ("d", 300, pytest.approx(1460 / 3), 487),
        ("unwanted", 10, 0, 0),
    ]


def test_mix_matches_planned_word_counts_regardless_of_partitioning(spark):
    rows = [(n, prose(n % 47 * 9, n), "hot" if n % 3 else None) for n in range(300)]
    rows += [(7, prose(1000, 7), "same")] * 9 + make_edge_case_rows()
    weights_df = create_weights_df(
        spark, {"hot": 1.0, None: 3.0, "same": 1.1, "odd": 1.0, "": 1.0}
    )
    plan = plan_mix(create_corpus_df(spark, rows, partitions=1), weights_df).collect()
    expected_sizes = sort_rows((row[0], len(words(row[1]))) for row in rows)
    assert sort_rows((row.doc_id, row.size) for row in plan) == expected_sizes

    planned_counts = Counter()
    rows_by_source = defaultdict(list)
    for row in plan:
        planned_counts[row.source, row.doc_id] += row.taken
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        assert sum(row.taken for row in source_rows) == round(source_rows[0].target)
        epochs = [row.taken / row.size for row in source_rows if row.size]
        assert (
            max(epochs) <= min(3, min(epochs) + 1)
            and sum(n % 1 > 0 for n in epochs) <= 1
        )

    actual_counts = Counter()
    for row in mix_sources(
        create_corpus_df(spark, rows[::-1], partitions=5), weights_df
    ).collect():
        assert row.key == "mine" and words(row.text) and row.epoch < 3
        actual_counts[row.source, row.doc_id] += len(words(row.text))
    assert actual_counts == planned_counts
