"""Tests for each pipeline stage, and for every query on empty tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scorebook.llm import queries
from scorebook.workspace import materialize
from tests.llm.support import create_corpus_df, make_edge_case_rows, prose, words

QUERIES = [
    queries.packed_sequences,
    queries.quality_verdicts,
    queries.cross_entropy_scores,
    queries.url_verdicts,
    queries.embedding_groups,
    queries.page_texts,
    queries.repeated_passages,
    queries.source_mix,
    queries.license_labels,
    queries.jaccard_groups,
    corpus_pipeline.run,
]


def test_each_stage_processes_previous_stage_output(spark):
    passage = prose(55, 1000)
    clean_texts = {n: prose(80, n) for n in range(20)}
    rows = [
        (n, text + "\nSubscribe today" * (n < 8), "web")
        for n, text in clean_texts.items()
    ]
    rows += [
        (20, "too short", "web"),
        (21, clean_texts[10], "books"),
        (22, f"{clean_texts[11]} more", None),
    ]
    rows += [
        (n, f"{prose(60, n)} {passage} {prose(9, n + 50)}", "books") for n in (23, 24)
    ]
    rows += [(25, passage, "web"), *make_edge_case_rows()]
    docs_df = create_corpus_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df = docs_df.withColumn("epoch", F.lit("mine"))
    results = []
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        results.append(docs_df.collect())
    filtered, doc_deduped, passage_deduped, mixed, packed = results

    retained_ids = [*clean_texts, 23, 24, 9005, 9006, 9006, 2**40, None]
    assert Counter(row.doc_id for row in filtered) == Counter(
        [*retained_ids, 21, 22, 25, 9005]
    )
    assert Counter(row.doc_id for row in doc_deduped) == Counter([*retained_ids, 25])
    assert Counter(row.doc_id for row in passage_deduped) == Counter(retained_ids)
    texts = {row.doc_id: row.text for row in passage_deduped}
    assert (
        clean_texts.items() <= texts.items()
        and texts[23] == f"{prose(60, 23)} {prose(9, 73)}"
    )
    for row in filtered + doc_deduped + passage_deduped + mixed:
        assert (row.n_chars, row.Kept, row.n_words, row.epoch) == (
            len(row.text),
            *["mine"] * 3,
        )

    words_before, words_after = (
        sum(len(words(row.text)) for row in stage) for stage in (passage_deduped, mixed)
    )
    assert words_after == pytest.approx(words_before, abs=2)
    assert Counter(row.doc_id for row in mixed)[23] == 3
    packed_doc_counts = Counter(chunk.doc_id for chunk in packed if chunk.start == 0)
    assert packed_doc_counts == Counter(row.doc_id for row in mixed)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, small_dir, tmp_path, query):
    for name in ("documents", "labels", "pages", "embeddings"):
        empty_table = pq.read_schema(f"{small_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
