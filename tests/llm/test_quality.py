"""Tests for text quality metrics against brute force, and boilerplate removal on synthetic hosts."""

import re
from collections import Counter

from scorebook.llm.quality import METRIC_COLUMNS, QualityThresholds, apply_quality_rules
from scorebook.llm.queries import quality_verdicts
from tests.llm.support import (
    assert_matches_named_sql,
    create_corpus_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    words,
)
from tests.support.compare import get_final_plan, collect_sorted_rows


def expected_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 2 * n_repeated > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_brute_force(spark):
    texts = [
        "a",
        "a a",
        "a a a",
        "a a a a",
        "x #*\nx #*\n \n \nx #* \n<$%&|>",
        "ha " * 20_000,
    ]
    texts += [
        prose(size, size, vocabulary) for size in (49, 50, 400) for vocabulary in (4, 9)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = apply_quality_rules(create_corpus_df(spark, rows))
    expected = sort_rows((row[0], *expected_metrics(row[1])) for row in rows)
    assert (
        collect_sorted_rows(result_df, "doc_id", *METRIC_COLUMNS, "base_failed")
        == expected
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "at") == sort_rows(
        (*r[:2], "mine") for r in rows
    )


def test_removes_lines_above_per_host_document_frequency_threshold(spark):
    def make_page(doc_id, host):
        teaser = "Read MORE," if doc_id % 2 else "read more"
        return doc_id, f"{prose(60, doc_id)}\n---\n{teaser} {doc_id}", host

    notice = prose(200, 99)
    rows = [make_page(n, "busy") for n in range(4)] + [
        make_page(n, None) for n in range(10, 14)
    ]
    rows += [make_page(n, "calm") for n in range(20, 23)]
    rows += [(n, prose(60, 30), "copies") for n in range(30, 40)]
    rows += [(n, f"{notice}\n{prose(10, n)}", "thin") for n in (40, 41, 42, 43, 43)]
    rows += [(50, "\n".join([prose(60, 50), *["again"] * 9]), "lone")]
    result_df = apply_quality_rules(
        create_corpus_df(spark, rows), limits=QualityThresholds(min_line_limit=3)
    )

    def make_expected_row(doc_id, text, host):
        if host in ("busy", None):
            return doc_id, text.rpartition("\n")[0], 1, True
        return (
            (doc_id, prose(10, doc_id), 1, False)
            if host == "thin"
            else (doc_id, text, 0, True)
        )

    actual = collect_sorted_rows(result_df, "doc_id", "text", "n_removed_lines", "kept")
    assert actual == [make_expected_row(*row) for row in rows]


def test_boilerplate_threshold_scales_with_host_size(spark):
    hosts = {
        "share_above": (20, 5),
        "share_met": (20, 4),
        "capped": (100, 7),
        "at_cap": (100, 6),
    }
    rows = [
        (doc_id, prose(3, doc_id) + "\nmenu" * (doc_id < n_with_menu), host)
        for host, (n_docs, n_with_menu) in hosts.items()
        for doc_id in range(n_docs)
    ]
    thresholds = QualityThresholds(line_share=0.2, min_line_limit=1, max_line_limit=6)
    modified_df = apply_quality_rules(
        create_corpus_df(spark, rows), limits=thresholds
    ).where("n_removed_lines > 0")
    assert Counter(host for (host,) in collect_sorted_rows(modified_df, "source")) == {
        "share_above": 5,
        "capped": 7,
    }


def test_quality_verdicts_query_matches_sql_without_python_udfs(spark, medium_dir):
    result_df = quality_verdicts(spark, medium_dir)
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df))
    assert_matches_named_sql(result_df, "quality_verdicts", medium_dir)
