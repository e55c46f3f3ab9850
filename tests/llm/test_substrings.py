"""Tests for repeated-passage removal against brute-force n-gram counting."""

import random
from collections import Counter

import pytest

from scorebook.llm.queries import repeated_passages
from scorebook.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    assert_matches_named_sql,
    create_corpus_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    words,
)
from tests.support.compare import collect_sorted_rows


def brute_force_dedup(rows, window):
    doc_tokens = [words(row[1]) for row in rows]
    doc_ngrams = [
        [tuple(t[i : i + window]) for i in range(len(t) - window + 1)]
        for t in doc_tokens
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for row, tokens, ngrams in zip(rows, doc_tokens, doc_ngrams):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield row[0], len(tokens), len(removed), [
            word for i, word in enumerate(tokens) if i not in removed
        ]


@pytest.mark.parametrize("window", [35, 9])
def test_removes_exactly_the_repeated_ngrams(spark, small_chunks, window):
    rng = random.Random(window)
    source_words = prose(400, 1).split()
    texts = ["la " * 35, "li " * 36, "to fro " * 40, prose(2000, 2, vocabulary=2)]
    for length in (window - 1, window, window + 1):
        texts += [
            f"{prose(9, 50 + variant)}{variant} {prose(length, length)}"
            for variant in (0, 1)
        ]
    for seed in range(100, 160):
        start = rng.randrange(350)
        excerpt = " ".join(source_words[start : start + rng.randrange(80)])
        texts.append(
            f"{prose(rng.randrange(40), seed)}\n{excerpt}\t{prose(20, -seed - 999)}"
        )
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_rows = remove_repeated_passages(
        create_corpus_df(spark, rows), window
    ).collect()
    actual = ((r.doc_id, r.n_words, r.n_removed, words(r.text)) for r in result_rows)
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, window))
    assert {(row.text_key, row["a.b"]) for row in result_rows} == {("mine", "mine")}


def test_preserves_line_breaks_in_remaining_text(spark):
    rows = [
        (1, "One.\n\nx y z Two,\tthree.\n"),
        (2, "x  y\nz"),
        (3, " alone \n"),
        (4, None),
    ]
    result_df = remove_repeated_passages(create_corpus_df(spark, rows), window=3)
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (1, "One.\n\nTwo,\tthree."),
        (2, ""),
        *rows[2:],
    ]


def test_repeated_passages_query_matches_sql(spark, small_dir):
    assert_matches_named_sql(
        repeated_passages(spark, small_dir), "repeated_passages", small_dir
    )
