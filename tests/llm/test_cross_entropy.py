"""Tests for cross-entropy scores against brute-force leave-one-out n-gram models."""

import math
from collections import Counter
from itertools import compress

import pytest
from pyspark.sql import functions as F

from scorebook.llm import chunks
from scorebook.llm.cross_entropy import Smoothing, score_documents
from scorebook.llm.queries import read_table
from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    words,
)
from tests.support.compare import collect_sorted_rows

BEGIN, END, UNKNOWN = object(), object(), object()


def lowercase_words(text):
    return [word.encode().lower() for word in words(text)]


def extract_ngrams(text, order, target_counts):
    """Return the highest-order n-grams ending at the start token, each word and the end token."""
    tokens = (
        word if target_counts[word] >= 2 else UNKNOWN for word in lowercase_words(text)
    )
    padded = [*[BEGIN] * order, *tokens, END]
    return [tuple(padded[i : i + order]) for i in range(len(padded) - order + 1)]


def count_ngrams(documents):
    return Counter(
        ngram[i:] for ngrams in documents for ngram in ngrams for i in range(len(ngram))
    )


def brute_force_scores(rows, target_mask, order, smoothing=Smoothing()):
    target_counts = Counter(
        word for row in compress(rows, target_mask) for word in lowercase_words(row[1])
    )
    documents = [extract_ngrams(row[1], order, target_counts) for row in rows]
    target_docs = list(compress(documents, target_mask))
    vocab_size = len({ngram[-1] for ngrams in documents for ngram in ngrams[1:]})
    models = [
        (count_ngrams(corpus), sum(len(d) - 1 for d in corpus))
        for corpus in (target_docs, documents)
    ]

    def compute_cross_entropy(ngrams, model, in_corpus, scale):
        (counts, num_tokens), doc_counts, bits = (
            model,
            count_ngrams([ngrams] * in_corpus),
            0,
        )
        for ngram in ngrams[1:]:
            adjusted_counts = {
                subgram: (counts[subgram] - doc_counts[subgram]) * scale
                for i in range(order)
                for subgram in (ngram[i:], ngram[i:-1])
            }
            adjusted_total = (num_tokens - (len(ngrams) - 1) * in_corpus) * scale
            prob = (adjusted_counts[ngram[-1:]] + smoothing.word_prior) / (
                adjusted_total + smoothing.word_prior * vocab_size
            )
            for i in reversed(range(order - 1)):
                prob = adjusted_counts[ngram[i:]] + smoothing.context_prior * prob
                prob /= adjusted_counts[ngram[i:-1]] + smoothing.context_prior
            bits -= math.log2(prob)
        return bits / (len(ngrams) - 1)

    for row, ngrams, is_target in zip(rows, documents, target_mask):
        target_loss = compute_cross_entropy(ngrams, models[0], is_target, 1)
        background_loss = compute_cross_entropy(
            ngrams, models[1], True, models[0][1] / models[1][1]
        )
        yield row[0], len(
            ngrams
        ) - 1, target_loss, background_loss, target_loss - background_loss


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_brute_force(spark, small_chunks, order):
    rows = [(n, "The " + prose(n * 7, n, vocabulary=8 + n % 2 * 30)) for n in range(30)]
    rows += make_edge_case_rows()
    target_mask = [row[0] is not None and row[0] % 2 == 0 for row in rows]
    documents = create_corpus_df(spark, rows).withColumn(
        "wanted", F.col("doc_id") % 2 == 0
    )
    actual = collect_sorted_rows(score_documents(documents, "wanted", order))
    assert actual == [
        pytest.approx(row)
        for row in sort_rows(brute_force_scores(rows, target_mask, order))
    ]


def test_scores_are_zero_without_target_documents(spark):
    documents = create_corpus_df(spark, make_edge_case_rows()).withColumn(
        "in_target", F.lit(False)
    )
    assert set(collect_sorted_rows(score_documents(documents), "score")) == {(0.0,)}


def test_held_out_documents_of_the_target_language_score_lowest(spark, medium_dir):
    documents = read_table(spark, medium_dir, "documents")
    # Low-quality text looks similar in every language, so target only high-quality documents.
    is_target = F.expr("lang = 'de' AND quality = 1 AND doc_id % 2 = 0")
    labelled = documents.join(read_table(spark, medium_dir, "labels"), "doc_id", "left")
    flagged = labelled.withColumn("in_target", is_target)
    held_out = (
        score_documents(flagged)
        .join(documents.where("doc_id % 2 = 1"), "doc_id")
        .toPandas()
    )
    num_german_docs = (held_out.lang == "de").sum()
    assert (held_out.nsmallest(num_german_docs, "score").lang == "de").mean() > 0.9


def test_scores_match_brute_force_with_limited_fan_out(
    spark, small_chunks, monkeypatch
):
    monkeypatch.setattr(chunks, "MAX_FAN_OUT", 3)
    rows = [
        (n, prose(300, n, vocabulary=20 + n % 2 * 30)) for n in range(40)
    ] + make_edge_case_rows()
    target_mask = [row[0] is not None and row[0] % 2 == 0 for row in rows]
    documents = create_corpus_df(spark, rows).withColumn(
        "in_target", F.col("doc_id") % 2 == 0
    )
    expected = [
        pytest.approx(row)
        for row in sort_rows(brute_force_scores(rows, target_mask, order=2))
    ]
    assert collect_sorted_rows(score_documents(documents)) == expected
