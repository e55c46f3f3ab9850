"""Tests for the license scan against brute-force matching of every block with every template."""

import random
import re
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import pytest

from scorebook.llm import licenses
from scorebook.llm.license_texts import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from scorebook.llm.licenses import LICENSE_WORD_PATTERN, scan_licenses
from tests.llm.support import create_corpus_df, sort_rows, make_edge_case_rows, prose
from tests.support.compare import get_final_plan, collect_sorted_rows


def words(text):
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(LICENSE_WORD_PATTERN, lowered)


def expected_base_columns(text):
    tokens = words(text)
    matches = [
        (pos, label)
        for phrase, label in LICENSE_PHRASES.items()
        for pos in range(len(tokens))
        if tokens[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_labels_documents_by_license_phrases_and_notices(spark):
    bsd = next(
        template.text for template in LICENSE_TEMPLATES if template.label == "bsd"
    )
    lgpl = [
        template.text for template in LICENSE_TEMPLATES if template.label == "lgpl"
    ][1]
    labels = {
        "CC BY, cc-by; (MIT\nLicense) apache_license": "apache,cc-by,mit",
        "ccby, mit licenses, émit license, gnu general public": "",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        f"This library {lgpl}.": "lgpl",
        prose(500, 1)
        + " "
        + bsd.replace(", ", ",\n * ").replace("binary", "object"): "bsd",
        "All of the rights that we have reserved": "",
    }
    rows = [*enumerate(labels), *make_edge_case_rows()]
    result_df = scan_licenses(create_corpus_df(spark, rows)).documents
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df))
    actual = collect_sorted_rows(result_df)
    assert [row[:6] for row in actual] == sort_rows(
        (row[0], *expected_base_columns(row[1])) for row in rows
    )
    expected = sort_rows((row[0], labels.get(row[1], "")) for row in rows)
    assert [(row[0], row[6]) for row in actual] == expected
    assert all(
        0.8 <= score <= 1 if label else score == 0 for *_, label, score in actual
    )


@pytest.mark.parametrize("threshold, at_once", [(0.5, 256), (0.8, 256), (0.5, 3)])
def test_filters_retain_all_matching_blocks(spark, monkeypatch, threshold, at_once):
    monkeypatch.setattr(licenses, "BLOCKS_AT_ONCE", at_once)
    rng = random.Random(3)
    templates = [
        LicenseTemplate(f"t{n}", "any", prose(n, n, vocabulary=9))
        for n in (2, 4, 6, 7, 9, 11)
    ]
    rows = [(n, prose(rng.randrange(60), 100 + n, vocabulary=10)) for n in range(80)]
    rows += [
        (100 + n, f"{prose(9, n)} {template.text[2:]}")
        for n, template in enumerate(templates)
    ]
    template_bigrams = [set(pairwise(words(template.text))) for template in templates]
    expected = [
        (doc_id, start, template_id, containment)
        for doc_id, text in rows
        for start, first_bigram in enumerate(pairwise(words(text)))
        if any(first_bigram in bigrams for bigrams in template_bigrams)
        for template_id, bigrams in enumerate(template_bigrams)
        if (
            containment := len(bigrams & set(pairwise(words(text)[start:][:22])))
            / len(bigrams)
        )
        >= threshold
    ]
    matches_df = scan_licenses(
        create_corpus_df(spark, rows), templates, threshold=threshold
    ).matches
    assert (
        collect_sorted_rows(
            matches_df, "doc_id", "block_start", "template", "containment"
        )
        == expected
    )
    assert len({template_id for _, _, template_id, _ in expected}) == len(templates)


def test_finds_every_occurrence_of_repeated_notice(spark):
    matches_df = scan_licenses(
        create_corpus_df(spark, [(1, "All rights reserved. " * 1500)])
    ).matches
    starts = [start for start in range(4498) if start % 3 < 2]
    assert collect_sorted_rows(matches_df, "block_start", "label") == [
        (n, "all-rights-reserved") for n in starts
    ]


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(
            create_corpus_df(spark, []), [LicenseTemplate("x", "x", "Unlicense")]
        )
