"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pytest

from scorebook.llm import jaccard
from scorebook.llm.jaccard import (
    JaccardJoin,
    find_near_duplicate_groups,
    find_similar_sets,
)
from scorebook.llm.queries import jaccard_groups
from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    min_component_ids,
    make_edge_case_rows,
    prose,
    words,
)
from tests.support.compare import collect_sorted_rows
from tests.support.datasets import read_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def extract_shingles(text, size):
    tokens = words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    return {
        tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size, 0) + 1)
    } - {()}


def links(sets, threshold_percent):
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= threshold_percent * (
            len(a) + len(b) - overlap
        ):
            yield i, j


def brute_force_components(rows, join):
    ids = [row[0] for row in rows]
    sets = [extract_shingles(row[1], join.shingle_words) for row in rows]
    return sort_rows(
        zip(ids, map(len, sets), min_component_ids(ids, links(sets, join.percent)))
    )


def generate_near_duplicates(vocabulary):
    """Generate texts of varied lengths by successive edits, many near the similarity threshold."""
    rng, texts = random.Random(1), []
    for seed, length in enumerate(
        [1, 3, 5, 6, 8, 9, 10, 12, 14, 20, 30, 45, 60, 90, 150] * 2
    ):
        variants = [prose(length, seed, vocabulary).split()]
        for _ in range(9):
            tokens = list(rng.choice(variants))
            pos = rng.choice([0, len(tokens), rng.randint(0, len(tokens))])
            tokens[pos : pos + rng.randrange(3)] = prose(
                rng.randrange(3), pos, vocabulary
            ).split()
            variants.append(tokens)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (800, "Two Words"),
        (801, "two\nWORDS"),
        (802, "É"),
        (803, "é"),
    ]


@pytest.mark.parametrize(
    "join, vocabulary",
    [
        (JaccardJoin(), 1000),
        (JaccardJoin(boundary=0), 3),
        (JaccardJoin(boundary=20, subset_size=3), 1000),
        (JaccardJoin(percent=50, shingle_words=1, boundary=8), 60),
    ],
)
def test_groups_match_brute_force_for_any_size_boundary(
    spark, small_chunks, join, vocabulary
):
    rows = generate_near_duplicates(vocabulary) + make_edge_case_rows()
    groups_df = find_near_duplicate_groups(create_corpus_df(spark, rows), join)
    assert collect_sorted_rows(groups_df, *RESULT_COLUMNS) == brute_force_components(
        rows, join
    )


def test_similarity_join_finds_all_matching_pairs(spark):
    rows = generate_near_duplicates(1000)
    edges_df, members_df = find_similar_sets(
        create_corpus_df(spark, rows), JaccardJoin(boundary=16)
    )
    set_id_by_doc = dict(collect_sorted_rows(members_df, "doc_id", "set_id"))
    pairs = links([extract_shingles(text, 5) for _, text in rows], 80)
    expected = {
        tuple(sorted({set_id_by_doc[rows[i][0]] for i in pair})) for pair in pairs
    }
    assert collect_sorted_rows(edges_df, "source", "target") == sorted(
        p for p in expected if len(p) == 2
    )
    assert min(collect_sorted_rows(edges_df, "similarity")) == (0.8,)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs compared in each verification step."""
    counts, original_verify = [], jaccard._verified

    def count_and_verify(pairs_df, *args):
        counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    return counts


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, compared):
    base = prose(150, 1).split()
    rows = [
        (n, " ".join([*base[: n % 150], f"edit{n}", *base[n % 150 :]]))
        for n in range(600)
    ]
    assert set(
        collect_sorted_rows(
            find_near_duplicate_groups(create_corpus_df(spark, rows)), "component_id"
        )
    ) == {(0,)}
    assert sum(compared) < 10 * len(rows)


def test_excerpts_do_not_prevent_large_group_from_merging(spark, compared):
    """An excerpt has only common shingles, so it ranks as most typical but matches no full text."""
    base = prose(200, 1).split()
    rows = [(n, " ".join([*base, f"ending{n}"])) for n in range(400)]
    rows += [(1000, " ".join(base[:102])), (1001, " ".join(base[98:]))]
    groups_df = find_near_duplicate_groups(create_corpus_df(spark, rows))
    assert collect_sorted_rows(groups_df, *RESULT_COLUMNS) == brute_force_components(
        rows, JaccardJoin()
    )
    assert sum(compared) < 10 * len(rows)


def test_probes_target_only_other_groups_that_can_match(spark):
    groups = [(0, 100, False), (1, 100, True), *[(2, 200, True)] * 50, (3, 190, True)]
    member_type = "struct<set_id:long,size:long,reach:long,hits:int>"
    postings_df = spark.createDataFrame(
        [
            (7, (n, size, size, 1), group, outside)
            for n, (group, size, outside) in enumerate(groups)
        ],
        f"signature long, member {member_type}, group long, outside boolean",
    )
    probes_df = jaccard._build_group_probes(postings_df, JaccardJoin())
    assert collect_sorted_rows(probes_df, "group", "other_group") == [
        (1, 0),
        *[(2, 3)] * 50,
    ]


def test_size_boundary_limits_enumeration_to_small_sets(spark):
    rows = [(size, 2.0, list(range(size))) for size in (5, 12, 30, 400, 3000)]
    sets_df = spark.createDataFrame(
        rows, "size long, typicality double, shared array<long>"
    )
    assert jaccard.choose_size_boundary(sets_df, JaccardJoin()) == 32


def test_jaccard_groups_query_matches_brute_force(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    assert collect_sorted_rows(
        jaccard_groups(spark, small_dir), *RESULT_COLUMNS
    ) == brute_force_components(rows, JaccardJoin())
