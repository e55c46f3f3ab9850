"""Tests for URL rule matching and model accuracy on unseen hosts. All URLs are synthetic."""

import random

from scorebook.llm.queries import URL_RULES, url_verdicts
from scorebook.llm.urls import classify_urls, label_by_terms, train_url_model
from tests.llm.support import sort_rows
from tests.support.compare import collect_sorted_rows

CASES = [
    (
        "http://A.Example.COM/en/X?q=/es/#f",
        "a.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    (
        "https://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?x=/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("x://net/fr/a\nb://c", "net", "/fr/a\nb://c", "net/fr/", "block"),
    ("://É.net/es", "É.net", "/es", None, "allow"),
    (
        "http://a.net/es/" + "x" * 100_000,
        "a.net",
        "/es/" + "x" * 100_000,
        "net/es/",
        "block",
    ),
    *[(url, "", "", None, "allow") for url in ("example.com/en/", "", None, None)],
]


def test_longest_rule_takes_precedence_and_untrained_model_allows(spark):
    rows = [(case[0], 1, 2) for case in CASES]
    urls_df = spark.createDataFrame(rows, "url string, host int, fit int")
    classified_df = classify_urls(
        urls_df, train_url_model(label_by_terms(urls_df.limit(0))), URL_RULES
    )
    assert collect_sorted_rows(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(CASES)
    assert set(collect_sorted_rows(classified_df, "fit")) == {(2,)}


def test_model_generalizes_to_unseen_hosts(spark):
    rng = random.Random(1)

    def make_example(index):
        prefix = "".join(rng.choices("abcdefghijklmnop", k=6))
        hosts = ["news", "garden", "library", "recipes"]
        paths = ["about", "story", "archive"]
        host = rng.choice(["casino", "jackpot"] if index % 4 == 0 else hosts)
        path = rng.choice(["free-spins", "buy-pills"] if index % 4 == 1 else paths)
        return f"http://{prefix}{host}.example.org/{path}/{index}", index % 4 < 2

    training_rows = [
        *map(make_example, range(600)),
        (None, True),
        ("http://example.org/", None),
    ]
    schema = "url string, blocked boolean"
    model = train_url_model(
        spark.createDataFrame(training_rows, schema), max_per_class=150
    )
    classified_df = classify_urls(
        spark.createDataFrame(list(map(make_example, range(600, 1000))), schema), model
    )
    assert classified_df.where("blocked = (verdict = 'block')").count() >= 0.98 * 400


def test_url_verdicts_query_separates_spam_from_other_hosts(spark, medium_dir):
    verdicts_pdf = url_verdicts(spark, medium_dir).toPandas()
    is_spam = verdicts_pdf.host.str.contains("casino|bets|pills|ads-")
    assert verdicts_pdf.page_id.is_unique and is_spam.any()
    assert ((verdicts_pdf.block_chance > 0.5) == is_spam).mean() > 0.98
