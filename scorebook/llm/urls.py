"""URL filtering with explicit rules, falling back to logistic regression when no rule matches.

The model uses hashed character n-grams of the host and path as features. It is trained on a bounded
sample of labelled URLs and has a fixed size, so classifying any number of URLs needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.arrays import (
    combine_hashes,
    hash_ngrams,
    concat_ranges,
    get_utf8_buffers,
)
from scorebook.llm.columns import lower_ascii, restore_columns, set_aside, text_or_empty

GRAM_SIZES = (3, 4, 5)
FEATURE_BITS = 18

# URL keywords that indicate gambling, pharma, adult, loan and advertising sites.
SPAM_TERMS = (
    "casino",
    "poker",
    "slots",
    "bets",
    "betting",
    "jackpot",
    "pills",
    "viagra",
    "cialis",
    "porn",
    "xxx",
    "escort",
    "payday",
    "ads",
    "adserver",
)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule name reported in the output."""
        return self.host + self.path


def parse_host_and_path() -> tuple[Column, Column]:
    """Extract host and path from ``url``, dropping query and fragment. Both are empty without ``://``."""
    host, path = (
        F.regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return lower_ascii(host).alias("host"), path.alias("path")


def _extract_ngram_features(
    hosts: pa.Array, paths: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and feature index of each n-gram. Hosts and paths use different hash salts."""
    row_indices, features = [], []
    for salt, texts in enumerate((hosts, paths), start=1):
        padded_texts = pc.binary_join_element_wise(
            "^", pc.ascii_lower(texts.cast(pa.string())), "$", ""
        )
        content, offsets = get_utf8_buffers(padded_texts)
        char_hashes = combine_hashes(content.astype(np.uint64), 0, salt)
        for size in GRAM_SIZES:
            counts = np.maximum(np.diff(offsets) - size + 1, 0)
            hashes = hash_ngrams(char_hashes, size)[concat_ranges(offsets[:-1], counts)]
            row_indices.append(np.repeat(np.arange(len(texts)), counts))
            features.append((hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64))
    return np.concatenate(row_indices), np.concatenate(features)


@dataclass(frozen=True)
class UrlModel:
    """Hashed n-gram weights and an intercept, the log-odds of a URL with no known n-grams."""

    weights: np.ndarray
    intercept: float

    def chances(
        self, row_indices: np.ndarray, features: np.ndarray, n_urls: int
    ) -> np.ndarray:
        """Predict the block probability for each of ``n_urls`` URLs."""
        logits = self.intercept + np.bincount(
            row_indices, self.weights[features], n_urls
        )
        return 0.5 + 0.5 * np.tanh(logits / 2)


def label_by_terms(urls: DataFrame, terms: Sequence[str] = SPAM_TERMS) -> DataFrame:
    """Bootstrap training labels: a ``url`` is ``blocked`` if a word in its host is in ``terms``.

    A model trained on these labels also detects the terms in longer words, and correlated patterns.
    """
    host, _ = parse_host_and_path()
    blocked = F.arrays_overlap(F.split(host, "[^a-z]+"), F.lit(list(terms)))
    return urls.select("url", blocked.alias("blocked"))


def train_url_model(
    labelled_urls: DataFrame,
    max_per_class: int = 2000,
    l2_penalty: float = 1.0,
    n_iterations: int = 150,
) -> UrlModel:
    """Fit L2-regularized logistic regression to rows of ``url`` and ``blocked`` using AdaGrad.

    Samples at most ``max_per_class`` distinct URLs per class by hash. Rows without a label or a
    host are ignored. With no training data, the model allows every URL.
    """
    examples = labelled_urls.select(
        *parse_host_and_path(), F.col("blocked").cast("boolean")
    )
    examples = examples.filter(F.col("host") != "").distinct()
    blocked, allowed = (
        examples.filter(F.col("blocked") == label)
        .orderBy(F.xxhash64("host", "path"))
        .limit(max_per_class)
        for label in (True, False)
    )
    sample = blocked.union(allowed).toArrow()
    row_indices, features = _extract_ngram_features(
        sample["host"].combine_chunks(), sample["path"].combine_chunks()
    )
    active_features, features = np.unique(features, return_inverse=True)
    labels = sample["blocked"].to_numpy()

    parameters = np.zeros(len(active_features) + 1)
    squared_grad_sum = np.ones(len(active_features) + 1)
    for _ in range(n_iterations):
        model = UrlModel(parameters[:-1], parameters[-1])
        errors = model.chances(row_indices, features, len(labels)) - labels
        weight_gradient = (
            np.bincount(features, errors[row_indices], len(active_features))
            + l2_penalty * model.weights
        )
        gradient = np.append(weight_gradient, errors.sum())
        squared_grad_sum += gradient**2
        parameters = parameters - 0.2 * gradient / np.sqrt(squared_grad_sum)
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    weights[active_features] = parameters[:-1]
    return UrlModel(weights, float(parameters[-1]))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Block rules win ties."""
    host, path = F.col("host"), F.col("path")
    matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    )
    return F.coalesce(*matches, F.lit(None).cast("struct<name:string,verdict:string>"))


def classify_urls(
    urls: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_chance``.

    The matching rule sets the verdict, ``allow`` or ``block``. If no rule matches, the URL is
    blocked when its predicted probability exceeds ``threshold``. A null URL or one without ``://``
    has an empty host and path, matches no rule and is scored by the model's intercept. Rows are
    classified independently, so duplicates get the same result. Other columns pass through unless
    an output column has the same name.
    """

    @F.arrow_udf("double")
    def predict_block_probability(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            model.chances(*_extract_ngram_features(hosts, paths), len(hosts))
        )

    scored_urls = (
        set_aside(urls, "url")
        .select("*", *parse_host_and_path())
        .withColumns(
            {
                "fit": _match_longest_rule(rules),
                "chance": predict_block_probability("host", "path"),
            }
        )
    )
    model_verdict = F.when(F.col("chance") > threshold, "block").otherwise("allow")
    output_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("fit.name"),
        "verdict": F.coalesce("fit.verdict", model_verdict),
        "block_chance": F.col("chance"),
    }
    return restore_columns(scored_urls, urls, output_columns)
