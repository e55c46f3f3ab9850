"""Main text extraction for web pages, using gradient-boosted trees and DOM tree decoding.

The model predicts the log-odds that each node contains main text. Decoding then selects the most
likely set of nodes in which every node's parent is also selected. Rejecting a comment section thus
drops even its most article-like paragraph, while a low-scoring wrapper around an article is kept.

The model has a fixed size and pages are independent, so extraction needs no shuffle.
"""

from collections.abc import Iterable
from functools import cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.arrays import split_batches_by_size
from scorebook.llm.boosting import BoostedTrees, fit_boosted_trees
from scorebook.llm.columns import restore_columns, set_aside
from scorebook.llm.dom import DomForest
from scorebook.llm.layouts import generate_training_pages

_BATCH_BYTES = 2**20


def _fit(examples: Iterable[tuple[str, str]]) -> BoostedTrees:
    pages, main_texts = zip(*examples)
    forest = DomForest(pages)
    is_main = []
    for (start, end), main_text in zip(pairwise([*forest.roots, None]), main_texts):
        lines = set(main_text.split("\n")) - {""}
        is_main += [text in lines for text in forest.texts[start:end]]
    return fit_boosted_trees(
        forest.features(), forest.subtree_sums(np.array(is_main)) > 0
    )


@cache
def starter_model() -> BoostedTrees:
    """Return the default model, trained only on the built-in synthetic layouts."""
    return _fit(generate_training_pages())


def train_extractor(labelled_df: DataFrame, max_pages: int = 2000) -> BoostedTrees:
    """Train a model on the built-in layouts and at most ``max_pages`` rows, sampled by hash.

    Rows have ``html`` and the expected ``text``, one block per line. Rows where either is null are
    ignored.
    """
    pages = labelled_df.select("html", "text").dropna()
    sample = pages.orderBy(F.xxhash64("html", "text")).limit(max_pages).collect()
    return _fit([*generate_training_pages(), *sample])


def decode_tree(parents: list[int], log_odds: np.ndarray) -> list[bool]:
    """Return the node mask that maximizes total log-odds, selecting a node only with its parent.

    Parents must precede their children in the input.
    """
    gains = log_odds.tolist()
    for node in reversed(range(len(parents))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    selected = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        selected[node] &= selected[parent]
    return selected


def extract_page_texts(pages: Iterable[str | None], model: BoostedTrees) -> list[str]:
    """Return each page's selected text blocks, joined by newlines. Requires at least one page."""
    forest = DomForest(pages)
    selected = decode_tree(forest.parents, model.log_odds(forest.features()))
    return [
        "\n".join(filter(None, compress(forest.texts[start:end], selected[start:end])))
        for start, end in pairwise([*forest.roots, None])
    ]


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add the main ``text`` extracted from ``html`` and its length, ``n_chars``, to each row.

    Character references are decoded, whitespace within a block collapses to one space, and blocks
    are joined by newlines; ``<br>`` ends a block. A null page, or one without main text, yields an
    empty string. Each page is processed independently and in full, so duplicates get identical
    results. Other columns pass through unless an output column has the same name.
    """
    trees = model or starter_model()

    @F.arrow_udf("string")
    def extract(markup: pa.Array) -> pa.Array:
        batches = split_batches_by_size(
            [pa.record_batch({"html": markup})], "html", _BATCH_BYTES
        )
        texts = (
            text
            for batch in batches
            for text in extract_page_texts(batch["html"].to_pylist(), trees)
        )
        return pa.array(texts, pa.string())

    extracted = set_aside(pages, "html").withColumn("text", extract("html"))
    output_columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return restore_columns(extracted, pages, output_columns)
