"""License detection using an exact containment join between text blocks and notice templates.

Tokens are word bigrams, so a notice does not match when its words are merely scattered through
ordinary prose. A block is a sliding window of words twice as long as the longest template, so
notices match regardless of line wrapping. Tokens are ordered by corpus frequency, rarest first,
and the prefix, length and positional filters of Xiao et al.
("Efficient similarity joins for near duplicate detection", 2008) produce no false negatives.

Only built-in Spark functions are used. The texts are read once and never shuffled, and collected
or broadcast data is bounded by the size of the templates that the caller passed in.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.columns import (
    DOCUMENT_KEY,
    bind_once,
    index_range,
    text_key,
    text_or_empty,
    split_words,
)
from scorebook.llm.license_texts import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from scorebook.llm.steps import checkpoint_to_storage
from scorebook.operators.joins import lookup_join

# Digits, lowercase letters and all non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCKS_AT_ONCE = 256


@dataclass(frozen=True)
class LicenseScan:
    """License scan results, per document and per matching block.

    ``documents`` has ``doc_id``, ``n_words``, ``n_base`` (the number of exact phrase matches),
    ``first_word`` and ``last_word`` (their first and last start offset, or null), ``base_labels``
    (the phrase labels), ``labels`` (those plus the labels of each family's best templates) and
    ``score`` (1 for a phrase match, else the highest containment that met the threshold, else 0).

    ``matches`` has ``doc_id``, ``text_key``, ``block_start`` (a word offset), ``template`` (its
    index), ``label``, ``family`` and ``containment``.
    """

    documents: DataFrame
    matches: DataFrame


def _split_license_words(text: Column) -> Column:
    # Mask the Kelvin sign, the only non-ASCII character that lowercases to plain ASCII ("k").
    masked = F.replace(
        text, F.lit("\N{KELVIN SIGN}"), F.lit("\N{REPLACEMENT CHARACTER}")
    )
    return split_words(F.lower(masked), LICENSE_WORD_PATTERN)


def _bigram_at(words: Column, start: Column) -> Column:
    return F.concat_ws(" ", words[start], F.get(words, start + 1))


def _token_array(tokens: Sequence[str]) -> Column:
    """Build a constant array from a single Spark literal. Tokens never contain commas."""
    return F.split(F.lit(",".join(tokens)), ",")


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[list[str]]:
    """Tokenize each template with the same Spark expression used for the documents."""

    def to_bigrams(words: Column) -> Column:
        return F.transform(
            index_range(F.size(words) - 1), lambda start: _bigram_at(words, start)
        )

    texts = F.lit([template.text for template in templates]).cast("array<string>")
    tokenized = F.transform(
        texts, lambda text: bind_once(_split_license_words(text), to_bigrams)
    )
    tokens = (
        spark.range(1, numPartitions=1).select(tokenized.alias("tokens")).first().tokens
    )
    if not tokens or not all(tokens):
        raise ValueError("The scan needs templates, each of two words or more")
    return tokens


def _find_phrase_matches(
    words: Column, starts: Column, phrases: Mapping[str, str]
) -> Column:
    """Return the ``start`` and ``label`` of every exact phrase match."""
    phrase_words = {phrase: phrase.split() for phrase in phrases}
    first_words = [parts[0] for parts in phrase_words.values()]

    def match_at(start: Column) -> Column:
        candidates = (
            F.when(
                F.slice(words, start + 1, len(phrase_words[phrase]))
                == F.lit(phrase_words[phrase]),
                F.struct(start, F.lit(label)),
            )
            for phrase, label in phrases.items()
        )
        return F.array_compact(
            F.array(*candidates).cast("array<struct<start:long,label:string>>")
        )

    return F.flatten(
        F.transform(F.filter(starts, lambda i: words[i].isin(first_words)), match_at)
    )


def _scan_text(vocabulary: Sequence[str], phrases: Mapping[str, str]) -> Column:
    """Extract ``n_words``, phrase matches (``places``) and template tokens with offsets (``known``).

    Out-of-vocabulary tokens cannot contribute to any overlap, so they are dropped.
    """
    first_words = sorted({text.split()[0] for text in (*vocabulary, *phrases)})

    def scan_words(words: Column) -> Column:
        def token_at(start: Column) -> Column:
            return F.struct(
                start.alias("start"), _bigram_at(words, start).alias("token")
            )

        def build_result(starts: Column) -> Column:
            tokens = F.transform(starts, token_at)
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                _find_phrase_matches(words, starts, phrases).alias("places"),
                F.filter(tokens, lambda entry: entry.token.isin(vocabulary)).alias(
                    "known"
                ),
            )

        return bind_once(
            F.filter(index_range(F.size(words)), lambda i: words[i].isin(first_words)),
            build_result,
        )

    return F.inline(
        F.transform(F.array(_split_license_words(text_or_empty())), scan_words)
    )


def _sort_by_frequency(scanned: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    counts = (
        scanned.select(F.explode("known.token").alias("token")).groupBy("token").count()
    )
    frequency = dict(counts.collect())
    return sorted(vocabulary, key=lambda token: (frequency.get(token, 0), token))


def _build_candidate_blocks(
    scanned: DataFrame, block_words: int, prefix_tokens: Sequence[str]
) -> DataFrame:
    """Return the ``tokens`` of each block that contains any of the ``prefix_tokens``.

    Only blocks starting at a known token are built, since any other block's tokens are a subset of
    the next such block's. Blocks overlap, so materializing them all would take many times the size
    of a long text. The text is chunked first, and each row holds only the blocks that start in one
    chunk.
    """
    known_tokens = F.col("known")

    def has_prefix_token(tokens: Column) -> Column:
        return F.exists(tokens, lambda token: token.isin(prefix_tokens))

    def build_block(first: Column, i: Column) -> Column:
        following = F.slice(known_tokens, i + 1, block_words)
        block_tokens = F.filter(
            following, lambda entry: entry.start + 1 < first.start + block_words
        )
        candidate = F.struct(
            first.start.alias("block_start"), block_tokens.token.alias("tokens")
        )
        return bind_once(
            candidate, lambda block: F.when(has_prefix_token(block.tokens), block)
        )

    chunks = F.transform(
        index_range(F.size(known_tokens), BLOCKS_AT_ONCE),
        lambda i: F.slice(known_tokens, i + 1, BLOCKS_AT_ONCE + block_words),
    )
    blocks = F.transform(F.slice(known_tokens, 1, BLOCKS_AT_ONCE), build_block)
    return (
        scanned.filter(has_prefix_token(known_tokens.token))
        .select(*DOCUMENT_KEY, F.explode(chunks).alias("known"))
        .select(*DOCUMENT_KEY, F.inline(F.array_compact(blocks)))
    )


def _containment_join(
    scanned: DataFrame,
    templates: Sequence[LicenseTemplate],
    template_tokens: Sequence[Sequence[str]],
    order: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Return (block, template) pairs where the template's containment is at least ``threshold``."""
    entries, prefix_tokens = [], set()
    for template_id, (template, tokens) in enumerate(zip(templates, template_tokens)):
        sorted_tokens = [token for token in order if token in tokens]
        min_overlap = math.ceil(Fraction(str(threshold)) * len(sorted_tokens))
        prefix_tokens.update(sorted_tokens[: len(sorted_tokens) - min_overlap + 1])
        literals = map(
            F.lit, (template_id, template.label, template.family, min_overlap)
        )
        entries.append(F.struct(*literals, _token_array(sorted_tokens)))
    prefix = F.slice("wanted", 1, F.size("wanted") - F.col("needed") + 1)
    prefix_index = (
        scanned.sparkSession.range(1, numPartitions=1)
        .select(F.inline(F.array(*entries)))
        .toDF("template", "label", "family", "needed", "wanted")
        .select("*", F.posexplode(prefix).alias("template_at", "token"))
    )
    probes = (
        _build_candidate_blocks(
            scanned, 2 * (max(map(len, template_tokens)) + 1), sorted(prefix_tokens)
        )
        .withColumn("tokens", F.array_intersect(_token_array(order), "tokens"))
        .select("*", F.posexplode("tokens").alias("block_at", "token"))
    )
    length_filter = F.size("tokens") >= F.col("needed")
    max_overlap = F.least(
        F.size("tokens") - F.col("block_at"), F.size("wanted") - F.col("template_at")
    )
    candidates = probes.join(F.broadcast(prefix_index), "token").filter(
        length_filter & (max_overlap >= F.col("needed"))
    )
    # A pair appears once per shared prefix token; keep the first to deduplicate without a shuffle.
    shared = F.array_intersect("wanted", "tokens")
    verified = candidates.filter(
        (F.size(shared) >= F.col("needed")) & (shared[0] == F.col("token"))
    )
    containment = (F.size(shared) / F.size("wanted")).alias("containment")
    return verified.select(
        *DOCUMENT_KEY, "block_start", "template", "label", "family", containment
    )


def _select_best_labels(matches: DataFrame) -> DataFrame:
    """Return each document's top-scoring labels per family and its highest overall score."""
    by_score = matches.groupBy(*DOCUMENT_KEY, "family", "containment").agg(
        F.collect_set("label").alias("found")
    )
    by_family = by_score.groupBy(*DOCUMENT_KEY, "family").agg(
        F.max_by("found", "containment").alias("found"),
        F.max("containment").alias("best"),
    )
    return by_family.groupBy(*DOCUMENT_KEY).agg(
        F.flatten(F.collect_list("found")).alias("found"), F.max("best").alias("best")
    )


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = 0.8,
) -> LicenseScan:
    """Match lowercase ``phrases`` exactly and ``templates`` with at least ``threshold`` containment.

    Each (``doc_id``, ``text``) row yields one row in the result's ``documents``, including
    duplicates and null ids. Null text is treated as empty and has no labels. Other columns are
    ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and not above 1")
    template_tokens = _tokenize_templates(documents.sparkSession, templates)
    vocabulary = sorted(set().union(*template_tokens))
    scanned = checkpoint_to_storage(
        documents.select("doc_id", text_key(), _scan_text(vocabulary, phrases))
    )
    order = _sort_by_frequency(scanned, vocabulary)
    matches = _containment_join(scanned, templates, template_tokens, order, threshold)

    n_phrase_matches = F.size("places")
    phrase_labels = F.col("places.label")
    labelled = lookup_join(
        scanned, _select_best_labels(matches), DOCUMENT_KEY, match_nulls=True
    ).select(
        "doc_id",
        "n_words",
        n_phrase_matches.cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        _format_labels(phrase_labels).alias("base_labels"),
        _format_labels(F.concat(phrase_labels, F.coalesce("found", F.array()))).alias(
            "labels"
        ),
        F.when(n_phrase_matches > 0, 1.0)
        .otherwise(F.coalesce("best", F.lit(0.0)))
        .alias("score"),
    )
    return LicenseScan(labelled, matches)
