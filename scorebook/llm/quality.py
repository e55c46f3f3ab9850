"""Quality filtering based on per-document metrics and per-host boilerplate detection.

Uses only built-in Spark functions. Lines are hashed and partially aggregated before each shuffle,
so neither a large host nor a very common line causes skew. The text itself is shuffled only if the
caller selects it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.columns import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    bind_once,
    index_range,
    restore_columns,
    set_aside,
    text_key,
    text_or_empty,
    split_words,
)
from scorebook.llm.steps import checkpoint_to_storage
from scorebook.operators.joins import lookup_join
from scorebook.workspace import delete_checkpoints

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for per-document checks, boilerplate detection and minimum remaining text.

    A line is boilerplate for a host if it appears in more than ``line_share`` of that host's
    documents. This threshold is raised to ``min_line_limit`` documents for small hosts and capped
    at ``max_line_limit`` for large ones.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    line_share: float = 0.005
    min_line_limit: int = 5
    max_line_limit: int = 1000
    min_kept_percent: int = 30


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return items with a duplicate ``key``, some of them twice. Items must sort by that key."""

    def match_adjacent(sorted_items: Column) -> Column:
        next_items = F.slice(sorted_items, 2, F.size(sorted_items))
        return F.zip_with(
            sorted_items,
            next_items,
            lambda a, b: F.when(key(a) == key(b), F.array(a, b)),
        )

    return F.flatten(F.array_compact(bind_once(F.sort_array(items), match_adjacent)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Sorting integers is much cheaper than sorting strings, so each n-gram is first packed into a
    long, with a short hash in the high bits and its position in the low bits. Only n-grams that
    share a hash are then compared word by word.
    """

    def pack_ngram(start: Column) -> Column:
        next_words = (words[start + offset] for offset in range(1, REPEAT_WINDOW))
        return F.shiftleft(F.xxhash64(words[start], *next_words), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        ngram = F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return F.struct(ngram.alias("window"), start.alias("start"))

    packed_ngrams = F.transform(
        index_range(F.size(words) - (REPEAT_WINDOW - 1)), pack_ngram
    )
    candidates = _find_duplicates_by_key(
        packed_ngrams, lambda packed: F.shiftright(packed, 32)
    )
    ngrams = F.transform(F.array_distinct(candidates), unpack_ngram)
    duplicates = _find_duplicates_by_key(ngrams, lambda item: item.window)
    covered_positions = F.transform(
        duplicates, lambda w: F.sequence(w.start, w.start + (REPEAT_WINDOW - 1))
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _compute_metrics(text: Column) -> Column:
    """Compute ``METRIC_COLUMNS`` in a generator, which Spark never copies into a later filter."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics_struct(words: Column) -> Column:
        values = [
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            bind_once(
                lines, lambda items: F.size(items) - F.size(F.array_distinct(items))
            ),
            _count_repeated_words(words),
        ]
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    return F.inline(F.transform(F.array(split_words(text)), build_metrics_struct))


def _hash_lines(documents: DataFrame) -> DataFrame:
    """Hash each line that contains a letter, ignoring case, digits, punctuation and whitespace."""
    lines = documents.select(
        *DOCUMENT_KEY,
        "host_key",
        F.posexplode(F.split(text_or_empty(), "\n")).alias("at", "line"),
    )
    letters = F.regexp_replace(F.lower("line"), r"[^\p{L}\p{M}]+", "")
    return lines.filter(F.col("line").rlike(r"\p{L}")).select(
        *DOCUMENT_KEY,
        "host_key",
        "at",
        F.xxhash64(letters).alias("line_key"),
        F.length("line").alias("chars"),
    )


def _find_boilerplate(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return ``host_key`` and ``line_key`` for lines above their host's document frequency limit."""
    doc_count = F.count_distinct("text_key")
    limit = F.least(limits.line_share * doc_count, F.lit(limits.max_line_limit))
    host_limits = lines.groupBy("host_key").agg(limit.alias("limit"))
    line_counts = lines.groupBy("host_key", "line_key").agg(
        doc_count.alias("documents")
    )
    candidates = lookup_join(
        line_counts.filter(F.col("documents") > limits.min_line_limit),
        host_limits,
        "host_key",
    )
    return candidates.filter(F.col("documents") > F.col("limit")).select(
        "host_key", "line_key"
    )


def _find_lines_to_remove(documents: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the indices and total length of the boilerplate lines in each affected document."""
    lines = checkpoint_to_storage(_hash_lines(documents))
    boilerplate_lines = lookup_join(
        lines, _find_boilerplate(lines, limits), ["host_key", "line_key"], "left_semi"
    )
    removals = checkpoint_to_storage(
        boilerplate_lines.distinct()
        .groupBy(*DOCUMENT_KEY, "host_key")
        .agg(
            F.collect_list("at").alias("removed"), F.sum("chars").alias("removed_chars")
        )
    )
    delete_checkpoints(lines)
    return removals


def _remove_lines(text: Column, removed_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(index_range(F.size(lines)), removed_indices)
        return F.array_join(
            F.transform(remaining_indices, lambda idx: lines[idx]), "\n"
        )

    return F.when(removed_indices.isNull(), text).otherwise(
        bind_once(F.split(text, "\n"), join_remaining_lines)
    )


def apply_quality_rules(
    documents: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate and add quality flags to each row of ``doc_id``, ``text`` and ``host_col``.

    Adds ``METRIC_COLUMNS`` computed on the original text, ``base_failed`` (too short or too
    repetitive), ``n_removed_lines``, ``depleted`` (too few characters remain) and ``kept``
    (neither flag is set). Other columns pass through unless an output column has the same name.

    Documents are counted by distinct text: exact copies and duplicate rows count once and get the
    same result, and are not deduplicated here. A null host is treated as a separate host, and a
    null id as a regular id. Null text stays null, has all metrics equal to 0 and fails.
    """
    keyed_docs = set_aside(documents, "doc_id", "text", host_col).select(
        "*", text_key(), F.xxhash64(host_col).alias("host_key")
    )
    annotated_docs = lookup_join(
        keyed_docs.select(
            "*",
            F.length(text_or_empty()).alias("chars"),
            _compute_metrics(text_or_empty()),
        ),
        _find_lines_to_remove(keyed_docs, limits),
        [*DOCUMENT_KEY, "host_key"],
        match_nulls=True,
    )
    n_words = F.col("n_words")
    n_chars = F.col("chars").cast("long")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    remaining_chars = n_chars - F.coalesce("removed_chars", F.lit(0))
    depleted = 100 * remaining_chars < limits.min_kept_percent * n_chars
    output_columns = {
        "text": _remove_lines(F.col("text"), F.col("removed")),
        **{name: F.col(name) for name in METRIC_COLUMNS},
        "base_failed": base_failed,
        "kept": ~base_failed & ~depleted,
        "n_removed_lines": F.coalesce(F.array_size("removed"), F.lit(0)).cast("long"),
        "depleted": depleted,
    }
    return restore_columns(annotated_docs, documents, output_columns)
