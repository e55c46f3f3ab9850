"""Text column expressions, and helpers for passing input columns through an operator."""

from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# IDs may be null or duplicated, so documents use a composite key of ID and text hash.
DOCUMENT_KEY = ["doc_id", "text_key"]


def text_or_empty(name: str = "text") -> Column:
    """Return the column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def text_key() -> Column:
    """Return a 64-bit hash of the document's text."""
    return F.xxhash64(text_or_empty()).alias("text_key")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Split the text into an array of words."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace runs to one space and trim. The regex skips single spaces for speed."""
    return F.trim(
        F.regexp_replace(
            text, f"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<! ))", " "
        )
    )


def word_count(text: Column) -> Column:
    """Count words by their separators, without splitting the text."""

    def count_words(normalized: Column) -> Column:
        num_spaces = F.octet_length(normalized) - F.octet_length(
            F.replace(normalized, F.lit(" "))
        )
        return F.when(normalized == "", 0).otherwise(num_spaces + 1).cast("long")

    return bind_once(normalize_whitespace(text), count_words)


def split_words_with_whitespace(text: Column) -> Column:
    """Split the text into words, keeping trailing whitespace so that any subset can be rejoined."""
    return split_words(text, f"{WORD_PATTERN}{WHITESPACE_PATTERN}*")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def index_range(stop: Column, step: int = 1) -> Column:
    """Return ``range(0, stop, step)`` as an array, which is empty unless ``stop`` is positive."""
    return F.when(stop > 0, F.sequence(F.lit(0), stop - 1, F.lit(step))).otherwise(
        F.array()
    )


def set_aside(df: DataFrame, *required_cols: str) -> DataFrame:
    """Rename all but ``required_cols`` by position, to avoid collisions with temporary columns."""
    names = (
        name if name in required_cols else f"_input_{i}"
        for i, name in enumerate(df.columns)
    )
    return df.toDF(*names)


def restore_columns(
    df: DataFrame, original_df: DataFrame, result_cols: Mapping[str, Column]
) -> DataFrame:
    """Restore the columns of ``original_df`` and add ``result_cols``, replacing same-named ones."""
    new_cols = dict(result_cols)
    columns = []
    for i, name in enumerate(original_df.columns):
        if name in new_cols:
            columns.append(new_cols.pop(name).alias(name))
        elif name.lower() not in result_cols:
            masked_name = f"_input_{i}"
            columns.append(
                F.col(masked_name if masked_name in df.columns else name).alias(name)
            )
    return df.select(
        *columns, *(column.alias(name) for name, column in new_cols.items())
    )
