"""Text normalization for names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ascii_lower(text: Column) -> Column:
    """Lowercase ASCII text. Avoids ``lower``, whose case tables take executors seconds to load."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def clean_text(text: Column | str) -> Column:
    """Keep only ASCII letters, digits and spaces, and lowercase the result without trimming."""
    return _ascii_lower(F.regexp_replace(text, "[^a-zA-Z0-9 ]", ""))


def letters_and_digits(text: Column | str) -> Column:
    """Like :func:`clean_text`, but also remove spaces."""
    return _ascii_lower(F.regexp_replace(text, "[^a-zA-Z0-9]", ""))


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim spaces so that case and padding variants compare equal."""
    return F.lower(F.trim(text))
