"""Unicode-aware trimming and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRIM_PATTERN = r"(?s)\A\p{IsWhite_Space}*+(.*\P{IsWhite_Space})"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.regexp_extract(text, _TRIM_PATTERN, 1)


def clean_name(text: Column | str) -> Column:
    """Trim a name, returning null if it is blank. Case and interior characters are preserved."""
    return F.nullif(trimmed(text), F.lit(""))


def has_text(text: Column | str) -> Column:
    """Return a filter predicate for non-null, non-empty text."""
    return (F.col(text) if isinstance(text, str) else text) != ""


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric words of any length, for place name matching."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def tokens(text: Column | str) -> Column:
    """Extract lowercase tokens of two or more alphanumeric or underscore characters, for the text model."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}_]{2,}"), 0)
