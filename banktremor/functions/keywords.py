"""Keyword matching for regulatory and policy news."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords that flag a text as regulatory or policy news.
REGULATORY_KEYWORDS = (
    "fdic",
    "sec",
    "fed",
    "regulation",
    "bank run",
    "regional bank",
    "stress test",
)

_WORD_CHARACTERS = r"\p{L}\p{N}_"


def has_keyword_in_lowercase(
    lower_text: Column, keywords: Sequence[str], whole_word: bool = False
) -> Column:
    """Match keywords like ``has_keyword``, for text that is already lowercase."""
    lower_keywords = [keyword.lower() for keyword in keywords]
    if whole_word and lower_keywords:
        pattern = "|".join(map(re.escape, lower_keywords))
        return lower_text.rlike(
            rf"(?:\A|[^{_WORD_CHARACTERS}])(?:{pattern})(?![{_WORD_CHARACTERS}])"
        )
    matches = [lower_text.contains(keyword) for keyword in lower_keywords or [""]]
    return F.greatest(*matches) if len(matches) > 1 else matches[0]


def has_keyword(
    text: Column | str,
    keywords: Sequence[str] = REGULATORY_KEYWORDS,
    whole_word: bool = False,
) -> Column:
    """Return whether the text contains any keyword (case-insensitive), or null for null text.

    Keywords match as substrings unless ``whole_word`` is set, so by default "sec" also matches "Sector".
    An empty keyword list matches all text.
    """
    return has_keyword_in_lowercase(F.lower(text), keywords, whole_word)


def keywords_found(
    text: Column | str, keywords: Sequence[str] = REGULATORY_KEYWORDS
) -> Column:
    """Return the keywords that occur as substrings of the text, sorted alphabetically and comma-separated."""
    lower_text = F.lower(text)
    sorted_keywords = sorted({keyword.lower() for keyword in keywords})
    return F.concat_ws(
        ",",
        *[F.when(lower_text.contains(keyword), keyword) for keyword in sorted_keywords],
    )
