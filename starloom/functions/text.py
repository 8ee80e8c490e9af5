"""Text cleaning for matching and classification."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    translate,
    trim,
)


def normalize_for_matching(text: Column | str) -> Column:
    """Trim leading and trailing spaces and lowercase ASCII letters.

    Other whitespace, accents and scripts are preserved, because normalizing them could match different people.
    """
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercase tokens in a text, where a token is a sequence of letters, marks and digits."""
    return array_distinct(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
