"""Column expressions for raw text and cleaned text (tokens joined by single spaces)."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    col,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    sha2,
    split,
    translate,
    unhex,
    when,
)


def remove_phrase(text: str, phrase: str) -> Column:
    """Remove every literal, case-sensitive occurrence of the phrase in a single pass."""
    return replace(col(text), lit(phrase), lit(""))


def ascii_lower(text: str | Column) -> Column:
    """Lowercase A to Z only. ``lower`` would also map some non-ASCII letters to ASCII."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | Column) -> Column:
    """Tokenize raw text into lowercase sequences of ASCII letters and straight apostrophes."""
    return regexp_extract_all(ascii_lower(text), lit("[a-z']+"), 0)


def tokens(clean: str | Column) -> Column:
    """Split cleaned text into tokens, preserving order and duplicates."""
    return split(clean, " ")


def distinct_tokens(clean: str | Column) -> Column:
    return array_distinct(tokens(clean))


def token_count(clean: str) -> Column:
    """Count the tokens in cleaned text by counting spaces; return 0 if it is empty or null."""
    n_bytes = octet_length(clean)
    n_spaces = n_bytes - octet_length(remove_phrase(clean, " "))
    return when(n_bytes > 0, n_spaces + 1).otherwise(0).cast("bigint")


def digest(text: str) -> Column:
    """Return the text's 32-byte SHA-256 digest, a compact key for equality comparisons."""
    return unhex(sha2(text, 256))


def extract_hashtags(caption: str) -> Column:
    """Extract the distinct lowercase hashtags from a caption, without the leading ``#``."""
    return array_distinct(
        regexp_extract_all(ascii_lower(caption), lit("#([a-z0-9_]+)"), 1)
    )
