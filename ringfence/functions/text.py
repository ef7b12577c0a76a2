"""Column expressions for tokenizing, normalizing and hashing text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    sha2,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

# Listing a-z first avoids the slower Unicode category lookup for most characters.
TOKEN_PATTERN = r"[a-z\p{L}\p{N}]++"


def tokenize(text: Column | str) -> Column:
    """Lowercase the text and extract runs of Unicode letters and numbers as tokens."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def token_hashes(text: Column | str) -> Column:
    """Return a 64-bit hash of each token from ``tokenize``, so n-grams can be hashed cheaply."""
    return transform(tokenize(text), lambda token: xxhash64(token))


def split_lines(text: Column | str) -> Column:
    """Split the text on LF. CR is preserved, and a trailing LF produces an empty last line."""
    return split(text, "\n")


def is_blank(text: Column | str) -> Column:
    return ~regexp_like(text, lit(r"[^ \t\r\n]"))


def digest(text: Column | str) -> Column:
    """Return the hex SHA-256 digest. Used instead of the full text in equality checks to keep shuffles small."""
    return sha2(text, 256)


def apply_renames(name: Column, renames: Mapping[str, str]) -> Column:
    """Look up ``name`` in ``renames`` by exact match, falling back to the original name."""
    lookup = create_map(
        *(lit(value) for pair in renames.items() for value in pair)
    ).cast("map<string, string>")
    return coalesce(lookup[name], name)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of spaces, tabs, CRs and LFs into a single space, and trim the result."""
    return trim(regexp_replace(text, r"[ \t\r\n]{2,}|[\t\r\n]", " "))


def word_count(normalized_text: Column) -> Column:
    """Count the words in text already processed by ``normalize_whitespace``."""
    n_spaces = octet_length(normalized_text) - octet_length(
        replace(normalized_text, lit(" "))
    )
    return when(normalized_text == "", 0).otherwise(n_spaces + 1)
