"""Column expressions for tokenizing text into words and n-grams."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    get,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from threatloom.functions.text import null_to_empty

# Two token patterns: one delimited by ASCII whitespace, the other by any non-alphanumeric ASCII.
# Java regex uses a lookup table for enumerated characters, which is 3x faster than range checks.
_NOT_ALPHANUMERIC = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_TOKEN_PATTERN = f"[^{_NOT_ALPHANUMERIC}]+"


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. `lower` is much faster, but is equivalent only for pure ASCII input."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def words(text_col: str, pattern: str) -> Column:
    """Tokenize a text column into words, lowercasing A-Z. Null input gives an empty array."""
    return regexp_extract_all(
        lower_ascii(null_to_empty(col(text_col))), lit(pattern), 0
    )


def map_sliding_windows(
    array_col: str, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply `combine(*items)` to each sliding window of `width` items in an array column.

    Unnest the result with `explode_outer`. Spark infers a filter from a plain `explode`, and
    pushing that filter down would recompute the array for each of its items.
    """
    first_items = F.slice(array_col, 1, greatest(size(array_col) - width + 1, lit(0)))

    def combine_window(first_item: Column, index: Column) -> Column:
        return combine(
            first_item, *(get(array_col, index + offset) for offset in range(1, width))
        )

    return transform(first_items, combine_window)


def sanitize_utf8(text_col: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(null_to_empty(col(text_col))).alias(text_col)


def document_key() -> Column:
    """Build a non-null join key that distinguishes documents even if they share an id."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of the decimal `doc_id` modulo `num_folds` is `fold`. False if null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)
