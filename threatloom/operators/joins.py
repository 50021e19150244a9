"""Joins between per-key lookup tables and DataFrames with potentially skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    desc,
    explode,
    getbit,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from threatloom.scratch import checkpoint

BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 500_000
# Maximum number of keys to salt, most frequent first. Any key beyond this limit accounts for
# less than 1 / MAX_SALTED_KEYS of the rows and is joined without salting.
MAX_SALTED_KEYS = 10_000

_BYTES_PER_FIELD = 16
# Maximum number of 64-bit words in the key hash bitmap, regardless of lookup table size.
_BITMAP_WORDS = 1 << 20


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    how: str = "inner",
    *,
    keep_unmatched: Column | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join `rows` to `lookup_df`, which has one row per key (inner, left, left_semi or left_anti).

    The lookup table's size is estimated first. If it is small, it is broadcast and `rows` is not
    shuffled. Otherwise each hot key is salted in proportion to its row count, using a hash of
    `salt_column`, which must vary within a key. For inner and semi joins, a bitmap of the join
    keys filters out most unmatched rows before the shuffle.

    An inner join also retains unmatched rows that satisfy `keep_unmatched`, with null lookup
    columns.
    """
    if keep_unmatched is not None and how != "inner":
        raise ValueError("keep_unmatched is for inner joins")
    lookup_df = checkpoint(lookup_df)
    if _size_in_bytes(lookup_df) <= broadcast_bytes:
        return _join(rows, broadcast(lookup_df), list(keys), how, keep_unmatched)

    if how in ("inner", "left_semi"):
        rows = _prefilter_by_bitmap(rows, lookup_df, keys, keep_unmatched)
    key_hash = xxhash64(*keys).alias("_key")
    salt_counts_df = checkpoint(
        rows.groupBy(key_hash)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"), "_key")
        .limit(MAX_SALTED_KEYS)
    )

    def add_salt(df: DataFrame, salt) -> DataFrame:
        joined_df = df.select("*", key_hash).join(
            broadcast(salt_counts_df), "_key", "left"
        )
        return (
            joined_df.fillna(1, "_salts")
            .withColumn("_salt", salt)
            .drop("_key", "_salts")
        )

    hashed_salt = pmod(xxhash64(salt_column), "_salts")
    exploded_salts = explode(sequence(lit(0), col("_salts") - 1))
    rows = add_salt(rows, hashed_salt)
    lookup_df = add_salt(lookup_df, exploded_salts)
    return _join(rows, lookup_df, [*keys, "_salt"], how, keep_unmatched).drop("_salt")


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Checkpoint `lookup_df` and broadcast it if it is small. Intended for joins without skew."""
    lookup_df = checkpoint(lookup_df)
    return (
        broadcast(lookup_df)
        if _size_in_bytes(lookup_df) <= BROADCAST_BYTES
        else lookup_df
    )


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Column | list[str],
    how: str,
    keep_unmatched: Column | None,
) -> DataFrame:
    if keep_unmatched is None:
        return df.join(lookup_df, on, how)
    joined_df = df.join(lookup_df.withColumn("_found", lit(True)), on, "left")
    return joined_df.filter(isnotnull("_found") | keep_unmatched).drop("_found")


def _prefilter_by_bitmap(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    keep_unmatched: Column | None,
) -> DataFrame:
    """Drop most unmatched rows. The false positive rate is about 1% per 670,000 lookup keys."""
    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
    word_index = pmod(key_hash, lit(_BITMAP_WORDS))
    bit_index = shiftrightunsigned(key_hash, 58).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap_df = checkpoint(
        lookup_df.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )
    is_bit_set = (word_index == col("_word")) & (getbit("_bits", bit_index) == 1)
    return _join(
        df, broadcast(bitmap_df), is_bit_set, "left_semi", keep_unmatched
    ).drop("_word", "_bits")


def _size_in_bytes(df: DataFrame) -> int:
    row_string = struct(*df.columns).cast("string")
    row_bytes = octet_length(row_string) + _BYTES_PER_FIELD * len(df.columns)
    return df.agg(F.sum(row_bytes)).first()[0] or 0
