"""Distributed quantiles, exact by default, with no global sort or single-task aggregation.

Spark's `percentile` sends every distinct value to a single task. This module instead builds a
fixed-size histogram to find the bucket containing each target rank, then refines only that bucket
in the next pass. Each pass narrows the range by a factor of several thousand, so two or three
passes are usually enough.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull

from threatloom.functions.columns import first_match

BUCKETS = 4096


class _ValueRange(NamedTuple):
    """A range [`low`, `high`] containing `size` values, preceded by `before` smaller values."""

    low: float
    high: float
    before: int
    size: int


def compute_quantiles(
    df: DataFrame,
    column: str,
    fractions: Sequence[float],
    count: int,
    bounds: tuple[float, float],
    relative_error: float = 0.0,
    buckets: int = BUCKETS,
) -> list[float | None]:
    """Compute linearly interpolated quantiles of `count` non-null values, all within `bounds`.

    `df` is scanned once per pass, so it should be cheap to read. If there are no values, every
    quantile is None. A result's rank may be off by up to `relative_error * count`; allowing some
    error usually reduces the computation to a single pass.
    """
    if count == 0:
        return [None] * len(fractions)
    positions = [Fraction(str(fraction)) * (count - 1) for fraction in fractions]
    target_ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    value_by_rank: dict[int, float] = {}
    pending_ranges = [_ValueRange(*bounds, 0, count)]
    while pending_ranges:
        subranges = _split_into_buckets(df, column, pending_ranges, buckets)
        pending_ranges = []
        for subrange in subranges:
            ranks_in_range = [
                rank
                for rank in target_ranks
                if 0 <= rank - subrange.before < subrange.size
            ]
            if subrange.low == subrange.high or subrange.size <= relative_error * count:
                value_by_rank.update(dict.fromkeys(ranks_in_range, subrange.low))
            elif ranks_in_range:
                pending_ranges.append(subrange)

    def interpolate(position: Fraction) -> float:
        lower = value_by_rank[math.floor(position)]
        upper = value_by_rank[math.ceil(position)]
        return lower + float(position % 1) * (upper - lower)

    return [interpolate(position) for position in positions]


def _split_into_buckets(
    df: DataFrame, column: str, ranges: Sequence[_ValueRange], buckets: int
) -> list[_ValueRange]:
    """Split disjoint ranges into non-empty buckets, collecting up to `buckets + 1` rows each."""
    value = col(column)

    def build_bucket_case(range_index: int, value_range: _ValueRange):
        bucket_index = floor(
            (value - value_range.low) / (value_range.high - value_range.low) * buckets
        )
        return value.between(
            value_range.low, value_range.high
        ), bucket_index + range_index * (buckets + 1)

    bucket_expr = first_match(
        build_bucket_case(range_index, value_range)
        for range_index, value_range in enumerate(ranges)
    )
    histogram = (
        df.select(value, bucket_expr.alias("bucket"))
        .filter(isnotnull("bucket"))
        .groupBy("bucket")
        .agg(F.min(value), F.max(value), F.count("*"))
        .collect()
    )
    rank_offsets = [value_range.before for value_range in ranges]
    subranges = []
    for bucket_id, low, high, size in sorted(histogram):
        range_index = bucket_id // (buckets + 1)
        subranges.append(_ValueRange(low, high, rank_offsets[range_index], size))
        rank_offsets[range_index] += size
    return subranges
