"""Global sorting and row numbering without a single-partition window.

Range partitioning on a unique sort key produces balanced partitions regardless of skew, because
a frequent value can span several partitions. A row's global index is then its index within its
partition plus the cumulative row count of the preceding partitions.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from threatloom.scratch import checkpoint

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within the partition in the lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def sort_in_ranges(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort globally and checkpoint so the sampled range boundaries stay fixed for later reads."""
    return checkpoint(df.repartitionByRange(*order).sortWithinPartitions(*order))


def row_index_in_partition() -> Column:
    """Return the zero-based row index within the partition at this point in the query plan."""
    return monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def compute_partition_offsets(df: DataFrame, weight: Column) -> tuple[Column, int]:
    """Return a column with the sum of `weight` over preceding partitions, and the grand total.

    `df` must be checkpointed. Collects one value per partition to the driver.
    """
    partition_sums = dict(df.groupBy(spark_partition_id()).agg(F.sum(weight)).collect())
    ordered_sums = (
        partition_sums.get(partition, 0)
        for partition in range(max(partition_sums, default=0) + 1)
    )
    offsets = list(accumulate(ordered_sums, initial=0))
    offsets_array = from_json(lit(json.dumps(offsets)), "array<bigint>")
    return get(offsets_array, spark_partition_id()), offsets[-1]


def assign_row_numbers(
    df: DataFrame, order: SortOrder, output_column: str, first: int = 1
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers starting at `first`, and return the result and its row count.

    `order` must define a total order.
    """
    sorted_df = sort_in_ranges(df, order)
    offset, row_count = compute_partition_offsets(sorted_df, lit(1))
    return (
        sorted_df.withColumn(output_column, offset + row_index_in_partition() + first),
        row_count,
    )


def top(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the first `limit` rows in `order`, with a 1-based `rank` as the first column.

    Each task computes a local top-N, so only the final `limit` rows end up in a single partition.
    """
    top_df = df.orderBy(*order).limit(limit).coalesce(1).sortWithinPartitions(*order)
    return top_df.select((row_index_in_partition() + 1).cast("int").alias("rank"), "*")
