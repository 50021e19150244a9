"""Per-key range aggregation that scales to any number of ranges and to skewed keys.

A range join would pair every range of a hot key, such as a high-volume IP, with all of its rows.
Instead, the rows and both boundaries of each range become markers in one global sort order, which
can be partitioned at any point. Each range's aggregates are then derived from the running totals
at its two boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    named_struct,
    spark_partition_id,
)

from threatloom.operators.frames import union_all
from threatloom.operators.ordering import sort_in_ranges


def summarize_ranges(
    df: DataFrame, ranges_df: DataFrame, keys: Sequence[str], range_id_column: str
) -> DataFrame:
    """Return the row count `n` and the `first` and `last` positions for each non-empty range.

    `df` has `keys` and a position column `at`. Each range covers (`after`, `through`] and is
    uniquely identified by `keys` and `range_id_column`, which are included in the output. Key
    matching is null-safe.
    """
    points_df = df.groupBy(*keys, "at").agg(count("*").alias("n"))
    boundaries = (
        named_struct(lit("at"), boundary, lit("sign"), lit(sign))
        for boundary, sign in (("after", -1), ("through", 1))
    )
    markers_df = union_all(
        [
            points_df.withColumns({"first": col("at"), "last": col("at")}),
            ranges_df.select(*keys, range_id_column, inline(array(*boundaries))),
        ]
    )
    # Data rows have a null sign, so they sort before range boundaries at the same position.
    order = ["at", "sign", range_id_column]
    markers_df = sort_in_ranges(markers_df, [*keys, *order]).withColumn(
        "part", spark_partition_id()
    )

    partition_window = Window.partitionBy("part", *keys)
    forward_window = partition_window.orderBy("place", *order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    backward_window = partition_window.orderBy(*map(desc, ["place", *order]))
    running_aggs = {
        "n": F.sum("n").over(forward_window),
        "last": F.max("last").over(forward_window),
        "first": F.min("first").over(
            backward_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    return (
        union_all(
            [
                markers_df.withColumn("place", lit(0)),
                *_build_cross_partition_markers(markers_df, keys),
            ]
        )
        .withColumns(running_aggs)
        .filter(isnotnull("sign"))
        .groupBy(*keys, range_id_column)
        .agg(
            F.sum(col("sign") * col("n")).alias("n"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .filter(col("n") > 0)
    )


def _build_cross_partition_markers(
    markers_df: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Build markers that summarize each key's rows in the preceding and following partitions."""
    totals_df = markers_df.groupBy("part", *keys).agg(
        F.sum("n").alias("n"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    preceding_window, following_window = (
        Window.partitionBy(*keys)
        .orderBy(direction)
        .rowsBetween(Window.unboundedPreceding, -1)
        for direction in (asc("part"), desc("part"))
    )
    preceding_df = totals_df.drop("first").withColumns(
        {
            "n": F.sum("n").over(preceding_window),
            "last": F.max("last").over(preceding_window),
            "place": lit(-1),
        }
    )
    following_df = totals_df.drop("n", "last").withColumns(
        {"first": F.min("first").over(following_window), "place": lit(1)}
    )
    return [
        preceding_df.filter(isnotnull("last")),
        following_df.filter(isnotnull("first")),
    ]
