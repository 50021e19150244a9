"""Exact, skew-resistant counts over a trailing time window.

A window function partitioned by IP address would send all rows of a hot key to one task, and a
sliding frame would recount them for every row. This module uses a sweep line instead. Each counted
row emits two markers: an *entry* (+1) at its timestamp and an *exit* (-1) one window width later.
With markers sorted by (key, time, id), the count at any point is the number of entries so far minus
the number of exits. Each key's markers sum to zero, so one global running total covers all keys,
and partition boundaries can fall anywhere, even within a single second of a hot key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)

from threatloom.operators.frames import union_all
from threatloom.operators.ordering import (
    compute_partition_offsets,
    row_index_in_partition,
    sort_in_ranges,
)
from threatloom.scratch import spool

_ENTER, _LOOK, _LEAVE = 1, 0, -1


@dataclass(frozen=True)
class TrailingWindow:
    """A window over rows with the same `keys` and a time in `(timestamp - width, timestamp]`.

    Rows with the same timestamp as the current row are included only up to its id. Ids must be
    unique within a key. `name` is the output column for the counts.
    """

    keys: Sequence[str]
    id_column: str
    width: timedelta
    name: str

    def count(self, df: DataFrame) -> DataFrame:
        """Count the rows in each row's window, including itself. Keys and time must be non-null."""
        markers_df = self._sweep(
            df.drop(self.name), counted=lit(True), reported=lit(True)
        )
        return self._result(markers_df, entries=col("rows_before") + 1)

    def count_where(self, df: DataFrame, counted: Column) -> DataFrame:
        """Apply `count` to the rows that match `counted` and have non-null keys and timestamp.

        All other rows get 0 and are not shuffled. `df` is computed once and written out,
        partitioned into those two groups.
        """
        for column in (*self.keys, "timestamp"):
            counted = counted & isnotnull(column)
        partition_value = when(counted, "counted").otherwise("other")
        partitioned_df = spool(df.withColumn("_share", partition_value), "_share")
        counted_df, other_df = (
            partitioned_df.filter(col("_share") == name)
            for name in ("counted", "other")
        )
        result_dfs = [
            self.count(counted_df.drop("_share")),
            other_df.withColumn(self.name, lit(0)),
        ]
        return union_all(result_dfs).drop("_share")

    def count_before_others(self, df: DataFrame, counted: Column) -> DataFrame:
        """Return the rows not matching `counted`, each with the number of matches in its window."""
        probe_df = self._sweep(df, counted, reported=~counted).filter(
            col("step") == _LOOK
        )
        return self._result(
            probe_df, entries=col("rows_before") - row_index_in_partition()
        )

    def _result(self, markers_df: DataFrame, entries: Column) -> DataFrame:
        exits = col("marks_before") - col("rows_before")
        return markers_df.select(
            "row.*", (col("carried") + entries - exits).alias(self.name)
        )

    def _sweep(self, df: DataFrame, counted: Column, reported: Column) -> DataFrame:
        """Return one sorted marker per input row, with the columns needed for its running total.

        `carried` is the sum over all preceding partitions. Within a partition, markers are indexed
        before and after the exits are filtered out; the difference is the number of exits so far.
        This avoids the second shuffle that a window function would need.
        """
        is_not_exit = col("step") != _LEAVE
        # Exits sort first at equal timestamps, so a row exactly one window old is excluded.
        # Their relative order is irrelevant, but the id lets them be split across partitions.
        sort_keys = [*self.keys, "at", is_not_exit, self.id_column]
        sorted_df = sort_in_ranges(self._marks(df, counted, reported), sort_keys)
        partition_offset, _ = compute_partition_offsets(sorted_df, col("step"))
        return (
            sorted_df.withColumns(
                {"carried": partition_offset, "marks_before": row_index_in_partition()}
            )
            .filter(is_not_exit)
            .withColumn("rows_before", row_index_in_partition())
        )

    def _marks(self, df: DataFrame, counted: Column, reported: Column) -> DataFrame:
        """Explode rows into markers. Only `reported` rows keep their payload for the shuffle."""
        timestamp_micros = unix_micros("timestamp")
        row_marker = struct(
            timestamp_micros.alias("at"),
            when(counted, _ENTER).otherwise(_LOOK).alias("step"),
            when(reported, struct(*df.columns)).alias("row"),
        )
        exit_marker = struct(
            (timestamp_micros + self.width // timedelta(microseconds=1)).alias("at"),
            lit(_LEAVE).alias("step"),
            lit(None).alias("row"),
        )
        markers = array(row_marker, when(counted, exit_marker))
        return df.select(*self.keys, self.id_column, inline(markers)).filter(
            isnotnull("step")
        )
