"""Compute multiple counts over a DataFrame in a single scan, as (`metric`, `label`, `n`) rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from threatloom.operators.frames import literal_frame, union_all
from threatloom.schemas import LONG, STRING, build_schema

_METRIC_SCHEMA = build_schema(metric=STRING, label=STRING, n=LONG)


def count_metrics(
    df: DataFrame,
    totals: Mapping[str, Column],
    breakdowns: Mapping[str, str],
    null_labels: bool = False,
    weight: Column | int = 1,
) -> DataFrame:
    """Count the rows matching each condition in `totals`, and the rows per breakdown value.

    Totals have a null label and are returned even when 0. `breakdowns` maps a metric name to a
    categorical column, whose null values are included only if `null_labels` is set. Each row
    contributes `weight` to its counts.
    """
    aggregated_df = df.groupBy(*breakdowns.values()).agg(
        F.sum(lit(weight)).alias("_rows"),
        *(
            F.sum(when(condition, weight)).alias(metric)
            for metric, condition in totals.items()
        ),
    )

    def build_metric_struct(metric: str, label: Column, count_column: str) -> Column:
        return struct(lit(metric), label, count_column).cast(_METRIC_SCHEMA)

    metric_structs = array(
        *(build_metric_struct(metric, lit(None), metric) for metric in totals),
        *(
            build_metric_struct(metric, col(column), "_rows")
            for metric, column in breakdowns.items()
        ),
    )
    zero_totals_df = literal_frame(
        df.sparkSession, ({"metric": m, "n": 0} for m in totals), _METRIC_SCHEMA
    )
    counts_df = union_all(
        [aggregated_df.select(inline(metric_structs)), zero_totals_df]
    )
    if not null_labels:
        counts_df = counts_df.filter(isnotnull("label") | col("metric").isin(*totals))
    return counts_df.groupBy("metric", "label").agg(F.sum("n").alias("n"))


def count_by(df: DataFrame, *columns: str) -> DataFrame:
    """Count rows grouped by `columns` as `n`, excluding rows with a null in any of them."""
    return df.select(*columns).dropna().groupBy(*columns).agg(count("*").alias("n"))


def most_frequent(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the `limit` most frequent non-null values with counts, smaller value first on ties."""
    return count_by(df, column).orderBy(desc("n"), column).limit(limit)
