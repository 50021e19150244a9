"""General-purpose DataFrame utilities."""

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_frame(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reads need no Python worker."""
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any union."""
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind `df` to another session in the same application so it uses that session's config."""
    return empty_frame(spark, df.schema).union(df)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a null column for each field of `schema` that is missing from `df`."""
    existing_columns = set(df.columns)
    missing_fields = [field for field in schema if field.name not in existing_columns]
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def where_equal(df: DataFrame, **filters: str | None) -> DataFrame:
    """Apply column equality filters, ignoring any whose value is None or an empty string."""
    for column, value in filters.items():
        if value:
            df = df.where(col(column) == value)
    return df


def with_totals(df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Append the columns of a single-row aggregate to every row using a scalar subquery."""
    totals_subquery = totals_df.select(struct(*totals_df.columns)).scalar()
    return df.withColumn("_totals", totals_subquery).select(*df.columns, "_totals.*")


def repartition_if_small(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a scan of a few small or compressed files that would leave most cores idle.

    Larger inputs are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        2 * len(df.inputFiles()) > parallelism
        or df.rdd.getNumPartitions() > parallelism
    ):
        return df
    return df.repartition(parallelism, id_column)
