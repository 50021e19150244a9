"""Readers for the queries' input datasets."""

from pyspark.sql import DataFrame, SparkSession

from threatloom.operators import normalize
from threatloom.operators.frames import repartition_if_small
from threatloom.sources.datasets import read_dataset

# Syslog timestamps omit the year, so queries use this default unless given another.
LOG_YEAR = 2024


def auth_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_dataset(spark, data_dir, "auth_lines"), "line_id")


def flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_dataset(spark, data_dir, "network_flows"), "row_id"
    )


def windows_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_dataset(spark, data_dir, "windows_events"), "row_id"
    )


def read_new_events(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Read the three raw datasets and normalize them into unified events, unordered."""
    raw_dfs = (
        reader(spark, data_dir)
        for reader in (auth_lines, flow_records, windows_records)
    )
    return normalize.normalize_sources(spark, *raw_dfs, year=year)


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "stored_events")


def read_stored_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "anomalies")
