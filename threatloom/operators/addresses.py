"""Reports aggregated by source IP.

Every report uses partial aggregation before the shuffle, with state that does not grow with an
IP's event count, so a high-volume IP shuffles only one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    isnotnull,
    size,
)

from threatloom.functions.columns import concat_sorted_distinct
from threatloom.operators.default_rules import is_severe_with_ip
from threatloom.operators.ordering import top
from threatloom.schemas import HIGH, MEDIUM


def suspicious(events: DataFrame, min_severity: int = MEDIUM) -> DataFrame:
    """Summarize each source IP's events at or above `min_severity`."""
    return (
        events.filter(is_severe_with_ip(min_severity))
        .groupBy("src_ip")
        .agg(
            count("*").alias("total_events"),
            F.max("severity").alias("max_severity"),
            concat_sorted_distinct("source", ",").alias("sources"),
            concat_sorted_distinct("event_type", ",").alias("event_types"),
            count_if("is_anomaly_hint").alias("anomaly_hints"),
        )
    )


def _aggregate_multi_source_ips(events: DataFrame, separator: str) -> DataFrame:
    return (
        events.groupBy("src_ip")
        .agg(
            size(collect_set("source")).alias("n_sources"),
            concat_sorted_distinct("source", separator).alias("sources"),
            count("*").alias("events"),
            F.max("severity").alias("max_severity"),
        )
        .filter(col("n_sources") > 1)
    )


def cross_source(events: DataFrame) -> DataFrame:
    """Return the IPs that appear in more than one log source, at any severity."""
    multi_source_df = _aggregate_multi_source_ips(
        events.filter(isnotnull("src_ip")), ", "
    )
    return multi_source_df.select("src_ip", "sources", "n_sources")


def coordinated(events: DataFrame, min_severity: int = MEDIUM) -> DataFrame:
    """Return the IPs that reach `min_severity` in more than one log source. Supports streaming."""
    return _aggregate_multi_source_ips(
        events.filter(is_severe_with_ip(min_severity)), ","
    )


def auth_failures(events: DataFrame) -> DataFrame:
    """Count authentication failures per IP across all sources, sorted by count descending."""
    return (
        events.filter((col("event_type") == "auth_failure") & isnotnull("src_ip"))
        .groupBy("src_ip")
        .agg(count("*").alias("attempts"))
        .orderBy(desc("attempts"), "src_ip")
    )


def _aggregate_count_and_max_severity(
    events: DataFrame, min_severity: int
) -> DataFrame:
    grouped_by_ip = events.filter(is_severe_with_ip(min_severity)).groupBy("src_ip")
    return grouped_by_ip.agg(
        count("*").alias("events"), F.max("severity").alias("max_severity")
    )


def top_high_severity(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the IPs with the most high and critical severity events."""
    return top(
        _aggregate_count_and_max_severity(events, HIGH),
        [desc("events"), "src_ip"],
        limit,
    )


def top_attackers(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top IPs by maximum severity, then by count of medium or higher severity events."""
    sort_cols = [desc("max_severity"), desc("events"), "src_ip"]
    return top(_aggregate_count_and_max_severity(events, MEDIUM), sort_cols, limit)
