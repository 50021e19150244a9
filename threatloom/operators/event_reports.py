"""Dashboard queries over stored events: counts, searches and timelines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    greatest,
    isnotnull,
    lit,
    nullif,
    zeroifnull,
)

from threatloom.functions import clock
from threatloom.functions.attacks import UNCLASSIFIED_ATTACK
from threatloom.operators.frames import (
    union_all,
    where_equal,
    with_missing_columns,
    with_totals,
)
from threatloom.operators.ordering import top
from threatloom.operators.tally import count_by, most_frequent, count_metrics
from threatloom.schemas import CRITICAL, HIGH, INFO, EVENTS_WITH_RECORD_ID
from threatloom.scratch import checkpoint

TOP_EVENT_TYPES = 10
TOP_ATTACK_PATTERNS = 8

_EVENT_SUMMARY_COLUMNS = ("id", "timestamp", "source", "event_type", "src_ip", "user")


def _is_critical() -> Column:
    return col("severity") == CRITICAL


def _oldest_first() -> list[Column]:
    return [asc_nulls_last("timestamp"), asc("id")]


def _newest_first() -> list[Column]:
    return [desc_nulls_last("timestamp"), asc("id")]


def summary(events: DataFrame) -> DataFrame:
    """Return totals, counts by source, severity and top event types, and the time range.

    All metrics come from one aggregation except the distinct IP count, which reads only `src_ip`.
    """
    grouped_counts = checkpoint(
        events.groupBy(
            "source", "severity", "event_type", "is_anomaly_hint", "is_night"
        ).agg(
            count("*").alias("n"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
    )
    totals = {
        "total_events": lit(True),
        "anomaly_hints": col("is_anomaly_hint"),
        "critical_events": _is_critical(),
        "night_events": col("is_night") == 1,
    }
    top_types = (
        grouped_counts.dropna(subset="event_type")
        .groupBy(col("event_type").alias("label"))
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "label")
        .limit(TOP_EVENT_TYPES)
    )
    distinct_ip_count = events.agg(count_distinct("src_ip").alias("n"))
    metrics = union_all(
        [
            count_metrics(
                grouped_counts,
                totals,
                {"source": "source", "severity": "severity"},
                weight=col("n"),
            ),
            top_types.withColumn("metric", lit("event_type")),
            distinct_ip_count.withColumn("metric", lit("unique_src_ips")),
        ]
    )
    time_range = grouped_counts.agg(
        F.min("first").alias("first_event"), F.max("last").alias("last_event")
    )
    # The checkpoint keeps Spark from copying the subquery into each branch of the union.
    return with_totals(checkpoint(metrics), time_range)


def store_stats(events: DataFrame, findings: DataFrame) -> DataFrame:
    """Count stored events (in total, by source and by severity) and findings."""
    totals = {"total_events": lit(True), "critical_events": _is_critical()}
    breakdowns = {"by_source": "source", "by_severity": "severity"}
    finding_count = findings.agg(
        lit("anomalies_found").alias("metric"), count("*").alias("n")
    )
    return union_all(
        [count_metrics(events, totals, breakdowns, null_labels=True), finding_count]
    )


def load_audit(events: DataFrame) -> DataFrame:
    """Return audit metrics per source and UTC day for detecting missing or duplicate loads.

    `new_events` counts events loaded from a raw record, excluding imported events, which have no
    `record_id`.
    """
    events_with_record_id = with_missing_columns(events, EVENTS_WITH_RECORD_ID)
    return events_with_record_id.groupBy(
        "source", clock.utc_day(col("timestamp")).alias("day")
    ).agg(
        count("*").alias("events"),
        count_distinct("id").alias("distinct_ids"),
        count("record_id").alias("new_events"),
        F.max("failed_last_5min").alias("max_failed"),
    )


def source_severity_counts(events: DataFrame) -> DataFrame:
    """Count events per source and severity. Null groups are kept, so the totals add up."""
    return events.groupBy("source", "severity").agg(count("*").alias("total"))


def source_distribution(events: DataFrame) -> DataFrame:
    """Return each source's event count and share of the total."""
    return _with_shares(count_by(events, "source"))


def _with_shares(counts: DataFrame) -> DataFrame:
    return counts.withColumn("share", col("n") / counts.agg(F.sum("n")).scalar())


def hourly_by_source(events: DataFrame) -> DataFrame:
    """Count events per source and stored `hour_of_day`."""
    return count_by(events, "source", "hour_of_day")


def top_event_types(events: DataFrame, limit: int = TOP_EVENT_TYPES) -> DataFrame:
    """Return the most frequent event types with their counts."""
    return most_frequent(events, "event_type", limit)


def top_attack_patterns(
    findings: DataFrame, limit: int = TOP_ATTACK_PATTERNS
) -> DataFrame:
    """Return the most frequent attack patterns across all findings, explained or not."""
    return most_frequent(findings, "attack_pattern", limit)


def count_panels(events: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the dashboard's four count panels in one DataFrame, scanning the events once."""
    grouped_counts = checkpoint(
        events.groupBy("source", "hour_of_day", "event_type").count()
    )

    def sum_counts_by(*columns: str) -> DataFrame:
        return (
            grouped_counts.dropna(subset=columns)
            .groupBy(*columns)
            .agg(F.sum("count").alias("n"))
        )

    panels = {
        "source": _with_shares(sum_counts_by("source")),
        "hourly": sum_counts_by("source", "hour_of_day"),
        "event_type": sum_counts_by("event_type")
        .orderBy(desc("n"), "event_type")
        .limit(TOP_EVENT_TYPES),
        "attack_pattern": top_attack_patterns(findings),
    }
    labelled_panels = (
        df.withColumnRenamed(df.columns[0], "label").withColumn("panel", lit(panel))
        for panel, df in panels.items()
    )
    return union_all(labelled_panels).select(
        "panel", "label", "hour_of_day", "n", "share"
    )


def headline_figures(events: DataFrame, findings: DataFrame) -> DataFrame:
    """Return one row of KPIs: events, findings, anomaly rate, critical events, IPs, attack types."""
    classified_attack = nullif(col("attack_pattern"), lit(UNCLASSIFIED_ATTACK))
    finding_stats = findings.agg(
        count("*").alias("total_anomalies"),
        count_distinct(classified_attack).alias("attack_types"),
    )
    event_stats = events.agg(
        count("*").alias("total_events"),
        count_if(_is_critical()).alias("critical_events"),
        count_distinct("src_ip").alias("unique_ips"),
    )
    anomaly_pct = 100 * col("total_anomalies") / greatest("total_events", lit(1))
    return with_totals(event_stats, finding_stats).select(
        "total_events",
        "total_anomalies",
        anomaly_pct.alias("anomaly_pct"),
        "critical_events",
        "unique_ips",
        "attack_types",
    )


def severity_hour_heatmap(events: DataFrame) -> DataFrame:
    """Count events per stored `hour_of_day`, with one column per severity level."""
    severity = col("severity")
    levels = range(INFO, CRITICAL + 1)
    return (
        events.filter(isnotnull("hour_of_day") & severity.between(INFO, CRITICAL))
        .groupBy("hour_of_day")
        .agg(
            *(
                count_if(severity == level).alias(f"severity_{level}")
                for level in levels
            )
        )
    )


def hourly_profile(events: DataFrame) -> DataFrame:
    """Count events, auth failures and night events per hour. The total row has a null hour."""
    aggregations = {
        "events": count("*"),
        "auth_failures": count_if(col("event_type") == "auth_failure"),
        "night_events": count_if(col("is_night") == 1),
    }
    hourly_counts = events.groupBy("hour_of_day").agg(
        *(agg.alias(name) for name, agg in aggregations.items())
    )
    # Unlike a rollup, this does not duplicate input rows and returns a total even for empty input.
    total = hourly_counts.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in aggregations)
    )
    return union_all([hourly_counts, total])


def counts_per_hour(events: DataFrame) -> DataFrame:
    """Count events per calendar hour, source and severity. Supports streaming DataFrames."""
    hour = clock.hour_start(col("timestamp")).alias("hour_start")
    timestamped_events = events.filter(isnotnull("timestamp"))
    return timestamped_events.groupBy(hour, "source", "severity").agg(
        count("*").alias("events")
    )


def search(
    events: DataFrame,
    min_severity: int = INFO,
    source: str | None = None,
    event_type: str | None = None,
    src_ip: str | None = None,
    limit: int = 1000,
) -> DataFrame:
    """Return the latest events that match all given filters. Empty-string filters are ignored."""
    severe_events = events.filter(col("severity") >= min_severity)
    matching_events = where_equal(
        severe_events, source=source, event_type=event_type, src_ip=src_ip
    )
    return matching_events.orderBy(*_newest_first()).limit(limit)


def timeline(events: DataFrame, timed_only: bool = False) -> DataFrame:
    """Return events in time order. Null timestamps sort last, or are dropped if `timed_only`."""
    selected_events = events.filter(isnotnull("timestamp")) if timed_only else events
    detail_columns = (
        "severity",
        "is_night",
        "hour_of_day",
        "bytes_total",
        "failed_last_5min",
        "extra",
    )
    return selected_events.select(*_EVENT_SUMMARY_COLUMNS, *detail_columns).orderBy(
        *_oldest_first()
    )


def critical_timeline(events: DataFrame) -> DataFrame:
    """Return all critical events, oldest first."""
    return (
        events.filter(_is_critical())
        .select(*_EVENT_SUMMARY_COLUMNS, "extra")
        .orderBy(*_oldest_first())
    )


def latest_critical(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest critical events, ranked by event time rather than ingestion time."""
    critical_events = events.filter(_is_critical()).select(
        *_EVENT_SUMMARY_COLUMNS, "severity"
    )
    return top(critical_events, _newest_first(), limit)


def night_high_severity(events: DataFrame) -> DataFrame:
    """Return high and critical events that occurred at night, oldest first."""
    return (
        events.filter((col("is_night") == 1) & (col("severity") >= HIGH))
        .select("id", "timestamp", "source", "event_type", "user", "extra")
        .orderBy(*_oldest_first())
    )
