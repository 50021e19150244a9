"""Dashboard queries: counts, timelines, searches and IP address reports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threatloom.operators import addresses, clusters, event_reports
from threatloom.operators.frames import union_all
from threatloom.queries.inputs import stored_events, read_stored_findings
from threatloom.sources.store import Store

# One search per filter type: a full day, a source IP, and a source IP in a range spanning midnight.
SEARCHES = {
    "time": {
        "start": datetime(2024, 2, 5, tzinfo=UTC),
        "end": datetime(2024, 2, 6, tzinfo=UTC),
    },
    "address": {"src_ip": "100.64.0.1"},
    "both": {
        "start": datetime(2024, 2, 1, 23, 50, tzinfo=UTC),
        "end": datetime(2024, 2, 2, 0, 10, tzinfo=UTC),
        "src_ip": "192.0.2.66",
    },
}


def unified_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals, counts by source, severity and top event types, and the time range."""
    return event_reports.summary(stored_events(spark, data_dir))


def store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size statistics for the store."""
    events = stored_events(spark, data_dir)
    return event_reports.store_stats(events, read_stored_findings(spark, data_dir))


def source_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by source and severity."""
    return event_reports.source_severity_counts(stored_events(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs as a single row."""
    events = stored_events(spark, data_dir)
    return event_reports.headline_figures(events, read_stored_findings(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return panel counts: by source, by hour and source, top event types and attack patterns."""
    events = stored_events(spark, data_dir)
    return event_reports.count_panels(events, read_stored_findings(spark, data_dir))


def severity_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by hour of day and severity."""
    return event_reports.severity_hour_heatmap(stored_events(spark, data_dir))


def query_events(
    spark: SparkSession,
    data_dir: str,
    min_severity: int = 3,
    source: str | None = "linux",
    event_type: str | None = "auth_failure",
    src_ip: str | None = "",
    limit: int = 1000,
) -> DataFrame:
    """Return matching events, newest first. Defaults to Linux authentication failures."""
    events = stored_events(spark, data_dir)
    return event_reports.search(events, min_severity, source, event_type, src_ip, limit)


def event_timeline(
    spark: SparkSession, data_dir: str, timed_only: bool = False
) -> DataFrame:
    """Return all events in chronological order."""
    return event_reports.timeline(stored_events(spark, data_dir), timed_only)


def critical_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all critical events, oldest first, for incident reconstruction."""
    return event_reports.critical_timeline(stored_events(spark, data_dir))


def latest_critical_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent critical events."""
    return event_reports.latest_critical(stored_events(spark, data_dir))


def night_high_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high and critical events that occurred at night, in chronological order."""
    return event_reports.night_high_severity(stored_events(spark, data_dir))


def suspicious_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every IP with events of medium or higher severity."""
    return addresses.suspicious(stored_events(spark, data_dir))


def cross_source_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IPs that appear in more than one log source."""
    return addresses.cross_source(stored_events(spark, data_dir))


def cross_source_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IPs with elevated-severity events in more than one log source."""
    return addresses.coordinated(stored_events(spark, data_dir)).drop("events")


def auth_failures_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authentication failures per IP across all sources."""
    return addresses.auth_failures(stored_events(spark, data_dir))


def top_high_severity_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten IPs with the most high and critical events."""
    return addresses.top_high_severity(stored_events(spark, data_dir))


def top_attacker_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten attacker IPs, ranked by severity and then by volume."""
    return addresses.top_attackers(stored_events(spark, data_dir))


def attack_ip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster infected hosts and the servers they communicate with into incidents."""
    return clusters.attack_clusters(stored_events(spark, data_dir))


def store_layout_for_search(
    spark: SparkSession, data_dir: str, searches: dict[str, dict] = SEARCHES
) -> DataFrame:
    """Run each named search against a compacted store whose events are clustered by day and IP."""
    store = Store.sandbox(spark, data_dir, "stored_events")
    store.events.compact()
    return union_all(
        store.search_events(**filters).select(lit(name).alias("search"), "*")
        for name, filters in searches.items()
    )
