"""Registry of the named reports that can be built from a store."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from threatloom.operators import (
    addresses,
    catalog,
    clusters,
    default_rules,
    event_reports,
    evidence,
    findings,
    sketches,
)
from threatloom.sources.store import Store


class Report(NamedTuple):
    """A report definition. `build` receives one DataFrame per store table in `tables`.

    `order` lists the sort columns; a leading minus means descending. Sorting is applied here so
    that the operators do not need to sort.
    """

    build: Callable[..., DataFrame]
    tables: Sequence[str] = ("events",)
    order: Sequence[str] = ()


def _identity(table: DataFrame) -> DataFrame:
    return table


REPORTS = {
    "store": Report(
        event_reports.store_stats, ["events", "findings"], ["metric", "label"]
    ),
    "headline": Report(event_reports.headline_figures, ["events", "findings"]),
    "panels": Report(
        event_reports.count_panels, ["events", "findings"], ["panel", "-n"]
    ),
    "summary": Report(event_reports.summary, order=["metric", "-n"]),
    "loads": Report(event_reports.load_audit, order=["-day", "source"]),
    "sources": Report(event_reports.source_distribution, order=["-n"]),
    "severities": Report(
        event_reports.source_severity_counts, order=["source", "severity"]
    ),
    "event-types": Report(event_reports.top_event_types),
    "hours": Report(event_reports.hourly_by_source, order=["hour_of_day", "source"]),
    "heatmap": Report(event_reports.severity_hour_heatmap, order=["hour_of_day"]),
    "timeline": Report(event_reports.timeline),
    "critical": Report(event_reports.critical_timeline),
    "latest-critical": Report(event_reports.latest_critical),
    "night": Report(event_reports.night_high_severity),
    "rule-matches": Report(default_rules.all_matches, order=["-event_id", "rule_name"]),
    "suspicious-ips": Report(
        addresses.suspicious, order=["-max_severity", "-total_events"]
    ),
    "cross-source-ips": Report(addresses.cross_source, order=["-n_sources", "src_ip"]),
    "coordinated-ips": Report(
        addresses.coordinated, order=["-n_sources", "-max_severity"]
    ),
    "failing-ips": Report(addresses.auth_failures),
    "severe-ips": Report(addresses.top_high_severity),
    "attackers": Report(addresses.top_attackers),
    "incidents": Report(
        clusters.attack_clusters, order=["-cluster_size", "cluster_id", "ip"]
    ),
    "approx-actors": Report(sketches.distinct_actors, order=["scope", "-day"]),
    "approx-heavy-ips": Report(sketches.heavy_addresses),
    "pending": Report(findings.most_urgent, ["findings", "events"]),
    "explained": Report(findings.most_serious_explained, ["findings", "events"]),
    "context": Report(
        evidence.finding_context, ["findings", "events"], ["-anomaly_id"]
    ),
    "finding-filters": Report(
        findings.filter_choices, ["findings", "events"], ["filter", "-n"]
    ),
    "progress": Report(findings.progress, ["findings"], ["dimension", "-n"]),
    "findings-by-rule": Report(findings.count_by_rule, ["findings"], ["-hits"]),
    "attack-patterns": Report(event_reports.top_attack_patterns, ["findings"]),
    "rules": Report(_identity, ["rules"], ["id"]),
    "rule-health": Report(catalog.catalog_health, ["events", "rules"], ["id"]),
    "runs": Report(_identity, ["runs"], ["-id"]),
}


def build_store_report(store: Store, name: str) -> DataFrame:
    """Build the named report from `REPORTS` against the current state of the store."""
    store.require()
    build, tables, order = REPORTS[name]
    report_df = build(*(getattr(store, table).read() for table in tables))
    sort_keys = [
        desc(key[1:]) if key.startswith("-") else asc_nulls_last(key) for key in order
    ]
    return report_df.orderBy(*sort_keys) if sort_keys else report_df
