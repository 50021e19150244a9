"""Queries that explain stored findings and report on them."""

import math

from pyspark.sql import DataFrame, SparkSession

from threatloom.functions import briefs
from threatloom.operators import evidence, findings, replies
from threatloom.operators.findings import EXPLANATION_FIELDS
from threatloom.operators.frames import with_missing_columns
from threatloom.plans import explain
from threatloom.plans.migrate import migrate_findings
from threatloom.queries.inputs import stored_events, read_stored_findings
from threatloom.sources.analysis_service import ReplyProvider, CollectedReplies
from threatloom.sources.datasets import dataset_path, read_dataset
from threatloom.sources.store import Store


def _read_pending_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    pending = findings.filter_pending(read_stored_findings(spark, data_dir))
    return findings.join_events(pending, stored_events(spark, data_dir))


def _read_collected_replies(spark: SparkSession, data_dir: str) -> ReplyProvider:
    return CollectedReplies(read_dataset(spark, data_dir, "analysis_replies"))


def pending_anomalies(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the highest-priority unexplained findings, joined to their full event records."""
    events = stored_events(spark, data_dir)
    return findings.most_urgent(read_stored_findings(spark, data_dir), events, limit)


def finding_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the activity of each finding's IP across all logs in the preceding 24 hours."""
    events = stored_events(spark, data_dir)
    return evidence.finding_context(read_stored_findings(spark, data_dir), events)


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a template-based risk level, summary and response for each pending finding."""
    return replies.explain(_read_pending_with_events(spark, data_dir)).select(
        "anomaly_id",
        "event_id",
        "attack_pattern",
        "risk_level",
        "summary",
        "response_action",
    )


def analysis_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a text brief for each pending finding, to send to an analysis service."""
    return _read_pending_with_events(spark, data_dir).select(
        "anomaly_id",
        "event_id",
        briefs.format_hour().alias("hour_text"),
        briefs.format_bytes().alias("bytes_text"),
        briefs.build_brief().alias("brief"),
    )


def normalize_analysis_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each finding's latest reply into four normalized fields, or flag it as unusable."""
    return replies.normalize(read_dataset(spark, data_dir, "analysis_replies"))


def explain_batch_run(
    spark: SparkSession, data_dir: str, batch_size: int = 10
) -> DataFrame:
    """Explain the top-priority batch from replies or fallback templates and return all findings."""
    store = Store.sandbox(spark, data_dir, "stored_events", "anomalies")
    explain.explain_batch(store, batch_size, _read_collected_replies(spark, data_dir))
    stored_findings = with_missing_columns(
        store.findings.read(), explain.PROVENANCE_SCHEMA
    )
    return stored_findings.select(
        "id", "event_id", "method", "score", "origin", *EXPLANATION_FIELDS
    )


def explain_queue_drain(
    spark: SparkSession, data_dir: str, batches: int = 4
) -> DataFrame:
    """Drain the pending queue in two runs (one batch, then the rest) and return all findings."""
    store = Store.sandbox(spark, data_dir, "stored_events", "anomalies")
    reply_provider = _read_collected_replies(spark, data_dir)
    batch_size = max(1, math.ceil(explain.get_pending_queue(store).count() / batches))
    explain.drain_queue(store, batch_size, reply_provider, max_batches=1)

    reopened_store = Store(spark, store.location)
    explain.drain_queue(reopened_store, batch_size, reply_provider)
    stored_findings = with_missing_columns(
        reopened_store.findings.read(), explain.PROVENANCE_SCHEMA
    )
    return stored_findings.select(
        "id", "event_id", "batch_no", "origin", *EXPLANATION_FIELDS
    )


def explained_anomalies(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the most severe explained findings, joined to their events."""
    events = stored_events(spark, data_dir)
    return findings.most_serious_explained(
        read_stored_findings(spark, data_dir), events, limit
    )


def filter_anomalies(
    spark: SparkSession,
    data_dir: str,
    source: str | None = "network",
    risk_level: str | None = "crítico",
    method: str | None = findings.RULE_METHOD,
) -> DataFrame:
    """Filter explained findings by source, risk level and method. Pass None to disable a filter."""
    stored_findings = read_stored_findings(spark, data_dir)
    events = stored_events(spark, data_dir)
    return findings.filter_explained(
        stored_findings, events, source, risk_level, method
    )


def anomaly_filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for each `filter_anomalies` filter, with their counts."""
    return findings.filter_choices(
        read_stored_findings(spark, data_dir), stored_events(spark, data_dir)
    )


def analysis_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, explained and pending findings, with risk level and pattern breakdowns."""
    return findings.progress(read_stored_findings(spark, data_dir))


def anomalies_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored findings per rule."""
    return findings.count_by_rule(read_stored_findings(spark, data_dir))


def anomalies_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `legacy_anomalies` dataset after migrating it twice to show idempotency."""
    store = Store.sandbox(spark, data_dir)
    store.findings.adopt(dataset_path(data_dir, "legacy_anomalies"))
    migrate_findings(store)
    migrate_findings(store)
    return store.findings.read()
