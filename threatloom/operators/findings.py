"""Build findings from detections, join them to their events, and report on them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
)

from threatloom import schemas
from threatloom.functions import attacks
from threatloom.operators.default_rules import get_rule_attack_pattern
from threatloom.operators.frames import union_all, where_equal, with_missing_columns
from threatloom.operators.joins import BROADCAST_BYTES
from threatloom.operators.ordering import top
from threatloom.operators.tally import count_metrics
from threatloom.scratch import checkpoint

FOREST_METHOD = "isolation_forest"
RULE_METHOD = "sql_rule"
# Rule matches are treated as certain, so they get the lowest (most anomalous) score.
RULE_SCORE = -1.0

EXPLANATION_FIELDS = ("summary", "risk_level", "attack_pattern", "response_action")
# Maps current column names to their equivalents in the legacy findings schema.
LEGACY_COLUMNS = {
    "summary": "explanation",
    "attack_pattern": "likely_attack",
    "response_action": "recommended_action",
}

# Estimated size of a row with a rank and two IDs.
_BYTES_PER_TOP_ID = 32


def from_rule_hits(hits: DataFrame) -> DataFrame:
    """Build one finding per rule hit, with the rule's attack pattern and severity label."""
    return hits.select(
        "event_id",
        lit(RULE_METHOD).alias("method"),
        lit(RULE_SCORE).alias("score"),
        "rule_name",
        attacks.severity_to_label(col("severity")).alias("severity"),
        get_rule_attack_pattern(col("rule_name")).alias("attack_pattern"),
    )


def from_forest_scores(
    scored_events: DataFrame, thresholds: Sequence[float] = attacks.SCORE_THRESHOLDS
) -> DataFrame:
    """Build one finding per flagged event. `thresholds` map its score to a severity label."""
    return scored_events.filter("if_anomaly").select(
        col("id").alias("event_id"),
        lit(FOREST_METHOD).alias("method"),
        col("if_score").alias("score"),
        attacks.likely_attack().alias("attack_pattern"),
        attacks.score_to_label(
            col("if_score"), attacks.SEVERITY_LABELS, thresholds
        ).alias("severity"),
    )


def combine_findings(scored_events: DataFrame, hits: DataFrame) -> DataFrame:
    """Union rule and isolation forest findings. An event detected by both gets one from each."""
    return union_all([from_rule_hits(hits), from_forest_scores(scored_events)])


def migrate(findings: DataFrame) -> DataFrame:
    """Add missing explanation columns and backfill their nulls from the legacy columns."""
    explanation_schema = schemas.build_schema(
        **dict.fromkeys(EXPLANATION_FIELDS, schemas.STRING)
    )
    backfilled_columns = {
        new: coalesce(new, old) for new, old in _get_legacy_columns(findings).items()
    }
    return with_missing_columns(findings, explanation_schema).withColumns(
        backfilled_columns
    )


def needs_migration(findings: DataFrame) -> bool:
    """Return whether `migrate` would change anything."""
    if not set(EXPLANATION_FIELDS) <= set(findings.columns):
        return True
    needs_backfill = lit(False)
    for new, old in _get_legacy_columns(findings).items():
        needs_backfill |= isnull(new) & isnotnull(old)
    return not findings.filter(needs_backfill).isEmpty()


def _get_legacy_columns(findings: DataFrame) -> dict[str, str]:
    return {new: old for new, old in LEGACY_COLUMNS.items() if old in findings.columns}


def filter_pending(findings: DataFrame) -> DataFrame:
    """Return the findings that still need a summary.

    Findings with an `origin` already received a response and are not retried, even if that
    response had no summary.
    """
    unexplained = findings.filter(isnull("summary"))
    return (
        unexplained.filter(isnull("origin"))
        if "origin" in findings.columns
        else unexplained
    )


def explained(findings: DataFrame) -> DataFrame:
    """Return the findings with a non-null summary, including an empty string."""
    return findings.filter(isnotnull("summary"))


def join_events(findings: DataFrame, events: DataFrame) -> DataFrame:
    """Inner join findings to their events, adding all unified event columns.

    The finding's `id` and `severity` are renamed to `anomaly_id` and `anomaly_severity`. Both
    sides feed the join directly, so adaptive query execution can split the skewed partition of an
    event with very many findings.
    """
    renamed_findings = findings.withColumnsRenamed(
        {"id": "anomaly_id", "severity": "anomaly_severity"}
    )
    event_details = events.select(
        col("id").alias("event_id"), *schemas.UNIFIED_EVENTS.names
    )
    return renamed_findings.join(event_details, "event_id")


def urgency_order() -> list[Column]:
    """Return the sort order for explaining findings: most anomalous first."""
    return [asc_nulls_last("score"), desc_nulls_last("severity"), asc("anomaly_id")]


def severity_order() -> list[Column]:
    """Return the sort order for displaying explained findings: most severe events first."""
    return [desc_nulls_last("severity"), asc_nulls_last("score"), asc("anomaly_id")]


def top_n_with_events(
    findings: DataFrame, events: DataFrame, order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows of `join_events` sorted by `order_by`, with their `rank`.

    Only the sort keys go through the join and the ranking. The top IDs are then joined back to
    both tables to fetch the full rows, which avoids shuffling the tables as long as `limit` IDs
    can be broadcast.
    """
    sort_keys = join_events(findings, events).select(
        "anomaly_id", "event_id", "score", "severity"
    )
    top_ids = checkpoint(
        top(sort_keys, order_by, limit).select("rank", "anomaly_id", "event_id")
    )
    if limit * _BYTES_PER_TOP_ID <= BROADCAST_BYTES:
        top_ids = broadcast(top_ids)
    return join_events(
        findings.join(top_ids.select("rank", col("anomaly_id").alias("id")), "id"),
        events.join(top_ids.select(col("event_id").alias("id")), "id", "left_semi"),
    )


def most_urgent(findings: DataFrame, events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest-priority pending findings with all of their unified event columns."""
    top_findings = top_n_with_events(
        filter_pending(findings), events, urgency_order(), limit
    )
    return (
        top_findings.orderBy("rank")
        .limit(limit)
        .select(
            "rank",
            "anomaly_id",
            "event_id",
            "method",
            "score",
            "rule_name",
            "attack_pattern",
            "anomaly_severity",
            *schemas.UNIFIED_EVENTS.names,
        )
    )


def most_serious_explained(
    findings: DataFrame, events: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the explained findings of the most severe events."""
    top_findings = top_n_with_events(
        explained(findings), events, severity_order(), limit
    )
    return (
        top_findings.orderBy("rank")
        .limit(limit)
        .select(
            "rank",
            col("anomaly_id").alias("id"),
            "method",
            "score",
            "rule_name",
            *EXPLANATION_FIELDS,
            "detected_at",
            "timestamp",
            "source",
            "event_type",
            "src_ip",
            "user",
            "severity",
            "bytes_total",
            "extra",
        )
    )


def filter_explained(
    findings: DataFrame,
    events: DataFrame,
    source: str | None = None,
    risk_level: str | None = None,
    method: str | None = None,
) -> DataFrame:
    """Return all explained findings that match the given filters, most severe events first."""
    joined = join_events(explained(findings), events)
    return (
        where_equal(joined, source=source, risk_level=risk_level, method=method)
        .orderBy(*severity_order())
        .select(
            col("anomaly_id").alias("id"),
            "timestamp",
            "source",
            "event_type",
            "src_ip",
            "user",
            "severity",
            "score",
            "risk_level",
            "attack_pattern",
            "method",
        )
    )


def filter_choices(findings: DataFrame, events: DataFrame) -> DataFrame:
    """Return the available values of each `filter_explained` filter, with their finding counts."""
    filters = {name: name for name in ("source", "risk_level", "method")}
    return count_metrics(join_events(explained(findings), events), {}, filters).toDF(
        "filter", "value", "n"
    )


def count_by_rule(findings: DataFrame) -> DataFrame:
    """Count findings per rule. Isolation forest findings are grouped under a null `rule_name`."""
    return findings.groupBy("rule_name").agg(count("*").alias("hits"))


def progress(findings: DataFrame) -> DataFrame:
    """Count findings in total, by explanation status, by risk level and by attack pattern."""
    totals = {
        "total": lit(True),
        "explained": isnotnull("summary"),
        "pending": isnull("summary"),
    }
    breakdowns = {"risk_level": "risk_level", "attack_pattern": "attack_pattern"}
    return count_metrics(findings, totals, breakdowns).toDF("dimension", "value", "n")
