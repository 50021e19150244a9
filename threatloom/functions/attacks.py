"""Classify events by attack pattern, and map scores and severities to labels."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from threatloom.functions.columns import first_match, lookup
from threatloom.schemas import CRITICAL, HIGH, MEDIUM

# Brute-force threshold: at least this many failures from one IP address within the window.
BRUTE_FORCE_FAILURES = 5
FAILURE_WINDOW = timedelta(minutes=5)

UNCLASSIFIED_ATTACK = "anomalous_behavior"

# Isolation forest scores below these thresholds map to the first, second and third label.
SCORE_THRESHOLDS = (-0.3, -0.15, -0.05)
# Severity labels for stored findings, and risk labels for verdicts computed without a store.
SEVERITY_LABELS = ("crítica", "alta", "media", "baja")
RISK_LABELS = ("critico", "alto", "medio", "bajo")


def _strong_indicators(beacon_pattern: str) -> list[tuple[Column, str]]:
    event_type = col("event_type")
    return [
        (col("failed_last_5min") >= BRUTE_FORCE_FAILURES, "brute_force"),
        (event_type == "c2_beacon", beacon_pattern),
        (event_type == "exfiltration", "data_exfiltration"),
        (event_type == "log_cleared", "log_tampering"),
        (event_type == "account_change", "persistence_backdoor"),
        (
            (event_type == "privilege_op") & (col("is_night") != 0),
            "privilege_escalation_night",
        ),
    ]


def classify_evident_attack() -> Column:
    """Classify a unified event by strong indicators only, defaulting to `UNCLASSIFIED_ATTACK`."""
    return first_match(_strong_indicators("c2_beacon"), UNCLASSIFIED_ATTACK)


def likely_attack() -> Column:
    """Classify an event already flagged as anomalous, using both strong and weak indicators."""
    weak_indicators = [
        (col("event_type") == "auth_failure", "credential_attack"),
        (col("event_type") == "recon", "reconnaissance"),
        (col("severity") >= HIGH, "high_severity_event"),
    ]
    return first_match(
        _strong_indicators("botnet_c2") + weak_indicators, UNCLASSIFIED_ATTACK
    )


def score_to_label(
    score: Column, labels: Sequence[str], thresholds: Sequence[float] = SCORE_THRESHOLDS
) -> Column:
    """Return the label of the first threshold that `score` is below, or the last label if none."""
    return first_match(
        ((score < threshold, label) for threshold, label in zip(thresholds, labels)),
        labels[-1],
    )


def severity_to_label(severity: Column) -> Column:
    """Map a rule's numeric severity to a finding's severity label."""
    return lookup(
        severity,
        dict(zip((CRITICAL, HIGH, MEDIUM), SEVERITY_LABELS)),
        SEVERITY_LABELS[-1],
    )
