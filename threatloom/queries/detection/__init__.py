"""Queries that fit an isolation forest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threatloom.operators import forest, forest_reports, verdicts
from threatloom.operators.forest import Forest, Model, Settings
from threatloom.operators.scaling import FEATURES, Scaler
from threatloom.plans import detect
from threatloom.queries.inputs import LOG_YEAR, read_new_events, stored_events
from threatloom.scratch import new_scratch_path
from threatloom.sources.store import Store

_ALL_STORE_DATASETS = ("stored_events", "detection_rules", "anomalies", "run_log")
_FINDING_DETAIL_COLUMNS = ("score", "rule_name", "severity", "attack_pattern")


def _read_detector_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest.filter_detector_input(stored_events(spark, data_dir))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores for each stored event's six features, using a saved and reloaded scaler."""
    events = _read_detector_input(spark, data_dir)
    path = f"{new_scratch_path(spark, 'model')}/scaler.json"
    Scaler.fit(events).save(spark, path)
    return (
        Scaler.load(spark, path)
        .transform(events.select("id", *FEATURES))
        .drop(*FEATURES)
    )


def isolation_forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored event and flag the most anomalous 5%."""
    return forest.detect_anomalies(
        _read_detector_input(spark, data_dir), keep=["id"]
    ).scored.drop("threshold")


def approx_contamination_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `isolation_forest_score`, but with an approximate threshold (up to 0.1% rank error)."""
    config = Settings(approximate=True)
    return forest.detect_anomalies(
        _read_detector_input(spark, data_dir), config, keep=["id"]
    ).scored


def score_new_events(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Score events from the raw logs with a saved model fitted on the stored events."""
    path = f"{new_scratch_path(spark, 'model')}/forest.json"
    forest.detect_anomalies(_read_detector_input(spark, data_dir), keep=[]).model.save(
        spark, path
    )
    events = read_new_events(spark, data_dir, year).select(
        "source", "record_id", *FEATURES
    )
    return Model.load(spark, path).apply(events)


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that each contamination rate from 1% to 20% would flag."""
    return forest_reports.contamination_sweep(_read_detector_input(spark, data_dir))


def ml_anomaly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize isolation forest anomalies overall, by source and by event type."""
    detection = forest.detect_anomalies(
        _read_detector_input(spark, data_dir), keep=["source", "event_type"]
    )
    return forest_reports.summarize_anomalies(detection.scored)


def top_anomalous_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five source IPs with the most anomalous isolation forest findings."""
    detection = forest.detect_anomalies(
        _read_detector_input(spark, data_dir), keep=["id", "src_ip"]
    )
    return forest_reports.most_anomalous_ips(detection.scored)


def top_anomalous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most anomalous stored events by isolation forest score."""
    events = _read_detector_input(spark, data_dir)
    return forest_reports.most_anomalous_events(Forest.fit(events).score(events))


def forest_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare isolation forest detections with rule detections by source and event type."""
    detection = forest.detect_anomalies(
        _read_detector_input(spark, data_dir), keep=forest_reports.RULE_COLUMNS
    )
    return forest_reports.rule_overlap(detection.scored)


def detect_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector once and return the findings it adds to the store."""
    result = detect.run_detector(Store.sandbox(spark, data_dir, *_ALL_STORE_DATASETS))
    return result.findings.select("id", "event_id", "method", *_FINDING_DETAIL_COLUMNS)


def detect_one_source(
    spark: SparkSession,
    data_dir: str,
    source: str = "linux",
    contamination: float = 0.08,
) -> DataFrame:
    """Run the detector, fitting the forest on one source, and add each finding's event source."""
    store = Store.sandbox(spark, data_dir, *_ALL_STORE_DATASETS)
    findings = detect.run_detector(store, source, Settings(contamination)).findings
    event_sources = store.events.read().select(col("id").alias("event_id"), "source")
    findings_with_source = findings.join(event_sources, "event_id", "left")
    return findings_with_source.select(
        "event_id", "method", "source", *_FINDING_DETAIL_COLUMNS
    )


def hybrid_anomaly_review(
    spark: SparkSession,
    data_dir: str,
    source: str | None = "windows",
    min_severity: int = 3,
    year: int = LOG_YEAR,
) -> DataFrame:
    """Detect anomalies in all raw logs without a store, then filter by source and severity."""
    flagged_events = verdicts.flag_anomalies(read_new_events(spark, data_dir, year))
    return verdicts.filter_anomalies_for_review(flagged_events, source, min_severity)
