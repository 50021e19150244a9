"""Queries that normalize raw records into unified events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from threatloom.operators import evidence, flow_behavior, flows, normalize, windows
from threatloom.operators.frames import repartition_if_small
from threatloom.queries import inputs
from threatloom.queries.inputs import LOG_YEAR
from threatloom.sources.datasets import read_dataset
from threatloom.sources.store import Store


def network_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each flow's event type, severity and anomaly hint from its sensor label."""
    classification_cols = flows.classify_label(col("label"))
    records = read_dataset(spark, data_dir, "network_flows")
    return records.withColumns(classification_cols).select(
        "row_id", *classification_cols
    )


def flow_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's bytes across both directions and its duration in seconds."""
    volume_cols = flows.volume_columns()
    return (
        inputs.flow_records(spark, data_dir)
        .withColumns(volume_cols)
        .select("row_id", *volume_cols)
    )


def flow_behavior_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each flow with the attack type, if any, inferred from its volume, duration and ports."""
    return flow_behavior.with_behavior(inputs.flow_records(spark, data_dir))


def flow_label_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of sensor labels against behavior-based classifications."""
    return flow_behavior.compare_labels_to_behavior(
        flow_behavior_flags(spark, data_dir)
    )


def windows_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each Windows record's event code to an event type, severity and anomaly hint."""
    typed_records = windows.cast_records(
        read_dataset(spark, data_dir, "windows_events")
    )
    codes = typed_records.select("row_id", windows.event_code().alias("code"))
    return codes.withColumns(windows.classify_event_code(col("code")))


def network_failures_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow with its IP's rolling five-minute count of brute-force and flood flows."""
    raw_flows = inputs.flow_records(spark, data_dir).select(
        "row_id", "timestamp", "src_ip", "label"
    )
    return flows.with_failure_counts(flows.cast_flows(raw_flows))


def windows_failures_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with its IP's rolling five-minute count of failed logons and lockouts."""
    typed_records = windows.cast_records(inputs.windows_records(spark, data_dir))
    return windows.with_failure_counts(
        typed_records.select("row_id", "timestamp", "event_id", "source_ip")
    )


def normalize_linux(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Normalize the authentication logs into unified events."""
    return normalize.normalize_linux(inputs.auth_lines(spark, data_dir), year)


def normalize_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the flow records into unified events."""
    return normalize.normalize_network(inputs.flow_records(spark, data_dir))


def normalize_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the Windows Security records into unified events."""
    return normalize.normalize_windows(inputs.windows_records(spark, data_dir))


def network_column_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize flows from files with renamed, reordered or missing columns."""
    lines = repartition_if_small(
        read_dataset(spark, data_dir, "flow_export_lines"), "line_id"
    )
    return normalize.network_events_from_lines(lines).select(
        col("record_id").alias("line_id"),
        "file_name",
        "timestamp",
        "src_ip",
        "dst_ip",
        "src_port",
        "dst_port",
        "event_type",
        "severity",
        "raw_event_type",
        "bytes_total",
        "duration_sec",
        "extra",
    )


def unify_sources(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Union all three sources into one event table in chronological order."""
    return inputs.read_new_events(spark, data_dir, year).orderBy(
        *normalize.time_order()
    )


def events_append(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Append the new events to the store and read them back with their assigned IDs."""
    store = Store.sandbox(spark, data_dir, "stored_events")
    store.append_events(inputs.read_new_events(spark, data_dir, year))
    return store.events.read().filter(isnotnull("record_id")).drop("inserted_at")


def account_takeover_chains(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Find likely account takeovers: repeated failures, a login, then activity on that host."""
    lines = inputs.auth_lines(spark, data_dir)
    records = inputs.windows_records(spark, data_dir)
    return evidence.find_takeover_chains(normalize.machine_events(lines, records, year))
