"""Per-event anomaly detection on unified events, without a store or a rule catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    when,
)

from threatloom.functions import attacks
from threatloom.operators import forest
from threatloom.operators.frames import union_all, where_equal, with_totals
from threatloom.operators.ordering import top
from threatloom.operators.scaling import FEATURES
from threatloom.schemas import CRITICAL, HIGH, MEDIUM
from threatloom.scratch import checkpoint

# Half as many trees as the detector uses, to keep latency low for interactive use.
NUM_TREES = 100

_KEY_COLUMNS = ("source", "record_id")
_EVENT_COLUMNS = (
    *_KEY_COLUMNS,
    "timestamp",
    "event_type",
    "src_ip",
    "user",
    "severity",
    "hour_of_day",
    "is_night",
    "is_weekend",
    "failed_last_5min",
    "bytes_total",
)
# Log lines have no byte counts.
_LOG_FEATURES = tuple(feature for feature in FEATURES if feature != "bytes_total")


def with_rule_anomalies(events: DataFrame) -> DataFrame:
    """Add `attack_pattern` and `is_rule_anomaly` from the built-in checks."""
    classified_df = events.withColumn(
        "attack_pattern", attacks.classify_evident_attack()
    )
    return classified_df.withColumn(
        "is_rule_anomaly", col("attack_pattern") != attacks.UNCLASSIFIED_ATTACK
    )


def flag_anomalies(events: DataFrame, contamination: float = 0.05) -> DataFrame:
    """Flag events detected by an isolation forest fitted to `events` or by a built-in check."""
    config = forest.Settings(contamination, NUM_TREES)
    scored_df = forest.detect_anomalies(
        events, config, _KEY_COLUMNS, keep=_EVENT_COLUMNS
    ).scored
    return with_rule_anomalies(scored_df).select(
        *_EVENT_COLUMNS,
        "if_score",
        col("if_anomaly").alias("is_ml_anomaly"),
        "is_rule_anomaly",
        (col("if_anomaly") | col("is_rule_anomaly")).alias("is_anomaly"),
        "attack_pattern",
        attacks.score_to_label(col("if_score"), attacks.RISK_LABELS).alias(
            "risk_level"
        ),
    )


def filter_anomalies_for_review(
    scored_df: DataFrame, source: str | None = None, min_severity: int = MEDIUM
) -> DataFrame:
    """Filter `flag_anomalies` output to anomalies by minimum severity and, optionally, source."""
    severe_df = scored_df.filter(col("is_anomaly") & (col("severity") >= min_severity))
    return where_equal(severe_df, source=source).select(
        "record_id",
        "source",
        "timestamp",
        "event_type",
        "src_ip",
        "user",
        "severity",
        "is_rule_anomaly",
        "attack_pattern",
        "if_score",
        "risk_level",
    )


def build_dashboard(scored_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Aggregate `flag_anomalies` output by `panel` and `label` in a single scan.

    The panels are the total, sources, attack patterns, hour by severity (`heat`), and the `top_n`
    most frequent event types and IP addresses. The address panel covers only high and critical
    events.
    """
    severity = col("severity")
    panel_labels = {
        "total": lit("all"),
        "source": col("source"),
        "attack_pattern": col("attack_pattern"),
        "event_type": col("event_type"),
        "heat": concat_ws("/", "hour_of_day", severity),
        "address": when(severity >= HIGH, col("src_ip")),
    }
    panel_map = create_map(
        *(lit(part) for entry in panel_labels.items() for part in entry)
    )
    aggregated_df = checkpoint(
        scored_df.select("*", explode(panel_map).alias("panel", "label"))
        .dropna(subset="label")
        .groupBy("panel", "label")
        .agg(
            count("*").alias("events"),
            count_if(severity == CRITICAL).alias("critical_events"),
            count_distinct("src_ip").alias("addresses"),
            F.max(severity).alias("max_severity"),
            count_if("is_rule_anomaly").alias("rule_anomalies"),
            count_if("is_anomaly").alias("anomalies"),
        )
    )
    panel = col("panel")
    top_n_panels = ("event_type", "address")
    top_n_dfs = (
        aggregated_df.filter(panel == name)
        .orderBy(desc("events"), "label")
        .limit(top_n)
        for name in top_n_panels
    )
    return union_all([aggregated_df.filter(~panel.isin(*top_n_panels)), *top_n_dfs])


def triage_events(
    linux_events: DataFrame, contamination: float = 0.05, limit: int = 50
) -> DataFrame:
    """Return the top anomalies in an authentication log, with the log's totals on each row."""
    config = forest.Settings(contamination, NUM_TREES, _LOG_FEATURES)
    scored_df = forest.detect_anomalies(
        linux_events, config, _KEY_COLUMNS, keep=_EVENT_COLUMNS
    ).scored
    anomalies_df = scored_df.filter("if_anomaly").select(
        col("record_id").alias("line_id"),
        "timestamp",
        "event_type",
        "src_ip",
        "user",
        "severity",
        "is_night",
        "failed_last_5min",
        "if_score",
    )
    totals_df = scored_df.agg(
        count("*").alias("events"), count_if("if_anomaly").alias("anomalies")
    )
    top_anomalies_df = with_totals(
        top(anomalies_df, ["if_score", "line_id"], limit), totals_df
    )
    return top_anomalies_df.withColumn(
        "anomaly_pct", 100 * col("anomalies") / col("events")
    )
