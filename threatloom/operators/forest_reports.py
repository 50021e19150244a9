"""Summary reports for isolation forest results. `scored_df` is `forest.Detection.scored`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
)

from threatloom.operators.default_rules import with_rule_match_flag
from threatloom.operators.forest import SCORE_BOUNDS, Forest, Settings
from threatloom.operators.ordering import top
from threatloom.operators.quantiles import compute_quantiles
from threatloom.operators.tally import count_metrics
from threatloom.schemas import DOUBLE
from threatloom.scratch import checkpoint

EVENT_COLUMNS = (
    "id",
    "timestamp",
    "source",
    "event_type",
    "src_ip",
    "user",
    "severity",
)
# Columns required by `rule_overlap` in addition to the scores.
RULE_COLUMNS = (
    "id",
    "source",
    "event_type",
    "raw_event_type",
    "src_ip",
    "severity",
    "is_night",
    "failed_last_5min",
)


def summarize_anomalies(scored_df: DataFrame) -> DataFrame:
    """Count anomalous events overall, by source and by event type."""
    dimensions = {"source": "source", "event_type": "event_type"}
    counts_df = count_metrics(
        scored_df.filter("if_anomaly"), {"total": lit(True)}, dimensions
    )
    return counts_df.toDF("dimension", "value", "n")


def most_anomalous_events(scored_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the lowest-scoring events, whether or not they are flagged as anomalies."""
    return top(scored_df.select(*EVENT_COLUMNS, "if_score"), ["if_score", "id"], limit)


def most_anomalous_ips(
    scored_df: DataFrame, limit: int = 5, event_limit: int = 20
) -> DataFrame:
    """Return the IPs with the lowest mean score among the top `event_limit` anomalies."""
    anomalies_df = scored_df.filter(col("if_anomaly") & isnotnull("src_ip"))
    # Clamp the mean to [min, max] so floating-point error on equal scores cannot break a tie.
    mean_score = greatest(F.min("if_score"), least(avg("if_score"), F.max("if_score")))
    ip_scores_df = (
        anomalies_df.orderBy("if_score", "id")
        .limit(event_limit)
        .groupBy("src_ip")
        .agg(count("*").alias("events"), mean_score.alias("mean_score"))
    )
    return top(ip_scores_df, ["mean_score", "src_ip"], limit)


def rule_overlap(scored_df: DataFrame) -> DataFrame:
    """Count events flagged by the default rules, the forest and both, per source and event type."""
    matches_rule = col("matches_rule")
    is_anomaly = col("if_anomaly")
    return (
        with_rule_match_flag(scored_df)
        .groupBy("source", "event_type")
        .agg(
            count("*").alias("events"),
            count_if(matches_rule).alias("by_rules"),
            count_if(is_anomaly).alias("by_forest"),
            count_if(matches_rule & is_anomaly).alias("by_both"),
        )
    )


def contamination_sweep(
    events_df: DataFrame,
    percents: Sequence[int] = range(1, 21),
    config: Settings = Settings(),
) -> DataFrame:
    """Score the events once and return the threshold and anomaly count per contamination level."""
    forest = Forest.fit(events_df, config)
    scores_df = checkpoint(forest.score(events_df).select("if_score"))
    fractions = [percent / 100 for percent in percents]
    cutoffs = compute_quantiles(
        scores_df, "if_score", fractions, forest.scaler.count, SCORE_BOUNDS
    )

    def build_metrics_struct(percent: int, cutoff: float | None):
        threshold = lit(cutoff).cast(DOUBLE)
        return struct(
            lit(percent).alias("contamination_pct"),
            count("*").alias("events"),
            threshold.alias("threshold"),
            count_if(col("if_score") < threshold).alias("flagged"),
        )

    metrics_df = scores_df.agg(
        array(*map(build_metrics_struct, percents, cutoffs)).alias("settings")
    )
    return metrics_df.select(inline("settings"))
