"""Deduplicate and parse an analysis service's replies to findings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    replace,
    struct,
    when,
)

from threatloom.functions import strict_json
from threatloom.functions.advice import template_explanation
from threatloom.functions.columns import evaluate_once
from threatloom.functions.text import non_empty, strip

# Maps each field to its legacy key and the default used when a reply has neither key.
_FIELDS = {
    "summary": ("explanation", ""),
    "risk_level": ("severity", "medio"),
    "attack_pattern": ("likely_attack", ""),
    "response_action": ("recommended_action", ""),
}


def get_latest_per_finding(replies_df: DataFrame) -> DataFrame:
    """Return the latest reply for each finding, by `received_at` and then `reply_id`.

    Uses an aggregate rather than a window so that partial aggregation reduces a finding with many
    replies to one row per task before the shuffle.
    """
    value_columns = [name for name in replies_df.columns if name != "anomaly_id"]
    latest = max_by(struct(*value_columns), struct("received_at", "reply_id")).alias(
        "latest"
    )
    return replies_df.groupBy("anomaly_id").agg(latest).select("anomaly_id", "latest.*")


def parse_bodies(replies_df: DataFrame) -> DataFrame:
    """Parse `body` and replace it with a `usable` flag and the four explanation fields.

    A body is usable if it is exactly one strict JSON object once code fences are stripped.
    Otherwise the explanation fields are null.
    """
    stripped_body = strip(replace(replace("body", lit("```json")), lit("```")))
    json_keys = [*_FIELDS, *(legacy_key for legacy_key, _ in _FIELDS.values())]
    body, payload = col("body"), col("_answer")

    def extract_field(name: str, legacy_key: str, default: str) -> Column:
        primary_value = non_empty(strict_json.get_string(payload, name))
        default_if_absent = when(~strict_json.has_key(body, legacy_key), default)
        value = coalesce(
            primary_value,
            strict_json.get_string(payload, legacy_key),
            default_if_absent,
        )
        return when(isnotnull(payload), value)

    return (
        replies_df.withColumn("body", evaluate_once(stripped_body))
        .withColumn("_parsed", evaluate_once(strict_json.parse(body, json_keys)))
        .withColumn("_answer", evaluate_once(strict_json.get_object(col("_parsed"))))
        .withColumn("usable", isnotnull(payload))
        .withColumns(
            {
                name: extract_field(name, *fallbacks)
                for name, fallbacks in _FIELDS.items()
            }
        )
        .drop("body", "_parsed", "_answer")
    )


def normalize(replies_df: DataFrame) -> DataFrame:
    """Parse the latest reply for each finding. Superseded replies are dropped before parsing."""
    return parse_bodies(get_latest_per_finding(replies_df).drop("received_at"))


def explain(findings_df: DataFrame, replies_df: DataFrame | None = None) -> DataFrame:
    """Set the explanation fields and `origin` on findings already joined to their events.

    `replies_df` must have at most one `body` per `anomaly_id`. A usable reply supplies all four
    fields, even if some are null or empty. All other findings fall back to the templates.
    """
    template_columns = {**template_explanation(), "origin": lit("template")}
    if replies_df is None:
        return findings_df.withColumns(template_columns)
    usable_df = parse_bodies(replies_df.select("anomaly_id", "body")).filter("usable")
    reply_struct = struct(*_FIELDS, lit("reply").alias("origin")).alias("_reply")
    reply_overrides = {
        name: when(isnotnull("_reply"), col("_reply")[name]).otherwise(col(name))
        for name in (*_FIELDS, "origin")
    }
    joined_df = findings_df.join(
        usable_df.select("anomaly_id", reply_struct), "anomaly_id", "left"
    )
    return (
        joined_df.withColumns(template_columns)
        .withColumns(reply_overrides)
        .drop("_reply")
    )
