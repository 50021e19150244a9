"""Streaming merge of analysis service replies into the stored findings."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from threatloom.operators.findings import EXPLANATION_FIELDS
from threatloom.operators.frames import with_missing_columns
from threatloom.operators.joins import broadcast_if_small
from threatloom.operators.replies import get_latest_per_finding, parse_bodies
from threatloom.schemas import LONG, TIMESTAMP, build_schema
from threatloom.sources.table import Batch, Table
from threatloom.streaming.sinks import Progress, for_each_batch

# Columns stored on each finding to identify the reply that its explanation came from.
APPLIED_REPLY = build_schema(reply_received_at=TIMESTAMP, reply_id=LONG)


def merge_replies(
    replies: DataFrame, findings: Table, config: Progress
) -> StreamingQuery:
    """Update each pending finding with its latest usable reply, regardless of arrival order."""
    return for_each_batch(replies, partial(apply_replies, findings), config)


def apply_replies(
    findings: Table, replies: DataFrame, batch: Batch | None = None
) -> None:
    """Merge one batch of replies into the findings table.

    A reply is applied if its finding is pending or was explained by an older reply. Duplicate,
    stale and unusable replies are therefore ignored, and explanations from other sources are
    preserved. Each table scan is filtered to the batch's findings before any merge or shuffle.
    """
    latest = broadcast_if_small(
        get_latest_per_finding(parse_bodies(replies).filter("usable"))
    )
    ids = latest.select(col("anomaly_id").alias("id"))
    in_range = col("id").between(*map(lit, ids.agg(F.min("id"), F.max("id")).first()))
    matched = findings.read(lambda df: df.filter(in_range).join(ids, "id", "left_semi"))
    existing = with_missing_columns(matched, APPLIED_REPLY)
    received_at = col("received_at").alias("reply_received_at")
    reply = struct(received_at, "reply_id", *EXPLANATION_FIELDS)
    joined = existing.join(
        latest.select(col("anomaly_id").alias("id"), reply.alias("_new")), "id"
    )

    incoming = col("_new")
    is_newer = struct(*(incoming[name] for name in APPLIED_REPLY.names)) > struct(
        *APPLIED_REPLY.names
    )
    should_update = when(isnull("reply_id"), isnull("summary")).otherwise(is_newer)
    column_updates = {
        name: incoming[name] for name in (*APPLIED_REPLY.names, *EXPLANATION_FIELDS)
    }
    updated = joined.filter(should_update).withColumns(column_updates).drop("_new")
    findings.upsert(updated, batch, adds_ids=False)
