"""Explain stored findings using analysis service replies, falling back to templates.

Each batch is written as a single upsert to the findings table. It sets the four explanation fields
plus `origin` (`reply` or `template`) and `batch_no`. No other progress state is needed: after an
interruption, the unprocessed findings are still pending for the next run.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit

from threatloom.operators import findings, replies
from threatloom.operators.frames import with_missing_columns
from threatloom.operators.ordering import assign_row_numbers
from threatloom.schemas import INT, STRING, build_schema
from threatloom.scratch import checkpoint, spool
from threatloom.sources.analysis_service import ReplyProvider, CollectedReplies
from threatloom.sources.store import Store
from threatloom.sources.table import Batch

log = logging.getLogger(__name__)

PROVENANCE_SCHEMA = build_schema(origin=STRING, batch_no=INT)

BATCH_SIZE = 10

_BATCH_NAME = "explain"


@dataclass(frozen=True)
class ExplainResult:
    """Counts from an explain run.

    `still_pending` counts all findings without a summary, consistent with the progress report.
    `untried` is the subset not yet processed; the rest received a reply with no summary. `untried`
    includes orphaned findings whose event no longer exists, which no batch can explain.
    """

    explained: int
    still_pending: int
    untried: int


def get_pending_queue(store: Store) -> DataFrame:
    """Return the pending findings joined to their events, excluding orphaned findings."""
    store.require()
    return findings.join_events(
        findings.filter_pending(store.findings.read()), store.events.read()
    )


def explain_batch(
    store: Store,
    batch_size: int = BATCH_SIZE,
    reply_provider: ReplyProvider | None = None,
) -> ExplainResult:
    """Explain the `batch_size` most urgent findings. This is a no-op if the queue is empty."""
    store.require()
    pending_df = findings.filter_pending(store.findings.read())
    sort_keys = findings.urgency_order()
    batch_df = findings.top_n_with_events(
        pending_df, store.events.read(), sort_keys, batch_size
    )
    return _explain_and_save(store, batch_df, reply_provider)


def explain_all(
    store: Store, reply_provider: ReplyProvider | None = None
) -> ExplainResult:
    """Explain the entire queue in one batch, which avoids a sort."""
    return _explain_and_save(store, get_pending_queue(store), reply_provider)


def drain_queue(
    store: Store,
    batch_size: int,
    reply_provider: ReplyProvider | None = None,
    max_batches: int | None = None,
) -> ExplainResult:
    """Explain batches in urgency order until the queue is empty or `max_batches` is reached.

    The queue is ranked and previously collected replies are read once per call, regardless of the
    number of batches. Each batch is a separate commit, so `explain_all` is cheaper when incremental
    commits are not needed.
    """
    if batch_size < 1:
        raise ValueError("the batch size must be positive")
    ranked_df, row_count = assign_row_numbers(
        get_pending_queue(store), findings.urgency_order(), "place", first=0
    )
    if max_batches is not None:
        row_count = min(row_count, max_batches * batch_size)
    ranked_df = ranked_df.filter(col("place") < row_count)
    fetch_per_batch = reply_provider is not None and not isinstance(
        reply_provider, CollectedReplies
    )
    if not fetch_per_batch:
        ranked_df = _build_explanations(ranked_df, reply_provider)
    if row_count > batch_size:
        # Write sorted Parquet so that each batch reads only the pages in its `place` range.
        ranked_df = spool(ranked_df.sortWithinPartitions("place"))
    for start in range(0, row_count, batch_size):
        batch_df = ranked_df.filter(col("place").between(start, start + batch_size - 1))
        _upsert_explanations(
            store,
            (
                _build_explanations(batch_df, reply_provider)
                if fetch_per_batch
                else batch_df
            ),
        )
    return _build_result(store, row_count)


def _explain_and_save(
    store: Store, batch_df: DataFrame, reply_provider: ReplyProvider | None
) -> ExplainResult:
    batch_df = checkpoint(batch_df)
    row_count = batch_df.count()
    if row_count:
        _upsert_explanations(store, _build_explanations(batch_df, reply_provider))
    return _build_result(store, row_count)


def _build_explanations(
    joined_df: DataFrame, reply_provider: ReplyProvider | None
) -> DataFrame:
    return replies.explain(
        joined_df, reply_provider(joined_df) if reply_provider else None
    )


def _upsert_explanations(store: Store, explained_df: DataFrame) -> None:
    batch_no = (store.findings.last_batch(_BATCH_NAME) or 0) + 1
    finding_columns = {"id": col("anomaly_id"), "severity": col("anomaly_severity")}
    updates_df = explained_df.withColumns(
        {**finding_columns, "batch_no": lit(batch_no)}
    )
    columns = dict.fromkeys([*store.findings.schema.names, *PROVENANCE_SCHEMA.names])
    store.findings.upsert(
        updates_df.select(*columns), Batch(_BATCH_NAME, batch_no), adds_ids=False
    )


def _build_result(store: Store, explained_count: int) -> ExplainResult:
    unexplained_df = with_missing_columns(
        store.findings.read(), PROVENANCE_SCHEMA
    ).filter(isnull("summary"))
    counts = unexplained_df.agg(count("*"), count_if(isnull("origin"))).first()
    log.info(
        "Explained %d findings; %d are still pending, %d of them untried",
        explained_count,
        *counts
    )
    return ExplainResult(explained_count, *counts)
