"""Run the analyst-maintained rule catalog.

A rule is a single SQL query over `events` whose first column contains event IDs. Analysts edit the
catalog freely, so queries may be invalid, and a failing rule must not affect other rules' hits.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    from_json,
    isnotnull,
    lit,
)

from threatloom.errors import SPARK_ERRORS, summarize_error, is_query_error
from threatloom.functions.columns import first_match
from threatloom.operators.frames import bind_to_session, literal_frame, union_all
from threatloom.operators.rule_query import Rule, RuleError, RuleSession
from threatloom.parallel import run_concurrently
from threatloom.schemas import LONG, STRING, build_schema
from threatloom.scratch import checkpoint

log = logging.getLogger(__name__)

_ERROR_SCHEMA = build_schema(id=LONG, error=STRING)
_BINDING_THREADS = 8


@dataclass(frozen=True)
class SkippedRule:
    """A rule that was skipped because it failed to run, with its error message."""

    rule_id: int
    name: str | None
    error: str


@dataclass(frozen=True)
class CatalogRun:
    """Result of a catalog run.

    `hits` has one row per matched event: `event_id`, `rule_id`, `rule_name` and `severity`.
    """

    hits: DataFrame
    skipped: tuple[SkippedRule, ...]


def run_catalog(events: DataFrame, catalog: DataFrame) -> CatalogRun:
    """Run the active rules and assign each event to the matching rule with the lowest ID.

    A rule that is empty, is not a query, or fails at any point is reported as skipped and produces
    no hits. Cluster and storage errors fail the run, because skipping would lose valid hits.
    """
    entries = _collect_active_entries(catalog)
    first_matches_df, skipped = run_rules(events, entries, _first_match_per_event)
    return CatalogRun(_with_rule_labels(first_matches_df, entries), skipped)


def run_rules(
    events: DataFrame,
    entries: Sequence[Row],
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, tuple[SkippedRule, ...]]:
    """Run the catalog entries and return the reduced matches (event_id, rule_id) and skipped rules.

    All rules run in a single job. On a query error, they are recursively bisected to isolate the
    failing rule. Each successful batch is reduced and checkpointed, so `reduce_fn` must accept its
    own output as input.
    """
    session = RuleSession(events)
    rules = {}
    skipped = []

    def skip_rule(entry: Row, error: Exception) -> None:
        skipped.append(SkippedRule(entry.id, entry.name, summarize_error(error)))
        log.warning("Skipped rule %s (%s): %s", entry.id, entry.name, skipped[-1].error)

    def run_batch(batch: Mapping[Row, Rule]) -> list[DataFrame]:
        try:
            return [
                checkpoint(
                    reduce_fn(
                        session.matches({e.id: rule for e, rule in batch.items()})
                    )
                )
            ]
        except SPARK_ERRORS as error:
            if not batch or not is_query_error(error):
                raise
            if len(batch) == 1:
                skip_rule(*batch, error)
                return run_batch({})
        halves = (dict(list(batch.items())[start::2]) for start in (0, 1))
        return [df for half in halves for df in run_batch(half)]

    for entry, rule_or_error in _bind_rules(session, entries):
        if isinstance(rule_or_error, Exception):
            skip_rule(entry, rule_or_error)
        else:
            rules[entry] = rule_or_error
    batch_dfs = run_batch(rules)
    result_df = (
        batch_dfs[0]
        if len(batch_dfs) == 1
        else checkpoint(reduce_fn(union_all(batch_dfs)))
    )
    return bind_to_session(events.sparkSession, result_df), tuple(skipped)


def distinct_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate matches by event and rule, for use as the reduce function in `run_rules`."""
    return matches.distinct()


def count_hits_per_rule(hits_df: DataFrame) -> DataFrame:
    """Count the events assigned to each rule, sorted by count descending."""
    counts_df = hits_df.groupBy("rule_id", "rule_name", "severity").agg(
        count("*").alias("hits")
    )
    return counts_df.orderBy(desc("hits"), "rule_id")


def with_hits(events: DataFrame, hits_df: DataFrame) -> DataFrame:
    """Add `rule_name` and `rule_severity` to each event. Both are null if no rule matched."""
    labels_df = hits_df.selectExpr(
        "event_id AS id", "rule_name", "severity AS rule_severity"
    )
    return events.join(labels_df, "id", "left")


def catalog_health(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report each rule's `matches` and `hits` counts and its `status`, for catalog maintenance.

    The status is `off` if the rule is inactive, `broken` if it fails (see `error`), `silent` if it
    matches nothing, `shadowed` if all its matches go to rules with lower IDs, and otherwise
    `firing`.
    """
    spark = events.sparkSession
    matches, skipped = run_rules(
        events, _collect_active_entries(catalog), distinct_matches
    )
    counts_df = (
        matches.groupBy("event_id")
        .agg(
            collect_set("rule_id").alias("rule_ids"), F.min("rule_id").alias("first_id")
        )
        .withColumn("id", explode("rule_ids"))
        .groupBy("id")
        .agg(count("*").alias("matches"), expr("count_if(id = first_id) AS hits"))
    )
    errors_df = literal_frame(
        spark, ({"id": s.rule_id, "error": s.error} for s in skipped), _ERROR_SCHEMA
    )
    status_cases = [
        (~col("active").eqNullSafe(1), "off"),
        (isnotnull("error"), "broken"),
        (col("matches") == 0, "silent"),
        (col("hits") == 0, "shadowed"),
    ]
    return (
        catalog.join(counts_df, "id", "left")
        .join(errors_df, "id", "left")
        .fillna(0, ["matches", "hits"])
        .withColumn("status", first_match(status_cases, "firing"))
        .select("id", "name", "status", "matches", "hits", "error")
    )


def _collect_active_entries(catalog: DataFrame) -> list[Row]:
    """Collect the active entries to the driver, sorted by ID.

    This is safe because the catalog is maintained by hand and does not grow with event volume.
    """
    return sorted(catalog.filter(col("active") == 1).collect(), key=lambda row: row.id)


def _bind_rules(
    session: RuleSession, entries: Sequence[Row]
) -> list[tuple[Row, Rule | Exception]]:
    """Analyze the queries concurrently and pair each entry with its bound rule or error."""
    results = {}

    def bind_batch(batch: Sequence[Row]) -> None:
        for entry in batch:
            try:
                results[entry] = session.bind(entry.query)
            except (RuleError, *SPARK_ERRORS) as error:
                results[entry] = error

    batches = (entries[start::_BINDING_THREADS] for start in range(_BINDING_THREADS))
    run_concurrently(
        session.spark, *(partial(bind_batch, batch) for batch in batches if batch)
    )
    return [(entry, results[entry]) for entry in entries]


def _first_match_per_event(matches: DataFrame) -> DataFrame:
    return matches.groupBy("event_id").agg(F.min("rule_id").alias("rule_id"))


def _with_rule_labels(first_matches_df: DataFrame, entries: Sequence[Row]) -> DataFrame:
    labels = {
        entry.id: {"rule_name": entry.name, "severity": entry.severity}
        for entry in entries
    }
    labels_schema = "map<string, struct<rule_name: string, severity: int>>"
    label = from_json(lit(json.dumps(labels)), labels_schema)[
        col("rule_id").cast("string")
    ]
    return first_matches_df.withColumn("label", label).select(
        "event_id", "rule_id", "label.*"
    )
