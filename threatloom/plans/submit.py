"""Validate analyst-submitted rules against the stored events and add them to the catalog."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, isnotnull, when, zeroifnull

from threatloom import schemas
from threatloom.operators import catalog
from threatloom.operators.frames import literal_frame
from threatloom.schemas import LONG, MEDIUM, STRING, build_schema
from threatloom.sources.store import Store

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = build_schema(name=STRING, status=STRING, rule_id=LONG, place=LONG)


class Submission(NamedTuple):
    name: str
    query: str
    severity: int = MEDIUM
    description: str | None = None


def submit_rules(store: Store, submissions: Sequence[Submission]) -> DataFrame:
    """Append valid rules in submission order and report each outcome. Existing rules are unchanged.

    Each submission gets a `status`: `duplicate` if its name already exists, `invalid` if its text
    is not a single query that runs successfully over all events, or `added` otherwise. Added rules
    also report their `rule_id`, `matches` (the number of matching events) and `hits` (the number of
    those events not matched by an earlier rule).
    """
    store.require()
    store.create_missing_tables()
    events = store.events.read()
    existing_names = {row.name for row in store.rules.read().select("name").collect()}
    candidate_rules = [
        Row(id=position, name=rule.name, query=rule.query)
        for position, rule in enumerate(submissions, 1)
        if rule.name not in existing_names
    ]
    matches, failures = catalog.run_rules(
        events, candidate_rules, catalog.distinct_matches
    )
    errors = {failure.rule_id: failure.error for failure in failures}

    first_id = store.rules.next_id()
    now = datetime.now(UTC)
    new_rules = []
    outcomes = []
    for position, rule in enumerate(submissions, 1):
        status = (
            "duplicate"
            if rule.name in existing_names
            else "invalid" if position in errors else "added"
        )
        rule_id = first_id + len(new_rules) if status == "added" else None
        outcomes.append(
            {"name": rule.name, "status": status, "rule_id": rule_id, "place": position}
        )
        if status == "added":
            existing_names.add(rule.name)
            new_rules.append(
                {**rule._asdict(), "id": rule_id, "active": 1, "created_at": now}
            )
        else:
            log.warning(
                "Turned away %s: %s",
                rule.name,
                errors.get(position, "the name is taken"),
            )
    if new_rules:
        store.rules.append(literal_frame(store.spark, new_rules, schemas.RULES))

    hits = catalog.run_catalog(events, store.rules.read()).hits
    match_counts = matches.groupBy(col("rule_id").alias("place")).agg(
        count("*").alias("matches")
    )
    count_cols = (
        when(isnotnull("rule_id"), zeroifnull(c)).alias(c) for c in ("matches", "hits")
    )
    return (
        literal_frame(store.spark, outcomes, _OUTCOME_SCHEMA)
        .join(match_counts, "place", "left")
        .join(hits.groupBy("rule_id").agg(count("*").alias("hits")), "rule_id", "left")
        .orderBy("place")
        .select("name", "status", "rule_id", *count_cols)
    )
