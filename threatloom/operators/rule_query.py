"""Validate, optimize and execute rule queries with Spark SQL.

Rules run in an isolated session that exposes the events view and none of the caller's views. It
always enables ANSI SQL and skew join optimization, regardless of the caller's configuration.
"""

import re
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from threatloom.operators.default_rules import (
    CROSS_SOURCE_RULE,
    filter_cross_source_events,
)
from threatloom.operators.frames import empty_frame, bind_to_session, union_all
from threatloom.schemas import LONG, build_schema

MATCH_SCHEMA = build_schema(event_id=LONG, rule_id=LONG)

_SESSION_CONFIG = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
    "spark.sql.debug.maxToStringFields": "1000000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_COMMENT = r"--(?:\\\n|[^\r\n])*+|/\*(?>.*?\*/)"
_QUOTED = r"""\br'[^']*+'|'(?:\\.|[^'\\])*+'|"[^"]*+"|`[^`]*+`"""
_COMMENT_OR_SEMICOLON = re.compile(rf"{_QUOTED}|({_COMMENT}|;)", re.I | re.S)
_SUBQUERY = re.compile(
    rf"{_QUOTED}|{_COMMENT}|(\((?:\s|{_COMMENT})*+select\b)", re.I | re.S
)
_NESTED_COMMENT = re.compile(r"/\*(?:(?!\*/).)*?/\*", re.S)
_SELECT_FROM_EVENTS = re.compile(
    r"\s*select\b(.+?)\bfrom\s+events(?:\s+(?:as\s+)?(?!where\b)(\w+))?(?:\s+where\b(.+)|\s*)",
    re.I | re.S,
)
_TABLE_REFERENCE_KEYWORDS = re.compile(r"\b(?:select|from|table)\b", re.I)

# A query can execute external code via TRANSFORM ... USING or reflection, possibly under a name
# built with IDENTIFIER. A keyword match alone does not reject a rule; it triggers a plan check.
_CODE_EXECUTION_KEYWORDS = re.compile(r"using|reflect|java_method|identifier", re.I)
_CODE_EXECUTION_IN_PLAN = re.compile(
    r"ScriptTransformation|(?:reflect|java_method)\(", re.I
)
# Catalog tables and views appear in the plan under their qualified names.
_CATALOG_READ_IN_PLAN = re.compile(
    r"^[ :+-]*SubqueryAlias (?:`[^`]*`|[^`\s.])+\.", re.M
)


class RuleError(ValueError):
    """Raised when a rule's query fails validation."""


@dataclass(frozen=True)
class RowLevelRule:
    """A rule evaluated per row. `event_id` is SQL that returns the ID on a match, else null."""

    alias: str
    event_id: str


@dataclass(frozen=True)
class CrossSourceJoin:
    """Marker for the unmodified cross-source rule, which runs through a dedicated operator."""


Rule = RowLevelRule | CrossSourceJoin | DataFrame


class RuleSession:
    """Binds rule queries to an events DataFrame and combines their results."""

    def __init__(self, events: DataFrame):
        caller_session = events.sparkSession
        self.spark = caller_session.newSession()
        initial_conf = self.spark.conf.getAll
        for name, value in (caller_session.conf.getAll | _SESSION_CONFIG).items():
            if initial_conf.get(name) != value and caller_session.conf.isModifiable(
                name
            ):
                self.spark.conf.set(name, value)
        self._events = bind_to_session(self.spark, events)
        self._events.createTempView("events")

    def bind(self, query: str | None) -> Rule:
        """Validate and bind a rule without reading any events.

        Raises unless `query` is a single query that reads only the events view.
        """
        query = (query or "").strip()
        if not query:
            raise RuleError("the rule has no text")
        if query.rstrip("; ") == CROSS_SOURCE_RULE.query:
            return CrossSourceJoin()
        try:
            result_df = self._query(query)
        except AnalysisException:
            if "is_anomaly_hint" not in query.lower():
                raise
            numeric_session = self._with_numeric_hint
            return numeric_session._event_ids(query, numeric_session._query(query))
        return self._as_row_test(query, result_df) or self._event_ids(query, result_df)

    def matches(self, rules: Mapping[int, Rule]) -> DataFrame:
        """Return an `event_id` and `rule_id` for each match. Row-level rules share one scan."""
        match_dfs = [empty_frame(self.spark, MATCH_SCHEMA)]
        if row_rules := {
            id_: rule for id_, rule in rules.items() if isinstance(rule, RowLevelRule)
        }:
            match_dfs.append(self._run_row_tests(row_rules))
        for rule_id, rule in rules.items():
            if isinstance(rule, CrossSourceJoin):
                rule = filter_cross_source_events(self._events).select(
                    col("id").alias("event_id")
                )
            if rule_id not in row_rules:
                match_dfs.append(rule.withColumn("rule_id", lit(rule_id).cast(LONG)))
        return union_all(match_dfs).filter(isnotnull("event_id"))

    @cached_property
    def _with_numeric_hint(self) -> "RuleSession":
        """A fallback session with `is_anomaly_hint` cast to int.

        The other flags are 0 or 1, so rules often treat this one as numeric too.
        """
        numeric_hint = col("is_anomaly_hint").cast("int")
        return RuleSession(self._events.withColumn("is_anomaly_hint", numeric_hint))

    def _query(self, query: str) -> DataFrame:
        # Spark executes commands eagerly. DESCRIBE QUERY rejects anything but a single query.
        self.spark.sql(f"DESCRIBE QUERY {query}")
        return self.spark.sql(query)

    def _event_ids(self, query: str, result_df: DataFrame) -> DataFrame:
        plan = self.spark.sql(f"EXPLAIN EXTENDED {query}").first()[0]
        if _CODE_EXECUTION_KEYWORDS.search(query) and _CODE_EXECUTION_IN_PLAN.search(
            plan
        ):
            raise RuleError("a rule may not run scripts or Java methods")
        if _CATALOG_READ_IN_PLAN.search(
            plan.partition("== Optimized")[0].partition("== Analyzed")[2]
        ):
            self._refuse_other_tables(query)
        if (hinted_query := _add_rebalance_hints(query)) != query:
            # Correlated subqueries do not support hints.
            with suppress(AnalysisException):
                result_df = self.spark.sql(hinted_query)
        ignored_columns = (
            f"ignored_{index}" for index in range(1, len(result_df.columns))
        )
        return result_df.toDF("event_id", *ignored_columns).select(
            col("event_id").cast(LONG)
        )

    def _refuse_other_tables(self, query: str) -> None:
        """Raise if the query reads any table other than events.

        The events may themselves come from a catalog, so the plan is checked with an empty view.
        """
        empty_session = RuleSession(empty_frame(self.spark, self._events.schema)).spark
        if _CATALOG_READ_IN_PLAN.search(
            empty_session.sql(f"EXPLAIN EXTENDED {query}").first()[0]
        ):
            raise RuleError("a rule may read no table but events")

    def _as_row_test(self, query: str, result_df: DataFrame) -> RowLevelRule | None:
        """Convert the query to a row-level rule, or return None if that is not possible.

        The projection and predicate are extracted with a regex, then verified by Spark.
        """
        select_match = _SELECT_FROM_EVENTS.fullmatch(
            _COMMENT_OR_SEMICOLON.sub(lambda m: " " if m[1] else m[0], query)
        )
        if select_match is None or _CODE_EXECUTION_KEYWORDS.search(query):
            return None
        projection = select_match[1]
        alias = select_match[2] or "events"
        predicate = select_match[3]
        if _TABLE_REFERENCE_KEYWORDS.search(
            _COMMENT_OR_SEMICOLON.sub(" ", f"{projection} {predicate}")
        ):
            return None
        source_sql = f"events AS {alias}" + (
            f" WHERE ({predicate})" if predicate else ""
        )
        try:
            if not self.spark.sql(
                f"SELECT {projection} FROM {source_sql}"
            ).sameSemantics(result_df):
                return None
            # Aggregates, windows and generators are not row-level, and Spark rejects them in WHERE.
            struct_sql = f"struct({projection})"
            probe_df = self.spark.sql(
                f"SELECT {struct_sql} FROM events AS {alias} WHERE isnull({struct_sql})"
            )
            id_field, *other_fields = probe_df.schema[0].dataType.names
            result_df.toDF(*map(str, range(len(result_df.columns)))).select(
                col("0").cast(LONG)
            )
        except AnalysisException:
            return None
        if not id_field.isidentifier() or id_field.lower() in map(
            str.lower, other_fields
        ):
            return None
        return RowLevelRule(
            alias,
            f"CASE WHEN ({predicate or 'true'}) THEN bigint({struct_sql}.`{id_field}`) END",
        )

    def _run_row_tests(self, rules: Mapping[int, RowLevelRule]) -> DataFrame:
        """Evaluate every rule on every event, so an earlier match cannot mask a rule's error."""
        scan_sql = "events"
        for alias in dict.fromkeys(rule.alias for rule in rules.values()):
            match_exprs = (
                f"{rule.event_id} AS `hit {id_}`"
                for id_, rule in rules.items()
                if rule.alias == alias
            )
            scan_sql = (
                f"(SELECT *, {', '.join(match_exprs)} FROM {scan_sql} AS {alias})"
            )
        stack_args = ", ".join(f"`hit {id_}`, {id_}L" for id_ in rules)
        stack_sql = f"stack({len(rules)}, {stack_args}) AS (event_id, rule_id)"
        return self.spark.sql(f"SELECT {stack_sql} FROM {scan_sql}")


def _add_rebalance_hints(query: str) -> str:
    """Add REBALANCE hints to the subqueries of an aggregating rule. Results are unaffected.

    Such a rule typically selects some IPs and joins them back to the events. Adaptive query
    execution (AQE) cannot split a skewed key in a join that directly follows an aggregate. A
    rebalance makes that possible, and also tells AQE whether the IP set is small enough to
    broadcast. Queries with nested comments are left unchanged because their quoting is harder to
    parse reliably.
    """
    if not re.search(r"\b(group|distinct)\b", query, re.I) or _NESTED_COMMENT.search(
        query
    ):
        return query
    return _SUBQUERY.sub(lambda m: m[0] + (" /*+ REBALANCE */ " if m[1] else ""), query)
