"""The seven built-in detection rules."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from threatloom.functions.columns import any_of, first_match, lookup
from threatloom.operators.frames import union_all
from threatloom.operators.joins import skew_aware_join
from threatloom.schemas import CRITICAL, HIGH, MEDIUM


@dataclass(frozen=True)
class DefaultRule:
    """A built-in detection rule.

    `condition` is a SQL predicate, used both in the rule catalogue and as a column expression.
    """

    name: str
    severity: int
    attack_pattern: str
    description: str
    condition: str

    @property
    def query(self) -> str:
        """The rule's SQL query, as listed in the catalogue."""
        return f"SELECT id FROM events WHERE {self.condition}"

    def label(self) -> Column:
        """Return a struct column of `rule_name` and `rule_severity`."""
        return struct(
            lit(self.name).alias("rule_name"), lit(self.severity).alias("rule_severity")
        )


# Rules that depend only on the event's own columns, in catalogue order.
SINGLE_EVENT_RULES = (
    DefaultRule(
        name="brute_force_ssh",
        severity=HIGH,
        attack_pattern="brute_force",
        description="Five or more failed logins from one address within five minutes",
        condition="event_type IN ('auth_failure', 'brute_force') AND failed_last_5min >= 5"
        " AND src_ip IS NOT NULL",
    ),
    DefaultRule(
        name="night_privilege_op",
        severity=HIGH,
        attack_pattern="privilege_escalation_night",
        description="Privileges were used at night",
        condition="event_type = 'privilege_op' AND is_night = 1",
    ),
    DefaultRule(
        name="audit_log_cleared",
        severity=CRITICAL,
        attack_pattern="log_tampering",
        description="The audit log was cleared",
        condition="event_type = 'log_cleared'",
    ),
    DefaultRule(
        name="new_account_created",
        severity=CRITICAL,
        attack_pattern="persistence_backdoor",
        description="An account was created on Linux or Windows",
        condition="event_type = 'account_change' AND raw_event_type IN ('useradd', 'EventID_4720')",
    ),
    DefaultRule(
        name="c2_beacon",
        severity=CRITICAL,
        attack_pattern="botnet_c2",
        description="The sensor tagged a flow as botnet traffic",
        condition="event_type = 'c2_beacon'",
    ),
    DefaultRule(
        name="data_exfiltration",
        severity=CRITICAL,
        attack_pattern="data_exfiltration",
        description="The sensor tagged a flow as data leaving the network",
        condition="event_type = 'exfiltration'",
    ),
)

CROSS_SOURCE_RULE = DefaultRule(
    name="cross_source_ip",
    severity=CRITICAL,
    attack_pattern="multi_vector_attack",
    description="One address is behind serious events in more than one kind of log",
    condition="severity >= 3 AND src_ip IN (SELECT src_ip FROM events WHERE severity >= 3"
    " GROUP BY src_ip HAVING min(source) <> max(source))",
)

DEFAULT_RULES = (*SINGLE_EVENT_RULES, CROSS_SOURCE_RULE)


def get_rule_attack_pattern(rule_name: Column) -> Column:
    """Map a rule name to its attack pattern, or to `unknown` for user-defined rules."""
    return lookup(
        rule_name, {rule.name: rule.attack_pattern for rule in DEFAULT_RULES}, "unknown"
    )


def is_severe_with_ip(min_severity: int = MEDIUM) -> Column:
    """Return whether an event has a source IP and at least `min_severity`. Never null."""
    return (
        isnotnull("src_ip") & isnotnull("severity") & (col("severity") >= min_severity)
    )


def _find_multi_source_ips(events: DataFrame) -> DataFrame:
    # Unlike a distinct count, comparing min and max needs one shuffle and constant state.
    is_multi_source = F.min("source") != F.max("source")
    ip_sources = (
        events.filter(is_severe_with_ip()).select("src_ip", "source").distinct()
    )
    return (
        ip_sources.groupBy("src_ip")
        .agg(is_multi_source.alias("cross_source"))
        .filter("cross_source")
    )


def filter_cross_source_events(events: DataFrame) -> DataFrame:
    """Return the events that match `CROSS_SOURCE_RULE`."""
    multi_source_ips = _find_multi_source_ips(events).select("src_ip")
    return skew_aware_join(
        events.filter(is_severe_with_ip()),
        multi_source_ips,
        ["src_ip"],
        "id",
        "left_semi",
    )


def _with_cross_source_flag(events: DataFrame) -> DataFrame:
    multi_source_ips = _find_multi_source_ips(events)
    severe_events = skew_aware_join(
        events.filter(is_severe_with_ip()), multi_source_ips, ["src_ip"], "id", "left"
    )
    return union_all([severe_events, events.filter(~is_severe_with_ip())])


def _build_rule_conditions() -> list[tuple[Column, DefaultRule]]:
    single_event_conditions = [
        (expr(rule.condition), rule) for rule in SINGLE_EVENT_RULES
    ]
    return [*single_event_conditions, (col("cross_source"), CROSS_SOURCE_RULE)]


def all_matches(events: DataFrame) -> DataFrame:
    """Return one row per event and matching default rule, so overlapping matches are kept."""
    matched_rules = array(
        *(when(condition, rule.label()) for condition, rule in _build_rule_conditions())
    )
    return (
        _with_cross_source_flag(events)
        .select(col("id").alias("event_id"), inline(matched_rules), "source", "src_ip")
        .filter(isnotnull("rule_name"))
    )


def with_rule_match_flag(events: DataFrame) -> DataFrame:
    """Add `matches_rule`: whether the event matches at least one default rule."""
    matches_rule = coalesce(
        any_of(condition for condition, _ in _build_rule_conditions()), lit(False)
    )
    return (
        _with_cross_source_flag(events)
        .withColumn("matches_rule", matches_rule)
        .drop("cross_source")
    )


def single_event_alerts(events: DataFrame) -> DataFrame:
    """Return the events that match a single-event rule, each with its first matching rule.

    Supports streaming DataFrames.
    """
    first_rule = first_match(
        (expr(rule.condition), rule.label()) for rule in SINGLE_EVENT_RULES
    )
    return (
        events.withColumn("rule", first_rule)
        .filter(any_of(expr(rule.condition) for rule in SINGLE_EVENT_RULES))
        .select(
            col("id").alias("event_id"),
            "rule.*",
            "timestamp",
            "source",
            "src_ip",
            "user",
        )
    )
