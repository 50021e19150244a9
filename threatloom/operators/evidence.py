"""Event correlation: activity before a finding, and actions after a suspected account takeover."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    inline,
    lead,
    least,
    lit,
    pmod,
    sort_array,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from threatloom.operators.frames import union_all
from threatloom.operators.joins import skew_aware_join
from threatloom.operators.ranges import summarize_ranges
from threatloom.operators.trailing import TrailingWindow
from threatloom.scratch import checkpoint, spool

# Post-compromise event types, and local or placeholder IPs that do not identify who logged in.
ACTION_TYPES = (
    "privilege_op",
    "process_created",
    "account_change",
    "scheduled_task",
    "service_install",
    "log_cleared",
)
LOCAL_ADDRESSES = ("-", "127.0.0.1", "::1")

_FAILURE_EVENT_TYPES = ("auth_failure", "brute_force")
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def finding_context(
    findings: DataFrame, events: DataFrame, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Summarise the source IP's activity in the `lookback` window before each finding's event.

    The window includes the event's timestamp and excludes events exactly `lookback` older.
    Findings without a matching event are dropped. If the event has no source IP or timestamp, the
    context is empty.
    """
    window_micros = lookback // timedelta(microseconds=1)
    event_micros = unix_micros("timestamp")
    finding_events = checkpoint(
        findings.select(col("id").alias("anomaly_id"), "event_id")
        .join(
            events.select(col("id").alias("event_id"), "src_ip", "timestamp"),
            "event_id",
        )
        .withColumn("moment", event_micros)
    )
    valid_events = events.dropna(subset=["src_ip", "timestamp"]).withColumn(
        "at", event_micros
    )
    is_logon = col("event_type").isin("auth_failure", "auth_success")
    kind = when(is_logon, col("event_type")).otherwise("other").alias("kind")
    points = union_all(
        [
            valid_events.select("src_ip", "at", kind, "source", "severity"),
            _build_user_window_boundaries(valid_events, window_micros),
        ]
    )

    # Each IP has only a few combinations of these columns, and each is a separate time series.
    category_columns = ("kind", "source", "severity")
    series_keys = points.groupBy("src_ip").agg(
        collect_set(struct(*category_columns)).alias("lines")
    )
    is_event = ~col("kind").isin("user_arrives", "user_leaves")
    window_ends = finding_events.select("src_ip", "moment").dropna().distinct()
    ranges = (
        skew_aware_join(window_ends, series_keys, ["src_ip"], "moment")
        .select("*", inline("lines"))
        .withColumn(
            "after", when(is_event, col("moment") - window_micros).otherwise(_LOWEST)
        )
        .withColumn("through", col("moment"))
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    def count_kind(name: str) -> Column:
        return count_where(col("kind") == name)

    contexts = (
        summarize_ranges(points, ranges, ["src_ip", *category_columns], "moment")
        .groupBy("src_ip", "moment")
        .agg(
            count_where(is_event).alias("related_events"),
            count_kind("auth_failure").alias("auth_failures"),
            count_kind("auth_success").alias("logins"),
            (count_kind("user_arrives") - count_kind("user_leaves")).alias("users"),
            array_join(sort_array(collect_set("source")), ",").alias("sources"),
            F.max("severity").alias("max_severity"),
            timestamp_micros(F.min(when(is_event, col("first")))).alias("first_seen"),
        )
    )
    count_columns = ("related_events", "auth_failures", "logins", "users")
    return (
        skew_aware_join(
            finding_events, contexts, ["src_ip", "moment"], "anomaly_id", "left"
        )
        .fillna({**dict.fromkeys(count_columns, 0), "sources": ""})
        .select("anomaly_id", "event_id", "src_ip", "timestamp", *contexts.columns[2:])
    )


def find_takeover_chains(
    events: DataFrame, min_failures: int = 3, window: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find logins after repeated failures from the same IP, and summarise the actions that follow.

    `events` are unified events with a `machine` column; each source is processed independently.
    A login qualifies if at least `min_failures` failures occurred less than `window` before it.
    Its actions are those of the same user on the same machine less than `window` after it, and
    `chain` lists their event types in order of first occurrence.
    """
    event_type = col("event_type")
    account_keys = ["source", "machine", "user"]
    category_columns = ["event_type", "severity"]
    relevant_events = spool(
        events.filter(
            event_type.isin("auth_success", *_FAILURE_EVENT_TYPES, *ACTION_TYPES)
        )
        .dropna(subset="timestamp")
        .select(
            "source",
            "record_id",
            "timestamp",
            "machine",
            "user",
            "src_ip",
            *category_columns
        )
    )
    is_action = event_type.isin(*ACTION_TYPES)
    login_attempts = relevant_events.filter(
        ~is_action & ~col("src_ip").isin(*LOCAL_ADDRESSES)
    )
    failure_window = TrailingWindow(
        ("source", "src_ip"), "record_id", window, "recent_failures"
    )
    logins = checkpoint(
        failure_window.count_before_others(
            login_attempts, event_type.isin(*_FAILURE_EVENT_TYPES)
        )
        .filter(col("recent_failures") >= min_failures)
        .drop("event_type", "severity")
    )

    def build_sort_key(offset_micros: int, record_id: Column) -> Column:
        time_micros = unix_micros("timestamp") + offset_micros
        return struct(time_micros.alias("time"), record_id.alias("id"))

    actions = relevant_events.filter(is_action).dropna(subset=account_keys)
    actions = actions.withColumn("at", build_sort_key(0, col("record_id")))
    series_keys = actions.groupBy(*account_keys).agg(
        collect_set(struct(*category_columns)).alias("lines")
    )
    ranges = (
        skew_aware_join(logins, series_keys, account_keys, "record_id")
        .select("*", inline("lines"))
        .withColumn("after", build_sort_key(0, col("record_id")))
        .withColumn(
            "through",
            build_sort_key(window // timedelta(microseconds=1) - 1, lit(_HIGHEST)),
        )
    )
    ordered_types = sort_array(collect_list(struct("first", "event_type")))[
        "event_type"
    ]
    action_summaries = (
        summarize_ranges(
            actions, ranges, [*account_keys, *category_columns], "record_id"
        )
        .groupBy("source", "record_id")
        .agg(
            F.sum("n").alias("actions"),
            F.max("severity").alias("max_severity"),
            timestamp_micros(F.max("last.time")).alias("last_action_at"),
            array_join(array_distinct(ordered_types), ">").alias("chain"),
        )
    )
    chains = logins.join(action_summaries, ["source", "record_id"], "left")
    return chains.fillna({"actions": 0, "chain": ""})


def _build_user_window_boundaries(events: DataFrame, window_micros: int) -> DataFrame:
    """Return the times at which each user enters and leaves an IP's trailing window.

    Events are grouped into window-sized time buckets, so a user's events in one bucket form one
    continuous interval. Each interval is clipped at the start of the next to avoid double counting.
    """
    intervals = (
        events.dropna(subset="user")
        .groupBy("src_ip", "user", col("at") - pmod("at", lit(window_micros)))
        .agg(
            F.min("at").alias("arrives"), (F.max("at") + window_micros).alias("expires")
        )
    )
    next_start = lead("arrives").over(
        Window.partitionBy("src_ip", "user").orderBy("arrives")
    )
    boundaries = stack(
        lit(2), lit("user_arrives"), "arrives", lit("user_leaves"), "leaves"
    )
    clipped_intervals = intervals.withColumn("leaves", least("expires", next_start))
    return clipped_intervals.select("src_ip", boundaries.alias("kind", "at"))
