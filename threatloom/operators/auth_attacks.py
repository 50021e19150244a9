"""Attack detection on parsed authentication logs (the output of `syslog.parse_auth_log`)."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    min_by,
    struct,
    zeroifnull,
)

from threatloom.functions import clock
from threatloom.functions.attacks import BRUTE_FORCE_FAILURES, FAILURE_WINDOW
from threatloom.operators.auth_kinds import FAILURE_KINDS, LOGIN_KIND, PRIVILEGE_KINDS
from threatloom.operators.frames import union_all, with_totals
from threatloom.operators.joins import skew_aware_join
from threatloom.operators.ordering import top
from threatloom.operators.trailing import TrailingWindow
from threatloom.scratch import checkpoint, spool

# Minimum number of failures from an IP for its logins to be flagged as suspicious.
SUSPECT_LOGIN_FAILURES = 3

RECENT_FAILURES_WINDOW = TrailingWindow(
    ("ip",), "line_id", FAILURE_WINDOW, "failed_last_5min"
)


def is_failure() -> Column:
    """Return a predicate matching failed login and privilege escalation attempts."""
    return col("kind").isin(*FAILURE_KINDS)


def is_privilege_op() -> Column:
    """Return a predicate matching sudo and su events."""
    return col("kind").isin(*PRIVILEGE_KINDS)


def _is_login() -> Column:
    return col("kind") == LOGIN_KIND


def filter_failures_with_ip(parsed: DataFrame) -> DataFrame:
    """Return the failed attempts that have a non-null IP."""
    return parsed.filter(is_failure() & isnotnull("ip"))


def with_failure_counts(
    parsed: DataFrame, threshold: int = BRUTE_FORCE_FAILURES
) -> DataFrame:
    """Add `is_failure`, `failed_last_5min` and `brute_force_flag`.

    Only failures with an IP get a count. All other rows get 0, even during an attack.
    """
    return _with_failure_counts(checkpoint(parsed), threshold)


def _with_failure_counts(parsed: DataFrame, threshold: int) -> DataFrame:
    flagged_df = parsed.withColumn("is_failure", is_failure())
    counts_df = RECENT_FAILURES_WINDOW.count_where(flagged_df, col("is_failure"))
    return counts_df.withColumn(
        "brute_force_flag", col("failed_last_5min") >= threshold
    )


def brute_force_candidates(
    parsed: DataFrame, threshold: int = BRUTE_FORCE_FAILURES
) -> DataFrame:
    """Return the first failure per IP at which its five-minute count reaches `threshold`."""
    failures_df = filter_failures_with_ip(parsed).select(
        "ip", "line_id", "timestamp", "user", "kind"
    )
    failure_details = struct("line_id", "timestamp", "user", "kind", "failed_last_5min")
    return (
        RECENT_FAILURES_WINDOW.count(checkpoint(failures_df))
        # The count increases by at most one per row, so it cannot skip past the threshold.
        .filter(col("failed_last_5min") == threshold)
        .groupBy("ip")
        .agg(min_by(failure_details, struct("timestamp", "line_id")).alias("crossing"))
        .select("ip", "crossing.*")
    )


def flag_logins_after_failures(
    parsed: DataFrame,
    lookback: timedelta | None = None,
    threshold: int = SUSPECT_LOGIN_FAILURES,
) -> DataFrame:
    """Return accepted SSH logins with their IP's `failures` count and a `success_after_fail` flag.

    Without `lookback`, all failures in the input are counted, including those after the login.
    With it, only failures in the lookback window before the login are counted.
    """
    attempts_df = checkpoint(
        parsed.filter((is_failure() | _is_login()) & isnotnull("ip"))
    )
    if lookback is None:
        logins_df = _logins_with_total_failures(attempts_df)
    else:
        window = TrailingWindow(("ip",), "line_id", lookback, "failures")
        logins_df = window.count_before_others(attempts_df, is_failure())
    return logins_df.withColumn("success_after_fail", col("failures") >= threshold)


def count_attempts_per_ip(parsed: DataFrame) -> DataFrame:
    """Count `failures` and `logins` per IP, keeping only IPs that have both."""
    return (
        parsed.filter((is_failure() | _is_login()) & isnotnull("ip"))
        .groupBy("ip")
        .agg(
            count_if(is_failure()).alias("failures"),
            count_if(_is_login()).alias("logins"),
        )
        .filter((col("failures") > 0) & (col("logins") > 0))
    )


def _logins_with_total_failures(parsed: DataFrame) -> DataFrame:
    failures_df = count_attempts_per_ip(parsed).drop("logins")
    logins_df = skew_aware_join(
        parsed.filter(_is_login()), failures_df, ["ip"], "line_id", "left"
    )
    return logins_df.select(*parsed.columns, "failures").fillna(0, "failures")


def with_features(parsed: DataFrame) -> DataFrame:
    """Add calendar features and the failure, privilege, brute-force and suspicious-login flags."""
    parsed = spool(parsed)
    logins_df = _logins_with_total_failures(parsed).withColumns(
        {
            "is_failure": lit(False),
            "failed_last_5min": lit(0),
            "brute_force_flag": lit(False),
            "success_after_fail": col("failures") >= SUSPECT_LOGIN_FAILURES,
        }
    )
    non_logins_df = _with_failure_counts(
        parsed.filter(~_is_login()), BRUTE_FORCE_FAILURES
    )
    timestamp = col("timestamp")
    return union_all(
        [non_logins_df.withColumn("success_after_fail", lit(False)), logins_df]
    ).select(
        *parsed.columns,
        clock.hour_of_day(timestamp).alias("hour_of_day"),
        clock.is_night(timestamp).alias("is_night"),
        clock.is_weekend(timestamp).alias("is_weekend"),
        "is_failure",
        is_privilege_op().alias("is_privilege_op"),
        "failed_last_5min",
        "brute_force_flag",
        "success_after_fail",
    )


def top_offending_ips(parsed: DataFrame, limit: int = 10) -> DataFrame:
    """Return the IPs with the most failed attempts."""
    counts_df = (
        filter_failures_with_ip(parsed)
        .groupBy("ip")
        .agg(count("*").alias("failed_attempts"))
    )
    return top(counts_df, [desc("failed_attempts"), "ip"], limit)


def privilege_escalations(parsed: DataFrame, night_only: bool = False) -> DataFrame:
    """Return sudo and su events sorted by timestamp, with an `is_night` flag."""
    privilege_ops_df = parsed.filter(is_privilege_op()).select(
        "line_id",
        "timestamp",
        "host",
        "process",
        "kind",
        "user",
        "target_user",
        "command",
        clock.is_night(col("timestamp")).alias("is_night"),
    )
    # Checkpoint first: the sort samples its input, which would parse the log a second time.
    result_df = checkpoint(
        privilege_ops_df.filter("is_night") if night_only else privilege_ops_df
    )
    return result_df.orderBy("timestamp", "line_id")


def summarize(parsed: DataFrame) -> DataFrame:
    """Count events per kind, adding log-wide totals, attack metrics and time range to each row."""
    parsed = spool(parsed.select("line_id", "timestamp", "kind", "ip", "user"))
    kind_counts_df = parsed.groupBy("kind").agg(count("*").alias("n"))

    def count_distinct(df: DataFrame, column: str) -> Column:
        return df.agg(F.count_distinct(column)).scalar()

    failure_counts_df = RECENT_FAILURES_WINDOW.count(
        filter_failures_with_ip(parsed).drop("kind", "user")
    )
    brute_force_df = failure_counts_df.filter(
        col("failed_last_5min") >= BRUTE_FORCE_FAILURES
    )
    suspect_ips_df = count_attempts_per_ip(parsed).filter(
        col("failures") >= SUSPECT_LOGIN_FAILURES
    )
    is_night_privilege_op = is_privilege_op() & clock.is_night(col("timestamp"))
    totals_df = parsed.agg(
        count("*").alias("total_events"),
        count_if(is_night_privilege_op).alias("night_privilege_ops"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
    )
    return with_totals(kind_counts_df, totals_df).select(
        "kind",
        "n",
        "total_events",
        count_distinct(parsed, "ip").alias("unique_ips"),
        count_distinct(parsed, "user").alias("unique_users"),
        count_distinct(brute_force_df, "ip").alias("brute_force_ips"),
        "night_privilege_ops",
        zeroifnull(suspect_ips_df.agg(F.sum("logins")).scalar()).alias(
            "successes_after_fail"
        ),
        "first_event",
        "last_event",
    )
