"""Queries over Linux authentication logs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threatloom.operators import auth_attacks, event_reports, normalize, syslog
from threatloom.operators.auth_kinds import FAILURE_KINDS, LOGIN_KIND, PRIVILEGE_KINDS
from threatloom.queries.inputs import LOG_YEAR, auth_lines


def parse_coverage(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Count parsed and skipped lines per log file."""
    return syslog.parse_coverage(auth_lines(spark, data_dir), year)


def auth_classify(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Return every parseable line with its kind and all fields extracted from its message."""
    return syslog.parse_auth_log(auth_lines(spark, data_dir), year).drop("message")


def auth_log_features(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Return the fully parsed log with calendar features, flags and attack indicators."""
    lines = syslog.with_raw_line(auth_lines(spark, data_dir))
    return auth_attacks.with_features(syslog.parse_auth_log(lines, year))


def _parse_and_select(
    lines: DataFrame,
    year: int,
    kinds: Sequence[str],
    fields: Sequence[str],
    header: Sequence[str] = ("host",),
) -> DataFrame:
    parsed = syslog.parse_auth_log(lines, year, kinds, fields)
    return parsed.select("line_id", "timestamp", *header, "kind", *fields)


def ssh_login_events(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Return SSH logins, failed passwords, invalid users and rejected attempts."""
    rejection_kinds = (
        "ssh_failed_password",
        "ssh_invalid_user",
        "ssh_max_attempts",
        "ssh_not_allowed",
    )
    fields = ("user", "ip", "port", "method", "reason")
    return _parse_and_select(
        auth_lines(spark, data_dir), year, (LOGIN_KIND, *rejection_kinds), fields
    )


def ssh_connection_events(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Return SSH disconnects and session open/close events."""
    kinds = ("ssh_disconnected", "ssh_recv_disconnect", "ssh_session")
    fields = ("user", "ip", "port", "code", "reason", "action")
    return _parse_and_select(
        auth_lines(spark, data_dir), year, kinds, fields, header=("host", "pid")
    )


def sudo_events(spark: SparkSession, data_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """Return sudo commands, authentication failures and sessions, with user and target user."""
    kinds = ("sudo_command", "sudo_auth_failure", "sudo_session")
    fields = ("user", "target_user", "tty", "pwd", "command", "action", "ruser")
    return _parse_and_select(auth_lines(spark, data_dir), year, kinds, fields)


def su_pam_events(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Return su attempts and PAM authentication failures, unknown users and lockout tallies."""
    kinds = (
        "su_success",
        "su_failed",
        "pam_auth_failure",
        "pam_unknown_user",
        "pam_tally",
    )
    fields = ("user", "target_user", "service", "ip", "uid", "tally")
    return _parse_and_select(auth_lines(spark, data_dir), year, kinds, fields)


def account_events(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Return account creation, deletion and modification events."""
    kinds = ("useradd", "userdel", "usermod")
    return _parse_and_select(
        auth_lines(spark, data_dir), year, kinds, ("user", "uid", "gid")
    )


def cron_logind_events(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Return cron and logind session events."""
    kinds = ("cron_session", "logind_new_session", "logind_removed_session")
    return _parse_and_select(
        auth_lines(spark, data_dir), year, kinds, ("user", "action", "session_id")
    )


def linux_severity(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Return each line's event type and severity (higher for logins and privilege use at night)."""
    return normalize.linux_events(auth_lines(spark, data_dir), year, fields=()).select(
        col("record_id").alias("line_id"),
        col("raw_event_type").alias("kind"),
        "is_night",
        "event_type",
        "severity",
    )


def auth_failures_5min(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Return each line with its IP's rolling five-minute failure count and a brute-force flag."""
    parsed = syslog.parse_auth_log(auth_lines(spark, data_dir), year, fields=["ip"])
    return auth_attacks.with_failure_counts(
        parsed.select("line_id", "timestamp", "kind", "ip")
    )


def brute_force_candidates(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Return the IPs that reached five failures in five minutes, and when each first did so."""
    parsed = syslog.parse_auth_log(
        auth_lines(spark, data_dir), year, FAILURE_KINDS, ["user", "ip"]
    )
    return auth_attacks.brute_force_candidates(parsed)


def _read_login_attempts(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    kinds = (LOGIN_KIND, *FAILURE_KINDS)
    return _parse_and_select(
        auth_lines(spark, data_dir), year, kinds, ("user", "ip"), header=()
    )


def success_after_fail(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Return SSH logins, flagged if their IP has at least three failures anywhere in the logs."""
    logins = auth_attacks.flag_logins_after_failures(
        _read_login_attempts(spark, data_dir, year)
    )
    return logins.withColumnRenamed("failures", "ip_failures").drop("kind")


def success_after_fail_last_hour(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Return SSH logins, flagged if their IP had at least three failures in the preceding hour."""
    attempts = _read_login_attempts(spark, data_dir, year)
    logins = auth_attacks.flag_logins_after_failures(
        attempts, lookback=timedelta(hours=1)
    )
    return logins.withColumnRenamed("failures", "recent_failures").drop("kind")


def top_offending_ips(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Return the ten IPs with the most failed logins."""
    parsed = syslog.parse_auth_log(
        auth_lines(spark, data_dir), year, FAILURE_KINDS, ["ip"]
    )
    return auth_attacks.top_offending_ips(parsed)


def privilege_escalations(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR, night_only: bool = False
) -> DataFrame:
    """Return all uses of sudo and su in chronological order, flagging those at night."""
    fields = ("user", "target_user", "command")
    parsed = syslog.parse_auth_log(
        auth_lines(spark, data_dir), year, PRIVILEGE_KINDS, fields
    )
    return auth_attacks.privilege_escalations(parsed, night_only)


def auth_summary(spark: SparkSession, data_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """Summarize the logs: event counts per kind, IPs, users, attack indicators and time range."""
    parsed = syslog.parse_auth_log(
        auth_lines(spark, data_dir), year, fields=["user", "ip"]
    )
    return auth_attacks.summarize(parsed)


def auth_log_profile(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Count events, failures and night events per hour of day and in total."""
    events = normalize.linux_events(auth_lines(spark, data_dir), year, fields=())
    return event_reports.hourly_profile(events)
