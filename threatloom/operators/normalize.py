"""Normalize the three raw sources into the unified event schema.

Normalization has two stages. The `*_events` functions are stateless, row-level transformations,
so they also work on streams. `with_context` then adds the context that depends on other records:
recent failure counts per IP and the anomaly hints derived from failures.

Column expressions are cached because building them takes thousands of JVM calls.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, coalesce, col, isnotnull, lit

from threatloom import schemas
from threatloom.functions import cells, clock
from threatloom.functions.attacks import BRUTE_FORCE_FAILURES, FAILURE_WINDOW
from threatloom.functions.columns import any_of, first_match, lookup
from threatloom.functions.text import non_empty
from threatloom.operators import auth_attacks, auth_kinds, flows, syslog, windows
from threatloom.operators.frames import empty_frame, union_all, with_missing_columns
from threatloom.operators.joins import skew_aware_join
from threatloom.operators.trailing import TrailingWindow
from threatloom.parallel import run_concurrently
from threatloom.scratch import spool

# Raw event types that count toward an IP's failure count, by source.
_FAILURE_TYPES_BY_SOURCE = {
    "linux": auth_kinds.FAILURE_KINDS,
    "network": flows.FAILURE_LABELS,
    "windows": tuple(
        f"{windows.RAW_TYPE_PREFIX}{code}" for code in windows.FAILURE_CODES
    ),
}
_RECENT_FAILURES_WINDOW = TrailingWindow(
    ("src_ip", "source"), "record_id", FAILURE_WINDOW, "failed_last_5min"
)

CONTEXT_COLUMNS = ("failed_last_5min", "is_anomaly_hint")


def time_order() -> list[Column]:
    """Return the sort columns that define a total order over unified events."""
    return [asc_nulls_last("timestamp"), asc("source"), asc("record_id")]


@cache
def kind_rating() -> dict[str, Column]:
    """Return the unified columns derived from a parsed log line's kind and timestamp."""
    kind = col("kind")
    message_kinds = auth_kinds.MESSAGE_KINDS
    severity = lookup(kind, {k.name: k.severity for k in message_kinds}, schemas.INFO)
    escalate_at_night = kind.isin(*auth_kinds.NIGHT_SENSITIVE_KINDS) & clock.is_night(
        col("timestamp")
    )
    return {
        "raw_event_type": kind,
        "event_type": lookup(
            kind, {k.name: k.event_type for k in message_kinds}, auth_kinds.UNKNOWN_KIND
        ),
        "severity": severity + escalate_at_night.cast(schemas.INT),
        "is_anomaly_hint": kind.isin(*auth_kinds.HINT_KINDS),
    }


@cache
def _calendar_columns() -> dict[str, Column]:
    return clock.time_features(col("timestamp"))


def _to_unified_schema(
    df: DataFrame, source: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Add the unified columns missing from a source and select them in schema order."""
    existing_columns = df.columns
    zero_defaults = {
        name: lit(0).cast(schemas.UNIFIED_EVENTS[name].dataType)
        for name in ("failed_last_5min", "bytes_total", "duration_sec")
        if name not in existing_columns
    }
    filled_df = df.withColumns(
        {"source": lit(source), **_calendar_columns(), **zero_defaults}
    )
    return with_missing_columns(filled_df, schemas.EVENTS_WITH_RECORD_ID).select(
        *schemas.EVENTS_WITH_RECORD_ID.names, *keep
    )


def linux_events(
    lines_df: DataFrame,
    year: int | None = None,
    fields: tuple[str, ...] = ("user", "ip", "port", "command"),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Convert each parseable log line to a unified event without context.

    Callers that only need counts can skip work by passing fewer `fields`; omitted ones are null.
    `keep` lists header columns to pass through.
    """
    parsed_df = syslog.parse_auth_log(lines_df, year, fields=fields)
    renames = {
        "line_id": "record_id",
        "ip": "src_ip",
        "port": "src_port",
        "command": "extra",
    }
    return _to_unified_schema(
        parsed_df.withColumns(kind_rating()).withColumnsRenamed(renames), "linux", keep
    )


@cache
def _flow_columns() -> dict[str, Column]:
    return {
        "timestamp": cells.day_first_or_iso_time(col("timestamp")),
        "src_ip": non_empty(col("src_ip")),
        "dst_ip": non_empty(col("dst_ip")),
        "src_port": cells.whole_number(col("src_port")),
        "dst_port": cells.whole_number(col("dst_port")),
        "extra": flows.format_route(),
        **flows.classify_label(col("label")),
        **flows.volume_columns(),
    }


def _flow_events(aligned_df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return _to_unified_schema(aligned_df.withColumns(_flow_columns()), "network", keep)


def network_events(records_df: DataFrame) -> DataFrame:
    """Convert each string-typed flow record to a unified event without context."""
    return _flow_events(
        flows.align_columns(records_df).withColumnRenamed("row_id", "record_id")
    )


def network_events_from_lines(lines_df: DataFrame) -> DataFrame:
    """Like `network_events`, for raw lines of files with differing headers. Keeps `file_name`."""
    aligned_df = flows.align_lines(lines_df).withColumnRenamed("line_id", "record_id")
    return _flow_events(aligned_df, keep=("file_name",))


@cache
def _windows_columns() -> dict[str, Column]:
    return {
        **windows.classify_event_code(windows.event_code()),
        "extra": coalesce("process_name", "logon_type_name", lit("")),
    }


def windows_events(records_df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Convert each string-typed Security log record to a unified event without context."""
    classified_df = windows.cast_records(records_df).withColumns(_windows_columns())
    renames = {"row_id": "record_id", "source_ip": "src_ip", "port": "src_port"}
    return _to_unified_schema(
        classified_df.withColumnsRenamed(renames), "windows", keep
    )


def machine_events(
    lines_df: DataFrame, records_df: DataFrame, year: int | None = None
) -> DataFrame:
    """Return Linux and Windows events without context, with the logging host in `machine`."""
    linux_df = linux_events(lines_df, year, keep=("host",)).withColumnRenamed(
        "host", "machine"
    )
    windows_df = windows_events(records_df, ("computer",)).withColumnRenamed(
        "computer", "machine"
    )
    return union_all([linux_df, windows_df])


def build_unified_events(
    auth_lines: DataFrame | None = None,
    flow_records: DataFrame | None = None,
    windows_records: DataFrame | None = None,
    year: int | None = None,
) -> DataFrame:
    """Union the given sources as unified events without context. At least one is required."""
    source_dfs = []
    if auth_lines is not None:
        source_dfs.append(linux_events(auth_lines, year))
    if flow_records is not None:
        source_dfs.append(network_events(flow_records))
    if windows_records is not None:
        source_dfs.append(windows_events(windows_records))
    return union_all(source_dfs)


def _matches_raw_event_types(source: str, raw_event_types: tuple[str, ...]) -> Column:
    return (col("source") == source) & col("raw_event_type").isin(*raw_event_types)


@cache
def _is_failure() -> Column:
    is_failure_type = any_of(
        _matches_raw_event_types(*entry) for entry in _FAILURE_TYPES_BY_SOURCE.items()
    )
    return is_failure_type & isnotnull("src_ip") & isnotnull("timestamp")


def _with_failure_counts(events_df: DataFrame) -> DataFrame:
    return _RECENT_FAILURES_WINDOW.count_where(events_df, _is_failure()).select(
        *events_df.columns
    )


def _with_burst_hints(failures_df: DataFrame) -> DataFrame:
    in_burst = (col("source") == "linux") & (
        col("failed_last_5min") >= BRUTE_FORCE_FAILURES
    )
    return failures_df.withColumn("is_anomaly_hint", col("is_anomaly_hint") | in_burst)


def _with_suspect_login_hints(
    logins_df: DataFrame, failures_df: DataFrame
) -> DataFrame:
    linux_df = union_all([logins_df, failures_df.filter(col("source") == "linux")])
    attempts_df = linux_df.select(
        col("raw_event_type").alias("kind"), col("src_ip").alias("ip")
    )
    suspect_ips_df = (
        auth_attacks.count_attempts_per_ip(attempts_df)
        .filter(col("failures") >= auth_attacks.SUSPECT_LOGIN_FAILURES)
        .select(col("ip").alias("src_ip"), lit(True).alias("suspect"))
    )
    joined_df = skew_aware_join(
        logins_df, suspect_ips_df, ["src_ip"], "record_id", "left"
    )
    return joined_df.withColumn(
        "is_anomaly_hint", coalesce("suspect", "is_anomaly_hint")
    )


def with_context(events_df: DataFrame) -> DataFrame:
    """Add recent failure counts per IP and source, and update the Linux anomaly hints.

    A Linux event also gets a hint if it is part of a brute-force burst or is a login from an IP
    with repeated failures. Events are parsed once and written out partitioned by role, so each
    step reads only its own partition. Most events are neither failures nor logins and are not
    shuffled.
    """
    role_cases = [
        (_is_failure(), "failure"),
        (_matches_raw_event_types("linux", (auth_kinds.LOGIN_KIND,)), "login"),
    ]
    partitioned_df = spool(
        events_df.withColumn("role", first_match(role_cases, "other")), "role"
    )
    failures_df, logins_df, others_df = (
        partitioned_df.filter(col("role") == role).drop("role")
        for role in ("failure", "login", "other")
    )
    enriched_dfs = run_concurrently(
        events_df.sparkSession,
        lambda: _with_burst_hints(_RECENT_FAILURES_WINDOW.count(failures_df)),
        lambda: _with_suspect_login_hints(logins_df, failures_df),
    )
    return union_all(df.select(*events_df.columns) for df in (*enriched_dfs, others_df))


def normalize_linux(lines_df: DataFrame, year: int | None = None) -> DataFrame:
    """Normalize authentication log lines into unified events with context."""
    return with_context(linux_events(lines_df, year))


def normalize_network(records_df: DataFrame) -> DataFrame:
    """Normalize flow records into unified events with context."""
    return _with_failure_counts(network_events(records_df))


def normalize_windows(records_df: DataFrame) -> DataFrame:
    """Normalize Windows Security log records into unified events with context."""
    return _with_failure_counts(windows_events(records_df))


def normalize_sources(
    spark: SparkSession,
    auth_lines: DataFrame | None = None,
    flow_records: DataFrame | None = None,
    windows_records: DataFrame | None = None,
    year: int | None = None,
) -> DataFrame:
    """Normalize any subset of the sources into unified events with context.

    The output is unordered. Duplicates and records without a timestamp are retained.
    """
    if auth_lines is None and flow_records is None and windows_records is None:
        return empty_frame(spark, schemas.EVENTS_WITH_RECORD_ID)
    return with_context(
        build_unified_events(auth_lines, flow_records, windows_records, year)
    )
