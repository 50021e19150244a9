"""Parse authentication log lines (`line_id`, `line`) into typed rows.

Every step is a narrow transformation that runs in the JVM, so it supports streaming and never
shuffles.
"""

from collections.abc import Collection, Sequence
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    contains,
    count,
    get,
    isnotnull,
    lit,
    regexp_replace,
    rlike,
    try_to_timestamp,
    when,
)

from threatloom.functions.columns import any_of, evaluate_once, first_match
from threatloom.functions.text import extract_groups, matches, non_empty, strip
from threatloom.operators import auth_kinds
from threatloom.operators.auth_kinds import FIELDS, MESSAGE_KINDS, MessageKind
from threatloom.schemas import LONG

# Mon D HH:MM:SS host process[pid]: message
_HEADER_PATTERN = (
    r"\s*+([A-Za-z]{3})\s++([0-9]{1,2})\s++([0-9]{2}:[0-9]{2}:[0-9]{2})\s++(\S++)\s++"
    r"([\p{L}0-9_.@-]++)(?:\[([0-9]++)\])?:\s++(.*\S)"
)
_HEADER_FIELDS = ("month", "day", "time", "host", "process", "pid", "message")


def _split_headers(lines: DataFrame, year: int | None) -> DataFrame:
    """Replace `line` with its header columns. The timestamp is null if the line is malformed."""
    year = year or datetime.now(UTC).year
    parts = extract_groups(col("line"), _HEADER_PATTERN, _HEADER_FIELDS, _HEADER_FIELDS)
    header = {name: get("_parts", index) for index, name in enumerate(_HEADER_FIELDS)}
    timestamp_str = concat_ws(
        " ", lit(f"{year:04d}"), header["month"], header["day"], header["time"]
    )
    timestamp = try_to_timestamp(
        concat(timestamp_str, lit("Z")), lit("yyyy MMM d HH:mm:ssX")
    )
    return (
        lines.withColumn("_parts", evaluate_once(parts))
        .withColumn("timestamp", evaluate_once(when(header["month"] != "", timestamp)))
        .withColumns(
            {
                "host": header["host"],
                "process": header["process"],
                "pid": non_empty(header["pid"]).try_cast(LONG),
                "message": header["message"],
            }
        )
        .drop("line", "_parts")
    )


def parse_headers(lines: DataFrame, year: int | None = None) -> DataFrame:
    """Split lines into `timestamp`, `host`, `process`, `pid` and `message`.

    Syslog timestamps have no year or time zone, so `year` defaults to the current year and times
    are parsed as UTC. Blank lines, comments, malformed lines and invalid dates are dropped.
    """
    return _split_headers(lines.drop("log_file"), year).filter(isnotnull("timestamp"))


def with_raw_line(lines: DataFrame) -> DataFrame:
    """Add the trimmed line as `raw_line`, which is preserved through parsing."""
    return lines.withColumn("raw_line", strip(col("line")))


def parse_coverage(lines: DataFrame, year: int | None = None) -> DataFrame:
    """Count the lines read, parsed and skipped for each `log_file`."""
    skipped_count = col("lines_read") - col("lines_parsed")
    return (
        _split_headers(lines.select("log_file", "line"), year)
        .groupBy("log_file")
        .agg(count("*").alias("lines_read"), count("timestamp").alias("lines_parsed"))
        .withColumns(
            {
                "lines_skipped": skipped_count,
                "skipped_pct": 100 * skipped_count / col("lines_read"),
            }
        )
    )


def parse_auth_log(
    lines: DataFrame,
    year: int | None = None,
    kinds: Collection[str] | None = None,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Parse each line into its header columns, its `kind` and the requested message `fields`.

    Unrecognised messages are kept with kind `unknown`. If `kinds` is given, only those kinds are
    returned, and lines that cannot match any of them are filtered out before parsing.
    """
    if kinds is not None and auth_kinds.UNKNOWN_KIND not in kinds:
        line = col("line")
        lines = lines.filter(
            any_of(
                _matches_prefilter(_get_kind_by_name(name), line, line)
                for name in kinds
            )
        )
    classified_df = parse_headers(lines, year).withColumn(
        "kind", evaluate_once(_classify_message())
    )
    if kinds is not None:
        classified_df = classified_df.filter(col("kind").isin(*kinds))
    return _extract_fields(
        classified_df,
        [k for k in MESSAGE_KINDS if kinds is None or k.name in kinds],
        fields,
    )


def _get_kind_by_name(name: str) -> MessageKind:
    for kind in MESSAGE_KINDS:
        if kind.name == name:
            return kind
    raise ValueError(f"unknown message kind: {name}")


def _matches_prefilter(kind: MessageKind, process: Column, message: Column) -> Column:
    has_keyword = any_of(contains(message, lit(keyword)) for keyword in kind.keywords)
    if kind.process is None:
        return has_keyword
    return has_keyword & rlike(process, lit(f"(?i){kind.process}"))


@cache
def _classify_message() -> Column:
    process = col("process")
    message = col("message")

    def matches_kind(kind: MessageKind) -> Column:
        pattern = f"^{kind.pattern}" if kind.anchored else kind.pattern
        return _matches_prefilter(kind, process, message) & matches(message, pattern)

    return first_match(
        ((matches_kind(kind), kind.name) for kind in MESSAGE_KINDS),
        auth_kinds.UNKNOWN_KIND,
    )


def _extract_fields(
    classified_df: DataFrame, kinds: Sequence[MessageKind], fields: Sequence[str]
) -> DataFrame:
    """Reapply the regex for each row's kind to extract its capture groups, then cast them.

    The kind is prepended to the message to select a branch of one combined regex. A CASE over
    the kinds would be equivalent, but generates a method too large for the JVM to optimise.
    """
    if not fields:
        return classified_df
    combined_pattern = "|".join(
        f"{k.name} {'' if k.anchored else '.*?'}{k.pattern}" for k in kinds
    )
    group_names = [name for kind in kinds for name in kind.fields]
    values = extract_groups(
        concat_ws(" ", "kind", "message"), combined_pattern, group_names, fields
    )
    columns = {
        name: _cast_field(name, get("_values", index))
        for index, name in enumerate(fields)
    }
    extracted_df = classified_df.withColumn("_values", evaluate_once(values))
    return extracted_df.withColumns(columns).drop("_values")


def _cast_field(field: str, raw_value: Column) -> Column:
    value = non_empty(raw_value)
    if field in auth_kinds.INTEGER_FIELDS:
        return value.try_cast(LONG)
    if field in auth_kinds.FREE_TEXT_FIELDS:
        return strip(value)
    if field == "user":
        is_quoted = col("kind").isin(*auth_kinds.QUOTED_USER_KINDS)
        return when(is_quoted, regexp_replace(value, r"^'|'\z", "")).otherwise(value)
    return value
