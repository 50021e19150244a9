"""Build the prompt that describes a finding and its event to an external analysis service."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_number,
    lit,
    replace,
    when,
    zeroifnull,
)

from threatloom.functions.text import non_empty, to_string_or_default

_MISSING = "N/A"

_PROMPT_INTRO = "Please assess this security finding."
_RESPONSE_INSTRUCTIONS = (
    "Answer with one JSON object and nothing else. Its keys are summary (what happened and why it"
    " matters), risk_level (crítico, alto, medio or bajo), attack_pattern (a short name in snake"
    " case) and response_action (what to do first)."
)


def format_hour() -> Column:
    """Such as `14:00`, or `3:00 (NOCTURNO)` at night."""
    night_suffix = when(col("is_night") != 0, " (NOCTURNO)")
    return concat_ws(
        "", to_string_or_default(col("hour_of_day"), _MISSING), lit(":00"), night_suffix
    )


def format_bytes() -> Column:
    """Format `bytes_total` with thousands separators, treating null as 0."""
    return format_number(zeroifnull("bytes_total"), 0)


def build_brief() -> Column:
    """Build the full prompt. The result is never null and values are never truncated."""

    def optional_line(label: str, value: Column) -> Column:
        return concat(lit(f"{label}: "), value)

    def required_line(label: str, value: Column) -> Column:
        return optional_line(label, to_string_or_default(value, _MISSING))

    is_forest_finding = col("method") == "isolation_forest"
    score = replace(format_number("score", 3), lit(","))
    return concat_ws(
        "\n",
        lit(_PROMPT_INTRO),
        required_line("Found by", col("method")),
        when(is_forest_finding, required_line("Score", score)),
        optional_line("Rule", non_empty(col("rule_name"))),
        optional_line("Suspected pattern", non_empty(col("attack_pattern"))),
        required_line("Log", col("source")),
        required_line("Event type", col("event_type")),
        required_line("Address", col("src_ip")),
        required_line("User", col("user")),
        required_line("Severity", col("severity")),
        required_line("Hour", format_hour()),
        required_line("Recent failures", col("failed_last_5min")),
        required_line("Bytes", format_bytes()),
        required_line("Detail", col("extra")),
        lit(_RESPONSE_INSTRUCTIONS),
    )
