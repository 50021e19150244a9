"""Built-in explanation templates: a summary, risk level and response action per attack pattern.

The expressions read a finding's `attack_pattern` and the columns of its event.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col

from threatloom.functions.columns import first_match
from threatloom.functions.text import fill_template, to_string_or_default


class Advice(NamedTuple):
    """An explanation template. `summary` and `response_action` may use `{column}` placeholders."""

    risk_level: str
    summary: str
    response_action: str


_BEACON_ADVICE = Advice(
    "crítico",
    "Traffic from address {src_ip} looks like malware checking in with its command server.",
    "Block address {src_ip} and scan the endpoint for malware.",
)

ADVICE = {
    "brute_force": Advice(
        "alto",
        "Address {src_ip} appears to be guessing the password of user {user}."
        " Its failed attempts within five minutes: {failed_last_5min}.",
        "Block address {src_ip} and reset the credentials of user {user}.",
    ),
    "log_tampering": Advice(
        "crítico",
        "User {user} cleared the audit log, which intruders do to hide their tracks.",
        "Isolate the host and review everything that happened on it in the last 24 hours.",
    ),
    "data_exfiltration": Advice(
        "crítico",
        "A transfer from address {src_ip} may have carried data out of the network.",
        "Block outbound traffic for address {src_ip} and find out which data left.",
    ),
    "c2_beacon": _BEACON_ADVICE,
    "botnet_c2": _BEACON_ADVICE,
    "privilege_escalation_night": Advice(
        "alto",
        "User {user} used elevated privileges at night (hour of day: {hour_of_day}).",
        "Check the authorisation of user {user} and review the commands that were run.",
    ),
    "multi_vector_attack": Advice(
        "crítico",
        "Address {src_ip} is behind serious events in several kinds of log,"
        " which points to a coordinated attack.",
        "Open a top-priority incident and block address {src_ip}.",
    ),
    "persistence_backdoor": Advice(
        "crítico",
        "An account change involving user {user} may give an intruder a way back in.",
        "Disable the account and audit all account changes of the last 48 hours.",
    ),
    "reconnaissance": Advice(
        "medio",
        "Address {src_ip} probed for open services, which often comes before an attack.",
        "Block address {src_ip} at the perimeter and close services that need not be exposed.",
    ),
}

DEFAULT_ADVICE = Advice(
    "medio",
    "An event of type {event_type} from address {src_ip} stands out from normal activity.",
    "Review related logs for address {src_ip}.",
)

_TEMPLATE_FIELDS = ("src_ip", "user", "event_type", "failed_last_5min", "hour_of_day")


def template_explanation() -> dict[str, Column]:
    """Return the `risk_level`, `summary` and `response_action` columns, never null or empty."""
    values = {
        col_name: to_string_or_default(col(col_name), "unknown")
        for col_name in _TEMPLATE_FIELDS
    }
    pattern = col("attack_pattern")
    cases = [(pattern == name, advice) for name, advice in ADVICE.items()]

    def render_field(field: str) -> Column:
        rendered_cases = (
            (condition, fill_template(getattr(advice, field), values))
            for condition, advice in cases
        )
        return first_match(
            rendered_cases, fill_template(getattr(DEFAULT_ADVICE, field), values)
        )

    return {field: render_field(field) for field in Advice._fields}
