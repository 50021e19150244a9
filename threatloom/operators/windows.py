"""Type casting and event code classification for Windows Security log records."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from threatloom import schemas
from threatloom.functions import cells
from threatloom.functions.attacks import FAILURE_WINDOW
from threatloom.functions.columns import lookup
from threatloom.functions.text import non_empty
from threatloom.operators.frames import with_missing_columns
from threatloom.operators.trailing import TrailingWindow

# Maps each Security log event code to its (event type, severity).
CODE_CLASSIFICATIONS = {
    1102: ("log_cleared", 5),
    4624: ("auth_success", 1),
    4625: ("auth_failure", 3),
    4648: ("privilege_op", 4),
    4672: ("privilege_op", 4),
    4688: ("process_created", 2),
    4698: ("scheduled_task", 3),
    4720: ("account_change", 5),
    4726: ("account_change", 5),
    4740: ("brute_force", 4),
    4756: ("account_change", 3),
    4776: ("auth_failure", 3),
    4778: ("session", 1),
    4779: ("session", 1),
    7045: ("service_install", 5),
}
DEFAULT_CLASSIFICATION = ("win_other", 1)
# Event codes that are suspicious on their own.
HINT_CODES = (1102, 4648, 4672, 4698, 4720, 4726, 4740, 7045)
# Failed logons and lockouts, which count toward brute-force detection.
FAILURE_CODES = (4625, 4740)

RAW_TYPE_PREFIX = "EventID_"

_COLUMN_PARSERS = {
    "timestamp": cells.iso_time,
    "event_id": cells.truncated_number,
    "port": cells.whole_number,
}


@cache
def _cast_columns() -> dict[str, Column]:
    column_names = (
        name for name in schemas.RAW_WINDOWS_RECORDS.names if name != "row_id"
    )
    return {
        name: _COLUMN_PARSERS.get(name, non_empty)(col(name)) for name in column_names
    }


def cast_records(records: DataFrame) -> DataFrame:
    """Cast the raw string columns. Invalid values and missing columns become null."""
    conformed_df = with_missing_columns(records, schemas.RAW_WINDOWS_RECORDS)
    return conformed_df.select("row_id", *_cast_columns()).withColumns(_cast_columns())


def with_failure_counts(typed_df: DataFrame) -> DataFrame:
    """Add `failed_last_5min`, the trailing count of failed logons and lockouts per source IP."""
    window = TrailingWindow(
        ("source_ip",), "row_id", FAILURE_WINDOW, "failed_last_5min"
    )
    return window.count_where(typed_df, col("event_id").isin(*FAILURE_CODES))


def event_code() -> Column:
    """Return a typed record's event code, or 0 if it is missing or could not be parsed."""
    return coalesce("event_id", lit(0))


def classify_event_code(code: Column) -> dict[str, Column]:
    """Return the unified event columns derived from an event code."""
    default_type, default_severity = DEFAULT_CLASSIFICATION
    return {
        "raw_event_type": concat(lit(RAW_TYPE_PREFIX), code.cast(schemas.STRING)),
        "event_type": lookup(
            code, {k: v[0] for k, v in CODE_CLASSIFICATIONS.items()}, default_type
        ),
        "severity": lookup(
            code, {k: v[1] for k, v in CODE_CLASSIFICATIONS.items()}, default_severity
        ),
        "is_anomaly_hint": code.isin(*HINT_CODES),
    }
