"""Type casting, label classification and schema alignment for network flow records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    lit,
    nullifzero,
    rint,
    transform,
    try_element_at,
    when,
)

from threatloom import schemas
from threatloom.functions import cells
from threatloom.functions.attacks import FAILURE_WINDOW
from threatloom.functions.columns import evaluate_once, lookup
from threatloom.functions.text import (
    matches,
    non_empty,
    null_to_empty,
    split_csv,
    unquote,
)
from threatloom.operators.joins import skew_aware_join
from threatloom.operators.trailing import TrailingWindow

# Maps each sensor label to its event type and severity.
LABEL_CLASSIFICATIONS = {
    "BENIGN": ("net_normal", 1),
    "DoS": ("dos_attack", 4),
    "PortScan": ("recon", 3),
    "BruteForce-SSH": ("brute_force", 4),
    "Botnet": ("c2_beacon", 5),
    "Infiltration": ("exfiltration", 5),
}
DEFAULT_CLASSIFICATION = ("net_unknown", 2)
ATTACK_LABELS = tuple(label for label in LABEL_CLASSIFICATIONS if label != "BENIGN")
FAILURE_LABELS = ("BruteForce-SSH", "DoS")

# Maps each column needed for a unified event to its header names in sensor exports, in priority
# order. The capitalised ones are CICIDS names, which often have a leading space.
COLUMN_ALIASES = {
    "timestamp": ("timestamp",),
    "src_ip": ("src_ip", " Source IP", "Source IP"),
    "dst_ip": ("dst_ip", " Destination IP", "Destination IP"),
    "src_port": ("src_port", " Source Port", "Source Port"),
    "dst_port": ("dst_port", " Destination Port", "Destination Port"),
    "protocol": ("protocol_name", "protocol"),
    "dst_service": ("dst_service",),
    "flow_duration_us": ("flow_duration_us",),
    "fwd_bytes": ("fwd_bytes",),
    "bwd_bytes": ("bwd_bytes",),
    "label": ("label",),
}
# Default values for columns missing from an export. Unlisted columns default to null.
MISSING_COLUMN_DEFAULTS = {"label": "unknown"}

_COLUMN_PARSERS = {
    schemas.STRING: non_empty,
    schemas.LONG: cells.whole_number,
    schemas.DOUBLE: cells.real_number,
    schemas.TIMESTAMP: cells.day_first_or_iso_time,
}


def cast_flows(flows: DataFrame) -> DataFrame:
    """Cast string columns to their schema types. Invalid values become null; no row is dropped."""
    input_columns = set(flows.columns) - {"row_id"}
    fields = [field for field in schemas.FLOWS if field.name in input_columns]
    return flows.withColumns(
        {f.name: _COLUMN_PARSERS[f.dataType](col(f.name)) for f in fields}
    )


def with_failure_counts(typed_flows: DataFrame) -> DataFrame:
    """Add `failed_last_5min`: the trailing count of brute-force and DoS flows per source IP."""
    window = TrailingWindow(("src_ip",), "row_id", FAILURE_WINDOW, "failed_last_5min")
    return window.count_where(typed_flows, col("label").isin(*FAILURE_LABELS))


def classify_label(label: Column) -> dict[str, Column]:
    """Return the unified event columns derived from a flow's label, using an exact match."""
    default_event_type, default_severity = DEFAULT_CLASSIFICATION
    return {
        "raw_event_type": non_empty(label),
        "event_type": lookup(
            label,
            {k: v[0] for k, v in LABEL_CLASSIFICATIONS.items()},
            default_event_type,
        ),
        "severity": lookup(
            label, {k: v[1] for k, v in LABEL_CLASSIFICATIONS.items()}, default_severity
        ),
        "is_anomaly_hint": coalesce(label.isin(*ATTACK_LABELS), lit(False)),
    }


def volume_columns() -> dict[str, Column]:
    """Return total bytes in both directions and duration in seconds, rounded to two decimals.

    Invalid values count as 0.
    """
    duration_micros = coalesce(cells.real_number(col("flow_duration_us")), lit(0.0))
    return {
        "bytes_total": cells.truncated_sum(col("fwd_bytes"), col("bwd_bytes")),
        # Adding zero turns the -0.0 of a tiny negative duration into 0.0.
        "duration_sec": rint(duration_micros / 1e6 * 100) / 100 + 0.0,
    }


def format_route() -> Column:
    """Format a flow's protocol and destination service as a single string."""
    return concat(
        null_to_empty(col("protocol")), lit(" → "), null_to_empty(col("dst_service"))
    )


def align_columns(flows: DataFrame) -> DataFrame:
    """Select `row_id` and the `COLUMN_ALIASES` columns, resolving sensor-specific column names."""
    input_columns = flows.columns

    def resolve_column(name: str) -> Column:
        candidates = [
            col(alias) for alias in COLUMN_ALIASES[name] if alias in input_columns
        ]
        return (
            candidates[0] if candidates else lit(MISSING_COLUMN_DEFAULTS.get(name))
        ).cast(schemas.STRING)

    return flows.select(
        "row_id", *(resolve_column(name).alias(name) for name in COLUMN_ALIASES)
    )


def align_lines(lines: DataFrame) -> DataFrame:
    """Parse mixed-schema CSV lines into `line_id`, `file_name` and the `COLUMN_ALIASES` columns.

    Each file's header is the line with `line_no` 1; a file without one yields no rows. Headers
    are converted to column positions and joined to the records, so any number of files and
    layouts can be read in one pass, and a large file can still be split across tasks.
    """
    header_names = col("names")

    def find_position(name: str) -> Column:
        positions = (
            nullifzero(array_position(header_names, alias))
            for alias in COLUMN_ALIASES[name]
        )
        return coalesce(*positions)

    layouts = (
        lines.filter(col("line_no") == 1)
        .withColumn("names", evaluate_once(transform(split_csv(col("line")), unquote)))
        .select(
            "file_name",
            array(*map(find_position, COLUMN_ALIASES))
            .cast("array<int>")
            .alias("layout"),
        )
    )

    def extract_column(index: int, name: str) -> Column:
        position = get("layout", index)
        value = unquote(try_element_at("cells", position))
        return (
            when(isnotnull(position), value)
            .otherwise(MISSING_COLUMN_DEFAULTS.get(name))
            .alias(name)
        )

    records = lines.filter((col("line_no") != 1) & matches(col("line"), r"\S"))
    return (
        skew_aware_join(records, layouts, ["file_name"], "line_id")
        .withColumn("cells", evaluate_once(split_csv(col("line"))))
        .select(
            "line_id",
            "file_name",
            *(extract_column(*entry) for entry in enumerate(COLUMN_ALIASES))
        )
    )
