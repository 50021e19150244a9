"""Schemas of the raw inputs and of the stored tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

SOURCES = ("linux", "network", "windows")

# Event severity ranges from 1 to 5; these are the levels referenced by reports and rules.
INFO = 1
MEDIUM = 3
HIGH = 4
CRITICAL = 5


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema containing only the named fields."""
    return build_schema(**{name: schema[name].dataType for name in names})


def to_raw_schema(typed_schema: StructType) -> StructType:
    """Return the raw CSV version of a schema, with every column but `row_id` typed as a string."""
    return build_schema(
        **{name: LONG if name == "row_id" else STRING for name in typed_schema.names}
    )


AUTH_LINES = build_schema(line_id=LONG, log_file=STRING, line=STRING)

FLOW_EXPORT_LINES = build_schema(
    line_id=LONG, file_name=STRING, line_no=LONG, line=STRING
)

FLOWS = build_schema(
    row_id=LONG,
    timestamp=TIMESTAMP,
    src_ip=STRING,
    src_port=LONG,
    dst_ip=STRING,
    dst_port=LONG,
    protocol=LONG,
    flow_duration_us=LONG,
    fwd_packets=LONG,
    bwd_packets=LONG,
    fwd_bytes=LONG,
    bwd_bytes=LONG,
    flow_bytes_per_sec=DOUBLE,
    flow_pkts_per_sec=DOUBLE,
    syn_count=LONG,
    fin_count=LONG,
    rst_count=LONG,
    ack_count=LONG,
    psh_count=LONG,
    avg_pkt_size=LONG,
    init_win_fwd=LONG,
    init_win_bwd=LONG,
    label=STRING,
)
RAW_FLOWS = to_raw_schema(FLOWS)

WINDOWS_RECORDS = build_schema(
    row_id=LONG,
    timestamp=TIMESTAMP,
    event_id=LONG,
    event_type=STRING,
    computer=STRING,
    channel=STRING,
    user=STRING,
    domain=STRING,
    source_ip=STRING,
    port=LONG,
    logon_type=STRING,
    logon_type_name=STRING,
    process_name=STRING,
    failure_reason=STRING,
    workstation=STRING,
)
RAW_WINDOWS_RECORDS = to_raw_schema(WINDOWS_RECORDS)

UNIFIED_EVENTS = build_schema(
    timestamp=TIMESTAMP,
    source=STRING,
    event_type=STRING,
    src_ip=STRING,
    dst_ip=STRING,
    src_port=LONG,
    dst_port=LONG,
    user=STRING,
    severity=INT,
    is_anomaly_hint=BOOLEAN,
    hour_of_day=INT,
    is_night=INT,
    is_weekend=INT,
    failed_last_5min=LONG,
    bytes_total=LONG,
    duration_sec=DOUBLE,
    raw_event_type=STRING,
    extra=STRING,
)

# A unified event plus the ID of its source log line or CSV record.
EVENTS_WITH_RECORD_ID = StructType([StructField("record_id", LONG), *UNIFIED_EVENTS])

STORED_EVENTS = StructType(
    [StructField("id", LONG), *UNIFIED_EVENTS, StructField("inserted_at", TIMESTAMP)]
)

FINDINGS = build_schema(
    id=LONG,
    event_id=LONG,
    method=STRING,
    score=DOUBLE,
    rule_name=STRING,
    summary=STRING,
    severity=STRING,
    risk_level=STRING,
    attack_pattern=STRING,
    response_action=STRING,
    detected_at=TIMESTAMP,
)

REPLIES = build_schema(
    reply_id=LONG, anomaly_id=LONG, received_at=TIMESTAMP, body=STRING
)

RULES = build_schema(
    id=LONG,
    name=STRING,
    description=STRING,
    query=STRING,
    severity=INT,
    active=INT,
    created_at=TIMESTAMP,
)

RUN_LOG = build_schema(
    id=LONG,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    source=STRING,
    events_total=LONG,
    anomalies_found=LONG,
    status=STRING,
    message=STRING,
)
