"""Tests for event normalization. All records, including malformed ones, are synthetic."""

from datetime import timedelta

from tests.helpers import (
    START,
    YEAR,
    collect_column,
    failed_login_line,
    make_df,
    make_log_line,
    make_log_lines_df,
    accepted_login_line,
    collect_dicts,
    collect_tuples,
)
from threatloom import schemas
from threatloom.operators import auth_attacks, flow_behavior, normalize, syslog

NIGHT_OFFSET_SECONDS = 13 * 3600


def parse_log_lines(spark, lines):
    return syslog.parse_auth_log(make_log_lines_df(spark, lines), YEAR)


def test_linux_events_include_source_ip_failure_counts_and_anomaly_hints(spark):
    lines = [
        *(failed_login_line("1.1.1.1", second) for second in range(4)),
        accepted_login_line("1.1.1.1", 4),
        failed_login_line("1.1.1.1", 5),
        accepted_login_line("2.2.2.2", NIGHT_OFFSET_SECONDS),
        make_log_line("new user: name=eve, UID=7, GID=7", process="useradd"),
    ]
    events_df = normalize.normalize_linux(
        make_log_lines_df(spark, lines), YEAR
    ).orderBy("record_id")
    assert events_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in schemas.EVENTS_WITH_RECORD_ID
    ]
    assert collect_tuples(
        events_df.select("src_ip", "severity", "failed_last_5min", "is_anomaly_hint")
    ) == [
        *(("1.1.1.1", 3, count, False) for count in (1, 2, 3, 4)),
        ("1.1.1.1", 1, 0, True),
        ("1.1.1.1", 3, 5, True),
        ("2.2.2.2", 2, 0, False),
        (None, 4, 0, True),
    ]


def test_failures_after_login_are_counted_only_without_lookback(spark):
    ip = "1.1.1.1"
    log_df = parse_log_lines(
        spark,
        [
            accepted_login_line(ip),
            *[failed_login_line(ip)] * 3,
            accepted_login_line(ip),
            accepted_login_line(ip, 3600),
        ],
    )
    assert collect_column(
        auth_attacks.flag_logins_after_failures(log_df), "failures"
    ) == [3, 3, 3]
    windowed_df = auth_attacks.flag_logins_after_failures(
        log_df, lookback=timedelta(hours=1)
    )
    assert collect_column(windowed_df, "success_after_fail") == [False, True, False]


def test_brute_force_candidate_is_first_event_to_reach_threshold(spark):
    burst_lines = [
        failed_login_line("1.1.1.1", start + n) for start in (5000, 0) for n in range(7)
    ]
    low_rate_lines = [failed_login_line("2.2.2.2", 75 * n) for n in range(9)]
    candidates_df = auth_attacks.brute_force_candidates(
        parse_log_lines(spark, burst_lines + low_rate_lines)
    )
    assert collect_tuples(
        candidates_df.select("ip", "line_id", "failed_last_5min")
    ) == [("1.1.1.1", 12, 5)]


def test_privilege_escalations_night_only_filter(spark):
    log_df = parse_log_lines(
        spark,
        [
            make_log_line("FAILED su for root by ana", s, "su")
            for s in (NIGHT_OFFSET_SECONDS, 0)
        ],
    )
    assert [
        r["line_id"] for r in collect_dicts(auth_attacks.privilege_escalations(log_df))
    ] == [2, 1]
    assert collect_column(
        auth_attacks.privilege_escalations(log_df, night_only=True), "line_id"
    ) == [1]


def test_malformed_flow_values_do_not_drop_records(spark):
    valid_row = {
        "timestamp": "04/03/2024 10:00:00",
        "src_port": "443.0",
        "protocol": "6",
        "flow_duration_us": "125000",
        "fwd_bytes": "2.5e3",
        "bwd_bytes": "0.9",
        "label": "Botnet",
    }
    malformed_row = dict.fromkeys(valid_row, "n.a.") | {"label": "DoS "}
    flows_df = make_df(
        spark,
        schemas.RAW_FLOWS,
        [valid_row, malformed_row, dict.fromkeys(valid_row, "")],
    )
    events_df = normalize.normalize_network(flows_df).orderBy("record_id")
    assert collect_tuples(
        events_df.select("timestamp", "hour_of_day", "src_port", "extra")
    ) == [
        (START, 10, 443, "6 → "),
        (None, 12, None, "n.a. → "),
        (None, 12, None, " → "),
    ]
    assert collect_tuples(
        events_df.select("raw_event_type", "event_type", "bytes_total", "duration_sec")
    ) == [
        ("Botnet", "c2_beacon", 2500, 0.12),
        ("DoS ", "net_unknown", 0, 0.0),
        (None, "net_unknown", 0, 0.0),
    ]


def test_flow_behavior_is_classified_without_labels(spark):
    def make_port_scan_rows(src_ip: str, ports: range) -> list[dict]:
        base_row = {"timestamp": "04/03/2024 10:00:00", "src_ip": src_ip}
        return [{**base_row, "dst_port": str(port)} for port in ports]

    cases = [
        ([{"fwd_bytes": "9e6", "bwd_bytes": "1e6"}], "exfiltration"),
        (
            [
                {"fwd_bytes": "8e6", "bwd_bytes": "2e6"},
                {"fwd_bytes": "9e6", "bwd_bytes": "?"},
            ],
            None,
        ),
        (
            [{"flow_duration_us": "6e7", "fwd_bytes": "90", "bwd_bytes": "90"}],
            "c2_beacon",
        ),
        (make_port_scan_rows("scanner", range(15)), "recon"),
        (make_port_scan_rows("busy", range(14)) * 2, None),
    ]
    flows_df = make_df(
        spark, schemas.RAW_FLOWS, (row for rows, _ in cases for row in rows)
    )
    expected = [behavior for rows, behavior in cases for _ in rows]
    assert collect_column(flow_behavior.with_behavior(flows_df), "behavior") == expected


def test_normalize_windows_maps_event_ids_and_details(spark):
    records = [
        {"event_id": "1102.9", "process_name": " C:\\x ", "logon_type_name": "Network"},
        {"event_id": "audit", "process_name": "", "logon_type_name": "Network"},
        {"event_id": " 4776 "},
    ]
    events_df = normalize.normalize_windows(
        make_df(spark, schemas.RAW_WINDOWS_RECORDS, records)
    )
    columns = ("raw_event_type", "event_type", "severity", "is_anomaly_hint", "extra")
    assert collect_tuples(events_df.orderBy("record_id").select(*columns)) == [
        ("EventID_1102", "log_cleared", 5, True, " C:\\x "),
        ("EventID_0", "win_other", 1, False, "Network"),
        ("EventID_4776", "auth_failure", 3, False, ""),
    ]


def test_failures_are_counted_per_source(spark):
    ip, timestamp = "1.1.1.1", "2024-03-04 10:00:00"
    labels = ("DoS", "ssh_invalid_user", "BruteForce-SSH")
    event_ids = ("4625", "4776", "4740")
    flows = [{"timestamp": timestamp, "src_ip": ip, "label": label} for label in labels]
    logons = [
        {"timestamp": timestamp, "source_ip": ip, "event_id": event_id}
        for event_id in event_ids
    ]
    events_df = normalize.normalize_sources(
        spark,
        make_log_lines_df(spark, [failed_login_line(ip)] * 2),
        make_df(spark, schemas.RAW_FLOWS, flows),
        make_df(spark, schemas.RAW_WINDOWS_RECORDS, logons),
        YEAR,
    )
    counts = [
        row["failed_last_5min"]
        for row in collect_dicts(events_df.orderBy(*normalize.time_order()))
    ]
    assert counts == [1, 2, 1, 0, 2, 1, 0, 2]


def test_schema_is_same_for_any_subset_of_sources(spark):
    empty_df = normalize.normalize_sources(spark)
    windows_only_df = normalize.normalize_sources(
        spark, windows_records=make_df(spark, schemas.RAW_WINDOWS_RECORDS, [{}])
    )
    assert empty_df.isEmpty() and windows_only_df.count() == 1
    assert empty_df.dtypes == windows_only_df.dtypes


def test_each_flow_file_is_parsed_with_its_own_header(spark):
    files = {
        "two addresses": [
            "Source IP,src_ip,protocol",
            "1.1.1.1,,6",
            " ",
            "x,2.2.2.2,17,surplus",
        ],
        "quoted": ['" Source IP",label,dst_service', '3.3.3.3,DoS,"a, ""b', "4.4.4.4"],
    }
    lines = [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for file_name, content in files.items()
        for line_no, line in enumerate(content, 1)
    ]
    lines.append({"file_name": "no header", "line_no": 2, "line": "5.5.5.5"})
    events_df = normalize.network_events_from_lines(
        make_df(spark, schemas.FLOW_EXPORT_LINES, lines)
    )
    assert collect_tuples(
        events_df.orderBy("record_id").select("src_ip", "raw_event_type", "extra")
    ) == [
        (None, "unknown", "6 → "),
        ("2.2.2.2", "unknown", "17 → "),
        ("3.3.3.3", "DoS", ' → a, "b'),
        ("4.4.4.4", None, " → "),
    ]
