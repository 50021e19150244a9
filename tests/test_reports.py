from tests.helpers import timestamp_at, collect_column, events, collect_tuples
from threatloom.operators import addresses, event_reports
from threatloom.queries import dashboard


def ids(df) -> list[int]:
    return [id_ for (id_,) in collect_tuples(df.select("id"))]


def test_search_treats_values_as_literals_and_ignores_empty_filters(spark):
    # Synthetic SQL injection payload.
    payload = "x' OR '1'='1"
    events_df = events(
        spark,
        {"severity": 3, "src_ip": payload},
        {"severity": 3, "src_ip": "a", "timestamp": timestamp_at(0)},
        {"severity": 1, "timestamp": timestamp_at(9)},
        {"severity": None, "timestamp": timestamp_at(9)},
    )
    assert ids(event_reports.search(events_df, src_ip=payload)) == [1]
    assert ids(event_reports.search(events_df, src_ip="", source=None)) == [3, 2, 1]
    assert ids(event_reports.search(events_df, min_severity=2, limit=1)) == [2]


def test_timeline_can_exclude_null_timestamps(spark):
    events_df = events(
        spark, {}, {"timestamp": timestamp_at(1)}, {"timestamp": timestamp_at(0)}
    )
    assert ids(event_reports.timeline(events_df)) == [3, 2, 1]
    assert ids(event_reports.timeline(events_df, timed_only=True)) == [3, 2]


def test_suspicious_ips_respect_min_severity(spark):
    events_df = events(
        spark, *({"src_ip": "a", "severity": level} for level in range(1, 6))
    )
    assert collect_tuples(addresses.suspicious(events_df)) == [("a", 3, 5, "", "", 0)]
    assert collect_column(
        addresses.suspicious(events_df, min_severity=5), "total_events"
    ) == [1]
