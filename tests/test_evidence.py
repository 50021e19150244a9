import random
from collections import Counter
from datetime import timedelta

from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    create_duckdb_connection,
    events,
    make_df,
    collect_tuples,
)
from threatloom import schemas
from threatloom.operators import evidence
from threatloom.operators.ranges import summarize_ranges
from threatloom.queries.statements import load_statements
from threatloom.schemas import LONG, STRING, build_schema


def test_range_summaries_match_brute_force_when_hot_key_spans_partitions(spark):
    rng = random.Random(10)
    keys = ["hot"] * 8 + ["rare", None]
    rows = [{"key": rng.choice(keys), "at": rng.randrange(40) ** 2} for _ in range(150)]
    starts = (rng.randrange(-9, 1600) for _ in range(600))
    ranges = [
        {
            "owner": n,
            "key": rng.choice(keys),
            "after": start,
            "through": start + 4 ** (n % 7),
        }
        for n, start in enumerate(starts)
    ]
    expected = Counter()
    for owner, key, after, through in map(dict.values, ranges):
        in_range = [
            row["at"]
            for row in rows
            if row["key"] == key and after < row["at"] <= through
        ]
        if in_range:
            expected[key, owner, len(in_range), min(in_range), max(in_range)] += 1

    points_df = make_df(spark, build_schema(id=LONG, key=STRING, at=LONG), rows)
    ranges_df = make_df(
        spark, build_schema(owner=LONG, key=STRING, after=LONG, through=LONG), ranges
    )
    assert (
        Counter(
            collect_tuples(summarize_ranges(points_df, ranges_df, ["key"], "owner"))
        )
        == expected
    )


def test_finding_context_matches_reference_sql_at_window_boundaries(spark, tmp_path):
    rng = random.Random(11)
    timestamps = [
        timestamp_at(hours * 3600 + offset)
        for hours in range(0, 200, 8)
        for offset in (0, 1e-6)
    ]
    choices = {
        "timestamp": [None, *timestamps],
        "src_ip": [None, "a", "a", "b"],
        "user": [None, *"xyzX"],
        "source": [None, *schemas.SOURCES],
        "severity": [None, 1, 3, 5],
        "event_type": [None, "auth_failure", "auth_success", "session"],
    }
    rows = (
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(150)
    )
    events_df = events(spark, *rows)
    findings_df = make_df(
        spark, schemas.FINDINGS, ({"event_id": rng.randrange(160)} for _ in range(200))
    )
    database = create_duckdb_connection(str(tmp_path))
    database.execute("SET TimeZone = 'UTC'")
    database.register("zoned", events_df.toArrow())
    database.register("anomalies", findings_df.toArrow())
    drop_timezone_sql = (
        "SELECT * REPLACE (timestamp::TIMESTAMP AS timestamp) FROM zoned"
    )
    database.execute(f"CREATE VIEW stored_events AS {drop_timezone_sql}")
    statement = load_statements()["finding_context"]
    assert (
        assert_same_rows(
            evidence.finding_context(findings_df, events_df), database, statement
        )
        > 150
    )


def test_takeover_chain_includes_post_login_actions_within_window(spark):
    steps = [
        *[
            (0, "auth_failure"),
            (1, "auth_failure"),
            (5, "brute_force"),
            (10, "log_cleared"),
        ],
        *[
            (10, "auth_success"),
            (10, "auth_failure"),
            (10, "auth_success"),
            (10, "privilege_op"),
        ],
        *[
            (12, "account_change"),
            (19, "privilege_op"),
            (19, "session"),
            (20, "log_cleared"),
        ],
    ]
    base_event = {
        "source": "linux",
        "user": "ana",
        "src_ip": "192.0.2.9",
        "severity": 2,
    }
    rows = (
        {**base_event, "timestamp": timestamp_at(second), "event_type": event_type}
        for second, event_type in steps
    )
    events_df = events(spark, *rows).selectExpr(
        "*", "id AS record_id", "'web1' AS machine"
    )
    ((_, record_id, *_, failures, actions, severity, last_action_at, chain),) = (
        collect_tuples(
            evidence.find_takeover_chains(events_df, window=timedelta(seconds=10))
        )
    )
    assert (record_id, failures, actions, severity) == (7, 3, 3, 2)
    assert (last_action_at, chain) == (timestamp_at(19), "privilege_op>account_change")
