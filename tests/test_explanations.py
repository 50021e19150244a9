"""Tests for finding explanations. The service replies and API key in this file are synthetic."""

import io
import json
import math
import random
import time
from collections import Counter
from urllib.parse import quote

import pytest

from tests.expected import parse_reply_fields
from tests.helpers import (
    timestamp_at,
    collect_column,
    events,
    make_df,
    collect_dicts,
    collect_tuples,
)
from threatloom import schemas
from threatloom.cli import main
from threatloom.functions import briefs
from threatloom.operators import findings, replies
from threatloom.operators.findings import EXPLANATION_FIELDS
from threatloom.plans import explain
from threatloom.queries import findings as queries
from threatloom.queries.statements import load_statements
from threatloom.sources import analysis_service
from threatloom.sources.analysis_service import (
    ChatClient,
    CollectedReplies,
    make_llm_reply_provider,
)
from threatloom.sources.store import Store

REPLY_BODIES = [
    '{"summary": " s ", "risk_level": "alto", "attack_pattern": "p", "response_action": "a"}',
    ' \n```json\n{"summary": "cr\\u00edtico \\"x\\" \\n ``` y"}\n```\N{NO-BREAK SPACE}',
    '{"explanation": "e", "severity": "", "likely_attack": null, "recommended_action": 3}',
    '{"summary": "", "explanation": "old", "risk_level": 5, "attack_pattern": {"a": "b"}}',
    '{"summary": "first", "summary": "last", "severity": "x", "severity": null}',
    '{"summary": {"k": 1, "k": 2}, "risk_level": "alto"}',
    '{"Summary": "x", "notes": {"summary": "inner", "k": 1, "k": 2}, "end": 1, "malformed": 1}',
    '{"summary": "123", "risk_level": "true", "attack_pattern": "{}", "response_action": 1e999}',
    "{}",
    "",
    "null",
    "[]",
    '"text"',
    "7",
    '[{"summary": "s"}]',
    "{'summary': 's'}",
    'Here: {"summary": "s"}',
    '{"summary": "s"} Done.',
    '{"summary": "s"}{}',
    '{"summary": "s"},{}',
    '{"summary": "s"}]}',
    '{"summary": "s",}',
    '{"summary": "cut',
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": "raw\nbreak"}',
    '{"a": "\\x"}',
    '{"a": 1 /* why */}',
    "{a: 1}",
    '{},{"end":""}]}',
    None,
]


def make_replies_df(spark, *rows: dict):
    return make_df(
        spark,
        schemas.REPLIES,
        ({"received_at": timestamp_at(0), **row} for row in rows),
    )


def make_findings_with_events(spark, *cases: tuple[dict, dict]):
    """Build a DataFrame of findings joined to their events from (finding, event) pairs."""
    finding_rows = (
        {"event_id": id_, **finding} for id_, (finding, _) in enumerate(cases, 1)
    )
    events_df = events(spark, *(event for _, event in cases))
    return findings.join_events(
        make_df(spark, schemas.FINDINGS, finding_rows), events_df
    )


@pytest.fixture
def store(spark, tmp_path):
    """Create a store with seven findings.

    Findings 1 to 5 are queued in reverse ID order, 6 is already explained, and 7 references a
    missing event.
    """
    store = Store(spark, str(tmp_path / "store"))
    store.create_missing_tables()
    store.events.append(events(spark, {"source": "linux", "severity": 3}))
    rows = [{"event_id": 1, "score": -n / 10, "severity": "alta"} for n in range(1, 6)]
    rows += [
        {"event_id": 1, "score": -1.0, "summary": ""},
        {"event_id": 99, "score": -1.0},
    ]
    store.findings.append(make_df(spark, schemas.FINDINGS, rows))
    return store


def test_parse_bodies_matches_strict_json_parser(spark):
    rng = random.Random(4)

    def mutate(body: str) -> str:
        position = rng.randrange(len(body))
        inserted = rng.choice(["", *'{}[]",:\\ 1\n'])
        return body[:position] + inserted + body[position + rng.randrange(3) :]

    bodies = REPLY_BODIES + [mutate(rng.choice(REPLY_BODIES[:8])) for _ in range(3000)]
    parsed = replies.parse_bodies(
        make_replies_df(spark, *({"body": body} for body in bodies))
    )
    actual = collect_tuples(
        parsed.orderBy("reply_id").select("usable", *EXPLANATION_FIELDS)
    )
    for body, (usable, *fields) in zip(bodies, actual, strict=True):
        expected = parse_reply_fields(body)
        assert (usable, tuple(fields)) == (
            expected is not None,
            expected or (None,) * 4,
        ), body


def test_normalize_keeps_latest_reply_even_if_unusable(spark):
    replies_df = make_replies_df(
        spark,
        {"reply_id": 9, "anomaly_id": 1, "body": "{}"},
        *[
            {
                "reply_id": 1,
                "anomaly_id": 1,
                "received_at": timestamp_at(1),
                "body": None,
            }
        ]
        * 2,
        {"reply_id": 2, "anomaly_id": 2, "body": None},
        {"reply_id": 3, "anomaly_id": 2, "body": "{}"},
    )
    latest = replies.normalize(replies_df).select("anomaly_id", "reply_id", "usable")
    assert sorted(collect_tuples(latest)) == [(1, 1, False), (2, 3, True)]


def test_templates_include_event_fields_and_never_render_null(spark):
    event = {
        "src_ip": "192.0.2.9",
        "user": "ana%s",
        "failed_last_5min": 77,
        "hour_of_day": 23,
        "event_type": "odd_type",
    }
    expected = {
        "brute_force": ("alto", "src_ip", "failed_last_5min", "user"),
        "log_tampering": ("crítico", "user"),
        "data_exfiltration": ("crítico", "src_ip"),
        "c2_beacon": ("crítico", "src_ip"),
        "botnet_c2": ("crítico", "src_ip"),
        "privilege_escalation_night": ("alto", "user", "hour_of_day"),
        "multi_vector_attack": ("crítico", "src_ip"),
        "persistence_backdoor": ("crítico", "user"),
        "reconnaissance": ("medio", "src_ip"),
        "Brute_Force": ("medio", "event_type", "src_ip"),
        None: ("medio", "event_type", "src_ip"),
    }
    cases = [
        ({"attack_pattern": name}, values)
        for name in expected
        for values in (event, {})
    ]
    explained = collect_dicts(replies.explain(make_findings_with_events(spark, *cases)))
    assert len(explained) == len(cases)
    for row in explained:
        risk, *fields = expected[row["attack_pattern"]]
        assert row["risk_level"] == risk and row["response_action"]
        assert all(str(row[field] or "unknown") in row["summary"] for field in fields)
        assert not {"null", "None"} & set(
            f"{row['summary']} {row['response_action']}".split()
        )


def test_briefs_include_values_without_truncation(spark):
    forest_finding = {"method": "isolation_forest", "score": -0.61249, "rule_name": ""}
    event = {
        "hour_of_day": 3,
        "is_night": 1,
        "bytes_total": 2**53 + 1,
        "extra": "x" * 9000,
    }
    rule_finding = {
        "method": "sql_rule",
        "score": -1.0,
        "rule_name": "own",
        "attack_pattern": "odd",
    }
    df = make_findings_with_events(spark, (forest_finding, event), (rule_finding, {}))
    forest_brief, rule_brief = collect_column(
        df.select("anomaly_id", briefs.build_brief().alias("brief")), "brief"
    )
    for substring in (
        "-0.612\n",
        " 3:00 (NOCTURNO)",
        "9,007,199,254,740,993",
        "x" * 9000,
        "JSON",
    ):
        assert substring in forest_brief
    for substring in ("Rule: own", "odd", "User: N/A", "Hour: N/A:00\n", "Bytes: 0\n"):
        assert substring in rule_brief
    assert "Rule" not in forest_brief and "Score" not in rule_brief


def test_batch_updates_only_the_most_urgent_findings(spark, store):
    before = store.findings.read()
    provider = CollectedReplies(
        make_replies_df(spark, {"anomaly_id": 4, "body": '{"summary": "s"}'})
    )
    assert explain.explain_batch(store, 2, provider) == explain.ExplainResult(2, 4, 4)
    after = store.findings.read()
    assert collect_column(after, "origin") == [
        None,
        None,
        None,
        "reply",
        "template",
        None,
        None,
    ]
    unchanged_df = before.drop(*EXPLANATION_FIELDS)
    assert Counter(collect_tuples(after.select(*unchanged_df.columns))) == Counter(
        collect_tuples(unchanged_df)
    )


@pytest.mark.parametrize("limit", [3, 1000, 1001, 2_000_000])
def test_ranking_is_consistent_across_batch_sizes(store, limit):
    urgent = findings.most_urgent(store.findings.read(), store.events.read(), limit)
    assert urgent.dtypes[0] == ("rank", "int")
    expected = list(enumerate([5, 4, 3, 2, 1], 1))
    assert collect_tuples(urgent.select("rank", "anomaly_id")) == expected[:limit]


def test_drain_without_batch_size_commits_a_single_batch(store):
    assert main(["explain", "--drain", "--store", store.location]) == 0
    assert collect_column(store.findings.read(), "batch_no") == [*[1] * 5, None, None]


def test_drain_reads_replies_once_and_matches_progress_report(
    spark, store, monkeypatch
):
    calls = []
    original_call = CollectedReplies.__call__
    monkeypatch.setattr(
        CollectedReplies,
        "__call__",
        lambda *args: calls.append(1) or original_call(*args),
    )
    no_summary = make_replies_df(
        spark, {"anomaly_id": 5, "body": '{"explanation": null}'}
    )
    result = explain.drain_queue(store, 2, CollectedReplies(no_summary))
    assert (
        result == explain.ExplainResult(5, still_pending=2, untried=1)
        and len(calls) == 1
    )
    assert ("pending", None, 2) in collect_tuples(
        findings.progress(store.findings.read())
    )


def test_drain_resumes_and_processes_each_finding_once(spark, store):
    no_summary = {"anomaly_id": 5, "body": '{"explanation": null}'}
    provider = CollectedReplies(make_replies_df(spark, no_summary))
    assert explain.drain_queue(store, 2, provider, max_batches=1).explained == 2
    assert explain.drain_queue(Store(spark, store.location), 2, provider).explained == 3
    assert collect_column(store.findings.read(), "batch_no") == [
        3,
        2,
        2,
        1,
        1,
        None,
        None,
    ]
    assert collect_column(store.findings.read(), "summary")[4] is None

    files = store.findings.read().inputFiles()
    assert (
        explain.drain_queue(store, 2).explained
        == explain.explain_batch(store).explained
        == 0
    )
    assert store.findings.read().inputFiles() == files


def test_explain_raises_when_store_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        explain.explain_batch(Store(spark, str(tmp_path / "absent")))


def test_llm_requests_are_rate_limited_retried_and_not_duplicated(store, tmp_path):
    call_log = tmp_path / "calls"
    call_log.touch()

    def flaky_client(brief: str) -> str:
        with call_log.open("a") as log_file:
            print(time.monotonic(), file=log_file)
        if len(call_log.read_text().split()) <= 3:
            raise TimeoutError
        return json.dumps({"summary": brief})

    explain.explain_all(
        store,
        make_llm_reply_provider(flaky_client, requests_per_second=20, connections=1),
    )
    explained = store.findings.read().filter("origin IS NOT NULL")
    assert Counter(collect_column(explained, "origin")) == {"reply": 4, "template": 1}
    call_times = [float(line) for line in call_log.read_text().split()]
    assert len(call_times) == 7 and call_times[-1] - call_times[0] > 5.5 / 20


def test_chat_client_sends_brief_and_api_key(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return io.BytesIO(b'{"choices": [{"message": {"content": "{}"}}]}')

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    monkeypatch.setenv(analysis_service.API_KEY_ENV_VAR, "made-up-key")
    assert ChatClient("https://models.invalid/chat", "small")("the brief") == "{}"
    assert requests[0].get_header("Authorization") == "Bearer made-up-key"
    assert json.loads(requests[0].data)["messages"][0]["content"] == "the brief"


def test_cli_reads_replies_from_service_or_table(spark, store, tmp_path):
    # A data URL always returns its embedded payload, so the real client runs without network access.
    response = {
        "choices": [{"message": {"content": '{"summary": "from the service"}'}}]
    }
    url = f"data:application/json,{quote(json.dumps(response))}"
    replies_path = str(tmp_path / "replies")
    make_replies_df(
        spark, {"anomaly_id": 4, "body": '{"summary": "collected"}'}
    ).write.parquet(replies_path)

    command = ["explain", "--store", store.location, "--batch-size", "1"]
    assert (
        main([*command, "--service", url, "small"])
        == main([*command, "--replies", replies_path])
        == 0
    )
    assert collect_column(store.findings.read(), "summary")[3:5] == [
        "collected",
        "from the service",
    ]


def test_stored_queue_is_explained_in_rank_order(spark, data_dir, database):
    statements = load_statements()
    queue_sql = f"SELECT anomaly_id FROM ({statements['pending_queue']}) ORDER BY rank"
    queue = [id_ for (id_,) in database.execute(queue_sql).fetchall()]
    latest_replies = database.execute(
        statements["normalize_analysis_replies"]
    ).fetchall()
    columns = ("origin", *EXPLANATION_FIELDS)
    stored = database.execute(
        f"SELECT id, NULL, {', '.join(EXPLANATION_FIELDS)} FROM anomalies"
    )
    before = {id_: tuple(fields) for id_, *fields in stored.fetchall()}

    templates = queries.explain_anomalies(spark, data_dir).select(
        "anomaly_id", *EXPLANATION_FIELDS
    )
    updates = {id_: ("template", *fields) for id_, *fields in collect_tuples(templates)}
    assert sorted(updates) == sorted(queue)
    assert collect_column(
        queries.analysis_requests(spark, data_dir), "anomaly_id"
    ) == sorted(queue)
    updates |= {
        id_: ("reply", *fields) for id_, _, usable, *fields in latest_replies if usable
    }

    batch = queries.explain_batch_run(spark, data_dir)
    drained = queries.explain_queue_drain(spark, data_dir)
    for result, processed_ids in ((batch, queue[:10]), (drained, queue)):
        expected = before | {id_: updates[id_] for id_ in processed_ids}
        assert Counter(collect_tuples(result.select("id", *columns))) == Counter(
            (id_, *fields) for id_, fields in expected.items()
        )
    batch_size = math.ceil(len(queue) / 4)
    batch_numbers = dict(collect_tuples(drained.select("id", "batch_no").dropna()))
    assert batch_numbers == {
        id_: position // batch_size + 1 for position, id_ in enumerate(queue)
    }
