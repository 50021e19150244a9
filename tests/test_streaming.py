"""Streaming tests that feed synthetic input in several batches, with restarts in between."""

import json
import random
from collections import Counter
from pathlib import Path

import pytest

from tests.helpers import (
    YEAR,
    timestamp_at,
    collect_column,
    events,
    make_df,
    accepted_login_line,
    collect_tuples,
)
from threatloom import schemas
from threatloom.cli import main
from threatloom.operators import addresses, default_rules, event_reports
from threatloom.sources.store import Store
from threatloom.streaming import events as streams
from threatloom.streaming.replies import apply_replies
from threatloom.streaming.sinks import Progress
from threatloom.streaming.sources import stream_parquet


class StreamFolders:
    def __init__(self, root: Path):
        self.landing, self.target, self.progress = (
            root / name for name in ("in", "out", "state")
        )
        self.landing.mkdir()

    def deliver(self, df) -> None:
        df.coalesce(1).write.mode("append").parquet(str(self.landing))

    def catch_up(self, stream_name: str) -> None:
        paths = map(str, (self.landing, self.target, self.progress))
        assert (
            main(
                [
                    "stream",
                    stream_name,
                    *paths,
                    "--year",
                    str(YEAR),
                    "--files-per-batch",
                    "1",
                ]
            )
            == 0
        )


@pytest.fixture
def folders(spark, tmp_path):
    return StreamFolders(tmp_path)


@pytest.fixture(scope="module")
def deliveries(spark):
    """Return three event batches covering the same days, so later batches are mostly late data."""
    rng = random.Random(6)

    def make_event(id_: int) -> dict:
        return {
            "id": id_,
            "timestamp": rng.choice(
                [None, *(timestamp_at(hours * 3600) for hours in (0, 0.5, 1, 900))]
            ),
            "source": rng.choice([*schemas.SOURCES, None]),
            "severity": rng.choice([1, 3, 5, None]),
            "src_ip": rng.choice([None, *"abcdefghijklmnopqrst"]),
            "event_type": rng.choice(["c2_beacon", "privilege_op", "session"]),
            "is_night": rng.choice([0, 1, None]),
        }

    return [
        events(spark, *map(make_event, range(start, start + 60)))
        for start in (0, 60, 120)
    ]


def union_deliveries(deliveries):
    first_df, second_df, third_df = deliveries
    return first_df.union(second_df).union(third_df)


def stream_deliveries(folders: StreamFolders, deliveries, stream_name: str) -> None:
    folders.deliver(deliveries[0])
    folders.catch_up(stream_name)
    folders.deliver(deliveries[1])
    folders.deliver(deliveries[2])
    folders.catch_up(stream_name)


def crash_after(write_fn):
    def write_then_raise(*args):
        write_fn(*args)
        raise ConnectionError("stopped before Spark recorded the batch")

    return write_then_raise


def test_rule_alerts_match_batch_result(spark, folders, deliveries):
    stream_deliveries(folders, deliveries, "rule-alerts")
    expected = collect_tuples(
        default_rules.single_event_alerts(union_deliveries(deliveries))
    )
    assert expected
    assert Counter(collect_tuples(spark.read.parquet(str(folders.target)))) == Counter(
        expected
    )


def test_stream_with_trigger_interval_keeps_running(spark, folders, deliveries):
    stream_df = stream_parquet(spark, str(folders.landing), schemas.STORED_EVENTS)
    table = streams.hourly_counts_table(spark, str(folders.target))
    query = streams.count_per_hour(
        stream_df, table, Progress(str(folders.progress), "1 second")
    )
    try:
        for batch_df in deliveries:
            folders.deliver(batch_df)
            query.processAllAvailable()
    finally:
        query.stop()
    expected = collect_tuples(
        event_reports.counts_per_hour(union_deliveries(deliveries))
    )
    assert Counter(collect_tuples(table.read())) == Counter(expected)


def test_watch_list_matches_batch_result(spark, folders, deliveries):
    stream_deliveries(folders, deliveries, "watch-list")
    expected = collect_tuples(addresses.coordinated(union_deliveries(deliveries)))
    table = streams.watch_list_table(spark, str(folders.target))
    assert expected and Counter(collect_tuples(table.read())) == Counter(expected)
    query_id = json.loads((folders.progress / "metadata").read_text())["id"]
    assert table.last_batch(f"stream-{query_id}") == 2


def test_event_streams_read_only_committed_store_events(spark, tmp_path, deliveries):
    deliveries[0].write.parquet(str(tmp_path / "stored_events.parquet"))
    store = Store(spark, str(tmp_path / "a store")).adopt(
        str(tmp_path), "stored_events"
    )
    jobs = {
        "rule-alerts": (default_rules.single_event_alerts, None),
        "watch-list": (addresses.coordinated, streams.watch_list_table),
        "hourly-counts": (event_reports.counts_per_hour, streams.hourly_counts_table),
    }

    def run_streams() -> None:
        for name in jobs:
            target = str(tmp_path / name)
            assert (
                main(["stream", name, store.location, target, f"{target}-progress"])
                == 0
            )

    store.append_events(deliveries[1])
    store.stage_events(store.number_events(deliveries[1]))
    run_streams()
    store.events.compact()
    store.append_events(deliveries[2].limit(0))
    store.append_events(deliveries[2])
    run_streams()

    for name, (batch_transform, table_factory) in jobs.items():
        target = str(tmp_path / name)
        actual_df = (
            table_factory(spark, target).read()
            if table_factory
            else spark.read.parquet(target)
        )
        expected = collect_tuples(batch_transform(store.events.read()))
        assert expected and Counter(collect_tuples(actual_df)) == Counter(expected)


def test_rejects_events_missing_required_columns(folders, deliveries, caplog):
    folders.deliver(deliveries[0].drop("id", "failed_last_5min"))
    paths = map(str, (folders.landing, folders.target, folders.progress))
    assert main(["stream", "rule-alerts", *paths]) == 1
    assert "id, failed_last_5min" in caplog.text


def test_csv_ingest_preserves_records_and_embedded_newlines(spark, folders):
    header = ",".join(schemas.RAW_WINDOWS_RECORDS.names)
    delimiters = "," * 12
    lines = [
        header,
        f'1{delimiters}"cut off',
        f'2{delimiters}"a\r\nb"',
        f"3{delimiters}c",
    ]
    (folders.landing / "windows_auth.csv").write_bytes("\r\n".join(lines).encode())
    (folders.landing / "windows.csv").write_bytes(
        f'{header}\n4{delimiters}"d\n\ne"\n'.encode()
    )
    folders.catch_up("ingest")
    stored_df = spark.read.parquet(str(folders.target))
    assert collect_column(stored_df, "extra") == ["cut off", "a\r\nb", "c", "d\n\ne"]


def test_hourly_counts_recover_from_crash_after_write(spark, folders, deliveries):
    folders.deliver(deliveries[0])
    folders.catch_up("hourly-counts")

    folders.deliver(deliveries[1])
    table = streams.hourly_counts_table(spark, str(folders.target))
    table.upsert = crash_after(table.upsert)
    stream_df = stream_parquet(spark, str(folders.landing), schemas.STORED_EVENTS)
    with pytest.raises(Exception, match="stopped before"):
        streams.count_per_hour(
            stream_df, table, Progress(str(folders.progress))
        ).awaitTermination()

    folders.deliver(deliveries[2])
    folders.catch_up("hourly-counts")
    expected = collect_tuples(
        event_reports.counts_per_hour(union_deliveries(deliveries))
    )
    assert Counter(collect_tuples(table.read())) == Counter(expected)


def test_ingest_picks_up_new_sources_incrementally(spark, folders):
    (folders.landing / "auth.log").write_text(
        f"1\t{accepted_login_line('1.1.1.1')}\n2\t# comment\n"
    )
    folders.catch_up("ingest")
    for source, schema in (
        ("network", schemas.RAW_FLOWS),
        ("windows", schemas.RAW_WINDOWS_RECORDS),
    ):
        (folders.landing / f"{source}.csv").write_text(
            ",".join(schema.names) + "\n1,x\n2,x\n"
        )
    folders.catch_up("ingest")
    folders.catch_up("ingest")
    stored_df = spark.read.parquet(str(folders.target))
    assert sorted(collect_tuples(stored_df.select("source", "record_id"))) == [
        ("linux", 1),
        ("network", 1),
        ("network", 2),
        ("windows", 1),
        ("windows", 2),
    ]


def test_applies_latest_valid_reply_to_each_pending_finding(spark, folders):
    findings_table = Store(spark, str(folders.target)).findings.create(schemas.FINDINGS)
    findings_table.append(
        make_df(spark, schemas.FINDINGS, [{}, {}, {}, {"summary": "kept"}, {}])
    )

    def make_replies_df(*rows: tuple):
        """Build replies from (reply id, finding id, second, summary); no summary means an invalid reply."""
        columns = schemas.REPLIES.names
        values = (
            (r, f, timestamp_at(s), json.dumps({"summary": t}) if t else "?")
            for r, f, s, t in rows
        )
        return make_df(
            spark, schemas.REPLIES, (dict(zip(columns, row)) for row in values)
        )

    first_df = make_replies_df(
        (1, 1, 5, "a"), (2, 2, 5, "b"), (3, 3, 5, "c"), (4, 4, 5, "d"), (5, 9, 5, "e")
    )
    second_df = make_replies_df(
        (6, 1, 1, "stale"), (7, 2, 5, "tie"), (8, 3, 9, None), (9, 5, 9, None)
    )
    for batch_df in (first_df, second_df):
        folders.deliver(batch_df)
        folders.catch_up("replies")
    apply_replies(findings_table, first_df)

    assert collect_column(findings_table.read(), "summary") == [
        "a",
        "tie",
        "c",
        "kept",
        None,
    ]
    assert collect_column(findings_table.read(), "reply_id") == [1, 7, 3, None, None]
