from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import lit

from tests.helpers import (
    timestamp_at,
    collect_column,
    events,
    make_df,
    get_query_plan,
    collect_dicts,
    collect_tuples,
)
from threatloom import schemas
from threatloom.operators.default_rules import DEFAULT_RULES
from threatloom.plans import explain
from threatloom.plans.migrate import migrate_findings
from threatloom.schemas import LONG, STRING, build_schema
from threatloom.sources.store import Store
from threatloom.sources.table import Batch, Table

PAIRS_SCHEMA = build_schema(id=LONG, value=STRING)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table")).create(PAIRS_SCHEMA)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def make_pairs_df(spark, values_by_id: dict):
    return make_df(
        spark,
        PAIRS_SCHEMA,
        ({"id": id_, "value": value} for id_, value in values_by_id.items()),
    )


def test_upsert_keeps_latest_value_including_null_key(spark, table):
    table.merge_every = 2
    expected = {1: "a", 2: "b", None: "c"}
    table.append(make_pairs_df(spark, expected))
    for updates in ({1: "d", None: "e"}, {1: None, 3: "f"}, {}, {3: "g", None: "h"}):
        table.upsert(make_pairs_df(spark, updates))
        expected |= updates
        assert Counter(collect_tuples(table.read())) == Counter(expected.items())
    table.compact()
    assert Counter(collect_tuples(table.read())) == Counter(expected.items())
    assert (
        "Join" not in get_query_plan(table.read()) and len(table.unused_folders()) == 5
    )


def test_small_appends_are_compacted(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=["value"], merge_every=3).create(
        PAIRS_SCHEMA
    )
    folder_counts = []
    for id_ in range(10):
        table.append(make_pairs_df(spark, {id_: "ab"[id_ % 2]}))
        folder_counts.append(
            len({path.partition("/value=")[0] for path in table.read().inputFiles()})
        )
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_column(table.read(), "value") == list("ab" * 5)


def test_named_batch_writes_are_idempotent(spark, table):
    for batch in (Batch("a"), Batch("a"), Batch("b", 2), Batch("b", 1), Batch("b", 3)):
        table.append(make_pairs_df(spark, {batch.number: batch.name}), batch)
    table.compact()
    table.upsert(make_pairs_df(spark, {0: "again"}), Batch("a"))
    assert sorted(collect_tuples(table.read())) == [(0, "a"), (2, "b"), (3, "b")]


@pytest.mark.parametrize("write", [Table.append, Table.upsert, Table.replace])
def test_uncommitted_write_is_not_visible_to_readers(spark, table, monkeypatch, write):
    table.append(make_pairs_df(spark, {1: "old"}))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(table, "_publish", raise_interrupt)
        write(table, make_pairs_df(spark, {1: "new"}))
    assert collect_tuples(table.read()) == [(1, "old")]
    assert len(table.unused_folders()) == 1


def test_reads_are_snapshot_isolated_and_new_columns_default_to_null(spark, table):
    table.append(make_pairs_df(spark, {1: "a"}))
    snapshot_df = table.read()
    table.append(spark.range(2, 3).withColumn("added", lit(True)))
    assert collect_tuples(snapshot_df) == [(1, "a")]
    assert sorted(collect_tuples(table.read())) == [(1, "a", None), (2, None, True)]


def test_concurrent_write_conflict_raises(spark, table, monkeypatch):
    original_write = table._write

    def write_after_concurrent_commit(*args):
        Table(spark, table.path).append(make_pairs_df(spark, {1: "rival"}))
        return original_write(*args)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(make_pairs_df(spark, {2: "late"}))
    assert collect_tuples(table.read()) == [(1, "rival")]


def test_seeding_preserves_edited_and_disabled_rules(spark, store):
    edited_rule = {"id": 40, "name": "c2_beacon", "query": "broken", "active": 0}
    store.rules.create(schemas.RULES).append(
        make_df(spark, schemas.RULES, [edited_rule, {"id": 7}])
    )
    missing_names = [rule.name for rule in DEFAULT_RULES if rule.name != "c2_beacon"]
    assert store.prepare() == missing_names
    assert store.prepare() == []
    assert all(table.exists() for table in store.tables.values())
    assert sorted(
        collect_tuples(store.rules.read().select("id", "name", "active"))
    ) == [
        (7, None, None),
        (40, "c2_beacon", 0),
        *((id_, name, 1) for id_, name in enumerate(missing_names, 41)),
    ]


def test_append_events_assigns_ids_in_time_order_with_partial_schema(spark, store):
    store.create_missing_tables()
    schema = build_schema(timestamp=schemas.TIMESTAMP, source=STRING)
    rows = [
        (None, "linux"),
        (timestamp_at(5), "windows"),
        (timestamp_at(5), "linux"),
        (timestamp_at(1), "windows"),
    ]
    partial_df = make_df(spark, schema, (dict(zip(schema.names, row)) for row in rows))
    assert store.append_events(partial_df) == 4
    assert store.append_events(partial_df.limit(0)) == 0
    assert store.append_events(partial_df) == 4

    stored_df = store.events.read()
    assert (
        collect_tuples(stored_df.orderBy("id").select(*schema.names)) == rows[::-1] * 2
    )
    assert collect_column(stored_df, "id") == list(range(1, 9))
    assert set(
        collect_tuples(stored_df.select("is_anomaly_hint", "is_night", "user"))
    ) == {(False, 0, None)}
    assert all(collect_column(stored_df, "inserted_at"))
    assert "PartitionFilters: [isnotnull(source" in get_query_plan(
        stored_df.filter("source = 'linux'")
    )


def test_run_log_records_successes_and_failures(store):
    store.create_missing_tables()
    with store.logged_run("linux") as counts:
        counts.events_total, counts.anomalies_found = 5, 2
    with pytest.raises(OSError), store.logged_run("all"):
        raise OSError("disk full")
    runs_df = store.runs.read()
    assert sorted(collect_tuples(runs_df.drop("started_at", "finished_at"))) == [
        (1, "linux", 5, 2, "success", ""),
        (2, "all", 0, 0, "error", "OSError: disk full"),
    ]
    assert all(
        run["started_at"] <= run["finished_at"] for run in collect_dicts(runs_df)
    )


def test_migrated_findings_table_preserves_text_and_accepts_new_rows(spark, store):
    assert not migrate_findings(store)
    legacy_schema = build_schema(
        id=LONG,
        event_id=LONG,
        score=schemas.DOUBLE,
        severity=STRING,
        explanation=STRING,
        likely_attack=STRING,
        detected_at=STRING,
        summary=STRING,
    )
    rows = [
        {"explanation": "old", "likely_attack": "scan"},
        {"explanation": "old", "summary": ""},
        {"event_id": 1},
    ]
    store.findings.create(legacy_schema).append(make_df(spark, legacy_schema, rows))
    assert migrate_findings(store) and not migrate_findings(store)
    migrated_df = store.findings.read()
    assert migrated_df.columns == [
        *legacy_schema.names,
        "risk_level",
        "attack_pattern",
        "response_action",
    ]
    assert collect_column(migrated_df, "summary") == ["old", "", None]
    assert collect_column(migrated_df, "attack_pattern") == ["scan", None, None]

    store.create_missing_tables()
    store.append_events(spark.range(1).select(lit("linux").alias("source")))
    store.append_findings(
        spark.range(1, 2).selectExpr("id AS event_id", "'sql_rule' AS method")
    )
    assert explain.explain_all(store) == explain.ExplainResult(2, 0, 0)


def test_subsequent_appends_skip_id_scan_and_commit_listing(spark, store, monkeypatch):
    store.create_missing_tables()
    store.append_events(events(spark, {}, {}))
    monkeypatch.delattr(Table, "read")
    monkeypatch.delattr("threatloom.sources.files.Files.last")
    store.append_events(events(spark, {}))
    assert store.events.next_id() == 4


def test_search_prunes_day_partitions_and_src_ip_has_bloom_filter(spark, store):
    store.create_missing_tables()
    day_seconds = 24 * 3600
    rows = [
        {"timestamp": timestamp_at(day_seconds * (n % 3) + n), "src_ip": f"10.0.{n}"}
        for n in range(300)
    ]
    store.append_events(
        events(
            spark,
            *rows,
            {"src_ip": "10.0.4"},
            {"timestamp": timestamp_at(day_seconds + 1)},
        )
    )
    assert store.search_events().count() == 302
    assert store.search_events(src_ip="10.0.4").count() == 2

    files = [path.removeprefix("file://") for path in store.events.read().inputFiles()]
    bloom_probe_sql = (
        "SELECT bloom_filter_excludes FROM parquet_bloom_probe(?, 'src_ip', '10.0.2x')"
    )
    assert (True,) in duckdb.execute(bloom_probe_sql, [files]).fetchall()
    for path in files:
        if "utc_day=2024-03-05" not in path:
            with open(path, "w") as file:
                file.write("made up: reading this file fails")
    assert (
        store.search_events(
            timestamp_at(day_seconds + 1), timestamp_at(day_seconds + 7)
        ).count()
        == 3
    )
    assert (
        store.search_events(
            timestamp_at(14 * 3600), timestamp_at(day_seconds + 14 * 3600), "10.0.4"
        ).count()
        == 1
    )
