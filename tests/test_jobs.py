"""End-to-end tests for the batch jobs and CLI, from synthetic raw files to explained findings."""

import logging

import pytest

from tests.helpers import collect_column, collect_tuples
from threatloom.cli import main
from threatloom.plans import detect, load
from threatloom.sources.export import read_export
from threatloom.sources.store import Store

EXPECTED_RULE_HITS = {
    "brute_force_ssh": 2,
    "night_privilege_op": 1,
    "audit_log_cleared": 1,
    "data_exfiltration": 1,
    "cross_source_ip": 6,
}


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def runs(store: Store) -> list[tuple]:
    columns = ("source", "events_total", "anomalies_found", "status")
    return collect_tuples(store.runs.read().orderBy("id").select(*columns))


def test_adopt_initializes_store_from_existing_tables(spark, data_dir, store, tmp_path):
    store_args = ["--store", store.location]
    output_path = str(tmp_path / "output")
    assert main(["adopt", data_dir, *store_args]) == main(["migrate", *store_args]) == 0
    assert main(["compact", *store_args]) == 0
    assert (
        main(["report", "findings-by-rule", *store_args, "--output", output_path]) == 0
    )
    expected_count = spark.read.parquet(f"{data_dir}/anomalies.parquet").count()
    assert (
        sum(hits for _, hits in collect_tuples(spark.read.parquet(output_path)))
        == expected_count
    )
    assert main(["adopt", data_dir, *store_args]) == 1


def test_migrate_imports_legacy_findings_table(data_dir, store):
    legacy_path = f"{data_dir}/legacy_anomalies.parquet"
    assert main(["migrate", "--legacy", legacy_path, "--store", store.location]) == 0
    assert "response_action" in store.findings.schema.names


def test_submit_validates_rules_before_adding_them(spark, data_dir, store, capsys):
    store.adopt(data_dir, "stored_events")
    rules = zip("aaab", ["select user from events", "select 1", "select 2", "select 1"])
    rule_args = [arg for rule in rules for arg in ("--rule", *rule)]
    assert main(["submit", *rule_args, "--store", store.location]) == 0
    assert [line.split() for line in capsys.readouterr().out.splitlines()[1:]] == [
        ["a", "invalid", "-", "-", "-"],
        ["a", "added", "1", "1", "1"],
        ["a", "duplicate", "-", "-", "-"],
        ["b", "added", "2", "1", "0"],
    ]
    assert collect_column(store.rules.read(), "name") == ["a", "b"]


def test_detector_requires_store_events_and_valid_source(store):
    assert main(["detect", "--store", store.location]) == 1
    store.prepare()
    with pytest.raises(ValueError, match="mainframe"):
        detect.run_detector(store, "mainframe")
    with pytest.raises(ValueError, match="run a load first"):
        detect.run_detector(store)
    assert runs(store) == [("all", 0, 0, "error")]
