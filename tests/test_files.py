"""Tests for exports and scratch storage. The malformed files and edge-case strings are synthetic."""

import csv
import gzip
import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.helpers import timestamp_at, collect_column, make_df, collect_tuples
from threatloom import schemas, scratch
from threatloom.operators import normalize
from threatloom.plans.validate import validate_sources
from threatloom.sources import export


def random_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(5)
    tokens = [
        "a",
        "ñ",
        "😀",
        ",",
        '"',
        "\\",
        " ",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "#",
        "'",
        "null",
    ]
    return ["".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(count)]


def test_export_round_trips_through_spark_and_csv_module(spark, tmp_path):
    texts = random_edge_case_texts(500)
    rows = [
        {
            "timestamp": timestamp_at(n + 1e-6),
            "user": text,
            "extra": text,
            "duration_sec": n / 7,
        }
        for n, text in enumerate(texts)
    ]
    events = make_df(spark, schemas.UNIFIED_EVENTS, [*rows, {"timestamp": None}])
    path = export.write_export(events.orderBy(normalize.time_order()[0]), str(tmp_path))

    reloaded = export.read_export(spark, str(tmp_path))
    assert Counter(collect_tuples(reloaded)) == Counter(
        collect_tuples(events.replace("", None))
    )
    csv_values = []
    for part_file in sorted(Path(path).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            csv_values += [row["extra"] for row in csv.DictReader(file)]
    assert csv_values == [*texts, ""]


def test_only_committed_export_replaces_previous_export(spark, tmp_path):
    def write(user: str) -> str:
        events = make_df(
            spark,
            schemas.UNIFIED_EVENTS,
            [{"timestamp": timestamp_at(0), "user": user}],
        )
        return export.write_export(events, str(tmp_path))

    with pytest.raises(FileNotFoundError):
        export.read_export(spark, str(tmp_path))
    write("first")
    write("second")
    export.stage_export(
        export.read_export(spark, str(tmp_path)).limit(0), str(tmp_path)
    )
    assert collect_column(export.read_export(spark, str(tmp_path)), "user") == [
        "second"
    ]
    write("fourth")
    assert collect_column(export.read_export(spark, str(tmp_path)), "user") == [
        "fourth"
    ]
    assert (
        spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True).count()
        == 1
    )


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in scratch.spool(spark.range(1)).inputFiles()[0]
    )


@pytest.mark.parametrize(("master", "named"), [("yarn", "/local"), ("local[2]", None)])
def test_checkpoint_dir_is_required_and_must_be_shared_on_cluster(
    monkeypatch, master, named
):
    monkeypatch.setattr(scratch, "_local_folder", named)
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "any")


def test_local_mode_falls_back_to_local_scratch_dir(monkeypatch):
    monkeypatch.setattr(scratch, "_local_folder", None)
    scratch.set_local_scratch_dir("/chosen")
    configured_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=configured_dirs.append,
    )
    checkpoint_dir = scratch._get_checkpoint_dir(
        SimpleNamespace(sparkContext=context, conf={})
    )
    assert configured_dirs == [checkpoint_dir] == ["/chosen"]
