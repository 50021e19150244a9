import random
from datetime import timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.helpers import timestamp_at, collect_column, make_df
from threatloom.operators.ordering import sort_in_ranges
from threatloom.operators.trailing import TrailingWindow
from threatloom.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, build_schema

ROW_SCHEMA = build_schema(id=LONG, key=STRING, timestamp=TIMESTAMP, counted=BOOLEAN)
WINDOW = TrailingWindow(["key"], "id", timedelta(minutes=5), "n")


def random_rows(seed: int, keys: list, seconds: list) -> list[dict]:
    """Generate rows in id order, with many timestamps tied or exactly one window width apart."""
    rng = random.Random(seed)
    return [
        {
            "id": id_,
            "key": rng.choice(keys),
            "timestamp": (
                None
                if (second := rng.choice(seconds)) is None
                else timestamp_at(second)
            ),
            "counted": rng.random() < 0.7,
        }
        for id_ in sorted(rng.sample(range(-(2**40), 2**40), 600))
    ]


def reference_trailing_count(row: dict, rows: list[dict]) -> int:
    return sum(
        row["timestamp"] - WINDOW.width < other["timestamp"]
        and (other["timestamp"], other["id"]) <= (row["timestamp"], row["id"])
        for other in rows
        if other["counted"] and other["key"] == row["key"] and other["timestamp"]
    )


def test_ties_break_by_id_and_window_start_is_exclusive(spark):
    df = make_df(
        spark,
        ROW_SCHEMA,
        ({"key": "a", "timestamp": timestamp_at(s)} for s in (0, 0, 0, 299, 300)),
    )
    assert collect_column(WINDOW.count(df), "n") == [1, 2, 3, 4, 2]


@pytest.mark.parametrize("seed", range(3))
def test_counts_match_brute_force(spark, seed):
    seconds = [*range(0, 1500, 50), 299.999999, 300.000001, None]
    rows = random_rows(seed, ["hot", "hot", "hot", "a", "", None], seconds)
    counts_df = WINDOW.count_where(make_df(spark, ROW_SCHEMA, rows), col("counted"))
    assert collect_column(counts_df, "n") == [
        (
            reference_trailing_count(r, rows)
            if r["counted"] and r["timestamp"] and r["key"] is not None
            else 0
        )
        for r in rows
    ]


@pytest.mark.parametrize("seed", range(3))
def test_preceding_counts_match_brute_force(spark, seed):
    rows = random_rows(seed, ["hot", "hot", "a", "b"], list(range(0, 1500, 50)))
    counts_df = WINDOW.count_before_others(
        make_df(spark, ROW_SCHEMA, rows), col("counted")
    )
    assert collect_column(counts_df, "n") == [
        reference_trailing_count(row, rows) for row in rows if not row["counted"]
    ]


def test_skewed_key_with_single_timestamp_is_spread_across_partitions(
    spark, monkeypatch
):
    partition_sizes = []

    def sort_and_record_sizes(df, sort_cols):
        sorted_df = sort_in_ranges(df, sort_cols)
        partition_sizes.extend(
            collect_column(sorted_df.groupBy(spark_partition_id()).count(), "count")
        )
        return sorted_df

    monkeypatch.setattr(
        "threatloom.operators.trailing.sort_in_ranges", sort_and_record_sizes
    )
    skewed_df = spark.range(40_000).select("id", lit("hot").alias("key"))
    counts_df = WINDOW.count(skewed_df.withColumn("timestamp", lit(timestamp_at(0))))
    assert counts_df.filter("n = id + 1").count() == 40_000
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 5


def test_downstream_transformations_do_not_affect_counts(spark):
    rows = [
        {**row, "counted": True} for row in random_rows(9, ["a", "b"], list(range(900)))
    ]
    counts_df = WINDOW.count(make_df(spark, ROW_SCHEMA, rows))
    expected = [reference_trailing_count(row, rows) for row in rows if row["id"] > 0]
    assert collect_column(counts_df.filter("id > 0").coalesce(2), "n") == expected
    assert (
        collect_column(counts_df.union(counts_df).filter("id > 0"), "n")[1::2]
        == expected
    )


def test_task_retries_do_not_affect_counts(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    rows = [
        {**row, "counted": True} for row in random_rows(5, ["a", "b"], list(range(900)))
    ]
    counts_df = WINDOW.count(
        make_df(spark, ROW_SCHEMA, rows).mapInArrow(fail_first_attempt, ROW_SCHEMA)
    )
    retried_df = counts_df.mapInArrow(fail_first_attempt, counts_df.schema)
    assert collect_column(retried_df, "n") == [
        reference_trailing_count(row, rows) for row in rows
    ]


def test_lost_shuffle_output_does_not_affect_counts(spark, monkeypatch):
    def simulate_executor_loss() -> None:
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    def checkpoint_after_loss(df):
        checkpointed_df = df.checkpoint(eager=False)
        simulate_executor_loss()
        checkpointed_df.count()
        return checkpointed_df

    monkeypatch.setattr(
        "threatloom.operators.ordering.checkpoint", checkpoint_after_loss
    )
    rows = [
        {**row, "counted": True} for row in random_rows(6, ["a", "b"], list(range(900)))
    ]
    counts_df = WINDOW.count(make_df(spark, ROW_SCHEMA, rows))
    simulate_executor_loss()
    assert collect_column(counts_df, "n") == [
        reference_trailing_count(row, rows) for row in rows
    ]
