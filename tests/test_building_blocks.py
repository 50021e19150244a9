"""Test row numbering, skew-aware joins, quantiles and connected components against reference results."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    expr,
    lit,
    spark_partition_id,
)

from tests.helpers import (
    collect_column,
    events,
    make_df,
    get_query_plan,
    collect_tuples,
)
from threatloom.operators.clusters import attack_clusters, connected_components
from threatloom.operators.joins import skew_aware_join
from threatloom.operators.ordering import assign_row_numbers, top
from threatloom.operators.quantiles import compute_quantiles
from threatloom.parallel import run_concurrently
from threatloom.schemas import DOUBLE, LONG, STRING, build_schema


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(5000).withColumn("group", expr("if(id % 3 = 0, NULL, id % 7)"))
    numbered, count = assign_row_numbers(
        df, [asc_nulls_last("group"), desc("id")], "n", 2**40
    )
    expected_order = sorted(
        range(5000), key=lambda id_: (7 if id_ % 3 == 0 else id_ % 7, -id_)
    )
    assert count == 5000
    assert sorted(collect_tuples(numbered.select("n", "id"))) == list(
        enumerate(expected_order, 2**40)
    )


def test_row_numbering_handles_empty_input(spark):
    numbered, count = assign_row_numbers(spark.range(0), ["id"], "n")
    assert count == 0 and numbered.isEmpty()


def test_top_ranks_rows_without_a_shuffle(spark):
    top_df = top(spark.range(1000), [desc("id")], 2)
    assert collect_tuples(top_df) == [(1, 999), (2, 998)]
    assert "TakeOrderedAndProject" in get_query_plan(
        top_df
    ) and "Exchange" not in get_query_plan(top_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_salted_joins_match_plain_join(spark, how):
    key = expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN id % 50 END")
    df = spark.range(3000).select(key.alias("key"), "id")
    lookup_df = spark.range(0, 60, 2).select(
        col("id").alias("key"), (col("id") * 10).alias("fact")
    )
    expected = Counter(collect_tuples(df.join(lookup_df, "key", how)))
    assert (
        Counter(collect_tuples(skew_aware_join(df, lookup_df, ["key"], "id", how)))
        == expected
    )
    salted = skew_aware_join(
        df, lookup_df, ["key"], "id", how, broadcast_bytes=0, rows_per_salt=50
    )
    assert Counter(collect_tuples(salted)) == expected


@pytest.mark.parametrize("limits", [{}, {"broadcast_bytes": 0, "rows_per_salt": 50}])
def test_inner_join_keeps_unmatched_rows_selected_by_predicate(spark, limits):
    df = spark.range(3000).select(
        expr("if(id % 3 = 0, NULL, id % 70)").alias("key"), "id"
    )
    lookup_df = spark.range(0, 60, 2).selectExpr("id AS key", "nullif(id, 4) AS fact")
    predicate = col("id") % 11 == 0
    unmatched = (
        df.filter(predicate)
        .join(lookup_df, "key", "left_anti")
        .withColumn("fact", lit(None))
    )
    joined = skew_aware_join(
        df, lookup_df, ["key"], "id", keep_unmatched=predicate, **limits
    )
    assert Counter(collect_tuples(joined)) == Counter(
        collect_tuples(df.join(lookup_df, "key").union(unmatched))
    )
    with pytest.raises(ValueError):
        skew_aware_join(
            df, lookup_df, ["key"], "id", "left_anti", keep_unmatched=predicate
        )


def test_large_lookup_is_not_broadcast_and_hot_key_is_salted(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(20_000).withColumn("key", expr("if(id % 10 = 0, id, 0)"))
    lookup_df = spark.range(20_000).select(col("id").alias("key"))
    joined = skew_aware_join(
        df, lookup_df, ["key"], "id", broadcast_bytes=1000, rows_per_salt=200
    )
    assert "SortMergeJoin" in get_query_plan(joined)
    assert (
        max(collect_column(joined.groupBy(spark_partition_id()).count(), "count"))
        < 5000
    )


@pytest.mark.parametrize("buckets", [4, 4096])
def test_quantiles_match_numpy_with_ties_and_near_ties(spark, buckets):
    rng = np.random.default_rng(0)
    values = [
        *-rng.random(500),
        *[-0.5] * 300,
        *(-0.5 + rng.random(50) * 1e-9),
        -1.0,
        0.0,
    ]
    df = make_df(
        spark, build_schema(id=LONG, x=DOUBLE), ({"x": value} for value in values)
    )
    probabilities = [0, 0.01, 0.05, 0.5, 0.66, 1]
    exact = compute_quantiles(
        df, "x", probabilities, len(values), (-1.0, 0.0), buckets=buckets
    )
    assert exact == pytest.approx(np.quantile(values, probabilities), abs=1e-14)

    approximate = compute_quantiles(
        df, "x", probabilities, len(values), (-1.0, 0.0), 0.02, buckets
    )
    lower_bounds = np.quantile(
        values, np.maximum(np.array(probabilities) - 0.02, 0), method="lower"
    )
    assert (lower_bounds <= approximate).all() and (
        np.array(approximate) <= exact
    ).all()


def test_quantiles_of_single_row_and_empty_input(spark):
    single_row_df = spark.range(1).select(lit(-0.4).alias("x"))
    assert compute_quantiles(single_row_df, "x", [0.05], 1, (-1.0, 0.0)) == [-0.4]
    assert compute_quantiles(single_row_df.limit(0), "x", [0.05], 0, (-1.0, 0.0)) == [
        None
    ]


def test_connected_components_of_chain_star_and_random_edges(spark, setting):
    # Small Arrow batches each cover only a few edges, which forces multiple iterations.
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    rng = random.Random(3)
    edges = [
        *((f"chain{n}", f"chain{n + 1}") for n in range(300)),
        *(("hub", f"spoke{n}") for n in range(300)),
        *((f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(150)),
    ]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    edges_df = make_df(
        spark, build_schema(a=STRING, b=STRING), ({"a": a, "b": b} for a, b in edges)
    )
    components = (
        connected_components(edges_df).groupBy("leader").agg(collect_list("node"))
    )
    assert sorted(sorted(nodes) for _, nodes in collect_tuples(components)) == sorted(
        map(sorted, set(expected.values()))
    )


def test_clusters_count_each_linking_event_once(spark):
    flows = [
        ("b", "c", "c2_beacon"),
        ("c", "b", "c2_beacon"),
        ("a", "c", "exfiltration"),
        ("z", "z", "c2_beacon"),
        ("a", "z", "recon"),
        ("y", None, "c2_beacon"),
    ]
    events_df = events(
        spark, *({"src_ip": s, "dst_ip": d, "event_type": t} for s, d, t in flows)
    )
    assert sorted(collect_tuples(attack_clusters(events_df))) == [
        ("a", "a", 3, 3),
        ("b", "a", 3, 3),
        ("c", "a", 3, 3),
        ("z", "z", 1, 1),
    ]


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, *(spark.range(n).count for n in (3, 1, 2))) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
