"""Cluster IPs into incidents using the connected components of beacon and exfiltration flows.

The graph is contracted until no edges remain (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020). In each iteration, every node is merged into the lowest-ranked node
it is known to be connected to. Ranks are re-randomized per iteration, so even a long path shrinks
by a constant fraction each time, and the number of iterations is logarithmic.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    xxhash64,
)

from threatloom.operators.joins import skew_aware_join
from threatloom.scratch import checkpoint

LINKING_EVENT_TYPES = ("c2_beacon", "exfiltration")


def attack_clusters(events: DataFrame) -> DataFrame:
    """Return each linked IP with its cluster's ID (the smallest IP), size and link event count."""
    is_linking_event = col("event_type").isin(*LINKING_EVENT_TYPES)
    edges_df = checkpoint(
        events.filter(is_linking_event & isnotnull("src_ip") & isnotnull("dst_ip"))
        .groupBy(
            least("src_ip", "dst_ip").alias("a"),
            greatest("src_ip", "dst_ip").alias("b"),
        )
        .agg(count("*").alias("events"))
    )
    # Attribute each edge's events to only one endpoint to avoid double counting.
    node_events_df = edges_df.groupBy(col("a").alias("node")).agg(
        F.sum("events").alias("events")
    )
    components_df = connected_components(edges_df.select("a", "b"))
    clusters_df = (
        components_df.join(node_events_df, "node", "left")
        .groupBy("leader")
        .agg(
            F.min("node").alias("cluster_id"),
            count("*").alias("cluster_size"),
            F.sum("events").alias("cluster_events"),
        )
    )
    return skew_aware_join(components_df, clusters_df, ["leader"], "node").select(
        col("node").alias("ip"), "cluster_id", "cluster_size", "cluster_events"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its component's `leader`, given undirected edges (strings `a` and `b`)."""
    leader_dfs = []
    while not leader_dfs or not edges_df.isEmpty():
        leaders_df = checkpoint(_select_leaders(edges_df, seed=len(leader_dfs)))
        edges_df = checkpoint(_contract_edges(edges_df, leaders_df))
        leader_dfs.append(leaders_df)

    result_df = leader_dfs.pop()
    for prev_df in reversed(leader_dfs):
        joined_df = skew_aware_join(
            prev_df, result_df.toDF("leader", "later"), ["leader"], "node", "left"
        )
        result_df = checkpoint(
            joined_df.select("node", coalesce("later", "leader").alias("leader"))
        )
    return result_df


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    def find_batch_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Run union-find per Arrow batch, so memory stays bounded even for high-degree nodes."""
        for batch in filter(len, batches):
            a, b, rank_a, rank_b = (column.to_pylist() for column in batch.columns)
            edges = list(zip(zip(rank_a, a), zip(rank_b, b)))
            parent = {node: node for edge in edges for node in edge}

            def find_root(node):
                while parent[node] != node:
                    parent[node] = parent[parent[node]]
                    node = parent[node]
                return node

            for edge in edges:
                min_root, max_root = sorted(map(find_root, edge))
                parent[max_root] = min_root
            ranks, leaders = zip(*map(find_root, parent))
            nodes = [node_id for _, node_id in parent]
            yield pa.record_batch({"node": nodes, "rank": ranks, "leader": leaders})

    ranked_df = edges_df.select(
        "a", "b", xxhash64(lit(seed), "a"), xxhash64(lit(seed), "b")
    )
    candidates_df = ranked_df.mapInArrow(
        find_batch_leaders, "node string, rank long, leader string"
    )
    return candidates_df.groupBy("node").agg(min_by("leader", "rank").alias("leader"))


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    a_mapped_df = skew_aware_join(edges_df, leaders_df.toDF("a", "new_a"), ["a"], "b")
    both_mapped_df = skew_aware_join(
        a_mapped_df, leaders_df.toDF("b", "new_b"), ["b"], "a"
    )
    return (
        both_mapped_df.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
