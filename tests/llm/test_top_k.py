import math
import random

import numpy as np
import pytest

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import table
from threatloom.llm import queries
from threatloom.llm.top_k import BlockIndex, BlockConfig, quantise, search


def brute_force(rows, k):
    vectors = {}
    for vec_id, vector in rows:
        if vec_id is not None and vector is not None and None not in vector:
            vectors[vec_id] = min(vector, vectors.get(vec_id, vector))
    for query_id, query in vectors.items():
        dot_products = {
            i: sum(a * b for a, b in zip(query, v)) for i, v in vectors.items()
        }
        scores = {
            i: max(-(2**63), min(p, 2**63 - 1))
            for i, p in dot_products.items()
            if i != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        yield from ((query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1))


def assert_matches_reference(spark, rows, k=10, layout=BlockConfig()):
    vectors = table(spark, "vec_id long, vector array<long>", rows)
    assert sorted(collect_tuples(search(vectors, vectors, k, layout))) == sorted(
        brute_force(rows, k)
    )


def test_query_matches_reference_sql(spark, data_dir, database):
    result = queries.nearest_vectors(spark, data_dir)
    assert assert_same_rows(result, database, queries.NEAREST_VECTORS_SQL) > 0


@pytest.mark.parametrize("spread", [1, 1000])
def test_sharded_search_handles_ties_and_skew(spark, spread):
    rng = random.Random(spread)
    rows = [
        (
            n - 100,
            (
                [1, 1, -1]
                if n % 3 == 0
                else [rng.randint(-spread, spread) for _ in range(3)]
            ),
        )
        for n in range(300)
    ]
    assert_matches_reference(
        spark,
        rows,
        layout=BlockConfig(block_vectors=4, shard_vectors=70, group_queries=110),
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, [1, None]),
        (None, [5]),
        (3, []),
        (4, [2] * 5000),
        (5, [-3]),
        (5, [-3]),
    ]
    rows += [
        (6, [7, 1]),
        (6, [7, 0]),
        (7, [2**62, 1]),
        (8, [-(2**63), 3]),
        (9, [1, 2**53 + 1]),
    ]
    assert_matches_reference(spark, rows)
    assert_matches_reference(spark, [(1, [1])])
    assert_matches_reference(spark, [])


def test_quantise_rounds_down_and_drops_null_or_non_finite_vectors(spark):
    rows = [(1, [0.5, -0.0001, 1e30]), (2, []), (3, None), (4, [None]), (5, [math.nan])]
    embeddings = table(
        spark, "vec_id long, embedding array<float>", [*rows, (6, [1, -math.inf])]
    )
    assert sorted(collect_tuples(quantise(embeddings))) == [
        (1, [512, -1, 2**63 - 1]),
        (2, []),
    ]


def test_prunes_blocks_with_low_upper_bound():
    rng = np.random.default_rng(11)
    vectors = np.repeat(100 * np.eye(50), 32, axis=0) + rng.integers(-2, 3, (1600, 50))
    ids = np.arange(1600)
    index = BlockIndex(ids, vectors, block_vectors=32)
    actual = index.top(ids[::100], vectors[::100], k=5)

    scores = vectors[::100] @ vectors.T
    scores[range(16), ids[::100]] = -np.inf
    assert (
        actual["vec_id"].tolist()
        == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )
    assert index.blocks_scored == 16
