"""Exact top-k search by inner product, with block-at-a-time pruning.

Vectors are indexed in blocks of consecutive ids, and each dimension is treated as a term. A block's
maximum and minimum weight per term bound the score of all its vectors. A query visits the blocks in
descending order of their upper bounds, scores each using the block's forward index, and stops when
the next bound is below its kth score (Mallia, Suel and Tonellotto, "Faster learned sparse retrieval
with block-max pruning", SIGIR 2024).

Each vector shard is paired with each query group in a task of bounded size, which emits only its
local top k per query. Pruning is most effective when vectors are sparse or adjacent ids have
similar vectors; the result is exact either way.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from threatloom.scratch import spool

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
_MAX_CELLS_PER_STEP = 1 << 19


@dataclass(frozen=True)
class BlockConfig:
    """Block, shard and query group sizes. These affect speed and memory use, but not results."""

    block_vectors: int = 32
    shard_vectors: int = 8_192
    group_queries: int = 4_096


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and `vector`, quantising each `embedding` component x to floor(scale * x).

    Embeddings that are null or have a null or non-finite component are dropped. Components outside
    the int64 range are clamped. Other columns are ignored.
    """

    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < float("inf"), lit(False))

    scaled = transform("embedding", lambda value: floor(value.cast("double") * scale))
    valid_df = embeddings.filter(forall("embedding", is_finite))
    return valid_df.select("vec_id", scaled.alias("vector"))


def search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    config: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Find each query's top `k` vectors by inner product, excluding its own `vec_id`.

    Both inputs have `vec_id` and an integer `vector`. Returns `query_id`, `rank` (1-based),
    `vec_id` and `score`. Ties go to the smaller id; with fewer than `k` candidates, all are
    returned.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Shorter and empty vectors are zero-padded. Scores are exact
    and clamped to the int64 range. Other columns are ignored.
    """
    queries = spool(_deduplicate_vectors(queries))
    vectors = spool(_deduplicate_vectors(vectors))
    num_shards = vectors.count() // config.shard_vectors + 1
    num_groups = queries.count() // config.group_queries + 1

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    def hash_bucket(num_buckets: int, key: Column) -> Column:
        return pmod(xxhash64(key), lit(num_buckets))

    vec_id = col("vec_id")
    shard_id = hash_bucket(num_shards, floor(vec_id / config.block_vectors))
    sharded_vectors = vectors.withColumn("shard", shard_id).withColumn(
        "group", explode_range(num_groups)
    )
    grouped_queries = queries.withColumn("shard", explode_range(num_shards)).withColumn(
        "group", hash_bucket(num_groups, vec_id)
    )

    def search_shard(query_group: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        query_matrix, shard_matrix = _matrices(query_group["vector"], shard["vector"])
        index = BlockIndex(
            shard["vec_id"].to_numpy(), shard_matrix, config.block_vectors
        )
        return pa.table(index.top(query_group["vec_id"].to_numpy(), query_matrix, k))

    top_k_per_shard = (
        grouped_queries.groupBy("shard", "group")
        .cogroup(sharded_vectors.groupBy("shard", "group"))
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = top_k_per_shard.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(col("rank") <= k)


class BlockIndex:
    """Block-max index over the vectors of one shard, which must be sorted by ascending id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_vectors: int):
        num_blocks = -(-len(ids) // block_vectors)
        # Pad the last block with its last vector; padding has out-of-range rows and is ignored.
        self._rows = np.arange(num_blocks * block_vectors).reshape(
            num_blocks, block_vectors
        )
        self._forward = vectors[np.minimum(self._rows, len(ids) - 1)]
        self._maxima, self._minima = self._forward.max(axis=1), self._forward.min(
            axis=1
        )
        self._ids = ids
        self.blocks_scored = 0

    def top(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> dict[str, np.ndarray]:
        """Return the `query_id`, `vec_id` and `score` columns of each query's top `k` results."""
        scores = np.full((len(query_ids), k), _LOWEST)
        rows = np.full((len(query_ids), k), len(self._ids))
        if len(self._ids):
            batch_size = max(
                _MAX_CELLS_PER_STEP // max(self._forward[0].size, len(self._forward)), 1
            )
            for start in range(0, len(query_ids), batch_size):
                batch = slice(start, start + batch_size)
                self._visit_blocks(
                    query_ids[batch], weights[batch], scores[batch], rows[batch]
                )
        is_valid = rows < len(self._ids)
        return {
            "query_id": np.repeat(query_ids, is_valid.sum(axis=1)),
            "vec_id": self._ids[rows[is_valid]],
            "score": scores[is_valid],
        }

    def _visit_blocks(
        self,
        query_ids: np.ndarray,
        weights: np.ndarray,
        scores: np.ndarray,
        rows: np.ndarray,
    ) -> None:
        """Fill `scores` and `rows` in place, best first, scoring one block per query at a time."""
        bounds = (
            np.maximum(weights, 0) @ self._maxima.T
            + np.minimum(weights, 0) @ self._minima.T
        )
        bounds = _as_int64(bounds)
        active = np.arange(len(weights))
        for blocks in np.argsort(~bounds, axis=1, kind="stable").T:
            bound = bounds[active, blocks[active]]
            kth_score = scores[active, -1]
            may_win_tie = self._rows[blocks[active], 0] < rows[active, -1]
            active = active[(bound > kth_score) | ((bound == kth_score) & may_win_tie)]
            if not len(active):
                return
            self.blocks_scored += len(active)

            new_rows = self._rows[blocks[active]]
            new_scores = _as_int64(
                self._forward[blocks[active]] @ weights[active, :, None]
            )[:, :, 0]
            is_self_match = (
                self._ids.take(new_rows, mode="clip") == query_ids[active, None]
            )
            is_excluded = is_self_match | (new_rows >= len(self._ids))
            new_scores[is_excluded], new_rows[is_excluded] = _LOWEST, len(self._ids)

            may_improve = new_scores.max(axis=1) >= scores[active, -1]
            to_update = active[may_improve]
            all_scores = np.hstack([scores[to_update], new_scores[may_improve]])
            all_rows = np.hstack([rows[to_update], new_rows[may_improve]])
            top_indices = np.lexsort((all_rows, ~all_scores))[:, : scores.shape[1]]
            scores[to_update] = np.take_along_axis(all_scores, top_indices, axis=1)
            rows[to_update] = np.take_along_axis(all_rows, top_indices, axis=1)


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = isnotnull("vec_id") & forall("vector", lambda value: value.isNotNull())
    return (
        vectors.filter(is_valid)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(col("vector").cast("array<long>")).alias("vector"))
    )


def _matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad vectors to equal-width matrices in the fastest dtype with exact inner products."""
    arrays = [column.combine_chunks() for column in columns]
    lengths = [array.value_lengths().to_numpy() for array in arrays]
    width = max(int(row_lengths.max(initial=1)) for row_lengths in lengths)
    matrices, product_bound = [], width
    for array, row_lengths in zip(arrays, lengths):
        matrix = np.zeros((len(array), width), np.int64)
        matrix[np.arange(width) < row_lengths[:, None]] = array.flatten().to_numpy()
        product_bound *= max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
        matrices.append(matrix)
    return [
        matrix.astype(float if product_bound < 2**53 else object) for matrix in matrices
    ]


def _as_int64(products: np.ndarray) -> np.ndarray:
    may_overflow = products.dtype == object
    return (np.clip(products, _LOWEST, _HIGHEST) if may_overflow else products).astype(
        np.int64
    )
