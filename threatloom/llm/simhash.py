"""Near-duplicate detection with SimHash fingerprints (Charikar, STOC 2002).

Texts are scanned once. Fingerprints are deduplicated first, so exact duplicates add no search cost.
The distinct fingerprints probe the buckets planned by `pigeonhole`, and skewed buckets are split
into tiles of bounded size. Each task verifies its candidate pairs and emits only a spanning forest
of the matches, which preserves the connected components without materializing every pair.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from threatloom.llm import pigeonhole
from threatloom.llm.batches import (
    Batches,
    concat_ranges,
    slices_by_size,
    rebatch_by_key,
)
from threatloom.llm.pigeonhole import FINGERPRINT_BITS, HISTOGRAM_BITS, SearchPlan
from threatloom.llm.text import (
    WHITESPACE_TOKEN_PATTERN,
    document_key,
    map_sliding_windows,
    words,
)
from threatloom.operators.clusters import connected_components
from threatloom.operators.joins import broadcast_if_small, skew_aware_join
from threatloom.scratch import checkpoint, spool

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Approximate number of index entries, and of probes, in each tile of a skewed bucket.
TILE_SIZE = 2_000

_BATCH_HASHES = 1 << 18
_BATCH_FINGERPRINTS = 2_048
_BATCH_PAIRS = 1 << 18


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `documents` (doc_id, text).

    A fingerprint bit is 1 if it is set in more than half of the XXH64 hashes of the text's
    shingles, so ties give 0. Fingerprints within Hamming distance `max_distance` are connected,
    and `component_id` is the smallest `doc_id` in the connected component.

    A text shorter than `shingle_words` forms a single shingle, and a null or blank text has
    fingerprint 0. Texts are never truncated. Duplicate rows and rows with a null id are preserved.
    Rows with a null id are clustered normally but never supply the `component_id`. Other columns
    are ignored.
    """
    grouped_df = _with_groups(documents, shingle_words, max_distance)
    component_id = coalesce(col("group.first.doc_id"), col("key.doc_id"))
    return grouped_df.select(
        "key.doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` component.

    All columns are preserved. Exact duplicates, including the id, are reduced to one row. A row
    with a null id is kept only if its component has no non-null id.
    """
    duplicates_df = (
        _with_groups(documents, shingle_words, max_distance)
        .filter(isnotnull("group"))
        .groupBy("key", (col("key") == col("group.first")).alias("stays"))
        .count()
    )
    duplicates_df = broadcast_if_small(
        duplicates_df.filter(~col("stays") | (col("count") > 1))
    )
    keyed_df = documents.select(document_key(), struct("*").alias("row"))
    deduped_df = keyed_df.join(duplicates_df, "key", "left_anti")
    repeated_keys = duplicates_df.filter("stays").select("key")
    if not repeated_keys.isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(repeated_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return deduped_df.select("row.*")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each document's `key` and its SimHash `fingerprint` as a signed 64-bit integer."""

    def hash_shingle(*shingle: Column) -> Column:
        return xxhash64(concat_ws(" ", *shingle))

    @arrow_udf("long")
    def compute_simhash(hashes: pa.Array) -> pa.Array:
        sizes = np.maximum(hashes.value_lengths().to_numpy(), 256)
        results = [
            _majority_bits(hashes[chunk])
            for chunk in slices_by_size(sizes, _BATCH_HASHES)
        ]
        return pa.array(np.concatenate(results) if results else [], pa.int64())

    hashes = when(
        size("words").between(1, shingle_words - 1), array(hash_shingle(col("words")))
    ).otherwise(map_sliding_windows("words", shingle_words, hash_shingle))
    tokenized_df = documents.select(
        document_key(), words("text", WHITESPACE_TOKEN_PATTERN).alias("words")
    )
    return tokenized_df.select("key", compute_simhash(hashes).alias("fingerprint"))


def cluster_fingerprints(
    distinct_df: DataFrame, max_distance: int = MAX_DISTANCE, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each `fingerprint` that has a near duplicate, with its component label as `leader`."""
    plan = _plan_search(distinct_df, max_distance)

    def emit_entries_and_probes(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_FINGERPRINTS):
                chunk = _to_uint64(
                    batch["fingerprint"][start : start + _BATCH_FINGERPRINTS]
                )
                for is_probe, buckets in (
                    (False, plan.entries(chunk)),
                    (True, plan.probes(chunk)),
                ):
                    for part, values, source_fingerprints in buckets:
                        yield pa.record_batch(
                            {
                                "part": np.full(len(values), part, np.int8),
                                "value": values.view(np.int64),
                                "fingerprint": source_fingerprints.view(np.int64),
                                "is_probe": np.full(len(values), is_probe),
                            }
                        )

    def verify_candidates(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "tile"):
            src, dst = _find_spanning_edges(batch, max_distance)
            yield pa.record_batch({"a": src.view(np.int64), "b": dst.view(np.int64)})

    bucketed_df = distinct_df.select("fingerprint").mapInArrow(
        emit_entries_and_probes,
        "part byte, value long, fingerprint long, is_probe boolean",
    )
    edges = (
        _assign_tiles(bucketed_df, tile_size)
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint", desc("is_probe"))
        .mapInArrow(verify_candidates, "a long, b long")
        .distinct()
        .select(col("a").cast("string"), col("b").cast("string"))
    )
    members = connected_components(spool(edges))
    return members.select(
        col("node").cast("long").alias("fingerprint"), col("leader").cast("long")
    )


def _with_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return `fingerprints` with a `group` struct (first, size), which is null for singletons."""
    fingerprints_df = spool(fingerprints(documents, shingle_words))
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    distinct_df = spool(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("rank"), F.count("*").alias("size")
        )
    )
    members = checkpoint(
        distinct_df.join(
            cluster_fingerprints(distinct_df, max_distance), "fingerprint", "left"
        )
        .filter(isnotnull("leader") | (col("size") > 1))
        .withColumn("leader", coalesce("leader", "fingerprint"))
    )
    groups = members.groupBy("leader").agg(
        struct(F.min("rank")["key"].alias("first"), F.sum("size").alias("size")).alias(
            "group"
        )
    )
    grouped_df = skew_aware_join(
        members.select("fingerprint", "leader"), groups, ["leader"], "fingerprint"
    )
    return skew_aware_join(
        fingerprints_df, grouped_df.drop("leader"), ["fingerprint"], "key", "left"
    )


def _majority_bits(hashes: pa.ListArray) -> np.ndarray:
    """Compute the bitwise majority of each hash list from one histogram per byte position."""
    lengths = hashes.value_lengths().to_numpy()
    hash_bytes = hashes.flatten().to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
    bin_offsets = np.repeat(np.arange(len(lengths)) * 256, lengths)
    byte_to_bits = pigeonhole.to_bit_matrix(np.arange(256))[:, :8].astype(float)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(lengths) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hash_bytes.T
    ]
    majority = 2 * np.hstack(bit_counts) > lengths[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _plan_search(distinct_df: DataFrame, max_distance: int) -> SearchPlan:
    """Build a search plan from bit co-occurrence counts and histograms over all fingerprints."""

    def count_bit_pairs(chunk: np.ndarray) -> np.ndarray:
        bits = pigeonhole.to_bit_matrix(chunk).astype(float)
        return np.append(bits.T @ bits, len(chunk))

    *pair_counts, count = _sum_counters(distinct_df, count_bit_pairs)
    num_partitions = pigeonhole.choose_partition_count(int(count), max_distance)
    partitions = pigeonhole.partition_bits(
        np.reshape(pair_counts, (FINGERPRINT_BITS, FINGERPRINT_BITS)),
        count,
        num_partitions,
    )

    def compute_histograms(chunk: np.ndarray) -> np.ndarray:
        slices = pigeonhole.histogram_slices(partitions)
        values = (pigeonhole.slice_values(chunk, bits) for _, bits in slices)
        return np.concatenate(
            [np.bincount(x, minlength=1 << HISTOGRAM_BITS) for x in values]
        )

    histograms = _sum_counters(distinct_df, compute_histograms).reshape(
        -1, 1 << HISTOGRAM_BITS
    )
    return SearchPlan.from_histograms(max_distance, partitions, histograms)


def _sum_counters(
    distinct_df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-length counter arrays returned by `count_fn` over all fingerprints."""
    zeros = count_fn(np.zeros(0, np.uint64)).astype(np.int64)

    def sum_partition(batches: Batches) -> Batches:
        total = sum(
            (count_fn(_to_uint64(batch["fingerprint"])) for batch in batches), zeros
        )
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "n": total[nonzero_indices].astype(np.int64)}
        )

    partial_sums = distinct_df.select("fingerprint").mapInArrow(
        sum_partition, "cell long, n long"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = zeros.copy()
    totals[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return totals


def _assign_tiles(bucketed_df: DataFrame, tile_size: int) -> DataFrame:
    """Split each bucket into a grid so that every entry-probe pair shares exactly one `tile`."""
    is_probe = col("is_probe")
    grid_sizes = (
        bucketed_df.groupBy("part", "value")
        .agg(
            (floor(count_if(~is_probe) / tile_size) + 1).alias("rows"),
            (floor(count_if(is_probe) / tile_size) + 1).alias("columns"),
        )
        .filter(col("rows") * col("columns") > 1)
    )
    joined_df = skew_aware_join(
        bucketed_df, grid_sizes, ["part", "value"], "fingerprint", "left"
    )
    num_rows = coalesce("rows", lit(1))
    num_cols = coalesce("columns", lit(1))
    salt = pmod(xxhash64("fingerprint"), when(is_probe, num_cols).otherwise(num_rows))
    replicas = explode(
        sequence(lit(0), when(is_probe, num_rows).otherwise(num_cols) - 1)
    )
    replica = col("other")
    tile_index = when(is_probe, replica * num_cols + salt).otherwise(
        salt * num_cols + replica
    )
    return joined_df.withColumn("other", replicas).select(
        xxhash64("part", "value", tile_index).alias("tile"), "fingerprint", "is_probe"
    )


def _find_spanning_edges(
    tiles: pa.RecordBatch, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the preceding entries in its tile and return (node, root) edges.

    Later entries can be skipped: the search is exact in both directions, so their own probes find
    those pairs.
    """
    tile_ids = tiles["tile"].to_numpy()
    is_probe = tiles["is_probe"].to_numpy(zero_copy_only=False)
    nodes, node_indices = np.unique(
        _to_uint64(tiles["fingerprint"]), return_inverse=True
    )
    entries = node_indices[~is_probe]
    probes = node_indices[is_probe]
    entries_before = np.cumsum(~is_probe) - ~is_probe
    candidate_starts = entries_before[np.searchsorted(tile_ids, tile_ids[is_probe])]
    candidate_counts = entries_before[is_probe] - candidate_starts

    roots = np.arange(len(nodes))
    for chunk in slices_by_size(candidate_counts, _BATCH_PAIRS):
        src = np.repeat(probes[chunk], candidate_counts[chunk])
        dst = entries[concat_ranges(candidate_starts[chunk], candidate_counts[chunk])]
        is_match = np.bitwise_count(nodes[src] ^ nodes[dst]) <= max_distance
        roots = _union_sets(roots, src[is_match], dst[is_match])
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def _union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the sets of each pair, compressing paths so every node points to its set's minimum."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _to_uint64(signed: pa.Array) -> np.ndarray:
    return signed.to_numpy().view(np.uint64)
