import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tests.helpers import collect_tuples
from tests.llm.corpus import (
    whitespace_words,
    make_documents_df,
    random_text,
    read_stored_rows,
    table,
)
from threatloom.llm import pigeonhole, queries
from threatloom.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
)


def reference_fingerprint(text):
    words = whitespace_words(text)
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[start : start + 4]), 42)
        for start in starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints, distance=4):
    """Map each fingerprint to its connected component by comparing all pairs."""
    components = {value: frozenset([value]) for value in fingerprints}
    for a, b in combinations(list(components), 2):
        if (a ^ b).bit_count() <= distance and components[a] != components[b]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def brute_force(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = brute_force_components(value for _, value in fingerprints)
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other in fingerprints
            if other in components[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None)


def flip_random_bits(rng, value, num_flips, bit_width=64):
    return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_flips))


def build_search_plan(values, parts, distance=4):
    fingerprints = np.array(values, np.uint64)
    bits = pigeonhole.to_bit_matrix(fingerprints).astype(float)
    partitions = pigeonhole.partition_bits(bits.T @ bits, len(fingerprints), parts)
    histograms = [
        np.bincount(
            pigeonhole.slice_values(fingerprints, bits), minlength=1 << len(bits)
        )
        for _, bits in pigeonhole.histogram_slices(partitions)
    ]
    return fingerprints, pigeonhole.SearchPlan.from_histograms(
        distance, partitions, histograms
    )


def test_query_matches_brute_force(spark, data_dir):
    reference = brute_force(read_stored_rows(data_dir, "documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in reference
    ]
    assert sorted(
        collect_tuples(queries.simhash_components(spark, data_dir))
    ) == sorted(expected)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})


@pytest.mark.parametrize(("distance", "tile_side"), [(4, 15), (2, 2000)])
def test_dense_clusters_and_chains_match_brute_force(spark, distance, tile_side):
    rng = random.Random(6)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(200):
        chain.append(
            flip_random_bits(
                rng, chain[-1], rng.choice([distance] * 5 + [distance + 1])
            )
        )
    values = {
        *chain,
        *(flip_random_bits(rng, centre, rng.randint(0, 9), 26) for _ in range(500)),
    }
    signed = np.array(list(values), np.uint64).view(np.int64).tolist()

    clusters = {}
    fingerprints_df = table(spark, "fingerprint long", zip(signed))
    for value, leader in collect_tuples(
        cluster_fingerprints(fingerprints_df, distance, tile_side)
    ):
        clusters.setdefault(leader, set()).add(value % 2**64)
    expected = {
        group
        for group in brute_force_components(values, distance).values()
        if len(group) > 1
    }
    assert set(map(frozenset, clusters.values())) == expected


@pytest.mark.parametrize("parts", [2, 3, 4, 5])
def test_thresholds_minimise_cost_and_cover_all_neighbours(parts):
    rng = random.Random(parts)
    fingerprints, plan = build_search_plan(
        [rng.getrandbits(40) for _ in range(5000)], parts
    )
    fingerprints = fingerprints[:50]
    thresholds = plan.thresholds(fingerprints)
    costs = plan.costs(fingerprints)
    allocations = [
        units for units in product(range(6), repeat=parts) if sum(units) == 5
    ]
    min_costs = np.min(
        [costs[range(parts), :, units].sum(axis=0) for units in allocations], axis=0
    )
    plan_costs = (
        np.take_along_axis(costs, thresholds[:, :, None] + 1, axis=2)
        .sum(axis=0)
        .ravel()
    )
    assert (thresholds.sum(axis=0) == 5 - parts).all() and np.allclose(
        plan_costs, min_costs
    )

    probes = {
        (part, *pair)
        for part, *columns in plan.probes(fingerprints)
        for pair in zip(*columns)
    }
    for fingerprint in fingerprints.tolist() * 10:
        neighbour = np.array([flip_random_bits(rng, fingerprint, 4)], np.uint64)
        assert any(
            (part, values[0], fingerprint) in probes
            for part, values, _ in plan.entries(neighbour)
        )


def test_correlated_bits_are_grouped_into_a_skipped_partition():
    rng = random.Random(7)
    correlated_bits = range(0, 64, 5)
    mask = sum(1 << bit for bit in correlated_bits)
    values = [rng.getrandbits(64) & ~mask | rng.choice([0, mask]) for _ in range(5000)]
    fingerprints, plan = build_search_plan(values, parts=5)
    assert sorted(plan.partitions[0]) == list(correlated_bits)
    assert (plan.thresholds(fingerprints)[0] == -1).all()


def test_partition_count_decreases_with_corpus_size():
    assert [
        pigeonhole.choose_partition_count(10**power, 4) for power in (5, 8, 11)
    ] == [5, 3, 2]


def test_edge_case_rows(spark):
    long_text = random_text(random.Random(8), 300_000)
    rows = [
        *[(9, None), (7, ""), (8, " \t\n"), (None, None)],
        *[(1, "One  two"), (2, "one two"), (3, "one\xa0two É")],
        (None, "five words tie two hashes"),
        *[(4, "a row that is repeated")] * 3,
        *[(6, long_text), (5, f"{long_text} and more")],
    ]
    docs = make_documents_df(spark, rows)
    actual = [
        (id_, value % 2**64, min_id)
        for id_, value, min_id in collect_tuples(find_near_duplicates(docs))
    ]
    assert Counter(actual) == Counter(brute_force(rows))

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row[0] for row in collect_tuples(deduplicated)) == Counter(
        [7, 1, 3, None, 4, 5]
    )


def test_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()
