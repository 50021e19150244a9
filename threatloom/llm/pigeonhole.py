"""Plan a Hamming-distance search over 64-bit fingerprints using the general pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, so that the thresholds
sum to `distance - m + 1`. Two fingerprints within `distance` are then within the threshold in at
least one partition (Qin et al., "GPH: similarity search in Hamming space", ICDE 2018). Any such
allocation gives exact results, so each fingerprint uses the one with the fewest estimated
candidates: it skips a partition where it falls in a hot bucket and widens the radius in another.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

FINGERPRINT_BITS = 64
# Shuffling one probe takes about as long as verifying this many candidates.
PROBE_COST = 50
# Wider partitions are split into several histogram slices, which are assumed to be independent.
HISTOGRAM_BITS = 13

BitPositions = Sequence[int]


def choose_partition_count(n_fingerprints: int, distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Wider partitions produce fewer false positives but need more probes.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = FINGERPRINT_BITS // n_partitions
        radii = (
            (distance + 1 + part) // n_partitions - 1 for part in range(n_partitions)
        )
        return sum(_hamming_ball_size(width, r) for r in radii) * (
            PROBE_COST + n_fingerprints / 2**width
        )

    return min(range(1, min(distance + 1, FINGERPRINT_BITS) + 1), key=estimate_cost)


def to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    as_bytes = fingerprints.astype("<u8").view(np.uint8)
    return np.unpackbits(as_bytes, bitorder="little").reshape(-1, FINGERPRINT_BITS)


def partition_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, n_partitions: int
) -> list[BitPositions]:
    """Greedily group the most correlated bits into partitions of equal width.

    `cooccurrence[i, j]` counts the fingerprints with both bits i and j set. Correlated bits cause
    bucket skew, and grouping them keeps the other partitions selective.
    """
    joint = cooccurrence / max(n_fingerprints, 1)
    covariance = joint - np.outer(joint.diagonal(), joint.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    correlation = np.abs(covariance) / np.outer(stddev, stddev)

    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for width in map(len, np.array_split(unassigned, n_partitions)):
        selected = []
        for _ in range(width):
            affinity = correlation[np.ix_(unassigned, selected or unassigned)].sum(
                axis=1
            )
            selected.append(unassigned.pop(int(affinity.argmax())))
        partitions.append(selected)
    return partitions


def histogram_slices(
    partitions: Sequence[BitPositions],
) -> list[tuple[int, BitPositions]]:
    """Return (partition index, bit positions) for each slice that gets its own histogram."""
    return [
        (part, bits.tolist())
        for part, partition in enumerate(partitions)
        for bits in np.array_split(partition, -(-len(partition) // HISTOGRAM_BITS))
    ]


def slice_values(fingerprints: np.ndarray, bits: BitPositions) -> np.ndarray:
    return to_bit_matrix(fingerprints)[:, bits] @ (1 << np.arange(len(bits)))


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and the statistics used to choose their thresholds."""

    distance: int
    fingerprints: int
    partitions: Sequence[BitPositions]
    # For each histogram slice and value: the fraction of fingerprints at distance 0, 1, and so on.
    shares: Sequence[np.ndarray]

    @classmethod
    def from_histograms(
        cls, distance: int, partitions: Sequence[BitPositions], histograms: np.ndarray
    ) -> "SearchPlan":
        total, fractions = int(histograms[0].sum()), []
        for (_, bits), histogram in zip(histogram_slices(partitions), histograms):
            values = np.arange(1 << len(bits))
            by_distance = np.zeros((len(values), distance + 1), np.float32)
            by_distance[:, 0] = histogram[values] / max(total, 1)
            for bit in range(len(bits)):
                by_distance[:, 1:] += by_distance[values ^ (1 << bit), :-1]
            fractions.append(by_distance)
        return cls(distance, total, partitions, fractions)

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate probe and candidate cost, indexed by [partition, fingerprint, threshold + 1]."""
        n_radii = self.distance + 1
        counts_by_distance = np.zeros(
            (len(self.partitions), len(fingerprints), n_radii)
        )
        counts_by_distance[:, :, 0] = self.fingerprints
        for (part, bits), slice_fractions in zip(
            histogram_slices(self.partitions), self.shares
        ):
            fractions = slice_fractions[slice_values(fingerprints, bits)]
            previous = counts_by_distance[part].copy()
            for radius in range(n_radii):
                convolution_terms = previous[:, : radius + 1] * fractions[:, radius::-1]
                counts_by_distance[part, :, radius] = convolution_terms.sum(axis=1)
        probe_counts = [
            [_hamming_ball_size(len(bits), radius) for radius in range(n_radii)]
            for bits in self.partitions
        ]
        search_costs = (
            counts_by_distance.cumsum(axis=2)
            + PROBE_COST * np.array(probe_counts, float)[:, None, :]
        )
        return np.pad(search_costs, ((0, 0), (0, 0), (1, 0)))

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the lowest-cost thresholds for an exact search, indexed by [partition, fingerprint].

        Dynamic programming allocates a budget of `distance + 1` units across the partitions. Each
        partition's threshold is its allocation minus 1.
        """
        costs = self.costs(fingerprints)
        min_costs, backpointers = costs[0], []
        for cost in costs[1:]:
            options = [
                cost[:, : budget + 1] + min_costs[:, budget::-1]
                for budget in range(cost.shape[1])
            ]
            backpointers.append(
                np.stack([option.argmin(axis=1) for option in options], axis=1)
            )
            min_costs = np.stack([option.min(axis=1) for option in options], axis=1)

        remaining = np.full(len(fingerprints), self.distance + 1)
        allocations = []
        for backpointer in reversed(backpointers):
            allocations.append(backpointer[np.arange(len(remaining)), remaining])
            remaining = remaining - allocations[-1]
        return np.stack([remaining, *reversed(allocations)]) - 1

    def entries(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the index entries for each partition as (partition, bucket keys, fingerprints)."""
        for part, bits in enumerate(self.partitions):
            yield part, fingerprints & _bit_mask(bits), fingerprints

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (partition, bucket keys, fingerprints) for all buckets within the thresholds."""
        thresholds = self.thresholds(fingerprints)
        for part, bits in enumerate(self.partitions):
            for radius in range(thresholds[part].max() + 1):
                queries = fingerprints[thresholds[part] >= radius]
                flip_masks = np.array(
                    [_bit_mask(subset) for subset in combinations(bits, radius)],
                    np.uint64,
                )
                bucket_keys = (queries & _bit_mask(bits))[:, None] ^ flip_masks
                yield part, bucket_keys.ravel(), np.repeat(queries, len(flip_masks))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, n_flips) for n_flips in range(radius + 1))


def _bit_mask(bits: BitPositions) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))
