"""Isolation trees as NumPy arrays: what a single task does for `forest`.

After Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008). A tree is kept as its leaves. Each leaf
is a box, `low < value <= high` in every feature, with the path length of the rows that fall in it.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd

_WORD_BITS = 64
_ROWS_PER_BATCH = 128


def average_path_length(size: int) -> float:
    """The expected number of further splits that would isolate one of `size` rows."""
    if size <= 2:
        return float(size == 2)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def build_tree(sample: np.ndarray, random: np.random.Generator) -> Iterator[tuple]:
    """The leaves of one tree, as (low, high, path length)."""
    depth_limit = math.ceil(math.log2(len(sample)))
    unbounded = np.full(sample.shape[1], np.inf)
    nodes = [(sample, 0, -unbounded, unbounded)]
    while nodes:
        rows, depth, low, high = nodes.pop()
        smallest = rows.min(axis=0)
        largest = rows.max(axis=0)
        varying = np.flatnonzero(smallest < largest)
        if depth == depth_limit or len(varying) == 0:
            yield low, high, depth + average_path_length(len(rows))
            continue
        feature = varying[random.integers(len(varying))]
        drawn = random.uniform(smallest[feature], largest[feature])
        split = drawn if drawn < largest[feature] else smallest[feature]
        left_high, right_low = high.copy(), low.copy()
        left_high[feature] = right_low[feature] = split
        left = rows[:, feature] <= split
        nodes.append((rows[left], depth + 1, low, left_high))
        nodes.append((rows[~left], depth + 1, right_low, high))


class LeafIndex:
    """Finds a row's leaf in every tree at once, without walking down any of them.

    The split values cut each feature into intervals, and each interval has a bit set of the
    leaves that span it. The leaves that hold a row are the AND of one bit set per feature. Trees
    never share a word, so at most one bit per word survives. The idea is that of Lucchese et al.,
    "QuickScorer" (SIGIR 2015).
    """

    def __init__(
        self, tree: np.ndarray, low: np.ndarray, high: np.ndarray, length: np.ndarray
    ):
        """Take the leaves of trees 0, 1, 2 and so on, in that order."""
        leaves = np.bincount(tree)
        padding = -leaves % _WORD_BITS
        word, bit = np.divmod(
            np.arange(len(tree)) + (padding.cumsum() - padding)[tree], _WORD_BITS
        )
        words = word[-1] + 1
        self._word_starts = np.arange(words) * (_WORD_BITS + 1)
        self._lengths = np.zeros((words, _WORD_BITS + 1))
        self._lengths[word, bit] = length / len(leaves)

        masks = np.uint64(1) << bit.astype(np.uint64)
        self._features = []
        for lows, highs in zip(low.T, high.T):
            splits = np.unique(highs)
            changes = np.zeros((len(splits) + 1, words), np.uint64)
            for edge in (lows, highs):
                np.bitwise_xor.at(
                    changes, (splits.searchsorted(edge, "right"), word), masks
                )
            self._features.append(
                (splits, np.bitwise_xor.accumulate(changes, out=changes))
            )

    def mean_path_length(self, columns: list[np.ndarray]) -> np.ndarray:
        """Each row's path length averaged over the trees, given one array per feature."""
        intervals = [
            splits.searchsorted(c) for (splits, _), c in zip(self._features, columns)
        ]
        # Events repeat themselves, so each combination of intervals is looked up only once.
        combination = np.zeros(len(columns[0]), np.int64)
        for (splits, _), interval in zip(self._features, intervals):
            combination, distinct = pd.factorize(combination * len(splits) + interval)
        example = np.empty(len(distinct), np.int64)
        example[combination] = np.arange(len(combination))

        means = np.empty(len(example))
        for start in range(0, len(means), _ROWS_PER_BATCH):
            step = slice(start, start + _ROWS_PER_BATCH)
            rows = example[step]
            held, *others = (
                sets[at[rows]] for (_, sets), at in zip(self._features, intervals)
            )
            for spanned in others:
                held &= spanned
            # The place of the surviving bit; 64, which has length 0, if there is none.
            bits = np.bitwise_count(held - np.uint64(1))
            means[step] = self._lengths.take(self._word_starts + bits).sum(axis=1)
        return means[combination]
