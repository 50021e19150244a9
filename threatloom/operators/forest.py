"""Isolation forest anomaly detection: fit on samples, score all events and flag the outliers.

Spark samples the data and fits the trees in parallel. Only the fitted forest, which has at most
`MAX_TREES` * `SAMPLE_SIZE` leaves regardless of the input size, is collected and broadcast.
Scoring then needs no shuffle.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from threatloom.operators import trees
from threatloom.operators.quantiles import compute_quantiles
from threatloom.operators.scaling import FEATURES, Scaler
from threatloom.schemas import DOUBLE, INFO, SOURCES
from threatloom.scratch import checkpoint
from threatloom.sources.files import Files

# Pickle the `trees` module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(trees)

SAMPLE_SIZE = 256
MAX_TREES = 400
SCORE_BOUNDS = (-1.0, 0.0)

# Oversample so that each tree gets at least this many candidates on average. Getting fewer than
# SAMPLE_SIZE would be more than six standard deviations below the mean.
_CANDIDATES_PER_TREE = SAMPLE_SIZE * 3 // 2
# Maximum rank error of an approximate threshold, as a fraction of the event count.
_RANK_ERROR = 0.0009


@dataclass(frozen=True)
class Settings:
    """Isolation forest hyperparameters.

    `contamination` is the fraction of events to flag. If `approximate` is set, the score threshold
    is computed with an approximate quantile.
    """

    contamination: float = 0.05
    trees: int = 200
    features: Sequence[str] = FEATURES
    seed: int = 42
    approximate: bool = False

    def __post_init__(self):
        if not 0 < self.contamination <= 0.5:
            raise ValueError("contamination must be above 0 and at most 0.5")
        if not 1 <= self.trees <= MAX_TREES:
            raise ValueError(f"a forest has from 1 to {MAX_TREES} trees")


@dataclass(frozen=True)
class Forest:
    """A fitted isolation forest and its feature scaler.

    `leaves` holds the input arrays for `trees.LeafIndex`. It is empty if the forest was fitted on
    fewer than two events.
    """

    scaler: Scaler
    leaves: tuple[np.ndarray, ...]

    @classmethod
    def fit(
        cls,
        events: DataFrame,
        config: Settings = Settings(),
        key_columns: Sequence[str] = ("id",),
    ) -> "Forest":
        """Fit a forest to the events.

        Sampling hashes `key_columns`, so it is independent of row order and partitioning.
        """
        scaler = Scaler.fit(events, config.features)
        if scaler.count < 2:
            return cls(scaler, ())
        leaves = _fit_trees(
            _sample_candidates(events, scaler, config, key_columns), config.seed
        ).toArrow()
        leaves = leaves.sort_by("tree")
        low, high = (_to_matrix(leaves[bound]) for bound in ("low", "high"))
        return cls(
            scaler, (leaves["tree"].to_numpy(), low, high, leaves["length"].to_numpy())
        )

    def score(self, events: DataFrame) -> DataFrame:
        """Add `if_score`, from -1 to 0. Normal events score near -0.5; lower is more anomalous."""
        if not self.leaves:
            return events.withColumn("if_score", lit(-0.5))
        broadcast_leaves = events.sparkSession.sparkContext.broadcast(self.leaves)
        expected_path_length = trees.average_path_length(
            min(SAMPLE_SIZE, self.scaler.count)
        )

        @arrow_udf(DOUBLE)
        def if_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = trees.LeafIndex(*broadcast_leaves.value)
            for batch in batches:
                path_lengths = index.mean_path_length(
                    [column.to_numpy() for column in batch.flatten()]
                )
                yield pa.array(-np.exp2(-path_lengths / expected_path_length))

        features = struct(
            *(value.alias(name) for name, value in self.scaler.columns().items())
        )
        return events.withColumn("if_score", if_score(features))


@dataclass(frozen=True)
class Model:
    """A forest and the score threshold below which events are flagged (None for empty input)."""

    forest: Forest
    threshold: float | None

    def flag(self, scored_events: DataFrame) -> DataFrame:
        """Add `threshold` and `if_anomaly`. Ties at the threshold are not flagged."""
        threshold = lit(self.threshold).cast(DOUBLE)
        is_anomaly = (
            lit(False) if self.threshold is None else col("if_score") < threshold
        )
        return scored_events.withColumns(
            {"threshold": threshold, "if_anomaly": is_anomaly}
        )

    def apply(self, events: DataFrame) -> DataFrame:
        """Score and flag new events with the fitted model."""
        return self.flag(self.forest.score(events))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaler, forest and threshold to a new JSON file."""
        payload = {
            "scaler": asdict(self.forest.scaler),
            "leaves": [array.tolist() for array in self.forest.leaves],
            "threshold": self.threshold,
        }
        Files(spark).publish_text(path, json.dumps(payload))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        payload = json.loads(Files(spark).read_text(path))
        leaves = tuple(np.array(values) for values in payload["leaves"])
        return cls(Forest(Scaler(**payload["scaler"]), leaves), payload["threshold"])


@dataclass(frozen=True)
class DetectionResult:
    """The scored events and the fitted model.

    `scored` is the input with `if_score`, `threshold` and `if_anomaly`. The scores are
    checkpointed, so it is cheap to reuse.
    """

    scored: DataFrame
    model: Model

    @property
    def event_count(self) -> int:
        return self.model.forest.scaler.count


def filter_detector_input(events: DataFrame, source: str | None = None) -> DataFrame:
    """Return the stored events to score: those with a severity, optionally from one source only."""
    if source is not None and source not in SOURCES:
        raise ValueError(f"source must be one of {', '.join(SOURCES)}, not {source!r}")
    valid_events = events.filter(col("severity") >= INFO)
    return (
        valid_events if source is None else valid_events.filter(col("source") == source)
    )


def detect_anomalies(
    events: DataFrame,
    config: Settings = Settings(),
    key_columns: Sequence[str] = ("id",),
    keep: Sequence[str] = ("*",),
) -> DetectionResult:
    """Fit a forest, score all events and flag the lowest-scoring `contamination` fraction.

    The scores are checkpointed once, together with the columns in `keep`.
    """
    forest = Forest.fit(events, config, key_columns)
    columns = events.select(*keep).columns
    scored_events = checkpoint(forest.score(events).select(*columns, "if_score"))
    contamination = config.contamination
    event_count = forest.scaler.count
    rank_error = _RANK_ERROR if config.approximate else 0.0
    [threshold] = compute_quantiles(
        scored_events,
        "if_score",
        [contamination],
        event_count,
        SCORE_BOUNDS,
        rank_error,
    )
    model = Model(forest, threshold)
    return DetectionResult(model.flag(scored_events), model)


def _sample_candidates(
    events: DataFrame, scaler: Scaler, config: Settings, key_columns: Sequence[str]
) -> DataFrame:
    """Sample a few hundred events per `tree`, with a random sort key `draw` and features `point`.

    Each sampling round (the `deal` column) hashes every event into one of `num_buckets` buckets,
    and each tree takes one bucket. Large inputs need a single round and leave most buckets unused;
    small inputs are rehashed in further rounds.
    """
    num_buckets = max(1, scaler.count // _CANDIDATES_PER_TREE)
    rounds = sequence(lit(0), lit(math.ceil(config.trees / num_buckets) - 1))

    def seeded_hash(salt: str):
        return xxhash64(lit(config.seed), lit(salt), "deal", *key_columns)

    return (
        events.withColumn("deal", explode(rounds))
        .select(
            (
                col("deal") * num_buckets + pmod(seeded_hash("hand"), lit(num_buckets))
            ).alias("tree"),
            seeded_hash("draw").alias("draw"),
            F.array(*scaler.columns().values()).alias("point"),
        )
        .filter(col("tree") < config.trees)
    )


def _fit_trees(candidates: DataFrame, seed: int) -> DataFrame:
    def fit_tree(tree_candidates: pa.Table) -> pa.Table:
        tree_id = tree_candidates["tree"][0].as_py()
        points = tree_candidates.sort_by("draw")["point"][:SAMPLE_SIZE].combine_chunks()
        sample = points.flatten().to_numpy().reshape(len(points), -1)
        low, high, path_lengths = zip(
            *trees.build_tree(sample, np.random.default_rng([seed, tree_id]))
        )
        return pa.table(
            {
                "tree": [tree_id] * len(path_lengths),
                "low": low,
                "high": high,
                "length": path_lengths,
            }
        )

    # The samples are small but expensive to fit, so repartition explicitly to keep adaptive query
    # execution from coalescing their partitions by size.
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    return (
        candidates.repartition(min(parallelism, MAX_TREES), "tree")
        .groupBy("tree")
        .applyInArrow(
            fit_tree, "tree long, low array<double>, high array<double>, length double"
        )
    )


def _to_matrix(points: pa.ChunkedArray) -> np.ndarray:
    return points.combine_chunks().flatten().to_numpy().reshape(len(points), -1)
