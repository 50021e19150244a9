"""Naive reference implementations for logic that cannot be expressed in SQL."""

import json
import math
import random
from collections.abc import Iterable

import duckdb
import numpy as np

EXPLANATION_KEYS = [
    ("summary", "explanation", ""),
    ("risk_level", "severity", "medio"),
    ("attack_pattern", "likely_attack", ""),
    ("response_action", "recommended_action", ""),
]


def first_matching_rules(
    database, rules: Iterable[tuple], table: str = "stored_events"
) -> dict[int, int]:
    """Map each event ID to its first matching rule ID by running the (id, SQL) rules in DuckDB."""
    rule_id_by_event = {}
    for rule_id, rule_sql in sorted(rules):
        try:
            rows = database.execute(
                f"WITH events AS (FROM {table}) FROM ({rule_sql})"
            ).fetchall()
        except duckdb.Error:
            continue
        for event_id, *_ in rows:
            if event_id is not None:
                rule_id_by_event.setdefault(event_id, rule_id)
    return rule_id_by_event


def parse_reply_fields(body: str | None) -> tuple | None:
    """Extract the four reply fields with Python's JSON parser. Return None for an invalid reply."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        text = (body or "").replace("```json", "").replace("```", "").strip()
        parsed = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    fields = {
        key: value if isinstance(value, str) else None for key, value in parsed.items()
    }
    return tuple(
        fields.get(key) or fields.get(legacy_key, default)
        for key, legacy_key, default in EXPLANATION_KEYS
    )


def reference_forest_scores(
    training_data: np.ndarray, points: np.ndarray, num_trees: int = 200
) -> np.ndarray:
    """Score points with a standard recursive, in-memory isolation forest."""
    rng = random.Random(7)
    sample_size = min(256, len(training_data))

    def average_path_length(n: int) -> float:
        return (
            max(n - 1, 0)
            if n < 3
            else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n
        )

    def path_lengths(sample: np.ndarray, rows: np.ndarray, depth: int) -> np.ndarray:
        splittable_features = [
            feature
            for feature in range(sample.shape[1])
            if np.ptp(sample[:, feature]) > 0
        ]
        if not splittable_features or depth >= math.ceil(math.log2(sample_size)):
            return np.full(len(rows), depth + average_path_length(len(sample)), float)
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        result = np.empty(len(rows))
        left_mask = rows[:, feature] <= threshold
        result[left_mask] = path_lengths(
            sample[sample[:, feature] <= threshold], rows[left_mask], depth + 1
        )
        result[~left_mask] = path_lengths(
            sample[sample[:, feature] > threshold], rows[~left_mask], depth + 1
        )
        return result

    samples = (
        training_data[rng.sample(range(len(training_data)), sample_size)]
        for _ in range(num_trees)
    )
    mean_path_lengths = np.mean(
        [path_lengths(sample, points, 0) for sample in samples], axis=0
    )
    return -(2 ** (-mean_path_lengths / average_path_length(sample_size)))
