from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, get

from tests.expected import reference_forest_scores
from tests.helpers import collect_column, events, collect_tuples
from threatloom.operators import forest, trees
from threatloom.operators.forest import Forest, Model, Settings
from threatloom.operators.scaling import FEATURES, Scaler
from threatloom.queries import detection as queries
from threatloom.queries import rules
from threatloom.queries.statements import load_statements
from threatloom.sources.datasets import read_dataset

SMALL_SETTINGS = Settings(trees=20)


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def to_feature_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[list(FEATURES)].fillna(0).to_numpy(float)


def rank_correlation(x, y) -> float:
    return np.corrcoef(pd.Series(x).rank(), pd.Series(y).rank())[0, 1]


@pytest.fixture(scope="module")
def scored(spark, data_dir) -> pd.DataFrame:
    """Return the stored events with their anomaly scores, most anomalous first."""
    scores_df = queries.isolation_forest_score(spark, data_dir)
    events_df = read_dataset(spark, data_dir, "stored_events")
    return table(scores_df.join(events_df, "id").orderBy("if_score", "id"))


@pytest.fixture(scope="module")
def office_hours(spark):
    """Return normal events plus one outlier (id 0) that is extreme in every feature."""
    return spark.range(2000).selectExpr(
        "id",
        "if(id = 0, 3, 9 + id % 8) AS hour_of_day",
        "if(id = 0, 5, 1 + id % 2) AS severity",
        "if(id = 0, 9e9, 1000 + id % 97) AS bytes_total",
    )


def test_leaf_index_finds_exactly_one_leaf_per_tree():
    rng = np.random.default_rng(0)
    built_trees = [list(trees.build_tree(rng.random((256, 3)), rng)) for _ in range(30)]
    assert max(map(len, built_trees)) > 64
    leaves = [
        (tree_id, *leaf) for tree_id, tree in enumerate(built_trees) for leaf in tree
    ]
    tree_ids, low, high, path_lengths = map(np.array, zip(*leaves))
    boundary_points = np.where(np.isfinite(high[:200]), high[:200], 7.0)
    points = np.vstack([rng.normal(0.5, 1, (300, 3)), boundary_points])

    leaf_masks = [((low < point) & (point <= high)).all(axis=1) for point in points]
    assert all(list(tree_ids[mask]) == list(range(30)) for mask in leaf_masks)
    actual = trees.LeafIndex(tree_ids, low, high, path_lengths).mean_path_length(
        list(points.T)
    )
    assert actual == pytest.approx([path_lengths[mask].mean() for mask in leaf_masks])


def test_scores_match_formula_when_only_one_split_is_possible(spark):
    events_df = events(spark, *[{"severity": 1}] * 9, {"severity": 5})
    inlier_score, outlier_score = (
        -(2 ** (-path_length / trees.average_path_length(10)))
        for path_length in (1 + trees.average_path_length(9), 1)
    )
    assert trees.average_path_length(256) == pytest.approx(10.24477, abs=1e-5)
    scores = collect_column(
        forest.detect_anomalies(events_df, SMALL_SETTINGS).scored, "if_score"
    )
    assert scores == pytest.approx([inlier_score] * 9 + [outlier_score])


def test_injected_outlier_is_most_anomalous(office_hours):
    top_anomaly = (
        forest.detect_anomalies(office_hours).scored.orderBy("if_score").first()
    )
    assert top_anomaly.id == 0 and top_anomaly.if_anomaly


def test_scores_depend_on_seed_but_not_row_order_or_partitioning(office_hours):
    def fit_and_score(df, seed=1):
        return collect_column(
            Forest.fit(df, Settings(trees=20, seed=seed)).score(df), "if_score"
        )

    shuffled_df = office_hours.repartition(5, "bytes_total").sortWithinPartitions(
        desc("id")
    )
    assert (
        fit_and_score(office_hours)
        == fit_and_score(shuffled_df)
        != fit_and_score(office_hours, seed=2)
    )


@pytest.mark.parametrize("count", [300, 768, 5000, 200_000])
def test_each_tree_gets_full_sample_from_entire_table(spark, count):
    df = spark.range(count).selectExpr("id", "id AS bytes_total")
    candidates_df = forest._sample_candidates(df, Scaler.fit(df), Settings(), ["id"])
    tree_stats = table(
        candidates_df.groupBy("tree").agg(F.count("*"), avg(get("point", 0)))
    )
    sample_sizes = tree_stats.iloc[:, 1]
    sample_means = tree_stats.iloc[:, 2]
    assert len(tree_stats) == 200
    assert sample_sizes.between(forest.SAMPLE_SIZE, 3 * forest.SAMPLE_SIZE).all()
    assert sample_means.abs().max() < 0.3


@pytest.mark.parametrize("count", [0, 1, 2, 300])
def test_identical_events_are_not_anomalies(spark, count):
    detection = forest.detect_anomalies(
        events(spark, *[{"severity": 1}] * count), SMALL_SETTINGS
    )
    assert collect_column(detection.scored, "if_score") == pytest.approx([-0.5] * count)
    assert not any(collect_column(detection.scored, "if_anomaly"))


def test_fitted_scaler_transforms_new_events(spark):
    train_df = events(
        spark, {"severity": 2, "bytes_total": 7}, {"severity": None, "bytes_total": 7}
    )
    scaled_df = Scaler.fit(train_df).transform(
        events(spark, {"severity": 4, "bytes_total": 99})
    )
    assert collect_tuples(scaled_df.select("z_severity", "z_bytes_total")) == [
        (3.0, 0.0)
    ]


def test_reloaded_model_gives_same_predictions(spark, office_hours, tmp_path):
    detection = forest.detect_anomalies(office_hours, SMALL_SETTINGS)
    path = str(tmp_path / "model.json")
    detection.model.save(spark, path)
    rescored_df = Model.load(spark, path).apply(office_hours.where("id < 50"))
    assert sorted(collect_tuples(rescored_df)) == sorted(
        collect_tuples(detection.scored.where("id < 50"))
    )
    with pytest.raises(FileExistsError):
        detection.model.save(spark, path)


@pytest.mark.parametrize(
    "wrong", [{"contamination": 0}, {"contamination": 0.6}, {"trees": 10**6}]
)
def test_config_rejects_invalid_values(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_scores_agree_with_reference_implementation(scored):
    assert scored.if_score.between(-1, 0, "left").all()
    assert (
        scored.if_anomaly == (scored.if_score < np.percentile(scored.if_score, 5))
    ).all()
    assert scored.groupby(list(FEATURES)).if_score.nunique().max() == 1
    reference_scores = reference_forest_scores(
        to_feature_matrix(scored), to_feature_matrix(scored)
    )
    assert rank_correlation(scored.if_score, reference_scores) > 0.95
    assert np.abs(scored.if_score - reference_scores).mean() < 0.02


def test_new_events_are_scored_by_model_fitted_on_stored_events(
    spark, data_dir, scored
):
    new_events = table(queries.score_new_events(spark, data_dir))
    assert list(new_events.threshold.unique()) == pytest.approx(
        [np.percentile(scored.if_score, 5)]
    )
    assert (new_events.if_anomaly == (new_events.if_score < new_events.threshold)).all()
    feature_matches = new_events.merge(
        scored.drop_duplicates(list(FEATURES)), on=list(FEATURES)
    )
    assert (
        len(feature_matches)
        and (feature_matches.if_score_x == feature_matches.if_score_y).all()
    )
    assert (
        rank_correlation(
            new_events.if_score,
            reference_forest_scores(
                to_feature_matrix(scored), to_feature_matrix(new_events)
            ),
        )
        > 0.95
    )


def test_approximate_threshold_is_within_rank_tolerance(spark, data_dir, scored):
    approx_flags = table(queries.approx_contamination_flag(spark, data_dir))
    assert sorted(approx_flags.if_score) == list(scored.if_score)
    assert approx_flags.if_anomaly.sum() <= 0.051 * len(approx_flags) + 1
    assert (approx_flags.if_score <= approx_flags.threshold).sum() >= 0.049 * len(
        approx_flags
    ) - 1


def test_contamination_sweep_uses_exact_percentiles(spark, data_dir, scored):
    sweep = table(queries.contamination_sweep(spark, data_dir))
    assert list(sweep.threshold) == pytest.approx(
        np.percentile(scored.if_score, range(1, 21))
    )
    assert list(sweep.flagged) == [
        (scored.if_score < threshold).sum() for threshold in sweep.threshold
    ]
    assert set(sweep.events) == {len(scored)}


def test_reports_are_consistent_with_scores(spark, data_dir, scored):
    flagged = scored[scored.if_anomaly]
    assert collect_column(queries.top_anomalous_events(spark, data_dir), "id") == list(
        scored.id[:10]
    )

    mean_scores = flagged.dropna(subset="src_ip")[:20].groupby("src_ip").if_score.mean()
    expected_ips = sorted(
        mean_scores.index, key=lambda ip: (round(mean_scores[ip], 12), ip)
    )[:5]
    assert (
        collect_column(queries.top_anomalous_ips(spark, data_dir), "src_ip")
        == expected_ips
    )

    counts = [
        (dim, *item)
        for dim in ("source", "event_type")
        for item in flagged[dim].value_counts().items()
    ]
    breakdown = collect_tuples(queries.ml_anomaly_breakdown(spark, data_dir))
    assert Counter(breakdown) == Counter([("total", None, len(flagged)), *counts])


def test_forest_rule_overlap_counts(spark, data_dir, scored):
    matched_ids = set(
        collect_column(rules.default_rule_matches(spark, data_dir), "event_id")
    )
    expected = {}
    for event in scored.itertuples():
        is_rule_hit, group_key = event.id in matched_ids, (
            event.source,
            event.event_type,
        )
        counts = np.array(
            [1, is_rule_hit, event.if_anomaly, is_rule_hit and event.if_anomaly]
        )
        expected[group_key] = expected.get(group_key, 0) + counts
    overlap = collect_tuples(queries.forest_rule_overlap(spark, data_dir))
    assert Counter(overlap) == Counter(
        (*group_key, *counts) for group_key, counts in expected.items()
    )


def test_detector_saves_forest_and_rule_findings(spark, data_dir, scored):
    findings_df = queries.detect_full_run(spark, data_dir)
    patterns = dict(collect_tuples(rules.infer_attack(spark, data_dir)))
    forest_findings_df = findings_df.where("method = 'isolation_forest'")
    assert sorted(
        collect_tuples(forest_findings_df.select("event_id", "score", "attack_pattern"))
    ) == sorted(
        (e.id, e.if_score, patterns[e.id])
        for e in scored[scored.if_anomaly].itertuples()
    )
    rule_findings_df = findings_df.where("method = 'sql_rule'").drop("id")
    expected_df = rules.rule_findings_append(spark, data_dir).select(
        *rule_findings_df.columns
    )
    assert Counter(collect_tuples(rule_findings_df)) == Counter(
        collect_tuples(expected_df)
    )


def test_source_filter_applies_to_forest_but_not_rules(spark, data_dir, scored):
    findings = table(queries.detect_one_source(spark, data_dir))
    forest_findings = findings[findings.method == "isolation_forest"]
    assert set(forest_findings.source) == {"linux"}
    assert 0.07 < len(forest_findings) / (scored.source == "linux").sum() < 0.081
    assert set(findings[findings.method == "sql_rule"].source) >= {
        "linux",
        "network",
        "windows",
    }


def test_hybrid_review_includes_all_rule_anomalies(spark, data_dir, database):
    review = table(queries.hybrid_anomaly_review(spark, data_dir))
    expected_rows = database.execute(
        f"""SELECT record_id FROM ({load_statements()["normalize_windows"]})
        WHERE severity >= 3 AND (failed_last_5min >= 5
            OR event_type IN ('log_cleared', 'account_change')
            OR event_type = 'privilege_op' AND is_night = 1)"""
    ).fetchall()
    assert sorted(review[review.is_rule_anomaly].record_id) == sorted(
        id_ for (id_,) in expected_rows
    )
    assert set(review[~review.is_rule_anomaly].attack_pattern) <= {"anomalous_behavior"}
