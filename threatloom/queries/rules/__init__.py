"""Queries that apply detection rules to the stored events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from threatloom.functions.attacks import likely_attack
from threatloom.operators import catalog, default_rules, verdicts
from threatloom.plans import detect, load
from threatloom.queries.inputs import stored_events
from threatloom.sources.datasets import read_dataset
from threatloom.sources.store import Store


def default_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches of the seven built-in rules. An event may appear more than once."""
    return default_rules.all_matches(stored_events(spark, data_dir))


def run_detection_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first hit for each event among the active analyst-defined rules."""
    rules = read_dataset(spark, data_dir, "detection_rules")
    return catalog.run_catalog(stored_events(spark, data_dir), rules).hits


def etl_rules_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per rule using the existing catalog, without seeding default rules."""
    store = Store.sandbox(spark, data_dir, "stored_events", "detection_rules")
    return catalog.count_hits_per_rule(load.run_rules_only(store).hits)


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per rule after seeding any missing default rules."""
    store = Store.sandbox(spark, data_dir, "stored_events", "detection_rules")
    store.prepare()
    return catalog.count_hits_per_rule(
        catalog.run_catalog(store.events.read(), store.rules.read()).hits
    )


def rule_catalog_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rules fire, are disabled, fail, never match or are shadowed by earlier rules."""
    rules = read_dataset(spark, data_dir, "detection_rules")
    return catalog.catalog_health(stored_events(spark, data_dir), rules)


def rule_catalog_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after preparing the store twice to show that seeding is idempotent."""
    store = Store.sandbox(spark, data_dir, "detection_rules")
    added_names = store.prepare() + store.prepare()
    is_new = coalesce(col("name").isin(added_names), lit(False))
    return store.rules.read().drop("created_at").withColumn("added", is_new)


def rule_findings_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the catalog's hits to the store as findings and return the new rows."""
    store = Store.sandbox(
        spark, data_dir, "stored_events", "detection_rules", "anomalies"
    )
    return detect.save_rule_findings(store).select(
        "id",
        "event_id",
        "method",
        "score",
        "rule_name",
        "severity",
        "attack_pattern",
        "summary",
        "risk_level",
    )


def inline_rule_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's anomaly flag and attack pattern from the inline (non-catalog) rules."""
    flagged_events = verdicts.with_rule_anomalies(stored_events(spark, data_dir))
    return flagged_events.select("id", "is_rule_anomaly", "attack_pattern")


def infer_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attack pattern the detector would assign each event if the forest flagged it."""
    return stored_events(spark, data_dir).select(
        "id", likely_attack().alias("attack_pattern")
    )
