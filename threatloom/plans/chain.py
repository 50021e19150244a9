"""End-to-end pipeline from raw files to explained findings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threatloom.operators.forest import Settings
from threatloom.plans.detect import run_detector
from threatloom.plans.explain import explain_all
from threatloom.plans.load import run_load
from threatloom.sources.raw import InputFolder
from threatloom.sources.store import Store

_EVENT_COLUMNS = ("source", "record_id", "event_type", "src_ip")


def run_pipeline(
    store: Store, inputs: InputFolder, config: Settings = Settings()
) -> DataFrame:
    """Run load, detect and explain, and return the stored findings with their source record ids."""
    load_result = run_load(store, inputs)
    run_detector(store, settings=config, rules=load_result.rules)
    explain_all(store)
    events = store.events.read().select(col("id").alias("event_id"), *_EVENT_COLUMNS)
    return (
        store.findings.read()
        .join(events, "event_id")
        .select(
            "event_id",
            "method",
            *_EVENT_COLUMNS,
            "score",
            "rule_name",
            "attack_pattern",
            "risk_level",
            "summary",
            "response_action",
        )
    )
