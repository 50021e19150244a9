"""Run detection directly on raw files without writing to a store."""

import logging

from pyspark.sql import DataFrame, SparkSession

from threatloom.operators import event_reports, normalize, verdicts
from threatloom.plans.load import read_unified_events
from threatloom.plans.reporting import report
from threatloom.sources.raw import InputFolder, Paths, read_log_lines

log = logging.getLogger(__name__)


def screen_folder(
    spark: SparkSession, inputs: InputFolder, contamination: float = 0.05
) -> DataFrame:
    """Flag anomalies in the input folder's sources, and log the totals and top attack patterns."""
    scored_df = verdicts.flag_anomalies(
        read_unified_events(spark, inputs), contamination
    )
    anomalies_df = scored_df.filter("is_anomaly")
    summaries = {
        "Totals": event_reports.headline_figures(scored_df, anomalies_df),
        "Top patterns": event_reports.top_attack_patterns(anomalies_df),
    }
    report(log, summaries)
    return scored_df


def build_folder_dashboard(
    spark: SparkSession, inputs: InputFolder, contamination: float = 0.05
) -> DataFrame:
    """Build all dashboard panels for the input folder's sources from a single detection run."""
    return verdicts.build_dashboard(
        verdicts.flag_anomalies(read_unified_events(spark, inputs), contamination)
    )


def triage_log(
    spark: SparkSession,
    paths: Paths,
    contamination: float = 0.05,
    year: int | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Return the 50 most anomalous events in a submitted authentication log."""
    if not 0.01 <= contamination <= 0.20:
        raise ValueError("contamination must be from 0.01 to 0.20")
    events = normalize.normalize_linux(read_log_lines(spark, paths, numbered), year)
    return verdicts.triage_events(events, contamination)
