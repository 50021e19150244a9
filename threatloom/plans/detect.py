"""Detection job: run the isolation forest and rule catalogue on stored events and save findings."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from threatloom.operators import catalog, findings, forest, forest_reports
from threatloom.operators.catalog import CatalogRun
from threatloom.operators.forest import DetectionResult, Settings
from threatloom.parallel import run_concurrently
from threatloom.plans.explain import explain_batch
from threatloom.plans.reporting import report
from threatloom.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DetectorResult:
    """Result of a detector run. `findings` holds only the rows this run wrote to the store."""

    findings: DataFrame
    detection: DetectionResult
    rules: CatalogRun


def run_detector(
    store: Store,
    source: str | None = None,
    settings: Settings = Settings(),
    explain: bool = False,
    rules: CatalogRun | None = None,
) -> DetectorResult:
    """Append a finding per flagged event and per rule hit, log summaries and record the run.

    `source` filters only the forest's input; rules always run on all sources because some of them
    correlate across sources. If `explain` is set, the most urgent pending findings are explained
    afterwards. A caller that has just run the catalogue on this store can pass the result as
    `rules` to avoid recomputing it.
    """
    store.require()
    events = store.events.read()
    forest_input_df = forest.filter_detector_input(events, source)
    store.create_missing_tables()
    with store.logged_run(source or "all") as run_metrics:
        required_columns = (
            *forest_reports.EVENT_COLUMNS,
            "is_night",
            "failed_last_5min",
        )
        detection, rules = run_concurrently(
            store.spark,
            lambda: forest.detect_anomalies(
                forest_input_df, settings, keep=required_columns
            ),
            lambda: rules or catalog.run_catalog(events, store.rules.read()),
        )
        if detection.event_count == 0:
            raise ValueError(
                f"the store has no {source or 'rated'} events; run a load first"
            )
        run_metrics.events_total = detection.event_count
        findings_df = findings.combine_findings(detection.scored, rules.hits)
        saved_df, run_metrics.anomalies_found = store.append_findings(findings_df)
        log.info(
            "Scored %d events, saved %d findings",
            run_metrics.events_total,
            run_metrics.anomalies_found,
        )
        _log_summaries(detection.scored, rules.hits)
        if explain:
            explain_batch(store)
    return DetectorResult(saved_df, detection, rules)


def save_rule_findings(store: Store) -> DataFrame:
    """Run only the rule catalogue, append a finding per hit and return the saved findings."""
    store.require()
    catalog_run = catalog.run_catalog(store.events.read(), store.rules.read())
    saved_df, _ = store.append_findings(findings.from_rule_hits(catalog_run.hits))
    return saved_df


def _log_summaries(scored_df: DataFrame, rule_hits: DataFrame) -> None:
    summaries = {
        "Forest findings": forest_reports.summarize_anomalies(scored_df).orderBy(
            "dimension", "value"
        ),
        "Strangest addresses": forest_reports.most_anomalous_ips(scored_df),
        "Strangest events": forest_reports.most_anomalous_events(scored_df),
        "Rule findings": catalog.count_hits_per_rule(rule_hits),
    }
    report(log, summaries)
