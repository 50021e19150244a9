"""Load job: normalise raw logs into unified events, export and store them, and run the rules."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from threatloom.operators import catalog, event_reports, normalize
from threatloom.operators.catalog import CatalogRun
from threatloom.parallel import run_concurrently
from threatloom.plans.reporting import report
from threatloom.schemas import SOURCES
from threatloom.sources.export import publish_export, stage_export, write_export
from threatloom.sources.raw import InputFolder
from threatloom.sources.store import Store
from threatloom.sources.table import Batch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Result of a load.

    `rules` covers both existing and new events. Its hits are reported but not saved as findings.
    """

    events_loaded: int
    rules: CatalogRun


def read_unified_events(spark: SparkSession, inputs: InputFolder) -> DataFrame:
    """Read all sources present in the input folder and normalise them into unified events."""
    return normalize.normalize_sources(spark, *inputs.read_all(spark), year=inputs.year)


def export_events(spark: SparkSession, inputs: InputFolder, export_folder: str) -> str:
    """Overwrite the CSV export with the input events sorted by time. No store is required."""
    sorted_df = read_unified_events(spark, inputs).orderBy(*normalize.time_order())
    return write_export(sorted_df, export_folder)


def run_load(
    store: Store,
    inputs: InputFolder,
    batch_name: str | None = None,
    export_folder: str | None = None,
    export: bool = True,
) -> LoadResult:
    """Load the input folder into the store, run the rule catalogue on it and record the run.

    The events and the export are published last, after the rules have run, so a failed load leaves
    both unchanged and is safe to retry. With `batch_name` the load is idempotent: rerunning a
    completed batch does not duplicate its events. The export is written under the store location
    unless `export_folder` is given.
    """
    store.prepare()
    spark = store.spark
    batch = Batch(batch_name) if batch_name else None
    with store.logged_run("+".join(SOURCES)) as run_metrics:
        if store.events.has_batch(batch):
            log.info("Batch %s is loaded already", batch_name)
            catalog_run, run_metrics.anomalies_found = _run_catalog_and_report(
                store, store.events.read()
            )
            return LoadResult(0, catalog_run)

        # A single sort is reused for both the export and id assignment.
        numbered_events = store.number_events(read_unified_events(spark, inputs))
        export_path = export_folder or f"{store.location}/export"
        staged_events = store.stage_events(numbered_events, batch)
        # The export uses cores that would be idle while the rule queries are analysed and planned.
        (catalog_run, hit_count), staged_export = run_concurrently(
            spark,
            lambda: _run_catalog_and_report(store, staged_events.read()),
            lambda: stage_export(numbered_events.rows, export_path) if export else None,
        )

        staged_events.publish()
        run_metrics.events_total, run_metrics.anomalies_found = (
            len(numbered_events.ids),
            hit_count,
        )
        log.info("Loaded %d events", run_metrics.events_total)
        if staged_export:
            log.info("Exported them to %s", publish_export(spark, staged_export))
    return LoadResult(run_metrics.events_total, catalog_run)


def _run_catalog_and_report(store: Store, events: DataFrame) -> tuple[CatalogRun, int]:
    """Run the catalogue, log store and rule summaries, and return the run and its hit count."""
    stats_df = event_reports.store_stats(events, store.findings.read()).orderBy(
        "metric", "label"
    )
    catalog_run, _ = run_concurrently(
        store.spark,
        lambda: catalog.run_catalog(events, store.rules.read()),
        lambda: report(log, {"Store": stats_df}),
    )
    summaries = {"Events per rule": catalog.count_hits_per_rule(catalog_run.hits)}
    return (
        catalog_run,
        run_concurrently(
            store.spark, catalog_run.hits.count, lambda: report(log, summaries)
        )[0],
    )


def run_rules_only(store: Store) -> CatalogRun:
    """Run the current rule catalogue on the stored events without modifying any table."""
    store.require()
    catalog_run = catalog.run_catalog(store.events.read(), store.rules.read())
    report(log, {"Events per rule": catalog.count_hits_per_rule(catalog_run.hits)})
    return catalog_run
