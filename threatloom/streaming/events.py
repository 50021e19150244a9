"""Streaming jobs that ingest events, raise alerts and maintain the dashboard tables.

The two aggregation jobs set no watermark because events must be counted however late they arrive.
Their state holds one small row per group, with no per-event state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from threatloom.operators import addresses, default_rules, event_reports, normalize
from threatloom.schemas import SOURCES
from threatloom.sources.raw import InputFolder
from threatloom.sources.table import Batch, Table
from threatloom.streaming.sinks import Progress, append_to_folder, for_each_batch
from threatloom.streaming.sources import stream_source

# Event columns required by each job.
ALERT_COLUMNS = (
    "id",
    "timestamp",
    "source",
    "event_type",
    "raw_event_type",
    "src_ip",
    "user",
    "is_night",
    "failed_last_5min",
)
COUNT_COLUMNS = ("timestamp", "source", "severity")
CROSS_SOURCE_COLUMNS = ("source", "src_ip", "severity")


def hourly_counts_table(spark: SparkSession, path: str) -> Table:
    """Return the table maintained by `count_per_hour`."""
    return Table(spark, path, key=["hour_start", "source", "severity"])


def watch_list_table(spark: SparkSession, path: str) -> Table:
    """Return the table maintained by `track_cross_source_ips`."""
    return Table(spark, path, key=["src_ip"])


def ingest(
    spark: SparkSession,
    inputs: InputFolder,
    output_dir: str,
    config: Progress,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest records from the three sources as unified events, exactly once.

    Columns derived from other records are dropped, since later input could change them.
    """
    streams = (
        stream_source(spark, inputs, source, files_per_batch) for source in SOURCES
    )
    events = normalize.build_unified_events(*streams, year=inputs.year).drop(
        *normalize.CONTEXT_COLUMNS
    )
    return append_to_folder(events, output_dir, config)


def alert_on_rules(
    events: DataFrame, output_dir: str, config: Progress
) -> StreamingQuery:
    """Append an alert for each event that matches one of the single-event default rules."""
    return append_to_folder(
        default_rules.single_event_alerts(events), output_dir, config
    )


def count_per_hour(events: DataFrame, table: Table, config: Progress) -> StreamingQuery:
    """Maintain event counts by hour, source and severity."""
    return _upsert_aggregate(event_reports.counts_per_hour(events), table, config)


def track_cross_source_ips(
    events: DataFrame, table: Table, config: Progress
) -> StreamingQuery:
    """Maintain a watch list of IPs with severe events in more than one log source."""
    return _upsert_aggregate(addresses.coordinated(events), table, config)


def _upsert_aggregate(
    aggregate: DataFrame, table: Table, config: Progress
) -> StreamingQuery:
    table.create(aggregate.schema)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table.has_batch(batch):
            # Spark commits a batch's state only when its rows are consumed, so run a no-op write.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch)

    return for_each_batch(aggregate, upsert_batch, config, "update")
