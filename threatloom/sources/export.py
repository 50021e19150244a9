"""CSV export of unified events, for tools that do not read the store.

The active export is always in the `current` subdirectory. A new export is written to a hidden
staging directory next to it and swapped in on publish, so a failed run leaves the previous export
intact. Replaced exports are archived in `_earlier`, which Spark, Hadoop and Arrow ignore because
of the leading underscore.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from threatloom.schemas import UNIFIED_EVENTS
from threatloom.sources.files import Files
from threatloom.sources.raw import CSV_DIALECT

_CSV_OPTIONS = {
    **CSV_DIALECT,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "emptyValue": "",
    "lineSep": "\n",
}
# Multiline CSV files are not splittable (one task reads each file), so cap their size.
_MAX_RECORDS_PER_FILE = 1_000_000


def stage_export(ordered_events: DataFrame, export_dir: str) -> str:
    """Write events to a hidden staging directory and return its path. Files preserve row order."""
    staging_dir = f"{export_dir}/_draft-{uuid.uuid4().hex}"
    writer = ordered_events.select(*UNIFIED_EVENTS.names).write
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_MAX_RECORDS_PER_FILE).csv(
        staging_dir
    )
    return staging_dir


def publish_export(spark: SparkSession, staging_dir: str) -> str:
    """Promote a staged export to `current` and return its path."""
    files = Files(spark)
    export_dir = staging_dir.rpartition("/")[0]
    current_dir = f"{export_dir}/current"
    if files.exists(current_dir):
        files.rename(
            current_dir, f"{export_dir}/_earlier/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        )
    files.rename(staging_dir, current_dir)
    return current_dir


def write_export(ordered_events: DataFrame, export_dir: str) -> str:
    """Replace the current export with the given events and return its path."""
    return publish_export(
        ordered_events.sparkSession, stage_export(ordered_events, export_dir)
    )


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the current export with the unified event schema. Empty strings are read as null."""
    if not Files(spark).exists(f"{export_dir}/current"):
        raise FileNotFoundError(f"there is no export in {export_dir}")
    reader = spark.read.schema(UNIFIED_EVENTS).options(**_CSV_OPTIONS, multiLine=True)
    return reader.csv(f"{export_dir}/current")
