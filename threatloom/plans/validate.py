"""Pre-load validation: check that the raw sources are readable and profile their contents."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from threatloom.errors import SPARK_ERRORS, summarize_error
from threatloom.functions.text import non_empty
from threatloom.operators import flows, syslog
from threatloom.operators.frames import empty_frame, union_all, with_totals
from threatloom.schemas import LONG, SOURCES, STRING, build_schema
from threatloom.scratch import checkpoint
from threatloom.sources.csv_records import damage_report
from threatloom.sources.raw import InputFolder

log = logging.getLogger(__name__)

_DISTRIBUTION_SCHEMA = build_schema(
    source=STRING, value=STRING, n=LONG, source_rows=LONG
)


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating the raw sources.

    Attributes:
        mix: Distribution of event kinds, labels or event codes per source.
        problems: Error message for each missing or unreadable source.
        damaged_files: Malformed files that contain an unclosed quote.
        stray_files: Files whose names do not match any source.
    """

    mix: DataFrame
    problems: dict[str, str]
    damaged_files: list[str]
    stray_files: list[str]


def validate_sources(spark: SparkSession, inputs: InputFolder) -> ValidationResult:
    """Scan every source in full. A missing or unreadable source does not block the others."""
    distributions = [empty_frame(spark, _DISTRIBUTION_SCHEMA)]
    errors = {}
    malformed_files = damage_report(spark)
    unmatched_files = inputs.report_strays(spark)
    for source in SOURCES:
        try:
            raw_df = inputs.read(spark, source, malformed_files)
            if raw_df is None:
                errors[source] = "no files"
            else:
                distributions.append(
                    _compute_distribution(
                        source, _extract_values(source, raw_df, inputs.year)
                    )
                )
        except SPARK_ERRORS as error:
            errors[source] = summarize_error(error)
            log.warning("Cannot read the %s source: %s", source, errors[source])
    return ValidationResult(
        union_all(distributions), errors, sorted(malformed_files.value), unmatched_files
    )


def _extract_values(source: str, raw_df: DataFrame, year: int | None) -> DataFrame:
    """Select the column to profile. Labels and codes are not normalized, to expose misspellings."""
    if source == "linux":
        return syslog.parse_auth_log(raw_df, year, fields=()).select("kind")
    if source == "network":
        return flows.align_columns(raw_df).select(non_empty(col("label")))
    return raw_df.select(non_empty(col("event_id")))


def _compute_distribution(source: str, values_df: DataFrame) -> DataFrame:
    counts = checkpoint(
        values_df.toDF("value").groupBy("value").agg(count("*").alias("n"))
    )
    totals = counts.agg(F.sum("n").alias("source_rows"))
    return with_totals(counts, totals).withColumn("source", lit(source))
