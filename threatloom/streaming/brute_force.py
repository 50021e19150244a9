"""Streaming brute-force detection on authentication logs.

Late data is never dropped, so any past failure may be needed again. Holding failures in streaming
state would put an attacker's entire history under one key. They are stored in a table partitioned
by day instead, and each micro-batch recomputes counts only for the time ranges it affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from threatloom.functions import clock
from threatloom.functions.attacks import BRUTE_FORCE_FAILURES, FAILURE_WINDOW
from threatloom.operators import auth_attacks, auth_kinds, syslog
from threatloom.operators.joins import skew_aware_join
from threatloom.schemas import LONG, STRING, TIMESTAMP, build_schema
from threatloom.scratch import checkpoint
from threatloom.sources.table import Batch, Table
from threatloom.streaming.sinks import Progress, for_each_batch

ALERTS = build_schema(
    line_id=LONG, timestamp=TIMESTAMP, ip=STRING, kind=STRING, failed_last_5min=LONG
)

_WINDOW_SECONDS = int(FAILURE_WINDOW.total_seconds())


class BruteForceDetector:
    """Maintains `alerts`: each failure whose IP has `threshold` or more failures in five minutes."""

    def __init__(
        self, spark: SparkSession, folder: str, threshold: int = BRUTE_FORCE_FAILURES
    ):
        self.alerts = Table(spark, f"{folder}/alerts", key=["line_id"])
        self.history = Table(
            spark, f"{folder}/failures", key=["line_id"], partition_by=["day"]
        )
        self.threshold = threshold

    def start(
        self, lines: DataFrame, config: Progress, year: int | None = None
    ) -> StreamingQuery:
        """Start processing a stream of log lines, resuming from the checkpoint in `config`."""
        parsed = syslog.parse_auth_log(lines, year, auth_kinds.FAILURE_KINDS, ["ip"])
        failures = auth_attacks.filter_failures_with_ip(parsed).select(
            "line_id",
            "timestamp",
            "ip",
            "kind",
            clock.utc_day(col("timestamp")).alias("day"),
        )
        self.history.create(failures.schema)
        self.alerts.create(ALERTS)
        return for_each_batch(failures, self.apply, config)

    def apply(self, failures: DataFrame, batch: Batch) -> None:
        """Process a micro-batch. After a crash between the two writes, a replay completes it."""
        if self.alerts.has_batch(batch):
            return
        failures = checkpoint(failures)
        # Range partitioning writes few files per day but still splits a busy day across tasks.
        self.history.append(failures.repartitionByRange("timestamp", "line_id"), batch)
        # Counts never decrease, so alerts are inserted or updated but never retracted.
        failure_counts = self._recount_around(failures)
        alerts = failure_counts.filter(col("failed_last_5min") >= self.threshold)
        self.alerts.upsert(alerts.select(*ALERTS.names), batch)

    def _recount_around(self, failures: DataFrame) -> DataFrame:
        """Recompute counts in the affected time buckets, each one window long. A new failure can
        change counts in its own bucket and the next, and those also depend on the previous bucket.
        """
        bucket = clock.time_bucket(col("timestamp"), _WINDOW_SECONDS)
        required_buckets = (
            failures.select("ip", bucket.alias("own_slot"))
            .distinct()
            .withColumn("shift", explode(lit([-1, 0, 1])))
            .groupBy("ip", (col("own_slot") + col("shift")).alias("slot"))
            .agg((F.max("shift") >= 0).alias("may_change"))
        )
        # Log lines span at most one year, which bounds the size of the collected list.
        bucket_day = clock.utc_day(timestamp_seconds(col("slot") * _WINDOW_SECONDS))
        days = [
            day for (day,) in required_buckets.select(bucket_day).distinct().collect()
        ]

        history = (
            self.history.read().filter(col("day").isin(days)).withColumn("slot", bucket)
        )
        matched = skew_aware_join(
            history, required_buckets, ["ip", "slot"], "line_id"
        ).drop("day", "slot")
        return auth_attacks.RECENT_FAILURES_WINDOW.count(matched).filter("may_change")
