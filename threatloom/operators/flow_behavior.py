"""Detect attacks from flow behavior rather than from sensor labels.

The default rules for beacons and exfiltration rely on the label. These checks also work on
unlabelled exports, and show where a sensor's labels disagree with the observed traffic.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode, isnotnull

from threatloom.functions.clock import time_bucket
from threatloom.functions.columns import first_match
from threatloom.operators import flows
from threatloom.operators.joins import skew_aware_join
from threatloom.schemas import DOUBLE
from threatloom.scratch import spool

_INPUT_COLUMNS = (
    "row_id",
    "timestamp",
    "src_ip",
    "dst_ip",
    "dst_port",
    "flow_duration_us",
    "fwd_bytes",
    "bwd_bytes",
    "label",
)


@dataclass(frozen=True)
class BehaviorThresholds:
    """Thresholds for large, mostly outbound uploads, long low-volume beacons, and port scans."""

    upload_bytes: int = 1_000_000
    upload_share: float = 0.85
    beacon_seconds: int = 60
    beacon_bytes: int = 2_000
    scan_ports: int = 15
    scan_seconds: int = 300


def with_behavior(
    raw_flows: DataFrame, thresholds: BehaviorThresholds = BehaviorThresholds()
) -> DataFrame:
    """Return typed flows with a `behavior` column: `exfiltration`, `c2_beacon`, `recon`, or null.

    A flow is part of a scan if its source IP contacted at least `scan_ports` distinct ports in a
    sliding window of `scan_seconds` that contains it. Windows overlap by half, so a scan lasting up
    to half that time always fits in one window. A check is skipped if its inputs cannot be parsed.
    """
    typed_flows = spool(
        flows.cast_flows(flows.align_columns(raw_flows).select(*_INPUT_COLUMNS))
    )
    bucketed_flows = typed_flows.withColumn(
        "slot", time_bucket(col("timestamp"), thresholds.scan_seconds / 2)
    )
    port_scans = (
        bucketed_flows.withColumn("stretch", explode(array(col("slot") - 1, "slot")))
        .groupBy("src_ip", "stretch")
        .agg(count_distinct("dst_port").alias("ports"))
        .filter(col("ports") >= thresholds.scan_ports)
        .withColumn("slot", explode(array("stretch", col("stretch") + 1)))
        .groupBy("src_ip", "slot")
        .agg(F.max("ports").alias("ports"))
    )
    bytes_sent = col("fwd_bytes")
    total_bytes = bytes_sent.cast(DOUBLE) + col("bwd_bytes")
    is_long_lived = col("flow_duration_us") >= thresholds.beacon_seconds * 1_000_000
    behavior = first_match(
        [
            (
                (bytes_sent >= thresholds.upload_bytes)
                & (bytes_sent > thresholds.upload_share * total_bytes),
                "exfiltration",
            ),
            (
                is_long_lived & total_bytes.between(0, thresholds.beacon_bytes),
                "c2_beacon",
            ),
            (isnotnull("ports"), "recon"),
        ]
    )
    joined = skew_aware_join(
        bucketed_flows, port_scans, ["src_ip", "slot"], "row_id", "left"
    )
    return joined.select(*_INPUT_COLUMNS, behavior.alias("behavior"))


def compare_labels_to_behavior(classified_flows: DataFrame) -> DataFrame:
    """Count `with_behavior` output by label-derived event type (`labelled_as`) and `behavior`."""
    labelled_as = flows.classify_label(col("label"))["event_type"].alias("labelled_as")
    return classified_flows.groupBy(labelled_as, "behavior").agg(
        count("*").alias("flows")
    )
