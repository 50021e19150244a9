"""Read collected logs and store tables from a data directory, one `<name>.parquet` per dataset."""

from pyspark.sql import DataFrame, SparkSession

from threatloom import schemas

DATASET_SCHEMAS = {
    "auth_lines": schemas.AUTH_LINES,
    "network_flows": schemas.RAW_FLOWS,
    "windows_events": schemas.RAW_WINDOWS_RECORDS,
    "flow_export_lines": schemas.FLOW_EXPORT_LINES,
    "stored_events": schemas.STORED_EVENTS,
    "anomalies": schemas.FINDINGS,
    "analysis_replies": schemas.REPLIES,
    "detection_rules": schemas.RULES,
    "run_log": schemas.RUN_LOG,
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema. Timestamps stored without a time zone are UTC."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        dataset_path(data_dir, name)
    )
