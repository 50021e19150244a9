"""Security-event analytics on Spark: log ingestion, threat detection, explanation and reporting."""

__version__ = "0.1.0"
