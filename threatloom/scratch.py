"""Materialize intermediate results in shared storage so that they survive executor loss."""

from pyspark.sql import DataFrame, SparkSession

from threatloom.sources.files import Files

_local_folder: str | None = None


def set_local_scratch_dir(folder: str) -> None:
    """Set the fallback scratch directory for local-mode sessions with no checkpoint directory."""
    global _local_folder
    _local_folder = folder


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's `spark.checkpoint.dir`. Only on a single machine may another stand in."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] == "local":
        checkpoint_dir = _local_folder
    if not checkpoint_dir:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory, retained until the application exits."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    return f"{Files(spark).new_temporary_folder(checkpoint_dir)}/{purpose}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate lineage, preserving partitioning and row order."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `rows` as a temporary Parquet table and read it back.

    Cheaper than `checkpoint` when downstream steps benefit from column pruning or filter pushdown.
    """
    path = new_scratch_path(rows.sparkSession, "spool")
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
