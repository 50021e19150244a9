"""Streaming sources that read new files from directories and new commits from tables."""

from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import dataset
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, get, lit, split, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from threatloom import schemas
from threatloom.sources.csv_records import POSITION, cells_of_whole_files
from threatloom.sources.files import Files
from threatloom.sources.raw import (
    CSV_OPTIONS,
    SOURCE_PATTERNS,
    InputFolder,
    as_log_lines,
)
from threatloom.sources.table import Table


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", "true")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows, such as events or replies, from Parquet files as they arrive in a directory.

    Raises ValueError if the existing files are missing any column in `schema`.
    """
    try:
        existing_columns = spark.read.parquet(path, recursiveFileLookup=True).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        existing_columns = schema.names
    if missing_columns := [
        name for name in schema.names if name not in existing_columns
    ]:
        raise ValueError(
            f"the files in {path} lack the columns {', '.join(missing_columns)}"
        )
    return _build_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def stream_table(
    table: Table, columns: Sequence[str], commits_per_batch: int | None = None
) -> DataFrame:
    """Stream the given columns of rows imported or appended to a table, emitting each row once.

    The stream reads the commit log, so it never sees uncommitted writes and does not re-emit
    rows after a rewrite. Tasks open each commit's data files with `pyarrow.fs`.
    """
    if table.merge_every:
        raise ValueError("a table that merges its appends cannot be followed")
    spark = table.spark
    schema = schemas.select_fields(table.schema, columns)
    arrow_schema = to_arrow_schema(schema)
    partition_schema = pa.schema(
        field for field in arrow_schema if field.name in table.partition_by
    )

    def open_dataset(folder: str, file: str | None = None) -> dataset.Dataset:
        uri = quote(folder, safe=":/@").replace("s3a://", "s3://", 1)
        file_system, base_dir = FileSystem.from_uri(uri)
        return dataset.dataset(
            [file] if file else base_dir,
            arrow_schema,
            filesystem=file_system,
            partitioning=dataset.partitioning(partition_schema, flavor="hive"),
            partition_base_dir=base_dir,
        )

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            if files := open_dataset(**row).files:
                yield pa.record_batch(
                    {"folder": [row["folder"]] * len(files), "file": files}
                )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield from open_dataset(**row).to_batches(
                batch_readahead=1, use_threads=False
            )

    commit_reader = _build_stream_reader(spark, commits_per_batch).schema(
        "added string"
    )
    added = col("added")
    data_dir = lit(f"{Files(spark).absolute(table.path)}/data/")
    return (
        commit_reader.json(f"{table.path}/versions")
        .dropna()
        .select(
            when(added.contains("/"), added)
            .otherwise(concat(data_dir, added))
            .alias("folder")
        )
        .mapInArrow(list_files, "folder string, file string")
        .repartition("file")
        .mapInArrow(read_files, schema)
    )


def stream_source(
    spark: SparkSession,
    inputs: InputFolder,
    source: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream one source as raw log lines or string columns. Its files need not exist yet.

    CSV files that may contain multiline fields are read whole, so each must fit in a task's memory.
    """
    if not inputs.numbered:
        raise ValueError(
            "streamed files must be numbered, so that ids stay the same on a restart"
        )
    reader = _build_stream_reader(spark, files_per_batch)
    path_glob = f"{inputs.path}/{SOURCE_PATTERNS[source]}"
    if source == "linux":
        root_depth = Files(spark).absolute(inputs.path).count("/")
        top_level_name = get(split("_metadata.file_path", "/"), root_depth + 1)
        lines_df = reader.text(path_glob)
        for other_source in ("network", "windows"):
            lines_df = lines_df.where(
                ~top_level_name.like(SOURCE_PATTERNS[other_source].replace("*", "%"))
            )
        return as_log_lines(lines_df, numbered=True)
    schema = schemas.RAW_FLOWS if source == "network" else schemas.RAW_WINDOWS_RECORDS
    if source == "network" and not inputs.multiline_flows:
        return reader.schema(schema).options(**CSV_OPTIONS).csv(path_glob)
    return cells_of_whole_files(reader.text(path_glob, wholetext=True), schema).drop(
        POSITION
    )
