"""Read and write WARC archives as a chunk table, with one row per record ID and chunk number.

Payloads of any size are streamed between archive and table in chunks, with a running SHA-1 digest,
so neither the writer nor the reader buffers a full record. Tasks open archives with `pyarrow.fs`,
so the directory must be accessible to it from every executor: a shared mount, HDFS, S3 or GCS.
"""

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    flatten,
    greatest,
    isnull,
    length,
    lit,
    lpad,
    make_valid_utf8,
    posexplode_outer,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from threatloom.functions.text import non_empty, null_to_empty
from threatloom.llm.batches import Batches
from threatloom.llm.warc_format import (
    RESPONSE,
    REVISIT,
    RecordWriter,
    WarcError,
    read_chunks,
)
from threatloom.operators.joins import skew_aware_join
from threatloom.scratch import spool
from threatloom.sources.files import Files

CHUNK_BYTES = 64 << 10
ARCHIVE_BYTES = 256 << 20
PLACEHOLDER_URL = "about:blank"

# `payload_digest` comes from the header. `digest` is the running digest through this chunk.
CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "digest": pa.string(),
        "data": pa.binary(),
    }
)

_BATCH_BYTES = 4 << 20
_BYTES_PER_ROW = 512
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def chunk_pages(
    pages_df: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Convert `pages_df` (page_id, url, html) to a chunk table, with one WARC record per page row.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the record with the lowest
    `page_id` becomes the response, and the others become revisits that refer to it and have no
    payload.

    Null html becomes an empty payload, and a null or empty URL becomes `about:blank`. Null page IDs
    sort last. Duplicate rows produce identical records, including the record ID. Other columns are
    ignored.
    """
    payload = null_to_empty(col("html")).cast("binary")
    records_df = pages_df.select(
        col("page_id").cast("long"),
        coalesce(non_empty(make_valid_utf8("url")), lit(PLACEHOLDER_URL)).alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    records_df = records_df.withColumn(
        "record_id", _record_id("page_id", "url", F.hex("content"))
    )
    sort_key = struct(isnull("page_id"), "page_id", "record_id")
    originals_df = (
        records_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min(sort_key)["record_id"].alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    is_revisit = coalesce(col("original") != col("record_id"), lit(False))
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    warc_df = skew_aware_join(
        records_df, originals_df, ["content"], "record_id", "left"
    ).select(
        "record_id",
        when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        "page_id",
        "url",
        lit(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        when(is_revisit, col("original")).alias("refers_to"),
        sha1("payload").alias("payload_digest"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )
    encoded_df = warc_df.withColumn(
        "payload_digest", _hex_to_base32_digest(col("payload_digest"))
    )
    return _split_into_chunks(encoded_df, chunk_bytes)


def write_archives(
    chunks_df: DataFrame,
    directory: str,
    archive_bytes: int = ARCHIVE_BYTES,
    gzip_level: int = 1,
) -> DataFrame:
    """Stream a chunk table into new `.warc.gz` files and return their `path` and `records`.

    Each record's chunks must be contiguous and in order, as returned by `chunk_pages` and
    `read_archives`. After a shuffle, repartition by `record_id` and sort by `record_id` and
    `chunk_no`. Spaces and control characters in header values are percent-encoded, and every
    payload is prefixed with a `text/html` HTTP header. An empty table produces no archives.

    The file list is committed to `_manifest` in `directory`, which must not already contain one.
    Failed or retried tasks may leave orphan files, but these are never added to the manifest.
    """
    spark = chunks_df.sparkSession
    directory = Files(spark).absolute(directory)

    def write_partition(batches: Batches) -> Batches:
        rows = _rows(batches)
        for first_chunk in rows:
            path = f"{directory}/{uuid.uuid4().hex}.warc.gz"
            record_count = 0
            file_system, fs_path = _locate(path)
            file_system.create_dir(fs_path.rpartition("/")[0])
            with file_system.open_output_stream(fs_path, None, _BATCH_BYTES) as stream:
                writer = RecordWriter(stream, gzip_level)
                for chunk in chain([first_chunk], rows):
                    writer.write(chunk)
                    record_count += writer.between_records
                    if writer.between_records and stream.tell() >= archive_bytes:
                        break
            if not writer.between_records:
                raise WarcError(f"{chunk['record_id']} lacks its last chunk")
            yield pa.record_batch({"path": [path], "records": [record_count]})

    manifest_df = chunks_df.mapInArrow(write_partition, "path string, records long")
    manifest_df.write.parquet(f"{directory}/_manifest/files")
    return list_archives(spark, directory)


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Return each archive's `path` from the manifest, or else list `*.warc` and `*.warc.gz`."""
    if Files(spark).exists(f"{directory}/_manifest"):
        return spark.read.parquet(f"{directory}/_manifest/files")
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    return spark.read.load(directory, "binaryFile", **options).select("path")


def read_archives(archives_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped files in the `path` column into a chunk table, one task per file.

    Payloads exclude the HTTP header, if the record has one. A corrupt file raises an error.
    """

    def read_partition(batches: Batches) -> Batches:
        for path in (row["path"] for row in _rows(batches)):
            file_system, fs_path = _locate(path)
            with io.BufferedReader(
                file_system.open_input_stream(fs_path, None), 1 << 20
            ) as raw:
                stream = (
                    gzip.GzipFile(fileobj=raw)
                    if raw.peek(2)[:2] == b"\x1f\x8b"
                    else raw
                )
                try:
                    yield from _to_record_batches(read_chunks(stream, chunk_bytes))
                except (WarcError, EOFError, gzip.BadGzipFile) as error:
                    raise WarcError(f"{path}: {error}") from error

    paths_df = archives_df.select("path").repartitionByRange(
        max(archives_df.count(), 1), "path"
    )
    return paths_df.mapInArrow(read_partition, from_arrow_schema(CHUNK_SCHEMA))


def summarise_records(chunks_df: DataFrame) -> DataFrame:
    """Return one row per record, with the payload size and digest computed on read.

    A revisit inherits both from the response it refers to, whose page ID is `original_page_id`.
    They are null if that response is not in `chunks_df`. `verified` indicates whether the computed
    digest matches the one in the header.
    """
    records_df = spool(chunks_df.where("is_last").drop("data"))
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    payload_info = struct("payload_bytes", "digest", "page_id")
    refs_df = (
        records_df.where(is_revisit)
        .select(col("refers_to").alias("record_id"))
        .distinct()
    )
    originals_df = (
        records_df.where(~is_revisit)
        .join(refs_df, "record_id", "left_semi")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(F.min(payload_info).alias("original"))
    )
    resolved_info = when(is_revisit, col("original")).otherwise(payload_info)
    return skew_aware_join(
        records_df, originals_df, ["refers_to"], "record_id", "left"
    ).select(
        "record_id",
        "record_type",
        "page_id",
        "url",
        resolved_info["payload_bytes"].alias("payload_bytes"),
        resolved_info["digest"].alias("digest"),
        (resolved_info["digest"] == col("payload_digest")).alias("verified"),
        col("original.page_id").alias("original_page_id"),
    )


def _record_id(*parts: Column | str) -> Column:
    """Build a deterministic, name-based UUID so that task retries produce the same record IDs."""
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    name_hash = sha2(concat_ws(" ", *parts), 256)
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _hex_to_base32_digest(hex_digest: Column) -> Column:
    """Convert a hex SHA-1 digest to base32 in 40-bit groups (10 hex digits to 8 base32 digits)."""
    groups = (
        conv(substring(hex_digest, start, 10), 16, 32) for start in range(1, 41, 10)
    )
    digits = concat(*(lpad(group, 8, "0") for group in groups))
    return concat(
        lit("sha1:"),
        translate(digits, "0123456789" + _BASE32_ALPHABET[:22], _BASE32_ALPHABET),
    )


def _split_into_chunks(records_df: DataFrame, chunk_bytes: int) -> DataFrame:
    payload_size = length("payload")
    offsets = sequence(lit(1), greatest(payload_size, lit(1)), lit(chunk_bytes))

    def split_payload(payload: Column) -> Column:
        return transform(
            offsets, lambda offset: substring(payload, offset, chunk_bytes)
        )

    # Bind the payload as a lambda argument so it is read once per row instead of once per chunk.
    chunk_array = flatten(transform(array("payload"), split_payload))
    chunks_df = records_df.select(
        *(name for name in records_df.columns if name != "payload"),
        payload_size.cast("long").alias("payload_bytes"),
        posexplode_outer(chunk_array).alias("chunk_no", "data"),
    )
    chunk_no = col("chunk_no").cast("long")
    is_last = (chunk_no + 1) * chunk_bytes >= col("payload_bytes")
    return chunks_df.withColumns({"chunk_no": chunk_no, "is_last": is_last})


def _locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path (an unescaped URI) to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        rows_per_slice = max(len(batch) * _BATCH_BYTES // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), rows_per_slice):
            yield from batch[start : start + rows_per_slice].to_pylist()


def _to_record_batches(chunks: Iterable[dict]) -> Batches:
    rows, buffered_bytes = [], 0
    for chunk in chunks:
        rows.append(chunk)
        buffered_bytes += len(chunk["data"]) + _BYTES_PER_ROW
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
