"""A versioned Parquet table with atomic commits.

Each write goes to a new directory under `data/` and then commits a small numbered JSON manifest
under `versions/` that lists the table's current directories. Readers use the latest manifest, so
they never see a partial write. Files are never modified or deleted, which also keeps a DataFrame
valid across later commits. A table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from threatloom.functions.clock import utc_day
from threatloom.operators.frames import empty_frame, union_all, with_missing_columns
from threatloom.sources.files import Files

# Hidden partition column for tables partitioned by day.
DAY_COLUMN = "utc_day"

DataFrameFilter = Callable[[DataFrame], DataFrame]


class Batch(NamedTuple):
    """Idempotency key for a write. A stream uses one `name` with an increasing `number`."""

    name: str
    number: int = 0


@dataclass
class _TableVersion:
    number: int
    schema: dict
    adopted: list[str] = field(default_factory=list)
    appended: list[str] = field(default_factory=list)
    updated: list[str] = field(default_factory=list)
    appends: int = 0
    upserts: int = 0
    batches: dict[str, int] = field(default_factory=dict)
    # Greater than every existing `id`, or None if unknown.
    next_id: int | None = None
    # Tables created without day partitions get them on their next full rewrite.
    by_day: bool = False
    # The data directory or external path containing the rows added in this version.
    added: str | None = None


class StagedAppend(NamedTuple):
    """An uncommitted append. `read` previews the resulting table and `publish` commits it."""

    read: Callable[[], DataFrame]
    publish: Callable[[], None]


class Table:
    """A table with upserts keyed on `key` and appends partitioned by `partition_by`.

    If `day_of` is set, appends are also partitioned by that column's UTC day. If `searched_by` is
    set, files are sorted by that column and include a Bloom filter on it for data skipping.

    Tiered compaction limits the directory count under frequent streaming writes: every
    `merge_every`-th write merges the preceding ones, every `merge_every`-th merged write does the
    same at the next level, and so on. Set `merge_every` to None to disable it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = ("id",),
        partition_by: Sequence[str] = (),
        merge_every: int | None = 8,
        day_of: str | None = None,
        searched_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.partition_by = partition_by
        self.merge_every = merge_every
        self.day_of = day_of
        self.searched_by = searched_by
        self._files = Files(spark)
        self._last_seen = 0

    def exists(self) -> bool:
        return self._latest_file() is not None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._latest().schema)

    def create(self, schema: StructType) -> "Table":
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._publish(
                _TableVersion(
                    0, schema.jsonValue(), next_id=1, by_day=bool(self.day_of)
                )
            )
        return self

    def adopt(self, parquet_path: str, schema: StructType | None = None) -> "Table":
        """Initialize the table from existing Parquet data, without copying or modifying it."""
        schema = schema or self.spark.read.parquet(parquet_path).schema
        path = self._files.absolute(parquet_path)
        self._publish(
            _TableVersion(0, schema.jsonValue(), [path], by_day=bool(self.day_of)),
            added=path,
        )
        return self

    def read(self, scan_filter: DataFrameFilter | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        `scan_filter` is applied to each scan before upserts are merged in, and can use `DAY_COLUMN`
        where present. If the table has upserts, it must filter on key columns only.
        """
        return self._read(self._latest(), scan_filter)

    def last_batch(self, name: str) -> int | None:
        """Return the number of the last committed batch with this name, if any."""
        return self._latest().batches.get(name)

    def has_batch(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        last_committed = None if batch is None else self.last_batch(batch.name)
        return last_committed is not None and last_committed >= batch.number

    def next_id(self) -> int:
        """Return max(`id`) + 1, scanning the table only if the latest manifest does not record it."""
        return (
            self._latest().next_id or (self.read().agg(F.max("id")).first()[0] or 0) + 1
        )

    def append(
        self, df: DataFrame, batch: Batch | None = None, next_id: int | None = None
    ) -> None:
        """Append rows. New columns extend the schema, and missing columns are filled with null."""
        if not self.has_batch(batch):
            self.stage(df, batch, next_id).publish()

    def stage(
        self, df: DataFrame, batch: Batch | None = None, next_id: int | None = None
    ) -> StagedAppend:
        """Write an append without committing it. `next_id` is the next free id after the commit."""
        version = self._latest()
        df = self._conform(df, version)
        version.appends, version.next_id = version.appends + 1, next_id
        retained, to_merge = self._due_for_merging(version.appended, version.appends)
        df = union_all(
            [df, *(self._read_folders([name], df.schema) for name in to_merge)]
        )
        dir_name = self._write_laid_out(df, version.by_day)
        version.appended = [*retained, dir_name]
        return StagedAppend(
            lambda: self._read(version), lambda: self._publish(version, batch, dir_name)
        )

    def upsert(
        self, df: DataFrame, batch: Batch | None = None, adds_ids: bool = True
    ) -> None:
        """Upsert whole rows, one per key, without rewriting the table (merge-on-read)."""
        if self.has_batch(batch):
            return
        version = self._latest()
        df = self._conform(df, version)
        version.upserts += 1
        version.next_id = None if adds_ids else version.next_id
        retained, to_merge = self._due_for_merging(version.updated, version.upserts)
        prior_updates = [self._read_folders([name], df.schema) for name in to_merge]
        version.updated = [
            *retained,
            self._write(self._newest_rows([*prior_updates, df]), ()),
        ]
        self._publish(version, batch)

    def replace(self, df: DataFrame, next_id: int | None = None) -> None:
        """Overwrite the table's data and schema with `df`, rebalancing to get well-sized files."""
        old, by_day = self._latest(), bool(self.day_of)
        new = _TableVersion(
            old.number, df.schema.jsonValue(), batches=old.batches, by_day=by_day
        )
        new.appended, new.next_id = [
            self._write_laid_out(df, by_day, rebalance=True)
        ], next_id
        self._publish(new)

    def compact(self) -> None:
        """Rewrite the table into one directory with its configured layout, so reads need no merge."""
        self.replace(self.read(), self._latest().next_id)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories, safe to delete when no job is running."""
        version = self._latest()
        referenced_dirs = (*version.appended, *version.updated)
        paths = self._files.glob(f"{self.path}/data/*")
        return [path for path in paths if not path.endswith(referenced_dirs)]

    def _read(
        self, version: _TableVersion, scan_filter: DataFrameFilter | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)

        def apply_filter(df: DataFrame) -> DataFrame:
            return (scan_filter(df) if scan_filter else df).drop(DAY_COLUMN)

        scans = [
            self.spark.read.schema(schema).parquet(path) for path in version.adopted
        ]
        scans.append(self._read_folders(version.appended, schema, version.by_day))
        base_df = union_all(map(apply_filter, scans))
        if not version.updated:
            return base_df
        upserted_df = apply_filter(self._read_folders(version.updated, schema)).alias(
            "new"
        )
        join_condition = [
            col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in self.key
        ]
        unchanged_df = base_df.alias("old").join(
            upserted_df, join_condition, "left_anti"
        )
        updates = [
            apply_filter(self._read_folders([name], schema)) for name in version.updated
        ]
        return union_all([unchanged_df, self._newest_rows(updates)])

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:012d}.json"

    def _latest_file(self) -> str | None:
        """Return the latest manifest path. Lists manifests once, then probes for newer versions."""
        if not self._last_seen and (
            manifest_path := self._files.last(f"{self.path}/versions/*.json")
        ):
            self._last_seen = int(
                manifest_path.rpartition("/")[2].removesuffix(".json")
            )
        while self._files.exists(self._version_file(self._last_seen + 1)):
            self._last_seen += 1
        return self._version_file(self._last_seen) if self._last_seen else None

    def _latest(self) -> _TableVersion:
        manifest_path = self._latest_file()
        if manifest_path is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return _TableVersion(**json.loads(self._files.read_text(manifest_path)))

    def _publish(
        self,
        version: _TableVersion,
        batch: Batch | None = None,
        added: str | None = None,
    ) -> None:
        """Commit the next version. Fails if another writer committed since `version` was read."""
        version.number, version.added = version.number + 1, added
        if batch is not None:
            version.batches[batch.name] = batch.number
        self._files.publish_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )

    def _conform(self, df: DataFrame, version: _TableVersion) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        new_columns = [
            column for column in df.schema if column.name not in schema.names
        ]
        schema = StructType([*schema, *new_columns])
        version.schema = schema.jsonValue()
        input_types = {column.name: column.dataType for column in df.schema}
        casts = {
            column.name: col(column.name).cast(column.dataType)
            for column in schema
            if input_types.get(column.name, column.dataType) != column.dataType
        }
        return with_missing_columns(df.withColumns(casts), schema).select(*schema.names)

    def _write_laid_out(
        self, df: DataFrame, by_day: bool, rebalance: bool = False
    ) -> str:
        partition_by = [*self.partition_by, DAY_COLUMN] if by_day else self.partition_by
        if by_day:
            df = df.withColumn(DAY_COLUMN, utc_day(col(self.day_of)))
        if rebalance:
            df = df.hint("rebalance", *partition_by)
        if self.searched_by:
            # Spark already sorts by the partition columns on write, so this adds no extra sort.
            df = df.sortWithinPartitions(*partition_by, self.searched_by, *self.key)
        return self._write(df, partition_by)

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> str:
        dir_name = f"write={uuid.uuid4().hex}"
        writer = df.write.partitionBy(*partition_by)
        if self.searched_by:
            writer.option(f"parquet.bloom.filter.enabled#{self.searched_by}", "true")
            writer.option("parquet.bloom.filter.adaptive.enabled", "true")
        writer.parquet(f"{self.path}/data/{dir_name}")
        return dir_name

    def _read_folders(
        self, dir_names: Sequence[str], schema: StructType, with_day: bool = False
    ) -> DataFrame:
        if not dir_names:
            return empty_frame(self.spark, schema)
        base_path = f"{self.path}/data"
        output_schema = (
            StructType(list(schema)).add(DAY_COLUMN, "date") if with_day else schema
        )
        read_schema = StructType(list(output_schema)).add("write", "string")
        reader = self.spark.read.schema(read_schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{name}" for name in dir_names)).select(
            *output_schema.names
        )

    def _due_for_merging(
        self, dir_names: list[str], write_count: int
    ) -> tuple[list[str], list[str]]:
        """Split directories into those to retain and those to merge on write number `write_count`."""
        num_retained = len(dir_names)
        while self.merge_every and write_count % self.merge_every == 0:
            write_count //= self.merge_every
            num_retained -= self.merge_every - 1
        return dir_names[:num_retained], dir_names[num_retained:]

    def _newest_rows(self, updates: Sequence[DataFrame]) -> DataFrame:
        """Keep the latest row per key. Keys are unique per update, which bounds the window size."""
        if len(updates) == 1:
            return updates[0]
        combined_df = union_all(
            df.withColumn("_age", lit(-i)) for i, df in enumerate(updates)
        )
        row_number = F.row_number().over(Window.partitionBy(*self.key).orderBy("_age"))
        return (
            combined_df.withColumn("_age", row_number).filter("_age = 1").drop("_age")
        )
