"""Storage for events, findings, the rule catalog and the run log, under one root directory."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from threatloom import schemas
from threatloom.functions.clock import utc_day
from threatloom.operators.default_rules import DEFAULT_RULES
from threatloom.operators.frames import literal_frame, with_missing_columns
from threatloom.operators.normalize import time_order
from threatloom.operators.ordering import assign_row_numbers
from threatloom.scratch import new_scratch_path
from threatloom.sources.datasets import DATASET_SCHEMAS, dataset_path
from threatloom.sources.table import DAY_COLUMN, Batch, StagedAppend, Table


@dataclass
class RunMetrics:
    """Metrics for the run log, updated by a job as it runs."""

    events_total: int = 0
    anomalies_found: int = 0


class EventsWithIds(NamedTuple):
    """Unified events in time order, with the range of `ids` assigned to them."""

    rows: DataFrame
    ids: range


class Store:
    """Manages the four tables and assigns row ids on write. Creating an instance does no I/O."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.events = Table(
            spark,
            f"{location}/events",
            partition_by=["source"],
            merge_every=None,
            day_of="timestamp",
            searched_by="src_ip",
        )
        self.findings = Table(spark, f"{location}/anomalies")
        self.rules = Table(spark, f"{location}/detection_rules")
        self.runs = Table(spark, f"{location}/run_log")
        # Exists only after a repair has run.
        self.removed_events = Table(spark, f"{location}/removed_events")

    @classmethod
    def sandbox(cls, spark: SparkSession, data_dir: str, *datasets: str) -> "Store":
        """Create a scratch store seeded with the given datasets, which jobs on it never modify."""
        return cls(spark, new_scratch_path(spark, "store")).adopt(data_dir, *datasets)

    @property
    def tables(self) -> dict[str, Table]:
        """The tables, keyed by their dataset name in a data directory."""
        return {
            "stored_events": self.events,
            "anomalies": self.findings,
            "detection_rules": self.rules,
            "run_log": self.runs,
        }

    def adopt(self, data_dir: str, *datasets: str) -> "Store":
        """Initialize tables from the Parquet datasets in a data directory, without copying them."""
        for name in datasets:
            self.tables[name].adopt(dataset_path(data_dir, name), DATASET_SCHEMAS[name])
        return self

    def require(self) -> None:
        """Raise FileNotFoundError unless the store has been created by a load or by `adopt`."""
        if not self.events.exists():
            raise FileNotFoundError(
                f"there is no store at {self.location}; run a load first"
            )

    def create_missing_tables(self) -> None:
        for name, table in self.tables.items():
            table.create(DATASET_SCHEMAS[name])

    def prepare(self) -> list[str]:
        """Create missing tables, insert missing default rules and return the inserted rule names.

        Rules are matched by name, so any that an analyst edited or disabled are preserved.
        """
        self.create_missing_tables()
        catalog = self.rules.read().select("id", "name").collect()
        existing_names = {row.name for row in catalog}
        missing_rules = [
            rule for rule in DEFAULT_RULES if rule.name not in existing_names
        ]
        first_id = max((row.id for row in catalog), default=0) + 1
        records = [
            {
                **asdict(rule),
                "id": id_,
                "query": rule.query,
                "active": 1,
                "created_at": _now(),
            }
            for id_, rule in enumerate(missing_rules, first_id)
        ]
        if records:
            self.rules.append(literal_frame(self.spark, records, schemas.RULES))
        return [rule.name for rule in missing_rules]

    def save_rule(self, name: str, **changes) -> None:
        """Upsert a rule by name, setting its `query`, `description`, `severity` or `active`."""
        existing = self.rules.read().filter(col("name") == name).toArrow().to_pylist()
        if not existing and not changes.get("query"):
            raise ValueError(
                f"there is no rule named {name}, and a new one needs a query"
            )
        new_rule = {
            "id": self.rules.next_id(),
            "name": name,
            "active": 1,
            "created_at": _now(),
        }
        records = [{**record, **changes} for record in existing or [new_rule]]
        self.rules.upsert(literal_frame(self.spark, records, schemas.RULES))

    def create_views(self) -> None:
        """Register the temp views `events`, `anomalies`, `detection_rules` and `run_log`."""
        self.require()
        for table in self.tables.values():
            table.read().createOrReplaceTempView(table.path.rpartition("/")[2])

    def search_events(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        src_ip: str | None = None,
    ) -> DataFrame:
        """Return events in [`start`, `end`) that match `src_ip` exactly. None disables a filter.

        Day partitions outside the range are pruned, and row groups that cannot contain the IP are
        skipped. Events registered with `adopt` get this layout only once the table is compacted.
        """

        def prune_partitions(df: DataFrame) -> DataFrame:
            if start is not None and DAY_COLUMN in df.columns:
                df = df.filter(col(DAY_COLUMN) >= utc_day(lit(start)))
            if end is not None and DAY_COLUMN in df.columns:
                df = df.filter(
                    col(DAY_COLUMN) <= utc_day(lit(end - timedelta(microseconds=1)))
                )
            return df

        events = self.events.read(prune_partitions)
        if start is not None:
            events = events.filter(col("timestamp") >= start)
        if end is not None:
            events = events.filter(col("timestamp") < end)
        return events if src_ip is None else events.filter(col("src_ip") == src_ip)

    def number_events(self, events: DataFrame) -> EventsWithIds:
        """Assign event ids in time order. Missing columns become null, and null flags false."""
        conformed = with_missing_columns(events, schemas.EVENTS_WITH_RECORD_ID)
        conformed = conformed.select(*schemas.EVENTS_WITH_RECORD_ID.names).fillna(
            {"is_anomaly_hint": False, "is_night": 0, "is_weekend": 0}
        )
        first_id = self.events.next_id()
        with_ids, count = assign_row_numbers(conformed, time_order(), "id", first_id)
        return EventsWithIds(with_ids, range(first_id, first_id + count))

    def stage_events(
        self, events: EventsWithIds, batch: Batch | None = None
    ) -> StagedAppend:
        """Write events to the store without committing. Readers see them only once published."""
        timestamped = events.rows.withColumn("inserted_at", lit(_now()))
        return self.events.stage(timestamped, batch, events.ids.stop)

    def append_events(self, events: DataFrame, batch: Batch | None = None) -> int:
        """Append events with new ids and return their count, or 0 if `batch` is already committed."""
        if self.events.has_batch(batch):
            return 0
        with_ids = self.number_events(events)
        self.stage_events(with_ids, batch).publish()
        return len(with_ids.ids)

    def append_findings(self, findings: DataFrame) -> tuple[DataFrame, int]:
        """Append findings with new ids and `detected_at`. Return the stored rows and their count."""
        first_id = self.findings.next_id()
        with_ids, count = assign_row_numbers(
            findings, ["event_id", "method"], "id", first_id
        )
        timestamped = with_ids.withColumn("detected_at", lit(_now()))
        self.findings.append(timestamped, next_id=first_id + count)
        return self.findings.read().filter(col("id") >= first_id), count

    @contextmanager
    def logged_run(self, source: str) -> Iterator[RunMetrics]:
        """Append a run log row when the block exits. Exceptions are logged and re-raised."""
        metrics, started_at = RunMetrics(), _now()

        def log_run(status: str, message: str) -> None:
            timestamps = {"started_at": started_at, "finished_at": _now()}
            outcome = {"source": source, "status": status, "message": message}
            row = {
                "id": self.runs.next_id(),
                **timestamps,
                **outcome,
                **asdict(metrics),
            }
            log_df = literal_frame(self.spark, [row], schemas.RUN_LOG)
            self.runs.append(log_df, next_id=row["id"] + 1)

        try:
            yield metrics
        except Exception as error:
            log_run("error", f"{type(error).__name__}: {error}")
            raise
        log_run("success", "")


def _now() -> datetime:
    return datetime.now(UTC)
