"""Compare each built-in query that has a `.sql` file with the result of that SQL in DuckDB."""

import inspect
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, create_duckdb_connection
from threatloom.operators import syslog, windows
from threatloom.queries import (
    auth,
    dashboard,
    detection,
    findings,
    inputs,
    rules,
    unified,
)
from threatloom.queries.statements import load_statements
from threatloom.sources.datasets import DATASET_SCHEMAS

STATEMENTS = load_statements()
QUERIES = {
    name: function
    for module in (auth, unified, rules, detection, findings, dashboard)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and name in STATEMENTS
}
ORDERED_QUERIES = {
    "auth_failures_by_ip",
    "critical_timeline",
    "event_timeline",
    "filter_anomalies",
    "night_high_severity",
    "privilege_escalations",
    "query_events",
    "unify_sources",
}
NON_NULL_COLUMNS = {
    "id",
    "row_id",
    "line_id",
    "line",
    "line_no",
    "log_file",
    "file_name",
    "reply_id",
    "anomaly_id",
    "received_at",
    "body",
    "method",
}


def write_modified_copy(data_dir: str, output_dir: Path, transform) -> str:
    for name in (*DATASET_SCHEMAS, "legacy_anomalies"):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        pq.write_table(
            transform(table), output_dir / f"{name}.parquet", row_group_size=300
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def patchy_dir(data_dir, tmp_path_factory):
    """Copy the test tables with rows shuffled and about 20% of nullable values set to null."""
    rng = random.Random(8)

    def shuffle_and_inject_nulls(table: pa.Table) -> pa.Table:
        shuffled_rows = rng.sample(table.to_pylist(), len(table))
        sparse_rows = [
            {
                k: v
                for k, v in row.items()
                if k in NON_NULL_COLUMNS or rng.random() > 0.2
            }
            for row in shuffled_rows
        ]
        return pa.Table.from_pylist(sparse_rows, table.schema)

    return write_modified_copy(
        data_dir, tmp_path_factory.mktemp("patchy"), shuffle_and_inject_nulls
    )


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    return write_modified_copy(
        data_dir, tmp_path_factory.mktemp("empty"), lambda table: table[:0]
    )


def test_shared_preprocessing_steps_match_sql(spark, data_dir, database):
    headers_df = syslog.parse_headers(
        inputs.auth_lines(spark, data_dir), inputs.LOG_YEAR
    )
    typed_df = windows.cast_records(inputs.windows_records(spark, data_dir))
    assert assert_same_rows(headers_df, database, STATEMENTS["line_headers"]) > 0
    assert assert_same_rows(typed_df, database, STATEMENTS["windows_values"]) > 0


def assert_query_matches_sql(spark, data_dir: str, query_name: str) -> int:
    result_df = QUERIES[query_name](spark, data_dir)
    return assert_same_rows(
        result_df,
        create_duckdb_connection(data_dir),
        STATEMENTS[query_name],
        query_name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, data_dir, name):
    assert assert_query_matches_sql(spark, data_dir, name) > 0


@pytest.mark.parametrize(
    "name", [n for n, f in QUERIES.items() if f.__module__ != auth.__name__]
)
def test_query_handles_nulls(spark, patchy_dir, name):
    assert_query_matches_sql(spark, patchy_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, empty_dir, name)
