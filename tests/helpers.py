"""Test data builders and assertion helpers. All log lines, names and addresses are synthetic."""

import contextlib
import io
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threatloom import schemas
from threatloom.operators.frames import literal_frame

YEAR = 2024
# A Monday, during business hours.
START = datetime(YEAR, 3, 4, 10, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Build a multi-partition DataFrame. The first column defaults to the 1-based row number."""
    key_column = schema.names[0]
    numbered_rows = (
        {key_column: row_number, **row} for row_number, row in enumerate(rows, 1)
    )
    return literal_frame(spark, numbered_rows, schema).repartition(3, key_column)


def events(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.STORED_EVENTS, rows)


def make_log_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return make_df(
        spark, schemas.AUTH_LINES, ({"log_file": "a", "line": line} for line in lines)
    )


def make_log_line(message: str, seconds: float = 0, process: str = "sshd") -> str:
    return f"{timestamp_at(seconds):%b %d %H:%M:%S} web1 {process}[77]: {message}"


def failed_login_line(ip: str, seconds: float = 0) -> str:
    return make_log_line(f"Failed password for ana from {ip} port 22 ssh2", seconds)


def accepted_login_line(ip: str, seconds: float = 0) -> str:
    return make_log_line(f"Accepted password for ana from {ip} port 22 ssh2", seconds)


def collect_dicts(rows: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return rows.toArrow().to_pylist()


def collect_tuples(rows: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(rows)]


def collect_column(rows: DataFrame, column_name: str) -> list:
    """Collect the values of one column, ordered by the DataFrame's first column."""
    return [
        row[column_name]
        for row in sorted(collect_dicts(rows), key=lambda row: row[rows.columns[0]])
    ]


def get_query_plan(rows: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def _normalize_row(row: Iterable) -> tuple:
    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        if isinstance(value, datetime) and value.tzinfo is None:
            return value.replace(tzinfo=UTC)
        return value

    return tuple(map(normalize_value, row))


def assert_same_rows(
    rows: DataFrame, database, query: str, ordered: bool = False
) -> int:
    """Assert that the columns and rows match a DuckDB query result, and return the row count."""
    result = database.execute(query)
    assert rows.columns == [description[0] for description in result.description]
    expected = [_normalize_row(row) for row in result.fetchall()]
    actual = [_normalize_row(row) for row in collect_tuples(rows)]
    assert not Counter(expected) - Counter(actual), "rows are missing"
    assert not Counter(actual) - Counter(expected), "rows are surplus"
    assert not ordered or actual == expected, "rows are out of order"
    return len(actual)


def write_raw_files(output_dir: Path) -> Path:
    """Write raw Linux, network and Windows logs for a small incident with one attacker IP."""
    output_dir.mkdir()
    attacker_ip = "192.0.2.9"
    lines = [
        "# rotated",
        *(failed_login_line(attacker_ip, second) for second in range(6)),
        accepted_login_line(attacker_ip, 7),
        *(accepted_login_line(f"10.0.0.{host}", 600 * host) for host in range(1, 41)),
        make_log_line(
            "ana : TTY=pts/0 ; USER=root ; COMMAND=/bin/sh", 15 * 3600, "sudo"
        ),
    ]
    (output_dir / "web1_auth.log").write_text("\n".join(lines))
    (output_dir / "network.csv").write_text(
        "timestamp, Source IP, Destination IP,protocol,fwd_bytes,bwd_bytes,label\n"
        f"04/03/2024 10:00:30,{attacker_ip},10.0.0.1,6,60,0,PortScan\n"
        "04/03/2024 09:00:00,10.0.0.1,198.51.100.7,6,90000000,10,Infiltration\n"
        "no clock,10.0.0.2,10.0.0.3,6,10,10,BENIGN\n"
    )
    (output_dir / "windows.csv").write_text(
        "timestamp,event_id,user,source_ip,process_name\n"
        '2024-03-04T23:20:00Z,1102,ana,,"C:\\Tools\\wipe.exe\n/all ""now"""\n'
        f"2024-03-04T10:10:00Z,4625,ana,{attacker_ip},\n"
    )
    return output_dir


RAW_EVENT_COUNT = 53
