"""Format and log a job's small summary tables."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row

from threatloom.parallel import run_concurrently

# Summaries have one row per rule or category. Any over this limit is truncated, with a log notice.
MAX_LINES = 500


def report(log: logging.Logger, tables: Mapping[str, DataFrame]) -> None:
    """Compute the summary tables concurrently and log each under its title."""

    def render_table(df: DataFrame) -> str:
        return format_table(df.columns, df.take(MAX_LINES + 1), MAX_LINES)

    spark = next(iter(tables.values())).sparkSession
    rendered_tables = run_concurrently(
        spark, *(partial(render_table, df) for df in tables.values())
    )
    for title, text in zip(tables, rendered_tables):
        log.info("%s\n%s", title, text)


def format_table(columns: Sequence[str], rows: Sequence[Row], limit: int) -> str:
    """Format up to `limit` rows as an aligned table, escaping control characters from log data."""

    def format_cell(value) -> str:
        text = "-" if value is None else str(value)
        return "".join(c if c.isprintable() else repr(c)[1:-1] for c in text)

    cells = [
        list(columns),
        *([format_cell(value) for value in row] for row in rows[:limit]),
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = ["  ".join(map(str.ljust, line, widths)).rstrip() for line in cells]
    return "\n".join([*lines, "(more rows follow)"] if len(rows) > limit else lines)
