"""Tests for cell parsing. The malformed values in this file are synthetic."""

import csv
import math
import random
import re
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql.functions import array, col, substring_index, transform

from tests.helpers import collect_column, make_df
from threatloom.functions import cells, clock, text
from threatloom.schemas import LONG, STRING, TIMESTAMP, build_schema

EDGE_CASE_NUMBERS = [
    "443",
    "443.0",
    " 8081 ",
    "\t1",
    "1\n",
    "+5",
    "-0",
    "5.",
    ".5",
    ".",
    "",
    "-",
    "22.5",
    "-22.5",
    "2.5e3",
    "25E-1",
    "1e",
    "e5",
    "1e-30",
    "1e19",
    "1e400",
    "0e9",
    "1,204",
    "1_0",
    "0x10",
    "1d",
    "NaN",
    "Infinity",
    "٤٢",
    "9223372036854775807",
    "9223372036854775808",
    "9007199254740993.5",
    "-9223372036854775808",
    "9.223372036854775807e18",
    "1.00000000000000000000001",
    "0" * 60 + "7",
    "7." + "0" * 60,
    "9" * 400,
    "1e999999999",
    "1e-999999999",
    "0e99",
    None,
]


def apply_to_cells(spark, function, values, data_type=STRING):
    df = make_df(
        spark,
        build_schema(id=LONG, cell=data_type),
        ({"cell": value} for value in values),
    )
    return collect_column(df.withColumn("cell", function(col("cell"))), "cell")


def parse_decimal(cell):
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return (
        Decimal(cell.strip())
        if cell and re.fullmatch(pattern, cell, re.ASCII)
        else None
    )


def test_number_parsing_matches_exact_decimal_arithmetic(spark):
    rng = random.Random(1)
    fuzzed = [
        "".join(rng.choices("0001259.e-+ ", k=rng.randint(1, 5))) for _ in range(2000)
    ]
    raw_values = EDGE_CASE_NUMBERS + fuzzed
    numbers = [parse_decimal(cell) for cell in raw_values]
    truncated = [
        int(n) if n is not None and -(2**63) - 1 < n < 2**63 else None for n in numbers
    ]
    integers = [
        int_part if int_part == n else None for int_part, n in zip(truncated, numbers)
    ]
    floats = [float(n) if n is not None and math.isfinite(n) else None for n in numbers]

    assert apply_to_cells(spark, cells.truncated_number, raw_values) == truncated
    assert apply_to_cells(spark, cells.whole_number, raw_values) == integers
    assert apply_to_cells(spark, cells.real_number, raw_values) == floats


def test_sums_are_exact_before_truncation(spark):
    sums = {
        "700|33": 733,
        "733.6|0.5": 734,
        "0.7|0.3": 1,
        "-40|0.5": -39,
        "n.a.|5": 5,
        "|": 0,
        "9007199254740993|0.5": 9007199254740993,
        "9e18|9e18": 2**63 - 1,
        "1e19|5": 2**63 - 1,
        "-1e400|7": -(2**63),
        "1e19|-9000000000000000001": 10**18 - 1,
        "1e400|-1e400": 0,
        "9223372036854775806.5|0.4": 2**63 - 2,
        f"{10**35 + 3}|-1e35": 3,
        "1e-999999999|2": 2,
    }

    def sum_pair(pair):
        return cells.truncated_sum(
            *(substring_index(pair, "|", side) for side in (1, -1))
        )

    assert apply_to_cells(spark, sum_pair, sums) == list(sums.values())


def test_parses_day_first_and_iso_timestamps_to_utc(spark):
    def utc(*parts):
        return datetime(*parts, tzinfo=UTC)

    valid = {
        " 03/05/2024 01:02:03 ": utc(2024, 5, 3, 1, 2, 3),
        "2024-05-03 01:02:03 ": utc(2024, 5, 3, 1, 2, 3),
        "2024-05-03T01:02:03.123456999Z": utc(2024, 5, 3, 1, 2, 3, 123456),
        "2024-05-03T01:02:03.5+05:30": utc(2024, 5, 2, 19, 32, 3, 500000),
        "2024-05-03 23:00:00-06:00": utc(2024, 5, 4, 5),
    }
    invalid = [
        "30/02/2024 01:02:03",
        "3/5/2024 01:02:03",
        "2024",
        "2024-05-03",
        "2024-05-03 24:00:00",
        "2024-05-03 23:59:60",
        "2024-05-03 01:02:03 CET",
        "2024-05-03 01:02:03.",
        "now",
        "",
        None,
    ]
    parsed = apply_to_cells(spark, cells.day_first_or_iso_time, [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]
    assert apply_to_cells(spark, cells.iso_time, ["03/05/2024 01:02:03"]) == [None]


def test_time_features_at_boundaries(spark):
    expected = {
        "2024-03-08 21:59:59": [21, 0, 0],
        "2024-03-08 22:00:00": [22, 1, 0],
        "2024-03-09 05:59:59": [5, 1, 1],
        "2024-03-10 06:00:00": [6, 0, 1],
        "2024-03-11 00:00:00": [0, 1, 0],
        "1969-12-28 23:59:59.5": [23, 1, 1],
    }
    timestamps = [datetime.fromisoformat(value + "Z") for value in expected]

    def build_features(timestamp):
        return array(*clock.time_features(timestamp).values())

    assert apply_to_cells(spark, build_features, [*timestamps, None], TIMESTAMP) == [
        *expected.values(),
        [12, 0, 0],
    ]


def test_split_csv_matches_csv_module(spark):
    rng = random.Random(2)
    lines = [
        "".join(rng.choices('ab,,"" \\é', k=rng.randint(1, 12))) for _ in range(2000)
    ]
    lines.append('"' + 'a""' * 20_000 + '",end')

    def split(line):
        return transform(text.split_csv(line), text.unquote)

    assert apply_to_cells(spark, split, lines) == [
        next(csv.reader([line])) for line in lines
    ]
