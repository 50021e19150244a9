"""Test data builders for the corpus tests. All texts, pages and addresses are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.accumulators import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.helpers import get_query_plan
from threatloom.operators.frames import literal_frame

# Column names the operators use internally. Every test table includes them to catch collisions.
CLASHING_COLUMNS = (
    "blocks component_id count digest fingerprint group hash ids key length matches n n_words "
    "offset page path payload position rank row rule score start task token vector verdict words"
).split()

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    df = literal_frame(spark, (dict(zip(schema.names, row)) for row in rows), schema)
    extra_columns = {
        name: lit("clash") for name in CLASHING_COLUMNS if name not in schema.names
    }
    return df.withColumns(extra_columns).repartition(num_partitions)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return table(spark, "doc_id long, text string, lang string", rows, num_partitions)


def make_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "page_id long, url string, html string", rows)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts every row read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def whitespace_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER_ASCII)
    )


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_query_plan(df)))
