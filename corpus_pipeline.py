"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. `sf_dir`
is a directory containing `documents.parquet` and `benchmark.parquet`. The three filter stages return
retained rows unchanged, including any extra columns. Every stage accepts an empty DataFrame.

Stages that run Python UDFs lower the session's Arrow batch size and do not restore it.
"""

from pyspark.sql import DataFrame, SparkSession

from threatloom.llm.decontamination import drop_contaminated
from threatloom.llm.language_id import filter_identified
from threatloom.llm.queries import fit_language_profiles, packing_layout, read_table
from threatloom.llm.simhash import drop_near_duplicates
from threatloom.scratch import spool

# Executors and their idle Python workers retain several times the memory of their largest batch.
ARROW_BATCH_BYTES = 4 << 20


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match one of the languages labelled in `docs`.

    A row is dropped if its text is null, has no letters, or scores far below typical text of the
    same length. All rows are dropped if none has a `lang`. Otherwise, a null `lang` or `doc_id`
    does not cause a row to be dropped. Duplicate rows are kept or dropped together.
    """
    _limit_arrow_batch_size(spark)
    return filter_identified(docs, fit_language_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` in each near-duplicate group and deduplicate identical rows.

    Null and empty texts form one group. A null ID is kept only if its group has no non-null ID.
    """
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark items.

    Null and empty texts are kept. Filtering depends only on the text, not on the ID.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute the packing layout for all rows, including duplicates.

    A null or empty text is encoded as a single end token.
    """
    _limit_arrow_batch_size(spark)
    return packing_layout(docs)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spool(stage(spark, docs, sf_dir))
    return docs
