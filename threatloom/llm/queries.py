"""Predefined queries that run the corpus operators on a data directory.

The directory contains `documents`, `pages`, `embeddings` and `benchmark` as `<name>.parquet`. Each
query applies one operator to a full table and summarizes large outputs as counts and digests.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    substring_index,
)

from threatloom.llm import html_text, top_k, url_filter, warc
from threatloom.llm.decontamination import contamination_report
from threatloom.llm.language_id import LanguageProfiles, fit_profiles, predict_language
from threatloom.llm.language_model import fit_language_model
from threatloom.llm.license_templates import FAMILY_NAMES, TEMPLATES
from threatloom.llm.licenses import scan_licenses
from threatloom.llm.packing import pack_documents
from threatloom.llm.simhash import find_near_duplicates
from threatloom.llm.text import in_fold
from threatloom.llm.token_ids import Vocabulary
from threatloom.operators.frames import literal_frame
from threatloom.scratch import new_scratch_path
from threatloom.sources.datasets import dataset_path

# A single-file corpus up to this size has too few input splits to use all of a machine's cores.
_SMALL_FILE_BYTES = 256 << 20

# Default URL policy, as (verdict, host, path) tuples.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# DuckDB SQL reference implementations of two queries, used by the tests to verify results.
URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning for parallelism only if it is one small file."""
    documents = read_table(spark, data_dir, "documents")
    small_file_df = documents.filter(col("_metadata.file_size") <= _SMALL_FILE_BYTES)
    if len(documents.inputFiles()) > 1 or small_file_df.isEmpty():
        return documents
    return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC and read back each one's payload size, digest and revisit target."""
    chunks = warc.chunk_pages(read_table(spark, data_dir, "pages"))
    archives = warc.write_archives(chunks, new_scratch_path(spark, "archives"))
    return warc.summarise_records(warc.read_archives(archives)).select(
        "page_id",
        "payload_bytes",
        substring_index("digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original_page_id").alias("refers_to"),
        "verified",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the neural model and a unigram baseline.

    Both models are trained on 90% of the documents; the rest are flagged as `held_out`.
    """
    documents = read_documents(spark, data_dir)
    is_holdout = in_fold(0, 10)
    model = fit_language_model(documents.filter(~is_holdout))
    return model.score(documents).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    components = find_near_duplicates(read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was `held_out` from training."""
    documents = read_documents(spark, data_dir)
    prediction = predict_language(fit_language_profiles(documents)).alias("prediction")
    predicted_df = documents.select(
        "doc_id", _is_language_holdout().alias("held_out"), prediction
    )
    return predicted_df.select("doc_id", "held_out", "prediction.*")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by integer inner product for each `vec_id` divisible by 100."""
    vectors = top_k.quantise(read_table(spark, data_dir, "embeddings"))
    return top_k.search(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, best similarity and license family match positions."""
    family_template_ids = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    family_matches = F.filter(
        "matches", lambda match: match["template"].isin(family_template_ids)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches["start"]).cast("long").alias("first_word"),
        array_max(family_matches["start"]).cast("long").alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best matching rule from `URL_RULES` and verdict."""
    rows = (dict(zip(url_filter.RULES_SCHEMA.names, rule)) for rule in URL_RULES)
    rules = literal_frame(spark, rows, url_filter.RULES_SCHEMA)
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the 2,048-token training sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap with benchmark items, and which items."""
    documents = read_documents(spark, data_dir)
    return contamination_report(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    texts = html_text.extract_main_text(pages, html_text.default_block_tree(spark))
    return texts.withColumn("n_chars", length("text").cast("long"))


def fit_language_profiles(documents: DataFrame) -> LanguageProfiles:
    """Fit language profiles on 75% of the documents, holding out the rest to measure accuracy."""
    return fit_profiles(documents.filter(~_is_language_holdout()))


def packing_layout(documents: DataFrame) -> DataFrame:
    """Return the segments from `pack_documents`, with token ids replaced by their CRC-32."""
    return pack_documents(documents, Vocabulary.load()).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _is_language_holdout() -> Column:
    return in_fold(2, 4)
