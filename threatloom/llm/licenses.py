"""Detect licence names and notices in documents using diagonal voting.

Each word n-gram of a document is joined on its hash to an inverted index of template n-grams. A
match votes for a diagonal: its document position minus its template offset. An exact copy puts all
its votes on one diagonal, and each inserted or deleted word shifts the remaining votes to an
adjacent one, so nearby diagonals are merged into a band. The band's span is then verified by
counting the words it shares with the template in the same order.

Texts are scanned once. Only the votes and per-document word counts are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from threatloom.functions.columns import evaluate_once
from threatloom.llm.license_templates import TEMPLATES, Template
from threatloom.llm.text import (
    ALPHANUMERIC_TOKEN_PATTERN,
    document_key,
    map_sliding_windows,
    words,
)
from threatloom.operators.frames import literal_frame
from threatloom.operators.joins import skew_aware_join
from threatloom.scratch import spool

NGRAM_WORDS = 4
# Maximum number of words that may be inserted or deleted at a single position in a notice.
MAX_SHIFT = 24


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = NGRAM_WORDS,
) -> DataFrame:
    """Return `doc_id`, `n_words` and licence `matches` for each row of `documents` (doc_id, text).

    A match holds the word span [`start`, `end`), the `template` index, that template's `label`,
    and the `similarity`: the number of words in shared n-grams divided by the template or span
    length, whichever is longer. Matches are sorted by position, then by template. Case and
    punctuation are ignored, and overlapping matches are all kept.

    A null or empty text has no words and no matches, and long texts are never truncated.
    Duplicate documents and those with a null id each get their own row. A template without words
    matches nothing. Other columns are ignored.
    """
    template_ngrams = _build_template_ngrams(
        documents.sparkSession, templates, ngram_size
    )
    hits = spool(_match_ngrams(documents, template_ngrams, ngram_size))
    spans = _verify_bands(_group_diagonal_bands(_explode_votes(hits)))
    match = struct("start", "end", "template", "label", "similarity")
    matches = spans.groupBy("key").agg(sort_array(collect_list(match)).alias("matches"))
    word_counts = hits.filter("is_first").select("key", "n_words")
    return word_counts.join(matches, "key", "left").select(
        "key.doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Return the n-grams of all templates.

    Templates shorter than `ngram_size` words use the shortest template's length as their size.
    """
    schema = StructType.fromDDL(
        "number int, label string, text string, min_similarity double"
    )
    rows = (
        {"number": index, **template._asdict()}
        for index, template in enumerate(templates)
    )
    tokenized = (
        literal_frame(spark, rows, schema)
        .withColumn("words", words("text", ALPHANUMERIC_TOKEN_PATTERN))
        .withColumn("length", size("words"))
        .filter(col("length") > 0)
    )
    min_length = tokenized.agg(F.min("length")).scalar()
    with_size = tokenized.withColumn(
        "k", when(col("length") >= ngram_size, ngram_size).otherwise(min_length)
    )
    offsets = sequence(lit(0), col("length") - col("k"))
    return with_size.withColumn("offset", explode(offsets)).select(
        struct("number", "label", "length", "k", "min_similarity").alias("template"),
        "offset",
        array_join(F.slice("words", col("offset") + 1, col("k")), " ").alias("wording"),
    )


def _match_ngrams(
    documents: DataFrame, template_ngrams: DataFrame, ngram_size: int
) -> DataFrame:
    """Join document n-grams to their template occurrences (`places`) by hash.

    Each document's first row is always kept. It is flagged `is_first` and carries `n_words`, even
    if the document is too short to contain an n-gram.
    """
    sizes = template_ngrams.agg(collect_set("template.k")).first()[0] or [ngram_size]
    ngram_arrays = (
        map_sliding_windows("words", k, lambda *tokens: concat_ws(" ", *tokens))
        for k in sorted(sizes)
    )
    document_ngrams = (
        documents.select(
            document_key(), words("text", ALPHANUMERIC_TOKEN_PATTERN).alias("words")
        )
        .withColumn("n_words", size("words").cast("long"))
        .select(
            "key",
            "n_words",
            posexplode_outer(array(*ngram_arrays)).alias("series", "grams"),
        )
        .select(
            "key",
            "n_words",
            "series",
            posexplode_outer("grams").alias("position", "gram"),
        )
        .withColumn("is_first", greatest("series", "position") == 0)
        .withColumn("hash", xxhash64("gram"))
    )
    inverted_index = template_ngrams.groupBy(xxhash64("wording").alias("hash")).agg(
        collect_list(struct("template", "offset", "wording")).alias("places")
    )
    hits = skew_aware_join(
        document_ngrams, inverted_index, ["hash"], "key", keep_unmatched=col("is_first")
    )
    return hits.drop("hash", "series")


def _explode_votes(hits: DataFrame) -> DataFrame:
    """Return one row per matching document `position` and `template` `offset`.

    The n-gram text is compared to filter out hash collisions.
    """
    return (
        hits.select("key", "position", "gram", inline("places"))
        .filter(col("gram") == col("wording"))
        .select("key", "template", "position", "offset")
    )


def _group_diagonal_bands(votes: DataFrame) -> DataFrame:
    """Group votes on nearby diagonals into bands. Exact-match templates get a band per diagonal."""
    diagonals = (
        votes.repartition("key")
        .groupBy("key", "template", (col("position") - col("offset")).alias("diagonal"))
        .agg(collect_set(struct("position", "offset")).alias("votes"))
    )
    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    gap_tolerance = col("template.length") * (1 / col("template.min_similarity") - 1)
    gap = col("diagonal") - lag("diagonal").over(diagonal_window)
    return (
        diagonals.withColumn("opens_band", gap > least(gap_tolerance, lit(MAX_SHIFT)))
        .withColumn("band", count_if("opens_band").over(diagonal_window))
        .groupBy("key", "template", "band")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Return the spans of the bands that meet their template's minimum similarity.

    Shared words are counted by chaining the votes that advance in both document and template.
    """
    k = col("template.k")

    def make_state(end: Column, template_end: Column, shared_words: Column) -> Column:
        end_fields = (end.alias("end"), template_end.alias("template_end"))
        return struct(*end_fields, shared_words.alias("shared"))

    def extend_chain(acc: Column, vote: Column) -> Column:
        end = vote["position"] + k
        template_end = vote["offset"] + k
        new_words = least(k, end - acc["end"], template_end - acc["template_end"])
        next_state = make_state(end, template_end, acc["shared"] + new_words)
        return when(new_words > 0, next_state).otherwise(acc)

    chain = aggregate("votes", make_state(lit(0), lit(0), lit(0)), extend_chain)
    start = get("votes", 0)["position"]
    end = col("chain.end")
    similarity = col("chain.shared") / greatest(col("template.length"), end - start)
    return (
        bands.select("*", evaluate_once(chain).alias("chain"))
        .filter(similarity >= col("template.min_similarity"))
        .select(
            "key",
            start.alias("start"),
            end,
            col("template.number").alias("template"),
            "template.label",
            similarity.alias("similarity"),
        )
    )
