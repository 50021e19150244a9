"""Detect benchmark contamination in training documents by winnowing, using only DataFrame functions.

Both sides hash their word k-grams and keep the minimum hash of each sliding window of hashes
(Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003). A shared span that contains a full
window has the same minimum at the same position on both sides, so there are no false negatives
even though only a quarter of the k-grams are looked up. Each fingerprint match is expanded to its
candidate benchmark windows, which are then verified by an exact comparison of their words.

In addition to the matches, the join retains one row per document with its word count, so
reporting on all documents does not require a second scan of the text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from threatloom.functions.columns import evaluate_once
from threatloom.llm.text import (
    ALPHANUMERIC_TOKEN_PATTERN,
    document_key,
    map_sliding_windows,
    words,
)
from threatloom.operators.joins import broadcast_if_small, skew_aware_join
from threatloom.scratch import checkpoint, spool

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# Long documents are winnowed in overlapping segments of this many words. A k-gram's position in
# its segment is packed into the low bits of its hash, so ties resolve to the leftmost k-gram.
_SEGMENT_WORDS = 1 << 12
_POSITION_MASK = _SEGMENT_WORDS - 1


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Report the overlap of each row of `documents` (doc_id, text) with `benchmark` (item_id, text).

    A window is `window_size` consecutive words of an item, or the whole item if it is shorter.
    Returns `doc_id`, `n_words`, `n_hit` (number of words covered by a matched window), `spans`
    (those words as disjoint ranges [`start`, `end`)), `item_ids` (sorted strings) and
    `contaminated` (`n_hit` is positive and at least `threshold_percent` percent of `n_words`).

    Null or empty texts have no words in either input, and long texts are never truncated.
    Duplicate documents and documents with a null id each produce a row. Duplicate items count
    once. Items with a null id are matched but omitted from `item_ids`. Other columns are ignored.
    """
    windows = _benchmark_windows(benchmark, window_size)
    matches = spool(
        _match_fingerprints(
            documents, windows, window_size, keep_unmatched=col("is_first")
        )
    )
    word_counts = matches.filter("is_first").select("key", "n_words")
    report = word_counts.join(
        _find_overlaps(matches, windows).drop("n_words"), "key", "left"
    ).select(
        "key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )
    return report.withColumn("contaminated", _is_contaminated(threshold_percent))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows that `contamination_report` flags as contaminated, preserving all columns."""
    windows = _benchmark_windows(benchmark, window_size)
    matches = spool(_match_fingerprints(documents, windows, window_size))
    contaminated = _find_overlaps(matches, windows).filter(
        _is_contaminated(threshold_percent)
    )
    keyed = documents.select(document_key(), struct("*").alias("row"))
    return keyed.join(
        broadcast_if_small(contaminated.select("key")), "key", "left_anti"
    ).select("row.*")


def _is_contaminated(threshold_percent: int) -> Column:
    return (col("n_hit") > 0) & (
        100 * col("n_hit") >= threshold_percent * col("n_words")
    )


def _match_fingerprints(
    documents: DataFrame,
    windows: DataFrame,
    window_size: int,
    keep_unmatched: Column | None = None,
) -> DataFrame:
    """Join document fingerprints to benchmark fingerprints, adding the matching windows' `shapes`."""
    lengths = windows.agg(collect_set(size("words"))).first()[0]
    thresholds = _guarantee_thresholds(lengths or [window_size])
    return skew_aware_join(
        _document_fingerprints(documents, window_size, thresholds),
        _benchmark_fingerprints(windows, thresholds),
        ["fingerprint"],
        "key",
        keep_unmatched=keep_unmatched,
    )


def _find_overlaps(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Return one row per document that contains a benchmark window."""
    passages = windows.groupBy(array_join("words", " ").alias("passage")).agg(
        collect_set("item_id").alias("item_ids")
    )
    return _merge_occurrences(
        skew_aware_join(
            _extract_candidate_windows(matches), passages, ["passage"], "key"
        )
    )


def _benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    if not 1 <= window_size <= _SEGMENT_WORDS // 2:
        raise ValueError(f"a window has 1 to {_SEGMENT_WORDS // 2} words")
    items = benchmark.select(
        col("item_id").cast("string"),
        words("text", ALPHANUMERIC_TOKEN_PATTERN).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - window_size + 1, lit(1)))
    return checkpoint(
        items.select("*", explode(starts).alias("start"))
        .select("item_id", F.slice("words", col("start"), window_size).alias("words"))
        .filter(size("words") > 0)
    )


def _guarantee_thresholds(lengths: Sequence[int]) -> list[int]:
    """Return the shortest window length in each power-of-two bucket, in descending order.

    Bucketing stops a few very short items from forcing dense fingerprints on all the others.
    """
    min_length_by_bucket = {
        length.bit_length(): length for length in sorted(lengths, reverse=True)
    }
    return list(min_length_by_bucket.values())


def _winnow(df: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Add `minima`: the minimum k-gram hash of each span of `words`, concatenated across thresholds."""
    df = df.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
    minima = []
    for threshold in thresholds:
        gram_size = threshold // 2 + 1
        packed_grams = transform(
            map_sliding_windows("hashes", gram_size, xxhash64),
            lambda gram, position: gram.bitwiseAND(~_POSITION_MASK).bitwiseOR(position),
        )
        df = df.withColumn(f"grams_{threshold}", packed_grams)
        minima.append(
            map_sliding_windows(f"grams_{threshold}", threshold - gram_size + 1, _least)
        )
    return df.withColumn("minima", concat(*minima))


def _least(*values: Column) -> Column:
    return least(*values) if len(values) > 1 else values[0]


def _unpack_hash_and_position(gram: Column) -> tuple[Column, Column]:
    return gram.bitwiseAND(~_POSITION_MASK), gram.bitwiseAND(_POSITION_MASK).cast("int")


def _benchmark_fingerprints(windows: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Return each fingerprint with `shapes`: its offset (`lead`) in each window and the window length."""
    selected_grams = _winnow(windows, thresholds).select(
        size("words").alias("length"), evaluate_once(get("minima", 0)).alias("gram")
    )
    fingerprint, offset = _unpack_hash_and_position(col("gram"))
    return selected_grams.groupBy(fingerprint.alias("fingerprint")).agg(
        collect_set(struct(offset.alias("lead"), "length")).alias("shapes")
    )


def _document_fingerprints(
    documents: DataFrame, window_size: int, thresholds: Sequence[int]
) -> DataFrame:
    """Return each selected k-gram with its `position` and a `context` starting `before` words earlier.

    One row per document has `is_first` set, even if the document is too short to fingerprint.
    """
    tokenized = documents.select(
        document_key(), words("text", ALPHANUMERIC_TOKEN_PATTERN).alias("words")
    )
    offsets = sequence(lit(0), size("words"), lit(_SEGMENT_WORDS - window_size + 1))
    segments = tokenized.select("*", explode_outer(offsets).alias("offset")).select(
        "key",
        "offset",
        size("words").cast("long").alias("n_words"),
        F.slice("words", col("offset") + 1, _SEGMENT_WORDS).alias("words"),
    )
    selected_grams = _winnow(segments, thresholds).select(
        *segments.columns,
        posexplode_outer(array_distinct("minima")).alias("number", "gram"),
    )
    fingerprint, position = _unpack_hash_and_position(col("gram"))
    words_before = least(position, lit(window_size // 2))
    return selected_grams.select(
        "key",
        "n_words",
        (greatest("offset", "number") == 0).alias("is_first"),
        fingerprint.alias("fingerprint"),
        (col("offset") + position).alias("position"),
        words_before.alias("before"),
        F.slice("words", position - words_before + 1, words_before + window_size).alias(
            "context"
        ),
    )


def _extract_candidate_windows(matches: DataFrame) -> DataFrame:
    """Extract the document passages that may equal a benchmark window, given the fingerprint matches."""
    passage = F.slice("context", col("before") - col("lead") + 1, col("length"))
    valid_shapes = F.filter("shapes", lambda shape: shape["lead"] <= col("before"))
    return matches.select("*", inline(valid_shapes)).select(
        "key",
        "n_words",
        (col("position") - col("lead")).alias("start"),
        size(passage).alias("length"),
        array_join(passage, " ").alias("passage"),
    )


def _merge_occurrences(occurrences: DataFrame) -> DataFrame:
    per_document = occurrences.groupBy("key", "n_words").agg(
        collect_set(struct("start", "length")).alias("places"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    covered_ranges = transform(
        "places",
        lambda span: sequence(span["start"], span["start"] + span["length"] - 1),
    )
    hit_positions = sort_array(array_distinct(flatten(covered_ranges)))

    def find_span_boundaries(step: int) -> Column:
        return F.filter(
            "hit", lambda position, i: ~get("hit", i + step).eqNullSafe(position + step)
        )

    spans = zip_with(
        find_span_boundaries(-1),
        find_span_boundaries(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
    return per_document.select("*", evaluate_once(hit_positions).alias("hit")).select(
        "key",
        "n_words",
        size("hit").cast("long").alias("n_hit"),
        spans.alias("spans"),
        "item_ids",
    )
