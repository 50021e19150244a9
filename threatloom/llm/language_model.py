"""Score documents with a class-factored log-bilinear language model.

    P(token | context) = P(class | context) * P(token | class)

Each of the most frequent words has its own class; all other words are grouped by suffix. The
neural model predicts the class with an exact softmax. Within a class, a token's probability is
proportional to its smoothed corpus count, with one extra slot reserved for unseen words. The model
is therefore normalised over the whole vocabulary, at a per-token cost independent of its size.

The vocabulary stays in a DataFrame. Its most frequent words are shipped in the task closure, and
only the remaining tokens are joined to it, which keeps hot keys from skewing the join.
"""

from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    right,
    xxhash64,
)

from threatloom.llm.batches import (
    Batches,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
)
from threatloom.llm.log_bilinear import BATCH_NGRAMS, LogBilinear
from threatloom.llm.text import sanitize_utf8
from threatloom.scratch import spool

# End-of-text token. It cannot collide with a word, because words are never empty.
END_TOKEN = ""

_SUFFIX_LENGTH = 2
# Longer words go through the vocabulary join regardless of frequency, to bound the lexicon size.
_LEXICON_WORD_BYTES = 48
_BATCH_BYTES = 3 << 20
_WARM_UP_RATE, _CORPUS_RATE = 0.3, 0.05


@dataclass(frozen=True)
class Settings:
    smoothing: float = 0.1
    context: int = 3
    dimensions: int = 16
    word_classes: int = 128
    ending_classes: int = 255
    # Number of words whose counts are shipped to the tasks. Affects performance, not results.
    lexicon_words: int = 200_000
    # All tasks start from a shared model fitted to at most this many tokens, so that their
    # parameters can be averaged. They then train on every token.
    warm_up_tokens: int = 400_000
    warm_up_passes: int = 3
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """The top words in descending frequency order, their counts, and the token-to-class mapping."""

    words: pa.Array
    counts: np.ndarray
    endings: pa.Array
    word_classes: int
    context: int

    def read(self, texts: pa.Array) -> "Reading":
        token_lists = _tokenize(texts)
        tokens = token_lists.values.dictionary_encode()
        ranks = (
            pc.index_in(tokens.dictionary, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        suffixes = pc.utf8_slice_codeunits(tokens.dictionary, -_SUFFIX_LENGTH)
        suffix_ids = (
            pc.index_in(suffixes, self.endings).fill_null(len(self.endings)).to_numpy()
        )
        classes = np.where(
            ranks < self.word_classes, ranks, self.word_classes + suffix_ids
        )

        lengths = token_lists.value_lengths().to_numpy()
        token_indices = tokens.indices.to_numpy()
        padding_class = self.word_classes + len(self.endings) + 1
        padded_offsets = lengths_to_offsets(lengths + self.context)
        starts = concat_ranges(padded_offsets[:-1], lengths)
        padded = np.full(padded_offsets[-1], padding_class, np.int32)
        padded[starts + self.context] = classes[token_indices]
        ngrams = np.lib.stride_tricks.sliding_window_view(padded, self.context + 1)[
            starts
        ]
        return Reading(
            token_lists, ngrams, np.append(self.counts, 0)[ranks][token_indices]
        )


@dataclass(frozen=True)
class Reading:
    """A batch of tokenized texts, with each token's class n-gram and lexicon count (0 if absent)."""

    tokens: pa.ListArray
    ngrams: np.ndarray
    counts: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.tokens.offsets.to_numpy()[:-1])


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `vocabulary` (token, n) has `types` rows, whose counts sum to `tokens`."""

    vocabulary: DataFrame
    tokens: int
    types: int
    smoothing: float
    lexicon: Lexicon
    class_masses: np.ndarray
    network: LogBilinear

    def score(self, documents: DataFrame) -> DataFrame:
        """Compute the log10 probability of the full text of each row in `documents` (doc_id, text).

        Returns `doc_id`, `n_tokens` (words plus the end token), `n_known` (tokens seen in
        training), `score`, and `unigram_score`, which ignores context. A null or empty text is
        scored as just the end token. Duplicate documents and those with a null id each get their
        own row. Other columns are ignored.
        """
        partial_scores = spool(self._score_by_lexicon(documents))
        joined_counts = (
            partial_scores.select("row", explode("others").alias("token"))
            .join(self.vocabulary, "token")
            .groupBy("row")
            .agg(
                count("*").alias("n_joined"),
                F.sum(log10(col("n") / self.smoothing + 1)).alias("joined"),
            )
        )
        log_counts = col("log_counts") + coalesce("joined", lit(0))
        total_mass = self.tokens + self.smoothing * (self.types + 1)
        return partial_scores.join(joined_counts, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_listed") + coalesce("n_joined", lit(0))).alias("n_known"),
            (log_counts + col("log_classes")).alias("score"),
            (log_counts - col("n_tokens") * log10(lit(total_mass))).alias(
                "unigram_score"
            ),
        )

    def _score_by_lexicon(self, documents: DataFrame) -> DataFrame:
        """Score documents, treating out-of-lexicon tokens as unseen and listing them in `others`."""
        lexicon = self.lexicon
        network = self.network
        smoothing = self.smoothing
        log_masses = np.log(self.class_masses)

        def score_texts(batches: Batches) -> Batches:
            for batch in split_text_batches(batches, _BATCH_BYTES):
                encoded = lexicon.read(batch["text"])
                ngrams = encoded.ngrams
                is_missing = encoded.counts == 0
                class_scores = (
                    network.log_probabilities(ngrams) - log_masses[ngrams[:, -1]]
                )
                missing_tokens = pa.ListArray.from_arrays(
                    lengths_to_offsets(encoded.per_text(is_missing)),
                    encoded.tokens.values.filter(is_missing),
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": encoded.tokens.value_lengths().cast(pa.int64()),
                        "n_listed": encoded.per_text(~is_missing),
                        "log_counts": encoded.per_text(
                            np.log10(encoded.counts + smoothing)
                        ),
                        "log_classes": encoded.per_text(class_scores) / np.log(10),
                        "others": missing_tokens,
                    }
                )

        scored = documents.select(
            col("doc_id").cast("long"), sanitize_utf8("text")
        ).mapInArrow(
            score_texts,
            "doc_id long, n_tokens long, n_listed long, log_counts double, log_classes double, "
            "others array<string>",
        )
        return scored.withColumn("row", monotonically_increasing_id())


def fit_language_model(
    documents: DataFrame, settings: Settings = Settings()
) -> LanguageModel:
    """Build the vocabulary and train the model on every token in the `text` column.

    Texts are split on whitespace, ASCII-lowercased and terminated with an end token. Null is
    treated as empty text, duplicate rows are all counted, and frequency ties are broken
    alphabetically. A model fitted on empty input gives every text probability 1. Other columns are
    ignored.

    Each task trains on its own partition and the parameters are averaged, so the network, unlike
    the counts, varies slightly with the input partitioning.
    """
    texts = documents.select(sanitize_utf8("text"))
    vocabulary = spool(
        texts.mapInArrow(_count_tokens, "token string, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    top_words, n_tokens, n_types = _most_frequent_words(
        vocabulary, max(settings.lexicon_words, settings.word_classes)
    )
    lexicon, masses = _build_token_classes(
        vocabulary, top_words, n_tokens, n_types, settings
    )
    network = LogBilinear.initial(
        masses / masses.sum(), settings.context, settings.dimensions, settings.seed
    )
    if n_tokens:
        network = _warm_up(network, texts, lexicon, n_tokens, settings)
        network = _train_epoch(network, texts, lexicon, settings.seed)
    return LanguageModel(
        vocabulary, n_tokens, n_types, settings.smoothing, lexicon, masses, network
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Lowercase and split texts on whitespace, ending each token list with `END_TOKEN`.

    Appending a space makes the split emit that final token. An empty text already produces it.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    trailing_space = pc.if_else(pc.equal(trimmed, ""), "", " ")
    return pc.ascii_split_whitespace(
        pc.binary_join_element_wise(trimmed, trailing_space, "")
    )


def _count_tokens(batches: Batches) -> Batches:
    for batch in split_text_batches(batches, 4 * _BATCH_BYTES):
        counts = pc.value_counts(_tokenize(batch["text"]).values)
        yield pa.record_batch(counts.flatten(), names=["token", "n"])


def _most_frequent_words(
    vocabulary: DataFrame, top_k: int
) -> tuple[pa.Table, int, int]:
    """Return the `top_k` words by descending frequency, and the total token and type counts.

    A histogram of the counts gives a minimum frequency to pre-filter on. Without that filter, every
    partition would send its own `top_k` words to the single task that ranks them.
    """
    is_eligible = octet_length("token") <= _LEXICON_WORD_BYTES
    bins = vocabulary.groupBy(floor(8 * log2("n"))).agg(
        F.min("n"), count_if(is_eligible), F.sum("n"), count("*")
    )
    min_count = n_candidates = n_tokens = n_types = 0
    for _, bin_min, bin_eligible, bin_tokens, bin_types in sorted(
        bins.collect(), reverse=True
    ):
        if n_candidates < top_k:
            min_count = bin_min
            n_candidates = n_candidates + bin_eligible
        n_tokens = n_tokens + bin_tokens
        n_types = n_types + bin_types
    candidates = vocabulary.filter(is_eligible & (col("n") >= min_count))
    top_words = spool(candidates.orderBy(desc("n"), "token").limit(top_k)).toArrow()
    return (
        top_words.sort_by([("n", "descending"), ("token", "ascending")]),
        n_tokens,
        n_types,
    )


def _build_token_classes(
    vocabulary: DataFrame,
    top_words: pa.Table,
    n_tokens: int,
    n_types: int,
    settings: Settings,
) -> tuple[Lexicon, np.ndarray]:
    """Return the lexicon and smoothed class counts, ordered as words, suffixes, then a catch-all."""
    class_words = top_words[: settings.word_classes]
    suffixes = (
        vocabulary.filter(~col("token").isin(class_words["token"].to_pylist()))
        .groupBy(right("token", lit(_SUFFIX_LENGTH)).alias("ending"))
        .agg(F.sum("n").alias("n"), count("*").alias("types"))
        .orderBy(desc("n"), "ending")
        .limit(settings.ending_classes)
        .toArrow()
    )
    counts = np.concatenate([class_words["n"].to_numpy(), suffixes["n"].to_numpy()])
    sizes = np.concatenate([np.ones(len(class_words)), suffixes["types"].to_numpy()])
    counts = np.append(counts, n_tokens - counts.sum())
    sizes = np.append(sizes, n_types - sizes.sum())
    has_unseen_slot = np.arange(len(sizes)) >= len(class_words)

    lexicon = Lexicon(
        top_words["token"].combine_chunks().cast(pa.string()),
        top_words["n"].to_numpy(),
        suffixes["ending"].combine_chunks().cast(pa.string()),
        len(class_words),
        settings.context,
    )
    return lexicon, counts + settings.smoothing * (sizes + has_unseen_slot)


def _warm_up(
    network: LogBilinear,
    texts: DataFrame,
    lexicon: Lexicon,
    n_tokens: int,
    settings: Settings,
) -> LogBilinear:
    """Fit the initial model shared by all tasks on a bounded, hash-based sample."""
    chunk_size = BATCH_NGRAMS // 16

    def chunk_ngrams(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            ngrams = lexicon.read(batch["text"]).ngrams
            chunks = [
                ngrams[i : i + chunk_size].ravel()
                for i in range(0, len(ngrams), chunk_size)
            ]
            yield pa.record_batch({"strip": chunks})

    hash_fraction = pmod(xxhash64("text"), lit(1 << 40)) / (1 << 40)
    sampled_chunks = (
        texts.filter(hash_fraction < 2 * settings.warm_up_tokens / n_tokens)
        .distinct()
        .mapInArrow(chunk_ngrams, "strip array<int>")
        .orderBy(xxhash64("strip"))
        .limit(settings.warm_up_tokens // chunk_size)
    )
    symbols = pc.list_flatten(spool(sampled_chunks).toArrow()["strip"]).to_numpy()
    epochs = repeat(symbols.reshape(-1, settings.context + 1), settings.warm_up_passes)
    return replace(
        network, parameters=network.trained(epochs, _WARM_UP_RATE, settings.seed)[0]
    )


def _train_epoch(
    network: LogBilinear, texts: DataFrame, lexicon: Lexicon, seed: int
) -> LogBilinear:
    """Train one epoch on each partition and average the parameters, weighted by token count."""

    def train_on_partition(batches: Batches) -> Batches:
        chunks = (
            lexicon.read(batch["text"]).ngrams
            for batch in split_text_batches(batches, _BATCH_BYTES)
        )
        parameters, n_seen = network.trained(chunks, _CORPUS_RATE, seed)
        if n_seen:
            yield pa.record_batch({"seen": [n_seen], "parameters": [parameters]})

    averaged = (
        texts.mapInArrow(train_on_partition, "seen long, parameters array<float>")
        .select("seen", posexplode("parameters").alias("index", "value"))
        .groupBy("index")
        .agg(
            (F.sum(col("value").cast("double") * col("seen")) / F.sum("seen")).alias(
                "value"
            )
        )
        .toArrow()
        .sort_by("index")
    )
    return replace(network, parameters=averaged["value"].to_numpy().astype(np.float32))
