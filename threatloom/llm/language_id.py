"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. An n-gram is bound by rotating each letter's
vector once per letter that follows it and multiplying them element-wise; a text is the bundle
(sum) of its n-grams, and a language's prototype is the bundle of its texts (Joshi, Halseth and
Kanerva, "Language geometry using random indexing", 2016). Bundles are integer sums, so they merge
exactly across tasks, and a prototype's size is independent of the corpus and alphabet.

Cosine similarity depends heavily on text length: a single word scores about 0.15 and a page 0.9.
If a language's n-grams have mean cosine similarity c to its prototype, a bundle of n scores about
1 / sqrt(1 + 1 / (n c²)). A text that scores far below that is gibberish or in another language.
"""

import hashlib
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    greatest,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from threatloom.llm.batches import Batches, slices_by_size
from threatloom.llm.text import sanitize_utf8

UNDETERMINED = "und"
# Prototypes are sent to every task, so reject high-cardinality labels that cannot be languages.
MAX_LANGUAGES = 2_000
# Minimum ratio of actual to expected score. An even mix of four languages still passes.
MIN_SCORE_RATIO = 0.5

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "expected_score": pa.float64()}
)
_BATCH_CHARACTERS = 1 << 18
_BATCH_TEXTS = 128
_BATCH_NGRAMS = 512


def _sqrt_weights(counts: np.ndarray) -> np.ndarray:
    """Return the square root of each count, rounded up, so that repeated lines do not dominate."""
    return np.ceil(np.sqrt(counts, dtype=np.float32))


def _raw_weights(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.float32)


class NgramSums(NamedTuple):
    """Summed n-gram vectors and weighted n-gram counts, indexed by weight function and group."""

    vectors: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes texts as vectors, ignoring case and collapsing each run of non-letters to a space."""

    dimensions: int = 2048
    gram_letters: int = 3
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.gram_letters <= 3:
            raise ValueError("an n-gram has one to three letters")

    def letter_vectors(self, letters: Sequence[str]) -> np.ndarray:
        hashers = (
            hashlib.shake_128(f"{self.seed}:{letter}".encode()) for letter in letters
        )
        random_bytes = np.frombuffer(
            b"".join(hasher.digest(self.dimensions) for hasher in hashers), np.int8
        )
        return (1 - 2 * (random_bytes & 1)).reshape(len(letters), self.dimensions)

    def bundle(
        self,
        texts: Sequence[str],
        group_ids: np.ndarray,
        weight_fns: Sequence[Callable] = (_sqrt_weights,),
    ) -> NgramSums:
        """Sum the n-gram vectors per group; `group_ids` holds each text's zero-based group index.

        Each weight function maps an n-gram's frequency in a text to its weight. Very long texts
        are processed in overlapping chunks.
        """
        membership = (np.arange(group_ids.max() + 1)[:, None] == group_ids).astype(
            np.float32
        )
        sizes = np.zeros((len(weight_fns), len(membership)))
        bundles = np.zeros((sizes.size, self.dimensions))
        chunk_size = _BATCH_CHARACTERS + self.gram_letters - 1
        padded = [f" {text} " if any(map(str.isalpha, text)) else " " for text in texts]
        for start in range(0, max(map(len, padded)), _BATCH_CHARACTERS):
            letters, ngrams, counts = self._count(
                [text[start : start + chunk_size] for text in padded]
            )
            weights = np.vstack(
                [membership @ weight_fn(counts) for weight_fn in weight_fns]
            )
            sizes += weights.sum(axis=1).reshape(sizes.shape)
            for batch_slice, vectors in self._bind(letters, ngrams):
                bundles += weights[:, batch_slice] @ vectors
        return NgramSums(bundles.reshape(*sizes.shape, -1), sizes)

    def _count(self, texts: Sequence[str]) -> tuple[np.ndarray, tuple, np.ndarray]:
        """Return the alphabet, the distinct n-grams as indices into it, and their counts per text."""
        code_points = np.frombuffer(
            "".join(texts).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        letter_lookup = np.bincount(code_points)
        distinct_code_points = np.flatnonzero(letter_lookup)
        letters, inverse = np.unique(
            [" ", *map(_normalize_char, distinct_code_points)], return_inverse=True
        )
        letter_lookup[distinct_code_points] = inverse[1:]

        letter_ids = letter_lookup[code_points]
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.int32), [len(text) for text in texts]
        )
        keep_mask = np.ones(len(letter_ids), bool)
        keep_mask[1:] = (
            (letter_ids[1:] > 0)
            | (letter_ids[:-1] > 0)
            | (text_ids[1:] != text_ids[:-1])
        )
        letter_ids, text_ids = letter_ids[keep_mask], text_ids[keep_mask]

        n = self.gram_letters
        shape = (len(letters),) * self.gram_letters
        num_ngrams = max(len(letter_ids) - n + 1, 0)
        ngram_ids = np.ravel_multi_index(
            [letter_ids[i : i + num_ngrams] for i in range(n)], shape
        )
        within_text = text_ids[:num_ngrams] == text_ids[n - 1 :]
        encoded = pa.array(ngram_ids[within_text]).dictionary_encode()
        vocab_size = len(encoded.dictionary)
        flat_indices = (
            text_ids[:num_ngrams][within_text] * vocab_size + encoded.indices.to_numpy()
        )
        counts = np.bincount(flat_indices, minlength=len(texts) * vocab_size).reshape(
            len(texts), vocab_size
        )
        return letters, np.unravel_index(encoded.dictionary.to_numpy(), shape), counts

    def _bind(
        self, letters: Sequence[str], ngrams: tuple
    ) -> Iterator[tuple[slice, np.ndarray]]:
        vectors = self.letter_vectors(letters)
        rotated = [
            np.roll(vectors, shift, axis=1)
            for shift in reversed(range(self.gram_letters))
        ]
        for start in range(0, len(ngrams[0]), _BATCH_NGRAMS):
            batch_slice = slice(start, start + _BATCH_NGRAMS)
            bound = rotated[0][ngrams[0][batch_slice]]
            for table, letter_ids in zip(rotated[1:], ngrams[1:]):
                bound *= table[letter_ids[batch_slice]]
            yield batch_slice, bound.astype(np.float32)


@dataclass(frozen=True)
class LanguageProfiles:
    """The fitted languages in alphabetical order, each with a unit-norm prototype vector.

    `gram_cosines` holds the mean cosine similarity of each language's n-grams to its prototype.
    """

    encoder: NgramEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray
    gram_cosines: np.ndarray

    def nearest(self, texts: list[str]) -> Iterator[tuple[str, float, float]]:
        """Yield each text's nearest language, its score, and the expected score for its length."""
        (vectors,), (sizes,) = self.encoder.bundle(texts, np.arange(len(texts)))
        norms = np.linalg.norm(vectors, axis=1)
        for dot_products, norm, size in zip(vectors @ self.prototypes.T, norms, sizes):
            if norm and self.languages:
                best_index = dot_products.argmax()
                score = min(max(dot_products[best_index] / norm, 0), 1)
                signal_to_noise = size * self.gram_cosines[best_index] ** 2
                yield self.languages[best_index], score, (
                    signal_to_noise / (signal_to_noise + 1)
                ) ** 0.5
            else:
                yield UNDETERMINED, 0.0, 0.0


def fit_profiles(
    labelled: DataFrame, encoder: NgramEncoder = NgramEncoder()
) -> LanguageProfiles:
    """Fit a prototype for each `lang` from all of its `text` values.

    Rows with a null label or no letters are ignored, and duplicate rows count every time. Other
    columns are ignored. Tasks pre-aggregate to one vector per language and batch, so skew does
    not increase the shuffle size.
    """
    # Vector layout: the partial prototype sum, then the raw n-gram sum, then the n-gram count.
    width = 2 * encoder.dimensions + 1

    def bundle_by_language(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            labels = batch["lang"].dictionary_encode()
            sums = np.zeros((len(labels.dictionary), width), np.int64)
            for rows, texts in _iter_text_batches(batch["text"]):
                label_ids, group_ids = np.unique(
                    labels.indices[rows].to_numpy(), return_inverse=True
                )
                vectors, (_, sizes) = encoder.bundle(
                    texts, group_ids, (_sqrt_weights, _raw_weights)
                )
                sums[label_ids] += np.column_stack([*vectors, sizes]).astype(np.int64)
            yield pa.record_batch({"lang": labels.dictionary, "vector": list(sums)})

    bundles = (
        labelled.where(isnotnull("lang"))
        .select(col("lang").cast("string"), sanitize_utf8("text"))
        .mapInArrow(bundle_by_language, "lang string, vector array<long>")
        .select("lang", posexplode("vector").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("dimension", "value")))["value"].alias(
                "vector"
            )
        )
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(bundles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    vectors_by_lang = {
        lang: vector for lang, vector in bundles if any(vector[: encoder.dimensions])
    }
    totals = np.array(list(vectors_by_lang.values()), float).reshape(
        len(vectors_by_lang), width
    )
    weighted_sums, raw_sums = np.hsplit(totals[:, :-1], 2)
    prototypes = weighted_sums / np.linalg.norm(weighted_sums, axis=1, keepdims=True)
    gram_cosines = np.vecdot(raw_sums, prototypes) / (
        totals[:, -1] * encoder.dimensions**0.5
    )
    return LanguageProfiles(encoder, tuple(vectors_by_lang), prototypes, gram_cosines)


def predict_language(profiles: LanguageProfiles, text_col: str = "text") -> Column:
    """Predict the language of `text_col` as a struct of `lang_pred`, `score` and `expected_score`.

    `lang_pred` is the language of the nearest prototype, and `score` is the cosine similarity to
    it, clipped to [0, 1]. `expected_score` is the score of typical text of the same length in
    that language.

    Long texts are never truncated, and ties resolve to the first language. Null texts and texts
    without letters return `und` with both scores 0, as do all texts if `profiles` is empty.
    """

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def nearest_language(texts: pa.Array) -> pa.Array:
        predictions = [
            result
            for _, batch in _iter_text_batches(texts)
            for result in profiles.nearest(batch)
        ]
        return pa.array(predictions, _PREDICTION_TYPE)

    return nearest_language(sanitize_utf8(text_col))


def filter_identified(
    documents: DataFrame,
    profiles: LanguageProfiles,
    min_score: float | None = None,
    min_share: float = MIN_SCORE_RATIO,
) -> DataFrame:
    """Keep the rows whose `text` is in one of the fitted languages, preserving all columns.

    A text must score above `min_score`. The default is the noise floor (two standard deviations of
    the cosine similarity between unrelated vectors), which rejects most texts in unseen scripts.
    It must also exceed `min_share` of its expected score minus the noise floor, which rejects
    random letters, unrelated languages in a known script, and long repetitions of a few words.

    Undetermined texts score 0 and are always dropped. Duplicate rows get the same result.
    """
    noise_floor = 2 / profiles.encoder.dimensions**0.5
    absolute_threshold = lit(noise_floor if min_score is None else max(min_score, 0))
    prediction = predict_language(profiles)
    relative_threshold = min_share * prediction["expected_score"] - noise_floor
    return documents.where(
        prediction["score"] > greatest(absolute_threshold, relative_threshold)
    )


def _normalize_char(code_point: int) -> str:
    """Lowercase letters and combining marks, and map any other character to a space."""
    character = chr(code_point)
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def _iter_text_batches(texts: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    sizes = pc.binary_length(texts).to_numpy()
    for rows in slices_by_size(
        np.maximum(sizes, _BATCH_CHARACTERS // _BATCH_TEXTS), _BATCH_CHARACTERS
    ):
        yield rows, texts[rows].to_pylist()
