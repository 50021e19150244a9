"""Encode text with a `tokenizers` file into little-endian unsigned 32-bit token ids.

A tokenizer that discards whitespace gives a word the same ids regardless of context, so each task
only needs to tokenize a distinct word once. This is about 10x faster than tokenizing full texts.
"""

import os
import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4
DEFAULT_VOCABULARY_FILE = "word_bpe_49k.json"

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = "!#$%&)*,.:;?"
_REMEMBERED_WORDS = 200_000
# Per-word caching is validated on this text first, and disabled if it changes the token ids.
_PROBE_TEXT = f" One  word,\tanother\nWORD it's (2048) naïve 語 {_LATIN_LETTERS}{_TRAILING_PUNCTUATION} "


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer, which is shipped to executors, and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 1) -> "Vocabulary":
        """Load a tokenizer file on the driver, by default from the TOKENIZER_DIR directory."""
        path = path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE
        )
        with open(path, encoding="utf-8") as file:
            return cls(file.read(), end_id)


class TextEncoder:
    """Tokenizes the texts of one task. No special tokens are added, and nothing is truncated."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = _pack_ids([vocabulary.end_id])
        self._spellings = {
            ord(letter): self._spelling(letter) for letter in _LATIN_LETTERS
        }
        self._letter_runs = _TokenIdCache(self._encode_letter_runs)
        self._other_words = _TokenIdCache(self._encode_whole)
        per_word_ids = self._encode_by_word(pa.array([_PROBE_TEXT])).to_pylist()
        self.reuses_words = per_word_ids == list(self._encode_whole([_PROBE_TEXT]))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text, followed by the end-of-document id."""
        if self.reuses_words:
            return [ids + self._end for ids in self._encode_by_word(texts).to_pylist()]
        return [ids + self._end for ids in self._encode_whole(texts.to_pylist())]

    def _encode_whole(self, texts: list[str]) -> Iterable[bytes]:
        return (
            _pack_ids(self._tokenizer.encode(t, add_special_tokens=False).ids)
            for t in texts
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.values.dictionary_encode()
        words = dict_encoded.dictionary
        stripped_words = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
        is_latin = pc.match_substring_regex(stripped_words, f"^[{_LATIN_LETTERS}]+$")
        letter_runs = pc.if_else(is_latin, pc.utf8_lower(stripped_words), "")
        remainders = pc.if_else(is_latin, pc.utf8_ltrim(words, _LATIN_LETTERS), words)
        parts = (
            self._letter_runs.look_up(letter_runs),
            self._other_words.look_up(remainders),
        )
        ids = pc.binary_join_element_wise(*parts, b"")
        ids_per_text = pa.ListArray.from_arrays(
            word_lists.offsets, ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_per_text, b"")

    def _encode_letter_runs(self, runs: list[str]) -> Iterable[bytes]:
        """Encode letter-only strings with the model directly, as they need no pre-tokenization."""
        tokenize = self._tokenizer.model.tokenize
        for run in " ".join(runs).translate(self._spellings).split(" "):
            yield _pack_ids([token.id for token in tokenize(run)])

    def _spelling(self, letter: str) -> str:
        """Return a letter after the tokenizer's normalization and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(letter) if normalizer else letter
        if pre_tokenizer is None:
            return normalized
        return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))


class _TokenIdCache:
    """Bounded cache of token ids per word. Early words tend to be frequent, so none are evicted."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self._encode = encode
        self._words = pa.array([""])
        self._ids = pa.array([b""])

    def look_up(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, words.cast(pa.string())]
        ).dictionary_encode()
        new_words = dict_encoded.dictionary[num_cached:].to_pylist()
        new_ids = pa.array(self._encode(new_words) if new_words else [], pa.binary())
        ids = pa.concat_arrays([self._ids, new_ids])
        self._words, self._ids = (
            dict_encoded.dictionary[:_REMEMBERED_WORDS],
            ids[:_REMEMBERED_WORDS],
        )
        return ids.take(dict_encoded.indices[num_cached:])


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)
