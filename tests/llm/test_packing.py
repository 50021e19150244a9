import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import get_query_plan, collect_dicts
from tests.llm.corpus import make_documents_df, random_text, read_stored_rows
from threatloom.llm import queries, token_ids
from threatloom.llm.packing import (
    Settings,
    assemble_sequences,
    pack_balanced,
    pack_documents,
)
from threatloom.llm.token_ids import TextEncoder, Vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return TextEncoder(vocabulary)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    return whole_text_encoder(vocabulary)


def whole_text_encoder(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def check_contiguous_totals(pieces, group_key, offset_key):
    totals = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_key]):
        assert piece[offset_key] == totals[piece[group_key]] and piece["length"] > 0
        totals[piece[group_key]] += piece["length"]
    return totals


def test_query_packs_every_token_once_with_little_padding(spark, data_dir, ids_of):
    ids_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text")
    }
    result_df = queries.packed_pieces(spark, data_dir)
    pieces = collect_dicts(result_df)
    for piece in pieces:
        ids = ids_by_doc[piece["doc_id"]]
        assert piece["doc_tokens"] == len(ids)
        assert piece["ids_crc32"] == zlib.crc32(
            ids[piece["start"] :][: piece["length"]].tobytes()
        )
    assert check_contiguous_totals(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    sequence_lengths = list(
        check_contiguous_totals(pieces, "sequence_id", "offset").values()
    )
    assert max(sequence_lengths) <= 2048 and np.mean(sequence_lengths) > 0.99 * 2048
    assert "Exchange" not in get_query_plan(result_df)


FRAGMENTS = [*"aJZßÉÿİΣ語7'.,!?%<_ \t\n\x1c\x85\xa0́̌ ", "'s", "<|endoftext|>", "The"]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_word_cache_does_not_change_token_ids(encoder, ids_of, texts):
    assert encoder.reuses_words
    assert encoder.encode(pa.array(texts)) == [ids_of(text).tobytes() for text in texts]


def test_uncached_words_get_same_token_ids(vocabulary, ids_of, monkeypatch):
    monkeypatch.setattr(token_ids, "_REMEMBERED_WORDS", 5)
    small_cache_encoder = TextEncoder(vocabulary)
    rng = random.Random(3)
    for text in [random_text(rng, 200) for _ in range(3)] * 2:
        assert small_cache_encoder.encode(pa.array([text])) == [ids_of(text).tobytes()]


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    vocabulary = Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    text = "Two  blanks,\nand a line."
    expected = whole_text_encoder(vocabulary)(text).tobytes()
    assert TextEncoder(vocabulary).encode(pa.array([text])) == [expected]


@settings(database=None, derandomize=True)
@given(st.lists(st.integers(0, 40), max_size=30))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    small_settings = Settings(capacity=16, attention_parity=8)
    num_sequences = -(-sum(lengths) // 16)
    used = [0] * num_sequences
    cost = [0] * num_sequences
    expected = []
    pending = [(length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    while pending := sorted(
        (row for row in pending if row[0]), key=lambda row: (-row[0], row[1])
    ):
        remaining, doc_index, start = pending.pop(0)
        candidates = [
            sequence
            for sequence in range(num_sequences)
            if used[sequence] + min(remaining, 16) <= 16
        ]
        target = min(
            candidates,
            key=cost.__getitem__,
            default=min(zip(used, cost, range(num_sequences)))[2],
        )
        length = min(remaining, 16 - used[target])
        expected.append((target, used[target], doc_index, start, length))
        used[target] += length
        cost[target] += small_settings.cost(length)
        pending.append((remaining - length, doc_index, start + length))
    assert pack_balanced(lengths, small_settings) == sorted(expected)


def test_packing_and_assembly_preserve_edge_case_rows(spark, vocabulary, ids_of):
    rows = [(1, None), (2, ""), (None, "no id"), *[(3, "a tie")] * 2]
    rows += [
        (4, random_text(random.Random(12), 30_000)),
        *((n, "word " * n) for n in range(5, 60)),
    ]
    small_settings = Settings(capacity=48, pool_tokens=300)
    packed_df = pack_documents(
        make_documents_df(spark, rows), vocabulary, small_settings
    )
    pieces = collect_dicts(packed_df)

    ids_by_doc = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids_by_doc[piece["doc_id"]] += piece["ids"]
    duplicate_token_counts = Counter(np.frombuffer(ids_by_doc.pop(3), "<u4"))
    assert duplicate_token_counts == Counter(ids_of("a tie").tolist() * 2)
    assert ids_by_doc == {
        doc_id: ids_of(text).tobytes() for doc_id, text in rows if doc_id != 3
    }

    sequence_lengths = check_contiguous_totals(pieces, "sequence_id", "offset")
    ids_by_sequence = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        ids_by_sequence[piece["sequence_id"]] += piece["ids"]
    expected = {
        sequence_id: (
            ids
            if sequence_lengths[sequence_id].bit_count() == 1
            else ids.ljust(4 * 48, b"\0")
        )
        for sequence_id, ids in ids_by_sequence.items()
    }
    sequences = collect_dicts(assemble_sequences(packed_df, small_settings))
    assert {
        sequence["sequence_id"]: sequence["ids"] for sequence in sequences
    } == expected


def test_pools_spanning_multiple_batches_preserve_all_tokens(spark, vocabulary, ids_of):
    text = random_text(random.Random(4), 20_000)
    ids = ids_of(text)
    rows = [(doc_id, text) for doc_id in range(1_000_000 // len(ids))]
    single_partition_df = make_documents_df(spark, rows).coalesce(1)
    pieces = collect_dicts(
        pack_documents(single_partition_df, vocabulary, Settings(pool_tokens=600_000))
    )

    ids_by_doc = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids_by_doc[piece["doc_id"]] += piece["ids"]
    assert ids_by_doc == {doc_id: ids.tobytes() for doc_id, _ in rows}
    assert (
        max(check_contiguous_totals(pieces, "sequence_id", "offset").values()) <= 2048
    )


def test_handles_empty_input(spark, vocabulary):
    assert assemble_sequences(
        pack_documents(make_documents_df(spark, []), vocabulary)
    ).isEmpty()
