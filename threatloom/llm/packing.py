"""Pack documents into training sequences with balanced attention cost.

With per-document attention masking, a piece of n tokens costs about `n + n**2 / attention_parity`.
Pieces are processed longest first, and each is assigned to the lowest-cost sequence it fits in
(longest-processing-time scheduling; Graham, 1969). Each task packs its own partition in pools of a
few million tokens. A pool already holds thousands of documents of all lengths, so a global sort
would add little, and packing locally avoids shuffling any tokens.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from threatloom.llm.batches import Batches, slices_by_size, split_text_batches
from threatloom.llm.text import sanitize_utf8
from threatloom.llm.token_ids import ID_BYTES, TextEncoder, Vocabulary

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)
_SEQUENCES_PER_TASK = 1 << 32
_BATCH_BYTES = 1 << 20


class _TokenizedDocument(NamedTuple):
    task: int
    doc_id: int | None
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES


class Piece(NamedTuple):
    """A slice of `length` tokens from `start` in a document, placed at `offset` in a sequence."""

    sequence: int
    offset: int
    document: int
    start: int
    length: int


@dataclass(frozen=True)
class Settings:
    capacity: int = 2048
    # The length at which attention costs as much as all other layers: about 6x the model width.
    attention_parity: int = 6144
    pool_tokens: int = 4_000_000

    def cost(self, length: int) -> float:
        return length + length * length / self.attention_parity


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, settings: Settings = Settings()
) -> DataFrame:
    """Tokenize `documents` (doc_id, text), split them into pieces and assign those to sequences.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens`, `sequence_id`, `offset` (in the sequence) and `ids` (32-bit little-endian).
    Every token belongs to exactly one piece. Sequence ids are unique but not consecutive.

    A null or empty text is encoded as just the end token, and a long text can span many sequences.
    Duplicate documents and those with a null id are packed like any other. Length ties are broken
    by input order, and cost ties by the earlier sequence. Other columns are ignored.
    """

    def pack_partition(batches: Batches) -> Batches:
        sequence_count = 0
        for pool in _iter_pools(batches, vocabulary, settings.pool_tokens):
            pieces = pack_balanced([document.length for document in pool], settings)
            yield from _build_piece_batches(pieces, pool, sequence_count)
            sequence_count += pieces[-1].sequence + 1

    texts = documents.select(
        spark_partition_id().alias("task"),
        col("doc_id").cast("long"),
        sanitize_utf8("text"),
    )
    return texts.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))


def pack_balanced(
    lengths: Sequence[int], settings: Settings = Settings()
) -> list[Piece]:
    """Pack documents of the given lengths into the fewest sequences, returning pieces in order.

    A document is split only when it fits in no sequence; it then fills the emptiest one.
    """
    capacity = settings.capacity
    pending = [
        (-length, doc_index, 0) for doc_index, length in enumerate(lengths) if length
    ]
    heapq.heapify(pending)
    # Min-heaps: sequences that fit the current document, keyed by cost, and the rest, by tokens used.
    available = [(0.0, sequence, 0) for sequence in range(-(-sum(lengths) // capacity))]
    deferred = []
    pieces = []
    while pending:
        neg_remaining, doc_index, start = heapq.heappop(pending)
        required = min(-neg_remaining, capacity)
        while deferred and deferred[0][0] + required <= capacity:
            used, cost, sequence = heapq.heappop(deferred)
            heapq.heappush(available, (cost, sequence, used))
        if available:
            cost, sequence, used = heapq.heappop(available)
        else:
            used, cost, sequence = heapq.heappop(deferred)

        length = min(required, capacity - used)
        pieces.append(Piece(sequence, used, doc_index, start, length))
        heapq.heappush(
            deferred, (used + length, cost + settings.cost(length), sequence)
        )
        if length < -neg_remaining:
            heapq.heappush(pending, (neg_remaining + length, doc_index, start + length))
    return sorted(pieces)


def assemble_sequences(pieces: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return one row per sequence with `ids`, `piece_lengths` (for the attention mask) and `cost`.

    `ids` is zero-padded to the capacity, unless the sequence length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"),
        F.sum("length").alias("tokens"),
        F.sum(settings.cost(col("length"))).alias("cost"),
    )
    padding = when(bit_count("tokens") == 1, 0).otherwise(
        settings.capacity - col("tokens")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding_bytes = repeat(lit("\0" * ID_BYTES), padding.cast("int")).cast("binary")
    return sequences.select(
        "sequence_id",
        concat(ids, padding_bytes).alias("ids"),
        col("pieces.length").alias("piece_lengths"),
        padding.alias("padding"),
        "cost",
    )


def _iter_pools(
    batches: Batches, vocabulary: Vocabulary, pool_tokens: int
) -> Iterator[list[_TokenizedDocument]]:
    """Yield pools of consecutive tokenized documents, flushing once `pool_tokens` is reached.

    The yielded list is cleared when the iterator advances, so a task holds only one pool in memory.
    """
    encoder, pool, n_tokens = None, [], 0
    for batch in split_text_batches(batches, _BATCH_BYTES):
        encoder = encoder or TextEncoder(vocabulary)
        partition_ids = batch["task"].to_pylist()
        doc_ids = batch["doc_id"].to_pylist()
        for document in map(
            _TokenizedDocument, partition_ids, doc_ids, encoder.encode(batch["text"])
        ):
            pool.append(document)
            n_tokens += document.length
            if n_tokens >= pool_tokens:
                yield pool
                pool.clear()
                n_tokens = 0
    if pool:
        yield pool


def _build_piece_batches(
    pieces: list[Piece], pool: list[_TokenizedDocument], sequence_id_offset: int
) -> Batches:
    """Yield the output rows for one pool as size-bounded record batches."""
    first_id = pool[0].task * _SEQUENCES_PER_TASK + sequence_id_offset

    def to_row(piece: Piece) -> tuple:
        sequence, offset, doc_index, start, length = piece
        document = pool[doc_index]
        ids = document.ids[start * ID_BYTES : (start + length) * ID_BYTES]
        return (
            document.doc_id,
            start,
            length,
            document.length,
            first_id + sequence,
            offset,
            ids,
        )

    for batch_slice in slices_by_size(
        np.array([piece.length for piece in pieces]) * ID_BYTES, _BATCH_BYTES
    ):
        yield pa.record_batch(
            list(zip(*map(to_row, pieces[batch_slice]))), schema=_PIECES_SCHEMA
        )
