"""Packing tokenised documents into training sequences of bounded length.

Bounded-space online best-fit: a piece goes into the open sequence that it
fills best. Open sequences are found by their free space in a bitset, so a
placement takes a few integer operations. When too many are open, the fullest
closes first. Every task packs the documents it reads, in the order it reads
them, so nothing is shuffled and earlier mixing of sources is kept.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from riverbed.llm.parts import map_batches
from riverbed.llm.tokens import text_encoder, tokenizer_definition
from riverbed.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 512
END_ID = 0

_PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
_TASK_BITS = 33  # sequence numbers of one task; the task's number stands above them


class BestFit:
    """Places pieces of 1 to ``capacity`` tokens into sequences, ``open_limit`` of them open at a time."""

    def __init__(self, capacity: int, open_limit: int, first_id: int = 0) -> None:
        self._capacity, self._open_limit, self._next_id = capacity, open_limit, first_id
        self._by_free: dict[int, list[int]] = defaultdict(list)  # free tokens -> open sequences
        self._free_sizes = 0  # bit f is set while a sequence with f free tokens is open
        self._open = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes the piece, and the piece's offset in it."""
        fitting = self._free_sizes >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self._capacity, self._next_id
            self._next_id += 1
            if length < free and self._open == self._open_limit:
                self._take((self._free_sizes & -self._free_sizes).bit_length() - 1)
        if length < free:
            self._by_free[free - length].append(sequence)
            self._free_sizes |= 1 << (free - length)
            self._open += 1
        return sequence, self._capacity - free

    def _take(self, free: int) -> int:
        sequence = self._by_free[free].pop()
        if not self._by_free[free]:
            self._free_sizes &= ~(1 << free)
        self._open -= 1
        return sequence


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: all full but the first, which takes the remainder."""
    rest = tokens % capacity
    return [rest] * (rest > 0) + [capacity] * (tokens // capacity)


def pack_documents(
    docs: DataFrame,
    definition: str,
    capacity: int = SEQUENCE_TOKENS,
    open_limit: int = OPEN_SEQUENCES,
    end_id: int = END_ID,
) -> DataFrame:
    """One row per piece of a document: its tokens, and where it stands in which training sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A
    document's tokens are its ids and ``end_id``, so a null or empty text is a
    piece of one token. Only documents over ``capacity`` tokens are cut.
    ``start`` counts the document's tokens before the piece and ``ids_crc32``
    is the checksum of its ids as little-endian unsigned 32-bit integers.
    Sequences have unique ids and no gaps before their end. Repeated documents
    are packed as often as they occur; an empty table gives no rows.
    """
    end = end_id.to_bytes(4, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        sequences = BestFit(capacity, open_limit, TaskContext.get().partitionId() << _TASK_BITS)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                ids += end
                start = 0
                for piece, length in enumerate(piece_lengths(len(ids) // 4, capacity)):
                    checksum = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((doc_id, piece, start, length, checksum, *sequences.place(length)))
                    start += length
            columns = list(zip(*rows)) or [()] * 7
            types = [pa.int64(), pa.int32()] + [pa.int64()] * 5
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return map_batches(docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text"), packed, _PIECE)


def packed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_definition(TOKENIZER))
