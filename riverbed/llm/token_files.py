"""Token ids in compact files: canonical Huffman codes from global counts.

A file set is a folder with two Parquet tables. ``codebook`` has the number of
bits of every id that occurs; canonical codes follow from these numbers alone.
``blocks`` has rows of about ``BLOCK_TOKENS`` tokens of whole documents. Each
holds its documents' ids and sizes, its bits, and the bit offset of every
``STRIDE``-th token. A block is decoded by itself, all strides side by side,
with one table look-up for each token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.parts import map_batches, scratch_folder, summed_counts, unpacked
from riverbed.llm.tokens import text_encoder, tokenizer_definition
from riverbed.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
MAX_BITS = 16
BLOCK_TOKENS = 1 << 19
STRIDE = 128

_BLOCK = (
    "part int, first_token bigint, doc_ids array<bigint>, sizes array<bigint>, bit_offsets binary, bits binary"
)


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code, 0 for ids that don't occur: the best prefix code within ``max_bits``.

    Package-merge: in ``max_bits`` rounds the weights are merged with pairs of
    the round before; how often a weight is among the cheapest picks of all
    rounds is its code's length.
    """
    ids = np.flatnonzero(counts)
    ids = ids[np.argsort(counts[ids], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(ids) < 2:
        lengths[ids] = 1
        return lengths
    if len(ids) > 1 << max_bits:
        raise ValueError(f"{len(ids)} ids need codes of more than {max_bits} bits")
    weights = counts[ids].astype(np.float64)
    pairs, rounds = np.zeros(0), []
    for _ in range(max_bits):
        merged = np.concatenate([weights, pairs])
        order = np.argsort(merged, kind="stable")
        rounds.append(np.cumsum(order < len(weights)))
        merged = merged[order]
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    picks = 2 * len(ids) - 2
    for singles in reversed(rounds):
        if not picks:
            break
        chosen = singles[picks - 1]
        lengths[ids[:chosen]] += 1
        picks = 2 * (picks - chosen)
    return lengths


class Codebook:
    """Canonical codes of given lengths: ordered by length, then id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self._lengths = lengths.astype(np.uint64)
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        self._width = int(lengths.max(initial=1))
        spans = np.uint64(1) << (np.uint64(self._width) - self._lengths[ids])
        firsts = np.cumsum(spans) - spans
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[ids] = firsts >> (np.uint64(self._width) - self._lengths[ids])
        table = np.repeat(ids, spans.astype(np.int64)).astype(np.uint32)
        self._table = np.zeros(1 << self._width, np.uint32)
        self._table[: len(table)] = table

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bits in 32-bit words, and the bit offset of every ``STRIDE``-th id."""
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        at = ends - lengths
        placed = self._codes[ids] << (np.uint64(64) - lengths - (at & np.uint64(31)))
        word, size = (at >> np.uint64(5)).astype(np.int64), (int(ends[-1]) >> 5) + 2 if len(ids) else 2
        # Codes share no bits, so sums put them together; doubles hold 32 bits exactly.
        words = np.bincount(word, placed >> np.uint64(32), size)
        words += np.bincount(word + 1, placed & np.uint64(0xFFFFFFFF), size)[:size]
        return words.astype(np.uint32), at[::STRIDE].astype(np.uint32)

    def decode(self, words: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
        words = np.concatenate([words, np.zeros(STRIDE * self._width // 32 + 2, np.uint32)]).astype(np.uint64)
        at = offsets.astype(np.uint64)
        out = np.empty((STRIDE, len(at)), np.uint32)
        shift, mask = np.uint64(64 - self._width), np.uint64((1 << self._width) - 1)
        for step in range(STRIDE):
            word = (at >> np.uint64(5)).astype(np.int64)
            window = (words[word] << np.uint64(32) | words[word + 1]) >> (shift - (at & np.uint64(31))) & mask
            ids = self._table[window]
            out[step] = ids
            at = at + self._lengths[ids]
        return out.T.ravel()[:count]


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int = END_ID) -> None:
    """Write the token ids of all documents, each followed by ``end_id``, in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    or empty text has the end id alone. Rows without a ``doc_id`` come first,
    and repeated rows are written as often as they occur, in the order of
    their ids.
    """

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        for batch in batches:
            ids = encoder.encode(batch["text"].to_pylist())
            packed = [np.append(np.frombuffer(x, "<u4"), end_id).astype("<u2").tobytes() for x in ids]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary())], names=["doc_id", "ids"])

    def count(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        counts += np.bincount(unpacked(batch, "ids", np.dtype("<u2")), minlength=len(counts))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebook = Codebook(lengths.value)
        part, first, waiting, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                waiting.append((doc_id, ids))
                size += len(ids) // 2
                if size >= BLOCK_TOKENS:
                    yield _block(part, first, waiting, codebook)
                    first, waiting, size = first + size, [], 0
        if waiting:
            yield _block(part, first, waiting, codebook)

    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tokens = map_batches(rows, tokenized, "doc_id bigint, ids binary")
    tokens.write.option("compression", "zstd").parquet(f"{folder}/tokens")
    tokens = spark.read.schema("doc_id bigint, ids binary").parquet(f"{folder}/tokens")
    counts = summed_counts(tokens.select("ids"), count, 1 << 16)
    lengths = spark.sparkContext.broadcast(code_lengths(counts))
    used = [(int(i), int(lengths.value[i])) for i in np.flatnonzero(lengths.value)]
    spark.createDataFrame(used, "id int, bits int").coalesce(1).write.parquet(f"{folder}/codebook")
    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    map_batches(ordered, coded, _BLOCK).write.option("compression", "none").parquet(f"{folder}/blocks")


def _block(part: int, first: int, rows: list[tuple[int, bytes]], codebook: Codebook) -> pa.RecordBatch:
    words, offsets = codebook.encode(np.frombuffer(b"".join(ids for _, ids in rows), "<u2"))
    return pa.RecordBatch.from_pydict({
        "part": pa.array([part], pa.int32()),
        "first_token": pa.array([first], pa.int64()),
        "doc_ids": pa.array([[doc_id for doc_id, _ in rows]], pa.list_(pa.int64())),
        "sizes": pa.array([[len(ids) // 2 for _, ids in rows]], pa.list_(pa.int64())),
        "bit_offsets": [offsets.tobytes()],
        "bits": [words.tobytes()],
    })


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, end id included.
    """
    book = spark.read.parquet(f"{folder}/codebook").collect()  # at most one row for each id of the vocabulary
    lengths = np.zeros(max((row["id"] for row in book), default=0) + 1, np.uint8)
    for row in book:
        lengths[row["id"]] = row["bits"]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebook = Codebook(lengths)
        for batch in batches:
            for row in range(len(batch)):
                block = {name: batch[name][row].as_py() for name in batch.schema.names}
                sizes = np.array(block["sizes"])
                ends = np.cumsum(sizes)
                words, offsets = (np.frombuffer(block[name], np.uint32) for name in ("bits", "bit_offsets"))
                ids = codebook.decode(words, offsets, int(ends[-1])).astype("<u4").tobytes()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": ends - sizes + block["first_token"] + block["before"],
                    "n_tokens": sizes,
                    "ids": [ids[4 * (end - size) : 4 * end] for size, end in zip(sizes.tolist(), ends.tolist())],
                })

    blocks = spark.read.schema(_BLOCK).parquet(f"{folder}/blocks")
    tokens = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size)
    totals = blocks.groupBy(F.col("part").alias("of")).agg(F.sum(tokens).alias("tokens"))  # one row for each file
    earlier = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("of", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(totals), F.col("part") == F.col("of")).drop("of", "part")
    return map_batches(placed, decoded, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as token files and read back, with a checksum of each document's ids."""
    folder = scratch_folder(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), folder, tokenizer_definition(TOKENIZER))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
