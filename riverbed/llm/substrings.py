"""Removing passages that repeat across a corpus, with a count-min prefilter.

A window is a run of consecutive words. Each word is removed that lies in a
window whose words also start earlier in the corpus. Few windows repeat, so
two passes suffice without sorting all of them:

1. Every window has an anchor: the run of ``ANCHOR`` words in it with the
   smallest hash. Equal windows have equal anchors, and about one word in six
   starts one. Tasks sketch the anchors they see; the merged count-min sketch
   tells which anchors may occur twice. It overestimates, so it loses none.
2. Windows with such an anchor, and only those, are grouped by 128 bits of
   hash of their words, and all but the earliest of each group are removed.

The sketch grows with the corpus, so the share of windows that pass by chance
stays the same. It is cut into segments that a worker can hold. Each segment
has its own anchors, and the second step reads the texts once for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.parts import binary_rows, map_batches, map_groups, packed_rows, parts_for, unpacked, written
from riverbed.llm.words import TextSlice, mix, text_slices
from riverbed.sources.tables import read_table

WINDOW = 20
ANCHOR = 10
SEGMENT_BITS = 29  # most counters in each of a segment's two rows; a merged segment takes a bit for each
COUNTERS = 4  # in each row for an anchor

_ANCHOR_BYTES = 32  # of usual text for an anchor; other texts fill the sketch more, or less
_CHUNK_BITS = 20  # counters that are merged at a time
_SENT_ANCHORS = 1 << 22  # gathered by a task before it sends them
_LAST = np.uint64(2**64 - 1)


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over the ``width`` values from each value on."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def _anchored(words: TextSlice, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all windows, their anchors' hashes, and the hash of each anchor place once."""
    room, anchor = words.room(), min(ANCHOR, window)
    if len(room) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    runs = mix(words.chained(hashes, anchor))
    runs[room[: len(runs)] < anchor] = _LAST
    choices = window - anchor + 1
    least = _slide(runs, choices, np.minimum)
    inside = room[: len(least)] >= window
    reach = np.concatenate([np.zeros(choices - 1, np.uint64), np.where(inside, least, np.uint64(0))])
    reach = np.concatenate([reach, np.zeros(choices - 1, np.uint64)])
    chosen = _slide(reach, choices, np.maximum)[: len(runs)] == runs
    at = np.flatnonzero(inside)
    return at, least[at], runs[chosen & (runs != _LAST)]


class SketchSize(NamedTuple):
    """Counters in each row of a segment, number of segments, and counters in a chunk, all as powers of two."""

    width_bits: int
    segment_bits: int = 0
    chunk_bits: int = _CHUNK_BITS

    @staticmethod
    def for_texts(docs: DataFrame) -> SketchSize:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        bits = max(_CHUNK_BITS, (size * COUNTERS // _ANCHOR_BYTES).bit_length())
        return SketchSize(min(bits, SEGMENT_BITS), max(0, bits - SEGMENT_BITS))

    @property
    def chunks(self) -> int:
        return 1 << (self.width_bits - self.chunk_bits)

    def segments(self, anchors: np.ndarray) -> np.ndarray:
        """The segment of each anchor."""
        return (mix(anchors) & np.uint64((1 << self.segment_bits) - 1)).astype(np.int64)

    def slots(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The counter of each anchor in the two rows of its segment."""
        last = np.uint64((1 << self.width_bits) - 1)
        return tuple((anchors >> np.uint64(shift) & last).astype(np.int64) for shift in (0, 64 - SEGMENT_BITS))


def _at_most_two(anchors: np.ndarray) -> np.ndarray:
    """Sorted anchors, each of them twice at most, which is all that a sketch of repeats has to know."""
    anchors = np.sort(anchors)
    needed = np.ones(len(anchors), bool)
    needed[2:] = anchors[2:] != anchors[:-2]
    return anchors[needed]


def anchor_sketch(docs: DataFrame, window: int, size: SketchSize) -> DataFrame:
    """The merged sketch in chunks: a bit for each counter, set where it counts two anchors or more."""
    parts = 2 * size.chunks << size.segment_bits

    def sent(gathered: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        anchors = _at_most_two(np.concatenate(gathered))
        for row, slots in enumerate(size.slots(anchors)):
            part = (2 * size.segments(anchors) + row) * size.chunks + (slots >> size.chunk_bits)
            yield packed_rows(part, parts, slots=(slots & ((1 << size.chunk_bits) - 1)).astype(np.uint32))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []
        for batch in batches:
            for words in text_slices(batch["text"]):
                gathered.append(_at_most_two(_anchored(words, words.hashes(), window)[2]))
                if sum(map(len, gathered)) >= _SENT_ANCHORS:
                    yield from sent(gathered)
                    gathered = []
        if gathered:
            yield from sent(gathered)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, slots in zip(batch["part"].to_pylist(), batch["slots"].to_pylist()):
                counts = counters.setdefault(part, np.zeros(1 << size.chunk_bits, np.uint8))
                slots, seen = np.unique(np.frombuffer(slots, np.uint32), return_counts=True)
                counts[slots] = np.minimum(counts[slots] + np.minimum(seen, 2), 2)
        for part, counts in counters.items():
            bits = np.packbits(counts > 1, bitorder="little").tobytes()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "bits": [bits]})

    sketches = map_batches(docs.select("text"), sketched, "part int, slots binary").repartition("part")
    return written(map_batches(sketches, merged, "part int, bits binary"), "anchor-sketch")


def _segment_bits(sketch: DataFrame, size: SketchSize, segment: int) -> np.ndarray:
    """The two rows of one segment."""
    first = 2 * size.chunks * segment
    bits = np.zeros((2 * size.chunks, 1 << (size.chunk_bits - 3)), np.uint8)
    for row in sketch.where(F.col("part").between(first, first + len(bits) - 1)).toLocalIterator():
        bits[row["part"] - first] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(2, -1)


def _candidates(docs: DataFrame, window: int, parts: int, size: SketchSize, segment: int, sketch: Broadcast) -> DataFrame:
    """Packed windows of one segment whose anchor may occur twice; with the first segment, a fingerprint of each text."""
    batch_schema = pa.schema([("part", pa.int32()), *((name, pa.binary()) for name in ("docs", "starts", "one", "two"))])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for words in text_slices(batch["text"]):
                hashes = words.hashes()
                if segment == 0:
                    prints = packed_rows(ids[words.first : words.last] % parts, parts, docs=ids[words.first : words.last], one=_fingerprints(words, hashes))
                    empty = pa.array([b""] * len(prints), pa.binary())
                    yield pa.RecordBatch.from_arrays([prints["part"], prints["docs"], empty, prints["one"], empty], schema=batch_schema)
                at, anchors, _ = _anchored(words, hashes, window)
                if size.segment_bits:
                    own = size.segments(anchors) == segment
                    at, anchors = at[own], anchors[own]
                for row, bits in enumerate(sketch.value):
                    slots = size.slots(anchors)[row]
                    twice = (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
                    at, anchors = at[twice], anchors[twice]
                if not len(at):
                    continue
                doc = ids[words.first : words.last][words.word_rows[at]]
                start = at - words.bounds[words.word_rows[at]]
                one, two = (mix(words.chained(hashes, window, which)[at]) for which in (0, 1))
                order, first = _earliest(one, two, doc, start)
                kept, known = order[first == order], order[(doc[first] != doc[order]) | (start[first] != start[order])]
                kept.sort()  # places of one document side by side compress well
                yield packed_rows(
                    (one[kept] % np.uint64(parts)).astype(np.int64), parts,
                    docs=doc[kept], starts=start[kept].astype(np.int32), one=one[kept], two=two[kept],
                )
                known.sort()
                passed = packed_rows(doc[known] % parts, parts, docs=doc[known], starts=start[known].astype(np.int32))
                empty = pa.array([b""] * len(passed), pa.binary())
                yield pa.RecordBatch.from_arrays([*passed.columns, empty, empty], schema=batch_schema)

    schema = "part int, docs binary, starts binary, one binary, two binary"
    return map_batches(docs.select("doc_id", "text").where("doc_id is not null"), candidates, schema)


def _later_windows(docs: DataFrame, window: int, size: SketchSize) -> DataFrame:
    """``doc_id`` and packed first words of the windows whose words start earlier elsewhere."""

    def later(group: pa.Table) -> pa.Table:
        placed = pc.greater(pc.binary_length(group["starts"]), 0)
        prints, group = group.filter(pc.invert(placed)), group.filter(placed)
        _check_unique(unpacked(prints, "docs", np.int64), unpacked(prints, "one", np.uint64))
        hashed = pc.greater(pc.binary_length(group["one"]), 0)
        new, known = group.filter(hashed), group.filter(pc.invert(hashed))
        doc, start = unpacked(new, "docs", np.int64), unpacked(new, "starts", np.int32)
        order, first = _earliest(unpacked(new, "one", np.uint64), unpacked(new, "two", np.uint64), doc, start)
        found = order[(doc[first] != doc[order]) | (start[first] != start[order])]
        doc = np.concatenate([doc[found], unpacked(known, "docs", np.int64)])
        start = np.concatenate([start[found], unpacked(known, "starts", np.int32)])
        order = np.argsort(doc, kind="stable")
        doc, start = doc[order], start[order]
        edges = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]])) if len(doc) else np.zeros(0, np.int64)
        return pa.table({"doc_id": doc[edges], "starts": binary_rows(start, np.concatenate([edges, [len(doc)]]))})

    parts, sketch = parts_for(docs), anchor_sketch(docs, window, size)
    passes = []
    for segment in range(1 << size.segment_bits):
        if passes:  # workers hold one segment at a time
            passes[-1] = written(passes[-1], "repeated-windows")
            held.unpersist()
        held = docs.sparkSession.sparkContext.broadcast(_segment_bits(sketch, size, segment))
        passes.append(_candidates(docs, window, parts, size, segment, held))
    return map_groups(reduce(DataFrame.union, passes), ["part"], later, "doc_id bigint, starts binary")


def _fingerprints(words: TextSlice, hashes: np.ndarray) -> np.ndarray:
    """A hash of each row's whole sequence of words."""
    place = np.arange(len(hashes)) - words.bounds[words.word_rows]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + place.astype(np.uint64)))])
    return sums[words.bounds[1:]] - sums[words.bounds[:-1]]


def _check_unique(docs: np.ndarray, prints: np.ndarray) -> None:
    order = np.argsort(docs, kind="stable")
    docs, prints = docs[order], prints[order]
    twice = np.flatnonzero((docs[1:] == docs[:-1]) & (prints[1:] != prints[:-1]))
    if len(twice):
        raise ValueError(f"doc_id {docs[twice[0]]} has several texts; repeated passages need one text for each id")


def _earliest(one: np.ndarray, two: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows sorted by their words and place, and for each the earliest window with the same words."""
    order = np.lexsort((start, doc, two, one))
    if not len(order):
        return order, order
    new = np.ones(len(order), dtype=bool)
    new[1:] = (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])
    return order, order[np.flatnonzero(new)[np.cumsum(new) - 1]]


def remove_repeats(docs: DataFrame, window: int = WINDOW, join_words: bool = False, sketch: SketchSize | None = None) -> DataFrame:
    """Each document without the words of windows that start earlier in the corpus.

    ``docs`` needs ``doc_id`` and ``text``. Earlier means a smaller ``doc_id``,
    or the same and an earlier word; windows are judged on the input, not on
    what is left of it. Returns ``doc_id``, ``text`` (the kept words joined by
    one space; a text that loses nothing stays as it is unless ``join_words``
    is set, and a null stays null), ``n_words``, ``n_removed``, and the other
    columns of the input as ``document``, whatever they are called. Texts shorter than a
    window lose nothing, nor do rows without a ``doc_id``. Rows that repeat a
    ``doc_id`` and text count as one place, so none of them is earlier. Rows
    with one ``doc_id`` and different words end the job with a ValueError.
    The size of the ``sketch`` follows the texts unless it is given; it changes
    the cost, never the result.
    """

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, removed = [], [], []
            for text, starts in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["starts"].to_pylist()):
                words = (text or b"").split()
                sizes.append(len(words))
                if starts:
                    starts = np.frombuffer(b"".join(starts), np.int32)
                    steps = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
                    words = [word for word, covered in zip(words, np.cumsum(steps).tolist()) if not covered]
                removed.append(sizes[-1] - len(words))
                texts.append(b" ".join(words) if text is not None and (join_words or removed[-1]) else text)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.int64()), batch["document"]],
                names=["doc_id", "text", "n_words", "n_removed", "document"],
            )

    rest = [column for column in docs.columns if column != "text"]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct(*rest).alias("document"))
    later = _later_windows(rows.select("doc_id", "text"), window, sketch or SketchSize.for_texts(rows))
    later = later.groupBy(F.col("doc_id").alias("later_id")).agg(F.collect_list("starts").alias("starts"))
    joined = rows.join(later.hint("shuffle_hash"), F.col("doc_id") == F.col("later_id"), "left").drop("later_id")
    document = rows.schema["document"].dataType.simpleString()
    return map_batches(joined, kept, f"doc_id bigint, text string, n_words bigint, n_removed bigint, document {document}")


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words, how many of them repeat earlier passages, and a digest of the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return remove_repeats(docs, join_words=True).select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))
