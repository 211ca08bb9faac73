"""Scoring texts with a word-pair language model in a log-frequency Bloom filter.

The probability of word w after v is ``trust * pair / count(v)`` plus
``(1 - trust)`` times the smoothed probability of w alone. ``trust`` depends
on how frequent v is: it is the share of tokens after such words whose pair
the corpus holds at least once more.

Every word pair of the corpus is counted, however rare. Its count is rounded
down to a level of a logarithmic scale, and the pair enters the filter once for
each level up to its own. Probing level by level until one is missing gives the
rounded count back. The filter grows with the number of pairs. It is cut into
segments that a worker can hold, and sent out one segment at a time: each pass
over the texts adds the terms of its own pairs, so no text is ever shuffled.

The logarithm of a token's probability is a sum of three terms: that of the word
alone, that of ``1 - trust`` after v, and the gain from the pair, if the corpus
has it. The first two need one exact word count each and are summed in passes
over segments of the word counts. The gain needs the counts of both words. All
workers hold those of the most frequent words; the few pairs with a rarer word
are joined with its count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.parts import binary_rows, map_batches, map_groups, packed_rows, parts_for, summed_counts, unpacked, written
from riverbed.llm.words import TextSlice, mix, text_slices
from riverbed.session import share_package
from riverbed.sources.tables import read_table

FREQUENT_WORDS = 4_000_000  # in the table that is sent to all workers, and exact counts in one pass
SEGMENT_BYTES = 1 << 27
ENTRY_BITS = 10

_CLASSES = 16  # of context words by the binary logarithm of their count; class 0 has the rare ones
_END = np.uint64(2)  # the end of a text, which is also what its first word follows
_EVEN = np.uint64(2**64 - 2)  # words have even keys, pairs odd ones
_LOG_BINS = 8  # per doubling, to find the least count of frequent words
_LEVELS = np.unique(np.concatenate([[1, 2, 3], *([2**k, 3 * 2 ** (k - 1)] for k in range(2, 40))]))
_ROUNDED = np.concatenate([[0], _LEVELS[:3], (_LEVELS[3:-1] + _LEVELS[4:] - 1) / 2, _LEVELS[-1:]])  # count by levels passed
_STEP = 0x9E3779B97F4A7C15
_SUMS = "doc_id bigint, words bigint, copies bigint, n_tokens bigint, n_known bigint, base_score double, score double"
_PAIR = np.dtype([("before", "i8"), ("word", "i8"), ("before_count", "i8"), ("word_count", "i8"), ("pair_count", "f8")])


def _tokens(words: TextSlice) -> np.ndarray:
    """Word hashes with an end after each text."""
    return np.insert(words.hashes(lower=True) & _EVEN, words.bounds[1:], _END)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    before = np.concatenate([[_END], tokens[:-1]])
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens) & ~np.uint64(_CLASSES - 1) | np.uint64(1)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[firsts], np.add.reduceat(counts, firsts) if len(firsts) else counts


def count_words(texts: DataFrame, parts: int) -> DataFrame:
    """All words of ``text`` with their counts, packed in one row for each part of the hash space."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.concatenate([np.zeros(0, np.uint64), *map(_tokens, text_slices(batch["text"]))])
            words, counts = np.unique(tokens, return_counts=True)
            yield packed_rows(_part(words, parts), parts, words=words, counts=counts)

    def merged(group: pa.Table) -> pa.Table:
        words, counts = _summed(unpacked(group, "words", np.uint64), unpacked(group, "counts", np.int64))
        return pa.table({"part": group["part"][:1], "words": [words.tobytes()], "counts": [counts.tobytes()]})

    schema = "part int, words binary, counts binary"
    return written(map_groups(map_batches(texts, counted, schema), ["part"], merged, schema), "word-counts")


class WordTable:
    """Exact counts of the words that occur at least ``least`` times, and the corpus totals."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, least: int, tokens: int, distinct: int) -> None:
        order = np.argsort(words)
        self._words, self._counts = words[order], counts[order]
        self.least, self.tokens, self.distinct = least, tokens, distinct

    def counts(self, words: np.ndarray) -> np.ndarray:
        """The count of each word, 0 for rare and unknown ones."""
        if not len(self._words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self._words, words), len(self._words) - 1)
        return np.where(self._words[at] == words, self._counts[at], 0)


def frequent_words(counts: DataFrame) -> WordTable:
    """The table of the most frequent words, never more than ``FREQUENT_WORDS``."""

    def tallied(batch: pa.RecordBatch, tally: np.ndarray) -> None:
        found = unpacked(batch, "counts", np.int64)
        tally[:-1] += np.bincount((_LOG_BINS * np.log2(found)).astype(np.int64), minlength=len(tally) - 1)
        tally[-1] += found.sum()

    tally = summed_counts(counts, tallied, 64 * _LOG_BINS + 1)
    at_least = np.cumsum(tally[:-1][::-1])[::-1]
    lowest = int(np.argmax(at_least <= FREQUENT_WORDS))
    least = int(np.ceil(2 ** (lowest / _LOG_BINS)))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, found = unpacked(batch, "words", np.uint64), unpacked(batch, "counts", np.int64)
            often = found >= least
            yield pa.RecordBatch.from_pydict({"words": [words[often].tobytes()], "counts": [found[often].tobytes()]})

    rows = map_batches(counts, chosen, "words binary, counts binary").collect()
    words, found = (np.frombuffer(b"".join(row[name] for row in rows), kind) for name, kind in (("words", np.uint64), ("counts", np.int64)))
    return WordTable(words, found, least, int(tally[-1]), int(at_least[0]))


def _looked_up(table: WordTable, tokens: np.ndarray) -> np.ndarray:
    """The table's count of every token; each distinct one is searched once."""
    distinct, which = np.unique(tokens, return_inverse=True)
    return table.counts(distinct)[which]


def _cells(pairs: np.ndarray, level: int, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit cell of each pair at a level, and its three bits there."""
    code = mix(pairs + np.uint64(level * _STEP % 2**64))
    bits = np.zeros(len(code), np.uint64)
    for shift in (0, 6, 12):
        bits |= np.uint64(1) << (code >> np.uint64(shift) & np.uint64(63))
    return ((code >> np.uint64(32)) * sizes.astype(np.uint64) >> np.uint64(32)).astype(np.int64), bits


def _filter(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A Bloom filter that holds each pair once for every level that its count reaches."""
    levels = np.searchsorted(_LEVELS, counts, "right")
    cells = np.zeros(int(levels.sum()) * ENTRY_BITS // 64 + 1, np.uint64)
    for level in range(levels.max(initial=0)):
        at, bits = _cells(pairs[levels > level], level, np.array(len(cells)))
        np.bitwise_or.at(cells, at, bits)
    return cells


class PairCounts:
    """One segment of the filter: the cells of the parts from ``first`` on."""

    def __init__(self, first: int, parts: int, cells: list[np.ndarray]) -> None:
        self._first, self._parts = first, parts
        self._sizes = np.array([len(c) for c in cells], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._cells = np.concatenate(cells)

    def held(self, pairs: np.ndarray) -> np.ndarray:
        """Which pairs belong to this segment, whether the corpus has them or not."""
        part = _part(pairs, self._parts) - self._first
        return np.flatnonzero((part >= 0) & (part < len(self._sizes)))

    def counts(self, pairs: np.ndarray) -> np.ndarray:
        """The rounded count of each pair of this segment. Rarely, one is a level too high."""
        part = _part(pairs, self._parts) - self._first
        sizes, starts = self._sizes[part], self._starts[part]
        reached, left = np.zeros(len(pairs), np.int64), np.arange(len(pairs))
        while len(left) and reached[left[0]] < len(_LEVELS):
            at, bits = _cells(pairs[left], int(reached[left[0]]), sizes[left])
            left = left[self._cells[starts[left] + at] & bits == bits]
            reached[left] += 1
        return _ROUNDED[reached]


def count_pairs(texts: DataFrame, table: Broadcast, complete: bool, parts: int) -> tuple[DataFrame, np.ndarray]:
    """The filter of all word pairs of ``text``, a row for each part of the hash space, and the trust in each class of contexts.

    ``complete`` tells whether ``table`` has all words of ``text``.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for words in text_slices(batch["text"]):
                tokens = _tokens(words)
                classes = np.roll(_classes(_looked_up(table.value, tokens)), 1)  # the last token is an end, which the first follows
                # The context's class replaces the lowest bits, so that pairs can be summed by it later.
                found.append(_pairs(tokens) & ~np.uint64(_CLASSES - 1) | classes.astype(np.uint64))
            pairs, counts = np.unique(np.concatenate(found), return_counts=True)
            yield packed_rows(_part(pairs, parts), parts, words=pairs, counts=counts.astype(np.int32))

    def merged(group: pa.Table) -> pa.Table:
        pairs, counts = _summed(unpacked(group, "words", np.uint64), unpacked(group, "counts", np.int32).astype(np.int64))
        classes = (pairs & np.uint64(_CLASSES - 1)).astype(np.int64)
        seen, again = np.bincount(classes, counts, _CLASSES), np.bincount(classes, counts - 1, _CLASSES)
        seen[0] = again[0] = 0  # contexts outside the table are told apart by their own counts
        cells = _filter(pairs & ~np.uint64(_CLASSES - 1) | np.uint64(1), counts)
        return pa.table({
            "part": group["part"][:1], "cells": [cells.tobytes()],
            "seen": [seen.astype(np.int64).tobytes()], "again": [again.astype(np.int64).tobytes()],
        })

    pairs = map_batches(texts, counted, "part int, words binary, counts binary")
    pairs = written(map_groups(pairs, ["part"], merged, "part int, cells binary, seen binary, again binary"), "pair-filter")

    repeats = _repeats(pairs)
    if not complete:
        repeats += _repeats(_rare_contexts(texts, table, parts))
    seen, again = repeats
    trust = np.clip(again / np.maximum(seen, 1), 0.001, 0.999)
    trust[0] = 0  # no pair follows a word that the corpus does not have
    return pairs.select("part", "cells"), trust


def _repeats(rows: DataFrame) -> np.ndarray:
    """For each class of contexts, the tokens after them, and how many of these repeat a pair."""

    def tallied(batch: pa.RecordBatch, tally: np.ndarray) -> None:
        for at, name in enumerate(("seen", "again")):
            tally[at * _CLASSES : (at + 1) * _CLASSES] += unpacked(batch, name, np.int64).reshape(-1, _CLASSES).sum(axis=0)

    return summed_counts(rows.select("seen", "again"), tallied, 2 * _CLASSES).reshape(2, _CLASSES)


def _rare_contexts(texts: DataFrame, table: Broadcast, parts: int) -> DataFrame:
    """``seen`` and ``again`` for contexts that are not in the table. Each one's pairs meet in one part, so they give its count."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in text_slices(batch["text"]):
                tokens = _tokens(words)
                rare = np.roll(_looked_up(table.value, tokens), 1) == 0
                before = np.roll(tokens, 1)[rare]
                yield packed_rows(_part(before, parts), parts, words=before, pairs=_pairs(tokens)[rare])

    def merged(group: pa.Table) -> pa.Table:
        _, which, counts = np.unique(unpacked(group, "words", np.uint64), return_inverse=True, return_counts=True)
        classes = _classes(counts)[which]
        _, firsts = np.unique(unpacked(group, "pairs", np.uint64), return_index=True)
        seen = np.bincount(classes, minlength=_CLASSES)
        again = seen - np.bincount(classes[firsts], minlength=_CLASSES)
        return pa.table({"seen": [seen.tobytes()], "again": [again.tobytes()]})

    pairs = map_batches(texts, found, "part int, words binary, pairs binary")
    return map_groups(pairs, ["part"], merged, "seen binary, again binary")


def _classes(counts: np.ndarray) -> np.ndarray:
    return np.where(counts > 0, np.minimum(1 + np.log2(np.maximum(counts, 1)), _CLASSES - 1), 0).astype(np.int64)


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(4)) % np.uint64(parts)).astype(np.int64)


def _segments(rows: DataFrame, column: str, limit: int, parts: int) -> list[tuple[int, int]]:
    """All parts in runs (first, last) whose ``column`` has at most ``limit`` bytes together, or a single part."""
    starts, room = [0], limit
    for part, size in sorted(map(tuple, rows.select("part", F.length(column)).collect())):
        if size > room and part > starts[-1]:
            starts.append(part)
            room = limit
        room -= size
    return list(zip(starts, [*(start - 1 for start in starts[1:]), parts - 1]))


def _segment(rows: DataFrame, first: int, last: int) -> Iterator:
    return rows.where(F.col("part").between(first, last)).toLocalIterator()


def _partial_scores(docs: DataFrame, terms: Callable[[np.ndarray], dict[str, np.ndarray]], first: bool) -> DataFrame:
    """One pass: for each text, the sums over its tokens of the terms that the pass can tell, and the pairs that it leaves open.

    ``terms`` may give ``open``, the places of such tokens, and ``pairs``, what is known of them.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in text_slices(batch["text"]):
                tokens, lengths = _tokens(words), np.diff(words.bounds) + 1
                start = np.cumsum(lengths) - lengths
                place = np.arange(len(tokens)) - np.repeat(start, lengths)
                found = terms(tokens)
                left, pairs = found.pop("open", np.zeros(0, np.int64)), found.pop("pairs", np.zeros(0, _PAIR))
                sums = {name: np.add.reduceat(values, start) for name, values in found.items()}
                nothing = np.zeros(words.rows)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(words.first, words.rows),
                    "words": np.add.reduceat(mix(tokens + place.astype(np.uint64)), start).view(np.int64),
                    "copies": np.full(words.rows, int(first)), "n_tokens": lengths * first,
                    "n_known": sums.get("n_known", nothing).astype(np.int64),
                    "base_score": sums.get("base_score", nothing), "score": sums.get("score", nothing),
                    "pairs": binary_rows(pairs, np.searchsorted(left, [*start, len(tokens)])),
                })

    return written(map_batches(docs, scored, f"{_SUMS}, pairs binary"), "partial-scores")


def _rare_pair_gains(passes: DataFrame, counts: DataFrame, least: int, gain: Callable[..., np.ndarray]) -> DataFrame:
    """The terms of the pairs that the passes left open, now with the counts of their rare words."""

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = unpacked(batch, "pairs", _PAIR)
            sizes = [len(packed) // _PAIR.itemsize for packed in batch["pairs"].to_pylist()]
            rows = pa.array(np.repeat(np.arange(len(batch)), sizes))
            yield pa.RecordBatch.from_pydict({
                **{name: batch[name].take(rows) for name in ("doc_id", "words")},
                **{name: np.ascontiguousarray(pairs[name]) for name in _PAIR.names},
            })

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, found = unpacked(batch, "words", np.int64), unpacked(batch, "counts", np.int64)
            yield pa.RecordBatch.from_pydict({"key": words[found < least], "n": found[found < least]})

    def gained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nothing = np.zeros(len(batch), np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "words": batch["words"], "copies": nothing, "n_tokens": nothing, "n_known": nothing,
                "base_score": nothing.astype(float),
                "score": gain(*(batch[name].to_numpy() for name in ("pair_count", "before_count", "word_count"))),
            })

    pairs = map_batches(
        passes.where(F.length("pairs") > 0).select("doc_id", "words", "pairs"), opened,
        "doc_id bigint, words bigint, before bigint, word bigint, before_count bigint, word_count bigint, pair_count double",
    )
    known = map_batches(counts.select("words", "counts"), rare, "key bigint, n bigint")
    for name in ("before", "word"):
        pairs = pairs.join(known.withColumnRenamed("key", name), name, "left")
        pairs = pairs.withColumn(f"{name}_count", F.coalesce("n", f"{name}_count")).drop("n")
    return map_batches(pairs, gained, _SUMS)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of every text of ``docs`` under a model of the texts of ``training``.

    Both need ``text``; ``docs`` also ``doc_id``. Other columns are ignored.
    Words are compared with A-Z in lower case, and the end of a text counts as
    a token, the only one of an empty or null text. Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (single words with add-one smoothing, exact) and ``score``
    (the model). Repeated rows are scored each; without training texts, both
    scores are those of unknown words.

    The model uses the exact counts of all words, however many there are.
    """
    share_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    parts = parts_for(docs)
    texts, rows = training.select("text"), docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = count_words(texts, parts)
    frequent = frequent_words(counts)
    train_tokens, unknown = frequent.tokens, -np.log10(frequent.tokens + frequent.distinct + 1)
    least, complete = frequent.least, frequent.least == 1
    table = context.broadcast(frequent)
    del frequent  # the workers' copy is all that is needed
    pairs, trust = count_pairs(texts, table, complete, parts)
    passes = []

    for first, last in [(0, parts - 1)] if complete else _segments(counts, "words", 8 * FREQUENT_WORDS, parts):
        exact = table if complete else context.broadcast(_exact_counts(_segment(counts, first, last)))

        def alone(tokens: np.ndarray) -> dict[str, np.ndarray]:
            part = _part(tokens, parts)
            mine = (part >= first) & (part <= last)
            found = _looked_up(exact.value, tokens)
            base = np.where(mine, np.log10(found + 1) + unknown, 0)
            # Every token is also the context of one: the end that of the first word.
            return {"n_known": mine & (found > 0), "base_score": base, "score": base + mine * np.log10(1 - trust)[_classes(found)]}

        passes.append(_partial_scores(rows, alone, first=not passes))
        if not complete:
            exact.unpersist()

    def gain(pair: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """What a pair adds to the logarithm, from the counts of the pair and its words; nothing if one of them is 0."""
        share = trust[_classes(before)]
        ratio = share / (1 - share) * np.minimum(pair, before) / np.maximum(before, 1)
        return np.where(word > 0, np.log10(1 + ratio / ((word + 1) * 10**unknown)), 0)

    for first, last in _segments(pairs, "cells", SEGMENT_BYTES, parts):
        cells = {row["part"]: np.frombuffer(row["cells"], np.uint64) for row in _segment(pairs, first, last)}
        nothing = np.zeros(1, np.uint64)
        segment = context.broadcast(PairCounts(first, parts, [cells.get(part, nothing) for part in range(first, last + 1)]))
        del cells

        def paired(tokens: np.ndarray) -> dict[str, np.ndarray]:
            pairs, word = _pairs(tokens), _looked_up(table.value, tokens)
            at = segment.value.held(pairs)
            found = segment.value.counts(pairs[at])
            before = np.roll(word, 1)  # the last token is an end, which the first follows
            score = np.zeros(len(tokens))
            score[at] = gain(found, before[at], word[at])
            if complete:
                return {"score": score}
            left = (found > 0) & ((before[at] == 0) | (word[at] == 0))
            at, found = at[left], found[left]
            rare = np.zeros(len(at), _PAIR)
            rare["pair_count"], rare["before_count"], rare["word_count"] = found, before[at], word[at]
            # Where the count is known, the pair's own key stands for the word: it matches none and is as rare as the pair.
            rare["before"] = np.where(before[at] > 0, pairs[at], np.roll(tokens, 1)[at]).view(np.int64)
            rare["word"] = np.where(word[at] > 0, pairs[at], tokens[at]).view(np.int64)
            return {"score": score, "open": at, "pairs": rare}

        passes.append(_partial_scores(rows, paired, first=False))
        segment.unpersist()

    sums = reduce(DataFrame.union, passes)
    if not complete:
        sums = sums.drop("pairs").union(_rare_pair_gains(sums, counts, least, gain))
    sums = sums.groupBy("doc_id", "words").agg(*(F.sum(name).alias(name) for name in passes[0].columns[2:-1]))
    each = lambda name: F.col(name) / F.col("copies")
    return sums.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id", each("n_tokens").cast("long").alias("n_tokens"), each("n_known").cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"), each("base_score").alias("base_score"), each("score").alias("score"),
    )


def _exact_counts(rows: Iterator) -> WordTable:
    words, counts = zip(*((np.frombuffer(row["words"], np.uint64), np.frombuffer(row["counts"], np.int64)) for row in rows))
    return WordTable(np.concatenate(words), np.concatenate(counts), 1, 0, 0)


def text_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model of six in seven of them; the rest are held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
