"""Near-duplicate documents: a multi-index Hamming join of MinHash signatures.

A document is the set of its word shingles. Its signature has ``CHUNKS`` times
``CHUNK`` short minhash values; documents of similarity s agree in each value
with probability s. The join finds every pair of signatures that differ in at
most ``2 * CHUNKS - 1`` values: by the pigeonhole principle such a pair differs
in at most one value of some chunk, so each chunk is indexed once for each
value that may be wrong, by the other values. At a similarity of 0.8, fewer
than one pair in 100,000 shares none of these keys.

Pairs are never listed. Documents that share a key meet in the group of that
key's smallest document, where whole shingle sets decide which are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.components import connected_components
from riverbed.llm.parts import map_batches, map_groups, written
from riverbed.llm.words import TextSlice, mix, text_slices
from riverbed.sources.tables import read_table

CHUNKS = 9
CHUNK = 5
SIMILAR_PERCENT = 80
SHINGLE_WORDS = 5
GROUP_DOCUMENTS = 4_000

_ROW_BITS = 12  # rows of one text slice; the other bits of a 64-bit number hold a shingle's hash
_random = np.random.default_rng(77)
_FACTORS = _random.integers(1, 2**63, CHUNKS * CHUNK, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(words: TextSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each row, end to end, and the bounds of each row's share.

    A text with fewer words than a shingle has its whole word sequence as one.
    """
    hashes = words.hashes(lower=True)
    at, shingles = words.windows(hashes, size)
    rows = words.word_rows[at]
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.array([_sequence(hashes[words.bounds[r] : words.bounds[r + 1]]) for r in short], np.uint64)
    rows = np.concatenate([rows, short]).astype(np.uint64)
    keys = rows << np.uint64(64 - _ROW_BITS) | np.concatenate([shingles, whole]) >> np.uint64(_ROW_BITS)
    keys = np.sort(keys)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    bounds = np.searchsorted(keys >> np.uint64(64 - _ROW_BITS), np.arange(words.rows + 1, dtype=np.uint64))
    return keys << np.uint64(_ROW_BITS), bounds


def _sequence(hashes: np.ndarray) -> np.uint64:
    chain = np.array([len(hashes)], np.uint64)
    for value in hashes:
        chain = mix(chain + value)
    return chain[0]


def _index_keys(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each set, a key for each chunk and each of its values that may differ."""
    values = [np.minimum.reduceat(sets * factor, starts) >> np.uint64(32) for factor in _FACTORS]
    keys = []
    for chunk in range(CHUNKS):
        for wrong in range(CHUNK):
            key = np.full(len(starts), len(keys), np.uint64)
            for place in range(CHUNK):
                if place != wrong:
                    key = mix(key + values[chunk * CHUNK + place])
            keys.append(key)
    return np.stack(keys, axis=1)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, 128 bits that identify the set (``one``, ``two``), and the index keys."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in text_slices(batch["text"]):
                sets, bounds = shingle_sets(words, size)
                n = np.diff(bounds)
                full = np.flatnonzero(n)
                starts = bounds[:-1][full]
                one, two = np.zeros(words.rows, np.uint64), np.zeros(words.rows, np.uint64)
                lengths = np.zeros(words.rows + 1, np.int64)
                keys = np.zeros(0, np.uint64)
                if len(full):
                    one[full] = np.add.reduceat(mix(sets + np.uint64(1)), starts)
                    two[full] = np.add.reduceat(mix(sets ^ np.uint64(0x5555555555555555)), starts)
                    keys = _index_keys(sets, starts).ravel()
                    lengths[1:][full] = CHUNKS * CHUNK
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(words.first, words.rows),
                    "n_shingles": n,
                    "one": one.view(np.int64),
                    "two": two.view(np.int64),
                    "keys": pa.ListArray.from_arrays(np.cumsum(lengths).astype(np.int32), keys.view(np.int64)),
                })

    return map_batches(docs, signed, "doc_id bigint, n_shingles bigint, one bigint, two bigint, keys array<bigint>")


class _Sets:
    """Shingle sets of one group; compares one of them with all others at once."""

    def __init__(self, texts: pa.Array, size: int) -> None:
        sets, sizes = [], []
        for words in text_slices(texts):
            values, bounds = shingle_sets(words, size)
            sets.append(values)
            sizes.append(np.diff(bounds))
        self.sizes = np.concatenate(sizes)
        self._starts = np.concatenate([[0], np.cumsum(self.sizes)])
        distinct, self._codes = np.unique(np.concatenate(sets), return_inverse=True)
        self._chosen = np.zeros(len(distinct), np.int32)

    def linked(self, which: int) -> np.ndarray:
        mine = self._codes[self._starts[which] : self._starts[which + 1]]
        self._chosen[mine] = 1
        shared = np.add.reduceat(self._chosen[self._codes], self._starts[:-1])
        self._chosen[mine] = 0
        return np.flatnonzero(100 * shared >= SIMILAR_PERCENT * (self.sizes + self.sizes[which] - shared))


def _link_group(size: int):
    """Links that join the group's documents as all their links would.

    ``root`` tells which documents are joined already. Those joined with the
    largest such set need no comparison with each other, so only the others
    are compared with all.
    """

    def linked(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        ids = group["doc_id"].to_numpy()
        _, firsts, root, counts = np.unique(group["root"].to_numpy(), return_index=True, return_inverse=True, return_counts=True)
        base = firsts[counts.argmax()]
        sets = _Sets(group["text"], size)
        links = []
        for turn, which in enumerate([base, *range(len(ids))]):
            if turn and root[which] == root[base]:
                continue
            near = sets.linked(which)
            roots, at = np.unique(root[near], return_index=True)
            links += [(ids[which], ids[other]) for other in near[at] if root[other] != root[which]]
            root[np.isin(root, roots)] = roots[0]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return linked


def _links(docs: DataFrame, groups: DataFrame, size: int) -> DataFrame:
    """Links within groups of (``hub``, ``block``, ``doc_id``, ``root``), decided on whole texts."""
    members = groups.withColumnRenamed("doc_id", "member")
    joined = docs.join(members.hint("shuffle_hash"), F.col("doc_id") == F.col("member"))
    return map_groups(joined.select("hub", "block", "doc_id", "root", "text"), ["hub", "block"], _link_group(size), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: its number of shingles and the smallest ``doc_id`` that links lead to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words
    are compared with A-Z in lower case. Documents are linked if their shingle
    sets share at least 80 percent of their union. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` and ``kept`` (true for the smallest
    ``doc_id`` of a component). A null or empty text has no shingles and is
    linked with nothing. Rows that repeat a ``doc_id`` should be removed
    before; they are returned as often as they occur. Rows without a
    ``doc_id`` are returned as kept, linked with nothing.

    Documents with equal sets are joined first by a grouped minimum, so a
    large group of copies costs no more than its rows. A group of more than
    ``GROUP_DOCUMENTS`` different documents is split into blocks that all hold
    its first document. Those not joined with it are then compared with all
    others, in pairs of half as large blocks, each pair in a task of its own.
    The work for such documents grows with the square of their number.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = written(_signatures(docs, shingle_words), "signatures")
    same = ["one", "two", "n_shingles"]
    filled = signatures.where("n_shingles > 0 and doc_id is not null")
    copies = filled.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    repeated = written(copies.where("copies > 1").drop("copies"), "repeated-sets")
    members = filled.select("doc_id", *same).join(repeated, same).select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    members = written(members.where("a <> b"), "copies")

    firsts = filled.join(members, F.col("doc_id") == F.col("a"), "left_anti")
    keys = firsts.select("doc_id", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    pairs = written(keys.join(hubs, "key").select("hub", "doc_id").distinct(), "groups")
    # Few documents share a key. Their texts are taken out once, for both rounds of comparisons.
    texts = docs.join(pairs.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_semi")
    texts = written(texts, "member-texts")
    sizes = pairs.groupBy("hub").agg(F.ceil(F.count("*") / GROUP_DOCUMENTS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = pairs.join(sizes, "hub")
    groups = placed.select(
        "hub", "doc_id", F.col("doc_id").alias("root"),
        F.explode(F.when(F.col("hub") == F.col("doc_id"), every).otherwise(F.array(own))).alias("block"),
    )
    links = written(_links(texts, groups, shingle_words), "links")

    large = placed.where("blocks > 1")
    if not large.isEmpty():
        reached = connected_components(links)
        root = lambda name: reached.select(F.col("id").alias(name), F.col("component").alias(f"{name}_root"))
        known = large.join(root("doc_id"), "doc_id", "left").join(root("hub"), "hub", "left")
        known = known.withColumn("root", F.coalesce("doc_id_root", "doc_id"))
        apart = F.col("root") != F.coalesce("hub_root", "hub")
        known = written(known.select("hub", "doc_id", "root", apart.alias("apart")), "known-groups")
        halves = lambda which: F.ceil(2 * F.count_if(which) / GROUP_DOCUMENTS).cast("int")
        sizes = known.groupBy("hub").agg(halves(F.col("apart")).alias("asking"), halves(~F.col("apart")).alias("asked"))
        mine = F.pmod(F.xxhash64("doc_id"), F.when(F.col("apart"), F.col("asking")).otherwise(F.col("asked")))
        paired = known.join(sizes.where("asking > 0"), "hub").select(
            "hub", "doc_id", "root", (mine + F.when(F.col("apart"), 0).otherwise(F.col("asking"))).cast("int").alias("mine"),
            F.explode(F.sequence(F.lit(0), F.col("asking") - 1 + F.when(F.col("apart"), F.col("asked")).otherwise(0))).alias("other"),
        )
        block = F.struct(F.least("mine", "other"), F.greatest("mine", "other")).alias("block")
        links = links.union(_links(texts, paired.where("mine <> other").select("hub", "doc_id", "root", block), shingle_words))

    reached = connected_components(links.union(members))
    component = F.coalesce("component", "doc_id")
    return (
        signatures.select("doc_id", "n_shingles")
        .join(reached, F.col("doc_id") == F.col("id"), "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
    )


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Components of near-duplicate documents by shingles of four words."""
    return near_duplicates(read_table(spark, root, "documents"), shingle_words=4)
