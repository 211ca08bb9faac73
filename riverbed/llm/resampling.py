"""Choosing the documents that look most like a target text collection.

Documents and target texts are compared by hashed runs of words. Each bucket
of the hash has a gain, the logarithm of how much more frequent it is in the
target than in the corpus. A document's weight is the sum of its features'
gains. Seeded noise turns the highest weights into a random draw in which a
document's chance follows its weight (the Gumbel top-k method), without
replacement and the same in every run.

The scores are stored. Jobs that only count rows then narrow down the last
score that is drawn, and the last ``doc_id`` among equal scores, so nothing is
sorted but the drawn rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.checksums import run_checksums
from riverbed.llm.parts import map_batches, summed_counts, written
from riverbed.llm.words import TextSlice, plain_word_slices
from riverbed.operators.keys import sequence_key
from riverbed.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 1
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024

_STEPS = 16  # parts into which one counting job splits the range that holds a cutoff: four bisections


def _features(words: TextSlice, buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every run of up to ``longest`` words."""
    rows, room = words.word_rows, words.room()
    found_rows, found = [], []
    for size, checksums in enumerate(run_checksums(words, longest), 1):
        at = np.flatnonzero(room >= size)
        found_rows.append(rows[at])
        found.append(checksums[at] % np.uint32(buckets))
    return np.concatenate(found_rows), np.concatenate(found).astype(np.int64)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How often each bucket's features occur in all rows of ``text``."""

    def count(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for words in plain_word_slices(batch["text"]):
            counts += np.bincount(_features(words, buckets, longest)[1], minlength=buckets)

    return summed_counts(texts.select("text"), count, buckets)


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths: the log ratio of its smoothed shares in target and corpus."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = (
        float((t + 1) * (all_corpus + size)) / float((s + 1) * (all_target + size))
        for s, t in zip(corpus.tolist(), target.tolist())
    )
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, rounded down, fixed by the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of the gains of all features of the whole text."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in plain_word_slices(batch["text"]):
                rows, buckets = _features(words, len(gains), longest)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(words.first, words.rows),
                    "n_words": np.diff(words.bounds),
                    "n_features": np.bincount(rows, minlength=words.rows),
                    # Sums of whole numbers below 2**53 are exact in doubles.
                    "weight": np.bincount(rows, gains[buckets], words.rows).astype(np.int64),
                })

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_batches(rows, weighed, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def nth_largest(rows: DataFrame, column: str, n: int) -> int | None:
    """The ``n``-th largest value of a whole-number column, found by counting; None if there are fewer rows."""
    low, high, size = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    if size < n:
        return None
    while low < high:  # at least n values are low or more, fewer than n exceed high
        steps = sorted({low + (high - low) * i // _STEPS for i in range(1, _STEPS + 1)} - {low})
        reached = rows.agg(*(F.count_if(F.col(column) >= step) for step in steps)).first()
        enough = [step for step, count in zip(steps, reached) if count >= n]
        short = [step for step, count in zip(steps, reached) if count < n]
        low, high = max(enough, default=low), min(short, default=high + 1) - 1
    return low


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = DRAWN_PERCENT,
    seed: int = SEED,
    buckets: int = BUCKETS,
    longest: int = LONGEST_RUN,
) -> DataFrame:
    """Every document with its weight and score, and the rank of those drawn.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are ignored. Words are runs of letters, digits and characters
    outside ASCII, with A-Z in lower case. Of the documents with at least
    ``MIN_WORDS`` words, ``percent`` in a hundred are drawn: those with the
    highest scores, ties going to the smaller ``doc_id``. Returns ``doc_id``,
    ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1;
    null if not drawn).

    A null or empty text has no features and weight 0. Without target texts
    all gains still compare shares, so rare features count more. Rows without
    a ``doc_id`` have no score and aren't drawn. Rows that repeat a ``doc_id``
    count each; if the last place falls between them, any of them takes it.
    Empty tables give no rows.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    weights = weigh_documents(docs, gains, longest)
    scored = written(weights.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "scores")

    entitled = (F.col("n_words") >= MIN_WORDS) & F.col("doc_id").isNotNull()
    candidates = scored.where(entitled).select("score", F.bitwise_not("doc_id").alias("order"))  # smaller ids come first
    places = candidates.count() * percent // 100
    if not places:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    last_score = nth_largest(candidates, "score", places)
    ties = candidates.where(F.col("score") == last_score)
    last_id = ~nth_largest(ties, "order", places - candidates.where(F.col("score") > last_score).count())

    drawn = entitled & ((F.col("score") > last_score) | ((F.col("score") == last_score) & (F.col("doc_id") <= last_id)))
    ranked = sequence_key(scored.where(drawn), [F.desc("score"), F.asc("doc_id")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= places, F.col("rank")).cast("long"))
    return scored.where(~F.coalesce(drawn, F.lit(False))).withColumn("rank", F.lit(None).cast("long")).unionByName(ranked)


def target_draw_job(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of all documents, drawn to resemble the benchmark's texts."""
    drawn = resample_to_target(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return drawn.drop("n_words")
