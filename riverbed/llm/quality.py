"""Quality filtering: fixed rules, then a likelihood ratio of hashed n-grams.

Texts are cut into runs of letters and digits and runs of marks. These tokens
and their pairs are hashed into a fixed number of buckets. Two multinomials
over the buckets, one of trusted documents and one of the whole corpus, give
each bucket a log-likelihood ratio. A document's score is the mean ratio of
its tokens and pairs; documents at or above a fixed threshold are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.parts import map_batches, summed_counts
from riverbed.llm.words import TextSlice, mix, text_slices, token_slices
from riverbed.sources.tables import read_table

BUCKETS = 1 << 16
TRUSTED_SAMPLE = 20_000
PRIOR = 5.0  # occurrences that pull the ratio of a rare bucket towards 0
THRESHOLD = -0.4
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_VERDICT = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, score double"
)


def _features(tokens: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every token and of every pair of neighbouring tokens."""
    hashes, rows = tokens.hashes(), tokens.word_rows
    at, pairs = tokens.windows(hashes, 2)
    buckets = np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)
    return np.concatenate([rows, rows[at]]), buckets.astype(np.int64)


def bucket_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Each bucket's log-likelihood ratio: trusted documents against the whole corpus.

    ``trusted`` holds the ``doc_id`` of good documents. At most
    ``TRUSTED_SAMPLE`` of them are used, chosen by a hash of their id, so the
    broadcast that marks them is bounded. The corpus counts cover every
    document. Without trusted documents all ratios are 0.
    """
    ids = trusted.select(F.col("doc_id").alias("trusted_id")).where("trusted_id is not null").distinct()
    ids = ids.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(TRUSTED_SAMPLE)
    marked = docs.select("doc_id", "text").join(F.broadcast(ids), F.col("doc_id") == F.col("trusted_id"), "left")

    def count(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        good = batch["trusted"].to_numpy(zero_copy_only=False).astype(bool)
        for tokens in token_slices(batch["text"]):
            rows, buckets = _features(tokens)
            counts[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
            counts[BUCKETS:] += np.bincount(buckets[good[tokens.first : tokens.last][rows]], minlength=BUCKETS)

    flagged = marked.select("text", F.col("trusted_id").isNotNull().alias("trusted"))
    corpus, target = summed_counts(flagged, count, 2 * BUCKETS).reshape(2, BUCKETS).astype(float)
    if not target.sum():
        return np.zeros(BUCKETS)
    return np.log((target + PRIOR) / (corpus * (target.sum() / corpus.sum()) + PRIOR))


def _repeated_words(words: TextSlice) -> np.ndarray:
    """Per row, the words inside runs of three words that the text holds at least twice."""
    at, windows = words.windows(words.hashes(), 3)
    rows = words.word_rows
    keys = mix(windows + rows[at].astype(np.uint64))  # the same run in another text is another key
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(rows), dtype=bool)
    for shift in range(3):
        covered[at[repeated] + shift] = True
    return np.bincount(rows[covered], minlength=words.rows)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _per_row(words: TextSlice, marks: np.ndarray) -> np.ndarray:
    """Sum of a number per byte over each text."""
    sums = np.concatenate([[0], np.cumsum(marks)])
    return sums[words.offsets[1:]] - sums[words.offsets[:-1]]


def judge_documents(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD, carry: bool = False) -> DataFrame:
    """One row per document: counts for the fixed rules, the score, and whether it is kept.

    ``docs`` needs ``doc_id`` and ``text``; repeated rows are judged each. With
    ``carry``, the whole input row comes along as ``document``. ``base_failed`` marks texts under
    ``MIN_WORDS`` words and texts with more than ``MAX_REPEATED_PERCENT``
    percent of their words in repeated runs of three. A null or empty text has
    no words, so it fails. ``score`` is the mean ratio of the text's tokens and
    token pairs (0 without any); it is compared with ``threshold`` for every
    document alike, a score equal to it being kept.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, tokens in zip(text_slices(batch["text"]), token_slices(batch["text"])):
                n_words = np.diff(words.bounds)
                in_word = np.zeros(len(words.data) + 1, np.int8)
                in_word[words.starts] += 1
                in_word[words.ends] -= 1
                first_byte = (words.data & 0xC0) != 0x80
                texts = [words.data[a:b].tobytes() for a, b in zip(words.offsets, words.offsets[1:])]
                repeated = _repeated_words(words)
                rows, buckets = _features(tokens)
                size = np.maximum(np.bincount(rows, minlength=tokens.rows), 1)
                score = np.bincount(rows, weights=ratios[buckets], minlength=tokens.rows) / size
                failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
                carried = {"document": batch["document"].slice(words.first, words.rows)} if carry else {}
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(words.first, words.rows),
                    "n_words": n_words,
                    "word_chars": _per_row(words, first_byte & (np.cumsum(in_word[:-1]) > 0)),
                    "n_symbols": _per_row(words, _SYMBOL[words.data]),
                    "n_dup_lines": pa.array(map(_repeated_lines, texts), pa.int64()),
                    "n_repeat_words": repeated,
                    "base_failed": failed,
                    "kept": ~failed & (score >= threshold),
                    "score": score,
                    **carried,
                })

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *[F.struct(*docs.columns).alias("document")] * carry)
    document = f", document {rows.schema['document'].dataType.simpleString()}" if carry else ""
    return map_batches(rows, judged, _VERDICT + document)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every document, learned from the labelled good ones."""
    docs = read_table(spark, root, "documents")
    return judge_documents(docs, bucket_ratios(docs, trusted_documents(read_table(spark, root, "labels"))))
