"""Stateful stream operators and their micro-batch merge steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.operators.keys import latest_per_key, running_max_before


def keep_latest_stream(stream: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Streaming keep-last per key: one state row per key, replaced only by a later ``order`` tuple.

    Runs as a streaming aggregation (``max_by`` over a struct), so the state
    holds one row per key and a message older than the kept one never wins.
    Use with output mode ``update``.
    """
    rest = [c for c in stream.columns if c != key]
    picked = (
        stream.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*rest), F.struct(*[F.col(c) for c in order])).alias("_latest"))
    )
    return picked.select(key, *[F.col("_latest")[c].alias(c) for c in rest])


def merge_latest(key: str, order: Sequence[str]):
    """Merge step for a keyed table: the latest row per key of the old version and the batch."""

    def merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
        return latest_per_key(previous.unionByName(batch), [key], list(order))

    return merge


def watermark_filtered_counts(
    rows: DataFrame,
    order: Sequence[str],
    ts: str,
    key: str,
    size: str,
    delay_seconds: float,
    carried_max=None,
) -> DataFrame:
    """Counts per (window start, key) of rows not late when they arrive.

    The watermark before a row is the largest ``ts`` of all earlier rows (in
    ``order``, together with ``carried_max`` from earlier batches) minus
    ``delay_seconds``; a row whose window ends at or before it is dropped.
    This is the one-message-at-a-time semantics of an event-time stream,
    computed for a whole batch with a distributed running maximum.
    """
    seen = running_max_before(rows, [F.col(c).asc() for c in order], ts, "_seen")
    if carried_max is not None:
        seen = seen.withColumn("_seen", F.greatest(F.col("_seen"), F.lit(carried_max).cast("timestamp")))
    mark = F.col("_seen") - F.expr(f"INTERVAL {delay_seconds} SECONDS")
    windowed = seen.withColumn("_w", F.window(F.col(ts), size))
    kept = windowed.where(F.col("_seen").isNull() | (F.col("_w.end") > mark))
    return kept.groupBy(F.col("_w.start").alias("event_hour"), F.col(key)).agg(F.count(F.lit(1)).alias("num_hits"))


def merge_counts(keys: Sequence[str], count: str):
    """Merge step for a counts table: add the batch counts to the old ones per key."""

    def merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
        both = previous.unionByName(batch)
        return both.groupBy(*keys).agg(F.sum(count).cast("bigint").alias(count))

    return merge


def tumbling_counts_stream(stream: DataFrame, ts: str, key: str, size: str = "1 minute", delay: str = "1 second") -> DataFrame:
    """Spark's own event-time windowed count with a watermark (output mode ``update``).

    The window struct itself is the grouping key, so Spark ties the
    watermark to it: rows of windows that closed are dropped and their state
    is evicted. Spark advances the watermark between micro-batches; with one
    message per batch this equals :func:`watermark_filtered_counts`.
    """
    counts = (
        stream.withWatermark(ts, delay)
        .groupBy(F.window(F.col(ts), size).alias("_window"), F.col(key))
        .agg(F.count(F.lit(1)).alias("num_hits"))
    )
    return counts.select(F.col("_window.start").alias("event_hour"), key, "num_hits")
