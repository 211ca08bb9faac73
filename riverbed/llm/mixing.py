"""Mixing sources to target weights by proportionate-fair scheduling.

Documents of a source are dealt into blocks of about equal size by a hash of
their id. Time runs in slots of one block. Block j of a source with weight w
is released at slot floor(j / w) and due by slot ceil((j + 1) / w). Of the
released blocks, the one with the earliest deadline goes first. At every slot
each source is then less than one block away from its exact share.

Weights are multiples of ``1 / PERIOD``, so the schedule repeats: one period is
worked out from the weights alone, and Spark places all blocks by arithmetic.
When a source runs out, the others go on in their own proportions; every
document gets a slot.
"""

from __future__ import annotations

import heapq
import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.sources.tables import read_table

PERIOD = 1_000
BLOCK_CHARS = 1 << 18
SMOOTHING = 0.5


def whole_shares(weights: dict[str, float], period: int) -> dict[str, int]:
    """Slots of each source in a period: at least one, in proportion to the weights, all slots used."""
    total = sum(weights.values())
    exact = {name: weight / total * period for name, weight in weights.items()}
    shares = {name: max(1, math.floor(share)) for name, share in exact.items()}
    order = sorted(exact, key=lambda name: (shares[name] - exact[name], name))
    while (left := period - sum(shares.values())) > 0:
        for name in order[:left]:
            shares[name] += 1
    while sum(shares.values()) > period:
        shares[max((n for n in shares if shares[n] > 1), key=lambda name: (shares[name] - exact[name], name))] -= 1
    return shares


def fair_schedule(shares: dict[str, int]) -> list[tuple[str, int]]:
    """The source and block of every slot of one period, earliest deadline first among released blocks."""
    period = sum(shares.values())
    releases = sorted((j * period // share, -(-(j + 1) * period // share), name, j) for name, share in shares.items() for j in range(share))
    ready: list[tuple[int, str, int]] = []
    slots, at = [], 0
    for slot in range(period):
        while at < period and releases[at][0] <= slot:
            heapq.heappush(ready, releases[at][1:])
            at += 1
        slots.append(heapq.heappop(ready)[1:])
    return slots


def smoothed_weights(sizes: dict[str, int], smoothing: float = SMOOTHING) -> dict[str, float]:
    """Weights between equal shares (``smoothing`` 0) and shares by size (1)."""
    return {name: max(size, 1) ** smoothing for name, size in sizes.items()}


def _small_table(spark: SparkSession, **columns: list) -> DataFrame:
    """Names in the first column, numbers in the others; made from Arrow, so that executors start no Python for it."""
    types = [pa.string()] + [pa.int64()] * (len(columns) - 1)
    return spark.createDataFrame(pa.table([pa.array(c, t) for c, t in zip(columns.values(), types)], names=list(columns)))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Each document's place in the mixture, with the input row as ``document``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. ``weights`` names the
    target weight of each source; a source without one gets the smallest of
    them. If it is left out, weights lie between equal and proportional shares. A null
    source counts as one source with an empty name. Returns ``doc_id``,
    ``source``, ``block`` (from 0 in its source), ``release``, ``deadline``,
    ``slot`` and ``document``. Sorting by ``slot`` gives the mixture. Equal
    rows share a block; an empty table gives no rows.

    Sources are few, as each has a weight set by people; one row for each
    reaches the driver.
    """
    source = F.coalesce(F.col("source"), F.lit(""))
    size = F.coalesce(F.length("text"), F.lit(0)) + 1
    sizes = {row["source"]: row["size"] for row in docs.groupBy(source.alias("source")).agg(F.sum(size).alias("size")).collect()}
    spark = docs.sparkSession
    if weights:
        weights = {name: weights.get(name, min(weights.values())) for name in sizes}
    else:
        weights = smoothed_weights(sizes)
    shares = whole_shares(weights, max(PERIOD, 10 * len(sizes))) if sizes else {}
    period = sum(shares.values())
    blocks = [-(-sizes[name] // block_chars) for name in shares]
    counts = _small_table(spark, of=list(shares), blocks=blocks, share=list(shares.values()))
    schedule = fair_schedule(shares) if shares else []
    slots = _small_table(spark, slot_of=[name for name, _ in schedule], turn=[j for _, j in schedule], at=list(range(period)))

    dealt = docs.select(F.col("doc_id"), source.alias("source"), F.struct(*docs.columns).alias("document"))
    dealt = dealt.join(F.broadcast(counts), F.col("source") == F.col("of"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    placed = dealt.join(F.broadcast(slots), (F.col("source") == F.col("slot_of")) & (F.col("block") % F.col("share") == F.col("turn")))
    return placed.select(
        "doc_id", "source", "block",
        F.expr(f"block * {period} div share").alias("release"),
        F.expr(f"((block + 1) * {period} + share - 1) div share").alias("deadline"),
        F.expr(f"block div share * {period} + at").alias("slot"),
        "document",
    )


def source_mixture_job(spark: SparkSession, root: str) -> DataFrame:
    """The slot of every document in a mixture of all sources with smoothed weights."""
    return mix_sources(read_table(spark, root, "documents").select("doc_id", "text", "source")).drop("document")
