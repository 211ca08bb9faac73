"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.parts import written


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for ids that have a smaller one in reach.

    ``links`` has the id columns ``a`` and ``b``, in any order and repeated at
    will. Ids that are not returned are the smallest of their component.

    Each round first links every node's larger neighbours to the smallest node
    near it, then its smaller neighbours. Links only move towards smaller ids,
    and after a few rounds every node is linked to its component's smallest
    alone. Each round is written to the shared folder; the driver sees only a
    count and a checksum.
    """
    edges = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component"))
    edges = written(edges.where("id <> component").distinct(), "links")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.union(edges.select("component", "id")).toDF("id", "near")
        lowest = both.groupBy("id").agg(F.least(F.min("near"), "id").alias("low"))
        wide = both.join(lowest, "id").where("near > id").select(F.col("near").alias("id"), F.col("low").alias("near"))
        wide = wide.distinct()
        lowest = wide.groupBy("id").agg(F.min("near").alias("low"))
        tight = wide.join(lowest, "id").where("near <> low").select(F.col("near").alias("id"), F.col("low").alias("component"))
        edges = written(tight.union(lowest.toDF("id", "component")).distinct(), "links")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "component"))).first())
