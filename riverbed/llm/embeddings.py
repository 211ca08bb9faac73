"""Near-duplicate vectors: random hyperplanes in several tables, then exact cosines.

A vector's code in a table is the side of each of the table's hyperplanes on
which it lies. Vectors with equal codes in a table are compared exactly, in
matrix form. The number of hyperplanes grows with the logarithm of the rows,
which keeps ordinary groups near ``GROUP_VECTORS``; the number of tables
follows from it, so that a pair at the threshold is missed in at most one of
``1 / MISSED`` cases.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.components import connected_components
from riverbed.llm.parts import binary_rows, map_batches, map_groups, unpacked, written
from riverbed.sources.tables import read_table

COSINE = 0.9
MISSED = 0.001
GROUP_VECTORS = 256
BLOCK_VECTORS = 2_048

_CODE = ["table", "size", "code"]  # vectors of unequal lengths never meet
_GROUP = [*_CODE, "low", "high"]


def _tables(rows: int) -> tuple[int, int]:
    """Hyperplanes per table, and tables."""
    planes = max(2, math.ceil(math.log2(max(rows, 1) / GROUP_VECTORS)))
    agree = (1 - math.acos(COSINE) / math.pi) ** planes
    return planes, math.ceil(math.log(MISSED) / math.log(1 - agree))


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of one length in double precision, scaled to length 1."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares of what is left can't overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _coded(dtype: str, planes: int, tables: int):
    """Packs vectors and adds their code in each table; leaves out those that no cosine is defined for."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["vec_id"].is_valid())
            sizes = pc.list_value_length(batch["vector"])
            for size in filter(None, sizes.unique().to_pylist()):
                rows = batch.filter(pc.equal(sizes, size))
                vectors = rows["vector"].flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(-1, size)  # nulls become NaN
                usable = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
                if not usable.any():
                    continue
                vectors, n = vectors[usable], np.count_nonzero(usable)
                normals = np.random.default_rng(size).standard_normal((size, planes * tables))
                sides = (_units(vectors) @ normals > 0).reshape(n, tables, planes)
                codes = (sides @ (1 << np.arange(planes))).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": rows["vec_id"].filter(pa.array(usable)), "vector": binary_rows(vectors, np.arange(n + 1) * size),
                    "size": pa.array(np.full(n, size, np.int32)),
                    "codes": pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * tables), codes.ravel()),
                })

    return coded


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all that the links from ``a`` to ``b`` connect the same, smallest root."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root[:] = root[root]


def _compared(dtype: str):
    """Counts links between the vectors of one code, or between two blocks of them.

    A pair counts only in the first table in which its codes are equal.
    """

    def compared(group: pa.Table) -> pa.Table:
        table, low, high = (group[name][0].as_py() for name in ("table", "low", "high"))
        ids, copies, block = (group[name].to_numpy() for name in ("vec_id", "copies", "block"))
        vectors = _units(unpacked(group, "vector", dtype).reshape(len(ids), -1))
        codes = group["codes"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[:, :table]
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        n_links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for at in range(0, len(left), 256):
            a, b = np.nonzero(vectors[left[at : at + 256]] @ vectors[right].T >= COSINE)
            a, b = left[at + a], right[b]
            new = ~(codes[a] == codes[b]).any(axis=1) & ((a < b) | (low != high))
            a, b = a[new], b[new]
            n_links += np.bincount(a, copies[b], len(ids)).astype(np.int64) + np.bincount(b, copies[a], len(ids)).astype(np.int64)
            _join(root, a, b)
        found = np.flatnonzero(n_links)
        return pa.table({"vec_id": ids[found], "n_links": n_links[found], "near_id": ids[root[found]]})

    return compared


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Per vector: how many others it is linked to, and the smallest ``vec_id`` that links lead to.

    ``vectors`` needs ``vec_id`` and ``embedding`` (floats or doubles); other
    columns are ignored. Vectors with a cosine of at least 0.9 are linked, none
    below it. Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept``
    (true for the smallest ``vec_id`` of a component). Vectors that are null,
    empty or zero, or hold null or non-finite numbers, are linked with nothing,
    as are vectors of unequal lengths. Ids should be unique.

    Equal vectors are compared once, as one with a weight. A code with more
    than ``BLOCK_VECTORS`` vectors is compared in pairs of blocks, each in a
    task of its own. Tasks return counts and one link for each vector, never
    all pairs.
    """
    dtype = "<f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "<f8"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    planes, tables = _tables(rows.count())
    coded = map_batches(rows, _coded(dtype, planes, tables), "vec_id bigint, vector binary, size int, codes array<int>")
    coded = written(coded, "vector-codes")
    distinct = coded.groupBy("vector").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("codes").alias("codes")
    )
    distinct = written(distinct, "vectors")
    repeated = distinct.where("copies > 1").select("vector", F.col("vec_id").alias("near_id"), "copies")
    copies = coded.join(repeated, "vector").select("vec_id", "near_id", (F.col("copies") - 1).alias("n_links"))
    copies = written(copies, "vector-copies")

    placed = distinct.select("*", F.posexplode("codes").alias("table", "code"))
    crowded = placed.groupBy(*_CODE).agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    placed = placed.join(crowded.where("blocks > 1"), _CODE, "left").fillna(1, ["blocks"])
    placed = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = map_groups(placed.drop("other", "blocks"), _GROUP, _compared(dtype), "vec_id bigint, n_links bigint, near_id bigint")
    found = written(found, "vector-links")

    reached = connected_components(found.union(copies.select("vec_id", "n_links", "near_id")).select(F.col("vec_id").alias("a"), F.col("near_id").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    of_copies = copies.join(links.withColumnRenamed("n_links", "more").withColumnRenamed("vec_id", "near_id"), "near_id", "left")
    of_copies = of_copies.select("vec_id", (F.col("n_links") + F.coalesce("more", F.lit(0))).alias("n_links"))
    links = links.join(of_copies, "vec_id", "left_anti").union(of_copies).withColumnRenamed("vec_id", "linked_id")
    component = F.coalesce("component", "vec_id")
    return (
        rows.select("vec_id")
        .join(links, F.col("vec_id") == F.col("linked_id"), "left")
        .join(reached, F.col("vec_id") == F.col("id"), "left")
        .select(
            "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
            F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )


def near_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Link counts and components of near-duplicate embeddings."""
    return near_vectors(read_table(spark, root, "embeddings"))
