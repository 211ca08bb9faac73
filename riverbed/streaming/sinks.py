"""Exactly-once sinks for ``foreachBatch``.

All sinks are keyed by the micro-batch id. An append sink writes each batch
into its own ``batch=<id>`` folder, so a replay after a failure overwrites
that folder.

A keyed table is merged with each batch. It has ``SLOTS`` folders for each
bucket (or for the whole table, if it has no buckets). A batch writes the
buckets that it touches into their next slots, which held the oldest rows, and
then a manifest that names the current slot of every bucket. So a long-running
stream stores a fixed number of copies, no folder is read and overwritten by
one plan, and a reader has until the next batch but one to finish.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.sources.lake import replace_partitions

SLOTS = 3  # the current rows, those before the batch that is written, and those that readers may still hold

_BATCH = "batch="
_PLACE = "manifest="
_BUCKET = "bucket"
_SLOT = "slot"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _numbered_children(spark: SparkSession, path: str, prefix: str) -> list[int]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name[len(prefix):]))
    return sorted(out)


def append_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch to ``path/batch=<id>``; a replay rewrites the same folder."""
    batch.write.mode("overwrite").parquet(os.path.join(path, f"{_BATCH}{batch_id}"))


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by :func:`append_batch` under ``path``."""
    if not _numbered_children(spark, path, _BATCH):
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", path).parquet(os.path.join(path, f"{_BATCH}*")).drop("batch")


_WHOLE = "all"  # the only bucket of a table that is written as a whole
_MANIFEST = "batch bigint, place int, bucket string, slot int"


class _Manifest:
    """Which slot of each bucket holds its rows after one batch."""

    def __init__(self, rows: list) -> None:
        self.batch, self.place = (rows[0]["batch"], rows[0]["place"]) if rows else (None, -1)
        self.slots = {row["bucket"]: row["slot"] for row in rows if row["bucket"] is not None}

    @staticmethod
    def newest(spark: SparkSession, path: str, before: int | None = None) -> _Manifest:
        """The state after the last complete batch (below ``before``); at most ``SLOTS`` small files are read."""
        places = [os.path.join(path, f"{_PLACE}{place}") for place in _numbered_children(spark, path, _PLACE)]
        rows = spark.read.schema(_MANIFEST).parquet(*places).collect() if places else []
        rows = [row for row in rows if before is None or row["batch"] < before]
        last = max((row["batch"] for row in rows), default=None)
        return _Manifest([row for row in rows if row["batch"] == last])

    def next_slot(self, bucket: str) -> int:
        return (self.slots.get(bucket, -1) + 1) % SLOTS

    def commit(self, spark: SparkSession, path: str, batch_id: int, touched: list[str]) -> None:
        """Record the batch in place of the oldest manifest. From then on readers see its rows."""
        slots = {**self.slots, **{bucket: self.next_slot(bucket) for bucket in touched}}
        place = (self.place + 1) % SLOTS
        rows = [(batch_id, place, bucket, slot) for bucket, slot in slots.items()] or [(batch_id, place, None, None)]
        manifest = spark.createDataFrame(rows, _MANIFEST).coalesce(1)
        manifest.write.mode("overwrite").parquet(os.path.join(path, f"{_PLACE}{place}"))


def next_batch(spark: SparkSession, path: str) -> int:
    """The id of the batch that follows the last complete one, for loads that have no ids of their own."""
    last = _Manifest.newest(spark, path).batch
    return 0 if last is None else last + 1


def _slot_path(path: str, bucket: str, slot: int) -> str:
    return os.path.join(path, "rows", f"{_BUCKET}={bucket}", f"{_SLOT}={slot}")


def read_bucketed(
    spark: SparkSession, path: str, schema: str, before: int | None = None, buckets: list[str] | None = None
) -> DataFrame:
    """The rows of every bucket after the last batch (below ``before``; only ``buckets`` when given)."""
    slots = _Manifest.newest(spark, path, before).slots
    paths = [_slot_path(path, bucket, slot) for bucket, slot in sorted(slots.items()) if buckets is None or bucket in buckets]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_version(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The table after the last batch (below ``before`` when given); empty when none was written."""
    return read_bucketed(spark, path, schema, before)


def write_version(
    batch: DataFrame,
    batch_id: int,
    path: str,
    schema: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Replace the table by ``merge(table before this batch, batch)``.

    Replaying a batch starts from the same table, so it gives the same result.
    """
    spark = batch.sparkSession
    manifest = _Manifest.newest(spark, path, before=batch_id)
    merged = merge(read_bucketed(spark, path, schema, before=batch_id), batch)
    merged.write.mode("overwrite").parquet(_slot_path(path, _WHOLE, manifest.next_slot(_WHOLE)))
    manifest.commit(spark, path, batch_id, [_WHOLE])


def write_bucketed_version(
    batch: DataFrame,
    batch_id: int,
    path: str,
    schema: str,
    bucket: Column,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Upsert a micro-batch by rewriting only the buckets it touches.

    ``bucket`` maps a row to its bucket, a text of letters, digits, ``-``,
    ``_`` and ``.`` (for example the day of its event window). Each touched
    bucket becomes ``merge`` of its rows before this batch and the batch's;
    the merge may not remove a bucket's last row. Other buckets keep their
    files. The touched buckets are collected, one value each. Replaying a
    batch starts from the same rows, so it gives the same result.
    """
    spark = batch.sparkSession
    keyed = batch.withColumn(_BUCKET, bucket.cast("string"))
    touched = [row[0] for row in keyed.select(_BUCKET).distinct().collect()]
    for name in touched:
        if name is None or not re.fullmatch(r"[\w.-]+", name, re.ASCII):
            raise ValueError(f"not a bucket name: {name!r}")
    manifest = _Manifest.newest(spark, path, before=batch_id)
    if touched:
        merged = merge(read_bucketed(spark, path, schema, before=batch_id, buckets=touched), keyed.drop(_BUCKET))
        slots = F.create_map(*(F.lit(value) for name in touched for value in (name, manifest.next_slot(name))))
        placed = merged.withColumn(_BUCKET, bucket.cast("string")).withColumn(_SLOT, slots[F.col(_BUCKET)])
        replace_partitions(placed, os.path.join(path, "rows"), [_BUCKET, _SLOT])
    manifest.commit(spark, path, batch_id, touched)
