"""Moving packed numpy columns between tasks, and summing corpus-wide counts.

A map task that makes millions of small values (hashes, positions, counts)
packs them into one binary row for each *part*, a share of the key space.
The shuffle then moves a few rows of some kilobytes instead of a row for each
value, and the task that receives a part works on plain numpy arrays.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riverbed.session import ensure_checkpoint_dir, share_package

DOCUMENTS_PER_PART = 2_000


def map_batches(frame: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``frame.mapInArrow`` with this package at hand in the workers."""
    share_package(frame.sparkSession)
    return frame.mapInArrow(function, schema)


def map_groups(frame: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """``frame.groupBy(keys).applyInArrow`` with this package at hand in the workers."""
    share_package(frame.sparkSession)
    return frame.groupBy(*keys).applyInArrow(function, schema)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """The name of a new folder in the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/riverbed/{purpose}-{uuid.uuid4().hex}"


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` computed once and read back from a table in the shared checkpoint folder.

    Later steps read the table instead of computing it again, also after the
    loss of an executor.
    """
    spark = frame.sparkSession
    path = scratch_folder(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def parts_for(frame: DataFrame) -> int:
    """How many parts keep what one part gathers bounded, whatever the number of rows."""
    return max(64, frame.count() // DOCUMENTS_PER_PART)


def binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each span ``offsets[i]`` to ``offsets[i + 1]`` of an array."""
    values = np.ascontiguousarray(values)
    bounds = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(values)])


def packed_rows(part: np.ndarray, parts: int, **columns: np.ndarray) -> pa.RecordBatch:
    """A row for each part that has values: ``part`` and one binary per column, values in their given order."""
    order = np.argsort(part, kind="stable")
    counts = np.bincount(part, minlength=parts)
    present = np.flatnonzero(counts)
    offsets = np.concatenate([[0], np.cumsum(counts[present])])
    packed = {name: binary_rows(values[order], offsets) for name, values in columns.items()}
    return pa.RecordBatch.from_pydict({"part": pa.array(present, pa.int32()), **packed})


def unpacked(table: pa.Table | pa.RecordBatch, name: str, dtype: type) -> np.ndarray:
    """All values of a packed column, end to end."""
    return np.frombuffer(b"".join(table[name].to_pylist()), dtype)


def summed_counts(
    rows: DataFrame, count: Callable[[pa.RecordBatch, np.ndarray], None], size: int, chunk: int = 1 << 14
) -> np.ndarray:
    """The sum over all rows of ``size`` counts, which ``count`` adds up batch by batch.

    Each task sends its counts in chunks; a chunk is summed as a stream, so
    memory depends on ``size`` alone. The driver receives ``size`` numbers.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            count(batch, counts)
        yield _chunks(counts, chunk)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, packed in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                values = np.frombuffer(packed, np.int64)
                sums[at] = sums[at] + values if at in sums else values
        for at, values in sums.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([at], pa.int32()), "counts": [values.tobytes()]})

    schema = "part int, counts binary"
    sums = map_batches(map_batches(rows, counted, schema).repartition("part"), added, schema).collect()
    total = np.zeros(size, np.int64)
    for row in sums:
        values = np.frombuffer(row["counts"], np.int64)
        total[row["part"] * chunk : row["part"] * chunk + len(values)] = values
    return total


def _chunks(counts: np.ndarray, chunk: int) -> pa.RecordBatch:
    starts = range(0, len(counts), chunk)
    packed = [counts[s : s + chunk].tobytes() for s in starts]
    return pa.RecordBatch.from_pydict({"part": pa.array(range(len(packed)), pa.int32()), "counts": packed})
