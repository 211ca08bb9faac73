"""Rows of CSV files inside (nested) ZIP archives.

Spark has no ZIP reader, so the archive walk runs in Python on executors:
a first pass lists the CSV members of every archive (one task per
archive), the members are spread over tasks, and a second pass streams
each member's lines out in Arrow batches. Archives may be nested to any depth. Archives are opened through
``pyarrow.fs`` with random access, so no archive is loaded whole into a
JVM row. ``__MACOSX`` entries and damaged inner archives are
skipped; a damaged outer archive or a failed read fails the job.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Python workers receive this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_ROWS = 10_000


def _open(path: str):
    from pyarrow import fs

    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    filesystem, inner = fs.FileSystem.from_uri(path if "://" in path else "file://" + path)
    return filesystem.open_input_file(inner)


def _skip(name: str) -> bool:
    return name.startswith("__MACOSX/") or "/__MACOSX/" in name or name.endswith("/")


def _walk(archive: zipfile.ZipFile, trail: tuple[str, ...]) -> Iterator[tuple[str, ...]]:
    """Member trails (outer-to-inner names) of every CSV inside ``archive``."""
    for name in archive.namelist():
        if _skip(name):
            continue
        if name.lower().endswith(".zip"):
            try:
                with zipfile.ZipFile(io.BytesIO(archive.read(name))) as inner:
                    yield from _walk(inner, trail + (name,))
            except zipfile.BadZipFile:
                continue
        elif name.lower().endswith(".csv"):
            yield trail + (name,)


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path in batch["path"]:
            with _open(path) as handle, zipfile.ZipFile(handle) as archive:
                for trail in _walk(archive, ()):
                    out.append((path, "\x00".join(trail)))
        yield pd.DataFrame(out, columns=["path", "member"])


def _member_lines(archive: zipfile.ZipFile, trail: list[str]):
    if len(trail) == 1:
        return archive.open(trail[0])
    with zipfile.ZipFile(io.BytesIO(archive.read(trail[0]))) as inner:
        data = _member_lines(inner, trail[1:]).read()
    return io.BytesIO(data)


def _read_members(columns: Sequence[str]):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, member in zip(batch["path"], batch["member"]):
                trail = member.split("\x00")
                with _open(path) as handle, zipfile.ZipFile(handle) as archive:
                    raw = _member_lines(archive, trail)
                    reader = csv.DictReader(io.TextIOWrapper(raw, encoding="utf-8", newline=""))
                    rows = []
                    for record in reader:
                        rows.append([trail[-1]] + [record.get(c) or None for c in columns])
                        if len(rows) >= _BATCH_ROWS:
                            yield pd.DataFrame(rows, columns=["member", *columns])
                            rows = []
                    if rows:
                        yield pd.DataFrame(rows, columns=["member", *columns])

    return read


def archive_csv_rows(spark: SparkSession, path: str, columns: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Text rows (the named ``columns``) of every CSV member of the ZIP archives under ``path``.

    Adds ``member``, the CSV's own file name inside its archive. An empty
    field reads as null, as Spark's own CSV reader does.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path).select("path")
    count = archives.count()
    members = archives.repartition(max(count, 1)).mapInPandas(_list_members, "path string, member string")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "member string, " + ", ".join(f"`{c}` string" for c in columns)
    return members.repartition(n, "path", "member").mapInPandas(_read_members(list(columns)), schema)
