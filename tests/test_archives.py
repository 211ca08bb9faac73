"""Nested ZIP archives of trip CSV files."""

import io
import os
import tempfile
import zipfile

import pytest

from riverbed.plans.bike import land_archive_rows
from riverbed.sources.archives import archive_csv_rows

COLUMNS = ["ride_id", "member_casual"]


def _zip(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in entries.items():
            z.writestr(name, data)
    return buf.getvalue()


def _folder(archives):
    folder = tempfile.mkdtemp(prefix="zips-")
    for name, data in archives.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    return folder


def test_nested_members_are_read_and_damaged_inner_archives_skipped(spark):
    # Made-up trip rows; the damaged archive is deliberately not a ZIP.
    inner = _zip({"202401-trips.csv": "ride_id,member_casual\na,member\nb,\n", "__MACOSX/._202401-trips.csv": "x"})
    outer = _zip({
        "202401-trips.zip": inner,
        "202402-trips.csv": "member_casual,ride_id\ncasual,c\n",
        "damaged.zip": b"PK\x03\x04 not really an archive",
        "__MACOSX/._202401-trips.zip": "x",
    })
    folder = _folder({"2024-trips.zip": outer, "notes.txt": b"not an archive"})
    rows = archive_csv_rows(spark, folder, COLUMNS, partitions=3)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [("202401-trips.csv", "a", "member"), ("202401-trips.csv", "b", None), ("202402-trips.csv", "c", "casual")]
    landed = land_archive_rows(rows, os.path.join(tempfile.mkdtemp(prefix="land-"), "t"))
    assert sorted((r["ride_id"], r["year"], r["month"]) for r in landed.collect()) == [("a", 2024, 1), ("b", 2024, 1), ("c", 2024, 2)]


def test_damaged_outer_archive_fails(spark):
    folder = _folder({"2023-trips.zip": b"PK\x03\x04 damaged outer archive"})
    with pytest.raises(Exception):
        archive_csv_rows(spark, folder, COLUMNS).collect()


def test_member_without_period_fails(spark):
    folder = _folder({"x.zip": _zip({"trips.csv": "ride_id,member_casual\na,member\n"})})
    rows = archive_csv_rows(spark, folder, COLUMNS)
    with pytest.raises(Exception):
        land_archive_rows(rows, os.path.join(tempfile.mkdtemp(prefix="land-"), "t")).collect()


def test_archives_nested_five_deep_and_members_in_folders(spark):
    data = _zip({"2024-x/202403-trips.csv": "ride_id,member_casual\nd,member\n"})
    for level in range(4):
        data = _zip({f"level{level}.zip": data})
    rows = archive_csv_rows(spark, _folder({"deep.zip": data}), COLUMNS)
    landed = land_archive_rows(rows, os.path.join(tempfile.mkdtemp(prefix="land-"), "t"))
    assert [(r["ride_id"], r["year"], r["month"]) for r in landed.collect()] == [("d", 2024, 3)]
