"""As-of joins against a search through all readings. All rows are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from riverbed.functions.dates import epoch_micros, epoch_seconds, hour_start
from riverbed.operators.asof import join_latest

DAY = dt.datetime(2024, 3, 31)


def _search(rows, readings, limit):
    found = []
    for key, at, name in rows:
        recent = [r for r in readings if at and r[1] and r[0] == key and dt.timedelta(0) <= at - r[1] <= dt.timedelta(seconds=limit)]
        if recent:
            latest = max(r[1] for r in recent)
            found.append((key, at, name, *min((r[1:] for r in recent if r[1] == latest), key=lambda r: (r[1] is not None, r[1]))))
    return sorted(found, key=repr)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_equals_a_plain_search(spark, zone):
    pick = random.Random(2)
    at = lambda minutes: DAY + dt.timedelta(minutes=pick.randint(0, minutes))
    readings = [(pick.choice("ab"), at(1_440), pick.choice([None, 1, 2, 3])) for _ in range(60)] + [("a", None, 1)]
    rows = [(pick.choice("abc"), at(1_600), i) for i in range(200)]
    rows += [("a", DAY + dt.timedelta(hours=9, seconds=i % 60), -1) for i in range(400)]  # one very busy minute
    rows += [("a", readings[0][1] + dt.timedelta(hours=2), 0), ("b", None, 0), rows[0], rows[0]]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        left = spark.createDataFrame(rows, "k string, at timestamp_ntz, name int")
        right = spark.createDataFrame(readings, "k string, seen timestamp_ntz, value int")
        got = sorted(map(tuple, join_latest(left, "at", right, "seen", 7_200, ["k"]).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == _search(rows, readings, 7_200)


def test_wall_clock_times_ignore_the_session_zone(spark):
    times = [dt.datetime(2024, 3, 31, 2, 30, 1, 250_001), dt.datetime(1969, 12, 31, 23, 59, 59, 999_999), dt.datetime(2024, 10, 27, 3)]
    frame = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # its clocks skip 2:30 on the first day
    try:
        got = frame.select("t", epoch_seconds(F.col("t")), epoch_micros(F.col("t")), hour_start(F.col("t"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    micros = lambda t: (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    assert sorted(map(tuple, got)) == sorted((t, micros(t) // 1_000_000, micros(t), t.replace(minute=0, second=0, microsecond=0)) for t in times)
