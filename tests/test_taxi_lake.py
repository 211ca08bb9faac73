"""Monthly loads of the taxi lake against a plain replay, and repairs of an incrementally loaded fact."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riverbed.compare import diff_rows
from riverbed.plans import taxi_lake
from riverbed.plans.taxi import LOAD_MONTH, fact_trips_from, incremental_append, monthly_zone_revenue, read_loaded
from riverbed.plans.taxi_lake import TaxiLake, backfill_trips, refresh_trips, repair_trips
from riverbed.session import scratch_path
from riverbed.sources.lake import append_partitions
from riverbed.sources.tables import read_table

PERIOD = "year * 100 + month"


@pytest.fixture(scope="module")
def landed(spark):
    return [read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), name) for name in ("yellow_trips", "green_trips", "taxi_zones")]


def _lake(spark):
    base = scratch_path(spark, "lake-test")
    feeds = {name: os.path.join(base, name) for name in ("yellow_trips", "green_trips")}
    return TaxiLake(os.path.join(base, "lake"), "lake_" + os.path.basename(base).replace("-", "_"), feeds)


def _land(lake, landed, first, last):
    for rows, folder in zip(landed, lake.feeds.values()):
        append_partitions(rows.where(f"{PERIOD} between {first} and {last}"), folder, ["year", "month"])


def _replay(landed, start, months):
    """What each load appends, worked out with plain lists of trips."""
    until = lambda month: [(r["pickup_datetime"], r["total_amount"]) for r in fact_trips_from(*(f.where(f"{PERIOD} <= {month}") for f in landed[:2]), landed[2]).collect()]
    stored, report = until(start), []
    for month in months:
        latest = max((pickup for pickup, _ in stored), default=None)
        new = [trip for trip in until(month) if latest is None or trip[0] >= latest]
        stored += new
        raw = sum(f.where(f"{PERIOD} = {month}").count() for f in landed[:2])
        report.append((month // 100, month % 100, raw, len(new), len(stored), sum(amount for _, amount in stored)))
    return report


def _files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_refresh_loads_each_new_month_once(spark, landed):
    lake = _lake(spark)
    _land(lake, landed, 0, 202410)
    backfill_trips(spark, lake, landed[2])
    before = _files(lake.folder)
    _land(lake, landed, 202411, 999999)
    months = sorted({r["year"] * 100 + r["month"] for f in landed[:2] for r in f.where(f"{PERIOD} > 202410").select("year", "month").distinct().collect()})
    report = refresh_trips(spark, lake, landed[2]).collect()
    assert not diff_rows(map(tuple, report), _replay(landed, 202410, months))

    fact = spark.read.parquet(lake.fact)
    revenue = spark.read.parquet(lake.zone_revenue).drop(LOAD_MONTH)
    assert not diff_rows(revenue.collect(), monthly_zone_revenue(fact).select(*revenue.columns).collect())
    after = _files(lake.folder)
    touched = {row[0] for row in fact.where("added_by > '2024-10'").select(LOAD_MONTH).distinct().collect()}
    replaced = {path.split(f"{LOAD_MONTH}=")[1][:7] for path in before if path not in after or after[path] != before[path]}
    assert replaced and replaced <= touched < {row[0] for row in fact.select(LOAD_MONTH).distinct().collect()}
    assert all(path in after for path in before if path.startswith(lake.fact))  # fact rows are only added

    assert refresh_trips(spark, lake, landed[2]).collect() == []
    assert _files(lake.folder) == after


def test_an_interrupted_load_adds_no_trip_twice(spark, landed, monkeypatch):
    lake = _lake(spark)
    _land(lake, landed, 0, 202402)

    def lost(*_):
        raise RuntimeError("executor lost")

    with monkeypatch.context() as patched:
        patched.setattr(taxi_lake, "refresh_zone_revenue", lost)
        with pytest.raises(RuntimeError):
            refresh_trips(spark, lake, landed[2])
    first, *_ = months = sorted({r["year"] * 100 + r["month"] for r in landed[0].where(f"{PERIOD} <= 202402").select("year", "month").distinct().collect()})
    assert not diff_rows(refresh_trips(spark, lake, landed[2]).collect(), _replay(landed, first - 1, months))


def test_repair_makes_the_fact_right(spark, landed):
    target = os.path.join(scratch_path(spark, "repair-test"), "fact")
    correct = fact_trips_from(*landed)
    incremental_append(spark, fact_trips_from(*(f.where(f"{PERIOD} <= 202406") for f in landed[:2]), landed[2]), target)
    incremental_append(spark, correct, target)
    outdated = correct.limit(1).withColumn("pickup_datetime", F.lit("1999-05-05").cast("timestamp_ntz"))  # a month of its own
    outdated = outdated.union(correct.where("pickup_datetime >= '2024-08-01'").orderBy("pickup_datetime", "tripid").limit(2))
    outdated.withColumn(LOAD_MONTH, F.date_format("pickup_datetime", "yyyy-MM")).write.mode("append").partitionBy(LOAD_MONTH).parquet(target)
    stored, before = read_loaded(spark, target).collect(), _files(target)

    report = {f"{r['pickup_month']:%Y-%m}": r for r in repair_trips(spark, target, correct).collect()}
    assert sum(r["rows_added"] - r["rows_removed"] for r in report.values()) == correct.count() - len(stored)
    assert (report["1999-05"]["rows_removed"], report["1999-05"]["revenue_after"]) == (1, 0)
    assert report["2024-08"]["rows_removed"] >= 2
    assert not diff_rows(read_loaded(spark, target).collect(), correct.collect())
    after = _files(target)
    same = {month for month, r in report.items() if not r["rows_added"] + r["rows_removed"]}
    assert same and all(after.get(path) == time for path, time in before.items() if path.split("=")[1][:7] in same)

    again = repair_trips(spark, target, correct).collect()
    assert again and not any(r["rows_added"] or r["rows_removed"] or r["revenue_before"] != r["revenue_after"] for r in again)
    assert _files(target) == after


def test_repair_reads_the_right_trips_twice_and_only_folders_that_differ(spark):
    trips = lambda *rows: spark.createDataFrame([(day and dt.datetime.fromisoformat(day), amount) for day, amount in rows], "pickup_datetime timestamp_ntz, total_amount double")
    target = os.path.join(scratch_path(spark, "repair-test"), "fact")
    incremental_append(spark, trips(("1999-02-03", 9.0), ("2024-01-05", 1.0), ("2024-02-05", 2.0), ("2024-02-05", 2.0), ("2024-03-01", None), (None, 4.0)), target)
    right, seen = trips(("1999-02-03", 8.0), ("2024-01-05", 1.0), ("2024-02-05", 2.0), ("2024-03-01", None), (None, 5.0)), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    before = _files(target)
    report = repair_trips(spark, target, right.mapInArrow(counted, right.schema)).collect()
    assert seen.value == 2 * right.count()
    corrected = {row["pickup_month"]: tuple(row)[1:] for row in report if row["pickup_month"]}
    assert corrected == {
        dt.datetime(1999, 2, 1): (1, 1, 9.0, 8.0), dt.datetime(2024, 1, 1): (0, 0, 1.0, 1.0),
        dt.datetime(2024, 2, 1): (0, 1, 4.0, 2.0), dt.datetime(2024, 3, 1): (0, 0, 0.0, 0.0),
    }
    assert sorted(tuple(row)[1:] for row in report if not row["pickup_month"]) == [(0, 0, 0.0, 5.0), (0, 0, 4.0, 0.0)]  # trips without a time stay as they are
    assert sorted(map(str, read_loaded(spark, target).collect())) == sorted(map(str, right.where("pickup_datetime is not null").union(trips((None, 4.0))).collect()))
    after = _files(target)
    assert {path.split("=")[1][:7] for path in before if path not in after} == {"1999-02", "2024-02"}
