"""Merging customer exports into a stored history. All customers are made up."""

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from riverbed.plans.customer_history import load_export, read_history
from riverbed.session import scratch_path

EXPORT = (
    "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date"
)


def export(spark, *rows):
    """Rows of customer id, first name, marital status and day of 2024."""
    days = [(i, f"K{i}", name, "Doe", status, " F ", day and dt.date(2024, 1, day)) for i, name, status, day in rows]
    return spark.createDataFrame(days, EXPORT)


def versions(spark, path):
    rows = read_history(spark, path).orderBy("cst_id", "version").collect()
    assert all(r["cst_gndr"] == "Female" and r["is_current"] == (r["valid_to"] is None) for r in rows)
    return [
        (r["cst_id"], r["version"], r["cst_firstname"], r["cst_marital_status"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
        for r in rows
    ]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_exports_give_one_history_in_any_order(spark, order):
    exports = [
        export(spark, (1, " Ada", "S", 1), (2, "Bo", None, 2), (None, "x", "S", 1), (3, "No day", "S", None)),
        export(spark, (1, "Ada", "M", 5), (1, "Ada", None, 5), (2, "Bo", " ", 6)),
        export(spark, (1, "Ada", "S", 9), (4, "Di", "M", 9), (4, "Di", "M", 9)),
    ]
    path = scratch_path(spark, "history-test")
    for place in (*order, order[0]):  # one of them comes again
        load_export(spark, path, exports[place], buckets=3)
    assert versions(spark, path) == [
        (1, 1, "Ada", "Single", 1, 5), (1, 2, "Ada", "Married", 5, 9), (1, 3, "Ada", "Single", 9, None),
        (2, 1, "Bo", None, 2, None), (4, 1, "Di", "Married", 9, None),
    ]


def test_a_load_writes_only_the_buckets_of_its_customers(spark):
    path = scratch_path(spark, "history-test")
    load_export(spark, path, export(spark, *((i, "A", "S", 1) for i in range(40))), buckets=4)
    files = lambda: {os.path.join(at, name) for at, _, names in os.walk(os.path.join(path, "rows")) for name in names if name.endswith(".parquet")}
    before = files()
    load_export(spark, path, export(spark, (7, "B", "S", 2)), buckets=4)
    bucket = spark.range(7, 8).select(F.pmod(F.hash("id"), F.lit(4))).first()[0]
    added = files() - before
    assert before <= files() and added and all(f"bucket={bucket}/" in path for path in added)
    assert len(versions(spark, path)) == 41


def test_an_empty_export_changes_nothing(spark):
    path = scratch_path(spark, "history-test")
    load_export(spark, path, export(spark, (None, "A", "S", 1)))
    assert versions(spark, path) == []
