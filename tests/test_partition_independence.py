"""Results do not depend on how many shuffle partitions a session uses."""

import pytest

from riverbed.compare import normalize_rows
from riverbed.registry import JOBS

CASES = [
    "taxi_stage_green",
    "sales_clean_products",
    "sales_dim_customers",
    "sales_orders_wide",
    "longest_top_streak",
    "top_names_per_year",
    "bike_peak_hours_weather",
    "station_total_docks",
]


def _run(spark, folder, name, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return normalize_rows(tuple(r) for r in JOBS[name](spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("name", CASES)
def test_same_rows_for_any_partition_count(spark, odd_dir, name):
    assert _run(spark, odd_dir, name, 3) == _run(spark, odd_dir, name, 11)
