"""Active customers of any period, from a small summary of the sales fact.

For each month the summary holds bitmaps with a bit for every customer key.
Bitmaps of several months are combined bit by bit, so a customer counts once
in a quarter or year however often they order. That is exact, and reads some
kilobytes a month for tens of thousands of customers in place of the order lines.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.plans.sales import Star
from riverbed.session import scratch_path
from riverbed.sources.lake import replace_partitions

PERIODS = {"month": 1, "quarter": 3, "year": 12}
SUMMARY = "bucket bigint, customers binary, order_month date"


def store_monthly_customers(fact: DataFrame, path: str) -> None:
    """Write the summary of the months in ``fact``, in a folder for each month; other months stay as they are.

    ``fact`` needs ``order_date`` and the gap-free ``customer_key``; rows that
    lack either don't count. Keys have to stay the same between calls, so a
    renumbered dimension needs a new summary.
    """
    bitmaps = fact.dropna(subset=["order_date", "customer_key"]).groupBy(
        F.trunc("order_date", "month").alias("order_month"), F.bitmap_bucket_number("customer_key").alias("bucket")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("customer_key")).alias("customers"))
    replace_partitions(bitmaps, path, ["order_month"])


def read_monthly_customers(spark: SparkSession, path: str) -> DataFrame:
    """The stored summary."""
    return spark.read.schema(SUMMARY).parquet(path)


def distinct_customers(summary: DataFrame, first: dt.date, last: dt.date) -> int:
    """Customers who ordered in the months from ``first`` to ``last``."""
    months = summary.where(F.col("order_month").between(first, last))
    active = months.groupBy("bucket").agg(F.bitmap_count(F.bitmap_or_agg("customers")).alias("active"))
    return active.agg(F.coalesce(F.sum("active"), F.lit(0))).first()[0]


def active_customers(summary: DataFrame) -> DataFrame:
    """Active, new and retained customers of every month, quarter and year with orders.

    New ones were never active before the period; retained ones were also
    active in the calendar period just before. Windows run over the periods of
    one bitmap bucket, which covers some 32,000 customers.
    """
    reports = []
    for period, months in PERIODS.items():
        bits = summary.groupBy("bucket", F.date_trunc(period, "order_month").cast("date").alias("period_start")).agg(
            F.bitmap_or_agg("customers").alias("customers")
        )
        by_time = Window.partitionBy("bucket").orderBy("period_start")
        seen = lambda first, last: F.bitmap_count(F.bitmap_or_agg("customers").over(by_time.rowsBetween(first, last)))
        active, before = F.bitmap_count("customers"), F.lag("period_start").over(by_time)
        adjoining = F.coalesce(before == F.add_months("period_start", -months), F.lit(False))
        counts = bits.select(
            "period_start", active.alias("active"),
            (seen(Window.unboundedPreceding, 0) - seen(Window.unboundedPreceding, -1)).alias("new"),
            # Those in both periods are the ones that the two counts have too many.
            F.when(adjoining, active + seen(-1, -1) - seen(-1, 0)).otherwise(0).alias("retained"),
        )
        reports.append(counts.groupBy(F.lit(period).alias("period"), "period_start").agg(
            *(F.sum(name).alias(f"{name}_customers") for name in ("active", "new", "retained"))
        ))
    return reduce(DataFrame.union, reports)


def active_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact active, new and retained customers of all periods, from the stored summary."""
    path = scratch_path(spark, "monthly-customers")
    store_monthly_customers(Star(spark, root).fact(keys=["customer_key"]), path)
    return active_customers(read_monthly_customers(spark, path))
