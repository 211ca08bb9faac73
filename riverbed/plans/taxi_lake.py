"""The taxi lake: monthly loads of the trip fact, upkeep of its revenue table, and repairs.

A lake keeps three Parquet tables next to the landed feeds:

* the fact, in folders by pickup month, each row with the month whose load added it;
* monthly zone revenue, in folders by pickup month;
* a journal with a row for each landed month that has been loaded.

The journal is written last. A load that was interrupted goes on from the
journal's state and finds the trips that it had added, so none is added twice.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riverbed.functions.numbers import EXACT, exact_sum
from riverbed.plans.taxi import LOAD_MONTH, fact_trips_from, monthly_zone_revenue, register_feeds
from riverbed.session import scratch_path
from riverbed.sources.lake import append_partitions, replace_partitions, stored_partition_values

ADDED_BY = "added_by"  # the landed month whose load added a fact row
JOURNAL = (
    "year int, month int, rows_landed bigint, rows_appended bigint, fact_rows bigint, "
    f"fact_revenue {EXACT}, latest_pickup timestamp_ntz"
)
REPORT = ["year", "month", "rows_landed", "rows_appended", "fact_rows", "fact_revenue"]


@dataclass(frozen=True)
class TaxiLake:
    """A folder for the lake's tables, and the catalog database and folders of the landed feeds.

    ``feeds`` has the folders of ``yellow_trips`` and ``green_trips``, each with
    ``year=/month=`` folders of Parquet files.
    """

    folder: str
    database: str
    feeds: Mapping[str, str]

    @property
    def fact(self) -> str:
        return os.path.join(self.folder, "fact_trips")

    @property
    def zone_revenue(self) -> str:
        return os.path.join(self.folder, "monthly_zone_revenue")

    @property
    def journal(self) -> str:
        return os.path.join(self.folder, "loaded_months")


def _journal(spark: SparkSession, lake: TaxiLake) -> list:
    """The journal's rows, one for each loaded month, in the order of loading."""
    if not stored_partition_values(spark, lake.journal, ["year"]):
        return []
    return spark.read.schema(JOURNAL).parquet(lake.journal).orderBy("fact_rows", "year", "month").collect()


def pending_months(spark: SparkSession, lake: TaxiLake) -> list[tuple[int, int]]:
    """Months landed in either feed that the journal doesn't hold, oldest first."""
    landed = {
        (int(year), int(month))
        for folder in lake.feeds.values()
        for year, month in stored_partition_values(spark, folder, ["year", "month"])
    }
    return sorted(landed - {(row["year"], row["month"]) for row in _journal(spark, lake)})


def _in_months(months: Sequence[tuple[int, int]]) -> Column:
    """Whether a row landed in one of ``months``; literal, so that other folders aren't read."""
    return reduce(Column.__or__, ((F.col("year") == year) & (F.col("month") == month) for year, month in months))


def _landed_rows(spark: SparkSession, lake: TaxiLake, months: Sequence[tuple[int, int]]) -> dict[tuple[int, int], int]:
    counts = [spark.table(f"`{lake.database}`.`{name}`").where(_in_months(months)).select("year", "month") for name in lake.feeds]
    rows = reduce(DataFrame.union, counts).groupBy("year", "month").count().collect()
    return {(row["year"], row["month"]): row["count"] for row in rows}


def _append_trips(spark: SparkSession, lake: TaxiLake, zones: DataFrame, month: tuple[int, int], latest) -> DataFrame:
    """Append the trips landed up to ``month`` and picked up from ``latest`` on, unless an interrupted run did so; returns them."""
    until = (F.col("year") < month[0]) | ((F.col("year") == month[0]) & (F.col("month") <= month[1]))
    feeds = (spark.table(f"`{lake.database}`.`{name}`").where(until) for name in ("yellow_trips", "green_trips"))
    trips, label = fact_trips_from(*feeds, zones), f"{month[0]}-{month[1]:02d}"
    added = F.col(ADDED_BY) == label
    if latest is not None:
        trips = trips.where(F.col("pickup_datetime") >= F.lit(latest))
        added &= F.col(LOAD_MONTH) >= f"{latest:%Y-%m}"  # older folders needn't be read
    trips = trips.withColumns({ADDED_BY: F.lit(label), LOAD_MONTH: pickup_month()})
    fact = lambda: spark.read.schema(trips.schema).parquet(lake.fact).where(added)
    if not stored_partition_values(spark, lake.fact, [LOAD_MONTH]) or fact().isEmpty():
        append_partitions(trips, lake.fact, [LOAD_MONTH])
    return fact()


def pickup_month() -> Column:
    """The folder of a fact row, as ``yyyy-MM``."""
    return F.date_format("pickup_datetime", "yyyy-MM")


def refresh_zone_revenue(spark: SparkSession, lake: TaxiLake, months: Sequence[str]) -> None:
    """Compute the revenue of the given pickup months (``yyyy-MM``) again; other months' files stay as they are."""
    if months:
        revenue = monthly_zone_revenue(spark.read.parquet(lake.fact).where(F.col(LOAD_MONTH).isin(*months)))
        revenue = revenue.withColumn(LOAD_MONTH, F.date_format("revenue_month", "yyyy-MM"))
        replace_partitions(revenue, lake.zone_revenue, [LOAD_MONTH])


def _load(spark: SparkSession, lake: TaxiLake, zones: DataFrame, steps: Sequence[Sequence[tuple[int, int]]]) -> DataFrame:
    """Load groups of months one after the other and report every month."""
    done = _journal(spark, lake)
    rows, revenue = (done[-1]["fact_rows"], done[-1]["fact_revenue"]) if done else (0, Decimal(0))
    latest = max((row["latest_pickup"] for row in done if row["latest_pickup"]), default=None)
    landed = _landed_rows(spark, lake, [month for months in steps for month in months]) if steps else {}
    report = []
    for months in steps:
        added = _append_trips(spark, lake, zones, months[-1], latest)
        by_month = added.groupBy(LOAD_MONTH).agg(
            F.count("*").alias("trips"), F.sum(F.col("total_amount").cast(EXACT)).alias("revenue"), F.max("pickup_datetime").alias("latest")
        ).collect()
        refresh_zone_revenue(spark, lake, [row[LOAD_MONTH] for row in by_month])
        new = sum(row["trips"] for row in by_month)
        rows, revenue = rows + new, revenue + sum(row["revenue"] or 0 for row in by_month)
        latest = max((row["latest"] for row in by_month), default=latest)
        loaded = [(*month, landed[month], new if month == months[-1] else 0, rows, revenue, latest) for month in months]
        spark.createDataFrame(loaded, JOURNAL).coalesce(1).write.mode("append").partitionBy("year").parquet(lake.journal)
        report += loaded
    return spark.createDataFrame(report, JOURNAL).select(*REPORT[:-1], F.col("fact_revenue").cast("double").alias("fact_revenue"))


def backfill_trips(spark: SparkSession, lake: TaxiLake, zones: DataFrame) -> DataFrame:
    """Load all months landed so far at once, as the start of monthly refreshes. Reports as they do."""
    register_feeds(spark, lake.database, lake.feeds)
    months = pending_months(spark, lake)
    return _load(spark, lake, zones, [months] if months else [])


def refresh_trips(spark: SparkSession, lake: TaxiLake, zones: DataFrame) -> DataFrame:
    """Load every newly landed month and report it: the job to run once a month.

    New month folders are registered in the catalog. Each month then appends
    the trips picked up at or after the fact's latest pickup, so trips at that
    very time come again and older late trips stay out until a repair. Rows
    stored before are never written again. Revenue is computed again for the
    pickup months that got trips. Without a new month nothing is written and
    no row returned.
    """
    register_feeds(spark, lake.database, lake.feeds)
    return _load(spark, lake, zones, [[month] for month in pending_months(spark, lake)])


def _folder(month: dt.datetime) -> str:
    """The value of :func:`pickup_month` for the trips of a month."""
    return month.isoformat()[:7]


def _in_folders(months: Iterable[dt.datetime]) -> Column:
    """Whether a row is in the folder of one of ``months``; literal, so that other folders aren't read."""
    return F.col(LOAD_MONTH).isin(*map(_folder, months))


def _by_pickup_month(trips: DataFrame, side: str) -> DataFrame:
    """Revenue of each pickup month, and a count and a sum of row hashes that tell whether two tables differ there."""
    return trips.groupBy(F.date_trunc("month", "pickup_datetime").cast("timestamp_ntz").alias("pickup_month")).agg(
        exact_sum(F.col("total_amount")).alias(f"revenue_{side}"),
        F.struct(F.count("*"), F.sum(F.xxhash64(*trips.columns).cast("decimal(38, 0)"))).alias(f"rows_{side}"),
    )


def repair_trips(spark: SparkSession, target: str, correct: DataFrame, added_by: str | None = None) -> DataFrame:
    """Make a stored fact equal to ``correct``, and report every pickup month.

    ``target`` is a Parquet table in folders by pickup month, as monthly
    refreshes and incremental appends leave it. Months are compared by a sum
    of row hashes first, which moves no rows. For months that differ, the right
    rows are kept in the shared checkpoint folder, by month. There rows are
    compared on all columns, nulls being equal and copies counting, and those
    months alone are written again; ``added_by`` fills the column of that name
    that refreshed facts have. Returns ``pickup_month``, ``rows_added``,
    ``rows_removed``, ``revenue_before`` and ``revenue_after``. Another run
    reports no difference and writes nothing.
    """
    schema = StructType([*correct.schema.fields, StructField(LOAD_MONTH, StringType())])
    stored = spark.read.schema(schema).parquet(target)
    before, after = _by_pickup_month(stored.drop(LOAD_MONTH), "before"), _by_pickup_month(correct, "after")
    months = before.join(after, "pickup_month", "full").collect()
    differing = [row["pickup_month"] for row in months if row["pickup_month"] and row["rows_before"] != row["rows_after"]]
    changed = {}
    if differing:
        kept, differs = scratch_path(spark, "right-trips"), _in_folders(differing)
        append_partitions(correct.withColumn(LOAD_MONTH, pickup_month()).where(differs), kept, [LOAD_MONTH])
        right = spark.read.schema(schema).parquet(kept)
        changed = _differences(stored.where(differs).drop(LOAD_MONTH), right.drop(LOAD_MONTH), differing)
    if changed:
        rewritten = right.where(_in_folders(changed))
        if added_by is not None:
            rewritten = rewritten.withColumn(ADDED_BY, F.lit(added_by))
        replace_partitions(rewritten, target, [LOAD_MONTH])
    for row in months:
        if row["rows_after"] is None and row["pickup_month"] in changed:  # no trip is left to replace the folder's files
            folder = os.path.join(target, f"{LOAD_MONTH}={_folder(row['pickup_month'])}")
            spark.createDataFrame([], rewritten.drop(LOAD_MONTH).schema).write.mode("overwrite").parquet(folder)
    report = [
        (row["pickup_month"], *changed.get(row["pickup_month"], (0, 0)), row["revenue_before"] or 0.0, row["revenue_after"] or 0.0)
        for row in months
    ]
    return spark.createDataFrame(
        report, "pickup_month timestamp_ntz, rows_added bigint, rows_removed bigint, revenue_before double, revenue_after double"
    )


def _differences(stored: DataFrame, correct: DataFrame, months: Sequence) -> dict:
    """Rows to add and to remove in each of ``months`` that really differs."""
    month = F.date_trunc("month", "pickup_datetime").cast("timestamp_ntz")
    sides = stored.withColumn("_surplus", F.lit(-1)).union(correct.withColumn("_surplus", F.lit(1)))
    surplus = sides.where(month.isin(*months)).groupBy(*correct.columns).agg(F.sum("_surplus").alias("_surplus"))
    counts = surplus.where("_surplus <> 0").groupBy(month.alias("pickup_month")).agg(
        F.sum(F.greatest("_surplus", F.lit(0))), F.sum(F.greatest(-F.col("_surplus"), F.lit(0)))
    )
    return {row[0]: (row[1], row[2]) for row in counts.collect()}
