"""Customer history: every state of a customer with its period of validity.

CRM exports are merged into a stored history one by one. A version is a run of
equal states; it keeps the days on which an export showed it, so an export that
comes late, or again, is merged as if all had been loaded in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.plans.sales import customer_attributes
from riverbed.streaming.sinks import next_batch, read_bucketed, write_bucketed_version

STATE = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
VERSION_COLUMNS = ["cst_id", "version", *STATE, "valid_from", "valid_to", "is_current"]
STORED = (
    "cst_id bigint, version int, " + ", ".join(f"{name} string" for name in STATE)
    + ", valid_from date, valid_to date, is_current boolean, seen_on array<date>"
)
BUCKETS = 16


def customer_states(export: DataFrame) -> DataFrame:
    """The states that an export shows: a customer's attributes from a day on. Rows without id or day drop out."""
    rows = customer_attributes(export).withColumnRenamed("cst_create_date", "day")
    return rows.where("cst_id is not null and day is not null").select("cst_id", "day", *STATE)


def merge_states(history: DataFrame, states: DataFrame) -> DataFrame:
    """The history with new states merged in: changed versions are closed, and the next ones opened.

    Of several states of one customer and day the least holds, nulls last.
    States that are already known change nothing.
    """
    known = history.select("cst_id", F.explode("seen_on").alias("day"), *STATE)
    ordered = F.struct(*(part for name in STATE for part in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))))
    days = known.unionByName(states).groupBy("cst_id", "day").agg(F.min(ordered).alias("state"))
    by_day = Window.partitionBy("cst_id").orderBy("day")
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(by_day))
    numbered = days.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(by_day).cast("int"))
    versions = numbered.groupBy("cst_id", "version").agg(
        F.first("state").alias("state"), F.min("day").alias("valid_from"), F.sort_array(F.collect_list("day")).alias("seen_on")
    )
    following = F.lead("valid_from").over(Window.partitionBy("cst_id").orderBy("version"))
    return versions.withColumn("valid_to", following).select(
        "cst_id", "version", *(F.col("state")[name].alias(name) for name in STATE),
        "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "seen_on",
    )


def load_export(spark: SparkSession, path: str, export: DataFrame, buckets: int = BUCKETS) -> None:
    """Merge one export into the history stored under ``path``.

    Customers are stored in ``buckets``, which must stay the same for a table;
    only those with customers of the export are written again. A load that is
    interrupted leaves the history as it was and can be repeated.
    """
    bucket = F.pmod(F.hash("cst_id"), F.lit(buckets))
    write_bucketed_version(customer_states(export), next_batch(spark, path), path, STORED, bucket, merge_states)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions of all customers, with their periods of validity."""
    return read_bucketed(spark, path, STORED).select(*VERSION_COLUMNS)
