"""Taxi trips: staging, zone lookup, trip fact, monthly revenue, tests and loads.

Two feeds (yellow ``tpep_`` and green ``lpep_``) are deduplicated per vendor
and pickup time, brought to one 21-column layout, tagged by service, joined
twice to the zone lookup and rolled up per zone, month and service.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.codes import payment_description
from riverbed.functions.dates import epoch_micros
from riverbed.functions.ids import hash_key, timestamp_text
from riverbed.functions.numbers import exact_avg, exact_sum
from riverbed.operators.keys import bounded_broadcast, least_row_per_key
from riverbed.operators.quality import not_accepted, rule_counts
from riverbed.sources.files import read_csv_typed, rebalance
from riverbed.sources.lake import (
    declare_external_table,
    ensure_database,
    partition_row_counts,
    register_partitions,
    schema_ddl,
    stored_partition_values,
)
from riverbed.sources.tables import read_table

YELLOW = "tpep"
GREEN = "lpep"
SERVICES = {"Yellow": ("yellow_trips", YELLOW), "Green": ("green_trips", GREEN)}

# The zone lookup is a fixed code table; this bounds what may be broadcast.
ZONE_BROADCAST_ROWS = 100_000

STAGED_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description",
]

MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount",
]


def stage_trips(raw: DataFrame, prefix: str) -> DataFrame:
    """Stage one feed into the common layout.

    Rows without a vendor are dropped; one row survives per vendor and pickup
    time (the least by the remaining raw columns, nulls lowest). Trip type is
    1 and the e-hail fee 0 for every row, a null payment type becomes 0 and
    the payment label comes from the raw code.
    """
    pickup, dropoff = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
    present = raw.where(F.col("vendorid").isNotNull())
    unique = least_row_per_key(present, ["vendorid", pickup])
    return unique.select(
        hash_key(F.col("vendorid").cast("string"), timestamp_text(F.col(pickup))).alias("tripid"),
        F.col("vendorid").cast("int").alias("vendorid"),
        F.col("ratecodeid").try_cast("int").alias("ratecodeid"),
        F.col("pulocationid").try_cast("int").alias("pickup_locationid"),
        F.col("dolocationid").try_cast("int").alias("dropoff_locationid"),
        F.col(pickup).cast("timestamp_ntz").alias("pickup_datetime"),
        F.col(dropoff).cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        F.col("passenger_count").try_cast("int").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.lit(1).alias("trip_type"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("extra").cast("double").alias("extra"),
        F.col("mta_tax").cast("double").alias("mta_tax"),
        F.col("tip_amount").cast("double").alias("tip_amount"),
        F.col("tolls_amount").cast("double").alias("tolls_amount"),
        F.lit(0.0).alias("ehail_fee"),
        F.col("improvement_surcharge").cast("double").alias("improvement_surcharge"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.coalesce(F.col("payment_type").try_cast("int"), F.lit(0)).alias("payment_type"),
        payment_description(F.col("payment_type")).alias("payment_type_description"),
    )


def preview(df: DataFrame, key: str, test_run: bool = False, n: int = 15) -> DataFrame:
    """On a test run, only the first ``n`` rows by ``key``; otherwise every row."""
    return df.orderBy(key).limit(n) if test_run else df


def clean_zones(zones: DataFrame) -> DataFrame:
    """Drop zones without a borough (null or ``N/A``); ``Boro`` service zones become ``Green``."""
    return zones.where(F.col("borough").isNotNull() & (F.col("borough") != "N/A")).select(
        F.col("locationid").cast("int").alias("locationid"),
        "borough",
        "zone",
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def fact_trips(staged: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Union the staged feeds with a service label and attach pickup and drop-off zones.

    The zone lookup is broadcast behind a row-count bound; trips whose
    either zone is unknown drop out of the inner joins.
    """
    union = None
    for service, frame in staged.items():
        tagged = frame.withColumn("service_type", F.lit(service))
        union = tagged if union is None else union.unionByName(tagged)
    lookup = bounded_broadcast(zones.select("locationid", "borough", "zone"), ZONE_BROADCAST_ROWS)
    pu = lookup.select(
        F.col("locationid").alias("_pu_id"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone").alias("pickup_zone"),
    )
    do = lookup.select(
        F.col("locationid").alias("_do_id"),
        F.col("borough").alias("dropoff_borough"),
        F.col("zone").alias("dropoff_zone"),
    )
    joined = union.join(pu, F.col("pickup_locationid") == F.col("_pu_id")).join(
        do, F.col("dropoff_locationid") == F.col("_do_id")
    )
    return joined.select(
        "tripid", "vendorid", "service_type", "ratecodeid",
        "pickup_locationid", "pickup_borough", "pickup_zone",
        "dropoff_locationid", "dropoff_borough", "dropoff_zone",
        "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
        "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
        "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
        "payment_type", "payment_type_description",
    )


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Per pickup zone, pickup month and service: money sums, trip count, mean passengers and distance."""
    aggs = [exact_sum(F.col(c)).alias(f"revenue_monthly_{'fare' if c == 'fare_amount' else c}") for c in MONEY_COLUMNS]
    return fact.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        F.date_trunc("month", F.col("pickup_datetime")).cast("timestamp_ntz").alias("revenue_month"),
        "service_type",
    ).agg(
        *aggs,
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        exact_avg(F.col("trip_distance")).alias("avg_monthly_trip_distance"),
    )


def staging_tests(staged: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Declared tests on staged feeds: zone relationships and accepted payment codes.

    ``staged`` maps a model name to its staged rows. Each model is checked in
    one pass: the zone ids are a broadcast lookup flagged per row, then every
    rule is a ``count_if``. Only green drop-off relationships are errors.
    """
    ids = bounded_broadcast(
        zones.select(F.col("locationid").cast("int").alias("_zone_id")).distinct(), ZONE_BROADCAST_ROWS
    )
    reports = []
    for model, frame in staged.items():
        flagged = (
            frame.join(ids.withColumnRenamed("_zone_id", "_pu_zone"), F.col("pickup_locationid") == F.col("_pu_zone"), "left")
            .join(ids.withColumnRenamed("_zone_id", "_do_zone"), F.col("dropoff_locationid") == F.col("_do_zone"), "left")
        )
        rules = [
            ("relationships", "pickup_locationid", F.col("pickup_locationid").isNotNull() & F.col("_pu_zone").isNull()),
            ("relationships", "dropoff_locationid", F.col("dropoff_locationid").isNotNull() & F.col("_do_zone").isNull()),
            ("accepted_values", "payment_type", not_accepted("payment_type", range(0, 7))),
        ]
        report = rule_counts(flagged, rules)
        is_error = (F.lit(model) == "stg_green_trips") & (F.col("column_name") == "dropoff_locationid")
        severity = F.when(is_error, F.lit("error")).otherwise(F.lit("warn"))
        reports.append(
            report.select(
                F.lit(model).alias("model"), "test", "column_name", severity.alias("severity"), "failures",
                F.when(F.col("failures") == 0, F.lit("pass")).otherwise(severity).alias("status"),
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def previous_month(as_of: dt.date) -> tuple[int, int]:
    """The calendar month before ``as_of``; January's predecessor is December of the previous year."""
    first = as_of.replace(day=1)
    prev = first - dt.timedelta(days=1)
    return prev.year, prev.month


def load_window(df: DataFrame, as_of: dt.date, mode: str = "previous_month", start_year: int = 2020) -> DataFrame:
    """Rows of the load window, selected by landing ``year``/``month`` with literal bounds.

    Literal predicates reach the Parquet scan and prune ``year=/month=`` folders.
    ``previous_month``: the calendar month before ``as_of``; ``since``: every
    month from ``start_year`` on; ``year_to_date``: the months of ``as_of``'s
    year up to two months before it (none in January and February).
    """
    if mode == "previous_month":
        y, m = previous_month(as_of)
        return df.where((F.col("year") == y) & (F.col("month") == m))
    if mode == "since":
        return df.where(F.col("year") >= start_year)
    if mode == "year_to_date":
        return df.where((F.col("year") == as_of.year) & (F.col("month") <= as_of.month - 2))
    raise ValueError(f"unknown load window mode: {mode}")


# ---------------------------------------------------------------- jobs


def _staged(spark: SparkSession, root: str, service: str) -> DataFrame:
    table, prefix = SERVICES[service]
    return stage_trips(read_table(spark, root, table), prefix)


def staged_yellow_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged yellow feed in the common 21-column layout."""
    return _staged(spark, root, "Yellow")


def staged_green_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged green feed in the common 21-column layout."""
    return _staged(spark, root, "Green")


def zones_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned zone lookup."""
    return clean_zones(read_table(spark, root, "taxi_zones"))


def fact_trips_from(yellow: DataFrame, green: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip fact from raw yellow and green feeds and the raw zone lookup."""
    staged = {"Green": stage_trips(green, GREEN), "Yellow": stage_trips(yellow, YELLOW)}
    return fact_trips(staged, clean_zones(zones))


def fact_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Trip fact over both feeds with pickup and drop-off zones."""
    return fact_trips_from(
        read_table(spark, root, "yellow_trips"),
        read_table(spark, root, "green_trips"),
        read_table(spark, root, "taxi_zones"),
    )


def monthly_zone_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per pickup zone and service."""
    return monthly_zone_revenue(fact_trips_job(spark, root))


def staging_tests_job(spark: SparkSession, root: str) -> DataFrame:
    """Declared data tests of both staged feeds against the raw zone lookup."""
    staged = {"stg_green_trips": _staged(spark, root, "Green"), "stg_yellow_trips": _staged(spark, root, "Yellow")}
    return staging_tests(staged, read_table(spark, root, "taxi_zones"))


def previous_month_window_job(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 7, 15)) -> DataFrame:
    """Yellow rows landed in the month before ``as_of``."""
    rows = read_table(spark, root, "yellow_trips")
    return load_window(rows, as_of).select("vendorid", "tpep_pickup_datetime", "total_amount", "year", "month")


# ---------------------------------------------------------------- loads and catalog


# Partition column of incrementally loaded facts: the month of the high-water-mark column.
LOAD_MONTH = "load_month"


def incremental_append(
    spark: SparkSession,
    source: DataFrame,
    target: str,
    ts: str = "pickup_datetime",
    unique_key: list[str] | None = None,
) -> None:
    """Append to the Parquet table at ``target`` the source rows at or after its latest ``ts``.

    The target is partitioned by the month of ``ts`` (``load_month``), so its
    high-water mark is read from the newest month folder alone. An absent or
    empty target loads everything. The mark is applied as a literal, so the
    filter reaches the source scan. Rows equal to the mark load again (the
    mark is inclusive); with ``unique_key`` rows whose key is already in the
    target are skipped. Earlier rows are never rewritten.
    """
    rows = source
    months = stored_partition_values(spark, target, [LOAD_MONTH])
    if months:
        newest = months[-1][0]
        existing = spark.read.parquet(target)
        high = existing.where(F.col(LOAD_MONTH) == newest).agg(F.max(ts)).collect()[0][0]
        if high is not None:
            rows = rows.where(F.col(ts) >= F.lit(high))
        if unique_key:
            rows = rows.join(existing.select(*unique_key).distinct(), unique_key, "left_anti")
    month = F.date_format(F.col(ts), "yyyy-MM")
    rows.withColumn(LOAD_MONTH, month).write.mode("append").partitionBy(LOAD_MONTH).parquet(target)


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """An incrementally loaded table without its load partition column."""
    return spark.read.parquet(target).drop(LOAD_MONTH)


def register_feeds(spark: SparkSession, database: str, feeds: Mapping[str, str]) -> None:
    """Declare a partitioned table per landed feed and add its new partitions; what is there stays.

    ``feeds`` maps a table name to the folder holding its ``year=/month=`` Parquet files.
    """
    ensure_database(spark, database)
    for name, location in feeds.items():
        table = f"`{database}`.`{name}`"
        declare_external_table(spark, table, location, schema_ddl(spark.read.parquet(location)), ["year", "month"])
        register_partitions(spark, table)


def catalog_feeds(spark: SparkSession, database: str, feeds: Mapping[str, str]) -> DataFrame:
    """Register landed feeds (:func:`register_feeds`) and count the rows of every visible (table, year, month) partition."""
    register_feeds(spark, database, feeds)
    return reduce(DataFrame.unionByName, (partition_row_counts(spark, f"`{database}`.`{name}`", name) for name in feeds))


def fhv_base_ids(trips: DataFrame) -> DataFrame:
    """For-hire trips with their dispatching base numbers encoded as short ids."""
    from riverbed.functions.ids import encode_base_id

    return trips.select(
        "dispatching_base_num",
        encode_base_id(F.col("dispatching_base_num")).alias("base_id"),
        "pickup_datetime",
        "dropoff_datetime",
        "PULocationID",
        "DOLocationID",
    )


def payment_mix(fact: DataFrame) -> DataFrame:
    """Per pickup month, service and payment label: trips, revenue and the tip share of fares.

    A missing label (code 0 or unknown) is reported as ``Not recorded``.
    """
    label = F.coalesce(F.col("payment_type_description"), F.lit("Not recorded"))
    mix = fact.groupBy(
        F.date_trunc("month", F.col("pickup_datetime")).cast("timestamp_ntz").alias("pickup_month"),
        "service_type",
        label.alias("payment_label"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum(F.col("total_amount")).alias("revenue"),
        F.sum(F.col("tip_amount").try_cast("decimal(38, 10)")).alias("_tips"),
        F.sum(F.col("fare_amount").try_cast("decimal(38, 10)")).alias("_fares"),
    )
    return mix.select(
        "pickup_month", "service_type", "payment_label", "trips", "revenue",
        F.try_divide(F.col("_tips").cast("double"), F.col("_fares").cast("double")).alias("tip_share"),
    )


def payment_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Payment mix of the trip fact per month and service."""
    return payment_mix(fact_trips_job(spark, root))


def service_share(fact: DataFrame, hired: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips of every service per pickup zone and month, and their share of all trips there.

    ``hired`` holds for-hire trips; exact copies count once, and trips from or
    to an unknown zone drop out, as they do in the fact.
    """
    names = zones.groupBy("locationid").agg(F.min("zone").alias("pickup_zone"))
    known = bounded_broadcast(names.select("locationid"), ZONE_BROADCAST_ROWS)
    trips = hired.distinct()
    for column in ("pulocationid", "dolocationid"):
        trips = trips.join(known.withColumnRenamed("locationid", column), column, "left_semi")
    hired_rows = trips.select(F.col("pulocationid").alias("pickup_locationid"), "pickup_datetime", F.lit("For-hire").alias("service_type"))
    rows = fact.select("pickup_locationid", "pickup_datetime", "service_type").unionByName(hired_rows)
    month = F.date_trunc("month", F.col("pickup_datetime")).cast("timestamp_ntz").alias("trip_month")
    counts = rows.groupBy("pickup_locationid", month, "service_type").agg(F.count(F.lit(1)).alias("trip_count"))
    everyone = F.sum("trip_count").over(Window.partitionBy("pickup_locationid", "trip_month"))
    shares = counts.withColumn("share", F.col("trip_count") / everyone)
    named = shares.join(names.withColumnRenamed("locationid", "pickup_locationid"), "pickup_locationid")
    return named.select("pickup_locationid", "pickup_zone", "trip_month", "service_type", "trip_count", "share")


def service_share_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of yellow, green and for-hire trips per pickup zone and month."""
    return service_share(fact_trips_job(spark, root), read_table(spark, root, "fhv_trips"), zones_job(spark, root))


def route_times(fact: DataFrame) -> DataFrame:
    """Trips, median travel time and the time within which nine of ten trips end, per pair of zones.

    Trips that do not end after their start are left out. Both times are exact:
    trips are counted by route and second first, so however busy a route is,
    what is sorted is its distinct travel times.
    """
    route = ["pickup_locationid", "dropoff_locationid"]
    seconds = F.floor((epoch_micros(F.col("dropoff_datetime")) - epoch_micros(F.col("pickup_datetime"))) / 1_000_000)
    ended = fact.where("dropoff_datetime > pickup_datetime").select(*route, seconds.cast("bigint").alias("seconds"))
    counts = ended.groupBy(*route, "seconds").agg(F.count(F.lit(1)).alias("trips"))
    by_route = Window.partitionBy(*route)
    upto = F.sum("trips").over(by_route.orderBy("seconds"))
    placed = counts.withColumn("upto", upto).withColumn("all_trips", F.sum("trips").over(by_route))
    return placed.groupBy(*route).agg(
        F.sum("trips").alias("trip_count"),
        F.min(F.when(F.col("upto") * 2 >= F.col("all_trips"), F.col("seconds"))).alias("typical_seconds"),
        F.min(F.when(F.col("upto") * 10 >= F.col("all_trips") * 9, F.col("seconds"))).alias("slow_seconds"),
    )


def route_times_job(spark: SparkSession, root: str) -> DataFrame:
    """Typical and slow travel times between taxi zones."""
    return route_times(fact_trips_job(spark, root))


HIRE_TRIP_COLUMNS = (
    "hvfhs_license_num string, dispatching_base_num string, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, SR_Flag string"
)


def load_hire_trips(spark: SparkSession, folder: str, target: str, partitions: int = 24) -> DataFrame:
    """Read monthly gzipped CSV files under ``year=/month=`` folders and store them as Parquet by month.

    A gzip file is read by one task, so its rows are spread over ``partitions``
    tasks before they are written. Cells that are empty or don't fit the
    declared type become null; their rows stay.
    """
    trips = rebalance(read_csv_typed(spark, folder, f"{HIRE_TRIP_COLUMNS}, year int, month int"), partitions)
    texts = {name: F.nullif(F.col(name), F.lit("")) for name, kind in trips.dtypes if kind == "string"}
    trips.withColumns(texts).write.partitionBy("year", "month").parquet(target)
    return spark.read.schema(trips.schema).parquet(target).select(*trips.columns)
