"""Bike share: trip cleaning, hourly weather, trip facts, usage reports and data tests.

Trips are cleaned per landing month and written as year/month partitions;
weather payloads are flattened to one row per hour and joined to trips on
the start hour; reports aggregate the facts.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.codes import WEEKDAYS, rider_type, weekday_name
from riverbed.functions.dates import epoch_seconds, hour_start
from riverbed.functions.numbers import exact_avg
from riverbed.operators.asof import join_latest
from riverbed.operators.clean import drop_columns, drop_incomplete, normalize_column_names
from riverbed.operators.extract import flatten_hourly_weather, parse_archive_listing
from riverbed.operators.keys import bounded_broadcast, top_k_per_group
from riverbed.operators.quality import not_accepted, not_null, rule_counts
from riverbed.sources.tables import read_table

# Legacy trip-file headers (lower-cased, spaces as _) and their current names.
LEGACY_ALIASES = {
    "starttime": "started_at",
    "start_time": "started_at",
    "stoptime": "ended_at",
    "stop_time": "ended_at",
    "start_station_latitude": "start_lat",
    "start_station_longitude": "start_lng",
    "end_station_latitude": "end_lat",
    "end_station_longitude": "end_lng",
    "usertype": "member_casual",
    "user_type": "member_casual",
}
# Columns of particular eras that the clean layout does not keep.
LEGACY_ONLY = ["ride_id", "bike_id", "bikeid", "birth_year", "gender", "tripduration"]

TRIP_LAYOUT = [
    ("rideable_type", "string"), ("started_at", "timestamp_ntz"), ("ended_at", "timestamp_ntz"),
    ("start_station_name", "string"), ("start_station_id", "string"), ("end_station_name", "string"),
    ("end_station_id", "string"), ("start_lat", "double"), ("start_lng", "double"),
    ("end_lat", "double"), ("end_lng", "double"), ("member_casual", "string"),
    ("year", "int"), ("month", "int"),
]
REQUIRED = ["started_at", "ended_at", "start_station_name", "start_lat", "start_lng", "end_lat", "end_lng"]
CLEAN_COLUMNS = [c for c, _ in TRIP_LAYOUT[:12]] + ["trip_duration", "year", "month"]

# Hourly weather has one row per hour of the covered years; this bounds what may be broadcast.
WEATHER_BROADCAST_ROWS = 2_000_000


def unify_layout(df: DataFrame) -> DataFrame:
    """Rename legacy headers, drop era-only columns and give the current typed layout.

    Missing columns become nulls, so frames of different eras union by name.
    """
    named = drop_columns(normalize_column_names(df, LEGACY_ALIASES), LEGACY_ONLY)
    cols = []
    for name, kind in TRIP_LAYOUT:
        if name in named.columns:
            cols.append(F.col(name).try_cast(kind).alias(name) if kind != "string" else F.col(name).cast("string").alias(name))
        else:
            cols.append(F.lit(None).cast(kind).alias(name))
    return named.select(*cols)


def clean_trips(raw: DataFrame, min_seconds: int = 60) -> DataFrame:
    """Cleaned trips: complete, longer than ``min_seconds``, not round trips, normalised rider type.

    ``trip_duration`` is the difference of the two times in whole seconds,
    each truncated to the second. Rows with a null station id on either end
    also drop. Repeated trips stay.
    """
    trips = unify_layout(raw)
    complete = drop_incomplete(trips, REQUIRED)
    with_duration = complete.withColumn(
        "trip_duration", (epoch_seconds(F.col("ended_at")) - epoch_seconds(F.col("started_at"))).cast("bigint")
    )
    kept = with_duration.where(
        (F.col("trip_duration") > min_seconds) & (F.col("start_station_id") != F.col("end_station_id"))
    )
    return kept.withColumn("member_casual", rider_type(F.col("member_casual"))).select(*CLEAN_COLUMNS)


def weather_hourly(messages: DataFrame) -> DataFrame:
    """Hourly weather rows from the landed yearly weather payloads."""
    return flatten_hourly_weather(messages.where(F.col("source") == "weather_archive"))


def stage_bike_trips(trips: DataFrame) -> DataFrame:
    """Cleaned trips with integer periods, day and hour of both times, and the vehicle without ``_bike``."""
    return trips.withColumns(
        {
            "year": F.col("year").cast("int"),
            "month": F.col("month").cast("int"),
            "started_day": F.dayofmonth("started_at"),
            "started_hour": F.hour("started_at"),
            "ended_day": F.dayofmonth("ended_at"),
            "ended_hour": F.hour("ended_at"),
            "weekday": weekday_name(F.col("started_at")),
            "rideable_type": F.replace(F.col("rideable_type"), F.lit("_bike"), F.lit("")),
        }
    )


def trip_facts(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Cleaned trips with day, hour, weekday and the weather of their start hour.

    The weather of year Y, month M matches trips landed in period (Y, M) on
    the day and hour of ``started_at``; trips without a reading drop out.
    The hourly weather is broadcast behind a row bound.
    """
    hours = weather.select(
        F.col("year").alias("_w_year"),
        F.month("timestamp").alias("_w_month"),
        F.dayofmonth("timestamp").alias("_w_day"),
        F.hour("timestamp").alias("_w_hour"),
        "temperature",
        "weather",
    )
    hours = bounded_broadcast(hours, WEATHER_BROADCAST_ROWS)
    keyed = stage_bike_trips(trips)
    joined = keyed.join(
        hours,
        (F.col("year") == F.col("_w_year"))
        & (F.col("month") == F.col("_w_month"))
        & (F.col("started_day") == F.col("_w_day"))
        & (F.col("started_hour") == F.col("_w_hour")),
    )
    return joined.select(
        "year", "month", "started_day", "started_hour", "ended_day", "ended_hour", "weekday",
        "start_station_name", "start_station_id", "start_lat", "start_lng",
        "end_station_name", "end_station_id", "end_lat", "end_lng", "trip_duration",
        "rideable_type", "member_casual", "temperature", "weather",
    )


def top_stations(facts: DataFrame, side: str, k: int = 5) -> DataFrame:
    """The k busiest stations on one side (``start`` or ``end``); null names are not counted."""
    name = f"{side}_station_name"
    out = "pickup_count" if side == "start" else "dropoff_count"
    counts = facts.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias(out))
    return counts.orderBy(F.desc(out), F.asc(name)).limit(k)


def monthly_rides_by(facts: DataFrame, col: str, groups: dict[str, str]) -> DataFrame:
    """Per month number: count and mean duration of each named value of ``col``.

    ``groups`` maps a value to its output prefix, e.g. ``{"casual": "non_member"}``.
    """
    aggs = []
    for value, prefix in groups.items():
        hit = F.col(col) == value
        aggs.append(F.count_if(hit).alias(f"{prefix}_count"))
        aggs.append(F.avg(F.when(hit, F.col("trip_duration"))).alias(f"avg_{prefix}_tripduration"))
    return facts.groupBy("month").agg(*aggs)


def rides_by_hour(facts: DataFrame) -> DataFrame:
    """Rides per start hour."""
    return facts.groupBy("started_hour").agg(F.count(F.lit(1)).alias("ride_count"))


def peak_hours(facts: DataFrame, k: int = 5) -> DataFrame:
    """Per month, the start-hour and weather groups ranked up to k by rides; ties kept."""
    groups = facts.groupBy("month", F.col("started_hour").alias("peak_hour"), "weather").agg(
        F.count(F.lit(1)).alias("ride_count"), exact_avg(F.col("temperature")).alias("avg_temp")
    )
    ranked = top_k_per_group(groups, ["month"], [F.desc("ride_count")], k, rank_col="_rank", ties=True)
    return ranked.select("month", "peak_hour", "weather", "ride_count", "avg_temp")


FACT_TESTS = [
    ("not_null", "year", None),
    ("not_null", "month", None),
    ("not_null", "start_station_name", None),
    ("accepted_values", "member_casual", ["member", "casual"]),
    ("accepted_values", "rideable_type", ["classic", "electric"]),
    ("accepted_values", "started_day", list(range(1, 32))),
    ("accepted_values", "ended_day", list(range(1, 32))),
    ("accepted_values", "started_month", list(range(1, 13))),
    ("accepted_values", "ended_month", list(range(1, 13))),
    ("accepted_values", "weekday", WEEKDAYS),
]


def fact_tests(facts: DataFrame, tests=FACT_TESTS) -> DataFrame:
    """Declared tests on trip facts in one pass; a test on a missing column is an error."""
    rules = []
    for test, col, values in tests:
        if col not in facts.columns:
            rules.append((test, col, None))
        elif test == "not_null":
            rules.append((test, col, not_null(col)))
        else:
            rules.append((test, col, not_accepted(col, values)))
    report = rule_counts(facts, rules)
    status = (
        F.when(F.col("failures").isNull(), F.lit("error"))
        .when(F.col("failures") == 0, F.lit("pass"))
        .otherwise(F.lit("fail"))
    )
    return report.select("test", "column_name", "failures", status.alias("status"))


def archive_listing(messages: DataFrame) -> DataFrame:
    """Archive keys with their periods from the landed bucket listing."""
    return parse_archive_listing(messages.where(F.col("source") == "trip_archive_listing"))


def pending_archives(archives: DataFrame, landed: DataFrame) -> DataFrame:
    """Archives still to load.

    A monthly archive is pending when its month has not landed; a yearly one
    unless exactly twelve distinct months of its year have landed. Both are
    joins against the small set of landed periods.
    """
    periods = landed.select("year", "month").distinct()
    monthly = archives.where(F.col("month").isNotNull()).join(periods, ["year", "month"], "left_anti")
    months_per_year = periods.groupBy("year").agg(F.count(F.lit(1)).alias("_months"))
    yearly = (
        archives.where(F.col("month").isNull())
        .join(months_per_year, "year", "left")
        .where(F.col("_months").isNull() | (F.col("_months") != 12))
        .select("archive_key", "year", "month")
    )
    return monthly.select("archive_key", "year", "month").unionByName(yearly)


# ---------------------------------------------------------------- jobs


def register_clean_table(spark: SparkSession, location: str, table: str) -> None:
    """Declare the clean trip table over ``location`` if absent and register its stored months."""
    from riverbed.sources.lake import declare_external_table, ensure_database, register_partitions, schema_ddl

    database = table.split(".")[0]
    ensure_database(spark, database.strip("`"))
    declare_external_table(spark, table, location, schema_ddl(spark.read.parquet(location)), ["year", "month"])
    register_partitions(spark, table)


def clean_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned trips of every landed month, written as replaced year/month partitions,
    registered in the catalog and read back through it."""
    import os

    from riverbed.session import scratch_path
    from riverbed.sources.lake import replace_partitions

    cleaned = clean_trips(read_table(spark, root, "bike_trips"))
    target = scratch_path(spark, "bike-clean")
    replace_partitions(cleaned, target, ["year", "month"])
    table = "`bike_" + os.path.basename(target).replace("-", "_") + "`.`clean_trips`"
    register_clean_table(spark, target, table)
    return spark.table(table).select(*CLEAN_COLUMNS)


def weather_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly weather with labelled codes."""
    return weather_hourly(read_table(spark, root, "landed_messages"))


def trip_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """Trip facts with the weather of the start hour."""
    trips = clean_trips(read_table(spark, root, "bike_trips"))
    return trip_facts(trips, weather_hourly(read_table(spark, root, "landed_messages")))


def top_start_stations_job(spark: SparkSession, root: str) -> DataFrame:
    """Five busiest pickup stations."""
    return top_stations(trip_facts_job(spark, root), "start")


def top_end_stations_job(spark: SparkSession, root: str) -> DataFrame:
    """Five busiest drop-off stations."""
    return top_stations(trip_facts_job(spark, root), "end")


def monthly_rides_by_rider_job(spark: SparkSession, root: str) -> DataFrame:
    """Casual and member rides per month number."""
    return monthly_rides_by(trip_facts_job(spark, root), "member_casual", {"casual": "non_member", "member": "member"})


def monthly_rides_by_vehicle_job(spark: SparkSession, root: str) -> DataFrame:
    """Electric and classic rides per month number."""
    facts = trip_facts_job(spark, root)
    out = monthly_rides_by(facts, "rideable_type", {"electric": "electric", "classic": "classic"})
    return out.select(
        "month",
        F.col("electric_count").alias("electric_ride_count"), "avg_electric_tripduration",
        F.col("classic_count").alias("classic_ride_count"), "avg_classic_tripduration",
    )


def rides_by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    """Rides per start hour."""
    return rides_by_hour(trip_facts_job(spark, root))


def peak_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Top start-hour and weather groups per month."""
    return peak_hours(trip_facts_job(spark, root))


def fact_tests_job(spark: SparkSession, root: str) -> DataFrame:
    """Declared data tests on trip facts."""
    return fact_tests(trip_facts_job(spark, root))


def archive_listing_job(spark: SparkSession, root: str) -> DataFrame:
    """Trip archives named in the landed bucket listing."""
    return archive_listing(read_table(spark, root, "landed_messages"))


def pending_archives_job(spark: SparkSession, root: str) -> DataFrame:
    """Archives whose months have not all landed."""
    archives = archive_listing(read_table(spark, root, "landed_messages"))
    return pending_archives(archives, read_table(spark, root, "bike_trips"))


# ---------------------------------------------------------------- files and monthly loads


def read_trip_layouts(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Trip CSV folders of possibly different header layouts, unified into one typed layout.

    Each folder holds files of one layout and is read on its own (a
    multi-file CSV read binds columns by position); the frames are then
    renamed, pruned and unioned by name.
    """
    out = None
    for folder in folders:
        frame = unify_layout(spark.read.option("header", True).csv(folder))
        out = frame if out is None else out.unionByName(frame)
    return out


def unified_trips(df: DataFrame) -> DataFrame:
    """Unified trip rows without the duration column (the layout of landed files)."""
    return df.select(*[c for c, _ in TRIP_LAYOUT])


def land_archive_rows(rows: DataFrame, landing: str) -> DataFrame:
    """Archive rows with year and month from the member name's ``YYYYMM`` prefix, landed by period.

    A member without the prefix fails the job. Rows are written under
    ``year=/month=`` folders of ``landing`` and read back.
    """
    from riverbed.sources.lake import append_partitions

    period = F.regexp_extract(F.col("member"), r"(?:^|/)(\d{6})[^/]*$", 1)
    checked = F.when(period != "", period).otherwise(
        F.raise_error(F.concat(F.lit("member without a YYYYMM prefix: "), F.col("member")))
    )
    landed = rows.withColumn("_period", checked).select(
        *[c for c in rows.columns if c != "member"],
        F.substring("_period", 1, 4).cast("int").alias("year"),
        F.substring("_period", 5, 2).cast("int").alias("month"),
    )
    append_partitions(landed, landing, ["year", "month"])
    return rows.sparkSession.read.parquet(landing)


def refresh_pending_months(
    spark: SparkSession, landed: DataFrame, clean_root: str, table: str | None = None
) -> DataFrame:
    """Clean every landed month that has no clean output yet, and report what was done.

    Pending months are the landed (year, month) periods missing from the
    clean lake; that set is small (one row per month), so it is collected
    and turned into a literal partition filter that prunes the landed scan.
    Their partitions are replaced (dynamic overwrite), registered in the
    catalog when ``table`` is given, and counted. A second run finds
    nothing and returns no rows.
    """
    from riverbed.sources.lake import replace_partitions, stored_periods

    from riverbed.operators.incremental import pending_keys

    periods = landed.select("year", "month").distinct()
    finished = os.path.join(clean_root, "_finished")  # months without any clean row are done, too
    done = stored_periods(spark, clean_root).union(stored_periods(spark, finished))
    pending = pending_keys(periods, done, ["year", "month"]).collect()
    schema = "year int, month int, rows_in bigint, rows_out bigint"
    if not pending:
        return spark.createDataFrame([], schema)
    wanted = None
    for row in pending:
        term = (F.col("year") == row["year"]) & (F.col("month") == row["month"])
        wanted = term if wanted is None else (wanted | term)
    rows = landed.where(wanted)
    rows_in = rows.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows_in"))
    cleaned = clean_trips(rows)
    replace_partitions(cleaned, clean_root, ["year", "month"])
    if table:
        register_clean_table(spark, clean_root, table)
    rows_out = spark.read.schema(cleaned.schema).parquet(clean_root).where(wanted).groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows_out"))
    months = rows_in.select("year", "month", F.lit(True).alias("finished"))
    months.write.mode("append").partitionBy("year", "month").parquet(finished)
    report = rows_in.join(rows_out, ["year", "month"], "left")
    return report.select(
        "year", "month", F.col("rows_in").cast("bigint"), F.coalesce(F.col("rows_out"), F.lit(0)).cast("bigint").alias("rows_out")
    )


def station_net_flow(trips: DataFrame) -> DataFrame:
    """Per station and calendar day: departures, arrivals and their difference.

    Departures and arrivals are stacked into one stream of (station, day,
    +1/-1) rows and summed, so a busy station is pre-aggregated in every map
    task and no join is needed. Rows without a station id are left out.
    """
    out = trips.select(
        F.col("start_station_id").alias("station_id"),
        F.to_date("started_at").alias("day"),
        F.lit(1).alias("_dep"),
        F.lit(0).alias("_arr"),
    )
    arrive = trips.select(
        F.col("end_station_id").alias("station_id"),
        F.to_date("ended_at").alias("day"),
        F.lit(0).alias("_dep"),
        F.lit(1).alias("_arr"),
    )
    moves = out.unionByName(arrive).where(F.col("station_id").isNotNull())
    flow = moves.groupBy("station_id", "day").agg(
        F.sum("_dep").cast("bigint").alias("departures"), F.sum("_arr").cast("bigint").alias("arrivals")
    )
    return flow.withColumn("net_flow", F.col("departures") - F.col("arrivals"))


def station_net_flow_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily net flow of bikes per station over cleaned trips."""
    return station_net_flow(clean_trips(read_table(spark, root, "bike_trips")))


READING_HOURS = 3


def trips_with_recent_weather(trips: DataFrame, weather: DataFrame, hours: int = READING_HOURS) -> DataFrame:
    """Trips with the latest temperature reading of the ``hours`` before their start, whenever they landed.

    :func:`trip_facts` needs a reading in the very hour and landing period; this
    one bridges gaps in the readings. Trips without any recent one drop out.
    """
    readings = weather.where("temperature is not null").select(
        F.col("timestamp").cast("timestamp_ntz").alias("reading_time"), "temperature", "weather"
    )
    return join_latest(trips, "started_at", readings, "reading_time", hours * 3_600)


def recent_weather_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned trips with the weather at their start, bridging gaps of up to three hours."""
    trips = clean_trips(read_table(spark, root, "bike_trips")).select(
        "started_at", "ended_at", "start_station_id", "end_station_id", "rideable_type", "member_casual", "trip_duration"
    )
    return trips_with_recent_weather(trips, weather_hourly_job(spark, root))


# ---------------------------------------------------------------- demand forecast


# Weather seen in few hours says little: its effect is weighed against this many expected rides.
WEATHER_PRIOR_RIDES = 500.0


def demand_forecast(trips: DataFrame, weather: DataFrame, start: dt.datetime) -> DataFrame:
    """Forecast rides for every hour of ``weather`` from ``start`` on, learned on the hours before.

    The forecast is the mean of the same weekday and hour of day, times how
    much the hour's weather raised or lowered rides in the past.
    """
    rides = trips.groupBy(hour_start(F.col("started_at")).alias("ride_hour")).agg(
        F.count(F.lit(1)).alias("actual_rides")
    )
    hours = weather.groupBy(F.col("timestamp").cast("timestamp_ntz").alias("ride_hour")).agg(
        F.coalesce(F.min("weather"), F.lit("unknown")).alias("weather")
    )
    slot = {"weekday": F.weekday("ride_hour"), "hour": F.hour("ride_hour")}
    hours = hours.join(rides, "ride_hour", "left").fillna(0, ["actual_rides"]).withColumns(slot)
    past, future = hours.where(F.col("ride_hour") < F.lit(start)), hours.where(F.col("ride_hour") >= F.lit(start))
    usual = past.groupBy("weekday", "hour").agg(F.avg("actual_rides").alias("usual"))
    effect = past.join(usual, ["weekday", "hour"]).groupBy("weather").agg(
        ((F.sum("actual_rides") + WEATHER_PRIOR_RIDES) / (F.sum("usual") + WEATHER_PRIOR_RIDES)).alias("effect")
    )
    known = future.join(usual, ["weekday", "hour"], "left").join(effect, "weather", "left")
    predicted = F.coalesce(F.col("usual"), F.lit(0.0)) * F.coalesce(F.col("effect"), F.lit(1.0))
    return known.select("ride_hour", "actual_rides", predicted.alias("predicted_rides"))


def demand_forecast_job(spark: SparkSession, root: str, start: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Hourly ride forecast from ``start`` on."""
    return demand_forecast(clean_trips(read_table(spark, root, "bike_trips")), weather_hourly_job(spark, root), start)
