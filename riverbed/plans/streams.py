"""Stream jobs over landed broker messages: stations, ticks and green trips.

Each job reads the landed messages as a file stream from the earliest
offset, decodes one source, and writes through an exactly-once
``foreachBatch`` sink into a folder under the shared checkpoint folder;
the returned DataFrame is the sink's table after the stream has caught up.
Rerunning a job on the same checkpoint adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.keys import latest_per_key
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table
from riverbed.streaming.decode import (
    STATUS_FIELDS,
    decode_green_trips,
    decode_station_info,
    decode_station_status,
    decode_ticks,
    of_source,
)
from riverbed.streaming.runner import run_to_end, table_stream
from riverbed.streaming.sinks import (
    append_batch,
    read_appended,
    read_bucketed,
    read_version,
    write_bucketed_version,
    write_version,
)
from riverbed.streaming.stateful import (
    keep_latest_stream,
    merge_counts,
    merge_latest,
    watermark_filtered_counts,
)

INFO_ORDER = ["event_time", "_offset", "_msg_id"]
INFO_TABLE = (
    "station_id string, name string, longitude double, latitude double, capacity int, "
    "event_time timestamp, _offset bigint, _msg_id bigint"
)
STATUS_COLUMNS = ["station_id", *STATUS_FIELDS, "event_time"]
STATUS_HISTORY = "station_id string, " + ", ".join(f"{f} int" for f in STATUS_FIELDS) + ", event_time timestamp"
STATUS_TABLE = STATUS_HISTORY + ", _offset bigint, _msg_id bigint"
COUNTS_TABLE = "event_hour timestamp, test_data int, num_hits bigint"
PROGRESS_TABLE = "max_event_time timestamp"


def _info_rows(messages: DataFrame) -> DataFrame:
    decoded = decode_station_info(of_source(messages, "station_information"))
    return decoded.select(
        "station_id", "name", "longitude", "latitude", "capacity", "event_time",
        F.col("broker_offset").alias("_offset"), F.col("msg_id").alias("_msg_id"),
    )


def _status_rows(messages: DataFrame) -> DataFrame:
    decoded = decode_station_status(of_source(messages, "station_status"))
    return decoded.select(*STATUS_COLUMNS, F.col("broker_offset").alias("_offset"), F.col("msg_id").alias("_msg_id"))


class StreamRun:
    """Folders of one stream job: its sink table and its checkpoint."""

    def __init__(self, spark: SparkSession, name: str, base: str | None = None):
        self.base = base or scratch_path(spark, name)
        self.table = os.path.join(self.base, "table")
        self.checkpoint = os.path.join(self.base, "checkpoint")


# ---------------------------------------------------------------- station information


def ingest_station_info(spark: SparkSession, root: str, run: StreamRun) -> DataFrame:
    """Keep one current row per station from the information stream (upsert by station id)."""
    merge = merge_latest("station_id", INFO_ORDER)

    def sink(batch: DataFrame, batch_id: int) -> None:
        current = latest_per_key(batch, ["station_id"], INFO_ORDER)
        write_version(current, batch_id, run.table, INFO_TABLE, merge)

    run_to_end(_info_rows(table_stream(spark, root, "landed_messages")), sink, run.checkpoint)
    return read_version(spark, run.table, INFO_TABLE).drop("_offset", "_msg_id")


def station_info_job(spark: SparkSession, root: str) -> DataFrame:
    """Current station information, one row per station."""
    return ingest_station_info(spark, root, StreamRun(spark, "station-info"))


# ---------------------------------------------------------------- station status


def ingest_station_status(spark: SparkSession, root: str, run: StreamRun) -> DataFrame:
    """Append every status message once, keyed by micro-batch id."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.select(*STATUS_COLUMNS), batch_id, run.table)

    run_to_end(_status_rows(table_stream(spark, root, "landed_messages")), sink, run.checkpoint)
    return read_appended(spark, run.table, STATUS_HISTORY).select(*STATUS_COLUMNS)


def station_status_job(spark: SparkSession, root: str) -> DataFrame:
    """Append-only station status history."""
    return ingest_station_status(spark, root, StreamRun(spark, "station-status"))


def track_latest_status(spark: SparkSession, root: str, run: StreamRun) -> DataFrame:
    """Stateful keep-last per station, upserted into a keyed table."""
    merge = merge_latest("station_id", INFO_ORDER)
    stream = keep_latest_stream(_status_rows(table_stream(spark, root, "landed_messages")), "station_id", INFO_ORDER)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, batch_id, run.table, STATUS_TABLE, merge)

    run_to_end(stream, sink, run.checkpoint, output_mode="update")
    return read_version(spark, run.table, STATUS_TABLE).select(*STATUS_COLUMNS)


def latest_status_job(spark: SparkSession, root: str) -> DataFrame:
    """Current status per station, kept by a stateful stream."""
    return track_latest_status(spark, root, StreamRun(spark, "station-latest"))


def latest_status(messages: DataFrame) -> DataFrame:
    """Batch view of the current status table: the newest status message per station."""
    return latest_per_key(_status_rows(messages), ["station_id"], INFO_ORDER).select(*STATUS_COLUMNS)


def current_info(messages: DataFrame) -> DataFrame:
    """Batch view of the current station table: the newest information message per station."""
    return latest_per_key(_info_rows(messages), ["station_id"], INFO_ORDER).drop("_offset", "_msg_id")


def station_availability(status: DataFrame, info: DataFrame) -> DataFrame:
    """Name, position and available bikes of every known station, most bikes first."""
    joined = status.join(info.select("station_id", "name", "latitude", "longitude"), "station_id")
    return joined.select("station_id", "name", "latitude", "longitude", "num_bikes_available").orderBy(
        F.desc_nulls_last("num_bikes_available"), F.asc("station_id")
    )


def total_docks(status: DataFrame, info: DataFrame) -> DataFrame:
    """Free docks summed over the latest status of every known station."""
    joined = status.join(info.select("station_id"), "station_id")
    return joined.agg(
        F.sum("num_docks_available").cast("bigint").alias("total_docks_available"),
        F.count(F.lit(1)).alias("station_count"),
    )


def station_availability_job(spark: SparkSession, root: str) -> DataFrame:
    """Availability of every known station from the current tables."""
    messages = read_table(spark, root, "landed_messages")
    return station_availability(latest_status(messages), current_info(messages))


def total_docks_job(spark: SparkSession, root: str) -> DataFrame:
    """Total free docks over known stations."""
    messages = read_table(spark, root, "landed_messages")
    return total_docks(latest_status(messages), current_info(messages))


# ---------------------------------------------------------------- ticks


TICK_ORDER = ["received_at", "broker_offset", "msg_id"]


def _tick_rows(messages: DataFrame) -> DataFrame:
    return decode_ticks(of_source(messages, "ticks"))


def ingest_ticks(spark: SparkSession, root: str, run: StreamRun) -> DataFrame:
    """Append decoded ticks once per micro-batch; nothing is dropped for lateness."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.select("test_data", "event_time"), batch_id, run.table)

    run_to_end(_tick_rows(table_stream(spark, root, "landed_messages")), sink, run.checkpoint)
    return read_appended(spark, run.table, "test_data int, event_time timestamp")


def tick_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Tick events with event time."""
    return ingest_ticks(spark, root, StreamRun(spark, "tick-events"))


def count_ticks(
    spark: SparkSession, root: str, run: StreamRun, size: str = "1 minute", delay_seconds: float = 1.0
) -> DataFrame:
    """Per-minute tick counts with a one-second delay, upserted by (window, key).

    Each micro-batch applies the watermark message by message in stream
    order (carrying the largest event time of earlier batches), adds its
    counts to the earlier counts of the days it touches (the table is
    bucketed by window day, so closed days are never rewritten), and records
    its progress; both are versioned by batch id, so a replay changes nothing.
    """
    progress_path = os.path.join(run.base, "progress")
    add = merge_counts(["event_hour", "test_data"], "num_hits")

    def sink(batch: DataFrame, batch_id: int) -> None:
        prev = read_version(spark, progress_path, PROGRESS_TABLE, before=batch_id).collect()
        carried = prev[0]["max_event_time"] if prev else None
        counts = watermark_filtered_counts(batch, TICK_ORDER, "event_time", "test_data", size, delay_seconds, carried)
        day = F.date_format(F.col("event_hour"), "yyyy-MM-dd")
        write_bucketed_version(counts, batch_id, run.table, COUNTS_TABLE, day, add)

        def advance(previous: DataFrame, b: DataFrame) -> DataFrame:
            both = previous.unionByName(b.select(F.col("event_time").alias("max_event_time")))
            return both.agg(F.max("max_event_time").alias("max_event_time"))

        write_version(batch, batch_id, progress_path, PROGRESS_TABLE, advance)

    run_to_end(_tick_rows(table_stream(spark, root, "landed_messages")), sink, run.checkpoint)
    return read_bucketed(spark, run.table, COUNTS_TABLE)


def tick_minute_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Tick counts per minute window and key."""
    return count_ticks(spark, root, StreamRun(spark, "tick-counts"))


# ---------------------------------------------------------------- green trips


GREEN_OUTPUT = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag", "RatecodeID",
    "PULocationID", "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "trip_type", "congestion_surcharge", "event_time",
]


def green_trip_stream(stream: DataFrame, delay: str = "15 seconds") -> DataFrame:
    """Decoded green trips with a watermark on the pickup time.

    Spark's watermarks need an instant column, so the wall-clock pickup is
    cast to an instant (in the session zone) for the watermark; with no
    stateful operator downstream no row is dropped, and the output keeps the
    wall-clock ``event_time``.
    """
    decoded = decode_green_trips(of_source(stream, "green_trips"))
    marked = decoded.withColumn("_event_instant", F.col("event_time").cast("timestamp"))
    return marked.withWatermark("_event_instant", delay).select(*GREEN_OUTPUT)


def green_trip_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Green trip messages decoded into 20 fields and an event time."""
    run = StreamRun(spark, "green-events")
    schema = ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in decode_green_trips(
            of_source(read_table(spark, root, "landed_messages"), "green_trips")
        ).select(*GREEN_OUTPUT).schema.fields
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id, run.table)

    run_to_end(green_trip_stream(table_stream(spark, root, "landed_messages")), sink, run.checkpoint)
    return read_appended(spark, run.table, schema).select(*GREEN_OUTPUT)


# ---------------------------------------------------------------- outages


def station_outages(messages: DataFrame) -> DataFrame:
    """Unbroken runs of status messages in which a station had no bikes, or no free docks.

    Each day of a station is cut into runs by itself, then runs that meet are
    joined, so no task sorts the whole history of a busy station.
    """
    status = _status_rows(messages).where("station_id is not null")
    kinds = F.expr("stack(2, 'no_bikes', num_bikes_available, 'no_docks', num_docks_available) as (kind, free)")
    polls = status.select("station_id", F.struct("event_time", "_msg_id").alias("at"), kinds).where("free is not null")
    polls = polls.select("station_id", "kind", "at", (F.col("free") == 0).alias("out"), F.to_date("at.event_time").alias("day"))

    def numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("at")
        changed = F.coalesce(F.col("out") != F.lag("out").over(order), F.lit(True))
        return rows.withColumn("_new", changed.cast("int")).withColumn("run", F.sum("_new").over(order))

    keys = ["station_id", "kind"]
    daily = numbered(polls, [*keys, "day"]).groupBy(*keys, "day", "run", "out").agg(
        F.min("at").alias("at"), F.count(F.lit(1)).alias("messages")
    )
    runs = numbered(daily.drop("run"), keys).groupBy(*keys, "run", "out").agg(
        F.min("at").alias("at"), F.sum("messages").alias("message_count")
    )
    following = F.lead("at.event_time").over(Window.partitionBy(*keys).orderBy("run"))
    return runs.withColumn("ended_at", following).where("out").select(
        *keys, F.col("at._msg_id").alias("first_msg_id"), F.col("at.event_time").alias("started_at"), "ended_at", "message_count"
    )


def station_outages_job(spark: SparkSession, root: str) -> DataFrame:
    """Periods without bikes or without free docks per station."""
    return station_outages(read_table(spark, root, "landed_messages"))


# ---------------------------------------------------------------- network history


def network_history(messages: DataFrame, minutes: int = 15) -> DataFrame:
    """Free bikes and docks of all known stations at every full quarter hour (or other step) in UTC.

    A station counts with its last status until then, however old. First only
    the last status of each station and step is kept; then each is turned into
    the change since the station's previous one, and the changes are added up
    over time. So a step costs what changed in it, not one row for each station,
    and the only sum over the whole table is over one row for each step.
    """
    step = minutes * 60 * 1_000_000
    micros = F.unix_micros("event_time")
    known = current_info(messages).select("station_id")
    status = _status_rows(messages).where("station_id is not null").join(known, "station_id", "left_semi")
    free = {"bikes": "num_bikes_available", "docks": "num_docks_available"}
    counts = F.struct(*(F.coalesce(F.col(column), F.lit(0)).cast("bigint").alias(name) for name, column in free.items()))
    last = status.groupBy("station_id", (micros + F.pmod(-micros, F.lit(step))).alias("at")).agg(
        F.max_by(counts, F.struct(*INFO_ORDER)).alias("now")
    )
    before = F.lag("now").over(Window.partitionBy("station_id").orderBy("at"))
    changes = last.withColumn("before", before).groupBy("at").agg(
        F.count_if(F.col("before").isNull()).alias("stations"),
        *(F.sum(F.col("now")[name] - F.coalesce(F.col("before")[name], F.lit(0))).alias(name) for name in free),
    )
    following = F.coalesce(F.lead("at").over(Window.orderBy("at")), F.col("at") + step)
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select("at", following.alias("next"), *(F.sum(name).over(so_far).alias(name) for name in ("stations", *free)))
    instants = F.explode(F.sequence("at", F.col("next") - step, F.lit(step).cast("bigint")))
    return totals.withColumn("instant", instants).select(
        F.timestamp_micros("instant").alias("instant"), F.col("stations").alias("station_count"),
        F.col("bikes").alias("bikes_available"), F.col("docks").alias("docks_available"),
    )


def network_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Free bikes and docks of the whole network every 15 minutes."""
    return network_history(read_table(spark, root, "landed_messages"))
