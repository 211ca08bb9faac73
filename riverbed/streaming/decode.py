"""Decoding landed broker messages (``value`` bytes plus broker metadata)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.dates import wall_clock

STATION_INFO_SCHEMA = "station_id string, name string, longitude double, latitude double, capacity int"
STATUS_FIELDS = [
    "num_docks_available", "num_bikes_disabled", "num_ebikes_available", "is_renting",
    "num_docks_disabled", "num_bikes_available", "is_returning",
]
STATION_STATUS_SCHEMA = "station_id string, " + ", ".join(f"{f} int" for f in STATUS_FIELDS)
# Epoch milliseconds may carry a fraction; decimals keep every digit for exact truncation.
TICK_SCHEMA = "test_data int, event_timestamp decimal(30, 9)"
GREEN_TRIP_FIELDS = [
    ("VendorID", "int"), ("lpep_pickup_datetime", "string"), ("lpep_dropoff_datetime", "string"),
    ("store_and_fwd_flag", "string"), ("RatecodeID", "int"), ("PULocationID", "int"),
    ("DOLocationID", "int"), ("passenger_count", "int"), ("trip_distance", "double"),
    ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"),
    ("tolls_amount", "double"), ("ehail_fee", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("payment_type", "int"), ("trip_type", "int"),
    ("congestion_surcharge", "double"),
]
GREEN_TRIP_SCHEMA = ", ".join(f"{n} {t}" for n, t in GREEN_TRIP_FIELDS)

# Stream order of landed messages: broker time, then broker offset, then message id.
STREAM_ORDER = ["received_at", "broker_offset", "msg_id"]


def text(col: str = "value") -> Column:
    return F.col(col).cast("string")


def of_source(messages: DataFrame, source: str) -> DataFrame:
    return messages.where(F.col("source") == source)


def decode_station_info(messages: DataFrame) -> DataFrame:
    """Station information fields plus ``event_time`` (broker time); malformed values give nulls."""
    return messages.select(
        F.from_json(text(), STATION_INFO_SCHEMA).alias("d"),
        F.col("received_at").alias("event_time"),
        "broker_offset",
        "msg_id",
    ).select("d.*", "event_time", "broker_offset", "msg_id")


def decode_station_status(messages: DataFrame) -> DataFrame:
    """Station status fields plus ``event_time`` (broker time); malformed values give nulls."""
    return messages.select(
        F.from_json(text(), STATION_STATUS_SCHEMA).alias("d"),
        F.col("received_at").alias("event_time"),
        "broker_offset",
        "msg_id",
    ).select("d.*", "event_time", "broker_offset", "msg_id")


def epoch_millis_instant(ms: Column) -> Column:
    """The instant ``ms`` milliseconds after the epoch, truncated to the microsecond."""
    return F.timestamp_micros(F.floor(ms * 1000).cast("bigint"))


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Tick rows with an event time; undecodable messages or a null timestamp give no row."""
    decoded = messages.select(
        F.from_json(text(), TICK_SCHEMA).alias("d"), "received_at", "broker_offset", "msg_id"
    )
    return decoded.where(F.col("d.event_timestamp").isNotNull()).select(
        F.col("d.test_data").alias("test_data"),
        epoch_millis_instant(F.col("d.event_timestamp")).alias("event_time"),
        "received_at",
        "broker_offset",
        "msg_id",
    )


def decode_green_trips(messages: DataFrame) -> DataFrame:
    """The 20 green trip fields as sent, plus ``event_time`` parsed from the pickup text."""
    decoded = messages.select(F.from_json(text(), GREEN_TRIP_SCHEMA).alias("d"), "received_at", "msg_id")
    return decoded.select(
        "d.*", wall_clock(F.col("d.lpep_pickup_datetime")).alias("event_time"), "received_at", "msg_id"
    )
