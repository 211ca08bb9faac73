"""Landed message validation and publishing rows as JSON messages."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampNTZType, TimestampType

from riverbed.functions.dates import wall_clock
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table

# Required non-null fields per message source, in the order they are reported.
REQUIRED_FIELDS = {
    "station_information": ["station_id"],
    "station_status": ["station_id"],
    "ticks": ["test_data", "event_timestamp"],
    "green_trips": ["lpep_pickup_datetime"],
    "weather_archive": [],
    "people_search": [],
}
# Sources whose payload is a JSON array rather than an object.
ARRAY_SOURCES = ["people_search"]
# Decoded types of required fields; a value that does not decode counts as missing.
FIELD_TYPES = {"station_id": "string", "test_data": "int", "event_timestamp": "decimal(30, 9)", "lpep_pickup_datetime": "string"}
REQUIRED_SCHEMA = ", ".join(f"`{name}` {kind}" for name, kind in FIELD_TYPES.items())


def _field_ok(decoded: Column, source: str, field: str) -> Column:
    value = decoded[field]
    if source == "green_trips" and field == "lpep_pickup_datetime":
        return wall_clock(value).isNotNull()
    return value.isNotNull()


def _one_json_value(text: Column) -> Column:
    """Whether the text is one JSON value with nothing after it.

    Spark's JSON functions stop at the end of the first value. What follows it
    breaks the text, or adds to it, inside an array or inside an object.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    closed = F.get_json_object(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), "$.end") == "1"
    return F.coalesce(alone & closed, F.lit(False))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add ``reason``: ``malformed``, ``missing:<field>`` or null for a good message.

    A payload is malformed when it is not valid UTF-8 or not one JSON value of
    the source's shape (an object, or an array for search results). Sources
    without rules get a null reason.
    """
    text = F.col("value").cast("string")
    utf8 = F.is_valid_utf8(text)
    is_object = F.json_object_keys(text).isNotNull()
    is_array = F.json_array_length(text).isNotNull()
    shape = F.when(F.col("source").isin(ARRAY_SOURCES), is_array).otherwise(is_object)
    # One parse per message with every required field of every source.
    decoded = F.col("_required")
    reason = F.when(~F.col("source").isin(list(REQUIRED_FIELDS)), F.lit(None)).when(
        ~utf8 | ~shape | ~_one_json_value(text), F.lit("malformed")
    )
    for source, fields in REQUIRED_FIELDS.items():
        for field in fields:
            reason = reason.when(
                (F.col("source") == source) & ~_field_ok(decoded, source, field), F.lit(f"missing:{field}")
            )
    parsed = messages.withColumn("_required", F.from_json(text, REQUIRED_SCHEMA))
    return parsed.withColumn("reason", reason.otherwise(F.lit(None)).cast("string")).drop("_required")


def split_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(messages to pass on, quarantined messages with their reason)."""
    classified = classify_messages(messages)
    good = classified.where(F.col("reason").isNull()).drop("reason")
    bad = classified.where(F.col("reason").isNotNull())
    return good, bad


def quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine table of landed messages that fail their source's rules; the others are passed on to a table of their own."""
    good, bad = split_messages(read_table(spark, root, "landed_messages"))
    good.write.parquet(scratch_path(spark, "accepted-messages"))
    target = scratch_path(spark, "quarantine")
    bad.select("msg_id", "source", "reason", "msg_key", "value", "received_at").write.parquet(target)
    return spark.read.parquet(target).select("msg_id", "source", "reason")


def iso_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss``, with six fraction digits only when the fraction is non-zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.date_format(ts, "SSSSSS")
    return F.when(fraction == "000000", whole).otherwise(F.concat(whole, F.lit("."), fraction))


def json_messages(df: DataFrame) -> DataFrame:
    """One JSON object per row with every column, nulls written as JSON null.

    Timestamps become ISO text; NaN becomes null so that every message is
    valid JSON.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            c = iso_text(c)
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.when(F.isnan(c), F.lit(None)).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("value"))


def publish_json(df: DataFrame, path: str) -> None:
    """Write one JSON message per row to a file topic (one text line per message)."""
    json_messages(df).write.mode("errorifexists").text(path)


def publish_green_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Green trips published as JSON messages and read back from the topic folder."""
    topic = os.path.join(scratch_path(spark, "green-topic"), "green-data")
    publish_json(read_table(spark, root, "green_trips"), topic)
    return spark.read.text(topic).select(F.col("value").alias("value"))
