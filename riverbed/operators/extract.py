"""Extraction of semi-structured payloads (JSON, XML, HTML) into rows.

JSON and XML are decoded by Spark's own ``from_json`` / ``from_xml``; only
HTML, which Spark cannot parse, goes through an Arrow-batched pandas UDF
with the standard library's ``html.parser``.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riverbed.functions.codes import weather_label
from riverbed.functions.dates import first_date_text

# Python workers receive this module's code with the task, so they need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOURLY_WEATHER_SCHEMA = (
    "hourly struct<time: array<string>, temperature_2m: array<double>, weather_code: array<bigint>>"
)
LISTING_SCHEMA = "Contents array<struct<Key: string>>"
PEOPLE_SCHEMA = (
    "array<struct<name: string, title: string, "
    "info: struct<nationality: string, born: string, died: string>>>"
)


def payload_text(col: str = "value") -> Column:
    """A binary message value decoded as UTF-8 text."""
    return F.col(col).cast("string")


def flatten_hourly_weather(payloads: DataFrame) -> DataFrame:
    """One row per array position of hourly weather payloads.

    ``payloads`` holds ``value`` (JSON with parallel ``hourly`` arrays) and
    ``msg_key`` (the year). Arrays are zipped position by position.
    """
    decoded = payloads.select(
        F.from_json(payload_text(), HOURLY_WEATHER_SCHEMA).alias("p"), F.col("msg_key")
    )
    zipped = decoded.select(
        F.col("msg_key"),
        F.explode(
            F.arrays_zip(
                F.col("p.hourly.time").alias("time"),
                F.col("p.hourly.temperature_2m").alias("temperature"),
                F.col("p.hourly.weather_code").alias("code"),
            )
        ).alias("h"),
    )
    return zipped.select(
        F.col("h.time").try_cast("timestamp_ntz").alias("timestamp"),
        F.col("h.temperature").alias("temperature"),
        weather_label(F.col("h.code")).alias("weather"),
        F.col("msg_key").try_cast("int").alias("year"),
    )


# Archive names: a year and month ("202401-...") or a year alone ("2014-...").
MONTHLY_ARCHIVE = r"^(\d{4})(\d{2})-"
YEARLY_ARCHIVE = r"^(\d{4})-"


def parse_archive_listing(listings: DataFrame) -> DataFrame:
    """Archive keys of an XML bucket listing with their year and month.

    Keys not ending in ``.zip`` and keys starting with ``JC-`` are skipped;
    a yearly archive has a null month; a zip key of any other shape fails.
    """
    keys = listings.select(F.explode(F.from_xml(payload_text(), LISTING_SCHEMA)["Contents"]["Key"]).alias("archive_key"))
    zips = keys.where(F.col("archive_key").endswith(".zip") & ~F.col("archive_key").startswith("JC-"))
    monthly = F.col("archive_key").rlike(MONTHLY_ARCHIVE)
    yearly = F.col("archive_key").rlike(YEARLY_ARCHIVE)
    year = F.when(monthly, F.regexp_extract("archive_key", MONTHLY_ARCHIVE, 1)).when(
        yearly, F.regexp_extract("archive_key", YEARLY_ARCHIVE, 1)
    )
    checked = F.when(monthly | yearly, year).otherwise(
        F.raise_error(F.concat(F.lit("archive name without a period: "), F.col("archive_key")))
    )
    return zips.select(
        "archive_key",
        checked.cast("int").alias("year"),
        F.when(monthly, F.regexp_extract("archive_key", MONTHLY_ARCHIVE, 2)).cast("int").alias("month"),
    )


def extract_figures(searches: DataFrame) -> DataFrame:
    """People of search payloads whose name contains the searched key and who have both date texts.

    ``searches`` holds ``msg_key`` (the lower-case searched name) and
    ``value`` (a JSON array of people). The first matching person per
    (key, full name) in array order is kept.
    """
    people = searches.select(
        F.col("msg_key").alias("name"),
        F.posexplode(F.from_json(payload_text(), PEOPLE_SCHEMA)).alias("pos", "p"),
    )
    dated = people.select(
        "name",
        "pos",
        F.col("p.name").alias("full_name"),
        F.col("p.title").alias("title"),
        first_date_text(F.col("p.info.born")).alias("dob"),
        first_date_text(F.col("p.info.died")).alias("dod"),
        F.col("p.info.nationality").alias("nationality"),
    )
    kept = dated.where(
        F.lower(F.col("full_name")).contains(F.col("name")) & F.col("dob").isNotNull() & F.col("dod").isNotNull()
    )
    first = kept.groupBy("name", "full_name").agg(
        F.min_by(F.struct("title", "dob", "dod", "nationality"), F.col("pos")).alias("f")
    )
    return first.select(
        "name", "full_name", "f.title", "f.dob", "f.dod", "f.nationality", F.lit("filled").alias("status")
    )


class _ElementText(HTMLParser):
    """Collects the stripped text pieces of the first ``<tag class="...css_class...">``."""

    def __init__(self, tag: str, css_class: str):
        super().__init__(convert_charrefs=True)
        self.tag, self.css_class = tag, css_class
        self.depth = 0
        self.done = False
        self.found = False
        self.pieces: list[str] = []
        self.piece = ""

    def end_piece(self):
        """Text between two tags is one piece, also where the parser reports it in parts."""
        if self.piece.strip():
            self.pieces.append(self.piece.strip())
        self.piece = ""

    def handle_comment(self, data):
        self.end_piece()

    def handle_starttag(self, tag, attrs):
        self.end_piece()
        if self.done:
            return
        if self.depth:
            if tag == self.tag:
                self.depth += 1
            return
        if tag == self.tag:
            classes = " ".join(v or "" for k, v in attrs if k == "class").split()
            if self.css_class in classes:
                self.depth, self.found = 1, True

    def handle_endtag(self, tag):
        self.end_piece()
        if self.depth and tag == self.tag:
            self.depth -= 1
            if not self.depth:
                self.done = True

    def handle_data(self, data):
        if self.depth and not self.done:
            self.piece += data


def element_text(html: str | None, tag: str, css_class: str) -> str | None:
    """Stripped text pieces of the first matching element, joined with no separator."""
    if html is None:
        return None
    parser = _ElementText(tag, css_class)
    parser.feed(html)
    parser.close()
    parser.end_piece()
    return "".join(parser.pieces) if parser.found else None


def extract_html_text(pages: DataFrame, html_col: str, tag: str, css_class: str, out: str) -> DataFrame:
    """Add ``out``: text of the first ``tag`` element with class ``css_class``; rows without one drop."""

    @F.pandas_udf(StringType())
    def _text(html: pd.Series) -> pd.Series:
        return html.map(lambda h: element_text(h, tag, css_class))

    _text = _text.asNondeterministic()  # else the filter below would parse every page a second time
    return pages.withColumn(out, _text(F.col(html_col))).where(F.col(out).isNotNull())


# Station feed snapshots: {"data": {"stations": [...]}}, as the feed publishes them.
STATION_INFO_FEED = (
    "data struct<stations: array<struct<station_id: string, name: string, lon: double, lat: double, capacity: int>>>"
)
STATION_STATUS_FEED = (
    "data struct<stations: array<struct<station_id: string, num_docks_available: int, num_bikes_disabled: int, "
    "num_ebikes_available: int, is_renting: int, num_docks_disabled: int, num_bikes_available: int, "
    "is_returning: int>>>"
)


def flatten_station_feed(payloads: DataFrame, kind: str) -> DataFrame:
    """One row per element of ``data.stations`` of every feed snapshot in ``value``.

    ``kind="information"`` keeps five fields (``lon``/``lat`` renamed to
    ``longitude``/``latitude``); ``kind="status"`` keeps the eight status fields.
    Other columns of ``payloads`` are carried along.
    """
    schema = STATION_INFO_FEED if kind == "information" else STATION_STATUS_FEED
    carried = [c for c in payloads.columns if c != "value"]
    rows = payloads.select(*carried, F.explode(F.from_json(payload_text(), schema)["data"]["stations"]).alias("s"))
    if kind == "information":
        return rows.select(
            *carried, "s.station_id", "s.name", F.col("s.lon").alias("longitude"),
            F.col("s.lat").alias("latitude"), "s.capacity",
        )
    return rows.select(*carried, "s.*")
