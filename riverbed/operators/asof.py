"""As-of joins: each row meets the latest earlier row of another table, within a limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.dates import epoch_micros
from riverbed.operators.keys import least_row_per_key

_AT, _UNTIL, _SPAN = "_asof_at", "_asof_until", "_asof_span"


def join_latest(
    rows: DataFrame, time: str, readings: DataFrame, reading_time: str, within_seconds: int, keys: Sequence[str] = ()
) -> DataFrame:
    """``rows`` with the latest reading at or before their ``time``, at most ``within_seconds`` earlier.

    Both times are wall-clock times. Rows without such a reading drop out, as
    do null times; repeated rows stay. ``keys`` are columns that both tables
    have and that must be equal. Of readings of one time, the least by the
    other columns is taken, nulls first. The readings' other columns are added,
    so their names should be new.

    Time is cut into spans as long as the limit. A reading can only matter in
    its own span and the next, so it is put into both, and inside a span each
    reading holds until the next one. That makes the search an ordinary join on
    the span in which every row finds one reading at most: nothing is sorted as
    a whole, no row is repeated, and a busy span can be split between tasks.
    """
    limit = within_seconds * 1_000_000
    span: Column = F.floor(F.col(_AT) / limit)
    unique = least_row_per_key(readings.where(F.col(reading_time).isNotNull()), [*keys, reading_time])
    placed = unique.withColumn(_AT, epoch_micros(F.col(reading_time))).withColumn(_SPAN, F.explode(F.array(span, span + 1)))
    later = F.lead(_AT).over(Window.partitionBy(*keys, _SPAN).orderBy(_AT))
    placed = placed.withColumn(_UNTIL, F.least(F.col(_AT) + limit, later - 1)).withColumnRenamed(_AT, f"{_AT}_reading")
    timed = rows.withColumn(_AT, epoch_micros(F.col(time))).withColumn(_SPAN, span)
    found = timed.join(placed, [*keys, _SPAN]).where(F.col(_AT).between(F.col(f"{_AT}_reading"), F.col(_UNTIL)))
    return found.select(*rows.columns, *(name for name in readings.columns if name not in keys))
