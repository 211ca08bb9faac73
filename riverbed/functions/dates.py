"""Date and time parsing helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# "19 September 1964": one or two digits, a word, a four-digit year.
DAY_MONTH_YEAR = r"(?U)\d{1,2} \w+ \d{4}"
# "December 1, 1913": a word, one or two digits, a comma, a four-digit year.
MONTH_DAY_YEAR = r"(?U)\w+ \d{1,2}, \d{4}"


def compact_date(col: Column) -> Column:
    """Parse a ``yyyyMMdd`` number; anything that is not a valid date gives null."""
    text = col.cast("string")
    return F.when(F.length(text) == 8, F.try_to_date(text, "yyyyMMdd"))


def compact_date_strict(col: Column) -> Column:
    """Parse a ``yyyyMMdd`` number and fail the job on an invalid value."""
    text = col.cast("string")
    parsed = compact_date(col)
    return F.when(col.isNull(), F.lit(None).cast("date")).when(
        parsed.isNull(), F.raise_error(F.concat(F.lit("invalid yyyyMMdd date: "), text))
    ).otherwise(parsed)


def first_date_text(col: Column) -> Column:
    """First ``D Month YYYY`` in free text, else first ``Month D, YYYY``, else null."""
    first = F.regexp_extract(col, f"({DAY_MONTH_YEAR})", 1)
    second = F.regexp_extract(col, f"({MONTH_DAY_YEAR})", 1)
    return F.coalesce(F.nullif(first, F.lit("")), F.nullif(second, F.lit("")))


# A date, a space or T, then hours and minutes with optional seconds and fraction.
_WALL_CLOCK_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"


def wall_clock(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm[:ss[.f]]`` with a space or ``T`` as TIMESTAMP_NTZ.

    Text of any other shape, or an impossible date, gives null.
    """
    trimmed = F.trim(text)
    cast = F.regexp_replace(trimmed, "T", " ").try_cast("timestamp_ntz")
    return F.when(trimmed.rlike(_WALL_CLOCK_SHAPE), cast)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds of a wall-clock (TIMESTAMP_NTZ) value since 1970-01-01, fraction dropped.

    Put together from the fields of the wall clock, so the session time zone
    and its daylight-saving jumps never enter.
    """
    ts = ts.cast("timestamp_ntz")
    return F.unix_date(F.to_date(ts)).cast("long") * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60 + F.second(ts)


def epoch_micros(ts: Column) -> Column:
    """Microseconds of a wall-clock value since 1970-01-01; see :func:`epoch_seconds`."""
    fraction = F.date_part(F.lit("SECOND"), ts.cast("timestamp_ntz")) - F.second(ts.cast("timestamp_ntz"))
    return epoch_seconds(ts) * 1_000_000 + (fraction * 1_000_000).cast("long")


def hour_start(ts: Column) -> Column:
    """The full hour of a wall-clock value, also where the session's time zone skips that hour."""
    ts = ts.cast("timestamp_ntz")
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0))
