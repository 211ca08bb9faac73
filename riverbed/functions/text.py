"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, tabs, line breaks and non-breaking spaces included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(col: Column) -> Column:
    """Remove white space (tabs included) from both ends; plain ``trim`` keeps tabs."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def strip_blank_null(col: Column) -> Column:
    """Strip both ends and turn a string that is then empty into null."""
    stripped = strip(col)
    return F.when(stripped == "", F.lit(None)).otherwise(stripped)


def full_name(first: Column, last: Column) -> Column:
    """``first + ' ' + last``; null when either part is null (unlike ``concat_ws``)."""
    return F.concat(first, F.lit(" "), last)
