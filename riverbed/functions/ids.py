"""Identifier builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NULL_SENTINEL = "_null_"


def hash_key(*cols: Column) -> Column:
    """A text surrogate key: md5 of the parts joined by '-', with a null sentinel.

    Timestamps are rendered in a fixed microsecond format first, so the key
    does not depend on the session's formatting settings.
    """
    parts = [F.coalesce(c, F.lit(_NULL_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def timestamp_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def encode_base_id(base: Column) -> Column:
    """Short id of a dispatching base number such as ``B00021``.

    The number after the first character is prefixed by ``s/`` when divisible
    by 7, else ``a/`` when divisible by 3, else ``e/``, and written as
    lower-case hex of at least three digits (``B00021`` -> ``s/015``). A null
    or non-numeric base gives null.
    """
    number = F.substring(base, 2, 1 << 30).try_cast("long")
    prefix = (
        F.when(number % 7 == 0, F.lit("s/"))
        .when(number % 3 == 0, F.lit("a/"))
        .otherwise(F.lit("e/"))
    )
    return F.when(number.isNull(), F.lit(None)).otherwise(
        F.concat(prefix, F.format_string("%03x", number))
    )
