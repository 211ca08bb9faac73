"""Generic cleaning operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riverbed.functions.text import strip, strip_blank_null


def trim_all(df: DataFrame, blank_as_null: bool = True) -> DataFrame:
    """Strip white space from every string column and from every column name.

    With ``blank_as_null`` a string that is empty after stripping becomes null.
    One projection, so the whole table is cleaned in a single pass.
    """
    fix = strip_blank_null if blank_as_null else strip
    cols = []
    for field in df.schema.fields:
        name = field.name.strip()
        if isinstance(field.dataType, StringType):
            cols.append(fix(F.col(f"`{field.name}`")).alias(name))
        else:
            cols.append(F.col(f"`{field.name}`").alias(name))
    return df.select(*cols)


def drop_incomplete(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the ``required`` columns.

    Written as a conjunction of ``IS NOT NULL`` tests (not ``dropna``) so that
    each test reaches the Parquet scan as a pushed filter.
    """
    keep = None
    for c in required:
        term = F.col(c).isNotNull()
        keep = term if keep is None else (keep & term)
    return df if keep is None else df.where(keep)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls per column with a default value."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def normalize_column_names(df: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Lower-case names, turn spaces into ``_`` and map legacy names onto current ones."""
    aliases = aliases or {}
    names = []
    for name in df.columns:
        clean = name.strip().lower().replace(" ", "_")
        names.append(aliases.get(clean, clean))
    return df.toDF(*names)


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop any of ``names`` that are present."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present)


def append_rows(df: DataFrame, rows: list[tuple]) -> DataFrame:
    """Append literal rows with the frame's own schema."""
    extra = df.sparkSession.createDataFrame(rows, df.schema)
    return df.unionByName(extra)


def union_tagged(frames: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """``UNION ALL`` of several frames, each labelled in ``tag_col``."""
    out = None
    for tag, frame in frames.items():
        tagged = frame.withColumn(tag_col, F.lit(tag))
        out = tagged if out is None else out.unionByName(tagged)
    return out
