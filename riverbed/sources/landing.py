"""Landed CSV files as catalog tables whose column types follow the data.

The path of a file names its table. Column types are found in the cells: a
column is a whole number as long as every value is one, else text. A later
file may bring values that no longer fit, or columns of its own. The table
then grows: new columns are added in place, and a changed type has the table
written once in full, to a new folder that takes the old one's place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.sources.lake import ensure_database, schema_ddl

WHOLE = "bigint"
TEXT = "string"
LABELS = {WHOLE: "integer", TEXT: "text"}


def read_landed_text(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV file with every cell as text; empty cells are null, quotes inside a cell are doubled."""
    cells = spark.read.options(header=True, escape='"', encoding="UTF-8").csv(path)
    return cells.select(*(F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in cells.columns))


def _is_whole(cell: Column) -> Column:
    """True for a whole number in its plain form. ``007`` or ``+7`` are codes: as numbers they'd lose characters."""
    return F.coalesce(cell.try_cast(WHOLE).cast(TEXT) == cell, F.lit(False))


def column_kinds(cells: DataFrame) -> dict[str, str | None]:
    """The type that each text column's values allow; None for a column without values. One pass over the rows."""
    counts = []
    for name in cells.columns:
        cell = F.col(f"`{name}`")
        counts += [F.count(cell), F.count_if(cell.isNotNull() & ~_is_whole(cell))]
    found = cells.agg(*(count.alias(f"_{at}") for at, count in enumerate(counts))).first()
    return {
        name: None if not values else TEXT if others else WHOLE
        for name, values, others in zip(cells.columns, found[::2], found[1::2])
    }


def _typed(rows: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """All columns of ``kinds``, in that order and type; columns that the rows lack are null."""
    at_hand = {name.lower(): F.col(f"`{name}`") for name in rows.columns}
    return rows.select(*(at_hand.get(name.lower(), F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items()))


def _merged_kinds(table: DataFrame, kinds: dict[str, str | None]) -> dict[str, str]:
    """Types that hold both the table's values and those of a new file."""
    new = {name.lower(): kind for name, kind in kinds.items()}
    merged = {}
    for name, stored in table.dtypes:
        kind = new.pop(name.lower(), None) or stored
        if (stored, kind) == (TEXT, WHOLE) and not table.where(F.col(f"`{name}`").isNotNull()).isEmpty():
            kind = TEXT
        merged[name] = kind
    return merged | {name: kind or TEXT for name, kind in kinds.items() if name.lower() in new}


def land_csv(spark: SparkSession, path: str, root: str, prefix: str = "") -> str:
    """Append a landed CSV file to the table that its path names, and return the table's name.

    ``.../<database>/<table>.csv`` goes to ``<prefix><database>.<table>``,
    Parquet files under ``root``. The database and the table are created if
    absent. A file that lands again under the same path is a new arrival, so
    its rows are added. Columns match by name whatever their case. A column
    without values so far takes the type of its first values. When a type
    changes, the table's earlier files stay where they are, unused. Files of
    one table should land one after the other.
    """
    *_, folder, file = path.rstrip("/").split("/")
    database, table = prefix + folder, file.removesuffix(".csv")
    name = f"`{database}`.`{table}`"
    cells = read_landed_text(spark, path)
    kinds = column_kinds(cells)
    ensure_database(spark, database)

    stored = spark.table(name) if spark.catalog.tableExists(name) else None
    if stored is not None:
        merged = _merged_kinds(stored, kinds)
        if all(merged[column] == kind for column, kind in stored.dtypes):
            added = {column: kind for column, kind in merged.items() if column not in stored.columns}
            if added:
                spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(f'`{c}` {kind}' for c, kind in added.items())})")
            _typed(cells, merged).write.insertInto(name)
            return name
        rows = _typed(stored, merged).union(_typed(cells, merged))
    else:
        rows = _typed(cells, {column: kind or TEXT for column, kind in kinds.items()})
    location = f"{root.rstrip('/')}/{database}/{table}/{uuid.uuid4().hex}"
    rows.write.parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {name}")  # the catalog entry alone: its files are external
    spark.sql(f"CREATE TABLE {name} ({schema_ddl(rows)}) USING parquet LOCATION '{location}'")
    return name


def describe_columns(spark: SparkSession, database: str, table: str) -> DataFrame:
    """``column_name``, ``data_type`` (integer or text), ``row_count`` and ``non_null_count`` of a landed table's columns."""
    rows = spark.table(f"`{database}`.`{table}`")
    columns = [
        F.struct(F.lit(name).alias("column_name"), F.lit(LABELS[kind]).alias("data_type"), F.count("*").alias("row_count"), F.count(F.col(f"`{name}`")).alias("non_null_count"))
        for name, kind in rows.dtypes
    ]
    return rows.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))
