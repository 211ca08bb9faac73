"""Publishing results for later queries, and full-refresh loads into a database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish ``df`` under ``name`` as a temporary view or as a replaced Parquet table.

    ``kind="table"`` needs ``path``: the table's files live in a shared folder,
    never in a machine-local warehouse.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
    elif kind == "table":
        if not path:
            raise ValueError("a table needs a path")
        df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    else:
        raise ValueError(f"unknown kind: {kind}")
    return spark.table(name)


def jdbc_full_refresh(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str],
    column_types: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Drop, recreate and bulk-load database tables, in the given order (parents first).

    Each partition writes its rows in JDBC batches. ``column_types`` maps a
    table name to the ``createTableColumnTypes`` clause of its DDL.
    """
    for name, df in tables.items():
        writer = df.write.mode("overwrite").option("batchsize", batch_size).option("truncate", False)
        if column_types and name in column_types:
            writer = writer.option("createTableColumnTypes", column_types[name])
        writer.jdbc(url, name, properties=dict(properties))
