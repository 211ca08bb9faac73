"""Partitioned Parquet lake: replacing partitions, external tables and partition registration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` under ``path``, replacing only the partitions it contains.

    Dynamic partition overwrite leaves every other ``year=/month=`` folder
    untouched, so a rerun of one month rewrites that month alone.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def append_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Append ``df`` under ``path`` in partition folders."""
    df.write.mode("append").partitionBy(*partition_cols).parquet(path)


def stored_partition_values(spark: SparkSession, path: str, cols: Sequence[str]) -> list[tuple[str, ...]]:
    """Partition values present under ``path`` as text tuples, from a folder listing.

    Only ``col=value`` folder names are listed (a glob per level); no data
    file is opened, so this stays cheap however large the table grows.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path("/".join([path.rstrip("/")] + [f"{c}=*" for c in cols]))
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    out = []
    for status in found:
        if not status.isDirectory():
            continue
        parts, p = [], status.getPath()
        for _ in cols:
            parts.append(p.getName().split("=", 1)[1])
            p = p.getParent()
        values = tuple(reversed(parts))
        if "__HIVE_DEFAULT_PARTITION__" not in values:
            out.append(values)
    return sorted(set(out))


def stored_periods(spark: SparkSession, path: str, cols: Sequence[str] = ("year", "month")) -> DataFrame:
    """Distinct integer partition values (e.g. year, month) stored under ``path``; empty when none."""
    schema = ", ".join(f"{c} int" for c in cols)
    rows = [tuple(int(v) for v in values) for values in stored_partition_values(spark, path, cols)]
    return spark.createDataFrame(rows, schema)


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def declare_external_table(
    spark: SparkSession, table: str, location: str, schema_ddl: str, partition_cols: Sequence[str]
) -> None:
    """Declare a Parquet table over existing files if it is absent."""
    parts = ", ".join(partition_cols)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet "
        f"PARTITIONED BY ({parts}) LOCATION '{location}'"
    )


def register_partitions(spark: SparkSession, table: str) -> None:
    """Add partitions present in storage but missing from the catalog; existing ones stay."""
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def schema_ddl(df: DataFrame) -> str:
    """Column list of ``df`` in DDL form."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def partition_row_counts(spark: SparkSession, table: str, label: str) -> DataFrame:
    """Rows per visible (year, month) partition of a catalog table."""
    return spark.table(table).groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(label).alias("table_name"), "year", "month", "row_count"
    )
