"""File sinks and readers: ordered CSV export, headerless text files and CSV conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.keys import materialize_fixed


def list_file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files directly under ``folder`` (a metadata listing, no data read)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isFile())


def export_csv_ordered(df: DataFrame, path: str, order: Sequence[Column]) -> None:
    """Write headered UTF-8 CSV files whose concatenation in file-name order follows ``order``.

    The global sort range-partitions the rows, so part file ``k`` holds the
    k-th range, sorted.
    """
    df.orderBy(*order).write.mode("errorifexists").option("header", True).option("encoding", "UTF-8").csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Headered CSV files read back as text columns, with the name of the file of each row."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .csv(path)
        .select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_split"))
    )


def number_exported_lines(read_back: DataFrame, name: str = "line_no") -> DataFrame:
    """Line numbers of the rows of :func:`read_csv_text` in the concatenation of the files, in name order.

    A row's number is its place in its split of a file, after all rows of
    earlier splits. Nothing is sorted, so the numbers show the order in which
    the rows were written. One row for each split is sent to all tasks.
    """
    placed = materialize_fixed(read_back.withColumn("_row", F.monotonically_increasing_id()))
    splits = placed.groupBy("_file", "_split").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_file", "_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_split", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_earlier"))
    numbered = placed.join(F.broadcast(offsets), ["_file", "_split"])
    line = F.col("_earlier") + F.col("_row") - F.col("_first") + 1
    return numbered.withColumn(name, line).drop("_file", "_split", "_row", "_first", "_earlier")


# Yearly name files: headerless Latin-1 "name,sex,count" lines in yobYYYY.txt.
YEARLY_NAME_GLOB = "yob[0-9][0-9][0-9][0-9].txt"
YEARLY_NAME_SCHEMA = "name string, sex string, occurences bigint"


def read_yearly_name_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every ``yobYYYY.txt`` file under ``folder``, with the year from the file name.

    Other files (PDFs, notes) are skipped by the glob filter. The files are
    headerless ISO-8859-1 text; a typed schema avoids an inference pass.
    """
    rows = (
        spark.read.schema(YEARLY_NAME_SCHEMA)
        .option("header", False)
        .option("encoding", "ISO-8859-1")
        .option("mode", "FAILFAST")
        .option("pathGlobFilter", YEARLY_NAME_GLOB)
        .csv(folder)
    )
    year = F.regexp_extract(F.col("_metadata.file_name"), r"^yob(\d{4})\.txt$", 1).cast("int")
    return rows.select(year.alias("year"), "name", "sex", "occurences")


def append_to_table(spark: SparkSession, df: DataFrame, database: str, table: str, location: str) -> None:
    """Append ``df`` to a Parquet table at ``location``, creating the database and table if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    df.write.mode("append").format("parquet").option("path", location).saveAsTable(f"`{database}`.`{table}`")


def convert_with_status(
    spark: SparkSession, folder: str, target: str, columns: Sequence[tuple[str, str]]
) -> DataFrame:
    """Convert headerless CSV files to Parquet, skipping bad files, and report every file.

    A file fails when any non-blank line holds more fields than declared
    (quoted commas stay inside their field) or a typed field is missing or
    does not parse. Good files' rows are
    written to ``target``; every listed file, empty ones included, gets a
    status row ``(file_name, status, row_count)``. File scans skip empty
    files, so the report starts from a file-system listing (names only).
    """
    files = spark.createDataFrame([(n,) for n in list_file_names(spark, folder)], "file_name string")
    lines = (
        spark.read.text(folder)
        .where(F.trim(F.col("value")) != "")
        .withColumn("file_name", F.col("_metadata.file_name"))
    )
    # One spare text field reveals lines with more fields than declared;
    # from_csv honours quoting, so a quoted comma stays inside its field.
    spare = "_extra_field"
    text_schema = ", ".join(f"`{name}` string" for name, _ in columns) + f", `{spare}` string"
    fields = F.from_csv(F.col("value"), text_schema)
    typed = [
        (fields[name] if kind == "string" else F.trim(fields[name]).try_cast(kind)).alias(name)
        for name, kind in columns
    ]
    parsed = lines.select("file_name", fields[spare].isNull().alias("_fits"), *typed)
    ok_line = F.col("_fits")
    for name, kind in columns:
        if kind != "string":
            ok_line = ok_line & F.col(name).isNotNull()
    per_file = parsed.groupBy("file_name").agg(
        F.count_if(~ok_line).alias("_bad"), F.count(F.lit(1)).alias("_rows")
    )
    good_files = per_file.where(F.col("_bad") == 0).select("file_name")
    good_rows = parsed.join(good_files, "file_name", "left_semi").select("file_name", *[n for n, _ in columns])
    good_rows.write.mode("errorifexists").parquet(target)
    written = spark.read.parquet(target).groupBy("file_name").agg(F.count(F.lit(1)).alias("row_count"))
    status = files.join(per_file, "file_name", "left").join(written, "file_name", "left")
    return status.select(
        "file_name",
        F.when(F.coalesce(F.col("_bad"), F.lit(0)) > 0, F.lit("failed")).otherwise(F.lit("processed")).alias("status"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with types inferred from the data (costs an extra pass over the files)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Headered CSV (plain or gzip) with a declared schema, or every column as text without one."""
    reader = spark.read.option("header", True)
    return reader.schema(schema).csv(path) if schema else reader.csv(path)


def read_headerless(spark: SparkSession, path: str, schema: str, encoding: str = "UTF-8") -> DataFrame:
    """Headerless delimited files of one layout (for example the per-state name files)."""
    return spark.read.schema(schema).option("header", False).option("encoding", encoding).csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as headered UTF-8 CSV files."""
    df.write.mode(mode).option("header", True).option("encoding", "UTF-8").csv(path)


def rebalance(df: DataFrame, partitions: int = 24) -> DataFrame:
    """Spread rows of an unsplittable scan (such as one gzip file) over ``partitions`` tasks."""
    return df.repartition(partitions)
