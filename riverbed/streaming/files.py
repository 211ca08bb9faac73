"""Streaming newly arriving files into a Parquet table."""

from __future__ import annotations

from pyspark.sql import SparkSession


def stream_csv_arrivals(
    spark: SparkSession,
    folder: str,
    schema: str,
    table: str,
    checkpoint: str,
    header: bool = True,
    max_files: int | None = None,
) -> None:
    """Append every new ``.csv`` file of ``folder`` to the Parquet table at ``table``, once.

    The file source remembers processed files in the checkpoint and the
    Parquet file sink commits each batch in its own log, so a stopped and
    restarted run neither skips nor repeats a file. Files of other types are
    ignored. Processes what is there now, then stops.
    """
    reader = spark.readStream.schema(schema).option("header", header).option("pathGlobFilter", "*.csv")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (
        reader.csv(folder)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
