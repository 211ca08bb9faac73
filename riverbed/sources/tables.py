"""Loading the landed tables of a table folder.

Each table is a Parquet file or folder named ``<name>.parquet`` under a root
folder. Reads are lazy; Catalyst prunes the columns and pushes filters into
the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table by name from a table folder."""
    return spark.read.parquet(table_path(root, name))
