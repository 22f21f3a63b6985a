"""Named Parquet tables in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def table_files(folder: str, name: str) -> str:
    """The path of a table to read as a stream, whether it is one file or a folder of them.

    Streams take a plain path for a folder, so the path is given as a pattern.
    """
    return os.path.join(folder, f"{{{name}.parquet}}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))
