"""Stored tables that are replaced as a whole, one recorded version after the other.

A version is written to its own folder and recorded once it is complete.  Readers take
the last recorded one, so they find a whole table during a write and after a stop in the
middle of one; the next write then replaces the unrecorded folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def last_recorded(spark: SparkSession, path: str) -> int:
    """The last number recorded as fully written to ``path``, -1 for none."""
    log = read_if_any(spark, f"{path}_recorded")
    top = None if log is None else log.agg(F.max("number")).first()[0]
    return -1 if top is None else top


def record(spark: SparkSession, path: str, number: int) -> None:
    """Record that folder ``number`` of ``path`` is complete; only then do readers see it."""
    spark.range(number, number + 1).toDF("number").coalesce(1).write.mode("append").parquet(f"{path}_recorded")


def read_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The last recorded version of the table at ``path``, or None before the first."""
    top = last_recorded(spark, path)
    return None if top < 0 else spark.read.parquet(f"{path}/version={top}")


def write_version(table: DataFrame, path: str) -> None:
    """Write ``table`` as the next version of the table at ``path``; earlier ones stay."""
    number = last_recorded(table.sparkSession, path) + 1
    table.write.mode("overwrite").parquet(f"{path}/version={number}")
    record(table.sparkSession, path, number)
