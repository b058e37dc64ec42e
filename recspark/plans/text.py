"""The line counter and its relatives over `text_lines(path, line_no, line)`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recspark.operators import text as ops
from recspark.sources.tables import read_table


def text_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines")


def line_count_ab(spark: SparkSession, base: str) -> DataFrame:
    """How many lines contain `a` and how many contain `b`, in one scan."""
    return ops.count_containing(text_lines(spark, base), ("a", "b"))


def count_lines_containing(spark: SparkSession, base: str, needles=("a", "b")) -> DataFrame:
    return ops.count_containing(text_lines(spark, base), needles)


def filter_lines_containing(spark: SparkSession, base: str, needle: str = "a") -> DataFrame:
    return ops.filter_containing(text_lines(spark, base), needle).select("path", "line_no", "line")


def per_file_line_counts(spark: SparkSession, base: str) -> DataFrame:
    return ops.per_file_line_counts(text_lines(spark, base))


LINE_COUNT_AB_SQL = """SELECT 'a' AS needle, count(*) FILTER (WHERE contains(line, 'a')) AS n_lines FROM text_lines
    UNION ALL SELECT 'b', count(*) FILTER (WHERE contains(line, 'b')) FROM text_lines"""
COUNT_LINES_CONTAINING_SQL = LINE_COUNT_AB_SQL
FILTER_LINES_CONTAINING_SQL = "SELECT path, line_no, line FROM text_lines WHERE contains(line, 'a')"
PER_FILE_LINE_COUNTS_SQL = """SELECT path, count(*) AS n_lines,
    count(*) FILTER (WHERE contains(line, 'a')) AS n_with_a,
    count(*) FILTER (WHERE contains(line, 'b')) AS n_with_b,
    count(*) FILTER (WHERE line = '') AS n_empty FROM text_lines GROUP BY path"""
