"""Catalogue lines `movie_id::title::genres` into `(movie_id, title)` rows.

A line is valid when field 1, trimmed of spaces, tabs and carriage returns,
is a 32-bit integer and field 2, trimmed the same way, is not empty.  The
title keeps everything inside (quotes, commas, colons, Unicode); genres and
later fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.functions.parsing import field, split_fields, strict_int, strip
from recspark.functions.rows import rows_where


def classify_movie_lines(lines: DataFrame, sep: str = "::") -> DataFrame:
    """Add parsed `movie_id, title` and a `valid` flag to every catalogue line."""
    parts = split_fields("line", sep)
    title = strip(field(parts, 1))
    parsed = lines.select(
        "*",
        strict_int(strip(field(parts, 0))).alias("movie_id"),
        F.when(title != "", title).alias("title"),
    )
    valid = F.col("movie_id").isNotNull() & F.col("title").isNotNull()
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def parse_movie_lines(lines: DataFrame, on_error: str = "drop", sep: str = "::") -> DataFrame:
    """Valid catalogue rows `movie_id, title`; repeated lines stay repeated.

    ``on_error="fail"`` stops the job at the first bad line instead.
    """
    message = F.concat(F.lit("bad catalogue line: "), F.col("line")) if on_error == "fail" else None
    return rows_where(classify_movie_lines(lines, sep), F.col("valid"), ["movie_id", "title"], message)


def read_items(spark, path: str, sep: str = "::", on_error: str = "fail",
               encoding: str = "UTF-8") -> DataFrame:
    """Catalogue files under ``path`` as `movie_id, title` rows (repeats kept)."""
    from recspark.sources.lines import read_lines
    return parse_movie_lines(read_lines(spark, path, encoding), on_error=on_error, sep=sep)


def bad_movie_lines(lines: DataFrame) -> DataFrame:
    """Catalogue lines that fail to parse, copied exactly."""
    return rows_where(classify_movie_lines(lines), ~F.col("valid"), ["line"])
