"""Rating log lines `user::movie::rating::timestamp` into typed rows.

A line is valid when its first four `::` fields, trimmed of spaces, tabs and
carriage returns, are a 32-bit user id, a 32-bit movie id, a decimal rating
and a 64-bit timestamp.  Trailing empty fields are dropped before counting,
which the NULL checks below cover: an empty or missing field among the first
four fails its type check.  Further fields are ignored.

Parsing is a single projection, so at any scale it runs inside the scan
stage with no shuffle, and the valid and bad sides are two filters over the
same classified frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recspark.functions.parsing import FIELD_SEPARATOR, field, split_fields, strict_decimal, strict_int, strict_long, strip
from recspark.functions.rows import rows_where

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def classify_rating_lines(lines: DataFrame, sep: str = "::") -> DataFrame:
    """Add parsed `user_id, movie_id, rating, ts` and a `valid` flag to every line.

    Extra input columns (such as `file`) are carried along unchanged.
    """
    parts = split_fields("line", sep)
    parsed = lines.select(
        "*",
        strict_int(strip(field(parts, 0))).alias("user_id"),
        strict_int(strip(field(parts, 1))).alias("movie_id"),
        strict_decimal(strip(field(parts, 2))).alias("rating"),
        strict_long(strip(field(parts, 3))).alias("ts"),
    )
    valid = (F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
             & F.col("rating").isNotNull() & F.col("ts").isNotNull())
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def parse_rating_lines(lines: DataFrame, keep: tuple[str, ...] = ("file",),
                       on_error: str = "drop", sep: str = "::") -> DataFrame:
    """Valid rating rows `user_id, movie_id, rating, ts` plus the ``keep`` columns present.

    ``on_error="drop"`` skips bad lines (see bad_rating_lines for them);
    ``on_error="fail"`` stops the job at the first bad line.
    """
    extra = [c for c in keep if c in lines.columns]
    message = F.concat(F.lit("bad rating line: "), F.col("line")) if on_error == "fail" else None
    return rows_where(classify_rating_lines(lines, sep), F.col("valid"), [*RATING_COLUMNS, *extra], message)


def clean_rating_lines(lines: DataFrame) -> DataFrame:
    """`line` for every valid rating row: its first four fields as typed, without the blanks around them."""
    parts = split_fields("line")
    fields = [strip(field(parts, i)) for i in range(len(RATING_COLUMNS))]
    checked = classify_rating_lines(lines).select("valid", F.concat_ws(FIELD_SEPARATOR, *fields).alias("line"))
    return rows_where(checked, F.col("valid"), ["line"])


def read_ratings(spark, path: str, sep: str = "::", on_error: str = "fail",
                 encoding: str = "UTF-8") -> DataFrame:
    """Rating files under ``path`` as typed rows `user_id, movie_id, rating, ts, file`.

    ``on_error="fail"`` stops at the first bad line; ``"drop"`` skips it.
    """
    from recspark.sources.lines import read_lines
    return parse_rating_lines(read_lines(spark, path, encoding, with_file=True),
                              on_error=on_error, sep=sep)


def bad_rating_lines(lines: DataFrame) -> DataFrame:
    """The lines that fail to parse, copied exactly, with their other columns."""
    extra = [c for c in lines.columns if c != "line"]
    return rows_where(classify_rating_lines(lines), ~F.col("valid"), ["line", *extra])


def counts_of_lines() -> list[Column]:
    """`n_lines, n_valid, n_bad` as aggregates over a classified frame."""
    return [F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("valid")).alias("n_valid"), F.count_if(~F.col("valid")).alias("n_bad")]


def parse_counts(classified: DataFrame) -> DataFrame:
    """One row: `n_lines, n_valid, n_bad` over a classified frame, in one pass."""
    return classified.agg(*counts_of_lines())
