"""Data-quality checks over parsed rating rows that keep their `file`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recspark.functions.times import SECONDS_PER_DAY, file_day

LATE_AFTER_DAYS = 7


def days_late() -> Column:
    """Arrival day in the file name minus the UTC day of ts, in whole days.

    Counted in day numbers, not dates, so it holds for every ts; more days than an int holds count as the most it does.
    """
    days = F.unix_date(file_day("file")) - F.floor(F.col("ts") / SECONDS_PER_DAY)
    return F.least(F.greatest(days, F.lit(-(1 << 31))), F.lit((1 << 31) - 1)).cast("int")


def with_days_late(ratings: DataFrame) -> DataFrame:
    """Add `days_late`, see there."""
    return ratings.withColumn("days_late", days_late())


def late_rating_lines(ratings: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Valid rows that arrived more than ``after_days`` days after they were made."""
    return (with_days_late(ratings).where(F.col("days_late") > after_days)
            .select("user_id", "movie_id", "rating", "ts", "file",
                    "days_late"))


def duplicate_rating_pairs(ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs with two or more rows, and how the repeats differ."""
    return (ratings.groupBy("user_id", "movie_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("rating").alias("n_ratings"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .where(F.col("n_rows") >= 2))


def redelivered_ratings(ratings: DataFrame) -> DataFrame:
    """Parsed ratings found in two or more distinct files."""
    return (ratings.groupBy("user_id", "movie_id", "rating", "ts")
            .agg(F.count_distinct("file").alias("n_files"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.min("file").alias("first_file"), F.max("file").alias("last_file"))
            .where(F.col("n_files") >= 2))


def ingest_audit_per_file(classified: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per arrived file: lines, valid, bad and late lines, and the ts range of valid rows.

    ``classified`` is the output of classify_rating_lines with a `file` column.
    """
    valid = F.col("valid")
    late = valid & (days_late() > after_days)
    return (classified.groupBy("file")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(valid).alias("n_valid"),
                 F.count_if(~valid).alias("n_bad"),
                 F.count_if(late).alias("n_late"),
                 F.min(F.when(valid, F.col("ts"))).alias("min_ts"),
                 F.max(F.when(valid, F.col("ts"))).alias("max_ts"))
            .select("file", file_day("file").alias("file_day"), "n_lines", "n_valid",
                    "n_bad", "n_late", "min_ts", "max_ts"))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user, movie): the rating with the greatest ts (then greatest rating).

    `n_versions` counts distinct (rating, ts) values, so re-delivered lines
    add nothing.  Every output column is an order-free aggregate, so
    applying rows in any order or batches gives the same table.
    """
    return (ratings.groupBy("user_id", "movie_id")
            .agg(F.max(F.struct("ts", "rating")).alias("v"),
                 F.count_distinct("rating", "ts").alias("n_versions"))
            .select("user_id", "movie_id", F.col("v.rating").alias("rating"),
                    F.col("v.ts").alias("ts"), "n_versions"))
