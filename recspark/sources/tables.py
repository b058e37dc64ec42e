"""Stored input tables, one Parquet dataset per name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.sources.lines import read_lines

# Schemas of the input tables.  Declaring them skips reading Parquet footers
# on the driver each time a job opens a table.
INPUT_SCHEMAS = {
    "rating_lines": "line string, file string",
    "movie_lines": "line string",
    "new_movie_lines": "line string",
    "answers": "answer_id bigint, user_id bigint, movie_id bigint, entry string, entered_at timestamp",
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
    "text_lines": "path string, line_no bigint, line string",
}


def _reader(spark: SparkSession, name: str):
    schema = INPUT_SCHEMAS.get(name)
    return spark.read.schema(schema) if schema else spark.read


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; filters and projections reach the scan."""
    return _reader(spark, name).parquet(f"{base.rstrip('/')}/{name}.parquet")


def store_text_files(spark: SparkSession, base: str, ratings: str | None = None, movies: str | None = None,
                     text: str | None = None, encoding: str = "UTF-8") -> None:
    """Store plain text files as the input tables that the jobs read from ``base``.

    ``ratings`` and ``movies`` are files or folders of `::`-separated lines, ``text`` of any
    lines.  A rating line keeps the name of its file, a text line the whole path; lines of text
    are not numbered.  Fails if a table is there already.
    """
    def write(lines: DataFrame, name: str) -> None:
        lines.write.parquet(f"{base.rstrip('/')}/{name}.parquet")

    if ratings:
        write(read_lines(spark, ratings, encoding, with_file=True)
              .withColumn("file", F.substring_index("file", "/", -1)), "rating_lines")
    if movies:
        write(read_lines(spark, movies, encoding), "movie_lines")
    if text:
        write(read_lines(spark, text, encoding, with_file=True).withColumnRenamed("file", "path"), "text_lines")
