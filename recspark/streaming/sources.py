"""Streaming readers for arriving rating files, answers and text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATING_LINES_SCHEMA = "line string, file string"
ANSWERS_SCHEMA = ("answer_id bigint, user_id bigint, movie_id bigint, entry string, "
                  "entered_at timestamp")
TEXT_LINES_SCHEMA = "path string, line_no bigint, line string"


def rating_line_stream(spark: SparkSession, landing: str, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """`line, file` rows of arriving rating files, oldest landing file first.

    ``fmt="parquet"``: landing files hold `(line, file)` rows packed by the
    delivery system.  ``fmt="text"``: landing files are the raw rating files
    themselves; `file` is their path below the landing folder.
    """
    reader = spark.readStream.option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "text":
        root = landing.rstrip("/") + "/"
        df = reader.option("lineSep", "\n").option("recursiveFileLookup", "true").text(landing)
        path = F.col("_metadata.file_path")
        return df.select(F.col("value").alias("line"),
                         F.regexp_replace(path, r"^.*?" + _escape(root), "").alias("file"))
    return reader.schema(RATING_LINES_SCHEMA).parquet(landing)


def _escape(text: str) -> str:
    import re
    return re.escape(text)


def table_stream(spark: SparkSession, landing: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of arriving Parquet files with a fixed schema."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)
