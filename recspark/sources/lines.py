"""Plain text files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8",
               with_file: bool = False) -> DataFrame:
    """One row per line of the text files under ``path``.

    Lines are split on line feeds only, so a carriage return before the
    line feed stays part of the line, as the parsers expect.  Files in
    another encoding (for example ISO-8859-1) are decoded from their raw
    bytes.  ``with_file`` adds the path each line came from.
    """
    df = spark.read.option("lineSep", "\n").text(path)
    line = F.col("value")
    if encoding.upper().replace("_", "-") not in ("UTF-8", "UTF8"):
        line = F.decode(line.cast("binary"), encoding)
    cols = [line.alias("line")]
    if with_file:
        cols.append(F.col("_metadata.file_path").alias("file"))
    return df.select(*cols)
