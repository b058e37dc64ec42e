"""Substring counting over text lines: exact, case-sensitive, on stored code points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_containing(lines: DataFrame, needle: str) -> DataFrame:
    """Rows whose `line` contains ``needle`` literally (no regex, no normalisation)."""
    return lines.where(F.col("line").contains(F.lit(needle)))


def count_containing(lines: DataFrame, needles=("a", "b")) -> DataFrame:
    """`needle, n_lines` for each distinct needle, all counted in one scan.

    A line counts once per needle however often it occurs, and may count
    for several needles; the empty needle matches every line.
    """
    distinct = list(dict.fromkeys(needles))
    counts = lines.agg(*[F.count_if(F.col("line").contains(F.lit(n))).alias(f"n{i}")
                         for i, n in enumerate(distinct)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("needle"), F.col(f"n{i}").alias("n_lines"))
        for i, n in enumerate(distinct)
    ])).alias("r")).select("r.needle", "r.n_lines")


def per_file_line_counts(lines: DataFrame) -> DataFrame:
    """Per path: lines, lines with `a`, lines with `b`, and empty lines."""
    line = F.col("line")
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(line.contains("a")).alias("n_with_a"),
        F.count_if(line.contains("b")).alias("n_with_b"),
        F.count_if(line == "").alias("n_empty"),
    )
