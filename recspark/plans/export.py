"""Clean text files for programs that stop at the first bad line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.plans import inputs
from recspark.plans.reference_sql import CATALOG_CTE, VALID_RATINGS_CTE, with_ctes
from recspark.session import scratch_path
from recspark.sources.ratings import clean_rating_lines

RATINGS, MOVIES = "ratings.dat", "movies.dat"


def export_text(lines: DataFrame, catalog: DataFrame, out: str) -> None:
    """Write ``out/ratings.dat`` and ``out/movies.dat``, each a folder of UTF-8 files with one record a line.

    ``lines`` are raw rating lines: the valid ones are written with their fields as typed.  ``catalog`` has
    one `movie_id, title` per movie; a line break inside a title becomes a space.
    """
    clean_rating_lines(lines).write.option("lineSep", "\n").text(f"{out}/{RATINGS}")
    title = F.translate("title", "\r\n", "  ")
    catalog.select(F.concat_ws("::", F.col("movie_id").cast("string"), title).alias("line")).write.option("lineSep", "\n").text(f"{out}/{MOVIES}")


def export_clean_text_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the ratings and the catalogue as clean text files and return their lines, read back from storage."""
    out = scratch_path(spark, "clean-text")
    export_text(inputs.rating_lines(spark, base), inputs.catalog(spark, base), out)
    ratings, movies = (spark.read.option("lineSep", "\n").text(f"{out}/{name}").select(F.lit(name).alias("file"), F.col("value").alias("line"))
                       for name in (RATINGS, MOVIES))
    return ratings.unionByName(movies)


EXPORT_CLEAN_TEXT_FILES_SQL = with_ctes(VALID_RATINGS_CTE, CATALOG_CTE) + """
    SELECT 'ratings.dat' AS file, concat_ws('::', trim(string_split(line, '::')[1], ' ' || chr(9) || chr(13)),
        trim(string_split(line, '::')[2], ' ' || chr(9) || chr(13)), trim(string_split(line, '::')[3], ' ' || chr(9) || chr(13)),
        trim(string_split(line, '::')[4], ' ' || chr(9) || chr(13))) AS line FROM rating_checked WHERE valid
    UNION ALL SELECT 'movies.dat', movie_id || '::' || replace(replace(title, chr(13), ' '), chr(10), ' ') FROM catalog"""
