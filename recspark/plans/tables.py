"""Jobs that keep tables between runs: ingest, catalogue upsert, latest-rating merge.

Tables live under a store folder on shared storage.  Each job writes one
new folder per run or batch and only then records it, so a stop at any
moment leaves either the old state or the new one:

* ingest appends `ratings/batch=N` and `quarantine/batch=N`, then writes
  the list of loaded files to `_loaded/batch=N`, the commit record.  A
  restart finds batch N unrecorded, recomputes it from the same pending
  files and overwrites its folders; readers only see recorded batches.
* the catalogue is rewritten as `version=N+1`, recorded once complete; readers take the last
  recorded version.
* the latest-rating table is a base and the changes since, each recorded once complete.  A batch
  only adds its own rows as `changes/part=N`; they are merged when the table is read, and now and
  then written to a new base.

Both merges are order-free aggregates, so replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.operators.catalog import unique_titles
from recspark.operators.quality import latest_ratings
from recspark.operators.splits import split_ratings
from recspark.plans import inputs
from recspark.plans.reference_sql import VALID_RATINGS_CTE, with_ctes
from recspark.session import scratch_path
from recspark.sources.catalog import classify_movie_lines
from recspark.sources.ratings import classify_rating_lines, parse_rating_lines
from recspark.sources.versions import last_recorded, read_if_any, read_version, record, write_version


# ---------------------------------------------------------------- ingest

RATINGS_TABLE = "user_id int, movie_id int, rating double, ts bigint, file string, split string"


def committed_ratings(spark: SparkSession, store: str) -> DataFrame | None:
    """The ratings table restricted to recorded batches (the consistent content)."""
    log = read_if_any(spark, f"{store}/_loaded")
    data = read_if_any(spark, f"{store}/ratings")
    if log is None or data is None:
        return None
    done = log.select("batch").distinct()
    return data.join(done, "batch", "left_semi")


def ingest_batch(spark: SparkSession, lines: DataFrame, store: str,
                 max_files: int | None = None, stop_before_commit: bool = False) -> int:
    """Load the files of ``lines`` not yet recorded as one batch; returns the file count.

    ``lines`` is `(line, file)`.  ``max_files`` takes only the first files
    by name.  ``stop_before_commit`` writes the data but not the record, as
    a crash at that point would (used to test restarts).
    """
    log = read_if_any(spark, f"{store}/_loaded")
    batch = -1 if log is None else (log.agg(F.max("batch")).first()[0])
    batch = 0 if batch is None else batch + 1
    files = lines.select("file").distinct()
    if log is not None:
        files = files.join(log.select("file"), "file", "left_anti")
    if max_files:
        files = files.orderBy("file").limit(max_files)
    files = files.persist()
    n_files = files.count()
    if n_files == 0:
        files.unpersist()
        return 0
    rows = classify_rating_lines(lines.join(files, "file", "left_semi"))
    valid = split_ratings(rows.where("valid").select("user_id", "movie_id", "rating", "ts", "file"))
    (valid.write.mode("overwrite").partitionBy("split")
     .parquet(f"{store}/ratings/batch={batch}"))
    (rows.where(~F.col("valid")).select("line", "file").write.mode("overwrite")
     .parquet(f"{store}/quarantine/batch={batch}"))
    if not stop_before_commit:
        files.coalesce(1).write.mode("overwrite").parquet(f"{store}/_loaded/batch={batch}")
    files.unpersist()
    return n_files


def ingest_ratings(spark: SparkSession, lines: DataFrame, store: str,
                   max_files_per_batch: int | None = None) -> DataFrame:
    """Load every pending file, batch after batch, and return the committed table."""
    while ingest_batch(spark, lines, store, max_files_per_batch):
        pass
    table = committed_ratings(spark, store)
    if table is None:
        return spark.createDataFrame([], RATINGS_TABLE)
    return table.select("user_id", "movie_id", "rating", "ts", "file", "split")


def ingest_ratings_table(spark: SparkSession, base: str) -> DataFrame:
    """Load all rating files into a fresh store, then run the load again (a no-op)."""
    store = scratch_path(spark, "ratings_store")
    lines = inputs.rating_lines(spark, base)
    ingest_ratings(spark, lines, store)
    return ingest_ratings(spark, lines, store)


# ------------------------------------------------------------- catalogue

def upsert_catalog(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Merge catalogue lines into the keyed catalogue; bad lines are quarantined."""
    current = read_version(spark, f"{store}/catalog")
    rows = classify_movie_lines(lines)
    parsed = rows.where("valid").select("movie_id", "title")
    merged = unique_titles(parsed if current is None else current.unionByName(parsed))
    nxt = last_recorded(spark, f"{store}/catalog") + 1
    (rows.where(~F.col("valid")).select("line").write.mode("overwrite")
     .parquet(f"{store}/bad_lines/version={nxt}"))
    write_version(merged.repartition("movie_id").sortWithinPartitions("movie_id"), f"{store}/catalog")
    return read_version(spark, f"{store}/catalog")


def upsert_movie_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Merge the catalogue lines into a fresh keyed table, then merge them again."""
    store = scratch_path(spark, "catalog_store")
    lines = inputs.movie_lines(spark, base)
    upsert_catalog(spark, lines, store)
    return upsert_catalog(spark, lines, store).select("movie_id", "title")


# --------------------------------------------------------- latest ratings

# Batches whose changes are merged on read before a new base is written.
COMPACT_AFTER = 8


def rating_versions(spark: SparkSession, store: str) -> DataFrame:
    """All recorded rows of the latest-rating table: the base, and the changes that it does not hold yet."""
    held, last = last_recorded(spark, f"{store}/base"), last_recorded(spark, f"{store}/changes")
    changes = spark.read.parquet(f"{store}/changes").where((F.col("part") > held) & (F.col("part") <= last)).drop("part")
    return changes if held < 0 else changes.unionByName(spark.read.parquet(f"{store}/base/upto={held}"))


def compact_ratings(spark: SparkSession, store: str) -> None:
    """Write a new base that holds every change recorded so far, each distinct row once."""
    last = last_recorded(spark, f"{store}/changes")
    rating_versions(spark, store).distinct().write.mode("overwrite").parquet(f"{store}/base/upto={last}")
    record(spark, f"{store}/base", last)


def merge_ratings_batch(spark: SparkSession, rows: DataFrame, store: str, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Upsert parsed rating rows and return the latest-rating table.

    The batch writes only its own distinct rows; every ``compact_after`` batches the changes are merged into a
    new base.  Replaying a batch adds rows that the table holds already, so the result stays the same.
    """
    part = last_recorded(spark, f"{store}/changes") + 1
    rows.select("user_id", "movie_id", "rating", "ts").distinct().write.mode("overwrite").parquet(f"{store}/changes/part={part}")
    record(spark, f"{store}/changes", part)
    if part - last_recorded(spark, f"{store}/base") >= compact_after:
        compact_ratings(spark, store)
    return latest_ratings(rating_versions(spark, store))


def merge_latest_ratings(spark: SparkSession, base: str, n_batches: int = 3) -> DataFrame:
    """Upsert the rating files batch by batch (files grouped by a hash), then replay one."""
    store = scratch_path(spark, "latest_store")
    lines = inputs.rating_lines(spark, base)
    group = F.pmod(F.xxhash64("file"), F.lit(n_batches))
    result = None
    for b in list(range(n_batches)) + [0]:
        result = merge_ratings_batch(spark, parse_rating_lines(lines.where(group == b)), store)
    return result.select("user_id", "movie_id", "rating", "ts", "n_versions")


# Reference SQL (DuckDB) for the content each table job must leave behind.
INGEST_RATINGS_TABLE_SQL = with_ctes(VALID_RATINGS_CTE) + \
    " SELECT user_id, movie_id, rating, ts, file, split FROM labelled"
MERGE_LATEST_RATINGS_SQL = with_ctes(VALID_RATINGS_CTE) + """,
    v AS (SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn,
               count(*) OVER (PARTITION BY user_id, movie_id) AS n_versions FROM v)
    SELECT user_id, movie_id, rating, ts, n_versions FROM ranked WHERE rn = 1"""
