"""Jobs over the rating logs: parsing, counts, rankings, splits and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recspark.operators import quality, splits, votes
from recspark.operators.catalog import attach_titles, orphan_rated_movies as orphans
from recspark.plans import inputs
from recspark.plans.reference_sql import CATALOG_CTE, OFFER_CTE, VALID_RATINGS_CTE, with_ctes
from recspark.functions.sampling import keep_fraction
from recspark.session import scratch_path
from recspark.sources import answers as answer_source
from recspark.sources import ratings as rating_source


def parse_rating_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Valid rating rows with the file they came from.

    The log is read once: all lines are written to ``out/lines``, marked by whether they parse, and
    counted on the way.  Nothing has to be sorted for that, so a task holds few lines at a time.  Bad lines are set aside with their file in ``out/bad_lines`` and the numbers
    of good and bad lines in ``out/counts``; ``out`` is a fresh shared folder unless given.
    """
    out = out or scratch_path(spark, "parsed_ratings")
    counts = Observation("parsed_rating_lines")
    rows = inputs.classified_ratings(spark, base).observe(counts, *rating_source.counts_of_lines())
    kept = rows.select(*rating_source.RATING_COLUMNS, "file", F.when(~F.col("valid"), F.col("line")).alias("line"), "valid")
    kept.write.parquet(f"{out}/lines")
    stored = spark.read.schema(kept.schema).parquet(f"{out}/lines")
    stored.where("not valid").select("line", "file").write.parquet(f"{out}/bad_lines")
    found = counts.get
    spark.createDataFrame([tuple(found.get(c, 0) for c in ("n_lines", "n_valid", "n_bad"))],
                          "n_lines bigint, n_valid bigint, n_bad bigint").write.parquet(f"{out}/counts")
    return stored.where("valid").select(*rating_source.RATING_COLUMNS, "file")


def bad_rating_lines(spark: SparkSession, base: str) -> DataFrame:
    """Rating lines that fail to parse, copied exactly, with their file."""
    return rating_source.bad_rating_lines(inputs.rating_lines(spark, base)).select("line", "file")


def rating_parse_counts(spark: SparkSession, base: str) -> DataFrame:
    """One row: lines read, valid lines and bad lines."""
    return rating_source.parse_counts(inputs.classified_ratings(spark, base))


def rating_stats(spark: SparkSession, base: str) -> DataFrame:
    return votes.rating_stats(inputs.ratings(spark, base))


def movie_votes(spark: SparkSession, base: str) -> DataFrame:
    return votes.movie_votes(inputs.ratings(spark, base))


def top_voted(spark: SparkSession, base: str) -> DataFrame:
    return votes.top_voted(inputs.ratings(spark, base), 50)


def top_voted_titles(spark: SparkSession, base: str) -> DataFrame:
    top = votes.top_voted(inputs.ratings(spark, base), 50)
    return attach_titles(top, inputs.catalog(spark, base)).select("rank", "movie_id", "n_votes", "title")


def top_voted_per_year(spark: SparkSession, base: str) -> DataFrame:
    return votes.top_voted_per_year(inputs.ratings(spark, base), 10)


def rating_buckets(spark: SparkSession, base: str) -> DataFrame:
    return splits.with_bucket(inputs.ratings(spark, base))


def split_ratings(spark: SparkSession, base: str) -> DataFrame:
    return inputs.labelled(spark, base)


def add_personal_ratings(spark: SparkSession, base: str) -> DataFrame:
    return splits.add_personal(inputs.labelled(spark, base), inputs.personal(spark, base), "all")


def split_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Rows per split with every personal rating added to each split, in one scan of the log.

    Per-movie row counts by split answer both questions: their totals are
    the split sizes, and their row counts rank the movies offered to new
    users (whose usable answers are then added to every split).  The counts
    are materialized, so both branches read them and not the log.
    """
    labelled = inputs.labelled(spark, base)
    per_movie = splits.materialize(labelled.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_votes"),
        *[F.count_if(F.col("split") == s).alias(s) for s in splits.SPLITS]))
    top = votes.rank_top(per_movie.select("movie_id", "n_votes"), 50,
                         [F.desc("n_votes"), F.asc("movie_id")])
    offered = top.where(keep_fraction("movie_id", 0.2, 42)).select("movie_id")
    n_personal = answer_source.personal_ratings(inputs.answers(spark, base), offered) \
        .agg(F.count(F.lit(1)).alias("n_personal"))
    totals = per_movie.agg(*[F.sum(s).alias(s) for s in splits.SPLITS])
    parts = totals.unionByName(n_personal, allowMissingColumns=True)
    folded = parts.agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c)
                         for c in (*splits.SPLITS, "n_personal")])
    return folded.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("split"), (F.col(s) + F.col("n_personal")).cast("bigint").alias("n_rows"))
        for s in splits.SPLITS])).alias("r")).select("r.split", "r.n_rows")


def cold_start_counts(spark: SparkSession, base: str) -> DataFrame:
    return splits.cold_start_counts(inputs.labelled(spark, base))


def movie_votes_by_split(spark: SparkSession, base: str) -> DataFrame:
    return splits.votes_by_split(inputs.labelled(spark, base))


def movie_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    summary = votes.movie_rating_summary(inputs.ratings(spark, base))
    return attach_titles(summary, inputs.catalog(spark, base)).select(
        "movie_id", "title", "n_votes", "n_users", "mean_rating", "min_rating", "max_rating")


def user_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    return votes.user_activity_summary(inputs.ratings(spark, base))


def rating_value_histogram(spark: SparkSession, base: str) -> DataFrame:
    return votes.rating_value_histogram(inputs.ratings(spark, base))


def daily_rating_counts(spark: SparkSession, base: str) -> DataFrame:
    return votes.daily_rating_counts(inputs.ratings(spark, base))


def ratings_with_titles(spark: SparkSession, base: str) -> DataFrame:
    return attach_titles(inputs.ratings(spark, base), inputs.catalog(spark, base)).select(
        "user_id", "movie_id", "rating", "ts", "title")


def orphan_rated_movies(spark: SparkSession, base: str) -> DataFrame:
    return orphans(inputs.ratings(spark, base), inputs.catalog_rows(spark, base))


def duplicate_rating_pairs(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_rating_pairs(inputs.ratings(spark, base))


def redelivered_rating_lines(spark: SparkSession, base: str) -> DataFrame:
    return quality.redelivered_ratings(inputs.ratings_with_file(spark, base))


def late_rating_lines(spark: SparkSession, base: str) -> DataFrame:
    return quality.late_rating_lines(inputs.ratings_with_file(spark, base))


def ingest_audit_per_file(spark: SparkSession, base: str) -> DataFrame:
    return quality.ingest_audit_per_file(inputs.classified_ratings(spark, base))


def mean_baseline_rmse(spark: SparkSession, base: str) -> DataFrame:
    """RMSE of predicting the training mean for every validation rating.

    One scan: the mean squared error around a constant is the variance of the ratings plus the
    squared distance of their mean from it, so no second pass or join with the training mean is needed.
    """
    is_val, r = F.col("split") == "validation", F.col("rating")
    sums = inputs.labelled(spark, base).agg(
        F.avg(F.when(F.col("split") == "train", r)).alias("train_mean"),
        F.var_pop(F.when(is_val, r)).alias("variance"),
        F.avg(F.when(is_val, r)).alias("mean"),
        F.count_if(is_val).alias("n_scored"))
    distance = F.col("mean") - F.col("train_mean")
    return sums.select("train_mean", F.sqrt(F.col("variance") + distance * distance).alias("rmse"), "n_scored")


# Reference SQL (DuckDB) for the jobs above whose result is exact.
_R = with_ctes(VALID_RATINGS_CTE)
_RC = with_ctes(VALID_RATINGS_CTE, CATALOG_CTE)
_RCP = with_ctes(VALID_RATINGS_CTE, CATALOG_CTE, OFFER_CTE)

PARSE_RATING_LINES_SQL = _R + " SELECT user_id, movie_id, rating, ts, file FROM ratings"
BAD_RATING_LINES_SQL = _R + " SELECT line, file FROM rating_checked WHERE NOT valid"
RATING_PARSE_COUNTS_SQL = _R + """ SELECT count(*) AS n_lines, count(*) FILTER (WHERE valid) AS n_valid,
    count(*) FILTER (WHERE NOT valid) AS n_bad FROM rating_checked"""
RATING_STATS_SQL = _R + """ SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_movies FROM ratings"""
MOVIE_VOTES_SQL = _R + " SELECT movie_id, count(*) AS n_votes FROM ratings GROUP BY movie_id"
TOP_VOTED_SQL = _R + """ SELECT CAST(row_number() OVER (ORDER BY n_votes DESC, movie_id) AS INTEGER) AS rank,
    movie_id, n_votes FROM (SELECT movie_id, count(*) AS n_votes FROM ratings GROUP BY movie_id)
    ORDER BY n_votes DESC, movie_id LIMIT 50"""
TOP_VOTED_TITLES_SQL = _RC + """, top AS (
    SELECT row_number() OVER (ORDER BY n_votes DESC, movie_id) AS rank, movie_id, n_votes
    FROM (SELECT movie_id, count(*) AS n_votes FROM ratings GROUP BY movie_id)
    ORDER BY n_votes DESC, movie_id LIMIT 50)
    SELECT t.rank, t.movie_id, t.n_votes, c.title FROM top t LEFT JOIN catalog c USING (movie_id)"""
TOP_VOTED_PER_YEAR_SQL = _R + """, counts AS (
    SELECT CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year,
           movie_id, count(*) AS n_votes FROM ratings GROUP BY ALL),
    ranked AS (SELECT year, row_number() OVER (PARTITION BY year ORDER BY n_votes DESC, movie_id) AS rank,
           movie_id, n_votes FROM counts)
    SELECT year, rank, movie_id, n_votes FROM ranked WHERE rank <= 10"""
RATING_BUCKETS_SQL = _R + " SELECT user_id, movie_id, rating, ts, CAST(ts % 10 AS INTEGER) AS bucket FROM ratings"
SPLIT_RATINGS_SQL = _R + " SELECT user_id, movie_id, rating, ts, split FROM labelled"
ADD_PERSONAL_RATINGS_SQL = _RCP + """ SELECT user_id, movie_id, rating, ts, split, 'log' AS source FROM labelled
    UNION ALL
    SELECT p.user_id, p.movie_id, p.rating, NULL::BIGINT AS ts, s.split, 'personal' AS source
    FROM personal p, (VALUES ('train'), ('validation'), ('test')) s(split)"""
SPLIT_SIZES_SQL = _RCP + """, names AS (SELECT * FROM (VALUES ('train'), ('validation'), ('test')) s(split))
    SELECT n.split, (SELECT count(*) FROM labelled l WHERE l.split = n.split)
                    + (SELECT count(*) FROM personal) AS n_rows FROM names n"""
COLD_START_COUNTS_SQL = _R + """,
    tu AS (SELECT DISTINCT user_id FROM labelled WHERE split = 'train'),
    tm AS (SELECT DISTINCT movie_id FROM labelled WHERE split = 'train'),
    held AS (SELECT l.split, l.user_id, tu.user_id IS NULL AS new_user, tm.movie_id IS NULL AS new_movie
             FROM labelled l LEFT JOIN tu USING (user_id) LEFT JOIN tm USING (movie_id)
             WHERE l.split <> 'train'),
    names AS (SELECT * FROM (VALUES ('validation'), ('test')) s(split))
    SELECT n.split,
        (SELECT count(*) FROM held h WHERE h.split = n.split) AS n_rows,
        (SELECT count(*) FROM held h WHERE h.split = n.split AND new_user) AS n_new_user_rows,
        (SELECT count(*) FROM held h WHERE h.split = n.split AND new_movie) AS n_new_movie_rows,
        (SELECT count(DISTINCT user_id) FROM held h WHERE h.split = n.split AND new_user) AS n_new_users
    FROM names n"""
MOVIE_VOTES_BY_SPLIT_SQL = _R + " SELECT movie_id, split, count(*) AS n_votes FROM labelled GROUP BY ALL"
MOVIE_RATING_SUMMARY_SQL = _RC + """ SELECT r.movie_id, c.title, count(*) AS n_votes,
    count(DISTINCT r.user_id) AS n_users, avg(r.rating) AS mean_rating, min(r.rating) AS min_rating,
    max(r.rating) AS max_rating FROM ratings r LEFT JOIN catalog c USING (movie_id) GROUP BY r.movie_id, c.title"""
USER_ACTIVITY_SUMMARY_SQL = _R + """ SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
    avg(rating) AS mean_rating, min(ts) AS first_ts, max(ts) AS last_ts FROM ratings GROUP BY user_id"""
RATING_VALUE_HISTOGRAM_SQL = _R + """ SELECT rating, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
    FROM ratings GROUP BY rating"""
DAILY_RATING_COUNTS_SQL = _R + """ SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day,
    count(*) AS n_ratings, count(DISTINCT user_id) AS n_users FROM ratings GROUP BY 1"""
RATINGS_WITH_TITLES_SQL = _RC + """ SELECT r.user_id, r.movie_id, r.rating, r.ts, c.title
    FROM ratings r LEFT JOIN catalog c USING (movie_id)"""
ORPHAN_RATED_MOVIES_SQL = _RC + """ SELECT movie_id, count(*) AS n_votes, count(DISTINCT user_id) AS n_users
    FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movie_rows) GROUP BY movie_id"""
DUPLICATE_RATING_PAIRS_SQL = _R + """ SELECT user_id, movie_id, count(*) AS n_rows,
    count(DISTINCT rating) AS n_ratings, min(ts) AS first_ts, max(ts) AS last_ts
    FROM ratings GROUP BY user_id, movie_id HAVING count(*) >= 2"""
REDELIVERED_RATING_LINES_SQL = _R + """ SELECT user_id, movie_id, rating, ts, count(DISTINCT file) AS n_files,
    count(*) AS n_rows, min(file) AS first_file, max(file) AS last_file
    FROM ratings GROUP BY user_id, movie_id, rating, ts HAVING count(DISTINCT file) >= 2"""
LATE_RATING_LINES_SQL = _R + """, d AS (SELECT *, CAST(regexp_extract(file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)
        - DATE '1970-01-01' - CAST(floor(ts / 86400) AS BIGINT) AS days_late FROM ratings)
    SELECT user_id, movie_id, rating, ts, file, CAST(days_late AS INTEGER) AS days_late FROM d WHERE days_late > 7"""
INGEST_AUDIT_PER_FILE_SQL = _R + """, c AS (SELECT *,
        CAST(regexp_extract(file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_day FROM rating_checked)
    SELECT file, file_day, count(*) AS n_lines, count(*) FILTER (WHERE valid) AS n_valid,
        count(*) FILTER (WHERE NOT valid) AS n_bad,
        count(*) FILTER (WHERE valid AND file_day - DATE '1970-01-01' - CAST(floor(ts / 86400) AS BIGINT) > 7) AS n_late,
        min(ts) FILTER (WHERE valid) AS min_ts, max(ts) FILTER (WHERE valid) AS max_ts
    FROM c GROUP BY file, file_day"""
MEAN_BASELINE_RMSE_SQL = _R + """, m AS (SELECT avg(rating) AS train_mean FROM labelled WHERE split = 'train')
    SELECT m.train_mean, sqrt(avg((l.rating - m.train_mean) * (l.rating - m.train_mean))) AS rmse,
        count(l.rating) AS n_scored
    FROM m LEFT JOIN labelled l ON l.split = 'validation' GROUP BY m.train_mean"""
