"""Streaming jobs over arriving rating files, answers and text files.

Sinks follow two patterns, both exactly-once under restarts:

* Spark's file sink, whose commit log lists the files of finished batches;
* ``foreachBatch`` writing to a folder named after the batch id with
  overwrite, so a batch replayed after a stop replaces its own output.

Whole-table results of bounded size (vote counts per movie, the top list,
line counts) are kept by a stateful streaming aggregation in complete mode
and written as a new version per batch; readers take the last complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recspark.functions.times import SECONDS_PER_DAY, utc_day
from recspark.functions.vectors import dot
from recspark.operators.catalog import attach_titles
from recspark.operators.factors import FactorModel
from recspark.operators.recommend import top_k_unrated
from recspark.operators.votes import rank_top
from recspark.sources.answers import classify_answers
from recspark.sources.ratings import RATING_COLUMNS, classify_rating_lines, parse_rating_lines
from recspark.sources.versions import read_if_any, read_version, write_version

WEEK_SECONDS = 7 * SECONDS_PER_DAY


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _valid(lines: DataFrame) -> DataFrame:
    return parse_rating_lines(lines)


# ----------------------------------------------------------- rating ingest

def start_ingest(lines: DataFrame, out: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append valid rows to `out/ratings` and bad lines to `out/quarantine` per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = classify_rating_lines(batch).persist()
        (rows.where("valid").select(*RATING_COLUMNS, "file").write.mode("overwrite")
         .parquet(f"{out}/ratings/batch_id={batch_id}"))
        (rows.where(~F.col("valid")).select("line", "file").write.mode("overwrite")
         .parquet(f"{out}/quarantine/batch_id={batch_id}"))
        rows.unpersist()
    return _start(lines.writeStream.foreachBatch(write), checkpoint, available_now)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/ratings").select(*RATING_COLUMNS, "file")


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/quarantine").select("line", "file")


# ------------------------------------------------------------ dedup ingest

DEDUP_KEY = ["user_id", "movie_id", "rating", "ts"]
# Length of the periods that deduplicated ratings are stored by, and the files of one period in a batch.
PERIOD_SECONDS, FILES_PER_PERIOD = 30 * SECONDS_PER_DAY, 4


def start_dedup(lines: DataFrame, out: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Append each distinct parsed rating once, however late its repeat arrives.

    The stored ratings are the memory of what has arrived: ratings that no earlier batch has
    written are new and go to `ratings/batch_id=N` with the least file of the batch that holds
    them.  Repeats share their ``ts``, so ratings are stored by month-long periods of it and
    only those between a batch's first and last are compared.  New and stored rows are shuffled once, by
    the folder and file they belong to, so a batch leaves few files.  A replayed batch looks
    at earlier batches alone and rewrites its own folder.
    """
    place = ["period", "part"]

    def placed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", F.pmod(F.hash("user_id", "movie_id"), F.lit(FILES_PER_PERIOD)))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = placed(_valid(batch).withColumn("period", F.floor(F.col("ts") / PERIOD_SECONDS)))
        written = read_if_any(batch.sparkSession, f"{out}/ratings") if batch_id else None
        if written is not None:
            rows = rows.persist()
            low, high = rows.agg(F.min("period"), F.max("period")).first()
            seen = (written.where((F.col("batch_id") < batch_id) & F.col("period").between(low, high))
                    .withColumn("period", F.col("period").cast("bigint")))
            # A stored rating has no file here, which tells it from those of the batch.
            both = rows.unionByName(placed(seen.select(*DEDUP_KEY, "period", F.lit(None).cast("string").alias("file"))))
        else:
            both = rows
        firsts = (both.repartition(*place).groupBy(*place, *DEDUP_KEY)
                  .agg(F.min("file").alias("first_file"), F.bool_or(F.col("file").isNull()).alias("seen")))
        (firsts.where("not seen").select(*DEDUP_KEY, "first_file", "period")
         .write.mode("overwrite").partitionBy("period").parquet(f"{out}/ratings/batch_id={batch_id}"))
        rows.unpersist()
    return _start(lines.writeStream.foreachBatch(write), checkpoint, available_now)


def read_deduplicated(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/ratings").select(*DEDUP_KEY, "first_file")


# ----------------------------------------------------- vote counts, top 50

def _votes(lines: DataFrame) -> DataFrame:
    return _valid(lines).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_votes"))


def start_vote_counts(lines: DataFrame, out: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Per-movie vote counts, renewed after every batch (one row per movie)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, f"{out}/votes")
    writer = _votes(lines).writeStream.outputMode("complete").foreachBatch(write)
    return _start(writer, checkpoint, available_now)


def read_vote_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_version(spark, f"{out}/votes")


def start_top_voted(lines: DataFrame, out: str, checkpoint: str, n: int = 50,
                    available_now: bool = True) -> StreamingQuery:
    """The n most-rated movies, re-ranked after every batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        top = rank_top(batch, n, [F.desc("n_votes"), F.asc("movie_id")])
        write_version(top.select("rank", "movie_id", "n_votes"), f"{out}/top")
    writer = _votes(lines).writeStream.outputMode("complete").foreachBatch(write)
    return _start(writer, checkpoint, available_now)


def read_top_voted(spark: SparkSession, out: str) -> DataFrame:
    return read_version(spark, f"{out}/top")


# ----------------------------------------------- daily counts, watermark

def _day_end(ts) -> F.Column:
    return (F.floor(ts / SECONDS_PER_DAY) + 1) * SECONDS_PER_DAY


def start_daily_counts(lines: DataFrame, out: str, checkpoint: str, delay_seconds: int = WEEK_SECONDS,
                       available_now: bool = True) -> StreamingQuery:
    """Daily rating counts with an event-time watermark applied file by file.

    Files are taken in name order.  For a file F the watermark is the
    greatest ts of all earlier files minus ``delay_seconds``; a row whose
    UTC day ends at or before it is too late and is counted as dropped
    instead.  A batch holding several files applies the rule to each file
    in turn, so results do not depend on how files were grouped into
    batches.  Per-batch counts go to `days/batch_id=N`; the running maximum
    to `progress/batch_id=N`; days that close in a batch are listed once in
    `closed/batch_id=N`.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = _valid(batch).select("ts", "file").persist()
        progress = read_if_any(spark, f"{out}/progress")
        prior = None
        if progress is not None:
            prior = progress.where(F.col("batch_id") < batch_id).agg(F.max("max_ts")).first()[0]
        # Running maximum over the files of this batch, in name order: one
        # window partition of one row per file, bounded by the stream's
        # maxFilesPerTrigger (set it; rating_line_stream takes it).
        per_file = rows.groupBy("file").agg(F.max("ts").alias("file_max"))
        earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
        marks = per_file.select(
            "file", "file_max",
            F.greatest(F.max("file_max").over(earlier),
                       F.lit(prior).cast("bigint")).alias("seen"))
        judged = rows.join(marks.select("file", "seen"), "file").withColumn(
            "late", F.coalesce(_day_end(F.col("ts")) <= F.col("seen") - delay_seconds, F.lit(False)))
        (judged.groupBy(utc_day("ts").alias("day"))
         .agg(F.count_if(~F.col("late")).alias("n_ratings"), F.count_if("late").alias("n_dropped"))
         .write.mode("overwrite").parquet(f"{out}/days/batch_id={batch_id}"))
        new_max = per_file.agg(F.max("file_max")).first()[0]
        now = max([v for v in (prior, new_max) if v is not None], default=None)
        (spark.createDataFrame([(now,)], "max_ts bigint").write.mode("overwrite")
         .parquet(f"{out}/progress/batch_id={batch_id}"))
        if now is not None:
            before = None if prior is None else prior - delay_seconds
            after = now - delay_seconds
            days = spark.read.parquet(f"{out}/days").where(F.col("batch_id") <= batch_id)
            closing = _day_end(F.unix_date("day").cast("bigint") * SECONDS_PER_DAY)
            cond = closing <= after
            if before is not None:
                cond = cond & (closing > before)
            (days.where(cond).groupBy("day")
             .agg(F.sum("n_ratings").alias("n_ratings"), F.sum("n_dropped").alias("n_dropped"))
             .write.mode("overwrite").parquet(f"{out}/closed/batch_id={batch_id}"))
        rows.unpersist()
    return _start(lines.writeStream.foreachBatch(write), checkpoint, available_now)


def read_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    return (spark.read.parquet(f"{out}/days").groupBy("day")
            .agg(F.sum("n_ratings").cast("bigint").alias("n_ratings"),
                 F.sum("n_dropped").cast("bigint").alias("n_dropped")))


# ------------------------------------------------------------ model drift

def start_model_drift(lines: DataFrame, model: FactorModel, out: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Per month of rating time, the error of a saved model on the ratings that arrive.

    Each batch leaves one row of counts and error sums per month in `months/batch_id=N`, which a
    replayed batch overwrites.  The sums are added up when read, so neither the order of arrival nor a
    restart matters and no rating is too late.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = _valid(batch).join(model.user_vectors(), "user_id", "left").join(model.movie_vectors(), "movie_id", "left")
        scored = F.col("user_features").isNotNull() & F.col("movie_features").isNotNull()
        error = F.when(scored, dot("user_features", "movie_features", model.rank) - F.col("rating"))
        (rows.groupBy(F.trunc(utc_day("ts"), "month").alias("month"))
         .agg(F.count_if(scored).alias("n_scored"), F.count_if(~scored).alias("n_dropped"),
              F.sum(error).alias("error"), F.sum(error * error).alias("squared"))
         .write.mode("overwrite").parquet(f"{out}/months/batch_id={batch_id}"))
    return _start(lines.writeStream.foreachBatch(write), checkpoint, available_now)


def read_model_drift(spark: SparkSession, out: str) -> DataFrame:
    """`month, n_scored, n_dropped, rmse, mean_error` of all batches so far; NULL errors where nothing is scored."""
    sums = spark.read.parquet(f"{out}/months").groupBy("month").agg(*[F.sum(c).alias(c) for c in ("n_scored", "n_dropped", "error", "squared")])
    return sums.select("month", "n_scored", "n_dropped", F.sqrt(F.try_divide("squared", "n_scored")).alias("rmse"),
                       F.try_divide("error", "n_scored").alias("mean_error"))


# ------------------------------------------------------------ line counts

def start_line_counts(text_lines: DataFrame, out: str, checkpoint: str, needles=("a", "b"),
                      available_now: bool = True) -> StreamingQuery:
    """Running counts of lines containing each needle, renewed after every batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, f"{out}/counts")
    distinct = list(dict.fromkeys(needles))
    sums = text_lines.agg(*[F.count_if(F.col("line").contains(F.lit(n))).alias(f"n{i}")
                            for i, n in enumerate(distinct)])
    return _start(sums.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)


def read_line_counts(spark: SparkSession, out: str, needles=("a", "b")) -> DataFrame:
    distinct = list(dict.fromkeys(needles))
    counts = read_version(spark, f"{out}/counts")
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("needle"), F.col(f"n{i}").alias("n_lines"))
        for i, n in enumerate(distinct)])).alias("r")).select("r.needle", "r.n_lines")


# -------------------------------------------------------- personal ratings

def start_personal_ratings(answers: DataFrame, offered: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Turn arriving answers into personal ratings; rejects go to `out/rejected` with a reason."""
    def write(batch: DataFrame, batch_id: int) -> None:
        judged = classify_answers(batch, offered).persist()
        (judged.where(F.col("reason").isNull())
         .select("answer_id", F.col("user_id").cast("int"), F.col("movie_id").cast("int"),
                 F.col("score").cast("double").alias("rating"))
         .write.mode("overwrite").parquet(f"{out}/personal/batch_id={batch_id}"))
        (judged.where(F.col("reason").isNotNull())
         .select("answer_id", "user_id", "movie_id", "entry", "reason")
         .write.mode("overwrite").parquet(f"{out}/rejected/batch_id={batch_id}"))
        judged.unpersist()
    return _start(answers.writeStream.foreachBatch(write), checkpoint, available_now)


def read_personal_ratings(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/personal").drop("batch_id")


def start_answer_recommendations(answers: DataFrame, offered: DataFrame, user_vectors: DataFrame,
                                 movies: DataFrame, catalog: DataFrame, out: str, checkpoint: str,
                                 k: int = 50, rank: int = 8,
                                 available_now: bool = True) -> StreamingQuery:
    """Recompute a user's top-k list whenever an answer changes their personal ratings.

    ``user_vectors``: `(user_id, features)`; ``movies``: candidate
    `(movie_id, features)`; ``catalog``: `(movie_id, title)`.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        judged = classify_answers(batch, offered).where(F.col("reason").isNull())
        (judged.select("answer_id", F.col("user_id").cast("int"), F.col("movie_id").cast("int"),
                       F.col("score").cast("double").alias("rating"))
         .write.mode("overwrite").parquet(f"{out}/personal/batch_id={batch_id}"))
        personal = spark.read.parquet(f"{out}/personal").where(F.col("batch_id") <= batch_id)
        touched = personal.where(F.col("batch_id") == batch_id).select("user_id").distinct()
        users = (personal.join(touched, "user_id", "left_semi").groupBy("user_id")
                 .agg(F.collect_set("movie_id").alias("rated"))
                 .join(user_vectors, "user_id"))
        recs = attach_titles(top_k_unrated(users, movies, k, rank), catalog)
        (recs.select("user_id", "rank", "movie_id", "title", "prediction")
         .write.mode("overwrite").parquet(f"{out}/recs/batch_id={batch_id}"))
    return _start(answers.writeStream.foreachBatch(write), checkpoint, available_now)


def read_answer_recommendations(spark: SparkSession, out: str) -> DataFrame:
    """Each user's most recent list."""
    recs = spark.read.parquet(f"{out}/recs")
    newest = recs.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return (recs.join(newest, ["user_id", "batch_id"], "left_semi")
            .select("user_id", "rank", "movie_id", "title", "prediction"))
