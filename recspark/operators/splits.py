"""Repeatable train / validation / test labelling by the timestamp's last digit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.session import ensure_checkpoint_dir

SPLITS = ("train", "validation", "test")


def with_bucket(ratings: DataFrame, modulus: int = 10) -> DataFrame:
    """Add `bucket = ts % modulus` with the sign of ts (truncated remainder)."""
    return ratings.withColumn("bucket", (F.col("ts") % modulus).cast("int"))


def split_label(bucket: str = "bucket", bounds: tuple[int, int] = (6, 8)):
    """Bucket below bounds[0] (negatives too) is train, below bounds[1] validation, else test."""
    b = F.col(bucket)
    return (F.when(b < bounds[0], F.lit("train"))
             .when(b < bounds[1], F.lit("validation"))
             .otherwise(F.lit("test")))


def split_ratings(ratings: DataFrame, bounds: tuple[int, int] = (6, 8)) -> DataFrame:
    """Every rating with a `split` column; the same row always lands in the same split."""
    cols = [c for c in ratings.columns if c != "bucket"]
    return (with_bucket(ratings).withColumn("split", split_label(bounds=bounds))
            .select(*cols, "split"))


def add_personal(labelled: DataFrame, personal: DataFrame, into: str = "all") -> DataFrame:
    """Union the personal ratings into the splits, tagging rows with `source`.

    ``into="all"`` adds every personal rating to each of the three splits
    (so the same rows train and are held out, which flatters hold-out
    error); ``into="train"`` adds them to train only, a clean hold-out.
    """
    targets = list(SPLITS) if into == "all" else [into]
    log = labelled.select("user_id", "movie_id", "rating", "ts", "split",
                          F.lit("log").alias("source"))
    mine = personal.select(
        F.col("user_id").cast("int"), F.col("movie_id").cast("int"),
        F.col("rating").cast("double"), F.lit(None).cast("bigint").alias("ts"),
        F.explode(F.array(*[F.lit(s) for s in targets])).alias("split"),
        F.lit("personal").alias("source"))
    return log.unionByName(mine)


def split_sizes(splits: DataFrame) -> DataFrame:
    """`split, n_rows` for all three splits, 0 for an empty one, in one pass."""
    counts = splits.agg(*[F.count_if(F.col("split") == s).alias(s) for s in SPLITS])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("split"), F.col(s).alias("n_rows")) for s in SPLITS
    ])).alias("r")).select("r.split", "r.n_rows")


def cold_start_counts(labelled: DataFrame) -> DataFrame:
    """Per hold-out split: rows, rows of users or movies absent from train, and new users.

    Computed as per-user and per-movie row counts by split instead of joins
    against the training users and movies: each key's rows collapse in a
    map-side partial aggregate, so a user or movie holding a large share of
    the rows never lands whole in one task.
    """
    holdouts = ("validation", "test")

    def per_key(key: str) -> DataFrame:
        return labelled.groupBy(key).agg(*[
            F.count_if(F.col("split") == s).alias(s) for s in ("train", *holdouts)])

    unseen = F.col("train") == 0
    users = per_key("user_id").agg(*(
        [F.sum(s).alias(f"{s}_rows") for s in holdouts]
        + [F.sum(F.when(unseen, F.col(s))).alias(f"{s}_new_user_rows") for s in holdouts]
        + [F.count_if(unseen & (F.col(s) > 0)).alias(f"{s}_new_users") for s in holdouts]))
    movies = per_key("movie_id").agg(*[F.sum(F.when(unseen, F.col(s))).alias(f"{s}_new_movie_rows")
                                       for s in holdouts])
    # Two one-row results side by side, without a join: union, then fold.
    parts = users.unionByName(movies, allowMissingColumns=True)
    folded = parts.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in parts.columns])
    return folded.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("split"),
                 F.col(f"{s}_rows").alias("n_rows"),
                 F.col(f"{s}_new_user_rows").alias("n_new_user_rows"),
                 F.col(f"{s}_new_movie_rows").alias("n_new_movie_rows"),
                 F.col(f"{s}_new_users").alias("n_new_users"))
        for s in holdouts
    ])).alias("r")).select("r.*")


def votes_by_split(labelled: DataFrame) -> DataFrame:
    """`movie_id, split, n_votes` for combinations that occur."""
    return labelled.groupBy("movie_id", "split").agg(F.count(F.lit(1)).alias("n_votes"))


def materialize(df: DataFrame, partitions: int | None = None, key: str | None = None) -> DataFrame:
    """Rebalance a frame (optionally by a key) and keep it for reuse.

    The rows are checkpointed to the shared folder rather than cached: they survive a
    lost executor, no later query can read them by mistake, and Spark removes the files
    once nothing refers to them.
    """
    if partitions or key:
        args = ([partitions] if partitions else []) + ([key] if key else [])
        df = df.repartition(*args)
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
