"""Per-user top-k over the catalogue without scoring every user against every movie.

Users and movies are each packed into blocks of bounded size, one row per
block.  Every block of users meets every block of movies.  Inside a block the
movies are ordered by the length of their vectors, and since a score is at most
the product of two lengths, a task stops as soon as no movie that follows can
reach the k best found so far.  A per-user window then merges the winners of all
blocks, ties broken by movie_id.  Blocks stay inside Spark, and the same plan
serves any number of users and movies.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.functions.vectors import dot
from recspark.operators.votes import rank_top

# Movies and users in one block, rated movies listed in one block of users, and movies scored in one step.
MOVIES_PER_BLOCK, USERS_PER_BLOCK, RATED_PER_BLOCK, STEP = 32_768, 4_096, 1_000_000, 512
# What rounding may add to a score, relative to the product of the lengths.
ROUNDING = 1e-12

MOVIE_BLOCKS = "movie_ids array<int>, movie_vectors array<double>"
USER_BLOCKS = "user_ids array<int>, user_vectors array<double>, n_rated array<int>, rated array<int>"


def best_k(scores: np.ndarray, k: int) -> np.ndarray:
    """Column indices of the k best finite scores of one row, best first, ties by lower index.

    One partition finds the k-th best score; every entry at or above it is
    kept, so ties at the cut are all considered before the final sort.
    """
    finite = np.flatnonzero(np.isfinite(scores))
    if finite.size > k:
        kth = np.partition(scores[finite], finite.size - k)[finite.size - k]
        finite = finite[scores[finite] >= kth]
    order = np.lexsort((finite, -scores[finite]))
    return finite[order][:k]


def _flat(vectors: pd.Series, rank: int) -> np.ndarray:
    return np.concatenate([np.asarray(v, dtype=float)[:rank] for v in vectors])


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Euclidean length of each row; infinite for one with a value that is not finite."""
    found = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return np.where(np.isfinite(found), found, np.inf)


def longest_first(ids: np.ndarray, vectors: np.ndarray, step: int) -> np.ndarray:
    """An order in which no step of movies holds a longer vector than the one before; ids ascend within a step."""
    order = np.lexsort((ids, -lengths(vectors)))
    return np.concatenate([part[np.argsort(ids[part])] for part in np.split(order, range(step, len(order), step))])


def movie_blocks(movies: DataFrame, rank: int, max_block: int = MOVIES_PER_BLOCK, step: int = STEP) -> DataFrame:
    """Rows of at most ``max_block`` movies with their vectors, in the order of ``longest_first``."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), max_block):
                own = batch.iloc[at:at + max_block]
                ids, vectors = own["movie_id"].to_numpy(), _flat(own["features"], rank).reshape(len(own), -1)
                order = longest_first(ids, vectors, step)
                yield pd.DataFrame({"movie_ids": [ids[order]], "movie_vectors": [vectors[order].ravel()]})

    # Rebalancing joins small partitions, so that blocks are full.
    return (movies.select(F.col("movie_id").cast("int"), "features").hint("rebalance", "movie_id")
            .mapInPandas(pack, MOVIE_BLOCKS))


def spread_users(users: DataFrame) -> DataFrame:
    """The users dealt over all shuffle partitions, since a few bytes of users are much work.

    A stated number keeps Spark from joining partitions.  Users already grouped by ``user_id`` would
    not be dealt again by that column, so its hash is used.
    """
    return users.repartition(int(users.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("user_id"))


def user_blocks(users: DataFrame, rank: int) -> DataFrame:
    """Rows of users with their vectors and the movies each has rated, laid end to end.

    Blocks are shuffled as they lie, so that they are packed once however many movies they meet, and
    no task needs Python for packing and for scoring at the same time.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n_rated = batch["rated"].map(len)
            block = np.arange(len(batch)) // USERS_PER_BLOCK + n_rated.cumsum() // RATED_PER_BLOCK
            for _, own in batch.groupby(block.to_numpy()):
                yield pd.DataFrame({
                    "user_ids": [own["user_id"].to_numpy()], "user_vectors": [_flat(own["features"], rank)],
                    "n_rated": [n_rated[own.index].to_numpy()], "rated": [np.concatenate(own["rated"].to_list())]})

    rated = F.coalesce("rated", F.array().cast("array<int>")).alias("rated")
    spread = spread_users(users.select(F.col("user_id").cast("int"), "features", rated))
    tasks = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (spread.mapInPandas(pack, USER_BLOCKS).withColumn("task", F.spark_partition_id())
            .repartitionById(tasks, "task").drop("task"))


def pair_blocks(users: DataFrame, movies: DataFrame, rank: int, max_block: int = MOVIES_PER_BLOCK, step: int = STEP) -> DataFrame:
    """Every block of users beside every block of movies.

    The hint keeps the users' partitions, over which the work is dealt: Spark would broadcast few users to
    the one task that has the movies.  Movies are packed before the shuffle, not again in every task.
    """
    packed = movie_blocks(movies, rank, max_block, step).hint("rebalance")
    return user_blocks(users, rank).hint("shuffle_replicate_nl").crossJoin(packed)


def block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[SimpleNamespace]:
    """The pairs of blocks in ``batches``, their arrays read where they lie, with vectors as matrices."""
    for batch in batches:
        for row in range(batch.num_rows):
            pair = SimpleNamespace(**{name: batch.column(name)[row].values.to_numpy() for name in batch.schema.names})
            pair.users = pair.user_vectors.reshape(len(pair.user_ids), -1)
            pair.movies = pair.movie_vectors.reshape(len(pair.movie_ids), -1)
            yield pair


def best_unrated(users: np.ndarray, n_rated: np.ndarray, rated: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int, step: int = STEP) -> tuple[np.ndarray, np.ndarray, int]:
    """Each user's ``k`` best movies outside their ``rated`` ones, best ones not yet in order.

    Movies come in the order of ``longest_first``.  Returns the rows of users and of movies, side by side,
    and how many pairs were scored.  Movies tied at the cut may exceed ``k``, by ``k`` a step at most.
    """
    reach = lengths(users) * (1 + ROUNDING)
    longest = lengths(vectors)
    by_id = np.argsort(ids)
    at = by_id[np.minimum(np.searchsorted(ids, rated, sorter=by_id), len(ids) - 1)]
    hit = ids[at] == rated
    owner, at = np.repeat(np.arange(len(users)), n_rated)[hit], at[hit]
    best = np.full((len(users), k), -np.inf)
    rows, cols, scored = [], [], 0
    for begin in range(0, len(ids), step):
        top = longest[begin:begin + step].max()
        # A zero vector scores 0 with whatever is finite.
        most = np.where(reach == 0, 0.0, reach * top) if np.isfinite(top) else np.full(len(users), np.inf)
        open_users = np.flatnonzero(most >= best.min(axis=1))
        if not len(open_users):
            break
        scores = users[open_users] @ vectors[begin:begin + step].T
        scored += scores.size
        scores[~np.isfinite(scores)] = -np.inf
        place = np.full(len(users), -1)
        place[open_users] = np.arange(len(open_users))
        own = (at >= begin) & (at < begin + step) & (place[owner] >= 0)
        scores[place[owner[own]], at[own] - begin] = -np.inf
        both = np.concatenate([best[open_users], scores], axis=1)
        best[open_users] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
        wanted = (scores >= best[open_users].min(axis=1)[:, None]) & np.isfinite(scores)
        for row in np.flatnonzero(wanted.sum(axis=1) > k):
            kept = best_k(scores[row], k)
            wanted[row] = False
            wanted[row, kept] = True
        found = np.nonzero(wanted)
        rows.append(open_users[found[0]])
        cols.append(found[1] + begin)
    none = np.empty(0, np.int64)
    return np.concatenate([none, *rows]), np.concatenate([none, *cols]), scored


def best_of_each(owner: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best entries of each owner: by score, ties by lower id."""
    order = np.lexsort((ids, -scores, owner))
    sorted_owner = owner[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_owner, sorted_owner) < k]


def _score_blocks(k: int, step: int):
    """mapInArrow function: each user's ``k`` best unrated movies of a pair of blocks."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in block_pairs(batches):
            rows, cols, _ = best_unrated(pair.users, pair.n_rated, pair.rated, pair.movie_ids, pair.movies, k, step)
            # Summed pair by pair, equal vectors score the same in whatever block they are.
            scores = np.einsum("ij,ij->i", pair.users[rows], pair.movies[cols])
            kept = best_of_each(rows, pair.movie_ids[cols], scores, k)
            yield pa.RecordBatch.from_pydict({
                "user_id": pair.user_ids[rows[kept]], "movie_id": pair.movie_ids[cols[kept]], "prediction": scores[kept]})

    return score


def top_k_unrated(users: DataFrame, movies: DataFrame, k: int = 50, rank: int = 8,
                  max_block: int = MOVIES_PER_BLOCK, step: int = STEP) -> DataFrame:
    """`user_id, rank, movie_id, prediction`: each user's k best movies not yet rated.

    ``users``: `user_id, features, rated` where `rated` is an array of the
    movie ids to exclude (bounded by the number of distinct movies).
    ``movies``: `movie_id, features`, one row per candidate movie.
    """
    best = pair_blocks(users, movies, rank, max_block, step).mapInArrow(_score_blocks(k, step), "user_id int, movie_id int, prediction double")
    ranked = rank_top(best, k, [F.desc("prediction"), F.asc("movie_id")], by=["user_id"])
    return ranked.select("user_id", "rank", "movie_id", "prediction")


def candidates_above(users: DataFrame, movies: DataFrame, vector: list[float], rank: int) -> DataFrame:
    """`user_id, n_above`: how many unrated movies score higher with a user than one with ``vector`` would.

    ``users`` and ``movies`` are as in top_k_unrated.  Scores are counted where they arise, so no pair leaves its task.
    """
    vector = np.array(vector, dtype=float)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in block_pairs(batches):
            users, movies = pair.users, pair.movies
            bar = (users @ vector)[:, None]
            above = np.zeros(len(users), np.int64)
            for at in range(0, len(movies), STEP):
                above += (users @ movies[at:at + STEP].T > bar).sum(axis=1)
            by_id = np.argsort(pair.movie_ids)
            at = by_id[np.minimum(np.searchsorted(pair.movie_ids, pair.rated, sorter=by_id), len(by_id) - 1)]
            hit = pair.movie_ids[at] == pair.rated
            owner, at = np.repeat(np.arange(len(users)), pair.n_rated)[hit], at[hit]
            higher = np.einsum("ij,ij->i", users[owner], movies[at]) > bar[owner, 0]
            yield pa.RecordBatch.from_pydict({"user_id": pair.user_ids, "n_above": above - np.bincount(owner[higher], minlength=len(users))})

    counted = pair_blocks(users, movies, rank).mapInArrow(count, "user_id int, n_above long")
    return counted.groupBy("user_id").agg(F.sum("n_above").alias("n_above"))


def rated_sets(ratings: DataFrame) -> DataFrame:
    """`user_id, rated`: the distinct movies each user rated.

    De-duplicated before grouping, so a user's list is bounded by the
    number of distinct movies however many rows that user has.
    """
    return (ratings.select("user_id", "movie_id").distinct()
            .groupBy("user_id").agg(F.collect_list("movie_id").alias("rated")))


def unrated(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Every user beside every movie that is not in the user's ``rated`` list.

    The result is by definition users x movies minus rated pairs.  Columns of
    both sides are carried along, so nothing needs to be joined to the pairs
    afterwards; Spark broadcasts a side only if its estimated size allows it.
    """
    return spread_users(users).join(movies, ~F.array_contains("rated", F.col("movie_id"))).drop("rated")


def candidate_pairs(users: DataFrame, catalog: DataFrame) -> DataFrame:
    """`user_id, movie_id` for every catalogue movie a user has not rated."""
    return unrated(users.select("user_id", "rated"), catalog.select(F.col("movie_id").cast("int")))


def exclude_rated(pairs: DataFrame, rated: DataFrame) -> DataFrame:
    """Pairs the user has not rated: an anti join on (user_id, movie_id)."""
    return pairs.join(rated.select("user_id", "movie_id").distinct(), ["user_id", "movie_id"], "left_anti")


def score_unrated(users: DataFrame, movies: DataFrame, rank: int) -> DataFrame:
    """`user_id, movie_id, prediction` (dot product in double) of every unrated pair.

    ``users``: `user_id, rated, features`; ``movies``: `movie_id, features`.
    """
    pairs = unrated(users.select("user_id", "rated", F.col("features").alias("uf")),
                    movies.select("movie_id", F.col("features").alias("mf")))
    return pairs.select("user_id", "movie_id", dot("uf", "mf", rank).alias("prediction"))


def recommend(model, users: DataFrame, catalog: DataFrame, rated: DataFrame, k: int = 50) -> DataFrame:
    """Each user's ``k`` best unrated catalogue movies with title and score.

    ``users``: `user_id` of the users to serve; ``rated``: `(user_id,
    movie_id)` rows whose movies each user must not be offered; ``model``:
    a FactorModel.  Users or movies without vectors are skipped.
    """
    wanted = users.select(F.col("user_id").cast("int")).distinct()
    sets = rated_sets(rated.join(wanted, "user_id", "left_semi"))
    rows = (wanted.join(sets, "user_id", "left")
            .join(model.user_vectors("features"), "user_id"))
    movies = model.movie_vectors("features").join(catalog.select("movie_id"), "movie_id")
    recs = top_k_unrated(rows, movies, k, model.rank)
    return (recs.join(catalog.select("movie_id", "title"), "movie_id", "left")
            .select("user_id", "rank", "movie_id", "title", "prediction"))
