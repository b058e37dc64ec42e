"""The nearest rows of one table by cosine, each pair of blocks compared once for both sides.

Vectors are scaled to length 1 and dealt into blocks by a hash, one row per block.  Every
two blocks meet in one task, which takes the k nearest of each row on either side from the same
matrix product.  The blocks that a block is sent to follow it in a circle, so all blocks travel
equally often.  A window per row then merges what the pairs found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.operators.recommend import best_k
from recspark.operators.votes import rank_top

# Rows in one block, about.
ROWS_PER_BLOCK = 2_048


def unit_vectors(rows: DataFrame, rank: int) -> DataFrame:
    """`id, features` scaled to length 1; rows whose vector is zero or has a null or non-finite value go."""
    values = F.transform(F.slice("features", 1, rank), lambda x: x.cast("double"))
    length = F.sqrt(F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x))
    scaled = rows.select("id", values.alias("v"), length.alias("length"))
    # A null or NaN anywhere makes the length null or NaN, which is greater than infinity.
    return (scaled.where((F.col("length") > 0) & (F.col("length") < float("inf")))
            .select("id", F.transform("v", lambda x: x / F.col("length")).alias("features")))


def _nearest(k: int):
    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                one, other = (v.reshape(len(ids), -1) for v, ids in ((pair.vectors, pair.ids), (pair.other_vectors, pair.other_ids)))
                scores, same = one @ other.T, pair.block == pair.other
                if same:
                    np.fill_diagonal(scores, -np.inf)
                for own, own_ids, them, their_ids, found in ((one, pair.ids, other, pair.other_ids, scores), (other, pair.other_ids, one, pair.ids, scores.T)):
                    picks = [best_k(row, k) for row in found]
                    rows, cols = np.repeat(np.arange(len(own)), [len(x) for x in picks]), np.concatenate(picks)
                    # Summed pair by pair, a similarity is the same in both directions.
                    yield pd.DataFrame({"id": own_ids[rows], "similar_id": their_ids[cols],
                                        "similarity": np.einsum("ij,ij->i", own[rows], them[cols])})
                    if same:
                        break

    return nearest


def most_similar(rows: DataFrame, rank: int, k: int = 50, per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """`id, rank, similar_id, similarity`: the ``k`` rows nearest to each row by cosine, ties by lower id.

    ``rows`` holds `id int, features`, one row per id.  Rows without a usable vector take no part.
    """
    count = max(-(-rows.count() // per_block), 1)
    entries = unit_vectors(rows, rank).groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("id", "features"))).alias("rows"))
    blocks = entries.select("block", F.col("rows.id").alias("ids"), F.flatten("rows.features").alias("vectors"))
    # Blocks half a circle apart meet once, from the lower one.
    last = F.lit(count // 2) - F.when(F.lit(count % 2 == 0) & (F.col("block") >= count // 2), 1).otherwise(0)
    partner = F.explode(F.transform(F.sequence(F.lit(0), last), lambda step: F.pmod(F.col("block") + step, F.lit(count))))
    pairs = (blocks.withColumn("other", partner).join(blocks.select(
        F.col("block").alias("other"), F.col("ids").alias("other_ids"), F.col("vectors").alias("other_vectors")), "other")
        .repartition(max(count * (count + 1) // 2 // 4, 1), "block", "other"))
    found = pairs.select("block", "other", "ids", "vectors", "other_ids", "other_vectors").mapInPandas(
        _nearest(k), "id int, similar_id int, similarity double")
    return (rank_top(found, k, [F.desc("similarity"), F.asc("similar_id")], by=["id"])
            .select("id", "rank", "similar_id", "similarity"))
