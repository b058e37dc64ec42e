"""Connected components of an edge table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.session import ensure_checkpoint_dir


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns ``a``, ``b``) to the least node it reaches.

    Returns ``node, root``, one row per node that has an edge to another node.
    Alternates the large-star and small-star steps of Kiveris et al. ("Connected
    Components in MapReduce and Beyond"), which need a logarithmic number of
    passes.  Minima are combined before they are shuffled and the joins on a hub
    are inner joins that adaptive execution can split, so one node may hold a
    large share of all edges.  Each pass is checkpointed to the shared folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    now = (edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
           .where("u > v").distinct().checkpoint())
    before = _state(now)
    while before[0]:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(least, "u").where("v > m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        pairs = large.join(least, "u")
        now = (pairs.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                              F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
               .select("e.u", "e.v").where("u > v").distinct().checkpoint())
        after = _state(now)
        if after == before:
            break
        before = after
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
