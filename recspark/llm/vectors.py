"""Near-duplicate links and nearest neighbours among embedding vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recspark.llm.graph import components
from recspark.session import ensure_checkpoint_dir

#: Vectors in one tile of a label's product matrix.
TILE = 512


def usable(vector: Column) -> Column:
    """Whether a vector is there, holds finite numbers only and is not zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, their scales, the coded vectors' lengths and the errors' lengths."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    coded = codes * scale[:, None]
    return codes, scale, np.linalg.norm(coded, axis=1), np.linalg.norm(unit - coded, axis=1)


def possible_links(one: np.ndarray, other: np.ndarray, least: float) -> np.ndarray:
    """Pairs of unit vectors whose cosine may reach ``least``, from products of int8 codes.

    With x = a + e and y = b + f, where a and b are the coded vectors, x.y differs from
    a.b by at most |a||f| + |e||y|, and |y| is 1.
    """
    a, scale_a, length_a, error_a = quantised(one)
    b, scale_b, _, error_b = quantised(other)
    # Sums of products of codes stay below 2**24 up to 1,040 dimensions: exact as float32.
    exact = np.float32 if one.shape[1] <= 1040 else np.float64
    product = (a.astype(exact) @ b.astype(exact).T) * scale_a[:, None] * scale_b
    return product + length_a[:, None] * error_b + error_a[:, None] + 1e-6 >= least


def _link_tiles(least: float):
    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["own", "node"])
        ids, copies, own = group["node"].to_numpy(), group["copies"].to_numpy(), group["own"].to_numpy()
        rows = np.arange(len(group))
        second = rows[own != own[0]]
        inside = not len(second)
        first, second = (rows, rows) if inside else (rows[own == own[0]], second)
        links, counts, part = [], np.zeros(len(group), np.int64), rows.copy()
        length = group["embedding"].map(len).to_numpy()
        for size in np.unique(length):
            mine, others = first[length[first] == size], second[length[second] == size]
            if not len(mine) or not len(others):
                continue
            vectors = np.zeros((len(group), size))
            at = np.flatnonzero(length == size)
            vectors[at] = np.stack(group["embedding"].iloc[at].to_numpy())
            vectors[at] /= np.abs(vectors[at]).max(axis=1, keepdims=True)
            vectors[at] /= np.linalg.norm(vectors[at], axis=1, keepdims=True)
            near = possible_links(vectors[mine], vectors[others], least)
            for i, row in zip(mine, near):
                found = others[row]
                found = found[found > i] if inside else found
                found = found[(vectors[found] * vectors[i]).sum(axis=1) >= least]
                if not len(found):
                    continue
                counts[i] += copies[found].sum()
                counts[found] += copies[i]
                # One link for each part that this vector joins is enough for components.
                parts, which = np.unique(part[found], return_index=True)
                links += [(ids[i], ids[j], 0) for p, j in zip(parts, found[which]) if p != part[i]]
                part[np.isin(part, np.append(parts, part[i]))] = min(parts.min(), part[i])
        linked = np.flatnonzero(counts)
        return pd.DataFrame(links + [(ids[i], ids[i], counts[i]) for i in linked], columns=["a", "b", "n"], dtype="int64")

    return link


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of equal ``label`` with a cosine of at least ``least``.

    Takes ``vec_id, embedding, label``; returns ``vec_id, n_links, component_id, kept``, one row
    per input row.  Equal vectors are merged and counted; the others of a label are cut into
    tiles, and every two tiles are multiplied in int8.  Only pairs that the error bounds leave
    open are worked out in double precision.  Vectors that are null, empty or zero or hold a
    null or non-finite number, those with a null label or ``vec_id``, and vectors of different lengths
    link with nothing.  Rows that repeat a ``vec_id`` count one by one but share a component.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select("vec_id", "embedding", "label")
    able = F.when(usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.col("embedding"))
    keyed = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "label", able.alias("embedding"))
    nodes = (keyed.where("embedding is not null").groupBy("label", "embedding")
             .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint())
    blocks = nodes.groupBy("label").agg(F.ceil(F.count("*") / TILE).alias("blocks"))
    tiles = (nodes.join(blocks, "label").withColumn("own", F.pmod(F.xxhash64("node", "embedding"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("node", "copies", "embedding", "own", "label", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    found = tiles.groupBy("label", "i", "j").applyInPandas(_link_tiles(least), "a long, b long, n long").checkpoint()
    counts = found.where("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("linked"))
    roots = components(found.where("n = 0").select("a", "b"))
    told = (nodes.join(counts, "node", "left").join(roots, "node", "left")
            .select("label", "embedding", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("root", "node").alias("root")))
    return (keyed.join(told, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


#: Hash tables, the share of the nearest vectors that a search should find, and the queries it is measured on.
TABLES, RECALL, MEASURED = 4, 0.95, 64
#: Vectors, and queries, of a bucket that are held against each other in one group.
BUCKET_ROWS = 4096
#: Queries that are held against BUCKET_ROWS vectors at once if all are compared.
QUERY_ROWS = 1024


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-rotation: three rounds of random signs and a fast Hadamard transform."""
    width = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    out = np.zeros((len(vectors), width))
    out[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(1000 + table).choice([-1.0, 1.0], (3, width))
    for sign in signs:
        out *= sign
        half = 1
        while half < width:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), width)
            half *= 2
        out /= np.sqrt(width)
    return out


def axes_by_distance(vectors: np.ndarray, table: int) -> np.ndarray:
    """All signed axes for each vector, the nearest first."""
    turned = rotated(vectors, table)
    return np.argsort(-np.hstack([turned, -turned]), axis=1, kind="stable")


def _nearest_axes(tables: int, share: float):
    """Buckets ``table * 2**20 + signed axis`` of the ``share`` of axes nearest to each vector, one at least."""
    @F.pandas_udf("array<int>")
    def axes(batch: pd.Series) -> pd.Series:
        out = [[] for _ in range(len(batch))]
        length = batch.map(len).to_numpy()
        for size in np.unique(length):
            at = np.flatnonzero(length == size)
            vectors = np.stack(batch.iloc[at].to_numpy()).astype(float)
            for table in range(tables):
                near = axes_by_distance(vectors, table)
                for i, row in zip(at, near[:, :max(1, int(np.ceil(share * near.shape[1])))] + (table << 20)):
                    out[i] += row.tolist()
        return pd.Series(out)

    return axes


def best_rows(asked: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` different ``ids`` whose ``rows`` have the largest inner product with each query, but its own."""
    products = queries @ rows.T
    slack = 1e-9 * np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1).max()
    # One id more than asked for, as the query itself may be among them, and each as often as any repeats.
    most = (k + 1) * int(np.unique(ids, return_counts=True)[1].max())
    least = np.partition(products, -most, axis=1)[:, -most] if len(ids) > most else np.full(len(queries), -np.inf)
    found = []
    for query, vector, near, bound in zip(asked, queries, products, least - 2 * slack):
        at = np.flatnonzero(near >= bound)
        at = at[ids[at] != query]
        # Summed in one order for every row, so that equal vectors tie exactly.
        exact = (rows[at] * vector).sum(axis=1)
        order = np.lexsort((ids[at], -exact))
        order = order[np.sort(np.unique(ids[at[order]], return_index=True)[1])[:k]]
        found.append((np.full(len(order), query), ids[at[order]], exact[order]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


FOUND = "query_id long, vec_id long, score double"


def _search_bucket(k: int):
    def search(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        for _, own in group.groupby(group["embedding"].map(len)):
            asked, held = own[asks[own.index]], own[~asks[own.index]]
            if len(asked) and len(held):
                queries, rows = (np.stack(x["embedding"].to_numpy()).astype(float) for x in (asked, held))
                out.append(best_rows(asked["vec_id"].to_numpy(), queries, held["vec_id"].to_numpy(), rows, k))
        return pd.concat(out[1:] or out)

    return search


def nearest_of_all(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score`` of the ``k`` best rows of each block of ``vectors`` for each query.

    Both tables hold usable ``vec_id, embedding``.  A block is one row, and every block of queries meets
    every block of vectors of the same length.
    """
    blocks = [max(1, -(-table.count() // most)) for table, most in ((queries, QUERY_ROWS), (vectors, BUCKET_ROWS))]

    def packed(table: DataFrame, n: int, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(name)
        return (table.groupBy(F.size("embedding").alias("length"), block)
                .agg(F.collect_list("vec_id").alias(f"{name}_ids"), F.flatten(F.collect_list("embedding")).alias(f"{name}_rows")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                asked, held = (x.reshape(-1, pair.length).astype(float) for x in (pair.q_rows, pair.v_rows))
                yield best_rows(pair.q_ids, asked, pair.v_ids, held, k)

    asked = packed(queries, blocks[0], "q").withColumn("v", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[1] - 1).cast("long"))))
    return asked.join(packed(vectors, blocks[1], "v"), ["length", "v"]).mapInPandas(search, FOUND)


def measured_share(queries: DataFrame, vectors: DataFrame, k: int, tables: int) -> float:
    """Share of the axes that a query has to look up to find RECALL of its ``k`` nearest vectors.

    A few queries are compared with all vectors; each neighbour found says how far down the query's
    list of axes its bucket lies, in the table where it comes first.
    """
    some = queries.orderBy(F.xxhash64("vec_id", "embedding")).limit(MEASURED).checkpoint()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = nearest_of_all(some, vectors, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    pairs = (best.join(some.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")), "query_id")
             .join(vectors, "vec_id").where(F.size("query") == F.size("embedding")).select("query", "embedding").toPandas())
    needed = []
    for _, own in pairs.groupby(pairs["embedding"].map(len)):
        asked, held = (np.stack(own[c].to_numpy()).astype(float) for c in ("query", "embedding"))
        places = [(axes_by_distance(asked, t) == axes_by_distance(held, t)[:, :1]).argmax(axis=1) for t in range(tables)]
        needed.append((np.min(places, axis=0) + 1) / (2 * rotated(held[:1], 0).shape[1]))
    return float(np.quantile(np.concatenate(needed), RECALL, method="higher")) if needed else 1.0


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20, tables: int = TABLES, share: float | None = None) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query, or all if there are fewer.

    Both tables hold ``vec_id, embedding``.  Returns ``query_id, rank, vec_id, score``, ranked from 1, ties to
    the smaller ``vec_id``; a query is no neighbour of its own.  Every vector lies in one bucket per
    table, that of its nearest signed axis after a pseudo-rotation; a query looks into the buckets of the
    ``share`` of axes nearest to it, and what lies there is compared in double precision.  Unless given, the
    share is measured.  If the buckets would hold as many rows as the table, and for queries that find fewer
    than ``k``, all vectors are compared, which is exact.  Large buckets are split between groups, never cut.
    Vectors that are null, empty or zero or hold a null or non-finite number take no part, nor do rows with a
    null ``vec_id``.  A ``vec_id`` that repeats counts once, with its best score.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    asked, held = (t.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
                   .select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").checkpoint() for t in (queries, vectors))
    share = measured_share(asked, held, k, tables) if share is None else share
    if share * tables >= 1:
        found = nearest_of_all(asked, held, k)
    else:
        hashed = nearest_by_hash(asked, held, k, tables, share).checkpoint()
        full = hashed.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") >= k)
        short = asked.join(full, F.col("vec_id") == F.col("query_id"), "left_anti").checkpoint()
        found = hashed.unionByName(nearest_of_all(short, held, k))
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_by_hash(queries: DataFrame, vectors: DataFrame, k: int, tables: int, share: float) -> DataFrame:
    """``query_id, vec_id, score`` of the ``k`` best rows in each bucket that a query looks into."""
    def placed(table: DataFrame, asks: bool) -> DataFrame:
        return table.select("vec_id", "embedding", F.lit(asks).alias("asks"),
                            F.explode(_nearest_axes(tables, share if asks else 0.0)(F.col("embedding"))).alias("bucket")).checkpoint()

    asked, held = placed(queries, True), placed(vectors, False)
    parts = [t.groupBy("bucket").agg(F.ceil(F.count("*") / BUCKET_ROWS).alias(name)) for t, name in ((asked, "qs"), (held, "vs"))]
    sizes = parts[0].join(parts[1], "bucket")

    def spread(table: DataFrame, own: str, other: str) -> DataFrame:
        rows = table.join(sizes, "bucket").withColumn(own[0], F.pmod(F.xxhash64("vec_id"), F.col(own)))
        return rows.withColumn(other[0], F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))).select("vec_id", "embedding", "asks", "bucket", "q", "v")

    return (spread(asked, "qs", "vs").unionByName(spread(held, "vs", "qs")).groupBy("bucket", "q", "v")
            .applyInPandas(_search_bucket(k), FOUND))


def embedding_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near copies among embeddings of the same label, at a cosine of 0.93."""
    return near_duplicate_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every row whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet")
    return nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors)
