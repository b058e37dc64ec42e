"""Join of near-equal texts by the Jaccard similarity of their word shingles.

Equal shingle sets are merged first.  MinHash bands then gather the distinct sets
into loose clusters that hold every linked pair, except with a chance below one in
10^9 per pair at the threshold.  Inside a cluster a *signature tree* finds the
links: each node keeps, for every slot of a hashed token bitmap, the most tokens
that any set below it has there, and the range of set sizes.  Two nodes are walked
down together only while the largest overlap that these permit can reach the
threshold; sets that remain are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.graph import components
from recspark.llm.words import WordHashes, mix
from recspark.session import ensure_checkpoint_dir

#: Slots of a token bitmap, sets below a leaf, children of an inner node.
SLOTS, LEAF, FANOUT = 1024, 16, 8
#: Sets in one block of a cluster; two blocks are joined in one group.
BLOCK = 128
#: MinHash values of a set, over all bands.
MIN_HASHES = 180


def band_rows(percent: int) -> int:
    """Most rows a band may have for a miss below 1e-9 at the threshold."""
    rows = [r for r in (1, 2, 3, 4, 5, 6) if (1 - (percent / 100) ** r) ** (MIN_HASHES // r) < 1e-9]
    return max(rows, default=1)


def _sketches(width: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, bands = WordHashes(), MIN_HASHES // rows
        draw = np.random.default_rng(7)
        factor = draw.integers(0, 2**31, (MIN_HASHES, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        flip = draw.integers(0, 2**32, (MIN_HASHES, 1), np.uint32)
        number = np.arange(bands, dtype=np.uint64)
        for batch in batches:
            out = []
            for text in batch.column(1).to_pylist():
                found = hashes.shingles(text, width)
                if not len(found):
                    out.append((0, 0, 0, None))
                    continue
                low = found.astype(np.uint32)
                least = np.full((MIN_HASHES, 1), 2**32 - 1, np.uint32)
                for at in range(0, len(low), 2048):
                    part = ((low[at:at + 2048] ^ flip) * factor).min(axis=1, keepdims=True)
                    least = np.minimum(least, part)
                keys = number.copy()
                for column in least[:bands * rows, 0].reshape(bands, rows).T.astype(np.uint64):
                    keys = mix(keys * np.uint64(31) + column)
                # Two sums over differently mixed hashes name the set.
                out.append((len(found), *(x.sum(dtype=np.uint64).view(np.int64) for x in (found, mix(found))),
                            keys.view(np.int64)))
            sizes, *sums, keys = zip(*out) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, *sums)), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return sketch


class SignatureTree:
    """Sets under a hierarchy of combined token bitmaps and size ranges."""

    def __init__(self, sets: list[np.ndarray]):
        order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
        self.order, self.levels = order, []
        slots = np.zeros((len(sets), SLOTS), np.uint16)
        for at, i in enumerate(order):
            slots[at] = np.minimum(np.bincount((sets[i] & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS), 65535)
        size = np.array([len(sets[i]) for i in order])
        self.levels.append((slots, size, size))
        step = LEAF
        while len(self.levels[-1][0]) > 1:
            slots, least, most = self.levels[-1]
            starts = np.arange(0, len(slots), step)
            self.levels.append((np.maximum.reduceat(slots, starts), np.minimum.reduceat(least, starts), np.maximum.reduceat(most, starts)))
            step = FANOUT

    def grow(self, height: int) -> SignatureTree:
        """Put roots above the root until the tree has ``height`` levels."""
        while len(self.levels) < height:
            self.levels.append(self.levels[-1])
        return self

    def children(self, level: int, node: int) -> range:
        step = LEAF if level == 1 else FANOUT
        return range(node * step, min((node + 1) * step, len(self.levels[level - 1][0])))


def may_link(one: SignatureTree, i: int, other: SignatureTree, j: int, percent: int,
             level: int, rows: range, columns: range) -> np.ndarray:
    """Pairs of nodes on ``level`` whose sets could still reach the threshold."""
    a, a_least, a_most = (x[rows.start:rows.stop] for x in one.levels[level])
    b, b_least, b_most = (x[columns.start:columns.stop] for x in other.levels[level])
    fits = (100 * a_most[:, None] >= percent * b_least) & (100 * b_most >= percent * a_least[:, None])
    for at in np.flatnonzero(fits.any(axis=1)):
        near = np.flatnonzero(fits[at])
        overlap = np.minimum(a[at], b[near]).sum(axis=1, dtype=np.int64)
        # 100 * overlap >= percent * union, and union = both sizes - overlap.
        fits[at, near] = (100 + percent) * overlap >= percent * (a_least[at] + b_least[near])
    return np.argwhere(fits) + (rows.start, columns.start)


def linked_pairs(one: SignatureTree, other: SignatureTree, percent: int) -> Iterator[tuple[int, int]]:
    """Walk two trees of equal height down together; yield positions of sets that may link."""
    top = len(one.levels) - 1
    open_pairs = [(top, 0, 0)]
    while open_pairs:
        level, i, j = open_pairs.pop()
        if level == 0:
            yield one.order[i], other.order[j]
            continue
        for x, y in may_link(one, i, other, j, percent, level - 1, one.children(level, i), other.children(level, j)):
            if one is not other or x <= y:
                open_pairs.append((level - 1, int(x), int(y)))


def overlap_reaches(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, for sorted distinct hashes."""
    if len(a) > len(b):
        a, b = b, a
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    common = int((b[at] == a).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def spanning_links(ids: list, sets: list[np.ndarray], percent: int, split: int = 0) -> list[tuple]:
    """Links that join all sets reachable from each other, none more than needed.

    With ``split``, only the sets before that position are held against those after it.
    """
    root = list(range(len(ids)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links = []
    one, other = SignatureTree(sets[:split or None]), SignatureTree(sets[split:]) if split else None
    if other:
        height = max(len(one.levels), len(other.levels))
        one.grow(height), other.grow(height)
    for i, j in linked_pairs(one, other or one, percent):
        j += split
        x, y = find(i), find(j)
        if x != y and overlap_reaches(sets[i], sets[j], percent):
            root[x] = y
            links.append((ids[i], ids[j]))
    return links


def _join_group(width: int, percent: int):
    def join(group: pd.DataFrame) -> pd.DataFrame:
        hashes, links = WordHashes(), []
        for _, rows in group.sort_values("own").groupby("cluster", sort=False):
            sets = [hashes.shingles(text, width) for text in rows["text"]]
            ids, own = rows["node"].tolist(), rows["own"].to_numpy()
            links += spanning_links(ids, sets, percent, int((own == own[0]).sum()) % len(own))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return join


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Give every row of ``docs`` (``doc_id`` integer, ``text``) its group of near copies.

    Two documents link when ``100 * intersection >= percent * union`` of their
    distinct ``width``-word shingles (A-Z lower-cased).  Returns ``doc_id,
    n_shingles, component_id``, one row per input row; the component is the least
    ``doc_id`` reachable by links.  Texts that are null or have no word hold no
    shingle and link with nothing.  Rows that share a ``doc_id`` count as one
    document; a null ``doc_id`` links with nothing and has a null component.
    Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = docs.mapInArrow(
        _sketches(width, band_rows(percent)),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>").checkpoint()
    sets = (sketched.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
            .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")).checkpoint())

    keys = sets.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b")
    meet = keys.join(shared.select("key", "a"), "key").where("node > a").select("a", F.col("node").alias("b"))
    clusters = components(meet).checkpoint()

    sizes = clusters.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    groups = max(1, clusters.count() // BLOCK)
    placed = (clusters.join(sizes, "root")
              .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
              .select("node", F.col("root").alias("cluster"), "own", "blocks"))
    texts = placed.join(docs, placed["node"] == docs["doc_id"]).drop("doc_id")
    # A block meets every block of its cluster once; small clusters share a group.
    spread = texts.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "node", "cluster", "own", "text",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(groups))).otherwise(F.col("cluster")).alias("k"),
        F.when(F.col("blocks") == 1, -1).otherwise(F.least("own", "other")).alias("i"),
        F.greatest("own", "other").alias("j"))
    links = spread.groupBy("k", "i", "j").applyInPandas(_join_group(width, percent), "a long, b long")

    found = (sets.select("set_a", "set_b", "node").join(components(links), "node", "left")
             .select("set_a", "set_b", F.coalesce("root", "node").alias("component_id")))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return (sketched.select("doc_id", "n_shingles", "set_a", "set_b").join(found, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce(own, "doc_id")).alias("component_id")))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose document has the least ``doc_id`` of its group, one for each.

    Rows with a null ``doc_id`` belong to no group and stay.
    """
    first = near_duplicates(docs, width, percent).where("doc_id = component_id").select(F.col("doc_id").alias("_first"))
    kept = docs.join(first.distinct(), F.col("doc_id") == F.col("_first"), "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"), width=3, percent=90)
