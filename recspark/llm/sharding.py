"""Deal records into shards of near-equal bytes by sampled splitters.

Records are ordered by a hash of their text, so equal texts lie together.  A sample
in which a record's chance follows its size yields quantile boundaries of that order;
a key that the sample holds many times gets a range of its own.  The ranges go to the
shards largest first, and a range too large for its shard is subdivided.
"""

from __future__ import annotations

import heapq

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recspark.session import ensure_checkpoint_dir

#: Ranges for each shard, and sampled keys for each range.  Both bound what the
#: driver sees: about shards * RANGES * SAMPLES keys.
RANGES, SAMPLES = 64, 16


def _boundaries(sized: DataFrame, total: int, ranges: int) -> list[float]:
    """Quantile boundaries of the keys, weighted by size, from a bounded sample."""
    chance = F.col("size") * (ranges * SAMPLES / max(total, 1))
    draw = F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit("sample")), F.lit(1 << 40)) / float(1 << 40)
    # A record of more than one step of the total counts once for each step.
    times = F.floor(chance).cast("int") + (draw < chance - F.floor(chance)).cast("int")
    seen = (sized.withColumn("times", times).where("times > 0").groupBy("key").agg(F.sum("times").alias("times"))
            .orderBy("key").collect())
    cuts, held = set(), 0
    for key, times in seen:
        if times >= SAMPLES:
            cuts |= {key, key + 1}
            held = 0
        elif (held := held + times) >= SAMPLES:
            cuts.add(key)
            held = 0
    return [float("-inf"), *sorted(map(float, cuts)), float("inf")]


def shard_by_size(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put each row of ``docs`` (``doc_id, text``) into one of ``shards`` shards of near-equal bytes.

    Returns ``doc_id, size, text_crc32, shard, slot``, one row per input row.  The size is the
    text's UTF-8 bytes plus 1 (a null text counts as empty).  ``slot`` numbers the rows
    of a shard from 0 without gaps.  Equal texts share a shard unless together they are
    larger than one shard should be.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"),
                        F.pmod(F.xxhash64(text), F.lit(1 << 48)).cast("double").alias("key")).checkpoint()
    total = sized.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES
    splits = _boundaries(sized, total, ranges)
    if len(splits) == 2:
        splits.insert(1, 0.0)
    ranged = Bucketizer(splits=splits, inputCol="key", outputCol="range").transform(sized)

    # Pieces keep any one range from filling a task; they stay together where they fit.
    step = max(total / ranges, 1)
    bytes_of = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    rows_step = max(sum(r["rows"] for r in bytes_of) / ranges, 1)
    pieces = {r["range"]: max(1, round(max(r["bytes"] / step, r["rows"] / rows_step) / 2)) for r in bytes_of}
    count = F.element_at(F.array(*[F.lit(pieces.get(float(i), 1)) for i in range(len(splits) - 1)]), (F.col("range") + 1).cast("int"))
    cut = ranged.withColumn("piece", F.pmod(F.xxhash64("doc_id", "size", F.lit("piece")), count).cast("int"))
    units = cut.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()

    placed = _assign(units, total / shards, shards)
    offsets = docs.sparkSession.createDataFrame(placed, "range double, piece int, shard int, first long")
    order = Window.partitionBy("range", "piece").orderBy("key", "doc_id", "text_crc32")
    return (cut.withColumn("at", F.row_number().over(order) - 1).join(F.broadcast(offsets), ["range", "piece"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("at")).alias("slot")))


def _assign(units: list, target: float, shards: int) -> list[tuple]:
    """Give ranges to shards, largest first to the emptiest; split those over a shard's target."""
    whole: dict[float, list] = {}
    for unit in units:
        whole.setdefault(unit["range"], []).append(unit)
    parts = []
    for own in whole.values():
        parts += [own] if sum(u["bytes"] for u in own) <= target else [[u] for u in own]
    parts.sort(key=lambda own: (-sum(u["bytes"] for u in own), own[0]["range"], own[0]["piece"]))
    load, rows, out = [(0, s) for s in range(shards)], [0] * shards, []
    for own in parts:
        held, shard = heapq.heappop(load)
        for unit in sorted(own, key=lambda u: u["piece"]):
            out.append((unit["range"], unit["piece"], shard, rows[shard]))
            rows[shard] += unit["rows"]
        heapq.heappush(load, (held + sum(u["bytes"] for u in own), shard))
    return out


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Sixteen shards of documents with near-equal bytes, equal texts together."""
    dealt = shard_by_size(spark.read.parquet(f"{base}/documents.parquet"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
