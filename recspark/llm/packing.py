"""Pack documents into training sequences of several permitted lengths.

A sequence costs its slots, attention that grows with the square of its length, and a
fixed overhead.  Long sequences thus pay only where documents need them or where short ones
would stay half empty, and the lengths compete for every sequence.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.mixing import word_count
from recspark.session import ensure_checkpoint_dir

#: Permitted sequence lengths, and what a sequence costs besides its slots.
LENGTHS, OVERHEAD = (512, 1024, 2048, 4096, 8192), 16
#: Length at which attention costs as much as everything that grows with the slots alone.
ATTENTION = 8192
#: Documents packed together in one group, on average.
GROUP_ROWS = 5_000


def cost(length: int, attention: int = ATTENTION, overhead: int = OVERHEAD) -> float:
    """Cost of one sequence, in slots of a very short one."""
    return length + length * length / attention + overhead


def _pack(sizes: list[int], costs: dict[int, float], longest: int) -> tuple[list, list]:
    """Bin and offset of each of the falling ``sizes``, and the tokens in each bin.

    Bins longer than ``longest`` are opened only for pieces that need them.
    """
    free, used, place, rising = [], [], [], [-s for s in sizes]
    for i, size in enumerate(sizes):
        at = bisect_left(free, (size, -1))
        if at < len(free):
            room, number = free.pop(at)
        else:
            least = min(n for n in costs if n >= size)
            best = None
            for length in costs:
                if size <= length <= max(least, longest):
                    # What the pieces still to come would put into it, the largest that fits each time.
                    left, j = length - size, i + 1
                    while left and (j := bisect_left(rising, -left, j)) < len(sizes) and sizes[j]:
                        left, j = left - sizes[j], j + 1
                    best = min(best or (float("inf"), 0), (costs[length] / max(length - left, 1), length))
            room, number = best[1], len(used)
            used.append(0)
        place.append((number, used[number]))
        used[number] += size
        if room > size:
            insort(free, (room - size, number))
    return place, used


def best_fit(sizes: list[int], lengths: tuple[int, ...] = LENGTHS, attention: int = ATTENTION, overhead: int = OVERHEAD) -> tuple[list, list]:
    """Place pieces of ``sizes`` (none above the greatest length) into bins.

    Pieces go largest first into the fullest bin that holds them.  A piece that fits
    nowhere opens the length with the least cost for each token that it would come to hold.
    In the end every bin shrinks to the least length that holds its contents.  This is done
    once for each length as the longest to open freely, and the cheapest packing is kept.
    Returns ``(bin, offset)`` for each piece, and the length of each bin.
    """
    costs = {n: cost(n, attention, overhead) for n in sorted(lengths)}
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    falling, best = [sizes[i] for i in order], None
    for longest in costs:
        place, used = _pack(falling, costs, longest)
        bins = [next(n for n in costs if n >= x) for x in used]
        total = sum(costs[n] for n in bins)
        if best is None or total < best[0]:
            best = total, place, bins
    places = [None] * len(sizes)
    for i, place in zip(order, best[1]):
        places[i] = place
    return places, best[2]


def _packer(lengths: tuple[int, ...]):
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "doc_tokens", "row"])
        longest, rows = max(lengths), []
        for doc, tokens, row in zip(group["doc_id"], group["doc_tokens"].tolist(), group["row"]):
            for part, start in enumerate(range(0, max(tokens, 1), longest)):
                rows.append((doc, tokens, row, part, start, min(longest, tokens - start)))
        place, length = best_fit([r[-1] for r in rows], lengths)
        key = int(group["bin_group"].iloc[0])
        return pd.DataFrame([(*piece, key, number, length[number], offset) for piece, (number, offset) in zip(rows, place)],
                            columns=["doc_id", "doc_tokens", "row", "part", "start", "n_tokens", "bin_group", "bin", "capacity", "offset"])

    return pack


def pack_sequences(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Place every row of ``docs`` (``doc_id, n_tokens``) into sequences.

    Returns ``doc_id, doc_tokens, row, part, start, n_tokens, bin_group, bin, capacity, offset``.
    A document longer than the greatest length is cut into parts, each but the last of
    that length.  ``(bin_group, bin)`` names a sequence and ``offset`` the place in it.
    Documents are dealt into groups by a hash of their values and each group is packed by itself,
    which leaves at most a few half-filled sequences per group.  Rows with the same ``doc_id`` and
    number of tokens are told apart by ``row``.  A row with null or no tokens takes no room.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counted = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("n_tokens", F.lit(0)).cast("long").alias("doc_tokens"))
               .groupBy("doc_id", "doc_tokens").agg(F.count("*").alias("rows")).checkpoint())
    groups = max(1, (counted.agg(F.sum("rows")).first()[0] or 0) // GROUP_ROWS)
    rows = counted.select("doc_id", "doc_tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)).alias("row"))
    dealt = rows.withColumn("bin_group", F.pmod(F.xxhash64("doc_id", "doc_tokens", "row"), F.lit(groups)))
    return dealt.groupBy("bin_group").applyInPandas(
        _packer(tuple(sorted(lengths))),
        "doc_id long, doc_tokens long, row long, part int, start long, n_tokens long, bin_group long, bin long, capacity long, offset long")


def pack_words(docs: DataFrame) -> DataFrame:
    """Pack the words of ``docs`` and one end mark per document."""
    return pack_sequences(docs.select("doc_id", (word_count(F.col("text")) + 1).alias("n_tokens")))


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Training sequences of 512 to 8,192 words that hold every document."""
    return pack_words(spark.read.parquet(f"{base}/documents.parquet"))
