"""Mix sources to target token weights by entropy balancing.

Of all mixes that give each source its target and keep the corpus's mean document
length, the one nearest to the corpus in relative entropy gives a document the rate
``exp(source multiplier + tilt * log length)``, or the greatest rate allowed.  Newton
steps on sums over the corpus solve the convex dual for the multipliers.  The rates are
then rounded into whole copies, from the longest documents to the shortest, each length
making up for what the longer ones left over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recspark.llm.tables import shared_if_small
from recspark.session import ensure_checkpoint_dir

#: White space that parts words: the space and U+0009 to U+000D.
WORD = r"[^\x20\x09-\x0D]+"
#: Penalty on the tilts: goals that the sources' targets rule out are then missed by little, not chased for ever.
SLACK = 1e-3
#: Distance from the optimum, in standard deviations of a feature, at which the Newton steps end.
CLOSE = 1e-6
#: Lengths up to this are told apart exactly, longer ones in steps of less than 1/256.
EXACT_LENGTHS = 512
#: Documents of one length that are ranked together.
RANKED_ROWS = 1_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3), cap: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources weigh ``weights`` in turn, in code point order, null last, and share the
    sum of all sizes.  No target passes ``cap`` times its source's size; the excess
    goes to the others by weight.  Filling sources in order of size per weight finds
    the level at which that settles: a source is full when the level passes it.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(in_order) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))
    weighed = sources.withColumn("weight", weight).withColumn("most", cap * F.col("source_size"))
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    upto, everything = by_fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    full = F.coalesce(F.sum("most").over(upto), F.lit(0.0))
    left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0))
    # The level that the rest reaches once all earlier sources are full.  It rises until no
    # further source is full and falls after that, so the greatest is the true one.
    level = (F.sum("source_size").over(everything) - full) / left
    return (weighed.withColumn("level", level)
            .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def solved(matrix: list[list[float]], right: list[float]) -> list[float]:
    """Solution of a small positive definite system, by elimination."""
    rows, n = [[*row, y] for row, y in zip(matrix, right)], len(right)
    for i in range(n):
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for j in range(n):
            if j != i:
                rows[j] = [x - rows[j][i] * y for x, y in zip(rows[j], rows[i])]
    return [row[n] for row in rows]


def balanced_rates(cells: DataFrame, goals: dict[str, float], cap: float = 3.0, slack: float = SLACK) -> DataFrame:
    """Add ``rate`` to ``cells``: token sums per combination of a source and some features.

    ``cells`` has ``of`` (the source), ``tokens``, ``target`` (tokens that its source is to give) and a
    column for each feature in ``goals``, which names the mean over tokens that the mix is to have.
    Features should have a spread of about 1; a further grouping is a feature of 0 and 1 for each group but one.
    The rate is at most ``cap``, and 0 in cells without tokens.

    For given tilts the level of each source follows from one ordered pass.  What remains is a convex
    function of the tilts alone, whose gradient and curvature are sums over the cells.
    """
    names, n = list(goals), len(goals)

    def rated(tilts: list[float]) -> DataFrame:
        pull = F.exp(sum((F.lit(t) * F.col(c) for t, c in zip(tilts, names)), F.lit(0.0)))
        in_order = Window.partitionBy("of").orderBy(F.desc("pull"), *names, "tokens")
        before, rest = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(0, Window.unboundedFollowing)
        # The level if all cells before this one are at the cap; the greatest is the true one.
        level = F.try_divide(F.col("target") - cap * F.coalesce(F.sum("tokens").over(before), F.lit(0)), F.sum(F.col("tokens") * F.col("pull")).over(rest))
        return (cells.withColumn("pull", pull).withColumn("level", F.when(F.col("tokens") > 0, level))
                .withColumn("rate", F.least(F.lit(float(cap)), F.max("level").over(Window.partitionBy("of")) * F.col("pull")))
                .withColumn("rate", F.when(F.col("tokens") > 0, F.greatest("rate", F.lit(0.0))).otherwise(0.0)).drop("pull", "level"))

    def slopes(tilts: list[float]) -> tuple[list[float], list[list[float]]]:
        """Gradient and curvature for each token of the mix."""
        drawn = F.col("tokens") * F.col("rate")
        moving = F.when(F.col("rate") < cap, drawn).otherwise(0.0)
        pairs = [(i, j) for i in range(n) for j in range(i + 1)]
        sums = rated(tilts).groupBy("of").agg(
            F.sum(drawn).alias("all"), F.sum(moving).alias("moving"),
            *[F.sum(drawn * F.col(c)).alias(f"all{i}") for i, c in enumerate(names)],
            *[F.sum(moving * F.col(c)).alias(f"moving{i}") for i, c in enumerate(names)],
            *[F.sum(moving * F.col(names[i]) * F.col(names[j])).alias(f"both{i}_{j}") for i, j in pairs])
        row = sums.agg(F.sum("all").alias("all"), *[F.sum(f"all{i}").alias(f"all{i}") for i in range(n)], *[
            F.sum(F.col(f"both{i}_{j}") - F.coalesce(F.try_divide(F.col(f"moving{i}") * F.col(f"moving{j}"), F.col("moving")), F.lit(0.0)))
            .alias(f"both{i}_{j}") for i, j in pairs]).first()
        total = row["all"] or 1.0
        gradient = [(row[f"all{i}"] or 0.0) / total - goals[c] + slack * tilts[i] for i, c in enumerate(names)]
        return gradient, [[(row[f"both{max(i, j)}_{min(i, j)}"] or 0.0) / total + slack * (i == j) for j in range(n)] for i in range(n)]

    tilts, step = [0.0] * n, 1.0
    gradient, curvature = slopes(tilts)
    while max(map(abs, gradient), default=0) > CLOSE and step > CLOSE:
        move, step = solved(curvature, gradient), 1.0
        # A step counts only if it brings the gradient nearer to 0; otherwise a shorter one is tried.
        while step > CLOSE:
            tried = [t - step * m for t, m in zip(tilts, move)]
            found = slopes(tried)
            if sum(g * g for g in found[0]) < sum(g * g for g in gradient):
                tilts, (gradient, curvature) = tried, found
                break
            step /= 4
    return rated(tilts)


def whole_copies(cells: DataFrame, cap: int) -> DataFrame:
    """Round the ``rate`` of cells (``of, band, rows, tokens, target, rate``) into ``copies`` of all their documents together.

    What a length takes too much or too little is left to the next shorter ones, as far as these can make up
    for it, so that a source misses its target by about half of its shortest document.  Documents without words get one copy each.
    """
    def rounded(done: Column, x: Column) -> Column:
        length = F.greatest(x["tokens"] / x["rows"], F.lit(1.0))
        shorter = done["rest"] - x["tokens"]
        near = F.round((done["due"] + x["tokens"] * x["rate"]) / length)
        # Fewer copies leave more than all shorter documents can give, more copies pass the target.
        fewest, most = F.ceil((done["left"] - cap * shorter) / length - 1e-9), F.floor(done["left"] / length + 1e-9)
        nearer = F.when(fewest * length - done["left"] < done["left"] - cap * shorter - most * length, fewest).otherwise(most)
        chosen = F.when(fewest > most, nearer).otherwise(F.greatest(fewest, F.least(most, near)))
        copies = F.when(x["tokens"] == 0, x["rows"]).otherwise(F.greatest(F.lit(0), F.least(cap * x["rows"], chosen))).cast("long")
        given = copies * (x["tokens"] / x["rows"])
        return F.struct((done["due"] + x["tokens"] * x["rate"] - given).alias("due"), (done["left"] - given).alias("left"), shorter.alias("rest"),
                        F.concat(done["cells"], F.array(F.struct(x["band"].alias("band"), copies.alias("copies")))).alias("cells"))

    longest_first = F.reverse(F.array_sort(F.collect_list(F.struct("band", "rows", "tokens", "rate"))))
    start = F.struct(F.lit(0.0).alias("due"), F.col("target").alias("left"), F.col("rest"),
                     F.array().cast("array<struct<band:bigint,copies:bigint>>").alias("cells"))
    return (cells.groupBy("of").agg(longest_first.alias("lengths"), F.first("target").alias("target"), F.sum("tokens").alias("rest"))
            .select("of", F.explode(F.aggregate("lengths", start, rounded)["cells"]).alias("cell")).select("of", "cell.*"))


def _keyed(docs: DataFrame, *kept: Column | str) -> DataFrame:
    """``kept`` and what decides on a document: its ``source``, ``text_hash`` and ``size``, and keys made from them."""
    rows = docs.select(*kept, F.col("doc_id").alias("key"), F.col("source").cast("string").alias("source"),
                       F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size"))
    step = F.greatest(F.lit(1), F.pow(2.0, F.floor(F.log2(F.greatest("size", F.lit(1)))) - 8)).cast("long")
    return rows.select("*", F.xxhash64("source", F.col("source").isNull()).alias("of"),
                       F.when(F.col("size") <= EXACT_LENGTHS, F.col("size")).otherwise(F.col("size") - F.col("size") % step).alias("band"),
                       F.xxhash64("key", "text_hash", F.lit("mix")).alias("draw")).drop("key")


def mixing_plan(rows: DataFrame, weights: tuple[float, ...], cap: int) -> DataFrame:
    """How often to take documents, per source and length: ``of, band, source_size, target, whole, last``.

    Each document is taken ``whole`` times, and once more if its ``draw`` is not above ``last``.
    """
    cells = rows.groupBy("of", "source", "band").agg(F.count("*").alias("rows"), F.sum("size").alias("tokens")).checkpoint()
    targets = capped_targets(cells.groupBy("of", "source").agg(F.sum("tokens").alias("source_size")), weights, cap)
    keys = cells.select("of", "source").distinct()
    targets = keys.join(targets, keys["source"].eqNullSafe(targets["source"])).select("of", "source_size", "target").checkpoint()
    log_length = F.ln(F.greatest(F.try_divide("tokens", "rows"), F.lit(1.0)))
    spread = cells.where("tokens > 0").agg(
        (F.sum(F.col("tokens") * log_length) / F.sum("tokens")).alias("mean"),
        (F.sum(F.col("tokens") * log_length * log_length) / F.sum("tokens")).alias("square")).first()
    mean = spread["mean"] or 0.0
    deviation = max((spread["square"] or 0.0) - mean * mean, 1e-6) ** 0.5
    rates = balanced_rates(cells.join(F.broadcast(targets), "of").withColumn("length", (log_length - mean) / deviation), {"length": 0.0}, cap)
    plan = (whole_copies(rates, cap).join(cells.select("of", "band", "rows"), ["of", "band"]).join(targets, "of")
            .withColumn("whole", F.floor(F.col("copies") / F.col("rows"))).withColumn("more", F.col("copies") % F.col("rows")).checkpoint())

    # The draw at place ``more`` in its cell: found in the one part of the cell's range of draws that holds it.
    parts = F.ceil(F.col("rows") / RANKED_ROWS)
    part = F.floor((F.col("draw") / float(1 << 64) + 0.5) * parts)
    drawn = (rows.select("of", "band", "draw").join(shared_if_small(plan.where("more > 0").select("of", "band", "rows", "more")), ["of", "band"])
             .withColumn("part", part))
    upto = Window.partitionBy("of", "band").orderBy("part")
    held = drawn.groupBy("of", "band", "part", "more").agg(F.count("*").alias("held")).withColumn("upto", F.sum("held").over(upto))
    cut = (held.where((F.col("upto") >= F.col("more")) & (F.col("upto") - F.col("held") < F.col("more")))
           .select("of", "band", "part", (F.col("more") - F.col("upto") + F.col("held")).alias("place")).checkpoint())
    ranked = drawn.join(shared_if_small(cut), ["of", "band", "part"]).withColumn(
        "rank", F.row_number().over(Window.partitionBy("of", "band", "part").orderBy("draw")))
    last = ranked.where("rank = place").select("of", "band", F.col("draw").alias("last"))
    return plan.join(last, ["of", "band"], "left").select("of", "band", "source_size", "target", "whole", "last").checkpoint()


def _with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    more = F.coalesce(F.col("draw") <= F.col("last"), F.lit(False)).cast("int")
    return rows.join(shared_if_small(plan), ["of", "band"]).withColumn("copies", (F.col("whole") + more).cast("int"))


def mix_to_targets(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), cap: int = 3) -> DataFrame:
    """Choose how many copies of each document (``doc_id, text, source``) the mix takes.

    Returns ``doc_id, text_hash, size, source_size, target, copies, taken, source``, one row
    per input row; ``taken`` is ``copies * size`` and ``copies`` never passes ``cap``.
    Among documents of one source and length a hash decides which are taken once more, so
    reruns agree and equal rows are taken equally often.  A document larger than its source's
    target can keep the source off it, as only whole copies are taken.  Null or empty texts have
    size 0 and one copy; a null source is a source of its own, the last.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = _keyed(docs, "doc_id").checkpoint()
    return (_with_copies(rows, mixing_plan(rows, weights, cap)).withColumn("taken", F.col("copies") * F.col("size"))
            .select("doc_id", "text_hash", "size", "source_size", "target", "copies", "taken", "source"))


def repeat_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), cap: int = 3) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` as often as the mix takes it, with all its columns.

    The texts stay where they are; only the plan per source and length travels.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    plan = mixing_plan(_keyed(docs).checkpoint(), weights, cap)
    mixed = _with_copies(_keyed(docs, F.struct(*[docs[c] for c in docs.columns]).alias("row")), plan)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """Words that each document gives to a mix whose sources weigh 1, 2 and 3 in turn."""
    mixed = mix_to_targets(spark.read.parquet(f"{base}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
