"""Fingerprints of document versions that tell how much two versions differ.

A fingerprint is an invertible Bloom lookup sketch of the text's passages: every passage
digest is added (XOR) to three cells.  Subtracting two fingerprints cancels the passages that
both texts have.  A cell left with one digest shows it, since a digest checks itself; taking it
out of its other cells lays further ones bare, until all that differ are recovered.  If too many
differ for the cells, the digests are dealt into blocks, each with a sketch of its own,
and blocks that still fail get larger ones.

Everything is a column expression, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A sentence end at least 40 characters into a line ends a passage, as does the line.
PASSAGE = r"[^\n]{40,}?[.!?](?= )|[^\n]*\n|[^\n]+"
#: Cells of a fingerprint and of a first and second sketch of a block: three times a power of two each.
CELLS, BLOCK_CELLS = 24, (24, 96)
#: Digests of both texts that a block holds, about.
BLOCK_DIGESTS = 12
#: Rounds of taking out digests; what needs more is sketched anew, larger.
ROUNDS = 8
#: Low bits of a digest that check the others.
CHECK_BITS = 24
CHECK = (1 << CHECK_BITS) - 1
#: Rows that are paired with their successors together, and most such groups.
GROUP_ROWS, GROUPS = 1_000, 1 << 16


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def passages(text: Column) -> Column:
    """Distinct self-checking digests of the text's passages: its lines, long ones cut after sentences."""
    parts = F.regexp_extract_all(text, F.lit(PASSAGE), F.lit(0))
    keys = F.transform(parts, lambda p: F.shiftrightunsigned(F.xxhash64(p), CHECK_BITS))
    return F.array_distinct(F.transform(keys, lambda k: F.shiftleft(k, CHECK_BITS).bitwiseOR(F.xxhash64(k).bitwiseAND(F.lit(CHECK)))))


def sketch(digests: Column, cells: int) -> Column:
    """The XOR of the digests in each cell.  Each digest is in one cell of every third, told by some of its bits."""
    third = cells // 3
    places = [(CHECK_BITS + 13 * (i // third), i % third) for i in range(cells)]
    places = F.expr("array({})".format(", ".join(
        f"named_struct('bits', {third - 1 << shift}L, 'set', {at << shift}L)" for shift, at in places)))
    return F.transform(places, lambda cell: F.aggregate(digests, F.lit(0).cast("long"), lambda held, d: F.when(
        d.bitwiseAND(cell["bits"]) == cell["set"], held.bitwiseXOR(d)).otherwise(held)))


def subtract(one: Column, other: Column) -> Column:
    return F.zip_with(one, other, lambda a, b: a.bitwiseXOR(b))


def recovered(difference: Column, cells: int) -> Column:
    """Number of digests in a difference of sketches, null if they cannot all be recovered."""
    def alone(cell: Column) -> Column:
        return (cell != 0) & (F.xxhash64(F.shiftrightunsigned(cell, CHECK_BITS)).bitwiseAND(F.lit(CHECK)) == cell.bitwiseAND(F.lit(CHECK)))

    def peel(state: Column, _: Column) -> Column:
        def without(found: Column) -> Column:
            return F.struct(subtract(state["cells"], sketch(found, cells)).alias("cells"), (state["n"] + F.size(found)).alias("n"),
                            (F.size(found) > 0).alias("more"))

        return F.when(state["more"], named(F.array_distinct(F.filter(state["cells"], alone)), without)).otherwise(state)

    start = F.struct(difference.alias("cells"), F.lit(0).alias("n"), F.lit(True).alias("more"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, peel,
                       lambda end: F.when(F.forall(end["cells"], lambda cell: cell == 0), end["n"]))


def dealt(digests: Column, parts: Column, shift: int) -> Column:
    """The digests dealt into ``parts`` blocks, a power of two up to 256, by bits that no sketch uses."""
    def block(i: Column) -> Column:
        return F.filter(digests, lambda d: d.bitwiseAND(i["bits"]) == i["set"])

    bits = (parts - 1).cast("long")
    return F.transform(F.transform(F.sequence(F.lit(0).cast("long"), bits), lambda i: F.struct(
        F.shiftleft(bits, shift).alias("bits"), F.shiftleft(i, shift).alias("set"))), block)


def differing(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """How many digests only one of ``a`` and ``b`` has, from their fingerprints if these suffice."""
    def within(block: Column) -> Column:
        # XOR is its own opposite, so the sketch of both sides' digests is the difference of their sketches.
        tries = [recovered(sketch(block, n), n) for n in BLOCK_CELLS]
        once = F.size(F.array_distinct(block))
        return F.coalesce(*tries, 2 * once - F.size(block))

    # Two turns of dealing look at each digest about 2 * sqrt(blocks) times.
    halvings = F.ceil(F.log2(F.greatest(F.lit(1.0), (F.size(a) + F.size(b)) / F.lit(BLOCK_DIGESTS))))
    first, second = (F.pow(F.lit(2.0), F.least(F.lit(8), F.floor((halvings + i) / 2))).cast("int") for i in (0, 1))
    blocks = F.aggregate(dealt(F.concat(a, b), first, 29), F.lit(0), lambda total, outer: F.aggregate(
        dealt(outer, second, 42), total, lambda sum_, block: sum_ + within(block)))
    return F.coalesce(recovered(subtract(sketch_a, sketch_b), CELLS), blocks)


def likeness(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """Share of the passages of both texts that they have in common; 1 if neither has any."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, F.lit(1.0)).otherwise(
        named(differing(a, b, sketch_a, sketch_b), lambda n: (total - n) / (total + n)))


def fingerprint(cells: Column) -> Column:
    """The cells of a sketch as hexadecimal digits."""
    return F.array_join(F.transform(cells, lambda cell: F.lpad(F.lower(F.hex(cell)), 16, "0")), "")


def _group_of(key: Column, starts: list[int]) -> Column:
    """Position of the last of the ascending ``starts`` at or before ``key``, found by halving."""
    table, steps = F.array(*[F.lit(x).cast("long") for x in starts]), [1 << i for i in reversed(range(len(starts).bit_length()))]
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(F.get(table, at + step) <= key, at + step).otherwise(at))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the row that follows by ``doc_id``; the first follows the last.

    Rows are ordered in groups that begin at sampled ids.  The first row of a group is also dealt to the
    group before, as the successor of its last row.  Null ids come first and rows with the same id
    are ordered by their texts.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), key.alias("key"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = min(max(docs.count() // GROUP_ROWS, parts), GROUPS)
    ids = docs.agg(F.min("key"), F.percentile_approx("key", [i / groups for i in range(1, groups)] or [0.5], 10 * groups)).first()
    starts = sorted({ids[0], *(ids[1] or [])}) if ids[0] is not None else [0]
    own = _group_of(F.col("key"), starts)
    before = F.when(F.array_contains(F.array(*[F.lit(x).cast("long") for x in starts]), F.col("key")), F.pmod(own - 1, F.lit(len(starts))))
    places = F.array(F.struct(own.alias("group"), F.lit(False).alias("guest")), F.struct(before.alias("group"), F.lit(True).alias("guest")))
    dealt_rows = docs.select("doc_id", "text", "key", F.explode(places).alias("place")).where("place.group is not null")
    order = Window.partitionBy("place.group").orderBy("place.guest", "key", "text")
    return (dealt_rows.withColumn("next_text", F.lead("text").over(order)).where("not place.guest")
            .select("doc_id", "text", "next_text"))


def compare_versions(pairs: DataFrame, texts: list[str]) -> DataFrame:
    """Fingerprint the columns ``texts`` of ``pairs`` and compare the first with each of the others.

    Adds ``<name>_fingerprint`` for each and ``near_<name>`` (0 to 1) for all but the first.  Texts must
    not be null; equal texts have equal fingerprints, and texts without passages are alike.
    """
    kept = [c for c in pairs.columns]
    digests = pairs.select(*kept, *[passages(F.col(t)).alias(f"{t}_passages") for t in texts])
    cells = digests.select("*", *[sketch(F.col(f"{t}_passages"), CELLS).alias(f"{t}_cells") for t in texts])
    first = texts[0]
    near = [likeness(*[F.col(f"{t}_{part}") for part in ("passages", "cells") for t in (first, other)]).alias(f"near_{other}")
            for other in texts[1:]]
    return cells.select(*kept, *[fingerprint(F.col(f"{t}_cells")).alias(f"{t}_fingerprint") for t in texts], *near)


def version_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Compare each document with an edited version of it, whose last quarter comes from the next document, and with that document."""
    rows = with_next_text(spark.read.parquet(f"{base}/documents.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter), F.substring("next_text", F.lit(1), quarter))
    compared = compare_versions(rows.withColumn("edited", edited).withColumnRenamed("next_text", "next"), ["text", "edited", "next"])
    return compared.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.col("text_fingerprint").alias("fingerprint"),
                           "edited_fingerprint", "near_edited", "near_next")
