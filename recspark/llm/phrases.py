"""Phrases whose words stand together far more often than by chance, per language.

Counts are kept as stripes: each prefix keys a counter of the words that follow it.
Tasks build stripes of the texts they read; stripes of one prefix are merged element by
element after a shuffle.  A merged stripe gives the frequency of every extension of its
prefix and, by its greatest entry, whether a longer phrase makes a shorter one redundant.

A phrase is at most as frequent as any part of it.  So a first pass over the texts counts the
hashes of all phrases of up to three words in a table of buckets, which travels small, and only
phrases whose parts all lie in frequent buckets are spelt out and counted in a second pass.
Phrases that share a bucket cost some work there and are removed when the counts are complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.words import REMEMBERED_WORDS, mix
from recspark.operators.votes import rank_top
from recspark.session import ensure_checkpoint_dir

#: Marks and line ends that part a text into pieces.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: A byte that no UTF-8 text holds.
CUT = b"\xff"
CLEAN = bytes.maketrans(PIECE_ENDS + b"\t", CUT * len(PIECE_ENDS) + b" ")
#: Words counted together in a task.
CHUNK = 1 << 20
#: Longest phrases counted in buckets, their occurrences in each bucket, about, and the binary
#: logarithms of the fewest and most buckets.  The latter bounds what is sent to the tasks: 128 MB.
BUCKETED, BUCKET_LOAD, BUCKETS = 3, 8, (16, 30)
#: Parts for each shuffle partition that the stripes are dealt into by a hash of the phrase, so that no
#: prefix fills a task.  Stripes of one part travel together: ``prefix``, ``next`` and ``n`` lie side by side.
PARTS = 4

STRIPES = "lang string, part int, prefix array<string>, next array<string>, n array<long>"
ENTRIES = "lang string, prefix string, next string, n long"


def salt(lang: str) -> np.uint64:
    return np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))


def is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the buckets of ``keys`` are frequent; there are as many buckets as ``bits`` has bits."""
    at = keys & np.uint64(8 * len(bits) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Words(dict):
    """Numbers the words of one language as they come; 0 stands for the end of a piece."""

    def __init__(self, lang: str):
        self.salt, self.seen = salt(lang), 0
        self.forget()

    def forget(self) -> None:
        self.clear()
        self[CUT] = 0
        self.spelt, self.hashes = [b""], [0]

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.spelt)
        self.spelt.append(word)
        self.hashes.append(xxhash.xxh3_64_intdigest(word))
        return number

    def numbers(self, text: bytes) -> np.ndarray:
        words = text.lower().translate(CLEAN).replace(CUT, b" \xff ").split()
        self.seen += len(words) - words.count(CUT)
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def phrase_keys(words: Words, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to BUCKETED words, where the word numbers ``at``, parted by 0, hold a phrase, and hashes of these phrases."""
    hashes = np.array(words.hashes, np.uint64)[at]
    here, keys = at > 0, mix(words.salt + hashes)
    yield here, keys
    for length in range(2, BUCKETED + 1):
        here, keys = here[:-1] & (at[length - 1:] > 0), mix(keys[:-1] + hashes[length - 1:])
        yield here, keys


def stripes_of(lang: str, words: Words, at: np.ndarray, longest: int, frequent: np.ndarray, parts: int) -> pa.RecordBatch:
    """Stripes of the phrases of up to ``longest`` words in the word numbers ``at``, which are parted by 0, in ``parts`` rows."""
    spelt, hashes = pa.array(words.spelt, pa.binary()), np.array(words.hashes, np.uint64)
    known = []
    for here, keys in phrase_keys(words, at):
        here[here] = is_set(frequent, keys[here])
        known.append(here)
    number, here, keys = np.zeros(len(at), np.int64), known[0], mix(words.salt + hashes[at])
    # The number of all words counts as the stripe of no phrase.
    found = [(np.zeros(1, np.int64), pa.array([b""]), pa.array([b""]), np.array([words.seen]))]
    for length in range(1, longest + 1):
        if length > 1:
            size = min(length, BUCKETED)
            here = here[:-1] & known[size - 1][length - size:]
            keys = mix(keys[:-1] + hashes[at[length - 1:]])
        begin = np.flatnonzero(here)
        if not len(begin):
            break
        # A phrase is known by the number of its prefix and its last word.
        _, first, same, n = np.unique(number[begin] * len(spelt) + at[begin + length - 1], return_index=True, return_inverse=True, return_counts=True)
        places = begin[first]
        prefix = [spelt.take(pa.array(at[places + i])) for i in range(length - 1)]
        found.append(((keys[places] % np.uint64(parts)).astype(np.int64), pc.binary_join_element_wise(*prefix, b" ") if prefix else pa.array([b""] * len(n)),
                      spelt.take(pa.array(at[places + length - 1])), n))
        number = np.zeros(len(here), np.int64)
        number[begin] = same
    part, prefix, last, n = (pa.concat_arrays(x) if isinstance(x[0], pa.Array) else np.concatenate(x) for x in zip(*found))
    order = np.argsort(part, kind="stable")
    rows, heads = np.unique(part[order], return_index=True)
    ends = pa.array(np.append(heads, len(n)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, x.take(pa.array(order)).cast(kind)) for x, kind in
             ((prefix, pa.string()), (last, pa.string()), (pa.array(n), pa.int64()))]
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(rows)), pa.array(rows.astype(np.int32)), *lists], ["lang", "part", "prefix", "next", "n"])


def chunks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words, np.ndarray]]:
    """The word numbers of many texts of one language at a time; 0 parts pieces and texts."""
    known: dict[str, Words] = {}
    held: dict[str, list] = {}
    size = 0

    def flush() -> Iterator[tuple[str, Words, np.ndarray]]:
        for lang, texts in held.items():
            yield lang, known[lang], np.concatenate(texts)
            if len(known[lang]) > REMEMBERED_WORDS:
                known[lang].forget()
        held.clear()

    for batch in batches:
        for i in range(len(batch)):
            lang = batch.column(0)[i].as_py()
            if lang not in known:
                known[lang] = Words(lang)
            numbers = known[lang].numbers(batch.column(1)[i].as_py())
            held.setdefault(lang, [np.zeros(1, np.int64)]).extend([numbers, np.zeros(1, np.int64)])
            size += len(numbers)
            if size >= CHUNK:
                yield from flush()
                size = 0
    yield from flush()


def frequent_buckets(docs: DataFrame, least: int) -> np.ndarray:
    """One bit for each bucket of phrase hashes, set if its phrases occur ``least`` times or more together."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    exponent = min(max(int(size / 6 * BUCKETED / BUCKET_LOAD).bit_length(), BUCKETS[0]), BUCKETS[1])
    # Counts need not be told apart from ``least`` on.
    kind = np.min_scalar_type(least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, at in chunks_of(batches):
            found = [keys[here] for here, keys in phrase_keys(words, at)]
            buckets, n = np.unique((np.concatenate(found) & np.uint64((1 << exponent) - 1)).astype(np.uint32), return_counts=True)
            segments, heads = np.unique(buckets >> 16, return_index=True)
            ends = np.append(heads, len(buckets)).astype(np.int32)
            values = [(buckets & 0xFFFF).astype(np.uint16), np.minimum(n, least).astype(kind)]
            columns = [pa.Array.from_buffers(pa.binary(), len(segments), [None, pa.py_buffer(ends * x.itemsize), pa.py_buffer(x)]) for x in values]
            yield pa.RecordBatch.from_arrays([pa.array(segments.astype(np.int32)), *columns], ["segment", "buckets", "n"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bits(segment: int, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([np.packbits(counts >= least, bitorder="little").tobytes()])],
                                              ["segment", "bits"])

        last, counts = None, np.zeros(1 << 16, np.int64)
        for batch in batches:
            for segment, buckets, n in zip(*(column.to_pylist() for column in batch.columns)):
                if segment != last:
                    if last is not None:
                        yield bits(last, counts)
                    last, counts = segment, np.zeros(1 << 16, np.int64)
                counts[np.frombuffer(buckets, np.uint16)] += np.frombuffer(n, kind)
        if last is not None:
            yield bits(last, counts)

    counted = docs.mapInArrow(count, "segment int, buckets binary, n binary")
    merged = counted.repartition("segment").sortWithinPartitions("segment").mapInArrow(merge, "segment int, bits binary").toArrow()
    table = np.zeros((1 << exponent - 16, 1 << 13), np.uint8)
    for segment, found in zip(merged["segment"].to_pylist(), merged["bits"].to_pylist()):
        table[segment] = np.frombuffer(found, np.uint8)
    return table.ravel()


def merge_stripes(entries: list[pa.Table]) -> pa.Table:
    """Add up stripes element by element; each row of ``entries`` is one element."""
    merged = pa.concat_tables(entries).group_by(["lang", "part", "prefix", "next"], use_threads=False).aggregate([("n", "sum")])
    return merged.rename_columns(["lang", "part", "prefix", "next", "n"])


def _merger(least: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def frequent(entries: pa.Table) -> Iterator[pa.RecordBatch]:
            yield from entries.filter(pc.greater_equal(entries["n"], least)).drop_columns("part").to_batches()

        held = []
        for batch in batches:
            for at in range(0, len(batch), 64):
                rows = batch.slice(at, 64)
                of = pc.list_parent_indices(rows["n"])
                held.append(pa.table({"lang": rows["lang"].take(of), "part": rows["part"].take(of),
                                      **{c: pc.list_flatten(rows[c]) for c in ("prefix", "next", "n")}}))
                # Only the last part may go on in the rows that follow.
                merged = merge_stripes(held)
                last = pc.and_(pc.equal(merged["lang"], rows["lang"][-1]), pc.equal(merged["part"], rows["part"][-1]))
                yield from frequent(merged.filter(pc.invert(last)))
                held = [merged.filter(last)]
        if held:
            yield from frequent(held[0])

    return merge


def count_stripes(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """The extensions of all phrases shorter than ``longest`` words that occur ``least`` times or more.

    ``docs`` holds ``lang, text``, none of them null.  Returns ``lang, prefix, next, n``, an element of a merged
    stripe in each row; the one with an empty ``next`` has the number of all words.
    """
    spark = docs.sparkSession
    docs = docs.select("lang", F.col("text").cast("binary").alias("text"))
    shared = spark.sparkContext.broadcast(frequent_buckets(docs, least))
    parts = PARTS * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, at in chunks_of(batches):
            yield stripes_of(lang, words, at, longest, shared.value, parts)
            words.seen = 0

    return (docs.mapInArrow(build, STRIPES).repartition("lang", "part").sortWithinPartitions("lang", "part")
            .mapInArrow(_merger(least), ENTRIES).checkpoint())


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each ``lang`` in ``docs`` (``lang, text``) by how much their parts attract each other.

    Returns ``lang, rank, phrase, a, l, r, n, score``.  Candidates have 2 to ``longest`` words and
    occur ``a >= least`` times within pieces of text, which end at marks and line ends; A-Z counts
    as a-z.  ``l`` and ``r`` are the frequencies of the two parts of a candidate, cut where the
    score ``floor(1000 * a * n / (l * r))`` is lowest, and ``n`` is the number of words of the language.
    A candidate goes if a longer one holds it each time it occurs.

    A null ``lang`` counts as ``und`` and a null text as empty.  Repeated rows count each time.  Without
    candidates the result is empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").where("text is not null")
    entries = count_stripes(docs, longest, least)
    total = entries.where("next = ''").select("lang", F.col("n").alias("n"))
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    parts = entries.where("next != ''").select("lang", F.size(F.split(phrase, " ")).alias("words"), "prefix", phrase.alias("phrase"), F.col("n").alias("a"))
    candidates = parts.where("words > 1")

    # The greatest extension of a phrase, to either side.
    after_first = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    longer = (candidates.where("words > 2").select("lang", F.explode(F.array("prefix", after_first)).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = candidates.join(longer, ["lang", "phrase"], "left").where("longer is null or longer < a")

    word = F.split("phrase", " ")
    cuts = (kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", F.array_join(F.slice(word, F.lit(1), F.col("k")), " ").alias("first"),
                    F.array_join(F.slice(word, F.col("k") + 1, F.col("words")), " ").alias("rest")))
    score = F.expr("cast(1000 * cast(a as decimal(18, 0)) * cast(n as decimal(16, 0)) as decimal(38, 0))"
                   " div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
              .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
              .join(total, "lang").withColumn("score", score)
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    ranked = rank_top(scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"), top,
                      [F.desc("score"), F.desc("a"), F.asc("phrase")], by=["lang"])
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The two thousand strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{base}/documents.parquet"))
