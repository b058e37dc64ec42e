"""Token-id tables: ids in shuffled byte planes, each compressed, with a chunk index.

A chunk holds whole documents in ascending ``doc_id`` order.  Its ids are cut into
blocks of a fixed size; a block's 32-bit ids are transposed, so that all lowest bytes
(or bits) come first, then the next ones, and every such plane is compressed alone.
Chunks are rows of a Parquet table, which any store that Spark reaches can hold and
whose committed files survive lost executors; the columns beside ``planes`` are the
index and can be read without them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recspark.llm.tables import shared_if_small
from recspark.session import scratch_path

#: Ids in one block, and ids after which a chunk ends with its document.
BLOCK_IDS, CHUNK_IDS = 1 << 15, 1 << 16
#: Segments of text whose ids a task remembers.
REMEMBERED = 500_000
#: Marks that a byte-level tokenizer always parts from the letters before them.
MARKS = ".,;:!?"

CHUNKS = ("part int, chunk long, first long, n_ids long, doc_ids array<long>, lengths array<long>, "
          "unit string, planes array<binary>")


def to_planes(ids: np.ndarray, unit: str = "byte") -> list[bytes]:
    """Compressed byte or bit planes of one block of 32-bit ids, lowest first."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if unit == "bit":
        planes = [np.packbits(plane >> bit & 1) for plane in planes for bit in range(8)]
    pack = zstandard.ZstdCompressor(level=1)
    return [pack.compress(np.ascontiguousarray(plane).tobytes()) for plane in planes]


def from_planes(planes: list[bytes], n_ids: int, unit: str = "byte") -> np.ndarray:
    unpack = zstandard.ZstdDecompressor()
    raw = [np.frombuffer(unpack.decompress(plane), np.uint8) for plane in planes]
    if unit == "bit":
        bits = [np.unpackbits(plane, count=n_ids) for plane in raw]
        raw = [sum(bits[8 * byte + bit] << bit for bit in range(8)).astype(np.uint8) for byte in range(4)]
    return np.ascontiguousarray(np.stack(raw, axis=1)).view("<u4").reshape(-1)


class Encoder:
    """Ids of whole texts as little-endian 32-bit bytes.

    A byte-level tokenizer never joins a word with the white space after it, so a text
    without runs of white space is put together from the ids of its segments, each
    encoded once per task.  Every other text, and every other tokenizer, is encoded
    as a whole; both ways give the same ids.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        told = json.loads(tokenizer)
        split = told.get("pre_tokenizer") or {}
        self.newline = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.by_segment = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not told.get("normalizer")
                           and not split.get("add_prefix_space") and len(self.newline) == 1)
        self.known: dict[str, bytes | None] = {}
        self.marks = dict(zip(MARKS, self.whole(list(MARKS))))

    def whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def keep(self, segments: list[str], flat: np.ndarray, cuts: np.ndarray) -> None:
        """Remember the ids of segments that lie end to end in ``flat``, from each cut to the next."""
        raw, cuts = flat.tobytes(), (4 * cuts).tolist()
        self.known.update(zip(segments, [raw[a:b] for a, b in zip(cuts, cuts[1:])], strict=True))

    def learn_letters(self, words: list[str]) -> None:
        """Plain a-z words are one piece each, so the model takes them without a search for pieces."""
        tokenize, ids, cuts = self.tokenizer.model.tokenize, [], [0]
        for word in words:
            ids += [token.id for token in tokenize("\u0120" + word)]  # how a byte-level model spells a space
            cuts.append(len(ids))
        self.keep(words, np.array(ids, "<u4"), np.array(cuts))

    def learn(self, segments: list[str], lead: str) -> None:
        """Encode new segments, many in one call: each begins with a line feed, or ``lead`` is put before it."""
        end = self.newline[0]
        for at in range(0, len(segments), 4096):
            part = segments[at:at + 4096]
            lines = [("\n" + lead if lead else "").join(["", *part[i:i + 64]])[1:] for i in range(0, len(part), 64)]
            ids = []
            for one in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False):
                ids += [end, *one.ids]
            flat = np.array(ids, "<u4")
            if lead:
                first = np.flatnonzero(flat == end)
                self.keep(part, flat[flat != end], np.append(first - np.arange(len(first)), len(flat) - len(first)))
            else:
                self.keep(part, flat, np.append(np.flatnonzero(flat == end), len(flat)))

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_segment:
            return self.whole(texts)
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        # A segment is a word with the space before it, or a line feed and the word after it.
        cut = [("\n" + text).replace("\n", " \n").split(" ")[1:] for text in texts]
        letters, marked, spaced, led = set(), [], [], []
        for x in set().union(*cut).difference(known):
            if x.isalpha():
                letters.add(x)
            elif x[-1:] in self.marks and x[:-1].isalpha():
                marked.append(x)
            elif x.lstrip("\n") != x.strip() or x.count("\n") > 1 or x in ("", "\n"):
                known[x] = None
            else:
                (led if x[0] == "\n" else spaced).append(x)
        # A mark at the end of a word is known by itself, so the word is encoded without it.
        letters.update({x[:-1] for x in marked}.difference(known))
        self.learn_letters([x for x in letters if x.isascii()])
        self.learn([x for x in letters if not x.isascii()] + spaced, " ")
        self.learn(led, "")
        known.update([(x, known[x[:-1]] + self.marks[x[-1]]) for x in marked])
        out = []
        for text, segments in zip(texts, cut):
            ids = list(map(known.__getitem__, segments))
            out.append(self.whole([text])[0] if None in ids else b"".join(ids)[4:])
        return out


def _chunker(tokenizer: str, end_id: int, unit: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, end = Encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        schema = pa.schema([("part", pa.int32()), ("chunk", pa.int64()), ("first", pa.int64()), ("n_ids", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                            ("unit", pa.string()), ("planes", pa.list_(pa.binary()))])
        part, number, first, docs, held = TaskContext.get().partitionId(), 0, 0, [], []

        def chunk() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            planes = [p for at in range(0, len(ids), BLOCK_IDS) for p in to_planes(ids[at:at + BLOCK_IDS], unit)]
            row = {"part": part, "chunk": number, "first": first, "n_ids": len(ids), "doc_ids": docs,
                   "lengths": [len(x) // 4 for x in held], "unit": unit, "planes": planes}
            return pa.RecordBatch.from_pylist([row], schema)

        size = 0
        for batch in batches:
            for at in range(0, len(batch), 200):
                keys, texts = (column.to_pylist() for column in batch.slice(at, 200).columns)
                for key, ids in zip(keys, encoder.encode([x or "" for x in texts])):
                    docs.append(key)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= CHUNK_IDS:
                        yield chunk()
                        number, first, size, docs, held = number + 1, first + size, 0, [], []
        if docs:
            yield chunk()

    return chunks


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, unit: str = "byte") -> None:
    """Encode every whole text of ``docs`` (``doc_id, text``) and write the ids to ``path``.

    ``tokenizer`` is the JSON of a tokenizer file.  ``end_id`` follows each document, so
    a null or empty text has that one id.  Documents are written in ascending ``doc_id``
    order, null first, one file per range of ids; ``unit`` is ``byte`` or ``bit``.  There are
    half as many ranges as shuffle partitions: a task encodes each word once, so fewer and
    larger ones encode less.
    """
    ranges = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 2)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    (rows.repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_chunker(tokenizer, end_id, unit), CHUNKS)
     # The planes are compressed already, and small row groups keep little in memory.
     .write.option("compression", "none").option("parquet.block.size", 16 << 20).parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # One chunk at a time, as a batch may hold a whole file of them.
        for row in (batch.slice(at, 1).to_pylist()[0] for at in range(len(batch))):
            per_block = 4 if row["unit"] == "byte" else 32
            blocks = [from_planes(row["planes"][i:i + per_block], min(BLOCK_IDS, row["n_ids"] - i // per_block * BLOCK_IDS), row["unit"])
                      for i in range(0, len(row["planes"]), per_block)]
            raw, lengths = memoryview(np.concatenate(blocks).tobytes()), np.array(row["lengths"], np.int64)
            starts = np.cumsum(lengths) - lengths
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]),
                 pa.array([raw[4 * a:4 * (a + n)] for a, n in zip(starts, lengths)], pa.binary())], ["doc_id", "start", "ids"])


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token-id table: ``doc_id``, ``start`` (ids of all documents before it)
    and ``ids``, its ids as little-endian unsigned 32-bit integers."""
    chunks = spark.read.schema(CHUNKS).parquet(path)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")).checkpoint()
    placed = chunks.join(shared_if_small(offsets), "part").withColumn("start", F.col("first") + F.col("offset"))
    return (placed.select("start", "n_ids", "doc_ids", "lengths", "unit", "planes")
            .mapInArrow(_documents, "doc_id long, start long, ids binary"))


def token_file_digests(spark: SparkSession, base: str) -> DataFrame:
    """Encode all documents, write them as a token-id table and digest what it gives back.

    The tokenizer is ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = scratch_path(spark, "token-ids")
    write_token_ids(spark.read.parquet(f"{base}/documents.parquet"), path, tokenizer)
    return read_token_ids(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
