"""Reorder texts so that a model learns to fill in their middle.

A text is cut twice at line ends into prefix, middle and suffix, and written with the
middle last.  All texts of a batch are moved at once: the cuts give each segment the
distance to its place in the output, a difference array spreads these distances over the
bytes, and one scatter writes them.  Restoring finds the markers in the output and gathers
the bytes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
FORMS = np.array(["plain", "psm", "spm"])
PLAIN, PSM, SPM = range(3)
#: Bytes moved at once; what a task holds beside the texts themselves depends on this alone.
BLOCK = 1 << 20

INFILL = "n long, form string, prefix_chars long, middle_chars long, output string"


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts end to end as bytes, and where each begins; the last entry is the end.  Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[ends[0]:ends[-1]], ends - ends[0]


def texts_of(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The opposite of ``bytes_of``."""
    return pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def markers(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, letter and text number of every marker that lies within one text."""
    at = np.flatnonzero((data[:-2] == PREFIX[0]) & (data[2:] == PREFIX[2])) if len(data) >= MARK else np.empty(0, np.int64)
    at = at[np.isin(data[at + 1], [PREFIX[1], SUFFIX[1], MIDDLE[1]])]
    of = np.searchsorted(starts, at, side="right") - 1
    whole = at + MARK <= starts[of + 1]
    return at[whole], data[at[whole] + 1], of[whole]


def shifted(places: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Block by block, every byte's place plus the shift of the segment it lies in.

    ``places`` says where each segment begins, in order; empty segments begin where the next does.
    """
    steps, held = np.diff(shifts, prepend=0), 0
    for begin in range(0, size, BLOCK):
        end = min(begin + BLOCK, size)
        first, last = np.searchsorted(places, [begin, end])
        moves = np.zeros(end - begin, np.int64)
        np.add.at(moves, places[first:last] - begin, steps[first:last])
        moves[0] += held
        moves = np.cumsum(moves, out=moves)
        held = moves[-1]
        yield begin, moves + np.arange(begin, end)


def characters_before(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Code points before each of the ascending ``places``."""
    out, held = np.empty(len(places), np.int64), 0
    for begin in range(0, len(data) + 1, BLOCK):
        block = data[begin:begin + BLOCK]
        counts = np.cumsum(np.append(0, (block & 0xC0) != 0x80))
        first, last = np.searchsorted(places, [begin, begin + BLOCK])
        out[first:last] = held + counts[places[first:last] - begin]
        held += counts[-1]
    return out


def _infill(texts: pa.Array, draws: list[np.ndarray], rate: int, suffix_first: int) -> pa.Array:
    data, starts = bytes_of(texts)
    begin, end = starts[:-1], starts[1:]
    size = end - begin
    lines = np.flatnonzero(data == 10)
    first = np.searchsorted(lines, starts)
    ended = np.diff(first)
    n = ended + ((size > 0) & (np.append(data, 10)[end - 1] != 10))

    def place(units: np.ndarray) -> np.ndarray:
        """Where the text's first ``units`` lines end."""
        line = np.append(lines, 0)[np.clip(first[:-1] + units - 1, 0, len(lines))] + 1
        return np.where(units == 0, begin, np.where(units > ended, end, line))

    cuts = np.sort(np.stack([draws[0] % (n + 1), draws[1] % (n + 1)]), axis=0)
    one, two = place(cuts[0]), place(cuts[1])
    form = np.where(draws[3] % 100 < suffix_first, SPM, PSM)
    form[(size == 0) | (draws[2] % 100 >= rate)] = PLAIN
    form[markers(data, starts)[2]] = PLAIN
    moved = form != PLAIN

    # Where prefix, middle and suffix go.
    ends = np.append(0, np.cumsum(size + 3 * MARK * moved))
    out = ends[:-1]
    prefix, suffix = one - begin, end - two
    to = np.stack([np.where(form == SPM, out + 2 * MARK + suffix, out + MARK), out + 3 * MARK + prefix + suffix,
                   np.where(form == SPM, out + MARK, out + 2 * MARK + prefix)], axis=1)
    places = np.stack([begin, one, two], axis=1)
    shifts = np.where(moved[:, None], to - places, (out - begin)[:, None])
    written = np.empty(ends[-1], np.uint8)
    for at, target in shifted(places.ravel(), shifts.ravel(), len(data)):
        written[target] = data[at:at + len(target)]
    for mark, at in zip((PREFIX, MIDDLE, SUFFIX), to[moved].T):
        for i, letter in enumerate(mark):
            written[at - MARK + i] = letter

    chars = characters_before(data, places.ravel()).reshape(-1, 3)
    return pa.StructArray.from_arrays(
        [pa.array(n), pa.array(FORMS[form].tolist(), pa.string()), pa.array(chars[:, 1] - chars[:, 0], mask=~moved),
         pa.array(chars[:, 2] - chars[:, 1], mask=~moved), texts_of(written, ends)],
        names=["n", "form", "prefix_chars", "middle_chars", "output"])


def _restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    data, starts = bytes_of(outputs)
    form = np.array(pc.fill_null(pc.index_in(forms.cast(pa.string()), pa.array(FORMS.tolist())), PLAIN).to_numpy(zero_copy_only=False))
    moved = form != PLAIN
    at, letter, of = markers(data, starts)
    begin, end = starts[:-1], starts[1:]
    p, s, m = (np.zeros(len(form), np.int64) for _ in range(3))
    for found, mark in ((p, PREFIX), (s, SUFFIX), (m, MIDDLE)):
        own = letter == mark[1]
        found[of[own]] = at[own]
    ends = np.append(0, np.cumsum(end - begin - 3 * MARK * moved))
    out = ends[:-1]
    prefix = np.where(form == SPM, m - p, s - p) - MARK
    middle = end - m - MARK
    places = np.stack([out, out + prefix, out + prefix + middle], axis=1)
    places[~moved] = out[~moved, None]
    source = np.where(moved[:, None], np.stack([p, m, s], axis=1) + MARK, begin[:, None])
    rebuilt = np.empty(ends[-1], np.uint8)
    for at, target in shifted(places.ravel(), (source - places).ravel(), len(rebuilt)):
        rebuilt[at:at + len(target)] = data[target]
    return texts_of(rebuilt, ends)


def infill(text: Column, key: Column, rate: int = 100, suffix_first: int = 50, seed: int = 7) -> Column:
    """The text with its middle last, as a struct ``n, form, prefix_chars, middle_chars, output``.

    ``n`` counts the lines, and both cuts fall on line ends drawn by ``seed`` and ``key``; so do the
    ``rate`` percent of texts that are reordered and the ``suffix_first`` percent of these that
    begin with the suffix (form ``spm``; the others are ``psm``).  The output marks each part:
    ``<P>prefix<S>suffix<M>middle`` or ``<S>suffix<P>prefix<M>middle``.

    A null text counts as empty.  Empty texts and those that hold a marker stay as they are
    (form ``plain``, null character counts).  A null key counts as an empty one, and rows with
    equal keys and texts are cut alike.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]

    def run(text: pa.Array, one: pa.Array, two: pa.Array, reorder: pa.Array, order: pa.Array) -> pa.Array:
        return _infill(text, [x.to_numpy(zero_copy_only=False) for x in (one, two, reorder, order)], rate, suffix_first)

    return F.arrow_udf(run, INFILL)(text.cast("string"), *draws)


def restored(output: Column, form: Column) -> Column:
    """The exact text that ``infill`` turned into ``output``; a null output gives an empty text."""
    def run(output: pa.Array, form: pa.Array) -> pa.Array:
        return _restore(output, form)

    return F.arrow_udf(run, "string")(output, form)


def infilled_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document reordered for infilling, with digests of the output and of the text restored from it."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    made = docs.select("doc_id", infill(F.col("text"), F.col("doc_id")).alias("made"))
    return made.select("doc_id", "made.n", "made.form", "made.prefix_chars", "made.middle_chars",
                       F.sha2(F.col("made.output"), 256).alias("output_sha256"),
                       F.sha2(restored(F.col("made.output"), F.col("made.form")), 256).alias("restored_sha256"))
