"""Infilling against a plain string version and exact round trips, on texts made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from recspark.llm import infill


def by_hand(key, text, rate=100, suffix_first=50):
    """Number of lines, form, characters of prefix and middle, and output of one text."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    draw = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or draw[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    one, two = sorted(x % (len(units) + 1) for x in draw[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:one], units[one:two], units[two:]))
    if draw[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    odd = [None, "", "\n", "\n\n\n", "a", "a\n", "\na", "<P>", "one\n<M>\ntwo", "<P", "S>", "<X>\n<\nP>\n", "é\nü漢\n😀\n", "<", ">\n<S", "\r\n\r\n"]
    out = [(i, text) for i, text in enumerate(odd)] + [(None, "no\nkey\nhere"), (5, "a\n"), (5, "a\n")]
    for key in range(100, 400):
        out.append((key, "".join(draw.choice(["w ", "\n", "é", "<", "P>", "漢字\n", "tail "]) for _ in range(draw.randrange(60)))))
    return out + [(key, "long line of text\n" * 40_000 + "end") for key in (1000, 1001)]


@pytest.mark.parametrize("rate,suffix_first", [(100, 50), (60, 10), (0, 50)])
def test_output_matches_strings_and_restores(spark, rows, rate, suffix_first):
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    made = docs.select("doc_id", "text", infill.infill(F.col("text"), F.col("doc_id"), rate, suffix_first).alias("made"))
    got = made.select("*", infill.restored(F.col("made.output"), F.col("made.form")).alias("back")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert tuple(row.made) == by_hand(row.doc_id, row.text, rate, suffix_first)
        assert row.back == (row.text or "")


def test_blocks_smaller_than_a_text_change_nothing(monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(infill, "BLOCK", 7)
    texts = ["first line\nsecond é\n\nlast 漢字", None, "x\n" * 20, "<M>"]
    draws = [np.array(x) for x in ([3, 1, 17, 5], [1, 0, 9, 2], [0] * 4, [99, 0, 0, 0])]
    made = infill._infill(pa.array(texts), draws, 100, 50)
    assert [x["form"] for x in made.to_pylist()] == ["psm", "plain", "spm", "plain"]
    assert made.to_pylist()[0]["output"] == "<P>first line\n<S>last 漢字<M>second é\n\n"
    assert infill._restore(made.field("output"), made.field("form")).to_pylist() == [x or "" for x in texts]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert docs.select(infill.infill(F.col("text"), F.col("doc_id"))).collect() == []
