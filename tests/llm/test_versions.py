"""Version fingerprints against plain sets and texts, on texts made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from recspark.llm import versions


def passages_of(text):
    return set(re.findall(r"[^\n]{40,}?[.!?](?= )|[^\n]*\n|[^\n]+", text))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(7)

    def text(sentences):
        return "".join(" ".join(draw.choices(["alpha", "béta", "漢字", "gamma", "delta😀"], k=draw.randrange(1, 30))) + draw.choice([". ", "!\n", "\n\n", "? "])
                       for _ in range(sentences))

    out = [(None, "no id"), (3, None), (4, ""), (4, "twice\nhere"), (4, "twice\nhere"), (-5, "\n"), (2**62, "last\nof\nall")]
    out += [(100 + 3 * i, text(draw.choice([0, 1, 3, 12, 60]))) for i in range(120)]
    return out + [(90, text(4000)), (91, "a" * 50_000)]


def test_versions_match_plain_sets(spark, rows):
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, next_text string, key int").repartition(3)
    paired = versions.with_next_text(docs).withColumn("cut", F.expr("substring(text, 1, cast(char_length(text) * 0.9 as int))"))
    got = versions.compare_versions(paired, ["text", "cut", "next_text"]).collect()
    order = sorted(((-2**63 if key is None else key, text or "") for key, text in rows), key=lambda r: (r[0], r[1].encode()))
    follows = sorted(zip(order, [text for _, text in order[1:] + order[:1]]), key=str)
    assert sorted((((-2**63 if r.doc_id is None else r.doc_id), r.text), r.next_text) for r in got) == sorted(follows)
    prints = {}
    for r in got:
        for other, near in ((r.cut, r.near_cut), (r.next_text, r.near_next_text)):
            one, two = passages_of(r.text), passages_of(other)
            assert near == pytest.approx(len(one & two) / len(one | two) if one | two else 1.0)
        assert prints.setdefault(r.text, r.text_fingerprint) == r.text_fingerprint
        assert (r.text_fingerprint == r.next_text_fingerprint) == (passages_of(r.text) == passages_of(r.next_text))


def test_documents_are_compared_with_their_edited_text(spark, rows, tmp_path):
    own = {key: text or "" for key, text in rows if key and key > 80}
    spark.createDataFrame(list(own.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in versions.version_fingerprints(spark, str(tmp_path)).collect()}
    keys = sorted(own)
    for key, after in zip(keys, keys[1:] + keys[:1]):
        text, quarter = own[key], len(own[key]) // 4
        edited = text[:len(text) - quarter] + own[after][:quarter]
        assert (got[key].n_chars, got[key].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (got[key].fingerprint == got[key].edited_fingerprint) == (got[key].near_edited == 1)


def test_larger_sketches_recover_more(spark):
    digests = versions.passages(F.array_join(F.transform(F.sequence(F.lit(1), F.col("n")), lambda i: i.cast("string")), "\n"))
    frame = spark.createDataFrame([(1,), (6,), (40,), (200,)], "n int").select("n", digests.alias("d"))
    got = frame.select("n", *[versions.recovered(versions.sketch(F.col("d"), c), c).alias(str(c)) for c in (24, 96)]).collect()
    assert [(r["24"], r["96"]) for r in got] == [(1, 1), (6, 6), (None, 40), (None, None)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert versions.with_next_text(docs).collect() == []
