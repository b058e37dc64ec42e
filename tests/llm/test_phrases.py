"""Phrase mining against plain counting, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from recspark.llm import phrases

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def by_hand(rows, least, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    out = []
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        held = {p for q, b in found.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                if (p := q[i:j]) != q and b >= found.get(p, b + 1)}
        own = []
        for p, a in found.items():
            if p not in held:
                score, _, l, r = min((1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                     for k in range(1, len(p)))
                own.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(own)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    out = [(None, "a b c. A b C"), ("en", None), ("en", ""), (None, None), ("fr", " \t.,;"), ("en", "x " * 5000), ("en", "once only words")]
    fixed = ["new york city", "of the", "in the end of", "ünder Ärger Ü", "w1 w2 w3 w4 w5 w6 w7", "漢字 かな\tカナ"]
    for _ in range(400):
        parts = [draw.choice([draw.choice(fixed), f"w{draw.randrange(9)}", draw.choice(["The", ".", ", ", "\n", "\r", "\x0b"])])
                 for _ in range(draw.randrange(80))]
        out.append((draw.choice(["en", "en", "fr", None]), " ".join(parts)))
    return out + out[20:40]


@pytest.mark.parametrize("least,longest,top,chunk", [(12, 5, 2000, 1 << 20), (30, 3, 7, 50), (5, 2, 40, 400)])
def test_phrases_match_plain_counts(spark, rows, monkeypatch, least, longest, top, chunk):
    monkeypatch.setattr(phrases, "CHUNK", chunk)
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, text string, n long, phrase long").repartition(5)
    got = phrases.collocations(docs, least, longest, top)
    assert got.columns == COLUMNS
    expected = by_hand(rows, least, longest, top)
    assert expected and sorted(map(tuple, got.collect())) == expected


def test_products_past_64_bits_stay_exact(spark):
    a, n, l, r = 10**12 + 7, 10**15 + 3, 10**13 + 9, 10**13 + 1
    stripes = [("en", "", "", n), ("en", "", "u", l), ("en", "", "v", r), ("en", "u", "v", a)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(phrases, "count_stripes", lambda *_: spark.createDataFrame(stripes, phrases.ENTRIES))
        row = phrases.collocations(spark.createDataFrame([("en", "u v")], "lang string, text string"), 100, 2).first()
    assert (row.a, row.l, row.r, row.n, row.score) == (a, l, r, n, 1000 * a * n // (l * r))


def test_without_candidates_the_result_is_empty(spark):
    docs = spark.createDataFrame([("en", "a b"), ("en", None)], "lang string, text string")
    assert phrases.collocations(docs).collect() == []
    assert phrases.collocations(docs.where("false")).collect() == []
