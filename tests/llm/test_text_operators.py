"""Text operators against brute force and exact round trips, on texts made up for the tests."""

import random
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from recspark.llm import jaccard, language, mixing, packing, pages, sharding, token_files, toxicity
from recspark.llm.words import words_of

SCHEMA = "doc_id long, text string, source string, lang string"
ODD = [(900, None, None, None), (901, "", "a", "en"), (902, "  \t\n", "a", "en"), (903, "one", "b", None),
       (904, "12 34 !?", "b", "en"), (905, "w " * 30_000, "c", "en")]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    out = list(ODD)
    for group in range(12):
        base = draw.choices(words, k=120)
        for copy in range(8):
            text = list(base)
            for _ in range(copy // 2):
                text[draw.randrange(len(text))] = draw.choice(words)
            out.append((group * 8 + copy, " ".join(text), draw.choice("abc"), "en"))
    return out + [(2000, out[20][1], "a", "en"), out[30]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_near_duplicates_match_brute_force(docs, rows, width, percent):
    sets = {}
    for doc, text, *_ in rows:
        words = words_of(text)
        sets[doc] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    root = {doc: doc for doc in sets}
    for _ in range(len(root)):
        before = dict(root)
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    got = jaccard.near_duplicates(docs, width, percent).collect()
    assert len(got) == len(rows)
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), root[r.doc_id]) for r in got)
    kept = [r.doc_id for r in jaccard.without_near_duplicates(docs, width, percent).collect()]
    assert sorted(kept) == sorted(set(root.values()))


def test_mix_comes_near_its_targets(docs):
    # The text of 30,000 words is all of its source.
    docs = docs.where("doc_id != 905")
    got = mixing.mix_to_targets(docs).collect()
    taken, targets = Counter(), {}
    for r in got:
        taken[r.source] += r.taken
        targets[r.source] = (r.target, r.source_size)
        assert r.taken <= 3 * r.size
    assert sum(t for t, _ in targets.values()) == pytest.approx(sum(s for _, s in targets.values()))
    assert all(abs(taken[s] - t) <= 120 for s, (t, _) in targets.items())
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix_to_targets(docs).collect()), key=str)


def test_short_texts_make_up_for_a_long_one(spark):
    sizes = [("a", 30_000), *[("a", 100)] * 120, *[("b", 100 + i) for i in range(500)]]
    rows = [(i, "w " * n, source, None) for i, (source, n) in enumerate(sizes)]
    taken, target = Counter(), {}
    for r in mixing.mix_to_targets(spark.createDataFrame(rows, SCHEMA)).collect():
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 60 for s in "ab")


def test_correlated_groupings_reach_their_goals(spark):
    # Most tokens of source 1 are in language x, most of source 2 are not.
    cells = [(1, 900, 1500.0, 1.0), (1, 100, 1500.0, 0.0), (2, 200, 1500.0, 1.0), (2, 1800, 1500.0, 0.0)]
    table = spark.createDataFrame(cells, "of long, tokens long, target double, x double")
    got = mixing.balanced_rates(table, {"x": 0.4}, slack=0.0).collect()
    for source in (1, 2):
        assert sum(r.tokens * r.rate for r in got if r.of == source) == pytest.approx(1500)
    assert sum(r.tokens * r.rate * r.x for r in got) == pytest.approx(0.4 * 3000, rel=1e-5)
    # Rates are tilted exponentially: the odds between the languages change alike in both sources.
    rate = {(r.of, r.x): r.rate for r in got}
    if max(rate.values()) < 3:
        assert rate[1, 1.0] / rate[1, 0.0] == pytest.approx(rate[2, 1.0] / rate[2, 0.0])


def test_mixed_corpus_keeps_columns_of_any_name(spark, docs):
    odd = docs.withColumns({c: F.lit(7) for c in ("id", "of", "row", "band", "copies", "text_hash", "draw", "target")})
    copies = Counter({r.doc_id: 0 for r in docs.collect()})
    for r in mixing.mix_to_targets(docs).collect():
        copies[r.doc_id] += r.copies
    mixed = mixing.repeat_documents(odd)
    assert mixed.columns == odd.columns and +Counter(r.doc_id for r in mixed.collect()) == +copies


def test_shards_are_gapless_and_keep_equal_texts(docs, rows):
    got = sharding.shard_by_size(docs, 4).collect()
    slots, of = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        of[r.text_crc32].add(r.shard)
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of.values())


def test_packing_holds_every_token_once(docs, rows):
    got = packing.pack_words(docs).collect()
    held, ends = Counter(), defaultdict(list)
    for r in got:
        held[r.doc_id] += r.n_tokens
        ends[r.bin_group, r.bin].append((r.offset, r.offset + r.n_tokens, r.capacity))
    want = Counter()
    for doc, text, *_ in rows:
        want[doc] += len(words_of(text)) + 1
    assert held == want
    for parts in ends.values():
        parts.sort()
        assert all(a[1] == b[0] for a, b in zip(parts, parts[1:])) and parts[-1][1] <= parts[-1][2]


def partitions(pieces):
    """All ways to part a list into groups."""
    if not pieces:
        yield []
        return
    for rest in partitions(pieces[1:]):
        yield [[pieces[0]], *rest]
        for i in range(len(rest)):
            yield [*rest[:i], [pieces[0], *rest[i]], *rest[i + 1:]]


def test_packing_costs_little_more_than_the_best():
    draw, lengths, ratios, used = random.Random(6), (16, 32, 64), [], Counter()
    for _ in range(20):
        sizes = [min(64, int(draw.paretovariate(0.9) * 5)) for _ in range(8)]
        _, bins = packing.best_fit(sizes, lengths, attention=64, overhead=2)
        price = {n: packing.cost(n, 64, 2) for n in lengths}
        best = min(sum(price[min(n for n in lengths if n >= sum(group))] for group in parts)
                   for parts in partitions(sizes) if all(sum(group) <= 64 for group in parts))
        ratios.append(sum(price[n] for n in bins) / best)
        used.update(bins)
    assert 1 - 1e-9 <= min(ratios) and max(ratios) < 1.35 and sum(ratios) / len(ratios) < 1.05
    assert set(used) == set(lengths)


def test_packing_depends_on_the_rows_alone(docs):
    first, second = (sorted(map(tuple, packing.pack_words(d).collect()), key=str) for d in (docs.repartition(7), docs.coalesce(1)))
    assert first == second


@pytest.mark.parametrize("unit", ["byte", "bit"])
def test_planes_round_trip(unit):
    ids = np.random.default_rng(1).integers(0, 2**32, 1003, np.uint32)
    assert (token_files.from_planes(token_files.to_planes(ids, unit), len(ids), unit) == ids).all()


def test_language_spans_follow_a_switch(spark):
    english, german = "the cat and the dog went home with them ", "der hund und die katze gingen nach hause "
    known = spark.createDataFrame([(i, t * 5, None, lang) for i in range(6) for t, lang in ((english, "en"), (german, "de"))], SCHEMA)
    asked = spark.createDataFrame([(1, english * 4 + german * 2, None, None), *ODD[:5]], SCHEMA)
    got = {r.doc_id: r for r in language.label_languages(asked, language.fit_languages(known)).collect()}
    assert got[1].lang_pred == "en" and [s.lang for s in got[1].spans] == ["en", "de"]
    assert [got[i].lang_pred for i in (900, 901, 902, 904)] == ["und"] * 4


def test_texts_stay_if_no_language_is_named(spark):
    texts = ["the cat went home", "der Hund", None, "", "  \t", "12 34 !?"]
    docs = spark.createDataFrame([(i, text, "a", None) for i, text in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 1}


def test_text_that_fits_eight_languages_alike_stays(spark):
    known = [(i, "same words in all of them", "a", f"l{i}") for i in range(8)]
    assert corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(known, SCHEMA), "").count() == 8


def test_toxic_texts_score_high_on_unseen_rows(spark):
    # Mild insults made up for the test.
    draw, plain = random.Random(2), [f"word{i}" for i in range(200)]
    def text(toxic):
        return " ".join(draw.choices(plain, k=40) + ["blockhead"] * toxic + draw.choices(plain, k=40))
    known = spark.createDataFrame([(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(200)], "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(i, text(i % 2)) for i in range(40)] + [(99, None), (98, "")], "doc_id long, text string")
    got = toxicity.score_toxicity(asked, toxicity.fit_examples(known)).collect()
    assert all((r.score >= toxicity.TOXIC) == (r.doc_id < 40 and r.doc_id % 2 == 1) for r in got)


def test_copies_of_examples_get_their_labels(spark):
    # Texts made up for the test: no word tells the labels apart, as each toxic text has words of its own.
    draw, plain = random.Random(3), [f"word{i}" for i in range(200)]
    known = [(i, " ".join(draw.choices(plain, k=60) + [f"slur{i}x"] * (i % 8 == 0)), int(i % 8 == 0)) for i in range(400)]
    table = spark.createDataFrame(known, "doc_id long, text string, toxic int")
    examples = toxicity.fit_examples(table)
    assert len(examples.ids) == len(known)
    got = toxicity.score_toxicity(table, examples).collect()
    assert all((r.score >= toxicity.TOXIC) == bool(r.toxic) and r.evidence[0] == r.doc_id for r in got)


def test_page_text_leaves_out_what_lies_beside_the_article(spark):
    page = ("<html><head><title>T</title></head><body><header>Site</header><nav><a>Home</a></nav><div class='cookie-notice'>OK?</div>"
            "<article><h1>Head {0}</h1><p>One  &amp;\n two {0}<p>Three</article><aside>More</aside><section class=comments><p>Nice!</p></section>"
            "<form><button>Go</button></form><footer>Foot</footer></body></html>")
    table = [(i, "http://a.example/x", page.format(i)) for i in range(6)] + [(7, None, None), (8, "odd", "")]
    got = {r.page_id: r.text for r in pages.main_texts(spark.createDataFrame(table, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Head {i}\nOne & two {i}\nThree" for i in range(6)) and got[7] == got[8] == ""


def test_only_elements_of_constant_text_are_template(spark):
    page = ("<html><body><article><h1>Head {0}</h1><p class=byline>By the staff</p><div class=x7><p>Read our other texts</p></div>"
            "<h2>Ingredients</h2><ul><li>Salt</li><li>Herb {0}</li></ul><h2>Method</h2><p>Text of article {0}, which is the longest</p></article></body></html>")
    # Most pages are copies of one article; one page has text of its own where the others have the site's.
    table = [(i, "http://a.example/x", page.format(max(i - 60, 0)).replace("other texts", "own texts" if i == 75 else "other texts")) for i in range(80)]
    got = {r.page_id: r.text for r in pages.main_texts(spark.createDataFrame(table, "page_id long, url string, html string")).collect()}
    recipe = "Ingredients\nSalt\nHerb {0}\nMethod\nText of article {0}, which is the longest"
    assert got[70] == "Head 10\nBy the staff\n" + recipe.format(10)
    assert got[75] == "Head 15\nBy the staff\nRead our own texts\n" + recipe.format(15)


@pytest.mark.parametrize("tag", ["<div>", "<div class=ad>", "<p><span>", "<li><ul>"])
def test_deeply_nested_pages_take_seconds(tag):
    start = time.monotonic()
    assert pages.extract(tag * 50_000 + "<article>Text</article>") == "Text"
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'><h1>Head</h1><p>A long text</p></div><div class=sidebar>More</div>",
    "<form id=page><article><h1>Head</h1><p>A long text</p></article><div class=ad>Buy</div></form>",
    "<main><div class='with-sidebar'><h1 id=related-work>Head</h1><p>A long text</p></div></main>",
    "<article><h1 id=search-results>Head</h1><p>A long text</p></article><div class=comments><article>A comment that is longer than the text</article></div>",
])
def test_names_do_not_hide_the_article(page):
    assert pages.extract(f"<html><body>{page}</body></html>") == "Head\nA long text"


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert jaccard.near_duplicates(none).count() == mixing.mix_to_targets(none).count() == 0
    assert sharding.shard_by_size(none).count() == packing.pack_words(none).count() == 0
    assert language.label_languages(none, language.fit_languages(none)).count() == 0


def test_nearest_examples_are_exact_and_blocks_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 16)
    draw = random.Random(4)
    # Texts made up for the test, in four vocabularies that share a few words.
    known = [(i, " ".join(draw.choices([f"{'abcd'[i % 4]}word{j}" for j in range(60)], k=40) + draw.choices(["all", "of", "them"], k=6)), int(i % 7 == 0))
             for i in range(600)]
    examples = toxicity.fit_examples(spark.createDataFrame(known, "doc_id long, text string, toxic int")).prepare()
    words = toxicity.WordRows(examples.numbers, 1 + len(toxicity.STEMS), np.int32)
    texts = [toxicity.vector(words.rows[own].ravel(), examples.idf) for own in words.numbers([text for _, text, _ in known[:80]])]
    whole = np.zeros((len(examples.features), len(known)))
    for i in range(len(examples.features)):
        own = slice(examples.starts[i], examples.starts[i + 1])
        whole[i, examples.owners[own]] = examples.weights[own]
    near, compared = examples.cosines(texts)
    for (terms, weights), found in zip(texts, near):
        cosines = weights @ whole[terms]
        assert np.sort(found)[-toxicity.NEIGHBOURS:] == pytest.approx(np.sort(cosines)[-toxicity.NEIGHBOURS:], abs=1e-5)
    assert compared < 0.5 * len(texts) * len(known) / toxicity.BLOCK


def test_posting_lists_are_laid_out_without_copies_of_all_of_them():
    draw, n, n_terms = np.random.default_rng(4), 4000, 500
    rows = [np.sort(draw.choice(n_terms, 200, replace=False)).astype(np.int32) for _ in range(n)]
    found = pa.concat_tables(pa.table({"terms": rows[at:at + 100], "weights": [row.astype(np.float32) + at for row in rows[at:at + 100]]})
                             for at in range(0, n, 100))
    starts = np.append(0, np.cumsum(np.bincount(np.concatenate(rows), minlength=n_terms)))
    place = draw.permutation(n).astype(np.int32)
    tracemalloc.start()
    postings = toxicity.posting_lists(found, starts, place)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * postings.nbytes
    postings = postings.view(toxicity.POSTING)
    for term in (0, 7, n_terms - 1):
        holders = [i for i, row in enumerate(rows) if term in row]
        own = postings[starts[term]:starts[term + 1]]
        assert own["owner"].tolist() == place[holders].tolist()
        assert own["weight"].tolist() == [term + i // 100 * 100 for i in holders]


def test_forgotten_words_get_the_same_rows_again():
    words = toxicity.WordRows(toxicity.feature_hashes, 1 + len(toxicity.STEMS), np.int64, 50)
    # Made-up words: 20 new ones in each text, and one that all texts share.
    for i in range(40):
        text = " ".join(["shared", *(f"word{i}x{j}" for j in range(20))])
        rows = words.rows[words.numbers([text])[0]]
        assert (rows == toxicity.feature_hashes(text.encode().split())).all()
        assert len(words.at) <= 50 + 21


def test_without_labels_no_text_counts_as_toxic(spark):
    empty = toxicity.fit_examples(spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, toxic int"))
    asked = spark.createDataFrame([(1, "a b"), (2, None), (3, "")], "doc_id long, text string")
    assert [(r.score, r.evidence) for r in toxicity.score_toxicity(asked, empty).collect()] == [(0.5, [])] * 3
