"""Score toxicity by the nearest labelled examples, with the examples as evidence.

Texts become TF-IDF vectors over all their words and word beginnings; features that
tell the labels apart weigh more.  The examples are an inverted index cut into blocks of
similar examples, with the greatest weight of each common feature in each block.  These tell how
near any example of a block can be, so a block is compared with a text only if it may hold
one of its nearest examples; those found are exactly the nearest ones.  The nearer a neighbour,
the more its vote counts, so that a copy of an example gets the example's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.vocab import WordRows
from recspark.session import ensure_checkpoint_dir

#: Labelled examples of each class that are kept, about.
EXAMPLES = 8_000
#: Log-likelihood ratio at which a feature has about half of the full weight.
HALF_RATIO = 16.0
#: Share of the examples from which on a feature counts as common.
COMMON = 1 / 16
NEIGHBOURS = 15
#: Words remembered beside the examples while texts are scored: most others occur once and would only take memory.
SCORED_WORDS = 100_000
#: Examples in a block of the index.
BLOCK = 128
#: An example that holds a feature, and the feature's weight there, in eight bytes.
POSTING = np.dtype([("owner", np.int32), ("weight", np.float32)])
#: Room for rounding where a block's bound is compared with a cosine.
ROUNDING = 1e-4
#: Beginnings of words that count as features beside the whole word, in characters.
STEMS = (4, 5)
#: From this score on a document counts as toxic.
TOXIC = 0.7


def features_of(raw: bytes) -> list[str | bytes]:
    """The word, A-Z lower-cased already, without marks around it, and its beginnings."""
    plain = raw.strip(b".,;:!?")
    if plain.isalnum():
        # Only letters and digits of ASCII, so a character is a byte.
        return [plain, *[plain[:n] + b"*" for n in STEMS if len(plain) >= n]]
    word = raw.decode("utf-8", "replace").lower().strip(".,;:!?")
    if not word.isalnum():
        word = "".join(c for c in word if c.isalnum())
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)] if word else []


def feature_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of each word's features, 0 where it has fewer."""
    found = list(map(features_of, words))
    held = np.fromiter(map(len, found), np.int64, len(found))
    hashes = np.zeros((len(found), 1 + len(STEMS)), np.uint64)
    # Row by row, the cells that a word fills come in the order of its features.
    hashes[np.arange(hashes.shape[1]) < held[:, None]] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(found)), np.uint64, held.sum())
    return hashes.view(np.int64)


@dataclass
class Examples:
    """Unit vectors of labelled texts, as lists of the examples that hold each feature.

    The examples of feature ``i`` are ``owners[starts[i]:starts[i + 1]]``, with their ``weights``.  Both lie
    side by side in ``postings``, so that a list is fetched from memory once.
    """

    features: np.ndarray
    idf: np.ndarray
    starts: np.ndarray
    postings: np.ndarray
    votes: np.ndarray
    toxic: np.ndarray
    ids: np.ndarray
    usual: float

    @property
    def owners(self) -> np.ndarray:
        return self.postings.view(POSTING)["owner"]

    @property
    def weights(self) -> np.ndarray:
        return self.postings.view(POSTING)["weight"]

    def prepare(self) -> Examples:
        """Lay out the common features for matrix products, where texts are scored."""
        self.held = np.diff(self.starts)
        common = np.flatnonzero(self.held > COMMON * len(self.ids))
        self.row = np.full(len(self.features), -1)
        self.row[common] = np.arange(len(common))
        blocks = -(-len(self.ids) // BLOCK)
        # One matrix for each block, so that a product reads memory from end to end.
        self.common = np.zeros((blocks, len(common), BLOCK), np.float32)
        for row, i in enumerate(common):
            own = self.postings[self.starts[i]:self.starts[i + 1]].view(POSTING)
            self.common[own["owner"] // BLOCK, row, own["owner"] % BLOCK] = own["weight"]
        self.greatest = np.ascontiguousarray(self.common.max(axis=2).T)
        return self

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Numbers of each word's features, -1 for those that no example holds."""
        return numbered(feature_hashes(words), self.features)

    def cosines(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, int]:
        """Cosine of each text with each example, 0 where it is surely not among the nearest, and the blocks compared."""
        asked = np.zeros((len(texts), len(self.greatest)), np.float32)
        # What the rare features add is known at once from the lists of the examples that hold them.
        near = np.zeros((len(texts), len(self.common) * BLOCK), np.float32)
        for i, (terms, weights) in enumerate(texts):
            common = self.row[terms] >= 0
            asked[i, self.row[terms[common]]] = weights[common]
            terms, weights = terms[~common], weights[~common]
            if len(terms):
                ends = zip(self.starts[terms].tolist(), self.starts[terms + 1].tolist())
                own = np.concatenate([self.postings[a:b] for a, b in ends]).view(POSTING)
                near[i] = np.bincount(own["owner"], own["weight"] * np.repeat(weights.astype(np.float32), self.held[terms]), near.shape[1])
        parts = near.reshape(len(texts), -1, BLOCK)
        bounds = asked @ self.greatest + parts.max(axis=2, initial=0)
        best, least, compared = np.zeros((len(texts), NEIGHBOURS), np.float32), np.zeros(len(texts), np.float32), 0
        for block in np.argsort(-bounds.sum(axis=0), kind="stable"):
            open_texts = np.flatnonzero(bounds[:, block] >= least - ROUNDING)
            left_out = np.flatnonzero(bounds[:, block] < least - ROUNDING)
            parts[left_out, block] = 0
            if len(open_texts):
                found = parts[open_texts, block] + asked[open_texts] @ self.common[block]
                parts[open_texts, block] = found
                nearer = found.max(axis=1) > least[open_texts]
                rows = open_texts[nearer]
                best[rows] = np.partition(np.concatenate([best[rows], found[nearer]], axis=1), BLOCK, axis=1)[:, BLOCK:]
                least[rows] = best[rows].min(axis=1)
                compared += len(open_texts)
        return near[:, :len(self.ids)], compared

    def scores(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[float, list[int]]]:
        """Score and nearest examples of each text, given as feature numbers and weights."""
        if not len(self.ids):
            return [(self.usual, [])] * len(texts)
        return [self.score(near) if len(terms) else (self.usual, []) for (terms, _), near in zip(texts, self.cosines(texts)[0])]

    def score(self, near: np.ndarray) -> tuple[float, list[int]]:
        least = np.partition(near, -NEIGHBOURS)[-NEIGHBOURS] - ROUNDING if len(near) > NEIGHBOURS else 0
        at = np.flatnonzero((near >= least) & (near > 0))
        # Rounded, so that equal examples tie whatever the order of the sums.
        near = np.round(near[at].astype(float), 5)
        order = np.lexsort((self.ids[at], -near))[:NEIGHBOURS]
        at, near = at[order], near[order]
        votes = (near / (1.01 - np.minimum(near, 1))) ** 2 * self.votes[at]
        # One weak vote for the usual rate steadies the score of texts that are near to nothing.
        score = (float(votes @ self.toxic[at]) + 1e-4 * self.usual) / (float(votes.sum()) + 1e-4)
        return min(score, 1.0), self.ids[at[:3]].tolist()


def numbered(hashes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Positions of ``hashes`` in the sorted ``features``, -1 for those that are not there."""
    if not len(features):
        return np.full(hashes.shape, -1, np.int32)
    at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
    return np.where(features[at] == hashes, at, -1).astype(np.int32)


def vector(found: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """TF-IDF weights, of length 1, of the feature numbers of a text's words."""
    terms, counts = np.unique(found[found >= 0], return_counts=True)
    weights = (1 + np.log(counts)) * idf[terms]
    return terms, weights / max(np.sqrt(weights @ weights), 1e-12)


def lists_in(found: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Terms of the examples in ``found``, whose they are and their weights, a batch at a time: all at once are large."""
    first = 0
    for batch in found.to_batches():
        terms, weights = (batch.column(c).flatten().to_numpy() for c in ("terms", "weights"))
        held = pc.list_value_length(batch.column("terms")).to_numpy()
        yield terms, np.repeat(np.arange(first, first + len(held), dtype=np.int32), held), weights
        first += len(held)


def similar_order(found: pa.Table, common: np.ndarray) -> np.ndarray:
    """An order of the examples in ``found`` in which those with like ``common`` features lie together.

    Examples are grouped by the signs of their main directions, found by power iteration; texts of
    different languages, for one, part at the first of them.
    """
    n, row = len(found), np.cumsum(common, dtype=np.int32) - 1
    lists = [(row[terms[kept]], owners[kept], weights[kept]) for terms, owners, weights in lists_in(found) for kept in [common[terms]]]
    directions = np.random.default_rng(0).normal(size=(n, 4))
    for _ in range(6):
        for i, one in enumerate(directions.T):
            there, back = np.zeros(common.sum()), np.zeros(n)
            for terms, owners, weights in lists:
                there += np.bincount(terms, weights * one[owners], len(there))
            for terms, owners, weights in lists:
                back += np.bincount(owners, weights * there[terms], n)
            directions[:, i] = back
        directions = np.linalg.qr(directions)[0] if n >= 4 else directions
    return np.lexsort((directions[:, 1], *(directions[:, 1:] > 0).T))


def posting_lists(found: pa.Table, starts: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The postings of all features, from ``starts`` on each, of examples that move to ``place``."""
    postings, free = np.empty(starts[-1], POSTING), starts[:-1].copy()
    for terms, owners, weights in lists_in(found):
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        at = free[terms] + np.arange(len(terms)) - np.searchsorted(terms, terms)
        postings["owner"][at], postings["weight"][at] = place[owners[order]], weights[order]
        free += np.bincount(terms, minlength=len(free))
    return postings.view(np.int64)


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    words = WordRows(feature_hashes, 1 + len(STEMS), np.int64)
    for batch in batches:
        for toxic, texts in batch.groupby("toxic")["text"]:
            own = [np.unique(words.rows[numbers]) for numbers in words.numbers(texts)]
            found, n = np.unique(np.concatenate(own), return_counts=True)
            yield pd.DataFrame({"feature": found, "toxic": toxic, "n": n})[found != 0]


def sampled(rows: DataFrame, examples: int) -> tuple[DataFrame, list[float]]:
    """About ``examples`` rows of each class of ``rows`` (``doc_id, toxic``), by a hash, and the share kept of each."""
    sizes = {0: 0, 1: 0} | {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    share = [min(1.0, examples / max(sizes[k], 1)) for k in (0, 1)]
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(draw < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])), share


def fit_examples(labelled: DataFrame, examples: int = EXAMPLES) -> Examples:
    """Keep about ``examples`` rows of each class of ``labelled`` (``doc_id, text, toxic``) for the search.

    Rows without a text or a label of 0 or 1 are left out.  The vote of an example makes
    up for the share of its class that was kept.
    """
    rows = labelled.where("text is not null and toxic in (0, 1)").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    return index_examples(*sampled(rows, examples))


def weigh_features(kept: DataFrame, n: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """The features of the texts of ``kept``, sorted, and their weights; ``n`` counts the texts of each class."""
    counts = (kept.select("text", "toxic").mapInPandas(_count_features, "feature long, toxic int, n long").groupBy("feature")
              .agg(*[F.coalesce(F.sum(F.when(F.col("toxic") == k, F.col("n"))), F.lit(0)).cast("int").alias(f"n{k}") for k in (0, 1)])
              .toArrow().sort_by("feature"))
    features, part = counts["feature"].to_numpy(), [counts[f"n{k}"].to_numpy().astype(float) for k in (0, 1)]
    everything, both = max(n[0] + n[1], 1), part[0] + part[1]
    ratio = sum(2 * part[k] * np.log(np.maximum(part[k], 1) * everything / (both * max(n[k], 1))) for k in (0, 1))
    ratio = np.maximum(ratio, 0)
    idf = np.log(1 + everything / (1 + both)) * (1 + ratio) / (HALF_RATIO + ratio)
    return features, idf


def index_examples(kept: DataFrame, share: list[float]) -> Examples:
    """The index of the rows of ``kept`` (``doc_id, text, toxic``), of which ``share`` of each class was kept."""
    spark = kept.sparkSession
    ensure_checkpoint_dir(spark)
    kept = kept.checkpoint()
    n = {0: 0, 1: 0} | {r["toxic"]: r["count"] for r in kept.groupBy("toxic").count().collect()}

    features, idf = weigh_features(kept, n)
    shared = spark.sparkContext.broadcast((features, idf))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features, idf = shared.value
        words = WordRows(lambda new: numbered(feature_hashes(new), features), 1 + len(STEMS), np.int32)
        for batch in batches:
            out = [vector(words.rows[numbers].ravel(), idf) for numbers in words.numbers(batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "terms": [v[0] for v in out], "weights": [v[1] for v in out]})

    # Fetched through Arrow, a term and its weight take eight bytes, not an object each.
    found = kept.mapInPandas(vectors, "doc_id long, toxic int, terms array<int>, weights array<float>").toArrow()
    toxic = found["toxic"].to_numpy().astype(float)
    votes = np.where(toxic == 1, 1 / share[1], 1 / share[0])
    usual = (votes @ toxic + 0.5) / (votes.sum() + 1)
    held = sum((np.bincount(terms, minlength=len(features)) for terms, _, _ in lists_in(found)), np.zeros(len(features), np.int64))
    like = similar_order(found, held > COMMON * len(found))
    place = np.empty(len(found), np.int32)
    place[like] = np.arange(len(found))
    starts = np.append(0, np.cumsum(held))
    return Examples(features, idf, starts, posting_lists(found, starts, place), votes[like], toxic[like],
                    found["doc_id"].to_numpy()[like], float(usual))


def _scorer(shared):
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        examples = Examples(**shared.value).prepare()
        words = WordRows(examples.numbers, 1 + len(STEMS), np.int32, SCORED_WORDS)
        for batch in texts:
            out = []
            for at in range(0, len(batch), 200):
                # Only these texts become Python strings; the whole batch may be large.
                numbers = words.numbers(batch.slice(at, 200).to_pylist())
                out += examples.scores([vector(words.rows[own].ravel(), examples.idf) for own in numbers])
            scores, evidence = zip(*out) if out else ((), ())
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], ["score", "evidence"])

    return F.arrow_udf(score, "score double, evidence array<long>")


def score_toxicity(docs: DataFrame, examples: Examples) -> DataFrame:
    """Add ``score`` (0 to 1) and ``evidence`` to every row of ``docs``, from its whole ``text`` alone.

    ``evidence`` names the nearest examples.  A text that is null, empty or shares no
    feature with any example gets the rate of toxic labels.  Columns of these names
    in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast({f.name: getattr(examples, f.name) for f in fields(examples)})
    found = docs.withColumn("_found", _scorer(shared)(F.col("text").cast("string")))
    return found.withColumns({c: F.col("_found")[c] for c in ("score", "evidence")}).drop("_found")


def held_out_of_toxicity() -> Column:
    """Documents whose labels the scores never learn from: one third, by ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))


def learned_examples(spark: SparkSession, base: str) -> Examples:
    """Examples from the labelled documents that are not held out."""
    labels = (spark.read.parquet(f"{base}/labels.parquet").where("toxic in (0, 1)").where(~held_out_of_toxicity())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    chosen, share = sampled(labels, EXAMPLES)
    # At most about two classes of EXAMPLES ids, so only the texts of examples travel.
    docs = spark.read.parquet(f"{base}/documents.parquet").where("text is not null").select("doc_id", "text")
    return index_examples(docs.join(F.broadcast(chosen), "doc_id"), share)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", held_out_of_toxicity().alias("held_out"), "text")
    return (score_toxicity(docs, learned_examples(spark, base))
            .select("doc_id", "held_out", "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence"))
