"""Label the languages of mixed texts, word by word.

The script of a word narrows the languages that it may belong to.  Character n-grams
score the word under each of these, and the Viterbi path over all words, with a
penalty for each switch, gives the spans of the text that are in one language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.vocab import WordRows
from recspark.llm.words import words_of
from recspark.session import ensure_checkpoint_dir

#: First and last code points of letters by script; any other letter is of script 0.
SCRIPTS = {
    "latin": (0x0041, 0x024F), "greek": (0x0370, 0x03FF), "cyrillic": (0x0400, 0x052F), "armenian": (0x0530, 0x058F),
    "hebrew": (0x0590, 0x05FF), "arabic": (0x0600, 0x077F), "devanagari": (0x0900, 0x097F), "bengali": (0x0980, 0x09FF),
    "tamil": (0x0B80, 0x0BFF), "thai": (0x0E00, 0x0E7F), "georgian": (0x10A0, 0x10FF), "ethiopic": (0x1200, 0x137F),
    "khmer": (0x1780, 0x17FF), "kana": (0x3040, 0x30FF), "han": (0x4E00, 0x9FFF), "hangul": (0xAC00, 0xD7AF),
}
#: Documents of each language that the model is fitted on, about.
FIT_DOCUMENTS = 1_500
#: Buckets of hashed n-grams, as a power of two.
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
#: Share of a language's letters that makes a script one of its own.
SCRIPT_SHARE = 0.02
#: Cost of a switch between languages, in nats.
SWITCH = 12.0


def script_of(raw: bytes) -> int:
    """The script of the first letter, counted from 1; 0 for others, -1 without letters."""
    if raw[:1].isalpha():
        return 1
    for letter in raw.decode("utf-8", "replace"):
        if letter.isalpha():
            return next((i for i, (a, b) in enumerate(SCRIPTS.values(), 1) if a <= ord(letter) <= b), 0)
    return -1


def grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of two to four bytes of the words, and the position of each run's word.

    A word's runs take in the space before it and the one after it.
    """
    text = np.frombuffer(b" " + b" ".join(words) + b"   ", np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])
    buckets, owners, run = [], [], text[:len(owner)].copy()
    for n in (1, 2, 3):
        run = run << 8 | text[n:n + len(owner)]
        # A run ends with its word's last space at the latest.
        inside = np.ones(len(owner), bool)
        for skip in range(1, n):
            inside &= text[skip:skip + len(owner)] != 32
        buckets.append((run[inside] * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(32 - BUCKET_BITS))
        owners.append(owner[inside])
    order = np.argsort(np.concatenate(owners), kind="stable")
    return np.concatenate(buckets)[order], np.concatenate(owners)[order]


@dataclass
class LanguageModel:
    """``weights[bucket, language]`` are log chances; ``allowed[script, language]`` narrows."""

    languages: list[str]
    weights: np.ndarray
    allowed: np.ndarray

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log chance of each word under each language, and 1 at the end if it has letters."""
        out = np.zeros((len(words), len(self.languages) + 1), np.float32)
        scripts = np.array([script_of(word) for word in words])
        if not self.languages:
            return out
        buckets, owners = grams(words)
        found = np.add.reduceat(self.weights[buckets], np.searchsorted(owners, np.arange(len(words)))) / 3
        allowed = self.allowed[np.maximum(scripts, 0)]
        # A language that never uses the script scores below all that do.
        lowest = np.where(allowed, found, np.inf).min(axis=1, keepdims=True) - SWITCH
        found = np.where(allowed | ~allowed.any(axis=1, keepdims=True), found, lowest)
        lettered = scripts >= 0
        out[lettered, :-1], out[lettered, -1] = (found - found.max(axis=1, keepdims=True))[lettered], 1
        return out


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            counts, scripts = np.zeros(BUCKETS, np.int64), np.zeros(len(SCRIPTS) + 1, np.int64)
            words: dict[bytes, int] = {}
            for text in texts:
                for word in words_of(text):
                    words[word] = words.get(word, 0) + 1
            kinds = {word: script_of(word) for word in words}
            words = {word: n for word, n in words.items() if kinds[word] >= 0}
            for word, n in words.items():
                scripts[kinds[word]] += n
            if words:
                buckets, owners = grams(list(words))
                counts += np.bincount(buckets, np.array(list(words.values()))[owners], BUCKETS).astype(np.int64)
            for kind, values in (("gram", counts), ("script", scripts)):
                at = np.flatnonzero(values)
                yield pd.DataFrame({"lang": lang, "kind": kind, "at": at, "n": values[at]})


def fit_languages(labelled: DataFrame, documents: int = FIT_DOCUMENTS) -> LanguageModel:
    """Learn from about ``documents`` whole texts of each ``lang`` in ``labelled`` (``doc_id, text, lang``).

    Rows with a null text or lang are left out.  Counts are added up in Spark; the
    driver receives at most one number per language and bucket.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPTS) + 1, 0), bool))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, documents / sizes[lang])])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / float(1 << 30)
    counts = (rows.where(draw < share[F.col("lang")]).select("lang", "text")
              .mapInPandas(_count_grams, "lang string, kind string, at long, n long")
              .groupBy("lang", "kind", "at").agg(F.sum("n").alias("n")).toPandas())
    seen, scripts = np.zeros((BUCKETS, len(languages))), np.zeros((len(SCRIPTS) + 1, len(languages)))
    for kind, table in (("gram", seen), ("script", scripts)):
        own = counts[counts["kind"] == kind]
        table[own["at"].to_numpy(int), [languages.index(x) for x in own["lang"]]] = own["n"]
    weights = np.log((seen + 0.5) / (seen.sum(axis=0) + 0.5 * BUCKETS))
    return LanguageModel(languages, weights.astype(np.float32), scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1))


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The column for each row that has the greatest sum of scores, less ``switch`` per change."""
    total = scores.sum(axis=0, dtype=np.float64)
    first = int(total.argmax())
    # No stretch in which another column gains over half a switch: one column is best throughout.
    gain = np.cumsum(scores - scores[:, [first]], axis=0, dtype=np.float64)
    lowest = np.minimum(np.minimum.accumulate(gain, axis=0), 0)
    if not len(gain) or (gain - lowest).max() <= switch / 2:
        return np.full(len(scores), first)
    came, best = np.zeros(scores.shape, np.int32), np.zeros(scores.shape[1])
    stay = np.arange(scores.shape[1])
    for i, row in enumerate(scores):
        top = int(best.argmax())
        moved = best < best[top] - switch
        came[i] = np.where(moved, top, stay)
        best = np.maximum(best, best[top] - switch) + row
    path, at = np.empty(len(scores), np.int64), int(best.argmax())
    for i in range(len(scores) - 1, -1, -1):
        path[i] = at
        at = came[i, at]
    return path


def _labeller(shared):
    def label(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(**shared.value)
        words = WordRows(model.word_scores, len(model.languages) + 1)
        for batch in texts:
            out = []
            for numbers in (n for at in range(0, len(batch), 200) for n in words.numbers(batch.iloc[at:at + 200])):
                rows = words.rows[numbers]
                scores, lettered = rows[:, :-1], rows[:, -1] > 0
                if not model.languages or not lettered.any():
                    out.append(("und", 0.0, []))
                    continue
                path = best_path(scores)
                held = np.bincount(path[lettered], minlength=len(model.languages))
                top = int(held.argmax())
                own = scores[path == top].sum(axis=0, dtype=np.float64)
                sure = 1 / np.exp(np.clip(own - own[top], -50, 50)).sum()
                edges = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
                spans = [{"first": a, "words": b - a, "lang": model.languages[path[a]]} for a, b in zip(edges, edges[1:])]
                out.append((model.languages[top], min(1.0, float(sure * held[top] / held.sum())), spans))
            yield pd.DataFrame(out, columns=["lang_pred", "score", "spans"])

    return F.pandas_udf(label, "lang_pred string, score double, spans array<struct<first:int,words:int,lang:string>>")


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to every row of ``docs``, from its ``text`` alone.

    ``spans`` lists the stretches of words in one language.  ``lang_pred`` has the most
    words with letters; ``score`` is their share, times how sure the model is of them.
    A text that is null or has no letter gets ``und`` and the score 0.  Columns of these
    names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    found = docs.withColumn("_found", _labeller(shared)(F.col("text").cast("string")))
    return found.withColumns({c: F.col("_found")[c] for c in ("lang_pred", "score", "spans")}).drop("_found")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from four fifths of those with a known one."""
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = fit_languages(docs.where(~held_out))
    return label_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
