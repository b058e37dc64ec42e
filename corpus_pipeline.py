"""Turn raw documents into packed training sequences, one stage after the other.

Toxic documents go, then those in no known language, then all but one of each group of
near copies.  Sources are mixed to their target weights and the result is packed into
training sequences.  Each stage is written as Parquet to the cluster's shared folder and
read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import recspark
from recspark.llm import jaccard, language, mixing, packing, toxicity
from recspark.session import scratch_path

# Workers get the stages' functions with the tasks and need not import the package.
cloudpickle.register_pickle_by_value(recspark)

#: A document stays if its language score is this share of 1 / n or more, the score of a text that fits all n languages alike.
LEAST_LANGUAGE_SHARE = 0.8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    scored = toxicity.score_toxicity(docs.select(F.struct(*docs.columns).alias("row"), "text"), toxicity.learned_examples(spark, sf_dir))
    return scored.where(F.col("score") < toxicity.TOXIC).select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters and a main language; all with letters if no document names its language."""
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = language.label_languages(docs.select(F.struct(*docs.columns).alias("row"), "text"), model)
    least = LEAST_LANGUAGE_SHARE / len(model.languages)
    return labelled.where((F.col("lang_pred") != "und") & (F.col("score") >= least)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return jaccard.without_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.repeat_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return packing.pack_words(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
