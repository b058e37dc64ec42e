"""The whole recommender run: its refusal of known users and the tables it leaves behind."""

import tempfile

import pytest
from pyspark.sql import functions as F

from recspark.plans import inputs
from recspark.plans.recommender import ExistingUserError, run_recommender
from recspark.sources.tables import read_table
from tests.helpers import data_dir


def test_refuses_answers_from_users_who_already_rate(spark):
    base = data_dir("sf0.001")
    ratings = inputs.rating_lines(spark, base)
    known = inputs.ratings(spark, base).select("user_id").first().user_id
    answers = read_table(spark, base, "answers").withColumn("user_id", F.lit(known).cast("bigint"))
    with pytest.raises(ExistingUserError):
        run_recommender(ratings, inputs.movie_lines(spark, base), answers, tempfile.mkdtemp(prefix="run-"))


def test_run_writes_quarantines_report_and_recommendations(spark):
    base = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="run-")
    report = run_recommender(inputs.rating_lines(spark, base), inputs.movie_lines(spark, base),
                             read_table(spark, base, "answers"), out)
    assert report.stats["n_ratings"] == inputs.ratings(spark, base).count()
    n_personal = inputs.personal(spark, base).count()
    labelled = inputs.labelled(spark, base)
    for split in ("train", "validation", "test"):
        assert report.split_sizes[split] == labelled.where(F.col("split") == split).count() + n_personal
    assert report.validation["n_scored"] + report.validation["n_dropped"] == report.split_sizes["validation"]
    assert spark.read.parquet(f"{out}/bad_rating_lines").count() == \
        inputs.classified_ratings(spark, base).where(~F.col("valid")).count()
    assert spark.read.parquet(f"{out}/report").count() == 1
    recs = report.recommendations.toPandas()
    personal = inputs.personal(spark, base).toPandas()
    rated = set(zip(personal["user_id"], personal["movie_id"]))
    assert not any((u, m) in rated for u, m in zip(recs["user_id"], recs["movie_id"]))
    assert set(recs["user_id"]) == set(personal["user_id"])
    assert recs.groupby("user_id")["rank"].max().max() <= 50
    assert {r["movie_id"] for r in report.offered} == set(inputs.offered(spark, base).toPandas()["movie_id"])
