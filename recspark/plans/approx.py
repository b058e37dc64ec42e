"""Approximate versions of the rating counts, cheap at any data size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recspark.operators import approx as ops
from recspark.plans import inputs


def approx_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    return ops.approx_distinct_counts(inputs.ratings(spark, base))


def approx_top_voted(spark: SparkSession, base: str) -> DataFrame:
    return ops.approx_top_voted(inputs.ratings(spark, base), 50)


def approx_movie_rating_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return ops.approx_movie_rating_quantiles(inputs.ratings(spark, base))


def approx_user_activity_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return ops.approx_user_activity_percentiles(inputs.ratings(spark, base))


def approx_daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    return ops.approx_daily_active_users(inputs.ratings(spark, base))
