"""Physical plans look as intended: no Python in SQL jobs, top-k and pruning in place."""

import re

import pytest
from pyspark.sql import functions as F

from recspark.plans import inputs, ratings, saved_model, text
from tests.helpers import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [ratings.top_voted_titles, ratings.movie_rating_summary,
                                 ratings.split_sizes, saved_model.split_rmse_fixed,
                                 text.line_count_ab, ratings.ingest_audit_per_file])
def test_sql_jobs_run_without_python(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_global_top_k_is_take_ordered(spark):
    assert "TakeOrderedAndProject" in _plan(ratings.top_voted(spark, data_dir("sf0.001")))


def test_per_group_top_k_limits_before_the_shuffle(spark):
    df = ratings.top_voted_per_year(spark, data_dir("sf0.001"))
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString() or \
        "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_text_scan_reads_one_column(spark):
    plan = _plan(text.line_count_ab(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<line:string>" in plan


def _final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_split_sizes_reads_the_log_once(spark):
    # The one read counts rows per movie; what is left to run reads these counts alone.
    plan = _plan(ratings.split_sizes(spark, data_dir("sf0.01")))
    assert "answers.parquet" in plan and "rating_lines" not in plan


def test_candidate_pairs_are_built_next_to_the_users(spark):
    from recspark.plans import answers

    plan = _final_plan(answers.candidate_pairs(spark, data_dir("sf0.001")))
    assert "BroadcastNestedLoopJoin" in plan and "CartesianProduct" not in plan


def test_pairs_of_few_users_are_built_by_many_tasks(spark):
    from recspark.operators.recommend import candidate_pairs

    users = spark.range(40).selectExpr("int(id) user_id", "array(1) rated").groupBy("user_id").agg(F.first("rated").alias("rated"))
    pairs = candidate_pairs(users, spark.range(5).selectExpr("id movie_id"))
    pairs = pairs.withColumn("task", F.spark_partition_id())
    assert pairs.count() == 160 and pairs.select("task").distinct().count() > 4


def test_no_task_packs_blocks_and_scores_them_at_once(spark):
    # Each Python step in a task has a worker of its own, so steps in a row multiply an executor's memory.
    plan = _plan(saved_model.recommend_all_users_fixed(spark, data_dir("sf0.001")))
    steps = re.findall(r"Exchange|MapIn", plan)
    assert steps.count("MapIn") == 3 and ("MapIn", "MapIn") not in zip(steps, steps[1:])


def test_blocks_of_few_users_are_scored_by_many_tasks(spark):
    from recspark.operators.recommend import pair_blocks

    users = spark.range(40).selectExpr("int(id) user_id", "array(1D) features", "array(1) rated")
    pairs = pair_blocks(users, spark.range(5).selectExpr("id movie_id", "array(1D) features"), 1)
    assert pairs.select(F.spark_partition_id().alias("task")).distinct().count() > 4


def test_vectors_are_attached_before_users_and_movies_are_paired(spark):
    plan = saved_model.new_user_predictions_fixed(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert "array_contains" in joins[0] and not any("array_contains" in line for line in joins[1:])


def test_arriving_rating_lines_are_parsed_once(spark):
    from recspark.streaming import jobs

    # One pattern for each of the four fields; a filter on parsed columns would check them all again.
    assert _plan(jobs._valid(inputs.rating_lines(spark, data_dir("sf0.001")))).count("RLIKE") == 4
