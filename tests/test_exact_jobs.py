"""Jobs with an exact answer agree with their DuckDB reference SQL on real tables."""

import pytest

from recspark.plans import answers, catalog, ratings, saved_model, tables, text
from tests.helpers import assert_same, data_dir

EXACT = [
    (ratings.parse_rating_lines, ratings.PARSE_RATING_LINES_SQL),
    (ratings.bad_rating_lines, ratings.BAD_RATING_LINES_SQL),
    (ratings.rating_parse_counts, ratings.RATING_PARSE_COUNTS_SQL),
    (ratings.rating_stats, ratings.RATING_STATS_SQL),
    (ratings.movie_votes, ratings.MOVIE_VOTES_SQL),
    (ratings.top_voted, ratings.TOP_VOTED_SQL),
    (ratings.top_voted_titles, ratings.TOP_VOTED_TITLES_SQL),
    (ratings.top_voted_per_year, ratings.TOP_VOTED_PER_YEAR_SQL),
    (ratings.rating_buckets, ratings.RATING_BUCKETS_SQL),
    (ratings.split_ratings, ratings.SPLIT_RATINGS_SQL),
    (ratings.add_personal_ratings, ratings.ADD_PERSONAL_RATINGS_SQL),
    (ratings.split_sizes, ratings.SPLIT_SIZES_SQL),
    (ratings.cold_start_counts, ratings.COLD_START_COUNTS_SQL),
    (ratings.movie_votes_by_split, ratings.MOVIE_VOTES_BY_SPLIT_SQL),
    (ratings.movie_rating_summary, ratings.MOVIE_RATING_SUMMARY_SQL),
    (ratings.user_activity_summary, ratings.USER_ACTIVITY_SUMMARY_SQL),
    (ratings.rating_value_histogram, ratings.RATING_VALUE_HISTOGRAM_SQL),
    (ratings.daily_rating_counts, ratings.DAILY_RATING_COUNTS_SQL),
    (ratings.ratings_with_titles, ratings.RATINGS_WITH_TITLES_SQL),
    (ratings.orphan_rated_movies, ratings.ORPHAN_RATED_MOVIES_SQL),
    (ratings.duplicate_rating_pairs, ratings.DUPLICATE_RATING_PAIRS_SQL),
    (ratings.redelivered_rating_lines, ratings.REDELIVERED_RATING_LINES_SQL),
    (ratings.late_rating_lines, ratings.LATE_RATING_LINES_SQL),
    (ratings.ingest_audit_per_file, ratings.INGEST_AUDIT_PER_FILE_SQL),
    (ratings.mean_baseline_rmse, ratings.MEAN_BASELINE_RMSE_SQL),
    (catalog.parse_movie_lines, catalog.PARSE_MOVIE_LINES_SQL),
    (catalog.bad_movie_lines, catalog.BAD_MOVIE_LINES_SQL),
    (catalog.movie_catalog, catalog.MOVIE_CATALOG_SQL),
    (catalog.conflicting_movie_ids, catalog.CONFLICTING_MOVIE_IDS_SQL),
    (catalog.sample_movies, catalog.SAMPLE_MOVIES_SQL),
    (catalog.onboarding_movies, catalog.ONBOARDING_MOVIES_SQL),
    (answers.personal_ratings, answers.PERSONAL_RATINGS_SQL),
    (answers.bad_answers, answers.BAD_ANSWERS_SQL),
    (answers.new_user_summary, answers.NEW_USER_SUMMARY_SQL),
    (answers.candidate_pairs, answers.CANDIDATE_PAIRS_SQL),
    (text.line_count_ab, text.LINE_COUNT_AB_SQL),
    (text.filter_lines_containing, text.FILTER_LINES_CONTAINING_SQL),
    (text.per_file_line_counts, text.PER_FILE_LINE_COUNTS_SQL),
    (saved_model.predict_ratings_fixed, saved_model.PREDICT_RATINGS_FIXED_SQL),
    (saved_model.split_rmse_fixed, saved_model.SPLIT_RMSE_FIXED_SQL),
    (saved_model.validation_rmse_reference_join, saved_model.VALIDATION_RMSE_REFERENCE_JOIN_SQL),
    (saved_model.new_user_predictions_fixed, saved_model.NEW_USER_PREDICTIONS_FIXED_SQL),
    (saved_model.recommend_fixed, saved_model.RECOMMEND_FIXED_SQL),
    (saved_model.recommend_all_users_fixed, saved_model.RECOMMEND_ALL_USERS_FIXED_SQL),
    (saved_model.similar_movies_fixed, saved_model.SIMILAR_MOVIES_FIXED_SQL),
    (saved_model.user_validation_error_fixed, saved_model.USER_VALIDATION_ERROR_FIXED_SQL),
    (saved_model.recommendation_coverage_fixed, saved_model.RECOMMENDATION_COVERAGE_FIXED_SQL),
    (tables.ingest_ratings_table, tables.INGEST_RATINGS_TABLE_SQL),
    (tables.upsert_movie_catalog, catalog.MOVIE_CATALOG_SQL),
    (tables.merge_latest_ratings, tables.MERGE_LATEST_RATINGS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_job_matches_reference_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_same(job(spark, base), base, sql)


def test_needle_list_counts_each_distinct_needle(spark):
    base = data_dir("odd")
    got = {r.needle: r.n_lines for r in
           text.count_lines_containing(spark, base, ["a", "", "ab", "a", "A"]).collect()}
    lines = [r.line for r in text.text_lines(spark, base).select("line").collect()]
    assert got == {n: sum(n in x for x in lines) for n in ["a", "", "ab", "A"]}
