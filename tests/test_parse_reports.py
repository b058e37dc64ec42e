"""Parsing jobs set bad lines aside, and odd times and empty splits have defined results."""

import tempfile

from recspark.plans import catalog, ratings


def _base(spark, lines):
    base = tempfile.mkdtemp(prefix="recspark-lines-")
    rows = [(line, "ratings/2000-01-01/shard-000.dat") for line in lines]
    spark.createDataFrame(rows, "line string, file string").write.parquet(f"{base}/rating_lines.parquet")
    spark.createDataFrame([("1::A (1999)::X",), ("7",)], "line string").write.parquet(f"{base}/movie_lines.parquet")
    return base


def test_bad_lines_and_counts_are_written(spark):
    # Lines made up for the test.
    base = _base(spark, ["1::1::4::100", "1::x::4::100"])
    assert ratings.parse_rating_lines(spark, base, f"{base}/out").count() == 1
    assert [r.line for r in spark.read.parquet(f"{base}/out/bad_lines").collect()] == ["1::x::4::100"]
    assert tuple(spark.read.parquet(f"{base}/out/counts").first()) == (2, 1, 1)
    assert catalog.parse_movie_lines(spark, base, f"{base}/movies").count() == 1
    assert [r.line for r in spark.read.parquet(f"{base}/movies/bad_lines").collect()] == ["7"]


def test_good_and_bad_lines_are_stored_without_sorting_them(spark):
    # Lines made up for the test.  Folders by validity would need each task's lines sorted.
    base = _base(spark, ["1::1::4::100", "1::x::4::100"])
    ratings.parse_rating_lines(spark, base, f"{base}/out")
    stored = spark.read.parquet(f"{base}/out/lines")
    assert stored.count() == 2 and not any("valid=" in file for file in stored.inputFiles())


def test_extreme_times_and_empty_validation(spark):
    base = _base(spark, ["1::1::4::9223372036854775800", "2::1::3::100"])
    days = {r[0]: r[1] for r in ratings.daily_rating_counts(spark, base).select("day", "n_ratings").collect()}
    assert len(days) == 2 and days[None] == 1
    result = ratings.mean_baseline_rmse(spark, base).first()
    assert result.rmse is None and result.n_scored == 0


def test_every_valid_time_can_be_late(spark):
    base = _base(spark, ["1::1::4::-99999999999", "2::1::4::-9223372036854775808", "3::1::4::9223372036854775807", "4::1::4::946684800"])
    late = {r.user_id: r.days_late for r in ratings.late_rating_lines(spark, base).collect()}
    assert late == {1: 10957 + 1157408, 2: 2**31 - 1}
    assert ratings.ingest_audit_per_file(spark, base).first().n_late == 2


def test_error_of_the_mean_is_exact_for_large_ratings(spark):
    base = _base(spark, ["1::1::1000000000000::100", "1::1::1000000000000::106", "1::2::1000000000003::107", "1::2::1000000000000::110"])
    assert ratings.mean_baseline_rmse(spark, base).first().rmse == (9 / 2) ** 0.5


def test_an_empty_log_gives_no_rows_and_counts_of_zero(spark):
    base = _base(spark, [])
    assert ratings.parse_rating_lines(spark, base, f"{base}/out").collect() == []
    assert tuple(spark.read.parquet(f"{base}/out/counts").first()) == (0, 0, 0)
