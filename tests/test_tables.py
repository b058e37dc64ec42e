"""Table jobs survive stops and replays without losing or doubling rows."""

import tempfile

from pyspark.sql import functions as F

from recspark.operators.catalog import unique_titles
from recspark.operators.quality import latest_ratings
from recspark.plans import inputs, tables
from recspark.sources.catalog import parse_movie_lines
from tests.helpers import data_dir, normalise


def _bag(df):
    return normalise([tuple(r) for r in df.collect()])


def test_ingest_restarts_after_a_stop_before_commit(spark):
    base = data_dir("sf0.001")
    lines = inputs.rating_lines(spark, base)
    store = tempfile.mkdtemp(prefix="recspark-ingest-")
    assert tables.ingest_batch(spark, lines, store, max_files=500) == 500
    # Stop after the data of the second batch is written but before it is recorded.
    tables.ingest_batch(spark, lines, store, max_files=700, stop_before_commit=True)
    partial = tables.committed_ratings(spark, store)
    first_files = lines.select("file").distinct().orderBy("file").limit(500)
    want_partial = inputs.ratings_with_file(spark, base).join(first_files, "file", "left_semi")
    assert partial.count() == want_partial.count()
    got = tables.ingest_ratings(spark, lines, store, max_files_per_batch=1000)
    expected = _bag(inputs.ratings_with_file(spark, base).transform(
        lambda d: d.withColumn("split", F.when((d.ts % 10) < 6, "train")
                               .when((d.ts % 10) < 8, "validation").otherwise("test"))))
    assert _bag(got) == expected
    again = tables.ingest_ratings(spark, lines, store)
    assert again.count() == got.count()
    bad = spark.read.parquet(f"{store}/quarantine").join(
        spark.read.parquet(f"{store}/_loaded").select("batch").distinct(), "batch", "left_semi")
    assert bad.count() == inputs.classified_ratings(spark, base).where(~F.col("valid")).count()


def test_catalogue_upsert_is_order_free(spark):
    base = data_dir("odd")
    lines = inputs.movie_lines(spark, base)
    store = tempfile.mkdtemp(prefix="recspark-catalog-")
    half_a = lines.where(F.xxhash64("line") % 2 == 0)
    half_b = lines.where(F.xxhash64("line") % 2 != 0)
    tables.upsert_catalog(spark, half_b, store)
    tables.upsert_catalog(spark, half_a, store)
    got = tables.upsert_catalog(spark, half_b, store)
    assert _bag(got) == _bag(unique_titles(parse_movie_lines(lines)))


def test_latest_ratings_merge_is_replayable(spark):
    base = data_dir("odd")
    rows = inputs.ratings_with_file(spark, base)
    store = tempfile.mkdtemp(prefix="recspark-latest-")
    group = F.pmod(F.xxhash64("file"), F.lit(4))
    for b in (3, 1, 1, 0, 2, 3):
        got = tables.merge_ratings_batch(spark, rows.where(group == b), store)
    assert _bag(got) == _bag(latest_ratings(rows))


def test_a_batch_of_ratings_writes_only_its_own_rows(spark):
    store = tempfile.mkdtemp(prefix="recspark-latest-")
    schema = "user_id int, movie_id int, rating double, ts bigint"
    # Ratings made up for the test.
    large = spark.range(5000).selectExpr("int(id) user_id", "1 movie_id", "3D rating", "id ts")
    small = spark.createDataFrame([(7, 1, 4.0, 9000), (7, 1, 4.0, 9000), (8, 1, 5.0, 1)], schema)
    tables.merge_ratings_batch(spark, large, store, compact_after=3)
    for part in (1, 2, 3):
        got = tables.merge_ratings_batch(spark, small, store, compact_after=3)
        assert spark.read.parquet(f"{store}/changes/part={part}").count() == 2
        assert _bag(got) == _bag(latest_ratings(large.unionByName(small)))
    # The third batch wrote a base; one that was not recorded is not read.
    assert spark.read.parquet(f"{store}/base/upto=2").count() == 5002
    large.limit(1).write.parquet(f"{store}/base/upto=3")
    assert tables.rating_versions(spark, store).count() == 5004


def test_ingest_of_nothing_or_of_bad_lines_gives_an_empty_table(spark):
    for lines in ([], [("bad", "ratings/a.dat")]):
        got = tables.ingest_ratings(spark, spark.createDataFrame(lines, "line string, file string"), tempfile.mkdtemp(prefix="recspark-ingest-"))
        assert got.collect() == [] and got.columns == ["user_id", "movie_id", "rating", "ts", "file", "split"]


def test_a_half_written_version_is_not_read(spark):
    store = tempfile.mkdtemp(prefix="recspark-catalog-")
    # Catalogue lines made up for the test.
    lines = spark.createDataFrame([(f"{i}::Film {i}::X",) for i in range(40)], "line string")
    tables.upsert_catalog(spark, lines, store)
    spark.createDataFrame([(1, "Torn")], "movie_id int, title string").write.parquet(f"{store}/catalog/version=1")
    more = spark.createDataFrame([("99::New::X",)], "line string")
    assert tables.upsert_catalog(spark, more, store).count() == 41
