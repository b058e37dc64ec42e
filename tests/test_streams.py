"""Streaming jobs on small landing folders written by the test."""

import datetime as dt
import os
import tempfile

import pytest

from recspark.streaming import jobs
from recspark.streaming.sources import rating_line_stream

DAY = 86400


def _land(spark, folder, name, lines, file):
    # Rating lines made up for the test, one landing file per arriving rating file.
    spark.createDataFrame([(x, file) for x in lines], "line string, file string") \
        .coalesce(1).write.parquet(os.path.join(folder, name))


def _arrivals(spark, landing):
    _land(spark, landing, "f1", [f"1::10::4::{10 * DAY + 5}"], "ratings/a1.dat")
    _land(spark, landing, "f2", [f"2::10::3::{1 * DAY}", f"3::11::2::{15 * DAY}", f"4::12::5::{20 * DAY + 1}",
                                 "not a rating"], "ratings/a2.dat")
    _land(spark, landing, "f3", [f"5::10::1::{12 * DAY + 7}", f"6::10::1::{13 * DAY}"], "ratings/a3.dat")


@pytest.mark.parametrize("per_trigger", [1, 10])
def test_watermark_is_applied_file_by_file(spark, per_trigger):
    root = tempfile.mkdtemp(prefix="recspark-wm-")
    _arrivals(spark, f"{root}/landing")
    stream = rating_line_stream(spark, f"{root}/landing/*", max_files_per_trigger=per_trigger)
    jobs.start_daily_counts(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    got = {r.day: (r.n_ratings, r.n_dropped) for r in jobs.read_daily_counts(spark, f"{root}/out").collect()}
    day = lambda n: dt.date(1970, 1, 1) + dt.timedelta(days=n)
    # a2 sees a1's max (day 10) minus 7 days: day 1 is too late.  a3 sees day 20:
    # day 12 ends exactly at the watermark (too late), day 13 ends after it.
    assert got == {day(10): (1, 0), day(1): (0, 1), day(15): (1, 0), day(20): (1, 0),
                   day(12): (0, 1), day(13): (1, 0)}
    closed = spark.read.parquet(f"{root}/out/closed").toPandas()
    assert closed["day"].is_unique


def test_ingest_resumes_after_a_restart(spark):
    root = tempfile.mkdtemp(prefix="recspark-ingest-stream-")
    landing = f"{root}/landing"
    _land(spark, landing, "f1", ["1::10::4::100", "bad"], "ratings/a1.dat")
    stream = lambda: rating_line_stream(spark, f"{landing}/*", max_files_per_trigger=1)
    jobs.start_ingest(stream(), f"{root}/out", f"{root}/ckpt").awaitTermination()
    _land(spark, landing, "f2", ["2::11::3::101", "1::10::4::100"], "ratings/a2.dat")
    jobs.start_ingest(stream(), f"{root}/out", f"{root}/ckpt").awaitTermination()
    jobs.start_ingest(stream(), f"{root}/out", f"{root}/ckpt").awaitTermination()
    rows = sorted((r.user_id, r.file) for r in jobs.read_ingested(spark, f"{root}/out").collect())
    assert rows == [(1, "ratings/a1.dat"), (1, "ratings/a2.dat"), (2, "ratings/a2.dat")]
    assert [r.line for r in jobs.read_quarantine(spark, f"{root}/out").collect()] == ["bad"]


def test_dedup_keeps_the_first_delivery(spark):
    root = tempfile.mkdtemp(prefix="recspark-dedup-")
    landing = f"{root}/landing"
    _land(spark, landing, "f1", ["1::10::4::100", "1::10::4::100 ", "1::10::5::100"], "ratings/a1.dat")
    _land(spark, landing, "f2", ["1::10::4::100\r", "2::10::4::100"], "ratings/a2.dat")
    stream = rating_line_stream(spark, f"{landing}/*", max_files_per_trigger=1)
    jobs.start_dedup(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    rows = sorted(tuple(r) for r in jobs.read_deduplicated(spark, f"{root}/out").collect())
    assert rows == [(1, 10, 4.0, 100, "ratings/a1.dat"), (1, 10, 5.0, 100, "ratings/a1.dat"),
                    (2, 10, 4.0, 100, "ratings/a2.dat")]


def test_dedup_takes_new_ratings_from_late_and_split_files(spark):
    root = tempfile.mkdtemp(prefix="recspark-dedup-")
    # Rating lines made up for the test: b1 arrives first, then a1, then more of b1.
    deliveries = [("ratings/b1.dat", ["1::10::4::100"]), ("ratings/a1.dat", ["2::10::4::100", "1::10::4::100"]),
                  ("ratings/b1.dat", ["3::10::4::100"])]
    for n, (file, lines) in enumerate(deliveries):
        _land(spark, f"{root}/landing", f"f{n}", lines, file)
        stream = rating_line_stream(spark, f"{root}/landing/*", max_files_per_trigger=1)
        jobs.start_dedup(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    assert sorted(r.user_id for r in jobs.read_deduplicated(spark, f"{root}/out").collect()) == [1, 2, 3]


def test_raw_text_files_keep_their_relative_path(spark):
    root = tempfile.mkdtemp(prefix="recspark-text-stream-")
    landing = f"{root}/landing"
    os.makedirs(f"{landing}/ratings/2000-01-01")
    # Two rating lines made up for the test, one with a carriage return.
    with open(f"{landing}/ratings/2000-01-01/shard-000.dat", "w", newline="") as f:
        f.write("1::10::4::946684800\r\n2::10::x::946684800\n")
    stream = rating_line_stream(spark, landing, fmt="text", max_files_per_trigger=1)
    jobs.start_ingest(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    assert [(r.user_id, r.file) for r in jobs.read_ingested(spark, f"{root}/out").collect()] == \
        [(1, "ratings/2000-01-01/shard-000.dat")]
    assert [r.line for r in jobs.read_quarantine(spark, f"{root}/out").collect()] == ["2::10::x::946684800"]


def test_a_half_written_version_of_a_live_table_is_not_read(spark):
    root = tempfile.mkdtemp(prefix="recspark-votes-")
    for n in range(2):
        # Rating lines made up for the test.
        _land(spark, f"{root}/landing", f"f{n}", ["1::10::4::100", f"2::{n}::4::100"], f"ratings/a{n}.dat")
        stream = rating_line_stream(spark, f"{root}/landing/*")
        jobs.start_vote_counts(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
        # What a stop in the middle of the next write would leave.
        os.makedirs(f"{root}/out/votes/version={n + 1}")
        votes = {r.movie_id: r.n_votes for r in jobs.read_vote_counts(spark, f"{root}/out").collect()}
        assert votes == {10: n + 1} | {m: 1 for m in range(n + 1)}


def test_model_drift_is_the_same_in_any_order_of_arrival(spark):
    from recspark.operators.factors import FactorModel

    model = FactorModel.from_saved(spark.createDataFrame([(1, [1.0, 2.0]), (2, [0.5, 0.0])], "user_id int, features array<double>"),
                                   spark.createDataFrame([(10, [1.0, 1.0])], "movie_id int, features array<double>"), 2)
    files = {"f1": ["1::10::4::5", "2::10::1::40", "bad"], "f2": [f"1::10::2::{35 * DAY}", f"9::10::2::{33 * DAY}", "1::10::5::-1"],
             "f3": ["1::11::3::7", "1::10::3::99999999999999", "1::10::4::5"]}
    results = []
    for order in (["f1", "f2", "f3"], ["f3", "f1", "f2"]):
        root = tempfile.mkdtemp(prefix="recspark-drift-")
        for name in order:
            _land(spark, f"{root}/landing", name, files[name], name)
            # Each arrival restarts the stream, once with nothing new.
            for _ in range(2):
                jobs.start_model_drift(rating_line_stream(spark, f"{root}/landing/*"), model, f"{root}/out", f"{root}/ckpt").awaitTermination()
        results.append({r.month: tuple(r)[1:] for r in jobs.read_model_drift(spark, f"{root}/out").collect()})
    january = dt.date(1970, 1, 1)
    # Errors of January: 3 - 4 twice and 0.5 - 1; the movie of one more rating has no vector.
    assert results[0] == results[1] == {
        january: (3, 1, pytest.approx((2.25 / 3) ** 0.5), pytest.approx(-2.5 / 3)), dt.date(1970, 2, 1): (1, 1, 1.0, 1.0),
        dt.date(1969, 12, 1): (1, 0, 2.0, -2.0), None: (1, 0, 0.0, 0.0)}
