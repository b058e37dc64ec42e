"""The command line lists the jobs and runs one of them to Parquet."""

import tempfile

from recspark.__main__ import jobs, main
from tests.helpers import data_dir


def test_lists_every_table_job():
    names = set(jobs())
    assert {"top_voted", "recommend_fixed", "ingest_ratings_table", "recommender_run"} <= names
    assert main(["--list"]) == 0


def test_runs_a_job(spark):
    out = tempfile.mkdtemp(prefix="recspark-cli-") + "/top"
    assert main(["top_voted", data_dir("sf0.001"), out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert rows[0].rank == 1 and len(rows) <= 50


def test_runs_jobs_on_plain_text_files(spark, tmp_path):
    # Lines made up for this test.
    (tmp_path / "ratings.dat").write_text("1::7::4.0::100\n2::7::3.0::200\n2::8::5.0::300\nnot a rating\n")
    (tmp_path / "movies.dat").write_bytes("7::Amélie (2001)::Comedy\n8::Heat (1995)::Crime\n".encode("latin-1"))
    (tmp_path / "notes.txt").write_text("a b\nb\n\nxyz\n")
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    assert main(["top_voted_titles", tables, f"{out}/top", "--ratings", str(tmp_path / "ratings.dat"),
                 "--movies", str(tmp_path / "movies.dat"), "--encoding", "ISO-8859-1"]) == 0
    rows = spark.read.parquet(f"{out}/top").orderBy("rank").collect()
    assert [(r.movie_id, r.title) for r in rows] == [(7, "Amélie (2001)"), (8, "Heat (1995)")]
    assert main(["line_count_ab", tables, f"{out}/ab", "--text", str(tmp_path / "notes.txt")]) == 0
    assert {tuple(r) for r in spark.read.parquet(f"{out}/ab").collect()} == {("a", 1), ("b", 2)}
