"""Line parsing rules on small hand-written inputs, odd lines included."""

import os
import tempfile

from pyspark.sql import functions as F

from recspark.sources.answers import bad_answers, personal_ratings
from recspark.sources.catalog import bad_movie_lines, parse_movie_lines, read_items
from recspark.sources.lines import read_lines
from recspark.sources.ratings import bad_rating_lines, classify_rating_lines, parse_counts, parse_rating_lines, read_ratings

# Catalogue lines made up for the tests.
MOVIES = [
    "1::Alpha (1995)::Comedy",
    "2::Beta: The Return, Part 2 (1996)::Action|Drama",
    '3::"Gamma" Rising (1997)::Drama',
    "4::Delta (1998)::Horror",
    "5::Epsilon (1999)::Comedy",
    "6::Never Rated (2000)::Documentary",
]


def test_catalogue_lines_keep_titles_whole(spark):
    # Odd but valid lines, made up for the test.
    odd = ['7::"Whole (1992)"::X', "  8 ::  Padded (2001)  ::Drama\r", "9::Extra (2002)::A::more",
           "10:::: (2003)", "11:::Colon (2004)"]
    df = spark.createDataFrame([(x,) for x in MOVIES + odd], "line string")
    rows = {r.movie_id: r.title for r in parse_movie_lines(df).collect()}
    assert rows[2] == "Beta: The Return, Part 2 (1996)"
    assert rows[3] == '"Gamma" Rising (1997)'
    assert rows[7] == '"Whole (1992)"'
    assert rows[8] == "Padded (2001)"
    assert rows[9] == "Extra (2002)"
    assert rows[11] == ":Colon (2004)"
    assert 10 not in rows


def test_bad_catalogue_lines_are_quarantined_exactly(spark):
    # Deliberately malformed lines, made up for the test.
    bad = ["", "   ", "7", "7::", "x::Title", "::No Id (2001)", "13.0::Decimal (1999)",
           "3000000000::Too Big (1990)", "8::   ::Drama", "7::\r"]
    good = ["1::A", "1::A", "1::B"]
    df = spark.createDataFrame([(x,) for x in bad + good], "line string")
    assert sorted(r.line for r in bad_movie_lines(df).collect()) == sorted(bad)
    parsed = parse_movie_lines(df).collect()
    assert len(parsed) == 3 and {r.title for r in parsed} == {"A", "B"}


def test_rating_lines_strict_types(spark):
    # Valid and deliberately malformed rating lines, made up for the test.
    good = ["1::1::5::1000000000", " 2 :: 3 :: 4.0 :: 1000000001 ", "3::4::4.5::1000000002\r",
            "4::5::3::-13", "5::6::2::1000000003::extra", "+6::7::-1::1000000004", "7::8::3::1000000005::"]
    bad = ["", "1::2::3", "1.5::2::3::4", "3000000000::2::3::4", "1::2::3::", "1,2,3,4",
           "1::2::x::4", "1::2::3::4.5", "1::2::NaN::4", "1::2::1e3::4", "a::2::3::4", "1::2::.5::4",
           "1::2::::4"]
    df = spark.createDataFrame([(x, "f") for x in good + bad], "line string, file string")
    parsed = parse_rating_lines(df).orderBy("user_id").collect()
    assert [r.user_id for r in parsed] == [1, 2, 3, 4, 5, 6, 7]
    assert parsed[1].rating == 4.0 and parsed[1].ts == 1000000001
    assert parsed[3].ts == -13
    assert parsed[5].rating == -1.0
    quarantined = bad_rating_lines(df).collect()
    assert sorted(r.line for r in quarantined) == sorted(bad)
    assert all(r.file == "f" for r in quarantined)
    counts = parse_counts(classify_rating_lines(df)).first()
    assert (counts.n_lines, counts.n_valid, counts.n_bad) == (len(good) + len(bad), len(good), len(bad))


def test_bad_lines_stay_out_of_a_bare_count(spark):
    df = spark.createDataFrame([("1::2::3::4", "f"), ("junk", "f")], "line string, file string")
    assert parse_rating_lines(df).count() == 1


def test_answers_become_personal_ratings(spark):
    # Typed-in scores made up for the test, with the usual mistakes.
    answers = spark.createDataFrame([
        (1, 100, 10, "4"), (2, 100, 11, " 3 "), (3, 100, 10, "\t2"), (4, 101, 10, "five"),
        (5, 101, 10, "4.5"), (6, 101, 10, None), (7, 101, 10, ""), (8, 101, 10, "１"),
        (9, 102, 10, "10"), (10, 102, 10, "-1"), (11, 102, 10, "+3"), (12, 102, 12, "5"),
        (13, 102, 10, "NaN"), (14, 102, 10, "5!"),
    ], "answer_id long, user_id long, movie_id long, entry string").withColumn(
        "entered_at", F.current_timestamp())
    offered = spark.createDataFrame([(10,), (11,)], "movie_id int")
    got = {r.answer_id: r.rating for r in personal_ratings(answers, offered).collect()}
    assert got == {1: 4.0, 2: 3.0, 3: 2.0, 9: 10.0, 10: -1.0, 11: 3.0}
    reasons = {r.answer_id: r.reason for r in bad_answers(answers, offered).collect()}
    assert reasons[12] == "not_offered"
    assert all(reasons[i] == "bad_entry" for i in (4, 5, 6, 7, 8, 13, 14))
    assert set(got) | set(reasons) == set(range(1, 15)) and not set(got) & set(reasons)


def test_read_lines_keeps_carriage_returns_and_decodes_latin1(spark):
    # A Latin-1 file with a carriage return, made up for the test.
    folder = tempfile.mkdtemp(prefix="recspark-lines-")
    with open(os.path.join(folder, "movies.dat"), "wb") as f:
        f.write(b"1::Caf\xe9 (1999)::Drama\r\n2::Plain (2000)\n")
    rows = read_lines(spark, folder, encoding="ISO-8859-1", with_file=True).collect()
    assert [r.line for r in rows] == ["1::Café (1999)::Drama\r", "2::Plain (2000)"]
    assert rows[0].file.endswith("movies.dat")
    titles = {r.movie_id: r.title for r in parse_movie_lines(read_lines(spark, folder, "ISO-8859-1")).collect()}
    assert titles == {1: "Café (1999)", 2: "Plain (2000)"}


def test_strict_mode_stops_at_a_bad_line(spark):
    import pytest
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    df = spark.createDataFrame([("1::2::3::4", "f"), ("1::2::3", "f")], "line string, file string")
    with pytest.raises((PySparkException, Py4JJavaError)):
        parse_rating_lines(df, on_error="fail").count()
    ok = spark.createDataFrame([("1::2::3::4", "f")], "line string, file string")
    assert parse_rating_lines(ok, on_error="fail").count() == 1
    movies = spark.createDataFrame([("1::A",), ("x::B",)], "line string")
    with pytest.raises((PySparkException, Py4JJavaError)):
        parse_movie_lines(movies, on_error="fail").collect()


def test_path_readers(spark):
    folder = tempfile.mkdtemp(prefix="recspark-files-")
    with open(os.path.join(folder, "ratings.dat"), "w") as f:
        f.write("1|2|3.5|100\n2|3|4|101\n")
    rows = read_ratings(spark, folder, sep="|").orderBy("user_id").collect()
    assert [(r.user_id, r.movie_id, r.rating, r.ts) for r in rows] == [(1, 2, 3.5, 100), (2, 3, 4.0, 101)]
    assert rows[0].file.endswith("ratings.dat")
    with open(os.path.join(folder, "movies.dat"), "w") as f:
        f.write("1::A (1990)::Drama\n")
    items = read_items(spark, os.path.join(folder, "movies.dat")).collect()
    assert [(r.movie_id, r.title) for r in items] == [(1, "A (1990)")]


def test_text_round_trip_matches_the_table(spark):
    from recspark.plans import inputs
    from tests.helpers import data_dir, normalise

    base = data_dir("odd")
    folder = tempfile.mkdtemp(prefix="recspark-roundtrip-")
    inputs.rating_lines(spark, base).select("line").write.text(f"{folder}/ratings")
    inputs.movie_lines(spark, base).select("line").write.text(f"{folder}/movies")
    cols = ["user_id", "movie_id", "rating", "ts"]
    back = read_ratings(spark, f"{folder}/ratings", on_error="drop").select(*cols)
    direct = parse_rating_lines(inputs.rating_lines(spark, base), keep=())
    assert normalise([tuple(r) for r in back.collect()]) == normalise([tuple(r) for r in direct.collect()])
    lines_back = read_lines(spark, f"{folder}/ratings")
    assert bad_rating_lines(lines_back).count() == bad_rating_lines(inputs.rating_lines(spark, base)).count()
    items = read_items(spark, f"{folder}/movies", on_error="drop")
    assert normalise([tuple(r) for r in items.collect()]) == \
        normalise([tuple(r) for r in parse_movie_lines(inputs.movie_lines(spark, base)).collect()])
