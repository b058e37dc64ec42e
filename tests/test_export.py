"""Clean text files hold exactly the valid ratings and the catalogue, and parse again without errors."""

import pytest

from recspark.plans import export, inputs
from recspark.sources.catalog import read_items
from recspark.sources.ratings import read_ratings
from tests.helpers import assert_same, data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_written_lines(spark, scale):
    assert_same(export.export_clean_text_files(spark, data_dir(scale)), data_dir(scale), export.EXPORT_CLEAN_TEXT_FILES_SQL)


def test_files_parse_again(spark, tmp_path):
    base = data_dir("odd")
    catalog = inputs.catalog(spark, base)
    broken = spark.createDataFrame([(-5, "two\r\nlines\nhere")], "movie_id int, title string")
    export.export_text(inputs.rating_lines(spark, base), catalog.unionByName(broken), str(tmp_path))
    again = read_ratings(spark, f"{tmp_path}/ratings.dat").drop("file")
    assert sorted(again.collect()) == sorted(inputs.ratings(spark, base).collect())
    movies = {r.movie_id: r.title for r in read_items(spark, f"{tmp_path}/movies.dat").collect()}
    assert movies == {**{r.movie_id: r.title for r in catalog.collect()}, -5: "two  lines here"}
