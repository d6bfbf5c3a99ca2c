"""Whole lakehouse runs and curated refresh jobs."""

import pytest

from marquee.plans.curated import CURATED_USER_TAGS_SQL
from marquee.plans.models import MOVIE_RATINGS_SQL
from marquee.runs import lakehouse as runs
from tests.helpers import assert_same_rows, data_dir, duck

CHECKS = {("movie_ratings", "columns_in_order", None), ("movie_ratings", "unique", "movieid"),
          ("movie_ratings", "not_null", "movieid"), ("movie_ratings", "between", "avg_rating"),
          ("user_tags", "columns_in_order", None), ("user_tags", "not_null", "userid"),
          ("user_tags", "between", "tag_count")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_curated_refresh_matches_sql(spark, scale):
    root = data_dir(scale)
    con = duck(root)
    assert_same_rows(runs.run_curated_movie_ratings_refresh(spark, root), con, MOVIE_RATINGS_SQL)
    assert_same_rows(runs.run_curated_user_tags_refresh(spark, root), con, CURATED_USER_TAGS_SQL)


@pytest.mark.parametrize("run", [runs.run_lakehouse_path_run, runs.run_lakehouse_catalog_run])
def test_lakehouse_runs_report_seven_checks(spark, run):
    root = data_dir("sf0.01")
    rows = run(spark, root).collect()
    assert {(r.suite, r.check_name, r.column_name) for r in rows} == CHECKS
    by_check = {(r.suite, r.check_name): r for r in rows}
    assert by_check[("movie_ratings", "columns_in_order")].success
    staged_movies = runs.run_staged_movies_upsert(spark, root) if run is runs.run_lakehouse_path_run \
        else runs.run_staged_movies_catalog_upsert(spark, root)
    assert by_check[("movie_ratings", "not_null")].element_count == staged_movies.count()


def test_catalog_run_keeps_one_row_per_movie(spark):
    rows = runs.run_lakehouse_catalog_run(spark, data_dir("sf0.01")).collect()
    unique = [r for r in rows if r.check_name == "unique"][0]
    assert unique.success
