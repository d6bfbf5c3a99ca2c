"""Warehouse models against their DuckDB statements, on regular and odd data."""

import pytest
from pyspark.sql import Row

from marquee.plans import models
from marquee.runs import models as runs
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (runs.run_stg_movies, models.STG_MOVIES_SQL),
    (runs.run_stg_ratings, models.STG_RATINGS_SQL),
    (runs.run_stg_links, models.STG_LINKS_SQL),
    (runs.run_avg_rating_by_movie, models.AVG_RATING_BY_MOVIE_SQL),
    (runs.run_movie_rating_stats, models.MOVIE_RATING_STATS_SQL),
    (runs.run_movie_ratings, models.MOVIE_RATINGS_SQL),
    (runs.run_int_movie_ratings, models.INT_MOVIE_RATINGS_SQL),
    (runs.run_movie_insights, models.MOVIE_INSIGHTS_SQL),
    (runs.run_user_profiles, models.USER_PROFILES_SQL),
    (runs.run_user_engagement, models.USER_ENGAGEMENT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_matches_sql(spark, scale, run, sql):
    root = data_dir(scale)
    assert_same_rows(run(spark, root), duck(root), sql)


def test_user_engagement_order(spark):
    rows = runs.run_user_engagement(spark, data_dir("sf0.01")).collect()
    totals = [r.total_ratings for r in rows]
    assert totals == sorted(totals, reverse=True)


def _edge_frames(spark):
    movies = spark.createDataFrame(
        [(1, "One", "A"), (2, "Two", "B"), (3, "Three", "C")], "movieid bigint, title string, genres string")
    ratings = spark.createDataFrame(
        [(1, 1, 4.0), (2, 1, 3.5), (3, 1, 3.5), (1, 2, None), (1, 9, 5.0)],
        "userid bigint, movieid bigint, rating double")
    return movies, ratings


def test_null_and_count_rules(spark):
    movies, ratings = _edge_frames(spark)
    mr = {r.movieid: r.avg_rating for r in models.movie_ratings(movies, ratings).collect()}
    assert abs(mr[1] - 11 / 3) < 1e-12 and mr[2] is None and mr[3] is None and 9 not in mr
    im = {r.movieid: (r.avg_rating, r.total_ratings) for r in models.int_movie_ratings(movies, ratings).collect()}
    assert im == {1: (3.67, 3), 2: (None, 0), 3: (None, None)}
    top = models.user_engagement(ratings).first()
    assert top == Row(userid=1, unique_movies_rated=3, total_ratings=3, avg_rating=4.5)


def test_movie_insights_squares_repeated_movies(spark):
    movies, ratings = _edge_frames(spark)
    twice = movies.unionByName(movies.filter("movieid = 1"))
    assert models.movie_insights(twice, ratings).filter("movieid = 1").count() == 4


def test_rounding_half_away_from_zero(spark):
    ratings = spark.createDataFrame([(1, 1, 1.0)] * 39 + [(1, 1, 2.0)], "userid bigint, movieid bigint, rating double")
    assert models.movie_rating_stats(ratings).first().avg_rating == 1.03
