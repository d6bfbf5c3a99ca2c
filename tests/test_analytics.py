"""Analytical queries against DuckDB statements, plus laws for the inexact ones."""

import math

import pytest
from pyspark.sql import functions as F

from marquee.plans import analytics
from marquee.runs import analytics as runs
from marquee.runs.common import raw
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (runs.run_top_rated_movies, analytics.TOP_RATED_MOVIES_SQL),
    (runs.run_monthly_rating_activity, analytics.MONTHLY_RATING_ACTIVITY_SQL),
    (runs.run_orphan_ratings, analytics.ORPHAN_RATINGS_SQL),
    (runs.run_movies_missing_links, analytics.MOVIES_MISSING_LINKS_SQL),
    (runs.run_current_movie_catalog, analytics.CURRENT_MOVIE_CATALOG_SQL),
    (runs.run_rating_revisions, analytics.RATING_REVISIONS_SQL),
    (runs.run_user_rating_timeline, analytics.USER_RATING_TIMELINE_SQL),
    (runs.run_tag_usage_normalized, analytics.TAG_USAGE_NORMALIZED_SQL),
    (runs.run_epoch_to_datetime, analytics.EPOCH_TO_DATETIME_SQL),
    (runs.run_lowercase_columns, analytics.LOWERCASE_COLUMNS_SQL),
    (runs.run_snapshot_load_profile, analytics.SNAPSHOT_LOAD_PROFILE_SQL),
    (runs.run_ratings_quarantine, analytics.RATINGS_QUARANTINE_SQL),
    (runs.run_stream_metric_hourly, analytics.STREAM_METRIC_HOURLY_SQL),
    (runs.run_genre_rating_summary, analytics.GENRE_RATING_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, scale, run, sql):
    root = data_dir(scale)
    assert_same_rows(run(spark, root), duck(root), sql, ordered=run is runs.run_top_rated_movies)


def test_epoch_to_datetime_example(spark):
    df = spark.createDataFrame([(1, 2, 964982703)], "userid bigint, movieid bigint, timestamp bigint")
    assert analytics.ratings_with_datetime(df).first().rating_datetime == "2000-07-30 18:45:03"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dedupe_keeps_one_input_row_per_key(spark, scale):
    root = data_dir(scale)
    out = runs.run_dedupe_ratings_by_key(spark, root)
    con = duck(root)
    keys = con.execute("SELECT count(*) FROM (SELECT DISTINCT userId, movieId FROM ratings)").fetchall()[0][0]
    assert out.count() == keys == out.select("userid", "movieid").distinct().count()
    ratings = runs.run_lowercase_columns(spark, root)
    assert out.exceptAll(ratings).count() == 0


def test_staged_preview_rows_come_from_input(spark):
    root = data_dir("sf0.01")
    out = runs.run_staged_preview(spark, root)
    assert out.count() == 10
    assert out.exceptAll(runs.run_lowercase_columns(spark, root).sparkSession.read.parquet(
        f"{root}/movies.parquet").toDF("movieid", "title", "genres", "dms_timestamp_col")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_raters_within_bounds(spark, scale):
    root = data_dir(scale)
    got = {r.movieid: r.raters for r in runs.run_approx_distinct_raters_by_movie(spark, root).collect()}
    exact = dict(duck(root).execute(
        "SELECT movieId, count(DISTINCT userId) FROM ratings WHERE movieId IS NOT NULL GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    for movie, n in exact.items():
        if n < 10:
            assert got[movie] == n
        else:
            assert abs(got[movie] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_bounds(spark, scale):
    root = data_dir(scale)
    got = {r.movieid: (r.median_rating, r.p90_rating)
           for r in runs.run_approx_rating_quantiles_by_movie(spark, root).collect()}
    values = {}
    for movie, rating in duck(root).execute(
            "SELECT movieId, rating FROM ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL").fetchall():
        values.setdefault(movie, []).append(rating)
    assert got.keys() == values.keys()
    for movie, vals in values.items():
        vals.sort()
        n = len(vals)
        tol = max(1, 0.01 * n)
        for p, value in zip((0.5, 0.9), got[movie]):
            target = math.ceil(p * n)
            lo = vals.index(value) + 1
            hi = n - vals[::-1].index(value)
            assert lo - tol <= target <= hi + tol, (movie, p, value)


@pytest.mark.parametrize("slices", [1, 7, 64])
def test_timeline_independent_of_slicing(spark, slices):
    root = data_dir("odd")
    out = analytics.user_rating_timeline(runs.raw_lower(spark, root, "ratings"), partitions=slices)
    assert_same_rows(out, duck(root), analytics.USER_RATING_TIMELINE_SQL)


def test_timeline_splits_a_heavy_user(spark):
    # One made-up user with most of the rows, spread over several slices.
    rows = [(1, m, 1000 + m * 86400, (m % 10 + 1) / 2, None) for m in range(3000)]
    rows += [(2, 1, 5, 3.0, None), (3, 2, 7, None, None)]
    df = spark.createDataFrame(rows, "userid bigint, movieid bigint, timestamp bigint, rating double, "
                                     "dms_timestamp_col timestamp")
    out = analytics.user_rating_timeline(df, partitions=8).filter("userid = 1").orderBy("seq").collect()
    assert [r.seq for r in out] == list(range(1, 3001))
    assert all(r.days_since_prev == 1 for r in out[1:]) and out[0].prev_rating is None
    assert [r.prev_rating for r in out[1:]] == [r.rating for r in out[:-1]]


def test_quarantine_split_with_no_bad_rows(spark):
    df = spark.createDataFrame([(1, 2, 4.0, 5, None)], "userid bigint, movieid bigint, rating double, "
                                                         "timestamp bigint, dms_timestamp_col timestamp")
    from marquee.session import new_run_dir
    valid, bad = runs.split_quarantine(analytics.quarantine_reason(df), new_run_dir(spark, "test"))
    assert valid.count() == 1 and bad.count() == 0


def test_timeline_splits_a_run_of_identical_rows(spark):
    # One made-up row copied many times, plus a few other rows of the same user.
    rows = [(7, 1, 100, 4.0, None)] * 2000 + [(7, 2, 50, 3.0, None), (7, 3, 200, 5.0, None)]
    df = spark.createDataFrame(rows, "userid bigint, movieid bigint, timestamp bigint, rating double, "
                                     "dms_timestamp_col timestamp")
    out = analytics.user_rating_timeline(df, partitions=8)
    assert out.select("seq").distinct().count() == 2002
    got = sorted((r.seq, r.movieid, r.prev_rating) for r in out.collect())
    assert got[0] == (1, 2, None) and got[1] == (2, 1, 3.0) and got[-1] == (2002, 3, 4.0)


@pytest.mark.parametrize("run", [runs.run_monthly_rating_activity, runs.run_snapshot_load_profile])
def test_distinct_counts_hold_no_copies_of_the_rows(spark, run):
    assert "Expand" not in run(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()


def test_large_tables_are_read_in_more_parts_not_larger_ones(spark, tmp_path):
    noise = spark.range(9_000_000, numPartitions=1).select(F.xxhash64("id").alias("userId"))
    noise.write.option("parquet.block.size", 1 << 20).parquet(f"{tmp_path}/ratings.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    assert raw(session, str(tmp_path), "ratings").rdd.getNumPartitions() >= 4
    own = spark.newSession()
    own.conf.set("spark.sql.files.maxPartitionBytes", "32m")
    raw(own, str(tmp_path), "ratings")
    assert own.conf.get("spark.sql.files.maxPartitionBytes") == "32m"
