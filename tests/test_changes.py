"""Merges of touched buckets, the change feed and rating changes against plain merges and SQL."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from marquee.plans import changes
from marquee.plans.lakehouse import stage_by_path
from marquee.runs import lakehouse
from tests.helpers import assert_same_rows, duck

ROWS = "a long, b long, v string"


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def same(left, right):
    assert sorted(map(tuple, left.collect()), key=str) == sorted(map(tuple, right.select(*left.columns).collect()), key=str)


def counted(df, column):
    """``df`` and a counter of how often a value of ``column`` is computed."""
    computed = df.sparkSession.sparkContext.accumulator(0)

    def seen(v):
        computed.add(1)
        return v

    return df.withColumn(column, F.udf(seen, df.schema[column].dataType)(column)), computed


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_feed_and_rating_changes_equal_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    feed = lakehouse.run_snapshot_change_feed(spark, root)
    assert_same_rows(feed, duck(root), changes.SNAPSHOT_CHANGE_FEED_SQL)
    assert_same_rows(lakehouse.run_movie_rating_changes(spark, root), duck(root), changes.MOVIE_RATING_CHANGES_SQL)


def test_last_changes_equal_a_rebuild(spark, sf001):
    last = lakehouse.run_movie_rating_changes(spark, sf001).groupBy("movieid").agg(F.max(F.struct("load_date", "ratings", "avg_rating")).alias("r"))
    feed = lakehouse.run_snapshot_change_feed(spark, sf001).where("table_name = 'ratings'")
    state = feed.groupBy("userid", "movieid").agg(F.max_by(F.struct("rating"), "load_date")["rating"].alias("rating"))
    rebuilt = state.groupBy("movieid").agg(F.count("rating").alias("ratings"), F.avg("rating").alias("avg_rating"))
    same(last.select("movieid", "r.ratings", F.round("r.avg_rating", 9).alias("avg_rating")), rebuilt.withColumn("avg_rating", F.round("avg_rating", 9)))


def test_a_rating_load_is_read_once(spark, tmp_path):
    t = dt.datetime(2026, 11, 2)
    schema = "userid long, movieid long, rating double, timestamp long, dms_timestamp_col timestamp"
    first = [(1, 1, 4.0, 5, t), (1, 1, 3.0, 4, t), (2, 1, None, 5, t), (2, 2, 1.0, 5, t), (None, 2, 5.0, 5, t)]
    later = [(1, 1, None, 6, t), (2, 1, 2.0, 6, t), (2, 2, 1.0, 6, t), (3, None, 5.0, 6, t), (3, 3, 5.0, 6, t), (3, 3, 5.0, 6, t)]
    found = []
    for rows in (first, later, []):
        load, computed = counted(spark.createDataFrame(rows, schema), "rating")
        changed = changes.apply_rating_load(load, f"{tmp_path}")
        found.append(sorted(tuple(r) for r in changed.select("movieid", "ratings_before", "total_before", "ratings", "total").collect()))
        assert computed.value == sum(None not in r[:2] for r in rows)
    assert found == [[(1, 0, 0.0, 1, 4.0), (2, 0, 0.0, 1, 1.0)], [(1, 1, 4.0, 1, 2.0), (3, 0, 0.0, 1, 5.0)], []]


def test_catching_up_folds_the_loads_once(spark, tmp_path):
    days = [dt.datetime(2026, 11, d) for d in (2, 3, 4)]
    rows = [(1, "old", days[0]), (1, "twin", days[0]), (None, "x", days[0]), (1, "b", days[1]), (2, "b", days[1]), (None, "y", days[1]),
            (None, "z", days[1]), (1, None, days[2]), (3, "c", days[2]), (None, "y", days[2])]
    snapshot, computed = counted(spark.createDataFrame(rows, "movieid long, title string, dms_timestamp_col timestamp"), "title")
    staged = stage_by_path(snapshot, f"{tmp_path}/table", ["movieid"])
    assert sorted(((r.movieid, r.title) for r in staged.collect()), key=str) == sorted(
        [(1, None), (1, None), (2, "b"), (3, "c"), (None, "x"), (None, "z"), (None, "y")], key=str)
    assert computed.value == len(rows)
