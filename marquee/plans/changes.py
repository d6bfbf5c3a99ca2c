"""What each snapshot load changed: a feed of all tables, and the movies' mean ratings kept up to date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.timefmt import utc_date
from marquee.operators.buckets import matching_buckets, merge_buckets
from marquee.operators.columns import lowercase_columns
from marquee.plans.lakehouse import LOAD_COLUMN, STAGED_KEYS, load_days, load_rows
from marquee.session import path_exists
from marquee.sources.lake import stored_once

FEED_VALUES = {"userid": "bigint", "movieid": "bigint", "timestamp": "bigint", "rating": "double", "tag": "string", "title": "string",
               "genres": "string", "imdbid": "string", "tmdbid": "bigint"}


def table_changes(snapshot: DataFrame, name: str) -> DataFrame:
    """The keys that each load of a snapshot table inserted or updated, with all their new values.

    A load's version of a key is its latest row, then the greatest. Loads that lack a key leave it unchanged.
    Versions are found before keys are compared across loads, so a key has no more rows there than loads.
    """
    keys = STAGED_KEYS[name]
    rows = lowercase_columns(snapshot).dropna(subset=keys)
    values = [c for c in FEED_VALUES if c in rows.columns and c not in keys]
    version = F.max(F.struct(LOAD_COLUMN, *values)).alias("v")
    versions = rows.groupBy(*keys, utc_date(F.col(LOAD_COLUMN)).alias("load_date")).agg(version).select(
        *keys, "load_date", F.struct(*[F.col(f"v.{c}") for c in values]).alias("new"))
    loads = Window.partitionBy(*keys).orderBy("load_date")
    compared = versions.withColumn("old", F.lag("new").over(loads)).withColumn("first", F.row_number().over(loads) == 1)
    changed = compared.where(F.col("first") | ~F.col("new").eqNullSafe(F.col("old"))).select("*", "new.*")
    return changed.select("load_date", F.lit(name).alias("table_name"), F.when(F.col("first"), "insert").otherwise("update").alias("op"), *[
        (F.col(c) if c in keys or c in values else F.lit(None)).cast(kind).alias(c) for c, kind in FEED_VALUES.items()])


def snapshot_change_feed(snapshots: dict[str, DataFrame], path: str) -> DataFrame:
    """Store the changes of all tables at ``path``, a folder for each load, and return them.

    Applying the feed load by load gives the latest version of every key.
    """
    feed = reduce(DataFrame.unionByName, [table_changes(df, name) for name, df in snapshots.items()])
    feed.write.mode("overwrite").partitionBy("load_date").parquet(path)
    return feed.sparkSession.read.schema(feed.schema).parquet(path).select(*feed.columns)


def apply_rating_load(load: DataFrame, base: str) -> DataFrame:
    """Bring the movies' figures up to date with one load of ratings; return the movies that it changed.

    ``{base}/pairs`` holds each user's present rating of a movie and ``{base}/movies`` the number and total of each
    movie. A changed rating takes its old value out of the total, so only the buckets of the load's own pairs and
    movies are read. The load is reduced to its pairs once, and their effect on the movies is found once; both are
    stored for the steps that need them. The changes are stored before the state: a run that failed can be started
    over from the load.
    """
    spark = load.sparkSession
    pair, number = ["userid", "movieid"], F.count("rating")
    rated = load.dropna(subset=pair).groupBy(*pair).agg(F.max(F.struct(LOAD_COLUMN, "timestamp", "rating"))["rating"].alias("rating"))
    paths = {name: f"{base}/{name}" for name in ("pairs", "movies", "changes")}

    def present(source: DataFrame, name: str, keys: list[str]) -> DataFrame:
        return matching_buckets(source, paths[name], keys) if path_exists(spark, paths[name]) else source.limit(0)

    with stored_once(rated) as new:
        old = present(new, "pairs", pair).select(*pair, F.col("rating").alias("old"), F.lit(True).alias("known"))
        compared = new.join(old, pair, "left").where(F.col("known").isNull() | ~F.col("rating").eqNullSafe(F.col("old")))
        shifted = compared.groupBy("movieid").agg((number - F.count("old")).alias("ratings"),
                                                  (F.coalesce(F.sum("rating"), F.lit(0.0)) - F.coalesce(F.sum("old"), F.lit(0.0))).alias("total"))
        with stored_once(shifted) as shifts:
            before = present(shifts, "movies", ["movieid"]).select("movieid", F.col("ratings").alias("ratings_before"), F.col("total").alias("total_before"))
            counts, totals = F.coalesce("ratings_before", F.lit(0)), F.coalesce("total_before", F.lit(0.0))
            changes = shifts.join(before, "movieid", "left").select(
                "movieid", counts.alias("ratings_before"), totals.alias("total_before"), (counts + F.col("ratings")).alias("ratings"), (totals + F.col("total")).alias("total"))
            changes.write.mode("overwrite").parquet(paths["changes"])
        changes = spark.read.schema(changes.schema).parquet(paths["changes"])
        merge_buckets(new, paths["pairs"], pair, dedupe=False)
    merge_buckets(changes.select("movieid", "ratings", "total"), paths["movies"], ["movieid"], dedupe=False)
    return changes


def movie_rating_changes(ratings: DataFrame, base: str) -> DataFrame:
    """Each load's effect on the mean rating of the movies it changed, loads applied oldest first.

    A later rating replaces the pair's earlier one, also when it is NULL.
    """
    ratings = lowercase_columns(ratings)
    log = f"{base}/log"
    schema = "movieid bigint, ratings_before bigint, avg_before double, ratings bigint, avg_rating double, load_date date"
    for day in load_days(ratings):
        changed = apply_rating_load(load_rows(ratings, day), base)
        mean = [F.when(F.col(n) > 0, F.col(t) / F.col(n)).alias(a) for t, n, a in (("total_before", "ratings_before", "avg_before"), ("total", "ratings", "avg_rating"))]
        changed.select("movieid", "ratings_before", mean[0], "ratings", mean[1]).write.mode("overwrite").parquet(f"{log}/load_date={day}")
    spark = ratings.sparkSession
    stored = spark.read.schema(schema).parquet(log) if path_exists(spark, log) else spark.createDataFrame([], schema)
    return stored.select("load_date", "movieid", "ratings_before", "avg_before", "ratings", "avg_rating")


_FEED_PART_SQL = """
SELECT CAST(load_date AS DATE) AS load_date, '{name}' AS table_name, CASE WHEN n = 1 THEN 'insert' ELSE 'update' END AS op, {columns}
FROM (SELECT *, row_number() OVER w AS n, lag(v) OVER w AS old FROM (
        SELECT {keys}, date_trunc('day', dms_timestamp_col) AS load_date,
               first({{{values}}} ORDER BY dms_timestamp_col DESC, {order}) AS v
        FROM {name} WHERE {present} GROUP BY ALL)
      WINDOW w AS (PARTITION BY {keys} ORDER BY load_date))
WHERE n = 1 OR v IS DISTINCT FROM old
"""


def _feed_part(name: str, columns: list[str]) -> str:
    keys = STAGED_KEYS[name]
    values = [c for c in FEED_VALUES if c in columns and c not in keys]
    return _FEED_PART_SQL.format(
        name=name, keys=", ".join(keys), values=", ".join(f"'{c}': {c}" for c in values), order=", ".join(f"{c} DESC NULLS LAST" for c in values),
        present=" AND ".join(f"{k} IS NOT NULL" for k in keys),
        columns=", ".join((c if c in keys else f"v.{c}" if c in values else f"CAST(NULL AS {kind.replace('string', 'varchar')})") + f" AS {c}"
                          for c, kind in FEED_VALUES.items()))


SNAPSHOT_CHANGE_FEED_SQL = " UNION ALL ".join([
    _feed_part("movies", ["movieid", "title", "genres"]), _feed_part("ratings", ["userid", "movieid", "timestamp", "rating"]),
    _feed_part("tags", ["userid", "movieid", "timestamp", "tag"]), _feed_part("links", ["movieid", "imdbid", "tmdbid"])])

MOVIE_RATING_CHANGES_SQL = """
WITH versions AS (
  SELECT userid, movieid, CAST(date_trunc('day', dms_timestamp_col) AS DATE) AS load_date,
         first({'r': rating} ORDER BY dms_timestamp_col DESC, timestamp DESC NULLS LAST, rating DESC NULLS LAST).r AS rating
  FROM ratings WHERE userid IS NOT NULL AND movieid IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT *, lag(rating) OVER w AS old, row_number() OVER w AS n FROM versions WINDOW w AS (PARTITION BY userid, movieid ORDER BY load_date)),
shifts AS (
  SELECT movieid, load_date, count(rating) - count(old) AS n, coalesce(sum(rating), 0) - coalesce(sum(old), 0) AS total
  FROM steps WHERE n = 1 OR rating IS DISTINCT FROM old GROUP BY ALL),
sums AS (
  SELECT movieid, load_date, CAST(sum(n) OVER w AS BIGINT) AS ratings, sum(total) OVER w AS total, n, total AS shift
  FROM shifts WINDOW w AS (PARTITION BY movieid ORDER BY load_date))
SELECT load_date, movieid AS movieid, CAST(ratings - n AS BIGINT) AS ratings_before, CASE WHEN ratings > n THEN (total - shift) / (ratings - n) END AS avg_before,
       ratings, CASE WHEN ratings > 0 THEN total / ratings END AS avg_rating
FROM sums
"""
