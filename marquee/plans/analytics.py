"""Analytical queries over the raw snapshot tables.

Inputs use lower-case column names. Where a result is exact, a ``*_SQL``
constant states it in DuckDB SQL over the raw tables for the tests.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import normalize_tag
from marquee.functions.timefmt import epoch_to_datetime, utc_date, utc_hour, utc_month_of_epoch
from marquee.plans.models import round_half_away_sql
from marquee.session import checkpoint_root

VALID_RATINGS = [x / 2 for x in range(1, 11)]  # 0.5, 1.0, ..., 5.0

# ---------------------------------------------------------------- top-k


def top_rated_movies(movies: DataFrame, ratings: DataFrame, k: int = 10, min_ratings: int = 50) -> DataFrame:
    """The k best-rated movies among those with at least ``min_ratings`` ratings.

    Statistics are aggregated before the join; the ordering uses a top-k
    (TakeOrderedAndProject) instead of a global sort.
    """
    stats = (
        ratings.filter(F.col("movieid").isNotNull())
        .groupBy("movieid")
        .agg(F.count("rating").alias("total_ratings"), F.avg("rating").alias("avg_rating"))
        .filter(F.col("total_ratings") >= min_ratings)
    )
    titles = (
        movies.filter(F.col("movieid").isNotNull())
        .groupBy("movieid")
        .agg(F.max(F.struct("dms_timestamp_col", "title"))["title"].alias("title"))
    )
    order = [F.desc("avg_rating"), F.desc("total_ratings"), F.asc("movieid")]
    top = stats.join(titles, "movieid").orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "movieid", "title", "avg_rating", "total_ratings",
    )


TOP_RATED_MOVIES_SQL = """
WITH stats AS (
  SELECT movieId, CAST(count(rating) AS BIGINT) AS total_ratings, avg(rating) AS avg_rating
  FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId HAVING count(rating) >= 50),
titles AS (
  SELECT movieId, title FROM (
    SELECT movieId, title, row_number() OVER (PARTITION BY movieId
           ORDER BY dms_timestamp_col DESC, title DESC NULLS LAST) AS rn
    FROM movies WHERE movieId IS NOT NULL) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY s.avg_rating DESC, s.total_ratings DESC, s.movieId) AS INTEGER) AS rank,
       s.movieId AS movieid, t.title, s.avg_rating, s.total_ratings
FROM stats s JOIN titles t ON s.movieId = t.movieId
ORDER BY rank LIMIT 10
"""

# ---------------------------------------------------------------- activity


def monthly_rating_activity(ratings: DataFrame) -> DataFrame:
    """Rows, distinct users and movies, and mean rating per UTC calendar month.

    Ratings are grouped by month and user, then by month and movie, so that no task holds a copy of its rows for each
    of the distinct counts.
    """
    dated = ratings.withColumn("month", utc_month_of_epoch(F.col("timestamp")))
    none = F.lit(0).cast("bigint")
    users = (dated.groupBy("month", "userid").agg(F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("total"))
             .groupBy("month").agg(F.sum("n").alias("ratings"), F.count("userid").alias("users"), none.alias("movies"),
                                   F.sum("rated").alias("rated"), F.sum("total").alias("total")))
    movies = (dated.select("month", "movieid").distinct().groupBy("month")
              .agg(none.alias("ratings"), none.alias("users"), F.count("movieid").alias("movies"), none.alias("rated"), F.lit(None).cast("double").alias("total")))
    counts = [F.sum(c).alias(c) for c in ("ratings", "users", "movies")]
    return users.unionByName(movies).groupBy("month").agg(*counts, F.try_divide(F.sum("total"), F.sum("rated")).alias("avg_rating"))


MONTHLY_RATING_ACTIVITY_SQL = """
SELECT CAST(date_trunc('month', make_timestamp(CAST("timestamp" AS BIGINT) * 1000000)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS ratings, CAST(count(DISTINCT userId) AS BIGINT) AS users,
       CAST(count(DISTINCT movieId) AS BIGINT) AS movies, avg(rating) AS avg_rating
FROM ratings GROUP BY 1
"""


def orphan_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings whose movieid is missing from movies, summarised per missing id.

    The orphan ids are found first, from the distinct movie ids of ratings
    (aggregated map-side) minus those of movies. That set is small, so
    adaptive execution broadcasts it into the semi-join that picks the orphan
    ratings, and the ratings table is never shuffled by movie id.
    """
    rated = ratings.filter(F.col("movieid").isNotNull())
    orphan_ids = rated.select("movieid").distinct().join(
        movies.select("movieid").filter(F.col("movieid").isNotNull()), "movieid", "left_anti")
    orphans = rated.join(orphan_ids, "movieid", "left_semi")
    return orphans.groupBy("movieid").agg(
        F.count(F.lit(1)).alias("rating_rows"),
        F.count_distinct("userid").alias("users"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


ORPHAN_RATINGS_SQL = """
SELECT movieId AS movieid, CAST(count(*) AS BIGINT) AS rating_rows,
       CAST(count(DISTINCT userId) AS BIGINT) AS users,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM ratings r
WHERE movieId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movieId = r.movieId)
GROUP BY movieId
"""


def movies_missing_links(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Movies without a link row or without any non-NULL tmdbid."""
    ids = movies.select("movieid").filter(F.col("movieid").isNotNull()).distinct()
    link_flags = links.filter(F.col("movieid").isNotNull()).groupBy("movieid").agg(
        F.lit(True).alias("has_link"), (F.count("tmdbid") > 0).alias("has_tmdb"))
    return (
        ids.join(link_flags, "movieid", "left")
        .select("movieid", F.coalesce("has_link", F.lit(False)).alias("has_link"),
                F.coalesce("has_tmdb", F.lit(False)).alias("has_tmdb"))
        .filter(~F.col("has_tmdb"))
    )


MOVIES_MISSING_LINKS_SQL = """
SELECT m.movieId AS movieid, coalesce(l.has_link, false) AS has_link, coalesce(l.has_tmdb, false) AS has_tmdb
FROM (SELECT DISTINCT movieId FROM movies WHERE movieId IS NOT NULL) m
LEFT JOIN (SELECT movieId, true AS has_link, count(tmdbId) > 0 AS has_tmdb FROM links GROUP BY movieId) l
  ON m.movieId = l.movieId
WHERE NOT coalesce(l.has_tmdb, false)
"""


def current_movie_catalog(movies: DataFrame, links: DataFrame, ratings: DataFrame) -> DataFrame:
    """One current row per movie: latest snapshot title/genres and links, rating stats.

    The latest row is a max over (load time, values) structs: one partial
    aggregation per table, no window sort.
    """
    latest_movie = movies.filter(F.col("movieid").isNotNull()).groupBy("movieid").agg(
        F.max(F.struct("dms_timestamp_col", "title", "genres")).alias("m"))
    latest_link = links.filter(F.col("movieid").isNotNull()).groupBy("movieid").agg(
        F.max(F.struct("dms_timestamp_col", "imdbid", "tmdbid")).alias("l"))
    stats = ratings.filter(F.col("movieid").isNotNull()).groupBy("movieid").agg(
        F.round(F.avg("rating"), 2).alias("avg_rating"), F.count("rating").alias("total_ratings"))
    return (
        latest_movie.join(latest_link, "movieid", "left")
        .join(stats, "movieid", "left")
        .select(
            "movieid",
            F.col("m.title").alias("title"),
            F.col("m.genres").alias("genres"),
            F.col("l.imdbid").alias("imdbid"),
            F.col("l.tmdbid").alias("tmdbid"),
            "avg_rating",
            F.coalesce("total_ratings", F.lit(0)).cast("bigint").alias("total_ratings"),
        )
    )


CURRENT_MOVIE_CATALOG_SQL = f"""
WITH m AS (
  SELECT movieId, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY dms_timestamp_col DESC,
           title DESC NULLS LAST, genres DESC NULLS LAST) AS rn
    FROM movies WHERE movieId IS NOT NULL) WHERE rn = 1),
l AS (
  SELECT movieId, imdbId, tmdbId FROM (
    SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY dms_timestamp_col DESC,
           imdbId DESC NULLS LAST, tmdbId DESC NULLS LAST) AS rn
    FROM links WHERE movieId IS NOT NULL) WHERE rn = 1),
s AS (
  SELECT movieId, {round_half_away_sql('sum(rating)', 'count(rating)')} AS avg_rating,
         CAST(count(rating) AS BIGINT) AS total_ratings
  FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId)
SELECT m.movieId AS movieid, m.title, m.genres, l.imdbId AS imdbid, l.tmdbId AS tmdbid,
       s.avg_rating, coalesce(s.total_ratings, 0) AS total_ratings
FROM m LEFT JOIN l ON m.movieId = l.movieId LEFT JOIN s ON m.movieId = s.movieId
"""

# ------------------------------------------------------------- revisions


def rating_revisions(ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs with two or more distinct rows: first and last rating by time.

    Exact repeats are removed by a map-side partial aggregation first, so even
    a row copied into a third of the table never reaches one task whole;
    the per-pair aggregation then runs on distinct rows.
    """
    keyed = ratings.filter(F.col("userid").isNotNull() & F.col("movieid").isNotNull())
    distinct_rows = keyed.dropDuplicates()
    order = F.struct("timestamp", "rating", "dms_timestamp_col")
    return (
        distinct_rows.groupBy("userid", "movieid")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.min(order)["rating"].alias("first_rating"),
            F.max(order)["rating"].alias("last_rating"),
        )
        .filter(F.col("versions") >= 2)
    )


RATING_REVISIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId
              ORDER BY "timestamp" ASC NULLS FIRST, rating ASC NULLS FIRST, dms_timestamp_col ASC) AS first_rn,
            row_number() OVER (PARTITION BY userId, movieId
              ORDER BY "timestamp" DESC NULLS LAST, rating DESC NULLS LAST, dms_timestamp_col DESC) AS last_rn
  FROM d)
SELECT userId AS userid, movieId AS movieid, CAST(count(*) AS BIGINT) AS versions,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       max(CASE WHEN first_rn = 1 THEN rating END) AS first_rating,
       max(CASE WHEN last_rn = 1 THEN rating END) AS last_rating
FROM r GROUP BY userId, movieId HAVING count(*) >= 2
"""


def user_rating_timeline(ratings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each user's ratings in time order, with position and the previous rating.

    A window per user would sort a heavy user's rows in one task. Instead the
    rows are range-partitioned on (user, time order), so one user's rows can
    spread over many partitions, and the partition of each row is pinned with
    a reliable checkpoint. Positions are counted inside each (partition, user)
    slice; a small table with one row per slice carries, per user, the rows in
    earlier slices (the offset) and the last row before the slice (for the
    first row's previous rating and gap).
    """
    spark = ratings.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.asc_nulls_last("timestamp"), F.asc_nulls_last("movieid"), F.asc_nulls_first("rating"),
             F.asc_nulls_last("dms_timestamp_col")]
    # Identical rows are interchangeable; a per-row tiebreaker lets the range
    # split a heavy run of copies too.
    order = [*order, F.asc("tie")]
    rows = ratings.filter(F.col("userid").isNotNull()).select(
        "userid", "movieid", "timestamp", "rating", "dms_timestamp_col",
        F.monotonically_increasing_id().alias("tie"))
    ranged = (rows.repartitionByRange(n, F.asc("userid"), *order)
              .withColumn("slice", F.spark_partition_id()).checkpoint(eager=True))

    in_slice = Window.partitionBy("slice", "userid").orderBy(*order)
    local = ranged.select(
        "slice", "userid", "movieid", "timestamp", "rating",
        F.row_number().over(in_slice).alias("local_seq"),
        F.lag("rating").over(in_slice).alias("local_prev_rating"),
        F.lag("timestamp").over(in_slice).alias("local_prev_time"),
    )
    # Struct order equal to the row order: NULL flags put NULL times, movies and load times last.
    last_key = F.struct(
        F.col("timestamp").isNull(), F.col("timestamp"), F.col("movieid").isNull(), F.col("movieid"),
        F.col("rating"), F.col("dms_timestamp_col").isNull(), F.col("dms_timestamp_col"), F.col("tie"))
    slices = ranged.groupBy("slice", "userid").agg(F.count(F.lit(1)).alias("n"), F.max(last_key).alias("last"))
    before = Window.partitionBy("userid").orderBy("slice")
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        "slice", "userid",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
        F.lag("last").over(before).alias("prev_last"),
    )
    first = F.col("local_seq") == 1
    prev_rating = F.when(first, F.col("prev_last.rating")).otherwise(F.col("local_prev_rating"))
    prev_time = F.when(first, F.col("prev_last.timestamp")).otherwise(F.col("local_prev_time"))
    return local.join(slices, ["slice", "userid"]).select(
        "userid", "movieid", "timestamp", "rating",
        (F.col("local_seq") + F.col("offset")).cast("bigint").alias("seq"),
        prev_rating.alias("prev_rating"),
        F.floor((F.col("timestamp") - prev_time) / 86400).cast("bigint").alias("days_since_prev"),
    )


USER_RATING_TIMELINE_SQL = """
SELECT userId AS userid, movieId AS movieid, "timestamp", rating,
       row_number() OVER w AS seq, lag(rating) OVER w AS prev_rating,
       CAST(floor(("timestamp" - lag("timestamp") OVER w) / 86400) AS BIGINT) AS days_since_prev
FROM ratings WHERE userId IS NOT NULL
WINDOW w AS (PARTITION BY userId ORDER BY "timestamp" NULLS LAST, movieId NULLS LAST, rating NULLS FIRST,
             dms_timestamp_col NULLS LAST)
"""

# ------------------------------------------------------------------ tags


def tag_usage_normalized(tags: DataFrame) -> DataFrame:
    """How widely each tag is used once case and spacing are ignored.

    Only the distinct spellings go through the (Python) normaliser; the rows
    are then joined back to them and aggregated per normal form.
    """
    spellings = tags.select("tag").filter(F.col("tag").isNotNull()).distinct()
    normal = spellings.withColumn("norm", normalize_tag(F.col("tag"))).filter(F.col("norm") != "")
    return (
        tags.join(normal, "tag")
        .groupBy(F.col("norm").alias("tag"))
        .agg(
            F.count(F.lit(1)).alias("uses"),
            F.count_distinct("userid").alias("users"),
            F.count_distinct("movieid").alias("movies"),
            F.count_distinct(tags["tag"]).alias("spellings"),
        )
    )


TAG_USAGE_NORMALIZED_SQL = """
WITH n AS (
  SELECT *, lower(trim(regexp_replace(nfc_normalize(tag), '\\s+', ' ', 'g'))) AS norm FROM tags
  WHERE tag IS NOT NULL)
SELECT norm AS tag, CAST(count(*) AS BIGINT) AS uses, CAST(count(DISTINCT userId) AS BIGINT) AS users,
       CAST(count(DISTINCT movieId) AS BIGINT) AS movies, CAST(count(DISTINCT n.tag) AS BIGINT) AS spellings
FROM n WHERE norm <> '' GROUP BY norm
"""

# --------------------------------------------------------------- per row


def ratings_with_datetime(ratings: DataFrame) -> DataFrame:
    """Each rating's epoch-seconds time as 'yyyy-MM-dd HH:mm:ss' text in UTC."""
    return ratings.select("userid", "movieid", "timestamp",
                          epoch_to_datetime(F.col("timestamp")).alias("rating_datetime"))


EPOCH_TO_DATETIME_SQL = """
SELECT userId AS userid, movieId AS movieid, "timestamp",
       strftime(make_timestamp(CAST("timestamp" AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS rating_datetime
FROM ratings
"""

LOWERCASE_COLUMNS_SQL = """
SELECT userId AS userid, movieId AS movieid, rating, "timestamp", dms_timestamp_col FROM ratings
"""


def quarantine_reason(ratings: DataFrame) -> DataFrame:
    """Every ratings row with the first reason it cannot be staged, NULL when valid."""
    reason = (
        F.when(F.col("userid").isNull(), "null_user")
        .when(F.col("movieid").isNull(), "null_movie")
        .when(F.col("rating").isNull(), "null_rating")
        .when(~F.col("rating").isin(VALID_RATINGS), "bad_rating")
    )
    return ratings.withColumn("reason", reason)


RATINGS_QUARANTINE_SQL = """
SELECT userId AS userid, movieId AS movieid, rating, "timestamp", dms_timestamp_col,
       CASE WHEN userId IS NULL THEN 'null_user' WHEN movieId IS NULL THEN 'null_movie'
            WHEN rating IS NULL THEN 'null_rating'
            WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating' END AS reason
FROM ratings
"""

# --------------------------------------------------------- load profile

SNAPSHOT_KEYS = {
    "movies": ["movieid"],
    "ratings": ["userid", "movieid"],
    "tags": ["userid", "movieid"],
    "links": ["movieid"],
}


def snapshot_load_profile(tables: dict[str, DataFrame], keys: dict[str, list[str]] = SNAPSHOT_KEYS) -> DataFrame:
    """Rows, distinct keys, exact repeats and NULL-key rows per table and load day.

    Equal rows are folded first, then the rows of a key, then the keys of a load, so every row is held once.
    """
    parts = []
    for name, df in tables.items():
        key_cols = keys[name]
        any_null = F.lit(False)
        for k in key_cols:
            any_null = any_null | F.col(k).isNull()
        load_date = utc_date(F.col("dms_timestamp_col")).alias("load_date")
        parts.append(
            df.groupBy(load_date, *df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .groupBy("load_date", *key_cols).agg(F.sum("copies").alias("key_rows"), F.count(F.lit(1)).alias("key_versions"))
            .groupBy("load_date")
            .agg(
                F.sum("key_rows").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_keys"),
                (F.sum("key_rows") - F.sum("key_versions")).alias("repeated_rows"),
                F.sum(F.when(any_null, F.col("key_rows")).otherwise(0)).alias("null_key_rows"),
            )
            .select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _profile_sql(name: str, keys: list[str], cols: str) -> str:
    k = ", ".join(keys)
    nulls = " OR ".join(f"{c} IS NULL" for c in keys)
    return f"""
SELECT '{name}' AS table_name, CAST(dms_timestamp_col AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT ({k},)) AS BIGINT) AS distinct_keys,
       CAST(count(*) - count(DISTINCT ({cols},)) AS BIGINT) AS repeated_rows,
       CAST(count_if({nulls}) AS BIGINT) AS null_key_rows
FROM {name} GROUP BY 2"""


SNAPSHOT_LOAD_PROFILE_SQL = " UNION ALL ".join([
    _profile_sql("movies", ["movieId"], "movieId, title, genres, dms_timestamp_col"),
    _profile_sql("ratings", ["userId", "movieId"], "userId, movieId, rating, \"timestamp\", dms_timestamp_col"),
    _profile_sql("tags", ["userId", "movieId"], "userId, movieId, tag, \"timestamp\", dms_timestamp_col"),
    _profile_sql("links", ["movieId"], "movieId, imdbId, tmdbId, dms_timestamp_col"),
])

# ---------------------------------------------------------- approximate


def approx_distinct_raters_by_movie(ratings: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct raters per movie.

    One HyperLogLog sketch of ``2**sketch_bits`` registers per movie is merged
    map-side, so a hot movie costs one sketch per task. Small sketches hold
    the hashes themselves, which makes small counts exact.
    """
    return (ratings.filter(F.col("movieid").isNotNull()).groupBy("movieid")
            .agg(F.hll_sketch_agg("userid", sketch_bits).alias("sketch"))
            .select("movieid", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("bigint").alias("raters")))


def approx_rating_quantiles_by_movie(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile rating per movie.

    percentile_approx keeps a mergeable quantile summary per movie; its rank
    error is at most n / accuracy.
    """
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (
        ratings.filter(F.col("movieid").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movieid")
        .agg(q.alias("q"))
        .select("movieid", F.col("q")[0].alias("median_rating"), F.col("q")[1].alias("p90_rating"))
    )

# --------------------------------------------------------- stream health


def stream_metric_hourly(metrics: DataFrame) -> DataFrame:
    """Hourly datapoints, sum and peak per stream and metric; exact repeats count once."""
    return (
        metrics.dropDuplicates()
        .groupBy("stream", "metric", utc_hour(F.col("ts")).alias("hour"))
        .agg(
            F.count_distinct(F.floor(F.unix_seconds("ts") / 60)).alias("datapoints"),
            F.sum("value").alias("total"),
            F.max("value").alias("peak"),
        )
        .withColumn("missing_minutes", (F.lit(60) - F.col("datapoints")).cast("bigint"))
    )


STREAM_METRIC_HOURLY_SQL = """
SELECT stream, metric, date_trunc('hour', ts) AS hour, CAST(count(DISTINCT date_trunc('minute', ts)) AS BIGINT) AS datapoints,
       CAST(sum(value) AS BIGINT) AS total, max(value) AS peak,
       CAST(60 - count(DISTINCT date_trunc('minute', ts)) AS BIGINT) AS missing_minutes
FROM (SELECT DISTINCT * FROM stream_metrics) GROUP BY 1, 2, 3
"""



def stream_metric_anomalies(metrics: DataFrame, times_spread: float = 8.0, least: float = 8.0) -> DataFrame:
    """Datapoints far from the usual value of their series in the same hour of the week.

    The baseline is the median of that hour of the week, and the spread is the median distance of the series'
    datapoints from their baselines, so peaks that recur every week are usual, and a few wild values move neither.
    """
    series = ["stream", "metric"]
    hour = F.pmod(F.floor(F.unix_seconds("ts") / 3600), F.lit(168)).alias("hour")
    points = metrics.distinct().select(*series, "ts", "value", hour)
    usual = points.groupBy(*series, "hour").agg(F.median("value").alias("baseline"))
    placed = points.join(usual, [*series, "hour"]).withColumn("distance", F.abs(F.col("value") - F.col("baseline")))
    spreads = placed.groupBy(*series).agg(F.median("distance").alias("spread"))
    unusual = (F.col("distance") > times_spread * F.col("spread")) & (F.col("distance") > least)
    return placed.join(spreads, series).where(unusual).select(*series, "ts", "value", "baseline", "spread")


STREAM_METRIC_ANOMALIES_SQL = """
WITH points AS (SELECT DISTINCT stream, metric, ts, value FROM stream_metrics),
placed AS (
  SELECT *, median(value) OVER (PARTITION BY stream, metric, dayofweek(ts), hour(ts)) AS baseline FROM points),
spreads AS (SELECT stream, metric, median(abs(value - baseline)) AS spread FROM placed GROUP BY ALL)
SELECT stream, metric, ts, value, baseline, spread FROM placed JOIN spreads USING (stream, metric)
WHERE abs(value - baseline) > 8 * spread AND abs(value - baseline) > 8
"""

# ------------------------------------------------------------------ tags


def tag_associations(tags: DataFrame, least_movies: int = 10, least_share: float = 0.05) -> DataFrame:
    """Tags that often describe the same movies: for each tag of a frequent set, how well the others predict it.

    Tags are compared in their normal form. A set is frequent if at least ``least_movies`` movies and
    ``least_share`` of all tagged movies have all of its tags, from any users.
    """
    spelt = tags.where("movieid IS NOT NULL AND tag IS NOT NULL").select("movieid", "tag").distinct()
    forms = spelt.select("tag").distinct().withColumn("form", normalize_tag(F.col("tag"))).where("form <> ''")
    baskets = spelt.join(forms, "tag").groupBy("movieid").agg(F.collect_set("form").alias("items")).persist()
    try:
        total = baskets.count()
        least = max(least_movies, math.ceil(least_share * total))
        schema = "tag string, others array<string>, movies bigint, support double, confidence double, lift double"
        if total < least:
            return tags.sparkSession.createDataFrame([], schema)
        # A little below the limit, as the miner rounds it; the exact one follows.
        found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(baskets).freqItemsets
        sets = found.where(F.col("freq") >= least).select(F.array_sort("items").alias("items"), "freq").persist()
        sets.count()
    finally:
        baskets.unpersist()
    rules = sets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("tag")).withColumn("others", F.array_remove("items", F.col("tag")))
    other = sets.select(F.col("items").alias("others"), F.col("freq").alias("other_movies"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("tag"), F.col("freq").alias("tag_movies"))
    confidence = F.col("freq") / F.col("other_movies")
    return rules.join(other, "others").join(single, "tag").select(
        "tag", "others", F.col("freq").alias("movies"), (F.col("freq") / total).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("tag_movies") / total)).alias("lift"))

# ---------------------------------------------------------------- genres


def genre_rating_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movies, non-NULL ratings and mean rating per genre of the current catalogue.

    A movie's genres come from its latest snapshot row (ties: greatest title,
    then genres); the '|'-separated list is split and empty names dropped.
    Ratings are summed per movie before the genre explode, so the explode
    multiplies movies, not ratings.
    """
    current = movies.filter(F.col("movieid").isNotNull()).groupBy("movieid").agg(
        F.max(F.struct("dms_timestamp_col", "title", "genres"))["genres"].alias("genres"))
    movie_genres = current.select("movieid", F.explode(F.split("genres", r"\|")).alias("genre")).filter(
        F.col("genre") != "").distinct()
    per_movie = ratings.filter(F.col("movieid").isNotNull()).groupBy("movieid").agg(
        F.sum("rating").alias("total"), F.count("rating").alias("n"))
    return (movie_genres.join(per_movie, "movieid", "left")
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("movies"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("ratings"),
                 (F.sum("total") / F.sum("n")).alias("avg_rating")))


GENRE_RATING_SUMMARY_SQL = """
WITH current AS (
  SELECT movieId, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY dms_timestamp_col DESC,
           title DESC NULLS LAST, genres DESC NULLS LAST) AS rn
    FROM movies WHERE movieId IS NOT NULL) WHERE rn = 1),
mg AS (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM current),
pm AS (SELECT movieId, sum(rating) AS total, count(rating) AS n FROM ratings WHERE movieId IS NOT NULL GROUP BY 1)
SELECT genre, CAST(count(*) AS BIGINT) AS movies, CAST(coalesce(sum(n), 0) AS BIGINT) AS ratings,
       sum(total) / sum(n) AS avg_rating
FROM mg LEFT JOIN pm ON mg.movieId = pm.movieId WHERE genre <> '' GROUP BY genre
"""
