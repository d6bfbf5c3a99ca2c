"""Warehouse models: staging projections, rating statistics and the two marts.

Every model is a function from DataFrames to a DataFrame. Inputs carry
lower-case column names (see :func:`marquee.operators.columns.lowercase_columns`).
Aggregation always happens before a join, so a hot movie costs one
partially-aggregated row per map task instead of shuffling its ratings.

``*_SQL`` constants state the same results in DuckDB SQL over the raw tables
(source spelling of column names); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ---------------------------------------------------------------- staging


def stg_movies(movies: DataFrame) -> DataFrame:
    """Operational movies reduced to id, title and genres."""
    return movies.select("movieid", "title", "genres")


def stg_ratings(ratings: DataFrame) -> DataFrame:
    """Operational ratings with the rating time renamed, not converted."""
    return ratings.select("userid", "movieid", "rating", F.col("timestamp").alias("rating_timestamp"))


def stg_links(links: DataFrame) -> DataFrame:
    """Operational links with external ids; imdbid stays text."""
    return links.select("movieid", "imdbid", "tmdbid")


STG_MOVIES_SQL = "SELECT movieId AS movieid, title, genres FROM movies"
STG_RATINGS_SQL = (
    "SELECT userId AS userid, movieId AS movieid, rating, \"timestamp\" AS rating_timestamp FROM ratings"
)
STG_LINKS_SQL = "SELECT movieId AS movieid, imdbId AS imdbid, tmdbId AS tmdbid FROM links"

# ------------------------------------------------------------ statistics


def avg_rating_by_movie(ratings: DataFrame) -> DataFrame:
    """Unrounded mean of the non-NULL ratings per movieid (NULL is a group)."""
    return ratings.groupBy("movieid").agg(F.avg("rating").alias("avg_rating"))


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movieid: mean rounded to 2 places (half away from zero) and non-NULL count."""
    return ratings.groupBy("movieid").agg(
        F.round(F.avg("rating"), 2).alias("avg_rating"),
        F.count("rating").alias("total_ratings"),
    )


def user_profiles(ratings: DataFrame) -> DataFrame:
    """Per userid: distinct movies, all rows, rounded mean rating."""
    return ratings.groupBy("userid").agg(
        F.count_distinct("movieid").alias("unique_movies_rated"),
        F.count(F.lit(1)).alias("total_ratings"),
        F.round(F.avg("rating"), 2).alias("avg_rating"),
    )


def round_half_away_sql(total: str, n: str) -> str:
    """DuckDB SQL for a mean rounded to two places, halves away from zero, from its exact sum and count.

    A DOUBLE round() in DuckDB would round the binary value of the mean instead.
    """
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE sign({total}) * "
            f"floor((200 * abs({total}) + {n}) / (2 * {n})) / 100 END")


AVG_RATING_BY_MOVIE_SQL = "SELECT movieId AS movieid, avg(rating) AS avg_rating FROM ratings GROUP BY movieId"

MOVIE_RATING_STATS_SQL = f"""
SELECT movieId AS movieid,
       {round_half_away_sql('sum(rating)', 'count(rating)')} AS avg_rating,
       CAST(count(rating) AS BIGINT) AS total_ratings
FROM ratings GROUP BY movieId
"""

USER_PROFILES_SQL = f"""
SELECT userId AS userid,
       CAST(count(DISTINCT movieId) AS BIGINT) AS unique_movies_rated,
       CAST(count(*) AS BIGINT) AS total_ratings,
       {round_half_away_sql('sum(rating)', 'count(rating)')} AS avg_rating
FROM ratings GROUP BY userId
"""

# ------------------------------------------------------------ joins


def movie_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every movies row with its unrounded mean rating; unrated movies get NULL.

    Ratings of unknown or NULL movieids drop out. Key column first.
    """
    return movies.select("movieid", "title", "genres").join(avg_rating_by_movie(ratings), "movieid", "left")


MOVIE_RATINGS_SQL = """
SELECT m.movieId AS movieid, m.title, m.genres, a.avg_rating
FROM movies m LEFT JOIN (SELECT movieId, avg(rating) AS avg_rating FROM ratings GROUP BY movieId) a
  ON m.movieId = a.movieId
"""


def int_movie_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per movies row: title, rounded mean and non-NULL count.

    A movie without any ratings row has total_ratings NULL, not 0.
    """
    return movies.select("movieid", "title").join(movie_rating_stats(ratings), "movieid", "left")


INT_MOVIE_RATINGS_SQL = f"""
SELECT m.movieId AS movieid, m.title, s.avg_rating, s.total_ratings
FROM movies m LEFT JOIN (
  SELECT movieId, {round_half_away_sql('sum(rating)', 'count(rating)')} AS avg_rating,
         CAST(count(rating) AS BIGINT) AS total_ratings
  FROM ratings GROUP BY movieId) s ON m.movieId = s.movieId
"""


def movie_insights(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mart: movies joined again to :func:`int_movie_ratings` to add genres.

    The second join is kept on purpose: a movieid listed n times yields n*n
    rows, exactly as the model defines it.
    """
    stats = int_movie_ratings(movies, ratings).select("movieid", "avg_rating", "total_ratings")
    return movies.select("movieid", "title", "genres").join(stats, "movieid", "left")


MOVIE_INSIGHTS_SQL = f"""
WITH s AS (
  SELECT m.movieId, st.avg_rating, st.total_ratings
  FROM movies m LEFT JOIN (
    SELECT movieId, {round_half_away_sql('sum(rating)', 'count(rating)')} AS avg_rating,
           CAST(count(rating) AS BIGINT) AS total_ratings
    FROM ratings GROUP BY movieId) st ON m.movieId = st.movieId)
SELECT m.movieId AS movieid, m.title, m.genres, s.avg_rating, s.total_ratings
FROM movies m LEFT JOIN s ON m.movieId = s.movieId
"""


def user_engagement(ratings: DataFrame) -> DataFrame:
    """Mart: user profiles from the most to the fewest rating rows."""
    return user_profiles(ratings).orderBy(F.desc("total_ratings"), F.asc_nulls_last("userid"))


USER_ENGAGEMENT_SQL = USER_PROFILES_SQL
