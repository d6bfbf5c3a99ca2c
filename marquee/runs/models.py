"""Runnable warehouse models over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import models
from marquee.runs.common import raw_lower, session_namespace
from marquee.sources.lake import materialize_model


def _stored(df: DataFrame, name: str) -> DataFrame:
    session_namespace(df.sparkSession, name.split(".")[0])
    return materialize_model(df, name, "table")


def run_stg_movies(spark: SparkSession, root: str) -> DataFrame:
    return _stored(models.stg_movies(raw_lower(spark, root, "movies")), "warehouse.stg_movies")


def run_stg_ratings(spark: SparkSession, root: str) -> DataFrame:
    return _stored(models.stg_ratings(raw_lower(spark, root, "ratings")), "warehouse.stg_ratings")


def run_stg_links(spark: SparkSession, root: str) -> DataFrame:
    return _stored(models.stg_links(raw_lower(spark, root, "links")), "warehouse.stg_links")


def run_avg_rating_by_movie(spark: SparkSession, root: str) -> DataFrame:
    return models.avg_rating_by_movie(raw_lower(spark, root, "ratings"))


def run_movie_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return models.movie_rating_stats(raw_lower(spark, root, "ratings"))


def run_movie_ratings(spark: SparkSession, root: str) -> DataFrame:
    return models.movie_ratings(raw_lower(spark, root, "movies", False), raw_lower(spark, root, "ratings", False))


def run_int_movie_ratings(spark: SparkSession, root: str) -> DataFrame:
    return models.int_movie_ratings(raw_lower(spark, root, "movies"), raw_lower(spark, root, "ratings"))


def run_movie_insights(spark: SparkSession, root: str) -> DataFrame:
    df = models.movie_insights(raw_lower(spark, root, "movies"), raw_lower(spark, root, "ratings"))
    return _stored(df, "warehouse.analytics_movie_insights")


def run_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    return models.user_profiles(raw_lower(spark, root, "ratings"))


def run_user_engagement(spark: SparkSession, root: str) -> DataFrame:
    """The stored mart, read back in its total_ratings order."""
    stored = _stored(models.user_engagement(raw_lower(spark, root, "ratings")), "warehouse.analytics_user_engagement")
    return stored.orderBy(F.desc("total_ratings"), F.asc_nulls_last("userid"))
