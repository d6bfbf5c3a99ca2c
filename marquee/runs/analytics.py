"""Runnable analytical queries over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.columns import lowercase_columns
from marquee.operators.upsert import dedupe_by_key
from marquee.plans import analytics
from marquee.plans.history import movie_catalog_history
from marquee.plans.recommend import movie_recommendations
from marquee.plans.similar import current_ratings, similar_movies
from marquee.runs.common import raw, raw_lower
from marquee.session import new_run_dir, path_exists
from marquee.sources.lake import preview


def run_top_rated_movies(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_rated_movies(raw_lower(spark, root, "movies"), raw_lower(spark, root, "ratings"))


def run_monthly_rating_activity(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_rating_activity(raw_lower(spark, root, "ratings"))


def run_orphan_ratings(spark: SparkSession, root: str) -> DataFrame:
    return analytics.orphan_ratings(raw_lower(spark, root, "movies"), raw_lower(spark, root, "ratings"))


def run_movies_missing_links(spark: SparkSession, root: str) -> DataFrame:
    return analytics.movies_missing_links(raw_lower(spark, root, "movies"), raw_lower(spark, root, "links"))


def run_current_movie_catalog(spark: SparkSession, root: str) -> DataFrame:
    return analytics.current_movie_catalog(
        raw_lower(spark, root, "movies"), raw_lower(spark, root, "links"), raw_lower(spark, root, "ratings"))


def run_rating_revisions(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rating_revisions(raw_lower(spark, root, "ratings"))


def run_user_rating_timeline(spark: SparkSession, root: str) -> DataFrame:
    return analytics.user_rating_timeline(raw_lower(spark, root, "ratings"))


def run_tag_usage_normalized(spark: SparkSession, root: str) -> DataFrame:
    return analytics.tag_usage_normalized(raw_lower(spark, root, "tags"))


def run_epoch_to_datetime(spark: SparkSession, root: str) -> DataFrame:
    return analytics.ratings_with_datetime(raw_lower(spark, root, "ratings"))


def run_lowercase_columns(spark: SparkSession, root: str) -> DataFrame:
    return lowercase_columns(raw(spark, root, "ratings"))


def run_dedupe_ratings_by_key(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_by_key(raw_lower(spark, root, "ratings"), ["userid", "movieid"])


def run_staged_preview(spark: SparkSession, root: str) -> DataFrame:
    return preview(raw_lower(spark, root, "movies"), 10)


def run_snapshot_load_profile(spark: SparkSession, root: str) -> DataFrame:
    tables = {name: raw_lower(spark, root, name) for name in analytics.SNAPSHOT_KEYS}
    return analytics.snapshot_load_profile(tables)


def run_ratings_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split ratings into a staging-input table and a quarantine table; read both back."""
    tagged = analytics.quarantine_reason(raw_lower(spark, root, "ratings"))
    valid, bad = split_quarantine(tagged, new_run_dir(spark, "quarantine"))
    return valid.unionByName(bad)


def split_quarantine(tagged: DataFrame, base: str) -> tuple[DataFrame, DataFrame]:
    """Write valid rows (reason NULL) and quarantined rows as two tables in one pass.

    One write partitioned by status puts the tables at ``base/status=valid``
    and ``base/status=quarantined``; the source is scanned once and nothing
    is cached.
    """
    spark = tagged.sparkSession
    status = F.when(F.col("reason").isNull(), "valid").otherwise("quarantined")
    tagged.withColumn("status", status).write.partitionBy("status").parquet(base)
    schema = tagged.schema

    def part(name: str) -> DataFrame:
        path = f"{base}/status={name}"
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    return part("valid"), part("quarantined")


def run_approx_distinct_raters_by_movie(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_raters_by_movie(raw_lower(spark, root, "ratings"))


def run_approx_rating_quantiles_by_movie(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_rating_quantiles_by_movie(raw_lower(spark, root, "ratings"))


def run_stream_metric_hourly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.stream_metric_hourly(raw(spark, root, "stream_metrics"))


def run_movie_catalog_history(spark: SparkSession, root: str) -> DataFrame:
    path = new_run_dir(spark, "history")
    movie_catalog_history(raw_lower(spark, root, "movies")).write.parquet(path)
    return spark.read.parquet(path)


def run_genre_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.genre_rating_summary(raw_lower(spark, root, "movies"), raw_lower(spark, root, "ratings"))


def run_similar_movies(spark: SparkSession, root: str) -> DataFrame:
    """The ten movies most often liked by the users who like a movie; a rating of 4.0 or more is a like."""
    path = new_run_dir(spark, "likes")
    likes = current_ratings(raw_lower(spark, root, "ratings")).where("rating >= 4.0")
    likes.select("userid", "movieid").write.parquet(path)
    return similar_movies(spark.read.parquet(path))


def run_movie_recommendations(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Ten new movies for each user and the held-out predictions; the model and its error are stored under ``path``."""
    ratings = raw_lower(spark, root, "ratings")
    return movie_recommendations(raw_lower(spark, root, "movies"), ratings, current_ratings(ratings),
                                 path or new_run_dir(spark, "taste"))


def run_stream_metric_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return analytics.stream_metric_anomalies(raw(spark, root, "stream_metrics"))


def run_tag_associations(spark: SparkSession, root: str) -> DataFrame:
    return analytics.tag_associations(raw_lower(spark, root, "tags"))
