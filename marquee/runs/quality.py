"""Runnable data-quality checks over raw and curated tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import quality as q
from marquee.plans.curated import curated_movie_ratings, curated_user_tags
from marquee.plans.history import check_history, publish_load_checks
from marquee.plans.lakehouse import load_days
from marquee.runs.common import raw
from marquee.session import checkpoint_root, new_run_dir

RAW_COLUMNS = {
    "movies": ["movieId", "title", "genres"],
    "ratings": ["userId", "movieId", "rating", "timestamp"],
    "tags": ["userId", "movieId", "tag", "timestamp"],
    "links": ["movieId", "imdbId", "tmdbId"],
}


def run_movie_ratings_suite(spark: SparkSession, root: str) -> DataFrame:
    table = curated_movie_ratings(raw(spark, root, "movies"), raw(spark, root, "ratings"))
    return q.validate_suite(table, "movie_ratings", q.MOVIE_RATINGS_SUITE)


def run_user_tags_suite(spark: SparkSession, root: str) -> DataFrame:
    return q.validate_suite(curated_user_tags(raw(spark, root, "tags")), "user_tags", q.USER_TAGS_SUITE)


def run_curated_quality_validation(spark: SparkSession, root: str) -> DataFrame:
    return q.curated_suites(curated_movie_ratings(raw(spark, root, "movies"), raw(spark, root, "ratings")),
                            curated_user_tags(raw(spark, root, "tags")))


def run_raw_columns_check(spark: SparkSession, root: str) -> DataFrame:
    out = None
    for name, cols in RAW_COLUMNS.items():
        part = q.validate_suite(raw(spark, root, name), "raw", [q.expect_columns(cols, label=name)])
        out = part if out is None else out.unionByName(part)
    return out


def run_movie_id_unique_check(spark: SparkSession, root: str) -> DataFrame:
    return q.validate_suite(raw(spark, root, "movies"), "raw", [q.expect_unique("movieId")])


def run_rating_not_null_check(spark: SparkSession, root: str) -> DataFrame:
    checks = [q.expect_not_null(c) for c in ("userId", "movieId", "rating")]
    return q.validate_suite(raw(spark, root, "ratings"), "raw", checks)


def run_rating_range_check(spark: SparkSession, root: str) -> DataFrame:
    return q.validate_suite(raw(spark, root, "ratings"), "raw", [q.expect_between("rating", 0.5, 5.0)])


def run_quality_report_publish(spark: SparkSession, root: str, run_id: str | None = None,
                               stage: str = "curated", results_path: str | None = None) -> DataFrame:
    """Append this run's curated check results to the one results table and summarise each suite."""
    results = run_curated_quality_validation(spark, root)
    path = results_path or f"{checkpoint_root(spark)}/marquee/quality/results"
    return q.publish_results(results, path, run_id or uuid.uuid4().hex, stage)


def run_curated_quality_history(spark: SparkSession, root: str, results_path: str | None = None) -> DataFrame:
    """Validate the curated tables as of every snapshot load; all results, with the change since the load before."""
    tables = {name: raw(spark, root, name) for name in ("movies", "ratings", "tags")}
    path = results_path or new_run_dir(spark, "quality-history")
    for day in sorted({day for table in tables.values() for day in load_days(table)}):
        publish_load_checks(tables, day, path)
    return check_history(spark, path)
