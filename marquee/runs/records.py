"""Runnable price-tick, record-encoding and ad-hoc SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import ticks
from marquee.functions.records import encode_records, result_rows_json
from marquee.plans.curated import curated_movie_ratings, curated_user_tags
from marquee.plans.sql import GENRE_LEADERS_SQL, answer_in_time, answer_requests, run_sql
from marquee.runs.common import fresh_namespace, raw, raw_lower
from marquee.session import new_run_dir
from marquee.sources.lake import materialize_model

LAKE_TABLES = ["movies", "ratings", "tags", "links"]


def run_normalize_ticks(spark: SparkSession, root: str) -> DataFrame:
    return ticks.normalize_ticks(raw(spark, root, "price_responses"))


def run_tick_rejects(spark: SparkSession, root: str) -> DataFrame:
    return ticks.tick_rejects(raw(spark, root, "price_responses"))


def run_price_ohlc_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return ticks.price_ohlc_by_hour(raw(spark, root, "price_responses"))


def run_encode_records(spark: SparkSession, root: str) -> DataFrame:
    return encode_records(raw(spark, root, "movies"), key="movieId")


def run_sql_result_json(spark: SparkSession, root: str) -> DataFrame:
    return result_rows_json(raw_lower(spark, root, "movies"))


def register_lake_views(spark: SparkSession, root: str) -> None:
    """Expose the lake tables (lower-case names) as session views for ad-hoc SQL."""
    for name in LAKE_TABLES:
        raw_lower(spark, root, name).createOrReplaceTempView(name)


def run_sql_query_json(spark: SparkSession, root: str) -> DataFrame:
    """The rows of a sample question as JSON objects, each with the answer's row count and column names."""
    register_lake_views(spark, root)
    answer = run_sql(spark, GENRE_LEADERS_SQL)
    return result_rows_json(answer).select(
        "row_json", F.lit(answer.count()).cast("bigint").alias("row_count"),
        F.array(*[F.lit(c) for c in answer.columns]).alias("column_names"))


def build_curated(spark: SparkSession, root: str) -> str:
    """Build both curated tables in a namespace that has none yet; return its name."""
    curated = fresh_namespace(spark, "curated", ["movie_ratings", "user_tags"])
    materialize_model(curated_movie_ratings(raw(spark, root, "movies"), raw(spark, root, "ratings")), f"{curated}.movie_ratings")
    materialize_model(curated_user_tags(raw(spark, root, "tags")), f"{curated}.user_tags")
    return curated


def run_sql_request_answers(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Build the curated tables and answer six requests over them, of which three can't succeed.

    Each answer's rows are JSON lines in a folder of ``path`` named for the request.
    """
    curated = build_curated(spark, root)
    requests = {
        1: {"catalog": "lake", "query": f"SELECT * FROM {curated}.movie_ratings"},
        2: {"catalog": "lake", "query": f"SELECT tag, sum(tag_count) AS uses FROM {curated}.user_tags GROUP BY tag"},
        3: {"catalog": "lake", "query": f"SELECT title FROM {curated}.movie_ratings WHERE 1 = 0"},
        4: {"catalog": "lake", "query": f"SELECT * FROM {curated}.absent"},
        5: {"catalog": "lake"},
        6: {"catalog": "nowhere", "query": "SELECT 1"},
    }
    answers = answer_requests(spark, requests, {"lake": "spark_catalog"}, path or new_run_dir(spark, "answers"))
    return answers.drop("data_location")


def run_sql_request_time_limits(spark: SparkSession, root: str) -> DataFrame:
    """Answer three requests over the curated tables side by side; the second combines all tags six times and is stopped."""
    curated = build_curated(spark, root)
    sides = "abcdef"
    total = " + ".join(f"{s}.tag_count" for s in sides)
    requests = {
        1: f"SELECT tag, sum(tag_count) AS uses FROM {curated}.user_tags GROUP BY tag",
        2: f"SELECT max({total}) AS most FROM {', '.join(f'{curated}.user_tags {s}' for s in sides)}",
        3: f"SELECT * FROM {curated}.movie_ratings",
    }
    return answer_in_time(spark, requests, {2: 10})
