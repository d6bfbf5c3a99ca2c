"""Erasing all data of users who asked for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.curated import curated_movie_ratings, curated_user_tags, write_curated
from marquee.sources.lake import overwrite_from_self


def rebuild_curated(spark: SparkSession, staged_root: str, curated_root: str) -> None:
    """Replace both curated tables from the staged ones."""
    staged = {name: spark.read.parquet(f"{staged_root}/{name}") for name in ("movies", "ratings", "tags")}
    write_curated(curated_movie_ratings(staged["movies"], staged["ratings"]), f"{curated_root}/movie_ratings", True)
    write_curated(curated_user_tags(staged["tags"]), f"{curated_root}/user_tags", True)


def erase_users(spark: SparkSession, users: list[int], staged_root: str, curated_root: str) -> DataFrame:
    """Remove every row of ``users`` from staged ratings and tags, then rebuild the curated tables.

    The tables' files are replaced, so none still holds an erased row. All other rows stay as they are. Returns the
    rows of each table before and after, and how many were erased. Erasing the same users again erases nothing.
    """
    paths = {"ratings": f"{staged_root}/ratings", "tags": f"{staged_root}/tags",
             "movie_ratings": f"{curated_root}/movie_ratings", "user_tags": f"{curated_root}/user_tags"}
    before = {name: spark.read.parquet(path).count() for name, path in paths.items()}
    for name in ("ratings", "tags"):
        table = spark.read.parquet(paths[name])
        overwrite_from_self(table.where(~F.coalesce(F.col("userid").isin(users), F.lit(False))), paths[name])
    rebuild_curated(spark, staged_root, curated_root)
    after = {name: spark.read.parquet(path).count() for name, path in paths.items()}
    return spark.createDataFrame([(name, before[name], before[name] - after[name], after[name]) for name in paths],
                                 "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint")


USER_DATA_ERASURE_SQL = """
WITH tables AS (
  SELECT 'ratings' AS table_name, count(*) AS rows_before, count_if(userid IN (1, 2, 3)) AS rows_erased FROM ratings
  UNION ALL SELECT 'tags', count(*), count_if(userid IN (1, 2, 3)) FROM tags
  UNION ALL SELECT 'movie_ratings', count(*), 0 FROM movies
  UNION ALL SELECT 'user_tags', count(*), count_if(userid IN (1, 2, 3)) FROM (SELECT DISTINCT userid, tag FROM tags))
SELECT table_name, rows_before, CAST(rows_erased AS BIGINT) AS rows_erased, CAST(rows_before - rows_erased AS BIGINT) AS rows_after FROM tables
"""
