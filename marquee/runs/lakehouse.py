"""Runnable staging, curation and whole lakehouse runs over a folder of raw tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.timefmt import utc_date
from marquee.plans import changes
from marquee.plans import lakehouse as lh
from marquee.plans.curated import curated_movie_ratings, curated_user_tags, write_curated
from marquee.plans.erasure import erase_users, rebuild_curated
from marquee.runs.common import fresh_namespace, raw, raw_lower
from marquee.session import new_run_dir
from marquee.sources.lake import path_table_scan


def _stage_path(spark: SparkSession, root: str, table: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'staged')}/{table}"
    return lh.stage_by_path(raw(spark, root, table), path, lh.STAGED_KEYS[table])


def _stage_catalog(spark: SparkSession, root: str, table: str) -> DataFrame:
    namespace = fresh_namespace(spark, "staged", [table])
    return lh.stage_by_catalog(raw(spark, root, table), f"{namespace}.{table}", lh.STAGED_KEYS[table])


def run_staged_movies_upsert(spark: SparkSession, root: str) -> DataFrame:
    return _stage_path(spark, root, "movies")


def run_staged_ratings_upsert(spark: SparkSession, root: str) -> DataFrame:
    return _stage_path(spark, root, "ratings")


def run_staged_tags_upsert(spark: SparkSession, root: str) -> DataFrame:
    return _stage_path(spark, root, "tags")


def run_staged_links_upsert(spark: SparkSession, root: str) -> DataFrame:
    return _stage_path(spark, root, "links")


def run_staged_movies_catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    return _stage_catalog(spark, root, "movies")


def run_staged_ratings_catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    return _stage_catalog(spark, root, "ratings")


def run_staged_tags_catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    return _stage_catalog(spark, root, "tags")


def run_staged_links_catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    return _stage_catalog(spark, root, "links")


def run_curated_movie_ratings_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild movie_ratings from the staged movies and ratings path tables."""
    out = f"{new_run_dir(spark, 'curated')}/movie_ratings"
    staged_movies = path_table_scan(spark, f"{root.rstrip('/')}/movies.parquet")
    staged_ratings = path_table_scan(spark, f"{root.rstrip('/')}/ratings.parquet")
    write_curated(curated_movie_ratings(staged_movies, staged_ratings), out, True)
    return spark.read.parquet(out)


def run_curated_user_tags_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild user_tags from the staged tags path table."""
    out = f"{new_run_dir(spark, 'curated')}/user_tags"
    write_curated(curated_user_tags(path_table_scan(spark, f"{root.rstrip('/')}/tags.parquet")), out, True)
    return spark.read.parquet(out)


def _snapshots(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: raw(spark, root, name) for name in lh.STAGED_KEYS}


STAGED_COLUMNS = {
    "userid": "bigint", "movieid": "bigint", "title": "string", "genres": "string", "rating": "double", "tag": "string",
    "timestamp": "bigint", "imdbid": "string", "tmdbid": "bigint", lh.LOAD_COLUMN: "timestamp",
}


def run_lakehouse_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Stage all loads but the newest, then merge that one alone; all staged rows with their table's name."""
    snapshots = _snapshots(spark, root)
    days = sorted({day for table in snapshots.values() for day in lh.load_days(table)})
    base = f"{new_run_dir(spark, 'lakehouse')}/staged"
    for name, table in snapshots.items():
        earlier = table.where(utc_date(F.col(lh.LOAD_COLUMN)) < F.lit(days[-1])) if days else table
        lh.stage_by_path(earlier, f"{base}/{name}", lh.STAGED_KEYS[name])
    staged = lh.merge_newest_load(snapshots, base, days[-1]) if days else snapshots
    return reduce(DataFrame.unionByName, [
        table.select(F.lit(name).alias("table_name"), *[
            (F.col(c) if c in table.columns else F.lit(None)).cast(kind).alias(c) for c, kind in STAGED_COLUMNS.items()])
        for name, table in staged.items()])


def run_lakehouse_path_run(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "lakehouse")
    return lh.lakehouse_path_run(_snapshots(spark, root), f"{base}/staged", f"{base}/curated",
                                 f"{base}/quality_results", uuid.uuid4().hex)


def run_lakehouse_catalog_run(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "lakehouse")
    staged_ns = fresh_namespace(spark, "staged", list(lh.STAGED_KEYS))
    curated_ns = fresh_namespace(spark, "curated", ["movie_ratings", "user_tags"])
    return lh.lakehouse_catalog_run(_snapshots(spark, root), staged_ns, curated_ns,
                                    f"{base}/quality_results", uuid.uuid4().hex)


def run_snapshot_change_feed(spark: SparkSession, root: str) -> DataFrame:
    return changes.snapshot_change_feed(_snapshots(spark, root), f"{new_run_dir(spark, 'changes')}/feed")


def run_movie_rating_changes(spark: SparkSession, root: str) -> DataFrame:
    return changes.movie_rating_changes(raw(spark, root, "ratings"), new_run_dir(spark, "changes"))


ERASED_USERS = [1, 2, 3]


def run_user_data_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Erase three users from staged tables that hold the raw tables' rows."""
    base = new_run_dir(spark, "lakehouse")
    staged, curated = f"{base}/staged", f"{base}/curated"
    for name in ("movies", "ratings", "tags"):
        raw_lower(spark, root, name).write.parquet(f"{staged}/{name}")
    rebuild_curated(spark, staged, curated)
    return erase_users(spark, ERASED_USERS, staged, curated)
