"""The two curated tables and the jobs that rebuild them from staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.columns import lowercase_columns
from marquee.plans.models import movie_ratings
from marquee.sources.lake import insert_overwrite, path_table_overwrite

LOAD_COLUMN = "dms_timestamp_col"


def _staged(df: DataFrame) -> DataFrame:
    df = lowercase_columns(df)
    return df.drop(LOAD_COLUMN) if LOAD_COLUMN in df.columns else df


def curated_movie_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """movie_ratings: every staged movie with its unrounded mean rating."""
    return movie_ratings(_staged(movies), _staged(ratings))


def curated_user_tags(tags: DataFrame) -> DataFrame:
    """user_tags: how many times each user used each exact tag text (NULL is a value)."""
    return _staged(tags).groupBy("userid", "tag").agg(F.count(F.lit(1)).alias("tag_count"))


CURATED_USER_TAGS_SQL = """
SELECT userId AS userid, tag, CAST(count(*) AS BIGINT) AS tag_count FROM tags GROUP BY userId, tag
"""


def write_curated(df: DataFrame, target: str, by_path: bool, fmt: str = "parquet") -> None:
    """Replace a curated table: overwrite a path, or INSERT OVERWRITE a catalog table."""
    if by_path:
        path_table_overwrite(df, target, fmt)
    else:
        insert_overwrite(df, target)
