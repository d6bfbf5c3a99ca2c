"""What changed from one snapshot load to the next: catalogue versions and check results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from marquee.functions.timefmt import utc_date
from marquee.operators.quality import RESULT_SCHEMA, curated_suites
from marquee.plans.curated import LOAD_COLUMN, curated_movie_ratings, curated_user_tags


def movie_catalog_history(movies: DataFrame) -> DataFrame:
    """Every version of each movie's title and genres, with the span in which it was valid.

    A load is a UTC day of the load time; of a movie's rows in one load the latest counts. It starts a
    version when it is the movie's first or differs from the load before. A movie that a load lacks
    stays as it was. Rows are folded per movie and load before the sort, so repeats cost nothing.
    """
    latest = F.max(F.struct(LOAD_COLUMN, "title", "genres")).alias("r")
    loads = (movies.where("movieid IS NOT NULL").groupBy("movieid", utc_date(F.col(LOAD_COLUMN)).alias("load")).agg(latest)
             .select("movieid", "r.title", "r.genres", F.col("r")[LOAD_COLUMN].alias("valid_from")))
    in_order = Window.partitionBy("movieid").orderBy("valid_from")
    content = F.struct("title", "genres")
    versions = loads.withColumn("same", content.eqNullSafe(F.lag(content).over(in_order))).where("NOT same")
    return (versions.withColumn("valid_to", F.lead("valid_from").over(in_order))
            .select("movieid", F.row_number().over(in_order).alias("version"), "title", "genres", "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def publish_load_checks(tables: dict[str, DataFrame], day: dt.date, results_path: str) -> None:
    """Validate the curated tables as of the load of ``day``; its results replace earlier ones of that day."""
    known = {name: table.where(utc_date(F.col(LOAD_COLUMN)) <= F.lit(day)) for name, table in tables.items()}
    results = curated_suites(curated_movie_ratings(known["movies"], known["ratings"]), curated_user_tags(known["tags"]))
    (results.withColumn("run_date", F.lit(day)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(results_path))


def check_history(spark: SparkSession, results_path: str) -> DataFrame:
    """All published check results, with the change of the unexpected rows since the run before."""
    results = spark.read.schema(StructType([*RESULT_SCHEMA.fields, StructField("run_date", DateType())])).parquet(results_path)
    runs = Window.partitionBy("suite", "check_name", "column_name").orderBy("run_date")
    return results.select("run_date", *RESULT_SCHEMA.fieldNames(),
                          (F.col("unexpected_count") - F.lag("unexpected_count").over(runs)).alias("change"))


MOVIE_CATALOG_HISTORY_SQL = """
WITH loads AS (
  SELECT movieId AS movieid, title, genres, dms_timestamp_col AS valid_from,
         row_number() OVER (PARTITION BY movieId, date_trunc('day', dms_timestamp_col)
                            ORDER BY dms_timestamp_col DESC, title DESC NULLS LAST, genres DESC NULLS LAST) AS rn
  FROM movies WHERE movieId IS NOT NULL),
compared AS (
  SELECT *, row_number() OVER w AS n, lag(title) OVER w AS old_title, lag(genres) OVER w AS old_genres
  FROM loads WHERE rn = 1 WINDOW w AS (PARTITION BY movieid ORDER BY valid_from)),
versions AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY movieid ORDER BY valid_from) AS valid_to FROM compared
  WHERE n = 1 OR title IS DISTINCT FROM old_title OR genres IS DISTINCT FROM old_genres)
SELECT movieid, row_number() OVER (PARTITION BY movieid ORDER BY valid_from) AS version, title, genres, valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM versions
"""
