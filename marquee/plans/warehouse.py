"""The warehouse build: seven models in dependency order.

Staging models and marts are stored as tables and rebuilt on each run; the
two intermediate models are ephemeral (inlined into the marts that read
them). Operational tables are read by three-part name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.columns import lowercase_columns
from marquee.plans import models
from marquee.sources.lake import ensure_namespace, materialize_model


def warehouse_build(spark: SparkSession, source: str, target_namespace: str) -> dict[str, DataFrame]:
    """Build the models from ``<source>.movies|ratings|links`` into ``target_namespace``.

    ``source`` is a catalog and schema prefix such as ``spark_catalog.public``.
    Returns every model by name; stored ones are read back from their tables.
    """
    ensure_namespace(spark, target_namespace)

    def op(table: str) -> DataFrame:
        return lowercase_columns(spark.table(f"{source}.{table}"))

    def store(df: DataFrame, name: str) -> DataFrame:
        return materialize_model(df, f"{target_namespace}.{name}", "table")

    built: dict[str, DataFrame] = {}
    built["stg_movies"] = store(models.stg_movies(op("movies")), "stg_movies")
    built["stg_ratings"] = store(models.stg_ratings(op("ratings")), "stg_ratings")
    built["stg_links"] = store(models.stg_links(op("links")), "stg_links")
    ratings = built["stg_ratings"].withColumnRenamed("rating_timestamp", "timestamp")
    built["int_movie_ratings"] = materialize_model(
        models.int_movie_ratings(built["stg_movies"], ratings), "int_movie_ratings", "ephemeral")
    built["int_user_profiles"] = materialize_model(models.user_profiles(ratings), "int_user_profiles", "ephemeral")
    stats = built["int_movie_ratings"].select("movieid", "avg_rating", "total_ratings")
    insights = built["stg_movies"].join(stats, "movieid", "left")
    built["analytics_movie_insights"] = store(insights, "analytics_movie_insights")
    engagement = built["int_user_profiles"].orderBy(F.desc("total_ratings"), F.asc_nulls_last("userid"))
    built["analytics_user_engagement"] = store(engagement, "analytics_user_engagement")
    return built
