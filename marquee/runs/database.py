"""Runnable CSV ingest jobs into an operational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.database_jobs import ingest_csv_replace_tables, ingest_csv_to_database
from marquee.runs.common import fresh_namespace, raw
from marquee.sources.database import CatalogDatabase

OPERATIONAL_TABLES = ["movies", "ratings", "tags", "links"]


def run_ingest_csv_to_database(spark: SparkSession, root: str) -> DataFrame:
    db = CatalogDatabase(spark, fresh_namespace(spark, "operational", OPERATIONAL_TABLES))
    return ingest_csv_to_database(raw(spark, root, "landing_lines"), db)


def run_ingest_csv_replace_tables(spark: SparkSession, root: str) -> DataFrame:
    db = CatalogDatabase(spark, fresh_namespace(spark, "operational", OPERATIONAL_TABLES))
    return ingest_csv_replace_tables(raw(spark, root, "landing_lines"), db)
