"""Shared pieces of the runnable jobs: raw inputs and catalog namespaces."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.columns import lowercase_columns
from marquee.session import checkpoint_root, use_small_parts, use_utc
from marquee.sources.lake import ensure_namespace, read_raw

LOAD_COLUMN = "dms_timestamp_col"


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw snapshot table with its source column names."""
    use_utc(spark)
    use_small_parts(spark)
    return read_raw(spark, root, name)


def raw_lower(spark: SparkSession, root: str, name: str, keep_load_time: bool = True) -> DataFrame:
    """A raw snapshot table with lower-cased names, optionally without the load-time column."""
    df = lowercase_columns(raw(spark, root, name))
    if not keep_load_time and LOAD_COLUMN in df.columns:
        df = df.drop(LOAD_COLUMN)
    return df


def session_namespace(spark: SparkSession, namespace: str) -> str:
    """Create ``namespace`` if missing, under the shared root for this application."""
    if not spark.catalog.databaseExists(namespace):
        app = spark.sparkContext.applicationId
        ensure_namespace(spark, namespace, f"{checkpoint_root(spark)}/marquee/catalog/{app}/{namespace}.db")
    return namespace


def fresh_namespace(spark: SparkSession, base: str, tables: list[str]) -> str:
    """``base`` when none of ``tables`` exist there yet, else a new unique namespace.

    Jobs whose result is "the table after this run" start from empty tables.
    """
    if not any(spark.catalog.tableExists(f"{base}.{t}") for t in tables):
        return session_namespace(spark, base)
    return session_namespace(spark, f"{base}_{uuid.uuid4().hex[:8]}")
