"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.session import new_run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder on the shared storage and read it back.

    Later steps start from the files, so a lost executor costs only the tasks it was running, and
    columns that depend on row order or partitioning stay fixed.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, after telling its session to hand Python a few megabytes at a time, as texts can be long."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20)
    return df


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the corpus folder ``root``."""
    return in_small_batches(spark.read.parquet(f"{root}/{name}.parquet"))
