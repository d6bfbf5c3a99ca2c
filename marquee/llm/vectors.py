"""Checks and packing of embedding columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector of doubles can be compared: not null, empty or zero, and finite throughout."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(df: DataFrame, key: str, vector: str, *more: Column) -> DataFrame:
    """``key``, ``vector`` as doubles, and the columns ``more``, for keyed vectors that can be compared."""
    doubles = F.col(vector).cast("array<double>")
    return (df.select(F.col(key).cast("long").alias("key"), doubles.alias("vector"), *more)
            .where(F.col("key").isNotNull() & is_usable(F.col("vector"))))


def common_size(df: DataFrame) -> int:
    """The most frequent length of ``vector``, the smaller one on a tie; 0 for an empty table."""
    row = df.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return row["size"] if row else 0


def training_sample(df: DataFrame, rows: int) -> np.ndarray:
    """About ``rows`` vectors of a stored table. They are chosen by their places, so repeated rows are as rare as they are in the table."""
    share = min(1.0, rows / max(1, df.count()))
    place = F.xxhash64("key", F.monotonically_increasing_id())
    chosen = df.select("vector", F.pmod(place, F.lit(1 << 30)).alias("draw")).where(F.col("draw") < int(share * (1 << 30))).select("vector")
    return matrix(chosen.toPandas()["vector"])


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 1))
