"""Column-name operators."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every top-level column name, keeping order and values.

    Two names that become equal would silently merge in later name lookups,
    so that is an error.
    """
    lowered = [c.lower() for c in df.columns]
    clashes = sorted(name for name, n in Counter(lowered).items() if n > 1)
    if clashes:
        raise ValueError(f"column names collide after lower-casing: {clashes}")
    if lowered == df.columns:
        return df
    return df.toDF(*lowered)


def require_columns(df: DataFrame, columns: list[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; frame has {df.columns}")
