"""Compression of vectors to short codes, with codebooks learned by ball k-means.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry of its
codebook. An entry and the parts assigned to it form a ball. Only entries within twice the ball's radius
can take parts from it. Parts nearer to their entry than half the way to the next one are its stable core
and are not compared at all; the others lie in rings, which tell how many of the nearest entries they
have to be compared with. All of it is done in whole numbers, so every run gives the same codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import stored
from marquee.llm.vectors import common_size
from marquee.session import delete_own_path, new_run_dir

#: Components are cut off here, so that squared distances are exact in double precision.
LARGEST = 1 << 20


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries; doubles hold them exactly."""
    return (points**2).sum(1)[:, None] + (entries**2).sum(1) - 2 * points @ entries.T


class Balls:
    """The entries of one codebook with their neighbours, nearest first."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(np.float64)
        between = distances(self.entries, self.entries)
        self.order = np.argsort(between, axis=1, kind="stable")
        self.between = np.take_along_axis(between, self.order, axis=1)

    def nearest(self, points: np.ndarray, home: np.ndarray | None) -> np.ndarray:
        """The nearest entry of each point, the first one on a tie; ``home`` is the entry it had before."""
        if home is None:
            return distances(points, self.entries).argmin(1)
        own = ((points - self.entries[home]) ** 2).sum(1)
        out, order = home.copy(), np.argsort(home, kind="stable")
        cuts = np.flatnonzero(np.diff(home[order], prepend=-1, append=-1))
        for start, end in zip(cuts, cuts[1:]):
            ball = order[start:end]
            entry = home[ball[0]]
            # Another entry can only be as near if it lies within twice the distance to the own one.
            neighbours = self.order[entry, :np.searchsorted(self.between[entry], 4 * own[ball].max(), "right")]
            reach = np.searchsorted(self.between[entry], 4 * own[ball], "right")
            outer, rings = ball[reach > 1], np.ceil(np.log2(reach[reach > 1])).astype(int)
            for ring in np.unique(rings):
                members, near = outer[rings == ring], np.sort(neighbours[:1 << ring])
                out[members] = near[distances(points[members], self.entries[near]).argmin(1)]
        return out


def rows_of(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A column of arrays of one length as a matrix."""
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def cut(vectors: np.ndarray, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    return np.split(vectors, np.cumsum([c.shape[1] for c in codebooks])[:-1], axis=1)


def assigned(rows: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``rows`` with the nearest entry of each part as ``codes``, found from those they have, and the ``error``."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        balls = [Balls(c) for c in codebooks]
        for batch in batches:
            if batch.num_rows:
                points = cut(rows_of(batch, "vector").astype(np.float64), codebooks)
                home = rows_of(batch, "codes").T if "codes" in batch.schema.names else [None] * len(points)
                codes = [b.nearest(p, h) for b, p, h in zip(balls, points, home)]
                error = sum(((p - b.entries[c]) ** 2).sum(1) for b, p, c in zip(balls, points, codes))
                flat = pa.array(np.stack(codes, axis=1).astype(np.int32).ravel())
                lists = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * len(codes), flat)
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), lists, pa.array(error.astype(np.int64))],
                                                 [*names, "codes", "error"])

    plain = rows.drop("codes", "error")
    names, schema = plain.columns, ", ".join(f"{name} {kind}" for name, kind in plain.dtypes)
    return rows.mapInArrow(assign, f"{schema}, codes array<int>, error long")


def moved(rows: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with each entry at the mean of its parts, rounded down; entries without parts stay."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(c), c.shape[1] + 1), np.int64) for c in codebooks]
        for batch in batches:
            if batch.num_rows:
                for total, points, codes in zip(sums, cut(rows_of(batch, "vector"), codebooks), rows_of(batch, "codes").T):
                    np.add.at(total, codes, np.pad(points.astype(np.int64), ((0, 0), (0, 1)), constant_values=1))
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([p for p, s in enumerate(sums) for _ in s], pa.int32()), "entry": pa.array([e for s in sums for e in range(len(s))], pa.int32()),
            "sums": pa.array([row.tolist() for s in sums for row in s], pa.list_(pa.int64()))})

    totals = (rows.mapInArrow(add, "part int, entry int, sums array<long>").select("part", "entry", F.posexplode("sums").alias("place", "n"))
              .groupBy("part", "entry", "place").agg(F.sum("n").alias("n")))
    sums = [np.zeros((len(c), c.shape[1] + 1), np.int64) for c in codebooks]
    for r in totals.collect():
        sums[r["part"]][r["entry"], r["place"]] = r["n"]
    return [np.where(s[:, -1:] > 0, s[:, :-1] // np.maximum(s[:, -1:], 1), c) for s, c in zip(sums, codebooks)]


def compress_vectors(df: DataFrame, key: str, vector: str, label: str, parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: int = 1024) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebooks: a matrix of whole numbers for each part, one row per entry.

    Returns ``key``, ``label``, ``codes`` (the entry of each part) and ``error`` (the squared distance between
    vector and entries). Components are first rounded down to whole units of 1/``scale``. The codebooks start
    from the vectors with the smallest keys and move ``rounds`` times. Vectors that are null, empty or not
    finite, or of another length than most, have no code and are left out, as are rows without a key.
    Rows that repeat a key are coded each. Components are cut off at 2**20 units.
    """
    spark = df.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(finite & (F.size("vector") > 0) & F.col("key").isNotNull())
    size = common_size(rows)
    whole = F.transform("vector", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale))).cast("int"))
    coded = stored(rows.where(F.size("vector") == size).select("key", "label", whole.alias("vector")), "vectors")
    first = coded.orderBy("key", "vector").limit(entries).select("vector").collect()
    codebooks = np.array_split(np.array([r["vector"] for r in first], np.int64).reshape(len(first), size), parts, axis=1)
    if not first:
        return coded.select(F.col("key").alias(key), F.col("label").alias(label), F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), codebooks
    before = None
    for turn in range(rounds + 1):
        path, found = new_run_dir(spark, "vector-codes"), assigned(coded, codebooks)
        found.write.parquet(path)
        coded = spark.read.schema(found.schema).parquet(path)
        if before:
            delete_own_path(spark, before)
        before = path
        if turn < rounds:
            codebooks = moved(coded, codebooks)
    return coded.select(F.col("key").alias(key), F.col("label").alias(label), "codes", "error"), codebooks
