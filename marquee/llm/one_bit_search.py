"""Nearest neighbours by randomly rotated one-bit codes.

Each vector is centred, rotated and reduced to the signs of its components, with two correction
scalars: its distance from the centre, and how well the signs point along it. They give an unbiased
estimate of any inner product and a bound on its error, so a search reads the original vectors only
where the bound leaves a chance. A query is cut into a few planes of bits, so that its product with a code
is a matter of counting the bits that both have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import stored
from marquee.llm.vectors import common_size, matrix, training_sample, usable_vectors


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def one_bit_codes(df: DataFrame, centre: np.ndarray) -> DataFrame:
    """The index: every row with its packed signs ``code``, ``norm`` and ``align``."""
    turn = rotation(len(centre))

    def encode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                turned = (matrix(part["vector"]) - centre) @ turn
                norm = np.linalg.norm(turned, axis=1)
                align = np.abs(turned).sum(1) / np.maximum(norm, 1e-300) / np.sqrt(len(centre))
                yield part.assign(code=[c.tobytes() for c in np.packbits(turned > 0, axis=1)], norm=norm, align=np.maximum(align, 1e-9))

    return df.mapInPandas(encode, "row long, key long, vector array<double>, asked boolean, code binary, norm double, align double")


def words_of(bits: np.ndarray) -> np.ndarray:
    """Rows of packed bits as 64-bit words."""
    return np.ascontiguousarray(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8)))).view(np.uint64)


def bit_products(codes: np.ndarray, queries: np.ndarray, planes: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """The product of every sign vector with every query, from packed bits alone, and how far each query's can be off.

    ``codes`` are 64-bit words. Each query component is rounded to one of ``2**planes`` levels.
    """
    low, high = queries.min(1, keepdims=True), queries.max(1, keepdims=True)
    step = np.maximum(high - low, 1e-300) / ((1 << planes) - 1)
    levels = np.rint((queries - low) / step).astype(np.int64)
    ones = np.bitwise_count(codes).sum(1, dtype=np.int64)
    hits = np.zeros((len(codes), len(queries)), np.int64)
    for plane in range(planes):
        bits = words_of(np.packbits((levels >> plane & 1).astype(bool), axis=1))
        for word in range(codes.shape[1]):
            hits += np.bitwise_count(codes[:, word, None] & bits[None, :, word]).astype(np.int64) << plane
    # Signs are 2 * bit - 1, and a component is low + step * level.
    rounded = low + step * levels
    return 2 * (ones[:, None] * low.T + hits * step.T) - rounded.sum(1), np.abs(queries - rounded).sum(1)


def search_block(rows: pd.DataFrame, queries: pd.DataFrame, centre: np.ndarray, k: int, width: float) -> pd.DataFrame:
    """The ``k`` nearest rows of a block to each query, in exact order among those within the bounds."""
    size, keys, vectors = len(centre), rows["key"].to_numpy(), matrix(rows["vector"])
    codes = words_of(np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1))
    norm, align = rows["norm"].to_numpy()[:, None], rows["align"].to_numpy()[:, None]
    turned = (matrix(queries["vector"]) - centre) @ rotation(size)
    reach = np.linalg.norm(turned, axis=1)
    products, rounding = bit_products(codes, turned)
    inner = norm * products / np.sqrt(size) / align
    error = norm * (reach * width * np.sqrt(np.maximum(0, 1 - align**2) / max(1, size - 1)) + rounding / np.sqrt(size)) / align
    squared = norm**2 + reach**2 - 2 * inner
    out = []
    for j, (query, key, vector) in enumerate(zip(queries["row"], queries["key"], queries["vector"])):
        own = rows["row"].to_numpy() == query
        estimate, least = np.where(own, np.inf, squared[:, j]), np.where(own, np.inf, squared[:, j] - 2 * error[:, j])
        count = min(k, len(keys) - int(own.sum()))
        if not count:
            continue
        # Exact distances of the best estimates bound the distance that a better row must beat.
        best = np.argpartition(estimate, count - 1)[:count]
        limit = ((vectors[best] - vector) ** 2).sum(1).max()
        near = np.union1d(best, np.flatnonzero(least <= limit))
        exact = np.sqrt(((vectors[near] - vector) ** 2).sum(1))
        order = np.lexsort((keys[near], exact))[:count]
        out.append(pd.DataFrame({"query": query, "query_id": key, "vec_id": keys[near[order]], "score": exact[order]}))
    return pd.concat(out) if out else pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(df: DataFrame, key: str, vector: str, is_query: Column, k: int = 10, sample_rows: int = 10_000,
                       width: float = 1.9, block_rows: int = 4096, block_queries: int = 1024) -> DataFrame:
    """The ``k`` nearest rows by Euclidean distance to every row that meets the condition ``is_query``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact distance; ties go to
    the smaller key. All rows are indexed and all queries meet all codes, in blocks of ``block_rows``
    by ``block_queries``; only the centre comes from a sample of about ``sample_rows`` vectors. A
    larger ``width`` of the error bound reads more vectors and misses fewer neighbours; at 1.9 the
    bound holds for about 94 of 100 estimates. A row is no neighbour of itself. Rows that repeat a key are
    neighbours and queries of their own, each with its ranks from 1. Vectors that are
    null, zero, not finite, or of another length than most take no part.
    """
    usable = usable_vectors(df, key, vector, is_query.alias("asked"))
    size = common_size(usable)
    if not size:
        return usable.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = stored(usable.where(F.size("vector") == size).select(F.monotonically_increasing_id().alias("row"), "key", "vector", "asked"), "usable-vectors")
    sample = training_sample(usable, sample_rows)
    centre = sample.mean(0) if len(sample) else np.zeros(size)
    index = stored(one_bit_codes(usable, centre), "one-bit-codes")
    # Stored apart, so that both sides of the search have columns of their own.
    queries = stored(index.where("asked").select("row", "key", "vector"), "queries")
    rows_in, queries_in = (-(-max(1, d.count()) // n) for d, n in ((index, block_rows), (queries, block_queries)))

    def blocks(part: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return (part.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asked):
            return pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []})
        return search_block(rows, asked, centre, k, width)

    found = (blocks(index, "r", rows_in, "q", queries_in).groupBy("r", "q")
             .cogroup(blocks(queries, "q", queries_in, "r", rows_in).groupBy("r", "q"))
             .applyInPandas(search, "query long, query_id long, vec_id long, score double"))
    order = Window.partitionBy("query").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
