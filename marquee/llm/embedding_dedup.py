"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation is learned that moves the principal components close to the corners of a cube, so that
their signs make balanced binary codes which near vectors mostly share. Each code is cut into
substrings, and each substring is the key of one hash table. Vectors that meet in a table are
compared by their originals.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import stored
from marquee.llm.components import connected_components
from marquee.llm.vectors import common_size, is_usable, matrix, training_sample


def learn_rotation(sample: np.ndarray, seed: int, passes: int = 50) -> np.ndarray:
    """Principal axes of centred vectors, rotated so that their signs lose the least."""
    axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=axes.shape))[0]
    projected = sample @ axes
    for _ in range(passes):
        left, _, right = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    return axes @ turn


def substrings(vectors: np.ndarray, centre: np.ndarray, rotations: list[np.ndarray], bits: int) -> np.ndarray:
    """The table keys of each vector: its codes in pieces of ``bits`` bits."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) - centre
    signs = np.concatenate([(unit @ r > 0)[:, :r.shape[1] // bits * bits or r.shape[1]] for r in rotations], axis=1)
    parts = np.array_split(signs, max(1, signs.shape[1] // bits), axis=1)
    return np.stack([p @ (1 << np.arange(p.shape[1])) for p in parts], axis=1).astype(np.int32)


def block_pairs(tables: DataFrame, block_rows: int) -> DataFrame:
    """The rows of ``tables`` that meet another one, once for each pair of blocks they are compared in.

    ``tables`` has ``key``, ``label``, ``table`` and ``code``; equal codes of a label and table are a
    bucket, cut into blocks of about ``block_rows`` rows. ``bucket`` names a pair of blocks, ``first`` and
    ``second``, and ``block`` is the row's own. Pairs are dealt to ``cell``s of a few blocks each, as many
    as their rows need, so a large bucket makes more cells and not larger ones.
    """
    buckets = stored(tables.groupBy("table", "label", "code").agg(F.count("*").alias("rows")).where("rows > 1")
                     .withColumn("parts", F.ceil(F.col("rows") / block_rows).cast("int")), "buckets")
    dealt = buckets.agg(F.sum(F.col("rows") * F.col("parts"))).first()[0] or 0
    cells = max(1, dealt // (4 * block_rows))
    return (tables.join(buckets, ["table", "label", "code"])
            .withColumn("block", F.pmod(F.xxhash64("key", "table"), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
            .withColumn("bucket", F.xxhash64("table", "label", "code", "first", "second"))
            .select("key", "table", "block", "first", "second", "bucket", F.pmod("bucket", F.lit(cells)).alias("cell")))


def _block_links(part: pd.DataFrame, table: int, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of one bucket, or of two blocks of it, that are linked: places, link counts, local roots."""
    vectors, keys, codes = matrix(part["vector"]), part["key"].to_numpy(), np.stack(part["codes"].to_numpy())
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    first, second, block = part["first"].to_numpy(), part["second"].to_numpy(), part["block"].to_numpy()
    if first[0] != second[0]:
        linked &= block[:, None] != block[None]
    # A pair counts in the first table where it meets.
    for earlier in range(table):
        linked &= codes[:, None, earlier] != codes[None, :, earlier]
    at = np.flatnonzero(linked.any(1))
    linked = linked[np.ix_(at, at)]
    roots, before = keys[at], None
    while before is None or (roots != before).any():
        before = roots
        roots = np.minimum(roots, np.where(linked, roots[None], np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max))
    return at, linked @ part["copies"].to_numpy()[at], roots


def embedding_groups(df: DataFrame, key: str, vector: str, label: str, least: float = 0.98, sample_rows: int = 10_000,
                     rotations: int = 3, bits: int = 16, block_rows: int = 1024, seed: int = 11) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``least``, and their components.

    Returns for every row its ``key``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest key reachable) and ``kept`` (that is its own key). Only pairs that share a substring of
    a code are compared, so a few links near the limit can be missed; more ``rotations`` or shorter
    substrings find more. Rotations are learned on a sample of about ``sample_rows`` vectors. Equal
    vectors are compared once and counted as often as they occur. A bucket of more than
    ``block_rows`` vectors is compared as pairs of blocks, each a group of its own; links are counted
    where they are found and never listed. Rows whose label is null or whose vector is null, zero, not
    finite or of another length than most link with nothing. Rows that share a key are vectors of their own.
    """
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"),
                     F.col(label).alias("label"))
    usable = F.col("key").isNotNull() & F.col("label").isNotNull() & is_usable(F.col("vector"))
    size = common_size(rows.where(usable))
    # Equal vectors of a label are one node, with its smallest key as ``id`` and its number of rows.
    same = F.concat(F.hex(F.xxhash64("label", "vector")), F.lit("-"), F.hex(F.xxhash64("vector", "label")))
    named = stored(rows.withColumn("same", F.when(usable & (F.size("vector") == size), same)), "vectors")
    nodes = named.where("same IS NOT NULL").groupBy("same").agg(
        F.min("key").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("label").alias("label"))
    sample = training_sample(named.where("same IS NOT NULL"), sample_rows)
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True) if len(sample) else np.ones((1, max(1, size)))
    centre = sample.mean(0)
    turns = [learn_rotation(sample - centre, seed + i) for i in range(rotations)]

    @F.pandas_udf("array<int>")
    def codes_of(column: pd.Series) -> pd.Series:
        return pd.Series(list(substrings(matrix(column), centre, turns, bits)), dtype=object)

    coded = stored(nodes.withColumn("codes", codes_of("vector")).withColumn("key", F.monotonically_increasing_id()), "binary-codes")
    tables = coded.select("key", "label", F.posexplode("codes").alias("table", "code"))
    # Only rows that meet another one in some table carry their vectors further.
    grouped = block_pairs(tables, block_rows).join(coded, "key")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        out = []
        part = part.sort_values(["bucket", "key"], ignore_index=True)
        cuts = np.flatnonzero(np.diff(part["bucket"].to_numpy(), prepend=np.int64(part["bucket"][0]) ^ 1, append=np.int64(part["bucket"].iloc[-1]) ^ 1))
        for start, end in zip(cuts, cuts[1:]):
            if end - start > 1:
                own = part.iloc[start:end]
                at, links, roots = _block_links(own, int(own["table"].iloc[0]), least)
                if len(at):
                    out.append(pd.DataFrame({"key": own["key"].to_numpy()[at], "links": links, "root": roots}))
        return pd.concat(out) if out else pd.DataFrame({"key": [], "links": [], "root": []})

    found = stored(grouped.select("cell", "bucket", "table", "first", "second", "block", "key", "copies", "vector", "codes")
                   .groupBy("cell").applyInPandas(compare, "key long, links long, root long"), "embedding-links")
    roots = connected_components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    members = (coded.select("same", "id", "key", "copies").join(links, "key", "left").join(roots.withColumnRenamed("node", "key"), "key", "left")
               .select("same", "id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "key").alias("root")))
    groups = members.join(members.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("same", "n_links", "component_id")
    return (named.select("key", "same").join(groups, "same", "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "key").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))
