"""Near-duplicate documents by SimHash fingerprints.

Candidate pairs come from an inverted index on the bytes of the fingerprints and their positions.
Fingerprints that differ in at most three bits differ in at most three of eight bytes, so they
share at least five. Postings of single bytes would hold a 256th of all documents each, so the
index is keyed by three bytes at a time: any five of the eight positions include three of the
first four or three of the last four, and these eight triples find every pair.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import in_small_batches, stored
from marquee.llm.components import connected_components

BYTES = 8
TRIPLES = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]


def simhash(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included; zero without words.

    A-Z count as lower case, and words end at ASCII white space. A text with fewer words than a
    shingle is one shingle. A bit is set if it is set in over half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    sums = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        part = words[start:start + (1 << 16) + shingle_words - 1]
        rows = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), 42) for r in rows], ">u8")
        sums += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * sums > count).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of each text as a long."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs ``a``, ``b`` of distinct ``fingerprint`` values that differ in at most ``max_bits`` bits (up to 3).

    A pair can come more than once.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index finds all pairs only up to 3 differing bits")

    def byte(value: Column, i: int) -> Column:
        return F.shiftrightunsigned(value, 8 * i).bitwiseAND(255)

    own = F.col("fingerprint")
    keys = [F.lit(k << 24) + byte(own, a) * 65536 + byte(own, b) * 256 + byte(own, c) for k, (a, b, c) in enumerate(TRIPLES)]
    postings = prints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
    left, right = postings.alias("l"), postings.alias("r")
    differing = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    shared = reduce(add, [(byte(differing, i) == 0).cast("int") for i in range(BYTES)])
    return (left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.fingerprint") < F.col("r.fingerprint"))
                      & (shared >= BYTES - max_bits) & (F.bit_count(differing) <= max_bits))
            .select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b")))


def simhash_groups(docs: DataFrame, key: str, text: str, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The near-duplicate group of every document: ``key``, ``fingerprint`` (long), ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; ``component_id`` is
    the smallest key reachable. Equal fingerprints are one node of the graph, so thousands of copies
    make no pairs. Texts that are null or without words share fingerprint zero and are linked like
    others. A null key names no group but links like others, and rows that repeat a key stay as they are.
    """
    prints = stored(in_small_batches(docs).select(F.col(key).alias("key"), fingerprint(F.col(text), shingle_words).alias("fingerprint")), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    roots = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = linked.groupBy("root").agg(F.min("key").alias("component_id"))
    groups = linked.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint", "left").select(F.col("key").alias(key), "fingerprint", "component_id")
