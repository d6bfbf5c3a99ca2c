"""Token counts of the documents in flat token files that have no index.

A file is a row of fixed-width token ids in which each document is closed by one separator id. Files
are read in blocks; numpy finds the separators of a block, and a running count and maximum over the
blocks of a file number the documents and join those that span several blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import stored


def open_path(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    local = re.match(r"(?:file:)?/+(?=[^/])", path)
    if local:
        return pafs.LocalFileSystem(), "/" + path[local.end():]
    return pafs.FileSystem.from_uri(path)


def count_document_tokens(spark: SparkSession, path: str, separator: int, dtype: str = "<u2",
                          block_tokens: int = 1 << 22) -> DataFrame:
    """Every document of the token files under ``path``: ``file``, ``document``, ``start``, ``n_tokens``.

    ``document`` counts from 0 in its file, and ``start`` is the place of its first token there. The
    separator isn't counted. Two separators in a row close an empty document; tokens behind the last
    separator are a document with ``closed`` false. Empty files have no documents. A trailing partial
    token is an error.
    """
    width = np.dtype(dtype).itemsize
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select(F.col("path").alias("file"), (F.col("length") / width).alias("tokens")).where("tokens > 0"))
    blocks = files.select("file", "tokens", F.explode(F.sequence(
        F.lit(0), F.ceil(F.col("tokens") / block_tokens) - 1)).alias("block"))

    def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for file, tokens, block in part.itertuples(index=False):
                if tokens % 1:
                    raise ValueError(f"{file} doesn't hold whole tokens of {width} bytes")
                system, own = open_path(file)
                first = block * block_tokens
                size = int(min(block_tokens, tokens - first))
                with system.open_input_file(own) as data:
                    ids = np.frombuffer(data.read_at(size * width, first * width), dtype)
                at = np.flatnonzero(ids == separator) + first
                last = first + size == tokens and (not len(at) or at[-1] != tokens - 1)
                yield pd.DataFrame({"file": [file], "block": [block], "ends": [at], "open_end": [int(tokens) if last else None]}).astype({"open_end": "Int64"})

    # Tasks take whole blocks, so the work is dealt by block and not by file.
    found = stored(blocks.repartition("file", "block").mapInPandas(
        scan, "file string, block long, ends array<long>, open_end long"), "separators")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    edges = found.select("file", "block", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    edges = edges.select("file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
                         F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("begun"))
    ends = F.when(F.col("open_end").isNull(), F.col("ends")).otherwise(F.array_append("ends", F.col("open_end")))
    starts = F.concat(F.array("begun"), F.transform("ends", lambda e: e + 1))
    return (found.join(edges, ["file", "block"])
            .select("file", "documents", "open_end", F.posexplode(F.arrays_zip(starts.alias("start"), ends.alias("end"))).alias("i", "d"))
            .where("d.end IS NOT NULL")
            .select("file", (F.col("documents") + F.col("i")).alias("document"), F.col("d.start").alias("start"),
                    (F.col("d.end") - F.col("d.start")).alias("n_tokens"),
                    (~F.col("d.end").eqNullSafe(F.col("open_end"))).alias("closed")))
