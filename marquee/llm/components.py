"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import stored


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``root``.

    ``links`` has columns ``a`` and ``b`` of one sortable type; direction, repeats, self-links and nulls don't
    matter. Nodes without a link to another node are not returned.

    Every pass hangs each node's larger neighbours, then its smaller ones, under the smallest node
    around it, until each component is a star. The number of links never grows, minima are combined
    before the shuffle, and the number of passes is logarithmic, also for long chains. Each pass
    ends in a table on shared storage.
    """
    stars = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components")
    before, now = None, _checksum(stars)
    while now != before and now[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stored(smaller.unionByName(low.withColumnRenamed("low", "b")).distinct(), "components")
        before, now = now, _checksum(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
