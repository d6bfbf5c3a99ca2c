"""Sharding along a Hilbert curve through metadata columns.

Rows that are close in several columns at once get close places on the curve, so each shard covers
a small box of values, and a filter on any of the columns can skip most files by their statistics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marquee.llm.common import stored


def rows_before(placed: DataFrame, rows: Column) -> DataFrame:
    """For each ``_part`` of a sorted table: the ``rows`` in the parts ``_before`` it, and in all, ``_rows``."""
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return placed.groupBy("_part").agg(rows.alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy()).alias("_rows"))


def string_cuts(df: DataFrame, name: str, levels: int) -> list[str]:
    """The values at the quantiles of a column, in the order of its whole values as strings."""
    counts = stored(df.select(F.col(name).cast("string").alias("_value")).dropna().groupBy("_value").agg(F.count("*").alias("_n"))
                    .repartitionByRange("_value").withColumn("_part", F.spark_partition_id()), "values")
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy("_part").orderBy("_value"))
    placed = counts.join(rows_before(counts, F.sum("_n")), "_part").withColumn("_upto", upto)
    cuts = placed.where(F.expr(f"_upto * {levels} div _rows > (_upto - _n) * {levels} div _rows"))
    return [r["_value"] for r in cuts.select("_value").collect()]


def hilbert_index(levels: Column, dims: int, bits: int) -> Column:
    """The place on the Hilbert curve of a cell, given as an array of ``dims`` levels of ``bits`` bits."""
    steps = F.array(*[F.struct(F.lit(1 << b).alias("q"), F.lit(d).alias("d"))
                      for b in range(bits - 1, 0, -1) for d in range(dims)])

    def step(x: Column, s: Column) -> Column:
        # Undo one turn of the curve: mirror the first axis, or swap it with axis d.
        own, swap = x[s["d"]], (x[0].bitwiseXOR(x[s["d"]])).bitwiseAND(s["q"] - 1)
        mirror = own.bitwiseAND(s["q"]) != 0
        return F.transform(x, lambda v, i: F.when(mirror & (i == 0), v.bitwiseXOR(s["q"] - 1))
                           .when(~mirror & ((i == 0) | (i == s["d"])), v.bitwiseXOR(swap)).otherwise(v))

    def gray(x: Column) -> Column:
        axes = [reduce(Column.bitwiseXOR, [x[j] for j in range(i + 1)]) for i in range(dims)]
        turn = reduce(Column.bitwiseXOR, [F.when(axes[-1].bitwiseAND(1 << b) != 0, (1 << b) - 1).otherwise(0)
                                          for b in range(1, bits)], F.lit(0))
        return F.array(*[a.bitwiseXOR(turn) for a in axes])

    turned = gray(F.aggregate(steps, levels, step)) if bits > 1 else gray(levels)
    # Interleave the bits of the axes, highest first.
    return F.aggregate(F.array(turned), F.lit(0).cast("long"), lambda _, x: reduce(
        lambda out, at: out * 2 + F.shiftright(x[at[1]], at[0]).bitwiseAND(1),
        [(b, d) for b in range(bits - 1, -1, -1) for d in range(dims)], F.lit(0).cast("long")))


def curve(spark: SparkSession, dims: int, bits: int) -> DataFrame:
    """The place on the curve, ``_cell``, of every cell; ``_code`` joins the cell's levels, lowest dimension first."""
    levels = F.array(*[F.shiftright("id", bits * d).bitwiseAND((1 << bits) - 1).cast("int") for d in range(dims)])
    return spark.range(1 << dims * bits).select(F.col("id").alias("_code"), hilbert_index(levels, dims, bits).alias("_cell"))


def hilbert_shards(df: DataFrame, dims: list[str], key: str, shards: int, bits: int = 4) -> DataFrame:
    """Deal all rows of ``df`` to ``shards`` shards along a Hilbert curve through the columns ``dims``.

    Each column is cut at its quantiles into ``2**bits`` levels. Rows are sorted by their place on
    the curve, and the order is cut into runs whose row counts differ by one at most. Adds ``shard``
    and ``slot``, the gapless place in the shard. Rows of one cell follow the hash of ``key``, so a
    value that holds much of the table is still sorted by many tasks. Nulls form the lowest level;
    repeated rows keep places of their own; an empty table stays empty. Columns of ``df`` named
    ``shard`` or ``slot`` are replaced.
    """
    if len(dims) * bits > 16:
        raise ValueError("the table of the curve's cells is sent to every task, so it may have 2**16 at most")
    source = df.drop("shard", "slot")
    numeric = [isinstance(source.schema[d].dataType, NumericType) for d in dims]
    values = [F.col(d).cast("double" if own else "string") for d, own in zip(dims, numeric)]
    quantiles = [i / 2**bits for i in range(1, 2**bits)]
    found = source.agg(F.lit(0), *[F.percentile_approx(x, quantiles, 1000) for x, own in zip(values, numeric) if own]).first()
    found = iter(found[1:])
    cuts = [next(found) if own else string_cuts(source, d, 2**bits) for d, own in zip(dims, numeric)]
    levels = [F.coalesce(reduce(Column.__add__, [(x > c).cast("long") for c in sorted(set(own or []))], F.lit(0).cast("long")), F.lit(0))
              for x, own in zip(values, cuts)]
    code = reduce(Column.__add__, [level * (1 << bits * d) for d, level in enumerate(levels)])
    order = ["_cell", "_tie", "_key"]
    # The sorted table is stored, since places in it are counted twice.
    placed = stored(
        source.select(F.struct("*").alias("_row"), F.col(key).alias("_key"), F.xxhash64(key).alias("_tie"), code.alias("_code"))
        .join(F.broadcast(curve(df.sparkSession, len(dims), bits)), "_code")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select("_row", F.spark_partition_id().alias("_part"),
                F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_at")), "hilbert")
    return (placed.join(rows_before(placed, F.count("*")), "_part").select("_row", (F.col("_before") + F.col("_at")).alias("_rank"), "_rows")
            .select("_row.*", F.expr(f"cast(_rank * {shards} div _rows as int)").alias("shard"), "_rank", "_rows")
            .withColumn("slot", F.expr(f"_rank - (shard * _rows + {shards - 1}) div {shards}"))
            .drop("_rank", "_rows"))
