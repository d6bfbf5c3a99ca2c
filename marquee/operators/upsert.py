"""Deduplication and keyed upserts over immutable files.

The merge is expressed as equi-joins between the table and the
(de-duplicated) source on the key columns:

* keys compare with ``=`` joined by AND, so a key with a NULL part matches
  nothing. Such rows bypass the join entirely (they can only be kept or
  appended), which also keeps a large NULL-key group from landing in a single
  join partition;
* a matched table row takes every value of its source row, NULLs included;
* table rows absent from the source stay, unmatched source rows are added;
* several table rows with one key all take the source row's values.

De-duplicating the source and joining it use the same hash partitioning on the
keys, so the source side needs no further exchange, and both joins reuse it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.columns import lowercase_columns, require_columns
from marquee.sources.lake import ensure_table, overwrite_from_self, switch_files, try_path_table_scan

_SOURCE_PREFIX = "__src_"
_MATCH_FLAG = "__src_present"


def greatest_row(df: DataFrame, columns: list[str]) -> Column:
    """Aggregate: the row, as a struct, whose ``columns`` are greatest in order.

    Maps have no order, so a column that holds one is compared as JSON text.
    """
    row = F.struct(*[F.col(c) for c in columns])
    if not any("map<" in df.schema[c].dataType.simpleString() for c in columns):
        return F.max(row)
    return F.max_by(row, F.struct(*[
        F.to_json(F.struct(F.col(c))) if "map<" in df.schema[c].dataType.simpleString() else F.col(c) for c in columns]))


def dedupe_by_key(df: DataFrame, keys: list[str], order_by: list[Column] | None = None) -> DataFrame:
    """Keep one row per key; NULL key parts group together.

    Without ``order_by`` the greatest whole row of each key survives: a
    deterministic pick that still aggregates map-side, so a hot key costs one
    partial row per task and no sort. With ``order_by`` the first row in that
    order survives (a window sort per key).
    """
    require_columns(df, keys)
    if not order_by:
        others = [c for c in df.columns if c not in keys]
        if not others:
            return df.distinct()
        kept = df.groupBy(*keys).agg(greatest_row(df, others).alias("__row"))
        return kept.select(*[F.col(k) for k in keys], *[F.col("__row")[c].alias(c) for c in others]).select(
            *df.columns)
    rank_col = "__dedupe_rank"
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) == 1).drop(rank_col)


def _any_null(keys: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def _check_same_columns(target: DataFrame, source: DataFrame) -> None:
    if sorted(target.columns) != sorted(source.columns):
        raise ValueError(f"source columns {source.columns} differ from table columns {target.columns}")


def merge_frames(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """State of ``target`` after MERGE ... UPDATE SET * / INSERT * from ``source``.

    ``source`` should hold at most one row per key (see :func:`dedupe_by_key`).
    Columns keep the target's order. Updated rows come from a left outer join
    of the table with the source, whose skewed partitions adaptive execution
    can split (a key may repeat across much of the table); new rows come
    from an anti-join of the source with the table's distinct keys, which are
    collapsed map-side first.
    """
    _check_same_columns(target, source)
    require_columns(target, keys)
    cols = target.columns
    values = [c for c in cols if c not in keys]
    null_key = _any_null(keys)

    src = source.filter(~null_key)
    renamed = src.select(
        *keys,
        *[F.col(c).alias(_SOURCE_PREFIX + c) for c in values],
        F.lit(True).alias(_MATCH_FLAG),
    )
    has_src = F.col(_MATCH_FLAG).isNotNull()
    updated = target.filter(~null_key).join(renamed, on=keys, how="left").select(
        *[F.col(c) if c in keys else F.when(has_src, F.col(_SOURCE_PREFIX + c)).otherwise(F.col(c)).alias(c)
          for c in cols])
    target_keys = target.filter(~null_key).select(*keys).distinct()
    inserted = src.join(target_keys, on=keys, how="left_anti").select(*cols)
    kept_null_keys = target.filter(null_key).select(*cols)
    added_null_keys = source.filter(null_key).select(*cols)
    return updated.unionByName(inserted).unionByName(kept_null_keys).unionByName(added_null_keys)


def fold_loads(loads: DataFrame, keys: list[str], load_col: str) -> DataFrame:
    """One merge source equal to merging the loads of ``loads`` one after another.

    Each load is de-duplicated by key (greatest row); across loads the latest
    load holding a key wins, since every later merge overwrites the key with
    all of its values. Rows with a NULL key part never match, so each load
    contributes its own de-duplicated NULL-key rows. ``load_col`` orders the
    loads and is dropped from the result.
    """
    cols = [c for c in loads.columns if c != load_col]
    null_key = _any_null(keys)
    others = [c for c in cols if c not in keys]
    keyed = loads.filter(~null_key).groupBy(*keys).agg(
        greatest_row(loads, [load_col, *others]).alias("__row"))
    keyed = keyed.select(*keys, *[F.col("__row")[c].alias(c) for c in others]).select(*cols)
    nulls = dedupe_by_key(loads.filter(null_key), [*keys, load_col]).select(*cols)
    return keyed.unionByName(nulls)


def upsert_path(source: DataFrame, path: str, keys: list[str], fmt: str = "parquet",
                dedupe_initial: bool = False, dedupe: bool = True) -> DataFrame:
    """Merge ``source`` into the path table at ``path`` by ``keys``.

    With no table yet the source is written as is (de-duplicated only with
    ``dedupe_initial``). Otherwise the source is de-duplicated by key (unless
    ``dedupe`` is off, for a source already folded by :func:`fold_loads`) and
    merged with :func:`merge_frames`; the result is staged and then replaces
    the table. Returns the table as re-read after the write.
    """
    spark = source.sparkSession
    target = try_path_table_scan(spark, path, fmt)
    if target is None:
        first = dedupe_by_key(source, keys) if dedupe_initial else source
        first.write.format(fmt).mode("errorifexists").save(path)
    else:
        src = source.select(*target.columns)
        merged = merge_frames(target, dedupe_by_key(src, keys) if dedupe else src, keys)
        overwrite_from_self(merged, path, fmt)
    return spark.read.format(fmt).load(path)


def upsert_catalog(source: DataFrame, table: str, keys: list[str], fmt: str = "parquet",
                   dedupe: bool = True) -> DataFrame:
    """Merge ``source`` into the catalog table ``namespace.table`` by ``keys``.

    Column names are lower-cased and the source is de-duplicated (unless it
    was already folded by :func:`fold_loads`). The
    namespace and an empty table with the source's schema are created when
    missing. The merged state is written once, to new files that the table then
    points to; its definition stays.
    """
    spark = source.sparkSession
    keys = [k.lower() for k in keys]
    src = lowercase_columns(source)
    src = dedupe_by_key(src, keys) if dedupe else src
    ensure_table(spark, table, src, fmt)
    target = spark.table(table)
    switch_files(merge_frames(target, src.select(*target.columns), keys), table, fmt)
    return spark.table(table)


def upsert_columns_frames(target: DataFrame, source: DataFrame, key: str, update_columns: list[str]) -> DataFrame:
    """Merge by one key, updating only ``update_columns`` of matched rows.

    Unmatched source rows are inserted whole (columns the source lacks become
    NULL); the source is not de-duplicated, so several source rows for one
    table row is an error, raised before anything is written.
    """
    require_columns(target, [key, *update_columns])
    require_columns(source, [key, *update_columns])
    extra = [c for c in source.columns if c not in target.columns]
    if extra:
        raise ValueError(f"source columns {extra} are not in the table")
    conflicts = (
        source.filter(F.col(key).isNotNull())
        .groupBy(key).count().filter(F.col("count") > 1)
        .join(target.select(key).filter(F.col(key).isNotNull()).distinct(), key, "left_semi")
    )
    if not conflicts.isEmpty():
        bad = [r[key] for r in conflicts.limit(5).collect()]
        raise ValueError(f"several source rows match one table row for {key} in {bad}")

    types = dict(target.dtypes)
    src = source.select(*[F.col(c).cast(types[c]).alias(c) for c in source.columns])
    src_cols = src.columns

    def whole_row(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in src_cols else F.lit(None).cast(types[c]).alias(c)
                           for c in target.columns])

    keyed_src = src.filter(F.col(key).isNotNull())
    renamed = keyed_src.select(F.col(key), *[F.col(c).alias(_SOURCE_PREFIX + c) for c in update_columns],
                               F.lit(True).alias(_MATCH_FLAG))
    has_src = F.col(_MATCH_FLAG).isNotNull()
    keyed_target = target.filter(F.col(key).isNotNull())
    updated = keyed_target.join(renamed, on=key, how="left").select(*[
        F.when(has_src, F.col(_SOURCE_PREFIX + c)).otherwise(F.col(c)).alias(c) if c in update_columns
        else F.col(c) for c in target.columns])
    inserted = whole_row(keyed_src.join(keyed_target.select(key).distinct(), on=key, how="left_anti"))
    null_target = target.filter(F.col(key).isNull())
    null_source = whole_row(src.filter(F.col(key).isNull()))
    return updated.unionByName(inserted).unionByName(null_target).unionByName(null_source)


def upsert_columns_path(source: DataFrame, path: str, key: str, update_columns: list[str],
                        fmt: str = "parquet") -> DataFrame:
    """:func:`upsert_columns_frames` against a path table, which is created on first use."""
    spark = source.sparkSession
    target = try_path_table_scan(spark, path, fmt)
    if target is None:
        source.write.format(fmt).mode("errorifexists").save(path)
    else:
        overwrite_from_self(upsert_columns_frames(target, source, key, update_columns), path, fmt)
    return spark.read.format(fmt).load(path)
