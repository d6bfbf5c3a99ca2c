"""The lakehouse flow: snapshot loads -> staged tables -> curated tables -> checks.

A snapshot table holds several export loads; a load is the UTC day of its
``dms_timestamp_col``. Staging replays the loads oldest first, merging each
into the staged table by key, exactly as a daily merge job would. The four
tables are independent, so their merges run concurrently as separate Spark
jobs of one application.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.timefmt import utc_date
from marquee.operators.buckets import merge_buckets
from marquee.operators.columns import lowercase_columns
from marquee.operators.quality import curated_suites, publish_results, published_results
from marquee.operators.upsert import fold_loads, upsert_catalog
from marquee.plans.curated import curated_movie_ratings, curated_user_tags, write_curated
from marquee.sources.lake import ensure_namespace, ensure_table, preview, stored_once

LOAD_COLUMN = "dms_timestamp_col"

# Merge keys of the staged tables. Tags are keyed per (user, movie), so a
# user's later tag on a movie replaces the earlier one.
STAGED_KEYS = {
    "movies": ["movieid"],
    "ratings": ["userid", "movieid"],
    "tags": ["userid", "movieid"],
    "links": ["movieid"],
}


def load_days(snapshot: DataFrame) -> list[dt.date]:
    """The distinct UTC load days of a snapshot table, oldest first.

    One small aggregate row per load reaches the driver.
    """
    days = snapshot.select(utc_date(F.col(LOAD_COLUMN)).alias("d")).distinct().collect()
    return sorted(r.d for r in days if r.d is not None)


def _day_start(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())


def load_rows(snapshot: DataFrame, day: dt.date) -> DataFrame:
    """Rows of one load, as a range on the load time so Parquet can skip row groups."""
    start = _day_start(day)
    ts = F.col(LOAD_COLUMN)
    return snapshot.filter((ts >= F.timestamp_seconds(F.lit(start)))
                           & (ts < F.timestamp_seconds(F.lit(start + 86400))))


def stage_by_path(snapshot: DataFrame, path: str, keys: list[str], catch_up: bool = True) -> DataFrame:
    """Merge every load of ``snapshot`` into the bucketed path table, loads in time order.

    The first load creates the table. With ``catch_up`` the remaining loads
    are folded into one source (:func:`fold_loads`) and merged in one pass,
    which gives the table the same rows as merging them one by one but
    rewrites it once instead of once per load. The folded source is stored for
    the merge, so the snapshot isn't read and folded again for each of its steps.
    """
    snapshot = lowercase_columns(snapshot)
    days = load_days(snapshot)
    if not days:
        return snapshot
    staged = merge_buckets(load_rows(snapshot, days[0]), path, keys)
    pending = days[1:]
    if catch_up and len(pending) > 1:
        later = snapshot.filter(F.col(LOAD_COLUMN) >= F.timestamp_seconds(F.lit(_day_start(pending[0]))))
        folded = fold_loads(later.withColumn("__load", utc_date(F.col(LOAD_COLUMN))), keys, "__load")
        with stored_once(folded) as source:
            staged = merge_buckets(source, path, keys, dedupe=False)
    else:
        for day in pending:
            staged = merge_buckets(load_rows(snapshot, day), path, keys)
    return staged


def stage_by_catalog(snapshot: DataFrame, table: str, keys: list[str], fmt: str = "parquet",
                     show_rows: int = 10, catch_up: bool = True) -> DataFrame:
    """Merge every load into the catalog table ``namespace.table``, loads in time order.

    Every load is de-duplicated, the first included. With ``catch_up`` all
    pending loads are folded into one source and merged in one pass (same
    rows as merging them one by one). After each merge the first
    ``show_rows`` rows are printed, as an operator would eyeball them.
    """
    snapshot = lowercase_columns(snapshot)
    spark = snapshot.sparkSession
    days = load_days(snapshot)
    if catch_up and len(days) > 1:
        folded = fold_loads(snapshot.withColumn("__load", utc_date(F.col(LOAD_COLUMN))), keys, "__load")
        batches = [(folded, False)]
    else:
        batches = [(load_rows(snapshot, day), True) for day in days]
    for source, dedupe in batches:
        upsert_catalog(source, table, keys, fmt, dedupe=dedupe)
        if show_rows:
            preview(spark.table(table), show_rows).show(truncate=False)
    return spark.table(table)


def merge_newest_load(snapshots: dict[str, DataFrame], staged_root: str, day: dt.date) -> dict[str, DataFrame]:
    """Merge the load of ``day`` into the staged path tables, as one daily run does.

    Earlier loads aren't read, and only the buckets that the load touches are rewritten. A table that isn't staged yet becomes the load's rows unchanged.
    """
    return _in_parallel({
        name: (lambda n=name: merge_buckets(load_rows(lowercase_columns(snapshots[n]), day), f"{staged_root}/{n}", STAGED_KEYS[n]))
        for name in snapshots
    })


def _in_parallel(tasks: dict) -> dict:
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def lakehouse_path_run(snapshots: dict[str, DataFrame], staged_root: str, curated_root: str,
                       results_path: str, run_id: str, fail_on_error: bool = False) -> DataFrame:
    """Stage four snapshot tables by path, rebuild both curated tables, validate them.

    Returns the seven check rows computed on the curated tables this run wrote;
    they are also appended to ``results_path`` tagged with ``run_id``.
    """
    staged = _in_parallel({
        name: (lambda n=name: stage_by_path(snapshots[n], f"{staged_root}/{n}", STAGED_KEYS[n]))
        for name in STAGED_KEYS
    })
    spark = staged["movies"].sparkSession
    write_curated(curated_movie_ratings(staged["movies"], staged["ratings"]), f"{curated_root}/movie_ratings", True)
    write_curated(curated_user_tags(staged["tags"]), f"{curated_root}/user_tags", True)
    results = curated_suites(spark.read.parquet(f"{curated_root}/movie_ratings"),
                             spark.read.parquet(f"{curated_root}/user_tags"), fail_on_error)
    publish_results(results, results_path, run_id, "curated")
    return published_results(spark, results_path, run_id, "curated").select(*results.columns)


def lakehouse_catalog_run(snapshots: dict[str, DataFrame], staged_ns: str, curated_ns: str,
                          results_path: str, run_id: str, fail_on_error: bool = False) -> DataFrame:
    """The same flow through catalog namespaces ``staged_ns`` and ``curated_ns``."""
    spark = snapshots["movies"].sparkSession
    ensure_namespace(spark, staged_ns)
    ensure_namespace(spark, curated_ns)
    staged = _in_parallel({
        name: (lambda n=name: stage_by_catalog(snapshots[n], f"{staged_ns}.{n}", STAGED_KEYS[n], show_rows=0))
        for name in STAGED_KEYS
    })
    outputs = {
        f"{curated_ns}.movie_ratings": curated_movie_ratings(staged["movies"], staged["ratings"]),
        f"{curated_ns}.user_tags": curated_user_tags(staged["tags"]),
    }
    for name, df in outputs.items():
        ensure_table(spark, name, df)
        write_curated(df, name, False)
    results = curated_suites(spark.table(f"{curated_ns}.movie_ratings"), spark.table(f"{curated_ns}.user_tags"),
                             fail_on_error)
    publish_results(results, results_path, run_id, "curated")
    return published_results(spark, results_path, run_id, "curated").select(*results.columns)
