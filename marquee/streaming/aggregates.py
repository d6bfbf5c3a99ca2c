"""Stateful stream jobs: de-duplication, windows, sessions, latest values, alarms.

Layout follows the usual bronze -> silver -> gold chain:

* silver: the web events, or the ticks, of the stream, each marked fresh once, in
  the first batch that delivers it, however late it is delivered again;
* gold: native streaming aggregations over silver. Their state is the size
  of the roll-up (windows x types x users, sessions, bases, hours x keys),
  not of the stream. Results are written by ``foreachBatch`` and replaced on
  every trigger, so a replayed trigger rewrites the same result.

All queries run until caught up (``availableNow``) in tests; in service they
run on a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from marquee.functions.timefmt import floor_timestamp, utc_hour
from marquee.session import path_exists
from marquee.streaming.io import read_batch_folders, run_until_caught_up, stream_source, write_batch_folder
from marquee.streaming.records import TYPED_RECORDS_CTE, price_ticks, web_events

ALARM_METRICS = ["WriteProvisionedThroughputExceeded", "ReadProvisionedThroughputExceeded"]


def write_result(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def run_rollup(aggregated: DataFrame, result_path: str, checkpoint: str,
               finish: Callable[[DataFrame], DataFrame] = lambda df: df,
               on_result: Callable[[DataFrame, int], None] | None = None, **run_options) -> DataFrame:
    """Run a streaming aggregation in complete mode; each trigger rewrites ``result_path``.

    ``finish`` turns the complete aggregation state into the result (a roll-up,
    a window over the result, ...); ``on_result`` sees each new result.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        result = finish(batch)
        write_result(result, result_path)
        if on_result is not None:
            on_result(batch.sparkSession.read.parquet(result_path), batch_id)

    run_until_caught_up(aggregated.writeStream.outputMode("complete").foreachBatch(write), checkpoint, **run_options)
    return aggregated.sparkSession.read.parquet(result_path)


# ---------------------------------------------------------------- silver


def pick_delivery(deliveries: DataFrame, keys: list[str], pick: Callable[..., Column], order: list[str]) -> DataFrame:
    """One delivery for each of ``keys``, the least (``F.min_by``) or greatest (``F.max_by``) by ``order``."""
    others = [c for c in deliveries.columns if c not in keys]
    return deliveries.groupBy(*keys).agg(pick(F.struct(*others), F.struct(*order)).alias("r")).select(*keys, "r.*").select(*deliveries.columns)


def first_web_events(records: DataFrame) -> DataFrame:
    """Each record of a batch that was delivered as a web event, as its earliest such delivery has it."""
    return pick_delivery(web_events(records), ["shard_id", "sequence_number"], F.min_by, ["arrived_at", "data", "partition_key"])


def last_ticks(records: DataFrame) -> DataFrame:
    """Each record of a batch that was delivered as a tick, once for each base, with the latest price it had."""
    ticks = price_ticks(records).where("base IS NOT NULL")
    return pick_delivery(ticks, ["shard_id", "sequence_number", "base"], F.max_by, ["tick_time", "arrived_at", "amount", "data", "partition_key"])


def build_silver(records: DataFrame, silver_path: str, checkpoint: str, fold: Callable[[DataFrame], DataFrame] = first_web_events,
                 keys: tuple[str, ...] = ("shard_id", "sequence_number"), **run_options) -> DataFrame:
    """Append what ``fold`` makes of every micro-batch to the silver table; return silver as a stream.

    ``fold`` types the deliveries before it picks one for each of ``keys``, so a record that was first
    delivered with another payload isn't lost. A row is ``fresh`` in the first batch that has its keys;
    batches come in the order of arrival. Later deliveries are kept with ``fresh`` false, since they can carry
    a later price. Earlier batches are searched only between the batch's smallest and greatest sequence
    number. Numbers nearly follow the arrival order and files are sorted by them, so file statistics leave
    out most of the table. A replayed batch replaces its own partition.
    """
    spark = records.sparkSession

    def append_new(batch: DataFrame, batch_id: int) -> None:
        folded = fold(batch).persist()
        try:
            low, high = folded.agg(F.min("sequence_number"), F.max("sequence_number")).first()
            marked = folded.withColumn("fresh", F.lit(True))
            if low is not None and path_exists(spark, silver_path):
                seen = (spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(silver_path)
                        .filter((F.col("batch_id") < batch_id) & F.col("fresh") & F.col("sequence_number").between(low, high))
                        .select(*keys, F.lit(False).alias("known")))
                marked = folded.join(seen, list(keys), "left").withColumn("fresh", F.coalesce("known", F.lit(True))).drop("known")
            (marked.select(*folded.columns, "fresh", F.lit(batch_id).alias("batch_id"))
             .sortWithinPartitions("sequence_number")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(silver_path))
        finally:
            folded.unpersist()

    schema = StructType([*fold(records).schema.fields, StructField("fresh", BooleanType())])
    run_until_caught_up(records.writeStream.foreachBatch(append_new), checkpoint, **run_options)
    return stream_source(spark, silver_path, schema)


# ------------------------------------------------------------------ gold


WINDOW_USER_SCHEMA = StructType([
    StructField("window_start", TimestampType()), StructField("event_type", StringType()),
    StructField("user_id", LongType()), StructField("n", LongType()),
])


def web_event_counts_5min(silver: DataFrame, updates_path: str, checkpoint: str, **run_options) -> DataFrame:
    """Events and distinct users per event type and 5-minute event-time window.

    Windows stay open for any lateness: state is kept per (window, type,
    user), which is what an exact distinct-user count needs. That state grows
    with the stream, so the query runs in update mode and each trigger logs
    only the (window, type, user) counts it changed. Counts only grow, so the
    result keeps the largest logged count of each and rolls them up.
    """
    per_user = (silver.filter("fresh")
                .groupBy(floor_timestamp(F.col("event_time"), 300).alias("window_start"), "event_type", "user_id")
                .agg(F.count(F.lit(1)).alias("n")))

    def log_changes(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(batch, updates_path, batch_id)

    run_until_caught_up(per_user.writeStream.outputMode("update").foreachBatch(log_changes), checkpoint,
                        **run_options)
    log = read_batch_folders(silver.sparkSession, updates_path, WINDOW_USER_SCHEMA)
    latest = log.groupBy("window_start", "event_type", "user_id").agg(F.max("n").alias("n"))
    return latest.groupBy("window_start", "event_type").agg(
        F.sum("n").alias("events"), F.count("user_id").alias("users"))


SESSION_SCHEMA = StructType([
    StructField("session_id", StringType()), StructField("user_id", LongType()),
    StructField("first_event", TimestampType()), StructField("last_event", TimestampType()),
    StructField("events", LongType()), StructField("pages", LongType()), StructField("purchases", LongType()),
    StructField("revenue", DoubleType()),
])


def web_session_summary(silver: DataFrame, updates_path: str, checkpoint: str, **run_options) -> DataFrame:
    """Span, events, distinct pages, purchases and revenue of each browsing session.

    The session count grows with the stream, so the query runs in update
    mode: a trigger logs only the sessions it changed (one folder per
    trigger, replaced on replay). A session's aggregates only grow, so its
    latest row is the one with the most events; the result keeps that row.
    """
    purchase = F.col("event_type") == "purchase"
    sessions = (silver.filter(F.col("fresh") & F.col("session_id").isNotNull())
                .groupBy("session_id")
                .agg(F.min("user_id").alias("user_id"),
                     F.min("event_time").alias("first_event"),
                     F.max("event_time").alias("last_event"),
                     F.count(F.lit(1)).alias("events"),
                     F.collect_set("page_url").alias("page_set"),
                     F.count_if(purchase).alias("purchases"),
                     F.sum(F.when(purchase, F.col("order_total"))).alias("revenue")))

    def log_changes(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("session_id", "user_id", "first_event", "last_event", "events",
                            F.size("page_set").cast("bigint").alias("pages"), "purchases",
                            F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
        write_batch_folder(rows, updates_path, batch_id)

    run_until_caught_up(sessions.writeStream.outputMode("update").foreachBatch(log_changes), checkpoint,
                        **run_options)
    log = read_batch_folders(silver.sparkSession, updates_path, SESSION_SCHEMA)
    others = [c for c in SESSION_SCHEMA.fieldNames() if c not in ("session_id", "events")]
    latest = log.groupBy("session_id").agg(F.max(F.struct("events", *others)).alias("s"))
    return latest.select("session_id", *[F.col("s")[c].alias(c) for c in SESSION_SCHEMA.fieldNames()[1:]])


def approx_distinct_users_by_hour(silver: DataFrame, result_path: str, checkpoint: str, sketch_bits: int = 14,
                                  **run_options) -> DataFrame:
    """Estimated distinct users per UTC hour of event time.

    Streaming state is one HyperLogLog sketch of ``2**sketch_bits`` registers
    per hour (standard error about 0.8%); small sketches hold the hashes
    themselves, which makes small counts exact.
    """
    web = F.col("fresh") & F.col("event_time").isNotNull()
    hourly = (silver.filter(web).groupBy(utc_hour(F.col("event_time")).alias("hour"))
              .agg(F.hll_sketch_agg("user_id", sketch_bits).alias("sketch")))

    def finish(state: DataFrame) -> DataFrame:
        return state.select("hour", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("bigint").alias("users"))

    return run_rollup(hourly, result_path, checkpoint, finish, **run_options)


def latest_price_by_base(silver: DataFrame, result_path: str, checkpoint: str, **run_options) -> DataFrame:
    """Continuously updated latest tick per base, with the count of distinct tick records.

    ``silver`` holds ticks, see :func:`last_ticks`. Keyed state holds one (latest tick, count) row per base.
    """
    latest = (silver.groupBy("base")
              .agg(F.max(F.struct("tick_time", "arrived_at", "sequence_number", "amount")).alias("t"),
                   F.count_if("fresh").alias("ticks")))

    def finish(state: DataFrame) -> DataFrame:
        return state.select("base", F.col("t.amount").alias("amount"), F.col("t.tick_time").alias("tick_time"),
                            F.col("t.arrived_at").alias("arrived_at"), "ticks")

    return run_rollup(latest, result_path, checkpoint, finish, **run_options)


def partition_key_load(records: DataFrame, result_path: str, checkpoint: str, **run_options) -> DataFrame:
    """Records, bytes and share of the hour per partition key and UTC arrival hour."""
    load = (records.groupBy(utc_hour(F.col("arrived_at")).alias("hour"), "partition_key")
            .agg(F.count(F.lit(1)).alias("records"), F.sum(F.octet_length("data")).cast("bigint").alias("bytes")))

    loads = run_rollup(load, result_path, checkpoint, **run_options)
    # One total per hour is joined back, so the keys of a busy hour needn't meet in one task.
    totals = loads.groupBy("hour").agg(F.sum("records").alias("total"))
    return loads.join(totals, "hour").select(*loads.columns, (F.col("records") / F.col("total")).alias("share"))


def late_web_events(records: DataFrame, out_path: str, checkpoint: str, threshold_seconds: int = 600,
                    **run_options) -> DataFrame:
    """Web-event deliveries that arrived more than ``threshold_seconds`` after they happened."""
    typed = web_events(records)
    delay = F.floor((F.unix_micros("arrived_at") - F.unix_micros("event_time")) / 1_000_000).cast("bigint")
    late = typed.filter(F.unix_micros("arrived_at") - F.unix_micros("event_time") > threshold_seconds * 1_000_000)
    late = late.select("sequence_number", "arrived_at", "event_id", "event_type", "event_time",
                       delay.alias("delay_seconds"))
    run_until_caught_up(late.writeStream.format("parquet").option("path", out_path), checkpoint, **run_options)
    return records.sparkSession.read.parquet(out_path)


# ------------------------------------------------- redelivery collapsing

DEDUPE_OUTPUT = StructType([
    StructField("shard_id", StringType()), StructField("sequence_number", StringType()),
    StructField("partition_key", StringType()), StructField("data", StringType()),
    StructField("first_arrived", TimestampType()), StructField("deliveries", LongType()),
])


def _fold_deliveries(rows: DataFrame, count_col: str | None) -> DataFrame:
    """Per record: its earliest delivery (time, key, payload) and the number of deliveries."""
    count = F.sum(count_col) if count_col else F.count(F.lit(1))
    return rows.groupBy("shard_id", "sequence_number").agg(
        F.min(F.struct(F.col("first_arrived" if count_col else "arrived_at").alias("t"), "data", "partition_key"))
        .alias("f"), count.cast("bigint").alias("deliveries")).select(
        "shard_id", "sequence_number", F.col("f.partition_key").alias("partition_key"),
        F.col("f.data").alias("data"), F.col("f.t").alias("first_arrived"), "deliveries")


def collapse_redeliveries(records: DataFrame, log_path: str, checkpoint: str, **run_options) -> DataFrame:
    """One row per record (shard_id, sequence_number): first arrival and delivery count.

    Each micro-batch folds its own deliveries per record (no cross-batch state
    in the query) into a per-batch log, overwritten on replay. The result folds
    the log again, which joins up a record whose deliveries fell into several
    batches; min and sum make the fold exact in any batch order.
    """
    def fold(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(_fold_deliveries(batch, None), log_path, batch_id)

    run_until_caught_up(records.writeStream.foreachBatch(fold), checkpoint, **run_options)
    log = read_batch_folders(records.sparkSession, log_path, DEDUPE_OUTPUT)
    return _fold_deliveries(log, "deliveries")


# ----------------------------------------------------------------- alarm


def error_alarm(metrics: DataFrame, result_path: str, checkpoint: str, enabled: bool = False,
                on_alarm: Callable[[DataFrame], None] | None = None,
                on_ok: Callable[[DataFrame], None] | None = None,
                transitions_path: str | None = None, **run_options) -> DataFrame | None:
    """Sum throttling errors per stream and metric over 300-second windows; raise or clear an alarm.

    A window is ALARM when its sum exceeds 0, else OK; ``changed`` marks a
    state different from the series' previous window (a first window changes
    exactly when it is ALARM). Transitions first seen in a trigger are logged
    under ``transitions_path`` (default: beside the result) and handed to
    ``on_alarm`` (entering ALARM) and ``on_ok`` (returning to OK) as
    DataFrames. Nothing runs unless ``enabled``.
    """
    if not enabled:
        return None
    log_path = transitions_path or f"{result_path.rstrip('/')}_transitions"
    sums = (metrics.filter(F.col("metric").isin(ALARM_METRICS))
            .groupBy("stream", "metric", floor_timestamp(F.col("ts"), 300).alias("window_start"))
            .agg(F.sum("value").alias("total")))

    def finish(state: DataFrame) -> DataFrame:
        series = Window.partitionBy("stream", "metric").orderBy("window_start")
        status = F.when(F.col("total") > 0, "ALARM").otherwise("OK")
        return (state.select("stream", "metric", "window_start",
                             (F.col("window_start") + F.expr("INTERVAL 300 SECONDS")).alias("window_end"),
                             "total", status.alias("state"))
                .withColumn("changed", F.col("state") != F.coalesce(F.lag("state").over(series), F.lit("OK"))))

    def notify(result: DataFrame, batch_id: int) -> None:
        keys = ["stream", "metric", "window_start", "state"]
        changes = result.filter("changed").select(*keys, "window_end", "total")
        spark = result.sparkSession
        if path_exists(spark, log_path):
            earlier = spark.read.parquet(log_path).filter(F.col("batch_id") < batch_id).select(*keys)
            changes = changes.join(earlier, keys, "left_anti")
        write_batch_folder(changes, log_path, batch_id)
        new = spark.read.parquet(f"{log_path}/batch_id={batch_id}")
        if on_alarm is not None:
            on_alarm(new.filter("state = 'ALARM'"))
        if on_ok is not None:
            on_ok(new.filter("state = 'OK'"))

    return run_rollup(sums, result_path, checkpoint, finish, notify, **run_options)


# ------------------------------------------------- DuckDB statements

LATE_WEB_EVENTS_SQL = TYPED_RECORDS_CTE + """
SELECT sequence_number, arrived_at, event_id, event_type, event_time,
       CAST(floor((epoch_us(arrived_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM web_deliveries
WHERE epoch_us(arrived_at) - epoch_us(event_time) > 600 * 1000000
"""

PARTITION_KEY_LOAD_SQL = """
WITH h AS (
  SELECT date_trunc('hour', arrived_at) AS hour, partition_key, CAST(count(*) AS BIGINT) AS records,
         CAST(sum(octet_length(encode(data))) AS BIGINT) AS bytes
  FROM stream_records GROUP BY 1, 2)
SELECT hour, partition_key, records, bytes, records / sum(records) OVER (PARTITION BY hour) AS share FROM h
"""

WEB_EVENT_COUNTS_5MIN_SQL = TYPED_RECORDS_CTE + """
SELECT to_timestamp(floor(epoch(event_time) / 300) * 300) AS window_start, event_type,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM web GROUP BY 1, 2
"""

WEB_SESSION_SUMMARY_SQL = TYPED_RECORDS_CTE + """
SELECT session_id, min(user_id) AS user_id, min(event_time) AS first_event, max(event_time) AS last_event,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT page_url) AS BIGINT) AS pages,
       CAST(count_if(event_type = 'purchase') AS BIGINT) AS purchases,
       coalesce(sum(CASE WHEN event_type = 'purchase' THEN order_total END), 0.0) AS revenue
FROM web WHERE session_id IS NOT NULL GROUP BY session_id
"""

LATEST_PRICE_BY_BASE_SQL = TYPED_RECORDS_CTE + """
SELECT base, amount, tick_time, arrived_at, ticks FROM (
  SELECT *, row_number() OVER (PARTITION BY base ORDER BY tick_time DESC NULLS LAST, arrived_at DESC,
                               sequence_number DESC, amount DESC NULLS LAST) AS rn,
         (SELECT count(DISTINCT (shard_id, sequence_number)) FROM typed_fields t WHERE kind = 'tick' AND t.base = f.base) AS ticks
  FROM typed_fields f WHERE kind = 'tick' AND base IS NOT NULL) WHERE rn = 1
"""

STREAM_REDELIVERY_DEDUPE_SQL = """
SELECT shard_id, sequence_number, partition_key, data, arrived_at AS first_arrived, deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY shard_id, sequence_number ORDER BY arrived_at, data, partition_key) AS rn,
         count(*) OVER (PARTITION BY shard_id, sequence_number) AS deliveries
  FROM stream_records)
WHERE rn = 1
"""

STREAM_ERROR_ALARM_SQL = """
WITH w AS (
  SELECT stream, metric, to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start, CAST(sum(value) AS BIGINT) AS total
  FROM stream_metrics
  WHERE metric IN ('WriteProvisionedThroughputExceeded', 'ReadProvisionedThroughputExceeded')
  GROUP BY 1, 2, 3),
s AS (SELECT *, CASE WHEN total > 0 THEN 'ALARM' ELSE 'OK' END AS state FROM w)
SELECT stream, metric, window_start, window_start + INTERVAL 300 SECOND AS window_end, total, state,
       state <> coalesce(lag(state) OVER (PARTITION BY stream, metric ORDER BY window_start), 'OK') AS changed
FROM s
"""
