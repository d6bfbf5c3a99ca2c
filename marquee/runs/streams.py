"""Runnable stream jobs over the stream tables of a folder of raw tables.

Each run reads the table as a file stream with a fresh checkpoint, runs until
caught up and returns what its sink holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.session import new_run_dir, use_utc
from marquee.sources.lake import table_file
from marquee.streaming import aggregates as agg
from marquee.streaming import campaigns, delivery, frequent, staging, visits
from marquee.streaming.io import read_batch_folders, stream_source
from marquee.streaming.producer import collect_price_ticks


def _records(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    # An object that repeats a member name is still an object.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    path = table_file(root, "stream_records")
    return stream_source(spark, path, spark.read.parquet(path).schema)


def _silver(spark: SparkSession, root: str, base: str) -> DataFrame:
    """The web events of this run; a service passes fixed folders to ``build_silver`` instead."""
    return agg.build_silver(_records(spark, root), f"{base}/silver", f"{base}/checkpoints/silver")


def run_stream_read_typed(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "stream")
    return delivery.read_typed(_records(spark, root), f"{base}/typed", f"{base}/checkpoint")


def run_stream_archive_gzip(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "stream")
    return delivery.archive_gzip(_records(spark, root), f"{base}/archive", f"{base}/checkpoint")


def run_stream_index_documents(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "stream")
    return delivery.index_documents(_records(spark, root), f"{base}/index", f"{base}/failed",
                                    f"{base}/checkpoint")


def run_stream_delivery(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "stream")
    return delivery.deliver_fan_out(_records(spark, root), f"{base}/index", f"{base}/archive",
                                    f"{base}/manifest", f"{base}/checkpoint")


def run_stream_record_transform(spark: SparkSession, root: str) -> DataFrame:
    """Deliver the stream through the example hook; one row per record with its status.

    Kept records are indexed and archived, dropped ones skipped, failed ones
    written to the failure table; the status of every record is logged.
    """
    base = new_run_dir(spark, "stream")
    delivery.deliver_fan_out(_records(spark, root), f"{base}/index", f"{base}/archive",
                             f"{base}/manifest", f"{base}/checkpoint", transform=delivery.drop_empty_fail_invalid,
                             failed_path=f"{base}/failed", status_path=f"{base}/status")
    return read_batch_folders(spark, f"{base}/status", delivery.STATUS_SCHEMA)


def run_stream_record_transform_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Deliver the JSON objects of the stream; count kept, dropped and failed records per key and hour."""
    base = new_run_dir(spark, "stream")
    delivery.deliver_fan_out(_records(spark, root), f"{base}/index", f"{base}/archive", f"{base}/manifest", f"{base}/checkpoint",
                             transform=delivery.keep_objects, failed_path=f"{base}/failed", status_path=f"{base}/status")
    return delivery.count_statuses(read_batch_folders(spark, f"{base}/status", delivery.STATUS_SCHEMA))


def run_campaign_revenue_attribution(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "stream")
    return campaigns.revenue_by_campaign(_records(spark, root), f"{base}/log", f"{base}/checkpoint")


def run_web_events_staged_merge(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "stream")
    return staging.stage_web_events(_records(spark, root), f"{base}/staged", f"{base}/log", f"{base}/checkpoint")


def run_stream_redelivery_dedupe(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "stream")
    return agg.collapse_redeliveries(_records(spark, root), f"{base}/log", f"{base}/checkpoint")


def run_late_web_events(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "stream")
    return agg.late_web_events(_records(spark, root), f"{base}/late", f"{base}/checkpoint")


def run_partition_key_load(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "stream")
    return agg.partition_key_load(_records(spark, root), f"{base}/result", f"{base}/checkpoint")


def run_web_event_counts_5min(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "stream")
    return agg.web_event_counts_5min(_silver(spark, root, base), f"{base}/updates", f"{base}/checkpoints/gold")


def run_web_session_summary(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "stream")
    return agg.web_session_summary(_silver(spark, root, base), f"{base}/updates", f"{base}/checkpoints/gold")


def run_approx_distinct_web_users_by_hour(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "stream")
    return agg.approx_distinct_users_by_hour(_silver(spark, root, base), f"{base}/result", f"{base}/checkpoints/gold")


def run_latest_price_by_base(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "stream")
    ticks = agg.build_silver(_records(spark, root), f"{base}/silver", f"{base}/checkpoints/silver", agg.last_ticks, ("shard_id", "sequence_number", "base"))
    return agg.latest_price_by_base(ticks, f"{base}/result", f"{base}/checkpoints/gold")


def run_stream_error_alarm(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    base = new_run_dir(spark, "stream")
    path = table_file(root, "stream_metrics")
    metrics = stream_source(spark, path, spark.read.parquet(path).schema)
    return agg.error_alarm(metrics, f"{base}/result", f"{base}/checkpoint", enabled=True)


def run_price_tick_collection(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    base = new_run_dir(spark, "producer")
    path = table_file(root, "price_responses")
    responses = stream_source(spark, path, spark.read.parquet(path).schema)
    return collect_price_ticks(responses, f"{base}/stream", f"{base}/rejects", f"{base}/checkpoint")


def run_archive_index_restore(spark: SparkSession, root: str) -> DataFrame:
    """Archive the stream, then build the document index from the archive alone."""
    base = new_run_dir(spark, "stream")
    delivery.archive_gzip(_records(spark, root), f"{base}/archive", f"{base}/checkpoint")
    return delivery.document_copies(delivery.restore_index(spark, f"{base}/archive", f"{base}/index"))


def run_web_visits(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "stream")
    events = agg.build_silver(_records(spark, root), f"{base}/silver", f"{base}/checkpoints/silver", visits.timely_web_events)
    return visits.web_visits(events, base, f"{base}/checkpoints/gold")


def run_cart_purchases(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "stream")
    events = agg.build_silver(_records(spark, root), f"{base}/silver", f"{base}/checkpoints/silver", visits.timely_web_events)
    return visits.cart_purchases(events, base, f"{base}/checkpoints/gold")


def run_frequent_stream_values(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "stream")
    return frequent.frequent_values(_records(spark, root), f"{base}/log", f"{base}/checkpoint")
