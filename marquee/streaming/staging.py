"""Web events of the stream as a staged lake table, one row per event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.lake import path_table_overwrite
from marquee.streaming.io import read_batch_folders, run_until_caught_up, write_batch_folder
from marquee.streaming.records import web_events

STAGED_COLUMNS = ["event_id", "event_type", "event_time", "user_id", "session_id", "page_url", "geo", "utm", "arrived_at"]
DELIVERY_ORDER = ["arrived_at", "sequence_number", "data"]
LOG_SCHEMA = (
    "event_id string, event_type string, event_time timestamp, user_id bigint, session_id string, page_url string, "
    "geo map<string,string>, utm map<string,string>, arrived_at timestamp, sequence_number string, data string")


def last_deliveries(events: DataFrame) -> DataFrame:
    """Each event as its last delivery has it, with every value of that delivery."""
    row = F.struct(*dict.fromkeys([*STAGED_COLUMNS[1:], *DELIVERY_ORDER]))
    return events.groupBy("event_id").agg(F.max_by(row, F.struct(*DELIVERY_ORDER)).alias("r")).select("event_id", "r.*")


def stage_web_events(records: DataFrame, staged_path: str, log_path: str, checkpoint: str, **run_options) -> DataFrame:
    """Merge the web events of a stream by event id into the table at ``staged_path``.

    Each micro-batch logs its last delivery of every event in a folder of its own, which a replay
    replaces. The table is the fold of the log, so neither the cut into batches nor a late or repeated
    delivery changes it.
    """
    def log(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(last_deliveries(web_events(batch).where("event_id IS NOT NULL")), log_path, batch_id)

    run_until_caught_up(records.writeStream.foreachBatch(log), checkpoint, **run_options)
    spark = records.sparkSession
    path_table_overwrite(last_deliveries(read_batch_folders(spark, log_path, LOG_SCHEMA)).select(*STAGED_COLUMNS), staged_path)
    return spark.read.parquet(staged_path)
