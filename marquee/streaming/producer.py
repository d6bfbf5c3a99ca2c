"""The price producer: spot-price responses in, keyed tick records out to the event stream.

Each micro-batch of responses is classified once; rejects are reported with
their reason and accepted ticks are published as JSON records keyed by base
('default' when the base is NULL). A batch with nothing accepted publishes
nothing. Publishing overwrites the batch's own folder, so when a send fails
the query stops and the restart resends that batch from the last commit
without duplicating records.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from marquee.functions.records import JSON_OPTIONS
from marquee.functions.ticks import classify_responses
from marquee.streaming.io import read_batch_folders, run_until_caught_up, write_batch_folder

PUBLISHED_SCHEMA = StructType([
    StructField("response_id", LongType()), StructField("partition_key", StringType()),
    StructField("value", StringType()),
])
REJECTS_SCHEMA = StructType([
    StructField("response_id", LongType()), StructField("symbol", StringType()),
    StructField("status", IntegerType()), StructField("reject_reason", StringType()),
])


def tick_records(classified: DataFrame, default_key: str = "default") -> DataFrame:
    """Accepted ticks as stream records: partition_key and the JSON value."""
    value = F.to_json(F.struct("base", "currency", "amount", "timestamp"), JSON_OPTIONS)
    return classified.filter(F.col("reject_reason").isNull()).select(
        "response_id", F.coalesce("base", F.lit(default_key)).alias("partition_key"), value.alias("value"))


def collect_price_ticks(responses: DataFrame, stream_path: str, rejects_path: str, checkpoint: str,
                        **run_options) -> DataFrame:
    """Run the producer over a stream of responses; return the records published."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        classified = classify_responses(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch_folder(classified.filter(F.col("reject_reason").isNotNull()).select(
                "response_id", "symbol", "status", "reject_reason"), rejects_path, batch_id)
            records = tick_records(classified)
            if not records.isEmpty():
                write_batch_folder(records, stream_path, batch_id)
        finally:
            classified.unpersist()

    run_until_caught_up(responses.writeStream.foreachBatch(publish), checkpoint, **run_options)
    return read_batch_folders(responses.sparkSession, stream_path, PUBLISHED_SCHEMA)
