"""Stream sources, sinks and the exactly-once helpers shared by the stream jobs.

Sources are file streams over a folder (or one file) of Parquet tables.
Sinks are either Spark's file sink (exactly-once through its metadata log)
or ``foreachBatch`` writers that overwrite one folder per ``batch_id``: a
replayed micro-batch replaces its own output instead of appending it twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from marquee.session import path_exists


def stream_source(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files of ``path``.

    A single file is addressed through a one-name glob, which the file stream
    source accepts. Without ``schema`` it is read from the files once.
    ``max_bytes_per_trigger`` caps a micro-batch's input (whole files), the
    size side of a "every N seconds or M bytes" delivery buffer.
    """
    if schema is None:
        schema = spark.read.format(fmt).load(path).schema
    location = path
    if os.path.splitext(path.rstrip("/"))[1]:
        parent, name = os.path.split(path.rstrip("/"))
        location = f"{parent}/{{{name}}}"
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.load(location)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, trigger_seconds: int | None = None,
                        timeout_seconds: int | None = None) -> None:
    """Start a query and block until it has processed everything available.

    With ``trigger_seconds`` the query keeps running on that processing-time
    trigger (the caller stops it); otherwise it runs with ``availableNow`` and
    stops by itself once caught up. Failures are raised, and so is a timeout;
    the next run resumes from the checkpoint.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger_seconds:
        query = writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
        query.processAllAvailable()
        query.stop()
    else:
        query = writer.trigger(availableNow=True).start()
        if query.awaitTermination(timeout_seconds) is False:
            query.stop()
            raise TimeoutError(f"the stream was not caught up after {timeout_seconds} seconds")
    if query.exception() is not None:
        raise query.exception()


def write_batch_folder(df: DataFrame, base: str, batch_id: int, fmt: str = "parquet", **options: str) -> None:
    """Write one micro-batch's rows to ``base/batch_id=N``, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).options(**options).save(f"{base}/batch_id={batch_id}")


def read_batch_folders(spark: SparkSession, base: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """All rows written by :func:`write_batch_folder` under ``base`` (empty if none)."""
    if not path_exists(spark, base):
        return spark.createDataFrame([], schema)
    df = spark.read.format(fmt).schema(schema).load(base)
    return df.drop("batch_id") if "batch_id" in df.columns else df
