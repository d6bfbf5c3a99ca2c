"""Delivery of the event stream: typed table, gzip archive, document index, fan-out.

Every job reads the stream incrementally with a checkpoint, so a restart
resumes after the last committed micro-batch and neither loses nor repeats
records.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

from marquee.functions.json import whole_json
from marquee.functions.timefmt import utc_hour
from marquee.streaming.io import read_batch_folders, run_until_caught_up, write_batch_folder
from marquee.streaming.records import (
    INVALID, RECORD_COLUMNS, TYPED_COLUMNS, TYPED_RECORDS_CTE, is_json_object, payload_kind, type_records)

# Archive files close at 5 MB of text.
FILE_BYTES = 5 * 1024 * 1024
ALL_DOCUMENTS = "all_documents"
KEPT, DROPPED, FAILED = "ok", "dropped", "failed"
FAILED_ONLY = "failed_only"

INDEX_SCHEMA = StructType([
    StructField("sequence_number", StringType()), StructField("arrived_at", TimestampType()),
    StructField("partition_key", StringType()), StructField("kind", StringType()),
    StructField("document", StringType()),
])
FAILED_SCHEMA = StructType([
    StructField("sequence_number", StringType()), StructField("arrived_at", TimestampType()),
    StructField("partition_key", StringType()), StructField("data", StringType()),
    StructField("error", StringType()),
])
MANIFEST_SCHEMA = StructType([
    StructField("sequence_number", StringType()), StructField("arrived_at", TimestampType()),
    StructField("archived", BooleanType()), StructField("indexed", BooleanType()),
])
ARCHIVE_SCHEMA = StructType([StructField("value", StringType())])


def read_typed(stream: DataFrame, out_path: str, checkpoint: str, **run_options) -> DataFrame:
    """Append every record, with its kind and typed fields, to a Parquet table."""
    typed = type_records(stream).select(*TYPED_COLUMNS)
    run_until_caught_up(typed.writeStream.format("parquet").option("path", out_path),
                        checkpoint, **run_options)
    return stream.sparkSession.read.parquet(out_path)


# Line breaks can't stand in a line. A line that begins with MARK holds MARK, line feed and carriage return as two characters.
MARK = "\x01"
ESCAPES = [(MARK, MARK + "a"), ("\n", MARK + "n"), ("\r", MARK + "r")]


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    return reduce(lambda value, pair: F.replace(value, F.lit(pair[0]), F.lit(pair[1])), pairs, text)


def archive_line(payload: Column) -> Column:
    """A payload as one line: itself, unless it has line breaks or begins with MARK."""
    odd = payload.contains("\n") | payload.contains("\r") | payload.startswith(MARK)
    return F.when(odd, F.concat(F.lit(MARK), _replaced(payload, ESCAPES))).otherwise(F.coalesce(payload, F.lit("")))


def archived_payload(line: Column) -> Column:
    """The payload behind a line of :func:`archive_line`."""
    return F.when(line.startswith(MARK), _replaced(F.substring(line, 2, 2**31 - 1), [(b, a) for a, b in reversed(ESCAPES)])).otherwise(line)


def write_archive(payloads: DataFrame, prefix: str, batch_id: int, max_file_bytes: int) -> None:
    """Write a micro-batch's ``data`` as lines of gzip text files of about ``max_file_bytes`` of text at most.

    The line limit of a file follows from the batch's mean line, so nothing is shuffled to cut files.
    """
    lines = payloads.select(archive_line(F.col("data")).alias("value"))
    count, size = lines.agg(F.count("*"), F.sum(F.octet_length("value") + 1)).first()
    per_file = max(1, count * max_file_bytes // max(1, size or 0))
    write_batch_folder(lines, prefix, batch_id, fmt="text", compression="gzip", maxRecordsPerFile=str(per_file))


def archive_gzip(stream: DataFrame, prefix: str, checkpoint: str, max_file_bytes: int = FILE_BYTES,
                 **run_options) -> DataFrame:
    """Archive each payload as one line of gzip text files under ``prefix``.

    Files close at the end of each trigger (``trigger_seconds``, 60 s in
    service) or at ``max_file_bytes`` of text. Returns the archived lines read back.
    """
    run_until_caught_up(stream.writeStream.foreachBatch(
        lambda batch, batch_id: write_archive(batch, prefix, batch_id, max_file_bytes)), checkpoint, **run_options)
    return read_archive(stream.sparkSession, prefix)


def _documents(batch: DataFrame) -> DataFrame:
    return batch.select(*RECORD_COLUMNS, payload_kind(F.col("data")).alias("kind"))


def index_documents(stream: DataFrame, index_path: str, failed_path: str, checkpoint: str,
                    **run_options) -> DataFrame:
    """Index each record that is a JSON object (tick or web event) as a document.

    Records that cannot be indexed are written, with the reason, to
    ``failed_path``. Each micro-batch overwrites its own folder in both
    tables, so a replayed batch is indexed once.
    """
    def deliver(batch: DataFrame, batch_id: int) -> None:
        docs = _documents(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch_folder(docs.filter(F.col("kind") != INVALID).select(
                "sequence_number", "arrived_at", "partition_key", "kind", F.col("data").alias("document")),
                index_path, batch_id)
            write_batch_folder(docs.filter(F.col("kind") == INVALID).select(
                "sequence_number", "arrived_at", "partition_key", "data",
                F.lit("payload is not a JSON object").alias("error")), failed_path, batch_id)
        finally:
            docs.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(deliver), checkpoint, **run_options)
    return read_batch_folders(stream.sparkSession, index_path, INDEX_SCHEMA)


STATUS_SCHEMA = StructType([
    StructField("sequence_number", StringType()), StructField("arrived_at", TimestampType()),
    StructField("partition_key", StringType()), StructField("status", StringType()),
    StructField("data", StringType()),
])


def deliver_fan_out(stream: DataFrame, index_path: str, archive_path: str, manifest_path: str, checkpoint: str,
                    mode: str = ALL_DOCUMENTS, transform: Callable[[DataFrame], DataFrame] | None = None,
                    failed_path: str | None = None, status_path: str | None = None, max_file_bytes: int = FILE_BYTES, **run_options) -> DataFrame:
    """Fan one read of each micro-batch out to the document index and the gzip archive.

    ``all_documents`` archives every record; ``failed_only`` archives only the
    records that could not be indexed. An optional ``transform`` hook (see
    :func:`transform_records`) runs first: dropped records are not delivered,
    failed ones go to ``failed_path``, and ``status_path`` logs every record's
    status. A manifest row per delivered record says where it went. Returns
    the manifest.
    """
    if mode not in (ALL_DOCUMENTS, FAILED_ONLY):
        raise ValueError(f"unknown delivery mode {mode!r}")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        hooked = transform_records(batch, transform).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if status_path:
                write_batch_folder(hooked.select("sequence_number", "arrived_at", "partition_key", "status", "data"),
                                   status_path, batch_id)
            if transform is not None and failed_path:
                write_batch_folder(hooked.filter(F.col("status") == FAILED).select(
                    "sequence_number", "arrived_at", "partition_key", "data",
                    F.lit("record hook failed the record").alias("error")), failed_path, batch_id)
            docs = _documents(hooked.filter(F.col("status") == KEPT)).withColumn("is_object", is_json_object(F.col("data")))
            indexed = F.col("is_object")
            write_batch_folder(docs.filter(indexed).select(
                "sequence_number", "arrived_at", "partition_key", "kind", F.col("data").alias("document")),
                index_path, batch_id)
            archived = F.lit(True) if mode == ALL_DOCUMENTS else ~indexed
            write_archive(docs.filter(archived), archive_path, batch_id, max_file_bytes)
            write_batch_folder(docs.select("sequence_number", "arrived_at", archived.alias("archived"),
                                           indexed.alias("indexed")), manifest_path, batch_id)
        finally:
            hooked.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(deliver), checkpoint, **run_options)
    return read_batch_folders(stream.sparkSession, manifest_path, MANIFEST_SCHEMA)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Payloads of an archive written by :func:`write_archive`, as ``line``."""
    return read_batch_folders(spark, archive_path, ARCHIVE_SCHEMA, fmt="text").select(archived_payload(F.col("value")).alias("line"))


def restore_index(spark: SparkSession, archive_path: str, index_path: str) -> DataFrame:
    """Rebuild the document index at ``index_path`` from the archive alone, replacing what stands there.

    Payloads that aren't price ticks or web events stay out, as when the stream is indexed. Returns the index: ``document``, ``kind``.
    """
    documents = read_archive(spark, archive_path).select(F.col("line").alias("document"), payload_kind(F.col("line")).alias("kind"))
    documents.where(F.col("kind") != INVALID).write.mode("overwrite").parquet(index_path)
    return spark.read.parquet(index_path)


def document_copies(index: DataFrame) -> DataFrame:
    """Each distinct document of an index with its kind and how many records have it."""
    return index.groupBy("document", "kind").agg(F.count("*").alias("copies"))


def transform_records(records: DataFrame, fn: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Apply an optional user function before delivery.

    ``fn`` maps records to records with a ``status`` column: ok (delivered),
    dropped (skipped on purpose) or failed (sent to the failure table). It
    may also rewrite ``data``. Without ``fn`` every record is kept unchanged.
    """
    if fn is None:
        return records.withColumn("status", F.lit(KEPT))
    out = fn(records)
    if "status" not in out.columns:
        raise ValueError("the transform must return a status column")
    return out


def per_record_hook(fn: Callable[[str | None], tuple[str, str | None]]) -> Callable[[DataFrame], DataFrame]:
    """Turn a per-record Python function into a transform hook.

    ``fn(data) -> (status, new_data)`` runs inside ``mapInPandas`` on Arrow
    batches of each partition; ``new_data`` None keeps the payload.
    """
    def hook(records: DataFrame) -> DataFrame:
        schema = StructType([*records.schema.fields, StructField("status", StringType())])

        def apply(batches):
            for pdf in batches:
                results = [fn(d) for d in pdf["data"]]
                pdf = pdf.copy()
                pdf["status"] = [r[0] for r in results]
                pdf["data"] = [d if r[1] is None else r[1] for d, r in zip(pdf["data"], results)]
                yield pdf

        return records.mapInPandas(apply, schema)

    return hook


def drop_empty_fail_invalid(records: DataFrame) -> DataFrame:
    """Example hook: drop empty payloads, fail other payloads that are not JSON objects."""
    kind = payload_kind(F.col("data"))
    status = (F.when(F.trim(F.col("data")) == "", F.lit(DROPPED))
              .when(kind == INVALID, F.lit(FAILED))
              .otherwise(F.lit(KEPT)))
    return records.withColumn("status", status)


def keep_objects(records: DataFrame) -> DataFrame:
    """Hook that keeps JSON objects, drops other JSON values and blank payloads, and fails what isn't JSON."""
    data = F.col("data")
    status = (F.when(data.isNull() | data.rlike(r"^\s*$"), F.lit(DROPPED))
              .when(whole_json(data).isNull(), F.lit(FAILED))
              .when(is_json_object(data), F.lit(KEPT))
              .otherwise(F.lit(DROPPED)))
    return records.withColumn("status", status)


def count_statuses(statuses: DataFrame) -> DataFrame:
    """Kept, dropped and failed records per UTC hour of arrival and partition key, from a status log."""
    return statuses.groupBy(utc_hour(F.col("arrived_at")).alias("hour"), "partition_key").agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in (KEPT, DROPPED, FAILED)])


STREAM_ARCHIVE_GZIP_SQL = "SELECT data AS line FROM stream_records"

STREAM_INDEX_DOCUMENTS_SQL = TYPED_RECORDS_CTE + """
SELECT sequence_number, arrived_at, partition_key, kind, data AS document FROM typed WHERE kind <> 'invalid'
"""

ARCHIVE_INDEX_RESTORE_SQL = TYPED_RECORDS_CTE + """
SELECT data AS document, kind, count(*) AS copies FROM typed WHERE kind <> 'invalid' GROUP BY ALL
"""

STREAM_DELIVERY_SQL = TYPED_RECORDS_CTE + """
SELECT sequence_number, arrived_at, true AS archived, is_object AS indexed FROM typed
"""
