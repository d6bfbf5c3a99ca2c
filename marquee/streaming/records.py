"""Typing of the mixed event stream: price ticks, web events and invalid payloads.

Each record's ``data`` is parsed once into a VARIANT. The same expressions
serve batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.json import whole_json

RECORD_COLUMNS = ["sequence_number", "shard_id", "arrived_at", "partition_key", "data"]
TICK = "tick"
WEB_EVENT = "web_event"
INVALID = "invalid"


def _member(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def is_json_object(data: Column) -> Column:
    """Whether a payload is one JSON object with nothing behind it."""
    return F.coalesce(F.schema_of_variant(whole_json(data)).startswith("OBJECT"), F.lit(False))


def payload_kind(data: Column) -> Column:
    """tick: a JSON object with a base member; web_event: with an event_type member; else invalid."""
    v = whole_json(data)
    is_object = is_json_object(data)
    has_base = _member(v, "$.base", "variant").isNotNull()
    has_type = _member(v, "$.event_type", "variant").isNotNull()
    return (F.when(is_object & has_base, F.lit(TICK))
            .when(is_object & has_type, F.lit(WEB_EVENT))
            .otherwise(F.lit(INVALID)))


def type_records(records: DataFrame) -> DataFrame:
    """Records with ``kind`` and typed tick and web-event fields (NULL when not that kind)."""
    v = whole_json(F.col("data"))
    kind = payload_kind(F.col("data"))
    tick = kind == TICK
    web = kind == WEB_EVENT

    def when(cond: Column, value: Column) -> Column:
        return F.when(cond, value)

    return records.select(
        *RECORD_COLUMNS,
        kind.alias("kind"),
        when(tick, _member(v, "$.base", "string")).alias("base"),
        when(tick, _member(v, "$.currency", "string")).alias("currency"),
        when(tick, _member(v, "$.amount", "double")).alias("amount"),
        when(tick, _member(v, "$.timestamp", "string").try_cast("timestamp")).alias("tick_time"),
        when(web, _member(v, "$.event_id", "string")).alias("event_id"),
        when(web, _member(v, "$.event_type", "string")).alias("event_type"),
        when(web, _member(v, "$.event_timestamp", "string").try_cast("timestamp")).alias("event_time"),
        when(web, _member(v, "$.user.user_id", "bigint")).alias("user_id"),
        when(web, _member(v, "$.user.session_id", "string")).alias("session_id"),
        when(web, _member(v, "$.page_url", "string")).alias("page_url"),
        when(web, _member(v, "$.order.total", "double")).alias("order_total"),
    )


def web_events(records: DataFrame) -> DataFrame:
    """Records that are JSON objects with an event type, with their typed fields.

    ``geo`` and ``utm`` are maps of the members' texts, NULL where the object is absent.
    """
    v = whole_json(F.col("data"))
    return records.filter(is_json_object(F.col("data")) & _member(v, "$.event_type", "variant").isNotNull()).select(
        *RECORD_COLUMNS,
        _member(v, "$.event_id", "string").alias("event_id"),
        _member(v, "$.event_type", "string").alias("event_type"),
        _member(v, "$.event_timestamp", "string").try_cast("timestamp").alias("event_time"),
        _member(v, "$.user.user_id", "bigint").alias("user_id"),
        _member(v, "$.user.session_id", "string").alias("session_id"),
        _member(v, "$.page_url", "string").alias("page_url"),
        _member(v, "$.order.total", "double").alias("order_total"),
        _member(v, "$.geo", "map<string,string>").alias("geo"),
        _member(v, "$.utm", "map<string,string>").alias("utm"),
    )


def price_ticks(records: DataFrame) -> DataFrame:
    """Records that are JSON objects with a base, with their typed fields."""
    v = whole_json(F.col("data"))
    return records.filter(is_json_object(F.col("data")) & _member(v, "$.base", "variant").isNotNull()).select(
        *RECORD_COLUMNS,
        _member(v, "$.base", "string").alias("base"),
        _member(v, "$.amount", "double").alias("amount"),
        _member(v, "$.timestamp", "string").try_cast("timestamp").alias("tick_time"),
    )


TYPED_COLUMNS = [*RECORD_COLUMNS, "kind", "base", "currency", "amount", "tick_time", "event_id", "event_type",
                 "event_time", "user_id", "session_id", "page_url"]


# The typed records in DuckDB SQL, as a CTE named ``typed`` over ``stream_records``.
TYPED_RECORDS_CTE = """
WITH v AS (
  SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM stream_records),
p AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object FROM v),
typed AS (
  SELECT sequence_number, shard_id, arrived_at, partition_key, data,
    CASE WHEN is_object AND json_extract(j, '$.base') IS NOT NULL THEN 'tick'
         WHEN is_object AND json_extract(j, '$.event_type') IS NOT NULL THEN 'web_event'
         ELSE 'invalid' END AS kind,
    is_object, CASE WHEN is_object THEN j END AS j
  FROM p),
typed_fields AS (
  SELECT t.*,
    CASE WHEN kind = 'tick' THEN json_extract_string(j, '$.base') END AS base,
    CASE WHEN kind = 'tick' THEN json_extract_string(j, '$.currency') END AS currency,
    CASE WHEN kind = 'tick' THEN TRY_CAST(json_extract_string(j, '$.amount') AS DOUBLE) END AS amount,
    CASE WHEN kind = 'tick' THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) END AS tick_time,
    CASE WHEN kind = 'web_event' THEN json_extract_string(j, '$.event_id') END AS event_id,
    CASE WHEN kind = 'web_event' THEN json_extract_string(j, '$.event_type') END AS event_type,
    CASE WHEN kind = 'web_event'
         THEN TRY_CAST(json_extract_string(j, '$.event_timestamp') AS TIMESTAMPTZ) END AS event_time,
    CASE WHEN kind = 'web_event' THEN TRY_CAST(json_extract_string(j, '$.user.user_id') AS BIGINT) END AS user_id,
    CASE WHEN kind = 'web_event' THEN json_extract_string(j, '$.user.session_id') END AS session_id,
    CASE WHEN kind = 'web_event' THEN json_extract_string(j, '$.page_url') END AS page_url,
    CASE WHEN kind = 'web_event' THEN TRY_CAST(json_extract_string(j, '$.order.total') AS DOUBLE) END
      AS order_total
  FROM typed t),
web_deliveries AS (
  SELECT sequence_number, shard_id, arrived_at, partition_key, data, json_extract_string(j, '$.event_id') AS event_id,
    json_extract_string(j, '$.event_type') AS event_type,
    TRY_CAST(json_extract_string(j, '$.event_timestamp') AS TIMESTAMPTZ) AS event_time,
    TRY_CAST(json_extract_string(j, '$.user.user_id') AS BIGINT) AS user_id,
    json_extract_string(j, '$.user.session_id') AS session_id, json_extract_string(j, '$.page_url') AS page_url,
    json_extract_string(j, '$.utm.campaign') AS campaign,
    TRY_CAST(json_extract_string(j, '$.order.total') AS DOUBLE) AS order_total, j
  FROM typed WHERE json_extract(j, '$.event_type') IS NOT NULL),
web AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shard_id, sequence_number ORDER BY arrived_at, data, partition_key) AS rn
                 FROM web_deliveries) WHERE rn = 1)
"""

STREAM_READ_TYPED_SQL = TYPED_RECORDS_CTE + """
SELECT sequence_number, shard_id, arrived_at, partition_key, data, kind, base, currency, amount, tick_time,
       event_id, event_type, event_time, user_id, session_id, page_url
FROM typed_fields
"""
