"""Spot-price responses -> normalized price ticks, and the responses that are rejected.

A response body is parsed once into a VARIANT, which
keeps JSON types: an absent amount, a JSON null, a number and numeric text
are all told apart without string matching on the raw body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.json import whole_json
from marquee.functions.timefmt import iso_utc_python, utc_hour

# Numeric text accepted for an amount: plain or exponent form, optional blanks around.
NUMERIC_TEXT_PATTERN = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"
NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _amount(body: Column, missing_amount: float) -> tuple[Column, Column]:
    """(amount as double, usable flag) from a parsed body."""
    raw = F.try_variant_get(body, "$.data.amount", "variant")
    kind = F.schema_of_variant(raw)
    as_text = F.try_variant_get(raw, "$", "string")
    is_number = kind.isin(*NUMERIC_VARIANT_TYPES) | kind.startswith("DECIMAL")
    is_numeric_text = (kind == "STRING") & as_text.rlike(NUMERIC_TEXT_PATTERN)
    value = (F.when(raw.isNull(), F.lit(missing_amount))
             .when(is_number, F.try_variant_get(raw, "$", "double"))
             .when(is_numeric_text, F.trim(as_text).try_cast("double")))
    usable = raw.isNull() | is_number | is_numeric_text
    return value, usable


def classify_responses(responses: DataFrame, missing_amount: float = 0.0) -> DataFrame:
    """Every response with its tick fields and ``reject_reason`` (NULL when accepted).

    Reasons, first that applies: connection_failed (no status), bad_status
    (not 200), bad_value (body not JSON, or amount unusable: JSON null, or
    text that is not a number). An absent amount becomes ``missing_amount``.
    """
    body = whole_json(F.col("body"))
    amount, usable = _amount(body, missing_amount)
    reason = (F.when(F.col("status").isNull(), "connection_failed")
              .when(F.col("status") != 200, "bad_status")
              .when(body.isNull() | ~usable, "bad_value"))
    return responses.select(
        "*",
        F.try_variant_get(body, "$.data.base", "string").alias("base"),
        F.try_variant_get(body, "$.data.currency", "string").alias("currency"),
        amount.alias("amount"),
        iso_utc_python(F.col("fetched_at")).alias("timestamp"),
        reason.alias("reject_reason"),
    )


def normalize_ticks(responses: DataFrame, missing_amount: float = 0.0) -> DataFrame:
    """Accepted responses as ticks: response_id, base, currency, amount, timestamp."""
    return (classify_responses(responses, missing_amount).filter(F.col("reject_reason").isNull())
            .select("response_id", "base", "currency", "amount", "timestamp"))


def tick_rejects(responses: DataFrame) -> DataFrame:
    """Responses that are not accepted, with the first reason that applies."""
    return (classify_responses(responses).filter(F.col("reject_reason").isNotNull())
            .select("response_id", "symbol", "status", "reject_reason"))


def price_ohlc_by_hour(responses: DataFrame) -> DataFrame:
    """Open, high, low, close and tick count per base and UTC hour of fetch time.

    Open and close are the amounts of the earliest and latest tick (ties by
    response_id), taken as min/max of (time, id, amount) structs so the whole
    roll-up is one partially-aggregated pass.
    """
    ticks = classify_responses(responses).filter(F.col("reject_reason").isNull())
    order = F.struct("fetched_at", "response_id", "amount")
    return ticks.groupBy("base", utc_hour(F.col("fetched_at")).alias("hour")).agg(
        F.min(order)["amount"].alias("open"),
        F.max("amount").alias("high"),
        F.min("amount").alias("low"),
        F.max(order)["amount"].alias("close"),
        F.count(F.lit(1)).alias("ticks"),
    )


_CLASSIFIED_SQL = r"""
WITH p AS (
  SELECT *, json_valid(body) AS is_json,
         CASE WHEN json_valid(body) THEN json_type(body, '$.data.amount') END AS amount_type,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.data.amount') END AS amount_text
  FROM price_responses),
c AS (
  SELECT *,
    CASE WHEN amount_type IS NULL THEN 0.0
         WHEN amount_type IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(amount_text AS DOUBLE)
         WHEN amount_type = 'VARCHAR'
              AND regexp_full_match(amount_text, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*')
           THEN CAST(trim(amount_text) AS DOUBLE) END AS amount,
    CASE WHEN status IS NULL THEN 'connection_failed' WHEN status <> 200 THEN 'bad_status'
         WHEN NOT coalesce(is_json, false) THEN 'bad_value'
         WHEN amount_type IS NOT NULL AND NOT (amount_type IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              OR (amount_type = 'VARCHAR' AND regexp_full_match(amount_text,
                  '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*'))) THEN 'bad_value' END AS reject_reason
  FROM p)
"""

NORMALIZE_TICKS_SQL = _CLASSIFIED_SQL + r"""
SELECT response_id, json_extract_string(body, '$.data.base') AS base,
       json_extract_string(body, '$.data.currency') AS currency, amount,
       CASE WHEN microsecond(fetched_at) % 1000000 = 0
            THEN strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S') || '+00:00'
            ELSE strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' END AS "timestamp"
FROM c WHERE reject_reason IS NULL
"""

TICK_REJECTS_SQL = _CLASSIFIED_SQL + """
SELECT response_id, symbol, status, reject_reason FROM c WHERE reject_reason IS NOT NULL
"""

PRICE_OHLC_BY_HOUR_SQL = _CLASSIFIED_SQL + """
, t AS (
  SELECT json_extract_string(body, '$.data.base') AS base, date_trunc('hour', fetched_at) AS hour, amount,
         row_number() OVER (PARTITION BY json_extract_string(body, '$.data.base'), date_trunc('hour', fetched_at)
                            ORDER BY fetched_at, response_id) AS first_rn,
         row_number() OVER (PARTITION BY json_extract_string(body, '$.data.base'), date_trunc('hour', fetched_at)
                            ORDER BY fetched_at DESC, response_id DESC) AS last_rn
  FROM c WHERE reject_reason IS NULL)
SELECT base, hour, max(CASE WHEN first_rn = 1 THEN amount END) AS open, max(amount) AS high, min(amount) AS low,
       max(CASE WHEN last_rn = 1 THEN amount END) AS close, CAST(count(*) AS BIGINT) AS ticks
FROM t GROUP BY base, hour
"""
