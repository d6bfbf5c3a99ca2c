"""Rows <-> keyed JSON records, and JSON renderings of query results."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import new_run_dir

# JSON rendering: NULL members kept, timestamps ISO-8601 with microseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_json(columns: list[str] | None = None) -> Column:
    """The row (or ``columns``) as one JSON object text."""
    cols = columns if columns is not None else ["*"]
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def encode_records(df: DataFrame, key: Column | str | None = None, default_key: str = "default",
                   columns: list[str] | None = None) -> DataFrame:
    """Each row as a stream record ``(key, value)``.

    ``value`` is the row as a JSON object; ``key`` is taken from a column (or
    expression) as text and falls back to ``default_key`` when NULL.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    key_text = F.lit(default_key) if key_col is None else F.coalesce(key_col.cast("string"), F.lit(default_key))
    return df.select(key_text.alias("key"), row_json(columns or df.columns).alias("value"))


def result_rows_json(df: DataFrame) -> DataFrame:
    """A query result as one JSON object per row (``row_json``)."""
    return df.select(row_json(df.columns).alias("row_json"))


def result_envelope(df: DataFrame, max_rows: int = 1000, spill_path: str | None = None) -> dict:
    """The response envelope ``{"data": [...], "metadata": {...}}`` of a result.

    Results of up to ``max_rows`` rows are inlined. Larger results are written
    as JSON-lines files under ``spill_path`` (by default a new folder on the
    shared storage) and the envelope names that location instead of carrying the rows through the driver.
    """
    rows = result_rows_json(df)
    head = [r.row_json for r in rows.limit(max_rows + 1).collect()]
    if len(head) <= max_rows:
        data = [json.loads(x) for x in head]
        return {"data": data, "metadata": {"row_count": len(data), "column_names": df.columns}}
    spill_path = spill_path or new_run_dir(df.sparkSession, "answers")
    rows.write.mode("errorifexists").text(spill_path)
    count = df.sparkSession.read.text(spill_path).count()
    return {"data": [], "metadata": {"row_count": count, "column_names": df.columns, "data_location": spill_path}}
