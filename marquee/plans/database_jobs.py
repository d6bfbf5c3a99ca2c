"""Jobs between the landing area, the operational database and the lake.

* CSV ingest: every landing file appended, as text, to the table named by its
  folder; or each table dropped and reloaded from its newest file with
  inferred types.
* Snapshot export: every table of a database schema written in full to
  gzip-compressed Parquet under ``<root>/<schema>/<table>``, replacing the
  previous export, each row stamped with the load time.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.landing import field, fields_map, header_union, parse_headers, parse_landing, scan_inferred
from marquee.sources.database import text_table_like

LOAD_COLUMN = "dms_timestamp_col"


def _each_table(tables: list, fn) -> list:
    """Run ``fn`` for every table as concurrent Spark jobs of this application."""
    if not tables:
        return []
    with ThreadPoolExecutor(max_workers=min(len(tables), 8)) as pool:
        return list(pool.map(fn, tables))


def ingest_csv_to_database(lines: DataFrame, db) -> DataFrame:
    """Append every landing file's data lines as text rows to the table of its folder.

    A missing table is created with text columns from the union of its files'
    headers. The tables load concurrently from one cached parse. Returns one
    row per appended line: ``table_name, path, line_number, fields`` (header
    name -> value).
    """
    parsed = parse_landing(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = sorted(r.table_name for r in parsed.select("table_name").distinct().collect())

        def load(table: str) -> None:
            rows = parsed.filter(F.col("table_name") == table)
            columns = header_union(parse_headers(lines).filter(F.col("table_name") == table))
            db.create_if_missing(table, text_table_like(columns, lines.sparkSession))
            db.append(rows.select(*[field(c).alias(c) for c in columns]), table)

        _each_table(tables, load)
        return parsed.select("table_name", "path", "line_number", fields_map().alias("fields"))
    finally:
        parsed.unpersist()


def ingest_csv_replace_tables(lines: DataFrame, db) -> DataFrame:
    """Drop and reload each table from its newest landing file, types inferred, no index column.

    Tables reload concurrently. Returns one row per reloaded table:
    ``table_name, path, row_count, columns``.
    """
    spark = lines.sparkSession
    latest = (lines.withColumn("table_name", F.regexp_extract("path", r"([^/]+)/[^/]+$", 1))
              .groupBy("table_name").agg(F.max("path").alias("path")).collect())

    def reload(row) -> tuple:
        own = lines.filter(F.col("path") == row.path)
        typed = scan_inferred(parse_landing(own), header_union(parse_headers(own)))
        db.replace(typed, row.table_name)
        stored = db.read(row.table_name)
        return (row.table_name, row.path, stored.count(), ", ".join(f"{n} {t}" for n, t in stored.dtypes))

    report = _each_table(sorted(latest), reload)
    return spark.createDataFrame(report, "table_name string, path string, row_count bigint, columns string")


def with_load_time(df: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Stamp every row with the load time (the job's start when not given)."""
    stamp = F.current_timestamp() if load_time is None else F.lit(load_time).cast("timestamp")
    return df.withColumn(LOAD_COLUMN, stamp)


def database_snapshot_export(db, out_root: str, load_time: dt.datetime | None = None,
                             compression: str = "gzip", partition_columns: dict[str, str] | None = None,
                             num_partitions: int = 8) -> DataFrame:
    """Export every table of the database schema in full to Parquet folders.

    Each table goes to ``<out_root>/<schema>/<table>``, replacing what an
    earlier export left there, with ``dms_timestamp_col = load_time`` added.
    ``partition_columns`` names, per table, a numeric column for parallel
    range-partitioned reads from a JDBC database. Returns the exported rows
    read back: ``table_name``, ``record`` (the row's other columns as a JSON
    object, NULLs written as null) and the load time.
    """
    spark = db.spark
    exported = []
    for table in db.list_tables():
        path = f"{out_root.rstrip('/')}/{db.schema}/{table}"
        column = (partition_columns or {}).get(table)
        stamped = with_load_time(db.read(table, partition_column=column, num_partitions=num_partitions), load_time)
        stamped.write.mode("overwrite").option("compression", compression).parquet(path)
        back = spark.read.parquet(path)
        data_cols = [c for c in back.columns if c != LOAD_COLUMN]
        exported.append(back.select(
            F.lit(table).alias("table_name"),
            F.to_json(F.struct(*data_cols), {"ignoreNullFields": "false"}).alias("record"),
            F.col(LOAD_COLUMN)))
    out = exported[0]
    for part in exported[1:]:
        out = out.unionByName(part)
    return out
