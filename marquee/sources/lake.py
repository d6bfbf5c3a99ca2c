"""Lake tables: raw snapshot scans, path tables and catalog tables.

A *path table* is a folder of files in one format, addressed by its path. A
*catalog table* is addressed by ``namespace.table`` through the session
catalog. Formats are arguments (Parquet by default) so the same jobs run over
any file-based source registered with Spark.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import delete_own_path, new_run_dir


def table_file(root: str, name: str) -> str:
    """Location of one raw table inside a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole Parquet file or folder."""
    return spark.read.parquet(path)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the raw table ``name`` from a folder of Parquet tables."""
    return parquet_scan(spark, table_file(root, name))


def path_table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Current state of a path table."""
    return spark.read.format(fmt).load(path)


def try_path_table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """Current state of a path table, or None when nothing was written there yet."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def path_table_overwrite(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                         compression: str | None = None) -> None:
    """Replace the whole table at ``path`` with ``df``.

    ``df`` must not read from ``path`` itself: Spark deletes the target before
    it reads the source. Use :func:`overwrite_from_self` for that case.
    """
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.save(path)


def stage(df: DataFrame, purpose: str = "staging", fmt: str = "parquet") -> tuple[DataFrame, str]:
    """Materialise ``df`` under the shared checkpoint root and read it back.

    This cuts the lineage to the inputs, so the result can replace one of them.
    Returns the re-read frame and the folder, which the caller deletes when done.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, purpose)
    df.write.format(fmt).save(folder)
    return spark.read.format(fmt).load(folder), folder


@contextmanager
def stored_once(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` as a private copy for steps that read it several times; its rows are computed once. The copy goes afterwards."""
    stored, folder = stage(df, "stored")
    try:
        yield stored
    finally:
        delete_own_path(df.sparkSession, folder)


def overwrite_from_self(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df`` even when ``df`` reads that table.

    The result is first written to a private staging folder; the table is then
    overwritten from the staged copy. Single writer, not atomic: a reader that
    lists the folder during the second write can see it half written.
    """
    staged, folder = stage(df, "overwrite", fmt)
    replace_from_stage(staged, folder, lambda: path_table_overwrite(staged, path, fmt))


def replace_from_stage(staged: DataFrame, folder: str, write) -> None:
    """Run ``write`` (which replaces a table from ``staged``); drop the staged copy only on success.

    If the replacement fails part-way, the table may be incomplete; the staged
    copy then holds the full new state and its location is in the error.
    """
    try:
        write()
    except Exception as exc:
        raise RuntimeError(f"replacing the table failed; its new state is kept at {folder}") from exc
    delete_own_path(staged.sparkSession, folder)


def quote_ident(name: str) -> str:
    """Quote a possibly qualified identifier for SQL text."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """CREATE NAMESPACE IF NOT EXISTS, optionally at a storage location."""
    sql = f"CREATE NAMESPACE IF NOT EXISTS {quote_ident(namespace)}"
    if location:
        sql += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(sql)


def ensure_table(spark: SparkSession, name: str, like: DataFrame, fmt: str = "parquet") -> bool:
    """Create an empty catalog table with ``like``'s schema unless it exists.

    The namespace is created first when missing. Returns True when the table
    was created by this call.
    """
    namespace, _, _ = name.rpartition(".")
    if namespace:
        ensure_namespace(spark, namespace)
    if spark.catalog.tableExists(name):
        return False
    spark.catalog.createTable(name, source=fmt, schema=like.schema)
    return True


def insert_overwrite(df: DataFrame, name: str) -> None:
    """Replace a catalog table's rows, keeping its definition.

    Columns are matched by position, as INSERT OVERWRITE does, so ``df`` is
    first projected onto the table's column names.
    """
    spark = df.sparkSession
    target_cols = spark.table(name).columns
    missing = [c for c in target_cols if c not in df.columns]
    if missing:
        raise ValueError(f"frame lacks columns {missing} of table {name}")
    df.select(*target_cols).write.insertInto(name, overwrite=True)


def switch_files(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Replace a catalog table's rows with ``df``, which may read the table, in one write.

    The rows go to a new folder beside the table, and the catalog then points the table there. Until that
    moment, and if the write fails, the table keeps its old state. The former files stay for readers that
    still hold them.
    """
    spark = df.sparkSession
    namespace, _, table = name.rpartition(".")
    folder = f"{spark.catalog.getDatabase(namespace or spark.catalog.currentDatabase()).locationUri}/{table}-{uuid.uuid4().hex}"
    df.select(*[F.col(f.name).cast(f.dataType) for f in spark.table(name).schema]).write.format(fmt).save(folder)
    spark.sql(f"ALTER TABLE {quote_ident(name)} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)


def materialize_model(df: DataFrame, name: str, materialized: str = "table") -> DataFrame:
    """Store a model as a table (rebuilt on each run) or keep it lazy (ephemeral)."""
    if materialized == "ephemeral":
        return df
    if materialized != "table":
        raise ValueError(f"unknown materialization {materialized!r}")
    namespace, _, _ = name.rpartition(".")
    if namespace:
        ensure_namespace(df.sparkSession, namespace)
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of a table, as shown after a merge."""
    return df.limit(n)
