"""Operational databases: where landing CSV files are loaded and snapshots come from.

Two implementations share one small interface:

* :class:`JdbcDatabase` talks to a relational database through Spark's JDBC
  source: partitioned parallel reads, batched appends, table listing through
  ``information_schema``;
* :class:`CatalogDatabase` uses a namespace of the Spark catalog as the
  database. It serves where no database server is available and its tables
  are addressable by three-part name (``spark_catalog.<schema>.<table>``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.lake import ensure_namespace, quote_ident


class CatalogDatabase:
    """A schema of the Spark catalog used as an operational database."""

    def __init__(self, spark: SparkSession, schema: str = "public", catalog: str = "spark_catalog"):
        self.spark = spark
        self.schema = schema
        self.catalog = catalog
        ensure_namespace(spark, schema)

    def name(self, table: str) -> str:
        """Three-part name of ``table``."""
        return f"{self.catalog}.{self.schema}.{table}"

    def list_tables(self) -> list[str]:
        """Tables and views of the schema; session-temporary views are not part of it."""
        return sorted({t.name for t in self.spark.catalog.listTables(self.schema) if not t.isTemporary})

    def read(self, table: str, partition_column: str | None = None, num_partitions: int = 8) -> DataFrame:
        """Read a table; files split into tasks by themselves, so the partition hint is not needed."""
        return self.spark.table(self.name(table))

    def create_if_missing(self, table: str, like: DataFrame) -> bool:
        if self.spark.catalog.tableExists(f"{self.schema}.{table}"):
            return False
        self.spark.catalog.createTable(f"{self.schema}.{table}", source="parquet", schema=like.schema)
        return True

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows, matching columns by name; columns the table lacks are an error."""
        self.create_if_missing(table, df)
        target = self.read(table)
        extra = [c for c in df.columns if c not in target.columns]
        if extra:
            raise ValueError(f"table {table} has no columns {extra}")
        types = dict(target.dtypes)
        aligned = df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c)
                              for c in target.columns])
        aligned.write.insertInto(self.name(table))

    def replace(self, df: DataFrame, table: str) -> None:
        """Drop and recreate ``table`` with ``df``'s schema and rows."""
        df.write.mode("overwrite").format("parquet").saveAsTable(f"{self.schema}.{table}")


class JdbcDatabase:
    """A relational database reached through Spark's JDBC data source."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 schema: str = "public", fetchsize: int = 10000, batchsize: int = 10000):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.schema = schema
        self.fetchsize = fetchsize
        self.batchsize = batchsize

    def name(self, table: str) -> str:
        return f"{self.schema}.{table}"

    def _reader(self):
        return self.spark.read.format("jdbc").option("url", self.url).options(
            fetchsize=str(self.fetchsize), **self.properties)

    def list_tables(self) -> list[str]:
        query = ("SELECT table_name FROM information_schema.tables "
                 f"WHERE table_schema = '{self.schema}' AND table_name LIKE '%'")
        return sorted(r[0] for r in self._reader().option("query", query).load().collect())

    def read(self, table: str, partition_column: str | None = None, num_partitions: int = 8) -> DataFrame:
        """Read a table; with ``partition_column`` the read is split into range partitions."""
        reader = self._reader().option("dbtable", self.name(table))
        if partition_column:
            bounds = self._reader().option(
                "query", f"SELECT min({partition_column}) AS lo, max({partition_column}) AS hi "
                         f"FROM {self.name(table)}").load().first()
            if bounds.lo is not None:
                reader = reader.options(partitionColumn=partition_column, lowerBound=str(bounds.lo),
                                        upperBound=str(bounds.hi), numPartitions=str(num_partitions))
        return reader.load()

    def create_if_missing(self, table: str, like: DataFrame) -> None:
        """Create ``table`` from ``like``'s columns when missing (an empty append creates it)."""
        self.append(like.limit(0), table)

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows; a missing table is created from ``df``'s columns."""
        (df.write.format("jdbc").mode("append").option("url", self.url)
         .option("dbtable", self.name(table)).option("batchsize", str(self.batchsize))
         .options(**self.properties).save())

    def replace(self, df: DataFrame, table: str) -> None:
        """Drop and recreate the table from ``df``."""
        (df.write.format("jdbc").mode("overwrite").option("url", self.url)
         .option("dbtable", self.name(table)).option("truncate", "false")
         .option("batchsize", str(self.batchsize)).options(**self.properties).save())


def register_jdbc_catalog(spark: SparkSession, name: str, url: str, properties: dict[str, str] | None = None) -> str:
    """Expose a JDBC database as catalog ``name``, so its tables read as ``name.schema.table``."""
    spark.conf.set(f"spark.sql.catalog.{name}", "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog")
    spark.conf.set(f"spark.sql.catalog.{name}.url", url)
    for key, value in (properties or {}).items():
        spark.conf.set(f"spark.sql.catalog.{name}.{key}", value)
    return name


def text_table_like(columns: list[str], spark: SparkSession) -> DataFrame:
    """An empty frame of text columns, to create a table from a CSV header."""
    return spark.createDataFrame([], ", ".join(f"{quote_ident(c)} string" for c in columns))
