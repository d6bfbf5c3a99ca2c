"""Expectation suites: named lists of checks run over a DataFrame.

Each check yields one row ``suite, check_name, column_name, element_count,
unexpected_count, success``. Row-level checks (not_null, between) of a suite
share a single aggregation pass; each uniqueness check is one grouping on its
column (partially aggregated, so a hot value costs one row per task). Column
order checks read only the schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

RESULT_SCHEMA = StructType([
    StructField("suite", StringType()),
    StructField("check_name", StringType()),
    StructField("column_name", StringType()),
    StructField("element_count", LongType()),
    StructField("unexpected_count", LongType()),
    StructField("success", BooleanType()),
])


@dataclass(frozen=True)
class Check:
    """One expectation. ``kind`` is columns_in_order, unique, not_null or between."""

    kind: str
    column: str | None = None
    columns: tuple[str, ...] = ()
    min_value: float | None = None
    max_value: float | None = None
    label: str | None = None  # column_name reported for columns_in_order


def expect_columns(columns: list[str], label: str | None = None) -> Check:
    """Column names equal ``columns`` in order and case."""
    return Check("columns_in_order", columns=tuple(columns), label=label)


def expect_unique(column: str) -> Check:
    """No non-NULL value occurs twice; every row of a repeated value is unexpected."""
    return Check("unique", column)


def expect_not_null(column: str) -> Check:
    """No value is NULL."""
    return Check("not_null", column)


def expect_between(column: str, min_value: float, max_value: float) -> Check:
    """Non-NULL values lie in [min_value, max_value]."""
    return Check("between", column, min_value=min_value, max_value=max_value)


def column_order_mismatches(actual: list[str], expected: list[str]) -> int:
    """Positions whose names differ, missing and extra positions included."""
    n = max(len(actual), len(expected))
    pad_a = list(actual) + [None] * (n - len(actual))
    pad_e = list(expected) + [None] * (n - len(expected))
    return sum(1 for a, e in zip(pad_a, pad_e) if a != e)


def _row(suite: str, check: str, column, unexpected) -> F.Column:
    return F.struct(
        F.lit(suite).alias("suite"),
        F.lit(check).alias("check_name"),
        F.lit(column).cast("string").alias("column_name"),
        F.col("__n").alias("element_count"),
        F.coalesce(unexpected.cast("bigint"), F.lit(0).cast("bigint")).alias("unexpected_count"),
    )


def validate_suite(df: DataFrame, suite: str, checks: list[Check]) -> DataFrame:
    """Run ``checks`` over ``df``; one result row per check, in check order.

    The row checks and the first uniqueness check share one pass: rows are
    grouped by the unique column (partially aggregated map-side) and the
    per-group flag counts are summed. Further uniqueness checks add one
    grouping each.
    """
    flag_aggs = []
    flag_names = []
    rows = []
    uniques = [c for c in checks if c.kind == "unique"]
    for i, check in enumerate(checks):
        name = f"__c{i}"
        if check.kind == "columns_in_order":
            bad = column_order_mismatches(df.columns, list(check.columns))
            rows.append((i, _row(suite, check.kind, check.label, F.lit(bad))))
        elif check.kind == "not_null":
            flag_aggs.append(F.count_if(F.col(check.column).isNull()).alias(name))
            flag_names.append(name)
            rows.append((i, _row(suite, check.kind, check.column, F.col(name))))
        elif check.kind == "between":
            c = F.col(check.column)
            outside = c.isNotNull() & ~c.between(F.lit(check.min_value), F.lit(check.max_value))
            flag_aggs.append(F.count_if(outside).alias(name))
            flag_names.append(name)
            rows.append((i, _row(suite, check.kind, check.column, F.col(name))))
        elif check.kind != "unique":
            raise ValueError(f"unknown check kind {check.kind!r}")

    def repeated_rows(column: str) -> F.Column:
        return F.sum(F.when(F.col(column).isNotNull() & (F.col("__k") > 1), F.col("__k")))

    extra_frames = []
    if uniques:
        first = uniques[0]
        grouped = df.groupBy(first.column).agg(F.count(F.lit(1)).alias("__k"), *flag_aggs)
        totals = grouped.agg(F.coalesce(F.sum("__k"), F.lit(0)).cast("bigint").alias("__n"),
                             repeated_rows(first.column).alias("__u"),
                             *[F.sum(n).alias(n) for n in flag_names])
        rows.append((checks.index(first), _row(suite, "unique", first.column, F.col("__u"))))
        for check in uniques[1:]:
            counts = df.groupBy(check.column).agg(F.count(F.lit(1)).alias("__k"))
            frame = counts.agg(F.coalesce(F.sum("__k"), F.lit(0)).cast("bigint").alias("__n"),
                               repeated_rows(check.column).alias("__u"))
            extra_frames.append(frame.select(_row(suite, "unique", check.column, F.col("__u")).alias("r"),
                                             F.lit(checks.index(check)).alias("__pos")))
    else:
        totals = df.agg(F.count(F.lit(1)).alias("__n"), *flag_aggs)

    packed = F.array(*[F.struct(r.alias("r"), F.lit(i).alias("__pos")) for i, r in rows])
    out = totals.select(F.inline(packed))
    for frame in extra_frames:
        out = out.unionByName(frame)
    return out.orderBy("__pos").select(
        "r.suite", "r.check_name", "r.column_name", "r.element_count", "r.unexpected_count",
        (F.col("r.unexpected_count") == 0).alias("success"),
    )


def raise_on_failure(results: DataFrame) -> None:
    """Raise listing the failed checks, for jobs that must stop on bad data."""
    failed = results.filter(~F.col("success")).select("suite", "check_name", "column_name").collect()
    if failed:
        raise AssertionError("failed checks: " + ", ".join(f"{r.suite}.{r.check_name}({r.column_name})"
                                                           for r in failed))


# The two suites of the curated tables.
MOVIE_RATINGS_SUITE = [
    expect_columns(["movieid", "title", "genres", "avg_rating"]),
    expect_unique("movieid"),
    expect_not_null("movieid"),
    expect_between("avg_rating", 0, 5),
]
USER_TAGS_SUITE = [
    expect_columns(["userid", "tag", "tag_count"]),
    expect_not_null("userid"),
    expect_between("tag_count", 0, 1000),
]


def curated_suites(movie_ratings: DataFrame, user_tags: DataFrame, fail_on_error: bool = False) -> DataFrame:
    """Both curated suites' results, neither overwriting the other."""
    results = validate_suite(movie_ratings, "movie_ratings", MOVIE_RATINGS_SUITE).unionByName(
        validate_suite(user_tags, "user_tags", USER_TAGS_SUITE))
    if fail_on_error:
        raise_on_failure(results)
    return results


def publish_results(results: DataFrame, results_path: str, run_id: str, stage: str) -> DataFrame:
    """Append check rows tagged with ``run_id`` and ``stage``; summarise this run per suite.

    Rows of earlier runs stay; publishing a stage of a run again replaces its rows. The results table is partitioned by run and stage, so the summary reads only
    this run's files.
    """
    spark = results.sparkSession
    tagged = results.select(F.lit(run_id).alias("run_id"), F.lit(stage).alias("stage"), *results.columns)
    (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id", "stage").parquet(results_path))
    return published_results(spark, results_path, run_id, stage).groupBy("run_id", "stage", "suite").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(~F.col("success")).alias("failed"),
    ).withColumn("success", F.col("failed") == 0)


def published_results(spark: SparkSession, results_path: str, run_id: str, stage: str) -> DataFrame:
    """The published check rows of one stage of a run, with ``run_id`` and ``stage``."""
    tags = [StructField("run_id", StringType()), StructField("stage", StringType())]
    return (spark.read.schema(StructType([*tags, *RESULT_SCHEMA.fields])).parquet(results_path)
            .filter((F.col("run_id") == run_id) & (F.col("stage") == stage)))


def _check_sql(suite: str, check: str, column: str | None, table: str, unexpected: str) -> str:
    col = "NULL" if column is None else f"'{column}'"
    return (f"SELECT '{suite}' AS suite, '{check}' AS check_name, CAST({col} AS VARCHAR) AS column_name, "
            f"CAST(count(*) AS BIGINT) AS element_count, CAST({unexpected} AS BIGINT) AS unexpected_count, "
            f"{unexpected} = 0 AS success FROM {table}")


_MOVIE_RATINGS_TABLE = ("(SELECT m.movieId AS movieid, avg_rating FROM movies m LEFT JOIN "
                        "(SELECT movieId, avg(rating) AS avg_rating FROM ratings GROUP BY movieId) a "
                        "ON m.movieId = a.movieId)")
_USER_TAGS_TABLE = "(SELECT userId AS userid, tag, count(*) AS tag_count FROM tags GROUP BY userId, tag)"
_UNIQUE_MOVIEID = ("coalesce((SELECT sum(k) FROM (SELECT count(*) AS k FROM movies "
                   "WHERE movieId IS NOT NULL GROUP BY movieId HAVING count(*) > 1)), 0)")

MOVIE_RATINGS_SUITE_SQL = " UNION ALL ".join([
    _check_sql("movie_ratings", "columns_in_order", None, _MOVIE_RATINGS_TABLE, "0"),
    _check_sql("movie_ratings", "unique", "movieid", _MOVIE_RATINGS_TABLE, _UNIQUE_MOVIEID),
    _check_sql("movie_ratings", "not_null", "movieid", _MOVIE_RATINGS_TABLE, "count_if(movieid IS NULL)"),
    _check_sql("movie_ratings", "between", "avg_rating", _MOVIE_RATINGS_TABLE,
               "count_if(avg_rating < 0 OR avg_rating > 5)"),
])
USER_TAGS_SUITE_SQL = " UNION ALL ".join([
    _check_sql("user_tags", "columns_in_order", None, _USER_TAGS_TABLE, "0"),
    _check_sql("user_tags", "not_null", "userid", _USER_TAGS_TABLE, "count_if(userid IS NULL)"),
    _check_sql("user_tags", "between", "tag_count", _USER_TAGS_TABLE,
               "count_if(tag_count < 0 OR tag_count > 1000)"),
])
CURATED_QUALITY_VALIDATION_SQL = MOVIE_RATINGS_SUITE_SQL + " UNION ALL " + USER_TAGS_SUITE_SQL
RAW_COLUMNS_CHECK_SQL = " UNION ALL ".join(
    _check_sql("raw", "columns_in_order", name, name, "1") for name in ("movies", "ratings", "tags", "links"))
MOVIE_ID_UNIQUE_CHECK_SQL = _check_sql("raw", "unique", "movieId", "movies", _UNIQUE_MOVIEID)
RATING_NOT_NULL_CHECK_SQL = " UNION ALL ".join(
    _check_sql("raw", "not_null", c, "ratings", f"count_if({c} IS NULL)") for c in ("userId", "movieId", "rating"))
RATING_RANGE_CHECK_SQL = _check_sql("raw", "between", "rating", "ratings", "count_if(rating < 0.5 OR rating > 5.0)")
