"""Expectation suites: SQL agreement on the raw tables and seeded faults."""

import pytest

from marquee.operators import quality as q
from marquee.runs import quality as runs
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (runs.run_movie_ratings_suite, q.MOVIE_RATINGS_SUITE_SQL),
    (runs.run_user_tags_suite, q.USER_TAGS_SUITE_SQL),
    (runs.run_curated_quality_validation, q.CURATED_QUALITY_VALIDATION_SQL),
    (runs.run_raw_columns_check, q.RAW_COLUMNS_CHECK_SQL),
    (runs.run_movie_id_unique_check, q.MOVIE_ID_UNIQUE_CHECK_SQL),
    (runs.run_rating_not_null_check, q.RATING_NOT_NULL_CHECK_SQL),
    (runs.run_rating_range_check, q.RATING_RANGE_CHECK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_checks_match_sql(spark, scale, run, sql):
    root = data_dir(scale)
    assert_same_rows(run(spark, root), duck(root), sql)


def test_column_order_faults(spark):
    assert q.column_order_mismatches(["b", "a"], ["a", "b"]) == 2
    assert q.column_order_mismatches(["a", "b", "c"], ["a", "b"]) == 1
    df = spark.createDataFrame([(1, 2)], "b int, a int")
    row = q.validate_suite(df, "s", [q.expect_columns(["a", "b"])]).first()
    assert row.unexpected_count == 2 and not row.success and row.column_name is None


def test_unique_not_null_between_faults(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 5.0), (2, 5.01), (None, -1.0), (None, None)], "v int, x double")
    rows = q.validate_suite(df, "s", [q.expect_unique("v"), q.expect_not_null("v"),
                                      q.expect_between("x", 0, 5)]).collect()
    assert [(r.check_name, r.element_count, r.unexpected_count, r.success) for r in rows] == [
        ("unique", 5, 2, False), ("not_null", 5, 2, False), ("between", 5, 2, False)]


def test_fail_on_error_raises(spark):
    mr = spark.createDataFrame([(1, "a", "g", 7.0)], "movieid bigint, title string, genres string, avg_rating double")
    ut = spark.createDataFrame([(1, "t", 3)], "userid bigint, tag string, tag_count bigint")
    with pytest.raises(AssertionError):
        q.curated_suites(mr, ut, fail_on_error=True)


def test_quality_report_appends_and_summarises(spark):
    root = data_dir("sf0.01")
    out = runs.run_quality_report_publish(spark, root, run_id="r1", stage="curated")
    rows = {r.suite: (r.checks, r.failed, r.success) for r in out.collect()}
    assert rows.keys() == {"movie_ratings", "user_tags"}
    assert rows["movie_ratings"][0] == 4 and rows["user_tags"][0] == 3


def test_quality_history_keeps_earlier_runs(spark):
    from marquee.session import new_run_dir
    path = new_run_dir(spark, "test-quality")
    for run in ("r1", "r2", "r2"):
        out = runs.run_quality_report_publish(spark, data_dir("sf0.01"), run_id=run, results_path=path)
        assert sorted(r.checks for r in out.collect()) == [3, 4]
    history = spark.read.parquet(path).groupBy("run_id").count().collect()
    assert {r.run_id: r["count"] for r in history} == {"r1": 7, "r2": 7}
