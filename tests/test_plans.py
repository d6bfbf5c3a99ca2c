"""Physical-plan checks: pruned scans, pushed filters, no Python or cartesian products, fused checks."""

import re

import pytest

from marquee.operators import quality as q
from marquee.runs import analytics, models
from marquee.runs import quality as quality_runs
from tests.helpers import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^>]*>)", plan)


def test_movie_ratings_reads_only_needed_columns(spark):
    plan = _plan(models.run_movie_ratings(spark, data_dir("sf0.01")))
    schemas = _read_schemas(plan)
    assert "struct<movieId:bigint,rating:double>" in schemas
    assert all("userId" not in s and "dms_timestamp_col" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(movieId)]" in plan


@pytest.mark.parametrize("run", [
    models.run_movie_ratings, models.run_user_profiles, analytics.run_top_rated_movies,
    analytics.run_current_movie_catalog, analytics.run_rating_revisions, analytics.run_orphan_ratings,
    analytics.run_monthly_rating_activity, quality_runs.run_curated_quality_validation,
])
def test_no_python_and_no_cartesian_product(spark, run):
    plan = _plan(run(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_tag_normaliser_runs_on_distinct_spellings_only(spark):
    plan = _plan(analytics.run_tag_usage_normalized(spark, data_dir("sf0.01")))
    assert plan.count("ArrowEvalPython") == 1


def test_suite_checks_share_one_scan(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/movies.parquet").toDF(
        "movieid", "title", "genres", "dms_timestamp_col")
    checks = [q.expect_columns(["movieid"]), q.expect_unique("movieid"), q.expect_not_null("movieid"),
              q.expect_not_null("title")]
    plan = _plan(q.validate_suite(df, "s", checks))
    assert plan.count("FileScan parquet") == 1
