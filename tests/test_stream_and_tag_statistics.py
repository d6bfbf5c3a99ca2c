"""Anomalies, frequent values, tag rules, the landing ledger, erasure and time limits against SQL or plain counts."""

import math
import time
from collections import Counter
from itertools import combinations

from marquee.functions.text import normalize_tag_text
from marquee.plans import analytics, erasure
from marquee.plans.sql import answer_in_time, request_session
from marquee.runs import analytics as analytic_runs
from marquee.runs import lakehouse, records, streams
from marquee.runs.common import session_namespace
from marquee.streaming.frequent import frequent_values
from marquee.streaming.io import stream_source
from tests.helpers import assert_same_rows, duck


def test_anomalies_and_erasure_equal_sql(spark, odd):
    assert_same_rows(analytic_runs.run_stream_metric_anomalies(spark, odd), duck(odd), analytics.STREAM_METRIC_ANOMALIES_SQL)
    assert_same_rows(lakehouse.run_user_data_erasure(spark, odd), duck(odd), erasure.USER_DATA_ERASURE_SQL)


def test_erased_users_are_gone_from_the_files(spark, tmp_path):
    for name, rows, schema in (("movies", [(1, "a", "x")], "movieid long, title string, genres string"), ("ratings", [(1, 1, 5.0), (2, 1, 3.0), (None, 1, 1.0)], "userid long, movieid long, rating double"),
                               ("tags", [(1, 1, "t"), (2, 1, "t"), (2, 1, "t")], "userid long, movieid long, tag string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/staged/{name}")
    erasure.rebuild_curated(spark, f"{tmp_path}/staged", f"{tmp_path}/curated")
    for erased in (1, 0):
        counts = {r["table_name"]: tuple(r)[1:] for r in erasure.erase_users(spark, [1], f"{tmp_path}/staged", f"{tmp_path}/curated").collect()}
        assert counts == {"ratings": (2 + erased, erased, 2), "tags": (2 + erased, erased, 2), "movie_ratings": (1, 0, 1), "user_tags": (1 + erased, erased, 1)}
    assert spark.read.parquet(f"{tmp_path}/curated/movie_ratings").first()["avg_rating"] == 2.0


def test_tag_rules_equal_plain_counts(spark, odd):
    films = {}
    for r in analytic_runs.raw_lower(spark, odd, "tags").collect():
        if r["movieid"] is not None and normalize_tag_text(r["tag"]):
            films.setdefault(r["movieid"], set()).add(normalize_tag_text(r["tag"]))
    least = max(10, math.ceil(0.05 * len(films)))
    counts = Counter((t,) for tags in films.values() for t in tags)
    sets = {s: n for s, n in counts.items() if n >= least}
    size, frequent = 1, dict(sets)
    while sets:
        size += 1
        usual = {t for s in sets for t in s}
        counts = Counter(s for tags in films.values() for s in combinations(sorted(tags & usual), size) if s[1:] in sets and s[:-1] in sets)
        sets = {s: n for s, n in counts.items() if n >= least}
        frequent |= sets
    want = {(t, s[:i] + s[i + 1:]): n for s, n in frequent.items() if len(s) > 1 for i, t in enumerate(s)}
    got = analytic_runs.run_tag_associations(spark, odd).collect()
    assert {(r["tag"], tuple(r["others"])): r["movies"] for r in got} == want
    for r in got:
        assert math.isclose(r["confidence"], r["movies"] / frequent[tuple(r["others"])])
        assert math.isclose(r["lift"], r["confidence"] * len(films) / frequent[r["tag"],]) and math.isclose(r["support"], r["movies"] / len(films))


def test_frequent_values_keep_their_bounds(spark, tmp_path):
    """A made-up stream: some values are frequent, and very many occur once."""
    pages = ["/home"] * 3000 + ["/cart"] * 240 + ["/rare"] * 150 + [f"/{i}" for i in range(40_000)]
    for part in range(4):
        spark.createDataFrame([(f'{{"event_type": "view", "page_url": "{p}", "user": {{"user_id": {i % 5}}}}}',) for i, p in enumerate(pages[part::4])],
                              "data string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    got = {}
    for r in frequent_values(stream_source(spark, f"{tmp_path}/in", max_files_per_trigger=1), f"{tmp_path}/log", f"{tmp_path}/c").collect():
        got.setdefault(r["kind"], {})[r["value"]] = r["occurrences"]
    total = len(pages)
    assert set(got) == {"page", "user"} and set(got["user"]) == set("01234")
    assert set(got["page"]) == {"/home", "/cart"} and all(abs(got["page"][v] - pages.count(v)) <= 0.001 * total for v in got["page"])


def test_a_late_request_is_stopped_alone(spark):
    requests = {1: "SELECT * FROM range(7)", 2: "SELECT sum(id * id % 7) FROM range(0, 100000000000000, 1, 4)", 3: "SELECT * FROM absent"}
    assert sorted(map(tuple, answer_in_time(spark, requests, {2: 3}).collect())) == [(1, 200, 7), (2, 504, None), (3, 400, None)]
    assert not spark.sparkContext.statusTracker().getActiveJobsIds()


def test_cross_join_of_many_tables_in_many_files(spark):
    table = f"{session_namespace(spark, 'requests')}.many_files"
    spark.range(64).repartition(16).write.mode("overwrite").saveAsTable(table)
    sides = "abcdefghij"
    query = f"SELECT a.id FROM {', '.join(f'{table} {s}' for s in sides)} WHERE {' AND '.join(f'{s}.id = 7' for s in sides)}"
    assert request_session(spark, query).sql(query).rdd.getNumPartitions() <= 5000
    assert [tuple(r) for r in answer_in_time(spark, {1: query}, {}).collect()] == [(1, 200, 1)]


def test_no_task_of_a_stopped_cross_join_goes_on(spark, odd):
    answers = records.run_sql_request_time_limits(spark, odd)
    tracker = spark.sparkContext._jsc.sc().statusTracker()
    patience = time.monotonic() + 5
    while (running := sum(e.numRunningTasks() for e in tracker.getExecutorInfos())) and time.monotonic() < patience:
        time.sleep(0.1)
    assert not running
    tags, movies = (records.raw(spark, odd, name) for name in ("tags", "movies"))
    assert sorted(map(tuple, answers.collect())) == [(1, 200, tags.select("tag").distinct().count()), (2, 504, None), (3, 200, movies.count())]


def test_streams_have_frequent_values(spark, sf001):
    assert streams.run_frequent_stream_values(spark, sf001).where("kind = 'page'").count() > 0
