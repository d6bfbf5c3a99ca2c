"""Price ticks, record encoding and ad-hoc SQL rendering."""

import datetime as dt
import json

import pytest

from marquee.functions import ticks
from marquee.functions.records import encode_records, result_envelope
from marquee.plans.sql import handle_sql_request
from marquee.runs import records as runs
from marquee.session import new_run_dir
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (runs.run_normalize_ticks, ticks.NORMALIZE_TICKS_SQL),
    (runs.run_tick_rejects, ticks.TICK_REJECTS_SQL),
    (runs.run_price_ohlc_by_hour, ticks.PRICE_OHLC_BY_HOUR_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ticks_match_sql(spark, scale, run, sql):
    root = data_dir(scale)
    assert_same_rows(run(spark, root), duck(root), sql)


def test_tick_edge_cases(spark):
    # Responses made up for the test.
    t = dt.datetime(2026, 11, 2, 0, 0, 1)
    rows = [
        (1, "A", 200, '{"data": {"base": "A", "currency": "USD", "amount": "1.5"}}', t),
        (2, "A", 200, '{"data": {"base": "A", "currency": "USD"}}', t),
        (3, "A", 200, '{"data": {"base": "A", "currency": "USD", "amount": "n/a"}}', t),
        (4, "A", 200, '{"data": {"base": "A", "currency": "USD", "amount": null}}', t),
        (5, "A", 503, '{"error": "busy"}', t),
        (6, "A", None, None, t),
        (7, "A", 200, '{"data": {"base": "A", "amount": " 2e3 "}}', t),
        (8, "A", 200, '{"data": {"base": "A", "amount": 7}', t),
    ]
    df = spark.createDataFrame(rows, "response_id bigint, symbol string, status int, body string, fetched_at timestamp")
    accepted = {r.response_id: r.amount for r in ticks.normalize_ticks(df).collect()}
    assert accepted == {1: 1.5, 2: 0.0, 7: 2000.0}
    reasons = {r.response_id: r.reject_reason for r in ticks.tick_rejects(df).collect()}
    assert reasons == {3: "bad_value", 4: "bad_value", 5: "bad_status", 6: "connection_failed", 8: "bad_value"}
    stamp = ticks.normalize_ticks(df).filter("response_id = 1").first().timestamp
    assert stamp == "2026-11-02T00:00:01+00:00"


def test_encode_records_keeps_nulls_and_micros(spark):
    df = spark.createDataFrame([(None, "T", None, dt.datetime(2026, 10, 1, 2, 13, 7, 123456))],
                               "movieId bigint, title string, genres string, dms_timestamp_col timestamp")
    row = encode_records(df, key="movieId").first()
    assert row.key == "default"
    assert json.loads(row.value) == {"movieId": None, "title": "T", "genres": None,
                                     "dms_timestamp_col": "2026-10-01T02:13:07.123456Z"}


def test_encode_records_round_trip(spark):
    root = data_dir("sf0.01")
    out = runs.run_encode_records(spark, root)
    con = duck(root)
    assert out.count() == con.execute("SELECT count(*) FROM movies").fetchall()[0][0]
    keys = sorted(r.key for r in out.collect())
    want = sorted("default" if m is None else str(m) for (m,) in con.execute("SELECT movieId FROM movies").fetchall())
    assert keys == want


def test_envelope_and_errors(spark):
    empty = spark.createDataFrame([], "a int, b string")
    env = result_envelope(empty)
    assert env == {"data": [], "metadata": {"row_count": 0, "column_names": ["a", "b"]}}
    assert handle_sql_request(spark, {})["statusCode"] == 400
    assert handle_sql_request(spark, {"query": "SELEC 1"})["statusCode"] == 400
    ok = handle_sql_request(spark, {"query": "SELECT :x AS v", "args": {"x": 5}})
    assert ok["statusCode"] == 200 and ok["body"]["data"] == [{"v": 5}]


def test_sql_result_json_rows(spark):
    root = data_dir("odd")
    out = runs.run_sql_result_json(spark, root)
    con = duck(root)
    assert out.count() == con.execute("SELECT count(*) FROM movies").fetchall()[0][0]
    first = json.loads(out.first().row_json)
    assert list(first) == ["movieid", "title", "genres", "dms_timestamp_col"]


def test_sql_query_json_runs(spark):
    out = runs.run_sql_query_json(spark, data_dir("sf0.01")).collect()
    assert out and {r.row_count for r in out} == {len(out)}
    assert all(list(json.loads(r.row_json)) == r.column_names for r in out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_answers_of_requests(spark, scale):
    root = data_dir(scale)
    path = new_run_dir(spark, "test-answers")
    con = duck(root)
    movies, = con.execute("SELECT count(*) FROM movies").fetchone()
    uses = dict(con.execute("SELECT tag, count(*) FROM tags GROUP BY tag").fetchall())
    assert sorted(map(tuple, runs.run_sql_request_answers(spark, root, path).collect())) == [
        (1, 200, None, movies, ["movieid", "title", "genres", "avg_rating"]),
        (2, 200, None, len(uses), ["tag", "uses"]),
        (3, 200, None, 0, ["title"]),
        (4, 400, "Query execution error", None, None),
        (5, 400, "Missing required parameters", None, None),
        (6, 500, "Catalog connection failed", None, None)]
    assert spark.read.text(f"{path}/request=1").count() == movies
    written = [json.loads(r.value) for r in spark.read.text(f"{path}/request=2").collect()]
    assert {r["tag"]: r["uses"] for r in written} == uses


def test_large_answers_are_written_as_files(spark):
    body = handle_sql_request(spark, {"query": "SELECT id FROM range(1001)"})["body"]
    assert body["data"] == [] and body["metadata"]["row_count"] == 1001
    written = spark.read.text(body["metadata"]["data_location"]).collect()
    assert sorted(json.loads(r.value)["id"] for r in written) == list(range(1001))
