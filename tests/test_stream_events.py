"""Web events, ticks, visits and carts from records whose deliveries differ, for any cut of the stream into batches.

The payloads are made up for these tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marquee.functions.json import whole_json
from marquee.streaming import aggregates, delivery, visits
from marquee.streaming.io import stream_source
from tests.helpers import assert_same_rows, duck

START = dt.datetime(2026, 11, 2, 12, 0)
SCHEMA = "sequence_number string, shard_id string, partition_key string, arrived_at timestamp, data string"


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def web(minutes, kind="page_view", user=1, page="/a", **more):
    return json.dumps({"event_type": kind, "event_timestamp": at(minutes).isoformat() + "+00:00", "page_url": page,
                       "user": {"user_id": user, "session_id": f"s{user}"}} | more)


def tick(minutes, amount, base="BTC"):
    return json.dumps({"base": base, "currency": "USD", "amount": amount, "timestamp": at(minutes).isoformat() + "+00:00"})


def streamed(spark, tmp_path, rows, batches):
    """The records, in order of arrival, as a stream of so many micro-batches."""
    rows = sorted(rows, key=lambda r: r[1])
    size = -(-len(rows) // batches)
    for i in range(0, len(rows), size):
        part = [(n, "shard0", "key", when, data) for n, when, data in rows[i:i + size]]
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/records")
    return stream_source(spark, f"{tmp_path}/records", max_files_per_trigger=1)


@pytest.mark.parametrize("text, kind", [
    ('{"a": 1}', "OBJECT<a: BIGINT>"), (' [1] \n', "ARRAY<BIGINT>"), ("null", "VOID"), ("7", "BIGINT"), ('{"a": 1} xyz', None), ('{"a": 1}, 5', None),
    ('{"a": 1}{"b": 2}', None), ('{"a": 1}]', None), ('{"a": 1},0] x', None), ("", None), ("{", None), (None, None)])
def test_only_whole_json_counts(spark, text, kind):
    row = spark.createDataFrame([(text,)], "t string").select(F.schema_of_variant(whole_json(F.col("t"))).alias("kind")).first()
    assert row["kind"] == kind


MIXED = [
    ("1", at(1), tick(0, 10.0)), ("1", at(2), web(2)),                      # first a tick, then a web event
    ("2", at(3), tick(3, 20.0)), ("2", at(9), tick(8, 30.0)),               # the later delivery has a later price
    ("3", at(4), json.dumps(json.loads(tick(4, 5.0, "ETH")) | json.loads(web(4, "click", 2)))),  # both at once
    ("4", at(5), web(5, "click", 3)), ("4", at(6), web(5, "click", 3)),
    ("5", at(7), web(7) + " and more"), ("6", at(8), "[1]"), ("7", at(8), web(-20, "click", 4)),
]


@pytest.mark.parametrize("batches", [1, 3, 10])
def test_deliveries_are_typed_before_they_are_folded(spark, tmp_path, batches):
    records = streamed(spark, tmp_path, MIXED, batches)
    silver = aggregates.build_silver(records, f"{tmp_path}/web", f"{tmp_path}/c1")
    counts = aggregates.web_event_counts_5min(silver, f"{tmp_path}/counts", f"{tmp_path}/c2")
    assert {(r["event_type"], r["window_start"]): (r["events"], r["users"]) for r in counts.collect()} == {
        ("page_view", at(0)): (1, 1), ("click", at(0)): (1, 1), ("click", at(5)): (1, 1), ("click", at(-20)): (1, 1)}
    ticks = aggregates.build_silver(records, f"{tmp_path}/ticks", f"{tmp_path}/c3", aggregates.last_ticks, ("shard_id", "sequence_number", "base"))
    latest = aggregates.latest_price_by_base(ticks, f"{tmp_path}/latest", f"{tmp_path}/c4")
    assert {r["base"]: (r["amount"], r["arrived_at"], r["ticks"]) for r in latest.collect()} == {"BTC": (30.0, at(9), 2), "ETH": (5.0, at(4), 1)}
    late = aggregates.late_web_events(records, f"{tmp_path}/late", f"{tmp_path}/c5")
    assert [r["sequence_number"] for r in late.collect()] == ["7"]


DAY = 24 * 60
JOURNEYS = [
    ("01", at(0), web(0, page="/in")), ("02", at(50), web(50, "add_to_cart", page="/x")),
    ("03", at(60), web(25, page="/joins")),                                   # late: joins the two before it
    ("04", at(100), web(81, "purchase", page="/out")), ("05", at(110), web(50, "purchase", 2)), ("06", at(120), web(50, "add_to_cart", 2)),
    ("07", at(130), web(120, "add_to_cart", 3)), ("08", at(130 + DAY), web(120 + DAY, "purchase", 3)),     # a day later to the minute
    ("09", at(140), web(130, "add_to_cart", 4)), ("10", at(140 + DAY), web(131 + DAY, "purchase", 4)),     # a minute too late
    ("11", at(300 + DAY), web(250, "purchase", 4)),                           # arrived after more than a day
    ("02", at(5 * DAY), web(5 * DAY, "add_to_cart")),                         # the first delivery counts
    ("12", at(6 * DAY), web(6 * DAY, "add_to_cart", 1)), ("13", at(9 * DAY), web(9 * DAY, "purchase", 1)), ("14", at(9 * DAY), web(9 * DAY, user=None)),
]


@pytest.mark.parametrize("runs", [1, 5])
def test_visits_and_carts_do_not_depend_on_batches(spark, tmp_path, runs):
    """Every run resumes from the checkpoints and state of the one before."""
    size = -(-len(JOURNEYS) // runs)
    for i in range(0, len(JOURNEYS), size):
        records = streamed(spark, tmp_path, sorted(JOURNEYS, key=lambda r: r[1])[i:i + size], 1)
        events = aggregates.build_silver(records, f"{tmp_path}/silver", f"{tmp_path}/c1", visits.timely_web_events)
        carts = visits.cart_purchases(events, f"{tmp_path}/carts", f"{tmp_path}/c2")
        seen = visits.web_visits(events, f"{tmp_path}/visits", f"{tmp_path}/c3")
    assert {r["sequence_number"]: (r["user_id"], r["cart_time"], r["purchase_time"]) for r in carts.collect()} == {
        "02": (1, at(50), at(81)), "06": (2, at(50), at(50)), "07": (3, at(120), at(120 + DAY)), "09": (4, at(130), None), "12": (1, at(6 * DAY), None)}
    found = seen.where("user_id = 1").orderBy("visit_start").collect()
    assert [tuple(r)[1:] for r in found] == [
        (at(0), at(50), 3, 0, "/in", "/x"), (at(81), at(81), 1, 1, "/out", "/out"), (at(6 * DAY), at(6 * DAY), 1, 0, "/a", "/a"), (at(9 * DAY), at(9 * DAY), 1, 1, "/a", "/a")]
    if runs > 1:
        for state, time in (("visits", "visit_start"), ("carts", "at")):
            assert spark.read.parquet(f"{tmp_path}/{state}/state/slot={(runs - 1) % 2}").where(F.col(time) < F.lit(at(7 * DAY))).count() == 0


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_visits_and_carts_equal_sql(spark, request, tmp_path, scale):
    root = request.getfixturevalue(scale)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    records = stream_source(spark, f"{root}/stream_records.parquet")
    events = aggregates.build_silver(records, f"{tmp_path}/silver", f"{tmp_path}/c1", visits.timely_web_events)
    assert_same_rows(visits.web_visits(events, f"{tmp_path}/visits", f"{tmp_path}/c2"), duck(root), visits.WEB_VISITS_SQL)
    assert_same_rows(visits.cart_purchases(events, f"{tmp_path}/carts", f"{tmp_path}/c3"), duck(root), visits.CART_PURCHASES_SQL)


def test_archived_payloads_come_back_as_they_were(spark, tmp_path):
    odd = ['{"base": "A",\n "amount": 1}', '{"event_type":\r\n"x"}', "\x01n", "\x01", "a\\nb", "", "plain", '{"base": "A",\n "amount": 1}']
    records = streamed(spark, tmp_path, [(str(i), at(i), d) for i, d in enumerate(odd)], 2)
    lines = delivery.archive_gzip(records, f"{tmp_path}/archive", f"{tmp_path}/c")
    assert sorted(r["line"] for r in lines.collect()) == sorted(odd)
    for _ in range(2):
        index = delivery.document_copies(delivery.restore_index(spark, f"{tmp_path}/archive", f"{tmp_path}/index"))
        assert sorted(map(tuple, index.collect())) == [(odd[0], "tick", 2), (odd[1], "web_event", 1)]
