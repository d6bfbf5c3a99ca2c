"""Stream jobs: final results against DuckDB, restarts, and the alarm example."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.runs import streams as runs
from marquee.session import new_run_dir
from marquee.streaming import aggregates as agg
from marquee.streaming import delivery
from marquee.streaming.io import stream_source
from marquee.streaming.records import STREAM_READ_TYPED_SQL
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (runs.run_stream_read_typed, STREAM_READ_TYPED_SQL),
    (runs.run_stream_archive_gzip, delivery.STREAM_ARCHIVE_GZIP_SQL),
    (runs.run_stream_index_documents, delivery.STREAM_INDEX_DOCUMENTS_SQL),
    (runs.run_stream_delivery, delivery.STREAM_DELIVERY_SQL),
    (runs.run_late_web_events, agg.LATE_WEB_EVENTS_SQL),
    (runs.run_partition_key_load, agg.PARTITION_KEY_LOAD_SQL),
    (runs.run_web_event_counts_5min, agg.WEB_EVENT_COUNTS_5MIN_SQL),
    (runs.run_web_session_summary, agg.WEB_SESSION_SUMMARY_SQL),
    (runs.run_latest_price_by_base, agg.LATEST_PRICE_BY_BASE_SQL),
    (runs.run_stream_redelivery_dedupe, agg.STREAM_REDELIVERY_DEDUPE_SQL),
    (runs.run_stream_error_alarm, agg.STREAM_ERROR_ALARM_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, scale, run, sql):
    root = data_dir(scale)
    assert_same_rows(run(spark, root), duck(root), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_users_by_hour_within_bounds(spark, scale):
    root = data_dir(scale)
    got = {r.hour: r.users for r in runs.run_approx_distinct_web_users_by_hour(spark, root).collect()}
    exact = dict(duck(root).execute(agg.TYPED_RECORDS_CTE.replace("WITH p AS", "WITH p AS", 1) + """
        SELECT timezone('UTC', date_trunc('hour', event_time)), count(DISTINCT user_id) FROM web
        WHERE event_time IS NOT NULL GROUP BY 1""").fetchall())
    assert got.keys() == exact.keys()
    for hour, n in exact.items():
        assert got[hour] == n if n < 10 else abs(got[hour] - n) <= 0.05 * n


def _split_records(spark, root, parts):
    """The stream table cut into ``parts`` files in arrival order, in a fresh folder."""
    folder = new_run_dir(spark, "test-stream")
    records = spark.read.parquet(f"{root}/stream_records.parquet")
    rows = records.orderBy("arrived_at", "sequence_number").collect()
    size = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, records.schema).coalesce(1).write.parquet(f"{folder}/in/part{i}")
    return folder, records.schema, len(rows)


def test_delivery_restart_is_exactly_once(spark):
    folder, schema, total = _split_records(spark, data_dir("sf0.01"), 3)
    base = f"{folder}/out"
    source = f"{folder}/in/*"
    # first run sees two files, one per micro-batch
    for i in range(2):
        spark.read.parquet(f"{folder}/in/part{i}").write.mode("append").parquet(f"{folder}/live")
    stream = stream_source(spark, f"{folder}/live", schema, max_files_per_trigger=1)
    delivery.deliver_fan_out(stream, f"{base}/index", f"{base}/archive", f"{base}/manifest", f"{base}/ck")
    spark.read.parquet(f"{folder}/in/part2").write.mode("append").parquet(f"{folder}/live")
    stream = stream_source(spark, f"{folder}/live", schema, max_files_per_trigger=1)
    manifest = delivery.deliver_fan_out(stream, f"{base}/index", f"{base}/archive", f"{base}/manifest", f"{base}/ck")
    assert source
    assert manifest.count() == total
    assert manifest.select("sequence_number", "arrived_at").distinct().count() == total
    assert delivery.read_archive(spark, f"{base}/archive").count() == total


def test_fan_out_example(spark):
    # A tick, a web event and malformed JSON, made up for the test.
    t = dt.datetime(2026, 11, 2, 0, 0, 0)
    rows = [("1", "s", t, "BTC", '{"base": "BTC", "currency": "USD", "amount": 1.0, "timestamp": "x"}'),
            ("2", "s", t, "event_type", '{"event_id": "e", "event_type": "pageview"}'),
            ("3", "s", t, "default", '{"broken": ')]
    folder = new_run_dir(spark, "test-stream")
    schema = "sequence_number string, shard_id string, arrived_at timestamp, partition_key string, data string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/in")
    stream = stream_source(spark, f"{folder}/in", spark.read.parquet(f"{folder}/in").schema)
    manifest = delivery.deliver_fan_out(stream, f"{folder}/index", f"{folder}/archive", f"{folder}/manifest",
                                        f"{folder}/ck")
    assert manifest.filter("archived").count() == 3 and manifest.filter("indexed").count() == 2


def test_alarm_example_and_actions(spark):
    folder = new_run_dir(spark, "test-alarm")
    t0 = dt.datetime(2026, 11, 2, 0, 0, 0)
    rows = [("s", "WriteProvisionedThroughputExceeded", t0 + dt.timedelta(minutes=4, seconds=59), 0),
            ("s", "WriteProvisionedThroughputExceeded", t0 + dt.timedelta(minutes=5), 1),
            ("s", "WriteProvisionedThroughputExceeded", t0 + dt.timedelta(minutes=10), 0)]
    spark.createDataFrame(rows, "stream string, metric string, ts timestamp, value bigint").write.parquet(f"{folder}/in")
    stream = stream_source(spark, f"{folder}/in")
    raised, cleared = [], []
    out = agg.error_alarm(stream, f"{folder}/result", f"{folder}/ck", enabled=True,
                          on_alarm=lambda df: raised.extend(df.collect()),
                          on_ok=lambda df: cleared.extend(df.collect()))
    states = [(r.state, r.changed) for r in out.orderBy("window_start").collect()]
    assert states == [("OK", False), ("ALARM", True), ("OK", True)]
    assert len(raised) == 1 and len(cleared) == 1
    assert agg.error_alarm(stream, f"{folder}/r2", f"{folder}/ck2") is None


def test_record_transform_statuses(spark):
    out = runs.run_stream_record_transform(spark, data_dir("sf0.01"))
    counts = {r.status: r["count"] for r in out.groupBy("status").count().collect()}
    assert set(counts) <= {"ok", "dropped", "failed"} and counts["ok"] > 0
    assert sum(counts.values()) == duck(data_dir("sf0.01")).execute(
        "SELECT count(*) FROM stream_records").fetchall()[0][0]


def test_price_tick_collection_publishes_accepted(spark):
    import json
    from marquee.functions.ticks import NORMALIZE_TICKS_SQL
    root = data_dir("sf0.01")
    out = {r.response_id: r for r in runs.run_price_tick_collection(spark, root).collect()}
    want = duck(root).execute(NORMALIZE_TICKS_SQL).fetchall()
    assert set(out) == {r[0] for r in want}
    for rid, base, currency, amount, stamp in want:
        rec = out[rid]
        assert rec.partition_key == (base if base is not None else "default")
        assert json.loads(rec.value) == {"base": base, "currency": currency, "amount": amount, "timestamp": stamp}


def test_silver_gold_chain_survives_restart(spark):
    """Counts after a stop and restart, with new files in between, equal the counts over the whole table."""
    root = data_dir("sf0.01")
    folder, schema, _ = _split_records(spark, root, 3)
    live = f"{folder}/live"
    spark.read.parquet(f"{folder}/in/part0").write.mode("append").parquet(live)
    for part in ("part1", "part2"):
        silver = agg.build_silver(stream_source(spark, live, schema, max_files_per_trigger=1),
                                  f"{folder}/silver", f"{folder}/ck/silver")
        agg.web_event_counts_5min(silver, f"{folder}/counts", f"{folder}/ck/gold")
        agg.web_session_summary(silver, f"{folder}/sessions", f"{folder}/ck/sessions")
        spark.read.parquet(f"{folder}/in/{part}").write.mode("append").parquet(live)
    silver = agg.build_silver(stream_source(spark, live, schema, max_files_per_trigger=1),
                              f"{folder}/silver", f"{folder}/ck/silver")
    out = agg.web_event_counts_5min(silver, f"{folder}/counts", f"{folder}/ck/gold")
    assert_same_rows(out, duck(root), agg.WEB_EVENT_COUNTS_5MIN_SQL)
    sessions = agg.web_session_summary(silver, f"{folder}/sessions", f"{folder}/ck/sessions")
    assert_same_rows(sessions, duck(root), agg.WEB_SESSION_SUMMARY_SQL)


def test_hook_drops_and_fails_before_delivery(spark):
    root = data_dir("sf0.01")
    folder = new_run_dir(spark, "test-hook")
    stream = stream_source(spark, f"{root}/stream_records.parquet")
    manifest = delivery.deliver_fan_out(stream, f"{folder}/index", f"{folder}/archive", f"{folder}/manifest",
                                        f"{folder}/ck", transform=delivery.drop_empty_fail_invalid,
                                        failed_path=f"{folder}/failed")
    statuses = delivery.transform_records(spark.read.parquet(f"{root}/stream_records.parquet"),
                                          delivery.drop_empty_fail_invalid)
    counts = {r.status: r["count"] for r in statuses.groupBy("status").count().collect()}
    assert manifest.count() == counts["ok"]
    assert spark.read.parquet(f"{folder}/failed").count() == counts.get("failed", 0)


def test_per_record_python_hook(spark):
    # Payloads made up for the test.
    df = spark.createDataFrame([("1", "{}"), ("2", ""), ("3", "x")], "sequence_number string, data string")

    def classify_payload(data):
        if not data:
            return "dropped", None
        return ("ok", data.upper()) if data.startswith("{") else ("failed", None)

    out = {r.sequence_number: (r.status, r.data) for r in delivery.per_record_hook(classify_payload)(df).collect()}
    assert out == {"1": ("ok", "{}"), "2": ("dropped", ""), "3": ("failed", "x")}


def test_archive_files_are_cut_by_size_cap(spark):
    import glob
    import gzip
    root = data_dir("sf0.01")
    folder = new_run_dir(spark, "test-archive")
    stream = stream_source(spark, f"{root}/stream_records.parquet")
    lines = delivery.archive_gzip(stream, f"{folder}/archive", f"{folder}/ck", max_file_bytes=200_000)
    sizes = [len(gzip.open(f).read()) for f in glob.glob(f"{folder.replace('file:', '')}/archive/*/*.gz")]
    count, total = duck(root).execute("SELECT count(*), sum(strlen(data) + 1) FROM stream_records").fetchall()[0]
    assert lines.count() == count and sum(sizes) == total
    assert len(sizes) >= total // 200_000 and max(sizes) < 240_000


RECORD = "sequence_number string, shard_id string, partition_key string, arrived_at timestamp, data string"


def test_late_and_repeated_deliveries_count_once(spark):
    """Redeliveries after two hours and across midnight, in later files, are no new records."""
    def at(day, hour, minute=0):
        return dt.datetime(2026, 11, day, hour, minute, tzinfo=dt.timezone.utc)

    # Payloads made up for the test.
    event = '{"event_id": "%s", "event_type": "view", "event_timestamp": "2026-11-02T10:00:00+00:00", "user": {"user_id": 1, "session_id": "s"}}'
    tick = '{"base": "BTC", "currency": "USD", "amount": 5.5, "timestamp": "2026-11-02T10:00:00+00:00"}'
    batches = [
        [("1", "a", "k", at(2, 10), event % "x"), ("2", "a", "k", at(2, 23, 59), event % "y"), ("3", "a", "k", at(3, 1), tick)],
        [("1", "a", "k", at(2, 12), event % "x"), ("3", "a", "k", at(3, 1, 1), tick)],
        [("4", "a", "k", at(2, 23, 58), event % "z"), ("2", "a", "k", at(3, 0, 1), event % "y")],
    ]
    folder = new_run_dir(spark, "test-silver")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        silver = agg.build_silver(stream_source(spark, f"{folder}/in"), f"{folder}/silver", f"{folder}/ck/silver")
    counts = agg.web_event_counts_5min(silver, f"{folder}/counts", f"{folder}/ck/counts").collect()
    assert [(r.events, r.users) for r in counts] == [(3, 1)]
    ticks = agg.build_silver(stream_source(spark, f"{folder}/in", max_files_per_trigger=1), f"{folder}/ticks", f"{folder}/ck/ticks",
                             agg.last_ticks, ("shard_id", "sequence_number", "base"))
    price = agg.latest_price_by_base(ticks, f"{folder}/price", f"{folder}/ck/price")
    row = price.select("ticks", F.date_format("arrived_at", "dd HH:mm").alias("arrived")).collect()
    assert [tuple(r) for r in row] == [(1, "03 01:01")]


def test_a_rewritten_source_is_read_anew(spark):
    folder = new_run_dir(spark, "test-rewritten")
    records = spark.read.parquet(f"{data_dir('sf0.01')}/stream_records.parquet")
    ticks = []
    for part in (records.limit(200), records):
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/stream_records.parquet")
        ticks.append(sum(r.ticks for r in runs.run_latest_price_by_base(spark, folder).collect()))
    assert ticks[1] > ticks[0]


def test_every_json_object_is_indexed(spark):
    folder = new_run_dir(spark, "test-objects")
    now = dt.datetime(2026, 11, 2)
    rows = [(str(i), "a", "k", now, d) for i, d in enumerate(['{"a": 1}', "[1]", "null", "", "x"])]
    spark.createDataFrame(rows, RECORD).write.parquet(f"{folder}/in")
    out = delivery.deliver_fan_out(stream_source(spark, f"{folder}/in"), f"{folder}/i", f"{folder}/a", f"{folder}/m", f"{folder}/ck")
    assert sorted((r.sequence_number, r.indexed) for r in out.collect()) == [(str(i), i == 0) for i in range(5)]
