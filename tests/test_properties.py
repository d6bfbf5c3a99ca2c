"""Property tests: merges agree with a plain-Python model; tick classification is a partition."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.functions.ticks import classify_responses
from marquee.operators.upsert import dedupe_by_key, fold_loads, merge_frames

SCHEMA = "k bigint, v string"
keys = st.one_of(st.none(), st.integers(min_value=0, max_value=5))
values = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
rows = st.lists(st.tuples(keys, values), max_size=8)
PROPS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def model_merge(target, source):
    """MERGE by k with '=': matched rows take the source row, the rest are inserted; NULL keys never match."""
    by_key = {}
    for k, v in source:
        if k is not None:
            by_key.setdefault(k, (k, v))
    out = [by_key.get(k, (k, v)) if k is not None else (k, v) for k, v in target]
    present = {k for k, _ in target if k is not None}
    out += [row for k, row in by_key.items() if k not in present]
    out += [(k, v) for k, v in source if k is None]
    return Counter(out)


@PROPS
@given(target=rows, source=rows)
def test_merge_agrees_with_model(spark, target, source):
    # The source is made one row per key first, as every merge does.
    src_df = dedupe_by_key(spark.createDataFrame(source, SCHEMA), ["k"])
    src_rows = [tuple(r) for r in src_df.collect()]
    got = Counter(tuple(r) for r in merge_frames(spark.createDataFrame(target, SCHEMA), src_df, ["k"]).collect())
    assert got == model_merge(target, src_rows)


@PROPS
@given(target=rows, source=rows)
def test_merge_replay_adds_only_null_key_rows(spark, target, source):
    src = dedupe_by_key(spark.createDataFrame(source, SCHEMA), ["k"])
    once = merge_frames(spark.createDataFrame(target, SCHEMA), src, ["k"])
    twice = Counter(tuple(r) for r in merge_frames(once, src, ["k"]).collect())
    once_rows = Counter(tuple(r) for r in once.collect())
    null_source = Counter(tuple(r) for r in src.collect() if r.k is None)
    assert twice == once_rows + null_source


@PROPS
@given(loads=st.lists(rows, min_size=1, max_size=3))
def test_fold_equals_merging_loads_in_order(spark, loads):
    base = spark.createDataFrame([(0, "t"), (None, "t")], SCHEMA)
    step = base
    for load in loads:
        step = merge_frames(step, dedupe_by_key(spark.createDataFrame(load, SCHEMA), ["k"]), ["k"])
    tagged = [(k, v, i) for i, load in enumerate(loads) for k, v in load]
    folded = fold_loads(spark.createDataFrame(tagged, SCHEMA + ", load int"), ["k"], "load")
    once = merge_frames(base, folded, ["k"])
    assert Counter(tuple(r) for r in once.collect()) == Counter(tuple(r) for r in step.collect())


amounts = st.one_of(st.none(), st.just('"1.5"'), st.just('" 2e3 "'), st.just('"n/a"'), st.just("null"),
                    st.just("7"), st.just('"abc"'))
bodies = st.one_of(st.none(), st.just('{"data": {"base": "X"'),
                   amounts.map(lambda a: '{"data": {"base": "X", "currency": "USD"' +
                               ("" if a is None else f', "amount": {a}') + "}}"))
responses = st.lists(st.tuples(st.sampled_from([None, 200, 404, 503]), bodies), max_size=10)


@PROPS
@given(batch=responses)
def test_accepted_plus_rejected_is_the_input(spark, batch):
    import datetime as dt
    # Responses made up for the test.
    rows = [(i, "X", status, body, dt.datetime(2026, 11, 2)) for i, (status, body) in enumerate(batch)]
    df = spark.createDataFrame(rows, "response_id bigint, symbol string, status int, body string, fetched_at timestamp")
    out = classify_responses(df).collect()
    accepted = {r.response_id for r in out if r.reject_reason is None}
    rejected = {r.response_id for r in out if r.reject_reason is not None}
    assert accepted | rejected == set(range(len(batch))) and not accepted & rejected
    for r in out:
        if r.reject_reason is None:
            assert r.status == 200 and r.amount is not None
