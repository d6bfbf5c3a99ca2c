"""Keyed merges: hand-made edge cases and the laws of replaying snapshot loads."""

from collections import Counter

import pytest

from marquee.operators.upsert import dedupe_by_key, merge_frames, upsert_catalog, upsert_columns_frames, upsert_path
from marquee.plans import lakehouse as lh
from marquee.runs import lakehouse as runs
from marquee.session import new_run_dir
from tests.helpers import data_dir, duck

SCHEMA = "k bigint, v string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, x) for x in t))


def test_merge_updates_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    source = spark.createDataFrame([(2, None), (3, "c")], SCHEMA)
    once = merge_frames(target, source, ["k"])
    assert _rows(once) == [(1, "a"), (2, None), (3, "c")]
    assert _rows(merge_frames(once, source, ["k"])) == _rows(once)


def test_null_keys_never_match(spark):
    path = new_run_dir(spark, "test") + "/t"
    source = spark.createDataFrame([(None, "x")], SCHEMA)
    upsert_path(source, path, ["k"])
    assert _rows(upsert_path(source, path, ["k"])) == [(None, "x"), (None, "x")]


def test_first_load_keeps_repeats_then_all_copies_update(spark):
    path = new_run_dir(spark, "test") + "/t"
    upsert_path(spark.createDataFrame([(1, "a"), (1, "b")], SCHEMA), path, ["k"])
    out = upsert_path(spark.createDataFrame([(1, "c")], SCHEMA), path, ["k"])
    assert _rows(out) == [(1, "c"), (1, "c")]


def test_merge_rejects_other_columns(spark):
    with pytest.raises(ValueError):
        merge_frames(spark.createDataFrame([(1, "a")], SCHEMA), spark.createDataFrame([(1,)], "k bigint"), ["k"])


def test_dedupe_groups_null_keys(spark):
    df = spark.createDataFrame([(None, 1, "a"), (None, 1, "b"), (None, None, "c"), (2, 1, "d")],
                               "a bigint, b bigint, v string")
    assert dedupe_by_key(df, ["a", "b"]).count() == 3


def test_partial_column_update(spark):
    schema = "id bigint, name string, value double, note string"
    target = spark.createDataFrame([(1, "a", 1.0, "keep")], schema)
    source = spark.createDataFrame([(1, "b", 2.0, "new"), (2, "c", 3.0, "new")], schema)
    out = upsert_columns_frames(target, source, "id", ["name", "value"])
    assert _rows(out) == [(1, "b", 2.0, "keep"), (2, "c", 3.0, "new")]


def test_partial_update_rejects_two_source_rows_for_one_target(spark):
    schema = "id bigint, name string"
    target = spark.createDataFrame([(1, "a")], schema)
    source = spark.createDataFrame([(1, "b"), (1, "c")], schema)
    with pytest.raises(ValueError):
        upsert_columns_frames(target, source, "id", ["name"])


def _check_replay_laws(out, root, table, keys, catalog):
    """Per-key row counts and provenance after merging each load in time order."""
    con = duck(root)
    src_cols = [d[0] for d in con.execute(f"SELECT * FROM {table} LIMIT 0").description]
    lower = [c.lower() for c in src_cols]
    assert out.columns == lower
    key_idx = [lower.index(k) for k in keys]
    rows = con.execute(f"SELECT *, CAST(dms_timestamp_col AS DATE) AS d FROM {table}").fetchall()
    days = sorted({r[-1] for r in rows})
    by_key_day = {}
    for r in rows:
        key = tuple(r[i] for i in key_idx)
        by_key_day.setdefault(key, {}).setdefault(r[-1], []).append(tuple(r[:-1]))
    expected_counts = Counter()
    allowed = {}
    for key, per_day in by_key_day.items():
        if any(x is None for x in key):
            for day, rs in per_day.items():
                expected_counts[key] += len(rs) if (day == days[0] and not catalog) else 1
            continue
        first = min(per_day)
        last = max(per_day)
        expected_counts[key] = len(per_day[first]) if (first == days[0] and not catalog) else 1
        allowed[key] = set(per_day[last])
    got = out.collect()
    got_counts = Counter(tuple(r[i] for i in key_idx) for r in got)
    assert got_counts == expected_counts
    for r in got:
        key = tuple(r[i] for i in key_idx)
        if key in allowed:
            value = tuple(r)
            assert any(_same(value, a) for a in allowed[key]), (value, allowed[key])


def _same(a, b):
    import datetime as dt
    out = []
    for x in b:
        if isinstance(x, dt.datetime) and x.tzinfo is not None:
            x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append(x)
    return tuple(a) == tuple(out)


PATH_RUNS = {
    "movies": runs.run_staged_movies_upsert,
    "ratings": runs.run_staged_ratings_upsert,
    "tags": runs.run_staged_tags_upsert,
    "links": runs.run_staged_links_upsert,
}
CATALOG_RUNS = {
    "movies": runs.run_staged_movies_catalog_upsert,
    "ratings": runs.run_staged_ratings_catalog_upsert,
    "tags": runs.run_staged_tags_catalog_upsert,
    "links": runs.run_staged_links_catalog_upsert,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", list(PATH_RUNS))
def test_path_replay_laws(spark, scale, table):
    root = data_dir(scale)
    _check_replay_laws(PATH_RUNS[table](spark, root), root, table, lh.STAGED_KEYS[table], catalog=False)


@pytest.mark.parametrize("table", list(CATALOG_RUNS))
def test_catalog_replay_laws(spark, table):
    root = data_dir("odd")
    _check_replay_laws(CATALOG_RUNS[table](spark, root), root, table, lh.STAGED_KEYS[table], catalog=True)


@pytest.mark.parametrize("table", ["ratings", "tags"])
def test_catch_up_equals_load_by_load(spark, table):
    root = data_dir("odd")
    snapshot = runs.raw(spark, root, table)
    keys = lh.STAGED_KEYS[table]
    base = new_run_dir(spark, "test")
    one_by_one = lh.stage_by_path(snapshot, f"{base}/a", keys, catch_up=False)
    folded = lh.stage_by_path(snapshot, f"{base}/b", keys, catch_up=True)
    assert one_by_one.exceptAll(folded).count() == 0 and folded.exceptAll(one_by_one).count() == 0


def test_catalog_catch_up_equals_load_by_load(spark):
    root = data_dir("odd")
    snapshot = runs.raw(spark, root, "ratings")
    from marquee.runs.common import fresh_namespace
    ns = fresh_namespace(spark, "catchup", ["a", "b"])
    one = lh.stage_by_catalog(snapshot, f"{ns}.a", ["userid", "movieid"], show_rows=0, catch_up=False)
    folded = lh.stage_by_catalog(snapshot, f"{ns}.b", ["userid", "movieid"], show_rows=0, catch_up=True)
    assert one.exceptAll(folded).count() == 0 and folded.exceptAll(one).count() == 0


def test_failed_replacement_keeps_the_staged_state(spark):
    from marquee.session import path_exists
    from marquee.sources.lake import replace_from_stage, stage
    staged, folder = stage(spark.createDataFrame([(1, "a")], SCHEMA), "test")

    def broken_write():
        raise OSError("storage went away")

    with pytest.raises(RuntimeError, match="kept at"):
        replace_from_stage(staged, folder, broken_write)
    assert path_exists(spark, folder) and spark.read.parquet(folder).count() == 1


@pytest.mark.parametrize("table", ["ratings", "tags"])
def test_rerun_over_same_loads_adds_only_null_key_rows(spark, table):
    root = data_dir("odd")
    snapshot = runs.raw(spark, root, table)
    keys = lh.STAGED_KEYS[table]
    path = new_run_dir(spark, "test") + "/t"

    def per_key(df):
        return Counter(tuple(r) for r in df.select(*keys).collect())

    first = per_key(lh.stage_by_path(snapshot, path, keys))
    second = per_key(lh.stage_by_path(snapshot, path, keys))
    assert not (first - second)
    assert all(any(part is None for part in key) for key in (second - first))


def test_partial_update_failure_leaves_table_untouched(spark):
    from marquee.operators.upsert import upsert_columns_path
    schema = "id bigint, name string"
    path = new_run_dir(spark, "test") + "/t"
    spark.createDataFrame([(1, "a"), (2, "b")], schema).write.parquet(path)
    with pytest.raises(ValueError):
        upsert_columns_path(spark.createDataFrame([(1, "x"), (1, "y")], schema), path, "id", ["name"])
    assert _rows(spark.read.parquet(path)) == [(1, "a"), (2, "b")]


def test_merge_of_a_table_with_a_map_column(spark):
    schema = "k bigint, m map<string,int>, v string"
    path = new_run_dir(spark, "test") + "/maps"
    upsert_path(spark.createDataFrame([(1, {"a": 1}, "x"), (2, {"b": 2}, "y")], schema), path, ["k"])
    out = upsert_path(spark.createDataFrame([(2, {"c": 3}, "z"), (2, {"b": 1}, "z"), (3, None, None)], schema), path, ["k"])
    assert sorted((r.k, r.m, r.v) for r in out.collect()) == [(1, {"a": 1}, "x"), (2, {"c": 3}, "z"), (3, None, None)]


def test_a_catalog_merge_leaves_the_former_files_to_their_readers(spark):
    from marquee.runs.common import fresh_namespace
    table = fresh_namespace(spark, "merge_test", ["maps"]) + ".maps"
    schema = "k int, m map<string,int>, v string"
    upsert_catalog(spark.createDataFrame([(1, {"a": 1}, "x"), (2, {"b": 2}, "y")], schema), table, ["k"])
    former = spark.read.parquet(*spark.table(table).inputFiles())
    out = upsert_catalog(spark.createDataFrame([(2, None, "z"), (3, {}, None)], "K bigint, m map<string,int>, v string"), table, ["K"])
    assert sorted((r.k, r.m, r.v) for r in out.collect()) == [(1, {"a": 1}, "x"), (2, None, "z"), (3, {}, None)]
    assert sorted(r.v for r in former.collect()) == ["x", "y"]
    assert dict(spark.table(table).dtypes)["k"] == "int"
    # A failing merge changes nothing.
    with pytest.raises(Exception):
        upsert_catalog(spark.createDataFrame([(1 << 40, None, "too large")], "k bigint, m map<string,int>, v string"), table, ["k"])
    assert spark.table(table).count() == 3
