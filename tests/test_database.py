"""CSV ingest into a catalog-backed operational database."""

from collections import Counter

from marquee.runs import database as runs
from marquee.sources.database import CatalogDatabase
from tests.helpers import data_dir, duck


def test_ingest_appends_text_rows_per_folder(spark):
    root = data_dir("sf0.01")
    out = runs.run_ingest_csv_to_database(spark, root)
    con = duck(root)
    lines = con.execute("SELECT path, count(*) FROM landing_lines WHERE line_number > 1 "
                        "AND replace(line, chr(13), '') <> '' GROUP BY path").fetchall()
    got = Counter(r.path for r in out.collect())
    assert got == dict(lines)
    row = out.filter("path LIKE '%/movies/%'").first()
    assert set(row.fields) == {"movieId", "title", "genres"}


def test_ingest_appends_to_existing_tables(spark):
    from marquee.plans.database_jobs import ingest_csv_to_database
    from marquee.runs.common import fresh_namespace, raw
    root = data_dir("odd")
    db = CatalogDatabase(spark, fresh_namespace(spark, "opstest", ["movies"]))
    lines = raw(spark, root, "landing_lines")
    first = ingest_csv_to_database(lines, db).filter("table_name = 'movies'").count()
    ingest_csv_to_database(lines, db)
    assert db.read("movies").count() == 2 * first


def test_replace_tables_infers_types(spark):
    out = runs.run_ingest_csv_replace_tables(spark, data_dir("sf0.01"))
    rows = {r.table_name: r for r in out.collect()}
    assert set(rows) == {"movies", "links", "ratings", "tags"}
    assert "movieId bigint" in rows["movies"].columns


def test_listing_ignores_session_views(spark):
    from marquee.runs.common import fresh_namespace
    db = CatalogDatabase(spark, fresh_namespace(spark, "listing", ["t"]))
    spark.createDataFrame([(1,)], "a int").write.saveAsTable(f"{db.schema}.t")
    spark.createDataFrame([(1,)], "a int").createOrReplaceTempView("t")
    spark.createDataFrame([(1,)], "a int").createOrReplaceTempView("other_view")
    assert db.list_tables() == ["t"]
