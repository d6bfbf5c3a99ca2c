"""Every corpus job and pipeline stage over empty tables and over rows with nulls, repeats and clashing columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import queries

LONG = "a word and " * 20_000 + "x" * 300_000
# Columns that jobs add or use inside; a table may have its own by these names.
OWN = ["shard", "slot", "key", "node", "fingerprint", "component_id", "found", "ids", "rank", "start", "n", "doc", "masked", "vector", "size",
       "ends", "asked", "code", "norm", "host", "n_links", "_row", "_key",
       "row", "at", "term", "id", "item", "score", "words", "codes", "error", "of"]
PROSE = "the cat went to the house of my friend and did not come home again"
DOCUMENTS = [(1, PROSE, "en", "web", 66), (2, PROSE, "en", "web", 66), (2, PROSE, "en", "web", 66), (3, None, None, None, None),
             (4, "", "en", "web", 0), (5, LONG, None, "web", 520_000), (None, "a document without an id", "en", None, 24),
             (6, "12 ½ --", "de", "web", 7), (7, "der hund ging nicht nach haus", "de", "web", 29)]
DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS = [(0, [1.0, 2.0], 1), (100, [1.0, 2.0], 1), (100, [1.0, 2.0], 1), (2, None, 1), (3, [], None), (4, [0.0, 0.0], 1),
              (5, [float("nan"), 1.0], 1), (6, [None, 1.0], 1), (7, [1.0, 2.1], None), (None, [1.0, 2.0], 1), (8, [1.0], 1)]
PAGES = [(1, "https://a.example/x", "<body><article><p>Some text</p></article></body>"), (2, None, "<p>No host"), (3, "https://a.example/y", None),
         (4, "https://a.example/z", ""), (4, "https://a.example/z", ""), (None, None, None), (5, "not a url", "<p>" * 3000 + "deep")]
ITEMS = [(0, PROSE + " " + PROSE), (1, None), (1, "cat"), (1, "cat"), (None, "the dog"), (2, ""), (3, LONG)]
TABLES = {"documents": (DOCUMENTS, DOCUMENT_COLUMNS), "embeddings": (EMBEDDINGS, "vec_id long, embedding array<float>, label int"),
          "pages": (PAGES, "page_id long, url string, html string"), "benchmark": (ITEMS, "item_id long, text string")}
JOBS = [queries.document_shards, queries.embedding_neighbours, queries.document_languages, queries.page_texts, queries.document_tokens,
        queries.packed_documents, queries.document_groups, queries.embedding_duplicates, queries.document_personal_data,
        queries.embedding_codes, queries.benchmark_matches, queries.document_contamination, corpus_pipeline.run]


def write_tables(spark, folder, keep, clashing):
    for name, (rows, schema) in TABLES.items():
        df = spark.createDataFrame(rows if keep else [], schema)
        own = [F.lit("own").alias(c) for c in OWN] if clashing else []
        df.select("*", *own).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    return {name: write_tables(spark, tmp_path_factory.mktemp(name), name != "empty", name == "clashing")
            for name in ("empty", "odd", "clashing")}


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__module__.split(".")[-1] + "." + j.__name__)
def test_odd_tables(spark, folders, job):
    assert job(spark, folders["empty"]).collect() == []

    def result(folder):
        df = job(spark, folder)
        # Sequence numbers depend on how files are split.
        return df.columns, sorted((tuple(r) for r in df.drop("sequence_id", "offset").collect()), key=str)

    columns, rows = result(folders["odd"])
    assert (columns, rows) == result(folders["clashing"])
    if job in (queries.document_shards, queries.document_languages, queries.document_tokens, queries.document_groups,
               queries.document_personal_data, queries.document_contamination):
        assert sorted(str(r[0]) for r in rows) == sorted(str(d[0]) for d in DOCUMENTS)
    if job is queries.page_texts:
        assert sorted(str(r[0]) for r in rows) == sorted(str(p[0]) for p in PAGES)


@pytest.mark.parametrize("stage, kept", [
    (corpus_pipeline.keep_known_languages, {1, 2, 5, 7, None}),
    (corpus_pipeline.keep_one_of_each_group, {1, 3, 5, 6, 7, None}),
    (corpus_pipeline.mask_personal_data, {1, 2, 3, 4, 5, 6, 7, None})])
def test_stages_keep_the_columns(spark, folders, stage, kept):
    for name, folder in folders.items():
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        assert {r["doc_id"] for r in out.select("doc_id").collect()} == (set() if name == "empty" else kept)


def test_one_row_of_each_group_stays(spark, tmp_path):
    other = "quite another text that stands only once under an id that occurs twice"
    unnamed = "a text of which all copies came without any id at all"
    rows = [(1, PROSE), (2, PROSE), (2, other), (1, PROSE), (None, PROSE), (None, unnamed), (None, unnamed)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.keep_one_of_each_group(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(1, PROSE), (2, other), (None, unnamed)], key=str)


def test_texts_unlike_every_profile_are_dropped(spark):
    rows = [(1, PROSE, "en"), (2, "der hund ging nicht nach haus", "de"), (3, "Привет, как дела сегодня", None), (4, "今日は天気がいいですね", None),
            (5, "the cat went home", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {r["doc_id"]: r["lang"] for r in out.collect()} == {1: "en", 2: "de", 5: "en"}


@pytest.mark.parametrize("labelled", [30, 90, 110, 400])
def test_texts_unlike_every_profile_are_dropped_at_any_size(spark, labelled):
    # The last text is made up for the test: it shares letters with the others, but no words.
    rows = [(i, f"{PROSE} {i}", "en") for i in range(labelled)] + [(500, f"{PROSE} again", None), (501, "zwykle pyszny kwas, jak wszyscy", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {r["doc_id"] for r in out.collect()} == {*range(labelled), 500}


def test_labelled_texts_stay_whatever_their_score(spark):
    rows = [(i, f"{PROSE} {i}", "en") for i in range(400)] + [(500, "Fix bug #12", "en"), (501, "Привет, как дела сегодня", None), (502, f"{PROSE} again", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {r["doc_id"] for r in out.collect()} == {*range(400), 500, 502}
