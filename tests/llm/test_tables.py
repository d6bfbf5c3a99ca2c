"""Sharding, vector, page and token-file operators against plain Python versions, with odd rows."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.embedding_dedup import block_pairs, embedding_groups
from marquee.llm.hilbert import curve, hilbert_shards
from marquee.llm.main_text import extract_main_text, parse_page
from marquee.llm.one_bit_search import nearest_neighbours
from marquee.llm.token_files import count_document_tokens


@pytest.mark.parametrize("dims, bits", [(2, 3), (3, 2), (3, 4), (1, 3)])
def test_curve_visits_neighbouring_cells(spark, dims, bits):
    cells = {r["_cell"]: [r["_code"] >> bits * d & (1 << bits) - 1 for d in range(dims)] for r in curve(spark, dims, bits).collect()}
    assert sorted(cells) == list(range(1 << dims * bits))
    for i in range(1, len(cells)):
        assert sum(abs(a - b) for a, b in zip(cells[i - 1], cells[i])) == 1


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "src0" if i % 3 else f"src{i % 7}", None if i % 11 == 0 else float(i % 50), "x") for i in range(203)] + [(5, "src1", 5.0, "x")] * 4
    got = hilbert_shards(spark.createDataFrame(rows, "id long, source string, size double, shard string"), ["source", "size"], "id", 8).collect()
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert Counter(r["id"] for r in got) == Counter(r[0] for r in rows)
    assert len(slots) == 8 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert hilbert_shards(spark.createDataFrame([], "id long, source string"), ["source"], "id", 8).count() == 0


def test_shards_part_strings_with_a_long_common_beginning(spark):
    rows = [(i, f"https://www.example.org/{i % 8}") for i in range(200)]
    got = hilbert_shards(spark.createDataFrame(rows, "id long, source string"), ["source"], "id", 8).collect()
    assert len({(r["shard"], r["source"]) for r in got}) == 8


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 90), (90, 95), (7, 7), (200, 200), (None, 3), (100, 90)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {95: 90, 100: 90}


ODD = [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [math.nan] * 16, 1), (904, [None] * 16, 1), (905, [1.0] * 3, 1), (906, [math.inf] * 16, 1)]


def vectors(n: int, seed: int = 3) -> list[tuple]:
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n, 16))
    base[n // 2:] = base[:n - n // 2] + rng.normal(size=(n - n // 2, 16)) * 0.05
    base[n - 20:] = base[0]
    return [(i, v.tolist(), i % 3 if i % 17 else None) for i, v in enumerate(base)]


def test_neighbours_equal_brute_force(spark):
    rows = vectors(400)
    found = nearest_neighbours(spark.createDataFrame(rows + ODD, "id long, v array<double>, score int"), "id", "v", F.col("id") % 50 == 0,
                               k=5, block_rows=64, block_queries=3, width=4.0)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found.collect()}
    matrix = np.array([v for _, v, _ in rows])
    for q in range(0, 400, 50):
        away = np.sqrt(((matrix - matrix[q]) ** 2).sum(1))
        away[q] = np.inf
        order = np.lexsort((np.arange(400), away))[:5]
        assert [got[q, i + 1] for i in range(5)] == [(int(o), pytest.approx(away[o])) for o in order]
    assert len(got) == 8 * 5
    few = nearest_neighbours(spark.createDataFrame(rows[:3], "id long, v array<double>, l int"), "id", "v", F.col("id") == 0)
    assert [r["vec_id"] for r in few.orderBy("rank").collect()] and few.count() == 2
    assert nearest_neighbours(spark.createDataFrame(ODD[:2], "id long, v array<double>, l int"), "id", "v", F.lit(True)).count() == 0


def test_embedding_groups_equal_brute_force(spark):
    rows = vectors(300)
    got = {r["id"]: r for r in embedding_groups(spark.createDataFrame(rows + ODD, "id long, v array<double>, label int"),
                                                "id", "v", "label", bits=4, block_rows=16).collect()}
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = [label for *_, label in rows]
    links = {i: [j for j in range(300) if i != j and labels[i] is not None and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.98] for i in range(300)}
    root = {}
    for i in range(300):
        if i not in root:
            todo = [i]
            while todo:
                at = todo.pop()
                if at not in root:
                    root[at] = i
                    todo += links[at]
    assert sum(map(len, links.values())) > 100
    assert {i: (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) for i in range(300)} == {
        i: (len(links[i]), root[i], root[i] == i) for i in range(300)}
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i, *_ in ODD)
    assert embedding_groups(spark.createDataFrame([], "id long, v array<double>, label int"), "id", "v", "label").count() == 0


def test_cells_stay_small_however_large_a_bucket_is(spark):
    tables = spark.range(4000).select(F.col("id").alias("key"), F.lit(1).alias("label"), F.lit(0).alias("table"), F.lit(7).alias("code"))
    pairs = block_pairs(tables, 16)
    assert pairs.count() == 4000 * 250
    assert pairs.groupBy("cell").count().agg(F.max("count")).first()[0] < 40 * 16


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p><article>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>Head &amp; line</h1></header><p>First <b>bold</b>  text<br>goes on<p>A &lt; B {n}
<div><ul><li>Get our app</li></ul></div><aside>Other</aside><form><p>Name</p><input></form>
<div class="comments"><article><p>Nice!</p></article></div><blockquote>Quoted</blockquote></article><footer>&copy; Site</footer></body></html>"""


def test_main_text_drops_roles_and_recurring_boxes(spark):
    # Every page says something else, but all carry the same box inside the article.
    rows = [(i, "https://a.example/x", PAGE.replace("{n}", str(i)).replace("Head", f"Head{i}").replace("First", f"First{i}").replace("Quoted", f"Quoted{i}")) for i in range(8)]
    rows += [(20, "https://b.example/x", PAGE.replace("{n}", "20")), (21, None, None), (22, "", ""), (23, "https://b.example", "just text"),
             (24, "x", "<div><p>One</p><table><tr><td>Two<td>Three</table></div><!-- no end"), (24, "x", "<p hidden>secret<p>seen")]
    got = extract_main_text(spark.createDataFrame(rows, "id long, url string, html string"), "id", "url", "html").collect()
    text = {r["id"]: r["text"] for r in got if r["id"] != 24}
    assert len(got) == len(rows)
    assert text[3] == "Head3 & line\nFirst3 bold text goes on\nA < B 3\nQuoted3"
    assert text[20] == "Head & line\nFirst bold text goes on\nA < B 20\nGet our app\nQuoted"
    assert text[21] == "" and text[22] == "" and text[23] == "just text"
    assert sorted(r["text"] for r in got if r["id"] == 24) == ["One\nTwo\nThree", "seen"]


def test_copies_of_one_article_are_no_template(spark):
    page = "<article><p>Same words</p><div><p>in a box</p></div></article>"
    rows = [(i, "https://a.example/", page) for i in range(12)]
    got = extract_main_text(spark.createDataFrame(rows, "id long, url string, html string"), "id", "url", "html").collect()
    assert {r["text"] for r in got} == {"Same words\nin a box"}


def test_template_of_pages_without_article_elements(spark):
    # Twenty template blocks and five article blocks a page: any of the template's may have the smallest hash.
    rows = []
    for host in range(12):
        menu = "".join(f"<tr><td>Entry {host} {i}</td></tr>" for i in range(20))
        rows += [(100 * host + n, f"https://h{host}.example/{n}", f"<div><table>{menu}</table></div>" + "".join(
            f"<p>Paragraph {i} of story {n} on {host}</p>" for i in range(5))) for n in range(20)]
    got = extract_main_text(spark.createDataFrame(rows, "id long, url string, html string"), "id", "url", "html").collect()
    assert {r["id"]: r["text"] for r in got} == {
        100 * host + n: "\n".join(f"Paragraph {i} of story {n} on {host}" for i in range(5)) for host in range(12) for n in range(20)}


def test_near_copies_of_one_article_are_no_template(spark):
    story = [f"Paragraph {i} of a story that was copied often" for i in range(12)]
    menu = "<ul><li>Front page</li><li>Sports</li></ul>"
    rows = [(n, "https://a.example/", menu + "".join(f"<p>{p}</p>" for p in story) + f"<p>Views: {n}</p>") for n in range(60)]
    rows += [(100 + n, "https://a.example/", f"{menu}<p>A story of its own, number {n}</p>") for n in range(10)]
    got = extract_main_text(spark.createDataFrame(rows, "id long, url string, html string"), "id", "url", "html").collect()
    assert {r["id"]: r["text"] for r in got} == {n: "\n".join([*story, f"Views: {n}"]) for n in range(60)} | {
        100 + n: f"A story of its own, number {n}" for n in range(10)}


def test_menu_of_one_section_of_a_large_host_is_template(spark):
    rows = [(n, "https://a.example/", f"<div><p>Story {n}</p></div>" + "<div><p>In this section</p></div>" * (n < 60)) for n in range(4000)]
    got = extract_main_text(spark.createDataFrame(rows, "id long, url string, html string"), "id", "url", "html").collect()
    assert {r["id"]: r["text"] for r in got} == {n: f"Story {n}" for n in range(4000)}


def test_token_counts_across_blocks(spark, tmp_path):
    documents = {"a.bin": [3, 0, 10, 25, 1], "b.bin": [40], "c.bin": []}
    for name, sizes in documents.items():
        np.array([t for n in sizes for t in [*range(1, n + 1), 0]], "<u2").tofile(tmp_path / name)
    np.array([5, 6, 0, 7], "<u2").tofile(tmp_path / "open.bin")
    for block in (1, 4, 7, 1000):
        rows = count_document_tokens(spark, str(tmp_path), 0, block_tokens=block).collect()
        got = {}
        for r in sorted(rows, key=lambda r: r["document"]):
            got.setdefault(os.path.basename(r["file"]), []).append((r["start"], r["n_tokens"], r["closed"]))
        assert got.pop("open.bin") == [(0, 2, True), (3, 1, False)]
        for name, own in got.items():
            assert [n for _, n, _ in own] == documents[name]
            assert [s for s, *_ in own] == [sum(documents[name][:i]) + i for i in range(len(own))]
        assert set(got) == {"a.bin", "b.bin"}


@pytest.mark.parametrize("html, text", [
    ('<article title="The hidden cost"><p>Kept <a title="a hidden gem">link</a></p></article>', "Kept link"),
    ('<article><p data-id="search">Kept</p><p hidden>No</p><p style="color:red;display: none">No</p></article>', "Kept"),
    ("<main><h1>Headline</h1><article><p>Body</p></article></main>", "Headline\nBody"),
    ("<main><p>A long text of its own</p><article>Teaser</article></main>", "A long text of its own\nTeaser"),
    ('<article><section id="related-work">Prior art</section><section id="comments">No</section><div class="related-posts">No</div></article>', "Prior art"),
    ('<div class="header">No</div><div class="content">Kept</div>', "Kept"),
    ('<article><p>One <span class="ad">no <span>no</span> no</span> two</p></article>', "One two")])
def test_article_text_stays(html, text):
    blocks, kept, _ = parse_page(html)
    assert "\n".join(b for b, k in zip(blocks, kept) if k) == text


def test_common_headings_stay_and_menus_go(spark):
    pages = [(i, f"https://food.example/{i}", f"<body><div><a>Home</a> <a>Recipes</a></div><h1>Dish {i}</h1><h2>Ingredients</h2><p>{i} eggs</p>"
              f"<h2>Method</h2><p>Cook for {i} minutes</p></body>") for i in range(8)]
    got = extract_main_text(spark.createDataFrame(pages, "id long, url string, html string"), "id", "url", "html").collect()
    assert {r["id"]: r["text"] for r in got} == {i: f"Dish {i}\nIngredients\n{i} eggs\nMethod\nCook for {i} minutes" for i in range(8)}


def test_repeated_ids_are_rows_of_their_own(spark):
    near = [(10, [1.0, 0.0, 0.0, 0.1], 1), (10, [0.0, 1.0, 0.1, 0.0], 1), (11, [1.0, 0.0, 0.0, 0.11], 1), (12, [0.0, 1.0, 0.11, 0.0], 1), (13, [0.0, 0.0, 9.0, 0.0], 1)]
    df = spark.createDataFrame(near, "id long, v array<double>, score int")
    groups = embedding_groups(df, "id", "v", "score", bits=1)
    assert sorted((r["id"], r["n_links"], r["component_id"]) for r in groups.collect()) == [(10, 1, 10), (10, 1, 10), (11, 1, 10), (12, 1, 10), (13, 0, 13)]
    found = nearest_neighbours(df, "id", "v", F.col("id") == 10, k=2).orderBy("rank", "vec_id").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == [(10, 1, 11), (10, 1, 12), (10, 2, 10), (10, 2, 10)]


def test_neighbours_at_the_default_width(spark):
    rng = np.random.default_rng(12)
    base = rng.normal(size=(60, 64))
    matrix = base[rng.integers(60, size=3000)] + rng.normal(size=(3000, 64)) * 0.4
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    found = nearest_neighbours(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", F.col("id") % 100 == 0)
    got, right = found.groupBy("query_id").agg(F.collect_set("vec_id").alias("ids")).collect(), 0
    for r in got:
        away = ((matrix - matrix[r["query_id"]]) ** 2).sum(1)
        away[r["query_id"]] = np.inf
        right += len(set(np.argsort(away)[:10]) & set(r["ids"]))
    assert len(got) == 30 and right >= 0.97 * 300
