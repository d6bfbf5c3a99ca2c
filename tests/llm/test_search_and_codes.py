"""Vector codes, lexical search and the phrase index against plain Python versions, with odd rows."""

import math
import random
import re

import numpy as np
import pytest

from marquee.llm.lexical_search import TermScanner, lexical_search
from marquee.llm.phrase_index import PhraseIndex
from marquee.llm.vector_codes import Balls, compress_vectors

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}
DOC, ITEM = "id long, text string", "item string, text string"


def words(text):
    return WORD.findall((text or "").translate(CAPITALS))


def prose(rng, count, vocabulary=60):
    """Made-up text with capitals, accents, digits and punctuation."""
    stems = [f"w{i}" for i in range(vocabulary)] + ["Straße", "ÉTÉ", "naïve", "x", "日本", "don't", "a_b"]
    return "".join(rng.choice(stems) + rng.choice([" ", " ", ", ", ".\n", " -- ", " "]) for _ in range(count))


# ---------------------------------------------------------------- vector codes


def plain_codes(rows, parts, entries, rounds):
    """Lloyd's algorithm with every part compared with every entry."""
    kept = sorted((k, [math.floor(1024 * x) for x in v]) for k, v, _ in rows if k is not None and v and all(x is not None and math.isfinite(x) for x in v))
    points = np.array([v for _, v in kept]).reshape(len(kept), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        away = ((points[:, :, None] - books[None]) ** 2).sum(-1)
        codes = away.argmin(-1)
        if turn < rounds:
            for p in range(parts):
                for e in set(codes[:, p]):
                    own = points[codes[:, p] == e, p]
                    books[p, e] = own.sum(0) // len(own)
    return sorted((k, c.tolist(), int(a.min(-1).sum())) for (k, _), c, a in zip(kept, codes, away)), books


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_codes_equal_plain_k_means(spark, spread):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    rows = [(int(i), (centres[i % 12] + rng.normal(size=8) * spread).tolist(), int(i) % 3) for i in rng.permutation(600)]
    rows += [(700 + i, rows[0][1], None) for i in range(40)] + [(5, rows[9][1], 1), (900, None, 1), (901, [], 1), (902, [math.nan] * 8, 1),
                                                                 (903, [None] * 8, 1), (904, [math.inf] * 8, 1), (None, [0.5] * 8, 1), (-1, [0.0] * 8, 2)]
    got, books = compress_vectors(spark.createDataFrame(rows, "id long, v array<double>, label int"), "id", "v", "label", entries=20)
    want, plain = plain_codes(rows, 4, 20, 4)
    assert sorted((r["id"], r["codes"], r["error"]) for r in got.collect()) == want
    assert all((a == b).all() for a, b in zip(books, plain))


def test_balls_send_ties_to_the_first_entry():
    balls = Balls(np.array([[4, 0], [0, 0], [4, 0], [2, 2], [9, 9]]))
    points = np.array([[2.0, 0.0], [4.0, 0.0], [3.0, 1.0], [9.0, 8.0]])
    plain = balls.nearest(points, None)
    for home in range(5):
        assert (balls.nearest(points, np.full(4, home)) == plain).all()
    assert plain.tolist() == [0, 0, 0, 4]


def test_codes_of_few_and_no_vectors(spark):
    few = spark.createDataFrame([(3, [1.0, 2.0, 3.0, 4.0], 1), (4, [1.0], 1), (5, [1e30, 0.0, 0.0, -1e30], None)], "id long, v array<double>, label int")
    got = compress_vectors(few, "id", "v", "label")[0].orderBy("id").collect()
    assert [(r["id"], r["codes"], r["error"]) for r in got] == [(3, [0] * 4, 0), (5, [1] * 4, 0)]
    assert compress_vectors(few.limit(0), "id", "v", "label")[0].count() == 0


# -------------------------------------------------------------- lexical search


def plain_search(docs, items, k):
    texts = [(d, words(t)) for d, t in docs]
    n, total = sum(bool(w) for _, w in texts), sum(len(w) for _, w in texts)
    out = []
    for item, text in items:
        scores = []
        for d, own in texts:
            m = 75 + 25 * len(own) * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in w for _, w in texts) + 1)))
                        * (1_000_000_000 * own.count(t) // (1000 * own.count(t) + 12 * m)) for t in words(text))
            if score > 0 and d is not None:
                scores.append((-score, d))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_bytes", [64 << 20, 300])
def test_search_equals_plain_scores(spark, block_bytes):
    rng = random.Random(4)
    docs = [(i, prose(rng, rng.choice([1, 5, 40, 300]))) for i in range(120)]
    docs += [(200 + i, docs[3][1]) for i in range(30)] + [(300, None), (301, ""), (302, "-- !"), (None, docs[3][1]), (7, docs[8][1])]
    items = [(f"q{i}", prose(rng, 12)) for i in range(9)] + [("none", None), ("other", "nothing like it"), ("twice", "w1 w1 W1 w2")]
    got = lexical_search(spark.createDataFrame(docs, DOC).repartition(5), "id", "text", spark.createDataFrame(items, ITEM), "item", "text", 6, block_bytes)
    assert sorted(map(tuple, got.collect()), key=str) == plain_search(docs, items, 6)


def test_search_of_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a b")], DOC), spark.createDataFrame([("q", "a")], ITEM)
    for d, i in ((docs.limit(0), items), (docs, items.limit(0)), (docs, spark.createDataFrame([("q", None)], ITEM))):
        assert lexical_search(d, "id", "text", i, "item", "text").count() == 0


def test_terms_of_a_very_long_text_are_counted_in_parts():
    scanner = TermScanner(["a b é"])
    scanner.held = 10
    terms, times = scanner.count(b" " + b"a b a " * 5000 + "é ".encode())
    assert dict(zip([scanner.terms[t].decode() for t in terms], times.tolist())) == {"a": 10000, "b": 5000, "é": 1}


# ---------------------------------------------------------------- phrase index


def plain_contamination(docs, items, window):
    out = []
    for d, text in docs:
        own, hit, found = words(text), set(), set()
        for item, phrase in items:
            asked = words(phrase)
            size = min(window, len(asked))
            for s in range(len(asked) - size + 1 if size else 0):
                for p in range(len(own) - size + 1):
                    if own[p:p + size] == asked[s:s + size]:
                        hit |= set(range(p, p + size))
                        found.add(item)
        out.append((d, len(own), len(hit), sorted(found)))
    return sorted(out, key=str)


def phrase_tables(rng):
    items = [(f"i{n}", prose(rng, n, 400)) for n in (3, 9, 10, 11, 25, 60)]
    items += [("same", items[4][1]), ("periodic", "w1 w2 " * 12), ("w", "w7"), ("null", None), ("empty", "...")]
    docs = []
    for i in range(60):
        own, (_, phrase) = prose(rng, rng.choice([0, 5, 80]), 400), items[i % 6]
        cut = words(phrase)[rng.randrange(3):][:rng.choice([8, 10, 14, 60])]
        docs.append((i, f"{own} {' -- '.join(cut).upper() if i % 2 else ' '.join(cut)} {prose(rng, 20, 400)}"))
    return items, docs + [(100, "w1 w2 " * 30), (101, None), (102, ""), (7, docs[3][1]), (None, docs[4][1]), (103, items[5][1])] + [(200 + i, items[4][1]) for i in range(20)]


def test_contamination_equals_brute_force(spark):
    items, docs = phrase_tables(random.Random(8))
    index = PhraseIndex(spark.createDataFrame(docs, DOC).repartition(4), "id", "text", spark.createDataFrame(items, ITEM), "item", "text")
    got = sorted(((r["id"], r["n_words"], r["n_hit"], r["items"]) for r in index.contamination().collect()), key=str)
    assert got == plain_contamination(docs, items, 10)


def test_near_phrases_may_have_a_word_more_or_less(spark):
    phrase = "one two three four five six seven eight nine ten"
    docs = [(1, f"x {phrase}"), (2, "y one two three new four five six seven eight nine ten"), (3, "one two three four five"),
            (4, "ten nine eight seven six five four three two one")]
    index = PhraseIndex(spark.createDataFrame(docs, DOC), "id", "text", spark.createDataFrame([("q", phrase)], ITEM), "item", "text")
    assert {r["id"]: r["at"] for r in index.near(0, rarest=10).collect()} == {1: 1}
    assert {r["id"]: r["at"] for r in index.near(1, rarest=10).collect()} == {1: 1, 2: 1}


def test_phrases_of_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a b")], DOC), spark.createDataFrame([("q", "a")], ITEM)
    assert PhraseIndex(docs.limit(0), "id", "text", items, "item", "text").contamination().count() == 0
    assert [tuple(r) for r in PhraseIndex(docs, "id", "text", items.limit(0), "item", "text").contamination().collect()] == [(1, 2, 0, [])]
