"""Text operators against plain Python versions, with odd rows."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.llm import bpe, language, packing, personal_data, simhash

RANKS = {bytes([b]): b for b in range(256)} | {t.encode(): 256 + i for i, t in enumerate(
    ["th", " t", "he", "the", " the", "aa", "aaa", "in", "ing", "'s", " a", "an", "and", "ab", "bab", "  "])}
CODEC = bpe.BytePairCodec(RANKS)
SPLIT = regex.compile(bpe.SPLIT_PATTERN).findall


def plain_encode(text: str) -> list[int]:
    """Merge the leftmost pair of the lowest rank of every piece until none is left."""
    out = []
    for piece in SPLIT(text):
        parts = [bytes([b]) for b in piece.encode()]
        if piece.encode() in RANKS:
            parts = [piece.encode()]
        while len(parts) > 1:
            ranks = [RANKS.get(a + b, 10**9) for a, b in zip(parts, parts[1:])]
            i = ranks.index(min(ranks))
            if ranks[i] == 10**9:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        out += [RANKS[p] for p in parts]
    return out


def ids_of(packed: bytes) -> list[int]:
    return [int.from_bytes(packed[i:i + 4], "little") for i in range(0, len(packed), 4)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="thean gs'b \n\t é1²日🎉.,rvl", max_size=40), max_size=5))
def test_encoding_equals_plain_merging_and_decodes(texts):
    packed = CODEC.encode(texts)
    assert [ids_of(p) for p in packed] == [plain_encode(t) for t in texts]
    assert [CODEC.decode(p).decode() for p in packed] == texts


def test_long_pieces_merge_alike():
    for text in ("ab" * 700, "a" * 1001, "the" * 400 + " and", " " * 900 + "x"):
        assert ids_of(CODEC.encode([text])[0]) == plain_encode(text)
    assert CODEC.encode([None, ""]) == [b"", b""]


def test_simhash_equals_plain_version():
    import xxhash

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if not words:
            return 0
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        return bits - (1 << 64) if bits >> 63 else bits

    for text in (None, "", " \n", "One", "one TWO", "a b c", "Ünder a b ÉA the the the the the", "x " * 500):
        assert simhash.simhash(text, 3) == plain(text)


def test_fingerprint_links_find_every_pair(spark):
    import random

    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(30)]
    prints = list({b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (rng.randrange(2) << rng.randrange(64))
                   for b in base for _ in range(6)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = {tuple(r) for r in simhash.fingerprint_links(rows).collect()}
    wanted = {(a, b) for a, p in zip(signed, prints) for b, q in zip(signed, prints) if a < b and (p ^ q).bit_count() <= 3}
    assert found == wanted and wanted


def test_a_document_without_an_id_links_its_neighbours(spark, monkeypatch):
    monkeypatch.setattr(simhash, "fingerprint", lambda text, shingle_words: text.cast("long"))
    rows = spark.createDataFrame([(4, "63"), (None, "7"), (2, "0"), (3, "-1")], "id long, print string")
    got = {r["fingerprint"]: r["component_id"] for r in simhash.simhash_groups(rows, "id", "print").collect()}
    assert got == {63: 2, 7: 2, 0: 2, -1: 3}


def test_simhash_groups_with_odd_rows(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(5, text, 1), (3, text.upper(), 2), (9, None, 3), (8, "", 4), (None, text, 5), (7, "quite another text here", 6), (7, "quite another text here", 6)]
    got = simhash.simhash_groups(spark.createDataFrame(rows, "id long, body string, component_id int"), "id", "body").collect()
    assert Counter((r[0], r[2]) for r in got) == Counter({(5, 3): 1, (3, 3): 1, (9, 8): 1, (8, 8): 1, (None, 3): 1, (7, 7): 2})
    empty = spark.createDataFrame([], "id long, body string")
    assert simhash.simhash_groups(empty, "id", "body").count() == 0


def test_language_profiles(spark):
    rows = [("the cat and the dog went there then", "en")] * 3 + [("der hund und die katze gingen nicht dorthin", "de")] * 3
    rows += [(None, "en"), ("ohne sprache", None), ("½ ² 12", "en"), ("", "de")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    profiles = language.learn_profiles(docs, "text", "lang")
    assert profiles.languages == ["de", "en"]
    assert profiles.identify("then the dog")[0] == "en" and profiles.identify("nicht der Hund")[0] == "de"
    for text in (None, "", "12 ½ --"):
        assert profiles.identify(text) == ("und", 0.0)
    found = docs.select(language.identify_language(F.col("text"), profiles).alias("f")).select("f.*").collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    nothing = language.learn_profiles(docs.limit(0), "text", "lang")
    assert nothing.identify("the dog") == ("und", 0.0)


# Made-up addresses and numbers.
PRIVATE = [
    "Mail ann.lee@mail.example.org or call +44 20 7946 0958 now", "a@b@c.de", "a@b.co_x@y.zz", "x" * 5000, None, "",
    "host 10.0.0.1, 256.1.1.1, 1.2.3.4.5.6.7.8, 1.2.3", "card 4111 1111 1111 1111 and 4111 1111 1111 1112", "é🎉 +1 (202) 555-0143.",
    "pay to IBAN GB82 WEST 1234 5698 7654 32 today", "my SSN is 123-45-6789", "part 123-45-6789", "4111-1111-1111-1111 5500 0000 0000 0004",
]


def test_personal_data_equals_plain_patterns(spark):
    def digits(s):
        return re.sub("[^0-9]", "", s)

    def luhn(s):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(s))) % 10 == 0

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    docs = spark.createDataFrame(list(enumerate(PRIVATE)), "id int, text string")
    found = docs.select("id", "text", personal_data.personal_data(F.col("text")).alias("s")).withColumn(
        "masked", personal_data.masked(F.col("text"), F.col("s"))).orderBy("id").collect()
    for row in found:
        wanted = sorted((m.start(), k, m.end()) for k, (_, p, ok) in enumerate(kinds) for m in re.finditer(p, row["text"] or "") if ok(m[0]))
        assert [(s["start"], s["rank"], s["end"]) for s in row["s"] if s["rank"] < 4] == wanted, row["text"]
    kinds_of = [[s["kind"] for s in r["s"]] for r in found]
    assert "iban" in kinds_of[9] and kinds_of[10] == ["ssn"] and kinds_of[11] == []
    assert found[0]["masked"] == "Mail [EMAIL] or call [PHONE] now" and found[8]["masked"] == "é🎉 [PHONE]."
    assert found[4]["masked"] is None and found[3]["masked"] == "x" * 5000


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=60))
def test_best_fit_decreasing_takes_the_tightest_window(lengths):
    places = packing.best_fit_decreasing(lengths, 64)
    room, wanted = [], [None] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        tight = min((r for r in room if r >= lengths[i]), default=None)
        wanted[i] = tight
        if tight is None:
            room.append(64 - lengths[i])
        else:
            room[room.index(tight)] -= lengths[i]
    windows = {}
    for (window, offset), n in zip(places, lengths):
        windows.setdefault(window, []).append((offset, n))
    assert sorted(64 - sum(n for _, n in w) for w in windows.values()) == sorted(room)
    for own in windows.values():
        at = 0
        for offset, n in sorted(own):
            assert offset == at
            at += n


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    import base64
    path = tmp_path_factory.mktemp("ranks") / "small.tiktoken"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for t, i in RANKS.items()))
    return str(path)


def test_packing_keeps_every_token(spark, vocabulary):
    rows = [(1, "the thing and the rest " * 9), (2, None), (3, ""), (4, "and"), (4, "and"), (None, "bab"), (6, "x" * 16)]
    docs = spark.createDataFrame(rows, "id long, text string").coalesce(1)
    pieces = packing.pack_documents(docs, "id", "text", vocabulary, window=16, end_id=999).collect()
    texts = Counter()
    for own in {r["doc_id"] for r in pieces} - {4}:
        parts = sorted((r for r in pieces if r["doc_id"] == own), key=lambda r: r["start"])
        ids = ids_of(b"".join(r["ids"] for r in parts))
        assert ids[-1] == 999 and len(ids) == parts[0]["doc_tokens"]
        texts[own, CODEC.decode(b"".join(r["ids"] for r in parts)[:-4]).decode()] += 1
    assert texts == Counter((a, b or "") for a, b in rows if a != 4)
    assert sum(r["doc_id"] == 4 for r in pieces) == 2
    used = Counter()
    for r in pieces:
        used[r["sequence_id"]] += r["length"]
    assert max(used.values()) <= 16
    assert packing.pack_documents(docs.limit(0), "id", "text", vocabulary).count() == 0


def test_json_vocabulary_gives_the_same_ids():
    folder = os.environ["TOKENIZER_DIR"]
    a, b = (bpe.load_ranks(os.path.join(folder, f)) for f in ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken"))
    assert a == b


def doubling(length: int) -> str:
    """A word of two letters whose polynomial hash modulo a power of two equals that of its mirror image."""
    return "".join("ab"[i.bit_count() & 1] for i in range(length))


def test_ids_equal_those_of_the_libraries():
    """All texts of a table, and two words with one hash, with the supplied vocabularies."""
    tiktoken, tokenizers = pytest.importorskip("tiktoken"), pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    texts = pq.read_table(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")["text"].to_pylist()
    word = doubling(2048)
    texts = [t or "" for t in texts] + [word, word.translate({97: 98, 98: 97}), f" {word} x", "it's  we'll\n\n 12½ 日本語 🙂🙂"]
    ranks = bpe.load_ranks(f"{folder}/byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    own = bpe.BytePairCodec(ranks)
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert own.decode(ids) == text.encode()
    library = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for text, ids in zip(texts, bpe.BytePairCodec(bpe.load_ranks(f"{folder}/byte_bpe_50k.json")).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
